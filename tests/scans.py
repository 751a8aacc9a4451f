"""Which table scans a plan runs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def table_scans(df: DataFrame) -> list[str]:
    """The file scans that ran to produce ``df``, without those whose shuffle was reused."""
    df._jdf.collectToPython()
    found: list[str] = []

    def walk(plan) -> None:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            walk(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            walk(plan.plan())
        elif kind == "FileSourceScanExec":
            found.append(plan.toString())
        elif kind != "ReusedExchangeExec":
            children = plan.children()
            for i in range(children.size()):
                walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return found
