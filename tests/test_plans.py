"""Plan checks: batch jobs stay in the JVM, and no scan gathers a whole table into one partition."""

from __future__ import annotations

import pytest

from skyscan import jobs

# Jobs whose work is sequential per block (the speed recurrence) or a batched solve.
PANDAS_JOBS = {"smoothed_speed", "telemetry_to_nmea", "speed_per_second", "transmitter_multilateration"}
BATCH_JOBS = [
    "signal_survey", "track", "peak_signal", "label_catalog", "signal_matrix", "survey_csv_export",
    "capture_summary", "device_names", "geotag_packets", "flight_survey", "packet_quality",
    "telemetry_quality", "dense_track", "transmitter_sessions", "signal_jumps", "flight_segments",
    "flight_summary", "top_transmitters", "new_transmitters", "overlapping_captures", "daily_rollup",
    "coverage_grid_all_flights", "path_loss_fit", "coverage_interpolation", "smoothed_speed",
    "telemetry_to_nmea",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
    if name not in PANDAS_JOBS:
        assert not any(n in plan for n in python_nodes), name
    assert "SinglePartition" not in plan, name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.gps_lock_delay(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ts_sec), IsNotNull(sourcemac)" in plan
    assert "ReadSchema: struct<capture_id:string,ts_sec:bigint,sourcemac:string,lat:double,lon:double>" in plan


@pytest.mark.parametrize("name", ["capture_summary", "channel_occupancy", "daily_rollup", "transmitter_stats"])
def test_packets_are_scanned_once_and_combined_before_distinct_counts(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    tree = plan[:plan.index("Scan parquet")] if plan.count("Expand") else ""
    assert plan.count("packets.parquet") == 1, name
    # Between the scan and the expanded rows stand the removal of repeated packets and their count.
    assert tree[tree.rindex("Expand"):].count("HashAggregate") >= 4, name
