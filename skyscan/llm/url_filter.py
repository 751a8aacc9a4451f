"""Accepting and rejecting web addresses by rules and, where no rule fits, by two language models.

The addresses that rules accept or reject train one variable-order Markov model of characters
each.  A character's probability mixes, from the longest context to none, what followed the
context so far with the estimate of the next shorter one (Witten-Bell smoothing).  The score of
an address is the mean difference of the two log-likelihoods per character.  A part of the rules'
addresses, which the models do not count, calibrates the score from which an address is accepted.

Both models are tables of character runs.  They are counted, smoothed and joined with the
addresses by Spark, so they may grow with the addresses.  Runs that stand in a large share of all
places are few by their definition; they are joined by broadcast, so they need no task of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyscan.llm.common import written

ALLOW, BLOCK = "allow", "block"
CONTEXT = 4  # characters that a probability looks back at most
CALIBRATION = 5  # one in so many addresses of the rules calibrates instead of training
FREQUENT = 20_000  # a run in more than one of so many places is frequent; there are fewer than this many
_START, _END = "\x02", "\x03"
_UNITS = 1_000_000  # log-likelihoods are summed as whole millionths, so no sum depends on its order
_BINS, _BINS_LIMIT = 200, 4000  # calibration looks at scores in 200ths, up to 20 either way


class Rule(NamedTuple):
    """``verdict`` for addresses of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of an address; both empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; null if none does."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _runs(addresses: DataFrame) -> DataFrame:
    """Every character of ``address`` and of its end, each with the characters before it, as ``run``."""
    padded = F.concat(F.lit(_START * CONTEXT), "address", F.lit(_END))
    places = F.sequence(F.lit(1), F.length("address") + 1)
    return addresses.withColumn("run", F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))))


def run_scores(addresses: DataFrame) -> DataFrame:
    """``run, places, score`` for every run of characters: the log of its probability ratio, accepted to rejected.

    ``addresses`` holds ``address`` and ``trains``: ``allow``, ``block`` or null for those that no model counts.
    """
    seen = lambda verdict: F.count_if(F.col("trains") == verdict).alias(verdict)
    counts = written(_runs(addresses).groupBy("run").agg(seen(ALLOW), seen(BLOCK), F.count(F.lit(1)).alias("places")), "runs")
    shorter = None
    for length in range(1, CONTEXT + 2):
        tails = counts.groupBy(F.right("run", F.lit(length)).alias("tail")).agg(*[F.sum(v).alias(v) for v in (ALLOW, BLOCK)])
        context = Window.partitionBy(F.left("tail", F.lit(length - 1)))  # at most one row per character of the alphabet
        tails = tails.select("tail", F.count(F.lit(1)).over(context).alias("alphabet"), *[
            c for v in (ALLOW, BLOCK) for c in (
                F.col(v), F.sum(v).over(context).alias(f"all_{v}"), F.count_if(F.col(v) > 0).over(context).alias(f"kinds_{v}"))])
        if shorter is None:
            tails = tails.withColumns({f"p_{v}": 1 / F.col("alphabet") for v in (ALLOW, BLOCK)})
        else:
            tails = tails.withColumn("shorter", F.right("tail", F.lit(length - 1))).join(shorter, "shorter")
        mixed = {f"p_{v}": F.when(F.col(f"all_{v}") > 0, (F.col(v) + F.col(f"kinds_{v}") * F.col(f"p_{v}"))
                                  / (F.col(f"all_{v}") + F.col(f"kinds_{v}"))).otherwise(F.col(f"p_{v}")) for v in (ALLOW, BLOCK)}
        shorter = written(tails.select(F.col("tail").alias("shorter"), *[p.alias(name) for name, p in mixed.items()]), "smoothed")
    ratio = F.round(F.ln(F.col(f"p_{ALLOW}") / F.col(f"p_{BLOCK}")) * _UNITS).cast("long")
    return counts.join(shorter, counts["run"] == shorter["shorter"]).select("run", "places", ratio.alias("score"))


def address_scores(addresses: DataFrame) -> DataFrame:
    """``row, score`` for every address: the mean log-likelihood difference per character, its end included.

    ``addresses`` holds a unique ``row`` besides the columns that :func:`run_scores` reads.
    """
    scores = written(run_scores(addresses), "scores")
    places = scores.agg(F.sum("places")).first()[0] or 0
    frequent = F.col("places") * FREQUENT > places
    runs = _runs(addresses.select("row", "address"))
    common = scores.where(frequent).select("run", F.col("score").alias("known"))
    first = runs.join(F.broadcast(common), "run", "left")
    rare = first.where("known is null").join(scores.where(~frequent), "run").select("row", "score")
    return (first.where("known is not null").select("row", F.col("known").alias("score")).union(rare)
            .groupBy("row").agg((F.sum("score") / F.count(F.lit(1)) / _UNITS).alias("score")))


def calibrated(scored: DataFrame) -> float:
    """The score from which most of ``scored`` (``score, verdict``) is judged right, each verdict weighing the same.

    Of several such scores the one nearest to 0 counts; 0 if a verdict is missing.
    """
    step = F.greatest(F.lit(-_BINS_LIMIT), F.least(F.lit(_BINS_LIMIT), F.floor(F.col("score") * _BINS))).cast("int")
    found = {(r[0], r[1]): r[2] for r in scored.groupBy(step, "verdict").count().collect()}
    total = {v: sum(n for (_, of), n in found.items() if of == v) for v in (ALLOW, BLOCK)}
    if not all(total.values()):
        return 0.0
    best, below = (-1, 0, 0), {ALLOW: 0, BLOCK: 0}
    for cut in range(-_BINS_LIMIT, _BINS_LIMIT + 1):
        right = (total[ALLOW] - below[ALLOW]) * total[BLOCK] + below[BLOCK] * total[ALLOW]
        best = max(best, (right, -abs(cut), cut))
        for v in below:
            below[v] += found.get((cut, v), 0)
    return best[2] / _BINS


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, score``: whether each address is accepted, and by what.

    The longest fitting rule decides, as ``rule`` says; the models decide the rest.
    ``score`` is above 0 if the address looks more like accepted ones.

    Defined cases: null addresses and those without ``://`` have an empty host and path, and the
    models judge them by the one thing they have, an end at once; without accepted or without
    rejected addresses every score is 0 or leans to the known side, and the threshold is 0;
    repeated rows are judged alike and each trains; columns of ``pages`` with these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    row = F.monotonically_increasing_id()
    added = ["host", "path", "rule", "verdict", "score"]
    kept = [F.col(c) for c in pages.columns if c not in added or c == url_col]
    table = pages.select(F.struct(*kept).alias("page"), F.struct(host.alias("host"), path.alias("path")).alias("of"), row.alias("row"))
    table = written(table.withColumn("fits", fitting_rule(F.col("of.host"), F.col("of.path"), rules)), "addresses")
    trains = F.when(F.pmod(F.xxhash64("address"), F.lit(CALIBRATION)) != 0, F.col("verdict"))
    addresses = table.select("row", F.concat("of.host", "of.path").alias("address"), F.col("fits.verdict").alias("verdict"))
    addresses = addresses.withColumn("trains", trains)
    scores = written(address_scores(addresses), "address_scores")
    threshold = calibrated(addresses.where("verdict is not null and trains is null").join(scores, "row"))
    judged = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    names = [c for c in pages.columns if c not in added]
    return table.join(scores, "row").select(
        *[F.col("page")[c].alias(c) for c in names], "of.host", "of.path", "fits.rule",
        F.coalesce("fits.verdict", judged).alias("verdict"), "score")
