"""Search for secrets in documents through a trigram index, with built-in functions only.

For every rule the trigrams that each of its matches must contain are derived from
the regular expression.  An inverted index lists, for these trigrams, the
documents that hold them; intersecting its postings gives each rule's candidate
documents, and only those are searched with the expression itself.  A rule that
has no mandatory trigram searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyscan.llm.common import set_aside

SPAN = "struct<kind:string,start:int,end:int>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
_MOST_WORDINGS = 64
_GAP = "\0"


def _wordings(nodes) -> set[str]:
    """Every way the literal parts of an expression can read, with a gap where other text may stand."""
    readings = {""}
    for op, arg in nodes:
        op = str(op)
        if op == "LITERAL":
            part = {chr(arg)}
        elif op == "SUBPATTERN":
            part = _wordings(arg[-1])
        elif op == "BRANCH":
            part = set().union(*map(_wordings, arg[1]))
        elif op in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and arg[1] == 1:
            part = {"", *_wordings(arg[2])}
        elif op == "AT":
            continue
        else:
            part = {_GAP}
        if len(part) * len(readings) > _MOST_WORDINGS:
            part = {_GAP}
        readings = {a + b for a, b in product(readings, part)}
    return readings


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a match contains all trigrams of at least one of them.

    Empty if some match needs no trigram, so that the rule has to search everything.
    """
    alternatives = set()
    for reading in _wordings(re._parser.parse(pattern)):
        runs = reading.lower().split(_GAP)
        alternatives.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in alternatives:
        return []
    return [a for a in alternatives if not any(b < a for b in alternatives)]


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The inverted index: ``trigram, id`` for every document whose lower-cased text contains the trigram."""
    text = F.lower(F.col(text_col))
    held = F.filter(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return docs.select(F.col(id_col).alias("_id"), F.explode(held).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame | None:
    """``_id, _kinds``: the indexed rules that each document may match; null if no rule can be indexed."""
    queries = [(rule.kind, f"{rule.kind}/{i}", t, len(alternative)) for rule in rules
               for i, alternative in enumerate(trigram_query(rule.pattern)) for t in sorted(alternative)]
    if not queries:
        return None
    wanted = docs.sparkSession.createDataFrame(queries, "_kind string, _way string, trigram string, _needs int")
    postings = trigram_postings(docs, sorted({q[2] for q in queries}), id_col, text_col)
    return (postings.join(F.broadcast(wanted), "trigram")  # a few rows per rule
            .groupBy("_id", "_kind", "_way", "_needs").agg(F.count(F.lit(1)).alias("_held"))
            .where(F.col("_held") == F.col("_needs"))
            .groupBy("_id").agg(F.collect_set("_kind").alias("_kinds")))


def _spans(text: Column, rule: Rule) -> Column:
    """Matches of the rule as an array of ``kind, start, end``, in text order."""
    pattern = F.lit(rule.pattern)
    # What stands between the matches gives their places: each match starts where the text before it ends.
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    secrets = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), secrets.alias("secret"))
    start = F.lit(0).cast("int")
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + x["hit"]
        span = F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["secret"] >= rule.min_length, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(steps, F.struct(start.alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind, start, end`` for every match, by start, then rule order.

    Places count characters (code points), the end exclusive.  Matches of one
    rule do not overlap; those of different rules may.  Defined cases: a null or
    empty text has no secrets; documents that share an id (or have none) are each
    searched if any of them is a candidate; repeated rows stay; a column named
    ``secrets`` is replaced.
    """
    docs, names = set_aside(docs.drop("secrets"), id_col, text_col)
    found = candidates(docs, rules, id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    joined = docs if found is None else docs.join(found, docs[id_col].eqNullSafe(found["_id"]), "left").drop("_id")
    none = F.array().cast(f"array<{SPAN}>")
    per_rule = [
        F.when(F.array_contains("_kinds", rule.kind), _spans(text, rule)).otherwise(none) if rule.kind in indexed
        else _spans(text, rule) for rule in rules]
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)])
    keyed = F.transform(reduce(F.concat, per_rule), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return joined.withColumn("secrets", spans.cast(f"array<{SPAN}>")).drop("_kinds").withColumnsRenamed(names)
