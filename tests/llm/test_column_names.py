"""Tables may have columns with the names of the operators' own helper columns."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F
from skyscan.llm import decontamination, language, lines, main_text, near_duplicates, packing, secret_scan, shards, toxicity
from skyscan.llm.common import prepare

HELPERS = sorted({name for module in (decontamination, language, lines, main_text, near_duplicates, packing, secret_scan, shards, toxicity)
                  for name in re.findall(r'"(_?[a-z][a-z_0-9]*)"', inspect.getsource(module))}
                 - {"doc_id", "text", "url", "html", "lang", "source", "n_chars", "main_text", "n_lines", "n_dropped", "secrets"})


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    text = F.concat(F.lit("A made-up text that says little about number "), F.col("id"), F.lit(", and in plain words."))
    return spark.range(8).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"),
                                 F.length(text).cast("long").alias("n_chars"), *[F.lit(name).alias(name) for name in HELPERS])


@pytest.mark.parametrize("operator", [lines.dedup_lines, secret_scan.find_secrets, near_duplicates.drop_near_duplicates])
def test_other_columns_pass_through(docs, operator):
    rows = operator(docs).collect()
    assert rows and all(r[name] == name for r in rows for name in HELPERS)


def test_page_columns_pass_through(docs):
    pages = docs.withColumnsRenamed({"doc_id": "url", "text": "html"}).withColumn("url", F.concat(F.lit("http://a.org/"), "url"))
    rows = main_text.main_text(pages).collect()
    assert len(rows) == 8 and all(r[name] == name for r in rows for name in HELPERS)
