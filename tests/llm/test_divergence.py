"""The divergence of sources against plain Python whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from skyscan.llm import divergence
from skyscan.llm.common import prepare


def _expected(rows, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    count, documents = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r["lang"] or "", r["source"] or ""
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r["text"] or "")]
        count[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in {k[0] for k in count}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        groups = {source: c for (of, source), c in count.items() if of == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}
        share = {source: shares(c) for source, c in groups.items()}
        usual = shares(sum(groups.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for source, p in share.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), item) for item, q in share.items() if item != source]
            terms = [(apart(p[t], usual[t]), t) for t in kept if groups[source][t] and p[t] > usual[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("sources_in_block, terms_in_block", [(64, 4096), (3, 50)])
def test_given_documents(spark, odd, monkeypatch, sources_in_block, terms_in_block):
    monkeypatch.setattr(divergence, "SOURCES_IN_BLOCK", sources_in_block)
    monkeypatch.setattr(divergence, "TERMS_IN_BLOCK", terms_in_block)
    docs = prepare(spark).read.parquet(f"{odd}/documents.parquet")
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(docs.collect(), 200)


def test_made_up_documents(spark):
    prepare(spark)
    rows = [("Ärger ÄRGER don't", "de", "a", 1), ("ärger Don t t", "de", "b", 2), ("don t", "de", None, 3), ("t don", "de", "a", 4),
            ("t don", "de", "a", 4), (None, "de", "empty", 5), ("123 !", None, None, 6), ("once", "fr", "only", 7),
            ("rare words", "es", "a", 8), ("other words", "es", "b", 9), ("x " * 700_000 + "long", "de", "b", 10)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, share int")
    got = [tuple(r) for r in divergence.source_divergence(docs, top_terms=2).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected([r.asDict() for r in docs.collect()], 2)
    assert {r for r in got if r[0] == "es"} == {("es", "a", "pair", "b", 0, 1), ("es", "b", "pair", "a", 0, 1)}
    assert divergence.source_divergence(docs.limit(0)).isEmpty()
