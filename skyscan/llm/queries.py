"""Corpus jobs: each reads the tables of a folder and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyscan.llm import decontamination, language, near_duplicates, packing, toxicity, vector_search
from skyscan.llm.common import held_out_bucket, read
from skyscan.llm.divergence import source_divergence
from skyscan.llm.lines import dedup_lines
from skyscan.llm.main_text import main_text
from skyscan.llm.secret_scan import find_secrets
from skyscan.llm.shards import balanced_shards
from skyscan.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

URL_RULES = [Rule("com", "/", ALLOW), Rule("example.com", "/en/", BLOCK), Rule("www.example.com", "/en/", ALLOW),
             Rule("net", "/es/", BLOCK), Rule("net", "/fr/", BLOCK)]


def line_dedup(spark, folder):
    """Per document, how many lines it has and loses, and a digest of the text that stays."""
    return dedup_lines(read(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_shards(spark, folder):
    """Every document's place in 24 contiguous shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    light = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(light, 24, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark, folder):
    """Per document, the number of secrets of each kind and where they stand."""
    found = find_secrets(read(spark, folder, "documents")).select("doc_id", "secrets")
    joined = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))


def document_languages(spark, folder):
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents").withColumn("held_out", held_out_bucket(F.col("doc_id"), 4) == 2)
    model = language.learn(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark, folder):
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").withColumn("held_out", held_out_bucket(F.col("doc_id"), 3) == 1)
    seen = docs.where(~F.col("held_out"))
    labels = read(spark, folder, "labels").where(held_out_bucket(F.col("doc_id"), 3) != 1)
    scored = toxicity.score_toxicity(docs.select("doc_id", "held_out", "text"), toxicity.learn(seen, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark, folder):
    """Every piece of every document with its place in a training sequence of 4096 tokens."""
    return packing_digest(read(spark, folder, "documents"))


def packing_digest(docs):
    """Pack ``docs`` with the default tokenizer; of the ids only their checksum is kept."""
    pieces = packing.tokenized_pieces(docs, packing.default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def benchmark_leaks(spark, folder):
    """Every document that contains a benchmark item, with the share of the item's shingles found."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_classes(spark, folder):
    """Every document with the smallest id among its exact and near copies."""
    return near_duplicates.duplicate_classes(read(spark, folder, "documents")).select("doc_id", "class_id")


def page_texts(spark, folder):
    """The main text of every web page."""
    return main_text(read(spark, folder, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_embeddings(spark, folder):
    """For every twentieth embedding, the 20 others with the largest inner product."""
    return vector_search.nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_word_use(spark, folder):
    """How far the sources of each language differ in their words, and the words that stand out in each."""
    return source_divergence(read(spark, folder, "documents"))


def page_verdicts(spark, folder):
    """For every web page, whether its address is accepted, and the rule that says so."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")
