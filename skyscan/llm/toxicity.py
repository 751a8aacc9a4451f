"""Toxicity scores by weak supervision.

Many noisy voters look at each document: single words and word beginnings that
labelled rows show to lean to toxic texts.  A generative label model (a latent
class with one detection rate per voter and class, fitted by expectation
maximisation) estimates how far each voter can be trusted; voters that fire
together within a class share their weight.  Given labels are one more voter.  The
model's posterior then labels the sampled rows, and a linear classifier trained on
these soft labels, over more cues than there are voters, scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyscan.llm.common import labelled_sample, written
from skyscan.llm.text import word_hashes

PREFIXES = (4, 5)
_UNLABELLED = -1


def cues(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of the whole text and of their beginnings."""
    return np.unique(word_hashes(text, *PREFIXES)).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        held = cues(text)
        place = np.minimum(np.searchsorted(self.cues, held), max(len(self.cues) - 1, 0))
        value = self.bias
        if len(self.cues) and len(held):
            value += float(self.weights[place[self.cues[place] == held]].sum())
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is toxic, from ``votes`` (rows by voters, 0 or 1) and given labels (-1: none)."""
    known = given != _UNLABELLED
    posterior = np.where(known, np.where(given == 1, 0.9, 0.1), np.clip(0.1 + 0.4 * votes.sum(1), 0.1, 0.9))
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        rates = np.stack([(votes.T @ (1 - posterior) + 0.1) / (clean + 0.2), (votes.T @ posterior + 0.1) / (toxic + 0.2)])
        # Correlation of the voters within the classes: voters that repeat each other count as one together.
        rest = votes - np.outer(1 - posterior, rates[0]) - np.outer(posterior, rates[1])
        rest /= np.sqrt((rest**2).mean(0)) + 1e-9
        alike = np.clip(rest.T @ rest / len(rest), 0, 1)
        share = 1 / np.maximum((alike**2).sum(1), 1)
        present, absent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        value = np.log(toxic / clean) + votes @ (share * (present - absent)) + (share * absent).sum()
        right = np.clip((np.where(given == 1, posterior, 1 - posterior)[known]).mean() if known.any() else 0.5, 0.5, 0.99)
        value += np.where(known, np.where(given == 1, 1, -1) * np.log(right / (1 - right)), 0)
        new = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            return new
        posterior = new
    return posterior


def fit_linear(x: np.ndarray, soft: np.ndarray, ridge: float = 2.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, both classes with equal weight, by accelerated gradient steps."""
    weight = soft / max(soft.sum(), 1e-9) + (1 - soft) / max((1 - soft).sum(), 1e-9)
    weight *= len(x) / weight.sum()
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    penalty = np.append(np.full(x.shape[1], ridge), 0.0)
    vector = np.ones(x1.shape[1])
    for _ in range(20):  # largest curvature, for the step length
        vector = x1.T @ (weight * (x1 @ (vector / np.linalg.norm(vector))))
    rate = 1 / (np.linalg.norm(vector) / 4 + ridge)
    beta = ahead = np.zeros(x1.shape[1])
    for k in range(steps):
        gradient = x1.T @ (weight * (1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30))) - soft)) + penalty * ahead
        new = ahead - rate * gradient
        beta, ahead = new, new + k / (k + 3) * (new - beta)
    return beta[:-1], float(beta[-1])


def _association(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio (G statistic) of a cue's presence and the label."""
    total, held = float(all_toxic + all_clean), toxic + clean

    def cell(n: Column, row: Column, column: int) -> Column:
        return F.when(n > 0, 2 * n * F.log(n * total / (row * column))).otherwise(0.0)

    return (cell(toxic, held, all_toxic) + cell(clean, held, all_clean)
            + cell(all_toxic - toxic, total - held, all_toxic) + cell(all_clean - clean, total - held, all_clean))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          rows_per_label: int = 2500, max_cues: int = 1500, max_voters: int = 300) -> ToxicityModel:
    """Fit on about ``rows_per_label`` toxic, clean and unlabelled documents each.

    Cues are counted over these rows in Spark; only which of the ``max_cues`` most
    telling ones each row holds reaches the driver.  Without toxic or without clean
    labels the model scores every text 0.
    """
    given = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label_col).cast("int").alias("_given"))
    ids = docs.select(F.col(id_col).alias("_id")).distinct().join(given, "_id", "left").fillna(_UNLABELLED, ["_given"])
    chosen = labelled_sample(ids, "_given", rows_per_label, F.col("_id"))  # its size is bounded

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"given": batch["_given"], "cues": [cues(t) for t in batch["text"]]})

    rows = written(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), "_id").select("_given", "text").distinct()
                   .mapInPandas(hold, "given int, cues array<long>"),
                   "toxicity-sample")
    totals = {r[0]: r[1] for r in rows.groupBy("given").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -30.0)
    counted = rows.where("given >= 0").select("given", F.explode("cues").alias("cue")).groupBy("cue").agg(
        F.count_if(F.col("given") == 1).alias("toxic"), F.count_if(F.col("given") == 0).alias("clean"))
    counted = counted.withColumn("tells", _association(F.col("toxic"), F.col("clean"), totals[1], totals[0]))
    chance = 2 * np.log(max(counted.count(), 2))  # what the strongest of so many unrelated cues may reach
    best = counted.where(F.col("tells") > chance).orderBy(F.desc("tells"), "cue").limit(max_cues).collect()
    vocabulary = np.sort(np.array([r["cue"] for r in best], np.int64))
    leaning = [r["cue"] for r in best if r["toxic"] * totals[0] > r["clean"] * totals[1]]
    voters = np.searchsorted(vocabulary, np.array(leaning[:max_voters], np.int64))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"given": batch["given"], "held": [
                np.flatnonzero(np.isin(vocabulary, c)).astype(np.int32).tobytes() for c in batch["cues"]]})

    found = rows.mapInPandas(places, "given int, held binary").collect()
    x = np.zeros((len(found), len(vocabulary)), np.float32)
    for i, r in enumerate(found):
        x[i, np.frombuffer(r["held"], np.int32)] = 1
    soft = posterior_labels(x[:, voters].astype(float), np.array([r["given"] for r in found]))
    return ToxicityModel(vocabulary, *fit_linear(x, soft))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) for every whole text.

    Null, empty and wordless texts get the score of a text without any cue; a
    column named ``score`` is replaced; all others pass through.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype=float)

    return docs.withColumn("score", score(F.col(text_col)))
