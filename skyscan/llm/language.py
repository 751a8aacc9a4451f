"""Language identification with a string kernel.

A text is described by the set of its character n-grams of one to three symbols
(a blended spectrum, presence only).  The kernel of two texts is the number of
n-grams they share, divided by the geometric mean of their set sizes.  A bounded
sample of labelled rows is projected onto a few landmark texts (Nystroem), and one
ridge regression per language is fitted there.  Because the kernel is linear in
the presence vector, landmarks and regression fold into one weight per n-gram and
language; texts are then scored by sparse batched matrix products.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyscan.llm.common import labelled_sample
from skyscan.llm.text import code_points

UNDETERMINED = "und"
_SYMBOLS = 64
_GRAMS = _SYMBOLS + _SYMBOLS**2 + _SYMBOLS**3
_IDS_PER_PRODUCT = 1 << 20


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """Code point to symbol: 0 for anything but a letter, 1-26 for a-z, the other letters share 27-63."""
    letter = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)
    symbols = np.where(letter, 27 + np.arange(0x110000) % 37, 0).astype(np.uint8)
    symbols[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return symbols


def spectrum(text: str | None) -> np.ndarray:
    """The distinct n-grams of the whole text; empty if it has no letter."""
    s = _symbol_of()[code_points((text or "").lower())]
    s = np.concatenate(([0], s, [0])).astype(np.int32)
    s = s[np.concatenate(([True], (s[1:] > 0) | (s[:-1] > 0)))]  # runs of other characters count as one gap
    if not s.any():
        return np.empty(0, np.int32)
    pairs = s[:-1] * _SYMBOLS + s[1:]
    present = np.zeros(_GRAMS, bool)
    present[s] = True
    present[_SYMBOLS + pairs] = True
    present[_SYMBOLS + _SYMBOLS**2 + pairs[:-1] * _SYMBOLS + s[2:]] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass(frozen=True)
class KernelModel:
    """One weight per n-gram and language; ``languages`` is empty if nothing could be learned."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, spectra: list[np.ndarray]) -> np.ndarray:
        """Regression value of every text (rows) for every language (columns)."""
        sizes = np.array([len(s) for s in spectra])
        sums = np.zeros((len(spectra), len(self.languages)))
        full = np.flatnonzero(sizes)
        for part in np.split(full, np.flatnonzero(np.diff(np.cumsum(sizes[full]) // _IDS_PER_PRODUCT)) + 1):
            if len(part):
                starts = np.cumsum(sizes[part]) - sizes[part]
                sums[part] = np.add.reduceat(self.weights[np.concatenate([spectra[i] for i in part])], starts)
        return sums / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias


def fit(spectra: list[np.ndarray], labels: list[str], landmarks: int = 128, ridge: float = 1e-3) -> KernelModel:
    """Kernel ridge regression of one-versus-rest targets in the space of ``landmarks`` of the texts."""
    kept = [i for i, s in enumerate(spectra) if len(s)]
    spectra, labels = [spectra[i] for i in kept], [labels[i] for i in kept]
    languages = sorted(set(labels))
    if not languages:
        return KernelModel([], np.zeros((_GRAMS, 0), np.float32), np.zeros(0))
    # Landmarks are taken in turn from each language, so that rare ones are represented.
    by_language = pd.Series(labels).groupby(pd.Series(labels)).cumcount().to_numpy()
    marks = np.argsort(by_language, kind="stable")[:landmarks]
    incidence = np.zeros((_GRAMS, len(marks)), np.float32)
    for j, i in enumerate(marks):
        incidence[spectra[i], j] = 1 / np.sqrt(len(spectra[i]))
    kernel = np.stack([incidence[s].sum(0) / np.sqrt(len(s)) for s in spectra]).astype(float)
    values, vectors = np.linalg.eigh(kernel[marks])
    good = values > 1e-6 * values[-1]
    project = vectors[:, good] / np.sqrt(values[good])
    features = kernel @ project
    targets = (np.array(labels)[:, None] == np.array(languages)).astype(float)
    weight = 1 / targets.sum(0)[targets.argmax(1)]  # every language weighs the same
    weight = weight[:, None] / weight.sum()
    mean_x, mean_y = (weight * features).sum(0), (weight * targets).sum(0)
    x, y = features - mean_x, targets - mean_y
    beta = np.linalg.solve(x.T @ (weight * x) + ridge * np.eye(x.shape[1]) / len(x), x.T @ (weight * y))
    per_landmark = project @ beta
    # In parts, because a product with 64-bit numbers copies its 32-bit side.
    weights = np.concatenate([(part @ per_landmark).astype(np.float32) for part in np.array_split(incidence, 64)])
    return KernelModel(languages, weights, mean_y - mean_x @ beta)


def learn(docs: DataFrame, label_col: str = "lang", text_col: str = "text", rows_per_language: int = 600) -> KernelModel:
    """Fit on about ``rows_per_language`` rows of every label; only their n-gram sets reach the driver."""
    sample = labelled_sample(docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")),
                             "label", rows_per_language, F.col("text"))

    def spectra(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "grams": [spectrum(t).tobytes() for t in batch["text"]]})

    rows = sample.mapInPandas(spectra, "label string, grams binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["grams"])))
    return fit([np.frombuffer(r["grams"], np.int32) for r in rows], [r["label"] for r in rows])


def identify(docs: DataFrame, model: KernelModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Defined cases: a null text, or one without a letter, gives ``und`` and 0; if the
    model has learned no language, other texts give a null language and 0; ties go
    to the first language by name; columns named ``lang_pred`` or ``score`` are
    replaced; all others pass through.
    """
    docs = docs.drop("lang_pred", "score")
    names = np.array([*model.languages, None], dtype=object)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            spectra = [spectrum(t) for t in batch]
            values = model.scores(spectra)
            best = values.argmax(1) if len(model.languages) else np.zeros(len(batch), int)
            top = values[np.arange(len(batch)), best].clip(0, 1) if len(model.languages) else np.zeros(len(batch))
            told = np.array([len(s) > 0 for s in spectra], bool)
            yield pd.DataFrame({"lang_pred": np.where(told, names[best], UNDETERMINED), "score": np.where(told, top, 0.0)})

    result = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    told: Column = F.pandas_udf(predict, result)(F.col(text_col))
    return docs.withColumn("_told", told).select(*[F.col(f"`{c}`") for c in docs.columns], "_told.lang_pred", "_told.score")
