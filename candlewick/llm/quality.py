"""Quality scores from compression against two dictionaries.

Two Zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad.  A text that compresses better with the good dictionary
reads like the good texts.  The difference of both compressed sizes, divided by
the size of the text, goes through a logistic curve fitted on labelled texts
that trained neither dictionary, which makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import whole_text

#: Texts are compressed in pieces of this many bytes, so that a long text keeps leaning on the dictionary.
PIECE_BYTES = 512
#: Size of each dictionary.
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(self.good), _compressor(self.bad)]

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * difference + self.intercept, -500, 500)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    if not content:
        return zstandard.ZstdCompressor(**options)
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, **options)


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def size_difference(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Bytes saved by the good dictionary over the bad one, per byte of the whole text (0 for an empty text)."""
    pieces = _pieces(text)
    saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)
    return saved / max(1, sum(map(len, pieces)))


def _train_dictionary(texts: list[str]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they become the dictionary themselves
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton steps; a small ridge keeps separable classes finite."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge @ beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 3000, sample_chars: int = 20_000
) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled texts of each class.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    skipped).  The sample takes the smallest hashes of ``doc_id``; texts over
    ``sample_chars`` code points are left out of the sample (not of scoring),
    so the driver holds at most ``2 * sample_rows * sample_chars`` characters.
    Without labels of both classes the score is the share of good labels, and
    0.5 without any.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        share = {0: 1e-3, 1: 1 - 1e-3}.get(next(iter(counts), None), 0.5)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    order = F.xxhash64("doc_id", F.lit("quality sample"))
    drawn = [known.filter(F.col("quality") == q).orderBy(order, "doc_id").limit(sample_rows) for q in (0, 1)]
    sample = (
        documents.select("doc_id", whole_text().alias("text"))
        .filter(F.length("text") <= sample_chars)
        .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
        .select("doc_id", "quality", "text", order.alias("_order"))
        .toPandas()
        .sort_values(["_order", "doc_id", "text"], kind="stable")
    )
    texts = {q: sample.loc[sample["quality"] == q, "text"].tolist() for q in (0, 1)}
    # Two thirds of each class train its dictionary, the rest fits the curve.
    cut = {q: max(1, len(t) * 2 // 3) for q, t in texts.items()}
    good, bad = (_train_dictionary(texts[q][:cut[q]]) for q in (1, 0))
    pair = [_compressor(good), _compressor(bad)]
    held = {q: t[cut[q]:] or t for q, t in texts.items()}
    x = np.array([size_difference(t, *pair) for q in (0, 1) for t in held[q]])
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    if not len(x) or not held[0] or not held[1]:
        return QualityModel(good, bad, 0.0, float(np.log(counts[1] / counts[0])))
    # The sample is balanced; weights restore how common each class is among the labels.
    weight = np.where(y == 1, counts[1] / len(held[1]), counts[0] / len(held[0])) * len(x) / sum(counts.values())
    return QualityModel(good, bad, *_fit_logistic(x, y, weight))


def score_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Append ``name``: how likely each whole text is to be labelled good, from 0 to 1.

    A null text counts as empty; an empty text gets the curve's value at no
    difference.  Equal texts get equal scores.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = model.compressors()
        for texts in batches:
            yield pd.Series(model.probability(np.array([size_difference(t, good, bad) for t in texts], dtype=float)))

    return documents.withColumn(name, score(whole_text()))
