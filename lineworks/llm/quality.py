"""Quality scores from compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled texts, one for each label.
A text is cut into pieces, each piece is compressed with either dictionary,
and the difference of the two compressed sizes per byte says which kind of
text it resembles: good text compresses better with the good dictionary. Text
that repeats itself compresses equally well with both and so stays near 0,
below good text. A logistic curve fitted on other labelled texts turns the
difference into the probability of the good label.

Null and empty texts have difference 0 and get the score that belongs to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# The training sample, the same size however many labelled documents there are.
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 4096


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, text: Column) -> Column:
        """Probability that a text is good, between 0 and 1, higher is better."""
        z = F.lit(self.intercept) + F.lit(self.slope) * size_difference(self, text)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**options)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **options)


def size_difference(model: QualityModel, text: Column) -> Column:
    """Bytes saved by the good dictionary over the bad one, per byte of text."""
    good_dictionary, bad_dictionary = model.good, model.bad

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(good_dictionary), _compressor(bad_dictionary)
        for texts in batches:
            out = np.zeros(len(texts))
            for i, value in enumerate(texts):
                data = (value or "").encode("utf-8", "surrogatepass")
                saved = 0
                for at in range(0, len(data), PIECE_BYTES):
                    piece = data[at:at + PIECE_BYTES]
                    saved += len(bad.compress(piece)) - len(good.compress(piece))
                out[i] = saved / max(1, len(data))
            yield pd.Series(out)

    return difference(text)


def _dictionary(samples: list[str]) -> bytes:
    """A dictionary trained on pieces of the samples; their text itself if they are too few."""
    pieces = [data[at:at + PIECE_BYTES] for data in (s.encode("utf-8") for s in samples)
              for at in range(0, len(data), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on one value, with a mild pull towards a flat curve."""
    if len(x) == 0:
        return 0.0, 0.0
    spread = float(x.std()) or 1.0
    a = np.column_stack([np.ones(len(x)), (x - x.mean()) / spread])
    w, pull = np.zeros(2), np.diag([1e-3, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + pull + 1e-9 * np.eye(2),
                               a.T @ (y - p) - pull @ w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] - w[1] * x.mean() / spread), float(w[1] / spread)


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit dictionaries and curve on labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``, 1 for good and 0 for bad. Rows with another or no label,
    without a document, or with contradicting labels teach nothing.

    ``sample_docs`` documents of each label go into the dictionaries, with
    ``SAMPLE_CHARS`` characters each from a place that differs by document,
    and twice as many other documents of either label, whole, into the curve.
    They are picked by a hash of the id, so the sample is spread over the
    table, is the same in every run, and does not grow with it.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"),
                                    F.max("quality").alias("other"))
             .where(F.col("quality") == F.col("other"))
             .select("doc_id", F.col("quality").cast("int").alias("quality"),
                     order.alias("order")))
    for_words, for_curve = F.pmod("order", F.lit(2)) == 0, F.pmod("order", F.lit(2)) == 1
    picked = [known.where(for_words & (F.col("quality") == q)).orderBy("order").limit(sample_docs)
              for q in (1, 0)]
    curve = known.where(for_curve).orderBy("order").limit(2 * sample_docs)
    texts = docs.select("doc_id", F.col("text").alias("content")).where("content is not null")

    # At most two times sample_docs ids, each with a label.
    words = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")),
                   F.greatest(F.length("content") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    rows = words.select("order", "quality", F.substring("content", start.cast("int"), F.lit(
        SAMPLE_CHARS)).alias("excerpt")).collect()
    rows.sort(key=lambda r: (r.order, r.excerpt))
    model = QualityModel(_dictionary([r.excerpt for r in rows if r.quality == 1]),
                         _dictionary([r.excerpt for r in rows if r.quality == 0]))
    points = (texts.join(F.broadcast(curve), "doc_id")
              .select("order", size_difference(model, F.col("content")).alias("x"), "quality")
              .collect())
    points.sort()
    x = np.array([p.x for p in points], float)
    y = np.array([p.quality for p in points], float)
    intercept, slope = _fit_curve(x, y)
    return QualityModel(model.good, model.bad, intercept, slope)
