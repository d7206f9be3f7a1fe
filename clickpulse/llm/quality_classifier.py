"""Document quality by co-training: two classifiers that see different things teach each other.

One sees the text's content, the other what is known about the page: language,
source and length.  Both start from labelled documents.  In each round, each
labels all documents that it is sure about, and the other learns from them too.
The two calibrated views are then combined.

The labelled documents are a bounded sample.  Everything else covers the whole
corpus: features are written once, and each step of learning is a pass over them
that returns sums.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.logistic import fit_logistic, labelled_sample, sigmoid, with_one
from clickpulse.llm.tokens import plain_words
from clickpulse.sources.workspace import written

MAX_LABELLED = 10_000
ROUNDS = 3
STEPS = 2
SURE = 0.98
_WORD_GROUPS = 256
_PAGE_GROUPS = 64
_EDGE = 1e-6
_COLUMNS = ("text", "lang", "source", "n_chars")
#: Numbers in the views of content and page.
WIDTHS = (256 + _WORD_GROUPS + 1, 2 * _PAGE_GROUPS + 1)
_STORED = np.dtype("<f2")


@functools.lru_cache(maxsize=500_000)
def _group(word: bytes) -> int:
    return zlib.crc32(word) % _WORD_GROUPS


def content_features(texts: pd.Series) -> np.ndarray:
    """Roots of the shares of each byte and of each group of words, and the length's logarithm."""
    rows = np.zeros((len(texts), WIDTHS[0]))
    for row, text in zip(rows, texts, strict=True):
        data, words = np.frombuffer((text or "").encode(), np.uint8), plain_words(text)
        groups = np.fromiter(map(_group, words), np.int64, len(words))
        row[:256] = np.sqrt(np.bincount(data, minlength=256) / max(1, len(data)))
        row[256:-1] = np.sqrt(np.bincount(groups, minlength=_WORD_GROUPS) / max(1, len(words)))
        row[-1] = np.log1p(len(data)) / 10
    return rows


def page_features(langs: pd.Series, sources: pd.Series, lengths: pd.Series) -> np.ndarray:
    """Language and source as hashed indicators, and the length's logarithm."""
    out = np.zeros((len(langs), WIDTHS[1]))
    for half, names in enumerate((langs, sources)):
        groups = [zlib.crc32(str(x).encode()) % _PAGE_GROUPS for x in names]
        out[np.arange(len(groups)), half * _PAGE_GROUPS + np.array(groups, int)] = 1
    out[:, -1] = np.log1p(lengths.astype(float).fillna(0).clip(0)) / 10
    return out


def _both(texts: pd.Series, langs: pd.Series, sources: pd.Series, lengths: pd.Series) -> list[np.ndarray]:
    return [content_features(texts), page_features(langs, sources, lengths)]


def _unpacked(packed: list[bytes]) -> list[np.ndarray]:
    rows = np.frombuffer(b"".join(packed), _STORED).reshape(-1, sum(WIDTHS)).astype(float)
    return np.split(rows, [WIDTHS[0]], axis=1)


def _chances(view: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(with_one(view) @ weights)


def lesson(views: list[np.ndarray], teachers: list[np.ndarray], pupils: list[np.ndarray], sure: float = SURE) -> list[np.ndarray]:
    """For each view, the number of rows that the other view's teacher is sure about, and the pupil's gradient on them."""
    opinions = [_chances(x, w) for x, w in zip(views, teachers, strict=True)]
    out = []
    for view, pupil, given in zip(views, pupils, opinions[::-1], strict=True):
        certain = np.abs(given - 0.5) > sure - 0.5
        error = (given[certain] > 0.5) - _chances(view[certain], pupil)
        out.append(np.concatenate(([certain.sum()], error @ with_one(view[certain]))))
    return out


def improved(weights: np.ndarray, view: np.ndarray, labels: np.ndarray, taught: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights after a step towards the labelled rows and the ``taught`` sums, which count as much together as the labelled rows at most.

    The labelled rows stand for the curvature of both.
    """
    x = with_one(view)
    p = sigmoid(x @ weights)
    share = min(1.0, len(x) / max(1.0, taught[0]))
    prior = np.full(len(weights), ridge)
    prior[0] = 1e-3
    curve = (1 + share * taught[0] / max(1, len(x))) * ((x * (p * (1 - p))[:, None]).T @ x) + np.diag(prior)
    return weights + np.linalg.solve(curve, x.T @ (labels - p) + share * taught[1:] - prior * weights)


def _taught_by_all(features: DataFrame, teachers: list[np.ndarray], pupils: list[np.ndarray]) -> list[np.ndarray]:
    """The sums of ``lesson`` over all documents; each partition returns one row."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(width + 2) for width in WIDTHS]
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                found = lesson(_unpacked(batch.column(0).slice(at, 2_000).to_pylist()), teachers, pupils)
                total = [a + b for a, b in zip(total, found, strict=True)]
        yield pa.RecordBatch.from_pydict({"sums": pa.array([np.concatenate(total).tolist()], pa.list_(pa.float64()))})

    rows = features.mapInArrow(sums, "sums array<double>").collect()
    return np.split(np.sum([r.sums for r in rows] or [np.zeros(sum(WIDTHS) + 4)], axis=0), [WIDTHS[0] + 2])


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a document is of good quality.

    ``labels`` has ``doc_id`` and ``quality``; none of its rows in fold 0 are
    learnt from.  Null texts count as empty, null languages and sources as a
    group of their own.  Without labels every score is 0.5.  An input column
    ``score`` is replaced.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series, langs: pd.Series, sources: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in np.hstack(_both(texts, langs, sources, lengths)).astype(_STORED)], dtype=object)

    features = written(docs.select(F.col("doc_id").alias("id"), packed(*(docs[c] for c in _COLUMNS)).alias("views")), "quality-views")
    sample = F.broadcast(labelled_sample(labels, "quality", max_labelled))  # at most max_labelled rows
    seen = features.join(sample, F.col("id") == F.col("label_id")).select("views", "label", "fold").toPandas()
    known, y, fitted = _unpacked(seen["views"].tolist()), seen["label"].to_numpy(float), (seen["fold"] > 1).to_numpy()
    weights = [fit_logistic(x[fitted], y[fitted]) for x in known]
    for _ in range(rounds if fitted.any() else 0):
        teachers = weights
        for _ in range(STEPS):
            taught = _taught_by_all(features.select("views"), teachers, weights)
            weights = [improved(w, x[fitted], y[fitted], t) for w, x, t in zip(weights, known, taught, strict=True)]

    def opinions(both: list[np.ndarray]) -> np.ndarray:
        chances = np.column_stack([_chances(x, w) for x, w in zip(both, weights, strict=True)]).clip(_EDGE, 1 - _EDGE)
        return np.log(chances / (1 - chances))

    combined = fit_logistic(opinions([x[~fitted] for x in known]), y[~fitted], ridge=0.1)

    @F.pandas_udf("double")
    def score(texts: pd.Series, langs: pd.Series, sources: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series(_chances(opinions(_both(texts, langs, sources, lengths)), combined))

    return docs.withColumn("score", score(*(docs[c] for c in _COLUMNS)))
