"""Quality scores for documents from boosted trees over text statistics.

Training uses a bounded sample of labelled documents. Feature values are cut into at
most ``BINS`` ranges, and each tree grows level by level from sums of gradients per range.
Trees are complete and lie in flat arrays, so a batch of documents walks down all of them
with a few numpy operations for each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import session_for_text

BINS, DEPTH, TREES, RATE, SHRINK = 64, 4, 80, 0.15, 2.0
SYMBOLS = b"#*$%&|<>"
FEATURES = (
    "words", "word_length", "longest_word", "distinct_words", "top_word", "letters", "capitals", "digits", "symbols", "marks",
    "other_bytes", "lines", "line_length", "repeated_lines", "ended_lines", "short_words", "sentences", "controls",
)


def statistics(text: str | None) -> list[float]:
    """The values of ``FEATURES``; shares are of all bytes, words or lines. Zeros for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(data)
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    marks = bytes_of[33:48].sum() + bytes_of[58:65].sum() + bytes_of[91:97].sum() + bytes_of[123:127].sum()
    capitals = bytes_of[65:91].sum()
    return [
        np.log1p(n), lengths.mean(), np.log1p(lengths.max()), len(counts) / n**0.8, max(counts.values()) / n,
        (capitals + bytes_of[97:123].sum()) / size, capitals / size, bytes_of[48:58].sum() / size,
        bytes_of[list(SYMBOLS)].sum() / size, marks / size, bytes_of[128:].sum() / size,
        len(lines) / n, np.log1p(size / len(lines)), 1 - len(set(lines)) / len(lines),
        sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines), (lengths <= 3).mean(),
        (bytes_of[46] + bytes_of[33] + bytes_of[63]) / n, bytes_of[:9].sum() / size,
    ]


class Trees(NamedTuple):
    """Complete trees: for each, the split of node i leads to nodes 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for the log odds of ``y`` being 1; both classes must occur for a useful fit."""
    rate = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    start = float(np.log(rate / (1 - rate)))
    inner = 2**DEPTH - 1
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    if not len(y):
        return Trees(start, feature, limit, leaf)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
    log_odds, columns = np.full(len(y), start), np.arange(x.shape[1]) * BINS
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-log_odds))
        gradient, weight, node = y - chance, chance * (1 - chance), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cell = ((node - first) * x.shape[1] * BINS)[:, None] + columns + binned
            shape = (width, x.shape[1], BINS)
            sums = [np.bincount(cell.ravel(), np.repeat(v, x.shape[1]), width * x.shape[1] * BINS).reshape(shape).cumsum(axis=2) for v in (gradient, weight)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
            best = gain.reshape(width, -1).argmax(axis=1)
            chosen, at = best // BINS, best % BINS
            useful = gain.reshape(width, -1)[np.arange(width), best] > 1e-6
            at = np.where(useful, at, BINS)
            feature[tree, first : first + width] = chosen
            limit[tree, first : first + width] = [cuts[f][b] if b < len(cuts[f]) else np.inf for f, b in zip(chosen, at, strict=True)]
            node = 2 * node + 1 + (binned[np.arange(len(y)), chosen[node - first]] > at[node - first])
        node -= inner
        leaf[tree] = RATE * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + SHRINK)
        log_odds += leaf[tree][node]
    return Trees(start, feature, limit, leaf)


def score(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of ``x``."""
    log_odds, row = np.full(len(x), trees.start), np.arange(len(x))
    for feature, limit, leaf in zip(trees.feature, trees.limit, trees.leaf, strict=True):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
        log_odds += leaf[node - len(limit)]
    return 1 / (1 + np.exp(-log_odds))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [statistics(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(values, pa.list_(pa.float64()))], ["quality", "x"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Trees:
    """Fit on up to ``sample_rows`` rows of ``labels(doc_id, quality)`` and their texts in ``docs``.

    The sample takes the smallest hashes of the ids, so reruns agree. Labels that are null
    or belong to no document are left out. Without any label every score is 0.5.
    """
    session_for_text(docs.sparkSession)
    draw = F.xxhash64("doc_id")
    chosen = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(draw, "quality").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")  # at most sample_rows rows
    rows = texts.mapInArrow(_features, "quality int, x array<double>").orderBy(F.xxhash64("x"), "quality").limit(sample_rows).collect()
    return fit(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.quality for r in rows], dtype=float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.5).

    Only the text counts. Null and empty texts get the score of an empty text. Earlier columns of
    these names are replaced; all others and repeated rows stay.
    """
    session_for_text(docs.sparkSession)
    plain = tuple(trees)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(text) for text in texts]).reshape(-1, len(FEATURES))
        return pd.Series(score(Trees(*plain), x))

    own = [c for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*own, judge("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
