"""Passages that repeat themselves with a fixed period, found by minimizers at several scales.

Texts are compared word by word. Periods below ``DIRECT`` are found by comparing all words with
those one period further on. For longer ones, scale P = 8, 16, 32, ... finds the periods from P to 2P:
every window of P positions selects the least hash of its stretches of 2P words. Inside a run the
windows repeat at the distance of the period, and so do the selected stretches; a stretch longer than
the period occurs nowhere in between. So two neighbouring selections of the same stretch lie
exactly one period apart. Each such pair is a seed that is extended word by word in both directions.

This finds every run of at least four periods: the first window and the same window one
period later both lie in the run, since P + 2P + period words are at most four periods.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.shingles import mix
from tickwise.llm.texts import session_for_text, text_of

DIRECT = 8
SHORTEST, REPEATS = 6, 4
CHUNK_WORDS = 1 << 19
RUN = "struct<start:bigint,length:bigint,period:bigint>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    """``length`` words from word ``start`` on whose smallest period is ``period``."""

    start: int
    length: int
    period: int


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeating passages of its column ``text`` and the text without the repetition.

    Adds ``n_words``; ``runs``, by start and period; ``strongest``, the run with the most periods (ties: smallest
    start, then period); and ``collapsed``, in which each run keeps only its first period and words are joined
    by one space. A run has at least ``SHORTEST`` words and ``REPEATS`` periods, and no neighbouring word goes on with it.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``. Texts count whole,
    however long. Earlier columns of these names are replaced; all others and repeated rows stay.
    """
    session_for_text(docs.sparkSession)
    added = ("n_words", "runs", "strongest", "collapsed")
    find = F.arrow_udf(_found, f"n_words bigint, runs array<{RUN}>, strongest {RUN}, collapsed string")
    return docs.select(*(c for c in docs.columns if c not in added), F.inline(F.array(find(text_of("text")))))


def _found(texts: pa.Array) -> pa.Array:
    rows: list[dict] = []
    chunk: list[list[bytes]] = []
    size = 0
    for text in texts.to_pylist():
        chunk.append(text.encode("utf-8", "surrogatepass").split())
        size += len(chunk[-1])
        if size > CHUNK_WORDS:
            rows += _described(chunk)
            chunk, size = [], 0
    rows += _described(chunk)
    run = pa.struct([(name, pa.int64()) for name in Run._fields])
    kinds = [("n_words", pa.int64()), ("runs", pa.list_(run)), ("strongest", run), ("collapsed", pa.string())]
    return pa.array(rows, pa.struct(kinds))


def _described(texts: list[list[bytes]]) -> list[dict]:
    rows = []
    for words, runs in zip(texts, find_runs(texts), strict=True):
        strongest = min(runs, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period), default=None)
        kept = words
        if runs:
            stays = np.ones(len(words), dtype=bool)
            for run in runs:
                stays[run.start + run.period : run.start + run.length] = False
            kept = [words[i] for i in np.flatnonzero(stays)]
        rows.append({
            "n_words": len(words), "runs": [run._asdict() for run in runs], "strongest": strongest and strongest._asdict(),
            "collapsed": b" ".join(kept).decode("utf-8", "surrogatepass"),
        })
    return rows


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and period."""
    sizes = np.array([len(words) + 1 for words in texts], dtype=np.int64)
    if not len(sizes):
        return []
    ends = np.cumsum(sizes)
    flat = pa.array([word for words in texts for word in (*words, b"")], pa.binary())
    line = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    line[ends - 1] = -ends  # a mark after each text that equals nothing else, so no run crosses it
    found = {(start, period): end for period in range(1, DIRECT) for start, end in _lagged(line, period)}
    for start, end, period in _seeded(line, sizes):
        found[start, period] = end

    runs: list[list[Run]] = [[] for _ in texts]
    for (start, period), end in sorted(found.items()):
        if end - start >= max(SHORTEST, REPEATS * period) and not _shorter_period(line[start:end], period):
            text = int(np.searchsorted(ends, start, "right"))
            runs[text].append(Run(start - int(ends[text] - sizes[text]), end - start, period))
    return runs


def _lagged(line: np.ndarray, period: int) -> list[tuple[int, int]]:
    """Start and end of the long stretches in which each word equals the one ``period`` further on."""
    same = np.flatnonzero(line[period:] == line[:-period])
    breaks = np.flatnonzero(np.diff(same) != 1)
    first, last = same[np.concatenate(([0], breaks + 1))] if len(same) else same, same[np.concatenate((breaks, [-1]))] if len(same) else same
    long = last - first + 1 + period >= max(SHORTEST, REPEATS * period)
    return list(zip(first[long].tolist(), (last[long] + 1 + period).tolist(), strict=True))


def _seeded(line: np.ndarray, sizes: np.ndarray):
    """Start, end and period of the stretches around the seeds of all scales."""
    place, stretch, width = np.arange(len(line)), mix(line.view(np.uint64)), 1
    scale = DIRECT
    while len(sizes):
        long = sizes > REPEATS * scale  # texts too short for the scale are left out
        if not long.all():
            stays = np.repeat(long, sizes)
            place, stretch, sizes = place[stays], stretch[stays], sizes[long]
        if not len(sizes):
            return
        while width < 2 * scale:  # the hash of a stretch comes from those of its halves
            after = np.concatenate((stretch[width:], np.arange(width, dtype=np.uint64)))
            stretch, width = mix(stretch * _ODD + after), 2 * width
        chosen = _minimizers(stretch, scale)
        order = chosen[np.argsort(stretch[chosen], kind="stable")]
        at, after = order[:-1], order[1:]
        apart = after - at
        seeds = (stretch[at] == stretch[after]) & (apart >= scale) & (apart < 2 * scale)
        period, start = apart[seeds], place[at[seeds]]
        covered: dict[int, int] = {}
        for i in np.lexsort((start, period)):
            q, s = int(period[i]), int(start[i])
            if s >= covered.get(q, 0):
                end = s + q + _shared(line[s:], line[s + q :])
                begin = s - _shared(line[:s][::-1], line[: s + q][::-1])
                covered[q] = end
                yield begin, end, q
        scale *= 2


def _minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of some window of ``width`` positions."""
    least = _over_windows(np.minimum, values, width)
    edge = np.zeros(width - 1, dtype=values.dtype)
    return np.flatnonzero(_over_windows(np.maximum, np.concatenate((edge, least, edge)), width) == values)


def _over_windows(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every window of ``width`` values, a power of two, by doubling."""
    step = 1
    while step < width:
        values, step = best(values[:-step], values[step:]), 2 * step
    return values


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values from the start on are equal in both, read in growing pieces."""
    at, piece = 0, 64
    n = min(len(a), len(b))
    while at < n:
        differ = np.flatnonzero(a[at : min(at + piece, n)] != b[at : min(at + piece, n)])
        if len(differ):
            return at + int(differ[0])
        at, piece = at + piece, 2 * piece
    return n


def _shorter_period(words: np.ndarray, period: int) -> bool:
    """Whether a part of ``period`` is a period too; in a run of two periods or more, only a part can be."""
    return any(period % part == 0 and np.array_equal(words[part:], words[:-part]) for part in range(1, period // 2 + 1))
