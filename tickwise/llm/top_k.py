"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers and stored in blocks of rows. A block keeps one
bitmap for each component and binary digit: bit i tells that digit of row i. A query
multiplies and adds these slices with bitmap arithmetic, which gives the binary digits
of the score of every row at once. The best rows are then read off from the most
significant digit downward, and rows that tie at the boundary are taken by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.texts import cut_lineage, session_for_text
from tickwise.llm.vector_clusters import LARGEST, whole_numbers

BLOCK, QUERIES = 32768, 1024
WIDE = 2.0**31
KEY_BYTES = 272  # twice the digits of the largest double, and room for scale and number of components


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best other rows for each query row of ``vectors(vec_id, embedding)``.

    Each component x counts as ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score`` with ranks
    from 1; equal scores rank by smaller id. Scores are exact however large the components; one that does not fit
    in 64 bits ranks by its exact value and is given as the nearest long.
    A query with fewer than ``k`` other rows gets all of them.

    Rows with a null id, a null vector, or null or non-finite components take no part,
    and only vectors of equal length meet. Repeated rows are rows of their own. Query
    rows meet all rows in pairs of blocks, so work is their product, while a task holds
    one block of either side.
    """
    session_for_text(vectors.sparkSession)
    x = F.col("embedding")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    wide = F.exists(x, lambda v: F.abs(v.cast("double") * scale) >= WIDE)
    rows = cut_lineage(
        vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & fine).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), x.cast("array<double>").alias("v"), F.size(x).alias("length"), is_query.alias("asks"), wide.alias("wide")
        )
    )
    n, asked, large = rows.agg(F.count("*"), F.count_if("asks"), F.count_if("wide")).first()
    blocks, batches = -(-n // BLOCK) or 1, -(-asked // QUERIES) or 1
    all_blocks = 2 * blocks if large else blocks  # vectors with large numbers have many digits, so they get blocks of their own

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    index = (
        rows.withColumn("block", F.pmod("row", F.lit(blocks)) + F.when(F.col("wide"), blocks).otherwise(0))
        .groupBy("length", "block")
        .applyInArrow(_slices(scale), "length int, block long, low string, digits int, ids binary, rows binary, slices binary")
        .withColumn("batch", every(batches))
    )
    queries = rows.where("asks").select("row", "vec_id", "v", "length", F.pmod(F.xxhash64("row"), F.lit(batches)).alias("batch"), every(all_blocks).alias("block"))
    keys = ("length", "block", "batch")
    found = (
        queries.groupBy(*keys)
        .cogroup(index.groupBy(*keys))
        .applyInArrow(_searched(k, scale), "query long, query_id long, vec_id long, score long, exact binary")
    )
    rank = F.row_number().over(Window.partitionBy("query", "query_id").orderBy(F.desc("score"), F.desc("exact"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _slices(scale: int):
    """One block's index: slices by component and digit of all values above the lowest."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        length, n = table["length"][0].as_py(), len(table)
        values = _numbers(table, scale)
        low = int(values.min(initial=0))
        digits = int(values.max(initial=0) - low).bit_length()
        padded = np.zeros((length, -(-n // 64) * 64), dtype=values.dtype)
        padded[:, :n] = (values - low).T
        slices = [np.packbits((padded >> d & 1).astype(np.uint8), axis=1, bitorder="little") for d in range(digits)]
        return pa.table({
            "length": pa.array([length], pa.int32()), "block": table["block"][:1], "low": [str(low)], "digits": pa.array([digits], pa.int32()),
            "ids": [table["vec_id"].to_numpy().tobytes()], "rows": [table["row"].to_numpy().tobytes()],
            "slices": [np.stack(slices, axis=1).tobytes() if slices else b""],
        })

    return run


def _numbers(table: pa.Table, scale: int) -> np.ndarray:
    return whole_numbers(table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1), scale)


def _signed_digits(q: int) -> list[tuple[int, int]]:
    """q as a sum of few powers of two with signs: (power, sign)."""
    out, power = [], 0
    while q:
        if q & 1:
            sign = 2 - (q & 3)
            out.append((power, sign))
            q -= sign
        q >>= 1
        power += 1
    return out


def _scores(query: list[int], slices: np.ndarray, low: int) -> tuple[list[np.ndarray], int]:
    """Binary digits of every row's score, lowest first, and what must be added to it.

    A negative term adds the complement of its slices instead. Bitmaps of equal
    weight are added three at a time: one for their sum, one for the carry.
    """
    digits = slices.shape[1]
    weights: dict[int, list[np.ndarray]] = {}
    base = sum(query) * low
    for component, q in enumerate(query):
        for power, sign in _signed_digits(q):
            for d in range(digits):
                bitmap = slices[component, d]
                weights.setdefault(power + d, []).append(bitmap if sign > 0 else ~bitmap)
            base -= ((1 << digits) - 1 << power) if sign < 0 else 0
    out, weight = [], 0
    while any(w >= weight for w in weights):
        column = weights.pop(weight, [])
        carries = weights.setdefault(weight + 1, []) if len(column) > 1 else []
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            carries.append((a & b) | (half & c))
            column.append(half ^ c)
        if len(column) == 2:
            a, b = column
            carries.append(a & b)
            column = [a ^ b]
        out.append(column[0] if column else np.zeros(slices.shape[2], dtype=np.uint64))
        weight += 1
    return out, base


def _best(score: list[np.ndarray], n: int, k: int) -> np.ndarray:
    """Positions of the k highest scores among n rows; ties at the boundary by position."""
    words = -(-n // 64)
    open_rows = np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)
    taken = np.zeros(words, dtype=np.uint64)
    for bitmap in reversed(score):
        above = open_rows & bitmap
        more = taken | above
        count = int(np.bitwise_count(more).sum())
        if count > k:
            open_rows = above
        else:
            taken, open_rows = more, open_rows & ~bitmap
            if count == k:
                return _positions(taken)
    sure = _positions(taken)
    return np.concatenate((sure, _positions(open_rows)[: k - len(sure)]))


def _positions(bitmap: np.ndarray) -> np.ndarray:
    filled = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[filled].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return filled[word] * 64 + bit


def _searched(k: int, scale: int):
    names = ["query", "query_id", "vec_id", "score", "exact"]
    kinds = [pa.int64()] * 4 + [pa.binary()]

    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(queries) and len(index):
            block = {c: index[c][0].as_py() for c in ("length", "low", "digits", "ids", "rows", "slices")}
            ids, rows = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["rows"], np.int64)
            words = -(-len(ids) // 64)
            slices = np.frombuffer(block["slices"], np.uint64).reshape(block["length"], block["digits"], words)
            vectors = _numbers(queries, scale).tolist()
            for row, query_id, query in zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), vectors, strict=True):
                score, base = _scores(query, slices, int(block["low"]))
                at = _best(score, len(ids), k + 1)  # the query's own row may be among them
                at = at[rows[at] != row]
                total = np.full(len(at), base, dtype=object)
                for power, bitmap in enumerate(score):
                    total += (bitmap[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(object) << power
                out += [(row, query_id, i, *_fitting(t)) for i, t in zip(ids[at].tolist(), total.tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, kinds, strict=True)})

    return run


def _fitting(score: int) -> tuple[int, bytes | None]:
    """A score as a long, and if it is too large for that, a key that sorts as the scores do."""
    if -LARGEST < score < LARGEST:
        return score, None
    return max(-LARGEST, min(score, LARGEST)), (score + (1 << 8 * KEY_BYTES - 1)).to_bytes(KEY_BYTES, "big")
