"""Near-duplicate groups of documents by a chosen-path set similarity join.

1. Every text becomes its set of word shingles and a sketch of ``POSITIONS`` minimum
   hashes. Texts with equal sets form one class; the search runs over classes.
2. Each of ``trees`` independent trees branches the classes: a node selects some
   (position, minimum) tokens at random, and every class holding a selected token
   moves to that token's child. A class gets ``1 / threshold`` children on average, so
   similar classes keep meeting while others part. Small nodes are compared
   exhaustively by sketch; large nodes branch again, or count as one group when their
   members are alike.
3. Sketches only propose groups. Inside each, the full shingle sets are compared.
   A group too large for one task is worked off by pivots, see ``_shrink`` and ``_apart``.

Recall: two sets at the threshold share a leaf of one tree with probability 0.64, 0.47
and 0.38 after one, two and three branchings, so 20 trees miss them with probability
2e-9, 3e-6 and 8e-5. Sketches of linked sets fall below ``ALIKE`` with probability 1e-6.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.shingles import mix, shingle_sets
from tickwise.llm.texts import content_key, cut_lineage, session_for_text, stored

POSITIONS = 64
ALIKE = 31
LEAF = 1024
GROUP_ROWS, GROUP_SHINGLES = 1024, 1_000_000
DEPTH = 12

_SEEDS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.75, trees: int = 20) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept, first, own``.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``. ``component_id`` is the smallest id reachable over
    links, and ``kept`` tells whether that is the document's own.

    Null, empty and blank texts have no shingles and no link: each is its own
    component. Repeated rows share a component, whatever their ids. Rows with a null
    id take part; their id is never the smallest, and they are not kept unless
    the whole component has none. ``first`` marks one row of each component, even where
    rows share the smallest id; ``own`` is the ``content_key`` of id and text. Other columns
    are ignored.
    """
    percent = round(100 * threshold)
    session_for_text(docs.sparkSession)
    sets = stored(
        docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
            _sketches, "row long, doc_id long, text string, n_shingles long, digest binary, sketch binary"
        ),
        "shingle-sets",
    )
    found = sets.where("n_shingles > 0")
    classes = found.groupBy("digest").agg(F.min("row").alias("class"))
    members = cut_lineage(found.select("row", "doc_id", "digest").join(classes, "digest").select("row", "doc_id", "class"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    kinds = members.groupBy("class").agg(F.min(order).alias("least"))
    distinct = kinds.select("class").join(sets.select(F.col("row").alias("class"), "sketch", "n_shingles", "text"), "class")

    groups = components(_candidates(cut_lineage(distinct.select("class", "sketch")), threshold, trees))
    links = _confirmed(groups.select(F.col("node").alias("class"), F.col("root").alias("grp")), distinct, percent)
    roots = components(links).select(F.col("node").alias("class"), "root")

    placed = cut_lineage(kinds.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class")))
    least = placed.groupBy("root").agg(F.min("least").alias("least"))
    named = members.join(placed.select("class", "root"), "class").join(least, "root")
    named = named.select("row", F.col("least.doc_id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("first"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sets.select("row", "doc_id", "n_shingles", content_key("doc_id", "text").alias("own"))
        .join(named, "row", "left")
        .withColumn("component_id", component)
        .select(
            "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            F.coalesce("first", F.lit(True)).alias("first"), "own",
        )
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    Texts without words are kept, except repeated rows of the same id and text.
    """
    first = near_duplicate_groups(docs, threshold).where("first").select(F.col("own").alias("own key")).distinct()
    keyed = docs.withColumn("own key", content_key(F.col("doc_id").cast("long"), "text"))
    return keyed.join(first, "own key", "left_semi").dropDuplicates(["own key"]).select(*docs.columns)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("doc_id"),
                batch.column("text"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([_sketch(s) for s in sets], pa.binary()),
            ],
            ["row", "doc_id", "text", "n_shingles", "digest", "sketch"],
        )


def _sketch(shingles: np.ndarray) -> bytes:
    if not len(shingles):
        return b""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (_SEEDS[:, None] * shingles[None, at : at + 2048]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).tobytes()


# --- candidate groups ---------------------------------------------------------------


def _candidates(sketches: DataFrame, threshold: float, trees: int) -> DataFrame:
    """Edges ``a, b`` whose components hold every pair of classes that may be linked."""
    edges = None
    rows = sketches.select("class", "sketch", F.lit(None).cast("long").alias("node"))
    roots = tuple(mix(np.arange(1, trees + 1, dtype=np.uint64)).view(np.int64).tolist())
    for depth in range(1, DEPTH + 1):
        children = rows.mapInArrow(_branch(threshold, roots), "node long, class long, brief binary")
        # Spark may split a busy partition only between tasks, so nodes are dealt by hash and read as a stream.
        leaves = children.repartition("node").sortWithinPartitions("node")
        seen = cut_lineage(leaves.mapInArrow(_leaves(depth == DEPTH), "node long, a long, b long"))
        new = seen.where("node is null").select("a", "b")
        edges = new if edges is None else edges.union(new)
        large = seen.where("node is not null").select("node", F.col("a").alias("class"))
        if large.isEmpty():
            break
        rows = large.join(sketches, "class").select("class", "sketch", "node")
    return edges


def _branch(threshold: float, roots: tuple[int, ...]):
    """Send each class to the children that its node selects for it."""
    most = np.uint64(2**64 / (threshold * POSITIONS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, POSITIONS)
            ids = np.array(batch.column("class").to_pylist(), dtype=np.int64)
            brief = [bytes(x) for x in (sketch & 255).astype(np.uint8)]
            tokens = mix((sketch.astype(np.uint64) << np.uint64(8)) + np.arange(POSITIONS, dtype=np.uint64))
            own = batch.column("node")
            starts = [np.array([r], dtype=np.int64) for r in roots] if own.null_count else [np.array(own.to_pylist(), dtype=np.int64)]
            for node in starts:
                drawn = mix(tokens ^ node.view(np.uint64)[:, None])
                row, position = np.nonzero(drawn < most)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(mix(drawn[row, position]).view(np.int64)),
                        pa.array(ids[row]),
                        pa.array([brief[i] for i in row], pa.binary()),
                    ],
                    ["node", "class", "brief"],
                )

    return run


def _leaves(last: bool):
    """Compare the small nodes of a partition sorted by node, and name the large ones.

    Gives rows ``(null, a, b)`` for candidate edges and ``(node, class, null)`` for members of
    nodes that have to branch again. Of a large node only the first ``LEAF`` members
    are held in memory: if those are alike, or at the ``last`` depth, all members are
    proposed as one group; comparing full sets later puts that right.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, brief = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, POSITIONS), np.uint8)
        large: tuple[int, int | None] | None = None  # the node, and the class that its members join
        for batch in batches:
            node = np.concatenate((node, np.array(batch.column("node"), dtype=np.int64)))
            ids = np.concatenate((ids, np.array(batch.column("class"), dtype=np.int64)))
            new = np.frombuffer(b"".join(batch.column("brief").to_pylist()), np.uint8).reshape(-1, POSITIONS)
            brief = np.concatenate((brief, new))
            while len(node):
                if large and node[0] == large[0]:
                    n = int(np.searchsorted(node, node[0], "right"))
                    yield _members(node[:n], ids[:n], large[1])
                elif (n := int(np.searchsorted(node, node[0], "right"))) > LEAF:
                    alike = (brief[:LEAF, None] == brief[None, : LEAF : LEAF // 16]).sum(axis=2).mean() >= ALIKE
                    large = (int(node[0]), int(ids[0]) if alike or last else None)
                    continue
                else:
                    n = int(np.searchsorted(node, node[-1]))  # the last node may go on in the next batch
                    if not n:
                        break
                    sizes = np.diff(np.flatnonzero(np.concatenate(([True], node[1:n] != node[: n - 1], [True]))))
                    big = np.flatnonzero(sizes > LEAF)
                    n = int(sizes[: big[0]].sum()) if len(big) else n
                    yield _compared(node[:n], ids[:n], brief[:n])
                node, ids, brief = node[n:], ids[n:], brief[n:]
        if len(node):
            yield _compared(node, ids, brief)

    return run


def _rows(node, a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (node, a, b)], ["node", "a", "b"])


def _members(node: np.ndarray, ids: np.ndarray, joins: int | None) -> pa.RecordBatch:
    nothing = [None] * len(ids)
    return _rows(node, ids, nothing) if joins is None else _rows(nothing, ids, np.full(len(ids), joins))


def _compared(node: np.ndarray, ids: np.ndarray, brief: np.ndarray) -> pa.RecordBatch:
    """Compare all pairs within each node; link each class to the first one of its part."""
    left, right, row, shift = [], [], np.arange(len(node)), 0
    while len(row):
        shift += 1
        row = row[row + shift < len(node)]
        row = row[node[row] == node[row + shift]]
        near = row[(brief[row] == brief[row + shift]).sum(axis=1) >= ALIKE]
        left.append(near)
        right.append(near + shift)
    a, b = np.concatenate(left or [row]), np.concatenate(right or [row])
    part = np.arange(len(node))
    while np.any(part[a] != part[b]):
        least = np.minimum(part[a], part[b])
        np.minimum.at(part, a, least)
        np.minimum.at(part, b, least)
    moved = np.flatnonzero(part != np.arange(len(node)))
    return _rows([None] * len(moved), ids[moved], ids[part[moved]])


# --- confirmation on full sets --------------------------------------------------------


def _confirmed(groups: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` between classes whose full sets are similar enough.

    The edges connect exactly what all such pairs within a group connect.
    """
    rows = stored(groups.join(distinct.drop("sketch"), "class"), "candidate-texts")
    rest = rows.select("grp", "class", "n_shingles", F.lit(True).alias("apart"))
    links = None
    for last in (False, True):
        sizes = rest.groupBy("grp").agg(F.count("*").alias("n"), F.count_if("apart").alias("open"), F.sum("n_shingles").alias("words"))
        parts = F.ceil(F.greatest(F.col("n") / GROUP_ROWS, F.col("words") / GROUP_SHINGLES))
        sizes = cut_lineage(rest.join(sizes.where("open > 0").withColumn("parts", parts), "grp"))
        small = sizes.where("parts <= 1").select("class").join(rows, "class").select("grp", "class", "text")
        new = small.repartition("grp").sortWithinPartitions("grp").mapInArrow(_linked(percent), "a long, b long")
        links = new if links is None else links.union(new)
        large = sizes.where("parts > 1")
        if large.isEmpty():
            break
        new, rest = _shrink(large, rows, percent, last)
        links = links.union(new)
        rest = rest if last else _apart(rest, components(new))
    return links


def _apart(rest: DataFrame, joined: DataFrame) -> DataFrame:
    """Mark who is not yet linked to the largest part of its group; the others need no more links among them."""
    placed = rest.drop("apart").join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    largest = placed.groupBy("grp", "root").agg(F.count("*").alias("n")).groupBy("grp").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    return cut_lineage(placed.join(largest, "grp").select("grp", "class", "n_shingles", (F.col("root") != F.col("main")).alias("apart")))


def _shrink(large: DataFrame, rows: DataFrame, percent: int, last: bool) -> tuple[DataFrame, DataFrame]:
    """Compare every member of the large groups with a few pivots; drop who is done.

    A pivot is done afterwards. So is a member linked with a pivot, if nothing
    outside the pivot's links can be linked with the member: Jaccard distance obeys
    the triangle inequality, so that holds if the nearest outsider is further from
    the pivot than the member's distance plus the largest distance of a link.
    Pivots come from members apart from the largest part that is linked already (see
    ``_apart``): few in the first turn, which links most of a group of near copies, and all
    in the last. Members and pivots meet in blocks that fit in a task.
    """
    among = F.lit(1) if last else F.col("parts") * 8
    drawn = F.col("apart") & (F.pmod(F.xxhash64(F.lit(1), "class"), among) == 0)
    blocks = F.ceil(F.col("parts") * F.col("open") / F.col("n")) if last else F.lit(1).cast("long")
    texts = rows.select("class", "text")

    def dealt(chosen: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), other_parts - 1)).alias(other)
        placed = chosen.select("grp", "class", F.pmod(F.xxhash64("class"), own_parts).alias(own), every).join(texts, "class")
        return placed.select(*(F.col(c).alias(c) for c in ("grp", "part", "block", "class", "text")))  # columns of its own, for the cogroup

    keys = ("grp", "part", "block")
    seen = cut_lineage(
        dealt(large, "part", F.col("parts"), "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(large.where(drawn), "block", blocks, "part", F.col("parts")).groupBy(*keys))
        .applyInPandas(_against(percent), "grp long, class long, pivot long, distance double")
    )
    linked = seen.where("class is not null")
    outside = seen.where("class is null").groupBy("grp", "pivot").agg(F.min("distance").alias("nearest"))
    reach = F.col("distance") + (1 - percent / 100) + 1e-9
    done = linked.join(outside, ["grp", "pivot"]).where((F.col("class") == F.col("pivot")) | (reach < F.col("nearest")))
    links = linked.where("class <> pivot").select(F.col("class").alias("a"), F.col("pivot").alias("b"))
    return links, large.select("grp", "class", "n_shingles", "apart").join(done.select("class").distinct(), "class", "left_anti")


def _overlaps(sets: list[np.ndarray], pivots: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pivot: sizes of its intersections and unions with all sets (none empty)."""
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    for pivot in pivots:
        at = np.minimum(np.searchsorted(values, pivot), len(values) - 1)
        mark = np.zeros(len(values), dtype=np.int64)
        mark[at[values[at] == pivot]] = 1
        both = np.add.reduceat(mark[place], starts)
        yield both, sizes + len(pivot) - both


def _against(percent: int):
    """Rows of the members linked with each pivot, and one of the nearest other member's distance."""

    def run(members: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        ids, out = members["class"].to_numpy(), []
        if len(members) and len(pivots):
            found = _overlaps(shingle_sets(members["text"].tolist()), shingle_sets(pivots["text"].tolist()))
            for pivot, (both, union) in zip(pivots["class"], found, strict=True):
                linked, distance = 100 * both >= percent * union, 1 - both / union
                out.append(pd.DataFrame({"class": pd.array(ids[linked], "Int64"), "pivot": pivot, "distance": distance[linked]}))
                out.append(pd.DataFrame({"class": pd.array([None], "Int64"), "pivot": pivot, "distance": distance[~linked].min(initial=2.0)}))
        rows = pd.concat(out or [pd.DataFrame(columns=["class", "pivot", "distance"])])
        grp = members["grp"].iloc[0] if len(members) else None
        return pd.DataFrame({"grp": grp, "class": rows["class"].astype("Int64"), "pivot": rows["pivot"].astype("Int64"), "distance": rows["distance"].astype("float64")})

    return run


def _linked(percent: int):
    """Exhaustive comparison of the groups of a partition sorted by group."""

    def links(ids: list[int], texts: list[str]) -> Iterator[tuple[int, int]]:
        sets = shingle_sets(texts)
        part = np.arange(len(ids))
        for i, (both, union) in enumerate(_overlaps(sets, sets)):
            for j in np.flatnonzero((100 * both >= percent * union) & (part != part[i])):
                if part[j] != part[i]:
                    part[part == part[j]] = part[i]
                    yield ids[i], ids[j]
            if not np.any(part != part[0]):
                return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, texts, found = None, [], [], []
        for batch in batches:
            for g, i, text in zip(*(batch.column(c).to_pylist() for c in ("grp", "class", "text")), strict=True):
                if g != group:
                    found += links(ids, texts) if ids else []
                    group, ids, texts = g, [], []
                ids.append(i)
                texts.append(text)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], pa.schema([("a", pa.int64()), ("b", pa.int64())]))
            found = []
        found = list(links(ids, texts)) if ids else []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run
