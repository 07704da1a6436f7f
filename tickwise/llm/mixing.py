"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.texts import cut_lineage, session_for_text, stored, text_of, word_count

BUCKETS = 4096
SHARES = 32
USUAL_WORDS = 256
SPREAD = 16


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """The words that each source gives to the mix: ``source_key, source_size, target``.

    Sources in code point order, null last, take ``weights`` in turn and share the words
    of all sources by weight. A source gives at most ``max_copies`` times its size; what is
    above is shared by weight among the others. Sorted by the share at which a source
    is full, the common share rises while full sources are taken out and falls after,
    so its maximum is the level at which nobody is above. The table of sources is
    small: its windows run in one task, which reads one row for each source.
    """
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
    weighed = weighed.withColumn("most", F.col("source_size") * max_copies)
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("most") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    shared = weighed.withColumn("share", words_left / weight_left)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("share").over(everything))
    return shared.select("source_key", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 17,
    priority: str | None = None,
) -> DataFrame:
    """How often the mix takes each row of ``docs``: all its columns plus the following.

    ``size`` is the row's number of words, ``source_size`` and ``target`` belong to its source
    (see ``source_targets``), ``copies`` is how often the row is taken and ``taken`` the words
    that gives. Earlier columns of these names are replaced; any other name may be in use.

    Each row first gets the whole copies that its source's target allows for all its
    rows. The remainder is an order sample: rows are taken by ascending ``odds(u) / odds(p)``
    until their words reach the rest of the target, to the nearest row. u is a random number, a
    hash of id and text, so reruns agree. The inclusion odds of a row are those of its source times
    its own preference; the source's are the same for all its rows, so they change no order and are
    left out. The preference is the column ``priority`` (1 if null), or without one the row's words
    divided by ``USUAL_WORDS``, so that longer texts are likelier. It counts within 1 to ``SPREAD`` either way.

    Null and empty texts have size 0: they get the copies but add nothing. Null sources form one
    source. Repeated rows share one random number and are taken alike. An empty table stays empty.

    No source is gathered in one task. Words are summed over ``BUCKETS`` ranges of the order; only the range
    in which a source's rest ends is sorted, to find the last row taken. Each row is then compared with that,
    in a join that spreads every source over ``SHARES`` keys.
    """
    session_for_text(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    size = word_count(text_of("text"))
    key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(2**53))
    wish = F.col(priority).cast("double") if priority else F.lit(None).cast("double")
    kept = [F.col(c).alias(f"own {i}") for i, c in enumerate(own)]  # out of the way of the names below
    rows = docs.select(*kept, key.alias("source_key"), size.alias("size"), draw.alias("draw"), wish.alias("wish"))
    rows = rows.withColumn("liked", F.coalesce("wish", F.lit(1.0)) if priority else F.col("size") / USUAL_WORDS)
    odds = F.col("draw") / (1 - F.col("draw")) / F.greatest(F.least("liked", F.lit(float(SPREAD))), F.lit(1 / SPREAD))
    rows = rows.withColumn("rank", odds / (1 + odds)).withColumn("bucket", F.floor(F.col("rank") * BUCKETS))
    rows = rows.withColumn("share", F.floor(F.col("draw") * 2**20) % SHARES).drop("draw", "wish", "liked")

    places = stored(rows.select("source_key", "share", "bucket", "rank", "size"), "mix")  # texts are read twice: here and for the result
    buckets = cut_lineage(places.groupBy("source_key", "bucket").agg(F.sum("size").alias("size")))
    sources = source_targets(buckets, weights, max_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    in_order = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = buckets.withColumn("until", F.sum("size").over(in_order)).join(sources, "source_key").where("until >= rest")
    first = F.min(F.struct("bucket", (F.col("until") - F.col("size")).alias("before"))).alias("end")
    ends = ends.groupBy("source_key").agg(first).select("source_key", "end.*")
    sources = cut_lineage(sources.join(ends, "source_key", "left").withColumnRenamed("bucket", "last_bucket"))

    def with_source(some: DataFrame, facts: DataFrame) -> DataFrame:
        shares = F.explode(F.array(*(F.lit(i).cast("long") for i in range(SHARES))))
        return some.join(facts.withColumn("share", shares), ["source_key", "share"])

    within = Window.partitionBy("source_key").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    near_end = with_source(places, sources.select("source_key", "last_bucket", "before", "rest")).where("bucket = last_bucket")
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    last = near_end.withColumn("middle", middle).where("middle < rest").groupBy("source_key").agg(F.max("rank").alias("last_rank"))
    sources = cut_lineage(sources.join(last, "source_key", "left"))

    # Without a row taken from the last range, the rest ends where that range begins.
    sampled = (F.col("bucket") < F.col("last_bucket")) | F.coalesce((F.col("bucket") == F.col("last_bucket")) & (F.col("rank") <= F.col("last_rank")), F.lit(False))
    copies = F.col("whole") + F.coalesce(sampled & (F.col("rest") > 0), F.lit(False)).cast("int")
    facts = sources.select("source_key", "source_size", "target", "whole", "rest", "last_bucket", "last_rank")
    return (
        with_source(rows, facts)
        .withColumn("copies", copies)
        .select(*[F.col(f"own {i}").alias(c) for i, c in enumerate(own)], "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
