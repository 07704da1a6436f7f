"""Arrival-order lateness and the batch form of the continuous indicator stream.

A live analyzer sees each symbol's bars in topic order (by offset). A bar is
late when an earlier-offset accepted bar of the same symbol already had the
same or a later bar time: resends, corrections of processed bars and bars that
arrive hours behind all fall here. Late bars leave the series alone; the rest,
in offset order, have strictly increasing times and form the series on which
the indicators run.

Copies of one message are dropped with a map-side aggregation first. The
running maximum of earlier bar times is computed in two levels so a busy
symbol does not collapse into one task: per block of ``block_offsets`` offsets
(a symbol's offsets rise within its one topic partition), then a running
maximum over the small table of block maxima, joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import MESSAGE_ID, accepted_bars
from tickwise.operators.indicators import PERIOD, indicators_over_series
from tickwise.operators.recursive import ema_recursive
from tickwise.operators.series import number_series, partition_by_month

BLOCK_OFFSETS = 1_000_000
BLOCK = "_block"

CONTINUOUS_COLUMNS = [
    "partition",
    "offset",
    "symbol",
    "ts",
    "close",
    "moving_average",
    "ema",
    "rsi",
    "late",
]


def flag_late(
    accepted: DataFrame,
    key: str = "symbol",
    order: str = "offset",
    time: str = "ts",
    block_offsets: int = BLOCK_OFFSETS,
) -> DataFrame:
    """Distinct accepted messages with ``prior_max`` (greatest earlier bar time of
    the key, null for its first message) and ``late``."""
    # Copies of one message collapse on the map side before the shuffle.
    distinct = (
        accepted.dropDuplicates(MESSAGE_ID)
        .withColumn(BLOCK, F.floor(F.col(order) / block_offsets))
        .repartition(key, BLOCK)
    )
    block_max = distinct.groupBy(key, BLOCK).agg(F.max(time).alias("_bmax"))
    earlier_blocks = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(key, BLOCK, F.max("_bmax").over(earlier_blocks).alias("_before"))
    earlier_rows = Window.partitionBy(key, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        distinct.join(prefix.hint("merge"), [key, BLOCK])
        .withColumn("prior_max", F.greatest(F.col("_before"), F.max(time).over(earlier_rows)))
        .withColumn("late", F.coalesce(F.col(time) <= F.col("prior_max"), F.lit(False)))
        .drop("_before", BLOCK)
    )


def late_flags(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Distinct accepted bar messages with their ``late`` flag and ``prior_max``,
    partitioned by symbol-month for the indicator windows."""
    return partition_by_month(flag_late(accepted_bars(messages), block_offsets=block_offsets))


def continuous_batch(
    flagged: DataFrame,
    n: int = PERIOD,
    ema: str = "two_point",
) -> DataFrame:
    """What the continuous indicator stream emits over a whole topic, in batch.

    Takes the output of :func:`late_flags`. One row per distinct accepted
    message: late rows carry null indicators; the others carry indicators over
    the symbol's non-late series and ``_pos``, their 0-based place in it.
    ``ema`` is ``"two_point"`` or ``"recursive"``.
    """
    series = number_series(flagged.where(~F.col("late")))
    enriched = indicators_over_series(series, n=n)
    if ema == "recursive":
        enriched = ema_recursive(enriched.drop("ema"), n=n)
    elif ema != "two_point":
        raise ValueError(f"unknown ema kind {ema!r}")
    keep = [*CONTINUOUS_COLUMNS, "broker_ts", "prior_max", "_pos"]
    late_rows = flagged.where(F.col("late")).select(
        *[
            F.lit(None).cast("double").alias(c) if c in ("moving_average", "ema", "rsi")
            else F.lit(None).cast("bigint").alias(c) if c == "_pos"
            else F.col(c)
            for c in keep
        ]
    )
    return enriched.select(*keep).unionByName(late_rows)
