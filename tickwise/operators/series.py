"""Laying out long ordered series so window work splits across tasks.

A window partitioned by symbol alone sends a symbol's whole history to one
task. Here the unit of work is one symbol-month instead: the clean series is
hash-partitioned by ``(symbol, UTC calendar month)`` once. Bar times have
whole seconds and are unique per symbol, so a symbol-month holds at most
2,678,400 bars however long the history or busy the symbol.

A window that looks back ``r`` rows needs, at the start of each month, the
``r`` rows before it -- which may lie in several earlier months when months
are thin. Those rows are found among the last ``r`` rows of each month (a
small set), placed by their exact series position (from per-month counts and
running totals) and copied into the months that need them, flagged ``_copy``.
Only the copies move; the bulk of the rows stays where it is, and the windows
run on the existing partitioning. Dropping the copies afterwards gives
exactly the values of one window over the whole series.

Joins with the rows of a series ask for a merge join. Spark guesses the size of a stored
series from the compressed files it came from, which is far too low, and would otherwise
send the whole series through the driver to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH = "_month"
POS = "_pos"
COPY = "_copy"


def key_list(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def month_of(time: str = "ts"):
    """The UTC calendar month of ``time``, as its first day."""
    return F.trunc(F.to_date(F.col(time)), "month")


def partition_by_month(df: DataFrame, key: str | list[str] = "symbol", time: str = "ts") -> DataFrame:
    """Hash-partition rows by ``(key, month of time)`` into the session's shuffle partition count."""
    keys = key_list(key)
    if MONTH not in df.columns:
        df = df.withColumn(MONTH, month_of(time))
    return df.repartition(shuffle_partitions(df), *keys, MONTH)


def month_starts(df: DataFrame, key: str | list[str] = "symbol") -> DataFrame:
    """Per (key, month): ``_n`` rows and ``_start``, the series position of the month's first row."""
    keys = key_list(key)
    counts = df.groupBy(*keys, MONTH).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def number_series(df: DataFrame, key: str | list[str] = "symbol", time: str = "ts") -> DataFrame:
    """Add ``_pos``: the 0-based rank of each row in its key's series by ``time`` (unique per key).

    ``df`` must carry the month column (see :func:`partition_by_month`).
    """
    keys = key_list(key)
    starts = month_starts(df, keys).select(*keys, MONTH, "_start")
    within = Window.partitionBy(*keys, MONTH).orderBy(time)
    # Numbered before the join, which then finds the rows sorted.
    return (
        df.withColumn(POS, F.row_number().over(within))
        .join(starts.hint("merge"), [*keys, MONTH])
        .withColumn(POS, F.col("_start") + F.col(POS) - 1)
        .drop("_start")
    )


def with_lookback(df: DataFrame, rows: int, key: str | list[str] = "symbol", time: str = "ts") -> DataFrame:
    """``df`` plus, for every (key, month), copies of the ``rows`` rows preceding the month.

    ``df`` must be partitioned by :func:`partition_by_month`. The result keeps
    that partitioning and has ``_copy``; windows over ``(key, _month)`` ordered
    by ``time`` that look back at most ``rows`` rows are then exact for the
    rows with ``_copy = false``.
    """
    keys = key_list(key)
    base = df.withColumn(COPY, F.lit(False))
    if rows <= 0:
        return base
    from_end = Window.partitionBy(*keys, MONTH).orderBy(F.col(time).desc())
    tails = df.withColumn("_back", F.row_number().over(from_end)).where(F.col("_back") <= rows)
    tails = tails.select(*keys, MONTH, F.struct(*df.columns, "_back").alias("_row"))
    # A month's last rows and their number meet by key, so neither is sent to every executor.
    counts = df.groupBy(*keys, MONTH).agg(F.count(F.lit(1)).alias("_n"))
    ends = counts.unionByName(tails, allowMissingColumns=True).repartition(shuffle_partitions(df), *keys)
    months = ends.groupBy(*keys, MONTH).agg(F.sum("_n").alias("_n"), F.collect_list("_row").alias("_rows"))
    in_order = Window.partitionBy(*keys).orderBy(MONTH)
    months = months.withColumn("_end", F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    month = F.struct(F.col(MONTH).alias("d"), (F.col("_end") - F.col("_n")).alias("s"))
    targets = months.select("_end", "_rows", F.collect_list(month).over(in_order.rowsBetween(1, rows)).alias("_next"))
    placed = (
        targets.withColumn("_t", F.explode("_next"))
        .where(F.col("_end") > F.col("_t.s") - rows)
        .select("_t", "_end", F.inline("_rows"))
        .where(F.col("_end") - F.col("_back") >= F.col("_t.s") - rows)
    )
    copies = placed.select(
        *[F.col("_t.d").alias(MONTH) if c == MONTH else F.col(c) for c in df.columns],
        F.lit(True).alias(COPY),
    ).repartition(shuffle_partitions(df), *keys, MONTH)
    return base.unionByName(copies)
