"""Stored signals that follow their bars: only what a changed bar reaches is computed again.

A signal depends on its own close and those of the ``PERIOD`` bars before it. So a bar that is
added, removed or given another close reaches the next ``PERIOD`` bars of its symbol, however many
months these lie in. Whole symbol-months are computed again, and what differs is kept as changes.

The stored table is a log of changes by ``version``. A reader takes the newest version of each
bar; applying changes appends them and rewrites nothing, so readers never see half of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.indicators import PERIOD, indicators_over_series, with_signal
from tickwise.operators.series import MONTH, month_of, partition_by_month
from tickwise.session import materialize

BAR = ["symbol", "ts"]
VALUES = ["close", "moving_average", "ema", "rsi", "signal"]
CHANGE_COLUMNS = [*BAR, "change", *VALUES, "old_close", "old_signal"]


def label_bars(bars: DataFrame) -> DataFrame:
    """The signals of a whole table of bars: ``symbol, ts`` and ``VALUES``."""
    laid = materialize(partition_by_month(bars.select(*BAR, "close")))
    return with_signal(indicators_over_series(laid)).select(*BAR, *VALUES)


def months_reached(bars: DataFrame, changed: DataFrame, reach: int = PERIOD) -> DataFrame:
    """The symbol-months that changed bars reach, and those needed to compute them.

    ``bars`` are the bars after the change and ``changed`` the symbol-months that hold a changed one.
    A month is ``reached`` if it changed or begins within ``reach`` bars after one that did. A month is
    ``needed`` if it is reached or holds one of the ``reach`` bars before a reached one.
    """
    counts = bars.groupBy("symbol", MONTH).agg(F.count(F.lit(1)).alias("_n"))
    months = counts.join(changed.select("symbol", MONTH, F.lit(True).alias("_changed")), ["symbol", MONTH], "full")
    in_order = Window.partitionBy("symbol").orderBy(MONTH)
    so_far, from_here = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(0, Window.unboundedFollowing)
    months = months.withColumn("_end", F.sum(F.coalesce("_n", F.lit(0))).over(so_far))
    months = months.withColumn("_start", F.col("_end") - F.coalesce("_n", F.lit(0)))
    last = F.max(F.when(F.col("_changed"), F.col("_end") + reach)).over(so_far)
    months = months.withColumn("reached", F.coalesce(last > F.col("_start"), F.lit(False)))
    first = F.min(F.when(F.col("reached"), F.col("_start") - reach)).over(from_here)
    needed = F.col("reached") | F.coalesce(first < F.col("_end"), F.lit(False))
    return months.select("symbol", MONTH, "reached", needed.alias("needed")).where("needed")


def signal_changes(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """What must change in ``stored`` signals so that they fit ``bars``: see ``CHANGE_COLUMNS``.

    Both hold the same symbols. ``change`` is added, removed or changed. The values are those after the
    change, null for a removed bar; ``old_close`` and ``old_signal`` are null for an added one.
    """
    stored = materialize(partition_by_month(stored.select(*BAR, *VALUES)))
    bars = materialize(partition_by_month(bars.select(*BAR, "close")))
    place = [*BAR, MONTH]
    both = stored.select(*place, F.struct("close").alias("was")).join(bars.select(*place, F.struct("close").alias("now")), place, "full")
    months = materialize(months_reached(bars, both.where("not (was <=> now)").select("symbol", MONTH).distinct()))

    series = bars.join(months.select("symbol", MONTH), ["symbol", MONTH], "left_semi")
    reached = months.where("reached").select("symbol", MONTH)
    fresh = label_bars(series).withColumn(MONTH, month_of()).join(reached, ["symbol", MONTH], "left_semi")
    old = stored.join(reached, ["symbol", MONTH], "left_semi")
    differing = (
        old.select(*BAR, F.struct(*VALUES).alias("was")).join(fresh.select(*BAR, F.struct(*VALUES).alias("now")), BAR, "full").where("not (was <=> now)")
    )
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return differing.select(
        *BAR, change.alias("change"), "now.*", F.col("was.close").alias("old_close"), F.col("was.signal").alias("old_signal")
    )


def append_version(rows: DataFrame, table: str, version: int) -> None:
    """Append signals, or changes of them, to the stored ``table``."""
    gone = F.col("change") == "removed" if "change" in rows.columns else F.lit(False)
    versioned = rows.select(*BAR, *VALUES, gone.alias("gone"), F.lit(version).alias("version"))
    versioned.write.mode("append").partitionBy("version").parquet(table)


def read_signals(spark, table: str) -> DataFrame:
    """The stored signals after all changes."""
    newest = F.max_by(F.struct(*VALUES, "gone"), "version").alias("_newest")
    return spark.read.parquet(table).groupBy(*BAR).agg(newest).where("not _newest.gone").select(*BAR, *[f"_newest.{c}" for c in VALUES])


def apply_changes(spark, table: str, bars: DataFrame) -> DataFrame:
    """Bring the stored signals of the symbols in ``bars`` up to date; returns the changes made.

    ``bars(symbol, ts, close)`` holds the whole series of each symbol that may have changed; a row with a null
    ``ts`` names a symbol that has no bar left. Other symbols stay as they are. A second run with the same
    bars finds no change and writes nothing.
    """
    symbols = bars.select("symbol").distinct()
    stored = read_signals(spark, table).join(symbols, "symbol", "left_semi")
    changes = materialize(signal_changes(stored, bars.where("ts is not null")))
    if not changes.isEmpty():
        latest = spark.read.parquet(table).agg(F.max("version")).first()[0]
        append_version(changes, table, (latest or 0) + 1)
    return changes.select(*CHANGE_COLUMNS)
