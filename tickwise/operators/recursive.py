"""The recursive exponential moving average, as sums weighted by powers.

``e[t] = a * close[t] + (1 - a) * e[t-1]``, seeded with the first close; a null
close outputs null and leaves ``e`` unchanged.

With ``b = 1 - a``, the average after the k-th close is ``b ** k`` times the sum of all
``a * close[i] / b ** i`` up to it. That is a running sum, which windows compute. The powers
would overflow on a long series, so closes are numbered through the series and cut into
blocks over which ``b`` falls to about 1e-100. A block's average needs its own sum and that
of the block before; older closes weigh less than the last digit of a double.

Rows are summed per symbol-month, as the clean series is laid out. Only the table of months
and blocks, a few rows for each month, is summed over a whole series.

The bounded form starts every symbol-month from a look-back of ``lookback``
earlier bars. The seed's influence decays as ``(1 - a) ** lookback`` -- below
1e-18 of the price range for 300 bars at ``a = 2/15`` -- so the error stays far
below the 4-decimal rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numbers import round_indicator
from tickwise.operators.indicators import PERIOD, smoothing
from tickwise.operators.series import COPY, MONTH, key_list, partition_by_month, with_lookback
from tickwise.session import materialize

DEFAULT_LOOKBACK = 300
SMALLEST_POWER = 1e-100


def block_length(b: float) -> int:
    """How many closes it takes for the powers of ``b`` to fall to ``SMALLEST_POWER``."""
    return max(math.floor(math.log(SMALLEST_POWER) / math.log(b)), 1) if b > 0 else 1


def _number_closes(bars: DataFrame, series: list[str], time: str, usable: Column) -> DataFrame:
    """Add ``_k``: how many usable closes of the series come before the row's own."""
    counts = bars.groupBy(*series, MONTH).agg(F.count_if(usable).alias("_closes"))
    earlier = Window.partitionBy(*series).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*series, MONTH, F.coalesce(F.sum("_closes").over(earlier), F.lit(0)).alias("_start"))
    so_far = Window.partitionBy(*series, MONTH).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return bars.join(starts.hint("merge"), [*series, MONTH]).withColumn("_k", F.col("_start") + F.count_if(usable).over(so_far) - 1).drop("_start")


def _averaged(bars: DataFrame, series: list[str], time: str, a: float, name: str) -> DataFrame:
    """Add the recursive average of each series as ``name``; ``bars`` are laid out by ``(series, month)``.

    They are read three times (counts, sums of blocks, rows), so they are stored first.
    """
    bars = materialize(bars)
    b, length = 1 - a, block_length(1 - a)
    usable = F.col("close").isNotNull() & ~F.isnan("close")
    place = F.col("_k") % length
    share = F.when(F.col("_k") == 0, F.lit(1.0)).otherwise(F.lit(a))
    term = F.when(usable, share * F.col("close") * F.pow(F.lit(b), -place))
    rows = _number_closes(bars, series, time, usable).withColumns({"_block": F.floor(F.col("_k") / length), "_term": term})

    sums = rows.groupBy(*series, MONTH, "_block").agg(F.coalesce(F.sum("_term"), F.lit(0.0)).alias("_total"))
    same_block = Window.partitionBy(*series, "_block").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    block_before = Window.partitionBy(*series).orderBy("_block").rangeBetween(-1, -1)
    carried = F.coalesce(F.sum("_total").over(same_block), F.lit(0.0)) + b**length * F.coalesce(F.sum("_total").over(block_before), F.lit(0.0))
    sums = sums.select(*series, MONTH, "_block", carried.alias("_carried"))

    so_far = Window.partitionBy(*series, MONTH, "_block").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    average = F.when(usable, F.pow(F.lit(b), place) * (F.col("_carried") + F.col("_sum")))
    summed = rows.withColumn("_sum", F.sum("_term").over(so_far)).join(sums.hint("merge"), [*series, MONTH, "_block"])
    return summed.withColumn(name, average).drop("_k", "_block", "_term", "_sum", "_carried")


def ema_recursive(
    bars: DataFrame, key: str | list[str] = "symbol", time: str = "ts", n: int = PERIOD
) -> DataFrame:
    """Exact recursive EMA per key; adds ``ema_raw`` (unrounded) and ``ema`` (rounded).

    ``bars`` partitioned by ``(key, month)``, as the clean series is, are not shuffled again.
    """
    keys = key_list(key)
    laid = bars if MONTH in bars.columns else partition_by_month(bars, keys, time)
    return _averaged(laid, keys, time, smoothing(n), "ema_raw").withColumn("ema", round_indicator(F.col("ema_raw")))


def ema_recursive_bounded(
    bars: DataFrame,
    key: str | list[str] = "symbol",
    time: str = "ts",
    n: int = PERIOD,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Recursive EMA from a bounded look-back, computed per symbol-month in parallel.

    ``bars`` must be partitioned by ``(key, month)`` as the clean series is. Adds
    ``ema_approx`` (unrounded): each month is averaged from ``lookback`` earlier
    bars (or from the series start, which makes early rows exact).
    """
    laid = with_lookback(bars, lookback, key, time).withColumn("_own_month", F.col(MONTH))
    averaged = _averaged(laid, [*key_list(key), "_own_month"], time, smoothing(n), "ema_approx")
    return averaged.where(~F.col(COPY)).drop(COPY, "_own_month")
