"""Rolling indicators per symbol: moving average, two-point EMA and RSI.

Definitions, with ``n`` rows per frame (default 14) and ``a = 2 / (n + 1)``:

* frame: the bar and up to ``n - 1`` bars before it, counted in rows, not
  time; a bar with a null close still takes its slot;
* ``prev_close``: the close of the bar just before (null on the first bar);
* ``moving_average``: mean of the non-null closes in the frame;
* ``ema``: ``a * close + (1 - a) * prev_close``, or the close when there is no
  previous close -- a blend of two closes, not a recursive average;
* ``change = close - prev_close``; ``gain`` and ``loss`` are its positive and
  negative parts, both 0 when the change is null;
* ``rsi``: 100 when the frame's mean loss is 0, else
  ``100 - 100 / (1 + mean_gain / mean_loss)`` -- simple means, not Wilder's.

The three published values are computed in double precision and rounded
half-up to 4 decimals. All windows share one partitioning and one ordering,
so the plan holds one shuffle and one sort for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numbers import round_indicator
from tickwise.functions.signals import signal_label
from tickwise.operators.series import COPY, MONTH, key_list, with_lookback

PERIOD = 14


def smoothing(n: int = PERIOD) -> float:
    return 2 / (n + 1)


def add_indicator_columns(
    df: DataFrame,
    partition: list[str],
    time: str = "ts",
    n: int = PERIOD,
) -> DataFrame:
    """Add every indicator column over windows partitioned by ``partition``.

    Adds ``prev_close, change, gain, loss, avg_gain, avg_loss, rs`` (unrounded)
    and ``moving_average, ema, rsi`` (rounded). Unused columns are pruned by the
    optimizer, so callers select only what they publish.
    """
    a = smoothing(n)
    w = Window.partitionBy(*partition).orderBy(time)
    frame = w.rowsBetween(-(n - 1), 0)
    close = F.col("close")
    prev = F.col("prev_close")
    change = F.col("change")
    avg_loss = F.col("avg_loss")
    # Grouped by dependency level; each call is analysed once.
    out = df.withColumn("prev_close", F.lag("close").over(w))
    out = out.withColumn("change", close - prev)
    out = out.withColumns(
        {
            "gain": F.when(change > 0, change).otherwise(F.lit(0.0)),
            "loss": F.when(change < 0, -change).otherwise(F.lit(0.0)),
            "ema": round_indicator(F.when(prev.isNotNull(), a * close + (1 - a) * prev).otherwise(close)),
        }
    )
    out = out.withColumns(
        {
            "avg_gain": F.avg("gain").over(frame),
            "avg_loss": F.avg("loss").over(frame),
            "moving_average": round_indicator(F.avg("close").over(frame)),
        }
    )
    return out.withColumns(
        {
            "rs": F.try_divide(F.col("avg_gain"), avg_loss),
            "rsi": round_indicator(
                F.when(avg_loss == 0, F.lit(100.0)).otherwise(
                    F.lit(100) - F.lit(100) / (F.lit(1) + F.try_divide(F.col("avg_gain"), avg_loss))
                )
            ),
        }
    )


def indicators_over_series(
    bars: DataFrame,
    key: str | list[str] = "symbol",
    time: str = "ts",
    n: int = PERIOD,
    lead_rows: int = 0,
) -> DataFrame:
    """Every bar with its indicator columns, computed per symbol-month with look-back copies.

    ``bars`` must be partitioned by ``(key, month)`` as the clean series is, and
    ``time`` unique per key. The result has one row per input bar. With
    ``lead_rows > 0`` the rows are returned before the copies are dropped, with
    ``lead_rows`` extra rows of exact look-back, so a caller can apply a
    further window (such as the previous row's signal) over ``(key, _month)``
    and drop ``_copy`` rows itself.
    """
    keys = key_list(key)
    laid = with_lookback(bars, n + lead_rows, keys, time)
    enriched = add_indicator_columns(laid, [*keys, MONTH], time, n)
    if lead_rows:
        return enriched
    return enriched.where(~F.col(COPY)).drop(COPY)


def with_signal(df: DataFrame) -> DataFrame:
    """Label each row from its close and its rounded EMA and RSI."""
    return df.withColumn("signal", signal_label(F.col("close"), F.col("ema"), F.col("rsi")))
