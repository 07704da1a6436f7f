"""The buy / sell / hold rule and the printed alert line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.times import format_bar_time

OVERSOLD = 30
OVERBOUGHT = 70
UNKNOWN_SIGNAL = "Unknown Signal"


def signal_label(
    close: Column, ema: Column, rsi: Column, oversold: float = OVERSOLD, overbought: float = OVERBOUGHT
) -> Column:
    """``buy`` when oversold and below the EMA, ``sell`` when overbought and above it.

    Comparisons are strict; any null comparison falls through to ``hold``.
    """
    return (
        F.when((rsi < oversold) & (close < ema), F.lit("buy"))
        .when((rsi > overbought) & (close > ema), F.lit("sell"))
        .otherwise(F.lit("hold"))
    )


def alert_line(received_at: Column, label: Column) -> Column:
    """``[yyyy-MM-dd HH:mm:ss] Signal: <label>``, with a fallback for a missing label."""
    return F.concat(
        F.lit("["),
        format_bar_time(received_at),
        F.lit("] Signal: "),
        F.coalesce(label, F.lit(UNKNOWN_SIGNAL)),
    )
