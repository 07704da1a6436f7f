"""From raw bar messages to the clean per-symbol bar series.

A bar message is ``key`` (UTF-8 symbol) and ``value`` (JSON bar) plus broker
metadata. The archive of a topic may hold the same ``(partition, offset)``
twice; such rows are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.messages import (
    BAR_VALUE_SCHEMA,
    PRICE_FIELDS,
    encode_bar_value,
    encode_key,
    utf8,
    with_parsed,
)
from tickwise.functions.numbers import is_finite
from tickwise.functions.times import parse_bar_time
from tickwise.operators.series import MONTH, key_list, partition_by_month

MESSAGE_ID = ["partition", "offset"]
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]

REJECT_REASONS = ["null_key", "corrupt", "bad_time", "non_finite"]


def decode_bars(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each message into symbol, time text, parsed time and six typed fields.

    Row-for-row with the input; use :func:`distinct_messages` first to count
    archive copies once. ``keep`` names input columns to carry along.
    """
    rows = messages.select(
        "partition",
        "offset",
        utf8(F.col("key")).alias("symbol"),
        F.col("timestamp").alias("broker_ts"),
        *dict.fromkeys(("value", *keep)),
    )
    return with_parsed(rows, "value", BAR_VALUE_SCHEMA).select(
        "partition",
        "offset",
        "symbol",
        F.col("_v.timestamp").alias("timestamp_text"),
        parse_bar_time(F.col("_v.timestamp")).alias("ts"),
        *[F.col(f"_v.{f}").alias(f) for f in PRICE_FIELDS],
        F.col("_v.volume").alias("volume"),
        F.col("_v.corrupt").alias("corrupt"),
        "broker_ts",
        *keep,
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; copies in the archive are identical."""
    return df.dropDuplicates(MESSAGE_ID)


def _non_finite(c: Column) -> Column:
    return F.coalesce(~is_finite(c), F.lit(False))


def rejection_reason() -> Column:
    """The first rule a decoded bar breaks, or null when it is accepted.

    A null price or a missing volume is accepted: the bar keeps its slot in the
    series and the indicators treat the value as missing.
    """
    non_finite = _non_finite(F.col(PRICE_FIELDS[0]))
    for f in PRICE_FIELDS[1:]:
        non_finite = non_finite | _non_finite(F.col(f))
    return (
        F.when(F.col("symbol").isNull(), F.lit("null_key"))
        .when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(non_finite, F.lit("non_finite"))
    )


def with_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", rejection_reason())


def accepted_bars(messages: DataFrame) -> DataFrame:
    """Decoded messages that pass every check (copies not yet removed)."""
    return with_reason(decode_bars(messages)).where(F.col("reason").isNull()).drop("reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with their reason and raw value, for a quarantine sink."""
    decoded = with_reason(decode_bars(messages, keep=("value",)))
    return decoded.where(F.col("reason").isNotNull())


def clean_series(accepted: DataFrame, key: str | list[str] = "symbol", time: str = "ts") -> DataFrame:
    """Accepted bars with one row per ``(key, time)``, the last to arrive.

    Rows are hash-partitioned once by ``(key, UTC month)`` rather than by key alone, so one very busy
    symbol is spread over as many tasks as it has months; a month of one symbol holds at most one bar
    per second. Copies and resends of a bar meet there, and the month column stays on the rows, so later
    steps reuse this partitioning instead of shuffling again.
    """
    keys = key_list(key)
    # Fixed-width columns keep the aggregation hash-based; text payloads such
    # as the raw time text are not carried.
    carried = [
        f.name for f in accepted.schema.fields
        if f.name not in (*keys, time, "offset") and not isinstance(f.dataType, (T.StringType, T.BinaryType))
    ]
    rows = partition_by_month(accepted, keys, time)
    return rows.groupBy(*keys, MONTH, time).agg(
        F.max("offset").alias("offset"),
        *[F.max_by(c, "offset").alias(c) for c in carried],
    )


def clean_bars(messages: DataFrame) -> DataFrame:
    """The series every batch indicator job reads: accepted, de-duplicated bars."""
    return clean_series(accepted_bars(messages))


def encode_bars(bars: DataFrame) -> DataFrame:
    """Bars as keyed six-field JSON messages."""
    return bars.select(
        "symbol", "ts", encode_key(F.col("symbol")).alias("key"), encode_bar_value().alias("value")
    )


def candlestick_series(bars: DataFrame) -> DataFrame:
    """Chart candles: epoch milliseconds, then open, close, low, high, and the direction."""
    return bars.select(
        "symbol",
        F.unix_millis(F.col("ts")).alias("epoch_ms"),
        "open",
        "close",
        "low",
        "high",
        F.signum(F.col("close") - F.col("open")).cast("int").alias("direction"),
    )
