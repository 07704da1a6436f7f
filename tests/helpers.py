"""Builders for small hand-made topic tables used across the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

T0 = datetime(2024, 1, 2, 9, 0)


def bar_value(ts: datetime, close, open_=None, volume=100, raw: str | None = None) -> bytes:
    if raw is not None:
        return raw.encode()
    body = {
        "timestamp": ts.strftime("%Y-%m-%d %H:%M:%S"),
        "open": close if open_ is None else open_,
        "high": close,
        "low": close,
        "close": close,
        "volume": volume,
    }
    return json.dumps(body).encode()


def messages(spark, rows):
    """rows: (symbol or None, value bytes, partition, offset, broker datetime)."""
    data = [
        (None if s is None else s.encode(), v, "bars.raw", p, o, b, 0) for s, v, p, o, b in rows
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def series_messages(spark, symbol: str, closes, partition: int = 0, start_offset: int = 0):
    """One in-order message per close, an hour apart, arriving a minute after each bar."""
    rows = []
    for i, c in enumerate(closes):
        ts = T0 + timedelta(hours=i)
        rows.append((symbol, bar_value(ts, c), partition, start_offset + i, ts + timedelta(minutes=61)))
    return messages(spark, rows)


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]
