"""Encoders decode back to their inputs on the stored sf0.001 tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tickwise.operators import bars as bar_ops
from tickwise.plans import bars, quotes


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def as_messages(df):
    return df.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def test_encoded_bars_decode_to_clean_bars(spark, tables):
    encoded = bars.encode_bars(spark, tables)
    decoded = bar_ops.decode_bars(as_messages(encoded))
    cols = ["symbol", "ts", "open", "high", "low", "close", "volume"]
    assert decoded.where(F.col("corrupt")).count() == 0
    assert sorted(map(tuple, decoded.select(*cols).collect())) == sorted(
        map(tuple, bars.clean_bars(spark, tables).select(*cols).collect())
    )


def test_published_bar_topic_decodes_to_archive_bars(spark, tables):
    published = quotes.publish_bar_topic(spark, tables)
    decoded = bar_ops.decode_bars(as_messages(published.select("key", "value")))
    cols = ["symbol", "ts", "open", "high", "low", "close", "volume"]
    expected = quotes.archive_bars(spark, tables).where(F.col("interval") == "60min").select(*cols)
    assert sorted(map(tuple, decoded.select(*cols).collect())) == sorted(map(tuple, expected.collect()))
    seqs = published.groupBy("symbol").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("*").alias("n"))
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in seqs.collect())
