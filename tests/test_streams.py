"""Streams equal their batch definitions for any in-order split and across restarts."""

import time
import timeit
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickwise.operators.lateness import continuous_batch, late_flags
from tickwise.streaming import jobs
from tests.helpers import T0, bar_value, messages

COLUMNS = ["partition", "offset", "symbol", "ts", "close", "moving_average", "ema", "rsi", "late"]


def topic(spark):
    """Two symbols in two partitions with a resend, a correction, a late bar, a copy and a reject.

    Made up for the test, including one truncated JSON value.
    """
    rows = []
    closes = [100, 101, 103, 102, 98, 94, 90, 91, 89, 93, 99, 104, 110, 115, 121, 126, 125, 129]
    for i, c in enumerate(closes):
        ts = T0 + timedelta(hours=i)
        rows.append(("GOLD.XX", bar_value(ts, c), 0, i, ts + timedelta(minutes=61)))
    arrive = T0 + timedelta(hours=30)
    rows.append(("GOLD.XX", bar_value(T0 + timedelta(hours=4), 98), 0, 18, arrive))  # resend of row 5
    rows.append(("GOLD.XX", bar_value(T0 + timedelta(hours=6), 95), 0, 19, arrive))  # correction
    rows.append(("GOLD.XX", bar_value(T0 + timedelta(hours=40), 130), 0, 20, arrive))
    rows.append(("GOLD.XX", bar_value(T0 + timedelta(hours=35), 131), 0, 21, arrive))  # arrives late
    rows.append(("GOLD.XX", bar_value(T0 + timedelta(hours=40), 130), 0, 20, arrive))  # stored twice
    rows.append(("GOLD.XX", b'{"timestamp": "2024-01-05', 0, 22, arrive))
    for i, c in enumerate([10, None, 12, 11, 13]):
        ts = T0 + timedelta(hours=i)
        rows.append(("N.XX", bar_value(ts, c), 1, i, ts + timedelta(minutes=61)))
    return messages(spark, rows)


def split_into_files(df, folder, cuts):
    """Write in-order slices (by offset) as separate files, oldest first."""
    bounds = [-1, *cuts, 10**9]
    for lo, hi in zip(bounds, bounds[1:]):
        df.where((F.col("offset") > lo) & (F.col("offset") <= hi)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def run_stream(spark, folder, out, checkpoint, ema="two_point"):
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    q = jobs.start_file_sink(jobs.continuous_indicators(stream, ema=ema), out, checkpoint)
    q.awaitTermination()
    return spark.read.parquet(out).select(*COLUMNS)


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("ema", ["two_point", "recursive"])
def test_stream_equals_batch_for_split_input(spark, scratch, ema):
    msgs = topic(spark)
    split_into_files(msgs, f"{scratch}/topic", [3, 8, 19])
    streamed = run_stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ck", ema)
    batch = continuous_batch(late_flags(msgs), ema=ema)
    assert rows_of(streamed) == rows_of(batch)
    late = {(r.offset) for r in streamed.where(F.col("late") & (F.col("partition") == 0)).collect()}
    assert late == {18, 19, 21}


def test_symbols_that_share_a_group_keep_their_own_series(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SYMBOL_GROUPS", 1)
    msgs = topic(spark)
    split_into_files(msgs, f"{scratch}/topic", [2])
    streamed = run_stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ck", "recursive")
    assert rows_of(streamed) == rows_of(continuous_batch(late_flags(msgs), ema="recursive"))


def test_files_out_of_offset_order_lose_no_message(spark, scratch):
    """Odd offsets come first, then even ones, then some messages once more."""
    msgs, folder = topic(spark), f"{scratch}/topic"
    for part in (msgs.where("offset % 2 = 1"), msgs.where("offset % 2 = 0"), msgs.where("offset in (3, 4, 20)")):
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    run_stream(spark, folder, f"{scratch}/out", f"{scratch}/ck")
    rows = jobs.one_row_per_message(spark.read.parquet(f"{scratch}/out")).collect()
    want = {(r.partition, r.offset) for r in continuous_batch(late_flags(msgs)).collect()}
    assert sorted((r.partition, r.offset) for r in rows) == sorted(want)
    assert all(r.late and r.moving_average is None for r in rows if r.behind)
    assert {r.offset for r in rows if not r.behind and r.partition == 0} >= {1, 3, 5, 7, 20 + 1}


def test_files_out_of_order_within_the_wait_give_the_batch_result(spark, scratch):
    """Odd offsets come first, then even ones; a later message of another symbol lets all be handled."""
    msgs, folder = topic(spark), f"{scratch}/topic"
    closing = messages(spark, [("LAST.XX", bar_value(T0, 1), 2, 0, T0 + timedelta(days=30))])
    for part in (msgs.where("offset % 2 = 1"), msgs.where("offset % 2 = 0"), closing):
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
        stream = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        rows = jobs.continuous_indicators(stream, wait="10 days")
        jobs.start_file_sink(rows, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert rows_of(spark.read.parquet(f"{scratch}/out")) == rows_of(continuous_batch(late_flags(msgs)))


def test_stream_resumes_from_checkpoint(spark, scratch):
    msgs = topic(spark)
    folder = f"{scratch}/topic"
    msgs.where(F.col("offset") <= 8).coalesce(1).write.parquet(folder)
    run_stream(spark, folder, f"{scratch}/out", f"{scratch}/ck")
    time.sleep(0.05)
    msgs.where(F.col("offset") > 8).coalesce(1).write.mode("append").parquet(folder)
    resumed = run_stream(spark, folder, f"{scratch}/out", f"{scratch}/ck")
    assert rows_of(resumed) == rows_of(continuous_batch(late_flags(msgs)))


def test_archive_ingest_keeps_newest_fetch_across_batches(spark, scratch):
    import json
    from datetime import datetime

    def body(close):
        entry = {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": close, "5. volume": "10"}
        return json.dumps({"Time Series (60min)": {"2024-01-02 09:00:00": entry}})

    schema = ("request_id bigint, symbol string, month string, interval string, status int, body string, "
              "fetched_at timestamp")
    newer = spark.createDataFrame([(2, "Q.XX", "2024-01", "60min", 200, body("1.5"), datetime(2024, 2, 2))], schema)
    older = spark.createDataFrame([(1, "Q.XX", "2024-01", "60min", 200, body("1.2"), datetime(2024, 2, 1))], schema)
    folder = f"{scratch}/archive"
    newer.coalesce(1).write.parquet(folder)
    time.sleep(0.05)
    older.coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(newer.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    jobs.start_archive_ingest(stream, f"{scratch}/bars", f"{scratch}/ck").awaitTermination()
    rows = jobs.read_archive_bars(spark, f"{scratch}/bars").collect()
    assert [(r.request_id, r.close) for r in rows] == [(2, 1.5)]

    empty = json.dumps({"Time Series (60min)": {}})
    newest = spark.createDataFrame([(3, "Q.XX", "2024-01", "60min", 200, empty, datetime(2024, 2, 3))], schema)
    newest.coalesce(1).write.mode("append").parquet(folder)
    jobs.start_archive_ingest(stream, f"{scratch}/bars", f"{scratch}/ck").awaitTermination()
    assert jobs.read_archive_bars(spark, f"{scratch}/bars").isEmpty()  # the newest response has no bars


def test_batch_scoped_stream_equals_daily_batches(spark, scratch):
    from tickwise.operators import bars as bar_ops
    from tickwise.operators.indicators import indicators_over_series, with_signal

    msgs = topic(spark)
    folder = f"{scratch}/topic"
    days = sorted({r.d for r in msgs.select(F.to_date("timestamp").alias("d")).distinct().collect()})
    for d in days:
        msgs.where(F.to_date("timestamp") == F.lit(d)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    stream = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    jobs.start_batch_scoped(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = jobs.read_output(spark, f"{scratch}/out", "indicators").drop(jobs.EPOCH)
    accepted = bar_ops.accepted_bars(msgs).withColumn("batch_day", F.to_date("broker_ts"))
    series = bar_ops.clean_series(accepted, ["symbol", "batch_day"])
    want = with_signal(indicators_over_series(series, key=["symbol", "batch_day"]))
    cols = ["symbol", "batch_day", "ts", "close", "moving_average", "ema", "rsi", "signal"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_two_stage_chain_labels_every_analyzed_bar(spark, scratch):
    from tickwise.operators.indicators import with_signal

    msgs = topic(spark)
    folder = f"{scratch}/topic"
    split_into_files(msgs, folder, [8])
    stream = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    for q in jobs.start_two_stage(stream, spark, f"{scratch}/topics", f"{scratch}/ck"):
        q.awaitTermination()
    got = jobs.read_output(spark, f"{scratch}/topics", "signal_topic")
    want = with_signal(continuous_batch(late_flags(msgs)).where(~F.col("late")))
    assert sorted((r.offset, r.signal) for r in got.collect()) == sorted((r.offset, r.signal) for r in want.collect())


def test_two_level_lateness_matches_brute_force(spark):
    import random
    from datetime import timedelta

    from tests.helpers import T0, bar_value, messages

    rng = random.Random(41)
    times, rows = {}, []
    for symbol, partition in [("A.XX", 0), ("B.XX", 1)]:
        for offset in range(120):
            ts = T0 + timedelta(hours=rng.randrange(0, 60))
            times[(partition, offset)] = (symbol, ts)
            rows.append((symbol, bar_value(ts, 10.0), partition, offset, T0))
    rows += rows[:7]  # stored twice
    flagged = late_flags(messages(spark, rows), block_offsets=5)
    got = {(r.partition, r.offset): (r.late, r.prior_max) for r in flagged.collect()}
    assert len(got) == 240
    latest = {}
    for (partition, offset), (symbol, ts) in sorted(times.items()):
        prior = latest.get(symbol)
        assert got[(partition, offset)] == (prior is not None and ts <= prior, prior)
        latest[symbol] = ts if prior is None else max(prior, ts)


def test_copied_signals_reach_a_session_once_and_recipients_take_little_space(spark, scratch):
    """Signals and sessions are made up for the test."""
    signals = spark.range(800).select(
        F.lit(b"GOLD.XX").alias("key"), F.lit(b'{"signal": "buy"}').alias("value"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), (F.lit(T0) + F.make_dt_interval(secs=F.col("id"))).alias("timestamp"),
    )
    for _ in range(2):  # the second file, a micro-batch of its own, holds the same messages again
        signals.coalesce(1).write.mode("append").parquet(f"{scratch}/signals")
    sessions = spark.range(1001).select(
        F.xxhash64("id").alias("session_id"), F.xxhash64("id", "id").alias("subscriber_id"),
        F.lit(T0).alias("connected_at"), F.lit(None).cast("timestamp").alias("disconnected_at"),
    ).cache()
    stream = spark.readStream.schema(signals.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/signals")
    jobs.start_notifier(stream, sessions, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    sent = jobs.read_output(spark, f"{scratch}/out", "deliveries")
    assert sent.count() == sent.select("session_id", "offset").distinct().count() == 800 * 1001
    assert sum(f.stat().st_size for f in Path(scratch, "out").rglob("*.parquet")) < 800 * 1001


def test_signals_keep_their_source_without_meeting_it_again(spark):
    stored = jobs.topic_rows(jobs.indicator_topic_rows(jobs.history_rows(
        continuous_batch(late_flags(topic(spark))).withColumns({c: F.lit(1.0) for c in ("open", "high", "low")})
        .withColumn("volume", F.lit(1)))), "indicators")
    copies = jobs.signal_job(stored.unionByName(stored))
    assert jobs.traced_signals(copies).count() == copies.count() > 0
