"""Decoding, quarantine and the clean series on hand-made messages, odd ones included."""

from datetime import timedelta

from pyspark.sql import functions as F

from tickwise.operators import bars as bar_ops
from tests.helpers import T0, bar_value, messages

B = T0 + timedelta(minutes=61)


def odd_messages(spark):
    # Made up for the test: deliberately broken, duplicated and corrected bar messages.
    good = bar_value(T0, 10.0)
    return messages(
        spark,
        [
            ("AAA.XX", good, 0, 0, B),
            ("AAA.XX", good, 0, 0, B),  # stored twice in the archive
            ("AAA.XX", bar_value(T0, 11.0), 0, 1, B),  # correction of the same bar
            ("AAA.XX", b'{"timestamp": "2024-01-02 10:00:00", "open": 1.0', 0, 2, B),  # truncated
            ("AAA.XX", b'{"timestamp": "2024-01-02 11:00:00", "open": 1.0, "close": "1.5"}', 0, 3, B),
            ("AAA.XX", b'{"timestamp": "2024-01-02 12:00:00", "open": NaN, "close": 1.0}', 0, 4, B),
            ("AAA.XX", b'{"timestamp": "2024-02-30 10:00:00", "close": 1.0}', 0, 5, B),
            ("AAA.XX", b'{"timestamp": "24/01/2024 10:00", "close": 1.0}', 0, 6, B),
            ("AAA.XX", b'{"timestamp": "2024-01-02 13:00:00", "close": null, "extra": {"note": "x"}}', 0, 7, B),
            ("AAA.XX", b'{"timestamp": "2024-01-02 14:00:00", "close": 2.0, "volume": 3000000000}', 0, 8, B),
            (None, good, 0, 9, B),
            ("aaa.XX", good, 1, 0, B),
            ("AAA.XX", b"", 0, 10, B),
        ],
    )


def test_decode_flags_and_values(spark):
    decoded = bar_ops.distinct_messages(bar_ops.decode_bars(odd_messages(spark)))
    rows = {r.offset: r for r in decoded.where(F.col("partition") == 0).collect()}
    assert decoded.count() == 12
    assert rows[2].corrupt and rows[2].open is None
    assert rows[3].corrupt and rows[3].open == 1.0 and rows[3].close is None
    assert not rows[4].corrupt and rows[4].open != rows[4].open
    assert rows[5].ts is None and rows[6].ts is None and not rows[5].corrupt
    assert not rows[7].corrupt and rows[7].close is None and rows[7].volume is None
    assert rows[8].volume == 3_000_000_000
    assert rows[10].corrupt


def test_reasons_in_order(spark):
    reasons = {
        (r.partition, r.offset): r.reason
        for r in bar_ops.with_reason(bar_ops.decode_bars(odd_messages(spark))).collect()
    }
    assert reasons[(0, 2)] == "corrupt"
    assert reasons[(0, 3)] == "corrupt"
    assert reasons[(0, 4)] == "non_finite"
    assert reasons[(0, 5)] == "bad_time"
    assert reasons[(0, 6)] == "bad_time"
    assert reasons[(0, 7)] is None
    assert reasons[(0, 9)] == "null_key"
    assert reasons[(0, 10)] == "corrupt"


def test_clean_bars_keeps_last_arrival_and_case(spark):
    clean = bar_ops.clean_bars(odd_messages(spark))
    rows = {(r.symbol, r.ts): r for r in clean.collect()}
    assert rows[("AAA.XX", T0)].close == 11.0 and rows[("AAA.XX", T0)].offset == 1
    assert ("aaa.XX", T0) in rows
    assert len(rows) == 4


def test_rejected_keep_raw_value(spark):
    rejected = bar_ops.rejected_messages(bar_ops.distinct_messages(odd_messages(spark)))
    assert {r.reason for r in rejected.collect()} == {"corrupt", "non_finite", "bad_time", "null_key"}
    assert rejected.where(F.col("value").isNull()).count() == 0


def test_encode_round_trip(spark):
    clean = bar_ops.clean_bars(odd_messages(spark)).drop("_day")
    encoded = bar_ops.encode_bars(clean)
    again = bar_ops.decode_bars(
        encoded.select("key", "value", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                       F.current_timestamp().alias("timestamp"))
    )
    original = sorted((r.symbol, r.ts, r.close, r.volume) for r in clean.collect())
    decoded = sorted((r.symbol, r.ts, r.close, r.volume) for r in again.collect())
    assert original == decoded
    assert again.where(F.col("corrupt")).count() == 0


def test_candles(spark):
    clean = bar_ops.clean_bars(
        messages(spark, [("C.XX", bar_value(T0, 10.0, open_=9.0), 0, 0, B),
                         ("C.XX", bar_value(T0 + timedelta(hours=1), 10.0, open_=11.0), 0, 1, B),
                         ("C.XX", bar_value(T0 + timedelta(hours=2), 10.0), 0, 2, B)])
    )
    got = [(r.epoch_ms, r.direction) for r in bar_ops.candlestick_series(clean).orderBy("epoch_ms").collect()]
    base = int(T0.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)
    assert got == [(base, 1), (base + 3_600_000, -1), (base + 7_200_000, 0)]


def test_repair_of_some_days_leaves_the_others(spark, data_dir):
    from tickwise.plans import bars
    from tickwise.session import fresh_dir

    root, table = f"{data_dir}/sf0.001", fresh_dir(spark, "repair")
    whole = {tuple(r) for r in bars.history_repair(spark, root, table=table).collect()}
    some = bars.history_repair(spark, root, "2024-02-01", "2024-02-29", table)
    assert {tuple(r) for r in some.collect()} == whole
    only = bars.history_repair(spark, root, "2024-02-01", "2024-02-29").collect()
    assert {tuple(r) for r in only} == {r for r in whole if r[1].month == 2}
