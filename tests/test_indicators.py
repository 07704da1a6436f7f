"""Indicator definitions against hand-computed values (exact fractions, rounded half-up)."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators import bars as bar_ops
from tickwise.operators.indicators import add_indicator_columns, indicators_over_series, with_signal
from tickwise.operators.recursive import ema_recursive, ema_recursive_bounded
from tests.helpers import series_messages

GOLDEN_CLOSES = [100, 101, 103, 102, 98, 94, 90, 91, 89, 93, 99, 104, 110, 115, 121, 126, 125, 129]
GOLDEN = [
    (100.0, 100.0, 100.0, 100.0, 100.0, "hold"),
    (101.0, 100.5, 100.1333, 100.1333, 100.0, "sell"),
    (103.0, 101.3333, 101.2667, 100.5156, 100.0, "sell"),
    (102.0, 101.5, 102.8667, 100.7135, 75.0, "hold"),
    (98.0, 100.8, 101.4667, 100.3517, 37.5, "hold"),
    (94.0, 99.6667, 97.4667, 99.5048, 25.0, "buy"),
    (90.0, 98.2857, 93.4667, 98.2375, 18.75, "buy"),
    (91.0, 97.375, 90.1333, 97.2725, 23.5294, "hold"),
    (89.0, 96.4444, 90.7333, 96.1695, 21.0526, "buy"),
    (93.0, 96.1, 89.5333, 95.7469, 34.7826, "hold"),
    (99.0, 96.3636, 93.8, 96.1806, 48.2759, "hold"),
    (104.0, 97.0, 99.6667, 97.2232, 55.8824, "hold"),
    (110.0, 98.0, 104.8, 98.9268, 62.5, "hold"),
    (115.0, 99.2143, 110.6667, 101.0699, 66.6667, "hold"),
    (121.0, 100.7143, 115.8, 103.7272, 70.5882, "sell"),
    (126.0, 102.5, 121.6667, 106.6969, 72.7273, "sell"),
    (125.0, 104.0714, 125.8667, 109.1373, 70.3704, "hold"),
    (129.0, 106.0, 125.5333, 111.7857, 73.6842, "sell"),
]


def indicator_rows(spark, closes, symbol="GOLD.XX"):
    bars = bar_ops.clean_bars(series_messages(spark, symbol, closes))
    out = with_signal(indicators_over_series(bars))
    return [
        (r.close, r.moving_average, r.ema, r.rsi, r.signal)
        for r in out.orderBy("ts").collect()
    ]


def test_golden_series(spark):
    got = indicator_rows(spark, GOLDEN_CLOSES)
    assert got == [(c, ma, e2, rsi, sig) for c, ma, e2, _, rsi, sig in GOLDEN]


def test_month_layout_matches_one_window_over_whole_series(spark):
    """Thin months (1-3 bars) and dense months (40 bars) mixed: look-back copies span several months."""
    import random
    from datetime import timedelta

    from tests.helpers import T0, bar_value, messages

    rng = random.Random(5)
    rows, t, off = [], T0, 0
    for month in range(14):
        per_month = rng.choice([1, 2, 3, 40])
        for k in range(per_month):
            ts = T0 + timedelta(days=31 * month, minutes=20 * k)
            close = None if rng.random() < 0.03 else round(100 + rng.uniform(-3, 3), 2)
            rows.append(("MIX.XX", bar_value(ts, close), 0, off, ts))
            off += 1
    bars = bar_ops.clean_bars(messages(spark, rows))
    cols = ["ts", "moving_average", "ema", "rsi", "avg_gain", "avg_loss", "prev_close"]
    laid = {r.ts: tuple(r) for r in indicators_over_series(bars).select(*cols).collect()}
    whole = {r.ts: tuple(r) for r in add_indicator_columns(bars, ["symbol"]).select(*cols).collect()}
    assert len(laid) == len(rows) and laid == whole


@pytest.mark.parametrize(
    "closes,expected",
    [
        ([50, 50, 50], [(50.0, 50.0, 50.0, 100.0, "hold")] * 3),
        ([10, 9, 8], [(10.0, 10.0, 10.0, 100.0, "hold"), (9.0, 9.5, 9.8667, 0.0, "buy"), (8.0, 9.0, 8.8667, 0.0, "buy")]),
        ([10, None, 12, 11], [(10.0, 10.0, 10.0, 100.0, "hold"), (None, 10.0, None, 100.0, "hold"),
                              (12.0, 11.0, 12.0, 100.0, "hold"), (11.0, 11.0, 11.8667, 0.0, "buy")]),
        ([100, 103, 96], [(100.0, 100.0, 100.0, 100.0, "hold"), (103.0, 101.5, 100.4, 100.0, "sell"),
                          (96.0, 99.6667, 102.0667, 30.0, "hold")]),
        ([100, 97, 104], [(100.0, 100.0, 100.0, 100.0, "hold"), (97.0, 98.5, 99.6, 0.0, "buy"),
                          (104.0, 100.3333, 97.9333, 70.0, "hold")]),
    ],
    ids=["flat", "falling", "null-close", "rsi-30", "rsi-70"],
)
def test_edge_cases(spark, closes, expected):
    assert indicator_rows(spark, closes) == expected


def test_rsi_bounds_and_other_symbols_change_nothing(spark):
    alone = indicator_rows(spark, GOLDEN_CLOSES)
    mixed = series_messages(spark, "GOLD.XX", GOLDEN_CLOSES).unionByName(
        series_messages(spark, "NOISE.XX", [5, 7, 3, 9, 1, 8], partition=1)
    )
    out = indicators_over_series(bar_ops.clean_bars(mixed))
    rows = out.where(F.col("symbol") == "GOLD.XX").orderBy("ts").select("close", "moving_average", "ema", "rsi").collect()
    assert [tuple(r) for r in rows] == [r[:4] for r in alone]
    assert out.where((F.col("rsi") < 0) | (F.col("rsi") > 100)).count() == 0


def test_recursive_ema_golden(spark):
    bars = bar_ops.clean_bars(series_messages(spark, "GOLD.XX", GOLDEN_CLOSES))
    got = [r.ema for r in ema_recursive(bars).orderBy("ts").collect()]
    assert got == [g[3] for g in GOLDEN]


def test_recursive_ema_null_close_keeps_state(spark):
    bars = bar_ops.clean_bars(series_messages(spark, "N.XX", [10, None, 12, 11]))
    got = [r.ema for r in ema_recursive(bars).orderBy("ts").collect()]
    assert got == [10.0, None, 10.2667, 10.3644]


def test_bounded_recursive_ema_within_stated_error(spark):
    import random

    rng = random.Random(7)
    closes = [round(100 + rng.uniform(-5, 5), 2) for _ in range(900)]
    closes[450] = None
    bars = bar_ops.clean_bars(series_messages(spark, "LONG.XX", closes))
    exact = {r.ts: r.ema_raw for r in ema_recursive(bars).collect()}
    approx = ema_recursive_bounded(bars, lookback=300).collect()
    assert len(approx) == len(closes)
    spread = max(c for c in closes if c is not None) - min(c for c in closes if c is not None)
    bound = (13 / 15) ** 300 * spread + 5e-5
    for r in approx:
        if exact[r.ts] is None:
            assert r.ema_approx is None
        else:
            assert abs(r.ema_approx - exact[r.ts]) <= bound


def test_recursive_ema_is_carried_over_months(spark):
    """Months without any close, and series that begin with nulls, carry the average on."""
    from datetime import datetime, timedelta

    closes = [None if i < 3 or i % 7 == 0 or 40 <= i < 80 else 100 + i * 37 % 11 for i in range(200)]
    rows = [("S", datetime(2024, 1, 1) + timedelta(days=i), None if c is None else float(c)) for i, c in enumerate(closes)]
    got = ema_recursive(spark.createDataFrame(rows, "symbol string, ts timestamp, close double")).orderBy("ts").collect()
    e = None
    for row, c in zip(got, closes, strict=True):
        if c is None:
            assert row.ema is None
            continue
        e = c if e is None else 2 / 15 * c + 13 / 15 * e
        assert abs(row.ema_raw - e) < 1e-9


@pytest.mark.parametrize("n", [1, 2, 14, 400])
def test_recursive_ema_of_a_long_series(spark, n):
    """Several blocks of powers, months that begin inside a block, and nulls, against a plain loop."""
    import random
    from datetime import datetime, timedelta

    rng = random.Random(n)
    closes = [None if rng.random() < 0.1 else round(rng.uniform(0.01, 900), 2) for _ in range(6000)]
    rows = [("S", datetime(2024, 1, 1) + timedelta(hours=i), c) for i, c in enumerate(closes)]
    got = ema_recursive(spark.createDataFrame(rows, "symbol string, ts timestamp, close double"), n=n).orderBy("ts").collect()
    a, e = 2 / (n + 1), None
    for row, c in zip(got, closes, strict=True):
        if c is not None:
            e = c if e is None else a * c + (1 - a) * e
        assert row.ema_raw == (None if c is None else pytest.approx(e, rel=1e-12))


def test_recursive_ema_runs_without_python(spark):
    bars = bar_ops.clean_bars(series_messages(spark, "P.XX", [10, 11]))
    plan = ema_recursive(bars)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan
