"""Stored signals after bars were added, removed and corrected, against signals computed anew."""

import random
from datetime import datetime, timedelta

import pytest

from tests.helpers import sorted_rows
from tickwise.operators.refresh import append_version, apply_changes, label_bars, read_signals

BARS = "symbol string, ts timestamp, close double"


def months_of_bars(rng, symbol):
    """Thin months of 3 bars, so that 14 bars reach over several months."""
    return {
        (symbol, datetime(2023 + m // 12, m % 12 + 1, 2) + timedelta(hours=rng.randrange(1, 9) + 9 * i)): float(rng.randrange(90, 110))
        for m in range(24) for i in range(3)
    }


@pytest.fixture()
def series():
    rng = random.Random(4)
    return months_of_bars(rng, "A") | months_of_bars(rng, "B") | months_of_bars(rng, "GONE")


def frame(spark, bars):
    return spark.createDataFrame([(*k, c) for k, c in bars.items()], BARS)


def test_changes_give_the_signals_of_a_full_run(spark, scratch, series):
    table = f"{scratch}/signals"
    append_version(label_bars(frame(spark, series)), table, 0)

    after = {k: c for k, c in series.items() if k[0] != "GONE" and not (k[0] == "A" and k[1].month == 5)}
    corrected = sorted(k for k in after if k[0] == "A")[40]
    after[corrected] += 25
    after["A", datetime(2025, 3, 1)] = 104.0
    touched = {k: c for k, c in after.items() if k[0] == "A"} | {("GONE", None): None}
    changes = apply_changes(spark, table, frame(spark, touched)).collect()

    assert sorted_rows(read_signals(spark, table), "symbol", "ts") == sorted_rows(label_bars(frame(spark, after)), "symbol", "ts")
    assert {c.symbol for c in changes} == {"A", "GONE"}
    assert {(c.symbol, c.ts) for c in changes if c.change == "removed"} == series.keys() - after.keys()
    assert [c.ts for c in changes if c.change == "added"] == [datetime(2025, 3, 1)]
    changed = next(c for c in changes if (c.symbol, c.ts) == corrected)
    assert changed.change == "changed" and changed.close == changed.old_close + 25

    assert apply_changes(spark, table, frame(spark, touched)).count() == 0
    assert spark.read.parquet(table).select("version").distinct().count() == 2


def test_a_change_reaches_fourteen_bars(spark, scratch, series):
    table = f"{scratch}/signals"
    append_version(label_bars(frame(spark, series)), table, 0)
    own = sorted(k for k in series if k[0] == "B")
    series[own[20]] += 50
    changed = {c.ts for c in apply_changes(spark, table, frame(spark, {k: series[k] for k in own})).collect()}
    assert own[20][1] in changed and changed <= {ts for _, ts in own[20:35]}
    assert sorted_rows(read_signals(spark, table), "symbol", "ts") == sorted_rows(label_bars(frame(spark, series)), "symbol", "ts")
