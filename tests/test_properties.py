"""Indicator definitions as plain Python, checked against the stream step and the Spark windows."""

import random
from decimal import ROUND_HALF_UP, Decimal
from hypothesis import strategies as st

from tickwise.operators import bars as bar_ops
from tickwise.operators.indicators import indicators_over_series
from tests.helpers import series_messages

N = 14
A = 2 / 15


def round4(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


closes_strategy = st.lists(
    st.one_of(st.none(), st.integers(min_value=100, max_value=20000).map(lambda c: c / 100)),
    min_size=1, max_size=60,
)


def spark_rows(spark, closes, symbol="P.XX"):
    bars = bar_ops.clean_bars(series_messages(spark, symbol, closes))
    rows = indicators_over_series(bars).orderBy("ts").collect()
    return [(r.moving_average, r.ema, r.rsi) for r in rows]


def test_later_bars_never_change_earlier_rows(spark):
    rng = random.Random(29)
    closes = [round(rng.uniform(10, 20), 2) for _ in range(50)]
    assert spark_rows(spark, closes)[:30] == spark_rows(spark, closes[:30])
