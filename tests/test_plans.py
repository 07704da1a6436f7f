"""Plan shape of the default indicator job: JVM-only, keyed windows, one exchange for the copies."""

import os
import re

from pyspark.sql import functions as F

from tickwise.operators.bars import accepted_bars
from tickwise.operators.lateness import continuous_batch, flag_late
from tickwise.operators.recursive import ema_recursive_bounded
from tickwise.operators.series import number_series, partition_by_month, with_lookback
from tickwise.plans import bars, quotes
from tickwise.session import materialize
from tickwise.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_with_indicators_plan(spark, data_dir):
    plan = executed_plan(bars.with_indicators(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    windows = re.findall(r"Window \[.*?windowspecdefinition\(([^)]*?)[,)]", plan)
    assert windows and all("symbol" in w for w in windows)
    assert all(" windowspecdefinition(ts" not in line for line in plan.splitlines())
    # Bulk rows keep the clean series' (symbol, month) partitioning; only the
    # look-back copies are shuffled to join them.
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, _month#\d+", plan)) == 1


def test_clean_series_takes_one_shuffle_and_few_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert executed_plan(bars.clean_bars(spark, root)).count("Exchange hashpartitioning") == 1
    assert bars.series_rows(spark, root).columns == ["symbol", "_month", "ts", "close"]


def test_filters_do_not_repeat_the_checks_of_a_message(spark, data_dir):
    plan = executed_plan(accepted_bars(read_table(spark, os.path.join(data_dir, "sf0.001"), "bar_messages")))
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("schema_of_variant" in line or "_parsed" in line for line in filters)


def test_small_scans_are_spread_and_large_ones_left_alone(spark):
    from tickwise.sources.tables import spread_for_parsing

    slots = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1)
    assert spread_for_parsing(small).rdd.getNumPartitions() == slots
    large = spark.range(100).repartition(slots + 3)
    assert spread_for_parsing(large) is large


def stored_series(spark, **more):
    """One symbol's hourly closes over three months, stored as the clean series is."""
    rows = spark.range(2000).select(
        F.lit("AAA").alias("symbol"), F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 3600).alias("ts"),
        F.col("id").cast("double").alias("close"), *[c.alias(name) for name, c in more.items()],
    )
    return materialize(partition_by_month(rows))


def test_numbering_a_series_does_not_broadcast_it(spark):
    assert "BroadcastExchange" not in executed_plan(number_series(stored_series(spark)))


def test_look_back_does_not_broadcast_the_last_rows_of_months(spark):
    laid = with_lookback(stored_series(spark), 14)
    assert "BroadcastExchange" not in executed_plan(laid)
    assert laid.where("_copy").count() == 2 * 14


def test_bounded_average_does_not_broadcast_the_series(spark):
    assert "BroadcastExchange" not in executed_plan(ema_recursive_bounded(stored_series(spark)))


def test_late_flags_do_not_broadcast_the_messages(spark):
    accepted = stored_series(spark, partition=F.lit(0), offset=F.col("id"))
    assert "BroadcastExchange" not in executed_plan(flag_late(accepted))


def test_continuous_rows_do_not_broadcast_the_series(spark):
    columns = {"partition": F.lit(0), "offset": F.col("id"), "broker_ts": F.current_timestamp(),
               "late": F.lit(False), "prior_max": F.lit(None).cast("timestamp")}
    assert "BroadcastExchange" not in executed_plan(continuous_batch(stored_series(spark, **columns)))


def test_published_values_are_not_broadcast_for_the_repair(spark):
    values = {c: F.lit(1.0) for c in ("moving_average", "ema", "rsi")}
    series = stored_series(spark, **values)
    assert "BroadcastExchange" not in executed_plan(bars.with_published(series, series))


def test_gap_fill_does_not_broadcast_the_hours_of_the_stream(spark, data_dir):
    plan = executed_plan(quotes.archive_gap_fill(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin [symbol" not in plan
