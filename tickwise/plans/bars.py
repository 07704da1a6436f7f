"""Batch jobs over the bar topic: decoding, clean series, indicators and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import bars as ops
from tickwise.operators.indicators import indicators_over_series, with_signal
from tickwise.operators.lateness import continuous_batch, late_flags
from tickwise.session import fresh_dir, materialize
from tickwise.operators.recursive import ema_recursive as recursive_ema
from tickwise.operators.recursive import ema_recursive_bounded as bounded_ema
from tickwise.operators.series import COPY, MONTH, number_series
from tickwise.sources.tables import read_table, spread_for_parsing

BAR_TOPIC = "bar_messages"
VALUES = ["close", "moving_average", "ema", "rsi"]


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, root, BAR_TOPIC))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_bars(_messages(spark, root))


def series_rows(spark: SparkSession, root: str, *more: str) -> DataFrame:
    """The closes of the clean series and the columns ``more``, written once because the indicator layout reads them twice."""
    return materialize(_clean(spark, root).select("symbol", MONTH, "ts", "close", *more))


def indicator_rows(spark: SparkSession, root: str, *more: str) -> DataFrame:
    """Every clean bar's close and columns ``more`` with all indicator columns, helpers included."""
    return indicators_over_series(series_rows(spark, root, *more))


def continuous_rows(spark: SparkSession, root: str, ema: str = "two_point") -> DataFrame:
    """The continuous indicator stream's rows over the whole bar topic, computed in batch."""
    return continuous_batch(materialize(late_flags(_messages(spark, root))), ema=ema)


def decode_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct bar message decoded, with a corrupt-JSON flag."""
    return ops.distinct_messages(ops.decode_bars(_messages(spark, root)))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The bar time text of every distinct message and its parsed UTC timestamp."""
    return decode_bars(spark, root).select("partition", "offset", "timestamp_text", "ts")


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message with the reason it is rejected, or null if accepted.

    Rejected messages, with their reason and raw value, are written to their
    own sink (a fresh folder) so nothing is silently lost.
    """
    judged = ops.with_reason(ops.decode_bars(_messages(spark, root), keep=("value",)))
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")  # accepted values are not shuffled
    judged = materialize(ops.distinct_messages(judged.select("partition", "offset", "symbol", "timestamp_text", "broker_ts", "reason", raw)))
    judged.where(F.col("reason").isNotNull()).write.parquet(fresh_dir(spark, "quarantine"))
    return judged.select("partition", "offset", "symbol", "reason")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """One accepted bar per symbol and bar time: the last to arrive."""
    return _clean(spark, root).select(*ops.BAR_COLUMNS, "partition", "offset")


def encode_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars as keyed six-field JSON messages."""
    return ops.encode_bars(_clean(spark, root))


def candlestick_series(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars as chart candles."""
    return ops.candlestick_series(_clean(spark, root))


def chronological_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with their 1-based position in the symbol's series, oldest first."""
    numbered = number_series(series_rows(spark, root))
    # (symbol, position) is unique, so the range-partitioned sort splits a long
    # series evenly instead of sending it to one task.
    return numbered.select("symbol", "ts", (F.col("_pos") + 1).alias("position"), "close").orderBy(
        "symbol", "position"
    )


def with_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every clean bar with its 14-bar moving average, two-point EMA and RSI."""
    return indicator_rows(spark, root, "open", "high", "low", "volume").select(*ops.BAR_COLUMNS, "moving_average", "ema", "rsi")


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each clean bar's last 14 closes (nulls skipped), rounded to 4 decimals."""
    return indicator_rows(spark, root).select("symbol", "ts", "close", "moving_average")


def previous_close(spark: SparkSession, root: str) -> DataFrame:
    """The previous clean bar's close per symbol; null on the first bar."""
    return indicator_rows(spark, root).select("symbol", "ts", "close", "prev_close")


def ema_two_point(spark: SparkSession, root: str) -> DataFrame:
    """The blend of each close with the previous close (a = 2/15), rounded to 4 decimals."""
    return indicator_rows(spark, root).select("symbol", "ts", "close", "ema")


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Each clean bar's close minus the previous close, unrounded."""
    return indicator_rows(spark, root).select("symbol", "ts", "change")


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's price change split into a non-negative gain and loss."""
    return indicator_rows(spark, root).select("symbol", "ts", "gain", "loss")


def average_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Simple 14-bar rolling means of gain and loss, unrounded."""
    return indicator_rows(spark, root).select("symbol", "ts", "avg_gain", "avg_loss")


def relative_strength(spark: SparkSession, root: str) -> DataFrame:
    """Mean gain over mean loss per bar; null when there is no loss."""
    return indicator_rows(spark, root).select("symbol", "ts", "rs")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """The 14-bar relative strength index per clean bar (simple means), rounded to 4 decimals."""
    return indicator_rows(spark, root).select("symbol", "ts", "rsi")


def trading_signal(spark: SparkSession, root: str) -> DataFrame:
    """Every clean bar labelled buy, sell or hold."""
    return with_signal(indicator_rows(spark, root)).select("symbol", "ts", "close", "ema", "rsi", "signal")


def signals(spark: SparkSession, root: str) -> DataFrame:
    """The flagship view: which bars are buys or sells, for every symbol."""
    return with_signal(indicator_rows(spark, root)).select(
        "symbol", "ts", "close", "moving_average", "ema", "rsi", "signal"
    )


def ema_recursive(spark: SparkSession, root: str) -> DataFrame:
    """The recursive EMA over each symbol's whole clean series."""
    return recursive_ema(_clean(spark, root).select("symbol", "ts", "close", MONTH)).select(
        "symbol", "ts", "close", "ema"
    )


def ema_recursive_bounded(spark: SparkSession, root: str) -> DataFrame:
    """The recursive EMA from a bounded look-back, so long series split across tasks."""
    return bounded_ema(series_rows(spark, root).select("symbol", "ts", "close", MONTH)).select(
        "symbol", "ts", "ema_approx"
    )


def with_indicators_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows with the recursive EMA in place of the two-point one, and their signal."""
    base = indicator_rows(spark, root).select("symbol", "ts", "close", "moving_average", "rsi", MONTH)
    walked = recursive_ema(base)
    return with_signal(walked).select("symbol", "ts", "close", "moving_average", "ema", "rsi", "signal")


def latest_indicator_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest clean bar with its indicators and signal, and its bar count."""
    rows = with_signal(indicator_rows(spark, root))
    newest = F.max_by(F.struct("ts", "close", "moving_average", "ema", "rsi", "signal"), F.col("ts"))
    return (
        rows.groupBy("symbol")
        .agg(newest.alias("_last"), F.count(F.lit(1)).alias("bars"))
        .select("symbol", "_last.*", "bars")
    )


def daily_signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: label counts and the day's first and last close."""
    rows = with_signal(indicator_rows(spark, root)).withColumn("day", F.to_date("ts"))
    return rows.groupBy("symbol", "day").agg(
        F.count(F.when(F.col("signal") == "buy", 1)).alias("buys"),
        F.count(F.when(F.col("signal") == "sell", 1)).alias("sells"),
        F.count(F.when(F.col("signal") == "hold", 1)).alias("holds"),
        F.min_by("close", "ts").alias("first_close"),
        F.max_by("close", "ts").alias("last_close"),
    )


def signal_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Only the bars whose signal differs from the previous bar's (and each first bar)."""
    laid = with_signal(indicators_over_series(series_rows(spark, root), lead_rows=1))
    w = Window.partitionBy("symbol", MONTH).orderBy("ts")
    prev = laid.withColumn("previous_signal", F.lag("signal").over(w)).where(~F.col(COPY))
    return prev.where(
        F.col("previous_signal").isNull() | (F.col("previous_signal") != F.col("signal"))
    ).select("symbol", "ts", "close", "signal", "previous_signal")


def signals_by_venue(spark: SparkSession, root: str) -> DataFrame:
    """Daily label counts per listing venue and currency, for listed symbols."""
    tickers = read_table(spark, root, "tickers").select("symbol", "venue", "currency")
    rows = with_signal(indicator_rows(spark, root)).select("symbol", "ts", "signal")
    return (
        rows.join(tickers, "symbol")
        .withColumn("day", F.to_date("ts"))
        .groupBy("venue", "currency", "day")
        .agg(
            F.count_distinct("symbol").alias("symbols"),
            F.count(F.when(F.col("signal") == "buy", 1)).alias("buys"),
            F.count(F.when(F.col("signal") == "sell", 1)).alias("sells"),
            F.count(F.when(F.col("signal") == "hold", 1)).alias("holds"),
        )
    )


def unlisted_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols seen in the bar topic that the ticker listing lacks."""
    msgs = _messages(spark, root).select(
        F.col("key").cast("string").alias("symbol"), "partition", "offset", "timestamp"
    ).where(F.col("symbol").isNotNull())
    per_symbol = msgs.groupBy("symbol").agg(
        F.count_distinct("partition", "offset").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    listed = read_table(spark, root, "tickers").select("symbol")
    return per_symbol.join(listed, "symbol", "left_anti")


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: distinct messages, accepted, rejections by reason, superseded and archive repeats."""
    decoded = ops.with_reason(ops.decode_bars(_messages(spark, root)))
    per_message = decoded.groupBy("partition", "offset").agg(
        F.first("symbol").alias("symbol"),
        F.first("reason").alias("reason"),
        F.first("ts").alias("ts"),
        F.count(F.lit(1)).alias("_copies"),
    )
    accepted = F.col("reason").isNull()
    counts = {r: F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in ops.REJECT_REASONS}
    return per_message.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        *counts.values(),
        (F.count(F.when(accepted, 1)) - F.count_distinct(F.when(accepted, F.col("ts")))).alias("superseded"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("archive_repeats"),
    ).select(
        "symbol", "messages", "accepted", *ops.REJECT_REASONS, "superseded", "archive_repeats"
    )


def continuous_indicators_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the continuous indicator stream over the whole bar topic."""
    return continuous_rows(spark, root)


def late_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC arrival day: accepted bars, how many came late, and the worst lag."""
    rows = continuous_rows(spark, root)
    lag = F.when(
        F.col("late"), F.unix_seconds(F.col("prior_max")) - F.unix_seconds(F.col("ts"))
    )
    return (
        rows.withColumn("arrival_day", F.to_date("broker_ts"))
        .withColumn("_lag", lag)
        .groupBy("symbol", "arrival_day")
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.count(F.when(F.col("late"), 1)).alias("late"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def batch_scoped_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators computed within each UTC arrival day alone, restarting every day.

    This reproduces an analyzer that computes its windows inside each
    micro-batch, with one micro-batch per day of broker time.
    """
    accepted = ops.accepted_bars(_messages(spark, root)).withColumn("batch_day", F.to_date("broker_ts"))
    series = materialize(ops.clean_series(accepted, ["symbol", "batch_day"]))
    enriched = indicators_over_series(series, key=["symbol", "batch_day"])
    return with_signal(enriched).select(
        "symbol", "batch_day", "ts", "close", "moving_average", "ema", "rsi", "signal"
    )


def daily_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Bars per symbol and UTC day with their 14-day indicators and signal.

    A day opens with its earliest clean bar and closes with its latest. Days without bars take no place.
    """
    daily = (
        _clean(spark, root)
        .withColumn("day", F.to_date("ts"))
        .groupBy("symbol", MONTH, "day")  # the month of a day is known, so the series is not shuffled again
        .agg(
            F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"),
        )
    )
    rows = with_signal(indicators_over_series(materialize(daily), time="day"))
    return rows.select("symbol", "day", "open", "high", "low", "close", "volume", "moving_average", "ema", "rsi", "signal")


def positions(labelled: DataFrame) -> DataFrame:
    """What following the signals would have earned: one row per position.

    The first ``buy`` opens a position and the next ``sell`` closes it; signals that change nothing
    are passed over. ``labelled`` has ``symbol, ts, close, signal`` and the month column of the
    series. Each symbol-month is handled on its own; a small table of months tells what came before and comes after.
    """
    acted = materialize(labelled.where(F.col("signal") != "hold").select("symbol", MONTH, "ts", "close", "signal"))
    bar = F.struct("ts", "close")
    months = acted.groupBy("symbol", MONTH).agg(
        F.max_by("signal", "ts").alias("_last"), F.min(F.when(F.col("signal") == "sell", bar)).alias("_sell")
    )
    by_month = Window.partitionBy("symbol").orderBy(MONTH)
    later = by_month.rowsBetween(1, Window.unboundedFollowing)
    around = months.select(
        "symbol", MONTH, F.lag("_last").over(by_month).alias("_before"), F.first("_sell", ignorenulls=True).over(later).alias("_after")
    )
    within = Window.partitionBy("symbol", MONTH).orderBy("ts")
    changes = (
        acted.join(around.hint("merge"), ["symbol", MONTH])
        .withColumn("_previous", F.coalesce(F.lag("signal").over(within), F.col("_before")))
        .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("signal")))
        .withColumn("_exit", F.coalesce(F.lead(bar).over(within), F.col("_after")))
    )
    return changes.where(F.col("signal") == "buy").select(
        "symbol", F.col("ts").alias("buy_ts"), F.col("close").alias("buy_close"),
        F.col("_exit.ts").alias("sell_ts"), F.col("_exit.close").alias("sell_close"),
        (F.try_divide(F.col("_exit.close"), F.col("close")) - 1).alias("gain"),
    )


def backtest_signals(spark: SparkSession, root: str) -> DataFrame:
    """One row per position that the buy and sell signals open, with its entry, exit and gain."""
    return positions(with_signal(indicator_rows(spark, root)))


def with_published(right: DataFrame, live: DataFrame) -> DataFrame:
    """``right`` rows beside the values that the ``live`` rows published for the same bars, as ``old_`` columns."""
    old = live.select("symbol", "ts", F.lit(True).alias("_live"), *[F.col(c).alias(f"old_{c}") for c in VALUES])
    return right.join(old.hint("merge"), ["symbol", "ts"], "left")


def history_repair(
    spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None, table: str | None = None
) -> DataFrame:
    """Recompute the published indicator history from the clean bars, late bars and corrections included.

    Rewrites the days from ``first_day`` to ``last_day`` (UTC, inclusive; open by default) of ``table``, a folder with
    one partition per day, and leaves its other days alone. Returns the table: every
    clean bar with its place in the series, its right values and those published before.
    """
    right = indicators_over_series(number_series(series_rows(spark, root)))
    live = continuous_rows(spark, root).where(~F.col("late"))
    day = F.to_date("ts")
    if first_day:
        right = right.where(day >= F.to_date(F.lit(first_day)))
    if last_day:
        right = right.where(day <= F.to_date(F.lit(last_day)))
    repaired = with_published(right, live)
    columns = ["symbol", "ts", "seq", *VALUES, "published", *[f"old_{c}" for c in VALUES]]
    rows = repaired.withColumns({"seq": F.col("_pos"), "published": F.col("_live").isNotNull()}).select(*columns, day.alias("day"))
    table = table or fresh_dir(spark, "repaired-history")
    writer = rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(table)
    return spark.read.parquet(table).select(*columns)
