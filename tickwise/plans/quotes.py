"""Batch jobs over the quote archive: classification, ingest, planning and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.messages import encode_bar_value, encode_key
from tickwise.operators import quotes as ops
from tickwise.operators.bars import clean_bars as clean_bar_series
from tickwise.operators.indicators import indicators_over_series, with_signal
from tickwise.operators.refresh import append_version, apply_changes, label_bars
from tickwise.operators.series import number_series, partition_by_month
from tickwise.session import fresh_dir, materialize
from tickwise.sources.tables import read_table, spread_for_parsing

ARCHIVE = "quote_payloads"
BACKFILLS = "quote_backfills"
PLAN_END = "2024-06"
PLAN_START = "2009-02"
BAR_INTERVAL = "60min"


def read_quote_payloads(spark: SparkSession, root: str, plan: DataFrame | None = None) -> DataFrame:
    """The archived responses, optionally only those a request plan asked for."""
    return ops.planned_payloads(spread_for_parsing(read_table(spark, root, ARCHIVE)), plan)


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return ops.classify_payloads(read_quote_payloads(spark, root))


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every archived response labelled ok, http_error or unexpected_format, with its entry count."""
    return _classified(spark, root).select(
        "request_id", "symbol", "month", "interval", "status", "outcome", "entries"
    )


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per series entry of every accepted response, fields as text."""
    return ops.flatten_payloads(_classified(spark, root)).select(
        "request_id", "symbol", "interval", "entry_time",
        "open_text", "high_text", "low_text", "close_text", "volume_text",
    )


def cast_quote_fields(spark: SparkSession, root: str) -> DataFrame:
    """Flattened entries converted to typed bars, with a count of unusable fields."""
    return ops.cast_quote_fields(ops.flatten_payloads(_classified(spark, root))).select(
        "request_id", "symbol", "interval", "ts", "open", "high", "low", "close", "volume", "bad_fields"
    )


def archive_bars(spark: SparkSession, root: str) -> DataFrame:
    """Valid bars of the newest accepted response per symbol, interval and month (lazy)."""
    entries = ops.ingest_entries(_classified(spark, root))
    return entries.where(F.col("reason").isNull()).select(*ops.ARCHIVE_BAR_COLUMNS, "month")


def run_ingest(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Ingest the archive into ``out``: bars partitioned by month plus two quarantines.

    Writes ``bars`` (partitioned by ``month``), ``rejected_payloads`` (every
    response that is not ok, with its outcome) and ``rejected_entries``
    (entries of chosen responses left out, with a reason). Every output is
    overwritten, so running again over the same archive gives the same tables.
    """
    # The three outputs share one parse of the bodies, kept for this job only.
    classified = _classified(spark, root).persist()
    try:
        entries = ops.ingest_entries(classified)
        paths = {name: f"{out}/{name}" for name in ("bars", "rejected_payloads", "rejected_entries")}
        (
            entries.where(F.col("reason").isNull())
            .select(*ops.ARCHIVE_BAR_COLUMNS, "month")
            .repartition("month", "symbol")
            .write.mode("overwrite")
            .partitionBy("month")
            .parquet(paths["bars"])
        )
        (
            classified.where(F.col("outcome") != "ok")
            .select("request_id", "symbol", "month", "interval", "status", "outcome", "body", "fetched_at")
            .write.mode("overwrite")
            .parquet(paths["rejected_payloads"])
        )
        (
            entries.where(F.col("reason").isNotNull())
            .select("request_id", "symbol", "month", "interval", "entry_time",
                    "open_text", "high_text", "low_text", "close_text", "volume_text", "reason")
            .write.mode("overwrite")
            .parquet(paths["rejected_entries"])
        )
    finally:
        classified.unpersist()
    return paths


def ingest_quote_archive(spark: SparkSession, root: str) -> DataFrame:
    """Run the archive ingest into a fresh folder and return the bars table it wrote."""
    paths = run_ingest(spark, root, fresh_dir(spark, "ingest"))
    return spark.read.parquet(paths["bars"]).select(*ops.ARCHIVE_BAR_COLUMNS)


def hourly_series(bars: DataFrame) -> DataFrame:
    """Hourly archive bars laid out as a clean series (partitioned by symbol-month, written once)."""
    hourly = bars.where(F.col("interval") == BAR_INTERVAL)
    cols = hourly.select("symbol", "ts", "open", "high", "low", "close", "volume", "request_id")
    return materialize(partition_by_month(cols))


def signals_from_bars(bars: DataFrame) -> DataFrame:
    """Indicators and labels over archive bars, per symbol in time order."""
    enriched = indicators_over_series(hourly_series(bars))
    return with_signal(enriched).select("symbol", "ts", "close", "moving_average", "ema", "rsi", "signal")


def _hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return hourly_series(archive_bars(spark, root))


def publish_bar_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish hourly archive bars as keyed JSON messages, oldest first per symbol.

    Messages go to a fresh topic folder with ``key`` and ``value`` columns,
    range-partitioned by (symbol, time) and sorted within each file, so reading
    a symbol's files in name order gives its bars oldest first; a long series
    spans several files instead of one oversized task. ``seq`` is each bar's
    place in that order.
    """
    numbered = number_series(_hourly_series(spark, root))
    messages = numbered.select(
        encode_key(F.col("symbol")).alias("key"),
        encode_bar_value().alias("value"),
        "symbol",
        "ts",
        F.col("_pos").alias("seq"),
    )
    out = fresh_dir(spark, "bar-topic")
    (
        messages.repartitionByRange("symbol", "ts")
        .sortWithinPartitions("symbol", "ts")
        .select("key", "value", "symbol", "ts", "seq")
        .write.mode("overwrite")
        .parquet(out)
    )
    return spark.read.parquet(out)


def quotes_to_signals(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain in batch: archive to hourly bars, indicators and labels."""
    return signals_from_bars(archive_bars(spark, root))


def month_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """One quote request per active listed symbol and month up to the plan's end month."""
    return ops.month_backfill_plan(read_table(spark, root, "tickers"), end=PLAN_END, start=PLAN_START)


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Planned symbol-months with no accepted response, with attempts and the last status."""
    plan = month_backfill_plan(spark, root)
    latest = F.struct("fetched_at", "request_id")
    tried = _classified(spark, root).groupBy("symbol", "month", "interval").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", latest).alias("last_status"),
        F.max((F.col("outcome") == "ok").cast("int")).alias("_covered"),
    )
    joined = plan.join(tried, ["symbol", "month", "interval"], "left")
    return joined.where(F.coalesce(F.col("_covered"), F.lit(0)) == 0).select(
        "symbol", "month", "interval",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
    )


def payload_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, month and interval: fetch outcomes and the usable entries of the chosen response."""
    classified = _classified(spark, root)
    fetches = classified.groupBy("symbol", "month", "interval").agg(
        F.count(F.lit(1)).alias("fetches"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in ops.OUTCOMES],
    )
    chosen = ops.choose_responses(classified).select(
        "symbol", "month", "interval", F.col("request_id").alias("chosen_request_id"), "entries"
    )
    valid = (
        ops.typed_entries(ops.flatten_payloads(ops.choose_responses(classified)))
        .groupBy("request_id")
        .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_entries"))
    )
    chosen = chosen.join(valid, chosen["chosen_request_id"] == valid["request_id"], "left").drop("request_id")
    return fetches.join(chosen, ["symbol", "month", "interval"], "left").select(
        "symbol", "month", "interval", "fetches", *ops.OUTCOMES, "chosen_request_id",
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.col("valid_entries"), F.lit(0)).cast("bigint").alias("valid_entries"),
    )


def reconcile_archive_with_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly archive bars against clean topic bars per symbol and hour, flagging disagreements."""
    fields = ["open", "high", "low", "close", "volume"]
    a = archive_bars(spark, root).where(F.col("interval") == BAR_INTERVAL).select(
        "symbol", "ts", *[F.col(f).alias(f"a_{f}") for f in fields], F.lit(True).alias("_in_a")
    )
    b = clean_bar_series(read_table(spark, root, "bar_messages")).select(
        "symbol", "ts", *[F.col(f).alias(f"b_{f}") for f in fields], F.lit(True).alias("_in_b")
    )
    joined = a.join(b, ["symbol", "ts"], "full_outer")
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    differs = F.lit(False)
    for f in fields:
        differs = differs | ~F.col(f"a_{f}").eqNullSafe(F.col(f"b_{f}"))
    source = F.when(both, F.lit("both")).when(F.col("_in_a").isNotNull(), F.lit("archive_only")).otherwise(
        F.lit("stream_only")
    )
    return joined.select(
        "symbol", "ts", source.alias("source"),
        F.col("a_close").alias("archive_close"), F.col("b_close").alias("stream_close"),
        F.when(both, differs).alias("mismatch"),
    )


def _requests(spark: SparkSession, root: str, name: str, again: bool) -> DataFrame:
    """Hourly responses of one table. Ids are unique in each table only, so they tell which one it is."""
    table = spread_for_parsing(read_table(spark, root, name).where(F.col("interval") == BAR_INTERVAL))
    # Of responses fetched at once, one requested again counts as newer.
    return table.withColumn("request_id", F.struct(F.lit(again).alias("again"), "request_id"))


def newest_bars(responses: DataFrame, *fields: str) -> DataFrame:
    """One bar per symbol and time. Where responses of two months hold the same time, the newer one's counts."""
    newest = F.max_by(F.struct(*fields), F.struct("fetched_at", "request_id"))
    valid = ops.ingest_entries(ops.classify_payloads(responses)).where(F.col("reason").isNull())
    return valid.groupBy("symbol", "ts").agg(newest.alias("_bar")).select("symbol", "ts", "_bar.*")


def store_signals(spark: SparkSession, root: str, table: str) -> None:
    """Write the signals of the whole quote archive to ``table``."""
    append_version(label_bars(newest_bars(_requests(spark, root, ARCHIVE, False), "close")), table, 0)


def refresh_stored_signals(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Bring stored signals up to date with the months requested again; returns what changed.

    Only responses of symbols with a month requested again are parsed.
    """
    again = _requests(spark, root, BACKFILLS, True)
    symbols = again.select("symbol").distinct()
    responses = _requests(spark, root, ARCHIVE, False).join(symbols, "symbol", "left_semi").unionByName(again)
    bars = newest_bars(responses, "close").unionByName(symbols, allowMissingColumns=True)
    return apply_changes(spark, table, bars)


def refresh_signals(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive's signals, then apply the months requested again and return the changed bars."""
    table = fresh_dir(spark, "signals")
    store_signals(spark, root, table)
    return refresh_stored_signals(spark, root, table)


def archive_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """The clean bar series, completed by archive bars for the hours in which the topic has no bar of the symbol.

    Months requested again (``quote_backfills``) count as part of the archive: the newest accepted
    response of both tables gives a month's bars. ``source`` tells ``stream`` from ``archive`` bars.
    """
    fields = ["open", "high", "low", "close", "volume"]
    responses = _requests(spark, root, ARCHIVE, False).unionByName(_requests(spark, root, BACKFILLS, True))
    archive = newest_bars(responses, *fields)
    hour = F.date_trunc("hour", "ts").alias("_hour")
    stream = materialize(clean_bar_series(spread_for_parsing(read_table(spark, root, "bar_messages")))).select("symbol", "ts", *fields)
    filled = stream.select("symbol", hour).distinct()
    # One row per symbol and hour of the stream is too much to send to every executor.
    missing = archive.select("*", hour).join(filled.hint("merge"), ["symbol", "_hour"], "left_anti").drop("_hour")
    return stream.withColumn("source", F.lit("stream")).unionByName(missing.withColumn("source", F.lit("archive")))
