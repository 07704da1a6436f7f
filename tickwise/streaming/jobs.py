"""Streaming jobs with checkpoints and idempotent sinks.

Every job takes a streaming DataFrame of topic messages (``key``, ``value``,
``partition``, ``offset``, ``timestamp``) -- from a broker or from stored
topic files -- plus output and checkpoint folders. Offsets and operator state
live in the checkpoint, so a stopped job resumes where it left off. Outputs
written from ``foreachBatch`` go to one folder per micro-batch and are
overwritten on replay, so a batch re-run after a failure adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwise.functions.messages import encode_indicator_value, encode_key
from tickwise.functions.numbers import round_indicator
from tickwise.functions.times import epoch_day
from tickwise.operators import bars as bar_ops
from tickwise.operators import feeds as feed_ops
from tickwise.operators import quotes as quote_ops
from tickwise.operators import topics as topic_ops
from tickwise.operators.indicators import indicators_over_series, with_signal
from tickwise.session import configure
from tickwise.sources.months import stream_months
from tickwise.streaming.sessions import live_deliveries
from tickwise.streaming.state import (
    OUTPUT_SCHEMA,
    PASS_THROUGH,
    RELEASE_OUTPUT_SCHEMA,
    RELEASE_STATE_SCHEMA,
    STATE_SCHEMA,
    WaitingSeries,
    continuous_state_function,
    release_state_function,
)

EPOCH = "_epoch"
SYMBOL_GROUPS = 512  # symbols are handled in so many groups, so a micro-batch's calls into Python do not grow with them

# Successive messages go to nearly the same sessions. Unencoded ids on long pages let zstd see that: the lists of
# sessions then take little space, however many deliveries there are.
DELIVERY_FILES = {
    "compression": "zstd",
    "parquet.enable.dictionary#session_id": "false",
    "parquet.enable.dictionary#subscriber_id": "false",
    "parquet.page.row.count.limit": "1000000",
}


def _timestamp_from_us(c):
    return F.timestamp_micros(c)


def continuous_indicators(messages: DataFrame, n: int = 14, ema: str = "two_point", wait: str | None = None) -> DataFrame:
    """Indicators over a bar-message stream with each symbol's window kept in state.

    One output row per accepted message, with ``late``, ``seq`` (place in the
    symbol's series, null when late) and rounded indicators. A message that comes
    in a later micro-batch than higher offsets of its symbol is late and marked
    ``behind``. So is a copy of an earlier message: read the stored output through
    ``one_row_per_message``.

    A broker gives each symbol's messages in offset order. Where other sources do not, name a ``wait``, such as
    ``2 hours``: messages then wait until the stream has broker times that much later, and those that come
    out of order within it take their right place.
    """
    if wait:
        configure(messages.sparkSession)
        messages = messages.withWatermark("timestamp", wait)
    accepted = bar_ops.with_reason(bar_ops.decode_bars(messages)).where(F.col("reason").isNull())
    keyed = accepted.withColumns({"ts_us": F.unix_micros(F.col("ts")), "broker_us": F.unix_micros(F.col("broker_ts"))})
    if wait:
        # A computed time is no event time to Spark, which would drop what comes behind the watermark.
        keyed = keyed.withColumn("broker_ts", F.timestamp_micros("broker_us"))
        walked = keyed.groupBy("symbol").transformWithStateInPandas(WaitingSeries(n, ema), OUTPUT_SCHEMA, "append", "EventTime")
    else:
        group = F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).alias("symbol_group")
        needed = keyed.select(group, *[name for name, _ in PASS_THROUGH], "ts_us")
        walked = needed.groupBy("symbol_group").applyInPandasWithState(
            continuous_state_function(n, ema), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
    return walked.select(
        *[c for c in OUTPUT_SCHEMA.fieldNames() if not c.endswith("_raw") and c != "prior_max_us"],
        _timestamp_from_us(F.col("prior_max_us")).alias("prior_max"),
        round_indicator(F.col("ma_raw")).alias("moving_average"),
        round_indicator(F.col("ema_raw")).alias("ema"),
        round_indicator(F.col("rsi_raw")).alias("rsi"),
    )


def one_row_per_message(rows: DataFrame) -> DataFrame:
    """Stored analyzer rows without those of repeated messages; every message keeps one row.

    Only messages marked ``behind`` can repeat others. They are few as a rule, so their
    ids are the small side of both joins.
    """
    on_time, behind = rows.where(~F.col("behind")), rows.where("behind").dropDuplicates(bar_ops.MESSAGE_ID)
    ids = behind.select(*bar_ops.MESSAGE_ID)
    repeated = on_time.select(*bar_ops.MESSAGE_ID).join(ids, bar_ops.MESSAGE_ID, "left_semi")
    return on_time.unionByName(behind.join(repeated, bar_ops.MESSAGE_ID, "left_anti"))


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], root: str, **options: str):
    """A ``foreachBatch`` handler writing each named output of a micro-batch to
    ``<root>/<name>/_epoch=<id>``, replacing that folder on replay. ``options`` are those of the Parquet writer.

    An empty output still leaves a file with its schema, so the whole output
    can always be read back.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for name, build in outputs.items():
                build(batch).write.options(**options).mode("overwrite").parquet(f"{root}/{name}/{EPOCH}={epoch_id}")
        finally:
            batch.unpersist()

    return handle


def read_output(spark, root: str, name: str) -> DataFrame:
    """Read a ``batch_writer`` output (all micro-batches)."""
    return spark.read.parquet(f"{root}/{name}")


def _run(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes it exactly-once. ``options`` are those of the Parquet writer."""
    writer = stream.writeStream.format("parquet").options(**options).option("path", path)
    return _run(writer.outputMode("append"), checkpoint, trigger)


def start_batches(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _run(stream.writeStream.foreachBatch(handler), checkpoint, trigger)


def history_rows(rows: DataFrame) -> DataFrame:
    """Non-late analyzer rows as history rows: ``batch_id`` is the UTC day of arrival."""
    return rows.where(~F.col("late")).withColumn("batch_id", epoch_day(F.col("broker_ts")))


def indicator_topic_rows(rows: DataFrame) -> DataFrame:
    """Non-late analyzer rows as indicator topic messages keyed by symbol."""
    return rows.where(~F.col("late")).select(
        encode_key(F.col("symbol")).alias("key"), encode_indicator_value().alias("value"),
        "symbol", "partition", "offset",
    )


def start_analyzer(messages: DataFrame, out: str, checkpoints: str, n: int = 14, ema: str = "two_point",
                   trigger: dict | None = None, wait: str | None = None) -> list[StreamingQuery]:
    """The analyzer: quarantine, rolling indicators per symbol, indicator topic and history.

    Two queries share the source: one writes rejected messages with their
    reason and raw value to ``<out>/rejected``; the other keeps the per-symbol
    windows and, for every micro-batch, writes the indicator topic messages
    (``<out>/indicator_topic``), the history rows with their ``batch_id``
    (``<out>/history``) and late bars (``<out>/late``), each in one folder per
    micro-batch that a replay overwrites. The reason of a late bar is ``late``, or
    ``behind`` if higher offsets of its symbol were handled in an earlier micro-batch (see ``continuous_indicators`` for ``wait``).
    """
    q_rejected = start_file_sink(rejected_messages(messages), f"{out}/rejected", f"{checkpoints}/rejected", trigger)
    rows = continuous_indicators(messages, n, ema, wait)

    def late_rows(df: DataFrame) -> DataFrame:
        return df.where(F.col("late")).select(
            "partition", "offset", "symbol", "ts", "broker_ts",
            F.when(F.col("behind"), "behind").otherwise("late").alias("reason"),
        )

    handler = batch_writer(
        {"indicator_topic": indicator_topic_rows, "history": history_rows, "late": late_rows},
        out,
    )
    q_rows = start_batches(rows, handler, f"{checkpoints}/analyzer", trigger)
    return [q_rejected, q_rows]


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected bar messages with their reason and raw value, for the quarantine sink."""
    return bar_ops.rejected_messages(messages).select(
        "partition", "offset", "symbol", "timestamp_text", "broker_ts", "reason", "value"
    )


def signal_job(messages: DataFrame) -> DataFrame:
    """Stateless labelling of indicator messages: one signal per message."""
    return topic_ops.label_signals(topic_ops.decode_indicators(messages))


def start_signal_job(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Label every indicator message and write the signal topic and the labelled rows."""
    labelled = signal_job(messages)
    handler = batch_writer(
        {
            "signal_topic": lambda b: topic_ops.signal_messages_out(b.dropDuplicates(bar_ops.MESSAGE_ID)),
            "signals": lambda b: b.dropDuplicates(bar_ops.MESSAGE_ID).select(
                "partition", "offset", "symbol", "ts", "close", "ema", "rsi", "signal"
            ),
        },
        out,
    )
    return start_batches(labelled, handler, checkpoint, trigger)


def start_signal_reader(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode every signal message, hold included, into a Parquet folder."""
    decoded = topic_ops.decode_signals(messages).select(
        "partition", "offset", "symbol", "ts", "close", "ema", "rsi", "signal", "received_at"
    )
    return start_file_sink(decoded, out, checkpoint, trigger)


def start_notifier(messages: DataFrame, sessions: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Deliver each signal message with its alert line to the sessions open when it arrived.

    ``sessions`` is a static table of signal-alerts sessions; each micro-batch
    is matched against it, so sessions opened later get no backlog. The ids of
    handled messages are kept in state, so a copy is not delivered again.
    """
    distinct = messages.dropDuplicates(bar_ops.MESSAGE_ID)
    alerts = topic_ops.with_alert(topic_ops.decode_signals(distinct)).select(
        "partition", "offset", F.col("received_at").alias("published_at"), "alert"
    )

    def deliveries(batch: DataFrame) -> DataFrame:
        return feed_ops.deliver(batch, sessions, "published_at").select(
            "session_id", "subscriber_id", "partition", "offset", "published_at", "alert"
        )

    return start_batches(alerts, batch_writer({"deliveries": deliveries}, out, **DELIVERY_FILES), checkpoint, trigger)


def start_month_replay(archive: DataFrame, out: str, checkpoint: str, months_per_tick: int = 1) -> StreamingQuery:
    """Replay a table of archived responses, some months at a time and the earliest first.

    Each micro-batch writes the bars of its months' accepted responses to ``<out>/bars``. Responses that are not
    accepted contribute nothing; nothing is de-duplicated across responses, so a month fetched twice appears
    twice. The checkpoint holds the last month, so a stopped replay goes on with the next. The archive
    is read in place, filtered by month: partitioned or sorted by month, each tick reads only its part.
    """
    months = [r.month for r in archive.where("month is not null").select("month").distinct().collect()]

    def bars(batch: DataFrame) -> DataFrame:
        due = archive.where(F.col("month").isin([r.month for r in batch.collect()]))
        entries = quote_ops.typed_entries(quote_ops.flatten_payloads(quote_ops.classify_payloads(due)))
        return entries.where(F.col("reason").isNull()).select(
            "request_id", "symbol", "month", "interval", "ts", "open", "high", "low", "close", "volume"
        )

    ticks = stream_months(archive.sparkSession, months, months_per_tick)
    return start_batches(ticks, batch_writer({"bars": bars}, out), checkpoint, {"processingTime": "0 seconds"})


def start_live_topics(spark, servers: str, out: str, checkpoints: str,
                      bar_topic: str = "stock_data", indicator_topic: str = "stock_indicators",
                      signal_topic: str = "trading_signals") -> list[StreamingQuery]:
    """Analyzer and signal job on broker topics, with the indicator topic between them.

    The analyzer reads ``bar_topic`` and, per micro-batch, publishes indicator
    messages to ``indicator_topic`` and appends the history under ``out``; the
    signal job reads ``indicator_topic`` and publishes to ``signal_topic``.
    Each query keeps its offsets in its own checkpoint under ``checkpoints``.
    """
    from tickwise.sources.topics import read_topic_stream, write_topic, write_topic_stream

    bars = read_topic_stream(spark, servers, bar_topic)
    q_rejected = start_file_sink(rejected_messages(bars), f"{out}/rejected", f"{checkpoints}/rejected")
    rows = continuous_indicators(bars)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_topic(indicator_topic_rows(batch), servers, indicator_topic)
            history_rows(batch).write.mode("overwrite").parquet(f"{out}/history/{EPOCH}={epoch_id}")
        finally:
            batch.unpersist()

    q_analyzer = start_batches(rows, publish, f"{checkpoints}/analyzer", {"processingTime": "5 seconds"})
    indicators = read_topic_stream(spark, servers, indicator_topic)
    q_signals = write_topic_stream(
        topic_ops.signal_messages_out(signal_job(indicators)), servers, signal_topic, f"{checkpoints}/signals"
    )
    return [q_rejected, q_analyzer, q_signals]


REQUEST_KEY = ["symbol", "interval", "month"]


def start_archive_ingest(payloads: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Gather the bars of a stream of archived responses; read them with ``read_archive_bars``.

    Each micro-batch adds its newest accepted response per symbol, interval and month:
    the response itself to ``<table>/requests`` and its bars to ``<table>/bars``. Nothing
    stored before is read or written again.
    """

    def requests(batch: DataFrame) -> DataFrame:
        chosen = quote_ops.choose_responses(quote_ops.classify_payloads(batch))
        return chosen.select(*REQUEST_KEY, "request_id", "fetched_at")

    def bars(batch: DataFrame) -> DataFrame:
        entries = quote_ops.ingest_entries(quote_ops.classify_payloads(batch)).where(F.col("reason").isNull())
        return entries.select(*quote_ops.ARCHIVE_BAR_COLUMNS, "month")

    return start_batches(payloads, batch_writer({"bars": bars, "requests": requests}, table), checkpoint, trigger)


def read_archive_bars(spark, table: str) -> DataFrame:
    """Bars of the response fetched last (ties: highest id) per symbol, interval and month.

    It counts whichever micro-batch it came in, and replaces earlier bars even if it has none.
    """
    newest = Window.partitionBy(*REQUEST_KEY).orderBy(*[F.col(c).desc() for c in ("fetched_at", "request_id", EPOCH)])
    requests = read_output(spark, table, "requests").withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    bars, chosen = read_output(spark, table, "bars").alias("bars"), requests.alias("chosen")
    same = [F.col(f"bars.{c}").eqNullSafe(F.col(f"chosen.{c}")) for c in (*REQUEST_KEY, "request_id", EPOCH)]
    return bars.join(chosen, same, "left_semi").drop(EPOCH)


def released_items(log: DataFrame, min_rows: int = 5) -> DataFrame:
    """Released history items, with texts and release times, from a stream of the indicator log."""
    items = log.select("symbol", "seq", "batch_id", "item", F.unix_micros("pushed_at").alias("pushed_us"))
    released = items.groupBy("symbol").applyInPandasWithState(
        release_state_function(min_rows),
        RELEASE_OUTPUT_SCHEMA,
        RELEASE_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return released.withColumn("released_at", _timestamp_from_us(F.col("released_us"))).drop("released_us")


def threshold_release_stream(log: DataFrame, min_rows: int = 5) -> DataFrame:
    """Positions of released history items and the poll that released them (see ``release_state_function``)."""
    return released_items(log, min_rows).select("symbol", "seq", "release_batch_id")


def start_live_feed(log: DataFrame, sessions: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    min_rows: int = 5) -> StreamingQuery:
    """Release a stream of history items and deliver each release to the sessions open at its time.

    Items still waiting stay in state, so a restarted job neither loses nor repeats a delivery.
    ``log`` has to come in ``batch_id`` order, a poll within one micro-batch.
    """

    def deliveries(batch: DataFrame) -> DataFrame:
        return feed_ops.deliver(batch, sessions, "released_at").select(
            "session_id", "subscriber_id", "symbol", "seq", "released_at", "item"
        )

    return start_batches(released_items(log, min_rows), batch_writer({"deliveries": deliveries}, out, **DELIVERY_FILES), checkpoint, trigger)


def start_live_sessions(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        wait: str = "1 hour") -> StreamingQuery:
    """Deliver a stream of messages and session events, see ``live_feed``, to the sessions open at each message's time.

    Sessions may connect and disconnect while the job runs. Each micro-batch writes its deliveries to ``out``.
    """
    return start_file_sink(live_deliveries(feed, wait), out, checkpoint, trigger, **DELIVERY_FILES)


def batch_scoped_rows(batch: DataFrame) -> DataFrame:
    """Indicators computed over one micro-batch alone, restarting at every batch.

    Within the batch, one bar per symbol and time (the highest offset) forms
    each symbol's series, and the windows see nothing from earlier batches.
    """
    accepted = bar_ops.accepted_bars(batch).withColumn("batch_day", F.to_date("broker_ts"))
    series = bar_ops.clean_series(accepted)
    enriched = indicators_over_series(series)
    return with_signal(enriched).select(
        "symbol", "batch_day", "ts", "close", "moving_average", "ema", "rsi", "signal"
    )


def start_batch_scoped(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The analyzer as a per-micro-batch job: each batch's indicators restart from nothing."""
    return start_batches(messages, batch_writer({"indicators": batch_scoped_rows}, out), checkpoint, trigger)


def start_fan_out(log: DataFrame, sessions: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Deliver a stream of history items to the static indicator-feed sessions open when each was pushed."""

    def deliveries(batch: DataFrame) -> DataFrame:
        items = feed_ops.distinct_log(batch).select("symbol", "seq", F.col("pushed_at").alias("published_at"))
        return feed_ops.deliver(items, sessions, "published_at").select(
            "session_id", "subscriber_id", "symbol", "seq", "published_at"
        )

    return start_batches(log, batch_writer({"deliveries": deliveries}, out, **DELIVERY_FILES), checkpoint, trigger)


def topic_rows(messages: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages as rows of a file-backed topic, stamped with the time they were published, and the columns ``keep``."""
    return messages.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), *keep,
    )


def traced_signals(labelled: DataFrame) -> DataFrame:
    """Labelled indicator messages as rows of a signal topic, with their label and the time they were published themselves."""
    traced = ("symbol", "ts", "signal", "indicator_published_at")
    labelled = labelled.withColumn("indicator_published_at", F.col("broker_ts"))
    return topic_rows(topic_ops.signal_messages_out(labelled, keep=traced), "signals", keep=traced)


def start_two_stage(bars: DataFrame, spark, out: str, checkpoints: str,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Analyzer then signal job, joined by an indicator topic held as files under ``out``.

    The analyzer publishes indicator messages to ``<out>/indicator_topic``; the
    signal job reads that folder as a stream and publishes signal messages to
    ``<out>/signal_topic``. Each topic row carries the time it was published.
    """
    rows = continuous_indicators(bars)
    q_analyzer = start_batches(
        rows,
        batch_writer({"indicator_topic": lambda b: topic_rows(indicator_topic_rows(b), "indicators")}, out),
        f"{checkpoints}/analyzer",
        trigger,
    )
    q_analyzer.awaitTermination()
    topic_schema = spark.read.parquet(f"{out}/indicator_topic").schema
    indicators = spark.readStream.schema(topic_schema).parquet(f"{out}/indicator_topic")
    q_signals = start_batches(
        signal_job(indicators), batch_writer({"signal_topic": traced_signals}, out), f"{checkpoints}/signals", trigger
    )
    return [q_analyzer, q_signals]
