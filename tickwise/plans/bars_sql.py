"""DuckDB statements of what the bar jobs return, used by the tests.

Each statement reads the stored tables registered as views under their own
names and states what the matching job in :mod:`tickwise.plans.bars` returns.
"""

# Decoding rules: a value is usable only as a JSON object; a price must be a
# JSON number and the volume a JSON integer, otherwise the field is null and
# the message corrupt; the time text must be exactly yyyy-MM-dd HH:mm:ss.
DECODED_BARS_CTE = r"""
msgs AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS symbol, decode(value) AS v,
         "timestamp" AS broker_ts
  FROM bar_messages
),
valid AS (
  SELECT *, coalesce(json_valid(v), false) AS is_json FROM msgs
),
obj AS (
  SELECT * REPLACE (CASE WHEN is_json THEN v ELSE '{}' END AS v),
         is_json AND json_type(CASE WHEN is_json THEN v ELSE '{}' END) = 'OBJECT' AS is_obj
  FROM valid
),
typed AS (
  SELECT "partition", "offset", symbol, broker_ts, is_obj,
    CASE WHEN is_obj THEN json_extract_string(v, '$.timestamp') END AS timestamp_text,
    CASE WHEN is_obj THEN json_type(v, '$.open') END AS t_open,
    CASE WHEN is_obj THEN json_type(v, '$.high') END AS t_high,
    CASE WHEN is_obj THEN json_type(v, '$.low') END AS t_low,
    CASE WHEN is_obj THEN json_type(v, '$.close') END AS t_close,
    CASE WHEN is_obj THEN json_type(v, '$.volume') END AS t_volume,
    CASE WHEN is_obj THEN json_extract(v, '$.open') END AS j_open,
    CASE WHEN is_obj THEN json_extract(v, '$.high') END AS j_high,
    CASE WHEN is_obj THEN json_extract(v, '$.low') END AS j_low,
    CASE WHEN is_obj THEN json_extract(v, '$.close') END AS j_close,
    CASE WHEN is_obj THEN json_extract(v, '$.volume') END AS j_volume
  FROM obj
),
decoded AS (
  SELECT "partition", "offset", symbol, timestamp_text,
    CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN timezone('UTC', try_strptime(timestamp_text, '%Y-%m-%d %H:%M:%S')) END AS ts,
    CASE WHEN t_open IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j_open AS DOUBLE) END AS open,
    CASE WHEN t_high IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j_high AS DOUBLE) END AS high,
    CASE WHEN t_low IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j_low AS DOUBLE) END AS low,
    CASE WHEN t_close IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j_close AS DOUBLE) END AS close,
    CASE WHEN t_volume IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j_volume AS BIGINT) END AS volume,
    NOT is_obj
      OR coalesce(t_open NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_high NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_low NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_close NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_volume NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_volume IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j_volume AS BIGINT) IS NULL, false) AS corrupt,
    broker_ts
  FROM typed
),
reasoned AS (
  SELECT *,
    CASE WHEN symbol IS NULL THEN 'null_key'
         WHEN corrupt THEN 'corrupt'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN isnan(open) OR isinf(open) OR isnan(high) OR isinf(high)
           OR isnan(low) OR isinf(low) OR isnan(close) OR isinf(close) THEN 'non_finite'
    END AS reason
  FROM decoded
),
clean AS (
  SELECT symbol, ts, open, high, low, close, volume, "partition", "offset"
  FROM reasoned WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY "offset" DESC) = 1
)
"""

# Half-up rounding of a double's shortest decimal text, as Spark's round does.
INDICATORS_CTE = r"""
lagged AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close FROM clean
),
changes AS (
  SELECT *, close - prev_close AS change,
    CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0e0 END AS gain,
    CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0e0 END AS loss
  FROM lagged
),
framed AS (
  SELECT *,
    avg(close) OVER f AS ma_raw, avg(gain) OVER f AS avg_gain, avg(loss) OVER f AS avg_loss
  FROM changes
  WINDOW f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
indicators AS (
  SELECT *,
    CAST(round(CAST(CAST(ma_raw AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS moving_average,
    CAST(round(CAST(CAST(CASE WHEN prev_close IS NOT NULL
                              THEN (2e0 / 15) * close + (1 - 2e0 / 15) * prev_close
                              ELSE close END AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS ema,
    CASE WHEN avg_loss = 0 THEN NULL ELSE avg_gain / avg_loss END AS rs,
    CAST(round(CAST(CAST(CASE WHEN avg_loss = 0 THEN 100e0
                              ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS VARCHAR)
                    AS DECIMAL(38, 20)), 4) AS DOUBLE) AS rsi
  FROM framed
),
signals AS (
  SELECT *,
    CASE WHEN rsi < 30 AND close < ema THEN 'buy'
         WHEN rsi > 70 AND close > ema THEN 'sell'
         ELSE 'hold' END AS signal
  FROM indicators
)
"""

CLEAN_BARS_SQL = "WITH " + DECODED_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, volume, "partition", "offset" FROM clean
"""

QUARANTINE_SQL = "WITH " + DECODED_BARS_CTE + """
SELECT "partition", "offset", symbol, reason FROM reasoned
"""

WITH_INDICATORS_SQL = "WITH " + DECODED_BARS_CTE + "," + INDICATORS_CTE + """
SELECT symbol, ts, open, high, low, close, volume, moving_average, ema, rsi FROM indicators
"""

TRADING_SIGNAL_SQL = "WITH " + DECODED_BARS_CTE + "," + INDICATORS_CTE + """
SELECT symbol, ts, close, ema, rsi, signal FROM signals
"""

DAILY_SIGNAL_SUMMARY_SQL = "WITH " + DECODED_BARS_CTE + "," + INDICATORS_CTE + """
SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) FILTER (WHERE signal = 'buy') AS buys,
  count(*) FILTER (WHERE signal = 'sell') AS sells,
  count(*) FILTER (WHERE signal = 'hold') AS holds,
  arg_min_null(close, ts) AS first_close, arg_max_null(close, ts) AS last_close
FROM signals GROUP BY ALL
"""

_SERIES = "WITH " + DECODED_BARS_CTE + "," + INDICATORS_CTE

DECODE_BARS_SQL = "WITH " + DECODED_BARS_CTE + """
SELECT "partition", "offset", symbol, timestamp_text, ts, open, high, low, close, volume, corrupt, broker_ts
FROM decoded
"""

PARSE_EVENT_TIME_SQL = "WITH " + DECODED_BARS_CTE + """
SELECT "partition", "offset", timestamp_text, ts FROM decoded
"""

MOVING_AVERAGE_SQL = _SERIES + "SELECT symbol, ts, close, moving_average FROM indicators"
PREVIOUS_CLOSE_SQL = _SERIES + "SELECT symbol, ts, close, prev_close FROM indicators"
EMA_TWO_POINT_SQL = _SERIES + "SELECT symbol, ts, close, ema FROM indicators"
PRICE_CHANGE_SQL = _SERIES + "SELECT symbol, ts, change FROM indicators"
GAIN_LOSS_SQL = _SERIES + "SELECT symbol, ts, gain, loss FROM indicators"
AVERAGE_GAIN_LOSS_SQL = _SERIES + "SELECT symbol, ts, avg_gain, avg_loss FROM indicators"
RELATIVE_STRENGTH_SQL = _SERIES + "SELECT symbol, ts, rs FROM indicators"
RSI_SQL = _SERIES + "SELECT symbol, ts, rsi FROM indicators"

CANDLESTICK_SERIES_SQL = "WITH " + DECODED_BARS_CTE + """
SELECT symbol, epoch_ms(ts) AS epoch_ms, open, close, low, high,
  CAST(sign(close - open) AS INTEGER) AS direction
FROM clean
"""

CHRONOLOGICAL_BARS_SQL = "WITH " + DECODED_BARS_CTE + """
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS position, close FROM clean
"""

LATEST_INDICATOR_SNAPSHOT_SQL = _SERIES + """
SELECT symbol, ts, close, moving_average, ema, rsi, signal, bars FROM (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS bars,
         row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn
  FROM signals
) WHERE rn = 1
"""

SIGNAL_TRANSITIONS_SQL = _SERIES + """
SELECT symbol, ts, close, signal, previous_signal FROM (
  SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS previous_signal FROM signals
) WHERE previous_signal IS NULL OR previous_signal <> signal
"""

SIGNALS_BY_VENUE_SQL = _SERIES + """
SELECT t.venue, t.currency, CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT s.symbol) AS symbols,
  count(*) FILTER (WHERE signal = 'buy') AS buys,
  count(*) FILTER (WHERE signal = 'sell') AS sells,
  count(*) FILTER (WHERE signal = 'hold') AS holds
FROM signals s JOIN tickers t ON t.symbol = s.symbol
GROUP BY ALL
"""

UNLISTED_SYMBOLS_SQL = """
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS symbol, "timestamp" FROM bar_messages WHERE key IS NOT NULL
)
SELECT symbol, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM msgs WHERE symbol NOT IN (SELECT symbol FROM tickers WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

BAR_QUALITY_REPORT_SQL = "WITH " + DECODED_BARS_CTE + """,
copies AS (
  SELECT "partition", "offset", count(*) AS n FROM bar_messages GROUP BY ALL
),
per_message AS (
  SELECT r.*, c.n FROM reasoned r JOIN copies c USING ("partition", "offset")
)
SELECT symbol,
  count(*) AS messages,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason = 'null_key') AS null_key,
  count(*) FILTER (WHERE reason = 'corrupt') AS corrupt,
  count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE reason = 'non_finite') AS non_finite,
  count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT ts) FILTER (WHERE reason IS NULL) AS superseded,
  CAST(sum(n) - count(*) AS BIGINT) AS archive_repeats
FROM per_message GROUP BY symbol
"""

ENCODE_BARS_KEYS_SQL = "WITH " + DECODED_BARS_CTE + "SELECT symbol, ts FROM clean"

# Per symbol in offset order, a bar is late when an earlier accepted bar had
# the same or a later time; the rest form the series for the indicators.
CONTINUOUS_CTE = r"""
accepted AS (
  SELECT * FROM reasoned WHERE reason IS NULL
),
flagged AS (
  SELECT *,
    max(ts) OVER (PARTITION BY symbol ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM accepted
),
marked AS (
  SELECT *, coalesce(ts <= prior_max, false) AS late FROM flagged
),
series_lag AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS seq
  FROM marked WHERE NOT late
),
series_chg AS (
  SELECT *,
    CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0e0 END AS gain,
    CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0e0 END AS loss
  FROM series_lag
),
series_frame AS (
  SELECT *, avg(close) OVER f AS ma_raw, avg(gain) OVER f AS avg_gain, avg(loss) OVER f AS avg_loss
  FROM series_chg
  WINDOW f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
series_out AS (
  SELECT *,
    CAST(round(CAST(CAST(ma_raw AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS moving_average,
    CAST(round(CAST(CAST(CASE WHEN prev_close IS NOT NULL
                              THEN (2e0 / 15) * close + (1 - 2e0 / 15) * prev_close
                              ELSE close END AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS ema,
    CAST(round(CAST(CAST(CASE WHEN avg_loss = 0 THEN 100e0
                              ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS VARCHAR)
                    AS DECIMAL(38, 20)), 4) AS DOUBLE) AS rsi
  FROM series_frame
),
continuous AS (
  SELECT "partition", "offset", symbol, ts, open, high, low, close, volume, broker_ts, prior_max,
         moving_average, ema, rsi, late, seq FROM series_out
  UNION ALL
  SELECT "partition", "offset", symbol, ts, open, high, low, close, volume, broker_ts, prior_max,
         NULL, NULL, NULL, late, NULL FROM marked WHERE late
)
"""

_CONTINUOUS = "WITH " + DECODED_BARS_CTE + "," + CONTINUOUS_CTE

CONTINUOUS_INDICATORS_SQL = _CONTINUOUS + """
SELECT "partition", "offset", symbol, ts, close, moving_average, ema, rsi, late FROM continuous
"""

ANALYZE_BAR_STREAM_SQL = _CONTINUOUS + """
SELECT symbol, ts, open, high, low, close, volume, moving_average, ema, rsi, "partition", "offset",
       CAST(seq AS BIGINT) AS seq
FROM continuous WHERE NOT late
"""

APPEND_INDICATOR_HISTORY_SQL = _CONTINUOUS + """
SELECT symbol, CAST(seq AS BIGINT) AS seq,
  CAST(date_diff('day', DATE '1970-01-01', CAST(broker_ts AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS batch_id,
  ts, close, moving_average, ema, rsi
FROM continuous WHERE NOT late
"""

LATE_BAR_REPORT_SQL = _CONTINUOUS + """
SELECT symbol, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
  count(*) AS accepted, count(*) FILTER (WHERE late) AS late,
  max(CASE WHEN late THEN CAST(epoch(prior_max) - epoch(ts) AS BIGINT) END) AS max_lag_seconds
FROM continuous GROUP BY ALL
"""

BATCH_SCOPED_INDICATORS_SQL = "WITH " + DECODED_BARS_CTE + r""",
batched AS (
  SELECT *, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS batch_day FROM reasoned WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE), ts
                             ORDER BY "offset" DESC) = 1
),
b_lag AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol, batch_day ORDER BY ts) AS prev_close FROM batched
),
b_chg AS (
  SELECT *,
    CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0e0 END AS gain,
    CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0e0 END AS loss
  FROM b_lag
),
b_frame AS (
  SELECT *, avg(close) OVER f AS ma_raw, avg(gain) OVER f AS avg_gain, avg(loss) OVER f AS avg_loss
  FROM b_chg
  WINDOW f AS (PARTITION BY symbol, batch_day ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
b_out AS (
  SELECT *,
    CAST(round(CAST(CAST(ma_raw AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS moving_average,
    CAST(round(CAST(CAST(CASE WHEN prev_close IS NOT NULL
                              THEN (2e0 / 15) * close + (1 - 2e0 / 15) * prev_close
                              ELSE close END AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS ema,
    CAST(round(CAST(CAST(CASE WHEN avg_loss = 0 THEN 100e0
                              ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS VARCHAR)
                    AS DECIMAL(38, 20)), 4) AS DOUBLE) AS rsi
  FROM b_frame
)
SELECT symbol, batch_day, ts, close, moving_average, ema, rsi,
  CASE WHEN rsi < 30 AND close < ema THEN 'buy'
       WHEN rsi > 70 AND close > ema THEN 'sell'
       ELSE 'hold' END AS signal
FROM b_out
"""

# The recursive EMA walked row by row over each symbol's closes in time order.
EMA_RECURSIVE_SQL = "WITH RECURSIVE " + DECODED_BARS_CTE + r""",
ordered AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM clean
),
walk(symbol, rn, ts, close, e, out) AS (
  SELECT symbol, rn, ts, close, close, close FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.symbol, o.rn, o.ts, o.close,
    CASE WHEN o.close IS NULL THEN w.e
         WHEN w.e IS NULL THEN o.close
         ELSE (2e0 / 15) * o.close + (1 - 2e0 / 15) * w.e END,
    CASE WHEN o.close IS NULL THEN NULL
         WHEN w.e IS NULL THEN o.close
         ELSE (2e0 / 15) * o.close + (1 - 2e0 / 15) * w.e END
  FROM walk w JOIN ordered o ON o.symbol = w.symbol AND o.rn = w.rn + 1
)
SELECT symbol, ts, close,
  CAST(round(CAST(CAST(out AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS ema
FROM walk
"""

WITH_INDICATORS_RECURSIVE_SQL = "WITH RECURSIVE " + DECODED_BARS_CTE + "," + INDICATORS_CTE + r""",
ordered AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM clean
),
walk(symbol, rn, ts, close, e, out) AS (
  SELECT symbol, rn, ts, close, close, close FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.symbol, o.rn, o.ts, o.close,
    CASE WHEN o.close IS NULL THEN w.e WHEN w.e IS NULL THEN o.close
         ELSE (2e0 / 15) * o.close + (1 - 2e0 / 15) * w.e END,
    CASE WHEN o.close IS NULL THEN NULL WHEN w.e IS NULL THEN o.close
         ELSE (2e0 / 15) * o.close + (1 - 2e0 / 15) * w.e END
  FROM walk w JOIN ordered o ON o.symbol = w.symbol AND o.rn = w.rn + 1
),
joined AS (
  SELECT i.symbol, i.ts, i.close, i.moving_average,
    CAST(round(CAST(CAST(w.out AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS ema, i.rsi
  FROM indicators i JOIN walk w USING (symbol, ts)
)
SELECT symbol, ts, close, moving_average, ema, rsi,
  CASE WHEN rsi < 30 AND close < ema THEN 'buy'
       WHEN rsi > 70 AND close > ema THEN 'sell'
       ELSE 'hold' END AS signal
FROM joined
"""

CONTINUOUS_INDICATORS_RECURSIVE_SQL = "WITH RECURSIVE " + DECODED_BARS_CTE + "," + CONTINUOUS_CTE + r""",
walk(symbol, seq, "partition", "offset", e, out) AS (
  SELECT symbol, seq, "partition", "offset", close, close FROM series_out WHERE seq = 0
  UNION ALL
  SELECT o.symbol, o.seq, o."partition", o."offset",
    CASE WHEN o.close IS NULL THEN w.e WHEN w.e IS NULL THEN o.close
         ELSE (2e0 / 15) * o.close + (1 - 2e0 / 15) * w.e END,
    CASE WHEN o.close IS NULL THEN NULL WHEN w.e IS NULL THEN o.close
         ELSE (2e0 / 15) * o.close + (1 - 2e0 / 15) * w.e END
  FROM walk w JOIN series_out o ON o.symbol = w.symbol AND o.seq = w.seq + 1
)
SELECT c."partition", c."offset", c.symbol, c.ts, c.close, c.moving_average,
  CASE WHEN c.late THEN NULL
       ELSE CAST(round(CAST(CAST(w.out AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) END AS ema,
  c.rsi, c.late
FROM continuous c LEFT JOIN walk w ON w."partition" = c."partition" AND w."offset" = c."offset" AND NOT c.late
"""

DAILY_INDICATORS_SQL = "WITH " + DECODED_BARS_CTE + """,
daily AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS ts, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, 0 AS "partition", 0 AS "offset"
  FROM clean GROUP BY ALL
),
""" + INDICATORS_CTE.replace("FROM clean", "FROM daily") + """
SELECT symbol, ts AS day, open, high, low, close, volume, moving_average, ema, rsi,
  CASE WHEN rsi < 30 AND close < ema THEN 'buy'
       WHEN rsi > 70 AND close > ema THEN 'sell'
       ELSE 'hold' END AS signal
FROM indicators
"""

BACKTEST_SIGNALS_SQL = "WITH acted AS (SELECT * FROM (" + TRADING_SIGNAL_SQL + """) WHERE signal <> 'hold'),
changes AS (
  SELECT * FROM (SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS previous FROM acted)
  WHERE previous IS DISTINCT FROM signal
),
paired AS (
  SELECT *, lead(ts) OVER w AS sell_ts, lead(close) OVER w AS sell_close
  FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts AS buy_ts, close AS buy_close, sell_ts, sell_close,
  CASE WHEN close <> 0 THEN sell_close / close - 1 END AS gain
FROM paired WHERE signal = 'buy'
"""

HISTORY_REPAIR_SQL = "SELECT r.symbol, r.ts, row_number() OVER (PARTITION BY r.symbol ORDER BY r.ts) - 1 AS seq," + """
  r.close, r.moving_average, r.ema, r.rsi, p.symbol IS NOT NULL AS published,
  p.close AS old_close, p.moving_average AS old_moving_average, p.ema AS old_ema, p.rsi AS old_rsi
FROM (""" + WITH_INDICATORS_SQL + ") r LEFT JOIN (SELECT * FROM (" + CONTINUOUS_INDICATORS_SQL + """) WHERE NOT late) p
  ON p.symbol = r.symbol AND p.ts = r.ts
"""
