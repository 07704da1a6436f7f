"""DuckDB statements of what the quote archive jobs return, used by the tests."""

from tickwise.plans.bars_sql import DECODED_BARS_CTE

# A response is ok when its status is 200 and its body is a JSON object whose
# key 'Time Series (<interval>)' holds an object.
PAYLOADS_CTE = r"""
q_raw AS (
  SELECT *, 'Time Series (' || interval || ')' AS skey,
         CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END AS jbody
  FROM quote_payloads
),
q_series AS (
  SELECT *, CASE WHEN json_type(jbody) = 'OBJECT' THEN json_extract(jbody, '$."' || skey || '"') END AS series
  FROM q_raw
),
q_classified AS (
  SELECT request_id, symbol, month, interval, status, fetched_at, series,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN coalesce(json_type(series) = 'OBJECT', false) THEN 'ok'
         ELSE 'unexpected_format' END AS outcome
  FROM q_series
),
q_counted AS (
  SELECT *, CAST(CASE WHEN outcome = 'ok' THEN len(json_keys(series)) ELSE 0 END AS BIGINT) AS entries
  FROM q_classified
),
q_flat AS (
  SELECT request_id, symbol, month, interval, fetched_at, entry_time,
    json_extract(series, '$."' || entry_time || '"') AS entry
  FROM (SELECT *, unnest(json_keys(series)) AS entry_time FROM q_counted WHERE outcome = 'ok')
),
q_fields AS (
  SELECT request_id, symbol, month, interval, fetched_at, entry_time,
    json_extract_string(entry, '$."1. open"') AS open_text,
    json_extract_string(entry, '$."2. high"') AS high_text,
    json_extract_string(entry, '$."3. low"') AS low_text,
    json_extract_string(entry, '$."4. close"') AS close_text,
    json_extract_string(entry, '$."5. volume"') AS volume_text
  FROM q_flat
),
q_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(entry_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN timezone('UTC', try_strptime(entry_time, '%Y-%m-%d %H:%M:%S')) END AS ts,
    CASE WHEN regexp_full_match(open_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(open_text AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(high_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(high_text AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(low_text AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(close_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(close_text AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(volume_text, '[0-9]+') THEN TRY_CAST(volume_text AS BIGINT) END AS volume_digits,
    CASE WHEN regexp_full_match(volume_text, '[+-]?[0-9]+') THEN TRY_CAST(volume_text AS BIGINT) END AS volume
  FROM q_fields
),
q_kept AS (
  SELECT * FROM q_typed
  WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
),
q_chosen AS (
  SELECT * FROM q_counted WHERE outcome = 'ok'
  QUALIFY row_number() OVER (PARTITION BY symbol, interval, month ORDER BY fetched_at DESC, request_id DESC) = 1
),
archive AS (
  SELECT v.symbol, v.interval, v.ts, v.open, v.high, v.low, v.close, v.volume, v.request_id, v.month
  FROM q_kept v JOIN q_chosen c USING (request_id)
)
"""

_Q = "WITH " + PAYLOADS_CTE

CLASSIFY_PAYLOADS_SQL = _Q + """
SELECT request_id, symbol, month, interval, status, outcome, entries FROM q_counted
"""

FLATTEN_PAYLOADS_SQL = _Q + """
SELECT request_id, symbol, interval, entry_time, open_text, high_text, low_text, close_text, volume_text
FROM q_fields
"""

CAST_QUOTE_FIELDS_SQL = _Q + """
SELECT request_id, symbol, interval, ts, open, high, low, close, volume_digits AS volume,
  CAST((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
       + (volume_digits IS NULL)::INT AS INTEGER) AS bad_fields
FROM q_typed
"""

INGEST_QUOTE_ARCHIVE_SQL = _Q + """
SELECT symbol, interval, ts, open, high, low, close, volume, request_id FROM archive
"""

REPLAY_MONTHS_SQL = _Q + """
SELECT request_id, symbol, month, interval, ts, open, high, low, close, volume FROM q_kept
"""

MONTH_BACKFILL_PLAN_SQL = r"""
WITH starts AS (
  SELECT symbol, interval,
    greatest(coalesce(CAST(try_strptime(listed_month || '-01', '%Y-%m-%d') AS DATE), DATE '2009-02-01'),
             DATE '2009-02-01') AS first_month
  FROM tickers WHERE active
)
SELECT symbol, strftime(m, '%Y-%m') AS month, interval
FROM starts, unnest(generate_series(CAST(first_month AS TIMESTAMP), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS g(m)
WHERE first_month <= DATE '2024-06-01'
"""

BACKFILL_GAPS_SQL = "WITH " + PAYLOADS_CTE + r""",
starts AS (
  SELECT symbol, interval,
    greatest(coalesce(CAST(try_strptime(listed_month || '-01', '%Y-%m-%d') AS DATE), DATE '2009-02-01'),
             DATE '2009-02-01') AS first_month
  FROM tickers WHERE active
),
plan AS (
  SELECT symbol, strftime(m, '%Y-%m') AS month, interval
  FROM starts, unnest(generate_series(CAST(first_month AS TIMESTAMP), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS g(m)
  WHERE first_month <= DATE '2024-06-01'
),
tried AS (
  SELECT symbol, month, interval, count(*) AS attempts,
    arg_max(status, (fetched_at, request_id)) AS last_status,
    bool_or(outcome = 'ok') AS covered
  FROM q_counted GROUP BY ALL
)
SELECT plan.symbol, plan.month, plan.interval, coalesce(tried.attempts, 0) AS attempts, tried.last_status
FROM plan LEFT JOIN tried USING (symbol, month, interval)
WHERE NOT coalesce(tried.covered, false)
"""

PAYLOAD_INGEST_REPORT_SQL = _Q + """,
fetch_stats AS (
  SELECT symbol, month, interval, count(*) AS fetches,
    count(*) FILTER (WHERE outcome = 'ok') AS ok,
    count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
    count(*) FILTER (WHERE outcome = 'unexpected_format') AS unexpected_format
  FROM q_counted GROUP BY ALL
),
chosen_stats AS (
  SELECT c.symbol, c.month, c.interval, c.request_id AS chosen_request_id, c.entries,
    (SELECT count(*) FROM q_kept v WHERE v.request_id = c.request_id) AS valid_entries
  FROM q_chosen c
)
SELECT f.symbol, f.month, f.interval, f.fetches, f.ok, f.http_error, f.unexpected_format,
  c.chosen_request_id, coalesce(c.entries, 0) AS entries, CAST(coalesce(c.valid_entries, 0) AS BIGINT) AS valid_entries
FROM fetch_stats f LEFT JOIN chosen_stats c USING (symbol, month, interval)
"""

_HOURLY_INDICATORS = r"""
hourly AS (
  SELECT symbol, ts, close FROM archive WHERE interval = '60min'
),
h_lag AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close FROM hourly
),
h_chg AS (
  SELECT *,
    CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0e0 END AS gain,
    CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0e0 END AS loss
  FROM h_lag
),
h_frame AS (
  SELECT *, avg(close) OVER f AS ma_raw, avg(gain) OVER f AS avg_gain, avg(loss) OVER f AS avg_loss
  FROM h_chg WINDOW f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
h_out AS (
  SELECT *,
    CAST(round(CAST(CAST(ma_raw AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS moving_average,
    CAST(round(CAST(CAST(CASE WHEN prev_close IS NOT NULL
                              THEN (2e0 / 15) * close + (1 - 2e0 / 15) * prev_close
                              ELSE close END AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS ema,
    CAST(round(CAST(CAST(CASE WHEN avg_loss = 0 THEN 100e0
                              ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS VARCHAR)
                    AS DECIMAL(38, 20)), 4) AS DOUBLE) AS rsi
  FROM h_frame
)
"""

QUOTES_TO_SIGNALS_SQL = "WITH " + PAYLOADS_CTE + "," + _HOURLY_INDICATORS + """
SELECT symbol, ts, close, moving_average, ema, rsi,
  CASE WHEN rsi < 30 AND close < ema THEN 'buy'
       WHEN rsi > 70 AND close > ema THEN 'sell'
       ELSE 'hold' END AS signal
FROM h_out
"""

RECONCILE_ARCHIVE_WITH_STREAM_SQL = "WITH " + PAYLOADS_CTE + "," + DECODED_BARS_CTE + """
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.ts, b.ts) AS ts,
  CASE WHEN a.symbol IS NOT NULL AND b.symbol IS NOT NULL THEN 'both'
       WHEN a.symbol IS NOT NULL THEN 'archive_only' ELSE 'stream_only' END AS source,
  a.close AS archive_close, b.close AS stream_close,
  CASE WHEN a.symbol IS NOT NULL AND b.symbol IS NOT NULL THEN
    a.open IS DISTINCT FROM b.open OR a.high IS DISTINCT FROM b.high OR a.low IS DISTINCT FROM b.low
    OR a.close IS DISTINCT FROM b.close OR a.volume IS DISTINCT FROM b.volume END AS mismatch
FROM (SELECT * FROM archive WHERE interval = '60min') a
FULL OUTER JOIN clean b ON a.symbol = b.symbol AND a.ts = b.ts
"""

# Both tables as one archive. Ids of months requested again are lifted above all others, so that they win ties.
_ALL_REQUESTS = """FROM (
    SELECT * FROM quote_payloads UNION ALL SELECT * REPLACE (request_id + 1000000000000 AS request_id) FROM quote_backfills
  ) WHERE interval = '60min'"""

ARCHIVE_GAP_FILL_SQL = "WITH " + PAYLOADS_CTE.replace("FROM quote_payloads", _ALL_REQUESTS) + "," + DECODED_BARS_CTE + """,
newest AS (
  SELECT v.* FROM q_kept v JOIN q_chosen c USING (request_id)
  QUALIFY row_number() OVER (PARTITION BY v.symbol, v.ts ORDER BY v.fetched_at DESC, v.request_id DESC) = 1
)
SELECT symbol, ts, open, high, low, close, volume, 'stream' AS source FROM clean
UNION ALL
SELECT symbol, ts, open, high, low, close, volume, 'archive' FROM newest a
WHERE NOT EXISTS (SELECT 1 FROM clean b WHERE b.symbol = a.symbol AND date_trunc('hour', b.ts) = date_trunc('hour', a.ts))
"""


def _signals_of(requests: str) -> str:
    """Signals over the newest bar of each symbol and time in some table of requests."""
    newest = """(
  SELECT v.*, row_number() OVER (PARTITION BY v.symbol, v.ts ORDER BY v.fetched_at DESC, v.request_id DESC) AS place
  FROM q_kept v JOIN q_chosen c USING (request_id)
)"""
    hourly = _HOURLY_INDICATORS.replace("FROM archive WHERE interval = '60min'", f"FROM {newest} WHERE place = 1")
    return "WITH " + PAYLOADS_CTE.replace("FROM quote_payloads", requests) + "," + hourly + """
    SELECT symbol, ts, close, moving_average, ema, rsi,
      CASE WHEN rsi < 30 AND close < ema THEN 'buy' WHEN rsi > 70 AND close > ema THEN 'sell' ELSE 'hold' END AS signal
    FROM h_out"""


REFRESH_SIGNALS_SQL = (
    "WITH before AS (" + _signals_of("FROM quote_payloads WHERE interval = '60min'") + "), after AS (" + _signals_of(_ALL_REQUESTS) + """)
SELECT symbol, ts,
  CASE WHEN b.signal IS NULL THEN 'added' WHEN a.signal IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.close, a.moving_average, a.ema, a.rsi, a.signal, b.close AS old_close, b.signal AS old_signal
FROM before b FULL JOIN after a USING (symbol, ts)
WHERE (a.close, a.moving_average, a.ema, a.rsi, a.signal) IS DISTINCT FROM (b.close, b.moving_average, b.ema, b.rsi, b.signal)
"""
)
