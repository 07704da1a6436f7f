"""DuckDB statements of what the indicator and signal topic jobs return, used by the tests."""

# Numbers must be JSON numbers (volume a JSON integer); any other JSON type
# makes the field null and the message corrupt; unparseable text nulls all.
INDICATORS_DECODED_CTE = r"""
im AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS symbol, decode(value) AS v, "timestamp" AS broker_ts
  FROM indicator_messages
),
im_valid AS (
  SELECT *, coalesce(json_valid(v), false) AS is_json FROM im
),
im_obj AS (
  SELECT * REPLACE (CASE WHEN is_json THEN v ELSE '{}' END AS v),
         is_json AND json_type(CASE WHEN is_json THEN v ELSE '{}' END) = 'OBJECT' AS is_obj
  FROM im_valid
),
im_typed AS (
  SELECT "partition", "offset", symbol, broker_ts, is_obj, v,
    json_type(v, '$.timestamp') AS t_ts,
    json_extract_string(v, '$.timestamp') AS timestamp_text,
    json_type(v, '$.open') AS t_open, json_type(v, '$.high') AS t_high, json_type(v, '$.low') AS t_low,
    json_type(v, '$.close') AS t_close, json_type(v, '$.volume') AS t_volume,
    json_type(v, '$.moving_average') AS t_ma, json_type(v, '$.ema') AS t_ema, json_type(v, '$.rsi') AS t_rsi
  FROM im_obj
),
ind AS (
  SELECT "partition", "offset", symbol, broker_ts, is_obj, t_ts, timestamp_text,
    CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN timezone('UTC', try_strptime(timestamp_text, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS ts,
    CASE WHEN t_open IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.open') AS DOUBLE) END AS open,
    CASE WHEN t_high IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.high') AS DOUBLE) END AS high,
    CASE WHEN t_low IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.low') AS DOUBLE) END AS low,
    CASE WHEN t_close IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.close') AS DOUBLE) END AS close,
    CASE WHEN t_volume IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.volume') AS BIGINT) END AS volume,
    CASE WHEN t_ma IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.moving_average') AS DOUBLE) END AS moving_average,
    CASE WHEN t_ema IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.ema') AS DOUBLE) END AS ema,
    CASE WHEN t_rsi IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.rsi') AS DOUBLE) END AS rsi,
    NOT is_obj
      OR coalesce(t_open NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_high NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_low NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_close NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_volume NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_ma NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_ema NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(t_rsi NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false) AS corrupt
  FROM im_typed
)
"""

_IND = "WITH " + INDICATORS_DECODED_CTE

DECODE_INDICATORS_SQL = _IND + """
SELECT "partition", "offset", symbol, timestamp_text, ts, open, high, low, close, volume,
  moving_average, ema, rsi, corrupt
FROM ind
"""

SIGNAL_JOB_SQL = _IND + """
SELECT "partition", "offset", symbol, ts, close, ema, rsi,
  CASE WHEN rsi < 30 AND close < ema THEN 'buy'
       WHEN rsi > 70 AND close > ema THEN 'sell'
       ELSE 'hold' END AS signal
FROM ind
"""

SIGNAL_JOB_FLOAT32_SQL = _IND + """
SELECT "partition", "offset", symbol, CAST(close AS FLOAT) AS close, CAST(ema AS FLOAT) AS ema,
  CAST(rsi AS FLOAT) AS rsi,
  CASE WHEN CAST(rsi AS FLOAT) < 30 AND CAST(close AS FLOAT) < CAST(ema AS FLOAT) THEN 'buy'
       WHEN CAST(rsi AS FLOAT) > 70 AND CAST(close AS FLOAT) > CAST(ema AS FLOAT) THEN 'sell'
       ELSE 'hold' END AS signal
FROM ind
"""

VALIDATE_INDICATOR_RECORDS_SQL = _IND + """
SELECT "partition", "offset", symbol, errors IS NULL AS valid, errors FROM (
  SELECT *, CASE WHEN NOT is_obj THEN 'corrupt' ELSE nullif(concat_ws(',',
      CASE WHEN coalesce(t_ts, 'NULL') <> 'VARCHAR' THEN 'timestamp' END,
      CASE WHEN open IS NULL THEN 'open' END,
      CASE WHEN high IS NULL THEN 'high' END,
      CASE WHEN low IS NULL THEN 'low' END,
      CASE WHEN close IS NULL THEN 'close' END,
      CASE WHEN volume IS NULL THEN 'volume' END,
      CASE WHEN moving_average IS NULL THEN 'moving_average' END,
      CASE WHEN ema IS NULL THEN 'ema' END,
      CASE WHEN rsi IS NULL THEN 'rsi' END), '') END AS errors
  FROM ind
)
"""

SIGNALS_DECODED_CTE = r"""
sm AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS symbol, decode(value) AS v, "timestamp" AS received_at
  FROM signal_messages
),
sm_obj AS (
  SELECT * REPLACE (CASE WHEN coalesce(json_valid(v), false) THEN v ELSE '{}' END AS v) FROM sm
),
sig AS (
  SELECT "partition", "offset", symbol, received_at,
    CASE WHEN regexp_full_match(json_extract_string(v, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN timezone('UTC', try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%gZ')) END AS ts,
    CASE WHEN json_type(v, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.close') AS DOUBLE) END AS close,
    CASE WHEN json_type(v, '$.ema') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.ema') AS DOUBLE) END AS ema,
    CASE WHEN json_type(v, '$.rsi') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.rsi') AS DOUBLE) END AS rsi,
    json_extract_string(v, '$.signal') AS signal
  FROM sm_obj
)
"""

READ_SIGNAL_STREAM_SQL = "WITH " + SIGNALS_DECODED_CTE + """
SELECT "partition", "offset", symbol, ts, close, ema, rsi, signal, received_at FROM sig
"""

FORMAT_ALERTS_SQL = "WITH " + SIGNALS_DECODED_CTE + """
SELECT "partition", "offset",
  '[' || strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '] Signal: '
      || coalesce(signal, 'Unknown Signal') AS alert
FROM sig
"""

SIGNAL_LABEL_AUDIT_SQL = "WITH " + SIGNALS_DECODED_CTE + """
SELECT "partition", "offset", symbol, ts, signal, expected, signal = expected AS agrees FROM (
  SELECT *, CASE WHEN rsi < 30 AND close < ema THEN 'buy'
                 WHEN rsi > 70 AND close > ema THEN 'sell'
                 ELSE 'hold' END AS expected
  FROM sig
)
"""
