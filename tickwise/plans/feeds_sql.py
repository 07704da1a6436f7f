"""DuckDB statements of what the history and live-feed jobs return, used by the tests."""

from tickwise.plans.bars_sql import PARSE_EVENT_TIME_SQL, QUARANTINE_SQL
from tickwise.plans.topics_sql import DECODE_INDICATORS_SQL, READ_SIGNAL_STREAM_SQL, SIGNALS_DECODED_CTE

# Sessions of one channel that can receive anything, one row per session.
SESSIONS_CTE = r"""
sessions AS (
  SELECT session_id, any_value(subscriber_id) AS subscriber_id, any_value(channel) AS channel,
         any_value(connected_at) AS connected_at, any_value(disconnected_at) AS disconnected_at
  FROM subscriptions GROUP BY session_id
),
open_sessions AS (
  SELECT * FROM sessions WHERE disconnected_at IS NULL OR disconnected_at > connected_at
)
"""

LOG_CTE = r"""
items AS (
  SELECT symbol, seq, any_value(batch_id) AS batch_id, any_value(item) AS item,
         any_value(pushed_at) AS pushed_at
  FROM indicator_log GROUP BY symbol, seq
)
"""

HISTORY_RANGE_SQL = "WITH " + LOG_CTE + """
SELECT symbol, seq, batch_id, item FROM items WHERE seq BETWEEN 0 AND 99
"""

HISTORY_BACKLOG_SQL = "WITH " + LOG_CTE + """
SELECT c.reader_id, c.symbol, coalesce(l.length, 0) AS length,
  greatest(coalesce(l.length, 0) - coalesce(c.next_seq, 0), 0) AS pending
FROM reader_cursors c LEFT JOIN (SELECT symbol, count(*) AS length FROM items GROUP BY symbol) l USING (symbol)
"""

RELEASE_CTE = r"""
per_batch AS (
  SELECT symbol, batch_id, count(*) AS n,
         row_number() OVER (PARTITION BY symbol ORDER BY batch_id) AS k
  FROM items GROUP BY symbol, batch_id
),
walk(symbol, k, batch_id, pending, released) AS (
  SELECT symbol, k, batch_id, CASE WHEN n >= 5 THEN 0 ELSE n END, n >= 5 FROM per_batch WHERE k = 1
  UNION ALL
  SELECT b.symbol, b.k, b.batch_id,
    CASE WHEN w.pending + b.n >= 5 THEN 0 ELSE w.pending + b.n END, w.pending + b.n >= 5
  FROM walk w JOIN per_batch b ON b.symbol = w.symbol AND b.k = w.k + 1
),
release_points AS (
  SELECT symbol, k, batch_id FROM walk WHERE released
),
assigned AS (
  SELECT b.symbol, b.batch_id, min(r.k) AS rk
  FROM per_batch b JOIN release_points r ON r.symbol = b.symbol AND r.k >= b.k
  GROUP BY ALL
),
released AS (
  SELECT i.symbol, i.seq, i.item, r.batch_id AS release_batch_id
  FROM items i
  JOIN assigned a ON a.symbol = i.symbol AND a.batch_id = i.batch_id
  JOIN release_points r ON r.symbol = a.symbol AND r.k = a.rk
)
"""

THRESHOLD_RELEASE_SQL = "WITH RECURSIVE " + LOG_CTE + "," + RELEASE_CTE + """
SELECT symbol, seq, release_batch_id FROM released
"""

SERVE_INDICATOR_FEED_SQL = "WITH RECURSIVE " + LOG_CTE + "," + RELEASE_CTE + "," + SESSIONS_CTE + """,
release_times AS (
  SELECT symbol, batch_id AS release_batch_id, max(pushed_at) AS released_at
  FROM indicator_log GROUP BY ALL
)
SELECT s.session_id, s.subscriber_id, r.symbol, r.seq, t.released_at, r.item
FROM released r
JOIN release_times t USING (symbol, release_batch_id)
JOIN open_sessions s ON s.channel = 'indicator-feed' AND s.connected_at <= t.released_at
  AND (s.disconnected_at IS NULL OR t.released_at < s.disconnected_at)
"""

FAN_OUT_TO_SUBSCRIBERS_SQL = "WITH " + LOG_CTE + "," + SESSIONS_CTE + """
SELECT s.session_id, s.subscriber_id, i.symbol, i.seq, i.pushed_at AS published_at
FROM items i JOIN open_sessions s ON s.channel = 'indicator-feed' AND s.connected_at <= i.pushed_at
  AND (s.disconnected_at IS NULL OR i.pushed_at < s.disconnected_at)
"""

NOTIFY_SIGNALS_SQL = "WITH " + SIGNALS_DECODED_CTE + "," + SESSIONS_CTE + """
SELECT s.session_id, s.subscriber_id, g."partition", g."offset", g.received_at AS published_at,
  '[' || strftime(g.received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '] Signal: '
      || coalesce(g.signal, 'Unknown Signal') AS alert
FROM sig g JOIN open_sessions s ON s.channel = 'signal-alerts' AND s.connected_at <= g.received_at
  AND (s.disconnected_at IS NULL OR g.received_at < s.disconnected_at)
"""

SUBSCRIBER_DELIVERY_COUNTS_SQL = "WITH " + SIGNALS_DECODED_CTE + "," + LOG_CTE + "," + SESSIONS_CTE + """,
signal_counts AS (
  SELECT s.subscriber_id, count(*) AS n
  FROM sig g JOIN open_sessions s ON s.channel = 'signal-alerts' AND s.connected_at <= g.received_at
    AND (s.disconnected_at IS NULL OR g.received_at < s.disconnected_at)
  GROUP BY ALL
),
indicator_counts AS (
  SELECT s.subscriber_id, count(*) AS n
  FROM items i JOIN open_sessions s ON s.channel = 'indicator-feed' AND s.connected_at <= i.pushed_at
    AND (s.disconnected_at IS NULL OR i.pushed_at < s.disconnected_at)
  GROUP BY ALL
)
SELECT x.subscriber_id, x.sessions, coalesce(sc.n, 0) AS signal_deliveries, coalesce(ic.n, 0) AS indicator_deliveries
FROM (SELECT subscriber_id, count(DISTINCT session_id) AS sessions FROM subscriptions GROUP BY ALL) x
LEFT JOIN signal_counts sc USING (subscriber_id)
LEFT JOIN indicator_counts ic USING (subscriber_id)
"""

FEED_CONCURRENCY_SQL = "WITH " + SESSIONS_CTE + """,
hours AS (
  SELECT timezone('UTC', h) AS hour
  FROM unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-06-30 23:00:00', INTERVAL 1 HOUR)) AS g(h)
),
grid AS (
  SELECT c.channel, h.hour FROM (SELECT DISTINCT channel FROM subscriptions) c, hours h
)
SELECT g.channel, g.hour, count(s.session_id) AS open_sessions, count(DISTINCT s.subscriber_id) AS open_subscribers
FROM grid g LEFT JOIN sessions s ON s.channel = g.channel AND s.connected_at <= g.hour
  AND (s.disconnected_at IS NULL OR g.hour < s.disconnected_at)
GROUP BY ALL
"""

HISTORY_REPLAY_REPORT_SQL = "WITH " + LOG_CTE + """
SELECT symbol, batch_id, count(DISTINCT pushed_at) AS pushes, count(*) AS items,
  count(*) FILTER (WHERE pushed_at > first_push) AS extra_items
FROM (SELECT *, min(pushed_at) OVER (PARTITION BY symbol, batch_id) AS first_push FROM items)
GROUP BY symbol, batch_id
"""

COMPACT_HISTORY_SQL = "WITH " + LOG_CTE + """,
timed AS (
  SELECT *, CASE WHEN json_valid(item) AND json_type(item, '$.timestamp') = 'VARCHAR' THEN json_extract_string(item, '$.timestamp') END AS t
  FROM items
),
kept AS (
  SELECT * FROM timed QUALIFY t IS NULL OR seq = min(seq) OVER (PARTITION BY symbol, batch_id, t)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1 AS seq, seq AS old_seq, batch_id, item FROM kept
"""

TRACE_BARS_SQL = "WITH bar_places AS (SELECT p.* FROM (" + PARSE_EVENT_TIME_SQL + """) p
  JOIN (""" + QUARANTINE_SQL + """) q USING ("partition", "offset") WHERE q.reason IS NULL),
indicator_places AS (""" + DECODE_INDICATORS_SQL + """),
signal_places AS (""" + READ_SIGNAL_STREAM_SQL + """),
places AS (
  SELECT decode(m.key) AS symbol, ts, 'bar' AS place, m."timestamp" AS seen FROM bar_places JOIN bar_messages m USING ("partition", "offset")
  UNION ALL
  SELECT decode(m.key), ts, 'indicator', m."timestamp" FROM indicator_places JOIN indicator_messages m USING ("partition", "offset")
  UNION ALL
  SELECT symbol, ts, 'signal', received_at FROM signal_places
  UNION ALL
  SELECT symbol, timezone('UTC', try_strptime(json_extract_string(item, '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%gZ')), 'history', pushed_at
  FROM indicator_log WHERE json_valid(item)
)
SELECT symbol, ts, min(seen) FILTER (WHERE place = 'bar') AS bar_at, min(seen) FILTER (WHERE place = 'indicator') AS indicator_at,
  min(seen) FILTER (WHERE place = 'history') AS history_at, min(seen) FILTER (WHERE place = 'signal') AS signal_at
FROM places WHERE symbol IS NOT NULL AND ts IS NOT NULL GROUP BY symbol, ts
"""
