"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs`` return.

Each constant is a complete query over views named after the stored tables (``kline_pages``,
``klines_hourly``, ``markets``, ``session_marks``, ``api_requests``). They are written the
plain way -- direct filters, window frames, brute-force joins -- so that comparing a job
with its statement checks the job's distributed formulation against an independent one.
Instants are returned as naive UTC timestamps.
"""

from candlestack.config import METRICS, STATISTICS, WINDOWS

# Shared pieces -------------------------------------------------------------------------------

_NUMBER = (
    "CASE WHEN regexp_full_match(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND NOT isinf(TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) "
    "THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)


def _num(i: int) -> str:
    return _NUMBER.format(x=f"(el->>{i})")


_TEXT_COLS = {
    1: "open_price", 2: "high_price", 3: "low_price", 4: "close_price", 5: "volume",
    7: "quote_asset_volume", 9: "taker_buy_base_asset_volume", 10: "taker_buy_quote_asset_volume",
}

# Pages that decode, each page once; then one row per (page_id, pos).
DECODED_CTE = f"""
page_once AS (
  SELECT DISTINCT ON (page_id) * FROM kline_pages ORDER BY page_id
), page_status AS (
  SELECT page_id, symbol, received_at, http_status, body,
    CASE
      WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
      WHEN body IS NULL THEN 'no_body'
      WHEN NOT json_valid(body) THEN 'bad_json'
      WHEN json_type(body::JSON) <> 'ARRAY' THEN 'bad_shape'
      WHEN len(list_filter(CAST(body::JSON AS JSON[]),
               lambda x: json_type(x) IS DISTINCT FROM 'ARRAY' OR json_array_length(x) <> 12)) > 0 THEN 'bad_shape'
    END AS reason
  FROM page_once
), good_pages AS (
  SELECT page_id, symbol, received_at, CAST(body::JSON AS JSON[]) AS arr FROM page_status WHERE reason IS NULL
), exploded AS (
  SELECT page_id, symbol, received_at, unnest(arr) AS el, unnest(range(len(arr))) AS pos FROM good_pages
), decoded AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, symbol, received_at,
    TRY_CAST(el->>0 AS BIGINT) AS open_time,
    {_num(1)} AS open_price, {_num(2)} AS high_price, {_num(3)} AS low_price, {_num(4)} AS close_price,
    {_num(5)} AS volume, TRY_CAST(el->>6 AS BIGINT) AS close_time, {_num(7)} AS quote_asset_volume,
    TRY_CAST(el->>8 AS BIGINT) AS number_of_trades, {_num(9)} AS taker_buy_base_asset_volume,
    {_num(10)} AS taker_buy_quote_asset_volume
  FROM exploded
)"""

CANDLE_COLS = (
    "open_time, open_price, high_price, low_price, close_price, volume, close_time, quote_asset_volume, "
    "number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, symbol"
)


def _session_ms(col: str, hour: int = 8) -> str:
    return f"({col} - ((({col} - {hour * 3_600_000}) % 86400000) + 86400000) % 86400000)"


def _ohlc_cte(source: str, session_expr: str, name: str = "ohlc") -> str:
    return f"""
{name}_in AS (
  SELECT symbol, open_time, {session_expr} AS session_ms,
    CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS o,
    CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS h,
    CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS l,
    CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS c
  FROM {source}
), {name}_all AS (
  SELECT symbol, session_ms, count(*) AS candles,
    arg_min(o, open_time) FILTER (WHERE o IS NOT NULL) AS open_price,
    max(h) AS high_price, min(l) AS low_price,
    arg_max(c, open_time) FILTER (WHERE c IS NOT NULL) AS close_price
  FROM {name}_in GROUP BY symbol, session_ms
), {name} AS (
  SELECT symbol, make_timestamp(session_ms * 1000) AS open_time, open_price, high_price, low_price, close_price,
    abs(open_price - close_price) AS volatility, high_price - low_price AS "range"
  FROM {name}_all
  WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
)"""


def _stat_exprs(partition: str = "symbol") -> tuple[str, str]:
    cols, windows = [], []
    for n in WINDOWS:
        windows.append(f"w{n} AS (PARTITION BY {partition} ORDER BY open_time ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")
    for prefix, src in METRICS:
        for n in WINDOWS:
            for name, q in STATISTICS:
                agg = f'avg("{src}")' if q is None else f'quantile_cont("{src}", {q})'
                cols.append(f"CASE WHEN count(*) OVER w{n} = {n} THEN {agg} OVER w{n} END AS {prefix}_{name}_{n}")
    return ",\n  ".join(cols), ", ".join(windows)


_STATS, _WINDOWS = _stat_exprs()
BASE_COLS = 'symbol, open_time, open_price, high_price, low_price, close_price, volatility, "range"'
STAT_COLS = ", ".join(f"{p}_{s}_{n}" for p, _ in METRICS for n in WINDOWS for s, _ in STATISTICS)


def _metrics_cte(source: str, session_expr: str = _session_ms("open_time"), name: str = "metrics") -> str:
    return _ohlc_cte(source, session_expr, f"{name}_ohlc") + f""", {name} AS (
  SELECT {BASE_COLS},
  {_STATS}
  FROM {name}_ohlc
  WINDOW {_WINDOWS}
)"""


# Sessions ------------------------------------------------------------------------------------

SESSION_METRICS = f"WITH {_metrics_cte('klines_hourly')} SELECT * FROM metrics"

SESSION_OHLC = (
    f"WITH {_ohlc_cte('klines_hourly', _session_ms('open_time'))} "
    "SELECT symbol, open_time, open_price, high_price, low_price, close_price FROM ohlc"
)
SESSION_VOLATILITY = f"WITH {_ohlc_cte('klines_hourly', _session_ms('open_time'))} SELECT symbol, open_time, volatility FROM ohlc"
SESSION_RANGE = f'WITH {_ohlc_cte("klines_hourly", _session_ms("open_time"))} SELECT symbol, open_time, "range" FROM ohlc'


def _subset(stat: str) -> str:
    cols = ", ".join(f"{p}_{stat}_{n}" for p, _ in METRICS for n in WINDOWS)
    return f"WITH {_metrics_cte('klines_hourly')} SELECT symbol, open_time, {cols} FROM metrics"


ROLLING_MEAN = _subset("ma")
ROLLING_MEDIAN = _subset("median")
ROLLING_P10 = _subset("p10")
ROLLING_P25 = _subset("p25")
ROLLING_P75 = _subset("p75")
ROLLING_P90 = _subset("p90")
ROLLING_GRID = f"WITH {_metrics_cte('klines_hourly')} SELECT symbol, open_time, {STAT_COLS} FROM metrics"

INCOMPLETE_SESSIONS = f"""
WITH {_ohlc_cte('klines_hourly', _session_ms('open_time'))}
SELECT symbol, make_timestamp(session_ms * 1000) AS open_time, candles,
  list_filter([CASE WHEN open_price IS NULL THEN 'open_price' END, CASE WHEN high_price IS NULL THEN 'high_price' END,
               CASE WHEN low_price IS NULL THEN 'low_price' END, CASE WHEN close_price IS NULL THEN 'close_price' END],
              lambda x: x IS NOT NULL) AS missing
FROM ohlc_all
WHERE open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
"""

SESSIONS_CUSTOM_START = SESSION_METRICS
# Sessions from 03:00 UTC instead of 08:00.
SESSION_METRICS_FROM_0300 = f"WITH {_metrics_cte('klines_hourly', _session_ms('open_time', 3))} SELECT * FROM metrics"
WALL_CLOCK_SESSIONS = SESSION_METRICS
SCAN_SESSIONS = SESSION_METRICS

LATEST_N_SESSIONS = f"""
WITH {_metrics_cte('klines_hourly')}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS INTEGER) AS rank FROM metrics
) WHERE rank <= 30
"""

LATEST_SESSION = f"""
WITH {_metrics_cte('klines_hourly')}
SELECT {BASE_COLS}, {STAT_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS r FROM metrics
) WHERE r = 1
"""

# as_of 2025-07-01 00:30 UTC: the session in progress began 2025-06-30 08:00 UTC.
CLOSED_SESSIONS = f"WITH {_metrics_cte('klines_hourly')} SELECT * FROM metrics WHERE open_time < TIMESTAMP '2025-06-30 08:00:00'"

RECENT_STATISTICS = f"""
WITH {_metrics_cte('klines_hourly')}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS INTEGER) AS rank
  FROM metrics WHERE open_time < TIMESTAMP '2025-06-30 08:00:00'
) WHERE rank <= 30
"""

_MARKS = """
marks AS (
  SELECT symbol, max(last_open_time - INTERVAL 3 HOUR) AS mark FROM session_marks GROUP BY symbol
)"""

SESSION_HIGH_WATER = f"""
WITH {_MARKS}, syms AS (SELECT symbol FROM markets UNION SELECT symbol FROM session_marks)
SELECT s.symbol, m.mark AS high_water FROM syms s LEFT JOIN marks m USING (symbol)
"""

CHANGED_SESSIONS = f"""
WITH {_metrics_cte('klines_hourly')}, {_MARKS}
SELECT x.* FROM metrics x LEFT JOIN marks m USING (symbol) WHERE m.mark IS NULL OR x.open_time >= m.mark
"""
SESSION_REFRESH = CHANGED_SESSIONS

SESSION_RECOMPUTE_FROM = f"""
WITH {_metrics_cte('klines_hourly')}, {_MARKS}
SELECT x.* FROM metrics x LEFT JOIN marks m USING (symbol)
WHERE m.mark IS NULL OR x.open_time >= least(m.mark, TIMESTAMP '2025-01-01 08:00:00')
"""

SESSION_REFRESH_LOOKBACK40 = f"""
WITH {_MARKS}, ctx AS (
  SELECT k.* FROM klines_hourly k LEFT JOIN marks m USING (symbol)
  WHERE m.mark IS NULL OR k.open_time >= epoch_ms(m.mark - INTERVAL 40 DAY)
), {_metrics_cte('ctx')}
SELECT x.* FROM metrics x LEFT JOIN marks m USING (symbol) WHERE m.mark IS NULL OR x.open_time >= m.mark
"""

CANDLES_WITH_CONTEXT = f"""
WITH {_ohlc_cte('klines_hourly', _session_ms('open_time'))}, {_MARKS}, before AS (
  SELECT o.symbol, o.open_time, row_number() OVER (PARTITION BY o.symbol ORDER BY o.open_time DESC) AS r
  FROM ohlc o JOIN marks m USING (symbol) WHERE o.open_time < m.mark
), bound AS (SELECT symbol, open_time AS b FROM before WHERE r = 29)
SELECT {CANDLE_COLS} FROM klines_hourly k LEFT JOIN bound USING (symbol)
WHERE bound.b IS NULL OR k.open_time >= epoch_ms(bound.b)
"""


# Stored candles ------------------------------------------------------------------------------

COVERAGE_STATS = "SELECT symbol, min(open_time) AS min_ts, max(open_time) AS max_ts, count(*) AS total_rows FROM klines_hourly GROUP BY symbol"

EXPECTED_ROWS = "SELECT symbol, (max(open_time) - min(open_time)) // 3600000 + 1 AS expected_rows FROM klines_hourly GROUP BY symbol"

HOURLY_SPINE = """
WITH cov AS (SELECT symbol, min(open_time) AS lo, max(open_time) AS hi FROM klines_hourly GROUP BY symbol)
SELECT symbol, make_timestamp(ms * 1000) AS expected_time, ms AS expected_ms
FROM cov, LATERAL (SELECT unnest(range(lo, hi + 1, 3600000)) AS ms)
"""

FIND_GAPS = f"""
WITH spine AS ({HOURLY_SPINE})
SELECT s.symbol, s.expected_time AS missing_time, s.expected_ms AS missing_ms FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM klines_hourly k WHERE k.symbol = s.symbol AND k.open_time = s.expected_ms)
"""

GAP_RUNS = f"""
WITH g AS ({FIND_GAPS}), r AS (
  SELECT symbol, missing_ms, missing_ms - 3600000 * row_number() OVER (PARTITION BY symbol ORDER BY missing_ms) AS grp FROM g
)
SELECT symbol, make_timestamp(min(missing_ms) * 1000) AS gap_start, make_timestamp(max(missing_ms) * 1000) AS gap_end,
  count(*) AS hours
FROM r GROUP BY symbol, grp
"""

GAP_SUMMARY = f"""
WITH g AS ({FIND_GAPS}), n AS (SELECT symbol, count(*) AS c FROM g GROUP BY symbol),
stored AS (SELECT DISTINCT symbol FROM klines_hourly)
SELECT m.symbol, CASE WHEN s.symbol IS NULL THEN NULL ELSE coalesce(n.c, 0) END AS missing,
  CASE WHEN s.symbol IS NULL THEN NULL ELSE coalesce(n.c, 0) > 0 END AS has_gaps
FROM markets m LEFT JOIN stored s USING (symbol) LEFT JOIN n USING (symbol)
"""

TIME_ORDER = "SELECT symbol, open_time, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS seq FROM klines_hourly"

# as_of 2025-06-15 12:30 UTC: the last closed hour opened at 11:00.
CLOSED_CANDLES = f"SELECT {CANDLE_COLS} FROM klines_hourly WHERE open_time <= epoch_ms(TIMESTAMP '2025-06-15 11:00:00')"

SCAN_CANDLES_SINCE = f"SELECT {CANDLE_COLS} FROM klines_hourly WHERE open_time >= 0"
JDBC_ROUNDTRIP = f"SELECT {CANDLE_COLS} FROM klines_hourly"

FROM_EPOCH_MS = """
SELECT symbol, open_time, make_timestamp(open_time * 1000) AS open_ts, make_timestamp(close_time * 1000) AS close_ts
FROM klines_hourly
"""

# Audit and plans at as_of 2025-07-01 00:30 UTC: last closed hour 2025-06-30 23:00 UTC,
# Moscow year 2025, default expected start 2023-12-31 08:00 UTC.
_AUDIT_CTE = """
cov AS (SELECT symbol, min(open_time) AS min_ts, max(open_time) AS max_ts, count(*) AS total_rows FROM klines_hourly GROUP BY symbol),
audit AS (
  SELECT m.symbol,
    coalesce(make_timestamp(epoch_ms(m.history_start) * 1000), TIMESTAMP '2023-12-31 08:00:00') AS expected_start,
    c.min_ts, c.max_ts, coalesce(c.total_rows, 0) AS total_rows,
    CASE WHEN c.min_ts IS NOT NULL THEN (c.max_ts - c.min_ts) // 3600000 + 1 END AS expected_rows
  FROM markets m LEFT JOIN cov c USING (symbol)
), verdicts AS (
  SELECT *, CASE
      WHEN min_ts IS NULL THEN 'empty'
      WHEN CAST(make_timestamp(min_ts * 1000) + INTERVAL 3 HOUR AS DATE) <> CAST(expected_start + INTERVAL 3 HOUR AS DATE) THEN 'wrong_start'
      WHEN total_rows <> expected_rows THEN 'wrong_count'
      ELSE 'consistent' END AS verdict
  FROM audit
), plan AS (
  SELECT symbol, verdict,
    CASE WHEN verdict = 'consistent' THEN max_ts + 3600000 ELSE epoch_ms(expected_start) END AS start_ms,
    epoch_ms(TIMESTAMP '2025-06-30 23:00:00') AS end_ms
  FROM verdicts
), ranges AS (
  SELECT symbol, verdict, start_ms, end_ms,
    CASE WHEN start_ms > end_ms THEN 'none' WHEN verdict = 'consistent' THEN 'delta' ELSE 'full' END AS action
  FROM plan
)"""

INTEGRITY_AUDIT = f"WITH {_AUDIT_CTE} SELECT symbol, expected_start, min_ts, max_ts, total_rows, expected_rows, verdict FROM verdicts"

BACKFILL_RANGE = f"""
WITH {_AUDIT_CTE}
SELECT symbol, verdict, action, make_timestamp(start_ms * 1000) AS start, make_timestamp(end_ms * 1000) AS "end" FROM ranges
"""

PAGE_PLAN = f"""
WITH {_AUDIT_CTE}, p AS (
  SELECT symbol, end_ms, unnest(range(start_ms, end_ms + 1, CAST(3600000000 AS BIGINT))) AS s FROM ranges WHERE action <> 'none'
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY s) - 1 AS INTEGER) AS page_no,
  s AS start_ms, least(s + 999 * CAST(3600000 AS BIGINT), end_ms) AS end_ms, end_ms AS request_end_ms
FROM p
"""

# Landed pages --------------------------------------------------------------------------------

DECODE_PAGES = f"""
WITH {DECODED_CTE}
SELECT page_id, pos, symbol, make_timestamp(epoch_ms(received_at) * 1000) AS received_at, open_time, open_price,
  high_price, low_price, close_price, volume, close_time, quote_asset_volume, number_of_trades,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume
FROM decoded
"""

QUARANTINE_PAGES = f"""
WITH {DECODED_CTE}
SELECT page_id, symbol, make_timestamp(epoch_ms(received_at) * 1000) AS received_at, http_status, reason
FROM page_status WHERE reason IS NOT NULL
"""

BAD_CELL_REPORT = f"""
WITH {DECODED_CTE}, cells AS (
  SELECT {", ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END AS {c}" for c in _TEXT_COLS.values())} FROM decoded
), u AS (
  UNPIVOT cells ON {", ".join(_TEXT_COLS.values())} INTO NAME column_name VALUE bad
)
SELECT column_name, CAST(count(*) AS BIGINT) AS cells, CAST(sum(bad) AS BIGINT) AS bad_cells, sum(bad) > 0 AS all_or_nothing
FROM u GROUP BY column_name
"""

_FIRST = """
first_rows AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at, page_id, pos) AS r FROM decoded d
    WHERE open_time IS NOT NULL
  ) WHERE r = 1
)"""

DEDUPE_CANDLES = f"WITH {DECODED_CTE}, {_FIRST} SELECT {CANDLE_COLS}, page_id, pos FROM first_rows"

CANDLE_SOURCE = f"""
WITH {DECODED_CTE}, ranged AS (
  SELECT * FROM decoded WHERE received_at <= TIMESTAMPTZ '2025-07-01 00:30:00+00'
    AND open_time BETWEEN epoch_ms(TIMESTAMP '2023-12-31 08:00:00') AND epoch_ms(TIMESTAMP '2025-06-30 23:00:00')
), picked AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at, page_id, pos) AS rn FROM ranged r
  ) WHERE rn = 1
)
SELECT {CANDLE_COLS} FROM picked
"""

CONCAT_PAGES = f"""
WITH {DECODED_CTE}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY received_at, page_id, pos) AS arrival_no, page_id, pos, open_time
FROM decoded
"""

REVISED_CANDLES = f"""
WITH {DECODED_CTE}, k AS (
  SELECT symbol, open_time, count(*) AS deliveries,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS versions,
    arg_min(page_id, (received_at, page_id, pos)) AS first_page_id, arg_max(page_id, (received_at, page_id, pos)) AS last_page_id,
    arg_min(close_price, (received_at, page_id, pos)) AS first_close, arg_max(close_price, (received_at, page_id, pos)) AS last_close,
    arg_min(volume, (received_at, page_id, pos)) AS first_volume, arg_max(volume, (received_at, page_id, pos)) AS last_volume
  FROM decoded WHERE open_time IS NOT NULL GROUP BY symbol, open_time
)
SELECT symbol, open_time, deliveries, first_page_id, last_page_id, first_close, last_close, first_volume, last_volume
FROM k WHERE versions > 1
"""

# Latest finished delivery per key, over all pages: the batch of the merge.
_LATEST_FINISHED = """
latest AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC, page_id DESC, pos) AS r
    FROM decoded d WHERE open_time IS NOT NULL AND close_time < epoch_ms(received_at)
  ) WHERE r = 1
)"""

MERGE_BY_KEY = f"""
WITH {DECODED_CTE}, {_LATEST_FINISHED}
SELECT {CANDLE_COLS} FROM klines_hourly k
WHERE NOT EXISTS (SELECT 1 FROM latest b WHERE b.symbol = k.symbol AND b.open_time = k.open_time)
UNION ALL SELECT {CANDLE_COLS} FROM latest
"""
UPSERT = MERGE_BY_KEY
STREAM_INGEST = MERGE_BY_KEY

# An hour falls due 65 minutes after it begins (3,900,000 ms).
STREAM_GAP_REPORT = f"""
WITH {DECODED_CTE}, seen AS (
  SELECT symbol, min(epoch_ms(received_at)) AS first_ms, (SELECT max(epoch_ms(received_at)) FROM kline_pages) AS last_ms
  FROM kline_pages GROUP BY symbol
), hours AS (
  SELECT symbol, first_ms, last_ms, unnest(range(first_ms // 3600000 * 3600000 - 7200000, last_ms, 3600000)) AS ms FROM seen
), brought AS (
  SELECT symbol, open_time, min(received_at) AS at FROM decoded WHERE close_time < epoch_ms(received_at) GROUP BY symbol, open_time
)
SELECT h.symbol, make_timestamp(h.ms * 1000) AS missing_time, make_timestamp(epoch_us(b.at)) AS filled_at
FROM hours h LEFT JOIN brought b ON b.symbol = h.symbol AND b.open_time = h.ms
WHERE h.ms + 3900000 > h.first_ms AND h.ms + 3900000 <= h.last_ms
  AND (b.at IS NULL OR epoch_us(b.at) > (h.ms + 3900000) * 1000)
  AND NOT EXISTS (SELECT 1 FROM klines_hourly k WHERE k.symbol = h.symbol AND k.open_time = h.ms)
"""

_INGEST_BATCH = f"""
{_AUDIT_CTE}, {DECODED_CTE}, batch AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.symbol, d.open_time ORDER BY d.received_at DESC, d.page_id DESC, d.pos) AS r
    FROM decoded d JOIN ranges g ON g.symbol = d.symbol AND g.action <> 'none'
    WHERE d.open_time BETWEEN g.start_ms AND g.end_ms AND d.close_time < epoch_ms(d.received_at)
      AND d.received_at <= TIMESTAMPTZ '2025-07-01 00:30:00+00'
  ) WHERE r = 1
)"""

HOURLY_INGEST = f"""
WITH {_INGEST_BATCH}
SELECT {CANDLE_COLS} FROM klines_hourly k
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.symbol = k.symbol AND b.open_time = k.open_time)
UNION ALL SELECT {CANDLE_COLS} FROM batch
"""

INGEST_GAP_REPORT = f"""
WITH {_INGEST_BATCH}, hours AS (
  SELECT symbol, unnest(range(start_ms, end_ms + 1, 3600000)) AS ms FROM ranges WHERE action <> 'none'
)
SELECT h.symbol, make_timestamp(h.ms * 1000) AS missing_time, h.ms AS missing_ms FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.symbol = h.symbol AND b.open_time = h.ms)
"""

INITIAL_BACKFILL = f"""
WITH {DECODED_CTE}, ranges AS (
  SELECT symbol, epoch_ms(coalesce(make_timestamp(epoch_ms(history_start) * 1000), TIMESTAMP '2023-12-31 08:00:00')) AS start_ms,
    epoch_ms(TIMESTAMP '2025-06-30 23:00:00') AS end_ms FROM markets
), batch AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.symbol, d.open_time ORDER BY d.received_at DESC, d.page_id DESC, d.pos) AS r
    FROM decoded d JOIN ranges g ON g.symbol = d.symbol AND g.start_ms <= g.end_ms
    WHERE d.open_time BETWEEN g.start_ms AND g.end_ms AND d.close_time < epoch_ms(d.received_at)
      AND d.received_at <= TIMESTAMPTZ '2025-07-01 00:30:00+00'
  ) WHERE r = 1
)
SELECT {CANDLE_COLS} FROM batch
"""

SESSIONS_NEEDING_REPAIR = f"""
WITH {DECODED_CTE}, m AS (SELECT symbol, last_open_time - INTERVAL 3 HOUR AS mark, updated_at FROM session_marks),
late AS (
  SELECT DISTINCT d.symbol, d.open_time, m.mark FROM decoded d JOIN m USING (symbol)
  WHERE d.received_at > m.updated_at AND d.open_time IS NOT NULL
)
SELECT symbol, make_timestamp({_session_ms('open_time')} * 1000) AS open_time, count(*) AS candles
FROM late WHERE make_timestamp({_session_ms('open_time')} * 1000) < mark GROUP BY 1, 2
"""

# Live session at as_of 2025-07-01 00:30 UTC: candles of pages received by then, latest page
# first, from 2025-05-22 08:00 UTC (40 days before the UTC date of as_of, at 08:00).
LIVE_SESSION = f"""
WITH {DECODED_CTE}, live AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC, page_id DESC, pos) AS r
    FROM decoded d WHERE received_at <= TIMESTAMPTZ '2025-07-01 00:30:00+00'
      AND open_time >= epoch_ms(TIMESTAMP '2025-05-22 08:00:00')
  ) WHERE r = 1
), {_metrics_cte('live')}
SELECT {BASE_COLS}, {STAT_COLS}, strftime(open_time + INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S') || '+03:00' AS open_time_iso FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rr FROM metrics
) WHERE rr = 1
"""

STREAM_LIVE_SESSION = f"""
WITH {DECODED_CTE}, live AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC, page_id DESC, pos) AS r
    FROM decoded d WHERE open_time IS NOT NULL
  ) WHERE r = 1
), {_metrics_cte('live')}
SELECT {BASE_COLS}, {STAT_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rr FROM metrics
) WHERE rr = 1
"""

STREAM_CLOSED_SESSIONS = f"""
WITH {DECODED_CTE}, {_LATEST_FINISHED}, {_metrics_cte('latest')}
SELECT * FROM metrics
WHERE epoch_ms(open_time) + 86400000 <= (SELECT max(open_time) FROM latest) - 300000
"""

# Clock functions over the request log ----------------------------------------------------------

TO_EPOCH_MS = "SELECT request_id, epoch_ms(received_at) AS received_ms FROM api_requests"
TO_LOCAL_TIME = """
SELECT request_id, make_timestamp(epoch_ms(received_at) * 1000) + INTERVAL 3 HOUR AS local_time,
  CAST(make_timestamp(epoch_ms(received_at) * 1000) + INTERVAL 3 HOUR AS DATE) AS local_date
FROM api_requests
"""
LAST_CLOSED_HOUR = """
SELECT request_id, make_timestamp((epoch_ms(received_at) // 3600000 * 3600000 - 3600000) * 1000) AS last_closed_hour
FROM api_requests
"""
HISTORY_START = """
SELECT request_id, make_timestamp(year(make_timestamp((epoch_ms(received_at) // 3600000 * 3600000 - 3600000) * 1000)
  + INTERVAL 3 HOUR) - 2, 12, 31, 8, 0, 0) AS history_start
FROM api_requests
"""
_SESSION_START = f"make_timestamp({_session_ms('epoch_ms(received_at)')} * 1000)"
SESSION_START = f"SELECT request_id, {_SESSION_START} AS session_start FROM api_requests"
LIVE_LOOKBACK_START = """
SELECT request_id, make_timestamp((epoch_ms(received_at) // 86400000 * 86400000 - 40 * CAST(86400000 AS BIGINT) + 8 * 3600000) * 1000)
  AS live_lookback_start
FROM api_requests
"""
ISO_LOCAL_TIME = f"""
SELECT request_id, strftime({_SESSION_START} + INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S') || '+03:00' AS iso FROM api_requests
"""
FROM_LOCAL_TIME = "SELECT symbol, last_open_time - INTERVAL 3 HOUR AS mark FROM session_marks"
LOOKBACK_START = """
SELECT symbol, last_open_time - INTERVAL 3 HOUR - INTERVAL 40 DAY AS lookback_start,
  epoch_ms(last_open_time - INTERVAL 3 HOUR - INTERVAL 40 DAY) AS lookback_ms
FROM session_marks
"""

_PARAMS_CTE = """
params AS (
  SELECT r.request_id, r.received_at,
    CASE WHEN r.endpoint = '/' THEN '/' ELSE regexp_replace(r.endpoint, '/$', '') END AS endpoint_norm,
    translate(regexp_replace(r.symbol, '^\\s+|\\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol_norm,
    regexp_replace(r.days, '^\\s+|\\s+$', '', 'g') AS d
  FROM api_requests r
), typed AS (
  SELECT p.*, CASE WHEN endpoint_norm = '/statistics' THEN
      CASE WHEN d IS NULL OR d = '' THEN 30 WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS INTEGER) END
    END AS days_value
  FROM params p
), checked AS (
  SELECT t.request_id, t.received_at, t.endpoint_norm, t.symbol_norm, t.days_value,
    CASE
      WHEN t.endpoint_norm NOT IN ('/statistics', '/today') THEN 'not_served'
      WHEN t.symbol_norm IS NULL OR t.symbol_norm = '' THEN 'missing_symbol'
      WHEN NOT EXISTS (SELECT 1 FROM markets m WHERE m.symbol = t.symbol_norm) THEN 'unknown_symbol'
      WHEN t.endpoint_norm = '/statistics' AND (t.days_value IS NULL OR t.days_value < 1 OR t.days_value > 365) THEN 'bad_days'
      ELSE 'ok' END AS status
  FROM typed t
)"""

REQUEST_PARAMS = f"WITH {_PARAMS_CTE} SELECT request_id, endpoint_norm, symbol_norm, days_value, status FROM checked"

ANSWER_API_REQUESTS = f"""
WITH {_PARAMS_CTE}, {_metrics_cte('klines_hourly')}, asks AS (
  SELECT request_id, symbol_norm AS symbol, days_value AS n,
    make_timestamp({_session_ms('epoch_ms(received_at)')} * 1000) AS cutoff
  FROM checked WHERE status = 'ok' AND endpoint_norm = '/statistics'
), ranked AS (
  SELECT a.request_id, x.symbol, x.open_time, x.volatility, x."range", a.n,
    row_number() OVER (PARTITION BY a.request_id ORDER BY x.open_time DESC) AS rank
  FROM asks a JOIN metrics x ON x.symbol = a.symbol AND x.open_time < a.cutoff
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, symbol, open_time, volatility, "range" FROM ranked WHERE rank <= n
"""

ANSWER_LIVE_REQUESTS = f"""
WITH {_PARAMS_CTE}, {DECODED_CTE}, asks AS (
  SELECT request_id, symbol_norm AS symbol, received_at AS as_of,
    (epoch_ms(received_at) // 86400000 * 86400000 - 40 * CAST(86400000 AS BIGINT) + 8 * 3600000) AS from_ms
  FROM checked WHERE status = 'ok' AND endpoint_norm = '/today'
), seen AS (
  SELECT * FROM (
    SELECT a.request_id, d.*,
      row_number() OVER (PARTITION BY a.request_id, d.open_time ORDER BY d.received_at DESC, d.page_id DESC, d.pos) AS r
    FROM asks a JOIN decoded d ON d.symbol = a.symbol AND d.received_at <= a.as_of AND d.open_time >= a.from_ms
  ) WHERE r = 1
), s_in AS (
  SELECT request_id, symbol, open_time, {_session_ms('open_time')} AS session_ms,
    CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS o,
    CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS h,
    CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS l,
    CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS c
  FROM seen
), s_all AS (
  SELECT request_id, symbol, session_ms,
    arg_min(o, open_time) FILTER (WHERE o IS NOT NULL) AS open_price, max(h) AS high_price, min(l) AS low_price,
    arg_max(c, open_time) FILTER (WHERE c IS NOT NULL) AS close_price
  FROM s_in GROUP BY 1, 2, 3
), s AS (
  SELECT request_id, symbol, make_timestamp(session_ms * 1000) AS open_time, open_price, high_price, low_price, close_price,
    abs(open_price - close_price) AS volatility, high_price - low_price AS "range"
  FROM s_all WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
), st AS (
  SELECT request_id, {BASE_COLS}, {_stat_exprs('request_id')[0]}
  FROM s WINDOW {_stat_exprs('request_id')[1]}
)
SELECT request_id, {BASE_COLS}, {STAT_COLS}, strftime(open_time + INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S') || '+03:00' AS open_time_iso
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY open_time DESC) AS rr FROM st) WHERE rr = 1
"""

# Replay up to 2025-07-01 00:30 UTC: the last refresh ran at 2025-06-30 08:05 UTC. A candle's value
# at a refresh is the latest one offered by the last load that covered it.
SYSTEM_REPLAY = f"""
WITH {DECODED_CTE}, starts AS (
  SELECT symbol, epoch_ms(coalesce(make_timestamp(epoch_ms(history_start) * 1000), TIMESTAMP '2023-12-31 08:00:00')) AS start_ms FROM markets
), offers AS (
  SELECT symbol, open_time, open_price, high_price, low_price, close_price, 0::BIGINT AS came, {{'r': 0::BIGINT, 'p': 0::BIGINT, 'n': 0}} AS o FROM klines_hourly
  UNION ALL
  SELECT symbol, open_time, open_price, high_price, low_price, close_price, epoch_ms(received_at), {{'r': epoch_us(received_at), 'p': page_id, 'n': -pos}}
  FROM decoded JOIN starts USING (symbol)
  WHERE open_time >= start_ms AND close_time < epoch_ms(received_at) AND received_at <= TIMESTAMPTZ '2025-07-01 00:30:00+00'
), firsts AS (SELECT symbol, open_time, min(came) AS first_at FROM offers GROUP BY ALL
), audits AS (
  SELECT e.symbol, e.first_at AS since, count(*) AS n, min(f.open_time) AS lo, max(f.open_time) AS hi
  FROM (SELECT DISTINCT symbol, first_at FROM firsts) e JOIN firsts f ON f.symbol = e.symbol AND f.first_at <= e.first_at GROUP BY ALL
), spans AS (
  SELECT symbol, since, coalesce(lead(since) OVER (PARTITION BY symbol ORDER BY since), 9000000000000000) AS last,
    n <> (hi - lo) // 3600000 + 1 OR CAST(make_timestamp(lo * 1000) + INTERVAL 3 HOUR AS DATE) <> CAST(make_timestamp(start_ms * 1000) + INTERVAL 3 HOUR AS DATE) AS reloads
  FROM audits JOIN starts USING (symbol)
), moments AS (
  SELECT DISTINCT symbol, r AS refresh_ms FROM firsts, (
    SELECT unnest(range(epoch_ms(TIMESTAMP '2023-12-31 08:05:00'), epoch_ms(TIMESTAMP '2025-06-30 08:05:00') + 1, 86400000)) AS r
    UNION ALL SELECT epoch_ms(TIMESTAMP '2025-07-01 00:30:00'))
), reloads AS (
  SELECT m.symbol, m.refresh_ms, coalesce(max(least(p.last, m.refresh_ms)) FILTER (WHERE p.reloads), 0) AS reload_ms
  FROM moments m LEFT JOIN spans p ON p.symbol = m.symbol AND p.reloads AND p.since <= m.refresh_ms GROUP BY ALL
), held AS (
  SELECT r.symbol, r.refresh_ms, f.open_time,
    greatest(f.first_at, CASE WHEN f.open_time >= t.start_ms THEN r.reload_ms ELSE 0 END) AS loaded
  FROM reloads r JOIN firsts f ON f.symbol = r.symbol AND f.first_at <= r.refresh_ms LEFT JOIN starts t ON t.symbol = r.symbol
), at_end AS (
  SELECT h.symbol, h.open_time, unnest(arg_max({{'open_price': open_price, 'high_price': high_price, 'low_price': low_price, 'close_price': close_price}}, o.o))
  FROM held h JOIN offers o ON o.symbol = h.symbol AND o.open_time = h.open_time AND o.came <= h.loaded
  WHERE h.refresh_ms = epoch_ms(TIMESTAMP '2025-07-01 00:30:00') GROUP BY h.symbol, h.open_time
), {_ohlc_cte('at_end', _session_ms('open_time'), 'final')}, marked AS (
  SELECT symbol, epoch_ms(max(last_open_time) - INTERVAL 3 HOUR) AS mark,
    (epoch_ms(arg_max(updated_at, last_open_time)) - 29100000) // 86400000 * 86400000 + 29100000 + 86400000 AS resumed
  FROM session_marks GROUP BY symbol
), timed AS (
  SELECT f.symbol, epoch_ms(f.open_time) AS s, m.mark, m.resumed,
    least(coalesce(lead(epoch_ms(f.open_time)) OVER (PARTITION BY f.symbol ORDER BY f.open_time) + 86400000 + 300000,
                   epoch_ms(TIMESTAMP '2025-06-30 08:05:00')),
          epoch_ms(TIMESTAMP '2025-06-30 08:05:00')) AS settled
  FROM final f LEFT JOIN marked m ON m.symbol = f.symbol
), targets AS (
  SELECT symbol, s, greatest(settled, coalesce(resumed, 0)) AS refresh_ms,
    CASE WHEN settled <= resumed THEN mark ELSE s END - 40 * CAST(86400000 AS BIGINT) AS from_ms
  FROM timed WHERE (mark IS NULL OR (s >= mark AND resumed <= epoch_ms(TIMESTAMP '2025-06-30 08:05:00')))
    AND s + 86400000 + 300000 <= greatest(settled, coalesce(resumed, 0))
), ctx AS (
  SELECT t.symbol || '|' || CAST(t.s AS VARCHAR) AS ask, t.s, h.symbol, h.open_time,
    unnest(arg_max({{'open_price': open_price, 'high_price': high_price, 'low_price': low_price, 'close_price': close_price}}, o.o))
  FROM targets t JOIN held h ON h.symbol = t.symbol AND h.refresh_ms = t.refresh_ms
  JOIN offers o ON o.symbol = h.symbol AND o.open_time = h.open_time AND o.came <= h.loaded
  WHERE h.open_time >= t.from_ms AND h.open_time < t.s + 86400000 AND h.open_time + 3600000 <= t.refresh_ms
  GROUP BY t.symbol, t.s, h.symbol, h.open_time
), c_in AS (
  SELECT ask, s, symbol, open_time, {_session_ms('open_time')} AS session_ms,
    CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS o,
    CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS h,
    CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS l,
    CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS c
  FROM ctx
), c_all AS (
  SELECT ask, s, symbol, session_ms,
    arg_min(o, open_time) FILTER (WHERE o IS NOT NULL) AS open_price, max(h) AS high_price, min(l) AS low_price,
    arg_max(c, open_time) FILTER (WHERE c IS NOT NULL) AS close_price
  FROM c_in GROUP BY 1, 2, 3, 4
), c_s AS (
  SELECT ask, s, symbol, make_timestamp(session_ms * 1000) AS open_time, open_price, high_price, low_price, close_price,
    abs(open_price - close_price) AS volatility, high_price - low_price AS "range"
  FROM c_all WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
), st AS (
  SELECT s, {BASE_COLS}, {_stat_exprs('ask')[0]} FROM c_s WINDOW {_stat_exprs('ask')[1]}
)
SELECT {BASE_COLS}, {STAT_COLS} FROM st WHERE epoch_ms(open_time) = s
UNION ALL
SELECT {BASE_COLS}, {STAT_COLS} FROM ({SESSION_METRICS}) JOIN marked USING (symbol)
WHERE epoch_ms(open_time) < mark OR (epoch_ms(open_time) = mark AND resumed > epoch_ms(TIMESTAMP '2025-06-30 08:05:00'))
"""

# Repair, history and audit -------------------------------------------------------------------

_AS_OF = "TIMESTAMPTZ '2025-07-01 00:30:00+00'"
_CANDLE_VALUES = [c for c in CANDLE_COLS.split(", ") if c not in ("symbol", "open_time")]

_REPAIRED_CTE = f"""
{DECODED_CTE}, want AS (
  SELECT symbol, unnest(range(
    epoch_ms(coalesce(make_timestamp(epoch_ms(history_start) * 1000), TIMESTAMP '2023-12-31 08:00:00')),
    epoch_ms(TIMESTAMP '2025-06-30 23:00:00') + 1, 3600000)) AS open_time
  FROM markets
), missing AS (
  SELECT * FROM want w WHERE NOT EXISTS (SELECT 1 FROM klines_hourly k WHERE k.symbol = w.symbol AND k.open_time = w.open_time)
), delivered AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC, page_id DESC, pos) AS r
    FROM decoded d WHERE received_at <= {_AS_OF} AND close_time < epoch_ms(received_at)
  ) WHERE r = 1
), repaired AS (
  SELECT m.open_time, {", ".join(f"d.{c}" for c in _CANDLE_VALUES)}, m.symbol, d.page_id IS NOT NULL AS filled
  FROM missing m LEFT JOIN delivered d ON d.symbol = m.symbol AND d.open_time = m.open_time
)"""

GAP_REPAIR = f"WITH {_REPAIRED_CTE} SELECT {CANDLE_COLS}, filled FROM repaired"

GAP_CAUSES = f"""
WITH {_REPAIRED_CTE}, asked AS (
  SELECT m.symbol, m.open_time, p.received_at, p.reason IS NULL AS decoded
  FROM repaired m JOIN page_status s ON s.symbol = m.symbol JOIN (
    SELECT page_id, reason, received_at, request_start_ms, request_end_ms FROM page_status JOIN (
      SELECT DISTINCT page_id, request_start_ms, request_end_ms FROM kline_pages) USING (page_id)
  ) p ON p.page_id = s.page_id
  WHERE NOT m.filled AND p.received_at <= {_AS_OF} AND epoch_ms(p.received_at) >= m.open_time + 3600000
    AND m.open_time BETWEEN p.request_start_ms AND least(p.request_end_ms, p.request_start_ms + 999 * CAST(3600000 AS BIGINT))
), counted AS (
  SELECT symbol, open_time, count(*) FILTER (WHERE decoded) AS answered, count(*) FILTER (WHERE NOT decoded) AS failed, max(received_at) AS last
  FROM asked GROUP BY symbol, open_time
)
SELECT m.symbol, make_timestamp(m.open_time * 1000) AS missing_time,
  CASE WHEN answered > 0 THEN 'upstream' WHEN failed > 0 THEN 'failed' ELSE 'not_requested' END AS cause,
  coalesce(answered, 0) AS answered, coalesce(failed, 0) AS failed, make_timestamp(epoch_ms(last) * 1000) AS last_asked_at
FROM repaired m LEFT JOIN counted c ON c.symbol = m.symbol AND c.open_time = m.open_time WHERE NOT m.filled
"""

COERCE_NUMERIC = f"""
WITH {DECODED_CTE}, fetched AS (
  SELECT e.symbol, d.open_time, d.close_time, d.number_of_trades, {", ".join(f"d.{c}, e.el->>{i} AS {c}_text" for i, c in _TEXT_COLS.items())},
    row_number() OVER (PARTITION BY e.symbol, d.open_time ORDER BY e.received_at, e.page_id, e.pos) AS r
  FROM exploded e JOIN decoded d ON d.page_id = e.page_id AND d.pos = e.pos
  WHERE e.received_at <= {_AS_OF} AND d.open_time BETWEEN epoch_ms(TIMESTAMP '2023-12-31 08:00:00') AND epoch_ms(TIMESTAMP '2025-06-30 23:00:00')
), verdicts AS (
  SELECT symbol, {", ".join(f"bool_or({c} IS NULL) AS {c}_bad" for c in _TEXT_COLS.values())} FROM fetched GROUP BY symbol
)
SELECT symbol, open_time, close_time, number_of_trades,
  {", ".join(f"CASE WHEN NOT {c}_bad THEN {c} END AS {c}, CASE WHEN {c}_bad THEN {c}_text END AS {c}_text" for c in _TEXT_COLS.values())}
FROM fetched JOIN verdicts USING (symbol) WHERE r = 1
"""

CANDLE_HISTORY = f"""
WITH {DECODED_CTE}, arrived AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time, received_at ORDER BY page_id DESC, pos) AS r
  FROM decoded WHERE open_time IS NOT NULL AND close_time < epoch_ms(received_at)
), held AS (
  SELECT {CANDLE_COLS}, NULL::TIMESTAMP AS since FROM klines_hourly
  UNION ALL SELECT {CANDLE_COLS}, make_timestamp(epoch_ms(received_at) * 1000) FROM arrived WHERE r = 1
), steps AS (
  SELECT *, row_number() OVER w AS step, {", ".join(f"lag({c}) OVER w AS _{c}" for c in _CANDLE_VALUES)}
  FROM held WINDOW w AS (PARTITION BY symbol, open_time ORDER BY since NULLS FIRST)
)
SELECT symbol, open_time, {", ".join(_CANDLE_VALUES)}, CAST(row_number() OVER w AS INTEGER) AS version, since AS valid_from, lead(since) OVER w AS valid_to
FROM steps WHERE step = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM _{c}" for c in _CANDLE_VALUES)}
WINDOW w AS (PARTITION BY symbol, open_time ORDER BY since NULLS FIRST)
"""

_FRAME = """list(struct_pack(t := open_time, o := open_price, h := high_price, l := low_price, c := close_price))
  OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS frame"""

REFRESH_AFTER_CORRECTIONS = f"""
WITH {DECODED_CTE}, {_LATEST_FINISHED}, merged AS (
  SELECT {CANDLE_COLS} FROM klines_hourly k
  WHERE NOT EXISTS (SELECT 1 FROM latest b WHERE b.symbol = k.symbol AND b.open_time = k.open_time)
  UNION ALL SELECT {CANDLE_COLS} FROM latest
), {_ohlc_cte('klines_hourly', _session_ms('open_time'), 'before')}, {_metrics_cte('merged', name='after')},
old AS (SELECT *, {_FRAME} FROM before), now AS (SELECT *, {_FRAME} FROM after)
SELECT now.* EXCLUDE (frame), CASE WHEN old.frame IS NULL THEN 'new' WHEN old.frame[-1] <> now.frame[-1] THEN 'prices' ELSE 'statistics' END AS reason
FROM now LEFT JOIN old ON old.symbol = now.symbol AND old.open_time = now.open_time
WHERE old.frame IS NULL OR old.frame <> now.frame
"""

_DERIVED = ["volatility", '"range"'] + STAT_COLS.split(", ")


def _apart(a: str, b: str) -> str:
    return f"(({a} IS NULL) <> ({b} IS NULL) OR coalesce(abs({a} - {b}) > d.high_price * 1e-9, FALSE))"


SESSION_TABLE_AUDIT = f"""
WITH {_ohlc_cte('klines_hourly', _session_ms('open_time'))}, d AS (
  SELECT * REPLACE (open_time - INTERVAL 3 HOUR AS open_time) FROM daily_sessions
), prices AS (
  SELECT symbol, open_time, open_price, high_price, low_price, close_price,
    abs(open_price - close_price) AS volatility, high_price - low_price AS "range" FROM d
), again AS (
  SELECT {BASE_COLS}, {_STATS} FROM prices WINDOW {_WINDOWS}
), checked AS (
  SELECT d.*, list_filter([{", ".join(f"CASE WHEN {_apart('a.' + c, 'd.' + c)} THEN '{c.strip(chr(34))}' END" for c in _DERIVED)}],
    lambda x: x IS NOT NULL) AS wrong_columns
  FROM d JOIN again a ON a.symbol = d.symbol AND a.open_time = d.open_time
), due AS (
  SELECT o.* FROM ohlc o JOIN (SELECT symbol, max(open_time) AS latest FROM d GROUP BY symbol) l ON l.symbol = o.symbol AND o.open_time <= l.latest
), found AS (
  SELECT coalesce(d.symbol, o.symbol) AS symbol, coalesce(d.open_time, o.open_time) AS open_time,
    CASE WHEN d.symbol IS NULL THEN 'missing' WHEN o.symbol IS NULL THEN 'unfounded'
      WHEN {" OR ".join(_apart('d.' + c, 'o.' + c) for c in ("open_price", "high_price", "low_price", "close_price"))} THEN 'differs'
      ELSE 'same' END AS against_candles, wrong_columns
  FROM checked d FULL JOIN due o ON o.symbol = d.symbol AND o.open_time = d.open_time
)
SELECT * FROM found WHERE against_candles <> 'same' OR len(wrong_columns) > 0
"""

# At 2025-07-01 00:30 UTC the session that began on 2025-06-30 08:00 is 16 whole hours old.
SESSION_SO_FAR = f"""
WITH {DECODED_CTE}, live AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC, page_id DESC, pos) AS r
    FROM decoded d WHERE received_at <= {_AS_OF} AND open_time >= epoch_ms(TIMESTAMP '2025-05-22 08:00:00')
  ) WHERE r = 1 AND open_time - {_session_ms('open_time')} < 16 * 3600000
), {_ohlc_cte('live', _session_ms('open_time'))}, s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS n FROM ohlc WHERE open_time <= TIMESTAMP '2025-06-30 08:00:00'
), cur AS (SELECT * FROM s WHERE open_time = TIMESTAMP '2025-06-30 08:00:00')
SELECT cur.symbol, cur.open_time, CAST(16 AS INTEGER) AS hours, cur.volatility, cur."range", CAST(count(e.symbol) AS INTEGER) AS sessions,
  quantile_cont(e.volatility, 0.5) AS vol_median, quantile_cont(e."range", 0.5) AS ran_median,
  avg(CASE WHEN e.volatility < cur.volatility THEN 1.0 WHEN e.symbol IS NOT NULL THEN 0.0 END) AS vol_below,
  avg(CASE WHEN e."range" < cur."range" THEN 1.0 WHEN e.symbol IS NOT NULL THEN 0.0 END) AS ran_below
FROM cur LEFT JOIN s e ON e.symbol = cur.symbol AND e.n BETWEEN 2 AND 31 GROUP BY ALL
"""

# Query name -> statement, for every job that has one.
BY_QUERY = {
    "answer_api_requests": ANSWER_API_REQUESTS,
    "answer_live_requests": ANSWER_LIVE_REQUESTS,
    "backfill_range": BACKFILL_RANGE,
    "bad_cell_report": BAD_CELL_REPORT,
    "candle_source": CANDLE_SOURCE,
    "candles_with_context": CANDLES_WITH_CONTEXT,
    "changed_sessions": CHANGED_SESSIONS,
    "closed_candles": CLOSED_CANDLES,
    "closed_sessions": CLOSED_SESSIONS,
    "concat_pages": CONCAT_PAGES,
    "coverage_stats": COVERAGE_STATS,
    "decode_pages": DECODE_PAGES,
    "dedupe_candles": DEDUPE_CANDLES,
    "expected_rows": EXPECTED_ROWS,
    "find_gaps": FIND_GAPS,
    "from_epoch_ms": FROM_EPOCH_MS,
    "from_local_time": FROM_LOCAL_TIME,
    "gap_runs": GAP_RUNS,
    "gap_summary": GAP_SUMMARY,
    "history_start": HISTORY_START,
    "hourly_ingest": HOURLY_INGEST,
    "hourly_spine": HOURLY_SPINE,
    "incomplete_sessions": INCOMPLETE_SESSIONS,
    "ingest_gap_report": INGEST_GAP_REPORT,
    "initial_backfill": INITIAL_BACKFILL,
    "integrity_audit": INTEGRITY_AUDIT,
    "iso_local_time": ISO_LOCAL_TIME,
    "jdbc_roundtrip": JDBC_ROUNDTRIP,
    "last_closed_hour": LAST_CLOSED_HOUR,
    "latest_n_sessions": LATEST_N_SESSIONS,
    "latest_session": LATEST_SESSION,
    "live_lookback_start": LIVE_LOOKBACK_START,
    "live_session": LIVE_SESSION,
    "lookback_start": LOOKBACK_START,
    "merge_by_key": MERGE_BY_KEY,
    "page_plan": PAGE_PLAN,
    "quarantine_pages": QUARANTINE_PAGES,
    "recent_statistics": RECENT_STATISTICS,
    "request_params": REQUEST_PARAMS,
    "revised_candles": REVISED_CANDLES,
    "rolling_grid": ROLLING_GRID,
    "rolling_mean": ROLLING_MEAN,
    "rolling_median": ROLLING_MEDIAN,
    "rolling_p10": ROLLING_P10,
    "rolling_p25": ROLLING_P25,
    "rolling_p75": ROLLING_P75,
    "rolling_p90": ROLLING_P90,
    "scan_candles_since": SCAN_CANDLES_SINCE,
    "system_replay": SYSTEM_REPLAY,
    "scan_sessions": SCAN_SESSIONS,
    "session_high_water": SESSION_HIGH_WATER,
    "session_metrics": SESSION_METRICS,
    "session_ohlc": SESSION_OHLC,
    "session_range": SESSION_RANGE,
    "session_recompute_from": SESSION_RECOMPUTE_FROM,
    "session_refresh": SESSION_REFRESH,
    "session_refresh_lookback40": SESSION_REFRESH_LOOKBACK40,
    "session_start": SESSION_START,
    "session_volatility": SESSION_VOLATILITY,
    "sessions_custom_start": SESSIONS_CUSTOM_START,
    "sessions_needing_repair": SESSIONS_NEEDING_REPAIR,
    "time_order": TIME_ORDER,
    "to_epoch_ms": TO_EPOCH_MS,
    "to_local_time": TO_LOCAL_TIME,
    "upsert": UPSERT,
    "wall_clock_sessions": WALL_CLOCK_SESSIONS,
    "gap_repair": GAP_REPAIR,
    "gap_causes": GAP_CAUSES,
    "coerce_numeric": COERCE_NUMERIC,
    "candle_history": CANDLE_HISTORY,
    "refresh_after_corrections": REFRESH_AFTER_CORRECTIONS,
    "session_table_audit": SESSION_TABLE_AUDIT,
    "session_so_far": SESSION_SO_FAR,
}
