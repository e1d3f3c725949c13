"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: readers pass these to ``spark.read.schema`` and writers cast to them.
"""

from pyspark.sql import types as T

from candlestack.config import METRICS, STATISTICS, WINDOWS

KLINE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("request_start_ms", T.LongType()),
        T.StructField("request_end_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Candle columns in the order the stored table keeps them; the key is (symbol, open_time).
CANDLE_FIELDS = (
    ("open_time", T.LongType()),
    ("open_price", T.DoubleType()),
    ("high_price", T.DoubleType()),
    ("low_price", T.DoubleType()),
    ("close_price", T.DoubleType()),
    ("volume", T.DoubleType()),
    ("close_time", T.LongType()),
    ("quote_asset_volume", T.DoubleType()),
    ("number_of_trades", T.LongType()),
    ("taker_buy_base_asset_volume", T.DoubleType()),
    ("taker_buy_quote_asset_volume", T.DoubleType()),
    ("symbol", T.StringType()),
)
KLINES_HOURLY = T.StructType([T.StructField(n, t) for n, t in CANDLE_FIELDS])
CANDLE_COLUMNS = [n for n, _ in CANDLE_FIELDS]

# Wire order of one candle array: positions 0-10 carry these columns, position 11 is ignored.
WIRE_COLUMNS = CANDLE_COLUMNS[:11]
WIRE_INTEGER_POSITIONS = (0, 6, 8)
TEXT_NUMBER_COLUMNS = [c for i, c in enumerate(WIRE_COLUMNS) if i not in WIRE_INTEGER_POSITIONS]

MARKETS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("history_start", T.TimestampType()),
        T.StructField("price_decimals", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

SESSION_MARKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("last_open_time", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("days", T.StringType()),
        T.StructField("client_ref", T.StringType()),
    ]
)

def statistic_columns(windows=WINDOWS, metrics=METRICS, statistics=STATISTICS):
    """Names of the trailing statistics, ordered by metric, then window, then statistic."""
    return [f"{m}_{s}_{n}" for m, _ in metrics for n in windows for s, _ in statistics]


SESSION_BASE_FIELDS = (
    ("symbol", T.StringType()),
    ("open_time", T.TimestampType()),
    ("open_price", T.DoubleType()),
    ("high_price", T.DoubleType()),
    ("low_price", T.DoubleType()),
    ("close_price", T.DoubleType()),
    ("volatility", T.DoubleType()),
    ("range", T.DoubleType()),
)
SESSION_COLUMNS = [n for n, _ in SESSION_BASE_FIELDS] + statistic_columns()
SESSIONS = T.StructType(
    [T.StructField(n, t) for n, t in SESSION_BASE_FIELDS]
    + [T.StructField(c, T.DoubleType()) for c in statistic_columns()]
)

# The session table as other systems keep it: starts as Moscow wall-clock times.
DAILY_SESSIONS = T.StructType(
    [T.StructField(f.name, T.TimestampNTZType() if f.name == "open_time" else f.dataType) for f in SESSIONS.fields]
)

TABLES = {
    "kline_pages": KLINE_PAGES,
    "klines_hourly": KLINES_HOURLY,
    "markets": MARKETS,
    "session_marks": SESSION_MARKS,
    "api_requests": API_REQUESTS,
    "daily_sessions": DAILY_SESSIONS,
}
