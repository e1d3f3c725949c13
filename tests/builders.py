"""Small hand-built inputs for tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from candlestack.schemas import KLINE_PAGES, KLINES_HOURLY

UTC = dt.timezone.utc


def ms(text: str) -> int:
    """Epoch ms of a UTC time written 'YYYY-MM-DD HH:MM'."""
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC).timestamp() * 1000)


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M")


def candles(spark, rows, symbol="AAA"):
    """Candle table rows from (open 'YYYY-MM-DD HH:MM', open, high, low, close)."""
    data = []
    for when, o, h, l, c in rows:
        t = ms(when)
        data.append((t, o, h, l, c, 1.0, t + 3_599_999, 1.0, 1, 0.5, 0.5, symbol))
    return spark.createDataFrame(data, KLINES_HOURLY)


def sessions_from_values(spark, values, metric="volatility", symbol="AAA", start="2024-01-01"):
    """Session rows with the given metric values on consecutive days (other metric zero)."""
    day0 = dt.datetime.strptime(start, "%Y-%m-%d")
    rows = []
    for i, v in enumerate(values):
        vol, rng = (v, 0.0) if metric == "volatility" else (0.0, v)
        rows.append((symbol, day0 + dt.timedelta(days=i, hours=8), 1.0, 1.0, 1.0, 1.0, float(vol), float(rng)))
    schema = (
        "symbol string, open_time timestamp, open_price double, high_price double, low_price double, "
        "close_price double, volatility double, range double"
    )
    return spark.createDataFrame(rows, schema)


def page(page_id, symbol, received_at, body, status=200, start_ms=0, end_ms=0):
    if not isinstance(body, (str, type(None))):
        body = json.dumps(body)
    return (page_id, symbol, "1h", start_ms, end_ms, ts(received_at), status, body)


def pages(spark, rows):
    return spark.createDataFrame(rows, KLINE_PAGES)


def rows_of(df, *cols, order=None):
    return [tuple(r) for r in df.select(*cols).orderBy(*(order or cols)).collect()]


__all__ = ["F", "candles", "ms", "page", "pages", "rows_of", "sessions_from_values", "ts"]
