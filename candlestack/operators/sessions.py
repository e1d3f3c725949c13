"""Rolling hourly candles into 24-hour sessions.

A session is [start, start + 24 hours) and is labelled by its start. The bucket of a candle is
computed from its epoch-ms open time, so assigning sessions needs no window and no sort; the
per-session aggregate combines map-side, which keeps a busy symbol from landing in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.config import PRICE_COLUMNS, SESSION_START_HOUR_UTC
from candlestack.functions.timeutil import (
    from_epoch_ms,
    session_start_ms,
    to_epoch_ms,
    wall_clock_session_start,
)


def utc_hour_sessions(start_hour_utc: int = SESSION_START_HOUR_UTC) -> Column:
    """Session of each candle: 24 hours from ``start_hour_utc``:00 UTC (epoch ms)."""
    if not 0 <= int(start_hour_utc) <= 23:
        raise ValueError("start_hour_utc must be an hour from 0 to 23")
    return session_start_ms("open_time", int(start_hour_utc))


def wall_clock_sessions(zone: str | None = None, local_hour: int | None = None) -> Column:
    """Session of each candle bounded by a local wall-clock hour in ``zone`` (epoch ms)."""
    kwargs = {}
    if zone is not None:
        kwargs["zone"] = zone
    if local_hour is not None:
        kwargs["local_hour"] = local_hour
    return to_epoch_ms(wall_clock_session_start(from_epoch_ms("open_time"), **kwargs))


def _missing_as_null(c: str) -> Column:
    # NaN stands for a missing value, as NULL does; NaN would otherwise win every max().
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def session_aggregates(candles: DataFrame, session: Column | None = None) -> DataFrame:
    """Per (symbol, session): first non-missing open, highest high, lowest low, last
    non-missing close, each chosen on its own, and the number of candles.

    Candles off the hour grid belong to the session that contains them. Sessions with a
    missing aggregate are kept here; ``session_ohlc`` drops them.
    """
    session = utc_hour_sessions() if session is None else session
    t = F.col("open_time")
    rows = candles.select(
        "symbol", "open_time", session.alias("session_ms"), *[_missing_as_null(c) for c in PRICE_COLUMNS]
    )
    grouped = rows.groupBy("symbol", "session_ms").agg(
        F.min_by("open_price", F.when(F.col("open_price").isNotNull(), t)).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", F.when(F.col("close_price").isNotNull(), t)).alias("close_price"),
        F.count(F.lit(1)).alias("candles"),
    )
    return grouped.select(
        "symbol", from_epoch_ms("session_ms").alias("open_time"), *PRICE_COLUMNS, "candles"
    )


def session_ohlc(candles: DataFrame, session: Column | None = None) -> DataFrame:
    """Sessions with all four prices; empty sessions and sessions with a missing price are
    absent, partial sessions (even of one candle) stay."""
    agg = session_aggregates(candles, session)
    return agg.na.drop(how="any", subset=list(PRICE_COLUMNS)).select("symbol", "open_time", *PRICE_COLUMNS)


def incomplete_sessions(candles: DataFrame, session: Column | None = None) -> DataFrame:
    """Sessions that have candles but a missing price aggregate, with the missing names."""
    agg = session_aggregates(candles, session)
    missing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in PRICE_COLUMNS])
    )
    return (
        agg.where(" OR ".join(f"{c} IS NULL" for c in PRICE_COLUMNS))
        .select("symbol", "open_time", F.col("candles").cast("bigint").alias("candles"), missing.alias("missing"))
    )


def session_volatility() -> Column:
    """Absolute open-to-close move of a session: a price difference, not a deviation."""
    return F.abs(F.col("open_price") - F.col("close_price"))


def session_range() -> Column:
    """High-to-low spread of a session."""
    return F.col("high_price") - F.col("low_price")


def with_moves(sessions: DataFrame) -> DataFrame:
    """Add ``volatility`` and ``range`` to session rows."""
    return sessions.withColumn("volatility", session_volatility()).withColumn("range", session_range())
