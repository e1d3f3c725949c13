"""Incremental session refresh and repair.

A refresh recomputes the sessions from each symbol's high-water mark on. Their trailing
statistics need the 29 sessions before the mark, so the candles read start at the 29th-latest
session before it; in the 40-day mode they start 40 days before the mark instead, which
leaves frames short when 12 or more of those days have no session.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.config import LOOKBACK_DAYS, WINDOWS
from candlestack.functions.timeutil import from_local_time, lookback_start, session_start, to_epoch_ms
from candlestack.operators.metrics import session_metrics
from candlestack.operators.sessions import session_ohlc


def marks_as_instants(marks: DataFrame) -> DataFrame:
    """Stored marks (naive local wall clock) as UTC instants: (symbol, mark)."""
    return marks.select("symbol", from_local_time("last_open_time").alias("mark"))


def session_high_water(marks: DataFrame, markets: DataFrame) -> DataFrame:
    """Latest stored session start per symbol of the watch list or the marks; NULL where
    nothing is stored yet (a first run). Several marks of a symbol resolve to the latest."""
    latest = marks_as_instants(marks).groupBy("symbol").agg(F.max("mark").alias("high_water"))
    symbols = markets.select("symbol").unionByName(marks.select("symbol")).distinct()
    return symbols.join(latest, "symbol", "left")


def context_bounds(sessions_before: DataFrame, high_water: DataFrame, frames: int = max(WINDOWS)) -> DataFrame:
    """Per symbol with a mark: the start of the ``frames - 1``-th latest session before the
    mark, or NULL (read everything) when there are fewer such sessions.

    ``sessions_before`` needs only (symbol, open_time): the stored session table in a
    production refresh, or sessions rolled from the candles.
    """
    need = frames - 1
    before = sessions_before.join(high_water.where(F.col("high_water").isNotNull()), "symbol").where(
        F.col("open_time") < F.col("high_water")
    )
    newest_first = Window.partitionBy("symbol").orderBy(F.col("open_time").desc())
    nth = before.withColumn("_r", F.row_number().over(newest_first)).where(F.col("_r") == need)
    return high_water.select("symbol").join(nth.select("symbol", F.col("open_time").alias("bound")), "symbol", "left")


def candles_from_bounds(candles: DataFrame, bounds: DataFrame) -> DataFrame:
    """Candles at or after each symbol's bound (epoch ms taken from the TIMESTAMP ``bound``);
    symbols without a bound, or absent from ``bounds``, keep all rows."""
    joined = candles.join(bounds.select("symbol", to_epoch_ms("bound").alias("_bound_ms")), "symbol", "left")
    return joined.where(F.col("_bound_ms").isNull() | (F.col("open_time") >= F.col("_bound_ms"))).drop("_bound_ms")


def candles_with_context(candles: DataFrame, high_water: DataFrame, sessions_before: DataFrame | None = None) -> DataFrame:
    """Stored candles a refresh must read so that every session at or after the mark is
    reproduced exactly."""
    if sessions_before is None:
        sessions_before = session_ohlc(candles).select("symbol", "open_time")
    return candles_from_bounds(candles, context_bounds(sessions_before, high_water))


def sessions_from(sessions: DataFrame, bounds: DataFrame, col: str = "bound") -> DataFrame:
    """Sessions at or after each symbol's ``col``; all sessions where it is NULL or absent."""
    joined = sessions.join(bounds.select("symbol", F.col(col).alias("_from")), "symbol", "left")
    return joined.where(F.col("_from").isNull() | (F.col("open_time") >= F.col("_from"))).drop("_from")


def refresh_sessions(candles: DataFrame, high_water: DataFrame, sessions_before: DataFrame | None = None) -> DataFrame:
    """Sessions at or after each symbol's mark (all of them without a mark), with statistics
    equal to a full recompute, from the candles of the context only."""
    context = candles_with_context(candles, high_water, sessions_before)
    return sessions_from(session_metrics(context), high_water, "high_water")


def refresh_sessions_lookback(candles: DataFrame, high_water: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The refresh in the 40-day context mode: only candles from ``lookback_days`` before the
    mark feed the sessions and statistics, as if no earlier candle existed."""
    bounds = high_water.select("symbol", lookback_start("high_water", lookback_days).alias("bound"))
    context = candles_from_bounds(candles, bounds)
    return sessions_from(session_metrics(context), high_water, "high_water")


def repair_bounds(high_water: DataFrame, start) -> DataFrame:
    """The earlier of ``start`` and each symbol's mark, NULL without a mark."""
    earlier = F.least(F.lit(start).cast("timestamp"), F.col("high_water"))
    return high_water.select("symbol", F.when(F.col("high_water").isNotNull(), earlier).alias("high_water"))


def recompute_from(candles: DataFrame, high_water: DataFrame, start, sessions_before: DataFrame | None = None) -> DataFrame:
    """Repair: all sessions from the earlier of ``start`` and each symbol's mark (no bound
    without a mark), with full-history statistics, so old corrections reach the table."""
    bounds = repair_bounds(high_water, start)
    context = candles_with_context(candles, bounds, sessions_before)
    return sessions_from(session_metrics(context), bounds, "high_water")


def changed_sessions(sessions: DataFrame, high_water: DataFrame) -> DataFrame:
    """Sessions at or after each symbol's mark (inclusive, so the marked session is rewritten);
    all sessions of a symbol without a mark."""
    return sessions_from(sessions, high_water, "high_water")


def sessions_needing_repair(deliveries: DataFrame, marks: DataFrame) -> DataFrame:
    """Sessions before a symbol's mark with candles re-delivered after the mark was written.

    Counts distinct re-delivered open times per session; symbols without a mark are skipped.
    """
    stamped = marks.select("symbol", from_local_time("last_open_time").alias("mark"), F.col("updated_at").alias("u"))
    late = (
        deliveries.join(stamped, "symbol")
        .where(F.col("received_at") > F.col("u"))
        .select("symbol", "open_time", "mark")
        .where(F.col("open_time").isNotNull())
        .groupBy("symbol", "open_time")
        .agg(F.any_value("mark").alias("mark"))
    )
    with_session = late.withColumn("session", session_start(F.timestamp_millis("open_time")))
    return (
        with_session.where(F.col("session") < F.col("mark"))
        .groupBy("symbol", F.col("session").alias("open_time"))
        .agg(F.count(F.lit(1)).alias("candles"))
    )


def stored_sessions_at_marks(candles: DataFrame, high_water: DataFrame) -> DataFrame:
    """The session table as the daily job left it: each marked symbol's sessions up to and
    including its mark, with full-history statistics."""
    marked = high_water.where(F.col("high_water").isNotNull())
    return (
        session_metrics(candles)
        .join(marked, "symbol")
        .where(F.col("open_time") <= F.col("high_water"))
        .drop("high_water")
    )


def refresh_session_table(candles: DataFrame, table) -> DataFrame:
    """The daily refresh against a stored session table (a ``KeyedTable``).

    Each symbol's high-water mark is the latest session stored in the table, and the frame
    context comes from the stored sessions before it, so only the candles from the 29th-latest
    stored session on are read. The recomputed sessions are upserted; nothing is deleted, and
    a rerun without new candles rewrites the same values. Returns the marks that were used.
    """
    stored = table.read().select("symbol", "open_time")
    # Materialised before the upsert moves the marks; one small row per symbol.
    high_water = stored.groupBy("symbol").agg(F.max("open_time").alias("high_water")).checkpoint(eager=True)
    rows = refresh_sessions(candles, high_water, sessions_before=stored)
    table.upsert(rows)
    return high_water
