"""Refresh driven by changes: a corrected candle reaches every stored session it bears on.

A session's statistics depend on itself and the 29 sessions before it. Comparing these frames
before and after a load finds exactly the sessions to rewrite, however old they are.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.config import DAY_MS, PRICE_COLUMNS, WINDOWS
from candlestack.functions.timeutil import session_start_ms
from candlestack.operators.rolling import add_rolling_statistics
from candlestack.operators.sessions import session_ohlc, with_moves
from candlestack.schemas import SESSION_COLUMNS
from candlestack.session import new_table_path

_SESSION = ["symbol", "open_time"]


def altered_sessions(before: DataFrame, after: DataFrame, frames: int = max(WINDOWS)) -> DataFrame:
    """The sessions of ``after`` that are new or whose frame differs, with statistics and ``reason``.

    Both tables have symbol, open_time and the four prices. ``reason`` is ``new``, ``prices`` (the
    session's own differ) or ``statistics`` (only those of sessions before it do, or one is gone).
    Frames are compared by 64-bit digests of their sessions.
    """
    frame = Window.partitionBy("symbol").orderBy("open_time").rowsBetween(1 - frames, Window.currentRow)
    digests = F.collect_list(F.xxhash64("open_time", *PRICE_COLUMNS)).over(frame)
    old = before.select(*_SESSION, digests.alias("old_frame"))
    now = add_rolling_statistics(with_moves(after.select(*_SESSION, *PRICE_COLUMNS, digests.alias("frame"))))
    reason = (
        F.when(F.col("old_frame").isNull(), "new")
        .when(F.element_at("frame", -1) != F.element_at("old_frame", -1), "prices")
        .when(F.col("frame") != F.col("old_frame"), "statistics")
    )
    found = now.join(old, _SESSION, "left").withColumn("reason", reason)
    return found.where(F.col("reason").isNotNull()).select(*SESSION_COLUMNS, "reason")


def refresh_after_corrections(batch: DataFrame, candles, sessions) -> DataFrame:
    """Merge ``batch`` into the stored candles and rewrite the sessions that this alters.

    ``candles`` and ``sessions`` are ``KeyedTable``s; a session table that doesn't exist yet is first
    filled from the stored candles. Only the sessions that the batch touches are rolled up again.
    Stored sessions are never deleted, and a second run with the same batch alters none. Returns the
    rewritten rows with their reason.
    """
    before = _written(session_ohlc(candles.read()), "sessions_before")
    if not sessions.exists():
        sessions.create(add_rolling_statistics(with_moves(before)))
    candles.upsert(batch)
    start = session_start_ms("open_time")
    touched = _written(batch.select("symbol", start.alias("session_ms")).distinct(), "touched_sessions")
    months = touched.select(F.explode(F.array("session_ms", F.col("session_ms") + (DAY_MS - 1))).alias("open_time"))
    again = candles.read_months(months).withColumn("session_ms", start).join(touched, ["symbol", "session_ms"], "left_semi")
    same = before.join(touched.select("symbol", F.timestamp_millis("session_ms").alias("open_time")), _SESSION, "left_anti")
    altered = _written(altered_sessions(before, same.unionByName(session_ohlc(again))), "altered_sessions")
    sessions.upsert(altered.drop("reason"))
    return altered


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Written once below the checkpoint folder, so that later table writes don't change it."""
    path = new_table_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
