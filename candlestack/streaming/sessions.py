"""Streaming sessions.

Both streams merge the candles of every micro-batch into a candle table, aggregate again only the
sessions those candles fall in (reading just their month partitions), and keep the prices of all
sessions in a state table.

Closed sessions: a session counts as closed once the latest stored candle is past its end by a
delay. Newly closed sessions are added to the session table; a candle that arrives late corrects
its session, and the statistics of those after it, instead of being dropped.

Live session: the unfinished hour included, each touched symbol's latest session is computed from
its last 30 sessions into a table keyed by symbol.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlestack.config import DAY_MS, PRICE_COLUMNS, WINDOWS
from candlestack.operators.candles import finished_at_arrival
from candlestack.operators.merge import merge_by_key
from candlestack.operators.reports import latest_session
from candlestack.operators.rolling import add_rolling_statistics
from candlestack.functions.timeutil import session_start_ms
from candlestack.operators.sessions import session_aggregates, with_moves
from candlestack.plans.storage import PARTITION_COL, KeyedTable, candle_month, in_months, session_month, session_table
from candlestack.schemas import SESSION_COLUMNS, SESSIONS
from candlestack.sources.pages import decode_deliveries
from candlestack.streaming.common import (
    TRACKED_CANDLES,
    keep_latest,
    landed_pages,
    seed_tracked_table,
    tracked_candle_table,
    tracked_winners,
)

TRACKED_STORED = T.StructType(TRACKED_CANDLES.fields + [T.StructField(PARTITION_COL, T.StringType())])


def with_stored_context(emitted: DataFrame, stored: DataFrame, frames: int = max(WINDOWS)) -> DataFrame:
    """Trailing statistics for newly closed sessions, using up to ``frames - 1`` stored
    sessions before the earliest new one of each symbol as frame context."""
    first_new = emitted.groupBy("symbol").agg(F.min("open_time").alias("_first"))
    base = ["symbol", "open_time", *PRICE_COLUMNS, "volatility", "range"]
    before = stored.select(*base).join(first_new, "symbol").where(F.col("open_time") < F.col("_first"))
    newest_first = Window.partitionBy("symbol").orderBy(F.col("open_time").desc())
    context = before.withColumn("_r", F.row_number().over(newest_first)).where(F.col("_r") < frames)
    rows = context.select(*base, F.lit(False).alias("_new")).unionByName(emitted.select(*base, F.lit(True).alias("_new")))
    stats = add_rolling_statistics(rows)
    return stats.where("_new").select(*SESSION_COLUMNS)


def closed_sessions_micro_batch(spark: SparkSession, table_path: str, candle_path: str, state_path: str, delay: str):
    candles = tracked_candle_table(spark, candle_path)
    state = session_state_table(spark, state_path)
    table = session_table(spark, table_path)

    def run(pages: DataFrame, epoch_id: int) -> None:
        winners = tracked_winners(finished_at_arrival(decode_deliveries(pages))).persist()
        try:
            if not candles.upsert(winners, resolve=keep_latest):
                return
            touched = refresh_state(spark, candle_path, state, winners).select("symbol", F.timestamp_millis("_s").alias("open_time"))
            latest = candles.read().agg(F.timestamp_millis(F.max("open_time")).alias("latest"))
            limit = latest.select(F.col("latest") - F.expr(f"interval {delay}") - F.expr("interval 24 hours")).first()[0]
            closed = with_moves(state.read().where(F.col("open_time") <= F.lit(limit)))
            complete = closed.na.drop(how="any", subset=list(PRICE_COLUMNS))
            known = table.read().select("symbol", "open_time")
            changed = touched.union(complete.select("symbol", "open_time").join(known, ["symbol", "open_time"], "left_anti"))
            first = changed.groupBy("symbol").agg(F.min("open_time").alias("_from"))
            # A changed session stands in the frames of those after it.
            after = complete.join(first, "symbol").where(F.col("open_time") >= F.col("_from")).drop("_from")
            # A correction can take a session's last price away, and with it the session.
            gone = known.join(touched, ["symbol", "open_time"], "left_semi").join(complete, ["symbol", "open_time"], "left_anti")
            rows = with_stored_context(after, complete).unionByName(gone, allowMissingColumns=True)
            table.upsert(rows, resolve=lambda old, new: merge_by_key(old, new, table.keys).where("open_price IS NOT NULL"))
        finally:
            winners.unpersist()

    return run


def start_closed_sessions(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    delay: str = "5 minutes",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the closed-session stream writing into the session table at ``table_path``.

    The candles and session prices it works from are kept beside that table, in folders with
    ``.candles`` and ``.sessions`` appended to its name.
    """
    beside = table_path.rstrip("/")
    seed_tracked_table(tracked_candle_table(spark, f"{beside}.candles"), None)
    if not session_table(spark, table_path).exists():
        session_table(spark, table_path).create(spark.createDataFrame([], SESSIONS))
    writer = (
        landed_pages(spark, landing_path, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(closed_sessions_micro_batch(spark, table_path, f"{beside}.candles", f"{beside}.sessions", delay))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 minutes")
    return writer.start()


LIVE_SESSIONS = SESSIONS

# Per (symbol, session) price aggregates of the live stream, incomplete sessions included so
# that a session that loses a price disappears from the statistics.
SESSION_STATE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
    ]
)


def live_table(spark: SparkSession, path: str) -> KeyedTable:
    """One row per symbol: its latest session with statistics."""
    return KeyedTable(spark, path, LIVE_SESSIONS, ["symbol"], None)


def session_state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SESSION_STATE, ["symbol", "open_time"], session_month())


def refresh_state(spark: SparkSession, candle_path: str, state: KeyedTable, winners: DataFrame) -> DataFrame:
    """Aggregate the sessions that a batch touched again, from their stored candles, into the state
    table. Returns those sessions as (symbol, _s), _s being the start in epoch ms."""
    touched = winners.select("symbol", session_start_ms("open_time").alias("_s")).distinct()
    # A session can span two months (it ends at 08:00 on the next day).
    edges = touched.select(F.explode(F.array(F.col("_s"), F.col("_s") + F.lit(DAY_MS - 1))).alias("open_time"))
    stored = in_months(spark.read.schema(TRACKED_STORED).parquet(candle_path), edges.select(candle_month()))
    in_touched = stored.withColumn("_s", session_start_ms("open_time")).join(touched, ["symbol", "_s"], "left_semi")
    state.upsert(session_aggregates(in_touched).drop("candles"))
    return touched


def live_micro_batch(spark: SparkSession, candle_path: str, live_path: str, state_path: str, frames: int = max(WINDOWS)):
    candles = tracked_candle_table(spark, candle_path)
    state = session_state_table(spark, state_path)
    live = live_table(spark, live_path)

    def run(pages: DataFrame, epoch_id: int) -> None:
        winners = tracked_winners(decode_deliveries(pages)).persist()
        try:
            if not candles.upsert(winners, resolve=keep_latest):
                return
            touched = refresh_state(spark, candle_path, state, winners)
            # Statistics of each touched symbol's latest session need its last sessions only.
            symbols = touched.select("symbol").distinct()
            complete = state.read().join(symbols, "symbol", "left_semi").na.drop(how="any", subset=list(PRICE_COLUMNS))
            newest_first = Window.partitionBy("symbol").orderBy(F.col("open_time").desc())
            recent = complete.withColumn("_r", F.row_number().over(newest_first)).where(F.col("_r") <= frames).drop("_r")
            newest = latest_session(add_rolling_statistics(with_moves(recent)))
            # A symbol whose last complete session was corrected away loses its row.
            gone = symbols.join(complete.select("symbol").distinct(), "symbol", "left_anti")
            rows = newest.unionByName(gone, allowMissingColumns=True)
            live.upsert(rows, resolve=lambda old, new: merge_by_key(old, new, live.keys).where("open_time IS NOT NULL"))
        finally:
            winners.unpersist()

    return run


def start_live_session(
    spark: SparkSession,
    landing_path: str,
    candle_path: str,
    live_path: str,
    checkpoint_path: str,
    state_path: str | None = None,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the live-session stream; the latest row per symbol is updated after every batch.

    ``state_path`` holds the per-session prices (default: ``live_path`` with ``.sessions``
    appended; it must lie outside ``live_path``, which is rewritten whole).
    """
    state_path = state_path or f"{live_path.rstrip('/')}.sessions"
    seed_tracked_table(tracked_candle_table(spark, candle_path), None)
    if not live_table(spark, live_path).exists():
        live_table(spark, live_path).create(spark.createDataFrame([], LIVE_SESSIONS))
    writer = (
        landed_pages(spark, landing_path, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(live_micro_batch(spark, candle_path, live_path, state_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_live(spark: SparkSession, live_path: str) -> DataFrame:
    return live_table(spark, live_path).read()


