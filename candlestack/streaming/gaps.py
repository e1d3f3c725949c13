"""Streaming gap report: hours whose candle didn't arrive in time, and when a later page brought it.

A full hour falls due a grace period after it ends. It is expected of a symbol if it falls due
after the symbol's first page arrived and not after the latest page of any symbol, unless the
stored candles had it when the stream began.

The state is a table with one narrow row per symbol and hour. Every column of it only ever takes
the least or greatest value seen, so neither the order of pages nor a replayed batch matters. How
far hours were generated for each symbol is written last: a batch that stops midway is repeated
whole.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlestack.config import HOUR_MS
from candlestack.functions.timeutil import floor_ms, from_epoch_ms, to_epoch_ms
from candlestack.operators.candles import finished_at_arrival
from candlestack.operators.quality import explode_hours
from candlestack.plans.storage import KeyedTable, candle_month
from candlestack.sources.pages import decode_deliveries
from candlestack.streaming.common import landed_pages

GRACE_MINUTES = 5

HOURS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("due_at", T.TimestampType()),  # null: not expected so far
        T.StructField("brought_at", T.TimestampType()),  # arrival of the first page with its finished candle
        T.StructField("stored_before", T.BooleanType()),
    ]
)
PROGRESS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("first_ms", T.LongType()),
        T.StructField("until_ms", T.LongType()),
    ]
)


def hours_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HOURS, ["symbol", "open_time"], candle_month())


def progress_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path.rstrip('/')}.progress", PROGRESS, ["symbol"], None)


def _combined(*parts: DataFrame) -> DataFrame:
    """One row per symbol and hour from rows that may each know only some of the columns."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("symbol", "open_time").agg(
        F.max("due_at").alias("due_at"), F.min("brought_at").alias("brought_at"), F.bool_or("stored_before").alias("stored_before")
    )


def symbol_progress(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Per symbol: its first arrival so far, the latest arrival of any page, and both as ``known``
    had them (``old_first_ms``, ``old_until_ms``; null for a new symbol)."""
    arrivals = pages.where("symbol is not null and received_at is not null").select("symbol", to_epoch_ms("received_at").alias("at"))
    latest = arrivals.select("at").union(known.select("until_ms")).agg(F.max("at")).first()[0]
    old = known.select("symbol", F.col("first_ms").alias("old_first_ms"), F.col("until_ms").alias("old_until_ms"))
    return (
        arrivals.groupBy("symbol")
        .agg(F.min("at").alias("at"))
        .join(old, "symbol", "full")
        .select("symbol", F.least("at", "old_first_ms").alias("first_ms"), F.lit(latest).cast("long").alias("until_ms"), "old_first_ms", "old_until_ms")
    )


def hours_falling_due(progress: DataFrame, grace_minutes: int) -> DataFrame:
    """Hours that no earlier batch generated: those due since the latest arrival known then, and,
    if an earlier first page of the symbol turned up, those due between the two first pages."""
    wait = HOUR_MS + grace_minutes * 60_000

    def last_hour_due_by(ms: Column) -> Column:
        return floor_ms(ms - F.lit(wait), HOUR_MS)

    spans = [
        F.struct(F.col("first_ms").alias("after"), F.coalesce("old_first_ms", "first_ms").alias("until")),
        F.struct(F.coalesce("old_until_ms", "first_ms").alias("after"), F.col("until_ms").alias("until")),
    ]
    ranges = progress.select("symbol", F.inline(F.array(*spans))).select(
        "symbol", (last_hour_due_by(F.col("after")) + F.lit(HOUR_MS)).alias("from_ms"), last_hour_due_by(F.col("until")).alias("to_ms")
    )
    hours = explode_hours(ranges, "from_ms", "to_ms", "open_time")
    return hours.select("symbol", "open_time", from_epoch_ms(F.col("open_time") + F.lit(wait)).alias("due_at"))


def hours_brought(pages: DataFrame) -> DataFrame:
    """The full hours with a finished candle in these pages, and the first arrival of each."""
    candles = finished_at_arrival(decode_deliveries(pages)).where(F.col("symbol").isNotNull() & (F.pmod("open_time", F.lit(HOUR_MS)) == 0))
    return candles.groupBy("symbol", "open_time").agg(F.min("received_at").alias("brought_at"))


def gap_micro_batch(spark: SparkSession, path: str, grace_minutes: int):
    hours, progress = hours_table(spark, path), progress_table(spark, path)

    def run(pages: DataFrame, epoch_id: int) -> None:
        progress.recover()
        reached = symbol_progress(pages, progress.read())
        news = _combined(spark.createDataFrame([], HOURS), hours_falling_due(reached, grace_minutes), hours_brought(pages))
        hours.upsert(news, resolve=_combined)
        progress.upsert(reached)

    return run


def start_gap_report(
    spark: SparkSession,
    landing_path: str,
    state_path: str,
    checkpoint_path: str,
    stored: DataFrame | None = None,
    grace_minutes: int = GRACE_MINUTES,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the gap report; ``stored`` holds the candles there are at the first start.

    Its state is kept at ``state_path`` and, with ``.progress`` appended, beside it. Changing
    ``grace_minutes`` at a restart needs a new state and checkpoint.
    """
    table = hours_table(spark, state_path)
    if not table.exists():
        seed = spark.createDataFrame([], HOURS)
        if stored is not None:
            seed = _combined(seed, stored.select("symbol", "open_time", F.lit(True).alias("stored_before")))
        table.create(seed)
    writer = (
        landed_pages(spark, landing_path, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(gap_micro_batch(spark, state_path, grace_minutes))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_gap_report(spark: SparkSession, state_path: str) -> DataFrame:
    """Hours that weren't there when they fell due. ``filled_at`` is the arrival of the first page
    that brought one later; the report of such an hour is withdrawn, and open gaps have NULL."""
    late = F.col("brought_at").isNull() | (F.col("brought_at") > F.col("due_at"))
    return (
        hours_table(spark, state_path)
        .read()
        .where(F.col("due_at").isNotNull() & F.col("stored_before").isNull() & late)
        .select("symbol", from_epoch_ms("open_time").alias("missing_time"), F.col("brought_at").alias("filled_at"))
    )
