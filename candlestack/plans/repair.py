"""Targeted reload: fill only the hours that a stored history lacks, and explain the rest."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.config import DAY_MS, HOUR_MS, PAGE_CANDLES
from candlestack.functions.timeutil import floor_ms, from_epoch_ms, history_start, last_closed_hour_ms, to_epoch_ms
from candlestack.operators.candles import KEY, finished_at_arrival, latest_delivered, received_by
from candlestack.operators.quality import missing_in_ranges
from candlestack.schemas import CANDLE_COLUMNS
from candlestack.sources.pages import decode_deliveries, with_decode_status


def missing_hours(markets: DataFrame, candles: DataFrame, as_of) -> DataFrame:
    """(symbol, open_time): the hours from each watched symbol's expected start to the last closed
    one that have no stored candle. Candles off the hour grid fill none."""
    at = F.lit(as_of).cast("timestamp")
    start = F.coalesce("history_start", history_start(at))
    ranges = markets.select("symbol", to_epoch_ms(start).alias("start_ms"), last_closed_hour_ms(to_epoch_ms(at)).alias("end_ms"))
    return missing_in_ranges(ranges, candles).select("symbol", F.col("missing_ms").alias("open_time"))


def gap_repair(markets: DataFrame, candles: DataFrame, pages: DataFrame, as_of) -> DataFrame:
    """Every missing hour with the candle that fills it, or ``filled`` false and nulls.

    The latest finished delivery counts, from pages received by ``as_of``.
    """
    deliveries = finished_at_arrival(received_by(decode_deliveries(pages), F.lit(as_of).cast("timestamp")))
    found = missing_hours(markets, candles, as_of).join(deliveries, KEY, "left")
    picked = latest_delivered(found, keep_provenance=True)
    return picked.select(*CANDLE_COLUMNS, F.col("page_id").isNotNull().alias("filled"))


def insert_only(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """All stored rows as they are, and the batch rows with a new key."""
    return stored.unionByName(batch.join(stored.select(*KEY), KEY, "left_anti").select(*stored.columns))


def run_gap_repair(markets: DataFrame, table, pages: DataFrame, as_of, reports_path: str) -> DataFrame:
    """Fill the missing hours of a stored candle table (a ``KeyedTable``) without changing a stored
    candle.

    All missing hours are written to a new ``run=`` folder below ``reports_path``, those that stay
    missing with ``filled`` false, and returned as read back. A second run finds only these.
    """
    report = f"{reports_path}/gap_repair/run={uuid.uuid4().hex[:12]}"
    gap_repair(markets, table.read(), pages, as_of).write.parquet(report)
    repaired = table.spark.read.parquet(report)
    table.upsert(repaired.where("filled").drop("filled"), resolve=insert_only)
    return repaired


def gap_causes(markets: DataFrame, candles: DataFrame, pages: DataFrame, as_of) -> DataFrame:
    """Why each hour that no page can fill is missing.

    ``upstream``: a page that asked for the hour was answered, so the exchange has no candle;
    ``failed``: every such page failed; ``not_requested``: there was none. A page asks for an hour of
    its range, of at most 1,000 hours, that had ended when it arrived. Pages meet the hours day by
    day, so that a long range or a busy symbol is spread over tasks.
    """
    last = F.least("request_end_ms", F.col("request_start_ms") + (PAGE_CANDLES - 1) * HOUR_MS, to_epoch_ms("received_at") - HOUR_MS)
    asked = (
        with_decode_status(received_by(pages, F.lit(as_of).cast("timestamp")))
        .select("page_id", "symbol", "received_at", F.col("request_start_ms").alias("from_ms"), last.alias("to_ms"), F.col("reason").isNull().alias("decoded"))
        .distinct()
        .where("from_ms <= to_ms")
        .withColumn("day", F.explode(F.sequence(floor_ms("from_ms", DAY_MS), floor_ms("to_ms", DAY_MS), F.lit(DAY_MS))))
    ).alias("p")
    unfilled = gap_repair(markets, candles, pages, as_of).where("not filled").select(*KEY, floor_ms("open_time", DAY_MS).alias("day")).alias("h")
    meets = F.expr("h.symbol = p.symbol AND h.day = p.day AND h.open_time BETWEEN p.from_ms AND p.to_ms")
    counted = (
        unfilled.join(asked, meets, "left")
        .groupBy("h.symbol", "h.open_time")
        .agg(F.count_if("p.decoded").alias("answered"), F.count_if(~F.col("p.decoded")).alias("failed"), F.max("p.received_at").alias("last_asked_at"))
    )
    cause = F.when(F.col("answered") > 0, "upstream").when(F.col("failed") > 0, "failed").otherwise("not_requested")
    return counted.select("symbol", from_epoch_ms("open_time").alias("missing_time"), cause.alias("cause"), "answered", "failed", "last_asked_at")
