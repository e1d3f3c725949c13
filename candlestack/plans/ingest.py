"""The hourly load: audit stored candles, plan each symbol's range, take the range from the
landed pages, report what the pages do not deliver, and merge the batch into the table.

The audit and the plan are one small row per watched symbol; they meet the large page
side in joins that adaptive execution broadcasts once it has measured them.
"""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.config import HOUR_MS, PAGE_CANDLES
from candlestack.functions.timeutil import from_epoch_ms, last_closed_hour_ms, to_epoch_ms
from candlestack.operators.candles import (
    as_candle_table,
    finished_at_arrival,
    first_received,
    in_open_time_range,
    latest_delivered,
    received_by,
)
from candlestack.operators.merge import merge_by_key
from candlestack.operators.quality import integrity_audit, missing_in_ranges
from candlestack.sources.pages import (
    bad_cell_report,
    decode_deliveries,
    deliveries_from_status,
    quarantine_pages,
    with_decode_status,
)


def _ts(value):
    return F.lit(value).cast("timestamp")


def backfill_range(markets: DataFrame, candles: DataFrame, as_of) -> DataFrame:
    """Per watched symbol: the audit verdict and whether the next load is ``full``, ``delta``
    or ``none``, with its inclusive start and end hours.

    The end is the last closed hour. A consistent history resumes one hour after its last
    candle; any other verdict reloads from the expected start. Nothing is loaded when the
    start is after the end.
    """
    audit = integrity_audit(markets, candles, as_of)
    end_ms = last_closed_hour_ms(to_epoch_ms(_ts(as_of)))
    consistent = F.col("verdict") == "consistent"
    start_ms = F.when(consistent, F.col("max_ts") + F.lit(HOUR_MS)).otherwise(to_epoch_ms("expected_start"))
    planned = audit.select("symbol", "verdict", start_ms.alias("start_ms"), end_ms.alias("end_ms"))
    action = (
        F.when(F.col("start_ms") > F.col("end_ms"), F.lit("none"))
        .when(consistent, F.lit("delta"))
        .otherwise(F.lit("full"))
    )
    return planned.select(
        "symbol",
        "verdict",
        action.alias("action"),
        from_epoch_ms("start_ms").alias("start"),
        from_epoch_ms("end_ms").alias("end"),
    )


def planned_ranges(plan: DataFrame) -> DataFrame:
    """The loads to run: (symbol, start_ms, end_ms) of every plan row whose action is not none."""
    return plan.where(F.col("action") != "none").select(
        "symbol", to_epoch_ms("start").alias("start_ms"), to_epoch_ms("end").alias("end_ms")
    )


def page_plan(plan: DataFrame, page_candles: int = PAGE_CANDLES) -> DataFrame:
    """Cut each planned range into request pages of at most ``page_candles`` hourly candles."""
    span = page_candles * HOUR_MS
    ranges = planned_ranges(plan)
    pages = ranges.select(
        "symbol",
        "end_ms",
        F.posexplode(F.sequence(F.col("start_ms"), F.col("end_ms"), F.lit(span))).alias("page_no", "page_start"),
    )
    return pages.select(
        "symbol",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("page_start").alias("start_ms"),
        F.least(F.col("page_start") + F.lit(span - HOUR_MS), F.col("end_ms")).alias("end_ms"),
        F.col("end_ms").alias("request_end_ms"),
    )


def candle_source(pages: DataFrame, start, end, as_of) -> DataFrame:
    """Clean candles per symbol with open time in [start, end], as one fetch from the pages
    received by ``as_of`` would return them: first delivery per key wins."""
    deliveries = received_by(decode_deliveries(pages), _ts(as_of))
    ranged = in_open_time_range(deliveries, to_epoch_ms(_ts(start)), to_epoch_ms(_ts(end)))
    return as_candle_table(first_received(ranged, keep_provenance=False))


def load_batch(pages: DataFrame, ranges: DataFrame, as_of, parsed: bool = False) -> DataFrame:
    """Candles finished at arrival, from pages received by ``as_of``, inside each symbol's
    planned range; per key the latest page wins, the lowest position within it.

    Symbols without a planned range (including symbols outside the watch list) load nothing.
    ``parsed`` says that ``pages`` already carries ``with_decode_status`` columns.
    """
    decoded = deliveries_from_status(pages) if parsed else decode_deliveries(pages)
    deliveries = finished_at_arrival(received_by(decoded, _ts(as_of)))
    in_range = deliveries.join(ranges, "symbol").where(
        (F.col("open_time") >= F.col("start_ms")) & (F.col("open_time") <= F.col("end_ms"))
    )
    return as_candle_table(latest_delivered(in_range.drop("start_ms", "end_ms")))


def ingest(markets: DataFrame, candles: DataFrame, pages: DataFrame, as_of, parsed: bool = False) -> dict[str, DataFrame]:
    """Plan, batch, reports and merged table of one hourly load, as lazy DataFrames.

    Only pages received by ``as_of`` take part. ``parsed`` says that ``pages`` already
    carries ``with_decode_status`` columns (parse once, persist, and pass it here when
    several of the outputs are written).
    """
    pages = received_by(pages, _ts(as_of))
    plan = backfill_range(markets, candles, as_of)
    ranges = planned_ranges(plan)
    batch = load_batch(pages, ranges, as_of, parsed=parsed)
    return {
        "plan": plan,
        "batch": batch,
        "gaps": missing_in_ranges(ranges, batch),
        "quarantine": quarantine_pages(pages, parsed=parsed),
        "bad_cells": bad_cell_report(pages, parsed=parsed),
        "merged": as_candle_table(merge_by_key(as_candle_table(candles), batch)),
    }


def run_ingest(markets: DataFrame, table, pages: DataFrame, as_of, reports_path: str) -> dict[str, DataFrame]:
    """One hourly load against a stored candle table (a ``KeyedTable``).

    The page bodies are parsed once and kept on disk, as a large file's pages would fill the memory
    of the task that reads them. They serve the batch and the three reports, which are
    written below ``reports_path`` (``quarantine``, ``bad_cells``, ``gaps``, one ``run=``
    folder per load) before the batch is upserted. A rerun with the same input leaves the
    table as it was.
    """
    status = with_decode_status(received_by(pages, _ts(as_of))).drop("body").persist(StorageLevel.DISK_ONLY)
    try:
        run = ingest(markets, table.read(), status, as_of, parsed=True)
        run["batch"] = run["batch"].persist(StorageLevel.MEMORY_AND_DISK)
        stamp = uuid.uuid4().hex[:12]
        for name in ("quarantine", "bad_cells", "gaps"):
            run[name].write.parquet(f"{reports_path}/{name}/run={stamp}")
        table.upsert(run["batch"])
        run["batch"].unpersist()
        return run
    finally:
        status.unpersist()
