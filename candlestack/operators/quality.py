"""Audit of stored candle history: coverage, expected size, verdicts and missing hours.

Missing hours are found from each candle's successor, so only the gaps themselves are
materialised, never a full hourly spine; the successor is found bucket by bucket, so no task
holds a whole symbol.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.config import DAY_MS, HOUR_MS, PAGE_CANDLES
from candlestack.functions.timeutil import floor_ms, from_epoch_ms, history_start, local_date
from candlestack.operators.numbering import next_in_series


def coverage_stats(candles: DataFrame) -> DataFrame:
    """First and last open time (epoch ms) and row count per stored symbol, in one pass."""
    return candles.groupBy("symbol").agg(
        F.min("open_time").alias("min_ts"),
        F.max("open_time").alias("max_ts"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def expected_rows_expr(min_ts="min_ts", max_ts="max_ts") -> Column:
    """Hours from first to last candle, both included; truncating, so an off-grid last row
    adds no hour."""
    return ((F.col(max_ts) - F.col(min_ts)) / F.lit(HOUR_MS)).cast("bigint") + F.lit(1)


def expected_rows(candles: DataFrame) -> DataFrame:
    return coverage_stats(candles).select("symbol", expected_rows_expr().alias("expected_rows"))


def integrity_audit(markets: DataFrame, candles: DataFrame, as_of) -> DataFrame:
    """Classify each watched symbol's stored history.

    ``expected_start`` is the market's ``history_start`` or the default rule at ``as_of``.
    The verdict is the first of: ``empty`` (no rows), ``wrong_start`` (the local date of the
    first candle differs from that of the expected start; only dates are compared),
    ``wrong_count`` (rows differ from expected rows; only counts are compared, so an off-grid
    row can hide a gap), else ``consistent``.
    """
    watched = markets.select(
        "symbol", F.coalesce("history_start", history_start(F.lit(as_of).cast("timestamp"))).alias("expected_start")
    )
    coverage = coverage_stats(candles)
    joined = watched.join(coverage, "symbol", "left")
    exp_rows = F.when(F.col("min_ts").isNotNull(), expected_rows_expr())
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint")
    verdict = (
        F.when(F.col("min_ts").isNull(), F.lit("empty"))
        .when(local_date(from_epoch_ms("min_ts")) != local_date("expected_start"), F.lit("wrong_start"))
        .when(F.col("total_rows") != exp_rows, F.lit("wrong_count"))
        .otherwise(F.lit("consistent"))
    )
    return joined.select(
        "symbol",
        "expected_start",
        "min_ts",
        "max_ts",
        total.alias("total_rows"),
        exp_rows.alias("expected_rows"),
        verdict.alias("verdict"),
    )


def explode_hours(ranges: DataFrame, start_ms: str, end_ms: str, out_col: str) -> DataFrame:
    """One row per hour from ``start_ms`` to ``end_ms`` (both epoch ms, both included).

    Long ranges are first cut into pages of ``PAGE_CANDLES`` hours, so the hours of one long
    range are generated by many tasks after the page rows are spread out.
    """
    span = F.lit(PAGE_CANDLES * HOUR_MS)
    paged = ranges.where(F.col(start_ms) <= F.col(end_ms)).withColumn(
        "_page_start", F.explode(F.sequence(F.col(start_ms), F.col(end_ms), span))
    )
    page_end = F.least(F.col("_page_start") + span - F.lit(HOUR_MS), F.col(end_ms))
    hours = paged.withColumn(out_col, F.explode(F.sequence(F.col("_page_start"), page_end, F.lit(HOUR_MS))))
    return hours.drop("_page_start")


def hourly_spine(candles: DataFrame) -> DataFrame:
    """Every expected hour from each stored symbol's first candle to its last, both included."""
    bounds = coverage_stats(candles).select(
        "symbol",
        "min_ts",
        (F.col("min_ts") + (expected_rows_expr() - 1) * F.lit(HOUR_MS)).alias("last_ms"),
    )
    hours = explode_hours(bounds, "min_ts", "last_ms", "expected_ms")
    return hours.select("symbol", from_epoch_ms("expected_ms").alias("expected_time"), "expected_ms")


def gap_runs(candles: DataFrame) -> DataFrame:
    """Runs of consecutive missing hours between each symbol's first and last candle.

    The spine starts at the first candle and steps by one hour; candles off that grid fill
    no hour. Each candle on the grid looks at the next one; a jump of more than an hour is a
    run, and the hours after the last grid candle up to the spine's end form the final run.
    """
    bounds = coverage_stats(candles).select(
        "symbol",
        "min_ts",
        (F.col("min_ts") + (expected_rows_expr() - 1) * F.lit(HOUR_MS)).alias("last_ms"),
    )
    on_grid = (
        candles.select("symbol", "open_time")
        .join(bounds, "symbol")
        .where(F.pmod(F.col("open_time") - F.col("min_ts"), F.lit(HOUR_MS)) == 0)
    )
    linked = next_in_series(on_grid, "symbol", "open_time", floor_ms("open_time", DAY_MS), "next_ms")
    following = F.coalesce(F.col("next_ms"), F.col("last_ms") + F.lit(HOUR_MS))
    runs = linked.where(following - F.col("open_time") > F.lit(HOUR_MS)).select(
        "symbol",
        (F.col("open_time") + F.lit(HOUR_MS)).alias("start_ms"),
        (following - F.lit(HOUR_MS)).alias("end_ms"),
    )
    return runs.select(
        "symbol",
        from_epoch_ms("start_ms").alias("gap_start"),
        from_epoch_ms("end_ms").alias("gap_end"),
        ((F.col("end_ms") - F.col("start_ms")) / F.lit(HOUR_MS) + 1).cast("bigint").alias("hours"),
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """The missing hours themselves, as instants and as epoch ms."""
    runs = gap_runs(candles).select(
        "symbol",
        F.unix_millis("gap_start").alias("start_ms"),
        F.unix_millis("gap_end").alias("end_ms"),
    )
    hours = explode_hours(runs, "start_ms", "end_ms", "missing_ms")
    return hours.select("symbol", from_epoch_ms("missing_ms").alias("missing_time"), "missing_ms")


def gap_summary(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """Missing hours per watched symbol: 0 without gaps, NULL without any stored candle."""
    counted = gap_runs(candles).groupBy("symbol").agg(F.sum("hours").alias("gap_hours"))
    stored = coverage_stats(candles).select("symbol", F.lit(True).alias("stored"))
    joined = markets.select("symbol").join(stored, "symbol", "left").join(counted, "symbol", "left")
    missing = F.when(F.col("stored").isNotNull(), F.coalesce(F.col("gap_hours"), F.lit(0))).cast("bigint")
    return joined.select("symbol", missing.alias("missing"), (missing > 0).alias("has_gaps"))


def missing_in_ranges(ranges: DataFrame, batch: DataFrame) -> DataFrame:
    """Hours of each requested range (symbol, start_ms, end_ms) that ``batch`` does not deliver.

    Leading and trailing hours count; a symbol with an empty batch lists its whole range.
    """
    hours = explode_hours(ranges.select("symbol", "start_ms", "end_ms"), "start_ms", "end_ms", "missing_ms")
    delivered = batch.select("symbol", F.col("open_time").alias("missing_ms"))
    missing = hours.join(delivered, ["symbol", "missing_ms"], "left_anti")
    return missing.select("symbol", from_epoch_ms("missing_ms").alias("missing_time"), "missing_ms")
