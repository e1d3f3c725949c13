"""Read-side reports over the session table: latest sessions, closed sessions, JSON records,
and whole-history quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.config import DEFAULT_DAYS, MAX_DAYS, METRICS, MIN_DAYS
from candlestack.functions.timeutil import iso_local_time, session_start


def valid_days(n) -> bool:
    """Whether ``n`` is an allowed number of sessions for the history endpoint."""
    return isinstance(n, int) and not isinstance(n, bool) and MIN_DAYS <= n <= MAX_DAYS


def latest_n_sessions(sessions: DataFrame, n: int = DEFAULT_DAYS, rank_col: str | None = "rank") -> DataFrame:
    """The newest ``n`` sessions per symbol, rank 1 the newest; ``n`` outside 1-365 gives no rows.

    ``n`` counts rows, so with missing days it reaches further back than ``n`` days. Spark plans
    the rank filter as a per-partition group limit before the sort of the window.
    """
    if not valid_days(n):
        empty = sessions.where(F.lit(False))
        return empty.withColumn(rank_col, F.lit(None).cast("int")) if rank_col else empty
    newest_first = Window.partitionBy("symbol").orderBy(F.col("open_time").desc())
    ranked = sessions.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n)
    if rank_col:
        return ranked.withColumn(rank_col, F.col("_rank").cast("int")).drop("_rank")
    return ranked.drop("_rank")


def latest_session(sessions: DataFrame) -> DataFrame:
    """The session with the latest open time per symbol: the last one with data, not
    necessarily one that contains any clock time. Statistics are taken as computed."""
    return latest_n_sessions(sessions, 1, rank_col=None)


def closed_sessions(sessions: DataFrame, as_of) -> DataFrame:
    """Sessions that began strictly before the session in progress at ``as_of``."""
    cutoff = session_start(F.lit(as_of).cast("timestamp"))
    return sessions.where(F.col("open_time") < cutoff)


def recent_statistics(sessions: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """The last ``days`` closed sessions per symbol before the session in progress at
    ``as_of``, newest first, with their stored statistics (not recomputed)."""
    return latest_n_sessions(closed_sessions(sessions, as_of), days)


def session_json(sessions: DataFrame, time_col: str = "open_time") -> DataFrame:
    """Each session row as one JSON object with all its fields in column order.

    NULLs are written as JSON null rather than omitted, numbers as JSON numbers, and the
    start time as ISO 8601 local time with its offset.
    """
    fields = [iso_local_time(time_col).alias(c) if c == time_col else F.col(c) for c in sessions.columns]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return sessions.select("symbol", time_col, record.alias("record"))


QUANTILE_COLUMNS = (("p10", 0.1), ("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("p90", 0.9))


def long_horizon_quantiles(sessions: DataFrame, accuracy: int = 10_000, metrics=METRICS) -> DataFrame:
    """Whole-history quantiles of each metric per symbol, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges partial summaries, so
    its memory does not grow with history; the rank error is at most 1/``accuracy`` of the
    sessions (0.01% by default).
    """
    qs = [q for _, q in QUANTILE_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("sessions")]
    for prefix, src in metrics:
        aggs.append(F.percentile_approx(src, qs, accuracy).alias(f"_{prefix}"))
    grouped = sessions.groupBy("symbol").agg(*aggs)
    cols = ["symbol", "sessions"]
    for prefix, _ in metrics:
        for i, (name, _) in enumerate(QUANTILE_COLUMNS):
            cols.append(F.col(f"_{prefix}")[i].alias(f"{prefix}_{name}_all"))
    return grouped.select(*cols)
