"""Trailing statistics over the last n sessions of each symbol.

Frames count rows, not days, and include the current session; a statistic is NULL while its
frame has fewer than n rows. Quantiles are exact and interpolate linearly at position
(n - 1) * q of the sorted frame.

All windows share one sort: a single frame of the longest window collects the recent
sessions, and each shorter window takes the tail of that array. The interpolation position
depends only on n and q, so it is folded into constants.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.config import METRICS, STATISTICS, WINDOWS


def _quantile(sorted_values: Column, n: int, q: float) -> Column:
    position = (n - 1) * q
    lower = math.floor(position)
    fraction = position - lower
    low = F.element_at(sorted_values, lower + 1)
    if fraction == 0 or lower + 1 >= n:
        return low
    high = F.element_at(sorted_values, lower + 2)
    return low + (high - low) * F.lit(fraction)


def _field(name: str):
    return lambda s: s.getField(name)


def _mean(values: Column, n: int) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return total / F.lit(float(n))


def statistic_column_names(windows=WINDOWS, metrics=METRICS, statistics=STATISTICS) -> list[str]:
    return [f"{m}_{s}_{n}" for m, _ in metrics for n in windows for s, _ in statistics]


def add_rolling_statistics(
    sessions: DataFrame,
    windows=WINDOWS,
    metrics=METRICS,
    statistics=STATISTICS,
    partition_col: str | list[str] = "symbol",
    order_col: str = "open_time",
) -> DataFrame:
    """Append ``{prefix}_{statistic}_{n}`` for every metric, window and statistic.

    ``metrics`` pairs a column prefix with the source column; ``statistics`` pairs a name with
    a quantile, or with None for the mean. Source values must not be NULL (sessions with a
    missing price are dropped before this step). The frame is per ``partition_col`` and
    holds at most ``max(windows)`` rows, so one task's state stays small whatever the data size.
    """
    windows = tuple(int(n) for n in windows)
    longest = max(windows)
    frame = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(1 - longest, Window.currentRow)
    )
    sources = [src for _, src in metrics]
    recent = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_t"), *sources)).over(frame))
    base_cols = sessions.columns
    staged = sessions.withColumn("_recent", recent).withColumn("_size", F.size("_recent"))

    tails = []
    for prefix, src in metrics:
        for n in windows:
            window_rows = F.slice("_recent", F.greatest(F.col("_size") - n + 1, F.lit(1)), n)
            tail = F.transform(window_rows, _field(src))
            values = F.when(F.col("_size") >= n, tail)
            tails.append(values.alias(f"_v_{prefix}_{n}"))
    staged = staged.select(*base_cols, *tails)
    sorted_cols = [F.array_sort(f"_v_{p}_{n}").alias(f"_s_{p}_{n}") for p, _ in metrics for n in windows]
    staged = staged.select(*base_cols, *[f"_v_{p}_{n}" for p, _ in metrics for n in windows], *sorted_cols)

    stats = []
    for prefix, _ in metrics:
        for n in windows:
            values, ordered = F.col(f"_v_{prefix}_{n}"), F.col(f"_s_{prefix}_{n}")
            for name, q in statistics:
                expr = _mean(values, n) if q is None else _quantile(ordered, n, q)
                stats.append(expr.alias(f"{prefix}_{name}_{n}"))
    return staged.select(*base_cols, *stats)
