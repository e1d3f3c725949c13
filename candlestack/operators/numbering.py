"""Per-series running offsets that do not put a whole series into one task.

A window partitioned by symbol alone would send every row of a busy symbol to a single
task. Instead rows are bucketed (by day, say); bucket totals are summed per symbol over the
few buckets there are, and rows are ranked only inside their bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_offset(
    df: DataFrame,
    partition_col: str,
    order_cols: list[str],
    bucket: Column,
    weight: Column | None = None,
    out_col: str = "offset",
) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` (default 1) over the rows of the same
    ``partition_col`` that come strictly earlier in ``order_cols``.

    ``bucket`` must be non-decreasing in ``order_cols`` within a partition (for example the
    day of the first order column); it bounds the rows that one window task sees.
    """
    weight = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    rows = df.withColumn("_bucket", bucket).withColumn("_weight", weight)
    earlier_in_bucket = (
        Window.partitionBy(partition_col, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn(
        "_in_bucket", F.coalesce(F.sum("_weight").over(earlier_in_bucket), F.lit(0))
    )
    totals = rows.groupBy(partition_col, "_bucket").agg(F.sum("_weight").alias("_bucket_total"))
    earlier_buckets = (
        Window.partitionBy(partition_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        partition_col,
        "_bucket",
        F.coalesce(F.sum("_bucket_total").over(earlier_buckets), F.lit(0)).alias("_bucket_offset"),
    )
    return (
        rows.join(offsets, [partition_col, "_bucket"])
        .withColumn(out_col, (F.col("_bucket_offset") + F.col("_in_bucket")).cast("bigint"))
        .drop("_bucket", "_weight", "_in_bucket", "_bucket_offset")
    )


def next_in_series(
    df: DataFrame,
    partition_col: str,
    order_col: str,
    bucket: Column,
    out_col: str = "next",
) -> DataFrame:
    """Add ``out_col``: the next ``order_col`` value of the same ``partition_col``, or NULL for
    the last row. Values must be unique within a partition.

    Like ``running_offset`` it works bucket by bucket: the successor of a bucket's last row is
    the first value of the next non-empty bucket, found in a window over bucket summaries.
    """
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(partition_col, "_bucket").orderBy(order_col)
    rows = rows.withColumn("_next_in_bucket", F.lead(order_col).over(in_bucket))
    firsts = rows.groupBy(partition_col, "_bucket").agg(F.min(order_col).alias("_first"))
    following = Window.partitionBy(partition_col).orderBy("_bucket")
    links = firsts.select(
        partition_col, "_bucket", F.lead("_first").over(following).alias("_next_bucket_first")
    )
    return (
        rows.join(links, [partition_col, "_bucket"])
        .withColumn(out_col, F.coalesce("_next_in_bucket", "_next_bucket_first"))
        .drop("_bucket", "_next_in_bucket", "_next_bucket_first")
    )
