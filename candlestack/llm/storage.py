"""Intermediate tables of the operators, in the cluster's shared checkpoint folder."""

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from candlestack.session import checkpoint_root, remove_own_table

_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the steps before. The
    folder is new, and Spark's file system removes it when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _remove_at_exit(spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that `stored` wrote in this run and that no later step reads."""
    for table in tables:
        remove_own_table(table.sparkSession, _paths.pop(table))


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
