"""Scans of the stored tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.schemas import CANDLE_COLUMNS, SESSION_COLUMNS, SESSIONS, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one of ``schemas.TABLES``) from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def scan_candles_since(candles: DataFrame, bound_ms: int = 0) -> DataFrame:
    """Stored candles opened at or after ``bound_ms`` (epoch ms); the filter reaches the scan."""
    return candles.where(F.col("open_time") >= F.lit(bound_ms)).select(*CANDLE_COLUMNS)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored session table back with its declared 56-column schema."""
    return spark.read.schema(SESSIONS).parquet(path).select(*SESSION_COLUMNS)
