"""The hourly load writes its reports, upserts its batch, and is idempotent on rerun."""

from candlestack.plans import jobs
from candlestack.schemas import CANDLE_COLUMNS, KLINES_HOURLY


def sorted_rows(df):
    rows = [tuple(r) for r in df.select(*CANDLE_COLUMNS).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, 0 if v is None else v) for v in r))


def test_hourly_ingest_writes_reports_and_reruns_cleanly(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    first = jobs.hourly_ingest(spark, tables, table_path=f"{scratch}/candles", reports_path=f"{scratch}/reports")
    once = sorted_rows(first)
    assert first.schema == KLINES_HOURLY
    quarantine = spark.read.parquet(f"{scratch}/reports/quarantine")
    assert quarantine.count() == jobs.quarantine_pages(spark, tables).count()
    assert spark.read.parquet(f"{scratch}/reports/bad_cells").count() == 8
    assert spark.read.parquet(f"{scratch}/reports/gaps").count() == jobs.ingest_gap_report(spark, tables).count()
    again = jobs.hourly_ingest(spark, tables, table_path=f"{scratch}/candles", reports_path=f"{scratch}/reports")
    assert sorted_rows(again) == once


def test_initial_backfill_creates_the_table_from_pages(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    got = jobs.initial_backfill(spark, tables, table_path=f"{scratch}/candles", reports_path=f"{scratch}/reports")
    assert got.schema == KLINES_HOURLY and got.count() > 0
    assert got.groupBy("symbol", "open_time").count().where("count > 1").count() == 0
