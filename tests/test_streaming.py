"""Streams equal their batch definitions, whatever the batch sizes, across a restart."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlestack.operators.candles import as_candle_table, finished_at_arrival, latest_delivered
from candlestack.operators.metrics import session_metrics
from candlestack.operators.reports import latest_session
from candlestack.sources.pages import decode_deliveries
from candlestack.sources.tables import read_table
from candlestack.streaming import gaps, sessions
from candlestack.streaming.__main__ import STREAMS, stream_settings
from candlestack.plans.reference_sql import STREAM_GAP_REPORT
from tests.builders import candles, ms, page, pages, rows_of, ts
from tests.comparison import duckdb_frame, mismatches


def land_in_slices(pages, folder, parts):
    """Write pages as ``parts`` files, each a consecutive run of arrival order."""
    ordered = pages.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "page_id")))
    return [ordered.where(F.col("_slice") == i).drop("_slice") for i in range(1, parts + 1)]


def write(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_live_session_stream_tracks_the_latest_session(spark, data_root, scratch):
    pages = read_table(spark, f"{data_root}/sf0.001", "kline_pages")
    slices = land_in_slices(pages, f"{scratch}/landing", 2)
    args = (spark, f"{scratch}/landing", f"{scratch}/candles", f"{scratch}/live", f"{scratch}/checkpoint")
    write(slices[0], f"{scratch}/landing")
    sessions.start_live_session(*args).awaitTermination()
    write(slices[1], f"{scratch}/landing")
    sessions.start_live_session(*args).awaitTermination()
    got = sessions.read_live(spark, f"{scratch}/live")
    want = latest_session(session_metrics(latest_delivered(decode_deliveries(pages))))
    cols = want.columns
    assert sorted_rows(got, cols[:8]) == sorted_rows(want, cols[:8])


def hours(day, first, last, price):
    """Made-up candles of every hour from ``first`` to ``last``."""
    times = [ms(f"{day} 00:00") + 3_600_000 * h for h in range(first, last + 1)]
    return [[t, price, price, price, price, "1", t + 3_599_999, "1", 1, "1", "1", "0"] for t in times]


def test_live_row_goes_with_its_only_session(spark, scratch):
    args = (spark, f"{scratch}/landing", f"{scratch}/candles", f"{scratch}/live", f"{scratch}/checkpoint")
    for number, price in enumerate(["10", "n/a"]):
        write(pages(spark, [page(number, "AAA", f"2024-01-02 1{number}:00", hours("2024-01-01", 8, 9, price))]), f"{scratch}/landing")
        sessions.start_live_session(*args).awaitTermination()
        assert sessions.read_live(spark, f"{scratch}/live").count() == 1 - number


@pytest.mark.parametrize("backwards", [False, True])
def test_gap_report_equals_its_statement_in_any_order(spark, data_root, scratch, backwards):
    tables = f"{data_root}/sf0.001"
    slices = land_in_slices(read_table(spark, tables, "kline_pages"), f"{scratch}/landing", 3)
    for part in reversed(slices) if backwards else slices:
        write(part, f"{scratch}/landing")
        gaps.start_gap_report(
            spark, f"{scratch}/landing", f"{scratch}/hours", f"{scratch}/checkpoint", stored=read_table(spark, tables, "klines_hourly")
        ).awaitTermination()
    got = gaps.read_gap_report(spark, f"{scratch}/hours").toPandas()
    assert len(got) and mismatches(got, duckdb_frame(tables, STREAM_GAP_REPORT)) == []


def test_gap_is_reported_once_due_and_withdrawn_when_filled(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/hours"
    stored = candles(spark, [("2024-01-01 09:00", 1.0, 1.0, 1.0, 1.0)])

    def after(*landed):
        write(pages(spark, list(landed)), landing)
        gaps.start_gap_report(spark, landing, state, f"{scratch}/checkpoint", stored=stored).awaitTermination()
        return rows_of(gaps.read_gap_report(spark, state), "missing_time", "filled_at")

    # 08:00 was due before the first page, 09:00 is stored, and 10:00 falls due at 11:05.
    assert after(page(1, "AAA", "2024-01-01 09:30", None, status=500), page(2, "AAA", "2024-01-01 11:04", [])) == []
    missing = ts("2024-01-01 10:00")
    assert after(page(3, "AAA", "2024-01-01 11:05", [])) == [(missing, None)]
    filled = after(page(4, "AAA", "2024-01-01 11:40", hours("2024-01-01", 10, 10, "5")))
    assert filled == [(missing, ts("2024-01-01 11:40"))]
    # A page that had brought the hour in time, but landed last, leaves nothing to report.
    assert after(page(5, "AAA", "2024-01-01 11:02", hours("2024-01-01", 10, 10, "5"))) == []


def test_gap_batch_that_stopped_before_its_last_write_is_repeated_whole(spark, scratch, monkeypatch):
    rows = [page(1, "AAA", "2024-01-01 09:30", []), page(2, "AAA", "2024-01-01 13:00", hours("2024-01-01", 10, 10, "5"))]
    write(pages(spark, rows), f"{scratch}/landing")
    args = (spark, f"{scratch}/landing", f"{scratch}/hours", f"{scratch}/checkpoint")
    whole = gaps.progress_table

    class Stopped(gaps.KeyedTable):
        def upsert(self, batch, resolve=None):
            raise OSError("stopped for the test")

    monkeypatch.setattr(gaps, "progress_table", lambda s, path: Stopped(s, whole(s, path).path, gaps.PROGRESS, ["symbol"], None))
    with pytest.raises(Exception, match="stopped for the test"):
        gaps.start_gap_report(*args).awaitTermination()
    monkeypatch.setattr(gaps, "progress_table", whole)
    gaps.start_gap_report(*args).awaitTermination()
    got = rows_of(gaps.read_gap_report(spark, f"{scratch}/hours"), "missing_time", "filled_at")
    assert got == [(ts("2024-01-01 09:00"), None), (ts("2024-01-01 10:00"), ts("2024-01-01 13:00")), (ts("2024-01-01 11:00"), None)]


def test_stream_settings_from_the_command_line():
    given = ["landing_path=a", "state_path=b", "checkpoint_path=c", "grace_minutes=10"]
    assert stream_settings(STREAMS["gaps"], given)["grace_minutes"] == 10
    with pytest.raises(SystemExit, match="checkpoint_path"):
        stream_settings(STREAMS["candles"], ["landing_path=a"])
