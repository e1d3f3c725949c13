"""Clock functions: last closed hour, session start, history start, lookbacks, local time."""

import pytest
from pyspark.sql import functions as F

from candlestack.functions import timeutil as tu
from tests.builders import ts

CASES = [
    # as_of, last closed hour, session start, history start, live lookback start
    ("2025-10-15 07:59:59", "2025-10-15 06:00", "2025-10-14 08:00", "2023-12-31 08:00", "2025-09-05 08:00"),
    ("2025-10-15 08:00:00", "2025-10-15 07:00", "2025-10-15 08:00", "2023-12-31 08:00", "2025-09-05 08:00"),
    ("2025-12-31 21:30:00", "2025-12-31 20:00", "2025-12-31 08:00", "2023-12-31 08:00", "2025-11-21 08:00"),
    ("2025-12-31 22:00:00", "2025-12-31 21:00", "2025-12-31 08:00", "2024-12-31 08:00", "2025-11-21 08:00"),
]


@pytest.mark.parametrize("as_of,closed,session,history,live", CASES)
def test_clock_functions(spark, as_of, closed, session, history, live):
    df = spark.createDataFrame([(ts(as_of),)], "t timestamp")
    row = df.select(
        tu.last_closed_hour("t"), tu.session_start("t"), tu.history_start("t"), tu.live_lookback_start("t")
    ).first()
    assert tuple(row) == (ts(closed), ts(session), ts(history), ts(live))


def test_local_time_and_iso_rendering(spark):
    df = spark.createDataFrame([(ts("2024-01-01 08:00"),), (ts("2024-06-30 22:30"),)], "t timestamp")
    got = df.select(tu.to_local_time("t").alias("l"), tu.local_date("t").alias("d"), tu.iso_local_time("t").alias("i"))
    rows = [tuple(r) for r in got.orderBy("l").collect()]
    assert [r[2] for r in rows] == ["2024-01-01T11:00:00+03:00", "2024-07-01T01:30:00+03:00"]
    assert str(rows[1][1]) == "2024-07-01"


def test_offset_follows_the_zone_rules(spark):
    # 11:00 in Moscow was 07:00 UTC in summer 2010 (UTC+4).
    df = spark.createDataFrame([(ts("2010-07-01 12:00"),)], "t timestamp")
    row = df.select(tu.iso_local_time("t"), tu.wall_clock_session_start("t")).first()
    assert row[0] == "2010-07-01T16:00:00+04:00"
    assert row[1] == ts("2010-07-01 07:00")


def test_local_wall_clock_mark_reads_as_utc_instant(spark):
    df = spark.createDataFrame([(ts("2025-06-24 11:00"),)], "m timestamp_ntz")
    assert df.select(tu.from_local_time("m")).first()[0] == ts("2025-06-24 08:00")


def test_epoch_conversions_keep_milliseconds(spark):
    df = spark.createDataFrame([(1704103199999,)], "ms long")
    row = df.select(tu.from_epoch_ms("ms").alias("t")).select("t", tu.to_epoch_ms("t")).first()
    assert row[1] == 1704103199999 and row[0].microsecond == 999000
    assert spark.range(1).select(tu.to_epoch_ms(F.lit("2024-01-01 00:00:00.0019").cast("timestamp"))).first()[0] == 1704067200001
