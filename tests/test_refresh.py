"""Incremental refresh equals a full recompute; the 40-day mode differs only when sessions
are missing; repair reaches older sessions; reports on the read side."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlestack.operators.metrics import session_metrics
from candlestack.operators.reports import latest_session, recent_statistics
from candlestack.plans.refresh import recompute_from, refresh_sessions, refresh_sessions_lookback, session_high_water
from candlestack.schemas import MARKETS, SESSION_MARKS
from candlestack.functions.timeutil import iso_local_time
from tests.builders import candles, rows_of, ts

DAY0 = dt.datetime(2024, 1, 1, 8)


def daily_candles(spark, skip=()):
    rows = []
    for i in range(100):
        if i in skip:
            continue
        day = DAY0 + dt.timedelta(days=i)
        base = 100.0 + (i * 37 % 17)
        rows.append((day.strftime("%Y-%m-%d %H:%M"), base, base + 3 + i % 5, base - 2 - i % 3, base + (i % 7) - 3))
    return candles(spark, rows)


def marks(spark, session_index=90):
    local = DAY0 + dt.timedelta(days=session_index, hours=3)
    m = spark.createDataFrame([("AAA", local, DAY0)], SESSION_MARKS)
    markets = spark.createDataFrame([("AAA", "A", "B", "TRADING", DAY0, None, 2, None)], MARKETS)
    return session_high_water(m, markets)


def full_from(spark, c, index=90):
    return session_metrics(c).where(F.col("open_time") >= DAY0 + dt.timedelta(days=index))


@pytest.mark.parametrize("skip", [(), tuple(range(60, 71))])
def test_refresh_equals_full_recompute(spark, skip):
    c = daily_candles(spark, skip)
    got = refresh_sessions(c, marks(spark))
    want = full_from(spark, c)
    assert got.count() == 10
    assert rows_of(got, *want.columns) == rows_of(want, *want.columns)
    if skip:
        lookback = refresh_sessions_lookback(c, marks(spark))
        assert rows_of(lookback, *want.columns) == rows_of(want, *want.columns)


def test_forty_day_mode_loses_long_frames_when_twelve_sessions_are_missing(spark):
    c = daily_candles(spark, tuple(range(60, 72)))
    default = refresh_sessions(c, marks(spark)).where(F.col("open_time") == DAY0 + dt.timedelta(days=90)).first()
    lookback = refresh_sessions_lookback(c, marks(spark)).where(F.col("open_time") == DAY0 + dt.timedelta(days=90)).first()
    assert default["vol_ma_30"] is not None
    assert lookback["vol_ma_30"] is None and lookback["vol_ma_14"] is not None


def test_repair_covers_sessions_before_the_mark(spark):
    c = daily_candles(spark)
    got = recompute_from(c, marks(spark), DAY0 + dt.timedelta(days=80))
    want = full_from(spark, c, 80)
    assert rows_of(got, *want.columns) == rows_of(want, *want.columns)


BOUNDARY_ROWS = [
    ("2024-01-01 07:00", 90.0, 95.0, 89.0, 94.0),
    ("2024-01-01 08:00", None, 102.0, 99.0, 101.0),
    ("2024-01-01 09:00", 101.0, 110.0, 100.0, 103.0),
    ("2024-01-02 07:00", 103.0, 104.0, 96.0, 97.0),
    ("2024-01-02 08:00", 97.0, 98.0, 95.0, None),
    ("2024-01-04 08:00", 50.0, 55.0, 45.0, 50.0),
]


def test_recent_statistics_counts_closed_rows(spark):
    s = session_metrics(candles(spark, BOUNDARY_ROWS))
    got = recent_statistics(s, "2024-01-04 09:00:00", 2)
    assert rows_of(got, "rank", "open_time") == [(1, ts("2024-01-01 08:00")), (2, ts("2023-12-31 08:00"))]
    assert recent_statistics(s, "2024-01-04 09:00:00", 0).count() == 0
    assert recent_statistics(s, "2024-01-04 09:00:00", 366).count() == 0


def test_latest_session_is_the_last_with_data(spark):
    s = latest_session(session_metrics(candles(spark, BOUNDARY_ROWS)))
    row = s.withColumn("iso", iso_local_time("open_time")).first()
    assert row["iso"] == "2024-01-04T11:00:00+03:00"
    assert all(row[c] is None for c in s.columns[8:])
