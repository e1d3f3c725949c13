"""Session boundaries, price aggregates and trailing statistics."""

import datetime as dt

import pytest

from candlestack.operators.metrics import session_metrics
from candlestack.operators.rolling import add_rolling_statistics
from candlestack.operators.sessions import incomplete_sessions, session_ohlc, utc_hour_sessions, with_moves
from tests.builders import candles, rows_of, sessions_from_values, ts

BOUNDARY_ROWS = [
    ("2024-01-01 07:00", 90.0, 95.0, 89.0, 94.0),
    ("2024-01-01 08:00", None, 102.0, 99.0, 101.0),
    ("2024-01-01 09:00", 101.0, 110.0, 100.0, 103.0),
    ("2024-01-02 07:00", 103.0, 104.0, 96.0, 97.0),
    ("2024-01-02 08:00", 97.0, 98.0, 95.0, None),
    ("2024-01-04 08:00", 50.0, 55.0, 45.0, 50.0),
]


def test_sessions_start_at_08_utc_and_skip_missing_prices(spark):
    got = with_moves(session_ohlc(candles(spark, BOUNDARY_ROWS)))
    assert rows_of(got, "open_time", "open_price", "high_price", "low_price", "close_price", "volatility", "range") == [
        (ts("2023-12-31 08:00"), 90.0, 95.0, 89.0, 94.0, 4.0, 6.0),
        (ts("2024-01-01 08:00"), 101.0, 110.0, 96.0, 97.0, 4.0, 14.0),
        (ts("2024-01-04 08:00"), 50.0, 55.0, 45.0, 50.0, 0.0, 10.0),
    ]


def test_a_session_without_any_close_is_reported_incomplete(spark):
    got = incomplete_sessions(candles(spark, BOUNDARY_ROWS))
    assert rows_of(got, "open_time", "candles", "missing") == [(ts("2024-01-02 08:00"), 1, ["close_price"])]


def test_nan_counts_as_missing(spark):
    rows = [("2024-01-01 08:00", float("nan"), 10.0, 1.0, 5.0), ("2024-01-01 09:00", 4.0, float("nan"), 2.0, 6.0)]
    got = session_ohlc(candles(spark, rows))
    assert rows_of(got, "open_price", "high_price", "low_price", "close_price") == [(4.0, 10.0, 1.0, 6.0)]


def test_custom_start_hour_moves_the_boundary(spark):
    rows = [("2024-01-01 07:00", 1.0, 2.0, 0.5, 1.5), ("2024-01-01 08:00", 1.5, 3.0, 1.0, 2.0)]
    got = session_ohlc(candles(spark, rows), utc_hour_sessions(0))
    assert rows_of(got, "open_time", "open_price", "close_price") == [(ts("2024-01-01 00:00"), 1.0, 2.0)]
    with pytest.raises(ValueError):
        utc_hour_sessions(24)


def test_rolling_statistics_hand_computed(spark):
    got = add_rolling_statistics(sessions_from_values(spark, [2, 4, 1, 8, 0, 10]))
    cols = ["vol_ma_5", "vol_median_5", "vol_p10_5", "vol_p25_5", "vol_p75_5", "vol_p90_5"]
    rows = rows_of(got, *cols, "vol_ma_7", "vol_ma_30", order=["open_time"])
    assert all(all(v is None for v in r) for r in rows[:4])
    assert rows[4][:6] == pytest.approx((3.0, 2.0, 0.4, 1.0, 4.0, 6.4))
    assert rows[5][:6] == pytest.approx((4.6, 4.0, 0.4, 1.0, 8.0, 9.2))
    assert rows[5][6] is None and rows[5][7] is None


def test_frames_count_rows_not_days(spark):
    dense = sessions_from_values(spark, [2, 4, 1, 8, 0])
    sparse = dense.withColumn("open_time", dense.open_time + dt.timedelta(days=0))
    gapped = sparse.where("open_time <> timestamp'2024-01-03 08:00'").unionByName(
        sessions_from_values(spark, [1], start="2024-01-20")
    )
    got = rows_of(add_rolling_statistics(gapped), "open_time", "vol_ma_5", order=["open_time"])
    assert got[-1] == (ts("2024-01-20 08:00"), pytest.approx((2 + 4 + 8 + 0 + 1) / 5))


def test_symbols_are_independent(spark):
    a = candles(spark, BOUNDARY_ROWS, symbol="AAA")
    b = candles(spark, BOUNDARY_ROWS[:3], symbol="BBB")
    both = session_metrics(a.unionByName(b))
    alone = session_metrics(a)
    assert rows_of(both.where("symbol = 'AAA'"), *alone.columns) == rows_of(alone, *alone.columns)


def test_wall_clock_sessions_follow_the_offset_change(spark):
    from candlestack.operators.sessions import wall_clock_sessions

    # Moscow moved from UTC+4 to UTC+3 on 2014-10-26, so 11:00 local moved from 07:00 to 08:00 UTC.
    rows = [
        ("2014-10-24 07:00", 1.0, 2.0, 0.5, 1.5),
        ("2014-10-25 06:00", 1.5, 2.5, 1.0, 2.0),
        ("2014-10-25 07:00", 2.0, 3.0, 1.5, 2.5),
        ("2014-10-26 07:30", 2.5, 3.5, 2.0, 3.0),
        ("2014-10-26 08:00", 3.0, 4.0, 2.5, 3.5),
    ]
    got = session_ohlc(candles(spark, rows), wall_clock_sessions())
    assert rows_of(got, "open_time", "open_price", "close_price") == [
        (ts("2014-10-24 07:00"), 1.0, 2.0),
        (ts("2014-10-25 07:00"), 2.0, 3.0),
        (ts("2014-10-26 08:00"), 3.0, 3.5),
    ]
