"""The replay of loads and refreshes on a history small enough to work out by hand."""

import pytest

from candlestack.plans.replay import replay_sessions
from candlestack.schemas import KLINES_HOURLY
from candlestack.sources.pages import decode_deliveries
from tests.builders import candles, ms, page, pages, rows_of, ts

MARKS = "symbol string, mark timestamp, updated_at timestamp"


def body(day, hours, high):
    """Made-up candles of the given hours after midnight, which open and close at 10."""
    times = [ms(f"{day} 00:00") + 3_600_000 * h for h in hours]
    return [[t, "10", high, "10", "10", "1", t + 3_599_999, "1", 1, "1", "1", "0"] for t in times]


def replayed(spark, landed, stored=None, marks=()):
    markets = spark.createDataFrame([("AAA", ts("2024-01-01 08:00"))], "symbol string, history_start timestamp")
    result = replay_sessions(
        stored if stored is not None else spark.createDataFrame([], KLINES_HOURLY),
        decode_deliveries(pages(spark, landed)),
        markets,
        spark.createDataFrame(list(marks), MARKS),
        "2024-01-04 00:30:00",
    )
    return rows_of(result, "open_time", "high_price")


@pytest.mark.parametrize("gap", [False, True])
def test_a_correction_comes_with_the_reload_that_a_gap_causes(spark, gap):
    second_day = [h for h in range(8, 32) if not (gap and h == 10)]
    got = replayed(
        spark,
        [
            page(1, "AAA", "2024-01-02 08:01", body("2024-01-01", range(8, 32), "11")),
            page(2, "AAA", "2024-01-02 20:00", body("2024-01-01", [12], "50")),
            page(3, "AAA", "2024-01-03 08:01", body("2024-01-02", second_day, "12")),
        ],
    )
    # Without a gap, loads only append, and the corrected hour is never read again.
    assert got == [(ts("2024-01-01 08:00"), 50.0 if gap else 11.0), (ts("2024-01-02 08:00"), 12.0)]


def test_a_reload_after_the_last_refresh_of_a_session_leaves_it(spark):
    got = replayed(
        spark,
        [
            page(1, "AAA", "2024-01-02 08:01", body("2024-01-01", range(8, 32), "11")),
            page(2, "AAA", "2024-01-03 08:01", body("2024-01-02", range(8, 32), "12")),
            # The gap and the correction arrive after 08:05, when the first session was last written.
            page(3, "AAA", "2024-01-03 12:00", body("2024-01-01", [12], "50") + body("2024-01-03", [8, 10], "13")),
        ],
    )
    assert got == [(ts("2024-01-01 08:00"), 11.0), (ts("2024-01-02 08:00"), 12.0)]


def test_sessions_before_the_mark_stay_as_stored(spark):
    stored = candles(spark, [("2024-01-01 08:00", 10.0, 11.0, 10.0, 10.0), ("2024-01-02 08:00", 10.0, 12.0, 10.0, 10.0)])
    correction = [page(1, "AAA", "2024-01-03 08:01", body("2024-01-01", [8], "50") + body("2024-01-02", [8], "60"))]
    second = ts("2024-01-02 08:00")
    # The stored candles have gaps, so that every load is a full one.
    assert replayed(spark, correction, stored) == [(ts("2024-01-01 08:00"), 50.0), (second, 60.0)]
    resumed = [("AAA", second, ts("2024-01-03 08:02"))]
    assert replayed(spark, correction, stored, resumed) == [(ts("2024-01-01 08:00"), 11.0), (second, 60.0)]
    not_yet = [("AAA", second, ts("2024-01-03 08:06"))]
    assert replayed(spark, correction, stored, not_yet) == [(ts("2024-01-01 08:00"), 11.0), (second, 12.0)]
