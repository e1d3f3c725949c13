"""Audit verdicts, backfill plans and gap detection (hand-computed cases)."""

import pytest
from pyspark.sql import functions as F

from candlestack.operators.quality import find_gaps, gap_runs, gap_summary, hourly_spine, integrity_audit
from candlestack.plans.ingest import backfill_range, page_plan
from candlestack.schemas import MARKETS
from tests.builders import candles, ms, rows_of, ts

AS_OF = "2024-01-01 13:30:00"


def market(spark, start="2024-01-01 08:00"):
    return spark.createDataFrame(
        [("AAA", "A", "B", "TRADING", ts("2023-01-01 00:00"), ts(start), 2, None)], MARKETS
    )


def stored(spark, hours):
    rows = [(f"2024-01-01 {h}", 1.0, 1.0, 1.0, 1.0) for h in hours]
    if not rows:
        return candles(spark, [("2024-01-01 08:00", 1.0, 1.0, 1.0, 1.0)]).where(F.lit(False))
    return candles(spark, rows)


@pytest.mark.parametrize(
    "hours,gaps,verdict,action,start",
    [
        ([], ["08", "09", "10", "11", "12"], "empty", "full", "08"),
        (["08:00", "09:00", "10:00"], ["11", "12"], "consistent", "delta", "11"),
        (["08:00", "09:00", "10:00", "11:00", "12:00"], [], "consistent", "none", "13"),
        (["08:00", "10:00", "11:00"], ["09", "12"], "wrong_count", "full", "08"),
        (["09:00", "10:00"], ["08", "11", "12"], "consistent", "delta", "11"),
    ],
)
def test_audit_and_plan(spark, hours, gaps, verdict, action, start):
    plan = backfill_range(market(spark), stored(spark, hours), AS_OF).first()
    assert (plan["verdict"], plan["action"]) == (verdict, action)
    assert plan["start"] == ts(f"2024-01-01 {start}:00") and plan["end"] == ts("2024-01-01 12:00")


def test_wrong_start_reloads_everything(spark):
    day_before = candles(spark, [("2023-12-31 08:00", 1.0, 1.0, 1.0, 1.0)])
    plan = backfill_range(market(spark), day_before, AS_OF).first()
    assert (plan["verdict"], plan["action"], plan["start"]) == ("wrong_start", "full", ts("2024-01-01 08:00"))
    audit = integrity_audit(market(spark), day_before, AS_OF).first()
    assert audit["total_rows"] == 1 and audit["expected_rows"] == 1


def test_empty_history_has_null_coverage(spark):
    audit = integrity_audit(market(spark), stored(spark, []), AS_OF).first()
    assert (audit["min_ts"], audit["max_ts"], audit["total_rows"], audit["expected_rows"]) == (None, None, 0, None)


def test_pages_hold_at_most_1000_hours(spark):
    plan = backfill_range(market(spark, "2023-10-01 08:00"), stored(spark, []), AS_OF)
    got = rows_of(page_plan(plan), "page_no", "start_ms", "end_ms")
    hours = (ms("2024-01-01 12:00") - ms("2023-10-01 08:00")) // 3_600_000 + 1
    assert len(got) == -(-hours // 1000)
    assert got[0][1] == ms("2023-10-01 08:00") and got[0][2] == got[0][1] + 999 * 3_600_000
    assert got[-1][2] == ms("2024-01-01 12:00")


def test_gaps_runs_and_summary(spark):
    c = stored(spark, ["08:00", "10:00", "11:00", "15:00", "15:30"])
    assert rows_of(find_gaps(c), "missing_ms") == [(ms(f"2024-01-01 {h}:00"),) for h in ("09", "12", "13", "14")]
    assert rows_of(gap_runs(c), "gap_start", "gap_end", "hours") == [
        (ts("2024-01-01 09:00"), ts("2024-01-01 09:00"), 1),
        (ts("2024-01-01 12:00"), ts("2024-01-01 14:00"), 3),
    ]
    assert hourly_spine(c).count() == 8
    summary = gap_summary(market(spark), c).first()
    assert (summary["missing"], summary["has_gaps"]) == (4, True)
    none_stored = gap_summary(market(spark), stored(spark, [])).first()
    assert (none_stored["missing"], none_stored["has_gaps"]) == (None, None)


def test_off_grid_first_candle_shifts_the_spine(spark):
    c = candles(spark, [("2024-01-01 08:30", 1.0, 1.0, 1.0, 1.0), ("2024-01-01 10:00", 1.0, 1.0, 1.0, 1.0)])
    assert rows_of(find_gaps(c), "missing_ms") == [(ms("2024-01-01 09:30"),)]
