"""Physical plans: no Python in the hot path, few exchanges, filters and columns pushed to scans."""

import contextlib
import io

from candlestack.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_session_metrics_plan(spark, data_root):
    plan = plan_text(jobs.session_metrics(spark, f"{data_root}/sf0.01"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    nodes = [line for line in plan.splitlines() if line.startswith("(")]
    assert sum("Exchange" in n for n in nodes) == 2
    assert sum(" Window" in n for n in nodes) == 1
    assert "ReadSchema: struct<open_time:bigint,open_price:double,high_price:double,low_price:double,close_price:double,symbol:string>" in plan


def test_time_filters_reach_the_scan(spark, data_root):
    plan = plan_text(jobs.closed_candles(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(open_time), LessThanOrEqual(open_time," in plan
    pages = plan_text(jobs.candle_source(spark, f"{data_root}/sf0.01"))
    assert "LessThanOrEqual(received_at," in pages


def test_no_job_uses_python_udfs(spark, data_root):
    for name in ["decode_pages", "bad_cell_report", "answer_live_requests", "answer_api_requests", "find_gaps"]:
        plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
        assert "EvalPython" not in plan, name


def test_deliveries_are_dealt_out_before_they_are_sorted(spark, data_root):
    # A task that reads pages may hold a whole file's candles, so it must not sort them.
    plan = plan_text(jobs.candle_source(spark, f"{data_root}/sf0.01"))
    nodes = [line.split(") ")[1].split(" ")[0] for line in plan.splitlines() if line.startswith("(") and ") " in line]
    assert nodes.index("Exchange") < nodes.index("Sort")
    assert nodes.count("Exchange") == 1
