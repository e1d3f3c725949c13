"""Targeted reload, changes carried forward, candle history, and writes that were interrupted."""

import logging
import shutil

import pytest

from candlestack.operators.candles import as_candle_table
from candlestack.operators.metrics import session_metrics
from candlestack.plans import jobs
from candlestack.sources.pages import decode_deliveries, decode_pages, quarantine_pages
from tests.builders import ms, page, pages, rows_of

HOUR = 3_600_000


def wire(open_ms, price, close=None):
    text = str(price)
    return [open_ms, text, text, text, text, "1.0", open_ms + HOUR - 1 if close is None else close, "1.0", 1, "0.5", "0.5", "0"]


def test_history_ends_in_the_merged_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    history = jobs.candle_history(spark, tables)
    latest = as_candle_table(history.where("valid_to is null"))
    assert latest.exceptAll(jobs.merge_by_key(spark, tables)).count() == 0 == jobs.merge_by_key(spark, tables).exceptAll(latest).count()


def test_columns_that_stay_text_are_named_in_a_warning(spark, data_root, caplog):
    with caplog.at_level(logging.WARNING, "candlestack"):
        found = jobs.coerce_numeric(spark, f"{data_root}/sf0.01").where("close_price_text is not null").select("symbol").distinct().collect()
    named = {r.getMessage().split(":")[0] for r in caplog.records if "close_price" in r.getMessage()}
    assert named == {r.symbol for r in found} and named


@pytest.mark.parametrize("body", ['[],"b":{}', '[],"b":2', '[] , "a":[]', '[[', "[] []", '{"a":[]}x'])
def test_bodies_that_are_more_or_less_than_one_value_are_bad_json(spark, body):
    landed = pages(spark, [page(1, "AAA", "2024-01-01 10:00", body)])
    assert [r.reason for r in quarantine_pages(landed).collect()] == ["bad_json"] and decode_pages(landed).count() == 0


def test_a_colon_in_a_cell_is_no_bad_json(spark):
    cells = wire(ms("2024-01-01 08:00"), "12:30")
    landed = pages(spark, [page(1, "AAA", "2024-01-01 10:00", [cells])])
    assert quarantine_pages(landed).count() == 0 and rows_of(decode_pages(landed), "open_price", "volume") == [(None, 1.0)]
