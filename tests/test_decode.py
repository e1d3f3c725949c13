"""Decoding landed pages: shapes, numbers, copies, first and latest delivery."""

import json

from candlestack.operators.candles import concat_pages, first_received, latest_delivered, revised_candles
from candlestack.sources.pages import bad_cell_report, decode_deliveries, decode_pages, quarantine_pages, with_decode_status
from tests.builders import ms, page, pages, rows_of

CANDLE_0900 = [1704099600000, "101", "104", "100", "103", "2.5", 1704103199999, "255", 7, "1", "102", "0"]
CANDLE_0800 = [1704096000000, "100", "102", "99", "101", "1.5", 1704099599999, "151", 4, "1", "101", "0"]
REVISED_0900 = [1704099600000, "900", "900", "900", "900", "1", 1704103199999, "900", 1, "1", "900", "0"]
BAD_VOLUME_1000 = [1704103200000, "103", "105", "102", "104", "bad", 1704106799999, "310", 9, "2", "207", "0"]


def three_pages(spark):
    return pages(
        spark,
        [
            page(1, "AAA", "2024-01-01 11:00", [CANDLE_0900, CANDLE_0800]),
            page(2, "AAA", "2024-01-01 12:00", [REVISED_0900, BAD_VOLUME_1000]),
            page(3, "AAA", "2024-01-01 13:00", []),
        ],
    )


def test_first_delivery_wins_within_a_fetch(spark):
    got = first_received(decode_deliveries(three_pages(spark)))
    assert rows_of(got, "open_time", "open_price", "volume") == [
        (ms("2024-01-01 08:00"), 100.0, 1.5),
        (ms("2024-01-01 09:00"), 101.0, 2.5),
        (ms("2024-01-01 10:00"), 103.0, None),
    ]


def test_latest_page_wins_across_loads(spark):
    got = latest_delivered(decode_deliveries(three_pages(spark)))
    assert rows_of(got, "open_time", "open_price") == [
        (ms("2024-01-01 08:00"), 100.0),
        (ms("2024-01-01 09:00"), 900.0),
        (ms("2024-01-01 10:00"), 103.0),
    ]


def test_bad_cells_are_counted_per_column(spark):
    report = {r["column_name"]: r for r in bad_cell_report(three_pages(spark)).collect()}
    assert len(report) == 8
    assert report["volume"]["cells"] == 4 and report["volume"]["bad_cells"] == 1
    assert report["volume"]["all_or_nothing"] is True
    assert report["open_price"]["bad_cells"] == 0 and report["open_price"]["all_or_nothing"] is False


def test_number_texts_follow_the_strict_rule(spark):
    texts = ["  12.5", "NaN", "1e999", "1,204.5", "", "-", "n/a", "null", "-3.5E2", "+.5", "7."]
    body = [[1704096000000 + i * 3_600_000, t, "1", "1", "1", "1", 1704099599999, "1", 1, "1", "1", "0"] for i, t in enumerate(texts)]
    got = decode_pages(pages(spark, [page(9, "AAA", "2024-01-02 00:00", body)]))
    values = [r[0] for r in got.orderBy("pos").select("open_price").collect()]
    assert values == [12.5, None, None, None, None, None, None, None, -350.0, 0.5, 7.0]


def test_undecodable_pages_are_quarantined_with_a_reason(spark):
    bad = pages(
        spark,
        [
            page(1, "AAA", "2024-01-01 10:00", None, status=502),
            page(2, "AAA", "2024-01-01 10:00", '{"code":-1003,"msg":"retry later"}', status=429),
            page(3, "AAA", "2024-01-01 10:00", None),
            page(4, "AAA", "2024-01-01 10:00", '[[1704096000000,"1"'),
            page(5, "AAA", "2024-01-01 10:00", '{"code":0}'),
            page(6, "AAA", "2024-01-01 10:00", "[[1,2,3]]"),
            page(7, "AAA", "2024-01-01 10:00", "[]"),
            page(7, "AAA", "2024-01-01 10:00", "[]"),
            page(8, "AAA", "2024-01-01 10:00", [CANDLE_0800]),
            page(8, "AAA", "2024-01-01 10:00", [CANDLE_0800]),
        ],
    )
    assert rows_of(quarantine_pages(bad), "page_id", "reason") == [
        (1, "http_status"), (2, "http_status"), (3, "no_body"), (4, "bad_json"), (5, "bad_shape"), (6, "bad_shape"),
    ]
    decoded = decode_pages(bad)
    assert rows_of(decoded, "page_id", "pos") == [(8, 0)]
    assert with_decode_status(bad).where("reason IS NULL").select("page_id").distinct().count() == 2


def test_arrival_numbers_count_earlier_pages(spark):
    got = concat_pages(decode_pages(three_pages(spark)))
    assert rows_of(got, "arrival_no", "page_id", "pos") == [(1, 1, 0), (2, 1, 1), (3, 2, 0), (4, 2, 1)]


def test_revised_candles_compare_values_null_safely(spark):
    got = revised_candles(decode_pages(three_pages(spark)))
    assert rows_of(got, "open_time", "deliveries", "first_page_id", "last_page_id", "first_close", "last_close") == [
        (ms("2024-01-01 09:00"), 2, 1, 2, 103.0, 900.0)
    ]


def test_only_valid_json_decodes(spark):
    # Bodies made up for the test: a page, then something that makes it invalid or another shape.
    good = json.dumps([CANDLE_0900])
    invalid = [good + " x", good + good, good + "}", good + "]", good.replace('"', "'"), "NaN", good[:-3], "[[NaN]]"]
    other = ['{"code": -1}', "5", "null", "[1, 2]", '["a"]']
    rows = [page(i, "AAA", "2024-01-01 11:00", body) for i, body in enumerate([*invalid, *other, f" {good}\n"])]
    reasons = {r.page_id: r.reason for r in with_decode_status(pages(spark, rows)).collect()}
    assert [reasons[i] for i in range(len(rows))] == ["bad_json"] * len(invalid) + ["bad_shape"] * len(other) + [None]
