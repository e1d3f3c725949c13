"""Keyed merge and stored tables: idempotent upserts, untouched partitions, read-back schema."""

import json
import os
from datetime import datetime
from candlestack.plans import jobs
from candlestack.schemas import KLINES_HOURLY
from tests.builders import ms


def rows(spark, items):
    out = []
    for sym, hour, value in items:
        t = ms(f"2024-0{hour}-01 08:00")
        out.append((t, value, value, value, value, value, t + 3_599_999, value, 1, value, value, sym))
    return spark.createDataFrame(out, KLINES_HOURLY)


def as_dict(df):
    return {(r["symbol"], r["open_time"]): r["open_price"] for r in df.collect()}


def test_session_records_hold_every_column_in_table_and_text_files(spark, data_root, tmp_path):
    tables, folder = f"{data_root}/sf0.001", str(tmp_path / "records")
    rows = jobs.session_json(spark, tables, folder=folder).collect()
    sessions = jobs.session_metrics(spark, tables).collect()
    found = [json.loads(r["record"]) for r in rows]
    lines = [r["value"] for r in spark.read.text(folder + "/records").collect()]
    assert sorted(lines) == sorted(r["record"] for r in rows)
    want = {(s["symbol"], s["open_time"]): s.asDict() for s in sessions}
    assert len(rows) == len(want) > 0
    for row, record in zip(rows, found):
        session = want[row["symbol"], row["open_time"]]
        assert list(record) == list(session) and len(record) == 56
        assert record["open_time"].endswith("+03:00")
        assert datetime.fromisoformat(record["open_time"]).timestamp() == row["open_time"].timestamp()
        assert all(record[c] == v for c, v in session.items() if c != "open_time")
