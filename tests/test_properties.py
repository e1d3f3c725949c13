"""Properties: order and partitioning do not matter, quantiles are ordered, statistics match
an independent pandas computation, and moves never exceed ranges."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlestack.config import METRICS, STATISTICS, WINDOWS
from candlestack.operators.metrics import session_metrics
from candlestack.schemas import KLINES_HOURLY

HOUR = 3_600_000
START = 1_704_096_000_000  # 2024-01-01 08:00 UTC

candle_rows = st.lists(
    st.tuples(
        st.integers(0, 24 * 45),  # hour offset
        st.floats(1, 100),
        st.floats(0, 5),
        st.floats(0, 5),
        st.floats(0, 1),
        st.sampled_from(["AAA", "BBB"]),
    ),
    min_size=1,
    max_size=300,
    unique_by=lambda r: (r[0], r[5]),
)


def frame(spark, rows):
    data = []
    for h, o, up, down, frac, sym in rows:
        hi, lo = o + up, o - down
        c = lo + (hi - lo) * frac
        t = START + h * HOUR
        data.append((t, o, hi, lo, c, 1.0, t + HOUR - 1, 1.0, 1, 0.5, 0.5, sym))
    return spark.createDataFrame(data, KLINES_HOURLY)


def pandas_metrics(pdf: pd.DataFrame) -> pd.DataFrame:
    """The session table computed with pandas resampling and rolling windows."""
    out = []
    for sym, g in pdf.groupby("symbol"):
        g = g.assign(t=pd.to_datetime(g["open_time"], unit="ms", utc=True)).set_index("t").sort_index()
        s = g.resample("24h", offset="8h").agg(
            {"open_price": "first", "high_price": "max", "low_price": "min", "close_price": "last"}
        ).dropna()
        s["volatility"] = (s["open_price"] - s["close_price"]).abs()
        s["range"] = s["high_price"] - s["low_price"]
        for prefix, src in METRICS:
            for n in WINDOWS:
                r = s[src].rolling(window=n)
                for name, q in STATISTICS:
                    s[f"{prefix}_{name}_{n}"] = r.mean() if q is None else r.quantile(q)
        s["symbol"] = sym
        out.append(s.reset_index())
    return pd.concat(out) if out else pd.DataFrame()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=candle_rows)
def test_statistics_match_pandas(spark, rows):
    df = frame(spark, rows)
    got = session_metrics(df).toPandas().sort_values(["symbol", "open_time"]).reset_index(drop=True)
    want = pandas_metrics(df.toPandas()).sort_values(["symbol", "t"]).reset_index(drop=True)
    assert len(got) == len(want)
    for c in got.columns[2:]:
        np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=candle_rows, parts=st.integers(1, 7))
def test_order_and_partitioning_do_not_matter(spark, rows, parts):
    df = frame(spark, rows)
    a = session_metrics(df).toPandas().sort_values(["symbol", "open_time"]).reset_index(drop=True)
    b = session_metrics(df.repartition(parts).orderBy("close_price")).toPandas().sort_values(["symbol", "open_time"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=candle_rows)
def test_quantiles_are_ordered_and_moves_fit_ranges(spark, rows):
    s = session_metrics(frame(spark, rows)).toPandas()
    assert (s["volatility"] <= s["range"] + 1e-9).all()
    for prefix, _ in METRICS:
        for n in WINDOWS:
            cols = [f"{prefix}_{k}_{n}" for k in ("p10", "p25", "median", "p75", "p90")]
            block = s[cols]
            given_rows = block.notna().all(axis=1)
            assert (block.notna().sum(axis=1).isin([0, 5])).all()
            v = block[given_rows].to_numpy()
            assert (np.diff(v, axis=1) >= -1e-9).all()


@pytest.mark.parametrize("n", [5, 30])
def test_short_histories_have_no_statistics(spark, n):
    rows = [(i * 24, 10.0, 1.0, 1.0, 0.5, "AAA") for i in range(n - 1)]
    s = session_metrics(frame(spark, rows)).toPandas()
    assert s[f"vol_ma_{n}"].isna().all()


def test_long_horizon_quantiles_keep_rank_error_under_one_percent(spark, data_root):
    from candlestack.operators.reports import QUANTILE_COLUMNS, long_horizon_quantiles
    from candlestack.sources.tables import read_table

    sessions = session_metrics(read_table(spark, f"{data_root}/sf0.01", "klines_hourly"))
    got = {r["symbol"]: r for r in long_horizon_quantiles(sessions).collect()}
    pdf = sessions.select("symbol", "volatility", "range").toPandas()
    for sym, g in pdf.groupby("symbol"):
        assert got[sym]["sessions"] == len(g)
        for prefix, src in METRICS:
            values = np.sort(g[src].to_numpy())
            previous = -np.inf
            for name, q in QUANTILE_COLUMNS:
                v = got[sym][f"{prefix}_{name}_all"]
                below, at_or_below = (values < v).mean(), (values <= v).mean()
                assert below <= q + 0.01 and at_or_below >= q - 0.01
                assert v >= previous
                previous = v
