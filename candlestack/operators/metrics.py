"""The session table: sessions, their price move and range, and 48 trailing statistics."""

from pyspark.sql import Column, DataFrame

from candlestack.config import METRICS, STATISTICS, WINDOWS
from candlestack.operators.rolling import add_rolling_statistics
from candlestack.operators.sessions import session_ohlc, with_moves


def session_metrics(
    candles: DataFrame,
    session: Column | None = None,
    windows=WINDOWS,
    metrics=METRICS,
    statistics=STATISTICS,
) -> DataFrame:
    """Candles (symbol, open_time in epoch ms, four prices) to one row per (symbol, session):
    open, high, low, close, volatility, range and the trailing statistics.

    The plan is: partial aggregate, exchange by (symbol, session), final aggregate, exchange
    of the much smaller session rows by symbol, one sort and one window.
    """
    sessions = with_moves(session_ohlc(candles, session))
    return add_rolling_statistics(sessions, windows=windows, metrics=metrics, statistics=statistics)
