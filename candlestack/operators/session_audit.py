"""Audit of a stored session table, and the session in progress against earlier ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.config import DEFAULT_DAYS, HOUR_MS, PRICE_COLUMNS
from candlestack.functions.timeutil import session_start, session_start_ms, to_epoch_ms
from candlestack.operators.reports import latest_n_sessions
from candlestack.operators.rolling import add_rolling_statistics
from candlestack.operators.sessions import session_ohlc, with_moves
from candlestack.schemas import SESSION_COLUMNS

TOLERANCE = 1e-9  # of a session's highest price


def _differ(a: Column, b: Column, scale: Column) -> Column:
    apart = F.abs(a - b) > scale * TOLERANCE
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(apart)


def session_table_audit(stored: DataFrame, candles: DataFrame) -> DataFrame:
    """Stored sessions that the candles don't bear out, or whose statistics don't follow from the
    stored prices.

    ``stored`` has the session columns with instants. ``against_candles`` is ``missing`` (only the
    candles have the session), ``unfounded`` (only the table has it), ``differs`` or ``same``;
    sessions after a symbol's latest stored one aren't due yet. ``wrong_columns`` names the moves and
    statistics that differ from a computation over the stored prices, in column order.
    """
    derived = SESSION_COLUMNS[6:]
    again = add_rolling_statistics(with_moves(stored.select("symbol", "open_time", *PRICE_COLUMNS)))
    kept = stored.select("symbol", "open_time", *[F.col(c).alias(f"_{c}") for c in derived])
    wrong = F.array_compact(F.array(*[F.when(_differ(F.col(c), F.col(f"_{c}"), F.col("high_price")), F.lit(c)) for c in derived]))
    checked = again.join(kept, ["symbol", "open_time"]).select("symbol", "open_time", *PRICE_COLUMNS, wrong.alias("wrong_columns"))
    latest = stored.groupBy("symbol").agg(F.max("open_time").alias("latest"))
    due = session_ohlc(candles).join(latest, "symbol").where(F.col("open_time") <= F.col("latest"))
    due = due.select("symbol", "open_time", *[F.col(c).alias(f"_{c}") for c in PRICE_COLUMNS])
    both = due.join(checked, ["symbol", "open_time"], "full")
    prices = F.lit(False)
    for c in PRICE_COLUMNS:
        prices |= _differ(F.col(c), F.col(f"_{c}"), F.col("high_price"))
    against = (
        F.when(F.col("wrong_columns").isNull(), "missing")
        .when(F.col("_open_price").isNull(), "unfounded")
        .when(prices, "differs")
        .otherwise("same")
    )
    found = both.select("symbol", "open_time", against.alias("against_candles"), "wrong_columns")
    return found.where((F.col("against_candles") != "same") | (F.size("wrong_columns") > 0))


def session_so_far(candles: DataFrame, as_of, frames: int = DEFAULT_DAYS) -> DataFrame:
    """The session in progress at ``as_of`` beside up to ``frames`` earlier ones, all of them cut off
    after the same number of whole hours.

    vol_below and ran_below are the shares of earlier sessions that had moved less by then. Symbols
    without a finished hour in the session have no row.
    """
    at = F.lit(as_of).cast("timestamp")
    start = session_start(at)
    hours = F.floor((to_epoch_ms(at) - to_epoch_ms(start)) / HOUR_MS).cast("int")
    early = candles.where(F.col("open_time") - session_start_ms("open_time") < hours * HOUR_MS)
    sessions = with_moves(session_ohlc(early)).select("symbol", "open_time", "volatility", "range")
    earlier = latest_n_sessions(sessions.where(F.col("open_time") < start), frames, rank_col=None)
    earlier = earlier.select("symbol", F.col("volatility").alias("vol"), F.col("range").alias("ran"))
    beside = sessions.where(F.col("open_time") == start).join(earlier, "symbol", "left")
    return beside.groupBy("symbol", "open_time", hours.alias("hours"), "volatility", "range").agg(
        F.count("vol").cast("int").alias("sessions"),
        F.percentile("vol", 0.5).alias("vol_median"),
        F.percentile("ran", 0.5).alias("ran_median"),
        F.avg((F.col("vol") < F.col("volatility")).cast("double")).alias("vol_below"),
        F.avg((F.col("ran") < F.col("range")).cast("double")).alias("ran_below"),
    )
