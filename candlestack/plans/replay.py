"""Replay of the running system: the session table that hourly loads and daily refreshes,
run in arrival order, would leave behind.

Model of the running system:

- an hourly load appends the candles that finished since the stored history ends, from the time
  their page arrived. While a symbol's history has a gap or the wrong first date, every load is a
  full reload: it replaces all candles from the expected start with what the exchange holds then.
  A correction therefore reaches the table at once during such a time, and otherwise with the next
  reload, if there is one;
- every day at 08:05 UTC the refresh recomputes the sessions from the latest stored session
  on, with candles from 40 days before it; a session is therefore rewritten until a later
  session is stored, and its final value is the one computed by the refresh at 08:05 on the
  day after the next session with data starts (or by the last refresh before the end of
  the replay);
- a symbol with a stored mark starts from there: its sessions before the mark stay as they were
  stored, and the first refresh is the one after the mark was written.

Every stored session is evaluated as of its own final refresh. Sessions are spread over the
day buckets of their 40-day context and joined to the versions of the candles on (symbol, day), so
the work of a busy symbol is split by day; the output is one row per stored session. Windows over a
whole symbol see one row an hour of its history at most.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.config import DAY_MS, HOUR_MS, LOOKBACK_DAYS, PRICE_COLUMNS, SESSION_START_HOUR_UTC
from candlestack.functions.timeutil import floor_ms, from_epoch_ms, history_start, local_date, session_start_ms, to_epoch_ms
from candlestack.operators.candles import KEY
from candlestack.operators.history import candle_history
from candlestack.operators.quality import expected_rows_expr
from candlestack.operators.rolling import add_rolling_statistics
from candlestack.operators.sessions import session_ohlc, with_moves
from candlestack.plans.refresh import stored_sessions_at_marks
from candlestack.schemas import SESSION_COLUMNS

REFRESH_DELAY_MS = 5 * 60_000
_NEVER = (1 << 63) - 1


def _until_ms(until) -> Column:
    return to_epoch_ms(F.lit(until).cast("timestamp"))


def history_starts(markets: DataFrame, until) -> DataFrame:
    """Where the stored history of each watched symbol should begin: (symbol, start_ms)."""
    default = history_start(F.lit(until).cast("timestamp"))
    return markets.select("symbol", to_epoch_ms(F.coalesce("history_start", default)).alias("start_ms"))


def candle_versions(stored: DataFrame, deliveries: DataFrame, starts: DataFrame) -> DataFrame:
    """Every value a candle could be loaded with, and the time span [from_ms, to_ms) in which the
    exchange gave it. ``arrived_ms`` is when the candle itself became available, 0 if it is stored
    from the start; ``reloadable`` says whether a full reload covers it."""
    offered = deliveries.join(starts, "symbol").where(F.col("open_time") >= F.col("start_ms")).drop("start_ms")
    history = candle_history(stored, offered).select(
        *KEY,
        *PRICE_COLUMNS,
        F.coalesce(to_epoch_ms("valid_from"), F.lit(0)).alias("from_ms"),
        F.coalesce(to_epoch_ms("valid_to"), F.lit(_NEVER)).alias("to_ms"),
    )
    arrived = F.min("from_ms").over(Window.partitionBy(*KEY)).alias("arrived_ms")
    reloadable = F.coalesce(F.col("open_time") >= F.col("start_ms"), F.lit(False)).alias("reloadable")
    return history.select("*", arrived).join(starts, "symbol", "left").select(*history.columns, "arrived_ms", reloadable)


def reload_spans(versions: DataFrame, starts: DataFrame) -> DataFrame:
    """When each watched symbol's loads were full reloads: (symbol, since_ms, last_ms).

    The history is audited after each arrival of new candles, as the hourly load does; the load
    that mends it is the last full one.
    """
    arrivals = (
        versions.where(F.col("from_ms") == F.col("arrived_ms"))
        .groupBy("symbol", "arrived_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.min("open_time").alias("lo"), F.max("open_time").alias("hi"))
    )
    in_turn = Window.partitionBy("symbol").orderBy("arrived_ms")
    audited = arrivals.select(
        "symbol",
        F.col("arrived_ms").alias("since_ms"),
        F.sum("n").over(in_turn).alias("total_rows"),
        F.min("lo").over(in_turn).alias("min_ts"),
        F.max("hi").over(in_turn).alias("max_ts"),
        F.coalesce(F.lead("arrived_ms").over(in_turn), F.lit(_NEVER)).alias("last_ms"),
    ).join(starts, "symbol")
    wrong_start = local_date(from_epoch_ms("min_ts")) != local_date(from_epoch_ms("start_ms"))
    return audited.where(wrong_start | (F.col("total_rows") != expected_rows_expr())).select("symbol", "since_ms", "last_ms")


def with_last_reload(asks: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``reload_ms``: the latest full reload at or before each row's ``refresh_ms``, or 0."""
    rows = asks.select("symbol", F.col("refresh_ms").alias("at"), F.struct(*asks.columns).alias("ask")).unionByName(
        spans.select("symbol", F.col("since_ms").alias("at"), "last_ms"), allowMissingColumns=True
    )
    # A range frame takes in the spans that begin at the very instant of the refresh.
    latest = F.max("last_ms").over(Window.partitionBy("symbol").orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    found = rows.select("ask", F.when(latest.isNotNull(), F.least(latest, "at")).otherwise(0).alias("reload_ms"))
    return found.where("ask is not null").select("ask.*", "reload_ms")


def _held() -> Column:
    """Whether the table held a candle version at ``refresh_ms``: the one that the last load covering
    the candle brought."""
    loaded = F.greatest("arrived_ms", F.when(F.col("reloadable"), F.col("reload_ms")).otherwise(0))
    return (F.col("arrived_ms") <= F.col("refresh_ms")) & (F.col("from_ms") <= loaded) & (loaded < F.col("to_ms"))


def candles_held(versions: DataFrame, spans: DataFrame, until) -> DataFrame:
    """The candle table as the loads up to ``until`` leave it: keys and prices."""
    symbols = versions.select("symbol").distinct().withColumn("refresh_ms", _until_ms(until))
    return versions.join(with_last_reload(symbols, spans), "symbol").where(_held()).select(*KEY, *PRICE_COLUMNS)


def _last_refresh(until, start_hour_utc: int = SESSION_START_HOUR_UTC) -> Column:
    return session_start_ms(_until_ms(until) - F.lit(REFRESH_DELAY_MS), start_hour_utc) + F.lit(REFRESH_DELAY_MS)


def mark_times(marks: DataFrame, until) -> DataFrame:
    """Per marked symbol: its latest mark and the first refresh after that was written, which is
    null if none ran by ``until``. ``marks`` has (symbol, mark, updated_at)."""
    latest = marks.groupBy("symbol").agg(F.max(F.struct("mark", "updated_at")).alias("m"))
    written = to_epoch_ms("m.updated_at") - F.lit(REFRESH_DELAY_MS)
    following = session_start_ms(written) + F.lit(DAY_MS + REFRESH_DELAY_MS)
    return latest.select("symbol", F.col("m.mark").alias("mark"), F.when(following <= _last_refresh(until), following).alias("resumed_ms"))


def final_refresh_times(candles: DataFrame, marked: DataFrame, until, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per session that a refresh stores: the instant of the refresh that writes its final value
    (``refresh_ms``) and where the candles that this one reads begin (``from_ms``)."""
    sessions = session_ohlc(candles).select("symbol", to_epoch_ms("open_time").alias("s"))
    following = Window.partitionBy("symbol").orderBy("s")
    settle = F.coalesce(F.lead("s").over(following) + F.lit(DAY_MS + REFRESH_DELAY_MS), _last_refresh(until))
    timed = sessions.select("symbol", "s", F.least(settle, _last_refresh(until)).alias("settled_ms")).join(marked, "symbol", "left")
    mark_ms = to_epoch_ms("mark")
    # The first refresh after the mark reads from before the mark, whatever session it computes.
    caught_up = F.col("settled_ms") <= F.col("resumed_ms")
    return (
        timed.where(F.col("mark").isNull() | ((F.col("s") >= mark_ms) & F.col("resumed_ms").isNotNull()))
        .select(
            "symbol",
            "s",
            F.greatest("settled_ms", "resumed_ms").alias("refresh_ms"),
            (F.when(caught_up, mark_ms).otherwise(F.col("s")) - F.lit(lookback_days * DAY_MS)).alias("from_ms"),
        )
        # A session is stored only once a refresh runs after it has closed.
        .where(F.col("s") + F.lit(DAY_MS + REFRESH_DELAY_MS) <= F.col("refresh_ms"))
    )


def refreshed_sessions(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Each target session as its final refresh computes it; ``targets`` carries ``reload_ms``."""
    asks = targets.withColumnRenamed("from_ms", "context_ms").withColumn(
        "day",
        F.explode(F.sequence(floor_ms("context_ms", DAY_MS), floor_ms(F.col("s") + F.lit(DAY_MS - 1), DAY_MS), F.lit(DAY_MS))),
    )
    seen = asks.join(versions.withColumn("day", floor_ms("open_time", DAY_MS)), ["symbol", "day"]).where(
        (F.col("open_time") >= F.col("context_ms"))
        & (F.col("open_time") < F.col("s") + F.lit(DAY_MS))
        & (F.col("open_time") + F.lit(HOUR_MS) <= F.col("refresh_ms"))
        & _held()
    )
    t = F.col("open_time")
    prices = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in PRICE_COLUMNS}
    per_session = (
        seen.select("symbol", "s", "open_time", session_start_ms("open_time").alias("session_ms"), *[v.alias(k) for k, v in prices.items()])
        .groupBy("symbol", "s", "session_ms")
        .agg(
            F.min_by("open_price", F.when(F.col("open_price").isNotNull(), t)).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", F.when(F.col("close_price").isNotNull(), t)).alias("close_price"),
        )
        .na.drop(how="any", subset=list(PRICE_COLUMNS))
        .withColumn("ask", F.concat_ws("|", "symbol", F.col("s").cast("string")))
        .select("ask", "symbol", "s", from_epoch_ms("session_ms").alias("open_time"), *PRICE_COLUMNS)
    )
    stats = add_rolling_statistics(with_moves(per_session), partition_col="ask")
    return stats.where(to_epoch_ms("open_time") == F.col("s")).select(*SESSION_COLUMNS)


def replay_sessions(
    stored: DataFrame, deliveries: DataFrame, markets: DataFrame, marks: DataFrame, until, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The session table after replaying loads and refreshes up to ``until``.

    ``deliveries`` come from pages received by then; ``marks`` has (symbol, mark, updated_at).
    """
    starts = history_starts(markets, until)
    versions = candle_versions(stored, deliveries, starts)
    spans = reload_spans(versions, starts)
    marked = mark_times(marks, until)
    targets = final_refresh_times(candles_held(versions, spans, until), marked, until, lookback_days)
    refreshed = refreshed_sessions(versions, with_last_reload(targets, spans))
    before = stored_sessions_at_marks(stored, marked.select("symbol", F.col("mark").alias("high_water")))
    kept = before.join(marked, "symbol").where((F.col("open_time") < F.col("mark")) | F.col("resumed_ms").isNull())
    return refreshed.unionByName(kept.select(*SESSION_COLUMNS))
