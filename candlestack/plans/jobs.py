"""Ready-to-run jobs over a folder of stored tables.

Each job takes a Spark session and the folder that holds the tables (``kline_pages``,
``klines_hourly``, ``markets``, ``session_marks``, ``api_requests``, ``daily_sessions``, one Parquet
file or folder each) plus keyword parameters, and returns a lazy DataFrame. Jobs that write tables do so
below the session's ``spark.checkpoint.dir`` unless given a path, and return the table as
read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.config import DEFAULT_DAYS, LOOKBACK_DAYS, METRICS, WINDOWS
from candlestack.functions import timeutil as tu
from candlestack.operators import candles as cd
from candlestack.operators import history as hs
from candlestack.operators import quality as qa
from candlestack.operators import reports as rp
from candlestack.operators import requests as rq
from candlestack.operators import session_audit as sa
from candlestack.operators.metrics import session_metrics as _session_metrics
from candlestack.operators.sessions import (
    incomplete_sessions as _incomplete_sessions,
    session_ohlc as _session_ohlc,
    utc_hour_sessions,
    wall_clock_sessions as _wall_clock_sessions,
    with_moves,
)
from candlestack.plans import corrections as co
from candlestack.plans import ingest as ig
from candlestack.plans import refresh as rf
from candlestack.plans import repair as gr
from candlestack.plans.storage import candle_table, session_table
from candlestack.schemas import SESSION_COLUMNS
from candlestack.session import configure, new_table_path
from candlestack.sources import fetches as ft
from candlestack.sources import pages as pg
from candlestack.sources.tables import read_table

AS_OF = "2025-07-01 00:30:00"
HISTORY_FIRST_HOUR = "2023-12-31 08:00:00"
HISTORY_LAST_HOUR = "2025-06-30 23:00:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, name)


def _ts(value):
    return F.lit(value).cast("timestamp")


def _sessions(spark, tables_dir) -> DataFrame:
    return _session_metrics(_read(spark, tables_dir, "klines_hourly"))


def _stat_subset(spark, tables_dir, statistic: str) -> DataFrame:
    cols = [f"{m}_{statistic}_{n}" for m, _ in METRICS for n in WINDOWS]
    return _sessions(spark, tables_dir).select("symbol", "open_time", *cols)


# Landed pages -------------------------------------------------------------------------------


def decode_pages(spark, tables_dir) -> DataFrame:
    """One typed row per (page_id, pos) of every decodable landed page."""
    return pg.decode_pages(_read(spark, tables_dir, "kline_pages"))


def quarantine_pages(spark, tables_dir) -> DataFrame:
    """Landed pages that cannot be decoded, one row per page, with the reason."""
    return pg.quarantine_pages(_read(spark, tables_dir, "kline_pages"))


def bad_cell_report(spark, tables_dir) -> DataFrame:
    """Per numeric text column: candle cells, unreadable cells, all-or-nothing verdict."""
    return pg.bad_cell_report(_read(spark, tables_dir, "kline_pages"))


def dedupe_candles(spark, tables_dir) -> DataFrame:
    """The first-received delivery per (symbol, open_time), with its page and position."""
    deliveries = pg.decode_deliveries(_read(spark, tables_dir, "kline_pages"))
    return cd.first_received(deliveries, keep_provenance=True)


def candle_source(spark, tables_dir, start=HISTORY_FIRST_HOUR, end=HISTORY_LAST_HOUR, as_of=AS_OF) -> DataFrame:
    """Clean candles per symbol for an inclusive open-time range, as one fetch returns them."""
    return ig.candle_source(_read(spark, tables_dir, "kline_pages"), start, end, as_of)


def coerce_numeric(spark, tables_dir, start=HISTORY_FIRST_HOUR, end=HISTORY_LAST_HOUR, as_of=AS_OF) -> DataFrame:
    """Candles of a fetch in which one unreadable cell keeps its column as text, per symbol.

    The decoded cells are written below the checkpoint folder first, since the verdict on a column
    needs all of them. A warning names the columns that stay text.
    """
    pages = _read(spark, tables_dir, "kline_pages")
    cells = ft.first_cells(pages, tu.to_epoch_ms(_ts(start)), tu.to_epoch_ms(_ts(end)), _ts(as_of))
    path = new_table_path(spark, "fetched_cells")
    cells.write.parquet(path)
    cells = spark.read.schema(cells.schema).parquet(path)
    ft.warn_text_columns(cells)
    return ft.coerce_numeric(cells)


def concat_pages(spark, tables_dir) -> DataFrame:
    """Every decoded candle row numbered per symbol in arrival order."""
    candles = pg.decode_deliveries(_read(spark, tables_dir, "kline_pages"))
    # Only the columns that numbering needs, so that no price is parsed or exchanged.
    return cd.concat_pages(candles.select("page_id", "pos", "symbol", "received_at", "open_time").distinct())


def revised_candles(spark, tables_dir) -> DataFrame:
    """Candles delivered more than once with differing values, first and latest delivery."""
    return cd.revised_candles(pg.decode_pages(_read(spark, tables_dir, "kline_pages")))


# Stored candles -----------------------------------------------------------------------------


def closed_candles(spark, tables_dir, as_of="2025-06-15 12:30:00") -> DataFrame:
    """Stored candles opened at or before the last closed hour at as_of."""
    return cd.closed_candles(_read(spark, tables_dir, "klines_hourly"), _ts(as_of))


def scan_candles_since(spark, tables_dir, bound: int = 0) -> DataFrame:
    """Stored candles opened at or after a bound in epoch ms."""
    from candlestack.sources.tables import scan_candles_since as scan

    return scan(_read(spark, tables_dir, "klines_hourly"), bound)


def time_order(spark, tables_dir) -> DataFrame:
    """Each stored candle's 1-based position in its symbol's series."""
    return cd.time_order(_read(spark, tables_dir, "klines_hourly"))


def from_epoch_ms(spark, tables_dir) -> DataFrame:
    """Stored open and close times as instants."""
    c = _read(spark, tables_dir, "klines_hourly")
    return c.select("symbol", "open_time", tu.from_epoch_ms("open_time").alias("open_ts"),
                    tu.from_epoch_ms("close_time").alias("close_ts"))


def _merged_batch(spark, tables_dir, as_of: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored candles and a batch of every finished delivery (latest page wins)."""
    deliveries = cd.finished_at_arrival(pg.decode_deliveries(_read(spark, tables_dir, "kline_pages")))
    if as_of is not None:
        deliveries = cd.received_by(deliveries, _ts(as_of))
    batch = cd.as_candle_table(cd.latest_delivered(deliveries))
    return _read(spark, tables_dir, "klines_hourly"), batch


def merge_by_key(spark, tables_dir) -> DataFrame:
    """Stored candles merged with the batch of every finished delivery; the batch wins."""
    from candlestack.operators.merge import merge_by_key as merge

    target, batch = _merged_batch(spark, tables_dir)
    return cd.as_candle_table(merge(target, batch))


def upsert(spark, tables_dir, table_path: str | None = None) -> DataFrame:
    """Store the candle table, upsert the batch twice and an empty batch once, read it back."""
    spark = configure(spark)
    target, batch = _merged_batch(spark, tables_dir)
    table = candle_table(spark, table_path or new_table_path(spark, "klines_hourly"))
    if not table.exists():
        table.create(target)
    table.upsert(batch)
    table.upsert(batch)
    table.upsert(batch.where(F.lit(False)))
    return table.read()


def jdbc_roundtrip(spark, tables_dir, url: str | None = None, num_partitions: int = 8, driver: str | None = None) -> DataFrame:
    """The candle table copied to a relational table and read back in parallel ranges."""
    from candlestack.sources.jdbc import private_database_url, roundtrip

    spark = configure(spark)
    return roundtrip(spark, _read(spark, tables_dir, "klines_hourly"), url or private_database_url(), num_partitions, driver=driver)


# Audit and gaps -----------------------------------------------------------------------------


def coverage_stats(spark, tables_dir) -> DataFrame:
    """First and last open time and row count per stored symbol."""
    return qa.coverage_stats(_read(spark, tables_dir, "klines_hourly"))


def expected_rows(spark, tables_dir) -> DataFrame:
    """Hours each symbol's stored history should hold, first to last candle."""
    return qa.expected_rows(_read(spark, tables_dir, "klines_hourly"))


def integrity_audit(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Verdict per watched symbol: empty, wrong_start, wrong_count or consistent."""
    return qa.integrity_audit(_read(spark, tables_dir, "markets"), _read(spark, tables_dir, "klines_hourly"), as_of)


def hourly_spine(spark, tables_dir) -> DataFrame:
    """Every expected hour from each symbol's first stored candle to its last."""
    return qa.hourly_spine(_read(spark, tables_dir, "klines_hourly"))


def find_gaps(spark, tables_dir) -> DataFrame:
    """Hours missing from each symbol's stored candles."""
    return qa.find_gaps(_read(spark, tables_dir, "klines_hourly"))


def gap_runs(spark, tables_dir) -> DataFrame:
    """Runs of consecutive missing hours per symbol."""
    return qa.gap_runs(_read(spark, tables_dir, "klines_hourly"))


def gap_summary(spark, tables_dir) -> DataFrame:
    """Missing hours per watched symbol (NULL when nothing is stored)."""
    return qa.gap_summary(_read(spark, tables_dir, "markets"), _read(spark, tables_dir, "klines_hourly"))


def backfill_range(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Next load per watched symbol: full, delta or none, with its hours."""
    return ig.backfill_range(_read(spark, tables_dir, "markets"), _read(spark, tables_dir, "klines_hourly"), as_of)


def page_plan(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Each planned load cut into request pages of at most 1,000 hours."""
    return ig.page_plan(backfill_range(spark, tables_dir, as_of))


def _ingest(spark, tables_dir, as_of, stored: DataFrame | None = None) -> dict[str, DataFrame]:
    candles = _read(spark, tables_dir, "klines_hourly") if stored is None else stored
    return ig.ingest(_read(spark, tables_dir, "markets"), candles, _read(spark, tables_dir, "kline_pages"), as_of)


def ingest_gap_report(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Hours of each planned load that the landed pages do not deliver."""
    return _ingest(spark, tables_dir, as_of)["gaps"]


def hourly_ingest(
    spark, tables_dir, as_of=AS_OF, table_path: str | None = None, reports_path: str | None = None
) -> DataFrame:
    """Run the hourly load against a stored copy of the candle table and return the table.

    The quarantined pages, the bad-cell counts and the missing hours of each planned range are
    written below ``reports_path``.
    """
    spark = configure(spark)
    table = candle_table(spark, table_path or new_table_path(spark, "klines_hourly"))
    if not table.exists():
        table.create(_read(spark, tables_dir, "klines_hourly"))
    reports = reports_path or new_table_path(spark, "ingest_reports")
    ig.run_ingest(_read(spark, tables_dir, "markets"), table, _read(spark, tables_dir, "kline_pages"), as_of, reports)
    return table.read()


def initial_backfill(
    spark, tables_dir, as_of=AS_OF, table_path: str | None = None, reports_path: str | None = None
) -> DataFrame:
    """First run: load every watched symbol's full history range from the landed pages alone.

    The stored table does not exist yet, so every symbol audits empty; the first upsert
    creates the table with its declared schema from the batch.
    """
    spark = configure(spark)
    table = candle_table(spark, table_path or new_table_path(spark, "klines_hourly"))
    reports = reports_path or new_table_path(spark, "ingest_reports")
    ig.run_ingest(_read(spark, tables_dir, "markets"), table, _read(spark, tables_dir, "kline_pages"), as_of, reports)
    return table.read()


def candle_history(spark, tables_dir) -> DataFrame:
    """Every value each candle has held, with the time from which and until which it held it."""
    deliveries = pg.decode_deliveries(_read(spark, tables_dir, "kline_pages"))
    return hs.candle_history(_read(spark, tables_dir, "klines_hourly"), deliveries)


def gap_repair(spark, tables_dir, as_of=AS_OF, table_path: str | None = None, reports_path: str | None = None) -> DataFrame:
    """Fill the hours missing from each stored history, and list those that stay missing."""
    spark = configure(spark)
    table = candle_table(spark, table_path or new_table_path(spark, "klines_hourly"))
    if not table.exists():
        table.create(_read(spark, tables_dir, "klines_hourly"))
    reports = reports_path or new_table_path(spark, "ingest_reports")
    return gr.run_gap_repair(_read(spark, tables_dir, "markets"), table, _read(spark, tables_dir, "kline_pages"), as_of, reports)


def gap_causes(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Why each hour that no landed page can fill is missing: upstream, failed or not requested."""
    markets, candles, pages = (_read(spark, tables_dir, t) for t in ("markets", "klines_hourly", "kline_pages"))
    return gr.gap_causes(markets, candles, pages, as_of)


# Sessions -----------------------------------------------------------------------------------


def session_metrics(spark, tables_dir) -> DataFrame:
    """The session table: prices, move, range and 48 trailing statistics per session."""
    return _sessions(spark, tables_dir)


def session_ohlc(spark, tables_dir) -> DataFrame:
    """Session open, high, low and close per symbol."""
    return _session_ohlc(_read(spark, tables_dir, "klines_hourly"))


def session_volatility(spark, tables_dir) -> DataFrame:
    """Absolute open-to-close move per session."""
    return with_moves(_session_ohlc(_read(spark, tables_dir, "klines_hourly"))).select("symbol", "open_time", "volatility")


def session_range(spark, tables_dir) -> DataFrame:
    """High-to-low spread per session."""
    return with_moves(_session_ohlc(_read(spark, tables_dir, "klines_hourly"))).select("symbol", "open_time", "range")


def incomplete_sessions(spark, tables_dir) -> DataFrame:
    """Sessions with candles but a missing price aggregate."""
    return _incomplete_sessions(_read(spark, tables_dir, "klines_hourly"))


def rolling_mean(spark, tables_dir) -> DataFrame:
    """Trailing means of move and range over 5, 7, 14 and 30 sessions."""
    return _stat_subset(spark, tables_dir, "ma")


def rolling_median(spark, tables_dir) -> DataFrame:
    """Trailing medians of move and range over 5, 7, 14 and 30 sessions."""
    return _stat_subset(spark, tables_dir, "median")


def rolling_p10(spark, tables_dir) -> DataFrame:
    """Trailing 10th percentiles of move and range."""
    return _stat_subset(spark, tables_dir, "p10")


def rolling_p25(spark, tables_dir) -> DataFrame:
    """Trailing 25th percentiles of move and range."""
    return _stat_subset(spark, tables_dir, "p25")


def rolling_p75(spark, tables_dir) -> DataFrame:
    """Trailing 75th percentiles of move and range."""
    return _stat_subset(spark, tables_dir, "p75")


def rolling_p90(spark, tables_dir) -> DataFrame:
    """Trailing 90th percentiles of move and range."""
    return _stat_subset(spark, tables_dir, "p90")


def rolling_grid(spark, tables_dir) -> DataFrame:
    """All 48 trailing statistics per session."""
    return _sessions(spark, tables_dir).select("symbol", "open_time", *SESSION_COLUMNS[8:])


def sessions_custom_start(spark, tables_dir, start_hour: int = 8) -> DataFrame:
    """The session table with sessions starting at another UTC hour."""
    return _session_metrics(_read(spark, tables_dir, "klines_hourly"), session=utc_hour_sessions(start_hour))


def wall_clock_sessions(spark, tables_dir) -> DataFrame:
    """The session table with sessions bounded by 11:00 Moscow wall-clock time."""
    return _session_metrics(_read(spark, tables_dir, "klines_hourly"), session=_wall_clock_sessions())


def long_horizon_quantiles(spark, tables_dir) -> DataFrame:
    """Whole-history quantiles of move and range per symbol (sketch-based)."""
    return rp.long_horizon_quantiles(_sessions(spark, tables_dir))


def latest_n_sessions(spark, tables_dir, n: int = DEFAULT_DAYS) -> DataFrame:
    """The newest n sessions per symbol, newest first."""
    return rp.latest_n_sessions(_sessions(spark, tables_dir), n)


def latest_session(spark, tables_dir) -> DataFrame:
    """The last session with data per symbol."""
    return rp.latest_session(_sessions(spark, tables_dir))


def closed_sessions(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Sessions that began before the session in progress at as_of."""
    return rp.closed_sessions(_sessions(spark, tables_dir), as_of)


def recent_statistics(spark, tables_dir, as_of=AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The last N closed sessions per symbol at as_of, newest first."""
    return rp.recent_statistics(_sessions(spark, tables_dir), as_of, days)


def scan_sessions(spark, tables_dir, table_path: str | None = None) -> DataFrame:
    """Write the session table once and read it back with its declared schema."""
    spark = configure(spark)
    table = session_table(spark, table_path or new_table_path(spark, "daily_sessions"))
    table.create(_sessions(spark, tables_dir))
    return table.read()


def session_json(spark, tables_dir, folder: str | None = None) -> DataFrame:
    """Write each session as a JSON record to text files in a folder and read them back."""
    spark = configure(spark)
    records = rp.session_json(_sessions(spark, tables_dir))
    folder = folder or new_table_path(spark, "session_json")
    records.write.parquet(folder + "/index")
    written = spark.read.parquet(folder + "/index")
    written.select("record").write.text(folder + "/records")
    return written


# Marks, refresh and repair ------------------------------------------------------------------


def _high_water(spark, tables_dir) -> DataFrame:
    return rf.session_high_water(_read(spark, tables_dir, "session_marks"), _read(spark, tables_dir, "markets"))


def session_high_water(spark, tables_dir) -> DataFrame:
    """Latest stored session start per symbol, NULL on a first run."""
    return _high_water(spark, tables_dir)


def changed_sessions(spark, tables_dir) -> DataFrame:
    """Sessions at or after each symbol's high-water mark."""
    return rf.changed_sessions(_sessions(spark, tables_dir), _high_water(spark, tables_dir))


def candles_with_context(spark, tables_dir) -> DataFrame:
    """Stored candles a refresh must read to reproduce every session from the mark on."""
    candles = _read(spark, tables_dir, "klines_hourly")
    return cd.as_candle_table(rf.candles_with_context(candles, _high_water(spark, tables_dir)))


def _refresh_into_table(spark, sessions: DataFrame, bounds: DataFrame, table_path: str | None) -> DataFrame:
    table = session_table(spark, table_path or new_table_path(spark, "daily_sessions"))
    table.upsert(sessions)
    return rf.sessions_from(table.read(), bounds, "high_water")


def session_refresh(spark, tables_dir, table_path: str | None = None) -> DataFrame:
    """The daily refresh against the stored session table.

    A table that does not exist yet is first filled as the daily job left it at the stored
    marks. The refresh then recomputes from each symbol's latest stored session on, with the frame
    context from the table, and upserts. The sessions at or after the marks in session_marks (all
    sessions of symbols without one) are returned as read back.
    """
    spark = configure(spark)
    candles = _read(spark, tables_dir, "klines_hourly")
    table = session_table(spark, table_path or new_table_path(spark, "daily_sessions"))
    if not table.exists():
        table.create(rf.stored_sessions_at_marks(candles, _high_water(spark, tables_dir)))
    rf.refresh_session_table(candles, table)
    return rf.sessions_from(table.read(), _high_water(spark, tables_dir), "high_water")


def session_refresh_lookback40(spark, tables_dir, table_path: str | None = None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The refresh with the 40-day context mode, upserted into a session table."""
    spark = configure(spark)
    marks = _high_water(spark, tables_dir)
    rows = rf.refresh_sessions_lookback(_read(spark, tables_dir, "klines_hourly"), marks, lookback_days)
    return _refresh_into_table(spark, rows, marks, table_path)


def session_recompute_from(spark, tables_dir, recompute_from="2025-01-01 08:00:00", table_path: str | None = None) -> DataFrame:
    """Repair: sessions from an earlier instant recomputed and upserted."""
    spark = configure(spark)
    marks = _high_water(spark, tables_dir)
    rows = rf.recompute_from(_read(spark, tables_dir, "klines_hourly"), marks, recompute_from)
    return _refresh_into_table(spark, rows, rf.repair_bounds(marks, recompute_from), table_path)


def sessions_needing_repair(spark, tables_dir) -> DataFrame:
    """Sessions before a mark whose candles were re-delivered after it was written."""
    deliveries = pg.decode_deliveries(_read(spark, tables_dir, "kline_pages"))
    return rf.sessions_needing_repair(deliveries, _read(spark, tables_dir, "session_marks"))


def refresh_after_corrections(spark, tables_dir, table_path: str | None = None, sessions_path: str | None = None) -> DataFrame:
    """Merge all landed candles and rewrite exactly the sessions they alter, however old.

    Returns the rewritten sessions with the reason for each. Run again on the same tables, it
    returns none.
    """
    spark = configure(spark)
    stored, batch = _merged_batch(spark, tables_dir)
    table = candle_table(spark, table_path or new_table_path(spark, "klines_hourly"))
    if not table.exists():
        table.create(stored)
    return co.refresh_after_corrections(batch, table, session_table(spark, sessions_path or new_table_path(spark, "daily_sessions")))


def session_table_audit(spark, tables_dir) -> DataFrame:
    """Stored sessions that no longer match the candles or their own statistics."""
    stored = _read(spark, tables_dir, "daily_sessions").withColumn("open_time", tu.from_local_time("open_time"))
    return sa.session_table_audit(stored, _read(spark, tables_dir, "klines_hourly"))


def lookback_start(spark, tables_dir, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The 40-day context bound before each stored mark."""
    marks = rf.marks_as_instants(_read(spark, tables_dir, "session_marks"))
    start = tu.lookback_start("mark", days)
    return marks.select("symbol", start.alias("lookback_start"), tu.to_epoch_ms(start).alias("lookback_ms"))


def from_local_time(spark, tables_dir) -> DataFrame:
    """Stored marks (Moscow wall clock) as UTC instants."""
    return rf.marks_as_instants(_read(spark, tables_dir, "session_marks"))


def system_replay(spark, tables_dir, until=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The session table the running system would hold at ``until`` after replaying hourly
    loads and daily refreshes over the landed pages in arrival order (see ``plans.replay``)."""
    from candlestack.plans import replay

    deliveries = cd.received_by(pg.decode_deliveries(_read(spark, tables_dir, "kline_pages")), _ts(until))
    marks = _read(spark, tables_dir, "session_marks").select("symbol", tu.from_local_time("last_open_time").alias("mark"), "updated_at")
    stored, markets = _read(spark, tables_dir, "klines_hourly"), _read(spark, tables_dir, "markets")
    return replay.replay_sessions(stored, deliveries, markets, marks, until, lookback_days)


# Clock functions over the request log -------------------------------------------------------


def _requests(spark, tables_dir) -> DataFrame:
    return _read(spark, tables_dir, "api_requests")


def to_epoch_ms(spark, tables_dir) -> DataFrame:
    """Request arrival times in epoch milliseconds."""
    return _requests(spark, tables_dir).select("request_id", tu.to_epoch_ms("received_at").alias("received_ms"))


def to_local_time(spark, tables_dir) -> DataFrame:
    """Request arrival times as Moscow wall clock, with the local date."""
    local = tu.to_local_time("received_at")
    return _requests(spark, tables_dir).select("request_id", local.alias("local_time"), F.to_date(local).alias("local_date"))


def last_closed_hour(spark, tables_dir) -> DataFrame:
    """Open time of the last finished hourly candle at each request."""
    return _requests(spark, tables_dir).select("request_id", tu.last_closed_hour("received_at").alias("last_closed_hour"))


def history_start(spark, tables_dir) -> DataFrame:
    """Default expected start of stored history at each request."""
    return _requests(spark, tables_dir).select("request_id", tu.history_start("received_at").alias("history_start"))


def session_start(spark, tables_dir) -> DataFrame:
    """Start of the session containing each request."""
    return _requests(spark, tables_dir).select("request_id", tu.session_start("received_at").alias("session_start"))


def live_lookback_start(spark, tables_dir) -> DataFrame:
    """Start of the 40-day live window at each request."""
    return _requests(spark, tables_dir).select("request_id", tu.live_lookback_start("received_at").alias("live_lookback_start"))


def iso_local_time(spark, tables_dir) -> DataFrame:
    """Each request's session start as ISO 8601 Moscow time with its offset."""
    return _requests(spark, tables_dir).select("request_id", tu.iso_local_time(tu.session_start("received_at")).alias("iso"))


# Serving ------------------------------------------------------------------------------------


def _live_candles(spark, tables_dir, as_of, lookback_days: int) -> DataFrame:
    at = _ts(as_of)
    deliveries = cd.received_by(pg.decode_deliveries(_read(spark, tables_dir, "kline_pages")), at)
    window_start = tu.to_epoch_ms(tu.live_lookback_start(at, lookback_days))
    return cd.latest_delivered(deliveries.where(F.col("open_time") >= window_start))


def live_session(spark, tables_dir, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The latest session per symbol from landed pages received by ``as_of``, unfinished hour
    included, with statistics over the 40-day window only."""
    latest = rp.latest_session(_session_metrics(_live_candles(spark, tables_dir, as_of, lookback_days)))
    return latest.withColumn("open_time_iso", tu.iso_local_time("open_time"))


def session_so_far(spark, tables_dir, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each symbol's session in progress against its earlier ones at the same hour."""
    return sa.session_so_far(_live_candles(spark, tables_dir, as_of, lookback_days), as_of)


def request_params(spark, tables_dir) -> DataFrame:
    """Normalised endpoint, symbol and days of every logged request, with a status."""
    params = rq.request_params(_requests(spark, tables_dir), _read(spark, tables_dir, "markets"))
    return params.drop("received_at")


def answer_api_requests(spark, tables_dir) -> DataFrame:
    """The answer rows of every valid history request, as of its arrival."""
    params = rq.request_params(_requests(spark, tables_dir), _read(spark, tables_dir, "markets"))
    return rq.answer_history_requests(params, _sessions(spark, tables_dir))


def answer_live_requests(spark, tables_dir, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The live-session row of every valid live request, as of its arrival."""
    params = rq.request_params(_requests(spark, tables_dir), _read(spark, tables_dir, "markets"))
    pages = _read(spark, tables_dir, "kline_pages")
    answers = rq.answer_live_requests(params, rq.price_versions(pg.decode_deliveries(pages)), pages, lookback_days)
    return answers.select("request_id", *SESSION_COLUMNS, "open_time_iso")

