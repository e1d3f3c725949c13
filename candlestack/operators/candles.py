"""Candle-level operators: choosing one delivery per key, arrival order, revisions, cut-offs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.config import DAY_MS
from candlestack.functions.timeutil import floor_ms, last_closed_hour_ms, to_epoch_ms
from candlestack.operators.numbering import running_offset
from candlestack.schemas import CANDLE_COLUMNS

KEY = ["symbol", "open_time"]
_VALUE_COLUMNS = [c for c in CANDLE_COLUMNS if c not in KEY]


def finished_at_arrival(deliveries: DataFrame) -> DataFrame:
    """Candles whose hour had ended when their page landed (close_time before received_at)."""
    return deliveries.where(F.col("close_time") < to_epoch_ms("received_at"))


def received_by(deliveries: DataFrame, as_of) -> DataFrame:
    """Deliveries from pages received at or before instant ``as_of`` (a column or literal)."""
    return deliveries.where(F.col("received_at") <= as_of)


def _pick(deliveries: DataFrame, latest: bool, keep_provenance: bool) -> DataFrame:
    """One delivery per (symbol, open_time).

    The choice sorts its rows. They are dealt out by key before it, because a task that reads pages
    may hold a whole file's candles.
    """
    carried = _VALUE_COLUMNS + (["page_id", "pos"] if keep_provenance else [])
    if latest:
        order = F.struct("received_at", "page_id", (-F.col("pos")).alias("neg_pos"))
        chosen = F.max_by(F.struct(*carried), order)
    else:
        order = F.struct("received_at", "page_id", "pos")
        chosen = F.min_by(F.struct(*carried), order)
    picked = (
        deliveries.where(F.col("open_time").isNotNull())
        .repartition(*KEY)
        .groupBy(*KEY)
        .agg(chosen.alias("c"))
    )
    out = CANDLE_COLUMNS + (["page_id", "pos"] if keep_provenance else [])
    return picked.select(*[F.col(c) if c in KEY else F.col(f"c.{c}").alias(c) for c in out])


def first_received(deliveries: DataFrame, keep_provenance: bool = True) -> DataFrame:
    """Per (symbol, open_time) the first delivery by (received_at, page_id, pos).

    Later corrections and repeats within a page are dropped, as within one fetch.
    """
    return _pick(deliveries, latest=False, keep_provenance=keep_provenance)


def latest_delivered(deliveries: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """Per (symbol, open_time) the delivery of the latest page by (received_at, page_id),
    the lowest position within that page."""
    return _pick(deliveries, latest=True, keep_provenance=keep_provenance)


def closed_candles(candles: DataFrame, as_of) -> DataFrame:
    """Stored candles opened at or before the last closed hour at ``as_of``."""
    bound = last_closed_hour_ms(to_epoch_ms(as_of))
    return candles.where(F.col("open_time") <= bound)


def in_open_time_range(candles: DataFrame, start_ms, end_ms) -> DataFrame:
    """Candles with open_time in [start_ms, end_ms], both ends included."""
    return candles.where((F.col("open_time") >= start_ms) & (F.col("open_time") <= end_ms))


def revised_candles(decoded: DataFrame) -> DataFrame:
    """Keys delivered more than once with differing prices or volume (NULL equals NULL),
    with the number of deliveries and the first and latest delivery."""
    values = F.struct("open_price", "high_price", "low_price", "close_price", "volume")
    order = F.struct("received_at", "page_id", "pos")
    carried = F.struct("page_id", "close_price", "volume")
    grouped = (
        decoded.where(F.col("open_time").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(values).alias("lo"),
            F.max(values).alias("hi"),
            F.min_by(carried, order).alias("first"),
            F.max_by(carried, order).alias("last"),
        )
    )
    return grouped.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        "symbol",
        "open_time",
        "deliveries",
        F.col("first.page_id").alias("first_page_id"),
        F.col("last.page_id").alias("last_page_id"),
        F.col("first.close_price").alias("first_close"),
        F.col("last.close_price").alias("last_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("last.volume").alias("last_volume"),
    )


def concat_pages(decoded: DataFrame) -> DataFrame:
    """Number each symbol's candle rows 1, 2, 3, ... in arrival order (received_at, page_id,
    pos), keeping every row, repeated open times included.

    ``decoded`` holds one row per (page_id, pos), as ``sources.pages.decode_pages`` gives.
    Only one row per page is ranked: a candle's number is the count of candles on earlier
    pages plus its position, so no task ever holds a whole symbol.
    """
    page_sizes = decoded.groupBy("page_id").agg(
        F.any_value("symbol").alias("symbol"),
        F.any_value("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n"),
    )
    offsets = running_offset(
        page_sizes,
        "symbol",
        ["received_at", "page_id"],
        bucket=floor_ms(to_epoch_ms("received_at"), DAY_MS),
        weight=F.col("n"),
        out_col="before",
    ).select("page_id", "before")
    return decoded.join(offsets, "page_id").select(
        "symbol",
        (F.col("before") + F.col("pos") + 1).cast("bigint").alias("arrival_no"),
        "page_id",
        "pos",
        "open_time",
    )


def time_order(candles: DataFrame) -> DataFrame:
    """Each stored candle's 1-based position in its symbol's series by open_time."""
    numbered = running_offset(
        candles.select("symbol", "open_time"),
        "symbol",
        ["open_time"],
        bucket=floor_ms("open_time", DAY_MS),
        out_col="before",
    )
    return numbered.select("symbol", "open_time", (F.col("before") + 1).alias("seq"))


def as_candle_table(df: DataFrame) -> DataFrame:
    """Project to the stored candle columns in their declared order."""
    return df.select(*CANDLE_COLUMNS)


__all__ = [
    "KEY",
    "as_candle_table",
    "closed_candles",
    "concat_pages",
    "finished_at_arrival",
    "first_received",
    "in_open_time_range",
    "latest_delivered",
    "received_by",
    "revised_candles",
    "time_order",
]
