"""All-or-nothing number conversion: a column is numeric for a symbol's whole fetch or not at all."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.functions.numbers import decimal_or_null, finite_or_null, trim_space
from candlestack.operators.candles import KEY, in_open_time_range, received_by
from candlestack.schemas import TEXT_NUMBER_COLUMNS, WIRE_COLUMNS, WIRE_INTEGER_POSITIONS
from candlestack.sources.pages import candle_arrays

_log = logging.getLogger(__name__)
_INTEGERS = ["close_time", "number_of_trades"]


def raw_deliveries(pages: DataFrame) -> DataFrame:
    """Every candle of every decodable page: integers, and the other cells as received (``X_text``)."""
    cells = [
        F.col("c")[i].try_cast("bigint").alias(name) if i in WIRE_INTEGER_POSITIONS else F.col("c")[i].alias(f"{name}_text")
        for i, name in enumerate(WIRE_COLUMNS)
    ]
    return candle_arrays(pages).select("page_id", "pos", "symbol", "received_at", *cells)


def first_cells(pages: DataFrame, start_ms, end_ms, as_of) -> DataFrame:
    """Per (symbol, open_time) of a fetch: the cells of the first delivery, as numbers and as texts,
    and for each text column whether any delivery of the candle has an unreadable one (``X_bad``)."""
    fetched = in_open_time_range(received_by(raw_deliveries(pages), as_of), start_ms, end_ms)
    trimmed = fetched.withColumns({c: trim_space(f"{c}_text") for c in TEXT_NUMBER_COLUMNS})
    decimals = trimmed.withColumns({c: decimal_or_null(c) for c in TEXT_NUMBER_COLUMNS})
    numbers = decimals.withColumns({c: finite_or_null(c) for c in TEXT_NUMBER_COLUMNS})
    kept = F.struct(*_INTEGERS, *TEXT_NUMBER_COLUMNS, *[f"{c}_text" for c in TEXT_NUMBER_COLUMNS])
    first = F.min_by(kept, F.struct("received_at", "page_id", "pos")).alias("first")
    bad = [F.bool_or(F.col(c).isNull()).alias(f"{c}_bad") for c in TEXT_NUMBER_COLUMNS]
    return numbers.groupBy(*KEY).agg(first, *bad)


def text_columns(cells: DataFrame) -> DataFrame:
    """(symbol, stays_text): the names of the columns that aren't numeric in a symbol's whole fetch."""
    bad = [F.when(F.bool_or(f"{c}_bad"), F.lit(c)) for c in TEXT_NUMBER_COLUMNS]
    return cells.groupBy("symbol").agg(F.array_compact(F.array(*bad)).alias("stays_text"))


def coerce_numeric(cells: DataFrame) -> DataFrame:
    """One row per candle of ``first_cells``: each column X holds the number, or X_text the cell as
    received if the column stays text for the symbol; the other one is null."""
    columns = []
    for c in TEXT_NUMBER_COLUMNS:
        text = F.array_contains("stays_text", c)
        columns += [F.when(~text, F.col(f"first.{c}")).alias(c), F.when(text, F.col(f"first.{c}_text")).alias(f"{c}_text")]
    return cells.join(text_columns(cells), "symbol").select(*KEY, *[f"first.{c}" for c in _INTEGERS], *columns)


def warn_text_columns(cells: DataFrame) -> None:
    """Log a warning for each symbol with columns that stay text."""
    for row in text_columns(cells).where(F.size("stays_text") > 0).orderBy("symbol").toLocalIterator():
        _log.warning("%s: not numeric, kept as text: %s", row["symbol"], ", ".join(row["stays_text"]))
