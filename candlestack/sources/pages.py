"""Decoding of landed API pages into typed candles.

A landed page is one HTTP response: ``body`` holds a JSON array of positional 12-element
candle arrays. Pages decode on the executors that read them (no shuffle); copies of a page
(the same ``page_id`` landed twice) are removed only where a result counts rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.functions.numbers import decimal_or_null, finite_or_null, trim_space
from candlestack.schemas import TEXT_NUMBER_COLUMNS, WIRE_COLUMNS, WIRE_INTEGER_POSITIONS

CANDLE_ARRAY = "array<array<string>>"
CANDLE_WIDTH = 12
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

DELIVERY_COLUMNS = ["page_id", "pos", "symbol", "received_at"] + WIRE_COLUMNS


def _well_shaped(candles: Column) -> Column:
    return candles.isNotNull() & F.forall(
        candles, lambda c: c.isNotNull() & (F.size(c) == CANDLE_WIDTH)
    )


def with_decode_status(pages: DataFrame) -> DataFrame:
    """Add ``candles`` (the parsed array, NULL unless the page decodes) and ``reason``.

    ``reason`` is NULL for a decodable page, else the first of: ``http_status`` (status NULL
    or not 200), ``no_body``, ``bad_json`` (not valid JSON, e.g. cut short) and ``bad_shape``
    (valid JSON, but not an array of 12-element arrays). ``[]`` decodes to no candles.

    The body is parsed once into its own column; later steps only refer to that column, so
    the optimizer does not copy the parse into every condition that uses it.
    """
    status_ok = F.col("http_status").isNotNull() & (F.col("http_status") == 200)
    framed = F.concat(F.lit('{"a":'), F.col("body"), F.lit(',"z":1}'))
    read = F.when(status_ok & F.col("body").isNotNull(), F.from_json(framed, f"a {CANDLE_ARRAY}, z int", STRICT_JSON))
    parsed = pages.withColumn("_framed", read).withColumn("_parsed", F.col("_framed.a"))
    # Reaching the field after the body shows that nothing follows the body's one value, unless the
    # body adds fields of its own. That takes a colon, which arrays of numbers hardly ever hold.
    alone = ~F.contains("body", F.lit(":")) | F.coalesce(F.size(F.json_object_keys(framed)) == 2, F.lit(False))
    whole = F.coalesce(F.col("_framed.z") == 1, F.lit(False)) & alone
    reason = (
        F.when(~status_ok, F.lit("http_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~whole | (F.col("_parsed").isNull() & F.expr("try_parse_json(body)").isNull()), F.lit("bad_json"))
        .when(~_well_shaped(F.col("_parsed")), F.lit("bad_shape"))
    )
    with_reason = parsed.withColumn("reason", reason)
    return with_reason.withColumn("candles", F.when(F.col("reason").isNull(), F.col("_parsed"))).drop("_parsed", "_framed")


def _typed_candles(exploded: DataFrame, keep: list[str]) -> DataFrame:
    """Type the positional elements of ``c``: integers by cast, texts by the strict rule.

    Staged projections keep each cell trimmed and cast once.
    """
    texts = exploded.select(
        *keep,
        *[
            (F.col("c")[i].try_cast("bigint") if i in WIRE_INTEGER_POSITIONS else trim_space(F.col("c")[i])).alias(name)
            for i, name in enumerate(WIRE_COLUMNS)
        ],
    )
    numbers = texts.select(
        *keep,
        *[F.col(n) if n not in TEXT_NUMBER_COLUMNS else decimal_or_null(F.col(n)).alias(n) for n in WIRE_COLUMNS],
    )
    return numbers.select(
        *keep, *[F.col(n) if n not in TEXT_NUMBER_COLUMNS else finite_or_null(F.col(n)).alias(n) for n in WIRE_COLUMNS]
    )


def _exploded(status: DataFrame) -> DataFrame:
    exploded = status.select("page_id", "symbol", "received_at", F.posexplode_outer("candles").alias("pos", "c"))
    return exploded.where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def candle_arrays(pages: DataFrame) -> DataFrame:
    """The candle arrays of all decodable pages as received: page_id, symbol, received_at, pos, c."""
    return _exploded(with_decode_status(pages))


def deliveries_from_status(status: DataFrame) -> DataFrame:
    """``decode_deliveries`` for pages that already went through ``with_decode_status``."""
    return _typed_candles(_exploded(status), ["page_id", "pos", "symbol", "received_at"])


def decode_deliveries(pages: DataFrame) -> DataFrame:
    """Every candle of every decodable landed row, copies of a page included.

    Use this where the consumer is a per-key choice (first or latest delivery) that identical
    copies cannot change; it saves the shuffle that removing copies costs. Pages that do not
    decode carry a NULL array. The outer explode and the filter on its output keep the
    optimizer from inferring a filter on the array below the explode, which would evaluate
    the parse again for every page.
    """
    return deliveries_from_status(with_decode_status(pages))


def decode_pages(pages: DataFrame) -> DataFrame:
    """One typed row per (page_id, pos) of the decodable pages.

    Texts that are not finite decimal numbers become NULL; duplicate open times and
    unfinished candles are kept. Copies of a page are identical in every column, so they
    collapse in a hash aggregate on the whole row, map-side before the shuffle.
    """
    return decode_deliveries(pages).select(*DELIVERY_COLUMNS).distinct()


def quarantine_pages(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """One row per distinct page that cannot be decoded, with the reason, to keep aside and retry.

    ``parsed`` says that ``pages`` already carries ``with_decode_status`` columns.
    """
    status = pages if parsed else with_decode_status(pages)
    bad = status.where(F.col("reason").isNotNull())
    return bad.groupBy("page_id").agg(
        F.any_value("symbol").alias("symbol"),
        F.any_value("received_at").alias("received_at"),
        F.any_value("http_status").alias("http_status"),
        F.any_value("reason").alias("reason"),
    )


def bad_cell_report(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """Per numeric text column: candle cells, cells that are not numbers, and whether the
    all-or-nothing conversion would keep that column as text.

    Cells are counted per page, where only whether each one is missing is exchanged, so that no
    task counts all pages of a large file. A page landed k times contributes k identical copies of
    each of its n rows (positions 0 to n-1), so dividing by k = rows / n counts each page once.
    """
    status = pages if parsed else with_decode_status(pages)
    missing = [F.col(c).isNull().alias(c) for c in TEXT_NUMBER_COLUMNS]
    cells = deliveries_from_status(status).select("page_id", "pos", *missing)
    per_page = cells.repartition("page_id").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.max("pos") + 1).cast("bigint").alias("_n"),
        *[F.count_if(F.col(c)).alias(c) for c in TEXT_NUMBER_COLUMNS],
    )
    once = per_page.select(
        F.col("_n").alias("cells"),
        *[(F.col(c) * F.col("_n") / F.col("_rows")).cast("bigint").alias(c) for c in TEXT_NUMBER_COLUMNS],
    )
    totals = once.agg(F.sum("cells").alias("cells"), *[F.sum(c).alias(c) for c in TEXT_NUMBER_COLUMNS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in TEXT_NUMBER_COLUMNS)
    report = totals.selectExpr(
        "cells", f"stack({len(TEXT_NUMBER_COLUMNS)}, {stacked}) AS (column_name, bad_cells)"
    )
    return report.select(
        "column_name",
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce(F.col("bad_cells"), F.lit(0)).cast("bigint").alias("bad_cells"),
        (F.coalesce(F.col("bad_cells"), F.lit(0)) > 0).alias("all_or_nothing"),
    )
