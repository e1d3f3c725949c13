"""Strict conversion of numeric texts as exchanges send them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# ASCII white space, as Java's \\s matches it.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(text) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feeds)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def decimal_or_null(trimmed) -> Column:
    """DOUBLE of an already trimmed text that is a decimal number, else NULL."""
    trimmed = _col(trimmed)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def finite_or_null(value) -> Column:
    """The value unless it is infinite (a decimal text that overflows a double)."""
    value = _col(value)
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_decimal(text) -> Column:
    """Text to DOUBLE, or NULL unless it is a finite decimal number after trimming.

    Empty texts, ``NaN``, ``n/a``, ``-``, ``null``, thousands separators and values that
    overflow a double all become NULL.
    """
    return finite_or_null(decimal_or_null(trim_space(text)))


def is_decimal(text) -> Column:
    """True where ``parse_decimal`` gives a number."""
    return parse_decimal(text).isNotNull()
