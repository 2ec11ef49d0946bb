"""Tolerant parsing of raw text columns.

Spark runs with ANSI mode on, so a plain ``cast`` of dirty text raises an
error. Every helper here returns NULL for text that does not have the
expected shape, and stays a JVM expression (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "\z" is the very end of the text; "$" would also accept a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
RETAIL_TIME_FORMAT = "MM/dd/yy HH:mm"

# ", City, ST 12345" at the end of a purchase address: city and state groups.
ADDRESS_TAIL_PATTERN = r",\s([^,]+),\s([A-Z]{2}) \d{5}$"

# Month/day/two-digit-year hour:minute, month, day and hour possibly unpadded.
LOOSE_RETAIL_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"

# Spanish month names, January to December.
SPANISH_MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove outer space characters only; tabs and other white space stay."""
    return F.trim(_col(c))


def int_or_null(c, allow_outer_spaces: bool = False) -> Column:
    """Integer text (optional sign, digits) to ``int``; anything else, or overflow, is NULL."""
    text = trim_spaces(c) if allow_outer_spaces else _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def bigint_or_null(c) -> Column:
    """Integer text to ``bigint``; anything else, or overflow, is NULL."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def decimal_text_to_double(c, allow_outer_spaces: bool = False) -> Column:
    """Plain decimal text (``700``, ``11.95``) to ``double``; ``$11.95``, ``7,5``, ``n/a`` are NULL."""
    text = trim_spaces(c) if allow_outer_spaces else _col(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_retail_time(c, fmt: str = RETAIL_TIME_FORMAT) -> Column:
    """Strict ``MM/dd/yy HH:mm``: padded fields required, ``yy`` read as ``20yy``; else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_loose_retail_time(c, pivot_year: int = 69) -> Column:
    """``M/d/yy H:mm`` with unpadded month, day and hour allowed.

    Two-digit years from ``pivot_year`` to 99 are 19yy, the others 20yy.
    Impossible dates (February 30th, hour 24) are NULL. One regular
    expression checks the shape (at most two digits per field); the date
    formatter then parses, so no field is extracted by hand.
    """
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit("M/d/yy H:mm"))
    pivoted = F.when(
        F.year(parsed) >= 2000 + pivot_year, parsed - F.make_ym_interval(F.lit(100), F.lit(0))
    ).otherwise(parsed)
    return F.when(text.rlike(LOOSE_RETAIL_TIME), pivoted)


def address_city_state_regex(c) -> tuple[Column, Column]:
    """City and state from the trailing ``, City, ST 12345``; both ``''`` when absent."""
    text = _col(c)
    return (
        F.regexp_extract(text, ADDRESS_TAIL_PATTERN, 1),
        F.regexp_extract(text, ADDRESS_TAIL_PATTERN, 2),
    )


def address_city_state_split(c) -> tuple[Column, Column]:
    """City = second comma field trimmed; state = first word of the trimmed third field.

    Either is NULL when its field does not exist; an extra comma in the street
    shifts the fields.
    """
    fields = F.split(_col(c), ",", -1)
    city = F.trim(F.get(fields, 1))
    state = F.get(F.split(F.trim(F.get(fields, 2)), " ", -1), 0)
    return city, state


def spanish_month_name(month: Column) -> Column:
    """Spanish month name of a month number 1-12; NULL otherwise."""
    names = F.array(*[F.lit(n) for n in SPANISH_MONTHS])
    return F.when(month.between(1, 12), F.element_at(names, month))


def is_missing_text(c, markers=("", "NA", "null")) -> Column:
    """NULL, or one of the texts that spreadsheet exports use for a missing value."""
    text = _col(c)
    return text.isNull() | text.isin(*markers)
