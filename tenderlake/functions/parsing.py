"""Parsers for dates, numbers and product codes in staged string columns.

Each parser validates the format before casting, because Spark's casts are too permissive ('2025'
as a date, '12d' as a number). Malformed values become null and never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    rlike,
    substring,
    trim,
    when,
)

_YEAR_FIRST = r"^(?!0000)\d{4}([-/])\d{1,2}\1\d{1,2} *\z"
_DAY_FIRST = r"^ *(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) *\z"
_NUMBER_CHARACTERS = r"^[-+.0-9eE ]++\z"
_UP_TO_16_SIGNIFICANT_DIGITS = r"^ *+0*\d{1,16} *+\z"
_STARTS_WITH_16_DIGITS = r"^ *+\d{16}"
_EXACTLY_16_DIGITS = r"^ *+\d{16} *+\z"
_INFINITY = float("inf")


def parse_year_first_date(column: Column | str) -> Column:
    """Parse yyyy-M-d or yyyy/M/d from the first ten characters, ignoring any time after them."""
    date_prefix = substring(trim(column), 1, 10)
    return when(
        date_prefix.rlike(_YEAR_FIRST), replace(date_prefix, lit("/"), lit("-"))
    ).try_cast("date")


def parse_day_first_date(column: Column | str) -> Column:
    """Parse a d/M/yyyy date with no trailing text."""
    reordered = regexp_replace(column, _DAY_FIRST, "$3-$2-$1")
    return when(rlike(column, lit(_DAY_FIRST)), reordered).try_cast("date")


def read_date(column: Column | str) -> Column:
    """Parse a date in any known source format. Add a parser here to support a new format."""
    return coalesce(parse_year_first_date(column), parse_day_first_date(column))


def read_number(column: Column | str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    column = col(column) if isinstance(column, str) else column
    number = when(column.rlike(_NUMBER_CHARACTERS), column).try_cast("double")
    return when((number > -_INFINITY) & (number < _INFINITY), number)


def parse_catalogue_code(column: Column | str) -> Column:
    """Parse the first 16 digits of a product code as its numeric catalogue key."""
    digits = substring(trim(column), 1, 16)
    return when(rlike(column, lit(_STARTS_WITH_16_DIGITS)), digits).cast("bigint")


def product_key(column: Column | str) -> Column:
    """Parse a line's full product code as a foreign key of at most 16 significant digits."""
    return when(rlike(column, lit(_UP_TO_16_SIGNIFICANT_DIGITS)), trim(column)).cast(
        "bigint"
    )


def parse_catalogue_segment(column: Column | str) -> Column:
    """Extract the segment from a code of exactly 16 digits (catalogue key equals product key)."""
    digits = substring(trim(column), 1, 2)
    return when(rlike(column, lit(_EXACTLY_16_DIGITS)), digits).cast("int")
