"""Parsers for numbers, money and dates in string columns. Malformed values return null instead of failing the job."""

import math
import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    substring,
    when,
)

from buyerlens.functions.text import strip

MONEY_TYPE = "decimal(18,2)"

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Fast path for the common case, which needs no further validation.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,15}(?:\.\d{1,2})?\z"
_MONTH_FIRST_DATE_PATTERN = r"\A(\d{1,2})([/-])(\d{1,2})\2(\d{4})\z"
_YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"

# A date format is a template whose {placeholders} are keys of _DATE_PART_PATTERNS.
DEFAULT_DATE_FORMATS = (
    "{year}-{month}-{day}",
    "{month}/{day}/{year}",
    "{month}-{day}-{year}",
)
EXTENDED_DATE_FORMATS = (
    *DEFAULT_DATE_FORMATS,
    "{day}/{month}/{year}",
    "{day}-{month}-{year}",
    "{year}/{month}/{day}",
    "{year}{mm}{dd}",
    "{month_name} {day}, {year}",
    "{day} {month_name} {year}",
    "{year}-{month}-{day}{time}",
)
# Only English month names are supported.
_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_DATE_PART_PATTERNS = {
    "year": r"(?<year>(?!0000)\d{4})",
    "month": r"(?<month>\d{1,2})",
    "day": r"(?<day>\d{1,2})",
    "mm": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
    "month_name": f"(?<month>(?i:{'|'.join(_MONTHS + _SHORT_MONTHS)}))",
    "time": r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. A plain cast would also accept ``14d``, ``0x1p3`` and ``inf``."""
    stripped = strip(text)
    number = when(stripped.rlike(_NUMBER_PATTERN), stripped.try_cast("double"))
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        F.abs(number) < math.inf, number
    )


def parse_money(text: Column) -> Column:
    """Parse an amount such as ``$312,450.75`` or ``3.125E+05``, rounded to cents. Magnitudes >= 10^16 return null."""
    without_symbols = replace(replace(text, lit("$")), lit(","))
    text = strip(without_symbols)
    # Rescaling a decimal with an exponent like e-999999999 exhausts memory, so check the magnitude as a double first.
    magnitude = F.abs(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))
    return (
        when(
            without_symbols.rlike(_PLAIN_NUMBER_PATTERN),
            without_symbols.try_cast(MONEY_TYPE),
        )
        .when(magnitude < 1e-3, lit(0).cast(MONEY_TYPE))
        .when(magnitude < 1e17, text.try_cast(MONEY_TYPE))
    )


def date_format_to_regex(date_format: str) -> str:
    """Convert a date format to a regular expression. The format must contain exactly one year, month and day."""
    tokens = [(literal, part) for literal, part, _, _ in Formatter().parse(date_format)]
    if unknown_parts := [
        part
        for _, part in tokens
        if part is not None and part not in _DATE_PART_PATTERNS
    ]:
        raise ValueError(
            f"The date form {date_format} has the unknown part {{{unknown_parts[0]}}}"
        )
    pattern = "".join(
        re.escape(literal) + _DATE_PART_PATTERNS.get(part, "")
        for literal, part in tokens
    )
    if any(pattern.count(f"(?<{part}>") != 1 for part in ("year", "month", "day")):
        raise ValueError(
            f"The date form {date_format} must hold one year, one month and one day"
        )
    return rf"\A{pattern}\z"


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    pattern = date_format_to_regex(date_format)
    if "{month_name}" in date_format:
        year, month, day = (
            regexp_replace(text, pattern, part)
            for part in ("${year}", "${month}", "${day}")
        )
        month = array_position(lit(_SHORT_MONTHS), lower(substring(month, 1, 3)))
        year_first = concat_ws("-", year, month.cast("string"), day)
    else:
        year_first = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(text.rlike(pattern), year_first.try_cast("date"))


def match_date_format(text: Column, forms: Sequence[str]) -> Column:
    """Return ``parsed_date`` and the 1-based ``form_no`` for the first format that fully matches a valid date."""
    dates = (
        _parse_date_with_format(strip(text), date_format).alias("parsed_date")
        for date_format in forms
    )
    matches = (
        when(date.isNotNull(), struct(date, lit(index).alias("form_no")))
        for index, date in enumerate(dates, 1)
    )
    return coalesce(*matches)


def parse_date(text: Column, forms: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse a date using the first matching format, as in ``match_date_format``.

    The default formats accept ``1984-03-09``, ``3/9/1984`` and ``03-09-1984``.
    """
    if tuple(forms) != DEFAULT_DATE_FORMATS:
        return coalesce(
            *(
                _parse_date_with_format(strip(text), date_format)
                for date_format in forms
            )
        )
    # The default formats are mutually exclusive, so one replacement handles them all and keeps generated code small.
    year_first = regexp_replace(strip(text), _MONTH_FIRST_DATE_PATTERN, "$4-$1-$3")
    validated = when(text.rlike(_YEAR_FIRST_DATE_PATTERN), text).when(
        year_first.rlike(_YEAR_FIRST_DATE_PATTERN), year_first
    )
    return validated.try_cast("date")
