"""Rounding and formatting of numbers for display. All rounding is half-to-even."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, replace, rint


def round_like_numpy(value: Column, decimals: int) -> Column:
    """Round as NumPy does, by scaling the double: 6.25 gives 6.2, whereas Spark's ``round`` gives 6.3."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return part / total * 100


def format_count(value: Column) -> Column:
    """Format as an integer with thousands separators, e.g. ``12,345``."""
    return format_number(value, 0)


def format_decimal(value: Column, decimals: int) -> Column:
    """Format with a fixed number of decimal places and no thousands separators, e.g. ``1234.50``."""
    return replace(format_number(value, decimals), lit(","))


def format_percent(value: Column) -> Column:
    """Format as a percentage with one decimal place, e.g. ``50.0%``."""
    return concat(format_decimal(value, 1), lit("%"))


def format_dollars(value: Column) -> Column:
    """Format as whole dollars with thousands separators, e.g. ``$1,234,568``."""
    return concat(lit("$"), format_count(value))
