"""Numeric parsing expressions. Invalid input returns null instead of raising.

A valid number has an optional sign, ASCII digits with an optional decimal point, and an optional exponent.
Surrounding spaces are allowed, and the absolute value must be below 10^12. Spark's casts alone would also
accept ``NaN``, ``1d`` or a leading tab.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
MAX_ABS_VALUE = 1e12


def parse_number(text: Column) -> Column:
    """Parse a number as an unrounded double."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < MAX_ABS_VALUE), value)


def parse_money(text: Column) -> Column:
    """Remove all ``$`` signs and parse the amount as an unrounded double."""
    return parse_number(replace(text, lit("$")))


def parse_dollars(text: Column) -> Column:
    """Remove all ``$`` signs and parse the amount as a decimal, rounded half away from zero to cents."""
    return _parse_decimal(replace(text, lit("$")), "decimal(18,2)")


def parse_liters(text: Column) -> Column:
    """Parse a volume, rounded half away from zero to three decimal places."""
    return _parse_decimal(text, "decimal(18,3)")


def whole_number(text: Column) -> Column:
    """Parse an integer, truncating toward zero (``200.0`` becomes 200). Return null on 32-bit overflow."""
    # Casting directly to int would convert through a double and round up a long run of nines.
    return _parse_decimal(text, "decimal(38,26)").cast("bigint").try_cast("int")


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # Replace tiny values with zero first: exact rounding of a value like 1e-999999999 would take minutes.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-30, "0").when(magnitude < MAX_ABS_VALUE, text)
    return when(text.rlike(NUMBER_PATTERN), bounded_text).try_cast(decimal_type)
