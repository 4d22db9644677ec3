"""Helper expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    trim,
    upper,
)


def normalize_name(name: Column | str) -> Column:
    """Trim and uppercase a city, county or category name for case-insensitive matching."""
    return upper(trim(name))


def remove_quotes(text: Column | str) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def words(text: Column | str) -> Column:
    """Split the text into distinct, uppercase alphanumeric tokens."""
    return array_distinct(regexp_extract_all(upper(text), lit(r"[\p{L}\p{N}]+"), 0))
