"""Date parsing expressions. All times are UTC, regardless of the session time zone.

Invalid calendar dates and values with leading or trailing characters parse to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    replace,
    substring,
    substring_index,
    unix_date,
    unix_millis,
    when,
)

US_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d\d\d\d\z"
ISO_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
ISO_TIME_PATTERN = r"T(?:00:00:00\.000|(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d\d\d)?)"
MILLIS_PER_DAY = 86_400_000


def parse_us_date(text: Column) -> Column:
    """Parse a date in ``M/d/yyyy`` format."""
    return _us_date_to_iso(text).try_cast("date")


def sale_day(text: Column) -> Column:
    """Parse a date in ``M/d/yyyy``, ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss[.SSS]`` format."""
    is_iso = text.rlike(rf"\A{ISO_DATE_PATTERN}(?:{ISO_TIME_PATTERN})?\z")
    return when(is_iso, text).otherwise(_us_date_to_iso(text)).try_cast("date")


def parse_sale_timestamp(text: Column) -> Column:
    """Parse a timestamp in any format accepted by ``sale_day``. The time defaults to midnight."""
    iso_date = when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text).otherwise(
        _us_date_to_iso(text)
    )
    iso_timestamp = when(
        text.rlike(rf"\A{ISO_DATE_PATTERN}{ISO_TIME_PATTERN}\z"), concat(text, lit("Z"))
    )
    return iso_timestamp.otherwise(concat(iso_date, lit("T00:00:00Z"))).try_cast(
        "timestamp"
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_millis(timestamp) / MILLIS_PER_DAY).cast("int")
    )


def date_to_epoch_millis(date: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return unix_date(date).cast("bigint") * MILLIS_PER_DAY


def _us_date_to_iso(text: Column) -> Column:
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return when(
        text.rlike(US_DATE_PATTERN),
        concat_ws("-", substring(text, -4, 4), month_and_day),
    )
