"""Date-partitioned tables that support overwriting individual days.

Rows have a nullable ``sale_day`` and are partitioned by ``period``. A day with at least one block of rows gets
its own partition. Smaller days share a monthly partition, so sparse data does not produce thousands of small
files. Overwriting a day rewrites only the days that share its partition, and any of those that have since grown
large enough move to their own partitions.
"""

import datetime
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, left, lit, when

from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.sizing import get_rows_per_block
from caskwork.storage.merge import balanced
from caskwork.storage.table_set import TableSet

DAY, PERIOD = "sale_day", "period"


def count_rows_per_day(rows: DataFrame) -> dict[datetime.date | None, int]:
    """Return the row count for each day. The collected result is bounded by the number of distinct dates."""
    return dict(rows.groupBy(DAY).count().collect())


def append_days(
    tables: TableSet,
    name: str,
    rows: DataFrame,
    sizes: Mapping[datetime.date | None, int],
    emptied: Iterable[str] = (),
) -> None:
    """Append rows to a table, replacing any ``emptied`` partitions. ``sizes`` comes from ``count_rows_per_day``."""
    min_rows = get_rows_per_block(rows)
    large_days = {str(day) for day, size in sizes.items() if day and size >= min_rows}
    period_sizes = Counter()
    for day, size in sizes.items():
        period_sizes[
            str(day) if str(day) in large_days else str(day)[:7] if day else "undated"
        ] += size

    day_str = col(DAY).cast("string")
    period = when(day_str.isin(large_days), day_str).otherwise(left(day_str, lit(7)))
    with_period_df = rows.withColumn(PERIOD, coalesce(period, lit("undated")))
    tables.replace_partitions(
        name, balanced(with_period_df, PERIOD, period_sizes), PERIOD, emptied
    )


def delete_days(
    tables: TableSet, name: str, first: datetime.date, last: datetime.date
) -> None:
    """Delete all rows in an inclusive date range from a table."""
    days = [
        first + datetime.timedelta(offset) for offset in range((last - first).days + 1)
    ]
    periods = {str(day) for day in days} | {str(day)[:7] for day in days}
    retained_df = tables.read(name, {str(first)[:7], str(last)[:7]}).filter(
        ~col(DAY).between(first, last)
    )
    append_days(
        tables, name, retained_df, count_rows_per_day(retained_df), emptied=periods
    )


def remove_rows(
    tables: TableSet, name: str, keys_df: DataFrame, periods: Sequence[str]
) -> None:
    """Delete rows matching the materialized keys in ``keys_df`` from the given partitions."""
    if periods:
        retained_df = tables.read(name, periods).join(
            broadcast_if_small(keys_df), keys_df.columns, "left_anti"
        )
        tables.replace_partitions(
            name, retained_df.select(*tables.read(name, ()).columns), PERIOD, periods
        )
