"""Load sales by inclusive date range."""

import datetime
import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    lit,
    trunc,
    zeroifnull,
)

from caskwork.errors import ReconciliationError
from caskwork.functions.dates import ISO_DATE_PATTERN, sale_day, to_utc_date
from caskwork.functions.measures import percent, total_liters
from caskwork.functions.numbers import parse_liters
from caskwork.operators.parsing import evaluate_once
from caskwork.plans.ingest.sales_table import SALES_TABLE, conform_to_sales_schema
from caskwork.schemas import SALES_FIELDS
from caskwork.sources.ranges import RangeSource, build_day_slices
from caskwork.storage import days
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet

MAX_YEAR_PREDICATES = 32


def parse_range(start: str, end: str) -> tuple[datetime.date, datetime.date]:
    """Parse two ``yyyy-MM-dd`` dates and validate that ``start`` is not after ``end``."""
    if not all(re.fullmatch(ISO_DATE_PATTERN, date_str) for date_str in (start, end)):
        raise ValueError(
            f"days must be written as yyyy-MM-dd, not {start!r} and {end!r}"
        )
    start_date = datetime.date.fromisoformat(start)
    end_date = datetime.date.fromisoformat(end)
    if start_date > end_date:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return start_date, end_date


def filter_sales_by_range(source: DataFrame, start: str, end: str) -> DataFrame:
    """Return the sales within the date range, regardless of time of day, with a ``sale_day`` column.

    If the source has a date-typed ``sale_day`` column or partition, it is used for pruning. Otherwise a
    conservative string predicate is pushed down to the scan, and only the matching rows are parsed.
    """
    start_date, end_date = parse_range(start, end)
    if ("sale_day", "date") not in source.dtypes:
        raw_date = col("sale_date")
        years = range(start_date.year, end_date.year + 1)
        if len(years) <= MAX_YEAR_PREDICATES:
            in_iso_range = raw_date.between(start, f"{end}T24")
            source = source.filter(
                reduce(
                    operator.or_,
                    (raw_date.endswith(f"/{year:04d}") for year in years),
                    in_iso_range,
                )
            )
        source = evaluate_once(source.drop("sale_day"), sale_day=sale_day(raw_date))
    return source.filter(col("sale_day").between(start_date, end_date))


def load_range(
    source: DataFrame,
    start: str,
    end: str,
    destination: str,
    load_no: int | None = None,
) -> DataFrame:
    """Overwrite a date range in the shared ``sales`` table with the source's rows, and return the table.

    Every day in the range is replaced, whichever importer wrote it, and days with no source rows end up empty,
    so overlapping or repeated loads never double-count. Other days and undated rows are preserved. Nothing is
    published unless the written row count matches the source row count.
    """
    range_sales = filter_sales_by_range(source, start, end).select(
        *SALES_FIELDS, "sale_day", lit(load_no).alias("load_no")
    )
    daily_counts = days.count_rows_per_day(range_sales)

    tables = TableSet(source.sparkSession, destination)
    if SALES_TABLE in tables:
        days.delete_days(tables, SALES_TABLE, *parse_range(start, end))
    days.append_days(
        tables, SALES_TABLE, conform_to_sales_schema(range_sales, "range"), daily_counts
    )
    written_count = tables.read_last_write(SALES_TABLE).count()
    source_count = sum(daily_counts.values())
    if written_count != source_count:
        raise ReconciliationError(
            f"{start} to {end}: landed {written_count} of {source_count} rows"
        )
    tables.notes["ranges"] = _merge_ranges(
        [*tables.notes.get("ranges", []), [start, end]]
    )
    tables.compact()
    tables.publish()
    return tables.read(SALES_TABLE)


def is_range_loaded(day: Column, tables: TableSet) -> Column:
    """Return a boolean column that is true if a range load has overwritten ``day`` in the destination."""
    predicates = (
        day.between(*parse_range(*loaded_range))
        for loaded_range in tables.notes.get("ranges", [])
    )
    return array_contains(array(lit(False), *predicates), True)


def compute_delivery_lag(sales: DataFrame) -> DataFrame:
    """Compute the percentage of lines delivered within 7, 30 and 90 days, and the maximum lag, per sale month.

    This shows how far back a range must be reloaded to pick up late-arriving lines.
    """
    dated_sales = evaluate_once(sales, sale_day=sale_day(col("sale_date"))).filter(
        "sale_day IS NOT NULL"
    )
    lag = datediff(to_utc_date("loaded_at"), "sale_day")
    return dated_sales.groupBy(trunc("sale_day", "month").alias("sale_month")).agg(
        count("*").alias("line_count"),
        *(
            percent(count_if(lag <= max_days), count("*")).alias(
                f"within_{max_days}d_pct"
            )
            for max_days in (7, 30, 90)
        ),
        F.max(lag).alias("longest_lag_days"),
    )


def extract_range(
    spark: SparkSession,
    source: RangeSource,
    start: str,
    end: str,
    slice_days: int,
    destination: str,
) -> TableSet:
    """Backfill a date range from an endpoint into the ``extract`` table, in non-overlapping slices.

    The ``slices`` table records each slice's source row count, and the rows and litres received.
    Nothing is published unless the source and received row counts match for every slice.
    """
    source_counts = materialize(
        source.count(build_day_slices(spark, *parse_range(start, end), slice_days)),
        "slices",
    )
    tables = TableSet(spark, destination)
    tables.overwrite("extract", source.fetch(source_counts, SALES_FIELDS))

    agg_exprs = [
        count("*").alias("rows"),
        total_liters(parse_liters(col("volume_sold_liters"))).alias("liters"),
    ]
    extracted_totals = tables.read("extract").groupBy("slice_start").agg(*agg_exprs)
    reconciliation = source_counts.join(extracted_totals, "slice_start", "left").select(
        *source_counts.columns,
        zeroifnull("rows").alias("extracted_count"),
        zeroifnull("liters").alias("liters"),
    )
    tables.overwrite("slices", reconciliation)
    if (
        mismatch := tables.read("slices")
        .filter("extracted_count != source_count")
        .first()
    ):
        raise ReconciliationError(
            f"{mismatch.slice_start} to {mismatch.slice_end}: "
            f"received {mismatch.extracted_count} rows, but the source counted {mismatch.source_count}"
        )
    tables.publish()
    return tables


def _merge_ranges(ranges: list[list[str]]) -> list[list[str]]:
    """Merge overlapping and adjacent date ranges."""
    merged = []
    for start, end in sorted(ranges):
        if (
            merged
            and (
                datetime.date.fromisoformat(start)
                - datetime.date.fromisoformat(merged[-1][1])
            ).days
            <= 1
        ):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
