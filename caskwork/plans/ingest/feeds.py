"""Summaries and inventories across all source feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, trunc

from caskwork.functions.dates import sale_day
from caskwork.functions.measures import total_dollars, total_liters
from caskwork.operators.records import repair_records
from caskwork.plans.ingest.bulk import unpack_sales
from caskwork.plans.ingest.exports import records_to_lines
from caskwork.plans.sales.lines import (
    FIELD_COUNT,
    sale_measure_columns,
    parse_well_formed_sales,
)
from caskwork.schemas import SALES_FIELDS
from caskwork.sources.archives import expand_archives
from caskwork.storage.table_set import TableSet


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, keeping duplicates, with each one's name in a leading ``label_col`` column."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def union_feeds(
    portal: DataFrame,
    csv_lines: DataFrame,
    wrapped_lines: DataFrame,
    downloads: DataFrame,
) -> DataFrame:
    """Union the usable rows of the four sales feeds into a ``feed`` column and 24 string fields."""
    feeds = {
        "portal": portal.selectExpr(
            *(f"CAST({name} AS string) AS {name}" for name in SALES_FIELDS)
        ),
        "csv": parse_well_formed_sales(csv_lines),
        "repaired": parse_well_formed_sales(
            records_to_lines(repair_records(wrapped_lines, FIELD_COUNT)), header=False
        ),
        "archive": unpack_sales(downloads).filter("table = 'sales'"),
    }
    return union_with_label(
        {name: df.select(*SALES_FIELDS) for name, df in feeds.items()}, "feed"
    )


def run_feed_union(unioned_feeds: DataFrame, destination: str) -> DataFrame:
    """Write the unioned feeds to the ``sales`` table and return monthly totals per feed."""
    tables = TableSet(unioned_feeds.sparkSession, destination)
    tables.overwrite("sales", unioned_feeds)
    tables.publish()
    month = trunc(sale_day(col("sale_date")), "month").alias("sale_month")
    measures = sale_measure_columns()
    return (
        tables.read("sales")
        .groupBy("feed", month)
        .agg(
            count("*").alias("line_count"),
            total_dollars(measures["price"]).alias("dollars"),
            total_liters(measures["liters"]).alias("liters"),
        )
    )


def compute_text_file_sizes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count lines, blank lines and UTF-8 bytes per ``source`` and ``path``, assuming one-byte line endings."""
    line_lengths = {
        name: lines.select("path", octet_length("line").alias("bytes"))
        for name, lines in sources.items()
    }
    return (
        union_with_label(line_lengths, "source")
        .groupBy("source", "path")
        .agg(
            count("*").alias("line_count"),
            count_if(col("bytes") == 0).alias("blank_lines"),
            (F.sum("bytes") + count("*")).alias("size_bytes"),
            F.max("bytes").cast("bigint").alias("longest_line_bytes"),
        )
    )


def run_archive_expansion(
    sources: Mapping[str, DataFrame], destination: str
) -> DataFrame:
    """Extract every ``.zip`` download into the ``entries`` table, and list corrupt archives in ``damaged``.

    Returns the archive members' metadata, without their content.
    """
    projected = {
        name: df.select(df.colRegex("`path|content|address`"))
        for name, df in sources.items()
    }
    downloads = union_with_label(projected, "source")
    tables = TableSet(downloads.sparkSession, destination)
    tables.overwrite(
        "entries", expand_archives(downloads.filter(col("path").endswith(".zip")))
    )
    tables.overwrite(
        "damaged", tables.read("entries").filter("damaged").select("source", "path")
    )
    tables.publish()
    return (
        tables.read("entries")
        .filter("sha256 IS NOT NULL")
        .drop("damaged", "offset", "content")
    )
