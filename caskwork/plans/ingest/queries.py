"""Ingestion jobs that run against a data directory. Each starts from an empty scratch destination."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from caskwork.functions.dates import to_utc_date
from caskwork.functions.measures import total_dollars, total_liters
from caskwork.plans.ingest import (
    bulk,
    corrections,
    date_ranges,
    exports,
    feeds,
    history,
)
from caskwork.plans.ingest.sales_table import read_imported_sales
from caskwork.plans.sales.lines import sale_measure_columns
from caskwork.sources.tables import read_table, read_tables, read_table_for_parsing
from caskwork.storage.merge import get_partition_values
from caskwork.storage.scratch import scratch_path


def bulk_archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bulk downloads, load them into a sales table, and return its main columns."""
    tables = bulk.import_downloads(
        read_table(spark, data_dir, "sales_archives"), scratch_path(spark, "sales")
    )
    attribute_cols = [
        "invoice_item_number",
        "purchase_date",
        "store_name",
        "city",
        "category_name",
    ]
    typed_sales = tables.read("sales").withColumns(sale_measure_columns())
    return typed_sales.select(
        "path", "member", "line_no", *attribute_cols, "price", "liters"
    )


def date_range_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portal's 2020 sales by date range and reconcile the row count with the source."""
    portal = read_table(spark, data_dir, "liquor_lines")
    sales = date_ranges.load_range(
        portal, "2020-01-01", "2020-12-31", scratch_path(spark, "sales")
    )
    attribute_cols = [
        "invoice_item_number",
        col("store_number").cast("bigint"),
        "city",
        "category_name",
    ]
    return sales.withColumns(sale_measure_columns()).select(
        "sale_day", *attribute_cols, "price", "liters"
    )


def overlapping_range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January to June 2020 as of the end of June, overwrite June to December, and return daily totals."""
    portal = read_table(spark, data_dir, "liquor_lines")
    destination = scratch_path(spark, "sales")
    date_ranges.load_range(
        portal.filter(_loaded_before(2020, 7)),
        "2020-01-01",
        "2020-06-30",
        destination,
        load_no=1,
    )
    sales = date_ranges.load_range(
        portal, "2020-06-01", "2020-12-31", destination, load_no=2
    )
    measures = sale_measure_columns()
    return sales.groupBy("sale_day", "load_no").agg(
        count("*").alias("line_count"),
        total_dollars(measures["price"]).alias("dollars"),
        total_liters(measures["liters"]).alias("liters"),
    )


def shared_sales_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the history, then reload its last six months by date range into the same sales table."""
    sales = read_imported_sales(spark, history.import_history(spark, data_dir))
    typed_sales = sales.fillna("").withColumns(sale_measure_columns())
    detail_cols = ["store_name", "city", "category_name", "price", "liters"]
    return typed_sales.select(
        "origin", "invoice_item_number", "purchase_date", "sale_day", *detail_cols
    )


def sales_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery lag per sale month, which shows how far back a range reload must go."""
    return date_ranges.compute_delivery_lag(read_table(spark, data_dir, "liquor_lines"))


def sales_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the portal's deliveries in yearly batches, keeping one current row per invoice line."""
    portal = read_table(spark, data_dir, "liquor_lines")
    destination = scratch_path(spark, "current-lines")
    years = get_partition_values(
        portal.withColumn("year", F.year(to_utc_date("loaded_at"))), "year"
    )
    deliveries = [
        portal.filter(~_loaded_before(year) & _loaded_before(year + 1))
        for year in sorted(years)
    ]
    return corrections.merge_deliveries(deliveries or [portal], destination)


def daily_consumption_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily city totals as of the end of 2021, then incrementally refresh them with all later deliveries."""
    portal, lookup = read_tables(spark, data_dir, "liquor_lines", "strength_lookup")
    destination = scratch_path(spark, "daily-totals")
    corrections.refresh_daily_totals(
        portal.filter(_loaded_before(2022)), lookup, destination
    )
    tables = corrections.refresh_daily_totals(
        portal.filter(~_loaded_before(2022)), lookup, destination
    )
    return corrections.read_daily_totals(tables)


def csv_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multi-line export records, stopping at each file's first malformed record."""
    return _run_export_repair(spark, data_dir, after_fault="stop")


def csv_record_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multi-line export records, continuing past malformed ones."""
    return _run_export_repair(spark, data_dir, after_fault="continue")


def csv_stray_quote_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multi-line export records, resuming at the next record start after a stray quote."""
    return _run_export_repair(spark, data_dir, after_fault="search")


def repaired_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alcohol totals per city directly from the multi-line exports."""
    wrapped_lines, lookup = read_tables(
        spark, data_dir, "wrapped_csv_lines", "strength_lookup"
    )
    return exports.compute_repaired_consumption(
        wrapped_lines, lookup, scratch_path(spark, "unrepaired-lines")
    )


def sales_feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the portal, CSV, repaired and archived feeds into one table, and return monthly totals per feed."""
    table_names = (
        "liquor_lines",
        "sales_csv_lines",
        "wrapped_csv_lines",
        "sales_archives",
    )
    unioned_feeds = feeds.union_feeds(*read_tables(spark, data_dir, *table_names))
    return feeds.run_feed_union(unioned_feeds, scratch_path(spark, "all-feeds"))


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ingested text file with its size and line counts."""
    table_names = (
        "sales_csv_lines",
        "wrapped_csv_lines",
        "crime_csv_lines",
        "quote_json_lines",
    )
    return feeds.compute_text_file_sizes(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every downloaded archive and list its members with their size and checksum."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("sales_archives", "crime_downloads")
    }
    return feeds.run_archive_expansion(sources, scratch_path(spark, "archive-members"))


def _run_export_repair(
    spark: SparkSession, data_dir: str, after_fault: str
) -> DataFrame:
    wrapped_lines = read_table_for_parsing(spark, data_dir, "wrapped_csv_lines")
    return exports.run_repair(
        wrapped_lines, scratch_path(spark, "records"), after_fault
    )


def _loaded_before(year: int, month: int = 1) -> Column:
    return col("loaded_at") < datetime.datetime(year, month, 1, tzinfo=datetime.UTC)
