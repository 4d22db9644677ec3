"""Streaming jobs over a data folder. Each processes a table's available files into a new scratch destination."""

from pyspark.sql import DataFrame, SparkSession

from caskwork.plans.crime.queries import crime_text_typed_load
from caskwork.sources.tables import read_table, table_path
from caskwork.storage.scratch import scratch_path
from caskwork.streaming import quotes, sales
from caskwork.streaming.runner import read_parquet_stream


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain line counts per category as sales CSV lines arrive."""
    lines = _read_table_stream(spark, data_dir, "sales_csv_lines")
    return sales.keep_category_counts(lines, scratch_path(spark, "category-counts"))


def stream_sales_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming sale with its pure alcohol volume and append it to a table exactly once."""
    sales_stream = _read_table_stream(spark, data_dir, "liquor_lines")
    lookup_df = _read_lookup(spark, data_dir)
    return sales.maintain_enriched_sales(
        sales_stream, lookup_df, scratch_path(spark, "enriched-sales")
    )


def stream_daily_city_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alcohol totals per day and city, regardless of how late a sale arrives."""
    sales_stream = _read_table_stream(spark, data_dir, "liquor_lines")
    lookup_df = _read_lookup(spark, data_dir)
    return sales.maintain_daily_consumption(
        sales_stream, lookup_df, scratch_path(spark, "daily-totals")
    )


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales lines that are redelivered unchanged, keeping corrections."""
    sales_stream = _read_table_stream(spark, data_dir, "liquor_lines")
    return sales.maintain_distinct_sales(
        sales_stream, scratch_path(spark, "distinct-sales")
    ).select(
        "invoice_item_number",
        "sale_date",
        "category_name",
        "bottles_sold",
        "sale_dollars",
        "volume_sold_liters",
    )


def stream_city_year_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's yearly alcohol per capita alongside its violent and property crime rates."""
    sales_stream = _read_table_stream(spark, data_dir, "liquor_lines")
    lookup_df = _read_lookup(spark, data_dir)
    crime_df = crime_text_typed_load(spark, data_dir)
    panel_df = sales.maintain_city_year_rates(
        sales_stream, lookup_df, crime_df, scratch_path(spark, "panel")
    )
    alcohol_columns = ["total_alcohol", "avg_alcohol_consumption"]
    crime_rate_columns = ["violent_crime_total_rate", "property_crime_total_rate"]
    return panel_df.select(
        "year", "city", "population", *alcohol_columns, *crime_rate_columns
    )


def stream_rolling_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the rolling drawdown history, updating it when late quotes arrive."""
    lines = _read_table_stream(spark, data_dir, "quote_json_lines")
    return quotes.maintain_drawdown_history(
        lines, scratch_path(spark, "drawdown-history")
    )


def stream_drawdown_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watchlist of each symbol's latest drawdown, with an alert at 10% or more."""
    lines = _read_table_stream(spark, data_dir, "quote_json_lines")
    return quotes.maintain_watchlist(lines, scratch_path(spark, "watchlist"))


def stream_archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each incoming sales download once and summarize its contents in a ledger."""
    downloads = _read_table_stream(spark, data_dir, "sales_archives")
    return sales.import_download_stream(downloads, scratch_path(spark, "sales"))


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # File streams need a folder or a glob. Braces turn the name into a glob that also matches a single file.
    return read_parquet_stream(spark, table_path(data_dir, f"{{{table}}}"), table)


def _read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "strength_lookup")
