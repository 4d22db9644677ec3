"""Sales jobs and reports over a data directory. Jobs write to scratch storage and exclude invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from caskwork.operators.validation import select_valid_rows
from caskwork.plans.sales import (
    audits,
    categories,
    consumption,
    enrichment,
    lines,
    places,
    strengths,
)
from caskwork.schemas import ENRICHED_FIELD_TYPES, ENRICHED_FIELDS, to_ddl
from caskwork.sources.tables import read_table, read_tables, read_table_for_parsing
from caskwork.storage.delimited import read_delimited
from caskwork.storage.scratch import scratch_path


def category_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw CSV lines per category, write the tab-separated report and read it back."""
    csv_lines = read_table_for_parsing(spark, data_dir, "sales_csv_lines")
    path = categories.run_category_counts(
        csv_lines, scratch_path(spark, "category-counts") + "/", on_error="drop"
    )
    return read_delimited(spark, path, categories.CATEGORY_COUNTS_SCHEMA, "\t")


def sales_alcohol_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pure alcohol volume to raw CSV lines that match the lookup, write the five-column CSV and read it back."""
    csv_lines, lookup = _read_csv_and_lookup(spark, data_dir)
    path = enrichment.run_enrichment(
        csv_lines, lookup, scratch_path(spark, "enriched-sales") + "/", on_error="drop"
    )
    return read_delimited(spark, path, to_ddl(ENRICHED_FIELD_TYPES))


def daily_city_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw CSV lines into total alcohol and alcohol per dollar by date and city."""
    validated = enrichment.enrich_csv(*_read_csv_and_lookup(spark, data_dir))
    path = scratch_path(spark, "daily-consumption")
    return consumption.run_daily_consumption(
        select_valid_rows(validated, ENRICHED_FIELDS), path
    )


def sales_csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales CSV of either dialect into 24 columns, with typed date, dollars and liters."""
    return lines.with_typed_fields(
        lines.parse_well_formed_sales(
            read_table_for_parsing(spark, data_dir, "sales_csv_lines")
        )
    )


def sales_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw CSV lines with their path, line number and rejection reason."""
    csv_lines = read_table_for_parsing(spark, data_dir, "sales_csv_lines")
    return lines.run_validation(csv_lines, scratch_path(spark, "validated-sales"))


def strength_lookup_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lookup category's effective ABV and the alcohol volume affected by conflicting entries."""
    return strengths.audit_strength_conflicts(*_read_sales_and_lookup(spark, data_dir))


def lookup_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month how many sales lines match the strength lookup, and why the rest do not."""
    return strengths.compute_monthly_coverage(*_read_sales_and_lookup(spark, data_dir))


def unmatched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category names missing from the lookup, each with its closest match."""
    return strengths.find_unmatched_categories(*_read_sales_and_lookup(spark, data_dir))


def file_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each sales file duplicates earlier files."""
    return audits.compute_file_overlap(
        read_table_for_parsing(spark, data_dir, "sales_csv_lines")
    )


def sales_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose liters or dollars are inconsistent with their bottle count."""
    return audits.find_mismatched_amounts(read_table(spark, data_dir, "liquor_lines"))


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's percentage of yearly sales lines and liters."""
    return categories.compute_yearly_shares(read_table(spark, data_dir, "liquor_lines"))


def alcohol_unit_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall and median price per liter of pure alcohol by category and year."""
    return categories.compute_unit_prices(*_read_sales_and_lookup(spark, data_dir))


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alcohol volume to city, county, year and grand total levels."""
    return consumption.rollup_by_location(*_read_sales_and_lookup(spark, data_dir))


def top_stores_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stores by alcohol purchased for each city and year."""
    return consumption.rank_top_stores(*_read_sales_and_lookup(spark, data_dir))


def city_consumption_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28-day moving average and year-to-date total of each city's daily alcohol volume."""
    return consumption.compute_moving_average(*_read_sales_and_lookup(spark, data_dir))


def consumption_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alcohol sales for each month and weekday with the overall daily average."""
    return consumption.compute_seasonality(*_read_sales_and_lookup(spark, data_dir))


def city_consumption_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown of each city's weekly alcohol volume from its 13-week peak."""
    return consumption.compute_weekly_drawdown(*_read_sales_and_lookup(spark, data_dir))


def consumption_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each city's daily alcohol volume."""
    return consumption.find_outlier_days(*_read_sales_and_lookup(spark, data_dir))


def store_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table of store names and addresses."""
    sales = read_table(spark, data_dir, "liquor_lines")
    return places.run_store_history(sales, scratch_path(spark, "store-history"))


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group store numbers that belong to the same business across reopenings and relocations."""
    return places.group_linked_stores(read_table(spark, data_dir, "liquor_lines"))


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled and truncated city names under their most frequent spelling."""
    return places.group_city_spellings(read_table(spark, data_dir, "liquor_lines"))


def _read_csv_and_lookup(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table_for_parsing(spark, data_dir, "sales_csv_lines"),
        read_table(spark, data_dir, "strength_lookup"),
    ]


def _read_sales_and_lookup(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "liquor_lines", "strength_lookup")
