"""Alcohol and crime study queries over a data directory. Jobs write to scratch storage and exclude invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from caskwork.operators.validation import select_valid_rows
from caskwork.plans.crime.queries import HOME_STATE, crime_text_typed_load
from caskwork.plans.ingest.history import import_history
from caskwork.plans.ingest.sales_table import read_imported_sales
from caskwork.plans.sales.enrichment import enrich_csv
from caskwork.plans.study import analysis, rates, run, towns
from caskwork.schemas import ENRICHED_FIELDS
from caskwork.sources.tables import read_table, read_tables, read_table_for_parsing
from caskwork.storage.scratch import scratch_path


def city_year_crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city's yearly alcohol per capita, computed from raw CSV lines, with its ten crime rates."""
    lookup = read_table(spark, data_dir, "strength_lookup")
    validated = enrich_csv(
        read_table_for_parsing(spark, data_dir, "sales_csv_lines"), lookup
    )
    crime = crime_text_typed_load(spark, data_dir)
    return rates.run_rates(
        select_valid_rows(validated, ENRICHED_FIELDS),
        crime,
        scratch_path(spark, "city-year-rates"),
    )


def downloads_to_rates_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the raw sales and crime downloads to the city-year rates."""
    sales, lookup = read_tables(spark, data_dir, "sales_archives", "strength_lookup")
    crime = read_table_for_parsing(spark, data_dir, "crime_downloads")
    return run.run_study(
        sales, crime, lookup, HOME_STATE, scratch_path(spark, "study")
    ).read("city_year_rates")


def imported_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run category counts, enrichment, daily consumption and city-year rates on the imported sales table."""
    sales = read_imported_sales(spark, import_history(spark, data_dir))
    lookup = read_table(spark, data_dir, "strength_lookup")
    crime = crime_text_typed_load(spark, data_dir)
    return run.run_reports(
        sales, lookup, crime, scratch_path(spark, "reports"), on_error="drop"
    )


def city_year_rates_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alcohol and crime panel with normalized join keys, so case differences do not drop sales."""
    return rates.write_panel(
        _build_panel(spark, data_dir), scratch_path(spark, "panel")
    )


def city_year_rates_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, also matching misspelled, abbreviated and footnoted city names."""
    return towns.build_reconciled_panel(*_read_panel_inputs(spark, data_dir))


def crime_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which city-years are dropped or duplicated when joining sales to crime."""
    sales = read_table(spark, data_dir, "liquor_lines")
    return rates.compute_join_coverage(sales, crime_text_typed_load(spark, data_dir))


def city_name_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sales city to the crime data, allowing for abbreviations, misspellings and footnote markers."""
    sales = read_table(spark, data_dir, "liquor_lines")
    return towns.match_cities(sales, crime_text_typed_load(spark, data_dir))


def city_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's year-over-year change in alcohol per capita and crime rates."""
    return analysis.compute_yearly_changes(_build_panel(spark, data_dir))


def alcohol_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate alcohol per capita with each crime rate across cities, by year."""
    return analysis.compute_correlations(_build_panel(spark, data_dir))


def crime_by_consumption_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crime rates across quintiles of cities ranked by alcohol per capita."""
    return analysis.compute_crime_by_quintile(_build_panel(spark, data_dir))


def alcohol_crime_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the slope of each crime rate on alcohol per capita, with city and year fixed effects."""
    return analysis.fit_fixed_effects(_build_panel(spark, data_dir))


def crime_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each crime rate on alcohol per capita and log population through 2021, and test on later years."""
    return analysis.fit_rate_regression(
        _build_panel(spark, data_dir), first_test_year=2022
    )


def _read_panel_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    sales, lookup = read_tables(spark, data_dir, "liquor_lines", "strength_lookup")
    return [sales, lookup, crime_text_typed_load(spark, data_dir)]


def _build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.build_normalized_panel(*_read_panel_inputs(spark, data_dir))
