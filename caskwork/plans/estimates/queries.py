"""Approximate queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caskwork.plans.estimates import samples, sketches
from caskwork.plans.quotes.loading import parse_valid_quotes
from caskwork.sources.tables import read_table, read_tables, read_table_for_parsing
from caskwork.storage.scratch import scratch_path


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, item and invoice line counts for each category, per year and overall."""
    return sketches.estimate_category_distinct_counts(
        read_table(spark, data_dir, "liquor_lines")
    )


def approx_alcohol_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of pure alcohol per line in each category."""
    return sketches.estimate_alcohol_quantiles(
        *read_tables(spark, data_dir, "liquor_lines", "strength_lookup")
    )


def approx_frequent_city_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (city, category) pairs that account for at least 0.1% of sales lines."""
    return sketches.find_frequent_pairs(read_table(spark, data_dir, "liquor_lines"))


def approx_drawdown_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail drawdown across all symbols for each month."""
    return sketches.estimate_drawdown_quantiles(
        parse_valid_quotes(read_table_for_parsing(spark, data_dir, "quote_json_lines"))
    )


def sampled_alcohol_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's total alcohol from a persisted 10% stratified sample."""
    sales_df, lookup_df = read_tables(
        spark, data_dir, "liquor_lines", "strength_lookup"
    )
    return samples.estimate_alcohol(
        samples.run_sampling(sales_df, lookup_df, scratch_path(spark, "sample"))
    )
