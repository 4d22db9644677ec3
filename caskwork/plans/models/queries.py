"""Model jobs that run against a data directory. Models with a test period are trained on data before 2022."""

from pyspark.sql import DataFrame, SparkSession

from caskwork.plans.models import categories, forecast, risk, segments
from caskwork.plans.quotes.loading import parse_valid_quotes
from caskwork.sources.tables import read_tables, read_table_for_parsing

TEST_YEAR = 2022


def missing_category_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from the descriptions of new and uncategorized items."""
    return categories.predict_categories(
        *_read_sales_and_lookup(spark, data_dir), TEST_YEAR
    )


def unknown_strength_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ABV of every sold category, so that those missing from the lookup need not be dropped."""
    return categories.estimate_strengths(*_read_sales_and_lookup(spark, data_dir))


def store_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stores into five segments by the mix of categories they buy."""
    return segments.segment_stores(*_read_sales_and_lookup(spark, data_dir))


def city_consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's monthly alcohol sales a year ahead and return them alongside the actuals."""
    return forecast.forecast_year(*_read_sales_and_lookup(spark, data_dir), TEST_YEAR)


def drawdown_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a symbol will be at least 10% below its recent peak five quote days ahead."""
    return risk.predict_risk(
        parse_valid_quotes(read_table_for_parsing(spark, data_dir, "quote_json_lines")),
        TEST_YEAR,
    )


def _read_sales_and_lookup(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "liquor_lines", "strength_lookup")
