"""Sales by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    rank,
    year,
    zeroifnull,
)

from caskwork.functions.dates import sale_day
from caskwork.functions.measures import percent, ratio, total_liters
from caskwork.functions.numbers import parse_liters
from caskwork.operators.parsing import evaluate_once, csv_shape_error
from caskwork.operators.statistics import median_of_counts
from caskwork.operators.validation import get_rejects_path, apply_error_policy
from caskwork.plans.sales.enrichment import enrich_with_alcohol
from caskwork.plans.sales.lines import split_sales_lines
from caskwork.schemas import SALES_FIELDS
from caskwork.storage import files
from caskwork.storage.delimited import write_delimited
from caskwork.storage.scratch import materialize

CATEGORY_COUNTS_SCHEMA = "category_name string, sales_count bigint"
CENTILITERS_PER_LITER = 100


def validate_category_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Extract ``category_name``, rejecting only lines that are malformed or end before that field."""
    shape_error = csv_shape_error(SALES_FIELDS.index("category_name") + 1)
    return split_sales_lines(lines, ["category_name"], header).withColumn(
        "reason", shape_error
    )


def count_categories(sales: DataFrame) -> DataFrame:
    """Count lines per category name, without normalizing the names."""
    return sales.groupBy("category_name").agg(count("*").alias("sales_count"))


def run_category_counts(
    lines: DataFrame,
    output_prefix: str,
    on_error: str = "fail",
    header: bool = True,
    ordered: bool = False,
) -> str:
    """Write ``category<TAB>count`` lines to ``output_prefix`` plus a unique suffix, and return that path."""
    output_path = files.unique_path(output_prefix)
    validated = validate_category_lines(lines, header)
    counts = apply_error_policy(
        validated,
        ["category_name"],
        on_error,
        get_rejects_path(output_path),
        counted=True,
    )
    write_delimited(
        counts, output_path, "\t", order_by=["category_name"] if ordered else []
    )
    return output_path


def compute_yearly_shares(sales: DataFrame) -> DataFrame:
    """Return each category's share of yearly lines and litres, and its rank by line count."""
    dated_sales = evaluate_once(sales, year=year(sale_day(col("sale_date")))).filter(
        "year IS NOT NULL"
    )
    totals = dated_sales.groupBy(
        "year", coalesce("category_name", lit("")).alias("category_name")
    ).agg(
        count("*").alias("sales_count"),
        zeroifnull(total_liters(parse_liters(col("volume_sold_liters")))).alias(
            "liters"
        ),
    )
    year_window = Window.partitionBy("year")
    return totals.select(
        "year",
        "category_name",
        "sales_count",
        percent(col("sales_count"), F.sum("sales_count").over(year_window)).alias(
            "count_pct"
        ),
        "liters",
        percent(col("liters"), F.sum("liters").over(year_window)).alias("liters_pct"),
        rank().over(year_window.orderBy(desc("sales_count"))).alias("count_rank"),
    )


def compute_unit_prices(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return dollars per litre of pure alcohol by year and category, overall and as the median across lines."""
    keys = ["year", "category_name"]
    priced_sales = enrich_with_alcohol(sales, lookup).filter(
        "alcohol > 0 AND price > 0"
    )
    unit_price = ratio(CENTILITERS_PER_LITER * col("price"), col("alcohol"))
    sum_exprs = [F.sum("price").alias("price"), F.sum("alcohol").alias("alcohol")]
    by_price = priced_sales.groupBy(
        year("sale_day").alias("year"), "category_name", unit_price.alias("unit_price")
    )
    price_counts = materialize(
        by_price.agg(count("*").alias("lines"), *sum_exprs), "unit-prices"
    )
    totals = price_counts.groupBy(*keys).agg(
        F.sum("lines").alias("line_count"), *sum_exprs
    )
    return totals.join(
        median_of_counts(price_counts, keys, "unit_price", "lines"), keys
    ).select(
        *keys,
        "line_count",
        unit_price.alias("dollars_per_liter"),
        col("median").alias("median_dollars_per_liter"),
    )
