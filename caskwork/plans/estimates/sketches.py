"""Distinct counts, quantiles and frequent items, computed from mergeable per-task summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    trunc,
    year,
)

from caskwork.functions.dates import sale_day
from caskwork.functions.text import normalize_name
from caskwork.operators.parsing import evaluate_once
from caskwork.plans.quotes.drawdown import compute_rolling_drawdown
from caskwork.plans.sales.enrichment import enrich_with_alcohol

# 2^13 registers give a standard error of 1.2%.
HLL_LG_CONFIG_K = 13
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def estimate_category_distinct_counts(sales_df: DataFrame) -> DataFrame:
    """Estimate distinct stores, items and invoice lines per category and year; a null year means all years.

    Sales are scanned once: the all-years rollup is the union of the yearly HyperLogLog sketches.
    """
    distinct_cols = {
        "store": "store_number",
        "item": "item_number",
        "invoice_line": "invoice_item_number",
    }
    dated_df = evaluate_once(
        sales_df.filter("category_name IS NOT NULL"),
        year=year(sale_day(col("sale_date"))),
    )
    yearly_df = (
        dated_df.filter("year IS NOT NULL")
        .groupBy(normalize_name("category_name").alias("category_name"), "year")
        .agg(
            count("*").alias("lines"),
            *(
                hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    keys = ["category_name", "year"]
    return yearly_df.groupingSets([keys, ["category_name"]], *keys).agg(
        F.sum("lines").alias("line_count"),
        *(
            _estimate_cardinality(hll_union_agg(name)).alias(f"{name}_estimate")
            for name in distinct_cols
        ),
    )


def estimate_alcohol_quantiles(
    sales_df: DataFrame, lookup_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of pure alcohol per sales line for each category."""
    by_category = enrich_with_alcohol(sales_df, lookup_df, dated=False).groupBy(
        "category_name"
    )
    return _aggregate_percentiles(
        by_category, col("alcohol").cast("double"), percentiles, "line_count"
    )


def estimate_drawdown_quantiles(
    quotes_df: DataFrame, percentiles: Sequence[int] = (1, 5, 50)
) -> DataFrame:
    """Estimate percentiles of the rolling drawdown across all symbols for each month."""
    by_month = compute_rolling_drawdown(quotes_df).groupBy(
        trunc("quote_day", "month").alias("quote_month")
    )
    return _aggregate_percentiles(
        by_month, col("drawdown_pct"), percentiles, "row_count"
    )


def find_frequent_pairs(sales_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return unnormalized (city, category) pairs covering at least ``min_share`` of lines with both non-null.

    The counts are exact in this implementation. Map-side partial aggregation costs no more than building
    frequent-items sketches, which would all have to be merged in a single task.
    """
    non_null_df = sales_df.filter("city IS NOT NULL AND category_name IS NOT NULL")
    counts_df = non_null_df.groupBy("city", "category_name").agg(
        count("*").alias("estimated_count")
    )
    with_total_df = counts_df.withColumn(
        "total_lines", counts_df.agg(F.sum("estimated_count")).scalar()
    )
    return with_total_df.filter(
        col("estimated_count") / col("total_lines") >= min_share
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself so that the
    # estimate depends only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _aggregate_percentiles(
    grouped: GroupedData, value: Column, percentiles: Sequence[int], count_col: str
) -> DataFrame:
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = grouped.agg(
        count("*").alias(count_col),
        percentile_approx(value, fractions, QUANTILE_ACCURACY).alias("values"),
    )
    columns = {
        f"p{percentile:02d}": get("values", i)
        for i, percentile in enumerate(percentiles)
    }
    return summary_df.withColumns(columns).drop("values")
