"""Data quality checks for sales that would distort the totals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from caskwork.functions.dates import sale_day
from caskwork.functions.measures import total_dollars
from caskwork.functions.numbers import parse_dollars, parse_liters
from caskwork.operators.parsing import evaluate_once
from caskwork.plans.sales.lines import parse_well_formed_sales


def compute_file_overlap(lines: DataFrame) -> DataFrame:
    """Total each file's lines and dollars whose invoice item also appears in an earlier file, in path order."""
    sales = parse_well_formed_sales(
        lines, ["invoice_item_number", "sale_date", "sale_dollars"]
    )
    valid_sales = evaluate_once(sales, day=sale_day(col("sale_date"))).filter(
        "day IS NOT NULL AND invoice_item_number != ''"
    )
    by_item_and_file = valid_sales.groupBy("invoice_item_number", "path").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("lines"),
        F.sum(parse_dollars(col("sale_dollars"))).alias("dollars"),
    )
    # A file's duplicates are all its lines minus those whose invoice item first appears in it. Both are plain
    # aggregations, so a key that appears in every file does not cause skew.
    all_items = by_item_and_file.drop("invoice_item_number")
    first_seen = by_item_and_file.groupBy("invoice_item_number").agg(
        F.min(struct(*all_items.columns)).alias("first")
    )
    signed = all_items.withColumn("sign", lit(1)).unionByName(
        first_seen.selectExpr("first.*", "-1 AS sign")
    )
    return signed.groupBy("path").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(when(col("sign") > 0, col("lines"))).alias("line_count"),
        F.sum(col("sign") * col("lines")).alias("repeat_lines"),
        zeroifnull(total_dollars(col("sign") * col("dollars"))).alias("repeat_dollars"),
    )


def find_mismatched_amounts(
    sales: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find litres and dollars that differ from bottle count times per-bottle value by over ``tolerance``."""

    def build_comparison(measure: str, stated: Column, per_bottle: Column) -> Column:
        return struct(
            lit(measure).alias("measure"),
            stated.cast("decimal(28,3)").alias("stated"),
            (col("bottles_sold") * per_bottle).cast("decimal(28,3)").alias("expected"),
        )

    comparisons = array(
        build_comparison(
            "liters",
            parse_liters(col("volume_sold_liters")),
            col("bottle_volume_ml") * Decimal("0.001"),
        ),
        build_comparison(
            "dollars",
            parse_dollars(col("sale_dollars")),
            parse_dollars(col("state_bottle_retail")),
        ),
    )
    amounts = sales.select("invoice_item_number", "loaded_at", inline(comparisons))
    return amounts.filter(F.abs(col("stated") - col("expected")) > tolerance)
