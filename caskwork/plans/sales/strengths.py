"""Lookup from category name to alcohol strength (ABV), and audits of its coverage of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    trunc,
    when,
    zeroifnull,
)

from caskwork.functions.dates import sale_day
from caskwork.functions.measures import percent, pure_alcohol, total_liters
from caskwork.functions.numbers import parse_liters, whole_number
from caskwork.functions.text import normalize_name
from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.parsing import csv_shape_error, split_csv
from caskwork.operators.similarity import with_closest_name
from caskwork.operators.validation import fail_on_reject
from caskwork.sources.text import read_lines
from caskwork.storage.scratch import materialize


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``category_name,abv_pct`` file with line numbers, failing on malformed lines."""
    parsed = split_csv(
        read_lines(spark, path).filter("line != ''"), {"category_name": 0, "abv_pct": 1}
    )
    validated = parsed.withColumn("abv_pct", whole_number(col("abv_pct"))).withColumn(
        "reason", csv_shape_error(2).when(isnull("abv_pct"), "bad_strength")
    )
    return materialize(
        fail_on_reject(validated, ["line_no", "category_name", "abv_pct"]), "lookup"
    )


def resolve_strengths(lookup: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Deduplicate the lookup by ``category_name``, keeping the ``abv_pct`` with the highest line number."""
    category_key = (
        normalize_name("category_name") if normalize_keys else col("category_name")
    )
    return lookup.groupBy(category_key.alias("category_name")).agg(
        max_by("abv_pct", "line_no").alias("abv_pct")
    )


def join_strength(
    sales: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    normalize_keys: bool = False,
) -> DataFrame:
    """Join sales to their category's effective ABV. The lookup is deduplicated, so the join never fans out.

    Join keys must match exactly, unless ``normalize_keys`` uppercases and trims them on both sides.
    """
    keyed_sales = (
        sales.withColumn("category_name", normalize_name("category_name"))
        if normalize_keys
        else sales
    )
    return keyed_sales.join(
        broadcast_if_small(resolve_strengths(lookup, normalize_keys)),
        "category_name",
        how,
    )


def audit_strength_conflicts(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report each lookup category's effective ABV and the alcohol volume affected by conflicting entries."""
    lookup_stats = lookup.groupBy("category_name").agg(
        count("*").alias("entry_count"),
        max_by("abv_pct", "line_no").alias("abv_pct"),
        F.min("abv_pct").alias("min_abv"),
        F.max("abv_pct").alias("max_abv"),
    )
    volume = zeroifnull("liters")
    abv_range = (col("max_abv").cast("bigint") - col("min_abv")).cast("decimal(10,0)")
    return lookup_stats.join(
        _aggregate_by_category(sales), "category_name", "left"
    ).select(
        *lookup_stats.columns,
        volume.alias("liters"),
        pure_alcohol(volume, col("abv_pct")).cast("double").alias("total_alcohol"),
        pure_alcohol(volume, abv_range).cast("double").alias("alcohol_in_doubt"),
    )


def compute_monthly_coverage(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count sales lines per month by category match type: exact, blank, normalized or unknown."""
    month = trunc(sale_day(col("sale_date")), "month").alias("sale_month")
    monthly_counts = sales.groupBy(month, "category_name").agg(
        count("*").alias("lines")
    )
    spellings = lookup.groupBy(normalize_name("category_name").alias("key")).agg(
        collect_set("category_name").alias("listed_as")
    )
    match_type = (
        when(array_contains("listed_as", col("category_name")), "exact")
        .when(coalesce("key", lit("")) == "", "blank")
        .when(isnotnull("listed_as"), "normalized")
        .otherwise("unknown")
    )
    match_type_counts = [
        F.sum(when(col("kind") == name, col("lines")).otherwise(0)).alias(
            f"{name}_lines"
        )
        for name in ("exact", "blank", "normalized", "unknown")
    ]
    return (
        monthly_counts.withColumn("key", normalize_name("category_name"))
        .join(broadcast_if_small(spellings), "key", "left")
        .withColumn("kind", match_type)
        .groupBy("sale_month")
        .agg(F.sum("lines").alias("line_count"), *match_type_counts)
        .withColumn("exact_pct", percent(col("exact_lines"), col("line_count")))
    )


def find_unmatched_categories(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the unmatched categories that enrichment drops, with their volume and closest lookup name."""
    totals = _aggregate_by_category(sales.filter("category_name IS NOT NULL"))
    unmatched = totals.join(
        broadcast_if_small(lookup.select("category_name")), "category_name", "left_anti"
    )
    candidates = lookup.select(
        col("category_name").alias("name"), normalize_name("category_name").alias("key")
    )
    return with_closest_name(
        unmatched.withColumn("key", normalize_name("category_name")), "key", candidates
    ).drop("key")


def _aggregate_by_category(sales: DataFrame) -> DataFrame:
    volume = total_liters(parse_liters(col("volume_sold_liters")))
    return sales.groupBy("category_name").agg(
        count("*").alias("line_count"), volume.alias("liters")
    )
