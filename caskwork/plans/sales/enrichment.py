"""Enrich sales with pure alcohol volume in centilitres (litres times ABV percentage)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, isnull, size, split

from caskwork.functions.dates import sale_day, parse_sale_timestamp
from caskwork.functions.measures import pure_alcohol
from caskwork.functions.numbers import parse_dollars, parse_liters
from caskwork.functions.text import empty_to_null, normalize_name, remove_quotes
from caskwork.operators.parsing import evaluate_once, csv_shape_error, split_csv
from caskwork.operators.validation import (
    fail_on_reject,
    get_rejects_path,
    apply_error_policy,
)
from caskwork.plans.sales.lines import sale_measure_columns, split_sales_lines
from caskwork.plans.sales.strengths import join_strength
from caskwork.schemas import ENRICHED_FIELD_TYPES, ENRICHED_FIELDS, SALES_FIELDS
from caskwork.sources.text import Paths, read_text
from caskwork.storage import files
from caskwork.storage.delimited import write_delimited

ALCOHOL_TYPE = ENRICHED_FIELD_TYPES["pure_alcohol_volume"]


def enrich_with_alcohol(
    sales: DataFrame,
    lookup: DataFrame,
    dated: bool = True,
    normalize_keys: bool = False,
) -> DataFrame:
    """Return sales with a valid volume and a category in the lookup, adding ``alcohol`` and ``price``.

    If ``dated``, a valid date is also required and added as ``sale_day``. Supports streaming DataFrames.
    """
    required_columns = {"liters": parse_liters(col("volume_sold_liters"))}
    if dated:
        required_columns["sale_day"] = sale_day(col("sale_date"))
    parsed = evaluate_once(
        join_strength(sales, lookup, normalize_keys=normalize_keys), **required_columns
    )
    valid_sales = parsed.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )
    alcohol = pure_alcohol(col("liters"), col("abv_pct"))
    return valid_sales.withColumns(
        {"alcohol": alcohol, "price": parse_dollars(col("sale_dollars"))}
    )


def enrich_city_sales(
    sales: DataFrame, lookup: DataFrame, normalize_keys: bool = False
) -> DataFrame:
    """Apply ``enrich_with_alcohol`` to dated sales with a non-null city, then upper-case and trim the city."""
    enriched = enrich_with_alcohol(
        sales.filter("city IS NOT NULL"), lookup, normalize_keys=normalize_keys
    )
    return enriched.withColumn("city", normalize_name("city"))


def enrich_csv(
    lines: DataFrame,
    lookup: DataFrame,
    header: bool = True,
    normalize_keys: bool = False,
) -> DataFrame:
    """Validate sales CSV lines or imported sales and derive the five enriched fields.

    Double quotes are removed from every field. Lines whose category is not in the lookup are filtered out
    rather than rejected. A line gets a ``reason`` if it is malformed, ends before the volume field, or has a
    matched category but an unparseable volume. ``normalize_keys`` upper-cases and trims categories and cities.
    """
    fields = [
        "sale_date",
        "store_name",
        "city",
        "category_name",
        "sale_dollars",
        "volume_sold_liters",
    ]
    parsed = split_sales_lines(lines, fields, header).withColumns(
        {name: remove_quotes(name) for name in fields}
    )
    shape_error = csv_shape_error(SALES_FIELDS.index("volume_sold_liters") + 1)
    matched_or_malformed = join_strength(parsed, lookup, "left", normalize_keys).filter(
        isnotnull("abv_pct") | shape_error.isNotNull()
    )
    return evaluate_once(matched_or_malformed, **sale_measure_columns()).withColumns(
        {
            "city": normalize_name("city") if normalize_keys else col("city"),
            "pure_alcohol_volume": pure_alcohol(col("liters"), col("abv_pct")),
            "reason": shape_error.when(isnull("liters"), "bad_volume"),
        }
    )


def run_enrichment(
    lines: DataFrame,
    lookup: DataFrame,
    output_prefix: str,
    on_error: str = "fail",
    header: bool = True,
    normalize_keys: bool = False,
) -> str:
    """Write enriched sales as headerless five-column CSV.

    Returns the output path, which is ``output_prefix`` plus a unique suffix.
    """
    output_path = files.unique_path(output_prefix)
    validated = enrich_csv(lines, lookup, header, normalize_keys)
    write_delimited(
        apply_error_policy(
            validated, ENRICHED_FIELDS, on_error, get_rejects_path(output_path)
        ),
        output_path,
    )
    return output_path


def parse_enriched(lines: DataFrame) -> DataFrame:
    """Parse ``run_enrichment`` output. Unparseable values become null; malformed lines raise an error."""
    parsed = split_csv(
        lines, {name: position for position, name in enumerate(ENRICHED_FIELDS)}
    )
    validated = parsed.withColumns(
        {
            "purchase_date": parse_sale_timestamp(col("purchase_date")),
            "price": parse_dollars(col("price")),
            "pure_alcohol_volume": col("pure_alcohol_volume").try_cast(ALCOHOL_TYPE),
            "reason": csv_shape_error(len(ENRICHED_FIELDS), len(ENRICHED_FIELDS)),
        }
    )
    return fail_on_reject(validated, ENRICHED_FIELDS)


def read_legacy_enriched(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read enriched sales in the legacy format: five comma-separated fields without quoting.

    A comma in a store name truncates it, and a comma in a city shifts the columns. Such rows are flagged as
    ``damaged``. Empty and unparseable fields become null.
    """
    date, city, price, alcohol, store = (
        get("fields", index) for index in range(len(ENRICHED_FIELDS))
    )
    return (
        read_text(spark, paths)
        .select(split("line", ",").alias("fields"))
        .select(
            parse_sale_timestamp(date).alias("purchase_date"),
            empty_to_null(city).alias("city"),
            parse_dollars(price).alias("price"),
            parse_liters(alcohol).cast(ALCOHOL_TYPE).alias("pure_alcohol_volume"),
            empty_to_null(store).alias("store_name"),
            (size("fields") > len(ENRICHED_FIELDS)).alias("damaged"),
        )
    )
