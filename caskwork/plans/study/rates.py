"""Alcohol per capita and crime rates per 100 residents, by city and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, upper, when

from caskwork.functions.dates import sale_day, to_utc_date
from caskwork.functions.measures import rate_per_100, ratio
from caskwork.functions.text import normalize_name
from caskwork.operators.joins import join_aggregate, get_last_per_key
from caskwork.operators.parsing import evaluate_once
from caskwork.plans.sales.enrichment import enrich_city_sales
from caskwork.schemas import OFFENCES
from caskwork.storage.delimited import read_delimited, write_delimited
from caskwork.storage.table_set import TableSet

JOIN_KEYS = ["year", "city"]


def city_year_rates(enriched: DataFrame, crime: DataFrame) -> DataFrame:
    """Compute rates for each crime row whose year and uppercased city match enriched sales.

    The sales city is not normalized, so sales with a mixed-case or padded name are dropped. Duplicate
    crime rows each produce an output row. See ``build_normalized_panel`` for more lenient matching.
    """
    year = F.year(to_utc_date("purchase_date")).alias("year")
    totals = enriched.groupBy(year, "city").agg(
        F.sum("pure_alcohol_volume").alias("alcohol")
    )
    crime_reports = crime.filter("year IS NOT NULL AND city != ''").withColumn(
        "city", upper("city")
    )
    return join_aggregate(crime_reports, totals, JOIN_KEYS).select(
        *JOIN_KEYS, *_rate_columns()
    )


def run_rates(enriched: DataFrame, crime: DataFrame, output_dir: str) -> DataFrame:
    """Write ``city_year_rates`` as headerless CSV to a new directory and read it back."""
    rates = city_year_rates(enriched, crime)
    write_delimited(rates, output_dir)
    return read_delimited(enriched.sparkSession, output_dir, rates.schema)


def aggregate_yearly_alcohol(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum exact ``alcohol`` by year and city, with cities and categories normalized. Supports streaming input."""
    enriched = enrich_city_sales(sales, lookup, normalize_keys=True)
    return enriched.groupBy(F.year("sale_day").alias("year"), "city").agg(
        F.sum("alcohol").alias("alcohol")
    )


def deduplicate_crime_reports(crime: DataFrame) -> DataFrame:
    """Keep the last report with a positive population per year and normalized city, ordered by path and line."""
    valid = crime.withColumn("city", normalize_name("city")).filter(
        "year IS NOT NULL AND city != '' AND population > 0"
    )
    return get_last_per_key(valid, JOIN_KEYS, order=["path", "line_no"])


def join_crime_reports(totals: DataFrame, crime_reports: DataFrame) -> DataFrame:
    """Inner-join the outputs of ``aggregate_yearly_alcohol`` and ``deduplicate_crime_reports`` into panel rows."""
    total_alcohol = col("alcohol").cast("double").alias("total_alcohol")
    return totals.join(crime_reports, JOIN_KEYS).select(
        *JOIN_KEYS, "population", total_alcohol, *_rate_columns()
    )


def build_normalized_panel(
    sales: DataFrame, lookup: DataFrame, crime: DataFrame
) -> DataFrame:
    """Build a panel with one row per year and city, uppercasing and trimming names in all inputs before joining."""
    return join_crime_reports(
        aggregate_yearly_alcohol(sales, lookup), deduplicate_crime_reports(crime)
    )


def write_panel(panel: DataFrame, destination: str) -> DataFrame:
    """Overwrite the ``panel`` table in ``destination`` and return it."""
    tables = TableSet(panel.sparkSession, destination)
    tables.overwrite("panel", panel)
    tables.publish()
    return tables.read("panel")


def compute_join_coverage(sales: DataFrame, crime: DataFrame) -> DataFrame:
    """Report sales and crime line counts and join status for each normalized city-year in either input."""
    dated_sales = evaluate_once(sales, year=F.year(sale_day(col("sale_date"))))
    sales_keys = dated_sales.select(*JOIN_KEYS, lit(True).alias("is_sale"))
    crime_keys = crime.filter("population IS NOT NULL").select(
        *JOIN_KEYS, lit(False).alias("is_sale")
    )
    status = (
        when(col("crime_lines") == 0, "sales_only")
        .when(col("sales_lines") == 0, "crime_only")
        .when(col("crime_lines") == 1, "matched")
        .otherwise("repeated_crime")
    )
    return (
        sales_keys.unionByName(crime_keys)
        .filter("year IS NOT NULL AND trim(city) != ''")
        .groupBy("year", normalize_name("city").alias("city"))
        .agg(
            count_if("is_sale").alias("sales_lines"),
            count_if(~col("is_sale")).alias("crime_lines"),
        )
        .withColumn("status", status)
    )


def _rate_columns() -> list[Column]:
    population = col("population")
    per_capita = ratio(col("alcohol"), population).alias("avg_alcohol_consumption")
    return [
        per_capita,
        *(
            rate_per_100(col(name), population).alias(f"{name}_rate")
            for name in OFFENCES
        ),
    ]
