"""Alcohol sales by location and time period.

Every report aggregates before it applies a window, so even the largest city's series has at most one row
per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    first,
    grouping,
    lit,
    map_from_entries,
    median,
    month,
    row_number,
    sequence,
    size,
    struct,
    trunc,
    try_element_at,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from caskwork.functions.measures import drawdown_pct, percent, ratio
from caskwork.functions.text import normalize_name
from caskwork.operators.ordered import frame_max, cumulative_window
from caskwork.plans.sales.enrichment import enrich_with_alcohol, enrich_city_sales
from caskwork.storage.delimited import read_delimited, write_delimited

# Scales the median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def consumption_columns(alcohol: Column, price: Column) -> list[Column]:
    """Build the two published measures from exact sums of alcohol and price.

    Despite its name, ``avg_alcohol_price`` is alcohol per dollar, and a ratio of sums rather than a mean.
    """
    total = alcohol.cast("double").alias("total_alcohol_consumption")
    return [total, ratio(alcohol, price).alias("avg_alcohol_price")]


def daily_consumption(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched sales to total alcohol and alcohol per dollar by exact ``purchase_date`` and ``city``."""
    measures = consumption_columns(F.sum("pure_alcohol_volume"), F.sum("price"))
    return enriched.groupBy("purchase_date", "city").agg(*measures)


def run_daily_consumption(enriched: DataFrame, output_path: str) -> DataFrame:
    """Write ``daily_consumption`` as headerless CSV to a new directory and read it back."""
    totals = daily_consumption(enriched)
    write_delimited(totals, output_path)
    return read_delimited(enriched.sparkSession, output_path, totals.schema)


def rollup_by_location(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up line counts, store counts and alcohol at four levels: city, county, year and grand total."""
    location_columns = [
        coalesce(normalize_name(name), lit("")).alias(name)
        for name in ("county", "city")
    ]
    store_totals = (
        enrich_with_alcohol(sales, lookup)
        .groupBy(F.year("sale_day").alias("year"), *location_columns, "store_number")
        .agg(
            count("*").alias("lines"),
            F.sum("alcohol").alias("alcohol"),
            F.sum("price").alias("price"),
        )
    )
    level = (
        when(grouping("year") == 1, "all")
        .when(grouping("county") == 1, "year")
        .when(grouping("city") == 1, "county")
        .otherwise("city")
    )
    rollup = store_totals.rollup("year", "county", "city").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("store_number").alias("store_count"),
        F.sum("alcohol").cast("double").alias("total_alcohol"),
        ratio(F.sum("alcohol"), F.sum("price")).alias("alcohol_per_dollar"),
        level.alias("level"),
    )
    return rollup.select("level", *rollup.columns[:-1])


def rank_top_stores(sales: DataFrame, lookup: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` stores by alcohol volume per year and city, with their share of the city total."""
    year = col("year")
    city = col("city")
    store = col("store_number")
    agg_exprs = [
        F.sum("alcohol").alias("alcohol"),
        F.max("store_name").alias("store_name"),
    ]
    enriched = enrich_city_sales(sales.filter(store.isNotNull()), lookup).withColumn(
        "year", F.year("sale_day")
    )
    by_store_name = enriched.groupBy(year, city, store, "store_name").agg(agg_exprs[0])
    # The city subtotal is the row with a null store number and is ranked first. This way the ranking shuffles
    # only k + 1 rows per city and task, regardless of how many stores the city has.
    totals = by_store_name.groupingSets(
        [[year, city, store], [year, city]], year, city, store
    ).agg(*agg_exprs)
    rank_window = Window.partitionBy(year, city).orderBy(
        store.isNotNull(), desc("alcohol"), store
    )
    top_rows = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k + 1
    )
    return top_rows.select(
        year,
        city,
        (col("place") - 1).alias("store_rank"),
        store,
        "store_name",
        col("alcohol").cast("double").alias("total_alcohol"),
        percent(col("alcohol"), first("alcohol").over(rank_window)).alias("share_pct"),
    ).filter("store_rank > 0")


def compute_moving_average(
    sales: DataFrame, lookup: DataFrame, days: int = 28
) -> DataFrame:
    """Return each city's daily alcohol total with its moving average and year-to-date total.

    The average covers the trailing ``days`` calendar days, counting days without sales as 0.
    """
    trailing_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("sale_day"))
        .rangeBetween(1 - days, 0)
    )
    ytd_window = cumulative_window(["city", F.year("sale_day")], ["sale_day"])
    return aggregate_daily_city_alcohol(sales, lookup).select(
        "city",
        "sale_day",
        col("alcohol").cast("double").alias("total_alcohol"),
        (F.sum("alcohol").over(trailing_window).cast("double") / days).alias(
            f"avg_{days}d"
        ),
        F.sum("alcohol").over(ytd_window).cast("double").alias("year_to_date"),
    )


def compute_seasonality(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return mean daily alcohol by month and weekday, and its ratio to the overall daily mean.

    Days without sales count as 0.
    """

    def build_season_keys(date_col: str) -> list[Column]:
        return [
            month(date_col).alias("month"),
            (weekday(date_col) + 1).alias("weekday"),
        ]

    seasonal_totals = (
        enrich_with_alcohol(sales, lookup)
        .groupBy(*build_season_keys("sale_day"))
        .agg(
            F.sum("alcohol").alias("alcohol"),
            F.min("sale_day").alias("start"),
            F.max("sale_day").alias("end"),
        )
    )
    # There are at most 12 * 7 (month, weekday) groups, so they fit in a single row along with the date range.
    overall = seasonal_totals.agg(
        sequence(F.min("start"), F.max("end")).alias("calendar"),
        F.sum("alcohol").alias("alcohol"),
        map_from_entries(
            collect_list(struct(struct("month", "weekday"), "alcohol"))
        ).alias("sold"),
    )
    calendar_days = overall.select(
        "sold",
        ratio(col("alcohol"), size("calendar")).alias("usual"),
        explode("calendar").alias("day"),
    ).select(
        *build_season_keys("day"),
        "usual",
        try_element_at("sold", struct(*build_season_keys("day"))).alias("alcohol"),
    )
    daily_mean = ratio(zeroifnull(first("alcohol")), count("*"))
    return calendar_days.groupBy("month", "weekday").agg(
        count("*").alias("day_count"),
        daily_mean.alias("avg_daily_alcohol"),
        ratio(daily_mean, first("usual")).alias("seasonal_index"),
    )


def compute_weekly_drawdown(
    sales: DataFrame, lookup: DataFrame, weeks: int = 13
) -> DataFrame:
    """Compute the drawdown of each city's weekly alcohol total over its last ``weeks`` weeks with positive sales."""
    weekly_totals = (
        enrich_city_sales(sales, lookup)
        .groupBy("city", trunc("sale_day", "week").alias("week_start"))
        .agg(F.sum("alcohol").cast("double").alias("total_alcohol"))
        .filter("total_alcohol > 0")
    )
    city_window = Window.partitionBy("city").orderBy("week_start")
    with_peaks = weekly_totals.withColumns(
        {
            "peak_alcohol": frame_max("total_alcohol", city_window, weeks),
            "position": row_number().over(city_window),
        }
    )
    drawdown = drawdown_pct(col("total_alcohol"), col("peak_alcohol"))
    return (
        with_peaks.filter(col("position") >= weeks)
        .drop("position")
        .withColumn("drawdown_pct", drawdown)
    )


def find_outlier_days(
    sales: DataFrame, lookup: DataFrame, min_days: int = 10, cutoff: float = 3.5
) -> DataFrame:
    """Find days whose alcohol total is more than ``cutoff`` robust standard deviations from the city median."""
    city_window = Window.partitionBy("city")
    deviation = col("total_alcohol") - col("median_alcohol")
    return (
        aggregate_daily_city_alcohol(sales, lookup)
        .select(
            "city", "sale_day", col("alcohol").cast("double").alias("total_alcohol")
        )
        .withColumns(
            {
                "median_alcohol": median("total_alcohol").over(city_window),
                "days": count("*").over(city_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("mad", median(F.abs(deviation)).over(city_window))
        .withColumn("score", ratio(deviation, MAD_TO_SIGMA * col("mad")))
        .filter(F.abs("score") > cutoff)
        .drop("days")
    )


def aggregate_daily_city_alcohol(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the exact ``alcohol`` total per normalized city and ``sale_day``."""
    return (
        enrich_city_sales(sales, lookup)
        .groupBy("city", "sale_day")
        .agg(F.sum("alcohol").alias("alcohol"))
    )
