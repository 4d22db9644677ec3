"""A year-ahead forecast of each city's monthly alcohol sales."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    make_date,
    map_from_entries,
    month,
    months_between,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from caskwork.functions.measures import ratio
from caskwork.plans.sales.enrichment import enrich_city_sales
from caskwork.storage.scratch import materialize

HALF_LIFE_MONTHS = 12


def forecast_year(sales: DataFrame, lookup: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` for every city with prior sales, using only those prior sales.

    A single city's monthly sales are too noisy to estimate seasonality, so all cities share one seasonal
    profile and each contributes only its level, an exponentially weighted mean of its history. Returns
    ``forecast_alcohol``, ``actual_alcohol`` and the ``naive_alcohol`` baseline (the same month a year earlier).
    """
    year_start = lit(datetime.date(year, 1, 1))
    by_city_month = enrich_city_sales(sales, lookup).groupBy(
        "city", trunc("sale_day", "month").alias("sale_month")
    )
    monthly_totals = materialize(
        by_city_month.agg(F.sum("alcohol").alias("alcohol")), "monthly-alcohol"
    )
    decay_weight = F.pow(
        0.5, months_between(year_start, "sale_month") / HALF_LIFE_MONTHS
    )
    history = monthly_totals.filter(col("sale_month") < year_start).withColumn(
        "weight", decay_weight
    )

    levels = history.groupBy("city").agg(
        F.sum(col("weight") * col("alcohol")).alias("level")
    )
    city_months = levels.withColumn("month", explode(sequence(lit(1), lit(12))))
    actuals = (
        monthly_totals.filter(F.year("sale_month").isin(year - 1, year))
        .groupBy("city", month("sale_month").alias("month"))
        .agg(
            F.sum(when(col("sale_month") >= year_start, col("alcohol"))).alias(
                "actual"
            ),
            F.sum(when(col("sale_month") < year_start, col("alcohol"))).alias("naive"),
        )
    )
    profile = _compute_monthly_profile(history).scalar()
    seasonal_mean = coalesce(
        try_element_at(profile["by_month"], col("month")), profile["usual"]
    )
    return city_months.join(actuals, ["city", "month"], "left").select(
        "city",
        make_date(lit(year), "month", lit(1)).alias("sale_month"),
        zeroifnull("actual").cast("double").alias("actual_alcohol"),
        zeroifnull("naive").cast("double").alias("naive_alcohol"),
        greatest(
            lit(0.0), ratio(col("level") * seasonal_mean, profile["exposure"])
        ).alias("forecast_alcohol"),
    )


def _compute_monthly_profile(history: DataFrame) -> DataFrame:
    """Return the seasonal profile as a single struct: mean all-city sales per calendar month (``by_month``), a
    fallback for unseen months (``usual``), and the weighted sum of those means over the history (``exposure``).
    """
    market_totals = history.groupBy("sale_month", "weight").agg(
        F.sum("alcohol").cast("double").alias("alcohol")
    )
    monthly_means = market_totals.groupBy(month("sale_month").alias("month")).agg(
        greatest(lit(0.0), avg("alcohol")).alias("typical"),
        F.sum("weight").alias("weight"),
    )
    return monthly_means.agg(
        struct(
            map_from_entries(collect_list(struct("month", "typical"))).alias(
                "by_month"
            ),
            avg("typical").alias("usual"),
            F.sum(col("typical") * col("weight")).alias("exposure"),
        )
    )
