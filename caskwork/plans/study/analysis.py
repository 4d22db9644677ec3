"""Statistical analysis of alcohol and crime. Each analysis takes a panel with one row per year and city."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lit,
    ln,
    posexplode,
    sqrt,
    when,
    zeroifnull,
)

from caskwork.functions.measures import percent, ratio
from caskwork.operators.ordered import running_total
from caskwork.operators.statistics import (
    correlation,
    fit_two_predictor_ols,
    fixed_effects_slope,
    with_mean_rank,
)
from caskwork.schemas import OFFENCES
from caskwork.storage.scratch import materialize

PER_CAPITA_COLUMN = "avg_alcohol_consumption"
HEADLINE_RATES = {
    "violent_rate": "violent_crime_total_rate",
    "property_rate": "property_crime_total_rate",
}
# Round to this many decimals before ranking so that floating-point error does not break ties.
RANK_DECIMALS = 9


def compute_yearly_changes(panel: DataFrame) -> DataFrame:
    """Compute each city's year-over-year change in alcohol per capita and crime, for consecutive years only."""
    city_window = Window.partitionBy("city").orderBy("year")

    def diff(column: str) -> Column:
        return col(column) - lag(column).over(city_window)

    previous = lag(PER_CAPITA_COLUMN).over(city_window)
    changes = panel.select(
        "year",
        "city",
        diff(PER_CAPITA_COLUMN).alias("alcohol_change"),
        when(previous > 0, percent(diff(PER_CAPITA_COLUMN), previous)).alias(
            "alcohol_change_pct"
        ),
        *(
            diff(column).alias(f"{name}_change")
            for name, column in HEADLINE_RATES.items()
        ),
        diff("year").alias("years_apart"),
    )
    return changes.filter("years_apart = 1").drop("years_apart")


def compute_correlations(panel: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of crime rate with alcohol per capita by year and offence."""
    keys = ["year", "offence"]
    rates = _unpivot_offence_rates(materialize(panel, "panel"))
    grouped = rates.withColumn(
        PER_CAPITA_COLUMN, when(isnotnull("rate"), col(PER_CAPITA_COLUMN))
    ).groupBy(*keys)
    pearson = grouped.agg(
        count("rate").alias("city_count"),
        correlation(PER_CAPITA_COLUMN, "rate").alias("pearson"),
    )

    rounded = array(
        F.round(PER_CAPITA_COLUMN, RANK_DECIMALS), F.round("rate", RANK_DECIMALS)
    )
    values = rates.filter("rate IS NOT NULL").select(
        *keys, "city", posexplode(rounded).alias("side", "value")
    )
    ranks = (
        with_mean_rank(values, [*keys, "side"], "value", "rank")
        .groupBy(*keys, "city")
        .agg(
            *(
                F.max(when(col("side") == side, col("rank"))).alias(f"rank_{side}")
                for side in (0, 1)
            )
        )
    )
    spearman = ranks.groupBy(*keys).agg(
        correlation("rank_0", "rank_1").alias("spearman")
    )
    return pearson.join(spearman, keys, "left")


def compute_crime_by_quintile(panel: DataFrame) -> DataFrame:
    """Compute population-weighted crime rates for each year's quintiles of cities by alcohol per capita."""
    cities = materialize(
        panel.withColumn("per_head", F.round(PER_CAPITA_COLUMN, RANK_DECIMALS)), "panel"
    )
    city_counts = cities.groupBy("year").agg(count("*").alias("cities"))
    ranked = running_total(cities, lit(1), ["year"], ["per_head", "city"], "place")
    population = col("population")

    def weighted_mean(rate: Column) -> Column:
        return ratio(
            F.sum(rate * population), F.sum(when(rate.isNotNull(), population))
        )

    # Safe to broadcast: city_counts has only one row per year.
    return (
        ranked.join(broadcast(city_counts), "year")
        .groupBy("year", expr("int(5 * (place - 1) div cities) + 1").alias("quintile"))
        .agg(
            count("*").alias("city_count"),
            F.sum(population).alias("population"),
            ratio(F.sum("total_alcohol"), F.sum(population)).alias("alcohol_per_head"),
            *(
                weighted_mean(col(column)).alias(name)
                for name, column in HEADLINE_RATES.items()
            ),
        )
    )


def fit_fixed_effects(panel: DataFrame) -> DataFrame:
    """Estimate the slope of each offence rate on alcohol per capita, with city and year fixed effects."""
    rates = _unpivot_offence_rates(panel).filter("rate IS NOT NULL")
    fits = fixed_effects_slope(
        rates, "offence", unit="city", period="year", x=PER_CAPITA_COLUMN, y="rate"
    )
    return (
        _create_offences_df(panel.sparkSession)
        .join(fits, "offence", "left")
        .select(
            "offence",
            zeroifnull("row_count").alias("row_count"),
            zeroifnull("unit_count").alias("city_count"),
            "slope",
        )
    )


def fit_rate_regression(panel: DataFrame, first_test_year: int) -> DataFrame:
    """Regress each offence rate on alcohol per capita and log population, and report RMSE on the test years."""
    rates = _unpivot_offence_rates(materialize(panel, "panel")).filter(
        "rate IS NOT NULL"
    )
    rates = rates.withColumn("log_population", ln("population"))
    is_training = col("year") < first_test_year
    fits = fit_two_predictor_ols(
        rates.filter(is_training),
        ["offence"],
        "rate",
        PER_CAPITA_COLUMN,
        "log_population",
    )

    error = expr(
        f"intercept + slope1 * {PER_CAPITA_COLUMN} + slope2 * log_population - rate"
    )
    # There is one fit per offence, so at most ten rows are broadcast.
    test_set = rates.filter(~is_training).join(broadcast(fits), "offence", "left")
    metrics = test_set.groupBy("offence").agg(
        count("*").alias("test_count"), sqrt(avg(error * error)).alias("test_rmse")
    )
    results = (
        _create_offences_df(panel.sparkSession)
        .join(fits, "offence", "left")
        .join(metrics, "offence", "left")
    )
    return results.select(
        "offence",
        zeroifnull("row_count").alias("train_count"),
        zeroifnull("test_count").alias("test_count"),
        "intercept",
        col("slope1").alias("alcohol_coef"),
        col("slope2").alias("log_population_coef"),
        "test_rmse",
    )


def _unpivot_offence_rates(panel: DataFrame) -> DataFrame:
    """Unpivot the panel to one row per year, city and offence, with a nullable ``rate`` column."""
    map_entries = ", ".join(f"'{name}', {name}_rate" for name in OFFENCES)
    return panel.selectExpr(
        "year",
        "city",
        "population",
        PER_CAPITA_COLUMN,
        f"explode(map({map_entries})) AS (offence, rate)",
    )


def _create_offences_df(spark: SparkSession) -> DataFrame:
    return spark.tvf.explode(lit(list(OFFENCES))).toDF("offence")
