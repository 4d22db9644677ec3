"""Operators on sets of distinct days, whose size is bounded by the date range regardless of the input row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    inline,
    isnotnull,
    least,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from caskwork.operators.joins import broadcast_if_small


def build_day_index(df: DataFrame, day_col: str, index_col: str) -> DataFrame:
    """Return the distinct days in ``day_col``, each with its 0-based index in date order."""
    return _collect_sorted_days(df, day_col).select(
        posexplode("days").alias(index_col, day_col)
    )


def join_asof_day(
    df: DataFrame, day_col: str, daily_df: DataFrame, daily_day_col: str
) -> DataFrame:
    """Left-join each row to the latest row of ``daily_df`` on or before its day, with no lookback limit.

    ``daily_df`` must have at most one row per day and is scanned more than once. Each of its rows is forward-filled
    up to the next one, which turns the as-of join into an equi-join that never sorts ``df``.
    """
    next_days = F.slice("days", 2, size("days")).alias("next_day")
    intervals = _collect_sorted_days(daily_df, daily_day_col).select(
        inline(arrays_zip(col("days").alias(daily_day_col), next_days))
    )
    covered_days = sequence(
        daily_day_col, coalesce(date_sub("next_day", 1), daily_day_col)
    )
    calendar = intervals.select(
        explode(covered_days).alias("_covered_day"), daily_day_col
    )

    max_day = daily_df.agg(F.max(daily_day_col)).scalar()
    keyed_df = df.withColumn(
        "_covered_day", when(isnotnull(day_col), least(col(day_col), max_day))
    )
    # Safe to broadcast: the calendar holds two dates per day, regardless of input size.
    joined_df = keyed_df.join(broadcast(calendar), "_covered_day", "left").drop(
        "_covered_day"
    )
    return joined_df.join(broadcast_if_small(daily_df), daily_day_col, "left")


def _collect_sorted_days(df: DataFrame, day_col: str) -> DataFrame:
    return df.agg(sort_array(collect_set(day_col)).alias("days"))
