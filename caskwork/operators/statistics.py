"""Exact order statistics and least-squares fits over groups of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from caskwork.operators.joins import join_aggregate
from caskwork.operators.ordered import running_total
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import materialize

register_pickle_by_value(__name__)

# A variable is treated as collinear if its residual sum of squares is at most this fraction of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-12


def median_of_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group from materialized value counts.

    Spark's built-in exact median holds all of a group's distinct values in the memory of a single task.
    """
    sizes_df = counts_df.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    ranked_df = join_aggregate(
        running_total(counts_df, col(count_col), keys, [value_col], "_through"),
        sizes_df,
        keys,
    )
    midpoint = col("_size") / 2
    middle_df = ranked_df.filter(
        (col("_through") >= midpoint) & (col("_through") - col(count_col) <= midpoint)
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).alias("median"))


def with_mean_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each value's 1-based rank within its group, assigning ties their average rank."""
    counts_df = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("_ties")), "value-counts"
    )
    ranked_df = running_total(counts_df, col("_ties"), keys, [value_col], "_through")
    rank = col("_through") - (col("_ties") - 1) / 2
    return df.join(
        ranked_df.select(*keys, value_col, rank.alias(output_col)),
        [*keys, value_col],
        "left",
    )


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null for fewer than three pairs or a constant column."""
    coefficient = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    is_defined = (
        (regr_count(y, x) >= 3)
        & has_variance(x)
        & has_variance(y)
        & coefficient.isNotNull()
    )
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), coefficient)))


def has_variance(column: str) -> Column:
    """Return an aggregate that checks whether values differ by more than floating-point rounding error."""
    return F.max(column) - F.min(column) > 1e-14 * F.max(F.abs(column))


def fit_two_predictor_ols(
    df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str
) -> DataFrame:
    """Fit ``y = intercept + slope1 * x1 + slope2 * x2`` per group by ordinary least squares.

    Returns ``row_count`` and the coefficients, which are null unless the solution is unique.
    """
    moments_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        (has_variance(x1) & has_variance(x2)).alias("both_vary"),
        *(
            avg(column).alias(name)
            for name, column in {"mean1": x1, "mean2": x2, "mean_y": y}.items()
        ),
        var_pop(x1).alias("s11"),
        var_pop(x2).alias("s22"),
        covar_pop(x1, x2).alias("s12"),
        covar_pop(x1, y).alias("s1y"),
        covar_pop(x2, y).alias("s2y"),
    )
    determinant = expr("s11 * s22 - s12 * s12")
    is_full_rank = expr("row_count >= 3 AND both_vary") & (
        determinant > COLLINEARITY_TOLERANCE * expr("s11 * s22")
    )
    slopes_df = moments_df.withColumn(
        "determinant", when(is_full_rank, determinant)
    ).withColumns(
        {
            "slope1": expr("(s22 * s1y - s12 * s2y) / determinant"),
            "slope2": expr("(s11 * s2y - s12 * s1y) / determinant"),
        }
    )
    intercept = expr("mean_y - slope1 * mean1 - slope2 * mean2")
    return slopes_df.select(
        *keys, "row_count", intercept.alias("intercept"), "slope1", "slope2"
    )


def fixed_effects_slope(
    df: DataFrame, group_col: str, unit: str, period: str, x: str, y: str
) -> DataFrame:
    """Estimate the ``slope`` of y on x per group, with unit and period fixed effects.

    Exact for unbalanced panels. Demeaning within each unit removes the unit effects, so any number of units
    is supported. Spark aggregates the remaining normal equations, which have one unknown per period, and a
    single task solves them. Requires few periods, such as calendar years, and one row per unit and period.
    Also returns ``row_count`` and ``unit_count``.
    """
    units_df = df.groupBy(group_col, unit).agg(
        collect_list(struct(period, x, y)).alias("observed"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
    )
    dx = col(x) - col("mean_x")
    dy = col(y) - col("mean_y")
    terms = {
        "dx": dx,
        "dy": dy,
        "dx_dx": dx * dx,
        "dx_dy": dx * dy,
        "x_x": col(x) * col(x),
    }
    pair_sums_df = (
        units_df.select(
            group_col,
            "mean_x",
            "mean_y",
            col("observed")[period].alias("periods"),
            inline("observed"),
        )
        .withColumn("other_period", explode("periods"))
        .groupBy(group_col, col(period).alias("period"), "other_period")
        .agg(
            count("*").alias("rows"),
            F.sum(1 / size("periods")).alias("overlap"),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )
    )
    group_type = df.schema[group_col].dataType.simpleString()
    return pair_sums_df.groupBy(group_col).applyInArrow(
        lambda table: _partial_out_period_effects(table).add_column(
            0, group_col, table[group_col][:1]
        ),
        f"{group_col} {group_type}, row_count bigint, unit_count bigint, slope double",
    )


def _partial_out_period_effects(table: pa.Table) -> pa.Table:
    """Compute one group's slope from its sums per period pair, partialling out the period fixed effects."""
    sums = {
        name: column.to_numpy()
        for name, column in zip(table.column_names, table.sort_by("period"))
    }
    is_diagonal = sums["period"] == sums["other_period"]
    periods = sums["period"][is_diagonal]
    gram = np.diag(sums["rows"][is_diagonal].astype(float))
    indices = np.searchsorted(periods, sums["period"]), np.searchsorted(
        periods, sums["other_period"]
    )
    gram[indices] -= sums["overlap"]
    x_effects = (
        np.linalg.pinv(gram, rcond=1e-11, hermitian=True) @ sums["dx"][is_diagonal]
    )
    residual_sxx = (
        sums["dx_dx"][is_diagonal].sum() - x_effects @ sums["dx"][is_diagonal]
    )
    residual_sxy = (
        sums["dx_dy"][is_diagonal].sum() - x_effects @ sums["dy"][is_diagonal]
    )
    is_identified = (
        residual_sxx > COLLINEARITY_TOLERANCE * sums["x_x"][is_diagonal].sum()
    )
    return pa.table(
        {
            "row_count": [int(sums["rows"][is_diagonal].sum())],
            "unit_count": [round(sums["overlap"][is_diagonal].sum())],
            "slope": pa.array(
                [residual_sxy / residual_sxx if is_identified else None], pa.float64()
            ),
        }
    )
