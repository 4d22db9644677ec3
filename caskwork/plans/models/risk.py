"""Predict the probability that a symbol will be in deep drawdown a few quote days ahead."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lead,
    lit,
    rint,
    year,
)

from caskwork.functions.measures import DEEP_DRAWDOWN_PCT, is_deep_drawdown
from caskwork.plans.quotes.drawdown import DEFAULT_WINDOW_SIZE, with_drawdowns
from caskwork.storage.scratch import materialize

VOLATILITY_DAYS = 20
FEATURES = ("headroom", "lasting_headroom", "lasting_headroom_in_moves")
GRID_STEP = 0.05


def build_labelled_days(quotes: DataFrame, horizon: int) -> DataFrame:
    """Build ``FEATURES`` and a ``label`` for each symbol and day with a known outcome, observed on ``label_day``.

    Features have no look-ahead. The most predictive is the drawdown over a window shortened by ``horizon``,
    since only the peaks within it will still be in the full window on the label day.
    """
    window_sizes = {
        "drawdown": DEFAULT_WINDOW_SIZE,
        "lasting": max(1, DEFAULT_WINDOW_SIZE - horizon),
    }
    daily_drawdowns = (
        with_drawdowns(quotes, window_sizes)
        .filter(col("quote_no") >= DEFAULT_WINDOW_SIZE)
        .groupBy("symbol", "quote_day")
        .agg(*(greatest(lit(-100.0), F.min(name)).alias(name) for name in window_sizes))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("quote_day")
    abs_change = F.abs(col("drawdown") - lag("drawdown").over(symbol_window))
    daily_metrics = daily_drawdowns.withColumns(
        {
            "label": is_deep_drawdown(lead("drawdown", horizon).over(symbol_window)),
            "label_day": lead("quote_day", horizon).over(symbol_window),
            "move": coalesce(abs_change, lit(1.0)),
        }
    ).withColumn(
        "volatility",
        avg("move").over(symbol_window.rowsBetween(1 - VOLATILITY_DAYS, 0)),
    )

    def compute_threshold_distance(drawdown_col: str, scale: Column | float) -> Column:
        return asinh((col(drawdown_col) - DEEP_DRAWDOWN_PCT) / scale)

    volatility = col("volatility") + 0.5
    features = [
        compute_threshold_distance("drawdown", 5.0),
        compute_threshold_distance("lasting", 5.0),
        compute_threshold_distance("lasting", volatility),
    ]
    labelled_days = daily_metrics.filter("label_day IS NOT NULL").withColumns(
        dict(zip(FEATURES, features))
    )
    return labelled_days.select("symbol", "quote_day", "label", "label_day", *FEATURES)


def predict_risk(
    quotes: DataFrame, first_test_year: int, horizon: int = 5
) -> DataFrame:
    """Fit a logistic regression on labels known before ``first_test_year`` and predict ``probability`` from then on."""
    labelled_days = materialize(build_labelled_days(quotes, horizon), "labelled-days")
    intercept, coefficients = _fit_logistic_regression(
        labelled_days.filter(year("label_day") < first_test_year)
    )
    log_odds = sum(
        (coefficient * col(name) for name, coefficient in zip(FEATURES, coefficients)),
        lit(intercept),
    )
    test_set = labelled_days.filter(year("quote_day") >= first_test_year)
    return test_set.select(
        "symbol", "quote_day", "label", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _fit_logistic_regression(training_set: DataFrame) -> tuple[float, list[float]]:
    """Return the fitted intercept and coefficients, or a zero intercept (probability 0.5) for an empty training set.

    All rows are used, but they are first binned by feature value and counted. The fit then iterates over a
    bounded number of weighted bins rather than over the whole history.
    """
    feature_bin = array(
        *(rint(col(name) / GRID_STEP) * GRID_STEP for name in FEATURES)
    ).alias("cell")
    bin_counts = materialize(
        training_set.groupBy(feature_bin, col("label").cast("double")).count(),
        "training-cells",
    )
    if bin_counts.isEmpty():
        return 0.0, []
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    model = estimator.fit(bin_counts.withColumn("features", array_to_vector("cell")))
    return model.intercept, model.coefficients.toArray().tolist()
