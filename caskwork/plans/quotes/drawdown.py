"""Per-symbol drawdowns: the percentage decline of a closing price from an earlier peak.

Each symbol's quotes are ordered by day, then close. Windows are row-based, so date gaps do not affect them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    isnull,
    lead,
    left,
    length,
    struct,
    substring_index,
    when,
)

from caskwork.functions.dates import date_to_epoch_millis
from caskwork.functions.measures import drawdown_pct, is_deep_drawdown
from caskwork.operators.ordered import cumulative_window, trailing_max
from caskwork.operators.validation import get_rejects_path, apply_error_policy
from caskwork.plans.quotes.loading import QUOTE_COLUMNS, validate_quotes
from caskwork.storage import files
from caskwork.storage.delimited import read_delimited, write_delimited
from caskwork.storage.scratch import materialize

DEFAULT_WINDOW_SIZE = 25
QUOTE_ORDER = ("quote_day", "close")


def with_drawdowns(
    quotes: DataFrame, window_sizes: dict[str, int], stored: bool = False
) -> DataFrame:
    """Add ``quote_no`` and one drawdown column per named window, null until that window is full.

    The input is scanned more than once, so it is materialized to scratch first unless already ``stored``.
    """
    source = quotes if stored else materialize(quotes, "quotes")
    peaks = trailing_max(source, "close", ["symbol"], QUOTE_ORDER, window_sizes)
    drawdowns = {
        name: when(col("position") >= n, drawdown_pct(col("close"), col(name)))
        for name, n in window_sizes.items()
    }
    return peaks.withColumns(drawdowns).withColumnRenamed("position", "quote_no")


def compute_rolling_drawdown(
    quotes: DataFrame, n: int = DEFAULT_WINDOW_SIZE, stored: bool = False
) -> DataFrame:
    """Compute ``drawdown_pct`` over each symbol's trailing ``n`` quotes, dropping incomplete windows."""
    return with_drawdowns(quotes, {"drawdown_pct": n}, stored).filter(
        col("quote_no") >= n
    )


def run_rolling_drawdown(
    lines: DataFrame,
    output_path: str,
    n: int = DEFAULT_WINDOW_SIZE,
    on_error: str = "fail",
    ordered: bool = False,
) -> None:
    """Write a ``symbol:ts_ms<TAB>drawdown_pct`` line to a new directory for each quote with a full window."""
    if n < 1:
        raise ValueError(f"a frame needs at least one quote, not {n}")
    files.require_path_absent(lines.sparkSession, output_path)
    quotes = apply_error_policy(
        validate_quotes(lines), QUOTE_COLUMNS, on_error, get_rejects_path(output_path)
    )
    key = concat_ws(":", "symbol", date_to_epoch_millis("quote_day")).alias("key")
    report = compute_rolling_drawdown(quotes, n, stored=on_error == "drop").select(
        key, "drawdown_pct"
    )
    write_delimited(report, output_path, "\t", order_by=["key"] if ordered else [])


def read_rolling_drawdown(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``run_rolling_drawdown`` as ``symbol``, ``ts_ms`` and ``drawdown_pct``."""
    millis = substring_index("key", ":", -1)
    return read_delimited(spark, path, "key string, drawdown_pct double", "\t").select(
        left("key", length("key") - length(millis) - 1).alias("symbol"),
        millis.cast("bigint").alias("ts_ms"),
        "drawdown_pct",
    )


def compare_drawdown_windows(
    quotes: DataFrame, window_sizes: Sequence[int] = (5, DEFAULT_WINDOW_SIZE, 250)
) -> DataFrame:
    """Return every quote with a ``drawdown_<n>`` column for each window size."""
    sizes_by_column = {f"drawdown_{n}": n for n in window_sizes}
    return with_drawdowns(quotes, sizes_by_column).select(
        "symbol", "quote_no", "quote_day", "close", *sizes_by_column
    )


def compute_daily_lows(quotes: DataFrame, n: int = DEFAULT_WINDOW_SIZE) -> DataFrame:
    """Return each symbol's daily minimum rolling ``drawdown_pct``, limiting it to one row per calendar day."""
    return (
        compute_rolling_drawdown(quotes, n)
        .groupBy("symbol", "quote_day")
        .agg(F.min("drawdown_pct").alias("drawdown_pct"))
    )


def find_drawdown_episodes(
    quotes: DataFrame, n: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Find runs of consecutive quoted days on which a symbol is at least 10% below its rolling peak."""
    symbol_window = Window.partitionBy("symbol").orderBy("quote_day")
    daily_lows = compute_daily_lows(quotes, n).withColumn(
        "deep", is_deep_drawdown("drawdown_pct")
    )
    with_episode_keys = daily_lows.withColumns(
        {
            "calm_days_before": count_if(~col("deep")).over(symbol_window),
            "is_last": lead("quote_day").over(symbol_window).isNull(),
        }
    )
    episodes = with_episode_keys.filter("deep").groupBy("symbol", "calm_days_before")
    return episodes.agg(
        F.min("quote_day").alias("start_day"),
        F.max("quote_day").alias("end_day"),
        count("*").alias("day_count"),
        F.min("drawdown_pct").alias("worst_pct"),
        bool_or("is_last").alias("ongoing"),
    ).drop("calm_days_before")


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown over its daily highs, with the peak, trough and recovery dates.

    A drawdown that rounds to 0 at nine decimal places is reported as exactly 0 with null dates.
    """
    daily_highs = (
        quotes.filter("close > 0")
        .groupBy("symbol", "quote_day")
        .agg(F.max("close").alias("close"))
    )
    peak = F.max(struct("close", "quote_day")).over(
        cumulative_window(["symbol"], ["quote_day"])
    )
    # Round so that ties resolve to the earliest trough despite floating-point error.
    depth = F.round("drawdown", 9).alias("depth")
    trough = F.min(struct(depth, "quote_day", "peak")).over(
        Window.partitionBy("symbol")
    )
    daily_drawdowns = (
        daily_highs.withColumn("peak", peak)
        .withColumn("drawdown", drawdown_pct(col("close"), col("peak.close")))
        .withColumn("trough", trough)
        .withColumn("trough", when(col("trough.depth") < 0, col("trough")))
    )
    is_recovered = expr("quote_day > trough.quote_day AND close >= trough.peak.close")
    return daily_drawdowns.groupBy("symbol").agg(
        count("*").alias("day_count"),
        F.min(when(isnull("trough"), 0.0).otherwise(col("drawdown"))).alias(
            "max_drawdown_pct"
        ),
        first("trough.peak.quote_day").alias("peak_day"),
        first("trough.quote_day").alias("trough_day"),
        F.min(when(is_recovered, col("quote_day"))).alias("recovery_day"),
    )
