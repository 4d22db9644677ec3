"""Market-wide quote metrics and their comparison with alcohol sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead, struct

from caskwork.functions.measures import is_deep_drawdown, percent
from caskwork.operators.calendar import join_asof_day, build_day_index
from caskwork.operators.joins import broadcast_if_small
from caskwork.plans.quotes.drawdown import compute_daily_lows
from caskwork.plans.sales.consumption import aggregate_daily_city_alcohol
from caskwork.storage.scratch import materialize


def compute_market_breadth(quotes: DataFrame) -> DataFrame:
    """Return each day's mean drawdown, share of symbols in deep drawdown and symbol with the worst drawdown."""
    worst = F.min(struct(F.round("drawdown_pct", 6), "symbol", "drawdown_pct"))
    deep_count = count_if(is_deep_drawdown("drawdown_pct"))
    return (
        compute_daily_lows(quotes)
        .groupBy("quote_day")
        .agg(
            count("*").alias("symbol_count"),
            avg("drawdown_pct").alias("mean_drawdown_pct"),
            deep_count.alias("deep_count"),
            percent(deep_count, count("*")).alias("deep_pct"),
            worst["symbol"].alias("worst_symbol"),
            worst["drawdown_pct"].alias("worst_pct"),
        )
    )


def join_alcohol_with_market(
    sales: DataFrame, lookup: DataFrame, quotes: DataFrame
) -> DataFrame:
    """As-of join each city's daily alcohol total to the latest market breadth on or before the sale date."""
    market_columns = ["quote_day", "mean_drawdown_pct", "deep_pct"]
    market = materialize(
        compute_market_breadth(quotes).select(*market_columns), "market-days"
    )
    joined = join_asof_day(
        aggregate_daily_city_alcohol(sales, lookup), "sale_day", market, "quote_day"
    )
    return joined.select(
        "city",
        "sale_day",
        col("alcohol").cast("double").alias("total_alcohol"),
        *market_columns
    )


def find_quote_gaps(quotes: DataFrame) -> DataFrame:
    """Find runs of missing trading days per symbol. A trading day is any day on which some symbol is quoted."""
    symbol_days = materialize(
        quotes.select("symbol", "quote_day").distinct(), "quoted-days"
    )
    trading_days = build_day_index(symbol_days, "quote_day", "trading_day")
    symbol_window = Window.partitionBy("symbol").orderBy("quote_day")
    intervals = symbol_days.join(broadcast_if_small(trading_days), "quote_day").select(
        "symbol",
        col("quote_day").alias("last_day"),
        lead("quote_day").over(symbol_window).alias("next_day"),
        (lead("trading_day").over(symbol_window) - col("trading_day") - 1).alias(
            "missing_days"
        ),
    )
    return intervals.filter("missing_days > 0")
