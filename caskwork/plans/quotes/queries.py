"""Quote jobs and reports over a data directory. Jobs write to scratch and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from caskwork.plans.quotes import drawdown, loading, market
from caskwork.sources.tables import read_tables, read_table_for_parsing
from caskwork.storage.scratch import scratch_path


def quote_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quote lines into a typed table, with a status giving the reason for each rejected line."""
    lines = read_table_for_parsing(spark, data_dir, "quote_json_lines")
    return loading.run_quote_load(lines, scratch_path(spark, "loaded-quotes"))


def rolling_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each quote's drawdown over its symbol's last 25 closes to a text report and read it back."""
    output_path = scratch_path(spark, "rolling-drawdown")
    drawdown.run_rolling_drawdown(
        read_table_for_parsing(spark, data_dir, "quote_json_lines"),
        output_path,
        on_error="drop",
    )
    return drawdown.read_rolling_drawdown(spark, output_path)


def drawdown_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's drawdown over the last 5, 25 and 250 closes."""
    return drawdown.compare_drawdown_windows(_quotes(spark, data_dir))


def max_drawdown_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's maximum drawdown and its recovery date."""
    return drawdown.compute_max_drawdowns(_quotes(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a symbol stays at least 10% below its rolling peak."""
    return drawdown.find_drawdown_episodes(_quotes(spark, data_dir))


def market_drawdown_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's share of symbols in deep drawdown and the symbol with the worst drawdown."""
    return market.compute_market_breadth(_quotes(spark, data_dir))


def consumption_vs_market_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city's daily alcohol total to the latest market drawdown as of that day."""
    sales, lookup = read_tables(spark, data_dir, "liquor_lines", "strength_lookup")
    return market.join_alcohol_with_market(sales, lookup, _quotes(spark, data_dir))


def quote_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's quotes, where a row-based window spans more days than its size suggests."""
    return market.find_quote_gaps(_quotes(spark, data_dir))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.parse_valid_quotes(
        read_table_for_parsing(spark, data_dir, "quote_json_lines")
    )
