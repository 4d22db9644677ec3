"""Streaming quote jobs. Each takes a stream of lines, a destination, and ``every`` as in ``run_batches``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from caskwork.functions.dates import date_to_epoch_millis
from caskwork.functions.measures import drawdown_pct, is_deep_drawdown
from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.ordered import cumulative_window
from caskwork.operators.validation import split_valid_and_rejected
from caskwork.plans.quotes.drawdown import (
    QUOTE_ORDER,
    DEFAULT_WINDOW_SIZE,
    with_drawdowns,
)
from caskwork.plans.quotes.loading import (
    QUOTE_COLUMNS,
    validate_quotes,
    parse_valid_quotes,
)
from caskwork.storage.merge import (
    add_totals,
    repartition_for_write,
    merge,
    get_partition_values,
)
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet
from caskwork.streaming.runner import read_batch_lines, run_batches

WATCHLIST_BUCKETS = 16
SYMBOL_MONTH = ["symbol", "quote_month"]
HISTORY_COLUMNS = (*QUOTE_COLUMNS, "drawdown_pct", "quote_month")


def maintain_drawdown_history(
    lines: DataFrame,
    destination: str,
    every: str | None = None,
    n: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Maintain all quotes and their rolling drawdowns in ``history``; invalid lines go to ``rejected_lines``.

    A late quote is inserted in date order and can affect only the next n - 1 rows. The small ``monthly_counts``
    table determines which months those rows and their window frames span. Each batch reads only those
    months, and rewrites only the ones with new or changed rows.
    """

    def process_batch(batch_df: DataFrame, tables: TableSet) -> None:
        new_quotes, rejected_df = split_valid_and_rejected(
            validate_quotes(read_batch_lines(batch_df)), QUOTE_COLUMNS
        )
        new_quotes = new_quotes.withColumn("quote_month", trunc("quote_day", "month"))
        if "history" in tables:
            drawdowns_df, replaced_months = _recompute_history(tables, new_quotes, n)
        else:
            drawdowns_df = with_drawdowns(new_quotes, {"drawdown_pct": n}, stored=True)
            replaced_months = []
        history_df = repartition_for_write(
            drawdowns_df.select(*HISTORY_COLUMNS), "quote_month"
        )
        tables.replace_partitions("history", history_df, "quote_month", replaced_months)
        counts_df = new_quotes.groupBy(
            *SYMBOL_MONTH, year("quote_month").alias("quote_year")
        ).count()
        add_totals(
            tables,
            "monthly_counts",
            counts_df,
            SYMBOL_MONTH,
            "quote_year",
            count="count",
        )
        tables.append("rejected_lines", rejected_df)

    result_df = (
        run_batches(lines, destination, process_batch, every)
        .read("history")
        .filter("drawdown_pct IS NOT NULL")
    )
    return result_df.select(
        "symbol", date_to_epoch_millis("quote_day").alias("ts_ms"), "drawdown_pct"
    )


def maintain_watchlist(
    lines: DataFrame,
    destination: str,
    every: str | None = None,
    n: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Maintain each symbol's latest drawdown and alert in the ``board`` table; both are null before its nth quote.

    The table also stores each symbol's latest n quotes. A late quote either falls among those or cannot affect the
    drawdown, so no further state is needed. Returns the symbols that have a drawdown.
    """
    latest_first_window = Window.partitionBy("symbol").orderBy(*map(desc, QUOTE_ORDER))

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        recent_quotes = F.slice(
            sort_array(flatten(collect_list("recent")), asc=False), 1, n
        )
        grouped = existing_df.unionByName(updates_df).groupBy("symbol", "bucket")
        return _with_latest_drawdown(
            grouped.agg(
                F.sum("quote_count").alias("quote_count"), recent_quotes.alias("recent")
            ),
            n,
        )

    def process_batch(batch_df: DataFrame, tables: TableSet) -> None:
        quotes = materialize(parse_valid_quotes(read_batch_lines(batch_df)), "quotes")
        # Spark applies the rank limit within each task before the shuffle, so a high-volume symbol does not cause skew.
        latest_df = quotes.withColumn(
            "age", row_number().over(latest_first_window)
        ).filter(col("age") <= n)
        recent_quotes = sort_array(collect_list(struct(*QUOTE_ORDER)), asc=False)
        updates_df = (
            quotes.groupBy("symbol")
            .agg(count("*").alias("quote_count"))
            .join(
                latest_df.groupBy("symbol").agg(recent_quotes.alias("recent")), "symbol"
            )
            .withColumn("bucket", pmod(xxhash64("symbol"), lit(WATCHLIST_BUCKETS)))
        )
        merge(tables, "board", _with_latest_drawdown(updates_df, n), "bucket", combine)

    watchlist_df = run_batches(lines, destination, process_batch, every).read("board")
    return watchlist_df.filter(col("quote_count") >= n).drop("recent", "bucket")


def _with_latest_drawdown(symbols_df: DataFrame, n: int) -> DataFrame:
    latest_quote = get("recent", 0)
    peak_close = array_max("recent.close")
    drawdown = when(
        col("quote_count") >= n, drawdown_pct(latest_quote["close"], peak_close)
    )
    return symbols_df.withColumns(
        {
            "quote_day": latest_quote["quote_day"],
            "close": latest_quote["close"],
            "peak_close": peak_close,
            "drawdown_pct": drawdown,
            "alert": is_deep_drawdown(drawdown),
        }
    )


def _recompute_history(
    tables: TableSet, new_quotes: DataFrame, n: int
) -> tuple[DataFrame, list]:
    """Return the history rows to write, including new quotes, and the month partitions they replace."""
    affected_months = materialize(
        _find_affected_months(tables.read("monthly_counts"), new_quotes, n), "reach"
    )
    months_to_recompute = broadcast_if_small(affected_months.filter("revisable"))
    existing_df = tables.read(
        "history", get_partition_values(affected_months, "quote_month")
    ).join(broadcast_if_small(affected_months), SYMBOL_MONTH)

    recomputed_df = with_drawdowns(
        existing_df.select(*new_quotes.columns).union(new_quotes), {"drawdown_pct": n}
    )
    recomputed_df = materialize(
        recomputed_df.join(months_to_recompute, SYMBOL_MONTH).select(*HISTORY_COLUMNS),
        "recomputed",
    )
    changed_months = get_partition_values(
        recomputed_df.exceptAll(existing_df.select(*HISTORY_COLUMNS)), "quote_month"
    )
    unchanged_df = tables.read("history", changed_months).join(
        months_to_recompute, SYMBOL_MONTH, "left_anti"
    )
    return (
        recomputed_df.filter(col("quote_month").isin(changed_months)).unionByName(
            unchanged_df
        ),
        changed_months,
    )


def _find_affected_months(
    monthly_counts: DataFrame, new_quotes: DataFrame, n: int
) -> DataFrame:
    """Return each symbol's months within one window of a new quote; its month and later ones are ``revisable``."""
    new_quote_months = new_quotes.select(
        *SYMBOL_MONTH, lit(True).alias("is_new")
    ).distinct()
    months_df = (
        monthly_counts.join(new_quote_months, "symbol", "left_semi")
        .join(new_quote_months, SYMBOL_MONTH, "full")
        .fillna(0, "count")
    )
    asc_window = cumulative_window(["symbol"], ["quote_month"])
    desc_window = cumulative_window(["symbol"], [desc("quote_month")])
    end_offset = col("end")
    start_offset = col("end") - col("count")
    rows_since_new = start_offset - F.max(when(col("is_new"), end_offset)).over(
        asc_window
    )
    rows_until_new = (
        F.min(when(col("is_new"), start_offset)).over(desc_window) - end_offset
    )
    return (
        months_df.withColumn("end", F.sum("count").over(asc_window))
        .withColumns(
            {
                "revisable": col("is_new") | (rows_since_new < n - 1),
                "leads_in": rows_until_new < n - 1,
            }
        )
        .filter("revisable OR leads_in")
        .select(*SYMBOL_MONTH, "revisable")
    )
