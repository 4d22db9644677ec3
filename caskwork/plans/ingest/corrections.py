"""Upsert resent and corrected invoice lines, and incrementally refresh the daily totals derived from them.

A line's current version is the most recently loaded one; ties are broken by litres, dollars, date, city and
category, all descending. This is a total ordering, so merges are idempotent and independent of delivery order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from caskwork.functions.dates import to_utc_date
from caskwork.functions.measures import pure_alcohol, ratio
from caskwork.operators.joins import broadcast_if_small, prevent_broadcast
from caskwork.plans.sales.lines import sale_measure_columns
from caskwork.plans.sales.strengths import join_strength
from caskwork.storage import days
from caskwork.storage.merge import get_partition_values
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet

KEY = "invoice_item_number"
VERSION_ORDER = (
    "loaded_at",
    "liters",
    "price",
    "purchase_date",
    "city",
    "category_name",
)
CURRENT_COLUMNS = (
    KEY,
    "purchase_date",
    "city",
    "category_name",
    "price",
    "liters",
    "loaded_at",
)
TOTALS = ("line_count", "alcohol", "dollars")
MOST_ADJUSTMENTS = 16
EARLIEST_MICROS = -(2**63)


def merge_deliveries(deliveries: Sequence[DataFrame], destination: str) -> DataFrame:
    """Upsert one or more deliveries into the ``current_lines`` table and return it.

    The table holds one row per invoice line and is published after each delivery.
    """
    tables = TableSet(deliveries[0].sparkSession, destination)
    for delivery in deliveries:
        _stage_versions(_get_latest_versions(delivery), tables)
        tables.compact()
        tables.publish()
    return tables.read("current_lines").select(*CURRENT_COLUMNS)


def refresh_daily_totals(
    delivery: DataFrame, lookup: DataFrame, destination: str
) -> TableSet:
    """Upsert a delivery into ``current_lines`` and incrementally update ``daily_totals``.

    Superseded versions are subtracted and their replacements added, giving one signed delta row per affected
    day and city; no totals are written for other days. The deltas are periodically compacted. Each version
    stores the ABV it was aggregated with, so it can be retracted exactly even if the lookup changes later.
    Both tables are published together, so repeating a refresh is a no-op.
    """
    tables = TableSet(delivery.sparkSession, destination)
    superseded = _stage_versions(
        join_strength(_get_latest_versions(delivery), lookup, "left"), tables
    )
    # Stored rows are clustered by day, so each task can partially aggregate them before the shuffle.
    upserted = tables.read_last_write("current_lines").drop(days.PERIOD)

    signed_lines = upserted.withColumn("sign", lit(1)).unionByName(
        superseded.withColumn("sign", lit(-1))
    )
    sign = col("sign")
    alcohol = pure_alcohol(col("liters"), col("abv_pct"))
    deltas = (
        signed_lines.filter(isnotnull("purchase_date") & alcohol.isNotNull())
        .groupBy("sale_day", "city")
        .agg(
            F.sum(sign).alias("line_count"),
            F.sum(_with_sign(sign, alcohol)).alias("alcohol"),
            F.sum(_with_sign(sign, zeroifnull("price"))).alias("dollars"),
        )
        .filter("line_count != 0 OR alcohol != 0 OR dollars != 0")
    )
    if "daily_totals" not in tables or not upserted.isEmpty():
        tables.append("daily_totals", deltas)
    if len(tables.paths("daily_totals")) >= MOST_ADJUSTMENTS:
        tables.overwrite(
            "daily_totals",
            _sum_adjustments(tables.read("daily_totals")).to(
                tables.read("daily_totals").schema
            ),
        )
    tables.compact()
    tables.publish()
    return tables


def read_daily_totals(tables: TableSet) -> DataFrame:
    """Return the last refreshed line count, alcohol and alcohol per dollar by ``sale_day`` and exact ``city``."""
    return _sum_adjustments(tables.read("daily_totals")).select(
        "sale_day",
        "city",
        "line_count",
        col("alcohol").cast("double").alias("total_alcohol"),
        ratio(col("alcohol"), col("dollars")).alias("alcohol_per_dollar"),
    )


def _sum_adjustments(adjustments: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in TOTALS)
    return (
        adjustments.groupBy("sale_day", "city")
        .agg(*agg_exprs)
        .filter("line_count != 0")
    )


def _get_latest_versions(delivery: DataFrame) -> DataFrame:
    """Deduplicate a delivery, keeping the latest version of each invoice line."""
    latest = (
        delivery.withColumns(sale_measure_columns())
        .groupBy(KEY)
        .agg(F.max(struct(*VERSION_ORDER)).alias("version"))
    )
    return latest.select(KEY, "version.*").withColumn(
        "sale_day", to_utc_date("purchase_date")
    )


def _stage_versions(versions: DataFrame, tables: TableSet) -> DataFrame:
    """Stage new and updated lines as the last write to ``current_lines``, and return the rows they supersede.

    Versions no newer than the stored one are ignored, and only periods containing a superseded row are
    rewritten. The table is scanned once for the incoming keys. A matching row loaded before the delivery's
    earliest load time is always superseded; only the other matches (``contested``) need a full comparison.
    """
    load_time = coalesce(unix_micros("loaded_at"), lit(EARLIEST_MICROS))
    observation = Observation()
    upserts = materialize(
        versions.observe(observation, F.min(load_time).alias("earliest")),
        "delivered-versions",
    )
    superseded = upserts.limit(0)
    if "current_lines" in tables:
        needs_comparison = (load_time >= observation.get["earliest"]).alias("contested")
        existing_keys = prevent_broadcast(
            tables.read("current_lines").select(KEY, days.PERIOD, needs_comparison)
        )
        matched_keys = materialize(
            existing_keys.join(broadcast_if_small(upserts.select(KEY)), KEY),
            "known-lines",
        )
        if periods := get_partition_values(
            matched_keys.filter("contested"), days.PERIOD
        ):
            existing_versions = _semi_join_on_key(
                tables.read("current_lines", periods), matched_keys.filter("contested")
            )
            upserts = materialize(
                _filter_newer_versions(upserts, existing_versions), "winning-versions"
            )
            matched_keys = materialize(
                _semi_join_on_key(matched_keys, upserts), "superseded-lines"
            )
        periods = get_partition_values(matched_keys, days.PERIOD)
        superseded = _semi_join_on_key(
            tables.read("current_lines", periods), matched_keys
        )
        days.remove_rows(tables, "current_lines", matched_keys.select(KEY), periods)
    days.append_days(tables, "current_lines", upserts, days.count_rows_per_day(upserts))
    return superseded.select(*upserts.columns)


def _filter_newer_versions(
    versions: DataFrame, existing_versions: DataFrame
) -> DataFrame:
    """Keep versions that are newer than the existing version of their key, or have no existing version."""
    version = struct(*VERSION_ORDER)
    joined = versions.join(
        existing_versions.select(KEY, version.alias("to_beat")), KEY, "left"
    )
    return joined.filter(isnull("to_beat") | (version > col("to_beat"))).select(
        *versions.columns
    )


def _semi_join_on_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(keys.select(KEY)), KEY, "left_semi")


def _with_sign(sign: Column, amount: Column) -> Column:
    # Negate instead of multiplying, which would widen the decimal type and reduce its scale.
    return when(sign > 0, amount).otherwise(-amount)
