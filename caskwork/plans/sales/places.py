"""Store history (SCD Type 2) and entity resolution for stores and cities, derived from sales lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lag,
    lead,
    min_by,
    posexplode,
    row_number,
    struct,
)

from caskwork.functions.dates import sale_day
from caskwork.functions.text import normalize_name
from caskwork.operators.components import build_edges_by_key, with_connected_component
from caskwork.operators.joins import join_aggregate
from caskwork.operators.parsing import evaluate_once
from caskwork.operators.similarity import find_similar_pairs
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet


def build_store_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each store's name and address; ``valid_to`` is exclusive.

    Each day uses its most recently loaded line. Reverting to earlier values creates a new version.
    """
    valid_sales = sales.filter(
        "store_number IS NOT NULL AND store_name IS NOT NULL AND address IS NOT NULL"
    )
    dated_sales = evaluate_once(valid_sales, day=sale_day(col("sale_date"))).filter(
        "day IS NOT NULL"
    )
    latest = F.max(struct("loaded_at", struct("store_name", "address").alias("state")))
    daily_states = dated_sales.groupBy("store_number", "day").agg(
        latest["state"].alias("state")
    )
    store_window = Window.partitionBy("store_number").orderBy("day")
    changes = daily_states.withColumn("before", lag("state").over(store_window)).filter(
        "NOT state <=> before"
    )
    return changes.select(
        "store_number",
        row_number().over(store_window).alias("version_no"),
        "state.*",
        col("day").alias("valid_from"),
        lead("day").over(store_window).alias("valid_to"),
    )


def run_store_history(sales: DataFrame, destination: str) -> DataFrame:
    """Rebuild the ``store_history`` table in ``destination`` and return it."""
    tables = TableSet(sales.sparkSession, destination)
    tables.overwrite("store_history", build_store_history(sales))
    tables.publish()
    return tables.read("store_history")


def group_linked_stores(sales: DataFrame) -> DataFrame:
    """Group store numbers into connected components, linked by a shared name or address within a city."""
    store_rows = sales.filter("store_number IS NOT NULL").select(
        "store_number", "city", "store_name", "address"
    )
    sites = materialize(store_rows.distinct(), "store-sites")
    match_keys = sites.select(
        "store_number",
        normalize_name("city").alias("city"),
        posexplode(
            array(normalize_name("store_name"), normalize_name("address"))
        ).alias("kind", "mark"),
    ).filter("city != '' AND mark != ''")
    edges = build_edges_by_key(match_keys, "store_number", ["city", "kind", "mark"])
    stores = with_connected_component(
        sites.select("store_number").distinct(), "store_number", edges, "group_id"
    )
    group_sizes = stores.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_aggregate(stores, group_sizes, ["group_id"])


def count_spellings_by_zip(sales: DataFrame) -> DataFrame:
    """Materialize the ``line_count`` per non-empty normalized city ``spelling`` and ``zip_code``."""
    counts = sales.groupBy(normalize_name("city").alias("spelling"), "zip_code").agg(
        count("*").alias("line_count")
    )
    return materialize(counts.filter("spelling != ''"), "city-spellings")


def group_city_spellings(sales: DataFrame, max_distance: int = 2) -> DataFrame:
    """Cluster city spellings by transitive fuzzy matches within a zip code; the most frequent is canonical."""
    zip_counts = count_spellings_by_zip(sales)
    edges = find_similar_pairs(
        zip_counts, zip_counts, "spelling", max_distance, within=["zip_code"]
    )
    spellings = zip_counts.groupBy("spelling").agg(
        F.sum("line_count").alias("line_count")
    )
    members = with_connected_component(spellings, "spelling", edges, "group")
    groups = members.groupBy("group").agg(
        count("*").alias("group_size"),
        min_by("spelling", struct(-col("line_count"), "spelling")).alias(
            "canonical_city"
        ),
    )
    return join_aggregate(members, groups, ["group"]).drop("group")
