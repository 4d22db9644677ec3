"""Streaming sales jobs. Each takes a stream, a destination, and ``every`` as in ``run_batches``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, trunc, when

from caskwork.functions.dates import sale_day
from caskwork.functions.measures import pure_alcohol
from caskwork.functions.text import remove_quotes
from caskwork.operators.joins import join_null_safe, join_aggregate
from caskwork.operators.parsing import evaluate_once
from caskwork.operators.validation import split_valid_and_rejected
from caskwork.plans.ingest.bulk import stage_downloads
from caskwork.plans.sales.categories import validate_category_lines
from caskwork.plans.sales.consumption import consumption_columns
from caskwork.plans.sales.enrichment import enrich_with_alcohol
from caskwork.plans.sales.lines import sale_measure_columns
from caskwork.plans.sales.strengths import join_strength
from caskwork.plans.study import rates
from caskwork.schemas import ENRICHED_FIELDS, SALES_FIELDS
from caskwork.storage.merge import (
    add_totals,
    repartition_for_write,
    deduplicate_and_repartition,
    get_partition_values,
    upsert,
)
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet
from caskwork.streaming.runner import (
    read_batch_downloads,
    read_batch_lines,
    run_batches,
)


def keep_category_counts(
    lines: DataFrame, destination: str, every: str | None = None
) -> DataFrame:
    """Maintain the ``category_counts`` table from CSV lines; invalid lines go to ``rejected_lines``."""

    def process_batch(batch_df: DataFrame, tables: TableSet) -> None:
        counts_df, rejected_df = split_valid_and_rejected(
            validate_category_lines(read_batch_lines(batch_df)),
            ["category_name"],
            counted=True,
        )
        counts_df = counts_df.withColumnRenamed("count", "sales_count")
        if "category_counts" in tables:
            combined_df = counts_df.unionByName(tables.read("category_counts"))
            counts_df = combined_df.groupBy("category_name").agg(
                F.sum("sales_count").alias("sales_count")
            )
        tables.overwrite("category_counts", counts_df)
        tables.append("rejected_lines", rejected_df)

    return run_batches(lines, destination, process_batch, every).read("category_counts")


def maintain_enriched_sales(
    sales_stream: DataFrame,
    lookup_df: DataFrame,
    destination: str,
    every: str | None = None,
) -> DataFrame:
    """Enrich sales with their pure alcohol volume and append them to the ``enriched_sales`` table.

    Sales with an unknown category or unparseable volume go to ``rejected_sales`` with the full record and the reason.
    """
    id_columns = ("invoice_item_number", "loaded_at")
    columns_by_table = {
        "enriched_sales": (*id_columns, *ENRICHED_FIELDS),
        "rejected_sales": (*id_columns, "reason", "sale"),
    }
    reject_reason = when(isnull("abv_pct"), "unknown_category").when(
        isnull("liters"), "bad_volume"
    )
    routed_stream = evaluate_once(
        join_strength(sales_stream, lookup_df, "left"), **sale_measure_columns()
    ).select(
        when(reject_reason.isNull(), "enriched_sales")
        .otherwise("rejected_sales")
        .alias("table"),
        *id_columns,
        "purchase_date",
        "price",
        pure_alcohol(col("liters"), col("abv_pct")).alias("pure_alcohol_volume"),
        *(
            coalesce(remove_quotes(name), lit("")).alias(name)
            for name in ("city", "store_name")
        ),
        reject_reason.alias("reason"),
        when(reject_reason.isNotNull(), struct(*SALES_FIELDS)).alias("sale"),
    )

    def process_batch(batch_df: DataFrame, tables: TableSet) -> None:
        tables.append_routed(batch_df, "table", columns_by_table)

    return run_batches(routed_stream, destination, process_batch, every).read(
        "enriched_sales"
    )


def maintain_daily_consumption(
    sales_stream: DataFrame,
    lookup_df: DataFrame,
    destination: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain exact sums per sale day and city in ``daily_totals`` and return the derived consumption metrics."""
    keys = ["sale_day", "city"]

    def process_batch(batch_df: DataFrame, tables: TableSet) -> None:
        totals_df = batch_df.groupBy(
            *keys, trunc("sale_day", "month").alias("sale_month")
        ).agg(
            count("*").alias("line_count"),
            F.sum("alcohol").alias("alcohol"),
            F.sum("price").alias("dollars"),
        )
        add_totals(
            tables, "daily_totals", totals_df, keys, "sale_month", count="line_count"
        )

    enriched_stream = enrich_with_alcohol(sales_stream, lookup_df).select(
        *keys, "alcohol", "price"
    )
    daily_totals = run_batches(enriched_stream, destination, process_batch, every).read(
        "daily_totals"
    )
    return daily_totals.select(
        *keys, "line_count", *consumption_columns(col("alcohol"), col("dollars"))
    )


def maintain_distinct_sales(
    sales_stream: DataFrame, destination: str, every: str | None = None
) -> DataFrame:
    """Append new lines to the ``sales`` table, deduplicating on all 24 fields.

    The table itself is the deduplication state, so it is exact and never expires. Duplicates share a date and ID,
    so each batch reads only the months it has lines for, and compares full rows only for IDs that already exist.
    """
    sale_month = trunc(sale_day(col("sale_date")), "month").alias("sale_month")
    join_keys = ["invoice_item_number"]

    def process_batch(batch_df: DataFrame, tables: TableSet) -> None:
        new_df = deduplicate_and_repartition(batch_df, "sale_month")
        if "sales" in tables:
            new_df = materialize(new_df, "delivered-lines")
            existing_df = tables.read(
                "sales", get_partition_values(new_df, "sale_month")
            ).select(*SALES_FIELDS)
            matched_ids = join_null_safe(
                existing_df.select(*join_keys).distinct(),
                new_df.select(*join_keys).distinct(),
                join_keys,
            )
            duplicate_candidates = join_aggregate(
                existing_df,
                materialize(matched_ids, "known-identifiers"),
                join_keys,
                "left_semi",
            )
            new_df = repartition_for_write(
                join_null_safe(new_df, duplicate_candidates, SALES_FIELDS, "left_anti"),
                "sale_month",
            )
        tables.append("sales", new_df, "sale_month")

    tables = run_batches(
        sales_stream.select(*SALES_FIELDS, sale_month),
        destination,
        process_batch,
        every,
    )
    return tables.read("sales").drop("sale_month")


def maintain_city_year_rates(
    sales_stream: DataFrame,
    lookup_df: DataFrame,
    crime_df: DataFrame,
    destination: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``panel`` table of alcohol per capita and crime rates. The lookup and crime inputs are static.

    One sum per city and year is small enough for Spark's state store, so each batch receives only the
    updated totals.
    """
    crime_reports = rates.deduplicate_crime_reports(crime_df)

    def process_batch(updated_totals: DataFrame, tables: TableSet) -> None:
        upsert(
            tables,
            "panel",
            rates.join_crime_reports(
                materialize(updated_totals, "totals"), crime_reports
            ),
            rates.JOIN_KEYS,
            "year",
        )

    yearly_totals = rates.aggregate_yearly_alcohol(sales_stream, lookup_df)
    return run_batches(
        yearly_totals, destination, process_batch, every, output_mode="update"
    ).read("panel")


def import_download_stream(
    downloads: DataFrame, destination: str, every: str | None = None
) -> DataFrame:
    """Import each incoming bulk download once, as ``bulk.import_downloads`` does, and return the ledger."""

    def process_batch(batch_df: DataFrame, tables: TableSet) -> None:
        stage_downloads(read_batch_downloads(batch_df), tables)

    return (
        run_batches(downloads, destination, process_batch, every)
        .read("ledger")
        .drop("version")
    )
