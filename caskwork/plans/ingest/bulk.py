"""Ingestion of bulk sales downloads: plain or ZIP-archived CSV files, each with a header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from caskwork.functions.dates import sale_day
from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.parsing import csv_shape_error
from caskwork.plans.ingest.date_ranges import is_range_loaded
from caskwork.plans.ingest.sales_table import SALES_TABLE, conform_to_sales_schema
from caskwork.plans.sales.lines import FIELD_COUNT, as_csv_line, split_sales_lines
from caskwork.schemas import SALES_FIELDS
from caskwork.sources.archives import unpack_text
from caskwork.sources.downloads import with_version
from caskwork.storage import days
from caskwork.storage.merge import get_partition_values
from caskwork.storage.scratch import discard, materialize
from caskwork.storage.table_set import TableSet

SIDE_TABLES = {
    "rejected_lines": ("path", "member", "line_no", "line", "reason"),
    "sales_files": ("path", "member", "size_bytes"),
    "attempts": ("path", "status", "version"),
}


def unpack_sales(downloads_df: DataFrame) -> DataFrame:
    """Unpack the downloads and tag each row with its target ``table``: 'sales' or one of ``SIDE_TABLES``."""
    lines_df = unpack_text(with_version(downloads_df), ".csv").filter(
        "NOT line_no <=> 0"
    )
    kind = col("kind")
    reason = csv_shape_error(FIELD_COUNT, FIELD_COUNT)
    is_status_row = kind.isin("loaded", "damaged")
    target_table = (
        when(kind == "file", "sales_files")
        .when(is_status_row, "attempts")
        .when(reason.isNull(), SALES_TABLE)
        .otherwise("rejected_lines")
    )
    return split_sales_lines(lines_df, header=False).select(
        target_table.alias("table"),
        "path",
        "member",
        "line_no",
        *SALES_FIELDS,
        sale_day(col("sale_date")).alias("sale_day"),
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
        "size_bytes",
        when(is_status_row, kind).alias("status"),
        when(is_status_row, col("version")).alias("version"),
    )


def stage_downloads(downloads_df: DataFrame, tables: TableSet) -> None:
    """Stage the downloads whose current version is not marked as loaded in ``ledger``, and record them there.

    Corrupt downloads are retried on every run. A new version at the same path replaces the previous rows,
    unless it is corrupt, in which case they are kept and the failure is recorded only in ``attempts``.
    """
    downloads_df = with_version(downloads_df)
    changed_df = None
    if "ledger" not in tables:
        unpacked_df = staged_df = materialize(
            unpack_sales(downloads_df), "unpacked-sales"
        )
    else:
        loaded_df = tables.read("ledger", ["loaded"])
        pending_df = downloads_df.join(
            loaded_df, ["path", "version"], "left_anti"
        ).select("path")
        pending_df = downloads_df.join(
            broadcast_if_small(materialize(pending_df, "due-downloads")),
            "path",
            "left_semi",
        )
        unpacked_df = staged_df = materialize(
            unpack_sales(pending_df), "unpacked-sales"
        )
        changed_df = materialize(
            staged_df.filter("status = 'loaded'")
            .join(loaded_df, "path")
            .select("path"),
            "changed",
        )
        if not changed_df.isEmpty():
            _delete_download_rows(changed_df, tables)
            unpacked_df = _exclude_replaced_days(staged_df, changed_df, tables)

    sales_df = unpacked_df.filter(col("table") == SALES_TABLE)
    days.append_days(
        tables,
        SALES_TABLE,
        conform_to_sales_schema(sales_df, "bulk"),
        days.count_rows_per_day(sales_df),
    )
    tables.append_routed(
        unpacked_df.filter(col("table") != SALES_TABLE).drop(*SALES_FIELDS),
        "table",
        SIDE_TABLES,
    )

    entries_df = _build_ledger_entries(unpacked_df)
    if changed_df is not None:
        not_retried_df = tables.read("ledger", ["damaged"]).join(
            tables.read_last_write("attempts"), "path", "left_anti"
        )
        entries_df = entries_df.join(
            tables.read("ledger", ["loaded"]), "path", "left_anti"
        ).unionByName(not_retried_df)
    tables.replace_partitions("ledger", entries_df, "status", ["damaged"])
    discard(staged_df)


def import_downloads(downloads_df: DataFrame, output_path: str) -> TableSet:
    """Ingest the valid 24-field lines from new and changed downloads into the shared ``sales`` table.

    ``rejected_lines`` stores the invalid lines, ``sales_files`` each file's uncompressed size, ``attempts`` the
    outcome of every attempt, and ``ledger`` each download's status and counts. All tables are published
    atomically, so rerunning after an interruption neither loses nor duplicates rows.
    """
    tables = TableSet(downloads_df.sparkSession, output_path)
    stage_downloads(downloads_df, tables)
    tables.compact()
    tables.publish()
    return tables


def _delete_download_rows(paths_df: DataFrame, tables: TableSet) -> None:
    """Delete the rows previously loaded from the given download paths."""
    matched_df = tables.read(SALES_TABLE).join(
        broadcast_if_small(paths_df), "path", "left_semi"
    )
    days.remove_rows(
        tables, SALES_TABLE, paths_df, get_partition_values(matched_df, days.PERIOD)
    )
    for name, partition_by in {
        "rejected_lines": None,
        "sales_files": None,
        "ledger": "status",
    }.items():
        tables.overwrite(
            name,
            tables.read(name).join(broadcast_if_small(paths_df), "path", "left_anti"),
            partition_by,
        )


def _exclude_replaced_days(
    unpacked_df: DataFrame, changed_df: DataFrame, tables: TableSet
) -> DataFrame:
    """Reject a changed download's sales for days overwritten by a range load, so they are not reinserted."""
    flagged_df = unpacked_df.join(
        broadcast_if_small(changed_df.withColumn("changed", lit(True))), "path", "left"
    )
    is_superseded = (
        col("changed")
        & (col("table") == SALES_TABLE)
        & is_range_loaded(col("sale_day"), tables)
    )
    overrides = {
        "table": lit("rejected_lines"),
        "line": as_csv_line(),
        "reason": lit("day_replaced"),
    }
    return flagged_df.withColumns(
        {
            n: when(is_superseded, value).otherwise(col(n))
            for n, value in overrides.items()
        }
    )


def _build_ledger_entries(unpacked_df: DataFrame) -> DataFrame:
    """Aggregate ledger entries from the same rows that are written to the tables, so the counts always match."""
    target_table = col("table")
    return unpacked_df.groupBy("path").agg(
        when(bool_or(col("status") == "damaged"), "damaged")
        .otherwise("loaded")
        .alias("status"),
        count_if(target_table == "sales_files").cast("int").alias("sales_files"),
        count_if(target_table == SALES_TABLE).alias("landed_lines"),
        count_if(target_table == "rejected_lines").alias("rejected_lines"),
        F.max("version").alias("version"),
    )
