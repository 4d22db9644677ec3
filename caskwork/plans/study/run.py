"""End-to-end study pipeline from raw downloads to city-year rates, with persisted stages so runs can resume."""

import time
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from caskwork.operators.validation import select_valid_rows, split_valid_and_rejected
from caskwork.plans.crime.downloads import stage_workbooks
from caskwork.plans.ingest.bulk import stage_downloads
from caskwork.plans.sales.categories import (
    CATEGORY_COUNTS_SCHEMA,
    count_categories,
    run_category_counts,
)
from caskwork.plans.sales.consumption import daily_consumption, run_daily_consumption
from caskwork.plans.sales.enrichment import enrich_csv, run_enrichment
from caskwork.plans.study.rates import city_year_rates, run_rates
from caskwork.schemas import ENRICHED_FIELDS
from caskwork.storage.delimited import read_delimited
from caskwork.storage.table_set import TableSet


def run_study(
    sales_downloads: DataFrame,
    crime_downloads: DataFrame,
    lookup: DataFrame,
    state: str,
    destination: str,
) -> TableSet:
    """Run the stages not yet completed in ``destination``; use a new destination for new inputs.

    Each stage is published as a table of the same name, with its row count and duration recorded in
    ``notes["stages"]``. Invalid input does not fail the run: see the tables ``ledger``, ``rejected_lines``
    and ``rejected_sales`` for sales, and ``skipped_files`` and ``rejected_rows`` for crime.
    """
    tables = TableSet(sales_downloads.sparkSession, destination)
    completed_stages = tables.notes.setdefault("stages", {})

    def run_stage(name: str, write: Callable[[], None]) -> None:
        if name not in completed_stages:
            start_time = time.monotonic()
            write()
            completed_stages[name] = {
                "rows": tables.read(name).count(),
                "seconds": time.monotonic() - start_time,
            }
            tables.publish()

    def run_transform_stage(
        name: str, transform: Callable[..., DataFrame], *input_tables: str
    ) -> None:
        run_stage(
            name,
            lambda: tables.overwrite(name, transform(*map(tables.read, input_tables))),
        )

    def write_enriched_sales() -> None:
        enriched, rejected = split_valid_and_rejected(
            enrich_csv(tables.read("sales"), lookup), ENRICHED_FIELDS
        )
        tables.overwrite("enriched_sales", enriched)
        tables.overwrite("rejected_sales", rejected)

    run_stage("sales", lambda: stage_downloads(sales_downloads, tables))
    run_stage(
        "crime",
        lambda: stage_workbooks(crime_downloads, state, tables, on_error="skip"),
    )
    run_transform_stage("category_counts", count_categories, "sales")
    run_stage("enriched_sales", write_enriched_sales)
    run_transform_stage("daily_consumption", daily_consumption, "enriched_sales")
    run_transform_stage("city_year_rates", city_year_rates, "enriched_sales", "crime")
    return tables


def run_reports(
    sales: DataFrame,
    lookup: DataFrame,
    crime: DataFrame,
    output_dir: str,
    on_error: str = "fail",
) -> DataFrame:
    """Run the four sales jobs on CSV lines or imported sales, each writing to a subdirectory of ``output_dir``.

    Returns the union of the three written reports, with a ``report`` column identifying each row's source.
    """
    run_enrichment(sales, lookup, f"{output_dir}/enriched/", on_error)
    enriched = select_valid_rows(enrich_csv(sales, lookup), ENRICHED_FIELDS)
    counts_path = run_category_counts(sales, f"{output_dir}/categories/", on_error)
    reports = {
        "categories": read_delimited(
            sales.sparkSession, counts_path, CATEGORY_COUNTS_SCHEMA, "\t"
        ),
        "daily": run_daily_consumption(enriched, f"{output_dir}/daily"),
        "rates": run_rates(enriched, crime, f"{output_dir}/rates"),
    }
    labeled_reports = (
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_reports
    )
    leading_columns = [
        "report",
        "category_name",
        "sales_count",
        "purchase_date",
        "year",
        "city",
    ]
    return combined.select(*leading_columns, *combined.drop(*leading_columns).columns)
