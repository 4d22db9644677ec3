"""Ingestion of crime downloads with columns ``path``, ``report_year`` and ``content``.

For single-state years, the download is the workbook itself. From the first multi-state year onward, it is a
ZIP archive expected to contain the workbook under a file name derived from the year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    replace,
    when,
)

from caskwork.errors import BadInputError
from caskwork.plans.crime.sheets import MULTI_STATE_FROM_YEAR, split_towns_and_rejects
from caskwork.schemas import CRIME_FIELDS
from caskwork.sources.archives import extract_member
from caskwork.sources.workbooks import first_sheet_rows
from caskwork.storage import files
from caskwork.storage.delimited import write_delimited
from caskwork.storage.merge import get_partition_values
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet

WORKBOOK_NAME_TEMPLATE = "city_offenses_{year}.xlsx"
ERROR_MODES = ("fail", "skip")


def with_year_from_path(downloads_df: DataFrame) -> DataFrame:
    """Add ``report_year`` from the last standalone year (1900-2099) in the path, failing if there is none."""
    year = regexp_extract(
        "path", r".*(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])", 1
    ).try_cast("int")
    error = raise_error(format_string("no report year in the path %s", "path"))
    return downloads_df.withColumn("report_year", coalesce(year, error))


def run_extraction(
    archives_df: DataFrame,
    output_path: str,
    on_error: str = "fail",
    workbook_name: str = WORKBOOK_NAME_TEMPLATE,
) -> DataFrame:
    """Extract each archive's workbook to the ``workbooks`` table and return it without the binary content."""
    tables = TableSet(archives_df.sparkSession, output_path)
    tables.overwrite(
        "workbooks", extract_member(archives_df, _archive_member_name(workbook_name))
    )
    _check_invalid_downloads(tables.read("workbooks"), on_error)
    tables.publish()
    return tables.read("workbooks").drop("member", "content")


def decode_sheets(
    downloads_df: DataFrame,
    on_error: str = "fail",
    cutoff_year: int = MULTI_STATE_FROM_YEAR,
    workbook_name: str = WORKBOOK_NAME_TEMPLATE,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of each workbook's first sheet, and the downloads that are corrupt or lack a workbook.

    Invalid downloads raise ``BadInputError`` unless ``on_error`` is ``"skip"``.
    """
    member = when(
        col("report_year") >= cutoff_year, _archive_member_name(workbook_name)
    )
    decoded_df = materialize(first_sheet_rows(downloads_df, member), "sheet-rows")
    return decoded_df.filter("status = 'found'").drop(
        "status"
    ), _check_invalid_downloads(decoded_df, on_error)


def stage_workbooks(
    downloads_df: DataFrame,
    state: str,
    tables: TableSet,
    on_error: str = "fail",
    cutoff_year: int = MULTI_STATE_FROM_YEAR,
    workbook_name: str = WORKBOOK_NAME_TEMPLATE,
) -> list[int]:
    """Write one state's towns to the ``crime`` table and return the overwritten years.

    Each year with a readable workbook has its partition fully overwritten, along with its titles and footnotes
    in ``rejected_rows``. ``skipped_files`` lists the invalid downloads from the latest import.
    """
    sheet_rows_df, skipped_df = decode_sheets(
        downloads_df, on_error, cutoff_year, workbook_name
    )
    towns_df, rejected_df = split_towns_and_rejects(sheet_rows_df, state, cutoff_year)
    years = get_partition_values(sheet_rows_df, "report_year")
    tables.replace_partitions("crime", towns_df.select(*CRIME_FIELDS), "year", years)
    tables.replace_partitions("rejected_rows", rejected_df, "year", years)
    tables.overwrite("skipped_files", skipped_df)
    return years


def import_workbooks(
    downloads_df: DataFrame,
    state: str,
    output_path: str,
    years: Sequence[int] | None = None,
    **options,
) -> TableSet:
    """Ingest the downloads for the given years (default: all), passing ``options`` to ``stage_workbooks``.

    Each year is also exported as headerless 13-column CSV to the directory listed in ``notes["exports"]``.
    """
    selected_df = (
        downloads_df
        if years is None
        else downloads_df.filter(col("report_year").isin(list(years)))
    )
    tables = TableSet(downloads_df.sparkSession, output_path)
    reloaded_years = stage_workbooks(selected_df, state, tables, **options)

    export_path = files.unique_path(f"{tables.folder}/exports/")
    export_df = tables.read("crime", reloaded_years).withColumn(
        "report_year", col("year")
    )
    write_delimited(export_df, export_path, partition_by=["report_year"])
    tables.notes.setdefault("exports", {}).update(
        {str(y): f"{export_path}/report_year={y}" for y in reloaded_years}
    )
    tables.publish()
    return tables


def _archive_member_name(workbook_name: str) -> Column:
    return replace(lit(workbook_name), lit("{year}"), col("report_year").cast("string"))


def _check_invalid_downloads(decoded_df: DataFrame, on_error: str) -> DataFrame:
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, not {on_error!r}")
    invalid_df = decoded_df.filter("status != 'found'").select(
        "path", "report_year", "status"
    )
    if on_error == "fail" and (first_invalid := invalid_df.first()):
        raise BadInputError(
            f"the workbook of {first_invalid.path} is {first_invalid.status}"
        )
    return invalid_df
