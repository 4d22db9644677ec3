"""Crime jobs and reports over a data directory. Jobs write to scratch storage and report invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caskwork.plans.crime import downloads, sheets, text
from caskwork.sources.tables import read_table, read_table_for_parsing
from caskwork.storage.scratch import scratch_path

HOME_STATE = "Veldora"


def crime_text_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crime CSV lines into typed columns, setting malformed fields to null."""
    return text.parse_crime_lines(
        read_table_for_parsing(spark, data_dir, "crime_csv_lines")
    )


def crime_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crime records whose totals do not match the sum of their offence counts."""
    return text.find_mismatched_totals(crime_text_typed_load(spark, data_dir))


def sheet_state_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the state labels in the multi-state sheets."""
    return sheets.get_labelled_rows(read_table(spark, data_dir, "crime_sheet_rows"))


def crime_sheet_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the home state's rows from both sheet layouts to a single typed schema."""
    sheet_rows_df = read_table(spark, data_dir, "crime_sheet_rows")
    return sheets.run_normalization(
        sheet_rows_df, HOME_STATE, scratch_path(spark, "rejected-sheet-rows")
    )


def crime_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheets into a crime table in edition order, overwriting entire year partitions."""
    sheet_rows_df = read_table(spark, data_dir, "crime_sheet_rows")
    return sheets.load_editions(
        sheet_rows_df, HOME_STATE, scratch_path(spark, "crime-editions")
    )


def crime_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the towns that a new edition adds, removes or revises, for review before the year is overwritten."""
    return sheets.diff_editions(
        read_table(spark, data_dir, "crime_sheet_rows"), HOME_STATE
    )


def state_crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's crime rate by offence and year, for comparison with the home state."""
    return sheets.compute_rates_by_state(
        read_table(spark, data_dir, "crime_sheet_rows")
    )


def archive_named_member_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year's workbook from each crime archive and report the archives where it is missing."""
    downloads_df = read_table(spark, data_dir, "crime_downloads")
    archives_df = downloads_df.filter(
        col("report_year") >= sheets.MULTI_STATE_FROM_YEAR
    )
    return downloads.run_extraction(
        archives_df, scratch_path(spark, "workbooks"), on_error="skip"
    )


def workbook_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every crime workbook as rows of text cells."""
    sheet_rows_df, skipped_df = downloads.decode_sheets(
        read_table_for_parsing(spark, data_dir, "crime_downloads"), on_error="skip"
    )
    skipped_df.write.parquet(scratch_path(spark, "skipped-workbooks"))
    return sheet_rows_df.drop("report_year")


def crime_workbook_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crime downloads for all years into the home state's crime table."""
    downloads_df = read_table_for_parsing(spark, data_dir, "crime_downloads")
    tables = downloads.import_workbooks(
        downloads_df, HOME_STATE, scratch_path(spark, "crime"), on_error="skip"
    )
    return tables.read("crime")
