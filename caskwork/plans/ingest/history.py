"""The standard sales table load: bulk import the history, then load the most recent period by date range."""

from pyspark.sql import SparkSession

from caskwork.plans.ingest.bulk import import_downloads
from caskwork.plans.ingest.date_ranges import load_range
from caskwork.sources.tables import read_table
from caskwork.storage.scratch import scratch_path


def import_history(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-07-01",
    end: str = "2022-12-31",
) -> str:
    """Import the downloads in ``data_dir``, overwrite a date range with portal sales, and return the new destination."""
    destination = scratch_path(spark, "sales")
    import_downloads(read_table(spark, data_dir, "sales_archives"), destination)
    load_range(read_table(spark, data_dir, "liquor_lines"), start, end, destination)
    return destination
