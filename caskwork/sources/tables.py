"""Read tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from caskwork.operators.sizing import repartition_if_small
from caskwork.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw lines or files, repartitioning it if small so that parsing runs in parallel."""
    return repartition_if_small(read_table(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
