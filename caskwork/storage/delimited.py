"""Read and write headerless CSV or TSV files that round-trip without changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, struct, to_csv
from pyspark.sql.types import StructType

# Escape quotes by doubling them, preserve whitespace, and use UTC timestamps.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "timeZone": "UTC",
}


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame as delimited text to a folder that must not exist yet. Nulls become empty fields.

    With ``order_by``, rows are globally sorted across the part files in filename order, at the cost of a shuffle.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    data_df = df.drop(*partition_by)
    if data_df.dtypes[0][1] != "string":
        sorted_df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(
            path, sep=sep
        )
        return
    # Readers strip a byte order mark (U+FEFF) at the start of a file, so quote a first field that begins with one.
    line = to_csv(struct(*data_df.columns), CSV_OPTIONS | {"sep": sep})
    bom_safe_line = regexp_replace(line, f"\\A\ufeff[^{sep}]*", '"$0"').alias("_line")
    sorted_df.select(bom_safe_line, *partition_by).write.partitionBy(
        *partition_by
    ).text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ","
) -> DataFrame:
    """Read files written by ``write_delimited``.

    Empty fields are read as '' in string columns and as null in all other columns.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, sep=sep, multiLine=True, mode="FAILFAST").fillna("")
