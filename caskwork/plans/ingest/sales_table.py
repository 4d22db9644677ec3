"""The shared ``sales`` table, written by every importer and readable by every sales job.

Each row holds a sale's 24 fields as strings, its ``sale_day`` (null if unparseable), and its provenance:
``origin`` ('bulk' or 'range') and either ``path``, ``member`` and ``line_no`` or the caller's ``load_no``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caskwork.schemas import SALES_FIELDS
from caskwork.storage.table_set import TableSet

SALES_TABLE = "sales"
PROVENANCE_TYPES = {
    "path": "string",
    "member": "string",
    "line_no": "bigint",
    "load_no": "int",
}


def conform_to_sales_schema(sales: DataFrame, origin: str) -> DataFrame:
    """Conform sales with a ``sale_day`` column to the table schema, filling missing provenance columns with null."""
    provenance_cols = (
        (col(name) if name in sales.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in PROVENANCE_TYPES.items()
    )
    sales_cols = (col(name).cast("string") for name in SALES_FIELDS)
    return sales.select(
        lit(origin).alias("origin"), *provenance_cols, *sales_cols, "sale_day"
    )


def read_imported_sales(spark: SparkSession, destination: str) -> DataFrame:
    """Read the sales imported into a destination. Sales jobs accept the result in place of CSV lines."""
    tables = TableSet(spark, destination)
    if SALES_TABLE not in tables:
        raise ValueError(f"no sales have been imported into {destination}")
    return tables.read(SALES_TABLE)
