"""A persisted stratified sample of sales, for what-if analysis without a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, greatest, lit

from caskwork.operators.sampling import stratified_sample
from caskwork.plans.sales.enrichment import enrich_with_alcohol
from caskwork.storage.table_set import TableSet

SAMPLE_COLUMNS = (
    "category_name",
    "invoice_item_number",
    "sale_date",
    "store_number",
    "city",
    "item_number",
    "price",
    "liters",
    "alcohol",
)


def run_sampling(
    sales_df: DataFrame,
    lookup_df: DataFrame,
    output_path: str,
    seed: int = 0,
    downsample_factor: int = 10,
    min_rows: int = 200,
) -> DataFrame:
    """Write a weighted sample, stratified by category, to the ``sample`` table and return the table.

    Samples one in ``downsample_factor`` rows per category, with a minimum of ``min_rows``.
    Categories smaller than that minimum are included in full.
    """

    def sample_size(stratum_size: Column) -> Column:
        return greatest(lit(min_rows), ceil(stratum_size / downsample_factor))

    enriched_df = enrich_with_alcohol(sales_df, lookup_df, dated=False).select(
        *SAMPLE_COLUMNS
    )
    tables = TableSet(sales_df.sparkSession, output_path)
    tables.overwrite(
        "sample", stratified_sample(enriched_df, "category_name", sample_size, seed)
    )
    tables.publish()
    return tables.read("sample")


def estimate_alcohol(sample_df: DataFrame) -> DataFrame:
    """Estimate each category's total alcohol by scaling its sample total by the sampling weight."""
    return sample_df.groupBy("category_name").agg(
        F.max("stratum_size").alias("line_count"),
        count("*").alias("sample_count"),
        (F.sum("alcohol").cast("double") * F.max("weight")).alias("estimated_alcohol"),
    )
