"""Partition and block sizing heuristics. These affect performance, never results."""

import math

from pyspark.sql import DataFrame, SparkSession

BLOCK_ROWS_SETTING = "spark.caskwork.blockRows"
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 2**12, 2**20
STORED_BYTES_PER_ROW = 10

SKEWED_KEY_ROWS_SETTING = "spark.caskwork.heavyKeyRows"
DEFAULT_SKEWED_KEY_ROWS = 100_000

# Spark's minimum file split size. This much compressed text takes seconds to parse.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
NEGLIGIBLE_BYTES = 256 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_block(df: DataFrame) -> int:
    """Return the block size, by default about sqrt(row count) to keep both blocks and their summaries small."""
    if configured := df.sparkSession.conf.get(BLOCK_ROWS_SETTING, None):
        return int(configured)
    return min(
        MAX_BLOCK_ROWS,
        max(MIN_BLOCK_ROWS, math.isqrt(estimated_bytes(df) // STORED_BYTES_PER_ROW)),
    )


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never treated as skewed."""
    return int(spark.conf.get(SKEWED_KEY_ROWS_SETTING, str(DEFAULT_SKEWED_KEY_ROWS)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan of lines or files across all cores if its input splits would leave most idle.

    An input large enough to occupy the cluster is returned unchanged, so this never adds a large shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not NEGLIGIBLE_BYTES < estimated_bytes(df) < MIN_SPLIT_BYTES * parallelism / 2:
        return df
    return df.repartition(
        parallelism, *(name for name in ("path", "line_no") if name in df.columns)
    )
