"""Stratified random samples of an exact size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.ordered import cumulative_window
from caskwork.operators.sizing import get_rows_per_block, get_shuffle_partitions
from caskwork.storage.scratch import materialize


def stratified_sample(
    df: DataFrame, stratum: str, sample_size: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Sample exactly ``sample_size(N)`` of each stratum's N rows, uniformly and without replacement.

    Adds ``stratum_size``, ``sample_size`` and ``weight``, their ratio. Each row gets a pseudorandom sort key by
    hashing its values, its index among duplicate rows and the seed, so the sample is independent of row order
    and deterministic across task retries. Rows with the lowest sort keys are selected, using bucket counts to
    avoid sorting a whole stratum. Selection operates on 96-bit row hashes, and full rows are shuffled only if
    selected. The stratum must not be null.
    """
    hash_inputs = [_null_safe_key(name) for name in df.columns]
    row_keys = [stratum, "_hash", "_check"]
    hashed = df.withColumns(
        {"_hash": xxhash64(*hash_inputs), "_check": F.hash(*hash_inputs)}
    )

    def build_sort_key(copy_no: Column) -> Column:
        return xxhash64(lit(seed), copy_no.cast("bigint"), "_hash", "_check")

    row_counts = materialize(
        hashed.groupBy(*row_keys).agg(count("*").alias("_copies")), "distinct-rows"
    )
    block_size = get_rows_per_block(row_counts)
    keyed = _explode_copies(row_counts, block_size).select(
        *row_keys, "_copy", build_sort_key(col("_copy")).alias("_ticket")
    )
    # From 128 buckets per stratum for a small input to 32,768 for the largest.
    bucket_bits = max(1, block_size.bit_length() - 6)
    keyed = keyed.withColumn("_bucket", shiftright("_ticket", 64 - bucket_bits))

    preceding_count = F.sum("count").over(
        cumulative_window([stratum], ["_bucket"])
    ) - col("count")
    quotas = (
        keyed.groupBy(stratum, "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(Window.partitionBy(stratum)))
        .withColumn(
            "sample_size", least("stratum_size", sample_size(col("stratum_size")))
        )
        .withColumn("_quota", col("sample_size") - preceding_count)
        .filter("_quota > 0")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy("_ticket")
    )
    candidates = keyed.join(
        broadcast_if_small(materialize(quotas, "quotas")), [stratum, "_bucket"]
    )
    selected = materialize(
        candidates.withColumn("_place", rank_in_bucket).filter("_place <= _quota"),
        "winners",
    )

    # The cutoff alone shows whether a row's first copy was selected. Other selected rows need a lookup.
    cutoffs = materialize(
        selected.groupBy(stratum).agg(F.max("_ticket").alias("_cut")), "cuts"
    )
    lookup = materialize(
        selected.groupBy(*row_keys)
        .agg(F.min("_copy").alias("_won"))
        .filter("_won > 1"),
        "later-wins",
    )
    joined = hashed.join(broadcast_if_small(cutoffs), stratum).join(
        broadcast_if_small(lookup), row_keys, "left"
    )
    sampled = joined.filter(
        (build_sort_key(lit(1)) <= col("_cut")) | isnotnull("_won")
    ).select(*hashed.columns)
    weight = (col("stratum_size") / col("sample_size")).alias("weight")
    return (
        sampled.distinct()
        .join(selected, row_keys)
        .select(*df.columns, "stratum_size", "sample_size", weight)
    )


def _explode_copies(row_counts: DataFrame, block_size: int) -> DataFrame:
    """Explode to one row per copy, numbered in ``_copy``, spreading heavily duplicated rows across tasks."""
    non_skewed_df = row_counts.filter(col("_copies") <= block_size).withColumn(
        "_first", lit(1).cast("bigint")
    )
    skewed_df = row_counts.filter(col("_copies") > block_size).withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(block_size)))
    )
    last_copy = least("_copies", col("_first") + (block_size - 1))
    # Set the partition count explicitly because AQE cannot predict how far these few rows will expand.
    repartitioned = skewed_df.repartition(
        get_shuffle_partitions(row_counts.sparkSession), *skewed_df.columns
    )
    return non_skewed_df.unionByName(repartitioned).withColumn(
        "_copy", explode(sequence("_first", last_copy))
    )


def _null_safe_key(column: str) -> Column:
    # Spark's hash functions skip nulls, which would give (null, 1) and (1, null) the same sort key.
    return struct(isnull(column), column)
