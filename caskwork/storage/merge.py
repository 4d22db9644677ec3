"""Merge changes into a stored table, rewriting only the affected partitions."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    monotonically_increasing_id,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from caskwork.operators.joins import join_null_safe
from caskwork.operators.sizing import get_rows_per_block, get_shuffle_partitions
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet

ROWS_PER_TASK = 10_000_000
DISTINCT_ROWS_PER_TASK = 200_000
HASH_BUCKETS = 1024


def get_partition_values(df: DataFrame, partition_by: str) -> list:
    """Collect the distinct values of a partition column. Cardinality is low: days, months or buckets."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance rows so that a small partition becomes one file and a large one is written by many tasks."""
    return df.hint("rebalance", partition_by)


def balanced(df: DataFrame, partition_by: str, row_counts: Mapping) -> DataFrame:
    """Repartition like ``repartition_for_write``, using known row counts to salt large partitions across tasks.

    This also handles skew in highly compressible data, where shuffle size understates the number of rows.
    """
    total_rows = sum(row_counts.values())
    num_tasks = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(total_rows / ROWS_PER_TASK)
    )
    target_rows = max(get_rows_per_block(df), total_rows // (4 * num_tasks))
    salt_counts = [
        lit(item)
        for value, size in row_counts.items()
        if size > target_rows
        for item in (value, math.ceil(size / target_rows))
    ]
    if not salt_counts:
        return df.repartition(num_tasks, partition_by)
    salt = monotonically_increasing_id() % try_element_at(
        create_map(*salt_counts), partition_by
    )
    return (
        df.withColumn("_salt", salt)
        .repartition(num_tasks, partition_by, "_salt")
        .drop("_salt")
    )


def deduplicate_and_repartition(
    df: DataFrame, partition_by: str, task_rows: int = DISTINCT_ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate and cluster rows by partition, limiting each task to roughly ``task_rows`` distinct rows.

    A plain ``distinct`` holds a whole input split in memory, and then a fixed fraction of all rows. Instead, this
    maps partitions to contiguous ranges sized by row count and splits those across as many tasks as needed. A row's
    hash sets its offset within its partition's range, so duplicates are colocated and then compared on all columns.
    """
    row_hash = xxhash64(*df.columns)
    partition_key = coalesce(col(partition_by).cast("string"), lit(""))
    bucket = pmod(row_hash, lit(HASH_BUCKETS))
    count = col("count")
    bucket_counts = df.groupBy(
        partition_key.alias("label"), bucket.alias("bucket")
    ).count()
    partition_stats = (
        bucket_counts.groupBy("label")
        .agg(
            F.sum(count).alias("size"),
            collect_list(when(count > task_rows, col("bucket"))).alias("heavy"),
        )
        .collect()
    )
    if not partition_stats:
        return df
    # In a skewed bucket, one row may have more duplicates than fit in a task, so deduplicate it map-side first.
    if skewed_buckets := {
        bucket_id for partition in partition_stats for bucket_id in partition.heavy
    }:
        df = df.filter(~bucket.isin(skewed_buckets)).union(
            df.filter(bucket.isin(skewed_buckets)).distinct()
        )

    def lookup_by_partition(values: Sequence[int]) -> Column:
        items = (
            lit(item)
            for partition, value in zip(partition_stats, values)
            for item in (partition.label, value)
        )
        return create_map(*items)[partition_key]

    row_counts = [partition.size for partition in partition_stats]
    *start_offsets, total_rows = accumulate(row_counts, initial=0)
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / task_rows),
    )
    row_offset = lookup_by_partition(start_offsets) + pmod(
        row_hash, lookup_by_partition(row_counts)
    )
    repartitioned_df = df.withColumn(
        "_task", (row_offset * num_tasks / total_rows).cast("int")
    ).repartitionById(num_tasks, "_task")
    return repartitioned_df.distinct().drop("_task")


def merge(
    tables: TableSet,
    name: str,
    updates_df: DataFrame,
    partition_by: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Replace the partitions affected by the updates with ``combine(existing_df, updates_df)``.

    If the table does not exist yet, create it from the updates as they are.
    """
    merged_df, affected_partitions = updates_df, []
    if name in tables:
        updates_df = materialize(updates_df, name)
        affected_partitions = get_partition_values(updates_df, partition_by)
        merged_df = combine(tables.read(name, affected_partitions), updates_df).select(
            *updates_df.columns
        )
    tables.replace_partitions(
        name,
        repartition_for_write(merged_df, partition_by),
        partition_by,
        affected_partitions,
    )


def upsert(
    tables: TableSet, name: str, df: DataFrame, keys: Sequence[str], partition_by: str
) -> None:
    """Insert rows, replacing existing rows with the same keys. The keys must determine the partition."""

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            join_null_safe(existing_df, updates_df.select(*keys), keys, "left_anti")
        )

    merge(tables, name, df, partition_by, combine)


def add_totals(
    tables: TableSet,
    name: str,
    deltas_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    count: str,
) -> None:
    """Add signed deltas, one row per key, to the stored totals, dropping groups whose ``count`` reaches zero.

    The keys must determine the partition. All other columns are summed.
    """
    group_columns = [*keys, partition_by]
    sums = [
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in deltas_df.schema
        if f.name not in group_columns
    ]

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*group_columns)
            .agg(*sums)
            .filter(col(count) != 0)
        )

    merge(tables, name, deltas_df, partition_by, combine)
