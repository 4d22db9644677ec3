"""Order-dependent computations that distribute skewed keys across tasks.

A window partitioned by a key sorts all of the key's rows in a single task. These operators split a large key
into blocks instead: each block is computed independently, and one summary row per block propagates state.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from caskwork.operators.joins import join_aggregate
from caskwork.operators.sizing import (
    get_rows_per_block,
    get_skew_threshold,
    get_shuffle_partitions,
)
from caskwork.storage.scratch import materialize

BLOCK_COLUMN = "_block"
MAX_UNTILED_FRAME_ROWS = 32
BLOCK_COUNT_THRESHOLD = 64
# Column metadata that a source sets to declare that its positions are consecutive.
GAPLESS_METADATA = {"gapless": True}


def with_block_id(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Add a block ID based on each row's integer position within its key, such as a line number.

    A block is a fixed range of positions. If gaps in a key's positions produce many sparse blocks, adjacent
    blocks are merged until they reach the target block size.
    """
    block_size = get_rows_per_block(df)
    blocked = df.withColumn(BLOCK_COLUMN, expr(f"{position_col} div {block_size}"))
    is_gapless = df.schema[position_col].metadata == GAPLESS_METADATA
    if (
        not is_gapless
        and (blocked.agg(F.max(BLOCK_COLUMN) - F.min(BLOCK_COLUMN)).first()[0] or 0)
        > BLOCK_COUNT_THRESHOLD
    ):
        blocked = _merge_sparse_blocks(blocked, keys, block_size)
    # A join on the block ID would infer this filter on only one side, preventing shuffle reuse.
    return blocked.filter(isnotnull(BLOCK_COLUMN))


def cumulative_window(
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    including_current: bool = True,
) -> WindowSpec:
    """Return a window from the start of the partition up to the current row."""
    frame_end = Window.currentRow if including_current else -1
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def forward_fill(
    df: DataFrame, column: str, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Fill nulls in a column with the last preceding non-null value for the same key."""
    block_keys = [*keys, BLOCK_COLUMN]
    blocked = with_block_id(df, keys, position_col)
    last_values = blocked.groupBy(*block_keys).agg(
        max_by(column, when(isnotnull(column), col(position_col))).alias(column)
    )
    carry_in = last(column, ignorenulls=True).over(
        cumulative_window(keys, [BLOCK_COLUMN], including_current=False)
    )
    last_in_block = last(column, ignorenulls=True).over(
        cumulative_window(block_keys, [position_col])
    )
    joined = blocked.join(
        last_values.select(*block_keys, carry_in.alias("_carried")), block_keys
    )
    return joined.withColumn(column, coalesce(last_in_block, "_carried")).select(
        *df.columns
    )


def running_total(
    df: DataFrame,
    weight: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per key; a weight of 1 gives row numbers.

    ``df`` is scanned more than once, so pass a file-backed DataFrame such as the result of ``materialize``.
    """
    non_skewed_df, skewed_df = split_skewed_keys(df, keys)
    result = non_skewed_df.withColumn(
        output_col, F.sum(weight).over(cumulative_window(keys, order_by))
    )
    if skewed_df is None:
        return result
    return result.unionByName(
        _running_total_in_blocks(skewed_df, weight, keys, order_by, output_col)
    )


def trailing_max(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    frame_sizes: Mapping[str, int],
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the rolling maximum over the last n rows.

    ``frame_sizes`` maps output column names to n, which includes the current row. Rows of a skewed key are
    numbered, then split into overlapping blocks that include the lookback rows their first frames need.
    ``df`` is scanned more than once, so pass a file-backed DataFrame such as the result of ``materialize``.
    """

    def build_max_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: frame_max(value_col, window, frame_size)
            for name, frame_size in frame_sizes.items()
        }

    non_skewed_df, skewed_df = split_skewed_keys(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    result = non_skewed_df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            **build_max_columns(window),
        }
    )
    if skewed_df is None:
        return result

    lookback = max(frame_sizes.values()) - 1
    block_size = max(get_rows_per_block(df), 4 * lookback)
    own_block = expr(f"position div {block_size}")
    last_block = expr(f"(position + {lookback}) div {block_size}")
    numbered = _running_total_in_blocks(skewed_df, lit(1), keys, order_by, "position")
    padded = numbered.withColumn(BLOCK_COLUMN, explode(sequence(own_block, last_block)))
    # Set the partition count explicitly: a skewed key compresses so well that AQE would coalesce its blocks.
    repartitioned = padded.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, BLOCK_COLUMN
    )
    windowed = repartitioned.withColumns(
        build_max_columns(Window.partitionBy(*keys, BLOCK_COLUMN).orderBy("position"))
    )
    return result.unionByName(
        windowed.filter(col(BLOCK_COLUMN) == own_block).drop(BLOCK_COLUMN)
    )


def frame_max(value_col: str, window: WindowSpec, frame_size: int) -> Column:
    """Return the maximum over the last ``frame_size`` rows of an ordered window.

    Spark rescans a sliding frame for every row, so a large frame is computed from the maxima of smaller tiles.
    """
    if frame_size < 1:
        raise ValueError(f"a frame needs at least one row, not {frame_size}")
    if frame_size <= MAX_UNTILED_FRAME_ROWS:
        return F.max(value_col).over(
            window.rowsBetween(1 - frame_size, Window.currentRow)
        )
    tile_size = max(
        MAX_UNTILED_FRAME_ROWS // 2, math.ceil(frame_size / MAX_UNTILED_FRAME_ROWS)
    )
    tile_max = frame_max(value_col, window, tile_size)
    offsets = [
        *range(tile_size, frame_size - tile_size, tile_size),
        frame_size - tile_size,
    ]
    return greatest(
        tile_max, *(lag(tile_max, offset).over(window) for offset in offsets)
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed DataFrames; the latter is None if no key is skewed.

    A key is skewed if its row count exceeds both the skew threshold and half the average partition size.
    At most two keys per partition can qualify, which bounds the list collected on the driver.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    skew_threshold = get_skew_threshold(df.sparkSession)
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash).count().filter(col("count") > skew_threshold)
    top_keys = key_counts.orderBy(desc("count")).limit(2 * num_partitions).collect()
    half_partition_rows = df.count() / (2 * num_partitions) if top_keys else 0
    skewed_hashes = [
        hash_value
        for hash_value, row_count in top_keys
        if row_count > half_partition_rows
    ]
    if not skewed_hashes:
        return df, None
    is_skewed = key_hash.isin(skewed_hashes)
    return df.filter(~is_skewed), df.filter(is_skewed)


def _merge_sparse_blocks(
    blocked: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    row_counts = materialize(
        blocked.groupBy(*keys, BLOCK_COLUMN).agg(count("*").alias("_rows")),
        "block-sizes",
    )
    is_sparse = (count("*") > BLOCK_COUNT_THRESHOLD) & (avg("_rows") < block_size / 2)
    sparse_keys = (
        row_counts.groupBy(*keys).agg(is_sparse.alias("_sparse")).filter("_sparse")
    )
    if sparse_keys.isEmpty():
        return blocked
    sparse_blocks = materialize(
        join_aggregate(row_counts, sparse_keys, keys, "left_semi"), "sparse-blocks"
    )
    totals = running_total(sparse_blocks, col("_rows"), keys, [BLOCK_COLUMN], "_total")
    merged = materialize(
        totals.select(*keys, BLOCK_COLUMN, expr(f"_total div {block_size} AS _merged")),
        "merged-blocks",
    )
    joined = join_aggregate(blocked, merged, [*keys, BLOCK_COLUMN], "left")
    return joined.withColumn(BLOCK_COLUMN, coalesce("_merged", BLOCK_COLUMN)).drop(
        "_merged"
    )


def _running_total_in_blocks(
    df: DataFrame,
    weight: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    # The first row ID is a tiebreaker that lets equal rows span partitions; the second reflects the sort order.
    # Range boundaries are sampled, so materialize the result to keep each consumer from resampling them.
    row_id = monotonically_increasing_id()
    sort_order = [*keys, *order_by, "_serial"]
    partitioned = df.withColumn("_serial", row_id).repartitionByRange(*sort_order)
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*sort_order).withColumn("_serial", row_id),
        "sorted-rows",
    )

    # Wrap the keys in a struct so that null keys match in the join.
    blocked = with_block_id(
        sorted_df.withMetadata("_serial", GAPLESS_METADATA), keys, "_serial"
    )
    blocked = blocked.withColumn("_key", struct(*keys))
    block_keys = ["_key", BLOCK_COLUMN]
    block_totals = blocked.groupBy(*block_keys).agg(F.sum(weight).alias("_total"))
    block_offset = F.sum("_total").over(
        cumulative_window(["_key"], [BLOCK_COLUMN])
    ) - col("_total")
    total = col("_earlier") + F.sum(weight).over(
        cumulative_window(block_keys, ["_serial"])
    )
    joined = blocked.join(
        block_totals.select(*block_keys, block_offset.alias("_earlier")), block_keys
    )
    return joined.select(*df.columns, total.alias(output_col))
