"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, equal_null, max_by, struct

from caskwork.operators.sizing import estimated_bytes

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is within the limit.

    Larger inputs fall back to a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    return broadcast(rows) if estimated_bytes(rows) <= limit_bytes else rows


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Make the next join a sort-merge join, unless the other side has a broadcast hint.

    Spark estimates size from compressed files and ignores the rows that ``explode`` adds. Without this hint,
    it can collect a DataFrame on the driver that is a hundred times its estimated size.
    """
    return rows.hint("merge")


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order`` using partial aggregation, dropping the order columns."""
    values = struct(*(name for name in rows.columns if name not in (*keys, *order)))
    return (
        rows.groupBy(*keys)
        .agg(max_by(values, struct(*order)).alias("last"))
        .select(*keys, "last.*")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate, matching null keys and allowing skew join optimization.

    A plain join would reuse the aggregate's shuffle, and AQE only splits skewed partitions that feed a join
    directly. Null-safe keys hash differently, so each side gets its own shuffle.
    """
    return join_null_safe(rows, broadcast_if_small(agg_df), keys, how)
