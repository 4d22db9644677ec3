"""Shard records using weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

For each key, every shard gets an exponentially distributed score with rate equal to its weight, and the lowest
score wins. The underlying hash depends only on the key and the shard id, so adding, removing or reweighting a
shard moves records only to or from that shard, and only as many as the change in its relative weight requires.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from caskwork.llm.documents import bind_once
from caskwork.operators.ordered import running_total
from caskwork.storage.scratch import materialize

# Either a count of equally weighted shards (numbered from 0) or a mapping from shard id to weight.
ShardSpec = int | Mapping[int, float]


def rendezvous_shard(key: Column | str, shards: ShardSpec) -> Column:
    """Compute the shard id for a key without a shuffle.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is a valid key.
    Ties go to the lowest shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    entries = (
        f"struct({int(shard)} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )
    shard_array = expr(f"array({', '.join(entries)})")

    def score_shard(key_hash: Column, entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, entry.shard), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-log(uniform) / entry.weight).alias("wait"), entry.shard.alias("shard")
        )

    key_text = (col(key) if isinstance(key, str) else key).cast("string")
    return bind_once(
        xxhash64(key_text),
        lambda key_hash: array_min(
            transform(shard_array, lambda e: score_shard(key_hash, e))
        ).shard,
    )


def assign_shards(records: DataFrame, key: str, shards: ShardSpec) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a consecutive 0-based index within the shard, ordered by key hash.

    Records with equal or null keys share a shard and get consecutive slots. Existing ``shard`` or ``slot``
    columns are overwritten. Large shards are indexed by multiple tasks. The records are materialized, so
    pass a manifest rather than full texts.
    """
    sharded = records.select(
        rendezvous_shard(key, shards).alias("shard"),
        xxhash64(col(key).cast("string")).alias("turn"),
        col(key).alias("key"),
        struct("*").alias("record"),
    )
    numbered = running_total(
        materialize(sharded, "shards"), lit(1), ["shard"], ["turn", "key"], "number"
    )
    record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", col("number") - 1)
    )
    return numbered.select(record.alias("record")).select("record.*")


def write_shards(records: DataFrame, key: str, shards: ShardSpec, path: str) -> None:
    """Write the records as Parquet under ``path/shard=N``, splitting large shards across multiple tasks and files."""
    sharded = records.withColumn("shard", rendezvous_shard(key, shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
