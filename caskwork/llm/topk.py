"""Exact top-k search by inner product, with a KD-tree per shard of the vectors.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew. Queries are
batched into blocks. A block first searches one shard; each query's k-th score there becomes the threshold for all
other shards, which prune every bounding box that cannot beat it and return only the few rows that do.

Pruning works well when the vectors are clustered or have few effective dimensions. Otherwise most leaves are
visited and the cost approaches that of a blocked scan. The result is exact either way.
"""

import heapq
import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from caskwork.llm.documents import MAX_ID, hash_bucket
from caskwork.operators.parsing import evaluate_once
from caskwork.operators.sizing import get_shuffle_partitions
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import materialize

register_pickle_by_value(__name__)

HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
# Hits sort ascending by (negated score, id). This sentinel sorts after every real hit.
NO_THRESHOLD = (MAX_ID, MAX_ID)
MAX_SCORE = 9e18  # just below 2 ** 63


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, non-finite or exceeds 62 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * float(scale))
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**62, floor(x)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 256,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as query_id, 1-based rank, vec_id and score.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and gets
    all candidates if there are fewer than ``k``. Ties go to the smaller id. Shorter vectors are padded with
    zeros. A row is excluded if its id or vector is null, or if a component is null or so large that a score
    could overflow 64 bits. Rows with the same id are deduplicated by keeping the greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_clean_vectors(queries), "queries")
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def build_tree(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        tree = KDTree.build(
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"].combine_chunks()),
            leaf_rows,
        )
        return pa.table({"shard": [key[0].as_py()], "tree": [tree.to_bytes()]})

    trees = (
        _clean_vectors(vectors)
        .groupBy(hash_bucket(num_shards, "vec_id"))
        .applyInArrow(build_tree, "shard bigint, tree binary")
    )
    trees = materialize(trees, "kd-trees")
    queries = queries.select(
        col("vec_id").alias("query_id"),
        "vector",
        hash_bucket(num_blocks, "vec_id").alias("block"),
    )
    first_shard = col("block") % num_shards
    other_shards = array_remove(
        sequence(lit(0).cast("bigint"), lit(num_shards - 1)), first_shard
    )

    no_threshold = lit(list(NO_THRESHOLD))
    first_hits = materialize(
        _search_shards(
            trees, queries.withColumn("bar", no_threshold), array(first_shard), k
        ),
        "first-hits",
    )
    kth_hit = when(count("*") == k, F.max(array(-col("score"), "vec_id")))
    queries_with_threshold = queries.join(
        first_hits.groupBy("query_id").agg(kth_hit.alias("bar")), "query_id", "left"
    )
    hits = first_hits.union(
        _search_shards(
            trees,
            queries_with_threshold.withColumn("bar", coalesce("bar", no_threshold)),
            other_shards,
            k,
        )
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class KDTree(NamedTuple):
    """An array-backed complete binary tree: node n has children 2n + 1 and 2n + 2 and covers a range of the points."""

    ids: np.ndarray
    points: np.ndarray
    extents: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least_id: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "KDTree":
        """Build a tree by splitting at the median of the widest dimension, with a tight bounding box per node."""
        depth = min(
            ((len(ids) - 1) // leaf_rows).bit_length(), len(ids).bit_length() - 1
        )
        order = np.arange(len(ids))
        extents = [(0, len(ids))]
        boxes = []
        for node in range(2 ** (depth + 1) - 1):
            start, end = extents[node]
            row_indices = order[start:end]
            low = points[row_indices].min(axis=0)
            high = points[row_indices].max(axis=0)
            boxes.append((low, high, ids[row_indices].min()))
            if node < 2**depth - 1:
                half = len(row_indices) // 2
                order[start:end] = row_indices[
                    np.argpartition(points[row_indices, np.argmax(high - low)], half)
                ]
                extents += [(start, start + half), (start + half, end)]
        return cls(
            ids[order], points[order], np.array(extents), *map(np.array, zip(*boxes))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "KDTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def search(
        self, query: np.ndarray, query_id: int, k: int, threshold: tuple[int, int]
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` hits that sort before ``threshold``, using best-first branch-and-bound search."""
        max_scores = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        bounds = list(zip((-max_scores).tolist(), self.least_id.tolist()))
        frontier, hits = [(bounds[0], 0)], []
        while frontier and frontier[0][0] < threshold:
            _, node = heapq.heappop(frontier)
            if 2 * node + 1 < len(bounds):
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(frontier, (bounds[child], child))
                continue
            leaf = slice(*self.extents[node])
            costs, ids = -(self.points[leaf] @ query), self.ids[leaf]
            if len(
                candidates := np.flatnonzero(
                    (costs <= threshold[0]) & (ids != query_id)
                )
            ):
                leaf_hits = (
                    hit
                    for hit in zip(costs[candidates].tolist(), ids[candidates].tolist())
                    if hit < threshold
                )
                hits = sorted([*hits, *leaf_hits])[:k]
                threshold = hits[-1] if len(hits) == k else threshold
        return hits


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").alias("given"))
    df = evaluate_once(df, vector=col("given").cast("array<bigint>"))
    limit = sqrt(MAX_SCORE / greatest(size("vector"), lit(1)))
    valid_df = df.filter(
        isnotnull("vec_id") & forall("vector", lambda x: x.between(-limit, limit))
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_shards(
    trees: DataFrame, queries: DataFrame, shard_ids: Column, k: int
) -> DataFrame:
    """Send each block of queries to the given shards, and return the hits that each tree finds for it."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_tree, block in zip(batch["tree"], batch["queries"]):
                tree = KDTree.from_bytes(serialized_tree.as_py())
                query_ids, vectors, thresholds = block.values.flatten()
                block_queries = zip(
                    query_ids.to_pylist(),
                    _to_matrix(vectors, tree.points.shape[1]),
                    thresholds.to_pylist(),
                )
                hits = [
                    {"query_id": query_id, "vec_id": vec_id, "score": -cost}
                    for query_id, vector, threshold in block_queries
                    for cost, vec_id in tree.search(
                        vector, query_id, k, tuple(threshold)
                    )
                ]
                yield pa.RecordBatch.from_pylist(hits, HIT_SCHEMA)

    # These rows are few but compute-heavy, so set the partition count to stop AQE coalescing them into one task.
    num_partitions = get_shuffle_partitions(trees.sparkSession)
    blocks = queries.groupBy("block").agg(
        collect_list(struct("query_id", "vector", "bar")).alias("queries")
    )
    shard_queries = blocks.select(
        explode(shard_ids).alias("shard"), "queries"
    ).repartition(num_partitions, "shard")
    joined_df = shard_queries.join(
        trees.repartition(num_partitions, "shard").hint("merge"), "shard"
    )
    return joined_df.mapInArrow(
        search_batches, "query_id bigint, vec_id bigint, score bigint"
    )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padded or truncated to ``width`` (by default the longest length)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
