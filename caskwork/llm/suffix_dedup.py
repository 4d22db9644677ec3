"""Exact substring deduplication with a suffix array built by distributed prefix doubling.

Pairing a suffix's rank by its first h bytes with the rank of the suffix h bytes later orders it by 2h bytes
(Manber and Myers 1993). Each pass range-partitions these pairs, sorts them and assigns new ranks. Suffixes
that have become unique are discarded (Dementiev et al. 2008), and iteration stops at the minimum length. Suffixes
that still share a rank then have a common prefix, which is kept only in the earliest of their documents.

Only suffixes that can have a match are sorted: those in the distinct candidate regions from ``stretches``.
Regions with different owners never match, so owners are hashed into *groups* (``family``) that are ranked in parallel.
A group's positions are split into blocks and its ranks into ranges, each of bounded size however large the group is.
A pass needs about ten bytes of scratch space per position, so groups are processed in a few sequential *waves*.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    monotonically_increasing_id,
    size,
    struct,
)

from caskwork.llm.buffers import (
    GroupIndex,
    flatten,
    chunk_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from caskwork.llm.documents import DOC_KEY_COLUMNS, hash_bucket, estimate_num_groups
from caskwork.llm.exchange import Fields, query_shards, pack, plan_route, unpack_payload
from caskwork.llm.spans import remove_spans, merge_spans
from caskwork.llm.stretches import (
    BLOCK_BYTES,
    WindowConfig,
    deduplicate_regions,
    find_candidate_regions,
)
from caskwork.operators.joins import broadcast_if_small, join_null_safe
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import discard, materialize

register_pickle_by_value(__name__)

SEED_BYTES = 8
BLOCKS_PER_GROUP = 64
SAMPLES_PER_RANGE = 16
NUM_WAVES = 3
LOW_32_BITS_MASK = 2**32 - 1

# A block stores its regions, the distinct ``ranks`` of its suffixes in ascending order, and per-position
# ``labels``: 0 for a discarded suffix, otherwise the 1-based index of its rank in ``ranks``.
BLOCK_SCHEMA = "family bigint, stretches array<binary>, docs array<bigint>, lengths array<bigint>, ranks binary, labels binary"
MATCH_SCHEMA = "stretch binary, doc bigint, match_start bigint, match_end bigint"


def deduplicate_substrings(
    docs: DataFrame, min_length: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in an earlier document.

    Returns ``doc_id``, ``text``, the maximal removed ``spans`` and the remaining bytes, ``kept``, which may
    split a character. Matches are computed on the original input and never cross documents. Duplicates within a
    document, or among rows with the same id, are retained. Null, empty and shorter texts have nothing removed.
    """
    regions = find_candidate_regions(
        docs, WindowConfig(min_length, in_words=False), block_bytes
    )
    block_size = max(1, block_bytes // 4)
    num_groups = estimate_num_groups(
        regions, F.length("content"), BLOCKS_PER_GROUP * block_size
    )
    bucketed_regions = regions.withColumn("family", hash_bucket(num_groups, "home"))
    wave_matches = [
        _match_suffixes(
            bucketed_regions.filter(col("family") % NUM_WAVES == wave),
            min_length,
            block_size,
        )
        for wave in range(min(NUM_WAVES, num_groups))
    ]
    matches = reduce(DataFrame.union, wave_matches)

    region_spans = regions.select(
        *DOC_KEY_COLUMNS,
        "stretch",
        "start",
        (col("start") + F.length("content")).alias("end")
    )
    first_docs = regions.groupBy("stretch").agg(F.min("doc").alias("first_doc"))
    full_matches = (
        join_null_safe(region_spans, first_docs, ["stretch"])
        .filter("doc > first_doc")
        .select(*DOC_KEY_COLUMNS, "start", "end")
    )
    partial_matches = region_spans.join(matches, ["stretch", "doc"]).selectExpr(
        *DOC_KEY_COLUMNS, "start + match_start", "start + match_end"
    )
    spans = merge_spans(full_matches.union(partial_matches))
    discard(regions, *wave_matches)
    return remove_spans(docs, spans)


def _match_suffixes(regions: DataFrame, length: int, block_size: int) -> DataFrame:
    """Return the byte ranges of each distinct region that also occur in a document earlier than its ``first_doc``."""
    # Co-locate near-duplicates so that a block shuffles their shared rank pairs only once.
    order_cols = ["family", "home", "stretch"]
    sorted_regions = (
        deduplicate_regions(regions, "family")
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
    )

    prefix_length = min(SEED_BYTES, length)
    blocks = _materialize_blocks(
        sorted_regions.mapInArrow(
            partial(_build_initial_blocks, prefix_length, block_size), BLOCK_SCHEMA
        )
    )
    while True:
        offset = min(prefix_length, length - prefix_length)
        prefix_length += offset
        bounds = _compute_range_bounds(blocks, offset, block_size)
        max_ranges = 1 + (bounds.agg(F.max(size("bounds"))).first()[0] or 0)
        blocks_with_bounds = blocks.join(broadcast_if_small(bounds), "family", "left")
        if prefix_length == length:
            break
        route = plan_route(max_ranges, np.add, np.minimum)
        build_requests = partial(_count_pairs, offset)
        apply_responses = partial(_update_ranks, offset)
        reranked = _materialize_blocks(
            query_shards(
                blocks_with_bounds,
                route,
                build_requests,
                _rank_pairs,
                apply_responses,
                BLOCK_SCHEMA,
            )
        )
        discard(blocks, bounds)
        blocks = reranked

    # The last pass needs no new ranks, only the earliest document in each run of equal pairs.
    route = plan_route(max_ranges, np.minimum)
    build_requests = partial(_build_owner_requests, offset)
    matches = query_shards(
        blocks_with_bounds,
        route,
        build_requests,
        lambda pairs: pairs[-1:],
        partial(_extract_matches, offset, length),
        MATCH_SCHEMA,
    )
    matches = materialize(matches, "suffix-matches")
    discard(blocks, bounds)
    return matches


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "suffix-ranks"
    )


def _compute_range_bounds(blocks: DataFrame, offset: int, range_size: int) -> DataFrame:
    """Sample each group's rank pairs to find bounds for range partitions of about ``range_size`` pairs."""
    stride = max(1, range_size // SAMPLES_PER_RANGE)

    def sample_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            pairs = np.sort(_label_pairs(block, offset)[1])
            sample_start = np.random.default_rng(block["block"][0].as_py()).integers(
                stride
            )
            left, right = _lookup_pair_ranks(
                block, pairs[find_run_starts(pairs)[sample_start::stride]]
            )
            yield pa.record_batch(
                {
                    "family": pa.repeat(block["family"][0], len(left)),
                    "left": left,
                    "right": right,
                }
            )

    samples = blocks.mapInArrow(
        sample_pairs, "family bigint, left bigint, right bigint"
    )
    sorted_samples = array_sort(collect_list(struct("left", "right")))
    bounds = F.filter(sorted_samples, lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0)
    return materialize(
        samples.groupBy("family").agg(bounds.alias("bounds")), "range-bounds"
    )


def _build_initial_blocks(
    seed: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack regions into blocks. A suffix's initial rank is its first ``seed`` bytes, encoded as a signed integer."""
    for chunk in chunk_batches(batches, "content", block_size):
        for start, end in pairwise(
            [*find_run_starts(chunk["family"].to_numpy()), len(chunk)]
        ):
            rows = chunk.slice(start, end - start)
            data, offsets = flatten(rows["content"])
            lengths = np.diff(offsets)
            prefixes = np.ndarray(
                len(data), ">u8", data.tobytes() + bytes(SEED_BYTES), strides=1
            )
            prefixes = prefixes[
                concat_ranges(offsets[:-1], lengths - seed + 1)
            ] >> np.uint64(8 * (SEED_BYTES - seed))
            rank_index = GroupIndex((prefixes ^ np.uint64(1 << 63)).view(np.int64))
            labels = np.zeros(len(data) + len(rows), np.int64)
            labels[concat_ranges(_region_offsets(lengths)[:-1], lengths - seed + 1)] = (
                rank_index.numbers() + 1
            )
            yield pa.record_batch(
                {
                    "family": rows["family"][:1],
                    "stretches": [rows["stretch"].to_pylist()],
                    "docs": [rows["first_doc"].to_numpy()],
                    "lengths": [lengths],
                    "ranks": [pack([rank_index.keys])],
                    "labels": [pack([labels])],
                }
            )


def _region_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return region offsets, leaving an unlabelled separator after each region so that no pair spans two."""
    return lengths_to_offsets(lengths + 1)


def _label_pairs(
    block: pa.Table | pa.RecordBatch, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position i where i and i + ``offset`` are both active, and their labels packed into one integer."""
    (labels,) = unpack_payload(block["labels"][0].as_py())
    left = labels[: len(labels) - offset]
    right = labels[offset:]
    positions = np.flatnonzero((left > 0) & (right > 0))
    return positions, (left << 32 | right)[positions]


def _lookup_pair_ranks(
    block: pa.Table | pa.RecordBatch, label_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (ranks,) = unpack_payload(block["ranks"][0].as_py())
    return ranks[(label_pairs >> 32) - 1], ranks[(label_pairs & LOW_32_BITS_MASK) - 1]


def _assign_range_partitions(
    block: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a shard id for each sorted pair: the group in the high 32 bits and the range id in the low 32."""
    split_points = []
    for bound in block["bounds"][0].as_py() or []:
        start = np.searchsorted(left, bound["left"])
        end = np.searchsorted(left, bound["left"], "right")
        split_points.append(start + np.searchsorted(right[start:end], bound["right"]))
    range_ids = np.repeat(
        np.arange(len(split_points) + 1), np.diff([0, *split_points, len(left)])
    )
    return block["family"][0].as_py() << 32 | range_ids


def _count_pairs(offset: int, block: pa.Table) -> tuple[np.ndarray, Fields]:
    label_pairs, counts = np.unique(_label_pairs(block, offset)[1], return_counts=True)
    left, right = _lookup_pair_ranks(block, label_pairs)
    shard_ids = _assign_range_partitions(block, left, right)
    return shard_ids, [left, right, np.minimum(counts, 2), shard_ids & LOW_32_BITS_MASK]


def _rank_pairs(sorted_pairs: Fields) -> Fields:
    """Assign new ranks from the range id (high 32 bits) and the position in the range. Unique pairs get 0."""
    _, _, counts, range_ids = sorted_pairs
    return [(range_ids << 32 | np.cumsum(counts > 1)) * (counts > 1)]


def _update_ranks(
    offset: int, block: pa.Table, responses: np.ndarray | None
) -> pa.Table:
    """Return the block with its new ranks, or an empty table once all its suffixes are unique."""
    positions, pairs = _label_pairs(block, offset)
    ranks = np.empty(0, np.int64) if responses is None else responses[0]
    is_active = ranks > 0
    labels = np.zeros(
        _region_offsets(block["lengths"][0].values.to_numpy())[-1], np.int64
    )
    labels[positions] = GroupIndex(pairs).expand(np.cumsum(is_active) * is_active)
    passthrough_cols = {
        name: block[name] for name in ("family", "stretches", "docs", "lengths")
    }
    return pa.table(
        {
            **passthrough_cols,
            "ranks": [pack([ranks[is_active]])],
            "labels": [pack([labels])],
        }
    ).slice(0, int(is_active.any()))


def _lookup_owners(
    block: pa.Table, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's region index within the block, and that region's first document."""
    lengths = block["lengths"][0].values.to_numpy()
    region_indices = np.repeat(np.arange(len(lengths)), lengths + 1)[positions]
    return region_indices, block["docs"][0].values.to_numpy()[region_indices]


def _build_owner_requests(offset: int, block: pa.Table) -> tuple[np.ndarray, Fields]:
    positions, label_pairs = _label_pairs(block, offset)
    pair_index = GroupIndex(label_pairs)
    left, right = _lookup_pair_ranks(block, pair_index.keys)
    return _assign_range_partitions(block, left, right), [
        left,
        right,
        pair_index.reduce(np.minimum, _lookup_owners(block, positions)[1]),
    ]


def _extract_matches(
    offset: int, length: int, block: pa.Table, responses: np.ndarray | None
) -> pa.Table:
    positions, pairs = _label_pairs(block, offset)
    region_indices, docs = _lookup_owners(block, positions)
    is_duplicate = docs > (
        docs if responses is None else GroupIndex(pairs).expand(responses[0])
    )
    positions = positions[is_duplicate]
    region_indices = region_indices[is_duplicate]
    docs = docs[is_duplicate]
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    match_starts = (
        positions[run_starts]
        - _region_offsets(block["lengths"][0].values.to_numpy())[
            region_indices[run_starts]
        ]
    )
    return pa.table(
        {
            "stretch": block["stretches"][0].values.take(region_indices[run_starts]),
            "doc": docs[run_starts],
            "match_start": match_starts,
            "match_end": match_starts
            + np.diff(run_starts, append=len(positions))
            + length
            - 1,
        }
    )
