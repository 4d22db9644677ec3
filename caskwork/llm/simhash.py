"""Near-duplicate detection by SimHash (Charikar 2002) and multi-index hashing (Norouzi et al. 2012).

Fingerprints are split into segments, each with its own index. If two fingerprints differ in few bits, then
in some segment they differ in very few, so probing a small Hamming ball around each segment finds every
matching pair. Documents with equal fingerprints share one graph node, and texts are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, expr, lit, nullif, struct

from caskwork.llm.buffers import (
    flatten,
    chunk_batches,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from caskwork.llm.documents import (
    DOC_KEY_COLUMNS,
    MAX_ID,
    select_keyed_rows,
    select_keyed_texts,
)
from caskwork.operators.components import with_connected_component
from caskwork.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prevent_broadcast,
)
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import materialize

register_pickle_by_value(__name__)

CHUNK_BYTES = 2**20
SHINGLES_PER_STEP = 2**15
SHINGLE_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int, max_distance: int, num_segments: int = 2
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A null, empty or blank
    text has fingerprint 0 and is matched like any other. A component whose ids are all null has a null id.
    Segments should have about as many bits as the logarithm of the number of documents.
    """
    members = _with_canonical_doc(docs, shingle_size, max_distance, num_segments)
    return members.select(
        "doc_id", "fingerprint", nullif("leader.doc", lit(MAX_ID)).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int, max_distance: int, num_segments: int = 2
) -> DataFrame:
    """Keep exactly one copy of the earliest row in each group found by ``find_near_duplicate_groups``."""
    members = _with_canonical_doc(docs, shingle_size, max_distance, num_segments)
    key_counts = members.groupBy(
        *DOC_KEY_COLUMNS, (struct(*DOC_KEY_COLUMNS) == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("count > 1 OR NOT leads"), "near-duplicates"
    )
    keyed_df = select_keyed_rows(docs)
    repeated_canonical_keys = duplicate_keys.filter("leads")
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys), DOC_KEY_COLUMNS, "left_anti"
    )
    if not repeated_canonical_keys.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(repeated_canonical_keys),
                DOC_KEY_COLUMNS,
                "left_semi",
            ).dropDuplicates(DOC_KEY_COLUMNS)
        )
    return deduped_df.select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return the key, ``doc_id`` and SimHash ``fingerprint`` of each document.

    A shingle is ``shingle_size`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is one shingle.
    A fingerprint bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", CHUNK_BYTES):
            fingerprints = _fingerprint_texts(
                pc.ascii_lower(chunk["text"]), shingle_size
            )
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches,
        "doc bigint, digest bigint, doc_id bigint, fingerprint bigint",
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return a (``left``, ``right``) edge for every pair of nodes within Hamming distance ``max_distance``.

    ``nodes`` must be materialized and have one ``node`` per distinct ``fingerprint``.
    """
    if max_distance < 0 or not 1 <= num_segments <= 64:
        raise ValueError(
            "the distance must not be negative, and there must be 1 to 64 segments"
        )
    segment_bounds = [64 * i // num_segments for i in range(num_segments + 1)]
    # Exceeding the radius in every segment would require max_distance + 1 differing bits.
    radii = [(max_distance - i) // num_segments for i in range(num_segments)]
    searches = [
        (range(*bit_range), radius)
        for bit_range, radius in zip(pairwise(segment_bounds), radii)
        if radius >= 0
    ]
    return reduce(
        DataFrame.union,
        (_search_segment(nodes, *search, max_distance) for search in searches),
    )


def _with_canonical_doc(
    docs: DataFrame, shingle_size: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return document fingerprints with ``leader``, the key of the earliest document in their component."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_size), "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY_COLUMNS)).alias("node")
        ),
        "distinct-prints",
    )
    components = with_connected_component(
        nodes, "node", find_hamming_edges(nodes, max_distance, num_segments), "leader"
    )
    return join_null_safe(
        prevent_broadcast(fingerprints), components.drop("node"), ["fingerprint"]
    )


def _search_segment(
    nodes: DataFrame, segment_bits: range, radius: int, max_distance: int
) -> DataFrame:
    """Return the edges whose fingerprints differ in at most ``radius`` of the segment's bits.

    Each probe joins to an index bucket and checks the full Hamming distance to every member. If a bucket has more
    members than there are possible variants of the remaining bits, those variants are looked up instead. This
    bounds the work per probe, even when near-duplicates heavily skew a bucket.
    """
    bucket_key = col("fingerprint").bitwiseAND(
        _to_signed_int64(sum(1 << bit for bit in segment_bits))
    )
    index_df = nodes.select(
        bucket_key.alias("cell"),
        col("fingerprint").alias("other"),
        col("node").alias("right"),
    )
    probes = nodes.select(
        "fingerprint",
        col("node").alias("left"),
        explode(_hamming_ball_masks(segment_bits, radius)).alias("flip"),
    )
    probes = probes.withColumn("cell", bucket_key.bitwiseXOR(col("flip"))).filter(
        col("cell") <= bucket_key
    )

    other_bits = [bit for bit in range(64) if bit not in segment_bits]
    num_variants = sum(
        math.comb(len(other_bits), num_flips) for num_flips in range(max_distance + 1)
    )
    hot_buckets = materialize(
        index_df.groupBy("cell")
        .count()
        .filter(col("count") > min(num_variants, MAX_ID)),
        "crowded-cells",
    )
    is_within_distance = (
        bit_count(col("fingerprint").bitwiseXOR(col("other"))) <= max_distance
    )
    is_edge = is_within_distance & (
        (col("flip") != 0) | (col("other") < col("fingerprint"))
    )
    if hot_buckets.isEmpty():
        return (
            prevent_broadcast(probes)
            .join(index_df, "cell")
            .filter(is_edge)
            .select("left", "right")
        )

    sparse_index_df = index_df.join(
        broadcast_if_small(hot_buckets), "cell", "left_anti"
    )
    sparse_edges = (
        prevent_broadcast(probes).join(sparse_index_df, "cell").filter(is_edge)
    )
    candidates = probes.join(broadcast_if_small(hot_buckets), "cell", "left_semi")
    candidates = candidates.withColumn(
        "rest", explode(_hamming_ball_masks(other_bits, max_distance))
    )
    candidates = candidates.withColumn(
        "other", expr("fingerprint ^ flip ^ rest")
    ).filter(is_edge)
    hot_edges = prevent_broadcast(candidates).join(index_df, "other")
    return sparse_edges.select("left", "right").union(hot_edges.select("left", "right"))


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Column:
    """Return an array of all masks that have at most ``radius`` of the given bits set."""
    masks = (
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range(radius + 1)
        for flipped_bits in combinations(bits, num_flips)
    )
    return expr(f"array({', '.join(f'{_to_signed_int64(mask)}L' for mask in masks)})")


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _fingerprint_texts(texts: pa.Array, shingle_size: int) -> np.ndarray:
    words = split_words(*flatten(texts))
    word_bytes, word_offsets = flatten(words.values)
    joined_text = np.insert(word_bytes, word_offsets[1:], 0x20).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    first_word_idx = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = (
        word_starts[
            first_word_idx
            + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
        ]
        - 1
    )

    bit_counts = np.zeros((len(word_counts), 64), np.int64)
    hash_fn = xxhash.xxh64_intdigest
    for row, (begin, end) in enumerate(
        pairwise(lengths_to_offsets(shingle_counts).tolist())
    ):
        for batch_start in range(begin, end, SHINGLES_PER_STEP):
            batch = slice(batch_start, min(end, batch_start + SHINGLES_PER_STEP))
            hashes = [
                hash_fn(joined_text[a:b], SHINGLE_SEED)
                for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
            ]
            bits = np.unpackbits(
                np.array(hashes, "<u8").view(np.uint8), bitorder="little"
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")
