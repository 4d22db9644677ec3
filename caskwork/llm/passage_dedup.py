"""Deduplicate passages using sharded, word-level Aho-Corasick automata.

1. *Detect.* Group windows by hash to find the duplicates and the earliest document containing each.
2. *Compile.* Cover each duplicate passage with *tiles*, phrases one window long: at both ends, at every branch
   point where its occurrences diverge, and at a stride of one window length in between. Any other window always
   has the same neighbours, so wherever it occurs, the tiles on both sides also occur and cover it.
3. *Match.* Scan the documents with the automata, which report every exact word-level match of a phrase.

Phrases are sharded by the partition key ``home``, and each document region is sent only to the shard for its key
(see the ``stretches`` module), so the text is scanned once rather than once per shard. A shard with a lot of text
is split into sub-partitions (*lanes*) that run in parallel. If it also has many phrases, each lane compiles only
those that can occur in its own text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    transform,
)

from caskwork.llm.buffers import (
    GroupIndex,
    combine,
    flatten,
    hash_values,
    chunk_batches,
    concat_ranges,
    find_run_starts,
    split_words,
    rolling_hashes,
)
from caskwork.llm.documents import (
    DOC_KEY_COLUMNS,
    hash_bucket,
    estimate_num_groups,
    bind_once,
    words,
)
from caskwork.llm.spans import remove_spans, merge_spans
from caskwork.llm.stretches import (
    BLOCK_BYTES,
    WindowConfig,
    deduplicate_regions,
    find_candidate_regions,
)
from caskwork.operators.joins import broadcast_if_small
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import discard, materialize

register_pickle_by_value(__name__)

CHUNK_BYTES = 2**20
AUTOMATON_WORDS = 2**20
LANE = ["shard", "lane"]

# A window's context is a hash of its two adjacent words. ``low`` and ``high`` are the min and max context over its
# occurrences, so they differ at a branch point. A window at a region boundary always counts as a branch point.
WINDOW = "hash bigint, home bigint, owner bigint, last_doc bigint, low bigint, high bigint, number bigint, at bigint"


def deduplicate_passages(
    docs: DataFrame, min_words: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs in an earlier document.

    Returns ``doc_id``, ``text``, the removed byte ``spans`` and the ``kept`` text with its original whitespace.
    Windows are matched against the original input, ignoring whitespace differences. Duplicates within a document,
    or across rows with the same id, are retained. Nothing is removed from null, empty or too-short texts.
    """
    regions = find_candidate_regions(
        docs, WindowConfig(min_words, in_words=True), block_bytes
    )
    phrases = find_recurring_phrases(regions, min_words)
    lane_regions, lane_phrases = partition_regions_and_phrases(
        regions, phrases, min_words, block_bytes
    )
    cogrouped = lane_regions.groupBy(*LANE).cogroup(lane_phrases.groupBy(*LANE))
    matches = cogrouped.applyInArrow(
        lambda region_group, phrase_group: _find_phrase_spans(
            region_group, phrase_group, min_words
        ),
        "doc bigint, digest bigint, start bigint, end bigint",
    )

    spans = merge_spans(matches)
    discard(regions, phrases)
    return remove_spans(docs, spans).withColumn("kept", col("kept").cast("string"))


def find_recurring_phrases(stretches: DataFrame, length: int) -> DataFrame:
    """Materialize the tiles of all duplicate passages: ``home``, ``phrase``, ``hash`` and ``owner`` (earliest document)."""
    # Co-locate regions by ``home`` so that most windows can be filtered out before the aggregation shuffle.
    sort_keys = ["home", "stretch"]
    distinct_regions = (
        deduplicate_regions(stretches)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("stretch")
    )
    distinct_regions = materialize(
        distinct_regions.withColumn("number", monotonically_increasing_id()),
        "distinct-stretches",
    )
    windows = distinct_regions.mapInArrow(
        partial(_extract_distinct_windows, length), WINDOW
    ).groupBy("hash", "home")
    windows = windows.agg(
        F.min("owner").alias("owner"),
        F.max("last_doc").alias("last_doc"),
        (F.min("low") != F.max("high")).alias("branches"),
        F.min("number").alias("number"),
        min_by("at", "number").alias("at"),
    )
    tiles = windows.filter(
        _is_tile(*map(col, ("owner", "last_doc", "branches", "at")), length)
    )
    tiles = tiles.groupBy("number").agg(
        collect_list(struct("at", "hash", "owner")).alias("tiles")
    )

    def extract_phrase(tokens: Column, tile: Column) -> Column:
        phrase = concat_ws(" ", F.slice(tokens, tile.at + 1, length))
        return struct(
            tile.hash.alias("hash"), tile.owner.alias("owner"), phrase.alias("phrase")
        )

    tile_phrases = bind_once(
        words(col("content").cast("string")),
        lambda tokens: transform("tiles", lambda t: extract_phrase(tokens, t)),
    )
    phrases = materialize(
        distinct_regions.join(tiles, "number").select("home", inline(tile_phrases)),
        "phrases",
    )
    discard(distinct_regions)
    return phrases


def partition_regions_and_phrases(
    stretches: DataFrame, phrases: DataFrame, length: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign regions and phrases to a ``shard`` and ``lane``, with about two blocks of text per lane.

    A shard with at most one block of phrases replicates them to all of its lanes. Otherwise, each lane receives
    only the phrases whose hash matches one of its windows, so its phrase count is bounded by its text size.
    """
    shard = hash_bucket(
        estimate_num_groups(stretches, F.length("content"), block_bytes), "home"
    ).alias("shard")
    shard_stats = stretches.groupBy(shard).agg(
        ceil(F.sum(F.length("content")) / (2 * block_bytes)).alias("lanes")
    )
    phrase_bytes = phrases.groupBy(shard).agg(
        F.sum(octet_length("phrase")).alias("load")
    )
    is_oversized = (col("lanes") > 1) & (col("load") > block_bytes)
    shard_stats = materialize(
        shard_stats.join(phrase_bytes, "shard").withColumn("is_crowded", is_oversized),
        "automaton-lanes",
    )

    lane_regions = stretches.select(shard, *DOC_KEY_COLUMNS, "start", "content").join(
        broadcast_if_small(shard_stats), "shard"
    )
    lane_regions = lane_regions.withColumn(
        "lane", hash_bucket(col("lanes"), *DOC_KEY_COLUMNS, "start")
    )
    shard_phrases = phrases.select(shard, "hash", "owner", "phrase").join(
        broadcast_if_small(shard_stats), "shard"
    )
    all_lanes = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    lane_phrases = shard_phrases.filter("NOT is_crowded").select(
        "shard", all_lanes, "owner", "phrase"
    )
    if not shard_stats.filter("is_crowded").isEmpty():
        oversized_shard_lanes = (
            lane_regions.filter("is_crowded").select(*LANE, "content").groupBy(*LANE)
        )
        lane_hashes = oversized_shard_lanes.applyInArrow(
            lambda lane: _distinct_window_hashes(lane, length),
            "shard bigint, lane bigint, hash bigint",
        )
        lane_phrases = lane_phrases.union(
            lane_hashes.join(
                shard_phrases.filter("is_crowded"), ["shard", "hash"]
            ).select(*lane_phrases.columns)
        )
    return (
        lane_regions.select(*LANE, *DOC_KEY_COLUMNS, "start", "content"),
        lane_phrases,
    )


def _distinct_window_hashes(lane: pa.Table, length: int) -> pa.Table:
    """Return the distinct window hashes in a lane's regions."""
    tokens = split_words(*flatten(lane["content"]))
    starts = concat_ranges(tokens.offsets[:-1], np.diff(tokens.offsets) - length + 1)
    hashes = GroupIndex(
        rolling_hashes(hash_values(tokens.values), length)[starts]
    ).keys.view(np.int64)
    return pa.table(
        {
            **{name: pa.repeat(lane[name][0], len(hashes)) for name in LANE},
            "hash": hashes,
        }
    )


def _is_tile[T: (Column, np.ndarray)](
    owner: T, last_doc: T, is_branch_point: T, at: T, length: int
) -> T:
    return (owner < last_doc) & (is_branch_point | (at % length == 0))


def _extract_distinct_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each distinct window in each chunk.

    For ``home`` groups fully contained in the chunk, only the tiles are emitted.
    """
    for chunk in chunk_batches(batches, "content", CHUNK_BYTES):
        chunk = chunk.sort_by("number")
        partition_keys = chunk["home"].to_numpy()
        region_ids = chunk["number"].to_numpy()
        tokens = split_words(*flatten(chunk["content"]))
        word_hashes = hash_values(tokens.values)
        window_counts = np.diff(tokens.offsets) - length + 1
        rows = np.repeat(np.arange(len(chunk)), window_counts)
        positions = concat_ranges(0, window_counts)
        starts = tokens.offsets[rows] + positions
        is_boundary = (positions == 0) | (positions == window_counts[rows] - 1)
        context = combine(
            word_hashes[starts - 1], word_hashes.take(starts + length, mode="clip")
        ).view(np.int64)

        window_hashes = rolling_hashes(word_hashes, length)[starts]
        groups = GroupIndex(
            combine(window_hashes, partition_keys[rows].view(np.uint64))
        )
        first_indices = groups.reduce(np.minimum, np.arange(len(rows)))
        aggregated = {
            "hash": window_hashes[first_indices].view(np.int64),
            "home": partition_keys[rows[first_indices]],
            "owner": groups.reduce(np.minimum, chunk["first_doc"].to_numpy()[rows]),
            "last_doc": groups.reduce(np.maximum, chunk["last_doc"].to_numpy()[rows]),
            "low": groups.reduce(
                np.minimum, np.where(is_boundary, np.iinfo(np.int64).min, context)
            ),
            "high": groups.reduce(
                np.maximum, np.where(is_boundary, np.iinfo(np.int64).max, context)
            ),
            "number": region_ids[rows[first_indices]],
            "at": positions[first_indices],
        }
        is_tile = _is_tile(
            aggregated["owner"],
            aggregated["last_doc"],
            aggregated["low"] != aggregated["high"],
            aggregated["at"],
            length,
        )
        yield pa.record_batch(aggregated).filter(
            is_tile
            | np.isin(
                aggregated["home"], _find_boundary_groups(partition_keys, region_ids)
            )
        )


def _find_boundary_groups(
    partition_keys: np.ndarray, region_ids: np.ndarray
) -> np.ndarray:
    """Return the partition keys that may span chunks: those at either end of a run of consecutive region ids."""
    starts = find_run_starts(region_ids - np.arange(len(region_ids)))
    return np.union1d(partition_keys[starts], partition_keys[starts - 1])


def _find_phrase_spans(stretches: pa.Table, phrases: pa.Table, length: int) -> pa.Table:
    """Return the byte spans of phrase matches in documents later than the phrase's earliest document (``owner``)."""
    data, offsets = flatten(stretches["content"])
    region_words = split_words(data, offsets)
    phrase_words = split_words(*flatten(phrases["phrase"]))
    word_ids = (
        pa.concat_arrays([region_words.values, phrase_words.values])
        .dictionary_encode()
        .indices.to_numpy()
        + 1
    )
    patterns = word_ids[len(region_words.values) :].reshape(len(phrases), length)
    doc_ids = stretches["doc"].to_pylist()
    first_doc_ids = phrases["owner"].to_pylist()

    hits = []
    patterns_per_automaton = max(1, AUTOMATON_WORDS // length)
    for batch_start in range(0, len(patterns), patterns_per_automaton):
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE
        )
        for pattern_id, pattern in enumerate(
            patterns[batch_start : batch_start + patterns_per_automaton], batch_start
        ):
            automaton.add_word(tuple(pattern.tolist()), pattern_id)
        automaton.make_automaton()
        for row, (start, end) in enumerate(pairwise(region_words.offsets.tolist())):
            matches = automaton.iter(tuple(word_ids[start:end].tolist()))
            hits += [
                (row, start + match_end)
                for match_end, pattern_id in matches
                if first_doc_ids[pattern_id] < doc_ids[row]
            ]

    rows, last_word_indices = np.array(hits, np.int64).reshape(-1, 2).T
    shift = stretches["start"].to_numpy()[rows] - offsets[rows]
    return pa.table(
        {
            **{name: stretches[name].take(rows) for name in DOC_KEY_COLUMNS},
            "start": region_words.starts[last_word_indices - length + 1] + shift,
            "end": region_words.ends[last_word_indices] + shift,
        }
    )
