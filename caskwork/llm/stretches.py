"""Prefilter a corpus, with no false negatives, to the regions whose windows may also occur in another document.

A window's *anchor* is the minimum hash of its half-length n-grams (winnowing; Schleimer et al. 2003).
Equal windows always share an anchor and adjacent windows usually do, so there are few anchors. A window whose
anchor occurs in no other document cannot be a duplicate. The rest are merged into maximal regions with a single
*owner* (``home``): the earliest document containing their anchor. All occurrences of a window have the same owner.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, left, lit, octet_length, sha2, unhex

from caskwork.llm.buffers import (
    GroupIndex,
    WordSpans,
    combine,
    flatten,
    hash_values,
    concat_ranges,
    find_run_starts,
    split_words,
    rolling_hashes,
    rolling_min,
)
from caskwork.llm.documents import (
    DOC_KEY_COLUMNS,
    hash_bucket,
    select_distinct_texts,
    estimate_num_groups,
    select_keyed_texts,
)
from caskwork.llm.exchange import Fields, query_shards, hash_to_shard, plan_route
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_BYTES = 2**22
BLOCKS_PER_SHARD = 4
MAX_STRETCH_WINDOWS = 2**16
WINDOWS_PER_STEP = 2**15


class WindowConfig(NamedTuple):
    """The sliding window to match on: ``length`` words if ``in_words`` is set, otherwise ``length`` bytes."""

    length: int
    in_words: bool


def find_candidate_regions(
    docs: DataFrame, windows: WindowConfig, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Materialize the candidate regions: document key, ``start`` byte offset, owner (``home``), ``content``
    bytes and a 128-bit content hash (``stretch``). Duplicate input rows are counted once.
    """
    if windows.length < 1:
        raise ValueError("a window needs a length of at least 1")
    num_blocks = estimate_num_groups(
        select_keyed_texts(docs), octet_length("text"), block_bytes
    )
    num_shards = -(-num_blocks // BLOCKS_PER_SHARD)
    regions = query_shards(
        select_distinct_texts(docs).withColumn(
            "block", hash_bucket(num_blocks, *DOC_KEY_COLUMNS)
        ),
        plan_route(num_shards, np.minimum, np.maximum),
        partial(_build_anchor_requests, windows, num_shards),
        _resolve_anchor_owners,
        partial(_extract_regions, windows),
        "doc bigint, digest bigint, start bigint, home bigint, content binary",
    )
    return materialize(
        regions.withColumn("stretch", unhex(left(sha2("content", 256), lit(32)))),
        "stretches",
    )


def deduplicate_regions(regions: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate regions by owner and content so copies add no work, recording their ``first_doc`` and ``last_doc``."""
    return regions.groupBy("home", "stretch", *extra_cols).agg(
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        any_value("content").alias("content"),
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, indexed across a block's concatenated texts."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: WordSpans | None


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, windows: WindowConfig
) -> _AnchorRuns:
    words = split_words(data, offsets) if windows.in_words else None
    units, offsets = (
        (hash_values(words.values), words.offsets) if words else (data, offsets)
    )
    window_size = windows.length
    ngram_size = (windows.length + 1) // 2
    num_windows = max(0, len(units) - window_size + 1)

    is_start = np.zeros(len(units) + 1, bool)
    is_start[offsets] = is_start[np.maximum(offsets - window_size + 1, 0)] = is_start[
        ::WINDOWS_PER_STEP
    ] = True
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, num_windows, WINDOWS_PER_STEP):
        hashes = rolling_hashes(
            units[batch_start : batch_start + WINDOWS_PER_STEP + window_size - 1],
            ngram_size,
        )
        min_hashes = rolling_min(hashes, window_size - ngram_size + 1)
        is_start[batch_start + 1 : batch_start + len(min_hashes)] |= (
            min_hashes[1:] != min_hashes[:-1]
        )
        anchors.append(
            min_hashes[is_start[batch_start : batch_start + len(min_hashes)]]
        )

    starts = np.flatnonzero(is_start[:num_windows])
    ends = np.append(starts, num_windows)[1:]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    is_within_doc = starts + window_size <= offsets[row_indices + 1]
    # Minimum hashes are skewed towards small values, so rehash them to distribute them evenly across shards.
    rehashed_anchors = combine(np.concatenate(anchors)[is_within_doc], np.uint64(0))
    return _AnchorRuns(
        rehashed_anchors,
        row_indices[is_within_doc],
        starts[is_within_doc],
        ends[is_within_doc],
        words,
    )


def _build_anchor_requests(
    windows: WindowConfig, shards: int, block: pa.Table
) -> tuple[np.ndarray, Fields]:
    runs = _find_anchor_runs(*flatten(block["text"]), windows)
    anchors = GroupIndex(runs.anchors)
    docs = block["doc"].to_numpy()[runs.rows]
    first_docs = anchors.reduce(np.minimum, docs)
    last_docs = anchors.reduce(np.maximum, docs)
    return hash_to_shard(anchors.keys, shards), [anchors.keys, first_docs, last_docs]


def _resolve_anchor_owners(anchors: Fields) -> Fields:
    _, first_docs, last_docs = anchors
    return [first_docs < last_docs, first_docs * (first_docs < last_docs)]


def _extract_regions(
    windows: WindowConfig, block: pa.Table, responses: np.ndarray | None
) -> pa.Table:
    data, offsets = flatten(block["text"])
    runs = _find_anchor_runs(data, offsets, windows)
    responses = np.empty((2, 0), np.int64) if responses is None else responses
    is_shared, owners = map(GroupIndex(runs.anchors).expand, responses)

    boundaries = find_run_starts(runs.rows, is_shared, owners)
    first_runs, last_runs = (
        run_indices[is_shared[boundaries] == 1]
        for run_indices in (boundaries, np.append(boundaries, len(is_shared))[1:] - 1)
    )
    chunk_counts = -(
        (runs.starts[first_runs] - runs.ends[last_runs]) // MAX_STRETCH_WINDOWS
    )
    first_runs = np.repeat(first_runs, chunk_counts)
    last_runs = np.repeat(last_runs, chunk_counts)
    starts = (
        runs.starts[first_runs] + concat_ranges(0, chunk_counts) * MAX_STRETCH_WINDOWS
    )
    ends = (
        np.minimum(starts + MAX_STRETCH_WINDOWS, runs.ends[last_runs])
        + windows.length
        - 1
    )
    if runs.words:
        starts, ends = runs.words.starts[starts], runs.words.ends[ends - 1]

    row_indices = runs.rows[first_runs]
    return pa.table(
        {
            **{name: block[name].take(row_indices) for name in DOC_KEY_COLUMNS},
            "start": starts - offsets[row_indices],
            "home": owners[first_runs],
            "content": pa.array(
                [data[start:end].tobytes() for start, end in zip(starts, ends)],
                pa.binary(),
            ),
        }
    )
