"""Score texts with an n-gram model whose counts are stored in log-frequency Bloom filters.

Tokens are a text's ASCII-lowercased words plus an end marker, which also serves as the first word's context.
Every n-gram in the training data is counted by its 64-bit hash, without pruning. Each shard of the hash space
has one filter of bounded size, stored with its exact unigram counts.

The filters are broadcast so that scoring needs no shuffle. If the model is too large to broadcast, lookups are
shuffled to its shards instead. Both strategies produce the same scores.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, octet_length

from caskwork.llm.buffers import (
    GroupIndex,
    combine,
    flatten,
    hash_values,
    chunk_batches,
    find_run_starts,
    split_words,
)
from caskwork.llm.count_filter import CountFilter, estimate_counts
from caskwork.llm.documents import (
    DOC_KEY_COLUMNS,
    hash_bucket,
    select_distinct_texts,
    estimate_num_groups,
    select_keyed_texts,
)
from caskwork.llm.exchange import (
    PACKET_DDL,
    Fields,
    query_shards,
    route_packets,
    hash_to_shard,
    merge_packets,
    plan_route,
    to_packets,
)
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_BYTES = 2**21
BLOCKS_PER_SHARD = 4
BROADCAST_LIMIT_BYTES = 2**28
BROADCAST_PARTS = 16
BOUNDARY_MARKER = 0
COUNT_REDUCERS = (
    np.add,
    np.maximum,
)  # For the n-gram count and the unigram flag, respectively

# The maximum interpolation weight of an order, and the context count at which it reaches half that weight.
MAX_ORDER_WEIGHT, HALF_WEIGHT_COUNT = 0.7, 20

SHARD_SCHEMA = "shard bigint, cells binary, words binary, counts binary, tokens bigint"
SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A materialized table of count filters and the metadata needed to query it."""

    table: DataFrame
    order: int
    shards: int
    tokens: int
    vocabulary: int
    size_bytes: int

    @property
    def add_one_total(self) -> int:
        """The add-one smoothing denominator: token count plus vocabulary size plus one for unknown tokens."""
        return self.tokens + self.vocabulary + 1


def train_model(
    docs: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
) -> NgramModel:
    """Count n-grams up to ``order`` in all documents, including duplicate rows. Empty input gives an empty model."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = select_keyed_texts(docs).select("text")
    num_shards = estimate_num_groups(
        texts, octet_length("text"), BLOCKS_PER_SHARD * block_bytes // max(1, order - 1)
    )
    route = plan_route(num_shards, *COUNT_REDUCERS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", block_bytes):
            ngrams = _Ngrams(chunk["text"], order)
            keys = ngrams.groups.keys
            is_unigram = ngrams.groups.reduce(
                np.maximum, np.nonzero(ngrams.exists)[0] == 0
            )
            fields = [keys, ngrams.groups.sizes, is_unigram]
            partition_id = TaskContext.get().partitionId()
            yield from to_packets(
                partition_id, route, hash_to_shard(keys, num_shards), fields
            ).to_batches()

    table = (
        route_packets(texts.mapInArrow(count_ngrams, PACKET_DDL), route)
        .groupBy("shard")
        .applyInArrow(_build_shard, SHARD_SCHEMA)
    )
    table = materialize(table, "ngram-filters")
    size_bytes = sum(
        length(name).cast("bigint") for name in ("cells", "words", "counts")
    )
    totals = table.agg(
        F.sum("tokens"), F.sum(expr("length(words) div 8")), F.sum(size_bytes)
    ).first()
    return NgramModel(table, order, num_shards, *(total or 0 for total in totals))


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``n_tokens``, in-vocabulary token count (``n_known``) and two log10 probabilities.

    ``score`` interpolates each order with the next lower one, down to add-one smoothed unigrams. Rarer contexts
    give more weight to the lower order. ``base_score`` is an add-one unigram baseline using exact counts. Null
    or empty text is scored as just the end marker. An empty model assigns probability 1 to every text.
    """
    score_fn = (
        _score_by_broadcast
        if model.size_bytes <= broadcast_limit
        else _score_by_shard_lookup
    )
    return score_fn(docs, model, block_bytes)


def _score_by_broadcast(
    docs: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    order = model.order
    num_shards = model.shards
    add_one_total = model.add_one_total
    # Collect and broadcast in parts so the driver process never holds the whole model.
    shard_batches = batched(
        model.table.toLocalIterator(), -(-num_shards // BROADCAST_PARTS)
    )
    broadcasts = [
        docs.sparkSession.sparkContext.broadcast(
            {r.shard: _load_shard(r) for r in rows}
        )
        for rows in shard_batches
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards_by_id = {
            shard_id: shard
            for broadcast in broadcasts
            for shard_id, shard in broadcast.value.items()
        }
        # Use half-size blocks to leave more worker memory for the model.
        for chunk in chunk_batches(batches, "text", -(-block_bytes // 2)):
            ngrams = _Ngrams(chunk["text"], order)
            keys, shard_ids = ngrams.groups.keys, hash_to_shard(
                ngrams.groups.keys, num_shards
            )
            runs = pairwise([*find_run_starts(shard_ids), len(keys)])
            lookup_results = [
                _lookup_counts(shards_by_id.get(shard_ids[start]), keys[start:end])
                for start, end in runs
            ]
            yield from _score_ngrams(
                add_one_total, chunk, ngrams, np.concatenate(lookup_results, axis=1)
            ).to_batches()

    texts = select_keyed_texts(docs).select("doc_id", "text")
    scores = materialize(
        texts.mapInArrow(score_batches, f"doc_id bigint, {SCORES_SCHEMA}"), "scores"
    )
    for broadcast in broadcasts:
        broadcast.destroy()
    return scores


def _score_by_shard_lookup(
    docs: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    order = model.order
    num_shards = model.shards
    add_one_total = model.add_one_total

    def build_requests(block: pa.Table) -> tuple[np.ndarray, Fields]:
        keys = _Ngrams(block["text"], order).groups.keys
        return hash_to_shard(keys, num_shards), [keys]

    def handle_requests(requests: Fields, shard_rows: pa.Table) -> np.ndarray:
        return _lookup_counts(
            _load_shard(shard_rows.to_pylist()[0]) if len(shard_rows) else None,
            requests[0].view(np.uint64),
        )

    def score_block(block: pa.Table, lookup_results: np.ndarray) -> pa.Table:
        return _score_ngrams(
            add_one_total, block, _Ngrams(block["text"], order), lookup_results
        )

    texts = select_keyed_texts(docs)
    schema = f"doc bigint, digest bigint, block bigint, {SCORES_SCHEMA}"
    block = hash_bucket(
        estimate_num_groups(texts, octet_length("text"), block_bytes), *DOC_KEY_COLUMNS
    )
    blocks = select_distinct_texts(docs).withColumn("block", block)
    scores = query_shards(
        blocks,
        plan_route(num_shards),
        build_requests,
        handle_requests,
        score_block,
        schema,
        model.table,
    )
    return (
        texts.drop("text").join(scores, DOC_KEY_COLUMNS).drop(*DOC_KEY_COLUMNS, "block")
    )


class _Ngrams:
    """Hashed n-grams for a batch of texts. Each text has one position for its start marker and one per token.
    ``exists[n - 1, position]`` indicates whether an n-gram ends there, and ``groups`` indexes those n-grams' keys.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, order: int):
        words = split_words(*flatten(pc.ascii_lower(texts)))
        tokens = np.insert(
            hash_values(words.values),
            np.repeat(words.offsets, 2)[1:-1],
            BOUNDARY_MARKER,
        )
        self.offsets = words.offsets + 2 * np.arange(len(words.offsets))
        positions = np.arange(len(tokens)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        self.exists = positions >= np.maximum(np.arange(order), 1)[:, None]
        keys = [tokens]
        while len(keys) < order:
            keys.append(combine(~np.roll(keys[-1], 1), tokens))
        self.groups = GroupIndex(np.stack(keys)[self.exists])

    def by_place(self, by_key: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to the shape of ``exists``, with zeros where no n-gram ends."""
        values = np.zeros(self.exists.shape, by_key.dtype)
        values[self.exists] = self.groups.expand(by_key)
        return values


def _build_shard(packets: pa.Table) -> pa.Table:
    _, (keys, counts, is_unigram) = merge_packets(packets, COUNT_REDUCERS)
    words = keys[is_unigram == 1]
    word_counts = counts[is_unigram == 1]
    return pa.table(
        {
            "shard": packets["shard"][:1],
            "cells": [CountFilter.build(keys.view(np.uint64), counts).cells.tobytes()],
            "words": [words.tobytes()],
            "counts": [word_counts.tobytes()],
            "tokens": [word_counts.sum()],
        }
    )


def _load_shard(row: Mapping) -> tuple[np.ndarray, ...]:
    """Deserialize a shard into plain arrays that workers can unpickle without this library."""
    cells, words, counts = (
        np.frombuffer(row[name], "<u8") for name in ("cells", "words", "counts")
    )
    return (
        cells,
        words.view("<i8"),
        counts.astype(np.min_scalar_type(counts.max(initial=0))),
    )


def _lookup_counts(
    shard: tuple[np.ndarray, ...] | None, keys: np.ndarray
) -> np.ndarray:
    """Return a two-row array: each key's filter level, and its exact count if it is a unigram."""
    results = np.zeros((2, len(keys)), np.int64)
    if shard is None:
        return results
    cells, words, counts = shard
    results[0] = CountFilter(cells).levels(keys)
    if len(words):
        indices = np.searchsorted(words[:-1], keys.view(np.int64))
        results[1] = np.where(words[indices] == keys.view(np.int64), counts[indices], 0)
    return results


def _score_ngrams(
    add_one_total: int,
    docs: pa.Table | pa.RecordBatch,
    ngrams: _Ngrams,
    lookup_results: np.ndarray,
) -> pa.Table:
    estimates = ngrams.by_place(estimate_counts(lookup_results[0]))
    exact_counts = ngrams.by_place(lookup_results[1])[0]
    estimates[0, ngrams.offsets[:-1]] = estimates[
        0, -1
    ]  # Start and end markers have the same count
    counts = estimates[0]
    probability = (estimates[0] + 1) / add_one_total
    for estimate, exists in zip(estimates[1:], ngrams.exists[1:]):
        context_counts = np.roll(counts, 1)
        # An n-gram cannot be more frequent than its prefix or suffix. This cap removes most false positives.
        counts = np.minimum(estimate, np.minimum(counts, context_counts))
        adjustment = (
            MAX_ORDER_WEIGHT
            * (counts - context_counts * probability)
            / (context_counts + HALF_WEIGHT_COUNT)
        )
        probability = probability + adjustment * exists

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * ngrams.exists[0], ngrams.offsets[:-1])

    return pa.table(
        {
            **{name: docs[name] for name in docs.column_names if name != "text"},
            "n_tokens": np.diff(ngrams.offsets) - 1,
            "n_known": sum_per_text(np.sign(exact_counts)),
            "base_score": sum_per_text(np.log10((exact_counts + 1) / add_one_total)),
            "score": sum_per_text(np.log10(np.minimum(probability, 1))),
        }
    )
