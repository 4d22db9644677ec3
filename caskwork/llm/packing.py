"""Pack documents into training sequences using best-fit decreasing (Ding et al. 2024).

Only documents longer than the context window are split, into full-length pieces and a remainder.
The pieces are hash-partitioned into groups of bounded size. Within a group they are packed longest first, each
into the open sequence with the smallest remaining capacity that fits it.

Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers, the layout that training
data loaders memory-map.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from caskwork.llm.buffers import (
    chunk_batches,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from caskwork.llm.documents import (
    DOC_KEY_COLUMNS,
    estimate_num_groups,
    select_keyed_texts,
)
from caskwork.llm.tokenizing import TextEncoder
from caskwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 2**22
PIECES_PER_GROUP = 8192
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary, digest bigint, copy bigint"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, seq_length: int, eos_id: int
) -> DataFrame:
    """Tokenize, split and pack the documents by running ``tokenize_and_split`` and then ``pack_pieces``."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, seq_length, eos_id),
        seq_length,
        estimate_packing_groups(docs, seq_length),
    )


def estimate_packing_groups(
    docs: DataFrame, seq_length: int, pieces_per_group: int = PIECES_PER_GROUP
) -> int:
    """Estimate the number of groups needed for at most ``pieces_per_group`` pieces each.

    Byte length is an upper bound on the token count, because every token covers at least one byte.
    """
    return estimate_num_groups(
        select_keyed_texts(docs),
        1 + floor(octet_length("text") / seq_length),
        pieces_per_group,
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, seq_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full-length pieces and a remainder.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``token_ids``, and a hash key ``lot`` used for grouping and tie-breaking. Null or empty text yields only
    ``eos_id``, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows get their own pieces and hash keys, so
    that copies are not packed next to each other. The tokenizer file is only required on the driver.
    """
    if seq_length < 1:
        raise ValueError("a window must hold at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, key_counts = None, Counter()
        for chunk in chunk_batches(batches, "text", CHUNK_BYTES):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            copy_indices = []
            for key in zip(*(chunk[name].to_pylist() for name in DOC_KEY_COLUMNS)):
                copy_indices.append(key_counts[key])
                key_counts[key] += 1
            piece_counts = -(-doc_tokens // seq_length)
            row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            starts = concat_ranges(0, piece_counts) * seq_length
            lengths = np.minimum(seq_length, doc_tokens[row_indices] - starts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "token_ids": to_binary_array(
                        token_ids, lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                    "digest": chunk["digest"].take(row_indices),
                    "copy": np.array(copy_indices)[row_indices],
                }
            )

    pieces = (
        select_keyed_texts(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize_batches, PIECE_SCHEMA)
    )
    return pieces.withColumn("lot", xxhash64("doc_id", "digest", "copy", "start")).drop(
        "digest", "copy"
    )


def pack_pieces(pieces: DataFrame, seq_length: int, num_groups: int) -> DataFrame:
    """Replace each piece's ``lot`` with a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Only ``length`` and ``lot`` are required. Other columns pass through the single shuffle, so drop the token
    ids first if only the layout is needed. Sequence ids are unique but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    output_template = pieces.drop("lot").withColumns(
        {name: lit(None).cast("bigint") for name in ("sequence_id", "offset")}
    )

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("lot", "ascending")]
        ).drop_columns("lot")
        bin_ids, offsets = pack_best_fit(group["length"].to_pylist(), seq_length)
        sequence_ids = np.array(bin_ids) * num_groups + key[0].as_py()
        return group.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    return pieces.groupBy(pmod("lot", lit(num_groups))).applyInArrow(
        pack_group, output_template.schema
    )


def assemble_sequences(packed: DataFrame, seq_length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its padded ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * seq_length, lit(pad_id.to_bytes(4, "little")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", padded, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Apply best-fit bin packing to the lengths in order, and return their bin ids and offsets."""
    open_bins = _CapacitySegmentTree(capacity)
    num_bins = 0
    bin_ids, offsets = [], []
    for length in lengths:
        remaining, bin_id = open_bins.take_tightest(length) or (capacity, num_bins)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.put(remaining - length, bin_id)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """A segment tree of open bins, indexed by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def put(self, remaining: int, bin_id: int) -> None:
        self._with_room.setdefault(remaining, []).append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return remaining, bin_id

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
