"""Encode texts as token ids within a Spark task, using a ``tokenizers`` vocabulary."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from caskwork.llm.buffers import (
    flatten,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from caskwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CACHE_BYTES = 2**24
ENCODE_BATCH_SIZE = 256


class TextEncoder:
    """Encoder that caches token ids per distinct word. Its output matches the tokenizer's without special tokens.

    A byte-level tokenizer never merges a visible character with the following space, so a text can be split there
    without changing its ids. Any other kind of tokenizer is given whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task on every core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_before_spaces(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(
            map(len, vocabulary)
        )  # each character represents one byte
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten(texts)
        is_split_point = self._safe_cuts(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        segments = to_binary_array(data, split_points).dictionary_encode()
        cache_indices = self._remember(segments.dictionary)[segments.indices.to_numpy()]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(split_points, offsets)]

    def _remember(self, segments: pa.LargeBinaryArray) -> np.ndarray:
        """Encode and cache any uncached segments, and return every segment's cache index."""
        if self._parts.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(segments, self._parts).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        # A text's first segment has no leading space. Sort these last so that few batches miss the fast path.
        misses = misses[
            np.argsort(
                ~np.asarray(pc.match_substring_regex(segments.take(misses), "^[ \n]")),
                kind="stable",
            )
        ]
        cache_indices[misses], segments = len(self._parts) + np.arange(
            len(misses)
        ), segments.take(misses)
        encoded = [
            self._encode_parts(segments.slice(start, ENCODE_BATCH_SIZE))
            for start in range(0, len(segments), ENCODE_BATCH_SIZE)
        ]
        self._parts = pa.concat_arrays([self._parts, segments])
        self._ids, self._lengths = map(
            np.concatenate, zip((self._ids, self._lengths), *encoded)
        )
        return cache_indices

    def _encode_parts(
        self, segments: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-segment token counts. When safe, encode the segments as one text for speed."""
        data, offsets = flatten(segments)
        if self._cuts_words and self._safe_cuts(data)[offsets[1:-1]].all():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [data.tobytes().decode()], add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            if (token_offsets := lengths_to_offsets(self._token_bytes[ids]))[-1] == len(
                data
            ):
                return ids, np.diff(np.searchsorted(token_offsets, offsets))
        texts = segments.cast(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets where the text can be split without changing its token ids."""
        is_safe = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_visible = (data > 0x20) & (data < 0x7F)
            is_visible[1:] |= (data[:-1] >= 0xC3) & (
                data[:-1] <= 0xDF
            )  # U+00C0 to U+07FF contain no whitespace
            is_safe[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
        return is_safe

    def _forget(self) -> None:
        self._parts = pa.array([], pa.large_binary())
        self._ids, self._lengths = np.empty(0, "<u4"), np.empty(0, np.int64)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or " " in token.content or "\n" in token.content
            for token in added_tokens
        )
    )
