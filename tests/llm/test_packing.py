import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caskwork.llm import packing
from caskwork.llm.tokenizing import TextEncoder
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    tokenizer_file,
)

TRICKY_TEXT = st.lists(
    st.sampled_from(
        [*" \n\t\r  \x85\x1c'.aé7ß語", "  ", "'s", "'ll", "<|endoftext|>", "the"]
    ),
    max_size=30,
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str())


@settings(deadline=None)
@given(texts=st.lists(TRICKY_TEXT | st.text(), min_size=1, max_size=5))
def test_word_cache_does_not_change_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_assigns_each_piece_to_tightest_bin(case):
    capacity, lengths = case
    free_space = {}
    for length, bin_id, offset in zip(
        lengths, *packing.pack_best_fit(lengths, capacity)
    ):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert free_space.get(bin_id, capacity) == best_fit_space == capacity - offset
        free_space[bin_id] = best_fit_space - length


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    rows, sequence_length = make_edge_case_rows(), 256
    packed = packing.pack_documents(
        make_documents_df(spark, rows), tokenizer_file(), sequence_length, 1
    ).cache()
    pieces = collect_records(packed)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(
            packing.assemble_sequences(packed, sequence_length, 7)
        )
    }

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i, len(ids), *ids[i : i + sequence_length])
            for i in range(0, len(ids), sequence_length)
        )
    sequence_tokens = {
        sequence_id: np.frombuffer(row["token_ids"], "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    assert expected == Counter(
        (
            p["doc_id"],
            p["start"],
            p["doc_tokens"],
            *sequence_tokens[p["sequence_id"]][p["offset"] :][: p["length"]],
        )
        for p in pieces
    )
    for sequence_id, row in sequences.items():
        used = sum(row["lengths"])
        assert len(sequence_tokens[sequence_id]) == sequence_length and sequence_tokens[
            sequence_id
        ][used:] == [7] * (sequence_length - used)


def test_multi_group_packing_has_low_padding_and_is_order_independent(spark):
    rng = random.Random(1)
    rows = [
        (min(512, int(rng.expovariate(1 / 150)) + 1), rng.getrandbits(62))
        for _ in range(3000)
    ]
    first, second = (
        sorted(
            map(
                tuple,
                packing.pack_pieces(
                    spark.createDataFrame(input_rows, "length long, lot long"), 512, 3
                ).collect(),
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second
    assert sum(length for length, _, _ in first) > 0.99 * 512 * len(
        {sequence_id for _, sequence_id, _ in first}
    )


def test_duplicate_rows_are_distributed_across_all_groups(spark):
    pieces = packing.tokenize_and_split(
        make_documents_df(spark, [(1, generate_prose(0, 5))] * 200),
        tokenizer_file(),
        64,
        1,
    )
    group_sizes = defaultdict(int)
    for piece in collect_records(pieces):
        group_sizes[piece["lot"] % 4] += 1
    assert len(group_sizes) == 4 and max(group_sizes.values()) < 80


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    # The first row is synthetic text with deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, string(X'61FF')), (2, 'a�') AS docs(doc_id, text)"
    )
    corrupt, replaced = collect_records(
        packing.tokenize_and_split(docs, tokenizer_file(), 16, 1)
    )
    assert corrupt["token_ids"] == replaced["token_ids"]
