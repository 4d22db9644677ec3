"""Tests for suffix-array and automaton-based deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from caskwork.llm import exchange, passage_dedup
from caskwork.llm.passage_dedup import (
    partition_regions_and_phrases,
    find_recurring_phrases,
    deduplicate_passages,
)
from caskwork.llm.stretches import WindowConfig, find_candidate_regions
from caskwork.llm.suffix_dedup import deduplicate_substrings
from tests.llm import plain
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_texts,
    generate_prose,
    collect_records,
    run_concurrently,
    split,
)
from tests.support.compare import assert_same_rows


def make_long_near_duplicate():
    text = make_edge_case_rows()[5][1]
    return (950, f"{text[5:100_000]} changed {text[100_000:]}")


def make_two_letter_rows():
    rng = random.Random(5)
    return [(i, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(30)]


def make_duplicated_variants(count):
    """Return rows for a template text and ``count`` variants of it that each occur twice."""
    words = generate_prose("template", 24).split()
    variants = [
        " ".join([*words[: i % 24], f"blank{i}", *words[i % 24 + 1 :]])
        for i in range(count)
    ]
    return list(enumerate([" ".join(words), *variants, *variants]))


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 9))))
def test_payload_serialization_round_trips(entries):
    fields = np.array(entries, np.int64).reshape(-1, 2).T
    assert np.array_equal(exchange.unpack_payload(exchange.pack(fields)), fields)


def test_substring_dedup_matches_brute_force(spark):
    def assert_matches_reference(rows, min_length, block_bytes):
        result = collect_records(
            deduplicate_substrings(
                make_documents_df(spark, rows), min_length, block_bytes
            )
        )
        expected = [
            (
                doc_id,
                bytes(b for i, b in enumerate(data) if i not in removed),
                sum(i - 1 not in removed for i in removed),
            )
            for doc_id, data, removed in plain.find_covered_units(
                rows, str.encode, min_length
            )
        ]
        assert any(span_count for _, _, span_count in expected)
        assert_same_rows(
            [(row["doc_id"], row["kept"], len(row["spans"])) for row in result],
            expected,
        )

    cases = {
        "odd rows": ([*make_edge_case_rows(), make_long_near_duplicate()], 50, 2**17),
        "many families and ranges": (generate_overlapping_texts(0, 25), 50, 600),
        "two letters": (make_two_letter_rows(), 19, 200),
        "shorter than the seed": (generate_overlapping_texts(1, 4), 5, 2**22),
    }
    run_concurrently(assert_matches_reference, cases)


def test_passage_dedup_matches_brute_force(spark):
    def assert_matches_reference(rows, min_length, block_bytes):
        result = collect_records(
            deduplicate_passages(
                make_documents_df(spark, rows), min_length, block_bytes
            )
        )
        expected = [
            (doc_id, [word for i, word in enumerate(words) if i not in removed])
            for doc_id, words, removed in plain.find_covered_units(
                rows, split, min_length
            )
        ]
        assert any(row["spans"] for row in result)
        assert_same_rows(
            [(row["doc_id"], split(row["kept"])) for row in result], expected
        )

    cases = {
        "odd rows": ([*make_edge_case_rows(), make_long_near_duplicate()], 50, 2**17),
        "many shards and lanes": (generate_overlapping_texts(2, 40), 7, 900),
        "two words": (make_two_letter_rows(), 9, 200),
        "a crowded shard": (make_duplicated_variants(100), 12, 900),
    }
    run_concurrently(assert_matches_reference, cases)


def test_skewed_shard_phrases_are_split_across_subpartitions(spark):
    regions = find_candidate_regions(
        make_documents_df(spark, make_duplicated_variants(200)),
        WindowConfig(12, in_words=True),
    )
    phrases = find_recurring_phrases(regions, 12)
    _, patterns = partition_regions_and_phrases(regions, phrases, 12, block_bytes=900)
    partition_sizes = Counter(
        (row["shard"], row["lane"]) for row in collect_records(patterns)
    )
    assert 0 < max(partition_sizes.values()) < phrases.filter("home = 0").count() / 4


def test_recurring_phrases_are_independent_of_chunk_size(spark, monkeypatch):
    regions = find_candidate_regions(
        make_documents_df(spark, generate_overlapping_texts(3, 40)),
        WindowConfig(7, in_words=True),
    )
    results = []
    for chunk_bytes in (1, 700, 2**20):
        monkeypatch.setattr(passage_dedup, "CHUNK_BYTES", chunk_bytes)
        results.append(sorted(find_recurring_phrases(regions, 7).collect()))
    assert results[0] and results[0] == results[1] == results[2]


def test_duplicate_rows_produce_one_candidate_region(spark):
    rows = [(1, generate_prose("shared", 60))] + [
        (2, generate_prose("shared", 60))
    ] * 300
    regions = find_candidate_regions(
        make_documents_df(spark, rows), WindowConfig(50, in_words=True)
    )
    assert sorted(row["doc"] for row in collect_records(regions)) == [1, 2]


def test_multi_hop_exchange_does_not_change_result(spark, monkeypatch):
    rows = generate_overlapping_texts(6, 12)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    expected = [
        (doc_id, len(data) - len(removed))
        for doc_id, data, removed in plain.find_covered_units(rows, str.encode, 30)
    ]
    assert_same_rows(
        deduplicate_substrings(make_documents_df(spark, rows), 30, 200).selectExpr(
            "doc_id", "length(kept)"
        ),
        expected,
    )


def test_preserves_passages_below_min_length_and_whitespace_around_removed_spans(
    strained,
):
    passage = generate_prose("shared", 50).split()
    rows = [
        (1, " ".join(passage)),
        (2, "Before\t" + "\n".join(passage) + "  after"),
        (3, " ".join(passage[1:]) + " x"),
    ]
    text_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_records(
            deduplicate_passages(make_documents_df(strained, rows), 50)
        )
    }
    assert text_by_id == {1: rows[0][1], 2: "Before\t  after", 3: rows[2][1]}
