"""End-to-end tests for the named queries and the corpus pipeline on full tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from caskwork.llm import queries, sql
from tests.llm import plain
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_texts,
    collect_records,
    split,
    tokenizer_file,
)
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import losing_shuffle_outputs

ALL_QUERIES = list(queries.QUERIES.values())


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Collect each query's rows on the sample tables. Queries run concurrently because small jobs mostly wait."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                ALL_QUERIES,
                pool.map(
                    lambda query: collect_rows(query(spark, sample_dir)), ALL_QUERIES
                ),
            )
        )


@pytest.fixture(scope="module")
def documents(sample_dir):
    return [
        (row["doc_id"], row["text"] or "") for row in read_rows(sample_dir, "documents")
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.deduplicated_passages, sql.DEDUPLICATED_PASSAGES),
    ],
    ids=["vectors", "passages"],
)
def test_query_matches_reference_sql(results, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(results[query], connection.sql(statement).fetchall())


def test_packed_pieces_match_tokenizer_and_fill_sequences(results, documents):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    sequences = defaultdict(list)
    expected = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    assert_same_rows([row[:5] for row in results[queries.packed_pieces]], expected)

    for _, _, length, _, _, sequence_id, offset in results[queries.packed_pieces]:
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 2048
        )
    assert sum(row[2] for row in expected) > 0.99 * 2048 * len(sequences)


def test_source_mix_allocates_word_budget_by_weight(results, documents):
    by_source = defaultdict(list)
    for _, size, _, target, sampled_words, source, _ in results[queries.source_mix]:
        by_source[source, target].append((size, sampled_words))
    assert sum(target for _, target in by_source) == pytest.approx(
        sum(len(split(text)) for _, text in documents)
    )
    normalized_targets = set()
    for i, ((_, target), source_rows) in enumerate(sorted(by_source.items())):
        sizes, sampled_words = zip(*source_rows)
        assert abs(sum(sampled_words) - target) <= max(
            sizes
        ) / 2 + 0.01 and target <= 3 * sum(sizes)
        if target < 3 * sum(sizes):
            normalized_targets.add(round(target / (5, 2, 1)[i % 3], 6))
    assert len(normalized_targets) == 1


def test_model_uses_only_training_split_and_beats_unigram_baseline_on_held_out_split(
    results, documents
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in documents
    }
    training_texts = [text for doc_id, text in documents if not held_out[doc_id]]
    total_tokens = sum(len(plain.tokens(text)) for text in training_texts)
    scores = zip(
        documents,
        plain.compute_laplace_scores(training_texts, [text for _, text in documents]),
    )
    actual = results[queries.language_model_scores]
    expected = [
        (doc_id, held_out[doc_id], n, n_known, total_tokens, base_score)
        for (doc_id, _), (n, n_known, base_score) in scores
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_byte_dedup_matches_brute_force(results, documents):
    seen, expected = set(), []
    for doc_id, text in sorted(documents):
        data = text.encode()
        windows, removed_mask = [
            data[i : i + 50] for i in range(len(data) - 49)
        ], np.zeros(len(data), bool)
        for i in (i for i, window in enumerate(windows) if window in seen):
            removed_mask[i : i + 50] = True
        seen.update(windows)
        digest = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~removed_mask]
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                removed_mask.sum(),
                (np.diff(removed_mask, prepend=0) == 1).sum(),
                digest,
            )
        )
    assert_same_rows(results[queries.deduplicated_bytes], expected)


def test_manifest_covers_all_documents_and_resharding_moves_rows_only_to_new_shard(
    results, documents
):
    actual = results[queries.shard_manifest]
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in documents
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row[4] for row in actual} == set(range(8)) and {
        row[6] for row in actual if row[6] != row[4]
    } == {8}


def test_quality_predictions_match_held_out_labels(results, documents, sample_dir):
    actual = results[queries.quality_report]
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *plain.compute_quality_counts(text)) for doc_id, text in documents],
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    for quality in (0, 1):
        predictions = [
            row[7] for row in actual if not row[6] and labels.get(row[0]) == quality
        ]
        assert np.mean(predictions) == pytest.approx(quality, abs=0.02)


def test_simhash_fingerprints_and_groups_match_brute_force(results, documents):
    ids = [doc_id for doc_id, _ in documents]
    fingerprints = [plain.compute_simhash(text, 3) for _, text in documents]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        plain.find_connected_components(ids, fingerprints, 2),
    )
    assert_same_rows(results[queries.simhash_groups], expected)


def test_line_dedup_leaves_no_duplicates(results, documents):
    actual = results[queries.deduplicated_lines]
    input_counts = Counter(
        line for _, text in documents for line in text.split("\n") if split(line)
    )
    output_counts = Counter(
        line for row in actual for line in row[5].split("\n") if split(line)
    )
    assert sum(row[2] for row in actual) == input_counts.total() - len(input_counts)
    assert set(output_counts.values()) == {1} and len(output_counts) == len(
        input_counts
    ) - sum(row[3] for row in actual)


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark, str(tmp_path)).collect(),
                [corpus_pipeline.run, *ALL_QUERIES],
            )
        )


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.quality_report])
def test_line_dedup_and_quality_rules_run_no_python_on_executors(
    spark, tmp_path, capsys, monkeypatch, query
):
    make_documents_df(spark, make_edge_case_rows()[:5]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), original_write(writer, path)),
    )
    query(spark, str(tmp_path)).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2 and not any(
        marker in plans for marker in ("Python", "Arrow", "Pandas", "RDD")
    )


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_bytes, queries.deduplicated_passages, queries.packed_pieces],
)
def test_shuffle_output_loss_does_not_change_result(spark, tmp_path, query):
    rows = [(doc_id, text * 3) for doc_id, text in generate_overlapping_texts(7, 30)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = sorted(collect_records(query(spark, str(tmp_path))), key=str)
    with losing_shuffle_outputs(spark, at_most=8):
        assert sorted(collect_records(query(spark, str(tmp_path))), key=str) == expected
