"""Tests for the corpus pipeline stages, both chained and in isolation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from caskwork.storage.scratch import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    split,
    tokenizer_file,
)
from tests.support.metrics import rows_made_by

FOOTER = "Made up for the test, all rights reserved 2019"


def materialize_documents(spark, rows):
    return materialize(
        make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "documents",
    )


def test_chained_stages_produce_expected_outputs(spark):
    clean_rows = [(i, generate_prose(i, 120), "en", "abc"[i % 3]) for i in range(30)]
    dirty_rows = [
        (40, generate_prose("shouting", 120).upper(), "en", "a"),
        (41, f"{generate_prose('first', 120)}\n{FOOTER}", "en", "a"),
        (
            42,
            f"{generate_prose('second', 120)}\n{FOOTER.replace('2019', '2020')}",
            "en",
            "a",
        ),
        (43, clean_rows[0][1], "en", "b"),
        (44, clean_rows[1][1].replace(" ", "\n", 40).replace("\n", " ", 39), "en", "b"),
    ]
    docs = materialize_documents(spark, clean_rows + dirty_rows)
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), "stage")
        outputs.append(collect_records(docs))
    filtered, line_deduped, doc_deduped, mixed, pieces = outputs

    for rows, retained_ids in [
        (filtered, [41, 42, 43, 44]),
        (line_deduped, [41, 42, 44]),
        (doc_deduped, [41, 42]),
    ]:
        assert sorted(row["doc_id"] for row in rows) == [*range(30), *retained_ids]
    assert [row["text"] for row in line_deduped if row["doc_id"] == 42] == [
        generate_prose("second", 120)
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert_extra_columns_preserved(mixed)

    word_counts = Counter(row["source"] for row in mixed for _ in split(row["text"]))
    assert [
        word_counts[source] / word_counts.total() for source in "abc"
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.03)
    decode = Tokenizer.from_file(tokenizer_file()).decode
    decoded_docs = Counter(
        (row["doc_id"], decode(np.frombuffer(row["token_ids"], "<u4")[:-1].tolist()))
        for row in pieces
    )
    assert decoded_docs == Counter((row["doc_id"], row["text"]) for row in mixed)


@pytest.mark.parametrize(
    ("name", "kept"),
    [("quality_rules", 7), ("line_dedup", 11), ("simhash_near_dedup", 8)],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(spark, name, kept):
    rows = collect_records(
        dict(corpus_pipeline.STAGES)[name](
            spark, materialize_documents(spark, make_edge_case_rows()), ""
        )
    )
    assert len(rows) == kept
    assert_extra_columns_preserved(rows)


def test_mixing_and_packing_handle_edge_case_rows_in_isolation(spark):
    docs = materialize_documents(spark, make_edge_case_rows())
    mixed = collect_records(corpus_pipeline.mix_sources(spark, docs, ""))
    assert Counter(row["doc_id"] for row in mixed if row["source"] != "web") == {
        -5: 3,
        None: 3,
    }
    assert_extra_columns_preserved(mixed)
    pieces = collect_records(corpus_pipeline.pack_sequences(spark, docs, ""))
    assert Counter(row["doc_id"] for row in pieces if row["start"] == 0) == Counter(
        row[0] for row in make_edge_case_rows()
    )


def test_document_dedup_does_not_broadcast_index(spark):
    docs = materialize_documents(
        spark, [(i, generate_prose(i, 30)) for i in range(200)]
    )
    with rows_made_by(spark, "BroadcastExchange") as broadcast_row_counts:
        assert (
            len(collect_records(corpus_pipeline.deduplicate_documents(spark, docs, "")))
            == 200
        )
    assert max(broadcast_row_counts, default=0) < 200


def test_line_dedup_avoids_quadratic_join_on_near_duplicates(spark):
    rows = [(i, f"{generate_prose(i, 30)}\n{FOOTER}, page {i:02d}") for i in range(30)]
    docs = materialize_documents(spark, rows)
    with rows_made_by(spark, "Join") as join_row_counts:
        result = collect_records(corpus_pipeline.deduplicate_lines(spark, docs, ""))
    assert len(result) == len(rows) and [
        row["doc_id"] for row in result if FOOTER in row["text"]
    ] == [0]
    assert max(join_row_counts) <= 3 * len(rows)
