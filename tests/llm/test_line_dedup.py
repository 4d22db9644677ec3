import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, levenshtein

from caskwork.llm import line_dedup
from caskwork.llm.edit_distance import (
    bigram_sketch,
    may_be_within_edit_distance,
    is_within_edit_distance,
)
from caskwork.llm.edit_join import with_segment_keys
from tests.llm import plain
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    run_concurrently,
)
from tests.support.metrics import rows_made_by


def apply_random_edits(rng, text, edit_count, alphabet="abé𝔘"):
    for _ in range(edit_count):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_banded_check_matches_levenshtein_and_near_duplicates_share_join_key(
    spark, max_edits
):
    rng = random.Random(max_edits)
    left = [
        "".join(rng.choices("abé𝔘", k=rng.choice([0, 1, 3, 8, 20, 90])))
        for _ in range(1500)
    ]
    pairs = spark.createDataFrame(
        pa.table(
            {
                "a": left,
                "b": [apply_random_edits(rng, a, rng.randint(0, 7)) for a in left],
            }
        )
    )
    a, b = col("a"), col("b")
    for text, name in ((a, "probes"), (b, "index")):
        pairs = with_segment_keys(
            pairs.withColumn("line", text), max_edits, 0
        ).withColumnRenamed("keys", name)
    keys_overlap = arrays_overlap("probes", F.slice("index", 1, max_edits + 1))
    result = pairs.select(
        a, b, levenshtein(a, b), is_within_edit_distance(a, b, max_edits), keys_overlap
    )
    for x, y, distance, within_distance, shares_key in result.collect():
        assert within_distance == (distance <= max_edits), (x, y)
        assert shares_key or not within_distance or not len(x) >= len(y) > max_edits, (
            x,
            y,
        )


def test_keeps_first_occurrence_of_exact_and_near_duplicate_lines(spark):
    notice = "Copyright 2019 by the Invented Press"
    rows = [
        (
            2,
            f"{notice.replace('2019', '2020')}\n\nYes.\nA line of its own, said once.\nYet.",
        ),
        (1, f"{notice}\n\nYes.\n{notice}"),
        (3, notice.replace("2019", "1999") + "!"),
    ]
    result = collect_records(
        line_dedup.deduplicate_lines(make_documents_df(spark, rows), 2)
    )
    assert {row.pop("doc_id"): tuple(row.values()) for row in result} == {
        1: (4, 1, 0, [3], f"{notice}\n\nYes."),
        2: (5, 1, 1, [0, 2], "\nA line of its own, said once.\nYet."),
        3: (1, 0, 0, [], rows[2][1]),
    }


def test_similarity_join_matches_brute_force_with_and_without_skew(spark):
    templates = ["posted by a guest, page 00", "abababababababab", "é𝔘 short one"]

    def assert_matches_reference(max_edits, bucket_limit):
        rng = random.Random(bucket_limit)
        lines = [
            apply_random_edits(rng, rng.choice(templates), rng.randint(1, 6), "ab01é")
            for _ in range(240)
        ]
        rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
        result = collect_records(
            line_dedup.deduplicate_lines(
                make_documents_df(spark, rows), max_edits, 11, bucket_limit
            )
        )
        assert {
            row["doc_id"]: row["removed_lines"] for row in result
        } == plain.find_repeated_lines(rows, max_edits, 11)

    run_concurrently(
        assert_matches_reference,
        {"no crowd": (2, 1000), "crowded": (2, 4), "crowded, three edits": (3, 12)},
    )


def test_keeps_edge_case_rows_unless_all_words_are_removed(strained):
    rows = make_edge_case_rows()
    long_text = rows[5][1]
    near_duplicate = (950, f"own line\n{long_text[:70_000]}#{long_text[70_001:]}")
    result = collect_records(
        line_dedup.drop_duplicate_lines(
            make_documents_df(strained, [*rows, near_duplicate]), 2
        )
    )
    expected = [row[:2] for row in rows if row[0] is not None] + [(950, "own line")]
    assert sorted(((row["doc_id"], row["text"]) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert_extra_columns_preserved(result)


def test_bigram_sketch_has_no_false_negatives(spark):
    rng = random.Random(0)
    left = [
        "".join(rng.choices("abcdefgé𝔘 ", k=rng.choice([0, 1, 2, 8, 90])))
        for _ in range(3000)
    ]
    pairs = spark.createDataFrame(
        pa.table(
            {
                "a": left,
                "b": [apply_random_edits(rng, a, rng.randint(0, 4)) for a in left],
            }
        )
    )
    is_candidate = may_be_within_edit_distance(
        bigram_sketch(col("a")), bigram_sketch(col("b")), levenshtein("a", "b")
    )
    assert pairs.filter(is_candidate).count() == 3000


def test_shared_join_key_does_not_cause_quadratic_join(spark):
    # Synthetic lines: one group differs only in a number, and the other shares only a prefix.
    near_duplicates = [f"{generate_prose('notice', 20)} {i:02d}" for i in range(30)]
    shared_prefix_lines = [
        generate_prose("shared", 40)[:120] + generate_prose(i, 40)[:60]
        for i in range(30)
    ]
    rows = list(enumerate(near_duplicates + shared_prefix_lines))
    with rows_made_by(spark, "Join") as join_row_counts:
        result = collect_records(
            line_dedup.deduplicate_lines(make_documents_df(spark, rows), 2)
        )
    assert sorted(row["doc_id"] for row in result if row["n_near"]) == list(
        range(1, 30)
    )
    assert max(join_row_counts) <= 3 * len(rows)
