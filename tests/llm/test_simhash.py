import random
from itertools import combinations

import pyarrow as pa
import pytest

from caskwork.llm import simhash
from tests.llm import plain
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
)
from tests.support.compare import assert_same_rows
from tests.support.metrics import rows_made_by


def build_corpus():
    text = generate_prose("original", 1500)
    near_duplicates = [
        (10 - step, text + f" {generate_prose('more', 3 * step)}") for step in range(8)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (20, text.replace("the", "THE")),
        (21, "Two words"),
        (22, "two\nWORDS"),
    ]


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(0, 2), (1, 2), (2, 2), (3, 2), (5, 3)]
)
def test_hamming_edges_match_brute_force_with_skewed_bucket(
    spark, max_distance, segments
):
    rng = random.Random(max_distance)
    base_hash = rng.getrandbits(64)
    neighbors = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    }
    fingerprints = sorted(
        neighbors | {base_hash ^ rng.getrandbits(13) << 51 for _ in range(600)}
    )
    signed = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(len(fingerprints)), "fingerprint": signed})
    ).coalesce(2)
    edges = collect_records(
        simhash.find_hamming_edges(nodes_df, max_distance, segments)
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }
    assert {tuple(sorted(edge.values())) for edge in edges} == expected


def test_near_duplicate_groups_match_brute_force(strained):
    rows = build_corpus()
    ids = [row[0] for row in rows]
    fingerprints = [plain.compute_simhash(row[1], 3) for row in rows]
    result = collect_records(
        simhash.find_near_duplicate_groups(make_documents_df(strained, rows), 3, 2)
    )
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in result
    ]
    assert_same_rows(
        actual,
        zip(ids, fingerprints, plain.find_connected_components(ids, fingerprints, 2)),
    )
    assert len({component_id for _, _, component_id in actual}) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = build_corpus()
    component_ids = plain.find_connected_components(
        [row[0] for row in rows], [plain.compute_simhash(row[1], 3) for row in rows], 2
    )
    deduplicated = collect_records(
        simhash.drop_near_duplicates(make_documents_df(spark, rows), 3, 2)
    )
    # Two dissimilar documents share doc_id 908, so it appears twice.
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        [*set(component_ids), 908]
    )
    assert_extra_columns_preserved(deduplicated)


def test_grouping_does_not_broadcast_a_row_per_document(spark):
    rows = [(doc_id, generate_prose(doc_id % 2000, 30)) for doc_id in range(4000)]
    with rows_made_by(spark, "BroadcastExchange") as broadcast_row_counts:
        result = collect_records(
            simhash.find_near_duplicate_groups(make_documents_df(spark, rows), 3, 2)
        )
    assert {row["doc_id"]: row["component_id"] for row in result} == {
        doc_id: doc_id % 2000 for doc_id in range(4000)
    }
    assert max(broadcast_row_counts, default=0) < len(rows)
