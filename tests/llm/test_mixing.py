import random
from collections import Counter

import pyarrow as pa
import pytest

from caskwork.llm import mixing
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    split,
)


def make_weights_df(spark, **weights):
    return spark.createDataFrame(
        pa.table(
            {"source": list(weights), "weight": list(map(float, weights.values()))}
        )
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 790, "unlisted": 100}
    docs = make_documents_df(
        spark,
        [
            (i, "w " * size, "en", source)
            for i, (source, size) in enumerate(sizes.items())
        ],
    )
    plan = collect_records(
        mixing.plan_mix(docs, make_weights_df(spark, tiny=6, small=2, large=2))
    )
    assert {row["source"]: (row["target"], row["copies"]) for row in plan} == {
        "tiny": (30, 3),
        "small": (300, 3),
        "large": (670, 1),
        "unlisted": (0, 0),
    }


def test_deep_sampling_tree_meets_targets_within_half_a_document_in_any_row_order(
    strained,
):
    rng = random.Random(2)
    rows = [
        (i, "w " * rng.randint(1, 40), "en", rng.choice("aaab")) for i in range(400)
    ]
    plans = [
        sorted(
            collect_records(
                mixing.plan_mix(
                    make_documents_df(strained, input_rows),
                    make_weights_df(strained, a=3, b=4),
                    fan_in=8,
                )
            ),
            key=str,
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert plans[0] == plans[1]
    for source in "ab":
        source_rows = [row for row in plans[0] if row["source"] == source]
        sampling_rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], abs=20.01
        )
        assert {row["copies"] for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    rng = random.Random(3)
    sizes = [100, 700, 300, 50, 1000]
    allocations = [30, 210, 90, 15, 300]
    totals, trials = Counter(), 3000
    for _ in range(trials):
        node = {
            "doc": range(5),
            "digest": range(5),
            "full": sizes,
            "held": allocations,
            "draw": [rng.random() for _ in sizes],
        }
        sampled = (
            mixing._pivotal_sample_node(pa.table(node))
            .sort_by("doc")["held"]
            .to_pylist()
        )
        assert (
            sum(sampled) == sum(allocations)
            and sum(0 < allocation < size for allocation, size in zip(sampled, sizes))
            <= 1
        )
        totals.update(dict(enumerate(sampled)))
    assert [totals[i] / trials / size for i, size in enumerate(sizes)] == pytest.approx(
        [0.3] * 5, abs=0.03
    )


def test_edge_case_rows_are_planned_once_and_copied_with_all_columns(spark):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    weights = mixing.assign_cyclic_weights(docs, (5, 2))
    assert dict(weights.collect()) == {"rare": 5, "web": 2, None: 5}

    plan = mixing.plan_mix(docs, weights)
    planned = collect_records(plan)
    mixed = collect_records(mixing.apply_mix(docs, plan))
    assert Counter((row["doc_id"], row["size"]) for row in planned) == Counter(
        (r[0], len(split(r[1]))) for r in rows
    )
    assert {row["copies"] for row in planned if row["size"] == 0} == {0}
    assert {
        row["copies"] for row in planned if row["size"] and row["source"] != "web"
    } == {3}
    assert Counter(row["doc_id"] for row in mixed) == Counter(
        r["doc_id"] for r in planned for _ in range(r["copies"])
    )
    assert_extra_columns_preserved(mixed)
