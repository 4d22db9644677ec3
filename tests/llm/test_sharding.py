from collections import Counter, defaultdict

import pytest

from caskwork.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
)


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_rows(spark):
    weights = {0: 1, 1: 1, 5: 2, 9: 4}
    layouts = [weights, weights | {12: 2}, {0: 1, 1: 1, 9: 4}]
    rows = (
        spark.range(20_000)
        .select(*(rendezvous_shard("id", layout) for layout in layouts))
        .collect()
    )
    sizes = Counter(original for original, _, _ in rows)
    assert [sizes[shard] / len(rows) for shard in weights] == pytest.approx(
        [1 / 8, 1 / 8, 2 / 8, 4 / 8], abs=0.01
    )
    moved = [after_add for original, after_add, _ in rows if after_add != original]
    assert set(moved) == {12} and len(moved) / len(rows) == pytest.approx(
        2 / 10, abs=0.01
    )
    assert {
        original for original, _, after_remove in rows if after_remove != original
    } == {5}


def test_widening_key_type_preserves_shard_assignment(spark):
    keys = spark.range(200).selectExpr("id", "int(id) AS narrow")
    assert keys.filter(
        rendezvous_shard("id", 8) != rendezvous_shard("narrow", 8)
    ).isEmpty()


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_slots_are_contiguous_for_edge_case_rows_and_hot_key(request, session):
    rows = (
        make_edge_case_rows() + [(None, "no id")] * 30 + [(i, "x") for i in range(40)]
    )
    sharded_rows = collect_records(
        assign_shards(
            make_documents_df(request.getfixturevalue(session), rows), "doc_id", 3
        )
    )
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert len(sharded_rows) == len(rows) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row["doc_id"], row["shard"]) for row in sharded_rows}) == len(
        {row[0] for row in rows}
    )
    assert all(
        row[name] == f"own {name}"
        for row in sharded_rows
        for name in COLLIDING_COLUMNS
        if name != "shard"
    )


def test_writes_each_record_to_its_assigned_shard(spark, tmp_path):
    write_shards(spark.range(100), "id", 4, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        sorted(written_df.collect())
        == spark.range(100).select("id", rendezvous_shard("id", 4)).collect()
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 1, 1: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)
