"""Tests for table storage, delimited file I/O and the scratch directory."""

import datetime
from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caskwork.storage.delimited import read_delimited, write_delimited
from caskwork.storage.merge import add_totals, deduplicate_and_repartition, upsert
from caskwork.storage.scratch import (
    discard,
    materialize,
    scratch_path,
    short_lived_scratch,
)
from caskwork.storage.table_set import TableSet
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

SCHEMA = "name string, part int"


def test_writes_become_visible_atomically_on_publish(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.append("a", make_df(spark, [("x", 1)], SCHEMA))
    tables.overwrite("b", make_df(spark, [("y", 2)], SCHEMA), "part")
    tables.notes["batch"] = 7
    assert "a" not in TableSet(spark, str(tmp_path))

    tables.publish()
    reader = TableSet(spark, str(tmp_path))
    assert_same_rows(reader.read("a").union(reader.read("b")), [("x", 1), ("y", 2)])
    assert_same_rows(spark.read.parquet(*reader.paths("a")), [("x", 1)])
    assert reader.notes == {"batch": 7}


def test_replace_partitions_clears_listed_partitions_without_deleting_files(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    tables.append(
        "t",
        make_df(spark, [("kept", 1), ("old", 2), ("old", 3), ("old", None)], SCHEMA),
        "part",
    )
    tables.publish()
    files_before = set(tmp_path.rglob("*.parquet"))
    paths_before = tables.paths("t")
    tables.replace_partitions(
        "t", make_df(spark, [("new", 1), ("new", 2)], SCHEMA), "part", [2, 3, None]
    )
    assert_same_rows(tables.read("t"), [("kept", 1), ("new", 1), ("new", 2)])
    assert_same_rows(tables.read("t", [2, 3]), [("new", 2)])
    assert_same_rows(tables.read("t", []), [])
    assert tables.superseded_paths() == []
    tables.publish()
    assert tables.superseded_paths() == [
        path for path in paths_before if not path.endswith("part=1")
    ]
    assert files_before <= set(tmp_path.rglob("*.parquet"))


def test_append_rejects_schema_mismatch(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.append("t", make_df(spark, [("x", 1)], SCHEMA))
    with pytest.raises(ValueError, match="table t holds"):
        tables.append("t", make_df(spark, [("x", "1")], "name string, part string"))


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    first_writer = TableSet(spark, str(tmp_path))
    second_writer = TableSet(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_merges_rewrite_only_affected_partitions(spark, tmp_path):
    def make_updates_df(*rows):
        return make_df(spark, rows, "key string, part int, n bigint")

    tables = TableSet(spark, str(tmp_path))
    upsert(
        tables,
        "t",
        make_updates_df(("a", 1, 1), (None, 1, 2), ("c", 2, 3)),
        ["key"],
        "part",
    )
    (unchanged_path,) = (path for path in tables.paths("t") if path.endswith("part=2"))
    upsert(tables, "t", make_updates_df((None, 1, 20), ("d", 3, 4)), ["key"], "part")
    add_totals(
        tables,
        "t",
        make_updates_df(("a", 1, -1), (None, 1, 5)),
        ["key"],
        "part",
        count="n",
    )
    assert_same_rows(tables.read("t"), [(None, 1, 25), ("c", 2, 3), ("d", 3, 4)])
    assert unchanged_path in tables.paths("t")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(' \t\r\n",#\\\0\ufeffaé𝒜', max_size=5), min_size=150, max_size=150
    ),
    st.sampled_from(",\t"),
)
def test_delimited_round_trip_preserves_values(strained, texts, sep):
    timestamp = datetime.datetime(2020, 3, 8, 2, 30, 0, 5000)
    rows = [(text, timestamp, Decimal("-1.500"), 0.1 + 0.2, text) for text in texts]
    rows.append(("", None, None, float("-inf"), ""))
    schema = (
        "first string, time timestamp, amount decimal(29,3), ratio double, last string"
    )
    output_dir = scratch_path(strained, "round-trip")
    write_delimited(make_df(strained, rows, schema), output_dir, sep)
    assert_same_rows(
        read_delimited(strained, output_dir, schema, sep), rows, tolerance=0
    )


def test_delimited_round_trip_preserves_leading_bom_in_first_field(spark, tmp_path):
    write_delimited(make_df(spark, [("\ufeffRUM", 1)], SCHEMA), f"{tmp_path}/out", "\t")
    assert_same_rows(
        read_delimited(spark, f"{tmp_path}/out", SCHEMA, "\t"), [("\ufeffRUM", 1)]
    )


def test_compaction_merges_parts_from_repeated_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("caskwork.storage.table_set.PARTS_PER_MERGE", 3)
    for i in range(10):
        tables = TableSet(spark, str(tmp_path))
        tables.append("t", make_df(spark, [(str(i), i // 9)], SCHEMA), "part")
        tables.compact()
        tables.publish()
    assert sorted(path[-6:] for path in tables.paths("t")) == ["part=0", "part=1"]
    assert_same_rows(tables.read("t"), [(str(i), i // 9) for i in range(10)])


def test_only_scratch_tables_can_be_discarded(spark, tmp_path):
    materialized_df = materialize(spark.range(3), "numbers")
    materialized_df.write.parquet(f"{tmp_path}/own")
    scratch_files = materialized_df.inputFiles()
    discard(materialized_df)
    assert not any(Path(file.removeprefix("file:")).exists() for file in scratch_files)
    with pytest.raises(KeyError):
        discard(spark.read.parquet(f"{tmp_path}/own"))


def test_scratch_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3), "numbers")
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(tmp_path)
        for file in materialized_df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with short_lived_scratch(spark):
        temp_files = materialize(outer_df, "numbers").inputFiles()
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert materialize(outer_df, "numbers").count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")


@pytest.mark.parametrize("count", [2_000, 10_000])
def test_deduplicate_and_repartition_bounds_rows_per_task(spark, count):
    lines_df = spark.range(count).selectExpr(
        "nullif(id, 7) AS line", "if(id % 4 = 0, nullif(id % 3, 0), 5) AS month"
    )
    duplicates_df = spark.range(count).selectExpr("1L AS line", "5L AS month")
    repartitioned_df = deduplicate_and_repartition(
        lines_df.union(lines_df.filter("line < 50")).union(duplicates_df),
        "month",
        task_rows=250,
    )
    actual_rows = repartitioned_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    assert_same_rows([row[:2] for row in actual_rows], lines_df.collect())
    assert max(Counter(row.task for row in actual_rows).values()) < 320
