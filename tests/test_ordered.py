"""Test that order-dependent operators return the same result however a series is partitioned into blocks."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from caskwork.operators.calendar import join_asof_day
from caskwork.operators.ordered import (
    BLOCK_COLUMN,
    forward_fill,
    running_total,
    split_skewed_keys,
    trailing_max,
    with_block_id,
)
from caskwork.storage.scratch import materialize
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_skewed_series():
    """Return sorted (time, value) pairs per key. One hot key has most of the rows, including many duplicates."""
    rng = random.Random(3)
    sizes = {"hot": 700, None: 300, "small": 30, "single": 1}
    series = {
        key: [(rng.randrange(90), rng.randrange(999)) for _ in range(n)]
        for key, n in sizes.items()
    }
    series["hot"] += [(40, 500)] * 600
    return {key: sorted(pairs) for key, pairs in series.items()}


def materialize_series(session, series):
    rows = [(key, *pair) for key, pairs in series.items() for pair in pairs]
    random.Random(0).shuffle(rows)
    return materialize(
        make_df(session, rows, "key string, time int, value int"), "series"
    )


def test_trailing_max_matches_brute_force(session):
    series = generate_skewed_series()
    lengths = [1, 3, 33, 70]
    frames = {f"max_{length}": length for length in lengths}
    expected = [
        (
            key,
            *pair,
            position,
            *(
                max(value for _, value in pairs[max(0, position - n) : position])
                for n in lengths
            ),
        )
        for key, pairs in series.items()
        for position, pair in enumerate(pairs, 1)
    ]
    assert_same_rows(
        trailing_max(
            materialize_series(session, series),
            "value",
            ["key"],
            ["time", "value"],
            frames,
        ),
        expected,
    )


def test_trailing_max_is_exact_for_frame_longer_than_nested_tiles(spark):
    pairs = [(time, (time * 7919) % 10_007 - 3 * time) for time in range(2500)]
    result = trailing_max(
        materialize_series(spark, {"a": pairs}),
        "value",
        ["key"],
        ["time"],
        {"peak": 1100},
    )
    expected = [
        (time, max(value for _, value in pairs[max(0, time - 1099) : time + 1]))
        for time, _ in pairs
    ]
    assert_same_rows(result.select("time", "peak"), expected)


def test_running_total_matches_sequential_sum(session):
    series = generate_skewed_series()
    expected = [
        (key, *pair, total)
        for key, pairs in series.items()
        for pair, total in zip(pairs, itertools.accumulate(value for _, value in pairs))
    ]
    totals = running_total(
        materialize_series(session, series),
        col("value"),
        ["key"],
        ["time", "value"],
        "total",
    )
    assert_same_rows(totals, expected)


def test_only_keys_above_skew_threshold_are_split(spark, strained):
    assert (
        split_skewed_keys(materialize_series(spark, generate_skewed_series()), ["key"])[
            1
        ]
        is None
    )
    unskewed_df, skewed_df = split_skewed_keys(
        materialize_series(strained, generate_skewed_series()), ["key"]
    )
    assert {row[0] for row in collect_rows(unskewed_df)} == {"small", "single"}
    assert {row[0] for row in collect_rows(skewed_df)} == {"hot", None}


def test_duplicate_rows_are_distributed_across_partitions(strained):
    duplicates = materialize_series(strained, {"hot": [(1, 1)] * 2000})
    result = trailing_max(duplicates, "value", ["key"], ["time"], {"peak": 5})
    for column in ("position", "peak"):
        partition_counts = collect_rows(
            result.groupBy(spark_partition_id()).agg(F.count(column))
        )
        assert max(count for _, count in partition_counts) < 500


def test_forward_fill_crosses_empty_blocks_but_not_keys(session):
    labels = {("a", 2): "x", ("a", 30): "y", ("a", 32): "z", ("b", 20): "w"}
    rows = [
        (key, position, labels.get((key, position)))
        for key in "ab"
        for position in range(0, 60, 2)
    ]

    def get_latest_label(key, position):
        return next(
            (labels[key, i] for i in range(position, -1, -1) if (key, i) in labels),
            None,
        )

    filled = forward_fill(
        make_df(session, rows, "key string, at bigint, label string"),
        "label",
        ["key"],
        "at",
    )
    assert_same_rows(
        filled,
        [(key, position, get_latest_label(key, position)) for key, position, _ in rows],
    )


def test_join_asof_day_never_matches_future_dates(spark):
    def make_date(day):
        return day and datetime.date(2020, 1, day)

    left_df = make_df(
        spark, [(make_date(n),) for n in (1, 5, 6, 6, 9, 30, None)], "day date"
    )
    daily_df = make_df(
        spark,
        [(make_date(5), "first"), (make_date(9), "last")],
        "known date, value string",
    )
    joined = join_asof_day(left_df, "day", daily_df, "known").select("day", "value")
    expected = [
        (1, None),
        (5, "first"),
        (6, "first"),
        (6, "first"),
        (9, "last"),
        (30, "last"),
        (None, None),
    ]
    assert_same_rows(joined, [(make_date(day), value) for day, value in expected])


def test_block_count_and_size_stay_bounded_for_sparse_positions(spark):
    sparse = spark.range(100_000).selectExpr("'sparse' AS path", "id * 5000 AS line_no")
    dense = spark.range(20_000).selectExpr(
        "'dense' AS path", "if(id = 0, 1000000000000, id) AS line_no"
    )
    lines_df = materialize(sparse.union(dense), "lines")
    block_sizes = collect_rows(
        with_block_id(lines_df, ["path"], "line_no")
        .groupBy("path", BLOCK_COLUMN)
        .count()
    )
    assert (
        len(block_sizes) == 25 + 6 and max(size for _, _, size in block_sizes) == 4096
    )

    labelled = lines_df.filter("path = 'sparse'").selectExpr(
        "*", "if(line_no % 70000000 = 0, line_no, null) AS label"
    )
    filled = forward_fill(labelled, "label", ["path"], "line_no")
    assert (
        filled.count() == 100_000
        and filled.filter("NOT label <=> line_no - line_no % 70000000").isEmpty()
    )
