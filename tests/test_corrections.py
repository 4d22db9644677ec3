"""Test scan counts, shuffle volume and edge cases for merges and incremental refreshes, using synthetic sales."""

import datetime
import itertools

import pytest

from caskwork.operators import joins
from caskwork.plans.ingest import corrections
from tests.support.builders import make_lookup_df, make_sale, make_table_df
from tests.support.compare import assert_same_rows
from tests.support.metrics import rows_made_by

EARLY, USUAL, LATE = (datetime.datetime(2020, month, 1) for month in (1, 2, 9))


def make_batch_df(spark, *rows):
    return make_table_df(spark, "liquor_lines", list(rows))


def make_sale_version(invoice, liters, loaded_at, **overrides):
    return make_sale(invoice, liters=str(liters), loaded_at=loaded_at, **overrides)


@pytest.mark.parametrize(
    ("resent_at", "passes"), [(LATE, 3), (USUAL, 5)], ids=["later", "overlapping"]
)
def test_merge_scan_count_is_bounded(spark, tmp_path, resent_at, passes):
    corrections.merge_deliveries(
        [make_batch_df(spark, make_sale_version("KNOWN", 1, USUAL))], str(tmp_path)
    )
    new_rows = [make_sale_version(f"NEW{i}", 1, LATE) for i in range(200)]
    batch_df = make_batch_df(spark, make_sale_version("KNOWN", 2, resent_at), *new_rows)
    with rows_made_by(spark, "Scan parquet ") as scan_row_counts:
        merged_df = corrections.merge_deliveries([batch_df], str(tmp_path))
    assert 0 < sum(scan_row_counts) // len(new_rows) <= passes
    assert_same_rows(merged_df.groupBy("liters").count(), [(1, 200), (2, 1)])


@pytest.mark.parametrize(
    "side_bytes", [0, joins.BROADCAST_LIMIT_BYTES + 1], ids=["broadcast", "shuffled"]
)
def test_version_ordering_holds_with_nulls_duplicates_and_empty_batches(
    strained, tmp_path, monkeypatch, side_bytes
):
    monkeypatch.setattr(joins, "estimated_bytes", lambda df: side_bytes)
    initial = [
        make_sale_version(invoice, 2, USUAL)
        for invoice in (None, "", "TIE WON", "TIE LOST", "STALE", "TIMED")
    ]
    initial += [
        make_sale_version("OLD", 2, EARLY),
        make_sale_version("UNTIMED", 2, None),
        make_sale_version("NEVER TIMED", 2, None),
    ]
    tied = [
        make_sale_version("TIE WON", 3, USUAL),
        make_sale_version("TIE LOST", 1, USUAL),
        make_sale_version("OLD", 1, USUAL),
    ]
    with_null_timestamps = [
        make_sale_version("TIMED", 9, None),
        make_sale_version("NEVER TIMED", 1, None),
        make_sale_version("NEW", 4, LATE, category=None),
    ]
    later = [
        make_sale_version(None, 5, LATE),
        make_sale_version("", 6, LATE, city=None),
        make_sale_version("UNTIMED", 1, LATE, date=None),
    ]
    lookup_df = make_lookup_df(strained, ("RUM", 10))
    for rows in (
        [],
        initial * 2,
        [],
        tied,
        with_null_timestamps,
        later * 2,
        [make_sale_version("STALE", 9, EARLY)],
    ):
        tables = corrections.refresh_daily_totals(
            make_batch_df(strained, *rows), lookup_df, str(tmp_path)
        )

    # Rows with a null invoice item number are deduplicated within a batch, but never match a stored row.
    unchanged = [
        (None, 2),
        ("TIE LOST", 2),
        ("STALE", 2),
        ("TIMED", 2),
        ("NEVER TIMED", 2),
    ]
    upserted = [
        (None, 5),
        ("", 6),
        ("TIE WON", 3),
        ("OLD", 1),
        ("UNTIMED", 1),
        ("NEW", 4),
    ]
    assert_same_rows(
        tables.read("current_lines").select("invoice_item_number", "liters"),
        unchanged + upserted,
    )
    totals_df = corrections.read_daily_totals(tables).select(
        "city", "line_count", "total_alcohol"
    )
    assert_same_rows(totals_df, [("ASHBY", 8, 190), (None, 1, 60)])


def test_refresh_shuffles_one_partial_sum_per_day_and_city(strained, tmp_path):
    days = [
        datetime.date(2020, 1, 1) + datetime.timedelta(offset) for offset in range(32)
    ]
    groups = list(itertools.product(days, [None, "", *"ABCDEFGH"]))
    rows = [
        make_sale(str(i), str(day), city) for i, (day, city) in enumerate(groups * 8)
    ]
    lookup_df = make_lookup_df(strained, ("RUM", 40))
    with rows_made_by(strained, "HashAggregate") as aggregate_row_counts:
        tables = corrections.refresh_daily_totals(
            make_batch_df(strained, *rows), lookup_df, str(tmp_path)
        )
    assert max(aggregate_row_counts) == len(groups)
    assert_same_rows(
        corrections.read_daily_totals(tables),
        [(day, city, 8, 480, 2) for day, city in groups],
    )
