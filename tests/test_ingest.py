"""Test that repeated, overlapping and interrupted loads do not lose or duplicate rows."""

import datetime
import io
import itertools
from collections import Counter
from decimal import Decimal
from urllib.parse import parse_qsl

import pytest

from caskwork.errors import BadInputError, ReconciliationError
from caskwork.plans.crime import downloads, sheets
from caskwork.plans.ingest import bulk, corrections, date_ranges
from caskwork.plans.study.run import run_study
from caskwork.schemas import SALES_FIELDS
from caskwork.sources.ranges import RangeSource, build_day_slices
from caskwork.storage import days
from caskwork.storage.table_set import TableSet
from tests.support.builders import (
    SALES_HEADER,
    csv_line,
    make_lookup_df,
    make_sale,
    make_table_df,
    make_workbook,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import Stopped, stop_before_publish


def portal(spark, *rows):
    return make_table_df(spark, "liquor_lines", list(rows))


def make_sales_archives_df(spark, files):
    return make_table_df(
        spark, "sales_archives", [{"path": p, "content": c} for p, c in files.items()]
    )


def crime_downloads(spark, *files):
    rows = [
        {"path": f"file{i}", "report_year": year, "content": c}
        for i, (year, c) in enumerate(files)
    ]
    return make_table_df(spark, "crime_downloads", rows)


def make_sales_csv(*invoices):
    return "\n".join(
        [
            SALES_HEADER,
            *(csv_line(make_sale(invoice)) for invoice in invoices),
            "cut,short",
        ]
    ).encode()


def test_bulk_import_loads_each_download_once_and_retries_corrupt_files(
    spark, tmp_path
):
    files = {
        "a.zip": make_zip(("a.csv", make_sales_csv("A1", "A2"))),
        "b.zip": b"cut",
        "c.zip": b"cut",
    }
    with stop_before_publish(), pytest.raises(Stopped):
        bulk.import_downloads(make_sales_archives_df(spark, files), str(tmp_path))
    bulk.import_downloads(make_sales_archives_df(spark, files), str(tmp_path))
    retry_files = {
        "a.zip": files["a.zip"],
        "b.zip": make_zip(("b.csv", make_sales_csv("B1"))),
    }
    tables = bulk.import_downloads(
        make_sales_archives_df(spark, retry_files), str(tmp_path)
    )

    lineage_columns = ["origin", "path", "member", "line_no", "load_no"]
    assert tables.read("sales").columns == [
        *lineage_columns,
        *SALES_FIELDS,
        "sale_day",
        "period",
    ]
    assert_same_rows(
        tables.read("sales").select("invoice_item_number"), [("A1",), ("A2",), ("B1",)]
    )
    expected_ledger = [
        ("a.zip", "loaded", 1, 2, 1),
        ("b.zip", "loaded", 1, 1, 1),
        ("c.zip", "damaged", 0, 0, 0),
    ]
    assert_same_rows(tables.read("ledger").drop("version"), expected_ledger)
    expected_rejects = [
        (f"{name}.zip", f"{name}.csv", line_no, "cut,short", "too_few_fields")
        for name, line_no in [("a", 3), ("b", 2)]
    ]
    assert_same_rows(tables.read("rejected_lines"), expected_rejects)
    expected_sizes = [(len(make_sales_csv("A1", "A2")),), (len(make_sales_csv("B1")),)]
    assert_same_rows(tables.read("sales_files").select("size_bytes"), expected_sizes)


@pytest.mark.parametrize("start", ["2020-1-1", "20200101", "2019-02-29", "2020-02-01"])
def test_rejects_malformed_and_reversed_ranges(start):
    with pytest.raises(ValueError):
        date_ranges.parse_range(start, "2020-01-31")


def test_range_load_overwrites_exactly_the_days_in_range(spark, tmp_path):
    initial_df = portal(
        spark, *(make_sale(f"OLD{day}", f"1/{day}/2020") for day in (1, 2, 3, 4, 5))
    )
    date_ranges.load_range(initial_df, "2020-01-01", "2020-01-04", str(tmp_path))
    reload_df = portal(
        spark,
        make_sale("NEW1", "2020-01-01"),
        make_sale("NEW3", "2020-01-03T23:59:59.999"),
        make_sale("NONE", "?"),
    )
    for _ in range(2):
        loaded_df = date_ranges.load_range(
            reload_df, "2020-01-02", "2020-01-03", str(tmp_path)
        )
        assert_same_rows(
            loaded_df.select("invoice_item_number"), [("OLD1",), ("NEW3",), ("OLD4",)]
        )


def test_range_filter_handles_all_supported_date_formats(spark):
    included = [
        "12/31/2019",
        "1/1/2020",
        "01/01/2020",
        "2019-12-31",
        "2020-01-01T23:59:59",
        "2020-01-01T00:00:00.000",
    ]
    excluded = [
        "12/30/2019",
        "2020-01-02",
        "2020-01-01T24:00:00",
        " 1/1/2020",
        "1/1/20",
        None,
    ]
    source_df = portal(spark, *(make_sale(date=date) for date in included + excluded))
    filtered_df = date_ranges.filter_sales_by_range(
        source_df, "2019-12-31", "2020-01-01"
    )
    assert_same_rows(filtered_df.select("sale_date"), [(date,) for date in included])


@pytest.mark.parametrize("session", ["spark", "strained"], ids=["by month", "by day"])
def test_range_overwrite_survives_bulk_reload_and_changed_download_replaces_its_rows(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)

    def load_bulk(**dates):
        lines = [
            csv_line(make_sale(invoice, date))
            for invoice, date in dates.items()
            for _ in range(3)
        ]
        files = {
            "a.csv": "\n".join([SALES_HEADER, *lines]).encode(),
            "other.csv": make_sales_csv("OTHER"),
        }
        return bulk.import_downloads(
            make_sales_archives_df(spark, files), str(tmp_path)
        )

    def count_loaded_rows():
        return Counter(
            collect_rows(
                TableSet(spark, str(tmp_path))
                .read("sales")
                .select("origin", "invoice_item_number")
            )
        )

    history = {
        "KEPT": "1/4/2020",
        "REPLACED": "1/5/2020",
        "EMPTIED": "2020-02-01",
        "UNDATED": "?",
    }
    load_bulk(**history)
    date_ranges.load_range(
        portal(spark, make_sale("NEW", "2020-01-05")),
        "2020-01-05",
        "2020-02-01",
        str(tmp_path),
    )
    load_bulk(**history)
    expected = {
        ("bulk", "KEPT"): 3,
        ("bulk", "UNDATED"): 3,
        ("bulk", "OTHER"): 1,
        ("range", "NEW"): 1,
    }
    assert count_loaded_rows() == expected

    tables = load_bulk(**history, ADDED="3/3/2020")
    assert count_loaded_rows() == expected | {("bulk", "ADDED"): 3}
    expected_ledger = [("a.csv", "loaded", 1, 9, 6), ("other.csv", "loaded", 1, 1, 1)]
    assert_same_rows(tables.read("ledger").drop("version"), expected_ledger)


def test_skewed_day_partition_is_written_by_multiple_tasks(strained, tmp_path):
    source_df = portal(
        strained,
        *[make_sale(date="2020-01-01")] * 3000,
        *[make_sale(date="2020-01-02")] * 50,
    )
    loaded_df = date_ranges.load_range(
        source_df, "2020-01-01", "2020-01-02", str(tmp_path)
    )
    files_per_day = Counter(file.split("/")[-2] for file in loaded_df.inputFiles())
    assert (
        files_per_day["period=2020-01-01"] > 4
        and files_per_day["period=2020-01-02"] == 1
    )


def test_incomplete_range_load_is_not_published(spark, tmp_path, monkeypatch):
    date_ranges.load_range(
        portal(spark, make_sale("OLD")), "2020-01-01", "2020-01-31", str(tmp_path)
    )
    monkeypatch.setattr(days, "balanced", lambda df, *_: df.limit(1))
    with pytest.raises(ReconciliationError, match="landed 1 of 2"):
        date_ranges.load_range(
            portal(spark, make_sale("A"), make_sale("B")),
            "2020-01-01",
            "2020-01-31",
            str(tmp_path),
        )
    assert_same_rows(
        TableSet(spark, str(tmp_path)).read("sales").select("invoice_item_number"),
        [("OLD",)],
    )


def make_fake_endpoint(miscount=0):
    """Return a fake source with two sales per day for January 1-7, 2020, and counts offset by ``miscount``."""
    dates = [f"2020-01-0{day}" for day in range(1, 8)]
    lines = [
        (day, csv_line(make_sale(date=day, address='1 "High",\nSt')))
        for day in dates * 2
    ]
    header = SALES_HEADER

    def open_url(url):
        params = dict(parse_qsl(url.partition("?")[2]))
        matching_lines = [
            line for day, line in lines if params["start"] <= day <= params["end"]
        ]
        if "/count?" in url:
            return io.BytesIO(b"%d" % (len(matching_lines) + miscount))
        return io.BytesIO(
            "\n".join([header, *matching_lines[: int(params["limit"])]]).encode()
        )

    return RangeSource("made-up://sales", open_url)


@pytest.mark.parametrize(("slice_days", "counts"), [(4, [8, 6, 0]), (30, [14])])
def test_slices_cover_range_without_overlap(spark, tmp_path, slice_days, counts):
    tables = date_ranges.extract_range(
        spark,
        make_fake_endpoint(),
        "2020-01-01",
        "2020-01-10",
        slice_days,
        str(tmp_path),
    )
    slices = sorted(collect_rows(tables.read("slices")))
    assert [row[2:] for row in slices] == [
        (count, count, Decimal("1.5") * count) for count in counts
    ]
    assert slices[-1][1] == datetime.date(2020, 1, 10)
    assert_same_rows(
        tables.read("extract").select("address"), [('1 "High",\nSt',)] * 14
    )


def test_large_slice_is_fetched_by_day(strained):
    source = make_fake_endpoint()
    slice_counts = source.count(
        build_day_slices(
            strained, datetime.date(2020, 1, 1), datetime.date(2020, 1, 9), 30
        )
    )
    fetched_df = source.fetch(slice_counts, SALES_FIELDS).selectExpr(
        "sale_date", "spark_partition_id()"
    )
    dates, partition_ids = zip(*collect_rows(fetched_df))
    assert sorted(dates) == sorted([f"2020-01-0{day}" for day in range(1, 8)] * 2)
    assert len(set(partition_ids)) > 1


@pytest.mark.parametrize("miscount", [1, -1])
def test_extract_fails_on_slice_row_count_mismatch(spark, tmp_path, miscount):
    with pytest.raises(ReconciliationError, match="received 14 rows"):
        date_ranges.extract_range(
            spark,
            make_fake_endpoint(miscount),
            "2020-01-01",
            "2020-01-10",
            30,
            str(tmp_path),
        )
    assert "extract" not in TableSet(spark, str(tmp_path))


def make_correction_batches(spark):
    """Return an original batch and corrections: a move to another month, a void, a duplicate and a timestamp tie."""
    corrected_at = datetime.datetime(2020, 9, 1)
    original = [
        make_sale("MOVED"),
        make_sale("VOIDED", "2020-01-03"),
        make_sale("SAME", "2020-05-05"),
        make_sale("TIED", "2020-01-04"),
    ]
    corrected = [
        make_sale("MOVED", "2020-02-02", liters="3", loaded_at=corrected_at),
        make_sale("VOIDED", None, liters=None, loaded_at=corrected_at),
        make_sale("SAME", "2020-05-05"),
        make_sale("TIED", "2020-01-04", liters="2", dollars=None),
    ]
    return portal(spark, *original), portal(spark, *corrected)


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    original_df, corrected_df = make_correction_batches(spark)
    for i, batches in enumerate(
        [(original_df, corrected_df), (corrected_df, original_df, original_df)]
    ):
        merged_df = corrections.merge_deliveries(batches, f"{tmp_path}/{i}").select(
            "invoice_item_number", "liters"
        )
        assert_same_rows(
            merged_df,
            [("MOVED", 3), ("VOIDED", None), ("SAME", Decimal("1.5")), ("TIED", 2)],
        )


def test_refresh_retracts_old_versions_and_recovers_from_interruption(spark, tmp_path):
    original_df, corrected_df = make_correction_batches(spark)
    before = corrections.refresh_daily_totals(
        original_df, make_lookup_df(spark, ("RUM", 40)), str(tmp_path)
    )
    lookup_df = make_lookup_df(spark, ("RUM", 50))
    with stop_before_publish(), pytest.raises(Stopped):
        corrections.refresh_daily_totals(corrected_df, lookup_df, str(tmp_path))
    assert TableSet(spark, str(tmp_path)).paths("daily_totals") == before.paths(
        "daily_totals"
    )

    after = corrections.refresh_daily_totals(corrected_df, lookup_df, str(tmp_path))
    totals_df = corrections.read_daily_totals(after).selectExpr(
        "string(sale_day)", "* EXCEPT (sale_day, city)"
    )
    assert_same_rows(
        totals_df,
        [
            ("2020-01-04", 1, 100, None),
            ("2020-02-02", 1, 150, 5),
            ("2020-05-05", 1, 60, 2),
        ],
    )
    assert {*before.paths("daily_totals")} < {*after.paths("daily_totals")}

    after_replay = corrections.refresh_daily_totals(
        corrected_df, lookup_df, str(tmp_path)
    )
    assert after_replay.paths("daily_totals") == after.paths("daily_totals")


def test_correction_writes_only_affected_days_and_replay_is_noop(strained, tmp_path):
    lookup_df = make_lookup_df(strained, ("RUM", 40))

    def refresh(*rows):
        return corrections.refresh_daily_totals(
            portal(strained, *rows), lookup_df, str(tmp_path)
        )

    initial_rows = [
        make_sale(f"{day}-{i}", f"1/{day}/2020")
        for day in range(1, 7)
        for i in range(4)
    ]
    before = refresh(*initial_rows)
    after_replay = refresh(*initial_rows[:9])
    assert all(
        after_replay.paths(name) == before.paths(name)
        for name in ("current_lines", "daily_totals")
    )

    after = refresh(
        make_sale("2-0", "1/5/2020", loaded_at=datetime.datetime(2020, 9, 1))
    )
    adjustments_df = after.read_last_write("daily_totals").selectExpr(
        "day(sale_day)", "line_count", "alcohol"
    )
    assert_same_rows(adjustments_df, [(2, -1, -60), (5, 1, 60)])
    rewritten_paths = {*before.paths("current_lines")} - {*after.paths("current_lines")}
    assert [path[-10:] for path in rewritten_paths] == ["2020-01-02"]
    counts_df = corrections.read_daily_totals(after).selectExpr(
        "day(sale_day)", "line_count"
    )
    assert_same_rows(counts_df, enumerate([4, 3, 4, 4, 5, 4], 1))


def test_adjustments_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corrections, "MOST_ADJUSTMENTS", 2)
    lookup_df = make_lookup_df(spark, ("RUM", 40))
    for invoice in "ABC":
        tables = corrections.refresh_daily_totals(
            portal(spark, make_sale(invoice)), lookup_df, str(tmp_path)
        )
    assert_same_rows(
        tables.read("daily_totals").drop("sale_day"), [("ASHBY", 3, 180, 90)]
    )


def make_multi_state_archive(*cities):
    rows = [
        ["Otherland", "Elsewhere", 1],
        ["VELDORA", "Title"],
        *([None, city, 200, 10] for city in cities),
    ]
    return make_zip(("city_offenses_2020.xlsx", make_workbook(rows)))


def test_crime_reload_overwrites_and_exports_whole_years(spark, tmp_path):
    legacy_workbook = make_workbook([["City", "Population"], ["Ashby, North", 90.0]])
    initial_df = crime_downloads(
        spark,
        (2019, legacy_workbook),
        (2020, make_multi_state_archive("Ashby", "Gone")),
    )
    downloads.import_workbooks(initial_df, "Veldora", str(tmp_path))
    reload_df = crime_downloads(
        spark, (2019, b"not wanted"), (2020, make_multi_state_archive("Ashby"))
    )
    tables = downloads.import_workbooks(
        reload_df, "Veldora", str(tmp_path), years=[2020]
    )

    assert_same_rows(
        tables.read("crime").select("year", "city"),
        [(2019, "Ashby, North"), (2020, "Ashby")],
    )
    assert_same_rows(
        tables.read("rejected_rows").select("cells"), [(["VELDORA", "Title"],)]
    )
    exported_df = spark.read.text(list(tables.notes["exports"].values()))
    assert_same_rows(
        exported_df,
        [('2019,"Ashby, North",90' + "," * 10,), ("2020,Ashby,200,10" + "," * 9,)],
    )


@pytest.mark.parametrize(
    ("content", "status"),
    [(make_zip(("readme.txt", "")), "missing"), (b"cut", "damaged")],
)
def test_invalid_crime_download_fails_unless_skipped(spark, tmp_path, content, status):
    downloads_df = crime_downloads(spark, (2020, content))
    with pytest.raises(BadInputError, match=status):
        downloads.import_workbooks(downloads_df, "Veldora", str(tmp_path))
    with pytest.raises(BadInputError, match=status):
        downloads.run_extraction(downloads_df, str(tmp_path))
    tables = downloads.import_workbooks(
        downloads_df, "Veldora", str(tmp_path), on_error="skip"
    )
    assert_same_rows(tables.read("skipped_files"), [("file0", 2020, status)])


def make_sheet_rows_df(spark, *editions):
    rows = [
        {
            "path": f"sheet{i}",
            "row_no": row_no,
            "report_year": year,
            "edition": edition,
            "cells": cells,
        }
        for i, (year, edition, sheet) in enumerate(editions)
        for row_no, cells in enumerate(sheet)
    ]
    return make_table_df(spark, "crime_sheet_rows", rows)


def test_normalization_respects_state_and_cutoff_year_and_rejects_title_rows(
    spark, tmp_path
):
    sheet_rows_df = make_sheet_rows_df(
        spark,
        (
            2015,
            1,
            [["Veldora", "Ashby", "1"], ["OTHERLAND", "A title"], ["", "Far", "2.0"]],
        ),
    )
    cities_df = sheets.run_normalization(
        sheet_rows_df, "Otherland", f"{tmp_path}/rejects", cutoff_year=2015
    )
    assert_same_rows(cities_df.select("row_no", "city", "population"), [(2, "Far", 2)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejects").select("row_no"), [(1,)])


def test_editions_can_be_reloaded_after_interruption(spark, tmp_path):
    sheet_rows_df = make_sheet_rows_df(
        spark,
        (2018, 1, [["Ashby", "1"]]),
        (2019, 1, [["Ashby", "1"], ["Gone", "1"]]),
        (2019, 2, [["Ashby", "2"]]),
    )
    with stop_before_publish(after=1), pytest.raises(Stopped):
        sheets.load_editions(sheet_rows_df, "Veldora", str(tmp_path))
    assert TableSet(spark, str(tmp_path)).read("crime").count() == 3
    loaded_df = sheets.load_editions(sheet_rows_df, "Veldora", str(tmp_path)).select(
        "year", "edition", "city", "population"
    )
    assert_same_rows(loaded_df, [(2018, 1, "Ashby", 1), (2019, 2, "Ashby", 2)])


def test_diff_compares_latest_edition_with_previous(spark):
    sheet_rows_df = make_sheet_rows_df(
        spark,
        (2018, 1, [["Only", "1"]]),
        (2019, 1, [["Reverted", "1"]]),
        (2019, 2, [["Reverted", "2"], ["Removed", "1"], ["Same", "1"]]),
        (2019, 3, [["Reverted", "1"], ["Added", "1"], ["Same", "1"]]),
    )
    expected = [
        (2019, "Added", "added"),
        (2019, "Removed", "removed"),
        (2019, "Reverted", "revised"),
    ]
    assert_same_rows(sheets.diff_editions(sheet_rows_df, "Veldora"), expected)


def test_study_rejects_lookup_matched_sales_with_invalid_volume(spark, tmp_path):
    lines = map(
        csv_line,
        [make_sale(), make_sale(liters="n/a"), make_sale(category="TEA", liters="")],
    )
    archives_df = make_sales_archives_df(
        spark, {"a.csv": "\n".join([SALES_HEADER, *lines]).encode()}
    )
    tables = run_study(
        archives_df,
        crime_downloads(spark),
        make_lookup_df(spark, ("RUM", 40)),
        "Veldora",
        str(tmp_path),
    )
    assert tables.read("enriched_sales").count() == 1
    assert_same_rows(
        tables.read("rejected_sales").drop("line"), [("a.csv", 2, "bad_volume")]
    )


def test_study_resumes_after_interruption_at_every_stage(spark, tmp_path):
    archives_df = make_sales_archives_df(spark, {"a.csv": make_sales_csv("A1", "A2")})
    inputs = (
        archives_df,
        crime_downloads(spark, (2020, make_multi_state_archive("Ashby"))),
        make_lookup_df(spark, ("RUM", 40)),
    )
    history = []
    for _ in range(5):
        with stop_before_publish(after=1), pytest.raises(Stopped):
            run_study(*inputs, "Veldora", str(tmp_path))
        history.append(TableSet(spark, str(tmp_path)).notes["stages"])
    tables = run_study(*inputs, "Veldora", str(tmp_path))

    for previous, current in itertools.pairwise([*history, tables.notes["stages"]]):
        assert len(current) == len(previous) + 1 and all(
            current[name] == previous[name] for name in previous
        )
    assert [stage["rows"] for stage in tables.notes["stages"].values()] == [
        2,
        1,
        1,
        2,
        1,
        1,
    ]
    assert_same_rows(
        tables.read("city_year_rates"), [(2020, "ASHBY", 0.6, 5.0, *[None] * 9)]
    )
