"""End-to-end CLI tests using small input files and hand-computed expected results."""

import json
from pathlib import Path

import pytest

from caskwork.cli import COMMANDS, dispatch, main
from caskwork.storage.table_set import TableSet
from tests.support.builders import (
    SALES_HEADER,
    csv_line,
    make_sale,
    make_workbook,
    write_table,
    make_zip,
)
from tests.support.compare import assert_same_rows

SALES = [
    make_sale("I1", "2020-01-02T00:00:00.000", "ASHBY", "RUM", "30.00", "1.5"),
    make_sale(
        "I2", "1/2/2020", "ASHBY", "MALT, AGED", "$50.00", "2.0", store_name="Food, Inc"
    ),
    make_sale(
        "I3", "2020-01-03", "Ashby", "RUM", "15.00", "0.75", store_name='Al\'s "Best"'
    ),
    make_sale("I4", "2020-01-03", "BIRCH", "Rum", "20.00", "1.0"),
    make_sale("I5", "2020-01-03", "BIRCH", "", "20.00", "1.0"),
    make_sale("I6", "2021-06-01", "BIRCH", "GIN", "0.00", "1.0"),
]
QUOTES = [
    '{"symbol":"AAA","date":"01/06/2020","close":"$90.00"}',
    '{"symbol":"AAA","date":"12/31/2019","close":"$100.00"}',
    '{"symbol":"AAA","date":"01/02/2020","close":"$120.00"}',
    '{"symbol":"AAA","date":"01/07/2020","close":60}',
    '{"symbol":"AAA","date":"1/8/2020","close":"$45.00","volume":7}',
    '{"symbol":"AAA","date":"01/09/2020","close":"$130.00"}',
    '{"symbol":"BBB","date":"01/02/2020","close":"$5.00"}',
    *(f'{{"symbol":"ZZZ","date":"01/0{day}/2020","close":"$0"}}' for day in (2, 3, 6)),
]
FILES = {
    "sales/a.csv": [SALES_HEADER, *map(csv_line, SALES[:2])],
    "sales/b [copy].csv": [
        SALES_HEADER,
        *(csv_line(row, quote_all=True) for row in SALES[2:]),
    ],
    "cut.csv": [SALES_HEADER, "I7,2020-01-04,cut short"],
    "lookup.csv": ['"MALT, AGED",40', "RUM,40", '"MALT, AGED",50', "GIN,50"],
    "crime.csv": [
        "2020,Ashby,200.0,10.0,0.0,2.0,3.0,5.0,40.0,8.0,30.0,2.0,",
        "2021,Birch,0.0,1.0",
        "2020,Dale,9,1",
    ],
    "quotes/q.jsonl": QUOTES,
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to the directory containing ``FILES`` and returns stdout."""
    for name, lines in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "portal").mkdir()
    write_table(tmp_path / "portal/first.parquet", "liquor_lines", SALES + SALES[:1])

    def run_command(command):
        dispatch(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out.strip()

    return run_command


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_count_categories_writes_to_new_directory_per_run(run):
    first_dir = run("count-categories @sales @counts- --ordered")
    second_dir = run("count-categories @sales @counts-")
    assert first_dir != second_dir
    assert read_output_lines(first_dir) == [
        '""\t1',
        "GIN\t1",
        "MALT, AGED\t1",
        "RUM\t2",
        "Rum\t1",
    ]


@pytest.mark.parametrize(
    "command", ["count-categories", "enrich-sales --lookup @lookup.csv"]
)
def test_malformed_line_fails_job_unless_on_error_is_drop(spark, run, command):
    with pytest.raises(Exception, match="too_few_fields at line 1 of .*cut.csv"):
        run(f"{command} @sales @cut.csv @out/")
    output_dir = run(f"{command} @sales @cut.csv @out/ --on-error drop")
    rejected_df = spark.read.parquet(f"{output_dir}.rejects").drop("path")
    assert_same_rows(rejected_df, [(1, "I7,2020-01-04,cut short", "too_few_fields")])


def test_enriched_sales_feed_daily_and_yearly_reports(run, tmp_path):
    enriched_dir = run("enrich-sales @sales @enriched/ --lookup @lookup.csv")
    assert sorted(read_output_lines(enriched_dir)) == [
        "2020-01-02T00:00:00.000,ASHBY,30.00,60.000,Corner Shop",
        '2020-01-02T00:00:00.000,ASHBY,50.00,100.000,"Food, Inc"',
        "2020-01-03T00:00:00.000,Ashby,15.00,30.000,Al's Best",
        "2021-06-01T00:00:00.000,BIRCH,0.00,50.000,Corner Shop",
    ]
    for i, source in enumerate(
        [enriched_dir, f"--legacy {enriched_dir}", "--lookup @lookup.csv @sales"]
    ):
        run(f"daily-consumption {source} @daily{i}")
        assert sorted(read_output_lines(tmp_path / f"daily{i}")) == [
            "2020-01-02T00:00:00.000,ASHBY,160.0,2.0",
            "2020-01-03T00:00:00.000,Ashby,30.0,2.0",
            "2021-06-01T00:00:00.000,BIRCH,50.0,",
        ]
    run(f"city-year-rates {enriched_dir} @rates --crime @crime.csv")
    expected_rates = [
        "2020,ASHBY,0.8,5.0,0.0,1.0,1.5,2.5,20.0,4.0,15.0,1.0,",
        "2021,BIRCH,,,,,,,,,,,",
    ]
    assert sorted(read_output_lines(tmp_path / "rates")) == expected_rates


def test_sales_jobs_run_on_imported_tables(run, tmp_path):
    assert run("import-sales @sales @tables") == "2 loaded and 0 damaged downloads"
    run("import-range @portal @tables --start 2020-01-02 --end 2020-01-02")

    counts_dir = run("count-categories @tables @counts- --ordered")
    assert read_output_lines(counts_dir) == [
        '""\t1',
        "GIN\t1",
        "MALT, AGED\t1",
        "RUM\t3",
        "Rum\t1",
    ]
    assert (
        len(
            read_output_lines(
                run("enrich-sales @tables @enriched/ --lookup @lookup.csv")
            )
        )
        == 5
    )
    run("daily-consumption @tables @daily --lookup @lookup.csv")
    assert (
        min(read_output_lines(tmp_path / "daily"))
        == "2020-01-02T00:00:00.000,ASHBY,220.0,2.0"
    )
    run("city-year-rates @tables @rates --lookup @lookup.csv --crime @crime.csv")
    assert min(read_output_lines(tmp_path / "rates")).startswith("2020,ASHBY,1.1,5.0,")


def test_imported_sales_with_invalid_volume_fail_unless_dropped(spark, run, tmp_path):
    write_table(
        tmp_path / "portal/second.parquet",
        "liquor_lines",
        [make_sale("I9", liters="n/a")],
    )
    run("import-range @portal @tables --start 2020-01-02 --end 2020-01-02")
    with pytest.raises(Exception, match="bad_volume at invoice item I9"):
        run("enrich-sales @tables @out/ --lookup @lookup.csv")
    output_dir = run("enrich-sales @tables @out/ --lookup @lookup.csv --on-error drop")
    assert spark.read.parquet(f"{output_dir}.rejects").first().line == csv_line(
        make_sale("I9", liters="n/a")
    )


def test_normalized_keys_keep_mixed_case_sales(run, tmp_path):
    run(
        "city-year-rates @sales @rates --lookup @lookup.csv --normalize-keys --crime @crime.csv"
    )
    assert min(read_output_lines(tmp_path / "rates")).startswith("2020,ASHBY,0.95,")


def test_rolling_drawdown_respects_window_size(run, tmp_path):
    run("rolling-drawdown @quotes @out -n 3 --ordered")
    assert read_output_lines(tmp_path / "out") == [
        "AAA:1578268800000\t-25.0",
        "AAA:1578355200000\t-50.0",
        "AAA:1578441600000\t-50.0",
        "AAA:1578528000000\t0.0",
        "ZZZ:1578268800000\t-100.0",
    ]
    with pytest.raises(ValueError, match="at least one"):
        run("rolling-drawdown @quotes @other -n 0")
    with pytest.raises(Exception, match="bad_json at line"):
        run("rolling-drawdown @quotes @cut.csv @other")


@pytest.mark.parametrize(
    "command",
    [
        "daily-consumption",
        "city-year-rates --crime @crime.csv --no-header",
        "rolling-drawdown",
        "repair-csv",
    ],
)
def test_rejects_existing_output_directory(run, command):
    with pytest.raises(FileExistsError):
        run(f"{command} @cut.csv @quotes")


def test_repaired_records_are_written_without_a_header(spark, run, tmp_path):
    (tmp_path / "broken.csv").write_text(
        'a,b,c\n1,"x\ny",2\n3,p,4\n7,too,many,8\n9,q,10\n'
    )
    run("repair-csv @broken.csv @stopped --columns 3 --ordered")
    assert read_output_lines(tmp_path / "stopped") == ['1,"xy",2', "3,p,4"]
    assert spark.read.parquet(f"{tmp_path}/stopped.rejects").count() == 2
    (tmp_path / "broken.zip").write_bytes(
        make_zip(("a.csv", (tmp_path / "broken.csv").read_bytes()))
    )
    run(
        "repair-csv @broken.zip @continued --unzip --columns 3 --ordered --after-fault continue --no-header"
    )
    assert read_output_lines(tmp_path / "continued") == [
        "a,b,c",
        '1,"xy",2',
        "3,p,4",
        "9,q,10",
    ]


def test_extract_range_fetches_urls_and_loads_by_day(spark, run, tmp_path):
    for day, rows in {"2020-01-02": SALES[:2], "2020-01-03": SALES[2:5]}.items():
        (tmp_path / f"{day}.count").write_text(f'"count"\n"{len(rows)}"\n')
        (tmp_path / f"{day}.rows").write_text(
            "\n".join([SALES_HEADER, *map(csv_line, rows)])
        )
    url_args = "--count-url {address}/{start}.count --rows-url {address}/{start}.rows"
    run(
        f"extract-range file://@ @out --start 2020-01-02 --end 2020-01-03 --slice-days 1 --land {url_args}"
    )
    loaded_df = (
        TableSet(spark, f"{tmp_path}/out")
        .read("sales")
        .selectExpr("invoice_item_number", "day(sale_day)")
    )
    assert_same_rows(loaded_df, [("I1", 2), ("I2", 2), ("I3", 3), ("I4", 3), ("I5", 3)])


def test_builds_crime_table_and_study_from_downloads(spark, run, tmp_path):
    (tmp_path / "crime/2020").mkdir(parents=True)
    workbook = make_workbook([["Veldora", "Ashby", 200, 10]])
    (tmp_path / "crime/2020/district-12345.zip").write_bytes(
        make_zip(("city_offenses_2020.xlsx", workbook))
    )

    exports = json.loads(
        run("import-crime @crime @tables --state veldora --years 2020")
    )
    assert read_output_lines(exports["2020"]) == ["2020,Ashby,200,10,,,,,,,,,"]
    run("extract-workbooks @crime @tables")
    run("unpack-archives @crime @tables")
    tables = TableSet(spark, f"{tmp_path}/tables")
    assert (
        tables.read("workbooks").first().content
        == tables.read("entries").first().content
        == workbook
    )

    stages = json.loads(
        run(
            "run-study @study --sales @sales --crime @crime --lookup @lookup.csv --state Veldora"
        )
    )
    assert [stage["rows"] for stage in stages.values()] == [6, 1, 5, 4, 3, 1]


@pytest.mark.parametrize(
    ("command", "folder", "rows"),
    [
        ("load-sales @sales @cut.csv @out", "", 6),
        ("load-sales @sales @out --no-header", "", 8),
        ("validate-sales @sales @cut.csv @out", "outcome=good", 5),
        ("validate-sales @sales @cut.csv @out", "outcome=faulty", 2),
        ("validate-sales @sales @cut.csv @out", "outcome=header", 3),
        ("load-quotes @quotes @cut.csv @out", "status=ok", 10),
    ],
)
def test_loaders_write_parquet(spark, run, tmp_path, command, folder, rows):
    run(command)
    assert spark.read.parquet(f"{tmp_path}/out/{folder}").count() == rows


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("import-sales @sales @out", "sales", 6),
        ("import-range @portal @out --start 2020-01-02 --end 2020-01-03", "sales", 6),
        ("merge-corrections @portal @out", "current_lines", 6),
        ("refresh-totals @portal @out --lookup @lookup.csv", "daily_totals", 3),
        ("watch-category-counts @sales @out", "category_counts", 5),
        ("watch-downloads @sales @out", "sales", 6),
        ("watch-enriched-sales @portal @out --lookup @lookup.csv", "rejected_sales", 2),
        (
            "watch-daily-consumption @portal @out --lookup @lookup.csv",
            "daily_totals",
            3,
        ),
        ("watch-distinct-sales @portal @out", "sales", 6),
        (
            "watch-city-year-rates @portal @out --lookup @lookup.csv --crime @crime.csv",
            "panel",
            1,
        ),
        ("watch-drawdowns @quotes @out -n 3", "history", 10),
        ("watch-alerts @quotes @out -n 3", "board", 3),
    ],
)
def test_table_jobs_are_idempotent(spark, run, tmp_path, command, table, rows):
    run(command)
    run(command)
    assert TableSet(spark, f"{tmp_path}/out").read(table).count() == rows


def test_queries_are_listed_and_run_by_name(spark, run, tmp_path, sample_dir):
    assert "source_file_inventory: List every ingested text file" in run("list-queries")
    run(f"query source_file_inventory {sample_dir} --output @out")
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_main_exits_with_error_message_on_bad_input(run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["caskwork", "count-categories", f"{tmp_path}/cut.csv", f"{tmp_path}/out/"],
    )
    with pytest.raises(SystemExit, match="caskwork: .*too_few_fields at line 1"):
        main()


def test_every_command_has_help():
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            dispatch([name, "--help"])
