"""Test the text file, archive and workbook readers. The corrupt inputs are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.sql.functions import lit

from caskwork.operators.parsing import skip_header
from caskwork.operators.validation import fail_on_reject, split_valid_and_rejected
from caskwork.sources import archives
from caskwork.sources.downloads import read_downloads
from caskwork.sources.text import read_lines, scan_lines
from caskwork.sources.workbooks import first_sheet_rows
from tests.support.builders import make_df, make_workbook_from_xml, make_zip
from tests.support.compare import assert_same_rows, collect_rows

FILE_NAME_EXPR = "substring_index(path, '/', -1)"


def make_downloads_df(spark, **files):
    return make_df(spark, files.items(), "path string, content binary")


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    long_file_lines = [f"line {number} é" * (number % 4) for number in range(900)]
    (tmp_path / "deep/er").mkdir(parents=True)
    (tmp_path / "deep/er/long.txt").write_text("\n".join(long_file_lines) + "\n")
    (tmp_path / "deep/packed.txt.gz").write_bytes(gzip.compress(b"x\ny"))
    (tmp_path / "windows.txt").write_bytes(b"a\r\n\r\nb\rc")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)

    lines_df = read_lines(session, [f"{tmp_path}/deep", f"{tmp_path}/windows.txt"])
    files = {
        "long.txt": long_file_lines,
        "packed.txt.gz": ["x", "y"],
        "windows.txt": ["a", "", "b\rc"],
    }
    expected = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines)
    ]
    assert_same_rows(lines_df.selectExpr(FILE_NAME_EXPR, "line_no", "line"), expected)


def test_line_numbers_are_stable_when_parallelism_and_split_size_change(
    spark, tmp_path
):
    (tmp_path / "a.txt").write_text("".join(f"{number}\n" for number in range(2000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines_df = read_lines(session, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    session.conf.set("spark.sql.files.minPartitionNum", 2)
    assert lines_df.sparkSession is session
    assert_same_rows(
        lines_df.drop("path"), [(number, str(number)) for number in range(2000)]
    )


def test_single_scan_skips_only_header_and_reports_rejected_line_numbers(
    spark, tmp_path
):
    lines = [
        "header",
        *("bad" if number in (3, 1500) else "good" for number in range(1, 2000)),
    ]
    (tmp_path / "100% [a].txt").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    validated = skip_header(scan_lines(session, str(tmp_path))).selectExpr(
        "*", "nullif(line, 'good') AS reason"
    )
    valid_df, rejected_df = split_valid_and_rejected(validated, ["line"], counted=True)
    assert_same_rows(valid_df, [("good", 1997)])
    assert_same_rows(
        rejected_df.drop("path"), [(3, "bad", "bad"), (1500, "bad", "bad")]
    )
    with pytest.raises(
        Exception, match="bad at line 100 of the lines that begin after byte 7000 of"
    ):
        fail_on_reject(validated.filter("split_start > 0"), ["line"]).collect()


def test_archive_member_names_are_not_used_as_filesystem_paths(spark, tmp_path):
    traversal_path = f"../../{tmp_path}/escaped.txt"
    content = make_zip(
        ("d/", b""), ("d/a.txt", b"one"), ("d/a.txt", b""), (traversal_path, b"two")
    )
    members = archives.expand_archives(
        make_downloads_df(spark, whole=content, cut=content[:-9])
    ).drop("offset")
    entries = [(1, "d/a.txt", b"one"), (2, "d/a.txt", b""), (3, traversal_path, b"two")]
    expected = [
        ("whole", False, *key, len(body), hashlib.sha256(body).hexdigest(), body)
        for *key, body in entries
    ]
    assert_same_rows(members, [*expected, ("cut", True, None, None, None, None, None)])
    assert not list(tmp_path.iterdir())


def test_large_member_is_split_into_parts_with_single_digest(spark):
    members = archives.expand_archives(
        make_downloads_df(spark, a=make_zip(("a", b"abcdef"))), part_bytes=3
    )
    parts = [
        (0, b"abc", None, None),
        (3, b"def", 6, hashlib.sha256(b"abcdef").hexdigest()),
    ]
    assert_same_rows(members.select("offset", "content", "size_bytes", "sha256"), parts)


def test_extract_member_returns_first_exact_name_match(spark):
    files = make_downloads_df(
        spark,
        twice=make_zip(("a.xlsx", b"first"), ("a.xlsx", b"second")),
        similar=make_zip(("d/a.xlsx", b""), ("A.xlsx", b"")),
        text=b"not an archive",
    )
    extracted = archives.extract_member(files, lit("a.xlsx")).select(
        "path", "status", "content"
    )
    assert_same_rows(
        extracted,
        [
            ("twice", "found", b"first"),
            ("similar", "missing", None),
            ("text", "damaged", None),
        ],
    )


@pytest.mark.parametrize("streamed", [True, False], ids=["streamed", "inline"])
def test_large_file_is_fully_unpacked_and_distributed_across_partitions(
    strained, tmp_path, streamed
):
    lines = [f"{number},é" * 9 for number in range(20_000)]
    content = "\r\n".join(lines).encode()
    (tmp_path / "drop 100% (1).zip").write_bytes(make_zip(("a.csv", content)))
    (tmp_path / "cut.zip").write_bytes(make_zip(("a.csv", content))[:-40])
    (tmp_path / "plain.csv").write_bytes(content)

    inline_df = make_downloads_df(
        strained, **{file.name: file.read_bytes() for file in tmp_path.iterdir()}
    )
    unpacked = archives.unpack_text(
        read_downloads(strained, str(tmp_path)) if streamed else inline_df, ".csv"
    )
    rows = collect_rows(
        unpacked.selectExpr(
            FILE_NAME_EXPR,
            "kind",
            "line_no",
            "line",
            "size_bytes",
            "spark_partition_id()",
        )
    )
    assert [row[1] for row in rows if row[0] == "cut.zip"] == ["damaged"]
    for name in ("drop 100% (1).zip", "plain.csv"):
        line_rows = [row for row in rows if row[:2] == (name, "line")]
        assert sorted(row[2:4] for row in line_rows) == list(enumerate(lines))
        assert len({row[5] for row in line_rows}) > 1
        assert [row[4] for row in rows if row[:2] == (name, "file")] == [len(content)]


def test_read_zipped_lines_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.zip").write_bytes(make_zip(("a.csv", "a,b"))[:-9])
    with pytest.raises(Exception, match="cut.zip is damaged"):
        archives.read_zipped_lines(spark, str(tmp_path), ".csv").filter(
            "line_no != 0"
        ).count()


def test_workbook_cells_preserve_column_position_text_and_raw_numbers(spark):
    shared_strings = '<si><t xml:space="preserve"> a\n&amp;é </t></si><si><r><t>Ash</t></r><r><t>by</t></r>'
    shared_strings += (
        "<rPh><t>hint</t></rPh></si><si><t/></si><si><t>a_x000D_b_x005F_x000D_</t></si>"
    )
    sheet_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c r="D2"><v>200</v></c><c r="E2" t="s"><v>2</v></c></row>
        <row r="3"><c r="A3"/><c r="B3" t="s"><v>2</v></c></row>
        <row><c t="s"><v>1</v></c><c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>
        <row r="9"><c r="A9" t="str"><f>B1</f><v>formula</v></c><c r="AB9"><v>1.50E2</v></c></row>
        <row r="10"><c r="A10" t="s"><v>3</v></c></row>"""
    files = make_downloads_df(
        spark,
        good=make_workbook_from_xml(sheet_xml, shared_strings),
        bad_xml=make_workbook_from_xml(sheet_xml + "<row>", shared_strings),
        bad_string=make_workbook_from_xml(sheet_xml),
    )
    cells_by_row = {
        1: ["", " a\n&é ", "", "200"],
        3: ["Ashby", "inline"],
        8: ["formula", *[""] * 26, "1.50E2"],
        9: ["a\rb_x000D_"],
    }
    expected = [("good", "found", *row) for row in cells_by_row.items()]
    expected += [
        ("bad_xml", "damaged", None, None),
        ("bad_string", "damaged", None, None),
    ]
    assert_same_rows(first_sheet_rows(files, lit(None).cast("string")), expected)
