"""Test multi-line record reassembly on synthetic, deliberately corrupted input."""

import itertools
import random

import pytest

from caskwork.operators.records import repair_records
from caskwork.operators.salvage import recover_records, salvage_records
from caskwork.plans.ingest.exports import SALES_RECORD_START
from caskwork.plans.ingest.queries import csv_stray_quote_recovery
from tests.support import plain
from tests.support.builders import (
    SALES_HEADER,
    csv_line,
    make_lines_df,
    make_line_rows,
    read_rows,
    make_sale,
)
from tests.support.compare import assert_same_rows, collect_rows


def generate_random_files():
    """Generate files of three-column records, randomly split across lines and mixed with occasional noise lines."""
    rng = random.Random(7)
    files = {}
    for file_index in range(300):
        lines = []
        for _ in range(rng.randrange(12)):
            record = rng.choice(["1,2,3", '1,"x, y",3', '"a ""b"",",,', ',"",'])
            offset = rng.randrange(record.rindex(",") + 1)
            noise = ["".join(rng.choices('a,"', k=rng.randrange(6)))]
            lines += rng.choices(
                [[record], [record[:offset], "", record[offset:]], noise],
                [4, 4, file_index % 5],
            )[0]
        files[f"{file_index}.csv"] = lines
    return files


@pytest.mark.parametrize(
    ("session", "header"), [("spark", True), ("strained", True), ("strained", False)]
)
@pytest.mark.parametrize(
    ("parallel", "sequential"),
    [(repair_records, plain.repaired), (salvage_records, plain.salvaged)],
)
def test_parallel_reassembly_matches_sequential_reference(
    request, session, header, parallel, sequential
):
    files = generate_random_files()
    result = parallel(make_lines_df(request.getfixturevalue(session), files), 3, header)
    assert_same_rows(result, sequential(make_line_rows(files), 2, header))


def test_repair_stops_at_malformed_record_but_salvage_continues(spark):
    lines = [
        "a,b,c",
        '1,"x',
        "y, z",
        'w",2',
        "5,un",
        "quoted,6",
        "7,too,many,8",
        '9,q,"1',
        '0"',
    ]
    df = make_lines_df(spark, {"f": lines})
    common = [('1,"xy, zw",2', True), ("5,unquoted,6", True), ("7,too,many,8", False)]
    assert_same_rows(
        repair_records(df, 3).select("record", "valid"),
        [*common, ('9,q,"1', False), ('0"', False)],
    )
    assert_same_rows(
        salvage_records(df, 3).select("record", "valid"), [*common, ('9,q,"10"', True)]
    )


def test_repair_requires_at_least_two_columns(spark):
    with pytest.raises(ValueError, match="two columns"):
        repair_records(make_lines_df(spark, {}), 1)


def test_recovery_rejects_only_malformed_records(strained):
    def make_record(number, date="1/2/2020"):
        return csv_line(
            make_sale(
                f"I{number}", date, store_location="1 High St|ASHBY, 10001|POINT (1 2)"
            )
        )

    records = [make_record(i) for i in range(30)]
    records[2] = records[2].replace(
        "ASHBY, 10001", "I99,1/2/2020 looks like a start but is quoted"
    )
    records[12] = make_record(12, date="")
    corruptions = {
        5: ("Corner", '5" Corner'),
        6: ('2)"', "2)"),
        20: ("RUM", "RUM,extra"),
        29: (",30.00,1.5,", ""),
    }
    for i, (old, new) in corruptions.items():
        records[i] = records[i].replace(old, new)
    lines = [SALES_HEADER, *"|".join(records).split("|")]

    result = sorted(
        collect_rows(
            recover_records(
                make_lines_df(strained, {"f": lines}), 24, SALES_RECORD_START
            )
        )
    )
    expected = [
        (record.replace("|", ""), i > 5)
        for i, record in enumerate(records)
        if i not in corruptions
    ]
    assert [
        (record, recovered) for _, _, record, valid, recovered in result if valid
    ] == expected
    assert "".join(row[2] for row in result) == "".join(lines[1:])


def test_recovery_detects_inverted_quote_state_despite_matching_field_count(spark):
    lines = ['1,5" nail,x', '2,"a,', 'b",y', "3,c,z"]
    df = make_lines_df(spark, {"f": lines})
    assert (
        repair_records(df, 3, header=False).filter("valid").first().record
        == lines[0] + lines[1]
    )
    result = recover_records(df, 3, r"^\d,", header=False).select("record", "valid")
    assert_same_rows(result, [(lines[0], False), ('2,"a,b",y', True), ("3,c,z", True)])


def test_start_pattern_splits_file_into_independent_segments(strained):
    files = generate_random_files()
    expected = []
    for path, lines in files.items():
        boundaries = sorted(
            {
                0,
                len(lines),
                *(i for i, line in enumerate(lines) if line.startswith("1")),
            }
        )
        for start, end in itertools.pairwise(boundaries):
            expected += plain.salvaged(
                make_line_rows({path: lines})[start:end], 2, header=False
            )
    assert_same_rows(
        salvage_records(make_lines_df(strained, files), 3, False, start_pattern="^1"),
        expected,
    )


def test_recovery_on_sample_preserves_all_text_and_nearly_all_records(
    spark, sample_dir
):
    result = sorted(collect_rows(csv_stray_quote_recovery(spark, sample_dir)))
    files = plain.group_lines_by_file(read_rows(sample_dir, "wrapped_csv_lines"))
    for path, lines in files.items():
        assert "".join(row[2] for row in result if row[0] == path) == "".join(
            line for _, line in sorted(lines)
        )
    assert all(
        len(plain.csv_fields(record)) == 24
        for _, _, record, valid, _ in result
        if valid
    )
    assert sum(not row[3] for row in result) < 0.01 * len(result)
    assert any(row[4] for row in result)
