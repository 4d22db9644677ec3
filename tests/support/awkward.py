"""Small synthetic test tables with a high proportion of malformed, duplicate and edge-case rows."""

import datetime
import random
import zipfile

from tests.support.builders import (
    SALES_HEADER,
    csv_line,
    make_line_rows,
    make_quote_line,
    make_sale,
    make_workbook,
    make_zip,
)

CITIES = [
    "Ashby",
    "Birchmont",
    "Saint Orrin",
    "Café Hill",
    "Dunmere",
    "Elmstow",
    "Fenwick",
    "Gorsey",
]
EDGE_CASE_CITIES = [
    None,
    "",
    " ",
    "Ashby ",
    " ASHBY",
    "ASHB",
    "ASBY",
    'A"SHBY',
    "ASHBY, NORTH",
    "#1",
    "𝒜SHBY",
    "ＡSHBY",
]
CATEGORIES = ["RUM", "GIN", "DARK RUM", "MIXES, ASSORTED", "Port "]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "  ",
    "rum",
    " GIN",
    "RUN",
    'R"UM',
    "PORT",
    "ÉLIXIR",
    "a\tb",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-0.0",
    "-3",
    "3.",
    ".75",
    "+2",
    " 4.5 ",
    "1e2",
    "1E-2",
    "0.0005",
    "-0.005",
]
EDGE_CASE_NUMBERS += [
    "1,204.50",
    "n/a",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1e12",
    "\t5",
    "$",
    "$-$2.50",
    "٣",
    "1 2",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2/29/2020",
    "2/29/2021",
    "13/1/2020",
    "1/2/20",
    " 1/2/2020",
    "1/2/2020 tbc",
    "2020-1-2",
]
EDGE_CASE_DATES += [
    "2020-12-31T23:59:59",
    "2020-06-30T23:59:59.999",
    "2020-01-01T24:00:00",
    "2020-03-08T02:30:00",
]
EDGE_CASE_DATES += [
    "2020-01-02 00:00:00",
    "2020-01-02T00:00:00Z",
    "2020-01-02T00:00:00.5",
    "2020",
    "2017-12-31",
]
EDGE_CASE_QUOTES = [
    "",
    "null",
    '[{"symbol":"A","date":"1/2/2020","close":1}]',
    '{"symbol":"A","date":"1/2/2020","close":1} x',
    '{"symbol":"A","date":"1/2/2020","close":1}{}',
    '{"symbol":"A","date":"1/2/2020","close":1,}',
    '{"symbol":"A","date":"1/2/2020","close":NaN}',
    '{"symbol":"A","date":"1/2/20',
    ' {"symbol":"A", "date":"1/2/2020", "close":"$1e1", "prior":{"close":7}} ',
    '{"symbol":"A","date":"1/2/2020","close":1,"close":2}',
    '{"symbol":"A","date":"1/2/2020","close":1,"close":null}',
    '{"symbol":7,"date":"1/2/2020","close":1}',
    '{"symbol":"7","date":"1/2/2020","close":1}',
    '{"Symbol":"A","date":"1/2/2020","close":1}',
    '{"symbol":"A","date":20200102,"close":1}',
    '{"symbol":"A","date":"2/30/2020","close":1}',
    '{"symbol":"A","date":"1/2/2020","close":"1,000"}',
    '{"symbol":"A","date":"1/2/2020","close":true}',
    '{"symbol":"A","date":"1/2/2020","close":1e12}',
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    lookup = [
        ("RUM", 40),
        ("GIN", 44),
        ("DARK RUM", 45),
        ("RUM", 38),
        ("MIXES, ASSORTED", 9),
        ("Port ", 20),
    ]
    lookup += [("NEVER SOLD", 5), ("GIN", 44), ("DARK RUM ", 50)]
    tables = {
        "liquor_lines": _generate_sales(rng, 2500),
        "strength_lookup": [
            {"line_no": 3 * i, "category_name": name, "abv_pct": abv}
            for i, (name, abv) in enumerate(lookup)
        ],
        "sales_csv_lines": make_line_rows(
            {
                name: _generate_csv_lines(rng, 250)
                for name in ("b.csv", "a.csv", "É.csv")
            }
        ),
        "wrapped_csv_lines": _generate_multiline_csv_rows(rng),
        "sales_archives": _generate_sales_archives(rng),
        "crime_csv_lines": make_line_rows(
            {
                f"{year}.csv": _generate_crime_lines(rng, year)
                for year in range(2018, 2023)
            }
        ),
        "crime_sheet_rows": _generate_sheet_rows(rng),
        "crime_downloads": _generate_crime_downloads(rng),
        "quote_json_lines": _quotes(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(rng, default, edge_cases, probability=0.12):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_sales(rng, count):
    rows = []
    for _ in range(count):
        day = datetime.date(2019, 1, 1) + datetime.timedelta(
            rng.randrange(0, 4 * 365, 9)
        )
        city = rng.choice(CITIES[:1] * 3 + CITIES)
        store = rng.randrange(30)
        bottles = rng.choice([1, 2, 2, 6, 90, -1])
        row = make_sale(
            invoice=f"I{rng.randrange(count)}",
            date=_maybe_edge_case(
                rng,
                rng.choice([f"{day}", f"{day}T00:00:00.000", f"{day:%m/%d/%Y}"]),
                EDGE_CASE_DATES,
            ),
            city=_maybe_edge_case(
                rng, rng.choice([city.upper(), city.upper(), city]), EDGE_CASE_CITIES
            ),
            category=_maybe_edge_case(
                rng, rng.choice(CATEGORIES[: 2 + store % 4]), EDGE_CASE_CATEGORIES
            ),
            dollars=_maybe_edge_case(rng, f"${bottles * 12.5:.2f}", EDGE_CASE_NUMBERS),
            liters=_maybe_edge_case(rng, f"{bottles * 0.75:.2f}", EDGE_CASE_NUMBERS),
            store_number=_maybe_edge_case(
                rng, store + 30 * CITIES.index(city), [None, -1], 0.03
            ),
            store_name=_maybe_edge_case(
                rng,
                f"Shop {store}",
                [None, "", f'"Al\'s", {store}\\', f"shop {store + 1} "],
                0.05,
            ),
            address=_maybe_edge_case(
                rng, f"{store} Main St", [None, " ", f"{store + 2} MAIN ST"], 0.03
            ),
            zip_code=_maybe_edge_case(rng, str(CITIES.index(city)), [None, ""]),
            county=_maybe_edge_case(rng, city[0], [None, "", "x "]),
            item_number=_maybe_edge_case(rng, rng.randrange(40), [None]),
            item_description=_maybe_edge_case(
                rng,
                f"Old {rng.choice(CATEGORIES)} {day.year}",
                [None, "", "?", "é " * 900],
            ),
            bottles_sold=_maybe_edge_case(rng, bottles, [None, 0, 2**31 - 1]),
            bottle_volume_ml=_maybe_edge_case(rng, 750, [None, 755, 2**31 - 1]),
            state_bottle_retail=_maybe_edge_case(rng, "12.50", EDGE_CASE_NUMBERS),
            loaded_at=datetime.datetime(
                day.year + rng.choice([0, 0, 0, 1]), rng.choice([1, 7]), 1
            ),
        )
        rows += [row] * _maybe_edge_case(rng, 1, [2, 3])
    rows.append(make_sale("NEW", "2022-05-05", item_description="New Dark Rum"))
    return rows + [make_sale("COPIED", "2021-05-05", "COPYTOWN")] * (count // 3)


def _generate_csv_lines(rng, count):
    lines = [SALES_HEADER]
    for row in _generate_sales(rng, count):
        line = csv_line(row, quote_all=rng.random() < 0.3)
        truncated = line[: rng.randrange(len(line))]
        malformed_lines = [
            "",
            SALES_HEADER,
            truncated,
            line + ",x",
            line + '"',
            f' "{line}',
            line.rpartition(",")[0],
        ]
        lines.append(_maybe_edge_case(rng, line, malformed_lines))
    return lines


def _generate_multiline_csv_rows(rng):
    def split_record(record):
        offsets = sorted(
            rng.randrange(record.rindex(","))
            for _ in range(rng.choice([0, 0, 1, 2, 7]))
        )
        return [
            record[start:end] for start, end in zip([0, *offsets], [*offsets, None])
        ]

    def generate_file(*malformed_lines):
        records = [split_record(csv_line(row)) for row in _generate_sales(rng, 24)]
        return [
            SALES_HEADER,
            *sum(records[:15], []),
            *malformed_lines,
            *sum(records[15:], []),
        ]

    valid_line = csv_line(make_sale())
    files = {
        "clean.csv": generate_file(),
        "extra_field.csv": generate_file(valid_line + ",x"),
        "break_in_last_field.csv": generate_file(valid_line + '"one', 'two"'),
        "stray_quote.csv": generate_file(valid_line.replace("Corner", '5" Corner')),
        "unfinished.csv": [*generate_file(), "I9,2020-01-02", ""],
        "only_header.csv": [SALES_HEADER],
    }
    return [row | {"line_no": row["line_no"] * 3 // 2} for row in make_line_rows(files)]


def _generate_sales_archives(rng):
    def generate_csv(newline="\n", suffix="\n"):
        return (newline.join(_generate_csv_lines(rng, 60)) + suffix).encode()

    members = [
        ("d/", b""),
        ("d/a.csv", generate_csv()),
        ("d/a.csv", generate_csv("\r\n", "\r\n")),
        ("../año.csv", generate_csv(suffix="")),
    ]
    valid_zip = make_zip(
        *members,
        ("empty.csv", b""),
        ("NOTES.CSV", generate_csv()),
        ("inner.zip", make_zip(("b.csv", generate_csv()))),
    )
    uncompressed_zip = make_zip(
        ("a.csv", generate_csv()),
        ("notes.txt", b"checked"),
        compression=zipfile.ZIP_STORED,
    )
    files = {
        "whole.zip": valid_zip,
        "whole (1).zip": valid_zip,
        "cut.zip": valid_zip[:-30],
        "bad_checksum.zip": uncompressed_zip.replace(b"checked", b"changed"),
        "nothing.zip": b"",
        "no_members.zip": make_zip(),
        "plain.csv": generate_csv(suffix="\n\n"),
        "plain.ZIP": generate_csv(),
        "empty.csv": b"",
    }
    return [{"path": path, "content": content} for path, content in files.items()]


def _generate_city_rows(rng):
    rows = []
    for city in CITIES + rng.sample(CITIES, 2) + ["Copytown"]:
        offences = [rng.randrange(4) for _ in range(8)]
        counts = [
            rng.choice([100, 200, 450, 3000]),
            sum(offences[:4]),
            *offences[:4],
            sum(offences[4:7]),
            *offences[4:7],
            0,
        ]
        numbers = [
            _maybe_edge_case(
                rng, f"{count}.0", ["", "0", "-5", "2.9", "x", "3e9", " 7 "], 0.05
            )
            for count in counts
        ]
        name = _maybe_edge_case(
            rng, city, [f"{city}3", f"{city} ", f"{city}, North", "", "City"]
        )
        rows.append(
            _maybe_edge_case(
                rng,
                [name, *numbers],
                [[name, *numbers[:4]], [name, *numbers, "9"], [name], []],
            )
        )
    return rows


def _generate_crime_lines(rng, year):
    return [
        "",
        "Town returns",
        *(",".join([str(year), *row]) for row in _generate_city_rows(rng)),
    ]


def _generate_sheet(rng, year):
    if year < 2020:
        return [
            ["Town returns"],
            ["City", "Population"],
            *_generate_city_rows(rng),
            [None, "4"],
            ["1 A footnote."],
        ]
    rows = [[None, "Before any label", "5"], ["State", "City", "Population"]]
    for state in ("Otherland", "VELDORA", "veldora ", " ", "Veldora", "VELDORA2"):
        for i, row in enumerate(_generate_city_rows(rng)):
            rows.append([rng.choice([None, ""]) if i else state, *row])
    return rows


def _generate_sheet_rows(rng):
    editions = [
        (2018, 1),
        (2019, 1),
        (2019, 2),
        (2020, 1),
        (2020, 1),
        (2021, 1),
        (2021, 3),
    ]
    sheets = [
        (year, edition, _generate_sheet(rng, year)) for year, edition in editions
    ] + [(2018, 2, [["Withdrawn"]])]
    return [
        {
            "path": f"{i}.xlsx",
            "row_no": 2 * row_no,
            "report_year": year,
            "edition": edition,
            "cells": cells,
        }
        for i, (year, edition, rows) in enumerate(sheets)
        for row_no, cells in enumerate(rows)
    ]


def _generate_crime_downloads(rng):
    def generate_workbook(year):
        return make_workbook(_generate_sheet(rng, year))

    name = "city_offenses_2021.xlsx"
    files = [
        (2019, "2019.xlsx", generate_workbook(2019)),
        (2019, "2019_cut.xlsx", generate_workbook(2019)[:200]),
        (2018, "no_workbook.xlsx", make_zip(("readme.txt", "nothing here"))),
        (
            2020,
            "2020.zip",
            make_zip(("city_offenses_2020.xlsx", generate_workbook(2020))),
        ),
        (
            2021,
            "2021.zip",
            make_zip(
                (f"old/{name}", generate_workbook(2021)),
                (name, generate_workbook(2021)),
                (name, generate_workbook(2021)),
            ),
        ),
        (2021, "other_case.zip", make_zip((name.upper(), generate_workbook(2021)))),
        (2021, "inner_cut.zip", make_zip((name, generate_workbook(2021)[:200]))),
        (2022, "cut.zip", b"PK\x03\x04"),
    ]
    return [
        {"path": path, "report_year": year, "content": content}
        for year, path, content in files
    ]


def _quotes(rng):
    lines = list(EDGE_CASE_QUOTES)
    days = [
        datetime.date(2021, 9, 1) + datetime.timedelta(offset)
        for offset in range(0, 240, 2)
    ]
    for symbol, quotes_per_day in {
        "BUSY": 6,
        "A": 1,
        "a": 1,
        'x:y\t"z"': 1,
        "": 1,
        "GONE": 1,
        "RISES": 1,
    }.items():
        for i, day in enumerate(days):
            for _ in range(_maybe_edge_case(rng, quotes_per_day, [0, 2])):
                close = {"GONE": max(0, 60 - i), "RISES": i + 1}.get(
                    symbol, rng.choice([100, 97, 95, 90, 89.9])
                )
                lines.append(
                    make_quote_line(symbol, day, rng.choice([close, f"${close}"]))
                )
    lines += [make_quote_line("BUSY", days[50], 95)] * 300 + [
        make_quote_line("SHORT", day, 5) for day in days[:24]
    ]
    lines += [make_quote_line("A", days[70], -4)]
    rng.shuffle(lines)
    files = {f"{part}.jsonl": lines[part::3] for part in range(3)}
    return [
        row | {"loaded_at": datetime.datetime(2022, 6, 1)}
        for row in make_line_rows(files)
    ]
