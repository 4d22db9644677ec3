"""Sequential reference implementations of the parsers and algorithms, written for clarity rather than speed."""

import csv
import datetime
import decimal
import io
import json
import re
import zipfile
from xml.dom import minidom


def parse_decimal(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    value = decimal.Context(prec=100, traps=[]).create_decimal(text.strip())
    return value if value.copy_abs() < 10**12 else None


def parse_rounded_decimal(text, scale):
    value = parse_decimal(text)
    return (
        None
        if value is None
        else value.quantize(decimal.Decimal(10) ** -scale, decimal.ROUND_HALF_UP)
    )


def liters(text):
    return parse_rounded_decimal(text, 3)


def dollars(text):
    return parse_rounded_decimal(text and text.replace("$", ""), 2)


def parse_int(text):
    value = parse_decimal(text)
    return int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None


def parse_sale_time(text):
    date_formats = {
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}": "%Y-%m-%dT%H:%M:%S.%f",
    }
    for pattern, date_format in date_formats.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


def csv_fields(line):
    """Parse a CSV line into fields, or return None if it is malformed."""
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    return (
        (next(csv.reader([line])) or [""])
        if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
        else None
    )


def parse_quote(line):
    """Parse a JSON quote line into (status, quote), where quote is (symbol, date, close) or None if invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "bad_json", None
    symbol, date, close = (fields.get(name) for name in ("symbol", "date", "close"))
    if not isinstance(symbol, str) or date is None or close is None:
        return "missing_field", None
    if "/" not in str(date) or not parse_sale_time(str(date)):
        return "bad_date", None
    value = parse_decimal(str(close).replace("$", ""))
    return (
        ("bad_close", None)
        if value is None
        else ("ok", (symbol, parse_sale_time(date).date(), float(value)))
    )


def assemble_records(lines, expected_delimiters, wait_for_closing_quote):
    """Group one file's (line_no, line) pairs into records and yield (record_lines, is_valid) for each."""
    pending, in_quotes, delimiter_count = [], False, 0
    for line_no, line in sorted(lines):
        pending.append((line_no, line))
        for character in line:
            in_quotes ^= character == '"'
            delimiter_count += character == "," and not in_quotes
        if delimiter_count >= expected_delimiters and not (
            in_quotes and wait_for_closing_quote
        ):
            yield pending, delimiter_count == expected_delimiters and not in_quotes
            pending, in_quotes, delimiter_count = [], False, 0
    if pending:
        yield pending, False


def group_lines_by_file(rows, header=True):
    lines_by_path = {}
    for row in rows:
        if row["line_no"] or not header:
            lines_by_path.setdefault(row["path"], []).append(
                (row["line_no"], row["line"])
            )
    return lines_by_path


def repaired(rows, expected_delimiters=23, header=True):
    for path, lines in group_lines_by_file(rows, header).items():
        all_valid = True
        for record_no, (record_lines, is_valid) in enumerate(
            assemble_records(lines, expected_delimiters, False)
        ):
            all_valid &= is_valid
            if all_valid:
                yield path, record_lines[0][0], record_no, "".join(
                    line for _, line in record_lines
                ), True
            else:
                yield from (
                    (path, line_no, None, line, False) for line_no, line in record_lines
                )


def salvaged(rows, expected_delimiters=23, header=True):
    for path, lines in group_lines_by_file(rows, header).items():
        for record_lines, is_valid in assemble_records(
            lines, expected_delimiters, True
        ):
            yield path, record_lines[0][0], len(record_lines), "".join(
                line for _, line in record_lines
            ), is_valid


def read_zip_members(content):
    """Return a ZIP archive's members as (name, bytes) pairs, or None if it is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (member.filename, archive.read(member)) for member in archive.infolist()
        ]
    except zipfile.BadZipFile:
        return None


def sales_files(download):
    """Return a download's CSV files as (member, lines) pairs, or None if the archive is corrupt."""
    files = [(None, download["content"])]
    if download["path"].endswith(".zip"):
        if (members := read_zip_members(download["content"])) is None:
            return None
        files = [(name, content) for name, content in members if name.endswith(".csv")]
    return [
        (name, [line.decode() for line in content.splitlines()])
        for name, content in files
    ]


def read_sheet_rows(download):
    """Yield (row_no, cells) from a crime download's first sheet, or nothing if it has no readable workbook."""
    content = download["content"]
    if download["report_year"] >= 2020:
        workbook_name = f"city_offenses_{download['report_year']}.xlsx"
        content = next(
            (
                body
                for name, body in read_zip_members(content) or []
                if name == workbook_name
            ),
            b"",
        )
    parts = dict(read_zip_members(content) or [])
    if "xl/workbook.xml" not in parts:
        return

    def find_elements(part, tag):
        return minidom.parseString(parts[part]).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    (target,) = (
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    for row in find_elements("xl/" + target.removeprefix("/xl/"), "row"):
        cells = [""] * 26
        for cell in row.getElementsByTagName("c"):
            raw_value = get_text(cell, "v") or get_text(cell, "t")
            column_index = ord(cell.getAttribute("r")[0]) - ord("A")
            cells[column_index] = (
                shared_strings[int(raw_value)]
                if cell.getAttribute("t") == "s"
                else raw_value
            )
        while cells and not cells[-1]:
            cells.pop()
        if cells:
            yield int(row.getAttribute("r")) - 1, cells


def edit_distance(a, b):
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
        previous_row = row
    return previous_row[-1]


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components
