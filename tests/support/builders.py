"""Builders for synthetic sales, quotes, archives and workbooks."""

import datetime
import io
import json
import warnings
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caskwork.schemas import LINES_SCHEMA, SALES_FIELDS, TABLE_SCHEMAS

SALES_HEADER = ",".join(SALES_FIELDS)
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_sale(
    invoice="I1",
    date="2020-01-02",
    city="ASHBY",
    category="RUM",
    dollars="30.00",
    liters="1.5",
    **overrides,
):
    """Build a portal sales row; ``overrides`` sets any other column."""
    base_row = {
        "invoice_item_number": invoice,
        "sale_date": date,
        "store_number": 1,
        "store_name": "Corner Shop",
        "city": city,
        "category_name": category,
        "sale_dollars": dollars,
        "volume_sold_liters": liters,
        "loaded_at": datetime.datetime(2020, 2, 1),
    }
    return dict.fromkeys(SALES_FIELDS) | base_row | overrides


def csv_line(row, quote_all=False):
    """Serialize a portal sales row as a CSV line."""
    fields = ["" if row[name] is None else str(row[name]) for name in SALES_FIELDS]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if quote_all or set(f) & set(',"') else f
        for f in fields
    )


def make_quote_line(symbol, day, close):
    return json.dumps(
        {"symbol": symbol, "date": f"{day.month}/{day.day}/{day.year}", "close": close}
    )


def make_line_rows(lines_by_path):
    """Build the rows of a lines table from a mapping of file paths to lines."""
    return [
        {"path": path, "line_no": line_no, "line": line}
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines)
    ]


def make_lines_df(spark, lines_by_path):
    return spark.createDataFrame(
        make_arrow_table(LINES_SCHEMA, make_line_rows(lines_by_path))
    )


def make_table_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(TABLE_SCHEMAS[table_name], rows))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples without starting Python workers."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(column_names, row)) for row in rows])
    )


def make_lookup_df(spark, *entries):
    return make_df(
        spark,
        [(line_no, *entry) for line_no, entry in enumerate(entries)],
        TABLE_SCHEMAS["strength_lookup"],
    )


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def write_table(path, table_name, rows):
    """Write rows to Parquet with timezone-naive timestamps, matching the data directory format."""
    pq.write_table(
        make_arrow_table(
            TABLE_SCHEMAS[table_name].replace("timestamp", "timestamp_ntz"), rows
        ),
        path,
    )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook_from_xml(sheet_data, shared_strings=""):
    """Build a workbook whose first sheet holds the given XML but is stored as sheet2.xml, after a dummy sheet."""
    rels = [
        ("rId1", "worksheet", "worksheets/sheet1.xml"),
        ("rId2", "worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    rels.append(("rId3", "sharedStrings", "sharedStrings.xml"))
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    sheets_xml = '<sheet name="Returns" sheetId="2" r:id="rId2"/><sheet name="Draft" sheetId="1" r:id="rId1"/>'
    sheet_template = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    return make_zip(
        ("xl/workbook.xml", workbook_xml),
        ("xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"),
        (
            "xl/worksheets/sheet1.xml",
            sheet_template.format('<row r="1"><c r="A1"><v>999</v></c></row>'),
        ),
        ("xl/worksheets/sheet2.xml", sheet_template.format(sheet_data)),
        (
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        ),
    )


def make_workbook(rows):
    """Build a workbook from rows of strings and numbers, omitting cells that are None."""

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_no, values):
        cells = "".join(
            render_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_no}">{cells}</row>'

    return make_workbook_from_xml(
        "".join(render_row(row_no, values) for row_no, values in enumerate(rows, 1))
    )
