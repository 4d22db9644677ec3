"""Read the first sheet of ``.xlsx`` workbooks as rows of text cells, in parallel across workbooks."""

import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame

from caskwork.session import register_pickle_by_value
from caskwork.sources.archives import decode_downloads, find_member, open_archive

register_pickle_by_value(__name__)

MAX_COLUMNS = 16_384
# XLSX escapes control characters as _xHHHH_ (e.g. _x000D_), as well as the underscore of text resembling an escape.
ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")


def first_sheet_rows(downloads_df: DataFrame, member: Column) -> DataFrame:
    """Read each workbook's first sheet, from the first archive entry named ``member`` or, if null, the download itself.

    Each non-empty sheet row yields ``status`` 'found', a zero-based ``row_no``, and ``cells`` from column A to
    the last non-empty cell, with '' for blanks. Numbers are returned as stored, without formatting. A download
    without a readable workbook yields a single row with ``status`` 'missing' or 'damaged'.
    """
    ddl = "status string, row_no bigint, cells array<string>"
    return decode_downloads(
        downloads_df.withColumn("member", member), _decode_workbook, ddl
    ).drop("member")


def _decode_workbook(download: dict) -> list[dict]:
    if download["member"] is not None:
        download = find_member(download, download["member"])
        if download["status"] != "found":
            return [download]
    with open_archive(download) as workbook:
        if workbook is None:
            return [{"status": "damaged"}]
        try:
            # Buffer the rows so a late parse error discards them all. XLSX caps a sheet at 1,048,576 rows.
            return [
                {"status": "found", "row_no": row_no, "cells": cells}
                for row_no, cells in _iter_rows(workbook)
            ]
        except (ElementTree.ParseError, LookupError, ValueError):
            return [{"status": "damaged"}]


def _iter_rows(workbook: zipfile.ZipFile) -> Iterator[tuple[int, list[str]]]:
    part_paths, shared_strings = {}, []
    for relationship in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_path
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _rich_text(item) for item in _iter_elements(workbook, part_path, "si")
            ]
    sheets = [
        _get_local_attributes(sheet)
        for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet")
    ]

    row_number = 0
    for row in _iter_elements(workbook, part_paths[sheets[0]["id"]], "row"):
        row_number = int(row.get("r", row_number + 1))
        cell_values, column = {}, -1
        for cell in row:
            column = (
                _column_index(cell.attrib["r"]) if "r" in cell.attrib else column + 1
            )
            if text := _cell_text(cell, shared_strings):
                cell_values[column] = text
        if cell_values:
            yield row_number - 1, [
                cell_values.get(column, "") for column in range(max(cell_values) + 1)
            ]


def _iter_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag from an XML part, ignoring namespaces."""
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    for child in cell:
        if _strip_namespace(child.tag) == "is":
            return _rich_text(child)
        if _strip_namespace(child.tag) == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return ""


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate rich text runs into plain text, excluding phonetic hints."""
    runs = (child for child in item if _strip_namespace(child.tag) in ("t", "r"))
    text = "".join(
        node.text or ""
        for run in runs
        for node in run.iter()
        if _strip_namespace(node.tag) == "t"
    )
    return ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        column_number = 26 * column_number + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= MAX_COLUMNS:
        raise ValueError(f"not a cell name: {cell_ref}")
    return column_number - 1


def _get_local_attributes(element: ElementTree.Element) -> dict[str, str]:
    return {_strip_namespace(name): value for name, value in element.attrib.items()}


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
