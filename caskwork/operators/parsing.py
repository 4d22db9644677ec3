"""Splitting text lines into fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    try_element_at,
    when,
)

# Matches a comma and the following field, anchored at the end of the previous match. Group 2 is the field
# without its enclosing quotes. Nothing matches from the first partially quoted field onward.
CSV_FIELD_PATTERN = r'\G,("?+)((?<=")(?:[^"]++|"")*+|[^",]*+)\1(?![^,])'
END_OF_LINE = "\n"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters reference them.

    Predicate pushdown inlines a projected expression into each filter, which would reparse a line for every
    field tested. Spark does not push these filters below a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return (
        rows.withColumn("_values", values)
        .select("*", inline(array("_values")))
        .drop("_values")
    )


def split_csv(
    lines: DataFrame, field_indices: Mapping[str, int], column: str = "line"
) -> DataFrame:
    """Add ``field_count`` and the unquoted values of the fields at the given 0-based indices.

    A line is well-formed if each field either has no double quotes or is fully quoted, with inner quotes
    doubled. ``field_count`` is null for malformed lines, which Spark's CSV reader would parse leniently.
    Only fields at indices below ``field_count`` are meaningful; an empty field is ''.
    """
    padded_line = concat(lit(","), column, lit(f",{END_OF_LINE}"))
    parsed = evaluate_once(
        lines, _fields=regexp_extract_all(padded_line, lit(CSV_FIELD_PATTERN), 2)
    )
    fields = col("_fields")
    escaped_quote = lit('""')
    quote = lit('"')
    reached_end = try_element_at(fields, lit(-1)) == END_OF_LINE
    field_cols = {
        name: replace(get(fields, index), escaped_quote, quote)
        for name, index in field_indices.items()
    }
    field_count = when(reached_end, size(fields) - 1)
    return parsed.withColumns({"field_count": field_count, **field_cols}).drop(
        "_fields"
    )


def csv_shape_error(min_fields: int, max_fields: int | None = None) -> Column:
    """Return the error code for a line parsed by ``split_csv``, or null if the line is valid."""
    field_count = col("field_count")
    error = when(field_count.isNull(), "bad_quoting").when(
        field_count < min_fields, "too_few_fields"
    )
    return (
        error
        if max_fields is None
        else error.when(field_count > max_fields, "too_many_fields")
    )


def skip_header(lines: DataFrame, header: bool = True) -> DataFrame:
    """Drop each file's first line, regardless of its content, if ``header`` is true."""
    position_cols = [
        name for name in ("split_start", "line_no") if name in lines.columns
    ]
    return (
        lines.filter(" OR ".join(f"{name} != 0" for name in position_cols))
        if header
        else lines
    )
