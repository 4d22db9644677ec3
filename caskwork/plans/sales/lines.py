"""Split, cast and validate sales CSV lines. Fields are mapped by position, never by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    struct,
    to_csv,
    when,
)

from caskwork.functions.dates import parse_sale_timestamp
from caskwork.functions.numbers import parse_dollars, parse_liters
from caskwork.operators.parsing import csv_shape_error, skip_header, split_csv
from caskwork.operators.validation import REJECT_COLUMNS
from caskwork.schemas import SALES_FIELDS
from caskwork.storage.delimited import CSV_OPTIONS

FIELD_COUNT = len(SALES_FIELDS)


def split_sales_lines(
    lines: DataFrame, fields: Sequence[str] = SALES_FIELDS, header: bool = True
) -> DataFrame:
    """Split the lines after the header into the requested string fields, and add ``field_count``.

    Imported sales, which are already split and have no header, are also accepted and returned in the same form.
    """
    if "line" in lines.columns:
        return split_csv(
            skip_header(lines, header),
            {name: SALES_FIELDS.index(name) for name in fields},
        )
    # Imported sales can only be rejected for an unparseable volume, so only those rows are serialized to CSV.
    line = when(sale_measure_columns()["liters"].isNull(), as_csv_line())
    path = coalesce("path", concat(lit("invoice item "), "invoice_item_number"))
    string_columns = {name: coalesce(name, lit("")) for name in fields}
    return lines.withColumns(
        {"path": path, "line": line, "field_count": lit(FIELD_COUNT), **string_columns}
    )


def as_csv_line() -> Column:
    """Serialize a sale's 24 fields as one CSV line."""
    return to_csv(struct(*SALES_FIELDS), CSV_OPTIONS)


def parse_well_formed_sales(
    lines: DataFrame, fields: Sequence[str] = SALES_FIELDS, header: bool = True
) -> DataFrame:
    """Return ``path``, ``line_no`` and the requested fields of well-formed CSV lines with exactly 24 fields."""
    parsed = split_sales_lines(lines, fields, header)
    return parsed.filter(col("field_count") == FIELD_COUNT).select(
        "path", "line_no", *fields
    )


def sale_measure_columns() -> dict[str, Column]:
    """Return expressions that parse ``purchase_date``, ``price`` and ``liters``, yielding null if unparseable."""
    return {
        "purchase_date": parse_sale_timestamp(col("sale_date")),
        "price": parse_dollars(col("sale_dollars")),
        "liters": parse_liters(col("volume_sold_liters")),
    }


def with_typed_fields(sales: DataFrame) -> DataFrame:
    """Replace the ``sale_date``, ``sale_dollars`` and ``volume_sold_liters`` strings with parsed values."""
    text_fields = ("sale_date", "sale_dollars", "volume_sold_liters")
    return sales.withColumns(dict(zip(text_fields, sale_measure_columns().values())))


def validate_sales(lines: DataFrame) -> DataFrame:
    """Set each line's ``reason`` to its first failed validation check, or null if the line is valid."""
    fields = ["sale_date", "category_name", "sale_dollars", "volume_sold_liters"]
    measures = sale_measure_columns()
    reason = (
        csv_shape_error(FIELD_COUNT, FIELD_COUNT)
        .when(col("category_name") == "", "no_category")
        .when(col("volume_sold_liters") == "", "no_volume")
        .when(measures["liters"].isNull(), "bad_volume")
        .when(measures["purchase_date"].isNull(), "bad_date")
        .when(measures["price"].isNull(), "bad_price")
    )
    return (
        split_sales_lines(lines, fields, header=False)
        .withColumn("reason", reason)
        .select(*REJECT_COLUMNS)
    )


def run_validation(
    lines: DataFrame, output_path: str, header: bool = True
) -> DataFrame:
    """Sort lines into the folders ``outcome=good``, ``faulty`` and ``header`` of ``output``; return the faulty.

    A single write sends every line to exactly one of them, so together they are the input.
    """
    is_header = lit(header) & (col("line_no") == 0)
    outcome = (
        when(is_header, "header").when(isnull("reason"), "good").otherwise("faulty")
    )
    validated = validate_sales(lines).withColumns(
        {"outcome": outcome, "reason": when(~is_header, col("reason"))}
    )
    validated.write.partitionBy("outcome").parquet(output_path)
    written = lines.sparkSession.read.schema(validated.schema).parquet(output_path)
    return written.filter("outcome = 'faulty'").drop("outcome")
