"""Parsing and validation of headerless, unquoted crime CSV: year, city, population and ten offence counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, split, struct, transform

from caskwork.functions.numbers import whole_number
from caskwork.functions.text import empty_to_null
from caskwork.operators.parsing import evaluate_once
from caskwork.schemas import CRIME_FIELDS, CRIME_NUMERIC_FIELDS

# Each reported total and the offence columns that should sum to it. Arson is excluded from both totals.
OFFENCE_TOTALS = {
    "violent": (
        "violent_crime_total",
        (
            "murder_and_nonnegligent_manslaughter",
            "rape",
            "robbery",
            "aggravated_assault",
        ),
    ),
    "property": (
        "property_crime_total",
        ("burglary", "larceny_theft", "motor_vehicle_theft"),
    ),
}


def with_crime_counts(df: DataFrame, cells: Column, first: int) -> DataFrame:
    """Add population and offence count columns parsed from a string array, starting at index ``first``."""
    numbers = transform(
        F.slice(cells, first + 1, len(CRIME_NUMERIC_FIELDS)), whole_number
    )
    columns = {name: get("_numbers", i) for i, name in enumerate(CRIME_NUMERIC_FIELDS)}
    return evaluate_once(df, _numbers=numbers).withColumns(columns).drop("_numbers")


def parse_crime_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines by splitting on every comma. Missing or malformed fields are null; extra fields are ignored."""
    fields_df = lines_df.withColumn("fields", split("line", ","))
    keys = {
        "year": whole_number(get("fields", 0)),
        "city": empty_to_null(get("fields", 1)),
    }
    parsed_df = with_crime_counts(
        evaluate_once(fields_df, **keys), col("fields"), first=2
    )
    return parsed_df.select("path", "line_no", *CRIME_FIELDS)


def find_mismatched_totals(crime_df: DataFrame) -> DataFrame:
    """Return reported totals that differ from the sum of their offence counts, a sign of shifted columns."""
    checks = [
        struct(
            lit(measure).alias("measure"),
            col(total_col).cast("bigint").alias("stated"),
            sum(col(offence_col).cast("bigint") for offence_col in offence_cols).alias(
                "expected"
            ),
        )
        for measure, (total_col, offence_cols) in OFFENCE_TOTALS.items()
    ]
    mismatched_df = crime_df.select("*", inline(array(*checks))).filter(
        "stated != expected"
    )
    return mismatched_df.select(
        "path", "line_no", "measure", "year", "city", "stated", "expected"
    )
