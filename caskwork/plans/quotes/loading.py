"""Load quotes from JSON lines such as ``{"symbol": "ABC", "date": "02/04/2021", "close": "$28.79"}``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from caskwork.functions.dates import date_to_epoch_millis, parse_us_date
from caskwork.functions.json import (
    is_single_json_object,
    parse_json_fields,
    get_string_field,
)
from caskwork.functions.numbers import parse_money
from caskwork.operators.parsing import evaluate_once
from caskwork.operators.validation import select_valid_rows

QUOTE_COLUMNS = ("symbol", "quote_day", "close")


def validate_quotes(lines: DataFrame) -> DataFrame:
    """Parse ``symbol``, ``quote_day`` and ``close`` from each line and flag invalid lines with a ``reason``.

    The ``reason`` is the first failed check, in order: 'bad_json', 'missing_field' (which includes a
    non-string symbol), 'bad_date' and 'bad_close'.
    """
    line, quote = col("line"), col("quote")
    parsed = evaluate_once(
        lines.withColumn("quote", parse_json_fields(line, ["symbol", "date", "close"])),
        is_object=is_single_json_object(line, quote),
        has_values=quote["date"].isNotNull() & quote["close"].isNotNull(),
        symbol=get_string_field(line, quote, "symbol"),
        quote_day=parse_us_date(quote["date"]),
        close=parse_money(quote["close"]),
    )
    reason = (
        when(~col("is_object"), "bad_json")
        .when(isnull("symbol") | ~col("has_values"), "missing_field")
        .when(isnull("quote_day"), "bad_date")
        .when(isnull("close"), "bad_close")
    )
    return parsed.withColumn("reason", reason).drop("quote", "is_object", "has_values")


def parse_valid_quotes(lines: DataFrame) -> DataFrame:
    """Return ``symbol``, ``quote_day`` and ``close`` for the valid lines, without deduplicating."""
    return select_valid_rows(validate_quotes(lines), QUOTE_COLUMNS)


def run_quote_load(lines: DataFrame, output_path: str) -> DataFrame:
    """Write typed quotes (``status=ok``) and rejects to Parquet in one pass, partitioned by ``status``.

    Returns each line's source location and ``status``, plus ``symbol``, ``ts_ms`` and ``close`` if valid.
    """
    is_valid = isnull("reason")
    typed_columns = {
        "symbol": col("symbol"),
        "ts_ms": date_to_epoch_millis("quote_day"),
        "close": col("close"),
    }
    loaded = validate_quotes(lines).select(
        "path",
        "line_no",
        coalesce("reason", lit("ok")).alias("status"),
        *(when(is_valid, value).alias(name) for name, value in typed_columns.items()),
        when(~is_valid, col("line")).alias("line"),
    )
    loaded.write.partitionBy("status").parquet(output_path)
    return (
        lines.sparkSession.read.schema(loaded.schema)
        .parquet(output_path)
        .select(*loaded.columns)
        .drop("line")
    )
