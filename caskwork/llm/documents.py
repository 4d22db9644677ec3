"""Column expressions shared by all corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

# Join key linking results back to input rows: the ID (null maps to MAX_ID to sort last) and a hash of the text.
# The hash distinguishes rows that share an ID.
DOC_KEY_COLUMNS = ["doc", "digest"]


def select_keyed_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key, ``doc_id``, ``text`` (empty if null) and any extra columns."""
    return docs_df.select(
        *_doc_key_exprs(),
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols
    )


def select_distinct_texts(docs_df: DataFrame) -> DataFrame:
    """Select the document key and ``text``, deduplicated because all copies of a row would hash to one group.

    Checks for duplicate IDs first to avoid shuffling the text when there are none.
    """
    texts_df = select_keyed_texts(docs_df).drop("doc_id")
    return (
        texts_df
        if texts_df.groupBy("doc").count().filter("count > 1").isEmpty()
        else texts_df.dropDuplicates(DOC_KEY_COLUMNS)
    )


def select_keyed_rows(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(*_doc_key_exprs(), struct("*").alias("row"), *extra_cols)


def words(text: Column | str) -> Column:
    """Tokenize the text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return size(words(text)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used inside a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in ``[0, num_buckets)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def estimate_num_groups(df: DataFrame, weight: Column, weight_per_group: int) -> int:
    """Estimate how many groups (at least one) are needed for a total weight of about ``weight_per_group`` each."""
    return max(1, math.ceil((df.agg(F.sum(weight)).first()[0] or 0) / weight_per_group))


def _doc_key_exprs() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("doc"),
        xxhash64("text").alias("digest"),
    ]
