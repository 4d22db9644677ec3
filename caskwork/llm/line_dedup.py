"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Lines are split on line feeds and ordered by document, then by line number. Comparisons use the original input,
so a line is removed even if the earlier line it matches is also removed. Uses only built-in Spark functions;
see ``edit_join`` for near-duplicate detection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from caskwork.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    select_keyed_rows,
    select_keyed_texts,
)
from caskwork.llm.edit_join import (
    MAX_BUCKET_SIZE,
    LINE_ID_COLUMNS,
    find_near_duplicate_lines,
    with_segment_keys,
)
from caskwork.operators.joins import broadcast_if_small, join_null_safe
from caskwork.operators.parsing import evaluate_once
from caskwork.storage.scratch import discard, materialize

# Shorter lines, such as "Yes." and "No.", have a small edit distance without being similar.
MIN_NEAR_DUPLICATE_CHARS = 20


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int,
    min_chars: int = MIN_NEAR_DUPLICATE_CHARS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate lines and return each document's ``n_lines``, zero-based ``removed_lines`` and ``kept_text``.

    ``n_exact`` counts exact duplicates of an earlier line. ``n_near`` counts additional lines within
    ``max_edits`` code point edits of an earlier line, where both have at least ``min_chars`` characters. Lines
    without words are always kept; null or empty text counts as one such line. Duplicate rows are treated as
    one document and get the same result. Other rows that share an ID are ordered by text hash.
    """
    return _apply_line_removals(docs, max_edits, min_chars, max_bucket_size).select(
        col("row.doc_id").cast("bigint").alias("doc_id"),
        "n_lines",
        "n_exact",
        "n_near",
        "removed_lines",
        "kept_text",
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int = MIN_NEAR_DUPLICATE_CHARS
) -> DataFrame:
    """Replace ``text`` with the result of ``deduplicate_lines``, dropping rows that lose all their words."""
    is_unchanged = size("removed_lines") == 0
    row = when(is_unchanged, col("row")).otherwise(
        col("row").withField("text", col("kept_text"))
    )
    cleaned = _apply_line_removals(docs, max_edits, min_chars, MAX_BUCKET_SIZE)
    return cleaned.filter(is_unchanged | col("kept_text").rlike(WORD_PATTERN)).select(
        inline(array(row))
    )


def _apply_line_removals(
    docs: DataFrame, max_edits: int, min_chars: int, max_bucket_size: int
) -> DataFrame:
    removals = _find_lines_to_remove(
        docs, max_edits, max(min_chars, max_edits + 1), max_bucket_size
    )
    df = select_keyed_rows(docs).join(
        broadcast_if_small(removals), DOC_KEY_COLUMNS, "left"
    )
    df = evaluate_once(df, lines=split(coalesce("row.text", lit("")), "\n"))
    removed_indices = coalesce("removed", array())
    exact_count = coalesce("exact", lit(0)).cast("bigint")
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    return evaluate_once(
        df,
        n_lines=size("lines").cast("bigint"),
        n_exact=exact_count,
        n_near=size(removed_indices) - exact_count,
        removed_lines=removed_indices,
        kept_text=concat_ws(
            "\n", transform(retained_indices, lambda index: get("lines", index))
        ),
    )


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_chars: int, max_bucket_size: int
) -> DataFrame:
    """Materialize the line numbers to remove and the exact-duplicate count for each affected document."""
    lines = select_keyed_texts(docs).select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    # Most lines start with a word, and checking the first byte is cheaper than running the regex.
    lines = lines.filter((col("line") >= "!") | col("line").rlike(WORD_PATTERN)).select(
        xxhash64("line").alias("hash"),
        F.hash("line").alias("check"),
        struct(*DOC_KEY_COLUMNS, "number").alias("place"),
        "line",
    )
    distinct_lines = (
        with_segment_keys(lines, max_edits, min_chars)
        .groupBy(*LINE_ID_COLUMNS)
        .agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            any_value("keys").alias("keys"),
        )
    )
    distinct_lines = materialize(distinct_lines, "distinct-lines")

    near_duplicates = find_near_duplicate_lines(
        distinct_lines, lines, max_edits, max_bucket_size
    ).withColumn("is_near", lit(True))
    duplicates = distinct_lines.join(
        broadcast_if_small(materialize(near_duplicates, "near-lines")),
        LINE_ID_COLUMNS,
        "left",
    )
    duplicates = duplicates.filter("copies > 1 OR is_near").select(
        *LINE_ID_COLUMNS, "first", "is_near"
    )
    removed_lines = join_null_safe(
        lines.drop("line"), duplicates, LINE_ID_COLUMNS
    ).filter("place > first OR is_near")
    exact_duplicate_index = when(col("place") > col("first"), col("place.number"))
    removals = removed_lines.groupBy("place.doc", "place.digest").agg(
        array_sort(collect_set("place.number")).alias("removed"),
        size(collect_set(exact_duplicate_index)).alias("exact"),
    )
    removals = materialize(removals, "removed-lines")
    discard(distinct_lines)
    return removals
