"""Reassembly of multiline CSV records, parallelized even within a single large file.

A record boundary depends on all preceding text, but only through two values: whether a quote is open, and
the number of unquoted commas so far. This allows a two-pass algorithm. The first pass shuffles only a few
counts per line to find the last record boundary in each block of lines. The second shuffles the text once
into *chunks* split at those boundaries; each holds complete records and is reassembled independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from caskwork.functions.text import count_occurrences
from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.ordered import BLOCK_COLUMN, cumulative_window, with_block_id
from caskwork.operators.parsing import skip_header
from caskwork.storage.scratch import materialize

CHUNK_COLUMN = "_chunk"


def repair_records(lines: DataFrame, n_columns: int, header: bool = True) -> DataFrame:
    """Reassemble each file's records up to the first malformed one; return the remaining lines individually.

    Lines are concatenated without a separator until they contain ``n_columns - 1`` unquoted commas. A record
    is malformed if it then has extra commas or an unclosed quote, or if it never reaches that count. Record
    boundaries after it are unreliable. Returns ``path``, ``first_line_no``, ``record_no`` (0-based per file;
    null for the remaining lines), ``record`` and ``valid``.
    """
    n_separators = separators_per_record(n_columns)
    line_stats = count_quotes_and_separators(lines, header)
    chunked = assign_chunks(
        line_stats, _find_last_valid_record_ends(line_stats, n_separators)
    )

    chunk_window = cumulative_window(["path", CHUNK_COLUMN], ["line_no"])
    starts_in_quotes = (F.sum("quotes").over(chunk_window) - col("quotes")) % 2 == 1
    commas = when(starts_in_quotes, col("commas_from_inside")).otherwise(
        col("commas_from_outside")
    )
    records = (
        chunked.filter(isnotnull(CHUNK_COLUMN))
        .withColumn("commas", commas)
        .withColumn("commas_before", F.sum("commas").over(chunk_window) - col("commas"))
        .groupBy(
            "path",
            CHUNK_COLUMN,
            expr(f"{CHUNK_COLUMN} + commas_before div {n_separators}").alias(
                "record_no"
            ),
        )
        .agg(
            F.min("line_no").alias("first_line_no"),
            sort_array(collect_list(struct("line_no", "line"))).alias("lines"),
        )
    )
    valid_df = records.select(
        "path",
        "first_line_no",
        "record_no",
        array_join("lines.line", "").alias("record"),
    ).withColumn("valid", lit(True))
    invalid_df = chunked.filter(isnull(CHUNK_COLUMN)).select(
        "path", col("line_no").alias("first_line_no"), col("line").alias("record")
    )
    return valid_df.unionByName(
        invalid_df.withColumn("valid", lit(False)), allowMissingColumns=True
    )


def separators_per_record(n_columns: int) -> int:
    """Return the number of unquoted commas in a complete record."""
    if n_columns < 2:
        raise ValueError(
            f"counting commas needs records of at least two columns, not {n_columns}"
        )
    return n_columns - 1


def count_quotes_and_separators(lines: DataFrame, header: bool) -> DataFrame:
    """Add each line's block ID, quote count, and unquoted comma counts for both initial quote states."""
    commas_from_outside = count_occurrences(
        regexp_replace("line", r'"[^"]*+"?', ""), ","
    )
    return (
        with_block_id(
            skip_header(lines.select("path", "line_no", "line"), header),
            ["path"],
            "line_no",
        )
        .withColumns(
            {
                "quotes": count_occurrences("line", '"'),
                "commas_from_outside": commas_from_outside,
            }
        )
        .withColumn(
            "commas_from_inside",
            count_occurrences("line", ",") - col("commas_from_outside"),
        )
    )


def assign_chunks(line_stats: DataFrame, block_ends: DataFrame) -> DataFrame:
    """Assign each line the chunk ID of the block in which its record ends, or null if there is none.

    ``block_ends`` has one row per block: ``last_end``, the line number of its last record boundary, if any,
    and a ``CHUNK_COLUMN`` ID that increases across blocks containing a boundary.
    """
    current_chunk = when(isnotnull("last_end"), col(CHUNK_COLUMN))
    next_chunk = F.min(current_chunk).over(
        cumulative_window(["path"], [desc(BLOCK_COLUMN)], including_current=False)
    )
    boundaries = materialize(
        block_ends.withColumn("next_chunk", next_chunk), "record-ends"
    )
    chunk_id = when(col("line_no") <= col("last_end"), col(CHUNK_COLUMN)).otherwise(
        col("next_chunk")
    )
    joined = line_stats.join(broadcast_if_small(boundaries), ["path", BLOCK_COLUMN])
    return joined.withColumn(CHUNK_COLUMN, chunk_id).drop(
        BLOCK_COLUMN, "last_end", "next_chunk"
    )


def _find_last_valid_record_ends(line_stats: DataFrame, n_separators: int) -> DataFrame:
    """Find each block's last record boundary before the file's first malformed record.

    Up to that point every record has the same number of commas, so running totals locate all boundaries.
    A chunk's ID is the number of its first record.
    """
    block_keys = ["path", BLOCK_COLUMN]
    block_window = cumulative_window(block_keys, ["line_no"])
    preceding_blocks = cumulative_window(
        ["path"], [BLOCK_COLUMN], including_current=False
    )

    # A block's initial quote state is not known yet, so count commas for both states.
    quote_state_flipped = (col("quotes_so_far") - col("quotes")) % 2 == 1
    from_outside = col("commas_from_outside")
    from_inside = col("commas_from_inside")
    local_counts = line_stats.withColumn(
        "quotes_so_far", F.sum("quotes").over(block_window)
    ).withColumns(
        {
            "if_closed": when(quote_state_flipped, from_inside).otherwise(from_outside),
            "if_open": when(quote_state_flipped, from_outside).otherwise(from_inside),
        }
    )
    commas = when(col("open_at_entry") == 1, col("if_open")).otherwise(col("if_closed"))
    entry_states = (
        local_counts.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in ("quotes", "if_closed", "if_open")))
        .withColumn(
            "open_at_entry", zeroifnull(F.sum("quotes").over(preceding_blocks)) % 2
        )
        .select(
            *block_keys,
            "open_at_entry",
            zeroifnull(F.sum(commas).over(preceding_blocks)).alias("entry"),
        )
    )

    commas_before = col("entry") + F.sum(commas).over(block_window) - commas
    quote_open = (col("open_at_entry") + col("quotes_so_far")) % 2 == 1
    is_record_end = col("in_record") >= n_separators
    is_malformed = is_record_end & ((col("in_record") > n_separators) | quote_open)
    blocks = (
        local_counts.join(entry_states, block_keys)
        .withColumn("in_record", commas_before % n_separators + commas)
        .withColumn("faulty", bool_or(is_malformed).over(block_window))
        .groupBy(*block_keys, "entry")
        .agg(
            F.max(when(is_record_end & ~col("faulty"), col("line_no"))).alias(
                "last_end"
            ),
            bool_or("faulty").alias("faulty"),
        )
    )
    no_prior_errors = count_if("faulty").over(preceding_blocks) == 0
    first_record_no = expr(f"entry div {n_separators}")
    return blocks.select(
        *block_keys,
        when(no_prior_errors, col("last_end")).alias("last_end"),
        first_record_no.alias(CHUNK_COLUMN),
    )
