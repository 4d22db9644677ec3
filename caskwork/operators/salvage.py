"""Reassembly of multiline CSV records with recovery after malformed records.

The comma count resets after every record, valid or not, so running totals cannot locate record boundaries.
The parser state at the start of a block is still small: whether a quote is open, and the comma count of the
incomplete record. Each block is first summarized for every possible entry state, the summaries are chained
to resolve the actual states, and the text is then split into independent chunks as in
``caskwork.operators.records``. A state is encoded as ``2 * commas + quote_open``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.ordered import BLOCK_COLUMN
from caskwork.operators.parsing import split_csv
from caskwork.operators.records import (
    CHUNK_COLUMN,
    count_quotes_and_separators,
    assign_chunks,
    repair_records,
    separators_per_record,
)
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import materialize

register_pickle_by_value(__name__)


def salvage_records(
    lines: DataFrame,
    n_columns: int,
    header: bool = True,
    start_pattern: str | None = None,
) -> DataFrame:
    """Group each file's lines into records, assigning every line to exactly one record.

    A record ends at the first line end where no quote is open and it has at least ``n_columns - 1`` unquoted
    commas. It is truncated by end of file or by a line that matches ``start_pattern``. Returns ``path``,
    ``first_line_no``, ``line_count``, ``record`` and ``valid`` (not truncated and no extra commas).
    """
    n_separators = separators_per_record(n_columns)
    is_restart = col("line").rlike(start_pattern) if start_pattern else lit(False)
    line_stats = count_quotes_and_separators(lines, header).withColumn(
        "restarts", is_restart
    )
    block_ends = (
        line_stats.drop("line")
        .groupBy("path", BLOCK_COLUMN)
        .applyInArrow(
            lambda block: _summarize_block(block, n_separators),
            f"path string, {BLOCK_COLUMN} bigint, exit_states array<int>, last_ends array<bigint>",
        )
        .repartition("path")
        .sortWithinPartitions("path", BLOCK_COLUMN)
        .mapInArrow(
            _resolve_block_states,
            f"path string, {BLOCK_COLUMN} bigint, last_end bigint",
        )
    )
    chunked = assign_chunks(
        line_stats, block_ends.withColumn(CHUNK_COLUMN, col(BLOCK_COLUMN))
    )
    return chunked.groupBy("path", CHUNK_COLUMN).applyInArrow(
        lambda chunk: _reassemble_records(chunk, n_separators),
        "path string, first_line_no bigint, line_count bigint, record string, valid boolean",
    )


def recover_records(
    lines: DataFrame, n_columns: int, start_pattern: str, header: bool = True
) -> DataFrame:
    """Reassemble records, resynchronizing on ``start_pattern`` after a file's first malformed record.

    An unmatched quote inverts the quote state for the rest of the file, so comma counts cannot locate the next
    record. Parsing instead restarts at every line matching the ``start_pattern`` regex. Before the first error
    the counts are reliable, so matches inside quoted fields are ignored. Returns ``path``, ``first_line_no``,
    ``record``, ``valid`` and ``recovered`` (true for valid records after an error).
    """
    repaired = materialize(repair_records(lines, n_columns, header), "repaired-records")
    # Text with an inverted quote state can have the right comma count by chance, so validate the quoting too.
    malformed = split_csv(repaired, {}, "record").filter(
        "NOT valid OR field_count IS NULL"
    )
    errors = materialize(
        malformed.groupBy("path").agg(F.min("first_line_no").alias("fault")),
        "first-faults",
    )

    valid_df = repaired.join(broadcast_if_small(errors), "path", "left").filter(
        "fault IS NULL OR first_line_no < fault"
    )
    remaining_lines = lines.join(broadcast_if_small(errors), "path").filter(
        "line_no >= fault"
    )
    salvaged_df = salvage_records(
        materialize(remaining_lines, "faulty-tails"), n_columns, False, start_pattern
    )
    columns = ["path", "first_line_no", "record", "valid"]
    return valid_df.select(*columns, lit(False).alias("recovered")).unionByName(
        salvaged_df.select(*columns, col("valid").alias("recovered"))
    )


class _LineScan(NamedTuple):
    """Parser state for consecutive lines. Offset i precedes line i; the last offset follows all lines."""

    commas: np.ndarray  # per offset: cumulative count of unquoted commas
    quote_open: np.ndarray  # per offset: whether the preceding line leaves a quote open
    breaks: np.ndarray  # offsets of candidate record boundaries
    progress: (
        np.ndarray
    )  # per break: cumulative commas, plus a full record's count for each restart so far
    following: (
        np.ndarray
    )  # per break: index of the break that ends a record starting there


def _scan(lines: pa.Table, open_at_entry: int, n_separators: int) -> _LineScan:
    quotes = lines["quotes"].to_numpy()
    restarts = lines["restarts"].to_numpy()
    quotes_before = open_at_entry + np.cumsum(quotes) - quotes
    open_before = (quotes_before - np.maximum.accumulate(quotes_before * restarts)) % 2
    commas = np.append(
        0,
        np.cumsum(
            np.where(
                open_before, lines["commas_from_inside"], lines["commas_from_outside"]
            )
        ),
    )
    quote_open = np.append(open_at_entry, (open_before + quotes) % 2)
    is_forced_break = np.append(restarts, False)
    breaks = np.flatnonzero(is_forced_break | (quote_open == 0))
    progress = (commas + n_separators * np.cumsum(is_forced_break))[breaks]
    return _LineScan(
        commas,
        quote_open,
        breaks,
        progress,
        np.searchsorted(progress, progress + n_separators),
    )


def _summarize_block(block: pa.Table, n_separators: int) -> pa.Table:
    """Compute a block's exit state and the line of its last record boundary for every possible entry state."""
    block = block.sort_by("line_no")
    line_nos = block["line_no"].to_numpy()
    entry_commas = np.arange(n_separators + 1)
    exit_states = np.empty((n_separators + 1, 2), np.int32)
    last_offsets = np.full((n_separators + 1, 2), -1)
    for open_at_entry in (0, 1):
        scan = _scan(block, open_at_entry, n_separators)
        n_breaks = len(scan.breaks)
        # Pointer jumping finds the last record boundary in every chain in a logarithmic number of steps.
        last_break = np.where(
            scan.following < n_breaks, scan.following, np.arange(n_breaks)
        )
        for _ in range(n_breaks.bit_length()):
            last_break = last_break[last_break]
        first_break = np.searchsorted(scan.progress, n_separators - entry_commas)
        has_end = first_break < n_breaks
        last_offset = last_offsets[:, open_at_entry]
        last_offset[has_end] = scan.breaks[last_break[first_break[has_end]]]
        exit_commas = scan.commas[-1] + np.where(
            has_end, -scan.commas[last_offset], entry_commas
        )
        exit_states[:, open_at_entry] = (
            2 * np.minimum(exit_commas, n_separators) + scan.quote_open[-1]
        )
    line_before_offset = np.append(line_nos[0] - 1, line_nos)
    last_ends = pa.array(
        line_before_offset[last_offsets.ravel()], mask=last_offsets.ravel() < 0
    )
    return pa.table(
        {
            "path": block["path"][:1],
            BLOCK_COLUMN: block[BLOCK_COLUMN][:1],
            "exit_states": [exit_states.ravel()],
            "last_ends": pa.ListArray.from_arrays([0, len(last_ends)], last_ends),
        }
    )


def _resolve_block_states(
    summaries: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate parser state through each file's block summaries in order to find each block's last boundary."""
    current_path, state = None, 0
    for batch in summaries:
        last_ends = []
        for path, exit_states, ends in zip(
            batch["path"].to_pylist(), batch["exit_states"], batch["last_ends"]
        ):
            if path != current_path:
                current_path, state = path, 0
            last_ends.append(ends[state].as_py())
            state = exit_states[state].as_py()
        yield batch.select(["path", BLOCK_COLUMN]).append_column(
            "last_end", pa.array(last_ends, pa.int64())
        )


def _reassemble_records(chunk: pa.Table, n_separators: int) -> pa.Table:
    """Reassemble records from a chunk of lines that starts at a record boundary."""
    chunk = chunk.sort_by("line_no")
    scan = _scan(chunk, 0, n_separators)
    break_indices = [0]
    next_break = scan.following.tolist()
    while next_break[break_indices[-1]] < len(next_break):
        break_indices.append(next_break[break_indices[-1]])
    offsets = np.unique(np.append(scan.breaks[break_indices], len(chunk)))
    record_lines = pa.ListArray.from_arrays(
        offsets.astype(np.int32), chunk["line"].combine_chunks()
    )
    return pa.table(
        {
            "path": chunk["path"].take(offsets[:-1]),
            "first_line_no": chunk["line_no"].take(offsets[:-1]),
            "line_count": np.diff(offsets),
            "record": pc.binary_join(
                record_lines, pa.scalar("", record_lines.type.value_type)
            ),
            "valid": (np.diff(scan.commas[offsets]) == n_separators)
            & (scan.quote_open[offsets[1:]] == 0),
        }
    )
