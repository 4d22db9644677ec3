"""Error handling for invalid input lines.

These functions take *validated* lines: ``path``, ``line_no``, ``line``, any parsed columns, and a
``reason`` that is null for valid lines. Lines from ``scan_lines`` also include ``split_start``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from caskwork.sources.text import with_file_line_numbers
from caskwork.storage.scratch import materialize

ERROR_MODES = ("fail", "drop")
REJECT_COLUMNS = ("path", "line_no", "line", "reason")


def select_valid_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns from the valid rows."""
    return df.filter(isnull("reason")).select(*columns)


def split_valid_and_rejected(
    df: DataFrame, columns: Sequence[str], counted: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and each rejected line's location, text and reason, scanning the input once.

    Only the requested columns are staged, and raw text is kept only for rejected lines. If ``counted``,
    duplicate valid rows are staged and returned as a single row with a ``count``.
    """
    split_cols = [name for name in df.columns if name == "split_start"]
    reject = when(isnotnull("reason"), struct(*REJECT_COLUMNS, *split_cols))
    projected_df = df.select(*columns, reject.alias("reject"))
    staged_df = materialize(
        (
            projected_df.groupBy(*projected_df.columns).count()
            if counted
            else projected_df
        ),
        "checked-lines",
    )
    valid_df = staged_df.filter("reject IS NULL").drop("reject")
    rejected_df = staged_df.filter("reject IS NOT NULL").select("reject.*")
    if split_cols:
        rejected_df = with_file_line_numbers(
            rejected_df.withMetadata("split_start", df.schema["split_start"].metadata)
        )
    return valid_df, rejected_df


def fail_on_reject(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, failing at execution time with the location of any invalid line."""
    split_start = col("split_start") if "split_start" in df.columns else lit(0)
    offset_label = when(
        split_start > 0,
        format_string("the lines that begin after byte %d", split_start),
    )
    location = concat_ws(
        " of ",
        concat(lit("line "), col("line_no").cast("string")),
        offset_label,
        "path",
    )
    error = raise_error(format_string("%s at %s", "reason", location))
    row = when(isnull("reason"), struct(*columns)).otherwise(error)
    # Wrap the check in a generator so it runs before any downstream filter can discard the line.
    return df.select(inline(array(row)))


def apply_error_policy(
    df: DataFrame,
    columns: Sequence[str],
    on_error: str,
    rejects_path: str,
    counted: bool = False,
) -> DataFrame:
    """Return the valid rows. Invalid rows fail the job (``"fail"``) or go to a new ``rejects_path`` (``"drop"``)."""
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, not {on_error!r}")
    if on_error == "fail":
        valid_df = fail_on_reject(df, columns)
        return valid_df.groupBy(*columns).count() if counted else valid_df
    valid_df, rejected_df = split_valid_and_rejected(df, columns, counted)
    rejected_df.write.parquet(rejects_path)
    return valid_df


def get_rejects_path(output_path: str) -> str:
    """Return the rejects directory for a job that writes to ``output_path``."""
    return f"{output_path.rstrip('/')}.rejects"
