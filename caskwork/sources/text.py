"""Read text files with source paths and line numbers. Large files are read in parallel splits and never shuffled."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    left,
    length,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from caskwork.operators.ordered import GAPLESS_METADATA, cumulative_window
from caskwork.operators.sizing import MIN_SPLIT_BYTES, estimated_bytes
from caskwork.storage.scratch import materialize

Paths = str | Sequence[str]

SPLIT_KEYS = ["path", "split_start"]
ROWS_PER_TASK_ID = (
    2**33
)  # monotonically_increasing_id stores the per-partition row index in the lower 33 bits


def to_path_list(paths: Paths) -> list[str]:
    """Return one or more paths as a deduplicated list."""
    return [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that file paths are matched literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def read_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files and directories recursively, one row per ``line``. Supports LF and CRLF line endings."""
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return spark.read.text(
        to_path_list(paths), lineSep="\n", recursiveFileLookup=True
    ).select(line.alias("line"))


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like ``read_text`` in one pass, for jobs that need file line numbers only for rejected rows.

    Each row has the file ``path``, the split's byte offset ``split_start``, and a zero-based ``line_no`` within
    that split. A header is therefore line 0 of split 0.
    """
    return _scan_splits(spark, paths)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like ``read_text``, adding the file ``path`` and a zero-based ``line_no`` within the file.

    Files with multiple splits need an extra pass to count the lines in each split.
    """
    lines_df = scan_lines(spark, paths)
    return _add_split_offsets(lines_df, paths).withMetadata("line_no", GAPLESS_METADATA)


def with_file_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert materialized ``scan_lines`` rows to file-level line numbers, rescanning files only as needed."""
    # Safe to collect: bounded by the number of input files, which Spark has already listed on the driver.
    rescan_paths = [
        unquote(row.path)
        for row in lines_df.filter("split_start > 0")
        .select("path")
        .distinct()
        .collect()
    ]
    return (
        _add_split_offsets(lines_df, escape_glob_paths(rescan_paths))
        if rescan_paths
        else lines_df.drop("split_start")
    )


def _add_split_offsets(lines_df: DataFrame, paths: Paths) -> DataFrame:
    split_bytes = lines_df.schema["split_start"].metadata["split_bytes"]
    sizes_df = (
        _scan_splits(lines_df.sparkSession, paths, split_bytes)
        .groupBy(*SPLIT_KEYS)
        .count()
    )
    offset = F.sum("count").over(
        cumulative_window(["path"], ["split_start"], including_current=False)
    )
    offsets_df = materialize(
        sizes_df.select(xxhash64(*SPLIT_KEYS).alias("split"), offset.alias("earlier")),
        "splits",
    )
    # Safe to broadcast: at most two numbers per scan task, which is less than Spark's own task metadata.
    joined_df = lines_df.join(
        broadcast(offsets_df), xxhash64(*SPLIT_KEYS) == col("split"), "left"
    )
    line_no = col("line_no") + zeroifnull("earlier")
    return joined_df.withColumn("line_no", line_no).drop(
        "split_start", "split", "earlier"
    )


def _scan_splits(
    spark: SparkSession, paths: Paths, split_bytes: int | None = None
) -> DataFrame:
    """Read one split per task, so a row's index within its task equals its line number within the split.

    Given ``split_bytes`` from an earlier scan, read only files larger than that. A scan takes its split size from
    the session that created it, so a cloned session keeps the size fixed when the cluster scales up or down.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    lines_df = read_text(scan_session, paths)
    if split_bytes:
        lines_df = lines_df.filter(col("_metadata.file_size") > split_bytes)
    else:
        bytes_per_core = max(
            MIN_SPLIT_BYTES,
            estimated_bytes(lines_df) // spark.sparkContext.defaultParallelism,
        )
        split_bytes = min(
            bytes_per_core,
            scan_session._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    numbered_df = lines_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias(
            "split_start", metadata={"split_bytes": split_bytes}
        ),
        (monotonically_increasing_id() % ROWS_PER_TASK_ID).alias("line_no"),
        "line",
    )
    # Rebind to the caller's session: a union uses the session of its left side, which is empty and optimized away.
    return spark.createDataFrame([], numbered_df.schema).limit(0).union(numbered_df)
