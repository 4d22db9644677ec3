"""Fuzzy name matching by Levenshtein distance, measured in code points."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    expr,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.sizing import estimated_bytes

PIECE_LENGTH = 12
PAGE_BYTES = 256 * 1024


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    column: str,
    max_distance: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Find all left/right name pairs at most ``max_distance`` apart that match on the ``within`` columns.

    Both inputs should be deduplicated. Candidates must share a blocking key, so even a very large ``within``
    group is spread over many join keys and never needs an all-pairs comparison. Returns distinct ``left``,
    ``right`` and ``distance``.
    """
    left_keys = _build_blocking_keys(
        left, column, max_distance, within
    ).withColumnRenamed(column, "left")
    right_keys = _build_blocking_keys(
        right, column, max_distance, within
    ).withColumnRenamed(column, "right")
    # Without the hint, Spark may broadcast the blocking keys based on the small size of the input names.
    candidates = (
        left_keys.join(right_keys.hint("merge"), ["signature", *within])
        .select("left", "right")
        .distinct()
    )
    return candidates.withColumn(
        "distance", levenshtein("left", "right", max_distance)
    ).filter("distance >= 0")


def with_closest_name(rows: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Add the ``closest_name`` in a vocabulary and its ``distance``, breaking ties by ascending name.

    ``rows`` must be deduplicated. The vocabulary has a ``name`` column and a ``key`` column to compare against.
    The distance is unbounded, so each row must be compared with every entry. Entries are packed into pages of
    bounded size, and each row keeps only its best match per page. A lookup table normally fits in one page.
    """
    num_pages = max(1, math.ceil(estimated_bytes(vocabulary) / PAGE_BYTES))
    pages = vocabulary.groupBy(pmod(F.hash("name"), lit(num_pages)).alias("_page")).agg(
        collect_set(struct("name", "key")).alias("_entries")
    )
    scored_entries = transform(
        "_entries",
        lambda entry: struct(
            levenshtein(key, entry["key"]).alias("distance"),
            entry["name"].alias("name"),
        ),
    )
    return (
        rows.withColumn("_page", explode(sequence(lit(0), lit(num_pages - 1))))
        .join(broadcast_if_small(pages), "_page", "left")
        .groupBy(*rows.columns)
        .agg(F.min(array_min(scored_entries)).alias("best"))
        .select(*rows.columns, col("best.name").alias("closest_name"), "best.distance")
    )


def _build_blocking_keys(
    names: DataFrame, column: str, edits: int, within: Sequence[str]
) -> DataFrame:
    """Build blocking keys such that any two names within edit distance ``edits`` share at least one.

    Short names use their deletion neighbourhood: all variants with up to ``edits`` characters deleted. That
    grows too fast for long names, which use substrings instead: of ``edits + 1`` disjoint segments, at least
    one is unchanged and shifted by at most ``edits``. Names near the length threshold get both kinds of key.
    Blocking keys only generate candidates; the distance is always computed on the full names.
    """
    threshold = (edits + 1) * PIECE_LENGTH
    length = F.length(column)
    # Repartition first: the row count grows a hundredfold here, which Spark cannot predict when sizing tasks.
    names = names.repartition(
        names.sparkSession.sparkContext.defaultParallelism, *within, column
    )

    # Delete from right to left so that each set of positions is generated once. Position 0 is a no-op.
    short_df = names.filter(length < threshold + edits).withColumns(
        {"signature": col(column), "at": length + 1}
    )
    for _ in range(edits):
        short_df = short_df.withColumn(
            "at", expr("explode(sequence(0, greatest(at - 1, 0)))")
        ).withColumn(
            "signature", expr("left(signature, at - 1) || substr(signature, at + 1)")
        )

    starts = [
        (i, i * PIECE_LENGTH + shift)
        for i in range(edits + 1)
        for shift in range(-edits, edits + 1)
    ]
    segments = ", ".join(
        f"'{i}:' || substr({column}, {start + 1}, {PIECE_LENGTH})"
        for i, start in starts
        if start >= 0
    )
    long_df = names.filter(length >= threshold).withColumn(
        "signature", expr(f"explode(array({segments}))")
    )
    return (
        short_df.drop("at")
        .unionByName(long_df)
        .select(*within, column, xxhash64("signature").alias("signature"))
    )
