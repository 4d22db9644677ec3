"""Find lines within a given edit distance of an earlier line, using only built-in Spark functions.

Implements the partition-based similarity join of Li et al. (2011). Each line is split into ``max_edits + 1``
segments, so any near duplicate contains one of them unchanged at a nearby position. Segments are indexed by
line length and segment number, and each line probes the index with the few substrings that could match. Only
hashes are shuffled; text is fetched just for the candidates, which are verified by edit distance.

A probe returns one row per bucket (``cell``), regardless of bucket size. ``_find_trie_candidates`` splits
oversized buckets into small groups, then ``_find_duplicates_in_buckets`` checks all small groups. Both are exact.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_max,
    array_remove,
    bool_or,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from caskwork.llm.edit_distance import (
    bigram_sketch,
    common_prefix_length,
    may_be_within_edit_distance,
    is_within_edit_distance,
)
from caskwork.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_aggregate,
    prevent_broadcast,
)
from caskwork.operators.parsing import evaluate_once
from caskwork.operators.sizing import estimated_bytes, get_shuffle_partitions
from caskwork.storage.scratch import materialize

MAX_BUCKET_SIZE = 32
HASH_TABLE_BYTES = 2**25
MAX_CHAR_BYTES = 4
PIVOT_CANDIDATES = 8
WILDCARD = "\n"  # Never occurs within a line

# A 96-bit hash identifies a line's text. Candidates are joined on ``hash`` alone because they are verified later.
LINE_ID_COLUMNS = ["hash", "check"]


def with_segment_keys(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Add ``keys``, the index buckets each ``line`` probes, or null for lines shorter than ``min_chars``.

    The first ``max_edits + 1`` keys are the line's own segments. A line only probes for lines of equal or
    shorter length. A match on segment i need only be considered with at most i edits before it and the
    remaining edits after it, which bounds how far the segment can shift.
    """
    num_segments = max_edits + 1
    length = col("length")
    content = col("content")
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(num_segments)
        for shift in sorted(range(-max_edits, num_segments), key=abs)
        for segment in range(num_segments)
        if abs(shift) <= segment and abs(shift - length_diff) <= max_edits - segment
    ]

    def char_offset(length_diff: int, boundary: int, shift: int) -> Column:
        return expr(
            f"int(bigint(length - {length_diff}) * {boundary} div {num_segments}) + {shift}"
        )

    def byte_offset(length_diff: int, boundary: int, shift: int) -> Column:
        if boundary in (0, num_segments):
            return F.length(content) if boundary else lit(0)
        after_anchor = left(
            f"around{boundary}",
            char_offset(length_diff, boundary, shift) - col(f"chars{boundary}"),
        )
        return col(f"bytes{boundary}") + octet_length(after_anchor)

    # Character indexing scans from the start of the line, so scan to each boundary once and slice by byte offset.
    df = evaluate_once(
        lines, length=F.length("line"), content=col("line").cast("binary")
    )
    for boundary in range(1, num_segments):
        anchor = greatest(char_offset(max_edits, boundary, -max_edits), lit(0))
        df = evaluate_once(
            df,
            **{
                f"chars{boundary}": anchor,
                f"bytes{boundary}": octet_length(left("line", anchor)),
            },
        )
        boundary_bytes = substr(
            content, col(f"bytes{boundary}") + 1, lit(3 * max_edits * MAX_CHAR_BYTES)
        )
        df = evaluate_once(df, **{f"around{boundary}": boundary_bytes.cast("string")})
    endpoints = {
        (length_diff, segment + side, shift)
        for length_diff, segment, shift in probes
        for side in (0, 1)
    }
    offset_columns = {
        endpoint: f"cut{i}" for i, endpoint in enumerate(sorted(endpoints))
    }
    df = evaluate_once(
        df,
        **{name: byte_offset(*endpoint) for endpoint, name in offset_columns.items()},
    )

    def bucket_key(length_diff: int, segment: int, shift: int) -> Column:
        start, end = (
            col(offset_columns[length_diff, boundary, shift])
            for boundary in (segment, segment + 1)
        )
        return xxhash64(
            length - length_diff, lit(segment), substr(content, start + 1, end - start)
        )

    keys = when(length >= min_chars, array(*(bucket_key(*probe) for probe in probes)))
    return df.select(*lines.columns, keys.alias("keys"))


def find_near_duplicate_lines(
    distinct_lines: DataFrame,
    lines: DataFrame,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the IDs of lines within ``max_edits`` of a different, earlier line.

    ``distinct_lines`` is a materialized table with the ``hash`` and ``keys`` of each distinct line. ``lines``
    has one row per occurrence, with its ID, text (``line``) and position in the corpus (``place``).
    """
    probes = distinct_lines.select(posexplode("keys").alias("number", "cell"), "hash")
    probes = probes.select(
        "cell", "hash", (col("number") <= max_edits).alias("is_member")
    )
    index = distinct_lines.select(
        explode(F.slice("keys", 1, max_edits + 1)).alias("cell"), "hash"
    )
    buckets = index.groupBy("cell").agg(
        count("*").alias("size"), F.min("hash").alias("other")
    )
    # One row per bucket avoids skew. If each partition fits in memory, use a hash join to skip the sort.
    if estimated_bytes(distinct_lines) <= HASH_TABLE_BYTES * get_shuffle_partitions(
        distinct_lines.sparkSession
    ):
        buckets = buckets.hint("shuffle_hash")
    hits = join_null_safe(probes, buckets, ["cell"]).filter("size > 1 OR hash != other")
    hits = materialize(
        hits.withColumn("is_crowded", col("size") > max_bucket_size), "cell-hits"
    )

    candidate_hashes = hits.select(
        explode(array("hash", "other")).alias("hash"), "is_crowded"
    )
    candidate_hashes = materialize(
        candidate_hashes.groupBy("hash").agg(bool_or("is_crowded").alias("is_crowded")),
        "wanted-lines",
    )
    texts = join_aggregate(lines, candidate_hashes, ["hash"]).groupBy(
        *LINE_ID_COLUMNS, "is_crowded"
    )
    texts = texts.agg(F.min("place").alias("first"), any_value("line").alias("line"))
    texts = materialize(
        texts.withColumn("sketch", bigram_sketch(col("line"))), "line-texts"
    )

    small_bucket_hits = hits.filter("NOT is_crowded")
    singleton_members = (
        small_bucket_hits.filter("size = 1")
        .select("cell", "other", lit(True))
        .distinct()
    )
    bucket_probes = (
        small_bucket_hits.select("cell", "hash", "is_member")
        .union(singleton_members)
        .withColumn("cost", lit(0))
    )
    candidate_pairs = []
    if not (large_bucket_texts := texts.filter("is_crowded")).isEmpty():
        leaves, candidate_pairs = _find_trie_candidates(
            large_bucket_texts, max_edits, max_bucket_size
        )
        bucket_probes = bucket_probes.union(
            leaves.select("node", "hash", lit(True), "cost")
        )
    return _find_duplicates_in_buckets(bucket_probes, candidate_pairs, texts, max_edits)


def _find_duplicates_in_buckets(
    probes: DataFrame,
    candidate_pairs: list[DataFrame],
    texts: DataFrame,
    max_edits: int,
) -> DataFrame:
    """Return the later line's ID for each near-duplicate pair in ``candidate_pairs`` or a probed small bucket.

    One earlier match is enough to mark a duplicate, so each probe is first compared with the bucket's earliest
    member. This resolves a cluster of near duplicates with one comparison per line. Only unresolved lines are
    compared with the other members, after a sketch filter prunes lines that merely share a substring.
    """
    probes = materialize(
        prevent_broadcast(probes).join(
            texts.select(*LINE_ID_COLUMNS, "first", "sketch"), "hash"
        ),
        "visits",
    )
    member = struct("hash", "first", "sketch", "cost")
    pair_columns = ("hash", col("member.hash").alias("other"))
    is_candidate = may_be_within_edit_distance(
        col("sketch"), col("member.sketch"), max_edits
    )
    is_candidate &= (col("hash") != col("member.hash")) & (
        col("cost") + col("member.cost") <= 2 * max_edits
    )

    earliest = (
        probes.filter("is_member")
        .groupBy("cell")
        .agg(min_by(member, "first").alias("member"))
    )
    initial_pairs = (
        join_null_safe(prevent_broadcast(probes), earliest, ["cell"])
        .filter(is_candidate)
        .select(*pair_columns)
    )
    confirmed = materialize(
        _verify_candidates(
            reduce(DataFrame.union, candidate_pairs, initial_pairs), texts, max_edits
        ),
        "settled-lines",
    )

    probes = probes.join(
        broadcast_if_small(confirmed.withColumn("is_settled", lit(True))),
        LINE_ID_COLUMNS,
        "left",
    )
    member = member.withField("is_settled", col("is_settled"))
    members = probes.filter("is_member").select("cell", member.alias("member"))
    later_is_confirmed = when(
        col("first") > col("member.first"), col("is_settled")
    ).otherwise(col("member.is_settled"))
    remaining_pairs = (
        prevent_broadcast(probes)
        .join(members, "cell")
        .filter(is_candidate & later_is_confirmed.isNull())
        .select(*pair_columns)
    )
    return confirmed.union(
        _verify_candidates(remaining_pairs, texts, max_edits)
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the later line's ID for each (``hash``, ``other``) pair within ``max_edits``."""
    lookup = texts.select(
        "hash", struct("first", *LINE_ID_COLUMNS, "line").alias("one")
    )
    pairs = (
        _deduplicate_pairs(candidates)
        .join(lookup, "hash")
        .join(lookup.toDF("other", "two"), "other")
    )
    matches = pairs.filter(
        is_within_edit_distance(col("one.line"), col("two.line"), max_edits)
    )
    return matches.select(
        *(greatest("one", "two")[name].alias(name) for name in LINE_ID_COLUMNS)
    ).distinct()


def _find_trie_candidates(
    lines: DataFrame, max_edits: int, max_node_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return small trie nodes and candidate pairs for the lines in oversized buckets.

    Every line with an earlier near duplicate shares a node or a pair with at least one such line.

    Traverses a trie along its heavy paths, as in the errata trees of Cole et al. (2004). Texts in a node share
    a prefix and are compared with a representative pivot. Those that diverge from the pivot at the same
    position with the same character form a child node. Any other two texts first differ where one diverges
    from the pivot, which requires an edit, so each text is also expanded into the variants that edit produces.
    Near duplicates end up with equal variants or in the same small node, after a number of iterations that is
    logarithmic in the number of lines.
    """
    active = lines.select("hash", "first", col("line").alias("text"))
    active = active.withColumns(
        {"node": _trie_node_id(lit(0)), "edits": lit(0), "cost": lit(0)}
    )
    variants, leaves_by_depth = [], []
    while True:
        pivots = materialize(
            _select_pivots(active, max_node_size, len(variants)), "pivots"
        )
        leaves_by_depth.append(
            active.join(broadcast_if_small(pivots), "node", "left_anti").select(
                "node", "hash", "cost"
            )
        )
        if pivots.isEmpty():
            break
        variants.append(
            materialize(
                _descend_trie(
                    active.join(broadcast_if_small(pivots), "node"), max_edits
                ),
                "variants",
            )
        )
        active = variants[-1].filter("text IS NOT NULL").drop("signature")

    leaves = reduce(DataFrame.union, leaves_by_depth)
    if not variants:
        return leaves, []
    signatures = reduce(DataFrame.union, variants).select(
        "signature", "cost", "hash", "first"
    )
    earliest = signatures.groupBy("signature", "cost").agg(min_by("hash", "first"))
    matches = join_null_safe(
        signatures, earliest.toDF("signature", "other_cost", "other"), ["signature"]
    )
    return leaves, [
        matches.filter(col("cost") + col("other_cost") <= 2 * max_edits).select(
            "hash", "other"
        )
    ]


def _select_pivots(active: DataFrame, max_node_size: int, depth: int) -> DataFrame:
    """For each oversized node, pick the sampled text with the longest total common prefix with the other samples."""
    samples = (
        min_by("text", xxhash64("text", lit(depth), lit(seed)))
        for seed in range(PIVOT_CANDIDATES)
    )
    nodes = active.groupBy("node").agg(
        count("*").alias("size"), array(*samples).alias("drawn")
    )

    def score_candidate(text: Column) -> Column:
        others = array_remove("drawn", text)
        total_prefix_length = aggregate(
            others, lit(0.0), lambda acc, other: acc + common_prefix_length(text, other)
        )
        return struct(total_prefix_length.alias("shared"), text.alias("text"))

    pivot = array_max(transform("drawn", score_candidate)).text
    return nodes.filter(col("size") > max_node_size).select(
        "node", pivot.alias("pivot")
    )


def _descend_trie(df: DataFrame, max_edits: int) -> DataFrame:
    """Expand each text into itself and its variants edited towards the pivot.

    Each variant has a ``signature``, plus a ``text`` and ``node`` if it continues to the next level. An edit
    has a ``cost`` of 2. A wildcard costs 1, since both texts must apply it to make one substitution.
    """
    text, mismatch_pos = col("text"), col("at")
    prefix = left(text, mismatch_pos)
    pivot_char = substr("pivot", mismatch_pos + 1, lit(1))

    def build_variant(replacement: Column, num_deleted: int, cost: int) -> Column:
        edited_text = concat(
            prefix, replacement, substr(text, mismatch_pos + 1 + num_deleted)
        )
        edits = col("edits") + int(cost > 0)
        fields = {
            "text": edited_text,
            "edits": edits,
            "cost": col("cost") + cost,
            "is_new": lit(cost > 0),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    unchanged = build_variant(lit(""), 0, 0)
    empty = lit("")
    edited = [
        build_variant(empty, 1, 2),
        build_variant(pivot_char, 0, 2),
        build_variant(pivot_char, 1, 2),
        build_variant(lit(WILDCARD), 1, 1),
    ]
    has_edits_left = col("edits") < max_edits
    variants = when(
        col("is_new") & has_edits_left, array(unchanged, *edited)
    ).otherwise(array(unchanged))
    prefix_length = common_prefix_length(text, col("pivot"))

    df = evaluate_once(df, at=prefix_length, is_new=lit(True))
    for _ in range(max_edits):
        df = evaluate_once(
            df.select("hash", "first", "pivot", inline(variants)), at=prefix_length
        )
    is_active = has_edits_left & (mismatch_pos < F.length(text))
    node = _trie_node_id(mismatch_pos + 1).alias("node")
    signature = xxhash64(text).alias("signature")
    return df.select(
        "hash",
        "first",
        when(is_active, text).alias("text"),
        node,
        "edits",
        "cost",
        signature,
    )


def _trie_node_id(prefix_length: Column) -> Column:
    return xxhash64(left("text", prefix_length))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.filter("hash != other").select(
        least("hash", "other"), greatest("hash", "other")
    )
    return materialize(ordered.toDF("hash", "other").distinct(), "line-pairs")
