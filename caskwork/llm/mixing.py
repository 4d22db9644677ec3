"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé 1998).

At a sampling rate of 1.4, each document in a source gets one copy, plus a second with probability 0.4.
Independent Bernoulli sampling would miss the target by the square root of the document count. Instead, pairs of
undecided documents randomly transfer probability mass, preserving expected word counts, until one reaches 0 or
1. Each node of a reduction tree does this for a bounded group and passes its undecided document to its parent.
"""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from caskwork.llm.documents import (
    DOC_KEY_COLUMNS,
    hash_bucket,
    select_keyed_rows,
    select_keyed_texts,
    word_count,
)
from caskwork.operators.joins import join_aggregate
from caskwork.operators.ordered import running_total
from caskwork.session import register_pickle_by_value
from caskwork.storage.scratch import materialize

register_pickle_by_value(__name__)

# Track probability mass in fixed-point fractions of a word so none is lost to floating-point error.
PARTS_PER_WORD = 2**20
SAMPLING_UNIT_COLUMNS = ["source", *DOC_KEY_COLUMNS]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin from ``weights``, in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"all": lit(0), "is_null": isnull("source")})
    )
    numbered = running_total(
        materialize(sources, "sources"),
        lit(1),
        ["all"],
        ["is_null", "source"],
        "number",
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute the integer number of ``copies`` of each document to include in the mix.

    A budget of ``fraction`` times the total word count is allocated in proportion to ``weights`` (source,
    weight). Each ``target`` is capped at ``max_copies`` times ``source_size``, and the excess is redistributed
    by weight. The words ``taken`` from a source differ from its target by at most half of one document's
    ``size``. The result depends only on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without words are
    never sampled. Duplicate rows all count towards the sizes and are rounded together as one document.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree must take at least two documents")
    doc_sizes = select_keyed_texts(docs, "source").select(
        *SAMPLING_UNIT_COLUMNS, "doc_id", word_count("text").alias("size")
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_docs")
    )
    weighted = join_aggregate(
        totals,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = materialize(
        weighted.withColumn("weight", greatest("weight", lit(0.0))), "source-sizes"
    )
    sources = _with_targets(sources, fraction, max_copies)
    doc_rates = join_aggregate(doc_sizes, sources, ["source"]).withColumn(
        "rate", try_divide("target", "source_size")
    )

    leaf = hash_bucket(
        ceil(col("source_docs") / fan_in), lit(seed), *DOC_KEY_COLUMNS
    ).alias("node")
    units = doc_rates.groupBy(*SAMPLING_UNIT_COLUMNS, "rate", leaf).agg(
        (F.sum("size") * PARTS_PER_WORD).alias("full")
    )
    units = units.select(
        *SAMPLING_UNIT_COLUMNS,
        "node",
        "full",
        F.round(col("rate") % 1 * col("full")).cast("bigint").alias("held"),
    )
    num_leaves = math.ceil((sources.agg(F.max("source_docs")).first()[0] or 1) / fan_in)
    selected = _sample_hierarchically(units, num_leaves, fan_in, seed).withColumn(
        "extra", lit(1)
    )

    copies = (
        when(col("size") > 0, floor("rate") + coalesce("extra", lit(0)))
        .otherwise(0)
        .cast("int")
    )
    plan = join_aggregate(
        doc_rates, selected, SAMPLING_UNIT_COLUMNS, "left"
    ).withColumn("copies", copies)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        *SAMPLING_UNIT_COLUMNS,
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` the number of times given by ``plan_mix``."""
    copies = materialize(
        plan.filter("copies > 0").select(*SAMPLING_UNIT_COLUMNS, "copies").distinct(),
        "copies",
    )
    return join_aggregate(
        select_keyed_rows(docs, "source"), copies, SAMPLING_UNIT_COLUMNS
    ).select(inline(array_repeat("row", "copies")))


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, redistributing excess until no more sources exceed their cap.

    Each iteration runs one small aggregation.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    allocation, prev_num_capped = lit(0.0), None
    while True:
        is_capped = allocation > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            return sources.withColumn("target", least(allocation, cap))
        allocation = (
            weight * (fraction * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _sample_hierarchically(
    units: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the units whose inclusion probability ``held / full`` is rounded up to 1.

    A unit still undecided at a root is rounded to the nearer of 0 and 1.
    """
    selected = []
    while not selected or num_nodes > 1:
        if selected:
            units = units.withColumn("node", expr(f"node div {fan_in}"))
            num_nodes = math.ceil(num_nodes / fan_in)
        selected.append(
            units.filter("held > 0 AND held = full").select(*SAMPLING_UNIT_COLUMNS)
        )
        draw = (
            shiftrightunsigned(
                xxhash64(lit(seed), lit(len(selected)), *DOC_KEY_COLUMNS), 11
            )
            / 2.0**53
        )
        undecided = units.filter("held > 0 AND held < full").withColumn("draw", draw)
        rounded = undecided.groupBy("source", "node").applyInArrow(
            _pivotal_sample_node, undecided.schema
        )
        units = materialize(rounded.filter("held > 0"), "rounded")
    return reduce(
        DataFrame.union,
        selected,
        units.filter("2 * held >= full").select(*SAMPLING_UNIT_COLUMNS),
    )


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    """Round all but one of a node's units. Each step preserves the total mass and each unit's expected mass.

    The largest units are processed first, so the remaining undecided unit tends to be small.
    """
    node = node.sort_by(
        [("full", "descending"), ("digest", "ascending"), ("doc", "ascending")]
    )
    capacity, mass, draws = (
        node[name].to_pylist() for name in ("full", "held", "draw")
    )
    pivot = 0
    for i in range(1, len(mass)):
        total = mass[pivot] + mass[i]
        low = max(0, total - capacity[i])
        high = min(capacity[pivot], total)
        mass[pivot] = high if draws[i] * (high - low) < mass[pivot] - low else low
        mass[i] = total - mass[pivot]
        if mass[pivot] in (0, capacity[pivot]):
            pivot = i
    return node.set_column(
        node.schema.get_field_index("held"), "held", pa.array(mass, pa.int64())
    )
