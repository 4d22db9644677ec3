"""Merge byte ranges and remove them from documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    length,
    lit,
    struct,
    substring,
    zip_with,
)

from caskwork.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts, bind_once
from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.ordered import cumulative_window
from caskwork.storage.scratch import materialize


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``-``end`` ranges and materialize one ``spans`` array per document key."""
    order_cols = ["start", "end"]
    prev_max_end = F.max("end").over(
        cumulative_window(DOC_KEY_COLUMNS, order_cols, including_current=False)
    )
    flagged_df = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged_df.withColumn(
        "run",
        count_if("opens").over(
            cumulative_window(DOC_KEY_COLUMNS, [*order_cols, desc("opens")])
        ),
    )
    runs = runs.groupBy(*DOC_KEY_COLUMNS, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return materialize(
        runs.groupBy(*DOC_KEY_COLUMNS).agg(
            array_sort(collect_list(struct(*order_cols))).alias("spans")
        ),
        "spans",
    )


def remove_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text``, ``spans`` and ``kept``, the bytes outside those spans."""
    df = select_keyed_texts(docs).join(
        broadcast_if_small(merged_spans), DOC_KEY_COLUMNS, "left"
    )
    df = df.withColumn("spans", coalesce("spans", array()))

    def strip_spans(content: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", length(content))
        # Strings are concatenated bytewise, so the parts need not align with character boundaries.
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return concat_ws("", parts).cast("binary")

    return df.select(
        "doc_id",
        "text",
        "spans",
        bind_once(col("text").cast("binary"), strip_spans).alias("kept"),
    )
