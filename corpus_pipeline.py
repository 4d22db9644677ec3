"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the columns of ``docs``. Results are materialized as Parquet between stages, so executor loss
never recomputes an earlier stage. Nulls, empty texts, duplicate rows and extra columns are handled as
documented by the operators in ``caskwork.llm``; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from caskwork.llm import line_dedup, mixing, packing, quality, settings, simhash
from caskwork.llm.queries import read_documents
from caskwork.session import build_session
from caskwork.storage.scratch import discard, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or atypical of prose in their language."""
    return quality.drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates of earlier lines, and any documents that lose all their words."""
    deduplicated_df = line_dedup.drop_duplicate_lines(docs, settings.LINE_MAX_EDITS)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of SimHash near duplicates."""
    return simhash.drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to each source's target share of words. Copies keep their ``doc_id``."""
    weights = mixing.assign_cyclic_weights(docs, settings.SOURCE_WEIGHT_CYCLE)
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, weights, max_copies=settings.MAX_COPIES)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, checksum and sequence position."""
    sequence_length = settings.SEQUENCE_TOKENS
    end_token_id = settings.END_OF_DOCUMENT_ID
    pieces = packing.pack_documents(
        docs, settings.tokenizer_path(), sequence_length, end_token_id
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (name, stage) in enumerate(STAGES):
        result = materialize(stage(spark, docs, sf_dir), name)
        if stage_index:
            discard(docs)
        docs = result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder to create for the packed pieces; it must not exist"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
