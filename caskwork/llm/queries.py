"""Named queries that apply each corpus operator to the full ``documents`` or ``embeddings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from caskwork.llm import (
    language_model,
    mixing,
    packing,
    quality,
    settings,
    sharding,
    simhash,
    topk,
)
from caskwork.llm.documents import select_keyed_texts, word_count, words
from caskwork.llm.line_dedup import deduplicate_lines
from caskwork.llm.passage_dedup import deduplicate_passages
from caskwork.llm.suffix_dedup import deduplicate_substrings
from caskwork.operators.parsing import evaluate_once
from caskwork.operators.sizing import repartition_if_small
from caskwork.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    seq_length = settings.SEQUENCE_TOKENS
    pieces = packing.tokenize_and_split(
        docs, settings.tokenizer_path(), seq_length, settings.END_OF_DOCUMENT_ID
    )
    piece_metadata = pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "lot",
    )
    return packing.pack_pieces(
        piece_metadata, seq_length, packing.estimate_packing_groups(docs, seq_length)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted mix of sources."""
    docs = read_documents(spark, data_dir)
    weights = mixing.assign_cyclic_weights(docs, settings.SOURCE_WEIGHT_CYCLE)
    plan = mixing.plan_mix(docs, weights, max_copies=settings.MAX_COPIES)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read_documents(spark, data_dir), settings.LINE_MAX_EDITS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query embedding's top-k neighbours by inner product, excluding itself."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", topk.quantize("embedding", settings.VECTOR_SCALE).alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % settings.QUERY_ID_STEP == 0)
    return topk.top_inner_products(vectors, query_vectors, settings.NUM_NEIGHBOURS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on all but one held-out fold."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % settings.FOLDS).eqNullSafe(
        settings.HELD_OUT_FOLD
    )
    model = language_model.train_model(docs.filter(~is_held_out), settings.NGRAM_ORDER)
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes duplicated from earlier documents and a hash of the remaining bytes."""
    deduplicated = deduplicate_substrings(
        read_documents(spark, data_dir), settings.MIN_DUPLICATE_BYTES
    )
    n_bytes = octet_length("text").cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more were added."""
    content = col("text").cast("binary")
    manifest = select_keyed_texts(read_documents(spark, data_dir)).select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.rendezvous_shard("doc_id", settings.NUM_SHARDS + 1)
    return sharding.assign_shards(manifest, "doc_id", settings.NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality.assess_quality(read_documents(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in passages duplicated from earlier documents and a hash of the rest."""
    deduplicated = deduplicate_passages(
        read_documents(spark, data_dir), settings.MIN_PASSAGE_WORDS
    )
    deduplicated = evaluate_once(deduplicated, kept_words=words("kept"))
    n_words = when(size("spans") > 0, word_count("text")).otherwise(size("kept_words"))
    return deduplicated.withColumn("n_words", n_words).select(
        "doc_id",
        "n_words",
        (col("n_words") - size("kept_words")).alias("n_removed"),
        sha2(concat_ws(" ", "kept_words"), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


QUERIES = {
    query.__name__: query
    for query in (
        packed_pieces,
        source_mix,
        deduplicated_lines,
        nearest_vectors,
        language_model_scores,
        deduplicated_bytes,
        shard_manifest,
        quality_report,
        deduplicated_passages,
        simhash_groups,
    )
}
