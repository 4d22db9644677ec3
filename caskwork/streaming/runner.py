"""Read file streams and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caskwork.operators.sizing import repartition_if_small
from caskwork.schemas import TABLE_SCHEMAS
from caskwork.sources.downloads import read_downloads
from caskwork.sources.text import escape_glob_paths, scan_lines
from caskwork.storage import files
from caskwork.storage.scratch import short_lived_scratch
from caskwork.storage.table_set import TableSet

MAX_BYTES_PER_BATCH = 256 * 1024**3
MAX_FILES_PER_BATCH = 10_000
# By default Spark ignores files over a week older than the newest it has seen, which would skip backfilled files.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern, using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each raw file arriving in a folder. Jobs that take lines or downloads also accept this."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    options = {
        "maxFileAge": MAX_FILE_AGE,
        "maxFilesPerTrigger": files_per_batch or MAX_FILES_PER_BATCH,
    }
    return (
        reader.load(folder, **options)
        .select("path")
        .withMetadata("path", {"folder": folder})
    )


def read_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Return the lines in a batch, or read them from the files it lists."""
    return (
        repartition_if_small(batch_df)
        if "line" in batch_df.columns
        else scan_lines(batch_df.sparkSession, _collect_paths(batch_df))
    )


def read_batch_downloads(batch_df: DataFrame) -> DataFrame:
    """Return the downloads in a batch, or read them from the files it lists.

    An empty file triggers a batch but is not listed in it, so every batch also includes the folder's empty files.
    """
    if "content" in batch_df.columns:
        return batch_df
    spark = batch_df.sparkSession
    folder = batch_df.schema["path"].metadata["folder"]
    empty_downloads = read_downloads(spark, folder).filter("version = 'empty'")
    return (
        read_downloads(spark, _collect_paths(batch_df))
        .unionByName(empty_downloads)
        .distinct()
    )


def run_batches(
    stream: DataFrame,
    destination: str,
    process_batch: Callable[[DataFrame, TableSet], None],
    every: str | None = None,
    output_mode: str = "append",
) -> TableSet:
    """Write each micro-batch with ``process_batch`` to the tables in ``destination``, which also holds the checkpoint.

    Processes all available data and returns the tables, or keeps running if ``every`` is a trigger interval such
    as "1 minute". Each batch ID is committed atomically with the batch's writes, so a batch that Spark
    replays after a restart is detected and not applied twice.
    """
    tables = TableSet(stream.sparkSession, destination)
    checkpoint = f"{tables.folder}/_checkpoint"
    if "last_batch" in tables.notes and not files.exists(
        stream.sparkSession, checkpoint
    ):
        raise ValueError(
            f"{checkpoint} is gone, so new batches could not be told from those already applied"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.notes.get("last_batch", -1):
            # Spark only saves the state of a stateful stream if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, tables)
        tables.notes["last_batch"] = batch_id
        tables.compact()
        tables.publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=checkpoint).awaitTermination()
    if "last_batch" not in tables.notes:
        # No data has arrived yet. Process an empty batch so that readers find empty tables instead of missing ones.
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), tables)
        tables.publish()
    return tables


def _collect_paths(batch_df: DataFrame) -> list[str]:
    """Collect a batch's glob-escaped file paths. Their number is bounded by the ``watch_folder`` file limit."""
    return escape_glob_paths(row.path for row in batch_df.collect())
