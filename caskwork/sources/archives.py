"""Decode zipped or uncompressed downloads on the executors.

Input DataFrames follow the format described in ``caskwork.sources.downloads``. Member names are treated only as
data: nothing is extracted to disk. An archive is *damaged* if it cannot be read in full (an empty file, for
example), in which case none of its members are returned.
"""

import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caskwork.operators.ordered import GAPLESS_METADATA
from caskwork.operators.sizing import get_shuffle_partitions
from caskwork.session import register_pickle_by_value
from caskwork.sources.downloads import open_download, read_downloads
from caskwork.sources.text import Paths

register_pickle_by_value(__name__)

CHUNK_BYTES = 256 * 1024
BATCH_BYTES = 8 * 1024 * 1024

# Standard library errors for archives that are truncated, corrupt, encrypted or in an unsupported format.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def expand_archives(
    downloads_df: DataFrame, part_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Expand each archive's files into ``content`` chunks, identified by ``member_no``, ``member`` and ``offset``.

    Each file yields one row per ``part_bytes``; its last row has the whole file's ``size_bytes`` and ``sha256``.
    Directories are skipped but count toward ``member_no``. A damaged archive yields one row with only ``damaged`` set.
    """

    def iter_member_chunks(download: dict) -> Iterator[dict]:
        with open_archive(download) as archive:
            if archive is None:
                yield {"damaged": True}
                return
            for member_no, entry in enumerate(archive.infolist()):
                if not entry.orig_filename.endswith("/"):
                    member = {
                        "damaged": False,
                        "member_no": member_no,
                        "member": entry.orig_filename,
                    }
                    yield from (
                        member | chunk
                        for chunk in _iter_byte_chunks(archive.open(entry), part_bytes)
                    )

    metadata_ddl = "damaged boolean, member_no int, member string, size_bytes bigint, sha256 string"
    return decode_downloads(
        downloads_df,
        iter_member_chunks,
        f"{metadata_ddl}, offset bigint, content binary",
    )


def extract_member(downloads_df: DataFrame, member_name: Column) -> DataFrame:
    """Extract the first member named exactly ``member_name``, returning one row per archive.

    ``status`` is 'found', 'missing' or 'damaged'; ``size_bytes``, ``sha256`` and ``content`` are null unless 'found'.
    """

    def read_member(download: dict) -> Iterator[dict]:
        yield find_member(download, download["member"])

    ddl = "status string, size_bytes bigint, sha256 string, content binary"
    return decode_downloads(
        downloads_df.withColumn("member", member_name), read_member, ddl
    )


def unpack_text(
    downloads_df: DataFrame, suffix: str, fail_on_damage: bool = False
) -> DataFrame:
    """Read UTF-8 text downloads as lines, repartitioned so even a single large file is processed in parallel.

    For ``.zip`` paths, members ending in ``suffix`` are read. Other paths are read as text files, with null
    ``member_no`` and ``member``. ``kind`` is the row type: 'line' rows have ``line_no`` and ``line``, 'file' rows
    have a text file's ``size_bytes``, and 'loaded' or 'damaged' rows report the status of a download.
    """

    def iter_chunks(download: dict) -> Iterator[dict]:
        if download["path"].endswith(".zip"):
            with open_archive(download) as archive:
                if archive is None:
                    if fail_on_damage:
                        raise zipfile.BadZipFile(f"{download['path']} is damaged")
                    yield {"kind": "damaged"}
                    return
                for member_no, entry in enumerate(archive.infolist()):
                    if entry.orig_filename.endswith(suffix):
                        member = {"member_no": member_no, "member": entry.orig_filename}
                        yield from (
                            member | row
                            for row in _iter_text_chunks(archive.open(entry))
                        )
        else:
            yield from _iter_text_chunks(open_download(download))
        yield {"kind": "loaded"}

    ddl = "kind string, member_no int, member string, first_line_no bigint, lines array<string>, size_bytes bigint"
    # Each file must be decompressed by a single task. Repartition to parallelize parsing, which costs far more.
    chunks_df = decode_downloads(downloads_df, iter_chunks, ddl).repartition(
        "path", "member_no", "first_line_no"
    )
    lines_df = chunks_df.select("*", posexplode_outer("lines").alias("line_no", "line"))
    return lines_df.withColumn("line_no", col("first_line_no") + col("line_no")).drop(
        "first_line_no", "lines"
    )


def read_zipped_lines(spark: SparkSession, paths: Paths, suffix: str) -> DataFrame:
    """Read lines like ``read_lines``, including from ZIP archives. A damaged archive fails the job.

    A member's ``path`` is ``<archive>!<member_no>!<member>``.
    """
    lines_df = unpack_text(
        read_downloads(spark, paths), suffix, fail_on_damage=True
    ).where("kind = 'line'")
    path = concat_ws("!", "path", "member_no", "member").alias("path")
    return lines_df.select(path, "line_no", "line").withMetadata(
        "line_no", GAPLESS_METADATA
    )


def decode_downloads(
    downloads_df: DataFrame, decode: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply ``decode`` to each download, appending the columns in ``ddl`` to the input columns.

    The input ``content`` and ``address`` are dropped. Output batches are bounded regardless of decompressed size.
    """
    if "address" in downloads_df.columns:
        # Repartition explicitly: a file listing is tiny, so its size does not reflect the work to read the files.
        downloads_df = downloads_df.repartition(
            get_shuffle_partitions(downloads_df.sparkSession), "path"
        )
    schema = StructType(
        [*downloads_df.drop("content", "address").schema, *StructType.fromDDL(ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for batch in batches:
            for index in range(batch.num_rows):
                (download,) = batch.slice(index, 1).to_pylist()
                for row in decode(download):
                    buffered_rows.append(download | {"content": None} | row)
                    buffered_bytes += sum(map(_estimate_size, row.values()))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                        buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return downloads_df.mapInArrow(decode_batches, schema)


@contextmanager
def open_archive(download: dict) -> Iterator[zipfile.ZipFile | None]:
    """Open a download as a ZIP archive and verify every member's checksum. Yield None if it is damaged."""
    with open_download(download) as stream:
        try:
            archive = zipfile.ZipFile(stream)
            for entry in archive.infolist():
                with archive.open(entry) as member:
                    while member.read(CHUNK_BYTES):
                        pass
        except CORRUPT_ARCHIVE_ERRORS:
            archive = None
        yield archive


def find_member(download: dict, member_name: str) -> dict:
    """Look up the first member with the given name. Return ``status``, plus size, hash and content if found."""
    with open_archive(download) as archive:
        if archive is None:
            return {"status": "damaged"}
        entry = next(
            (
                entry
                for entry in archive.infolist()
                if entry.orig_filename == member_name
            ),
            None,
        )
        if entry is None:
            return {"status": "missing"}
        content = archive.read(entry)
    digest = hashlib.sha256(content).hexdigest()
    return {
        "status": "found",
        "size_bytes": len(content),
        "sha256": digest,
        "content": content,
    }


def _iter_byte_chunks(stream: BinaryIO, part_bytes: int) -> Iterator[dict]:
    with stream:
        offset, chunk = 0, stream.read(part_bytes)
        digest = hashlib.sha256(chunk)
        while next_chunk := stream.read(part_bytes):
            yield {"offset": offset, "content": chunk}
            digest.update(next_chunk)
            offset, chunk = offset + len(chunk), next_chunk
    yield {
        "offset": offset,
        "content": chunk,
        "size_bytes": offset + len(chunk),
        "sha256": digest.hexdigest(),
    }


def _iter_text_chunks(stream: BinaryIO) -> Iterator[dict]:
    line_no = size_bytes = 0
    with stream:
        while chunk := stream.read(CHUNK_BYTES) + stream.readline():
            text = chunk.decode(errors="replace").replace("\r\n", "\n")
            lines = text.removesuffix("\n").split("\n")
            yield {"kind": "line", "first_line_no": line_no, "lines": lines}
            line_no += len(lines)
            size_bytes += len(chunk)
    yield {"kind": "file", "size_bytes": size_bytes}


def _estimate_size(value) -> int:
    if isinstance(value, list):
        return sum(map(len, value)) + 8 * len(value)
    return len(value) if isinstance(value, (bytes, str)) else 8
