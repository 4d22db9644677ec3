"""List downloaded files with Spark and open them in the tasks that decode them.

A *download* is a row with a ``path`` and either the file's binary ``content`` or, if that is null, an ``address``
to stream it from. Files are streamed regardless of size, since an archive may exceed the maximum row size.
"""

import functools
import io
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, length, lit, unix_millis, xxhash64

from caskwork.session import register_pickle_by_value
from caskwork.sources.text import Paths, to_path_list
from caskwork.storage import files

register_pickle_by_value(__name__)

BUFFER_BYTES = 256 * 1024
# File systems that tasks can stream from, mapping Spark's URI scheme to PyArrow's.
STREAMING_SCHEMES = {
    scheme: scheme for scheme in ("file", "hdfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}


class StorageError(Exception):
    """A storage failure. It does not imply that the file is corrupt, so the task must fail and be retried."""


def read_downloads(spark: SparkSession, paths: Paths) -> DataFrame:
    """List files recursively as downloads with a ``version`` column, without opening them.

    Empty files, which usually indicate a failed download, are included. Raises ``ValueError`` for a file
    system that tasks cannot stream from.
    """
    scan_df = spark.read.format("binaryFile").load(
        to_path_list(paths), recursiveFileLookup=True
    )
    resolve = functools.cache(functools.partial(files.resolve_mounts, spark))

    def to_uri(path: str) -> str:
        parent, _, name = path.rpartition("/")
        scheme, _, rest = (
            parent if path.partition(":")[0] in STREAMING_SCHEMES else resolve(parent)
        ).partition(":")
        if scheme not in STREAMING_SCHEMES:
            raise ValueError(
                f"downloads must be on one of the file systems {', '.join(STREAMING_SCHEMES)}: {path}"
            )
        return f"{STREAMING_SCHEMES[scheme]}:{quote(f'{rest}/{name}', ':/@')}"

    # The scan skips empty files, but inputFiles() includes them.
    inputs = [unquote(uri).replace(":///", ":/", 1) for uri in scan_df.inputFiles()]
    listing = pa.table(
        [inputs, list(map(to_uri, inputs))],
        schema=pa.schema({"path": "string", "address": "string"}),
    )
    version = concat_ws("@", "length", unix_millis("modificationTime")).alias("version")
    downloads_df = (
        spark.createDataFrame(listing)
        .join(scan_df.select("path", version), "path", "left")
        .distinct()
    )
    return downloads_df.fillna("empty", "version").withColumn(
        "content", lit(None).cast("binary")
    )


def with_version(downloads_df: DataFrame) -> DataFrame:
    """Add a ``version`` column derived from the content length and hash, unless one already exists."""
    if "version" in downloads_df.columns:
        return downloads_df
    return downloads_df.withColumn(
        "version", concat_ws("#", length("content"), xxhash64("content"))
    )


def open_download(download: dict) -> BinaryIO:
    """Open a download as a binary stream within a task. Only ``StorageError`` indicates a storage failure."""
    if download["content"] is not None:
        return io.BytesIO(download["content"])
    return io.BufferedReader(_SeekableReader(download["address"]), BUFFER_BYTES)


class _SeekableReader(io.RawIOBase):
    """A reader that tracks its own position, so a corrupt offset is not reported as a storage failure."""

    def __init__(self, address: str):
        self._address, self._position = address, 0
        file_system, path = self._guarded(fs.FileSystem.from_uri, address)
        self._file = self._guarded(file_system.open_input_file, path)
        self._size = self._guarded(self._file.size)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("cannot seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        data = (
            self._guarded(self._file.read_at, num_bytes, self._position)
            if num_bytes > 0
            else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _guarded(self, func, *args):
        try:
            return func(*args)
        except (OSError, pa.ArrowException) as exc:
            raise StorageError(f"cannot read {self._address}: {exc}") from exc
