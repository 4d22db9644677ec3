"""Read CSV rows from a date-range endpoint, issuing the requests from the executors.

The endpoint supports two requests, both taking an inclusive range of ISO dates::

    <address>/count?start=2020-01-01&end=2020-01-30            the row count, as plain text or a CSV cell
    <address>/rows?start=2020-01-01&end=2020-01-30&limit=123   the rows, as CSV with a header
"""

import datetime
import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence

from caskwork.operators.sizing import get_skew_threshold
from caskwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

TIMEOUT_SECONDS = 600
BLOCK_BYTES = 512 * 1024
MAX_RECORD_BYTES = 8 * 1024 * 1024


def open_url(url: str) -> BinaryIO:
    """Open a URL and return the response body as a binary stream."""
    return urlopen(url, timeout=TIMEOUT_SECONDS)


def build_day_slices(
    spark: SparkSession, start: datetime.date, end: datetime.date, days_per_slice: int
) -> DataFrame:
    """Split an inclusive date range into consecutive slices, with ``slice_start`` and ``slice_end`` columns."""
    if days_per_slice < 1:
        raise ValueError(f"a slice needs at least one day, not {days_per_slice}")
    slice_start = date_add(lit(start), col("id").cast("int"))
    slice_end = least(date_add(slice_start, days_per_slice - 1), lit(end))
    offsets_df = spark.range(0, (end - start).days + 1, days_per_slice)
    return offsets_df.select(
        slice_start.alias("slice_start"), slice_end.alias("slice_end")
    )


@dataclass(frozen=True)
class RangeSource:
    """A date-range CSV endpoint. Override ``opener`` to add credentials, or the templates to change the URL layout."""

    address: str
    opener: Callable[[str], BinaryIO] = open_url
    count_template: str = "{address}/count?start={start}&end={end}"
    rows_template: str = "{address}/rows?start={start}&end={end}&limit={limit}"

    def count(self, slices_df: DataFrame) -> DataFrame:
        """Add the ``source_count`` that the endpoint reports for each slice."""
        request_count = self._requester(self.count_template)

        def fetch_count(start: datetime.date, end: datetime.date) -> int:
            with request_count(start=start, end=end) as response:
                return int(response.read().split()[-1].strip(b'"'))

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = [
                    fetch_count(row["slice_start"], row["slice_end"])
                    for row in batch.to_pylist()
                ]
                yield batch.append_column("source_count", pa.array(counts, pa.int64()))

        return slices_df.mapInArrow(
            count_batches, "slice_start date, slice_end date, source_count bigint"
        )

    def fetch(self, counts_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Fetch each slice's rows as strings, mapped to ``fields`` by position, along with their ``slice_start``.

        ``counts_df`` holds materialized output of ``count``. Slices that exceed the per-task row threshold are
        fetched one day at a time, then repartitioned in case the rows are skewed toward a single day. Each
        request's limit is at least the row count of its whole slice.
        """
        num_tasks = counts_df.sparkSession.sparkContext.defaultParallelism
        total_rows, max_slice_rows = counts_df.agg(
            F.sum("source_count"), F.max("source_count")
        ).first()
        rows_per_task = max(
            get_skew_threshold(counts_df.sparkSession), total_rows // num_tasks
        )
        is_large = col("source_count") > rows_per_task

        small_slices_df = counts_df.filter(~is_large).selectExpr(
            "*", "slice_start AS start", "slice_end AS end"
        )
        rows_df = self._request(small_slices_df.repartition(num_tasks), fields)
        if max_slice_rows <= rows_per_task:
            return rows_df
        daily_df = counts_df.filter(is_large).withColumn(
            "start", explode(sequence("slice_start", "slice_end"))
        )
        skewed_rows_df = self._request(
            daily_df.withColumn("end", col("start")).repartition(num_tasks), fields
        )
        return rows_df.unionByName(skewed_rows_df.repartition(num_tasks))

    def _request(self, ranges_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        request_rows = self._requester(self.rows_template)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = (
                csv.ReadOptions(column_names=list(fields), block_size=MAX_RECORD_BYTES),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(column_types=dict.fromkeys(fields, pa.string())),
            )
            for request in (row for batch in batches for row in batch.to_pylist()):
                slice_start = pa.scalar(request.pop("slice_start"))
                with io.BufferedReader(request_rows(**request)) as response:
                    response.readline()
                    for csv_batch in (
                        csv.open_csv(_CsvBlockReader(response), *options)
                        if response.peek()
                        else ()
                    ):
                        yield csv_batch.append_column(
                            "slice_start", pa.repeat(slice_start, len(csv_batch))
                        )

        # Request one extra row to detect rows added to the source since it was counted.
        requests_df = ranges_df.select(
            "slice_start", "start", "end", (col("source_count") + 1).alias("limit")
        )
        ddl = ", ".join(f"{name} string" for name in fields)
        return requests_df.mapInArrow(fetch_batches, f"{ddl}, slice_start date")

    def _requester(self, template: str) -> Callable[..., BinaryIO]:
        """Build a request function that does not capture ``self``, whose class needs modules that executors lack."""
        opener = self.opener
        address = self.address.rstrip("/")
        return lambda **params: opener(template.format(address=address, **params))


class _CsvBlockReader(io.RawIOBase):
    """Read a CSV stream in small blocks, extending each one to a record boundary.

    Arrow prefetches dozens of blocks, so they must be small, but a record cannot span more than two blocks.
    """

    def __init__(self, body: BinaryIO):
        self._body, self._quotes = body, 0

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        block = bytearray()
        chunk = self._body.read(min(size, BLOCK_BYTES))
        while chunk:
            block += chunk
            self._quotes += chunk.count(b'"')
            at_record_boundary = chunk.endswith(b"\n") and self._quotes % 2 == 0
            chunk = (
                b"" if at_record_boundary else self._body.readline(size - len(block))
            )
        return bytes(block)
