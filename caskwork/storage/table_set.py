"""A set of Parquet tables in one folder, with atomic multi-table commits.

Overwriting partitions in place exposes partial writes, cannot empty a partition, and cannot keep two
tables consistent. Instead, every write goes to a new subfolder, and a small manifest, written last, lists the
active subfolders::

    <folder>/sales/write=<id>/period=2020-01-02/part-*.parquet
    <folder>/_manifests/0000000007.json

If a job stops before ``publish``, readers still see the previous snapshot and the job can safely be rerun.
Nothing is ever deleted; ``superseded_paths`` lists what can be, and manifests must be retained. Only one job at a
time may write to a folder.
"""

import functools
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caskwork.storage import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTS_PER_MERGE = 16
MERGED_PREFIX = "merged-"  # Repeated in a subfolder's name once per compaction level


class TableSet:
    """The latest published snapshot of a folder's tables, plus this instance's unpublished writes.

    A table may be partitioned by one column of dates, integers or simple strings. ``notes`` is a small
    JSON-serializable dict published with the tables, for metadata such as the last committed batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._version = self._latest_version()
        manifest = self._read_manifest(self._version)
        self._tables = manifest["tables"]
        self.notes = manifest["notes"]
        self._last_written = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @staticmethod
    def exists_at(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a table set."""
        return files.exists(spark, f"{folder}/_manifests")

    def paths(self, name: str) -> list[str]:
        """Return the Parquet folders that make up a table, for external tools to read."""
        return [f"{self.folder}/{part}" for part in self._tables[name]["parts"]]

    def superseded_paths(self) -> list[str]:
        """Return the folders referenced only by earlier manifests, which new readers no longer need."""
        previous_snapshots = (
            self._read_manifest(version)["tables"]
            for version in range(1, self._version)
        )
        previous_parts = {
            part
            for tables in previous_snapshots
            for table in tables.values()
            for part in table["parts"]
        }
        published_tables = self._read_manifest(self._version)["tables"].values()
        return sorted(
            f"{self.folder}/{part}"
            for part in previous_parts.difference(
                *(t["parts"] for t in published_tables)
            )
        )

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        parts = self._tables[name]["parts"]
        return self._scan(
            name, parts if partitions is None else _filter_partitions(parts, partitions)
        )

    def read_last_write(self, name: str) -> DataFrame:
        """Read the rows from this instance's most recent write to a table."""
        return self._scan(name, self._last_written[name])

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.replace_partitions(name, df, partition_by, partitions=())

    def append_routed(
        self,
        df: DataFrame,
        route_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the unpartitioned table named in its ``route_column``, in a single pass.

        ``columns_by_table`` maps every possible target table to its columns. All files go in the first table's folder.
        """
        parts = self._write(next(iter(columns_by_table)), df, route_column)
        for name, columns in columns_by_table.items():
            self._register(
                name,
                df.select(*columns).schema,
                None,
                _filter_partitions(parts, [name]),
            )

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the entire table with the given rows."""
        parts = self._write(name, df, partition_by)
        self._tables.pop(name, None)
        self._register(name, df.schema, partition_by, parts)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str | None, partitions: Iterable
    ) -> None:
        """Drop the given partitions, then append the rows to whichever partitions they belong to."""
        self._register(
            name,
            df.schema,
            partition_by,
            self._write(name, df, partition_by),
            partitions,
        )

    def compact(self) -> None:
        """Merge a partition's parts once enough of them have accumulated at the same compaction level.

        Both the number of parts and write amplification grow only logarithmically with the number of appends.
        """
        for name, table in self._tables.items():
            compaction_groups = defaultdict(list)
            for part in table["parts"]:
                compaction_groups[
                    part.count(MERGED_PREFIX),
                    table["partition_by"] and part.rpartition("=")[2],
                ].append(part)
            eligible_parts_by_level = defaultdict(list)
            for (level, _), parts in compaction_groups.items():
                if len(parts) >= PARTS_PER_MERGE:
                    eligible_parts_by_level[level] += parts
            for level, parts in eligible_parts_by_level.items():
                compacted_parts = self._write(
                    name,
                    self._scan(name, parts),
                    table["partition_by"],
                    MERGED_PREFIX * (level + 1),
                )
                table["parts"] = sorted(
                    {*table["parts"], *compacted_parts} - set(parts)
                )

    def publish(self) -> None:
        """Atomically commit all pending writes and ``notes``, making them visible to other readers."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        files.create_text(self.spark, self._manifest(self._version + 1), manifest)
        self._version += 1

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
        version, step = 0, 1
        while files.exists(self.spark, self._manifest(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * files.exists(self.spark, self._manifest(version + step))
        return version

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:010d}.json"

    def _read_manifest(self, version: int) -> dict:
        if not version:
            return {"tables": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, self._manifest(version)))

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, prefix: str = ""
    ) -> list[str]:
        part = files.unique_path(f"{name}/write={prefix}")
        df.write.parquet(f"{self.folder}/{part}", partitionBy=partition_by)
        if not partition_by:
            return [part]
        entries = files.list_names(self.spark, f"{self.folder}/{part}")
        return [
            f"{part}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition_by}=")
        ]

    def _register(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None,
        parts: list[str],
        dropped_partitions: Iterable = (),
    ) -> None:
        table = {
            "schema": schema.simpleString(),
            "partition_by": partition_by,
            "parts": [],
        }
        existing = self._tables.get(name, table)
        if existing | {"parts": []} != table:
            raise ValueError(
                f"table {name} holds {existing['schema']} by {existing['partition_by']}, not {table}"
            )
        table["parts"] = sorted(
            {*existing["parts"], *parts}
            - set(_filter_partitions(existing["parts"], dropped_partitions))
        )
        self._tables[name], self._last_written[name] = table, parts

    def _scan(self, name: str, parts: list[str]) -> DataFrame:
        table = self._tables[name]
        base_path = f"{self.folder}/{name}" if table["partition_by"] else None
        return _read_folders(
            self.spark,
            table["schema"],
            base_path,
            *sorted(f"{self.folder}/{part}" for part in parts),
        )


@functools.lru_cache(maxsize=8)
def _read_folders(
    spark: SparkSession, ddl: str, base_path: str | None, *folders: str
) -> DataFrame:
    """Read Parquet folders. They are immutable, so the file listing from a recent scan can be reused."""
    schema = StructType.fromDDL(ddl)
    reader = spark.read.schema(schema)
    return (
        (reader.option("basePath", base_path) if base_path else reader)
        .parquet(*folders)
        .select(*schema.names)
    )


def _filter_partitions(parts: list[str], partitions: Iterable) -> list[str]:
    partition_values = {
        NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [part for part in parts if part.rpartition("=")[2] in partition_values]
