"""A versioned Parquet table with atomic commits.

Spark's built-in append and overwrite leave partial writes when a job fails, and a replayed micro-batch appends
duplicates. Each write here goes to a new directory instead, then commits a small manifest of the active directories::

    <path>/write=<id>/<partition column>=<value>/part-*.parquet
    <path>/_versions/<n>.json

Files are immutable, so a DataFrame read from a version stays valid until ``expire`` is called, which deletes only
data written by this application. Concurrent writers to a table are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schemas import Schema, to_ddl
from tripmill.sources.folders import Folder, TemporaryFolder, without_wildcards

# Compact a partition's small writes once it has this many.
MAX_SMALL_WRITES = 8
SMALL_WRITE_BYTES = 64 << 20

# Maps each table path to this application's unexpired write directories and the partitions remaining in each.
_write_folders_by_table: dict[str, dict[TemporaryFolder, list[str]]] = defaultdict(dict)


class BatchId(NamedTuple):
    """Idempotency key for a writer's batch, which may be replayed after a failure. Each table applies it only once."""

    writer: str
    number: int


@dataclass
class TableVersion:
    """A table snapshot: the write IDs in each partition and each writer's latest batch."""

    number: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, dict] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table, optionally partitioned by a single non-null date or bucket column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._partition_columns = [partition_by] if partition_by else []
        self._sort_by = [*self._partition_columns, *sort_by]
        self._versions = Folder(spark.sparkContext, f"{path}/_versions")
        self.path = self._versions.uri.removesuffix("/_versions")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._versions.contains("1.json")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the empty table."""
        number = self._latest_number() if number is None else number
        return (
            TableVersion(**json.loads(self._versions.read_text(f"{number}.json")))
            if number
            else TableVersion()
        )

    def read(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. Other partitions are pruned before file listing."""
        active = self.version(version).partitions
        selected = (
            active.keys() if partitions is None else active.keys() & set(partitions)
        )
        return self._scan(
            [
                self._folder(write_id, value)
                for value in sorted(selected)
                for write_id in active[value]
            ]
        )

    def files(self) -> DataFrame:
        """Return one row per data file with its partition, ``path``, ``bytes`` and ``rows``."""
        file_columns = [
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("bytes"),
        ]
        df = self._open(sorted(self._folders(self.version())))
        return df.groupBy(*self._partition_columns, *file_columns).agg(
            F.count("*").alias("rows")
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. The result is bounded by the number of dates or buckets."""
        return sorted(
            row[0]
            for row in df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        )

    def changed_partitions(
        self, from_version: int, to_version: int | None = None
    ) -> list[str]:
        """Return the partitions that were written or emptied between two versions."""
        old = self.version(from_version).partitions
        new = self.version(to_version).partitions
        return sorted(
            value
            for value in old.keys() | new.keys()
            if old.get(value) != new.get(value)
        )

    def last_batch(self, writer: str) -> int | None:
        """Return the number of the latest batch committed by ``writer``."""
        return self.version().batches.get(writer, {}).get("number")

    def append(
        self, df: DataFrame, batch_id: BatchId | None = None, keep_layout: bool = False
    ) -> DataFrame:
        """Append ``df`` and return the written rows. A replayed batch is a no-op that returns its still-active rows."""
        return self._commit(
            df if keep_layout else self._balanced(df),
            lambda value, write_id: False,
            batch_id,
        )

    def overwrite(
        self, df: DataFrame, batch_id: BatchId | None = None, keep_layout: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df``. Set ``keep_layout`` to keep its partitioning and avoid a shuffle."""
        return self._commit(
            df if keep_layout else self._balanced(df),
            lambda value, write_id: True,
            batch_id,
        )

    def replace(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        batch_id: BatchId | None = None,
        keep_layout: bool = False,
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, emptying any that receive no rows."""
        targets = set(partitions)
        return self._commit(
            df if keep_layout else self._balanced(df),
            lambda value, write_id: value in targets,
            batch_id,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        batch_id: BatchId | None = None,
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys``, rewriting only the affected partitions.

        A key must not move between partitions. ``df`` is evaluated more than once, so cache it if it is expensive,
        and pass its ``partitions`` if they are known.
        """
        partitions = self.partitions_of(df) if partitions is None else partitions
        merged = df.select(*self.schema)
        if self.version().partitions.keys() & set(partitions):
            merged = merged.unionByName(
                self.read(partitions).join(df.select(*keys), list(keys), "left_anti")
            )
        if partitions:
            self.replace(partitions, merged, batch_id)

    def merge_small_writes(self) -> None:
        """Compact the small writes in each partition that has too many. Large writes are never rewritten."""
        sc = self.spark.sparkContext
        folders_to_compact = set()
        for value, write_ids in self.version().partitions.items():
            if len(write_ids) >= MAX_SMALL_WRITES:
                folders = (self._folder(write_id, value) for write_id in write_ids)
                small_folders = [
                    folder
                    for folder in folders
                    if Folder(sc, folder).size() < SMALL_WRITE_BYTES
                ]
                folders_to_compact.update(
                    small_folders if len(small_folders) >= MAX_SMALL_WRITES else ()
                )
        if folders_to_compact:
            df = self._balanced(self._scan(sorted(folders_to_compact)))
            self._commit(
                df,
                lambda value, write_id: self._folder(write_id, value)
                in folders_to_compact,
                None,
            )

    def expire(self, keep_versions: int = 1) -> None:
        """Delete data written by this application that the latest ``keep_versions`` versions do not reference."""
        if not (owned := _write_folders_by_table[self.path]):
            return
        latest = self._latest_number()
        retained_versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        in_use = {
            folder
            for number in retained_versions
            for folder in self._folders(self.version(number))
        }
        for folder, values in list(owned.items()):
            owned[folder] = [
                value
                for value in values
                if self._folder(folder.uri.rpartition("=")[2], value) in in_use
            ]
            if owned[folder]:
                for value in set(values) - set(owned[folder]):
                    folder.remove(f"{self.partition_by}={value}")
            else:
                folder.remove()
                del owned[folder]

    def retired_folders(self) -> list[str]:
        """List directories referenced only by earlier versions. Storage admins can delete them once no readers remain."""
        latest = self.version()
        earlier_versions = (self.version(number) for number in range(1, latest.number))
        retired = {
            folder for version in earlier_versions for folder in self._folders(version)
        } - self._folders(latest)
        root = Folder(self.spark.sparkContext, self.path)
        return sorted(
            folder
            for folder in retired
            if root.contains(folder.removeprefix(f"{self.path}/"))
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
        return df.select(*self.schema).hint("rebalance", *self._partition_columns)

    def _commit(
        self,
        df: DataFrame,
        is_replaced: Callable[[str, str], bool],
        batch_id: BatchId | None,
    ) -> DataFrame:
        current = self.version()
        last_batch = current.batches.get(batch_id.writer) if batch_id else None
        if last_batch and batch_id.number <= last_batch["number"]:
            write_id = (
                last_batch["write"] if batch_id.number == last_batch["number"] else None
            )
            return self._scan(
                [
                    self._folder(write_id, p)
                    for p, ids in current.partitions.items()
                    if write_id in ids
                ]
            )

        folder = TemporaryFolder(
            self.spark.sparkContext, self.path, f"write={current.number + 1}"
        )
        write_id = folder.uri.rpartition("=")[2]
        typed_df = df.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.schema.items()
            )
        )
        sorted_df = (
            typed_df.sortWithinPartitions(*self._sort_by) if self._sort_by else typed_df
        )
        sorted_df.write.partitionBy(*self._partition_columns).parquet(
            folder.uri, mode="append", compression="zstd"
        )
        written_partitions = _write_folders_by_table[self.path][folder] = (
            self._partitions_in(write_id)
        )

        retained = {
            p: [old_id for old_id in ids if not is_replaced(p, old_id)]
            for p, ids in current.partitions.items()
        }
        partitions = {
            value: write_ids for value, write_ids in retained.items() if write_ids
        }
        for value in written_partitions:
            partitions[value] = [*partitions.get(value, []), write_id]
        batches = current.batches | (
            {batch_id.writer: {"number": batch_id.number, "write": write_id}}
            if batch_id
            else {}
        )
        next_version = TableVersion(current.number + 1, partitions, batches)
        self._versions.publish_text(
            f"{next_version.number}.json", json.dumps(asdict(next_version))
        )
        return self._scan([self._folder(write_id)])

    def _partitions_in(self, write_id: str) -> list[str]:
        if not self.partition_by:
            return [""]
        prefix = f"{self.partition_by}="
        names = Folder(self.spark.sparkContext, self._folder(write_id)).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _latest_number(self) -> int:
        # Version numbers are contiguous, so exponential search finds the latest in a few probes, even in a long history.
        number, stride = 0, 1
        while stride:
            if self._versions.contains(f"{number + stride}.json"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _folder(self, write_id: str, value: str = "") -> str:
        return f"{self.path}/write={write_id}" + (
            f"/{self.partition_by}={value}" if value else ""
        )

    def _folders(self, version: TableVersion) -> set[str]:
        return {
            self._folder(write_id, value)
            for value, write_ids in version.partitions.items()
            for write_id in write_ids
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._open(folders).selectExpr(*self.schema)

    def _open(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**self.schema, "write": "string"}))
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(without_wildcards, folders))
