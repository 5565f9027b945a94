"""Merge-on-read Parquet tables that support upserts.

Plain Parquet has no MERGE, and cannot be overwritten while it is being read. Each write therefore goes to a
new directory, and a small versioned JSON manifest, written last, lists the directories that make up the table.
Write cost depends only on the rows written; readers merge the directories, and compaction limits their number.

Each file holds a sorted key range of bounded size. Parquet statistics let lookups skip to the right file
and page, and deletes rewrite only the files that contain the affected rows.

A table supports one writer at a time. An instance sees the snapshot it was opened at, plus its own writes.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimloom.config import MAX_FILE_ROWS
from dimloom.files import Location, unique_name
from dimloom.functions.text import folder_name
from dimloom.sinks.folders import FOLDER, as_struct, empty_dataframe

# Column holding the table version in which a row was written.
VERSION = "_version"
# Minimum number of directories to merge in a compaction.
MERGE_WIDTH = 8

_FILE = "_file"
_PAGE_ROWS = 1000
# Data directories and manifests written by this process. No other paths are ever deleted.
_MADE_HERE: set[str] = set()


@dataclass(frozen=True)
class _Manifest:
    """A table version: its directories (oldest first) with sizes in bytes, and the `superseded` files to exclude."""

    folders: dict[str, int] = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)
    settled: bool = True
    batch: str | None = None
    properties: dict = field(default_factory=dict)


class VersionedTable:
    """A table stored in immutable directories, with a `settle` function that merges rows across writes.

    `settle` must give the same result however its input is grouped, like a max or a sum.
    Files are sorted by `keys`, so the lookup key should come first. `folder_by` is an optional
    partition column, with one subdirectory per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        settle: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        folder_by: str | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = as_struct(schema)
        self._settle = settle
        self._keys = keys
        self._folder_by = folder_by
        self.version = self._latest_version()
        manifest_data = (
            json.loads((self._root / self._manifest_name()).read_text())
            if self.version
            else {}
        )
        self._manifest = _Manifest(**manifest_data)

    @property
    def properties(self) -> dict:
        """Small metadata values that are committed atomically with the data."""
        return self._manifest.properties

    @property
    def is_new(self) -> bool:
        """Whether no data write has been committed yet."""
        return not self._manifest.folders

    def holds(self, batch: str | None) -> bool:
        """Return whether a micro-batch was already appended. Only the last batch is ever redelivered."""
        return batch is not None and batch == self._manifest.batch

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return unmerged rows with `VERSION`, optionally limited to the `folder_by` values in `partitions`."""
        return self._scan(partitions).drop(_FILE)

    def settled(self, rows: DataFrame) -> DataFrame:
        """Merge scanned rows, unless the table is already fully compacted."""
        return (rows if self._manifest.settled else self._settle(rows)).select(
            *self._schema.names
        )

    def read(self) -> DataFrame:
        return self.settled(self.scan())

    def append(
        self, rows: DataFrame, batch: str | None = None, **properties: object
    ) -> None:
        """Atomically append rows and update properties, unless the batch was already committed."""
        if self.holds(batch):
            return
        # Rebalance by the partition column to avoid writing a small file per partition and task.
        rebalanced = (
            rows.hint("rebalance", self._folder_by) if self._folder_by else rows
        )
        folders = self._manifest.folders | self._write(self._stamped(rebalanced))
        batch = batch or self._manifest.batch
        self._commit(
            folders=folders,
            settled=False,
            batch=batch,
            properties=self.properties | properties,
        )
        self._compact_if_needed()

    def replace(self, rows: DataFrame, **properties: object) -> None:
        """Overwrite the table with already merged rows, which may be derived from the table itself."""
        self._commit(
            folders=self._write(self._stamped(rows)),
            settled=True,
            properties=self.properties | properties,
        )

    def publish(self, **properties: object) -> None:
        self._commit(properties=self.properties | properties)

    def remove(
        self,
        mark_deleted: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete the scanned rows that `mark_deleted` flags as `doomed`, rewriting only the affected files."""
        files = [
            name
            for (name,) in mark_deleted(self._scan(partitions))
            .where("doomed")
            .select(_FILE)
            .distinct()
            .collect()
        ]
        if files:
            remaining_rows = mark_deleted(
                self._scan().where(F.col(_FILE).isin(files))
            ).where(~F.col("doomed").eqNullSafe(True))
            rewritten = {} if remaining_rows.isEmpty() else self._write(remaining_rows)
            self._commit(
                folders=self._manifest.folders | rewritten,
                superseded=[*self._manifest.superseded, *files],
            )
        self.vacuum()

    def obsolete_paths(self) -> list[str]:
        """List unreferenced paths for a retention job to delete, excluding writes newer than this snapshot."""
        commit_folders = self._root.names("data/commit=[0-9]*")
        folders = {
            f"data/{name}"
            for name in commit_folders
            if _parse_version(name) <= self.version
        }
        old_manifests = {
            f"versions/{name}"
            for name in self._versions()
            if _parse_version(name) < self.version
        }
        superseded_files = {
            name for name in self._manifest.superseded if (self._root / name).exists()
        }
        unreferenced_folders = folders - set(
            map(_top_level_entry, self._manifest.folders)
        )
        return [
            f"{self._root.path}/{name}"
            for name in sorted(unreferenced_folders | old_manifests | superseded_files)
        ]

    def vacuum(self) -> None:
        """Delete the `obsolete_paths` written by any table instance in this process."""
        self._check_sole_writer()
        for path in self.obsolete_paths():
            if (
                f"{self._root.path}/{_top_level_entry(path.removeprefix(f'{self._root.path}/'))}"
                in _MADE_HERE
            ):
                Location(self._spark, path).remove()
                _MADE_HERE.discard(path)

    def _compact_if_needed(self) -> None:
        """Compact a directory with all newer ones once there are enough and their total size is at least its own.

        Sizes then halve from oldest to newest, so the directory count and write amplification
        grow only logarithmically with table size.
        """
        names = list(self._manifest.folders)
        sizes = list(self._manifest.folders.values())
        candidates = (
            i
            for i in range(len(sizes) - MERGE_WIDTH + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        )
        start_index = next(candidates, None)
        if start_index is None:
            return
        # Readers have had since the previous compaction to finish with the directories it replaced.
        self.vacuum()
        rows = self._settle(
            self._scan(folders=names[start_index:])
            .drop(_FILE)
            .repartitionByRange(*self._keys)
        )
        retained_folders = dict(
            zip(names[:start_index], sizes[:start_index], strict=True)
        )
        self._commit(
            folders=retained_folders | self._write(self._stamped(rows)),
            settled=start_index == 0,
        )

    def _scan(
        self,
        partitions: Collection[str] | None = None,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        paths = [
            f"{self._root.path}/{folder}"
            for folder in folders or self._manifest.folders
        ]
        if not paths:
            return empty_dataframe(
                self._spark,
                StructType(
                    [*self._schema, *as_struct(f"{VERSION} bigint, {_FILE} string")]
                ),
            )
        schema = StructType(
            [
                *self._schema,
                *as_struct(f"{VERSION} bigint, commit string, {FOLDER} string"),
            ]
        )
        reader = self._spark.read.schema(schema).options(
            basePath=f"{self._root.path}/data", pathGlobFilter="part-*"
        )
        rows = reader.parquet(*paths).withColumn(
            _FILE, F.substring_index("_metadata.file_path", "/", -4)
        )
        if self._manifest.superseded:
            rows = rows.where(~F.col(_FILE).isin(self._manifest.superseded))
        if partitions is not None:
            partition_filter = F.col(FOLDER).isin(
                [folder_name(F.lit(value)) for value in partitions]
            )
            rows = rows.where(
                partition_filter & F.col(self._folder_by).isin(list(partitions))
            )
        return rows.select(*self._schema.names, VERSION, _FILE)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(VERSION, F.lit(self.version + 1).cast("bigint"))

    def _write(self, rows: DataFrame) -> dict[str, int]:
        folder = unique_name(f"data/commit={self.version + 1}")
        _MADE_HERE.add(f"{self._root.path}/{folder}")
        partition_value = (
            folder_name(F.col(self._folder_by)) if self._folder_by else F.lit("all")
        )
        output_rows = rows.select(
            *self._schema.names, VERSION, partition_value.alias(FOLDER)
        )
        writer = output_rows.sortWithinPartitions(
            FOLDER, *self._keys
        ).write.partitionBy(FOLDER)
        size_options = {
            "maxRecordsPerFile": MAX_FILE_ROWS.get(self._spark),
            "parquet.page.row.count.limit": _PAGE_ROWS,
        }
        writer.options(**size_options).parquet(f"{self._root.path}/{folder}")
        return {folder: (self._root / folder).size()}

    def _versions(self) -> list[str]:
        return self._root.names("versions/*.json")

    def _latest_version(self) -> int:
        return max(map(_parse_version, self._versions()), default=0)

    def _manifest_name(self, ahead: int = 0) -> str:
        return f"versions/{self.version + ahead:012d}.json"

    def _check_sole_writer(self) -> None:
        if self._latest_version() != self.version:
            raise RuntimeError(f"another writer has changed {self._root.path}")

    def _commit(self, **changes: object) -> None:
        self._check_sole_writer()
        manifest, target = replace(
            self._manifest, **changes
        ), self._root / self._manifest_name(ahead=1)
        superseded = [
            name
            for name in manifest.superseded
            if _top_level_entry(name) in manifest.folders
        ]
        manifest = replace(manifest, superseded=superseded)
        target.create_text(json.dumps(asdict(manifest)))
        _MADE_HERE.add(target.path)
        self._manifest, self.version = manifest, self.version + 1


def _parse_version(name: str) -> int:
    """Parse the table version from the name of a data directory or manifest file."""
    return int(re.search(r"\d+", name)[0])


def _top_level_entry(name: str) -> str:
    """Return the data directory or manifest file that a table-relative path belongs to."""
    return "/".join(name.split("/")[:2])


def first_per_key(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate scanned rows by key, keeping the first in `prefer` order and breaking ties by latest version."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*prefer, F.desc(VERSION))
    )
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def keyed_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    keys: Sequence[str],
    prefer: Sequence[Column] = (),
    folder_by: str | None = None,
) -> VersionedTable:
    """Open a table that deduplicates rows with `first_per_key`."""
    return VersionedTable(
        spark,
        path,
        schema,
        lambda rows: first_per_key(rows, keys, prefer),
        keys,
        folder_by,
    )


def totals_table(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: Sequence[str],
    extremes: Mapping[str, Callable[[str], Column]] | None = None,
) -> VersionedTable:
    """Open a table aggregated by key. Non-key columns are summed, unless `extremes` maps them to `min` or `max`."""
    measures = [
        (extremes or {})
        .get(column.name, F.sum)(column.name)
        .cast(column.dataType)
        .alias(column.name)
        for column in as_struct(schema)
        if column.name not in keys
    ]
    return VersionedTable(
        spark, path, schema, lambda rows: rows.groupBy(*keys).agg(*measures), keys
    )
