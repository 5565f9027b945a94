"""The dimension store: keyed tables of sparse cells, and their catalog.

Each table has its own Parquet directories, whose files hold sorted ranges of row keys. A merge appends files,
and a delete, prune or drop rewrites only the affected files.

The files store the entries described in `operators.cells`. Tombstones are retained because they are the only
thing that stops a late-arriving change from restoring a deleted row.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dimloom.config import DEFAULT_CONFIG
from dimloom.functions.text import map_lookup
from dimloom.operators.cells import (
    ROW_KEY_COLUMNS,
    is_tombstone,
    live_cells,
    compact_entries,
)
from dimloom.operators.rules import LOG_START
from dimloom.operators.skew import filter_by_keys
from dimloom.sinks.folders import as_struct
from dimloom.sinks.tables import VERSION, VersionedTable
from dimloom.workspace import broadcast_if_small, materialize

_log = logging.getLogger(__name__)

_ENTRIES_SCHEMA = (
    "sink_table string, row_key string, family string, qualifier string, value string, seq bigint, "
    "written_at timestamp"
)
_CATALOG_SCHEMA = (
    "name_space string, table_name string, families array<string>, created_seq bigint"
)


@dataclass
class Catalog:
    """Tracks which tables exist, and which entries in the store's namespace were invalidated by a table drop.

    Attributes:
        tables: each table's `families` and `created_seq`, keyed by namespace and table name.
        resets: per table, the log position of the last processed reset.
        min_seq: per table, the log position below which entries are invalid, regardless of arrival time.
        min_version: per table, the store version below which entries are invalid, regardless of log position.
    """

    namespace: str
    version: int
    tables: dict[str, dict[str, dict]] = field(default_factory=dict)
    resets: dict[str, int] = field(default_factory=dict)
    min_seq: dict[str, int] = field(default_factory=dict)
    min_version: dict[str, int] = field(default_factory=dict)

    def create_table(
        self,
        name: str,
        families: Sequence[str],
        seq: int | None = None,
        namespace: str | None = None,
    ) -> None:
        """Create a table if it does not exist. An existing table and its column families are left unchanged."""
        if not families:
            raise ValueError(f"table {name!r} needs at least one column family")
        self.register(name, list(dict.fromkeys(families)), seq, namespace)

    def register(
        self,
        name: str,
        families: list[str],
        seq: int | None = None,
        namespace: str | None = None,
    ) -> None:
        """Register a table definition as is, unless the table already exists."""
        namespace_tables = self.tables.setdefault(
            self.namespace if namespace is None else namespace, {}
        )
        if name not in namespace_tables:
            _log.info("creating table %s with families %s", name, families)
            namespace_tables[name] = {"families": families, "created_seq": seq}

    def drop_table(self, name: str, seq: int | None = None) -> None:
        """Drop a table if it exists, invalidating its current entries or, given `seq`, all entries before it."""
        if self.tables.get(self.namespace, {}).pop(name, None):
            _log.info("dropping table %s", name)
        if seq is None:
            self.min_version[name] = self.version + 1
        else:
            self.min_seq[name] = max(seq, self.min_seq.get(name, seq))

    def follow(self, states: Iterable[Row], shared_order: bool = True) -> None:
        """Drop and create tables to match `RuleSet.table_states`. This is idempotent.

        Without a `shared_order` between rules and changes, a reset truncates the table's current contents.
        """
        for state in states:
            name = state.sink_table
            if state.reset_seq is not None and state.reset_seq > self.resets.get(
                name, LOG_START
            ):
                self.drop_table(name, state.reset_seq if shared_order else None)
                self.resets[name] = state.reset_seq
            if state.families and state.reset_seq == self.resets.get(name):
                self.create_table(name, state.families, state.created_seq)

    def stored(self) -> dict:
        """Serialize the catalog for storage as a property of the store's table."""
        return {
            key: value
            for key, value in asdict(self).items()
            if key not in ("namespace", "version")
        }

    def waive_resets(self, states: Iterable[Row]) -> None:
        """Mark the resets in `RuleSet.table_states` as processed, so that `follow` skips them."""
        self.resets |= {
            state.sink_table: state.reset_seq
            for state in states
            if state.reset_seq is not None
        }


class DimensionStore:
    """Stores the dimension tables of one namespace under a single path."""

    def __init__(
        self, spark: SparkSession, path: str, namespace: str = DEFAULT_CONFIG.namespace
    ):
        self._spark = spark
        self.namespace = namespace
        self.table = VersionedTable(
            spark,
            path,
            _ENTRIES_SCHEMA,
            self._settle,
            ROW_KEY_COLUMNS,
            folder_by="sink_table",
        )

    def catalog(self) -> Catalog:
        """Return a copy of the catalog. Use `altering` to modify it."""
        stored = deepcopy(self.table.properties.get("catalog", {}))
        return Catalog(self.namespace, self.table.version, **stored)

    @contextmanager
    def altering(self) -> Iterator[Catalog]:
        """Open a catalog transaction. Changes are committed atomically on exit, or discarded on error."""
        catalog = self.catalog()
        yield catalog
        if catalog != self.catalog():
            self.table.publish(catalog=catalog.stored())

    def listing(self) -> DataFrame:
        """List each table with its column families, the position of the rule that created it and its cell count."""
        definitions = [
            {"name_space": namespace, "table_name": name, **definition}
            for namespace, tables in self.catalog().tables.items()
            for name, definition in tables.items()
        ]
        tables = self._spark.createDataFrame(
            pa.Table.from_pylist(
                definitions, to_arrow_schema(as_struct(_CATALOG_SCHEMA))
            )
        )
        cell_counts = (
            self.cells()
            .groupBy(F.col("sink_table").alias("table_name"))
            .agg(F.count("*").alias("cell_count"))
        )
        cell_counts = cell_counts.withColumn("name_space", F.lit(self.namespace))
        return tables.join(cell_counts, ["name_space", "table_name"], "left").fillna(
            0, "cell_count"
        )

    def entries(self, tables: Collection[str] | None = None) -> DataFrame:
        """Return the tables' uncompacted entries, at most a few per cell key."""
        return self.table.scan(tables).where(self._outlives_drops())

    def settled_entries(
        self, tables: Collection[str] | None = None, row_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return live cells and latest tombstones, optionally filtered by `tables` and single-column `row_keys`."""
        entries = self.entries(tables)
        return self.table.settled(
            entries
            if row_keys is None
            else filter_by_keys(entries, row_keys.toDF("row_key"))
        )

    def cells(
        self, tables: Collection[str] | None = None, row_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return live cells. Synced cells carry the `seq` of their last write; loaded cells keep their `written_at`."""
        return live_cells(self.settled_entries(tables, row_keys))

    def get(self, table: str, row_key: str) -> DataFrame:
        """Look up one row's cells, using partition pruning on the table and file statistics on the key."""
        return self.cells([table]).where(F.col("row_key") == row_key)

    def load(self, cells: DataFrame, tables: DataFrame | None = None) -> None:
        """Bootstrap a new store from existing cells, which are treated as older than every change and rule.

        If `tables` provides a catalog listing, cells of unlisted tables are skipped. Otherwise, the
        tables and their column families are inferred from the cells.
        """
        if not self.table.is_new:
            raise ValueError("cells can only be loaded into a new store")
        if tables is None:
            families = F.sort_array(F.collect_set("family")).alias("families")
            tables = cells.groupBy(F.col("sink_table").alias("table_name")).agg(
                families
            )
            tables = tables.withColumn("name_space", F.lit(self.namespace))
        with self.altering() as catalog:
            for table in tables.collect():
                catalog.register(
                    table.table_name, table.families, namespace=table.name_space
                )
        cells_to_load = cells.where(
            F.col("sink_table").isin(*catalog.tables.get(self.namespace, ()))
        )
        self.table.replace(cells_to_load.withColumn("seq", F.lit(LOG_START)))

    def merge(
        self, entries: DataFrame, batch: str | None = None, **properties: object
    ) -> None:
        """Upsert and delete by appending the output of `cells.get_latest_entries`, without reading stored cells."""
        self.table.append(_to_store_schema(entries), batch, **properties)

    def compact(self, entries: DataFrame | None = None) -> None:
        """Compact the store, merging in `entries` if given, so that reads are plain scans.

        Afterwards, each file holds one row key range of one table, and dropped data is physically removed.
        """
        combined = self.entries().drop(VERSION)
        if entries is not None:
            combined = combined.unionByName(_to_store_schema(entries))
        self.table.replace(
            compact_entries(combined.repartitionByRange(*ROW_KEY_COLUMNS))
        )
        self.table.vacuum()

    def remove_cells(
        self,
        mark_deleted: Callable[[DataFrame], DataFrame],
        tables: Collection[str] | None = None,
    ) -> None:
        """Rewrite files to delete every cell version that `mark_deleted` flags as `doomed`. Tombstones are kept."""
        self.table.remove(
            lambda rows: mark_deleted(rows).withColumn(
                "doomed", F.col("doomed") & ~is_tombstone()
            ),
            tables,
        )

    def create_table(self, name: str, families: Sequence[str]) -> None:
        with self.altering() as catalog:
            catalog.create_table(name, families)

    def drop_table(self, name: str) -> None:
        """Drop a table if it exists, and purge its files."""
        with self.altering() as catalog:
            if name in catalog.tables.get(self.namespace, ()):
                catalog.drop_table(name)
        self.purge_dropped()

    def purge_dropped(self) -> None:
        """Purge the files of dropped tables. Dropping a table in the catalog is only a soft delete."""
        catalog = self.catalog()
        if dropped_tables := {*catalog.min_seq, *catalog.min_version}:
            self.table.remove(
                lambda rows: rows.withColumn("doomed", ~self._outlives_drops()),
                dropped_tables,
            )

    def delete_rows(self, keys: DataFrame) -> None:
        """Delete entire rows by `sink_table` and `row_key`. Unknown and duplicate keys are allowed."""
        delete_keys = materialize(
            keys.select(*ROW_KEY_COLUMNS)
            .dropna()
            .distinct()
            .withColumn("doomed", F.lit(True)),
            "deleted_rows",
        )
        tables, min_key, max_key = delete_keys.agg(
            F.collect_set("sink_table"), F.min("row_key"), F.max("row_key")
        ).first()
        delete_keys = broadcast_if_small(delete_keys)
        # The range predicate does not affect the result, but enables file skipping.
        should_delete = F.col("doomed") & F.col("row_key").between(min_key, max_key)
        self.remove_cells(
            lambda rows: rows.join(
                delete_keys, list(ROW_KEY_COLUMNS), "left"
            ).withColumn("doomed", should_delete),
            tables,
        )

    def _settle(self, entries: DataFrame) -> DataFrame:
        return compact_entries(entries.where(self._outlives_drops()))

    def _outlives_drops(self) -> Column:
        catalog = self.catalog()
        min_seq, min_version = (
            F.coalesce(map_lookup(F.col("sink_table"), lower_bounds), F.lit(LOG_START))
            for lower_bounds in (catalog.min_seq, catalog.min_version)
        )
        return (F.col("seq") >= min_seq) & (F.col(VERSION) >= min_version)


def _to_store_schema(entries: DataFrame) -> DataFrame:
    """Conform change entries to the store's file schema."""
    return entries.withColumn("written_at", F.lit(None).cast("timestamp"))
