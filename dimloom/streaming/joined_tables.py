"""Joined tables that are updated incrementally when either side changes.

Each table is sorted by its join key, so a batch scans only the ranges that contain its keys and writes only
the affected rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.cells import (
    ROW_PARTITION_COLUMNS,
    cell_value,
    select_dimension,
    pivot,
)
from dimloom.operators.envelopes import INSERT, parse_valid_changes, with_payload
from dimloom.operators.skew import lookup, filter_by_keys
from dimloom.shop import BRAND, INFO_FAMILY, SKU
from dimloom.shop.events import EVENT_TABLES, EVENTS_SCHEMA, with_events
from dimloom.sinks.store import DimensionStore
from dimloom.sinks.tables import VersionedTable, first_per_key, keyed_table
from dimloom.streaming.runner import RunningJob, StreamOptions, start_batches
from dimloom.workspace import cached

_HEADER_FIELDS_SCHEMA = "header_seq bigint, user_key string, store_key string"
_LINES_SCHEMA = f"line_key string, line_seq bigint, sku_key string, order_key string, {_HEADER_FIELDS_SCHEMA}"
_PRODUCTS_SCHEMA = (
    "sku_key string, sku_name string, price string, brand_key string, brand_name string, present boolean, "
    "product_version bigint"
)


class _OrderHeaders:
    """Stores each order's first insert, to join with rows that arrive any time before or after it.

    Both sides are buffered in tables instead of stream-stream join state, which would grow without bound and
    skew a very large order onto a single task.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.earliest = F.asc_nulls_last("header_seq")
        self._table = keyed_table(
            spark,
            path,
            f"order_key string, {_HEADER_FIELDS_SCHEMA}",
            ["order_key"],
            [self.earliest],
        )

    def join_into(
        self,
        target: VersionedTable,
        df: DataFrame,
        dependent_df: DataFrame,
        changes: DataFrame,
        batch_id: str,
    ) -> None:
        """Store the order headers in `changes`, then append rows joined with their headers to `target`.

        This covers the new rows in `df` and the existing target rows in `dependent_df` whose header arrived in
        this batch. `changes` must have a `data` column.
        """
        data = F.col("data")
        header = F.struct(
            F.col("seq").alias("header_seq"), data["user_id"], data["store_id"]
        )
        headers = (
            changes.where((F.col("source_table") == "order") & (F.col("op") == INSERT))
            .groupBy(data["id"].alias("order_key"))
            .agg(F.min(header.cast(f"struct<{_HEADER_FIELDS_SCHEMA}>")).alias("header"))
            .select("order_key", "header.*")
        )
        self._table.append(headers, batch_id)
        if not target.is_new:
            df = df.unionByName(
                filter_by_keys(
                    dependent_df.select(*df.columns), headers.select("order_key")
                )
            )
        with cached(df.distinct()) as pending_df:
            with cached(
                self._table.settled(
                    filter_by_keys(self._table.scan(), pending_df.select("order_key"))
                )
            ) as matched_headers:
                target.append(
                    lookup(pending_df, matched_headers, ["order_key"]), batch_id
                )


class OrderLines:
    """Order lines joined with their order header. Inserts are deduplicated by ID, keeping the lowest `seq`."""

    def __init__(self, spark: SparkSession, path: str):
        self._headers = _OrderHeaders(spark, f"{path}/headers")
        self._prefer = [F.asc("line_seq"), self._headers.earliest]
        self._lines = keyed_table(
            spark,
            f"{path}/lines",
            _LINES_SCHEMA,
            ["order_key", "line_key"],
            self._prefer,
        )

    def start(
        self, changes: DataFrame, database: str, options: StreamOptions
    ) -> RunningJob:
        inserts = with_payload(
            parse_valid_changes(changes, database, ["order", "order_line"]).where(
                F.col("op") == INSERT
            )
        )
        inserts_with_id = inserts.where(F.col("data")["id"] != "").select(
            "seq", "source_table", "op", "data"
        )
        return start_batches(inserts_with_id, self._write, options)

    def read(self) -> DataFrame:
        has_header = F.col("header_seq").isNotNull().alias("has_header")
        lines = first_per_key(self._lines.scan(), ["line_key"], self._prefer)
        return lines.select(
            "line_key", "order_key", "sku_key", has_header, "user_key", "store_key"
        )

    def _write(self, inserts: DataFrame, batch_id: str) -> None:
        with cached(inserts):
            lines = inserts.where(F.col("source_table") == "order_line").selectExpr(
                "data.id AS line_key",
                "seq AS line_seq",
                "data.sku_id AS sku_key",
                "data.order_id AS order_key",
            )
            self._headers.join_into(
                self._lines, lines, self._lines.scan(), inserts, batch_id
            )


class BusinessEvents:
    """The detail layer: the topic's `shop.events`, enriched with their user and partitioned by event type.

    An event without a user falls back to its order's user. Byte-identical messages are deduplicated, keeping
    the lowest `seq`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._headers = _OrderHeaders(spark, f"{path}/headers")
        keys = ["event_type", "order_key", "digest"]
        order_by = [F.asc("seq"), self._headers.earliest]
        self._events = keyed_table(
            spark,
            f"{path}/events",
            f"{EVENTS_SCHEMA}, {_HEADER_FIELDS_SCHEMA}",
            keys,
            order_by,
            "event_type",
        )

    def start(
        self, changes: DataFrame, database: str, options: StreamOptions
    ) -> RunningJob:
        return start_batches(
            with_events(parse_valid_changes(changes, database, EVENT_TABLES)),
            self._write,
            options,
        )

    def read(self, event_type: str | None = None) -> DataFrame:
        """Return the events with their commit times and payloads, optionally filtered by type."""
        events = self._events.settled(
            self._events.scan(None if event_type is None else [event_type])
        )
        user_key = F.coalesce("own_user", "user_key").alias("user_key")
        detail_cols = (
            "order_key",
            "sku_key",
            "quantity",
            "commit_s",
            "field_names",
            "field_values",
        )
        return events.select("seq", "event_type", "row_key", user_key, *detail_cols)

    def _write(self, changes: DataFrame, batch_id: str) -> None:
        with cached(changes):
            events = changes.where(F.col("event_type").isNotNull()).drop(
                "source_table", "op", "data"
            )
            events_without_user = self._events.scan().where(F.col("own_user").isNull())
            self._headers.join_into(
                self._events, events, events_without_user, changes, batch_id
            )


class ProductBrands:
    """Products joined with their brand name. Pass `refresh` to the streaming sync as its `after_write` callback.

    When a brand changes, its rows are rewritten with the new name but their original `product_version`. A stale
    row, whose product has since changed brand or been deleted, is therefore still superseded on read.
    """

    def __init__(self, spark: SparkSession, path: str, store: DimensionStore):
        self._store = store
        self._newest = [F.desc("product_version")]
        self._table = keyed_table(
            spark, path, _PRODUCTS_SCHEMA, ["brand_key", "sku_key"], self._newest
        )

    def refresh(self, entries: DataFrame | None) -> None:
        """Recompute rows whose product or brand changed. Rebuild fully on the first run or if either table is reset."""
        resets = {
            table: seq
            for table, seq in self._store.catalog().resets.items()
            if table in (SKU, BRAND)
        }
        if self._store.table.is_new:
            return
        if resets != self._table.properties.get("resets"):
            with cached(self._products()) as products, cached(self._brands()) as brands:
                self._table.replace(
                    lookup(products, brands, ["brand_key"]), resets=resets
                )
        elif entries is not None:
            changed_products = self._products(
                select_dimension(entries, SKU, row_key="row_key")
            )
            changed_brand_rows = filter_by_keys(
                self._table.scan(),
                select_dimension(entries, BRAND, brand_key="row_key"),
            )
            with cached(
                changed_products.unionByName(
                    changed_brand_rows.select(*changed_products.columns).distinct()
                )
            ) as products:
                with cached(self._brands(products.select("brand_key"))) as brands:
                    self._table.append(lookup(products, brands, ["brand_key"]))

    def read(self) -> DataFrame:
        products = first_per_key(self._table.scan(), ["sku_key"], self._newest).where(
            "present"
        )
        return products.select(
            "sku_key", "sku_name", "price", "brand_key", "brand_name"
        )

    def _products(self, row_keys: DataFrame | None = None) -> DataFrame:
        """Read products from the store, including tombstoned ones, for which `present` is false."""
        columns = {"sku_name": "name", "price": "price", "brand_key": "brand_id"}
        products = (
            self._store.settled_entries([SKU], row_keys)
            .groupBy(*ROW_PARTITION_COLUMNS)
            .agg(
                *[
                    cell_value(INFO_FAMILY, qualifier).alias(name)
                    for name, qualifier in columns.items()
                ],
                F.bool_or(F.col("family").eqNullSafe(INFO_FAMILY)).alias("present"),
            )
        )
        version = F.lit(self._table.version).cast("bigint").alias("product_version")
        return products.select(
            F.col("row_key").alias("sku_key"), *columns, "present", version
        )

    def _brands(self, row_keys: DataFrame | None = None) -> DataFrame:
        brands = pivot(self._store.cells([BRAND], row_keys), INFO_FAMILY, ["name"])
        return select_dimension(brands, BRAND, brand_key="row_key", brand_name="name")
