"""Reconstruct and audit source tables from the CDC topic and dumps, independently of routing rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions import json_values as J
from dimloom.functions.evaluation import evaluate_once
from dimloom.functions.text import map_lookup
from dimloom.operators.envelopes import (
    BOOTSTRAP_INSERT,
    DELETE,
    INSERT,
    UPDATE,
    once,
    payload,
    payload_field,
    with_payload,
)
from dimloom.operators.links import follow_links
from dimloom.operators.ordered import Timeline
from dimloom.operators.rules import LOG_START
from dimloom.workspace import broadcast_pinned, materialize, pin

BOOTSTRAP_START = "bootstrap-start"
BOOTSTRAP_COMPLETE = "bootstrap-complete"
BOOTSTRAP_TYPES = (BOOTSTRAP_START, BOOTSTRAP_INSERT, BOOTSTRAP_COMPLETE)
DEFAULT_KEY = "id"

# Maps the topic's change types to Debezium operation codes.
_FEED_OPS = {INSERT: "c", BOOTSTRAP_INSERT: "r", UPDATE: "u", DELETE: "d"}

_SOURCE_ROW_KEY = ["row_key", "source_table"]
# Rows with more distinct field lists (shapes) than this are compacted per field.
_MAX_SHAPES = 64


def _key_field(key_fields: Mapping[str, str]) -> Column:
    """Look up the name of a change's primary key field in `key_fields`, defaulting to `id`."""
    return F.coalesce(map_lookup(F.col("source_table"), key_fields), F.lit(DEFAULT_KEY))


def dump_position(dump: DataFrame) -> int:
    """Return the log position at which a dump was taken, or `LOG_START` if the dump is empty."""
    return dump.agg(F.coalesce(F.max("read_seq"), F.lit(LOG_START))).first()[0]


def parse_dump(dump: DataFrame) -> DataFrame:
    """Parse dump rows into inserts sequenced by row number; `data` is null for malformed rows."""
    parsed = J.with_parsed_json(dump, "data", F.col("row_json"))
    rows = evaluate_once(parsed, "data", J.exact_members(F.col("data")))
    return rows.withColumns({"seq": F.col("row_no"), "op": F.lit(INSERT)})


def snapshot_then_tail(dump: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Build a table's CDC feed: snapshot rows as reads, then later changes with before and after images."""
    snapshot_seq = dump_position(dump)
    table_filter = F.col("source_table") == table
    snapshot = (
        parse_dump(dump.where(table_filter).dropDuplicates(["row_no"]))
        .where(F.col("data").isNotNull())
        .withColumns({"seq": F.lit(snapshot_seq).cast("bigint"), "op": F.lit("r")})
        .select("seq", "row_no", "op", F.col("data").alias("image"))
    )
    incremental_changes = changes.where(
        table_filter & (F.col("seq") > snapshot_seq)
    ).select(
        "seq",
        map_lookup(F.col("op"), _FEED_OPS).alias("op"),
        payload().alias("image"),
        F.when(F.col("op") == UPDATE, payload("old")).alias("old"),
    )
    image, old = F.col("image"), F.col("old")
    before_values = F.transform(
        J.sorted_names(image),
        lambda name: F.when(F.map_contains_key(old, name), old[name]).otherwise(
            image[name]
        ),
    )
    return snapshot.unionByName(
        once(incremental_changes), allowMissingColumns=True
    ).select(
        "seq",
        "row_no",
        "op",
        image[DEFAULT_KEY].alias("row_key"),
        J.sorted_names(image).alias("field_names"),
        F.when(F.col("op").isin("u", "d"), before_values).alias("before_values"),
        F.when(F.col("op") != "d", J.sorted_values(image)).alias("after_values"),
    )


def _latest_per_shape(images: DataFrame) -> DataFrame:
    """Return the latest `texts`, `seq` and `cleared` position for each row and field list (`names`)."""
    group_keys = [*_SOURCE_ROW_KEY, "names"]
    # Arrays force a sort-based aggregation; the hash gives the sort a high-cardinality leading key.
    return (
        images.groupBy(F.xxhash64(*group_keys).alias("_sort_prefix"), *group_keys)
        .agg(
            F.max_by("texts", "seq").alias("texts"),
            F.max("seq").alias("seq"),
            F.max("cleared").alias("cleared"),
        )
        .drop("_sort_prefix")
    )


def _compact_row_images(images: DataFrame) -> DataFrame:
    """Compact each row to at most `_MAX_SHAPES` images, falling back to one per field plus one with no fields."""
    images = materialize(_latest_per_shape(images), "row_images")
    shape_counts = images.groupBy(*_SOURCE_ROW_KEY).count()
    skewed_keys = pin(
        shape_counts.where(F.col("count") > _MAX_SHAPES).drop("count"), "crowded_rows"
    )
    if skewed_keys.isEmpty():
        return images
    skewed_images, regular_images = (
        images.join(broadcast_pinned(skewed_keys), _SOURCE_ROW_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    field = F.col("field")
    single_field_arrays = {
        name: F.when(field.isNotNull(), F.array(field[name]))
        for name in ("names", "texts")
    }
    skewed_images = skewed_images.withColumn(
        "field", F.explode_outer(F.arrays_zip("names", "texts"))
    ).withColumns(single_field_arrays)
    return regular_images.unionByName(_latest_per_shape(skewed_images))


def mirror_tables(changes: DataFrame, key_fields: Mapping[str, str]) -> DataFrame:
    """Reconstruct the current rows of every source table, applying null overwrites and primary key changes.

    A change supersedes its row's earlier changes with the same fields, so images are aggregated and shuffled
    without being exploded. A delete or an insert discards the row's older values, and a primary key change
    does the same for the old key.
    """
    op = F.col("op")
    row_key = F.col("row_key")
    old_key = F.col("former_key")
    seq = F.col("seq")
    keyed_changes = with_payload(
        changes.where(F.col("source_table").isNotNull())
    ).select(
        "source_table",
        F.col("data")[_key_field(key_fields)].alias("row_key"),
        F.when(op == UPDATE, payload("old"))[_key_field(key_fields)].alias(
            "former_key"
        ),
        "data",
        "seq",
        "op",
    )
    is_old_key = F.col("vacated") == 1
    after_image = F.when(~is_old_key & (op != DELETE), F.col("data"))
    images = (
        keyed_changes.where(row_key != "")
        .select("*", F.posexplode(F.array(row_key, old_key)).alias("vacated", "target"))
        .where(~is_old_key | (F.col("target") != row_key))
        .select(
            F.col("target").alias("row_key"),
            "source_table",
            F.map_keys(after_image).alias("names"),
            F.map_values(after_image).alias("texts"),
            "seq",
            F.when(is_old_key | (op != UPDATE), seq).alias("cleared"),
        )
    )
    is_upsert = F.col("names").isNotNull()
    cleared_seq = F.col("cleared")
    live_rows = (
        _compact_row_images(images)
        .groupBy(*_SOURCE_ROW_KEY)
        .agg(
            F.collect_list(F.when(is_upsert, F.struct("seq", "names", "texts"))).alias(
                "images"
            ),
            F.max(F.when(is_upsert, seq)).alias("seq"),
            F.coalesce(F.max(cleared_seq), F.lit(LOG_START)).alias("cleared"),
        )
        .where(seq >= cleared_seq)
    )

    def image_to_cells(image: Column) -> Column:
        return F.zip_with(
            image["names"],
            image["texts"],
            lambda name, text: F.struct(
                name.alias("name"), image["seq"].alias("seq"), text.alias("text")
            ),
        )

    live_images = F.filter("images", lambda image: image["seq"] >= cleared_seq)
    live_rows = evaluate_once(
        live_rows,
        "cells",
        F.sort_array(F.flatten(F.transform(live_images, image_to_cells))),
    )
    latest_cells = F.filter(
        "cells",
        lambda cell, index: ~cell["name"].eqNullSafe(F.get("cells", index + 1)["name"]),
    )
    return live_rows.withColumn("fields", latest_cells).select(
        "source_table",
        "row_key",
        F.col("fields.name").alias("field_names"),
        F.col("fields.text").alias("field_values"),
        "seq",
    )


def audit_gaps(changes: DataFrame) -> DataFrame:
    """Return the `old` values in updates that do not match the row's previous change.

    Each mismatch indicates a lost or replayed message. Updates that change the primary key are not checked.
    """
    events = (
        with_payload(changes)
        .select(
            "seq",
            "source_table",
            F.col("data")[DEFAULT_KEY].alias("row_key"),
            F.when(F.col("op") != DELETE, F.col("data")).alias("fields"),
            F.when(F.col("op") == UPDATE, payload("old")).alias("claims"),
        )
        .where(F.col("source_table").isNotNull() & (F.col("row_key") != ""))
    )
    timeline = Timeline.of(
        materialize(once(events), "row_changes"),
        ["row_key", "source_table"],
        F.col("seq"),
    )
    previous_image = F.col("before.fields")
    field = F.col("field")
    return (
        timeline.previous(before=F.struct("seq", "fields"))
        .rows.where(~F.map_contains_key("claims", DEFAULT_KEY))
        .select(
            "seq",
            "source_table",
            "row_key",
            "before",
            F.explode("claims").alias("field", "claimed_value"),
        )
        .where(
            F.map_contains_key(previous_image, field)
            & ~F.col("claimed_value").eqNullSafe(previous_image[field])
        )
        .select(
            "seq",
            "field",
            "source_table",
            "row_key",
            F.col("before.seq").alias("previous_seq"),
            "claimed_value",
            previous_image[field].alias("previous_value"),
        )
    )


def summarise_bulk_loads(
    envelopes: DataFrame, database: str, key_fields: Mapping[str, str]
) -> DataFrame:
    """Return each bulk load's start and end positions, status, row count and distinct key count."""
    op = F.col("op")
    is_marker = op.isin(BOOTSTRAP_START, BOOTSTRAP_COMPLETE)
    is_data_row = op == BOOTSTRAP_INSERT
    events = envelopes.where(
        (F.col("database_name") == database)
        & F.col("source_table").isNotNull()
        & (is_marker | (is_data_row & F.col("is_valid")))
    ).select(
        "seq",
        "source_table",
        "op",
        F.when(is_data_row, payload_field(_key_field(key_fields))).alias("row_key"),
    )
    timeline = Timeline.of(
        materialize(once(events), "bulk_load_events"), ["source_table"], F.col("seq")
    )
    # A start marker can belong to two loads: the one it begins and the unfinished one it supersedes.
    load_start_seqs = F.array(
        F.when(op == BOOTSTRAP_START, F.col("seq")),
        F.when(F.col("marker.op") == BOOTSTRAP_START, F.col("marker.seq")),
    )
    status = (
        F.when(F.col("completed"), "complete")
        .when(F.col("end_seq").isNotNull(), "superseded")
        .otherwise("open")
    )
    return (
        timeline.previous(marker=F.when(is_marker, F.struct("seq", "op")))
        .rows.withColumn("start_seq", F.explode(load_start_seqs))
        .where(F.col("start_seq").isNotNull())
        .groupBy("start_seq", "source_table")
        .agg(
            F.max(
                F.when(is_marker & (F.col("seq") > F.col("start_seq")), F.col("seq"))
            ).alias("end_seq"),
            F.bool_or(op == BOOTSTRAP_COMPLETE).alias("completed"),
            F.count_if(is_data_row).alias("rows_sent"),
            F.count_distinct(F.nullif("row_key", F.lit(""))).alias("distinct_keys"),
        )
        .select(
            "start_seq",
            "source_table",
            "end_seq",
            status.alias("status"),
            "rows_sent",
            "distinct_keys",
        )
    )


def resolve_key_chains(changes: DataFrame) -> DataFrame:
    """Return each primary key change with the row's final key and the number of key changes to reach it."""
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    updates = changes.where((F.col("op") == UPDATE) & F.col("source_table").isNotNull())
    updates_with_old_key = updates.where(
        J.text(F.col("envelope"), "old", DEFAULT_KEY).isNotNull()
    )
    key_changes = (
        with_payload(with_payload(updates_with_old_key), "old")
        .withColumns(
            {
                "old_key": F.col("old")[DEFAULT_KEY],
                "new_key": F.col("data")[DEFAULT_KEY],
            }
        )
        .select("seq", "source_table", old_key, new_key)
        .where((old_key != "") & (new_key != "") & (old_key != new_key))
    )
    key_changes = materialize(once(key_changes), "key_moves")
    # Link each key change to its successor: the next change whose old key matches this one's new key.
    key_events = key_changes.select(
        "*", F.posexplode(F.array(new_key, old_key)).alias("leaves", "key")
    )
    timeline = Timeline.of(key_events, ["key", "source_table"], F.col("seq"))
    linked_changes = timeline.following(
        link=F.when(F.col("leaves") == 1, F.col("seq"))
    ).rows.where(F.col("leaves") == 0)
    chains = follow_links(
        linked_changes.select(
            F.col("seq").alias("node"), "link", new_key.alias("label")
        )
    )
    final_keys = chains.select(
        F.col("node").alias("seq"),
        F.col("end").alias("final_key"),
        (F.col("hops") + 1).cast("int").alias("moves"),
    )
    return key_changes.join(final_keys, "seq")


def schema_drift(fields: DataFrame) -> DataFrame:
    """Aggregate `field_shapes` output into occurrence counts and `seq` ranges per table, field and JSON type."""
    type_stats = fields.groupBy("source_table", "field", "json_kind").agg(
        F.count("*").alias("occurrences"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max("chars").alias("max_chars"),
        # Every change has exactly one first field, so these counts sum to the table's change count.
        F.count_if(F.col("field_no") == 0).alias("first_fields"),
    )
    non_null_type_count = F.count_if(F.col("json_kind") != "null").over(
        Window.partitionBy("source_table", "field")
    )
    type_stats = materialize(
        type_stats.withColumn("mixed_kinds", non_null_type_count > 1), "field_kinds"
    )
    table_totals = type_stats.groupBy(F.col("source_table").alias("_table")).agg(
        F.sum("first_fields").alias("table_changes")
    )
    return type_stats.join(
        table_totals, F.col("source_table").eqNullSafe(F.col("_table"))
    ).select(
        *type_stats.drop("first_fields", "mixed_kinds").columns,
        "table_changes",
        "mixed_kinds"
    )
