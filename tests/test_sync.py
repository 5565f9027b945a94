"""Test the batch jobs on a handwritten change log and against the sequential reference model."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dimloom import DailyMerge, Dataset, SyncConfig, Warehouse, backfill, rebuild, sync
from dimloom.plans import dimensions, history, routing
from dimloom.plans.inputs import CELL_COLUMNS
from tests.sequential_model import Replay
from tests.support import (
    START,
    as_rows,
    to_multiset,
    change,
    make_df,
    message,
    read_rows,
    rule,
    rule_edit,
    write_dataset,
)

FEEDS = ("change_messages", "rule_snapshot", "rule_messages")
SNAPSHOT = [
    rule("user", "id,name,level"),
    rule("sku", "id,price,type"),
    rule("store", "id,name"),
    rule("cart", "x"),
]
RULE_EDITS = [
    rule_edit(20, "u", rule("store", "id,city"), rule("store", "id,name")),
    rule_edit(30, "c", rule("brand", "id,name")),
    rule_edit(40, "d", before=rule("brand", "id,name")),
]
# Synthetic change log; message 12 is intentionally malformed.
LOG = [
    change(1, "user", "bootstrap-start", {}),
    change(
        2,
        "user",
        "bootstrap-insert",
        {"id": 1, "name": "Ann", "level": 1, "phone": "555"},
    ),
    change(3, "user", "bootstrap-insert", {"id": 2, "name": "Bo", "level": 2}),
    change(4, "user", "update", {"id": 1, "name": None, "level": 3}),
    change(5, "user", "update", {"id": 1, "name": "", "level": 4}),
    change(6, "user", "delete", {"id": 2, "name": "Bo", "level": 2}),
    change(7, "user", "insert", {"id": 2, "name": "Cy"}),
    change(8, "user", "insert", {"id": 9, "name": "Di"}, database="other"),
    change(9, "order", "insert", {"id": 1}),
    change(10, "sku", "insert", '{"id":7,"price":19.90,"type":"gift"}'),
    change(11, "user", "insert", {"name": "Ed"}),
    message(12, "{oops"),
    message(13, None),
    change(14, "user", "delete", {"id": 404}),
    change(15, "store", "insert", {"id": 1, "name": "North", "city": "Oslo"}),
    change(21, "store", "insert", {"id": 2, "name": "East", "city": "上海"}),
    change(25, "brand", "insert", {"id": 1, "name": "Early"}),
    change(31, "brand", "insert", {"id": 2, "name": "Live"}),
    change(41, "brand", "insert", {"id": 3, "name": "Late"}),
]
FINAL_ROWS = {
    ("dim_sku", "7"): {"id": "7", "price": "19.90", "type": "gift"},
    ("dim_store", "2"): {"id": "2", "city": "上海"},
    ("dim_user", "1"): {"id": "1", "name": "Ann", "level": "4"},
    ("dim_user", "2"): {"id": "2", "name": "Cy"},
}


def feeds(spark, log=LOG, snapshot=SNAPSHOT, edits=RULE_EDITS):
    return [
        make_df(spark, table, rows)
        for table, rows in zip(FEEDS, (log, snapshot, edits), strict=True)
    ]


def model(data_dir, with_stored=False, **policies):
    stored_cells = read_rows(data_dir, "stored_cells") if with_stored else ()
    return Replay(
        *[read_rows(data_dir, table) for table in FEEDS], stored_cells, **policies
    )


def test_sync_writes_tables_and_quarantine_idempotently(spark, tmp_path):
    for compact in (True, False):
        sync(Warehouse(spark, str(tmp_path)), *feeds(spark, LOG + LOG), compact)
        warehouse = Warehouse(spark, str(tmp_path))
        assert as_rows(warehouse.store.cells()) == FINAL_ROWS
        assert set(warehouse.store.catalog().tables["shop_dim"]) == {
            "dim_user",
            "dim_sku",
            "dim_store",
        }
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/messages").select(
            "seq", "folder", "value"
        )
        assert to_multiset(quarantined_df) == Counter(
            [(11, "missing_key", LOG[10][-1]), (12, "malformed", b"{oops")]
        )
        assert to_multiset(
            warehouse.quarantine.rules.read().select("source_table", "reason")
        ) == {("cart", "key_not_kept"): 1}


def test_counts_messages_by_outcome(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, change_messages=LOG, rule_snapshot=SNAPSHOT, rule_messages=RULE_EDITS
    )
    totals = (
        routing.change_outcome_counts(spark, data_dir)
        .groupBy("outcome")
        .sum("messages")
    )
    expected = {
        "applied": 11,
        "unrouted": 3,
        "filtered": 2,
        "missing_key": 1,
        "malformed": 1,
        "skipped": 1,
    }
    assert dict(totals.collect()) == expected


def test_database_names_are_configurable(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), SyncConfig(database="other", rule_database="other_config")
    )
    edits = [
        *RULE_EDITS,
        rule_edit(8, "u", rule("user", "id"), database="other_config"),
    ]
    sync(warehouse, *feeds(spark, edits=edits))
    assert as_rows(warehouse.store.cells()) == {("dim_user", "9"): {"id": "9"}}


def test_renamed_source_stops_routing_and_shared_sink_is_retained(spark, tmp_path):
    snapshot = [
        rule("old", "id", "dim_a"),
        rule("tag", "id, name", "dim_b"),
        rule("label", "id", "dim_b"),
    ]
    edits = [
        rule_edit(5, "u", rule("new", "id", "dim_a"), snapshot[0]),
        rule_edit(6, "d", before=snapshot[2]),
    ]
    table_by_seq = {1: "old", 2: "tag", 5: "new", 6: "tag", 7: "old", 8: "label"}
    log = [
        change(seq, table, "insert", {"id": seq, "name": "x"})
        for seq, table in table_by_seq.items()
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    sync(warehouse, *feeds(spark, log, snapshot, edits))
    assert as_rows(warehouse.store.cells()) == {
        ("dim_a", "5"): {"id": "5"},
        ("dim_b", "6"): {"id": "6"},
    }
    assert set(warehouse.store.catalog().tables["shop_dim"]) == {"dim_a", "dim_b"}


def test_backfill_quarantines_invalid_rows_and_rebuild_requires_empty_warehouse(
    spark, tmp_path
):
    # The last two dump rows are intentionally invalid.
    json_rows = [
        '{"id":1,"name":"A","level":1}',
        '{"id":1,"name":"B"}',
        '{"name":"C"}',
        '{"id":',
    ]
    dump_df = make_df(
        spark,
        "source_rows",
        [(row_no, "user", 14, text) for row_no, text in enumerate(json_rows)],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    backfill(warehouse, dump_df, *feeds(spark))
    assert as_rows(warehouse.store.cells()) == {
        ("dim_user", "1"): {"id": "1", "name": "B", "level": "1"},
        ("dim_store", "1"): {"id": "1", "city": "Oslo"},
        ("dim_store", "2"): {"id": "2", "city": "上海"},
    }
    assert dict(
        warehouse.quarantine.dump_rows.read().select("reason", "row_json").collect()
    ) == {
        "missing_key": json_rows[2],
        "malformed": json_rows[3],
    }
    with pytest.raises(ValueError, match="already holds"):
        rebuild(warehouse, *feeds(spark))


def test_rebuild_is_retryable_and_later_syncs_apply_only_new_resets(spark, tmp_path):
    messages, *rule_feeds = feeds(spark)
    failing_df = messages.withColumn(
        "value", F.raise_error("storage unreachable").cast("binary")
    )
    with pytest.raises(Exception, match="storage unreachable"):
        rebuild(Warehouse(spark, str(tmp_path)), failing_df, *rule_feeds)
    warehouse = Warehouse(spark, str(tmp_path))
    rebuild(warehouse, messages, *rule_feeds)
    sync(warehouse, messages, *rule_feeds)
    assert as_rows(warehouse.store.get("dim_store", "1")) == {
        ("dim_store", "1"): {"id": "1", "city": "Oslo"}
    }
    sync(
        warehouse,
        *feeds(spark, edits=[*RULE_EDITS, rule_edit(50, "u", rule("store", "id"))]),
    )
    assert warehouse.store.cells(["dim_store"]).isEmpty()


@pytest.mark.parametrize(
    ("plan", "options"),
    [
        (dimensions.dim_merge_into_store, {"with_stored": True}),
        (dimensions.dim_sync_empty_overwrites, {"empty_overwrites": True}),
        (dimensions.dim_sync_keep_on_rule_update, {"reset_on_update": False}),
    ],
)
def test_cells_match_sequential_replay(spark, rough_dir, plan, options):
    assert to_multiset(plan(spark, rough_dir)) == model(rough_dir, **options).cells()


def test_shop_dataset_sync_matches_sequential_replay(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert to_multiset(dimensions.dim_sync(spark, data_dir)) == model(data_dir).cells()


def test_history_and_write_effects_match_sequential_replay(
    spark, rough_dir, as_if_large
):
    assert (
        to_multiset(history.dim_cell_history(spark, rough_dir))
        == model(rough_dir).versions()
    )
    effects = Counter()
    for row in history.dim_write_effects(spark, rough_dir).collect():
        effects.update(
            {(row.sink_table, name): row[name] for name in row.__fields__[2:]}
        )
    assert effects == model(rough_dir, with_stored=True).effects


def test_log_compaction_preserves_final_tables(spark, rough_dir, tmp_path):
    dimensions.change_log_compact(
        spark, rough_dir, f"{tmp_path}/change_messages.parquet"
    )
    compacted_log = read_rows(tmp_path, "change_messages")
    full_log, *rule_feeds = [read_rows(rough_dir, table) for table in FEEDS]
    assert set(compacted_log) < set(full_log) and len(compacted_log) == len(
        set(compacted_log)
    )
    for stored_cells in ((), read_rows(rough_dir, "stored_cells")):
        assert (
            Replay(compacted_log, *rule_feeds, stored_cells).cells()
            == Replay(full_log, *rule_feeds, stored_cells).cells()
        )


def test_daily_merges_match_replay_of_received_messages(spark, tmp_path):
    def change_on_day(day, *args):
        return change(*args, arrived_at=START + timedelta(days=day, hours=23))

    daily_batches = [
        [
            change_on_day(0, 5, "user", "insert", {"id": 1, "name": "New"}),
            change_on_day(0, 6, "user", "delete", {"id": 2}),
        ]
        + [change_on_day(0, 7, "store", "insert", {"id": 1})],
        [
            change_on_day(1, 2, "user", "insert", {"id": 1, "name": "Old", "level": 1}),
            change_on_day(1, 3, "user", "insert", {"id": 2}),
        ]
        + [change_on_day(1, 22, "order", "insert", {"id": 1})],
        [change_on_day(2, 8, "store", "insert", {"id": 3})],
    ]
    messages, *rule_feeds = feeds(spark, sum(daily_batches, []))
    for day_index in (0, 1, 1, 2):
        warehouse = Warehouse(spark, f"{tmp_path}/daily")
        daily_merge = DailyMerge(warehouse, *rule_feeds)
        daily_merge.merge_day(messages, date(2024, 3, 4 + day_index))
        received = sum(daily_batches[: day_index + 1], [])
        known_edits = [edit for edit in RULE_EDITS if edit[0] <= max(received)[0]]
        assert (
            to_multiset(warehouse.store.cells().select(*CELL_COLUMNS))
            == Replay(received, SNAPSHOT, known_edits).cells()
        )
    assert daily_merge.merged_days() == {
        date(2024, 3, 4): 7,
        date(2024, 3, 5): 22,
        date(2024, 3, 6): 22,
    }
    catch_up_merge = DailyMerge(Warehouse(spark, f"{tmp_path}/at_once"), *rule_feeds)
    catch_up_merge.catch_up(messages)
    assert to_multiset(catch_up_merge.sizes()) == to_multiset(daily_merge.sizes())


def test_multi_day_catch_up_matches_sequential_replay(spark, rough_dir, tmp_path):
    messages, *rule_feeds = [Dataset(spark, rough_dir).read(table) for table in FEEDS]
    DailyMerge(Warehouse(spark, str(tmp_path)), *rule_feeds).catch_up(messages)
    log, snapshot, edits = [read_rows(rough_dir, table) for table in FEEDS]
    known_edits = [edit for edit in edits if edit[0] <= max(row[0] for row in log)]
    cells = Warehouse(spark, str(tmp_path)).store.cells().select(*CELL_COLUMNS)
    assert to_multiset(cells) == Replay(log, snapshot, known_edits).cells()
