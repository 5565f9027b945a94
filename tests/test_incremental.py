"""Check that incremental updates read and write only a small part of a large table."""

import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from dimloom import DailyMerge, StreamOptions, Warehouse, sync
from dimloom.config import MAX_FILE_ROWS
from dimloom.jobs.maintenance import apply_lifecycle
from dimloom.operators.rules import RuleSet, rule_log
from dimloom.session import overridden
from dimloom.streaming.joined_tables import OrderLines, ProductBrands
from tests.support import (
    START,
    Inbox,
    as_rows,
    to_multiset,
    change,
    make_df,
    rule,
    rule_edit,
    values_on_disk,
)

NUM_ROWS = 20_000
ENTRIES_SCHEMA = "sink_table string, row_key string, family string, qualifier string, value string, seq bigint"


@pytest.fixture
def rows_read_by(spark, tmp_path_factory):
    """Return a function that counts the input rows of an action's tasks, using a dedicated event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def count_rows_read(action):
        log_dir = tmp_path_factory.mktemp("events")
        attempt_id = jvm.scala.Option.empty()
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, log_uri, conf
        )
        listener.start()
        sc.addSparkListener(listener)
        action()
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        return sum(
            e["Task Metrics"]["Input Metrics"]["Records Read"]
            for e in events
            if "Task Metrics" in e
        )

    return count_rows_read


def row_counts_by_file(warehouse_dir):
    return {
        file: pq.read_metadata(file).num_rows
        for file in (warehouse_dir / "dimensions").rglob("*.parquet")
    }


def rule_feeds(spark, *edits):
    snapshot = [rule("sku", "id,name,brand_id"), rule("brand", "id,name")]
    return make_df(spark, "rule_snapshot", snapshot), make_df(
        spark, "rule_messages", edits
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Load a warehouse with ten products per brand, then reopen it."""
    cells = [
        ("dim_sku", f"{key:05}", "info", "brand_id", f"{key % 2000:05}", START)
        for key in range(NUM_ROWS)
    ]
    cells += [
        ("dim_brand", f"{key:05}", "info", "name", f"brand {key}", START)
        for key in range(2000)
    ]
    with overridden(spark, {MAX_FILE_ROWS.key: 5000}):
        Warehouse(spark, str(tmp_path)).store.load(
            make_df(spark, "stored_cells", cells).coalesce(1)
        )
    return Warehouse(spark, str(tmp_path))


def test_merging_one_change_writes_only_its_cells(spark, tmp_path, warehouse):
    before = row_counts_by_file(tmp_path)
    messages = make_df(
        spark,
        "change_messages",
        [change(1, "sku", "update", {"id": "00007", "name": "x"})],
    )
    sync(warehouse, messages, *rule_feeds(spark))
    after = row_counts_by_file(tmp_path)
    assert (
        before.items() < after.items()
        and sum(after.values()) - sum(before.values()) == 2
    )
    assert warehouse.store.get("dim_sku", "00007").count() == 3


def test_deleting_one_row_rewrites_one_file_and_preserves_unmanaged_files(
    spark, tmp_path, warehouse
):
    before = row_counts_by_file(tmp_path)
    unmanaged_file = next(tmp_path.rglob("folder=dim_sku")) / "notes.txt"
    unmanaged_file.write_text("not the store's")
    warehouse.store.delete_rows(
        make_df(spark, "sink_table string, row_key string", [("dim_sku", "00007")])
    )
    after = row_counts_by_file(tmp_path)
    assert [before[file] for file in before.keys() - after] == [5000]
    assert [after[file] for file in after.keys() - before] == [4999]
    assert (
        unmanaged_file.exists() and warehouse.store.cells().count() == NUM_ROWS + 1999
    )


def test_table_drop_writes_no_cells_and_is_idempotent(spark, tmp_path, warehouse):
    before = row_counts_by_file(tmp_path)
    delete_edit = rule_edit(1, "d", before=rule("brand", "id"))
    rules = RuleSet.from_log(rule_log(*rule_feeds(spark, delete_edit)))
    apply_lifecycle(warehouse.store, rules)
    assert row_counts_by_file(
        tmp_path
    ).items() < before.items() and "brand 1" not in values_on_disk(tmp_path)
    paths_after_drop = set(tmp_path.rglob("*"))
    apply_lifecycle(Warehouse(spark, str(tmp_path)).store, rules)
    assert set(tmp_path.rglob("*")) == paths_after_drop


def test_brand_rename_reads_only_pages_with_matching_products(
    spark, tmp_path, warehouse, rows_read_by
):
    joined = ProductBrands(spark, f"{tmp_path}/joined", warehouse.store)
    joined.refresh(None)
    brand_id_update = ("dim_sku", "02007", "info", "brand_id", "00008", 1)
    for entry in (brand_id_update, ("dim_brand", "00007", "info", "name", "new", 2)):
        warehouse.store.merge(entries := make_df(spark, ENTRIES_SCHEMA, [entry]))
        assert rows_read_by(lambda: joined.refresh(entries)) < NUM_ROWS / 5
    assert (
        joined.read().where("brand_name = 'new'").count() == 9
        and joined.read().count() == NUM_ROWS
    )


def test_late_order_header_reads_only_pages_with_matching_lines(
    spark, tmp_path, rows_read_by
):
    topic = Inbox(spark, tmp_path, "change_messages")
    options = StreamOptions(f"{tmp_path}/checkpoint", interval=None)
    lines = OrderLines(spark, f"{tmp_path}/lines")
    topic.deliver(
        *[
            change(n, "order_line", "insert", {"id": n, "order_id": n % 5000})
            for n in range(NUM_ROWS)
        ]
    )
    lines.start(topic.stream(), "shop", options).wait()
    topic.deliver(change(NUM_ROWS, "order", "insert", {"id": 7, "user_id": 1}))
    assert (
        rows_read_by(lambda: lines.start(topic.stream(), "shop", options).wait())
        < NUM_ROWS / 4
    )
    assert lines.read().where("has_header").count() == 4


def test_daily_sizes_are_updated_incrementally(
    spark, tmp_path, warehouse, rows_read_by
):
    changes = [
        ("sku", "update", 5),
        ("brand", "update", 6),
        ("sku", "update", 7),
        ("brand", "delete", 6),
    ]
    changes = [
        change(n, *row[:2], {"id": f"0000{row[2]}"}, START + timedelta(days=n))
        for n, row in enumerate(changes)
    ]
    job = DailyMerge(warehouse, *rule_feeds(spark))
    messages = make_df(spark, "change_messages", changes)
    rows_read = [
        rows_read_by(lambda day=day: job.merge_day(messages, date(2024, 3, day)))
        for day in (4, 5, 6, 7)
    ]
    assert rows_read[0] > NUM_ROWS and max(rows_read[1:]) < NUM_ROWS / 2
    sizes = (
        job.sizes()
        .where("arrival_day = '2024-03-07'")
        .select("sink_table", "row_count", "cell_count", "last_seq")
    )
    assert to_multiset(sizes) == {
        ("dim_sku", NUM_ROWS, NUM_ROWS + 2, 2): 1,
        ("dim_brand", 1999, 1999, None): 1,
    }
    assert as_rows(warehouse.store.get("dim_brand", "00006")) == {}
