"""Test that streaming results are independent of input order, batch boundaries and restarts."""

import json
import os
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dimloom import (
    Dataset,
    StartPosition,
    StreamOptions,
    Warehouse,
    run_with_restarts,
    start_sync,
)
from dimloom.plans import streams
from dimloom.plans.inputs import CELL_COLUMNS
from dimloom.sinks.tables import keyed_table
from dimloom.sources.feeds import Feeds
from dimloom.sources.positions import START_MODES, from_position
from dimloom.streaming.catch_up import GroupCatchUp
from dimloom.streaming.forwarding import Archive, FactChanges, RoutedRecords
from dimloom.streaming.ingest import Ingest
from dimloom.streaming.joined_tables import BusinessEvents, OrderLines, ProductBrands
from dimloom.streaming.monitors import (
    ChangeRateMonitor,
    ConsumptionMonitor,
    ResendMonitor,
)
from dimloom.streaming.rule_feed import CURRENT_RULES_SCHEMA, RuleFeed, start_rule_state
from dimloom.streaming.runner import start_batches, start_console
from dimloom.streaming.sales import HourlySales, RegionCounts
from tests.support import (
    START,
    Inbox,
    as_rows,
    to_multiset,
    change,
    expected_result,
    make_df,
    message,
    read_rows,
    rule,
    rule_edit,
)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(
        f"{tmp_path}/checkpoint",
        interval=None,
        rule_interval="0 seconds",
        state_partitions=2,
    )


@pytest.fixture
def live(options):
    return replace(options, interval="0 seconds")


@pytest.fixture
def topic(spark, tmp_path):
    return Inbox(spark, tmp_path, "change_messages")


@pytest.fixture
def edits(spark, tmp_path):
    return Inbox(spark, tmp_path, "rule_messages")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def delete_last_commit(tmp_path):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in (tmp_path / "checkpoint").rglob("commits"):
        for last_commit in sorted(commits_dir.glob("[0-9]*"))[-1:]:
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_interrupted(tmp_path, inbox, rows, start_job):
    """Deliver rows out of order in two halves, simulating a crash that forces a replay of the first."""
    inbox.deliver(*rows[::2])
    start_job().wait()
    delete_last_commit(tmp_path)
    inbox.deliver(*rows[1::2])
    start_job().wait()


def test_sync_handles_out_of_order_changes_after_crash(
    spark, rough_dir, tmp_path, topic, edits, output, options
):
    snapshot = Dataset(spark, rough_dir).read("rule_snapshot")
    edits.deliver(*read_rows(rough_dir, "rule_messages"))

    def start_job():
        return start_sync(
            Warehouse(spark, output), topic.stream(), snapshot, edits.stream(), options
        )

    run_interrupted(tmp_path, topic, read_rows(rough_dir, "change_messages"), start_job)
    version = Warehouse(spark, output).store.table.version
    start_job().wait()
    warehouse = Warehouse(spark, output)
    assert warehouse.store.table.version == version
    assert to_multiset(warehouse.store.cells().select(*CELL_COLUMNS)) == to_multiset(
        expected_result(rough_dir, "dim_sync")
    )
    rejects = expected_result(rough_dir, "change_rejects_quarantine").select(
        ["seq", "reason"]
    )
    assert to_multiset(
        warehouse.quarantine.messages.read().select("seq", "reason")
    ) == to_multiset(rejects)


def test_sync_restart_preserves_rules_and_writes_no_duplicates(
    spark, topic, edits, output, options
):
    edits.deliver(rule_edit(5, "u", rule("user", "id,level"), rule("user", "id,name")))
    # The last message is intentionally malformed.
    topic.deliver(
        change(4, "user", "insert", {"id": 1}),
        change(5, "user", "insert", {"id": 2, "level": 3}),
        change(6, "sku", "insert", {"id": 1}),
        message(7, "{"),
    )
    snapshots = [[], [rule("user", "id,name"), rule("sku", "id")]]

    def fail_on_first_run(entries):
        if entries is not None and snapshots:
            raise OSError("storage unreachable")

    def start_job():
        sources = (
            topic.stream(),
            make_df(spark, "rule_snapshot", snapshots.pop()),
            edits.stream(),
        )
        return start_sync(
            Warehouse(spark, output), *sources, options, after_write=fail_on_first_run
        )

    run_with_restarts(lambda: start_job().wait(), delay_seconds=0)
    store = Warehouse(spark, output).store
    assert not snapshots
    assert as_rows(store.cells()) == {
        ("dim_user", "2"): {"id": "2", "level": "3"},
        ("dim_sku", "1"): {"id": "1"},
    }
    assert store.entries().count() == 3
    assert spark.read.parquet(f"{output}/quarantine/messages").count() == 1


@pytest.mark.parametrize(("period_seconds", "runs"), [(None, 4), (0, 6)])
def test_restart_limit_applies_overall_or_per_period(
    topic, options, period_seconds, runs
):
    topic.deliver(message(1, None))
    batch_labels = []

    def fail_five_times(_, batch_label):
        batch_labels.append(batch_label)
        if len(batch_labels) <= 5:
            raise OSError("storage unreachable")

    def run_job():
        run_with_restarts(
            lambda: start_batches(topic.stream(), fail_five_times, options).wait(),
            3,
            0,
            period_seconds,
        )

    if period_seconds is None:
        with pytest.raises(StreamingQueryException):
            run_job()
    else:
        run_job()
    assert batch_labels == batch_labels[:1] * runs and not batch_labels[0].startswith(
        "None"
    )


def test_live_feeds_apply_rules_in_arrival_order(spark, topic, edits, output, live):
    warehouse = Warehouse(spark, output)
    future_ts = datetime.now(UTC) + timedelta(hours=1)
    sources = (
        topic.stream(),
        make_df(spark, "rule_snapshot", [rule("user", "id,name")]),
        edits.stream(),
    )
    steps = [
        (
            topic,
            [
                change(1, "user", "insert", {"id": "backlog"}),
                change(50, "sku", "insert", {"id": "early"}, future_ts),
            ],
        ),
        (edits, [rule_edit(900, "c", rule("sku", "id"))]),
        (topic, [change(5000, "sku", "insert", {"id": "wiped"}, future_ts)]),
        (edits, [rule_edit(901, "u", rule("sku", "id,name"))]),
        (topic, [change(60, "sku", "insert", {"id": "kept", "name": "x"}, future_ts)]),
    ]
    with start_sync(
        warehouse, *sources, live, start=StartPosition("latest"), shared_order=False
    ) as job:
        keys_per_step = []
        for inbox, rows in steps:
            inbox.deliver(*rows)
            job.drain()
            keys_per_step.append([key for _, key in as_rows(warehouse.store.cells())])
    assert keys_per_step == [[], [], ["wiped"], [], ["kept"]]


def test_live_plan_skips_messages_before_subscription(spark, rough_dir):
    arrival_times = {row[0]: row[3] for row in read_rows(rough_dir, "change_messages")}
    cells = streams.dim_sync_live_feeds(spark, rough_dir).collect()
    assert min(arrival_times[cell.seq] for cell in cells) >= datetime(
        2024, 3, 25, tzinfo=UTC
    )
    assert len({cell[:4] for cell in cells}) == len(cells)


def test_brand_changes_propagate_to_products_after_each_batch(
    spark, topic, edits, output, live
):
    brand_rule = rule("brand", "id,name")
    warehouse = Warehouse(spark, output)
    sources = (
        topic.stream(),
        make_df(spark, "rule_snapshot", [rule("sku", "id,brand_id"), brand_rule]),
        edits.stream(),
    )
    product_brands = ProductBrands(spark, f"{output}/joined", warehouse.store)
    steps = [
        (
            topic,
            [
                change(seq, "sku", "insert", {"id": seq, "brand_id": 7})
                for seq in (1, 2)
            ],
            {"1": None, "2": None},
        ),
        (
            topic,
            [change(5, "brand", "insert", {"id": 7, "name": "A"})],
            {"1": "A", "2": "A"},
        ),
        (
            topic,
            [
                change(4, "brand", "delete", {"id": 7}),
                change(6, "sku", "delete", {"id": 2}),
            ],
            {"1": "A"},
        ),
        (edits, [rule_edit(9, "d", before=brand_rule)], {"1": None}),
    ]
    with start_sync(
        warehouse, *sources, live, after_write=product_brands.refresh
    ) as job:
        for inbox, rows, expected in steps:
            inbox.deliver(*rows)
            job.drain()
            assert (
                dict(product_brands.read().select("sku_key", "brand_name").collect())
                == expected
            )


def test_rule_state_handles_out_of_order_edits(
    spark, rough_dir, tmp_path, edits, output, options
):
    def open_rules_table():
        return keyed_table(
            spark, f"{output}/current", CURRENT_RULES_SCHEMA, ["source_table"]
        )

    def start_job():
        feed = RuleFeed(
            Dataset(spark, rough_dir).read("rule_snapshot"), edits.stream(), output
        )
        return start_rule_state(feed, open_rules_table(), options)

    run_interrupted(tmp_path, edits, read_rows(rough_dir, "rule_messages"), start_job)
    assert to_multiset(open_rules_table().read()) == to_multiset(
        expected_result(rough_dir, "current_rules")
    )


def test_unfiltered_routing_starts_without_rules_and_prints_edits(
    spark, topic, edits, output, live, capsys
):
    first_rule = rule_edit(5, "c", rule("user", "id"))
    feed = RuleFeed(
        make_df(spark, "rule_snapshot", []), edits.stream(), output, echo=True
    )
    routed = RoutedRecords(spark, f"{output}/routed")
    ddl_change = change(6, "user", "ALTER", {}, database="other")
    with routed.start(topic.stream(), feed, live) as job:
        early_change = change(1, "user", "insert", {"id": 1})
        for inbox, row in (
            (topic, early_change),
            (edits, first_rule),
            (topic, ddl_change),
            (topic, ddl_change),
        ):
            inbox.deliver(row)
            job.drain()
    assert capsys.readouterr().out == f"rule> {first_rule[1]}\n"
    assert to_multiset(routed.read()) == Counter(
        [(6, "other", "user", "ALTER", "dim_user", (), ())]
    )


def test_console_prints_all_rows_without_truncation(topic, options, capsys):
    topic.deliver(*[message(seq, "x" * 100 if seq else None) for seq in range(50)])
    start_console(topic.stream().selectExpr("seq", "string(value)"), options).wait()
    printed_rows = list(map(json.loads, capsys.readouterr().out.splitlines()))
    assert printed_rows == [
        {"seq": seq, "value": "x" * 100 if seq else None} for seq in range(50)
    ]


def test_retries_startup_failures(spark, tmp_path):
    attempts = []

    def run_job():
        attempts.append(len(attempts))
        if len(attempts) < 3:
            spark.read.parquet(f"{tmp_path}/not_there_yet")

    run_with_restarts(run_job, delay_seconds=0)
    assert attempts == [0, 1, 2]


def test_fact_changes_are_written_exactly_once_after_crash(
    spark, rough_dir, tmp_path, topic, edits, output, options
):
    facts = FactChanges(spark, f"{output}/facts")
    snapshot = Dataset(spark, rough_dir).read("rule_snapshot")
    edits.deliver(*read_rows(rough_dir, "rule_messages"))

    def start_job():
        return facts.start(
            topic.stream(), RuleFeed(snapshot, edits.stream(), output), options
        )

    run_interrupted(tmp_path, topic, read_rows(rough_dir, "change_messages"), start_job)
    assert to_multiset(facts.read()) == to_multiset(
        expected_result(rough_dir, "fact_changes_split_stream")
    )


@pytest.mark.parametrize(
    ("job", "arguments", "statement"),
    [
        (Archive, [], "change_stream_land"),
        (ChangeRateMonitor, ["shop"], "change_rate_stream"),
        (ResendMonitor, ["shop"], "change_resends_stream"),
        (OrderLines, ["shop"], "order_lines_join_stream"),
    ],
)
def test_topic_jobs_recover_from_crash(
    spark, rough_dir, tmp_path, topic, output, options, job, arguments, statement
):
    rows = read_rows(rough_dir, "change_messages")
    run_interrupted(
        tmp_path,
        topic,
        rows,
        lambda: job(spark, output).start(topic.stream(), *arguments, options),
    )
    assert to_multiset(job(spark, output).read()) == to_multiset(
        expected_result(rough_dir, statement)
    )


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (RegionCounts, [], "region_count_stream"),
        (HourlySales, ["stored_cells"], "sales_enrich_hourly_stream"),
    ],
)
def test_sales_jobs_recover_from_crash(
    spark, rough_dir, tmp_path, output, options, job, tables, statement
):
    sales = Inbox(spark, tmp_path, "region_sales")
    lookups = [Dataset(spark, rough_dir).read(name) for name in tables]
    rows = read_rows(rough_dir, "region_sales")
    run_interrupted(
        tmp_path,
        sales,
        rows,
        lambda: job(spark, output).start(sales.stream(), *lookups, options),
    )
    assert to_multiset(job(spark, output).read()) == to_multiset(
        expected_result(rough_dir, statement)
    )


def test_next_run_resumes_from_consumed_offsets(
    spark, rough_dir, tmp_path, topic, output, options
):
    dataset = Dataset(spark, rough_dir)
    subscribed_at = datetime(2024, 3, 25, tzinfo=UTC)
    offsets = dataset.read("consumer_offsets")

    def start_job():
        job = ConsumptionMonitor(spark, output)
        return job.start(
            topic.stream(), offsets, "dim_sync", START_MODES, options, subscribed_at
        )

    run_interrupted(tmp_path, topic, read_rows(rough_dir, "change_messages"), start_job)
    monitor = ConsumptionMonitor(spark, output)
    assert to_multiset(monitor.read()) == to_multiset(
        expected_result(rough_dir, "change_start_positions")
    )
    extended_df = dataset.read("change_messages").union(
        make_df(spark, "change_messages", [message(10**7, None)])
    )
    resume_position = StartPosition("committed_or_earliest", "dim_sync")
    unread_df = from_position(
        extended_df, resume_position, monitor.reached_offsets("earliest", offsets)
    )
    assert [row.seq for row in unread_df.collect()] == [10**7]


@pytest.mark.parametrize(
    "plan", [streams.change_stream_land, streams.fact_changes_split_stream]
)
def test_plan_rerun_ingests_only_new_messages(spark, tmp_path, output, plan):
    data_dir = tmp_path / "dataset"
    data_dir.mkdir()
    topic, *_ = [
        Inbox(spark, data_dir, table)
        for table in ("change_messages", "rule_snapshot", "rule_messages")
    ]
    for seq in (1, 2):
        topic.deliver(
            change(1, "order", "insert", {"id": 1}),
            change(seq, "order", "insert", {"id": seq}),
        )
        assert sorted(
            row.seq for row in plan(spark, str(data_dir), output).collect()
        ) == list(range(1, seq + 1))


def test_reads_file_with_old_modification_time(spark, topic, output, options):
    archive = Archive(spark, output)
    topic.deliver(message(1, "x"))
    archive.start(topic.stream(), options).wait()
    os.utime(topic.deliver(message(2, "y")), (1, 1))
    archive.start(topic.stream(), options).wait()
    assert archive.read().count() == 2


def test_archive_keeps_late_messages_and_deduplicates_without_state(
    spark, tmp_path, topic, output, options
):
    first, newest, late = (
        message(day, "x", START + timedelta(days=day)) for day in (1, 9, 0)
    )
    for rows in ([first] * 30_000, [newest], [late, first]):
        topic.deliver(*rows)
        job = Archive(spark, output).start(topic.stream(), options)
        job.wait()
        assert not any(progress.stateOperators for progress in job.query.recentProgress)
        delete_last_commit(tmp_path)
    archived_df = spark.read.parquet(output).selectExpr("seq", "string(folder)")
    assert to_multiset(archived_df) == Counter(
        [(0, "2024-03-04"), (1, "2024-03-05"), (9, "2024-03-13")]
    )


def test_ingest_recovers_from_failure_between_sink_writes(
    spark, topic, edits, output, options
):
    # The last message is intentionally malformed.
    log = [
        change(1, "user", "insert", {"id": 1}),
        change(2, "order", "insert", {"id": 1}),
        message(3, "{"),
    ]
    sources = (
        topic.stream(),
        make_df(spark, "rule_snapshot", [rule("user", "id")]),
        edits.stream(),
    )
    topic.deliver(*log)
    failing_ingest = Ingest(Warehouse(spark, output))
    failing_ingest.facts = None
    with pytest.raises(StreamingQueryException):
        failing_ingest.start(*sources, options).wait()
    topic.deliver(*log, change(4, "user", "update", {"id": 1}))
    ingest = Ingest(Warehouse(spark, output))
    ingest.start(*sources, options).wait()
    assert to_multiset(ingest.inventory(ingest.publish_wide())) == {
        ("archive", "2024-03-04", 4, 1, 4): 1,
        ("routed", "dim_user", 2, 1, 4): 1,
        ("cells", "dim_user", 1, 4, 4): 1,
        ("wide", "dim_user", 1, 4, 4): 1,
        ("facts", "order", 1, 2, 2): 1,
        ("rejects", "malformed", 1, 3, 3): 1,
    }


def test_consumer_group_commits_after_writes_and_keeps_late_offsets(
    spark, tmp_path, topic, edits, output, options
):
    snapshot_path = Inbox(spark, tmp_path, "rule_snapshot").deliver(rule("user", "id"))
    feeds = Feeds(
        str(topic.folder), str(snapshot_path), str(edits.folder), batch_bytes=1
    )
    offsets = make_df(
        spark,
        "consumer_offsets",
        [("ours", 0, 3, START), ("ours", 5, 1, START), ("theirs", 0, 1, START)],
    )

    def make_group(**overrides):
        warehouse = Warehouse(spark, output)
        vars(warehouse).update(overrides)
        return GroupCatchUp(warehouse, "ours", offsets)

    topic.deliver(
        *[change(seq, "user", "insert", {"id": seq}) for seq in (0, 9, 9)],
        message(1, None),
    )
    with pytest.raises(StreamingQueryException):
        make_group(quarantine=None).start(feeds, options).wait()
    assert to_multiset(make_group().commits()) == to_multiset(offsets)
    make_group().start(feeds, options).wait()
    topic.deliver(
        change(3, "user", "update", {"id": 9}),
        change(6, "user", "update", {"name": "keyless"}),
    )
    make_group().start(feeds, options).wait()
    expected = [(0, 3, 3, 2, 1, 1, 10), (1, None, 1, 0, 0, 0, 2), (5, 1, 0, 0, 0, 0, 1)]
    assert to_multiset(make_group().progress()) == Counter(expected) and (
        "theirs",
        0,
        1,
        START,
    ) in to_multiset(make_group().commits())


def test_events_are_deduplicated_and_get_user_from_late_order(
    spark, tmp_path, topic, output, options
):
    payment = {"id": 1, "order_id": 5, "user_id": None}
    cancelled_order = {"id": 5, "status": "cancelled"}
    first_batch = [
        change(9, "payment", "insert", payment, ts=60),
        change(3, "order", "insert", {"id": 5, "user_id": "second"}),
        change(4, "order", "update", cancelled_order, old={"status": "open"}),
        change(5, "order", "update", cancelled_order, old={"status": None}),
        change(
            6,
            "cart",
            "update",
            {"id": 1, "user_id": "", "sku_id": 2, "quantity": 5},
            old={"quantity": 2},
        ),
        change(7, "cart", "update", {"id": 1, "quantity": 2**31}, old={"quantity": 2}),
    ]
    second_batch = [
        change(8, "payment", "insert", payment, ts=60),
        change(2, "order", "insert", {"id": 5, "user_id": "first"}),
        change(10, "user", "insert", {"id": 7}),
        change(11, "user", "bootstrap-insert", {"id": 8}),
        change(
            12, "order_line", "insert", {"id": 1, "order_id": "05", "quantity": "2"}
        ),
        change(13, "comment", "insert", {"id": ""}),
    ]
    rows = [row for pair in zip(first_batch, second_batch, strict=True) for row in pair]
    run_interrupted(
        tmp_path,
        topic,
        rows,
        lambda: BusinessEvents(spark, output).start(topic.stream(), "shop", options),
    )
    events = BusinessEvents(spark, output)
    assert to_multiset(
        events.read().drop("commit_s", "field_names", "field_values")
    ) == {
        (4, "order_cancel", "5", "first", "5", None, None): 1,
        (6, "cart_add", "1", "", None, "2", 3): 1,
        (8, "payment_success", "1", "first", "5", None, None): 1,
        (10, "user_register", "7", "7", None, None, None): 1,
        (12, "order_detail", "1", None, "05", None, None): 1,
    }
    assert events.read("payment_success").select(
        "commit_s", "field_values"
    ).collect() == [(60, ["1", "5", None])]
