import json

import pytest

from dimloom import Warehouse
from dimloom.cli import main
from dimloom.sources import jdbc, kafka
from tests.support import (
    START,
    Inbox,
    to_multiset,
    change,
    expected_result,
    make_df,
    read_rows,
    rule,
    write_dataset,
)


@pytest.fixture
def feeds(spark, rough_dir, tmp_path):
    source_dirs = {}
    for table in ("change_messages", "rule_messages"):
        inbox = Inbox(spark, tmp_path, table)
        inbox.deliver(*read_rows(rough_dir, table))
        source_dirs[table] = inbox.folder
    return [
        f"--changes={source_dirs['change_messages']}",
        f"--rule-messages={source_dirs['rule_messages']}",
        f"--rule-snapshot={rough_dir}/rule_snapshot.parquet",
        f"--output={tmp_path}/warehouse",
    ]


def test_merge_day_then_compact_and_get(
    spark, rough_dir, tmp_path, feeds, capsys, next_run
):
    main(["merge-day", "--day=2024-03-04", f"--result={tmp_path}/sizes", *feeds])
    expected = {
        row
        for row in to_multiset(expected_result(rough_dir, "dim_merge_daily_increments"))
        if str(row[0]) == "2024-03-04"
    }
    assert set(to_multiset(spark.read.parquet(f"{tmp_path}/sizes"))) == expected
    next_run()
    main(["compact", f"{tmp_path}/warehouse"])
    assert "/data/commit=" in capsys.readouterr().out
    main(["get", f"{tmp_path}/warehouse", "dim_sku", "1"])
    assert "dim_sku" in capsys.readouterr().out


def test_missing_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["get", f"{tmp_path}/nowhere", "dim_sku", "1"])


def test_kafka_sources_require_ordering_option(feeds, tmp_path):
    with pytest.raises(SystemExit, match="--seq or --no-shared-order"):
        main(
            [
                "stream",
                "--kafka=broker.invalid:9092",
                f"--checkpoint={tmp_path}/checkpoint",
                *feeds,
            ]
        )


def test_count_and_run_commands_match_reference_result(spark, rough_dir, tmp_path):
    main(
        [
            "count",
            f"{rough_dir}/region_sales.parquet",
            "region",
            "--salts=3",
            f"--result={tmp_path}/count",
        ]
    )
    main(["run", "region_count_salted", rough_dir, f"--result={tmp_path}/run"])
    for result_dir in ("count", "run"):
        assert to_multiset(
            spark.read.parquet(f"{tmp_path}/{result_dir}")
        ) == to_multiset(expected_result(rough_dir, "region_count_salted"))


def test_results_are_printed_without_truncation(spark, tmp_path, capsys):
    spark.range(50).selectExpr("repeat(string(id), 70) AS name").write.parquet(
        f"{tmp_path}/names"
    )
    main(["count", f"{tmp_path}/names", "name"])
    printed_names = {
        json.loads(line)["name"] for line in capsys.readouterr().out.splitlines()
    }
    assert printed_names == {str(number) * 70 for number in range(50)}


def test_maintenance_commands_work_on_store_persisted_by_plan(
    spark, tmp_path, capsys, next_run
):
    cells = [
        ("dim_user", key, "info", qualifier, "x", START)
        for key in "123"
        for qualifier in ("id", "phone")
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        stored_cells=[*cells, ("old", "1", "info", "id", "x", START)],
        rule_snapshot=[rule("user", "id")],
        change_messages=[change(1, "user", "delete", {"id": 3})],
    )
    warehouse_dir = f"{tmp_path}/warehouse"
    keys_dir = f"{tmp_path}/keys"
    rule_args = [
        f"--{name.replace('_', '-')}={data_dir}/{name}.parquet"
        for name in ("rule_snapshot", "rule_messages")
    ]
    make_df(
        spark, "sink_table string, row_key string", [("dim_user", "1"), ("absent", "1")]
    ).write.parquet(keys_dir)
    main(["run", "store_delete_by_key", data_dir, f"--output={warehouse_dir}"])
    next_run()
    for command, *arguments in (
        ["create-table", "new", "a", "b"],
        ["drop-table", "old"],
        ["delete-rows", keys_dir],
    ):
        main([command, warehouse_dir, *arguments])
    listing = (
        Warehouse(spark, warehouse_dir)
        .store.listing()
        .select("table_name", "cell_count")
    )
    assert (
        dict(listing.collect()) == {"dim_user": 2, "new": 0}
        and "folder=old/" in capsys.readouterr().err
    )
    main(["prune", warehouse_dir, *rule_args, f"--result={tmp_path}/pruned"])
    main(
        [
            "maintain",
            warehouse_dir,
            *rule_args,
            f"--changes={data_dir}/change_messages.parquet",
        ]
    )
    assert (
        json.loads(capsys.readouterr().out).items()
        >= {"cells_before": 1, "cells_after": 1}.items()
    )


@pytest.mark.parametrize(
    ("start", "offsets"),
    [("latest", "latest"), ("committed_or_latest", '{"changes": {"0": 500, "1": -1}}')],
)
def test_stream_forwards_source_options_and_kafka_seeks_by_offset_only(
    spark, tmp_path, monkeypatch, start, offsets
):
    topics = {
        "changes": Inbox(spark, tmp_path, "change_messages"),
        "rules": Inbox(spark, tmp_path, "rule_messages"),
    }
    # The message timestamp is long before the subscription starts, as can happen with producer clock skew.
    topics["changes"].deliver(change(1, "user", "insert", {"id": 1}))
    offsets_path = Inbox(spark, tmp_path, "consumer_offsets").deliver(
        ("ours", 0, 500, START), ("ours", 9, 1, START)
    )
    options_by_source = {}
    pending_errors = [OSError("database unreachable")] * 2

    def fake_read_topic(_, servers, topic, starting_offsets, seq, **options):
        options_by_source[topic] = starting_offsets, options
        return topics[topic].stream()

    def fake_read_rule_table(_, url, table, **options):
        if pending_errors:
            raise pending_errors.pop()
        options_by_source[table] = options
        return make_df(spark, "rule_snapshot", [rule("user", "id")])

    monkeypatch.setattr(kafka, "read_topic", fake_read_topic)
    monkeypatch.setattr(jdbc, "read_rule_table", fake_read_rule_table)
    # The credentials are made up for the test.
    monkeypatch.setenv("RULES_PASSWORD", "not-a-secret")
    arguments = f"""stream --once --kafka=broker.invalid --seq=offset --changes=changes --rule-messages=rules
        --rule-snapshot=jdbc:none --jdbc-option=user=etl --jdbc-option=password=env:RULES_PASSWORD
        --kafka-option=kafka.client.id=a=b --batch-messages=70 --start={start} --group=ours --offsets={offsets_path}
        --partitions=2 --restarts=1 --restart-period=0 --restart-delay=0
        --output={tmp_path}/warehouse --checkpoint={tmp_path}/checkpoint"""
    main(arguments.split())
    kafka_options = {"maxOffsetsPerTrigger": "70", "kafka.client.id": "a=b"}
    jdbc_options = {"user": "etl", "password": "not-a-secret"}
    assert options_by_source == {
        "changes": (offsets, kafka_options),
        "rules": ("earliest", kafka_options),
        "shop_config.dim_rules": jdbc_options,
    }
    assert Warehouse(spark, f"{tmp_path}/warehouse").store.cells().count() == 1


def test_ingest_catch_up_and_events_commands_persist_outputs(spark, tmp_path, capsys):
    tables = {
        "changes": ("change_messages", [change(3, "user", "insert", {"id": 1})]),
        "rule-snapshot": ("rule_snapshot", [rule("user", "id")]),
        "rule-messages": ("rule_messages", []),
        "offsets": ("consumer_offsets", []),
    }
    changes_arg, *rule_args, offsets_arg = [
        f"--{name}={Inbox(spark, tmp_path, table).deliver(*rows).parent}"
        for name, (table, rows) in tables.items()
    ]
    for command, *arguments in (
        ["ingest", *rule_args],
        ["events"],
        ["catch-up", *rule_args, offsets_arg, "--group=ours"],
    ):
        main(
            [
                command,
                "--once",
                changes_arg,
                f"--output={tmp_path}/out",
                f"--checkpoint={tmp_path}/{command}",
                *arguments,
            ]
        )
    *output_summaries, progress = map(json.loads, capsys.readouterr().out.splitlines())
    assert {row["output_name"] for row in output_summaries} == {
        "archive",
        "routed",
        "cells",
        "wide",
    }
    assert progress["next_offset"] == 4 and list(
        tmp_path.glob("out/events/**/folder=user_register")
    )
