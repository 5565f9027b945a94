import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dimloom import StartPosition, Warehouse, sync
from dimloom.operators.rules import bind_rule_columns
from dimloom.sinks.folders import as_struct
from dimloom.sources import kafka
from dimloom.sources.jdbc import read_rule_table
from dimloom.sources.positions import from_position
from dimloom.sources.schemas import CHANGE_MESSAGES
from tests.support import (
    START,
    as_rows,
    to_multiset,
    change,
    make_df,
    message,
    rule,
    rule_edit,
)

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition bigint, offset bigint, timestamp timestamp"
)


def test_binds_rule_columns_regardless_of_naming_convention(spark):
    rules_df = make_df(
        spark,
        "SINK_TABLE string, a.b string, sourceTable string, sinkRowKey bigint",
        [("d", "x", "s", 1)],
    )
    assert to_multiset(bind_rule_columns(rules_df)) == {("s", "d", None, None, "1"): 1}


def test_reads_rule_table_over_jdbc(spark, tmp_path):
    # Derby runs embedded in this JVM and does not open a port.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    url = "jdbc:derby:memory:rules;create=true"
    row = ("user", "dim_user", "info", "id,name", "id")
    schema = "sourceTable string, sinkTable string, sinkFamily string, sinkColumns string, sinkRowKey string"
    make_df(spark, schema, [row]).write.jdbc(url, "dim_rules")
    assert to_multiset(read_rule_table(spark, url, "dim_rules")) == {row: 1}


@pytest.mark.parametrize(
    ("mode", "wanted"),
    [
        ("earliest", [0, 1, 3, 4, 6, 7]),
        ("latest", [6, 7]),
        ("committed_or_earliest", [1, 3, 4, 6, 7]),
        ("committed_or_latest", [3, 6, 7]),
    ],
)
def test_start_modes(spark, mode, wanted):
    messages = make_df(
        spark, "change_messages", [message(seq, None) for seq in (0, 1, 3, 4, 6, 7)]
    )
    offsets = make_df(
        spark, "consumer_offsets", [("ours", 0, 2, START), ("theirs", 1, 99, START)]
    )
    start = StartPosition(mode, "ours", START + timedelta(seconds=6))
    assert (
        sorted(row.seq for row in from_position(messages, start, offsets).collect())
        == wanted
    )


def test_rejects_invalid_start_positions():
    with pytest.raises(ValueError, match="must be one of"):
        StartPosition("newest")
    with pytest.raises(ValueError, match="consumer group"):
        StartPosition("committed_or_latest")


def test_subscription_timestamp_persists_across_restarts(spark, tmp_path):
    first, second = (
        StartPosition("latest").anchored(spark, str(tmp_path)) for _ in range(2)
    )
    assert first.subscribed_at is not None and first == second


def test_kafka_starting_offsets():
    assert kafka.starting_offsets("changes", StartPosition("latest")) == "latest"
    for mode, fallback in (("committed_or_earliest", -2), ("committed_or_latest", -1)):
        offsets = kafka.starting_offsets(
            "changes", StartPosition(mode, "ours"), {0: 0, 1: None}
        )
        assert json.loads(offsets) == {"changes": {"0": 0, "1": fallback}}


def test_converts_kafka_records_to_change_message_schema(spark):
    rows = [
        (b"k", b"7", 0, 5, START),
        (None, b"8", 1, 5, START),
        (b"k", b"9", 0, 6, START),
    ]
    records = make_df(spark, KAFKA_RECORD_SCHEMA, rows)
    messages = kafka.as_messages(records)
    assert messages.schema.simpleString() == as_struct(CHANGE_MESSAGES).simpleString()
    seqs = [row.seq for row in messages.collect()]
    assert seqs == sorted(set(seqs))
    assert [
        row.seq
        for row in kafka.as_messages(records, F.col("value").cast("string")).collect()
    ] == [7, 8, 9]


def test_syncs_changes_and_rule_edits_from_kafka_records(spark, tmp_path):
    def make_messages(*values):
        rows = [(None, value, 0, offset, START) for offset, value in enumerate(values)]
        return kafka.as_messages(make_df(spark, KAFKA_RECORD_SCHEMA, rows))

    changes = make_messages(
        None,
        *[
            change(0, "user", "update", {"id": 1, "level": level})[-1]
            for level in (1, 2)
        ],
    )
    edits = make_messages(rule_edit(0, "c", rule("user", "id,level"))[1].encode(), None)
    warehouse = Warehouse(spark, str(tmp_path))
    sync(warehouse, changes, make_df(spark, "rule_snapshot", []), edits)
    assert as_rows(warehouse.store.cells()) == {
        ("dim_user", "1"): {"id": "1", "level": "2"}
    }
