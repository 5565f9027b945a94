"""Check the efficiency of feed replay and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dimloom.jobs.warehouse import Warehouse
from dimloom.sources.replay import Recording
from dimloom.streaming.dimensions import start_sync
from dimloom.streaming.runner import StreamOptions, start_batches
from tests.support import Inbox, as_rows, change, make_df, message, rule


def test_single_partition_recording_is_replayed_in_parallel(spark, tmp_path):
    df = spark.range(300_000, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("value")
    )
    recording = Recording(df, F.lit(0))
    partition_sizes = []
    recording.deliver(0)

    def collect_partition_sizes(batch, _):
        partition_sizes.extend(
            row["count"]
            for row in batch.groupBy(F.spark_partition_id()).count().collect()
        )

    start_batches(
        recording.stream(),
        collect_partition_sizes,
        StreamOptions(str(tmp_path), interval=None),
    ).wait()
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 120_000


def test_batch_written_before_crash_is_not_reparsed(spark, tmp_path, monkeypatch):
    changes = Inbox(spark, tmp_path, "change_messages")
    edits = Inbox(spark, tmp_path, "rule_messages")
    # The truncated message is synthetic test data.
    changes.deliver(
        change(1, "user", "insert", {"id": 1, "level": 2}),
        message(2, '{"database": "sh'),
    )
    snapshot = make_df(spark, "rule_snapshot", [rule("user", "id,level")])
    options = StreamOptions(f"{tmp_path}/checkpoint", interval=None)
    calls = []
    original_screened = Warehouse.screened

    def screened_spy(warehouse, messages, rules, batch):
        calls.append(batch)
        return original_screened(warehouse, messages, rules, batch)

    def simulate_crash(entries):
        if entries is not None:
            raise InterruptedError

    def run_sync(after_write):
        warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
        start_sync(
            warehouse,
            changes.stream(),
            snapshot,
            edits.stream(),
            options,
            after_write=after_write,
        ).wait()
        return warehouse

    monkeypatch.setattr(Warehouse, "screened", screened_spy)
    with pytest.raises(StreamingQueryException):
        run_sync(simulate_crash)
    warehouse = run_sync(None)
    assert len(calls) == 1 and (tmp_path / "checkpoint/changes/commits/0").exists()
    assert as_rows(warehouse.store.cells()) == {
        ("dim_user", "1"): {"id": "1", "level": "2"}
    }
    assert [row.seq for row in warehouse.quarantine.messages.read().collect()] == [2]
