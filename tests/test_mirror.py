"""Compare the source table mirror with a sequential replay and check its shuffle volume."""

from random import Random

from dimloom.operators.capture import mirror_tables
from dimloom.operators.envelopes import parse_valid_changes
from tests.support import to_multiset, change, make_df


def build_mirror(spark, messages):
    return mirror_tables(
        parse_valid_changes(make_df(spark, "change_messages", messages), "shop"), {}
    )


def test_mirror_matches_sequential_replay_with_varying_field_sets(spark):
    rng, messages, rows = Random(1), [], {}
    for seq in range(900):
        key = rng.choice([1, 2, rng.randrange(3, 60)])
        op = rng.choices(["update", "insert", "delete"], [20, 1, 1])[0]
        old_key = rng.randrange(1, 60) if op == "update" and rng.random() < 0.1 else key
        data = {"id": str(key)} | {
            name: rng.choice([None, "", str(seq)]) for name in rng.sample("abcdefgh", 3)
        }
        messages.append(change(seq, "sku", op, data, old={"id": old_key}))
        if op != "update" or old_key != key:
            rows.pop(old_key, None)
        if op != "delete":
            rows[key] = (rows.get(key, ({}, None))[0] | data, seq)
    expected = {
        ("sku", str(key), *zip(*sorted(row.items()), strict=True), seq): 1
        for key, (row, seq) in rows.items()
    }
    assert to_multiset(build_mirror(spark, messages + messages[::7])) == expected


def test_wide_rows_shuffle_one_record_per_row(spark):
    fields = {f"field{i}": i for i in range(40)}
    messages = [
        change(key, "sku", "insert", {"id": key, **fields}) for key in range(100)
    ]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "wide rows")
    try:
        assert len(build_mirror(spark, messages).collect()) == 100
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("wide rows")
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    assert (
        max(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in tracked_stages
        )
        == 100
    )
