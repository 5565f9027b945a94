"""Check each rule report against hand-computed results for a small rule feed."""

import json
from collections import Counter

import pytest

from dimloom.plans import history, store
from tests.support import (
    START,
    to_multiset,
    change,
    rule,
    rule_edit,
    values_on_disk,
    write_dataset,
)

USER = rule("user", "name,,id,id", family=",b,a")
TAG = rule("tag", "id")
MEMBER = rule("member", "id, name", "dim_user", family="c")
LABEL = rule("label", "id", "dim_tag", family="x")
SNAPSHOT = [USER, TAG, rule("cart", " id"), rule("sku", "id", family=",")]
# The edits at seq 7 and 8 are deliberately malformed.
EDITS = [
    rule_edit(5, "d", after=LABEL, before=rule("tag", None, family=None, key=None)),
    rule_edit(5, "d", after=LABEL, before=rule("tag", None, family=None, key=None)),
    (
        6,
        json.dumps(
            {
                "op": "D",
                "before": {"source_table": "x"},
                "after": {"SINK_table": 7, "sinkRowKey": None},
            }
        ),
    ),
    (7, '{"op": "c"'),
    (8, None),
    rule_edit(9, "u", before=USER),
    rule_edit(10, "rename", MEMBER, USER),
    rule_edit(11, "c", LABEL),
    rule_edit(12, "c", TAG),
]
TABLES = [
    ("dim_user", "shop_dim", ["c", "b"]),
    ("dim_user", "other", ["z"]),
    ("old", "shop_dim", ["f"]),
]
CELLS = [
    ("dim_user", "1", "c", "id", "deleted"),
    ("dim_user", "2", "c", "id", "kept"),
    ("dim_user", "2", "c", "name", "unlisted column"),
    ("dim_user", "2", "b", "id", "unlisted family"),
    ("old", "1", "f", "q", "unruled table"),
]
LOG = [change(3, "user", "delete", {"id": 1}), change(4, "user", "insert", {"id": 3})]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("rules"),
        rule_snapshot=SNAPSHOT,
        rule_messages=EDITS,
        stored_tables=TABLES,
        stored_cells=[(*cell, START) for cell in CELLS],
        change_messages=[*LOG, change(10, "member", "insert", {"id": 2})],
    )


def test_first_rule_after_drop_creates_table(spark, data_dir):
    assert to_multiset(store.dim_table_lifecycle(spark, data_dir)) == {
        ("shop_dim", "dim_user", ("c",), 10, 0): 1,
        ("shop_dim", "dim_tag", ("x",), 11, 0): 1,
        ("shop_dim", "old", ("f",), None, 1): 1,
        ("other", "dim_user", ("z",), None, 0): 1,
    }


def test_reset_discards_earlier_data_but_keeps_change_at_same_seq(spark, data_dir):
    expected = [
        (5, "d", "tag", "dim_tag", 0, 0, 0),
        (10, "rename", "member", "dim_user", 2, 4, 1),
    ]
    assert to_multiset(history.rule_reset_losses(spark, data_dir)) == Counter(expected)


def test_pruning_matches_names_without_trimming(spark, data_dir):
    assert to_multiset(store.store_prune_to_rules(spark, data_dir)) == {
        ("dim_user", "c", "id", "keep", 2, 2): 1,
        ("dim_user", "c", "name", "drop_column", 1, 0): 1,
        ("dim_user", "b", "id", "drop_family", 1, 0): 1,
        ("old", "f", "q", "drop_table", 1, 0): 1,
    }


def test_maintenance_purges_removed_data_and_is_idempotent(spark, data_dir, tmp_path):
    assert to_multiset(store.warehouse_maintain(spark, data_dir, str(tmp_path))) == {
        ("shop_dim", "dim_user", "kept", ("b", "c"), 4, 1, 2, 1): 1,
        ("shop_dim", "dim_tag", "created", ("info", "x"), 0, 0, 0, 0): 1,
        ("shop_dim", "old", "dropped", None, 1, 0, 0, 0): 1,
        ("other", "dim_user", "kept", ("z",), 0, 0, 0, 0): 1,
    }
    assert values_on_disk(tmp_path) == {"kept"}
    files = set(tmp_path.rglob("*"))
    rerun = store.warehouse_maintain(spark, data_dir, str(tmp_path)).select(
        "action", "cells_deleted", "cells_pruned"
    )
    assert (
        to_multiset(rerun) == {("kept", 0, 0): 3} and set(tmp_path.rglob("*")) == files
    )
