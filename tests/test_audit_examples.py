"""Test the history and audit plans on small change logs against hand-computed results."""

from collections import Counter
from datetime import date, timedelta

from dimloom.plans import audits, history
from tests.support import START, to_multiset, change, rule, rule_edit, write_dataset

USER_RULE = rule("user", "id,nick_name,level,phone")


def user_change(seq, op, arrived_at=None, old=None, **fields):
    return change(
        seq,
        "user",
        op,
        {"id": 1, **fields},
        arrived_at,
        **({} if old is None else {"old": old})
    )


def stored(**cells):
    return [
        ("dim_user", "1", "info", qualifier, value, START)
        for qualifier, value in cells.items()
    ]


def test_user_versions_start_only_when_tracked_value_changes(spark, tmp_path):
    changes = [
        user_change(1, "update", level=1, phone="5"),
        user_change(2, "update", level=None, nick_name="A"),
        user_change(4, "delete"),
    ]
    data_dir = write_dataset(
        tmp_path,
        change_messages=[
            *changes,
            user_change(3, "update", nick_name=""),
            user_change(5, "insert"),
            user_change(6, "update"),
        ],
        rule_snapshot=[USER_RULE],
        rule_messages=[rule_edit(6, "u", USER_RULE, USER_RULE)],
        stored_cells=stored(level="1"),
    )
    versions = history.dim_user_versions(spark, data_dir).drop("row_key", "region")
    expected = [
        (1, 0, 2, None, "1"),
        (2, 2, 4, "A", "1"),
        (3, 5, 6, None, None),
        (4, 6, None, None, None),
    ]
    assert to_multiset(versions) == Counter(expected)


def test_point_in_time_snapshot_includes_late_arrivals_and_excludes_midnight_cutoff(
    spark, tmp_path
):
    cutoff = START + timedelta(days=14)
    changes = [
        user_change(2, "update", cutoff - timedelta(microseconds=1), level=2),
        user_change(3, "update", cutoff, level=3),
        user_change(1, "insert", cutoff + timedelta(days=10), phone="late"),
    ]
    data_dir = write_dataset(
        tmp_path,
        change_messages=changes,
        rule_snapshot=[USER_RULE],
        rule_messages=[rule_edit(4, "d", before=USER_RULE)],
    )
    snapshots = (
        history.dim_point_in_time(spark, data_dir)
        .where("qualifier <> 'id'")
        .select("as_of", "value")
    )
    expected = [(18, "2"), (18, "late"), (25, "3"), (25, "late")]
    assert to_multiset(snapshots) == Counter(
        (date(2024, 3, day), value) for day, value in expected
    )


def test_reconciliation_ignores_changes_after_source_snapshot(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        change_messages=[
            user_change(5, "update", level=1),
            user_change(6, "update", level="1.0", nick_name="A"),
        ],
        rule_snapshot=[USER_RULE],
        stored_cells=stored(phone=""),
        source_rows=[
            (1, "user", 5, '{"id": 1, "level": 1.0, "nick_name": "A", "phone": ""}'),
            (2, "sku", 5, "{}"),
        ],
    )
    issues = audits.dim_reconcile_with_source(spark, data_dir).drop(
        "sink_table", "row_key", "family"
    )
    expected = [
        ("level", "different", "1.0", "1"),
        ("nick_name", "missing", "A", None),
        ("phone", "extra", None, ""),
    ]
    assert to_multiset(issues) == Counter(expected)


def test_cell_is_stale_from_first_null_or_empty_update_after_last_write(
    spark, tmp_path
):
    clearing_update = user_change(3, "update", level="", phone=None)
    changes = [
        user_change(1, "update", nick_name=None),
        user_change(2, "update", nick_name=" "),
        clearing_update,
        user_change(4, "update", level=None),
    ]
    data_dir = write_dataset(
        tmp_path,
        change_messages=[*changes, clearing_update],
        rule_snapshot=[USER_RULE],
        stored_cells=stored(level="1", phone=""),
    )
    assert to_multiset(audits.dim_stale_cells(spark, data_dir)) == {
        ("dim_user", "1", "info", "level", "1", 3, "empty", 2): 1
    }
