from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from dimloom.session import overridden
from dimloom.sinks.folders import PartitionedBatchSink, write_partitioned
from dimloom.sinks.store import DimensionStore
from dimloom.sinks.tables import MERGE_WIDTH, keyed_table, totals_table
from dimloom.sinks.wide import export_wide
from tests.support import (
    START,
    as_rows,
    to_multiset,
    make_df,
    physical_plan,
    values_on_disk,
)

ENTRIES_SCHEMA = "sink_table string, row_key string, family string, qualifier string, value string, seq bigint"
COUNTS_SCHEMA = "name string, total bigint"


def put(key, value, seq, qualifier="name", table="t"):
    return table, key, "info", qualifier, value, seq


def tombstone(key, seq):
    return "t", key, None, None, None, seq


@pytest.fixture
def store(spark, tmp_path):
    return DimensionStore(spark, str(tmp_path))


@pytest.fixture
def loaded(spark, store):
    cells = [
        ("t", "1", "info", "name", "a"),
        ("t", "1", "extra", "name", "b"),
        ("u", "1", "info", "name", "c"),
    ]
    store.load(make_df(spark, "stored_cells", [(*cell, START) for cell in cells]))
    return store


def test_creating_existing_table_and_dropping_missing_table_are_no_ops(store):
    with store.altering() as catalog:
        catalog.create_table("t", ["id,name", "info", "info"])
        catalog.create_table("t", ["other"])
        catalog.drop_table("absent")
    assert to_multiset(store.listing()) == {
        ("shop_dim", "t", ("id,name", "info"), None, 0): 1
    }


def test_create_table_requires_column_family(store):
    with pytest.raises(
        ValueError, match="at least one column family"
    ), store.altering() as catalog:
        catalog.create_table("fine", ["info"])
        catalog.create_table("t", [])
    assert store.listing().isEmpty()


def test_drop_table_deletes_its_data(spark, loaded, tmp_path):
    with loaded.altering() as catalog:
        catalog.drop_table("t")
        catalog.create_table("t", ["info"])
    loaded.merge(make_df(spark, ENTRIES_SCHEMA, [put("2", "new", 1)]))
    assert as_rows(loaded.cells(["t"])) == {("t", "2"): {"name": "new"}}
    loaded.compact()
    assert values_on_disk(tmp_path) == {"new", "c"}


def test_deleting_last_row_empties_table(spark, loaded, tmp_path):
    loaded.delete_rows(
        make_df(
            spark,
            "sink_table string, row_key string",
            [("t", "1"), ("t", "1"), ("t", "404")],
        )
    )
    assert as_rows(loaded.cells()) == {("u", "1"): {"name": "c"}}
    assert values_on_disk(tmp_path) == {"c"}


def test_late_entries_do_not_override_newer_compacted_state(spark, store):
    store.merge(
        make_df(
            spark,
            ENTRIES_SCHEMA,
            [put("1", "new", 20), put("1", "x", 12, "note"), tombstone("2", 20)],
        )
    )
    with store.altering() as catalog:
        catalog.drop_table("t", seq=10)
    store.compact()
    store.merge(
        make_df(
            spark,
            ENTRIES_SCHEMA,
            [
                put("1", "old", 16),
                tombstone("1", 15),
                put("2", "x", 15),
                put("3", "x", 9),
            ],
        )
    )
    assert as_rows(store.cells()) == {("t", "1"): {"name": "new"}}


def test_compaction_writes_sorted_key_ranges_for_lookup_pruning(spark, store, tmp_path):
    store.compact(
        make_df(
            spark,
            ENTRIES_SCHEMA,
            [
                put(str(key), "x", 1, table=table)
                for key in range(300)
                for table in "tu"
            ],
        )
    )
    file_keys = [
        pq.ParquetFile(file).read()["row_key"].to_pylist()
        for file in tmp_path.rglob("folder=t/*.parquet")
    ]
    assert sum(sorted(file_keys), []) == sorted(map(str, range(300)))
    result = store.get("t", "42")
    assert as_rows(result) == {("t", "42"): {"name": "x"}}
    assert "Exchange" not in physical_plan(result)
    store.merge(make_df(spark, ENTRIES_SCHEMA, [put("42", "y", 2)]))
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(row_key,42)" in physical_plan(store.get("t", "42"))


def test_load_into_existing_store_is_rejected(spark, loaded):
    with pytest.raises(ValueError, match="new store"):
        loaded.load(make_df(spark, "stored_cells", []))


def test_totals_stay_exact_through_redelivery_and_compaction(spark, tmp_path):
    table = totals_table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    table.replace(
        make_df(spark, COUNTS_SCHEMA, [(f"old {i}", 1) for i in range(20_000)])
    )
    num_batches = 2 * MERGE_WIDTH
    for batch_id in sorted([*range(num_batches)] * 2):
        table.append(
            make_df(spark, COUNTS_SCHEMA, [("old 0", 1), (None, 2)]).coalesce(1),
            f"batch-{batch_id}",
        )
    totals = dict(
        totals_table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"]).read().collect()
    )
    assert (totals["old 0"], totals["old 1"], totals[None]) == (
        num_batches + 1,
        1,
        2 * num_batches,
    )
    table.vacuum()
    commits = [folder.name for folder in (tmp_path / "data").iterdir()]
    assert len(commits) <= MERGE_WIDTH
    assert any(
        name.startswith("commit=1-") for name in commits
    ), "the large first folder was rewritten needlessly"


def test_vacuum_preserves_files_from_previous_run(spark, tmp_path, next_run):
    keyed_table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"]).replace(
        make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    )
    previous_paths = set(tmp_path.rglob("*"))
    next_run()
    table = keyed_table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 2)]))
    table.vacuum()
    assert previous_paths <= set(tmp_path.rglob("*"))
    assert (
        len(table.obsolete_paths()) == 2
        and set(map(Path, table.obsolete_paths())) <= previous_paths
    )


def test_deleted_rows_from_previous_run_remain_only_in_obsolete_paths(
    spark, loaded, tmp_path, next_run
):
    next_run()
    store = DimensionStore(spark, str(tmp_path))
    store.delete_rows(make_df(spark, "sink_table string, row_key string", [("t", "1")]))
    assert as_rows(store.cells()) == {("u", "1"): {"name": "c"}}
    for path in store.table.obsolete_paths():
        Path(path).unlink()
    assert values_on_disk(tmp_path) == {"c"} and store.cells().count() == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = keyed_table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1), (None, 1)]))
    with pytest.raises(Exception, match="executor lost"):
        table.append(
            spark.range(3).selectExpr(
                "'a' AS name", "bigint(raise_error('executor lost')) AS total"
            )
        )
    table.append(make_df(spark, COUNTS_SCHEMA, [(None, 2)]))
    assert dict(
        keyed_table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"]).read().collect()
    ) == {"a": 1, None: 2}


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first, second = (
        keyed_table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"]) for _ in range(2)
    )
    first.publish(owner="first")
    first.publish(owner="still first")
    first.vacuum()
    with pytest.raises(RuntimeError, match="another writer"):
        second.publish(owner="second")
    with pytest.raises(RuntimeError, match="another writer"):
        second.vacuum()
    first.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    assert second.obsolete_paths() == []


def test_retry_completes_partial_batch_without_duplicates(spark, tmp_path):
    schema = "seq bigint, name string"
    sink = PartitionedBatchSink(spark, str(tmp_path), schema, "name")
    rows = [(1, "a"), (2, "a"), (3, "B/")]
    assert sink.read().isEmpty()
    for attempt in (rows[:1], rows, rows):
        sink.append(make_df(spark, schema, attempt), "7")
    assert to_multiset(sink.read()) == Counter(rows)


def test_write_partitioned_keeps_special_values_distinct_and_never_overwrites(
    spark, tmp_path
):
    rows = [
        (name, 1) for name in (None, "", "East", "east", "East ", "a/b", "华东", "007")
    ]
    assert to_multiset(
        write_partitioned(
            make_df(spark, COUNTS_SCHEMA, rows), f"{tmp_path}/out", "name"
        )
    ) == Counter(rows)
    assert len(list(tmp_path.glob("out/folder=*"))) == len(rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_partitioned(
            make_df(spark, COUNTS_SCHEMA, rows), f"{tmp_path}/out", "name"
        )


def test_wide_export_has_one_column_per_family_and_qualifier(spark, tmp_path):
    cells = [
        put("1", "a", 1, "City"),
        put("1", "b", 2, "city"),
        put("2", "", 3, "area.m2"),
    ]
    cells.append(put("1", "c", 4, table="u"))
    tables = export_wide(make_df(spark, ENTRIES_SCHEMA, cells), str(tmp_path))
    assert tables["t"].columns == [
        "row_key",
        "info:City",
        "info:area.m2",
        "info:city~",
        "last_seq",
    ]
    assert to_multiset(tables["t"]) == Counter(
        [("1", "a", None, "b", 2), ("2", None, "", None, 3)]
    )
    assert pq.read_table(tmp_path / "u").to_pylist() == [
        {"row_key": "1", "info:name": "c", "last_seq": 4}
    ]
