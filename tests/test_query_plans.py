"""Check the physical plan properties that the jobs rely on to scale."""

from types import SimpleNamespace

import pytest

from dimloom.files import Location
from dimloom.plans import audits, dimensions, routing, sales
from dimloom.session import overridden
from dimloom.workspace import materialize_and_clean_up, materialize, pin, shared_folder
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, rough_dir):
    def explain(plan):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            return physical_plan(plan(spark, rough_dir))

    return explain


def test_dim_sync_parses_once_and_partially_aggregates_before_two_shuffles(
    plan_of, as_if_large
):
    plan = plan_of(dimensions.dim_sync_keep_on_rule_update)
    assert (
        plan.count("FileScan") == 1
        and "ReadSchema: struct<seq:bigint,value:binary>" in plan
    )
    assert (
        plan.count("parseJson") == 2
    ), "once for every message, and once more behind the test for fragile numbers"
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.rindex("Exchange hashpartitioning") < plan.index("partial_max_by")
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_rules_are_not_broadcast_above_threshold(plan_of, nothing_pinned):
    assert "Broadcast" not in plan_of(routing.route_as_of)


@pytest.mark.parametrize("plan", [sales.region_top_products, audits.dim_hot_rows])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, plan):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(plan).splitlines()
    )


def test_salted_count_prunes_unused_columns(plan_of):
    plan = plan_of(sales.region_count_salted)
    assert "partial_count" in plan and "sale_amount" not in plan


def test_intermediate_results_are_written_to_shared_folder(spark, nothing_pinned):
    for df in (materialize(spark.range(5), "numbers"), pin(spark.range(5), "numbers")):
        assert df.count() == 5
        assert shared_folder(spark).removeprefix("file:") in df.inputFiles()[0]


def test_materialize_and_clean_up_deletes_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(5), "numbers")
    intermediates = []

    def compute():
        intermediates.append(materialize(existing_df.where("id > 1"), "larger"))
        return intermediates[0].where("id < 4")

    assert (
        materialize_and_clean_up(compute, "middle").count() == 2
        and existing_df.count() == 5
    )
    assert not Location(spark, intermediates[0].inputFiles()[0]).exists()


def test_sales_summary_has_no_expand_node(plan_of):
    assert "Expand" not in plan_of(sales.region_sales_summary)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
