"""Check that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimloom.config import MIN_SLICE_ROWS
from dimloom.operators.links import follow_links
from dimloom.operators.ordered import SLICE, Timeline
from dimloom.operators.skew import lookup, salted_count
from dimloom.plans import sales
from dimloom.session import overridden
from tests.support import to_multiset, make_df, physical_plan, read_rows, write_dataset


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows with a sparse `mark` column; about a third have key `hot` and a third a null key."""
    rng = Random(0)
    keys = [rng.choice(["hot", None, str(rng.randrange(500))]) for _ in range(6000)]
    rows = [
        (key, seq, seq if rng.random() < 0.003 else None)
        for seq, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return make_df(spark, "key string, seq bigint, mark bigint", rows)


@pytest.mark.parametrize("salts", [1, 16, 1000])
def test_salted_count_distinguishes_similar_keys(spark, salts):
    regions = [
        "华东",
        "华东",
        "华东",
        "华北",
        "East",
        "Eastern",
        "a-b",
        "X",
        "",
        None,
        None,
    ]
    counts = salted_count(
        make_df(spark, "region string", [(region,) for region in regions]),
        "region",
        salts,
    )
    assert dict(counts.collect()) == Counter(regions)


def test_salted_count_requires_at_least_one_salt(skewed):
    with pytest.raises(ValueError, match="at least 1"):
        salted_count(skewed, "key", 0)


def test_salting_distributes_duplicates_evenly_and_preserves_rows(
    spark, rough_dir, tmp_path
):
    rows = read_rows(rough_dir, "region_sales") + [(None,) * 7] * 3000
    data_dir = write_dataset(tmp_path, region_sales=rows)
    salted = sales.sales_salt_spread(spark, data_dir)
    assert to_multiset(salted.drop("salt")) == Counter(rows)
    assert to_multiset(salted.groupBy("region", "salt").count()) == to_multiset(
        sales.counts_per_salt(spark, data_dir)
    )
    partials = sales.region_partial_counts(spark, data_dir).collect()
    for region, total in Counter(row[2] for row in rows).items():
        region_rows = [row for row in partials if row.region == region]
        assert sorted(row.salt for row in region_rows) == list(range(16))
        assert (
            {row.region_count for row in region_rows}
            == {sum(row.partial_count for row in region_rows)}
            == {total}
        )
        assert total < 3000 or all(
            total / 32 <= row.partial_count <= 3 * total / 32 for row in region_rows
        )


def test_timeline_matches_standard_window_functions(skewed, as_if_large):
    timeline = Timeline.of(skewed, ["key"], F.col("seq"))
    sliced = (
        timeline.previous(last_mark=F.col("mark"))
        .following(next_mark=F.col("mark"))
        .numbered("number")
        .rows
    )
    window = Window.partitionBy("key").orderBy("seq")
    expected = skewed.select(
        "*",
        F.last("mark", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("mark", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.row_number().over(window),
    )
    assert to_multiset(sliced.drop(SLICE)) == to_multiset(expected)
    assert physical_plan(sliced).count("Exchange hashpartitioning") == 1


def test_timeline_propagates_structs_across_slices(spark, as_if_large):
    timeline = Timeline.of(
        spark.range(500).withColumn("key", F.lit(1)), ["key"], F.col("id")
    )
    pairs = timeline.previous(before=F.struct("id")).rows.select("id", "before.id")
    assert timeline.has_hot_keys
    assert sorted(map(tuple, pairs.collect())) == [
        (0, None),
        *zip(range(1, 500), range(499), strict=True),
    ]


def test_timeline_plan_stays_small_with_many_slices(spark):
    with overridden(
        spark, {MIN_SLICE_ROWS.key: 1, "spark.sql.shuffle.partitions": 2500}
    ):
        timeline = Timeline.of(
            spark.range(10_000).withColumn("key", F.lit(1)), ["key"], F.col("id")
        )
        assert len(physical_plan(timeline.rows.where(F.col(SLICE) > 0))) < 20_000
        numbered = timeline.numbered("number").rows
        assert to_multiset(
            numbered.select(F.col("number") - F.col("id"), F.col(SLICE) - F.col("id"))
        ) == {(1, 1): 10_000}


def test_hot_keys_are_split_into_small_slices(skewed, as_if_large):
    sizes = (
        Timeline.of(skewed, ["key"], F.col("seq")).rows.groupBy("key", SLICE).count()
    )
    assert max(row["count"] for row in sizes.collect()) < 6000 / 8


def test_large_lookup_distributes_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = make_df(
        spark,
        "key string, name string",
        [(key, f"name of {key}") for key in ["hot", *map(str, range(250))]],
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"},
    ):
        joined = lookup(skewed, lookup_df, ["key"])
        assert "SortMergeJoin" in physical_plan(joined)
        assert to_multiset(joined) == to_multiset(skewed.join(lookup_df, "key", "left"))
        assert (
            max(to_multiset(joined.select(F.spark_partition_id())).values()) < 6000 / 6
        )


def test_small_lookup_uses_broadcast_join_without_shuffle(spark, skewed):
    plan = physical_plan(
        lookup(
            skewed, make_df(spark, "key string, name string", [("hot", "x")]), ["key"]
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("large", [False, True])
def test_follow_links_matches_sequential_traversal(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = Random(0)
    links = {node: node - 1 if node else None for node in range(300)}
    links |= {node: 1000 + (node + 1) % 1000 for node in range(1000, 2000)}
    links |= {
        node: rng.choice([7, 7, None, rng.randrange(3000, 3400)])
        for node in range(3000, 3400)
    }
    links |= {5000: 5000, 5001: 5000}

    def traverse(node):
        path = [node]
        while links[path[-1]] is not None and len(path) <= len(links):
            path.append(links[path[-1]])
        if len(path) > len(links):
            return node, "cycle", None, None, None
        return node, "ended", -path[-1], len(path) - 1, tuple(reversed(path))

    rows = [(node, link, -node) for node, link in links.items()]
    nodes = make_df(spark, "node bigint, link bigint, label bigint", rows)
    assert to_multiset(follow_links(nodes, with_paths=True)) == Counter(
        map(traverse, links)
    )


@pytest.mark.parametrize("key", ["id % 5000", "if(id % 2 = 0, 0, id % 5000)"])
def test_timeline_scales_partition_count_to_bound_task_size(spark, key):
    with overridden(
        spark,
        {"spark.dimloom.timelineTaskRows": 1000, "spark.dimloom.minSliceRows": 100},
    ):
        timeline = Timeline.of(
            spark.range(20_000).withColumn("key", F.expr(key)), ["key"], F.col("id")
        )
        df = timeline.previous(before=F.col("id")).rows.select(
            "id", "key", "before", F.spark_partition_id()
        )
        assert physical_plan(df).count("Exchange hashpartitioning") == 1
        result = sorted(df.collect())
    last_id_by_key = {}
    for row_id, row_key, previous_id, _ in result:
        assert previous_id == last_id_by_key.get(row_key)
        last_id_by_key[row_key] = row_id
    assert (
        len(result) == 20_000
        and max(Counter(partition_id for *_, partition_id in result).values()) < 3000
    )
