"""Compare approximate aggregates with exact results, and models with their baselines."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from dimloom.operators.audits import compute_split_points
from dimloom.plans import estimates
from dimloom.session import overridden
from tests.support import START, to_multiset, expected_result, read_rows, write_dataset

TEST_WEEK = datetime(2024, 3, 25, tzinfo=UTC)


@pytest.fixture(params=["rough", "sf0.1"])
def data_dir(request, rough_dir, data_root):
    return rough_dir if request.param == "rough" else str(data_root / request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_keys_are_within_tolerance(spark, data_dir):
    keys = defaultdict(list)
    for row in (
        expected_result(data_dir, "routed")
        .select(["sink_table", "arrival_day", "row_key"])
        .to_pylist()
    ):
        for day in (row["arrival_day"], None):
            keys[row["sink_table"], day].append(row["row_key"])
    result = {
        row[:2]: row
        for row in estimates.change_distinct_keys_approx(spark, data_dir).collect()
    }
    assert {group: row.changes for group, row in result.items()} == {
        group: len(keys[group]) for group in keys
    }
    assert all(
        is_close(row.approx_keys, len(set(keys[group])))
        for group, row in result.items()
    )


def test_approx_hot_keys_are_within_tolerance(spark, data_dir):
    exact = Counter(
        (row[1], row[4])
        for row in read_rows(data_dir, "change_messages")
        if row[4] is not None
    )
    totals = Counter(partition for partition, _ in exact.elements())
    result = {
        row[:2]: row
        for row in estimates.change_hot_keys_approx(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * totals[key[0]]
    } <= set(result)
    for key, row in result.items():
        assert row.partition_rows == totals[row.partition_no]
        assert (
            abs(row.approx_rows - exact[key])
            <= 0.005 * row.partition_rows
            <= exact[key]
        )


def test_approx_delay_quantiles_are_within_tolerance(spark, data_dir):
    delays = defaultdict(list)
    epoch = datetime.fromtimestamp(0, UTC)
    for row in (
        expected_result(data_dir, "changes")
        .select(["source_table", "arrived_at", "commit_s"])
        .to_pylist()
    ):
        if row["commit_s"] is not None:
            arrival_ms = (row["arrived_at"] - epoch) // timedelta(milliseconds=1)
            delays[row["source_table"]].append(arrival_ms - 1000 * row["commit_s"])
    result = estimates.change_delay_quantiles_approx(spark, data_dir).collect()
    assert len(result) == len(delays)
    for row in result:
        exact = sorted(delays[row.source_table])
        assert (row.changes, row.max_ms) == (len(exact), exact[-1])
        tolerance = len(exact) / 500 + 1
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert estimate in exact
            min_rank = bisect_left(exact, estimate) + 1
            max_rank = bisect_right(exact, estimate)
            assert min_rank - tolerance <= quantile * len(exact) <= max_rank + tolerance


def test_approx_rolling_buyers_are_within_tolerance(spark, data_dir):
    buyers = defaultdict(list)
    for user, _, region, *_, sold_at in read_rows(data_dir, "region_sales"):
        if user is not None and sold_at is not None:
            buyers[region, sold_at.date()].append(user)
    result = estimates.region_rolling_buyers_approx(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(list(buyers))
    for row in result:
        week = [
            user
            for lag in range(7)
            for user in buyers.get((row.region, row.sale_day - timedelta(lag)), [])
        ]
        assert row.window_rows == len(week) and is_close(
            row.approx_buyers, len(set(week))
        )


def check_splits(result, keys):
    assert Counter(row[:2] for row in result) == Counter(
        (table, split) for table in keys for split in range(1, 8)
    )
    for row in result:
        ordered = sorted(keys[row.sink_table])
        assert row.row_count == len(ordered)
        assert (
            abs(ordered.index(row.split_key) + 1 - row.split_no * len(ordered) / 8)
            <= len(ordered) / 100 + 1
        )


def test_approx_split_points_are_within_tolerance(spark, data_dir):
    keys = defaultdict(set)
    for table, key, *_ in read_rows(data_dir, "stored_cells"):
        keys[table].add(key)
    check_splits(estimates.store_split_points_approx(spark, data_dir).collect(), keys)


def test_split_points_for_table_spanning_multiple_tasks(spark):
    cells = spark.range(400_000).selectExpr(
        "'t' AS sink_table", "string(id) AS row_key"
    )
    check_splits(
        compute_split_points(cells).collect(),
        {"t": [str(key) for key in range(400_000)]},
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline_on_test_week(spark, data_root, scale):
    hourly_counts, train_counts = Counter(), Counter()
    for row in (
        expected_result(data_root / scale, "changes")
        .select(["source_table", "op", "arrived_at"])
        .to_pylist()
    ):
        if row["source_table"] is not None and row["op"] != "bootstrap-insert":
            hourly_counts[
                row["source_table"],
                row["arrived_at"].replace(minute=0, second=0, microsecond=0),
            ] += 1
            train_counts[row["source_table"]] += START <= row["arrived_at"] < TEST_WEEK
    result = list(
        to_multiset(
            estimates.change_volume_forecast(spark, str(data_root / scale))
        ).elements()
    )
    table_hours = [
        (table, TEST_WEEK + timedelta(hours=hour))
        for table in +train_counts
        for hour in range(168)
    ]
    assert Counter(row[:3] for row in result) == Counter(
        (*key, hourly_counts[key]) for key in table_hours
    )
    assert all(0 <= predicted < np.inf for *_, predicted in result)
    squared_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in result)
    assert squared_error <= 0.9 * sum(
        (actual - train_counts[table] / 504) ** 2 for table, _, actual, _ in result
    )


def test_forecast_has_no_data_leakage_from_test_week(spark, rough_dir, tmp_path):
    train_rows = [
        row for row in read_rows(rough_dir, "change_messages") if row[3] < TEST_WEEK
    ]
    forecast = estimates.change_volume_forecast(
        spark, write_dataset(tmp_path, change_messages=train_rows)
    )
    assert to_multiset(forecast.drop("actual")) == to_multiset(
        estimates.change_volume_forecast(spark, rough_dir).drop("actual")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, data_root, scale):
    purchases = defaultdict(list)
    for user, *_, amount, sold_at in read_rows(data_root / scale, "region_sales"):
        if None not in (user, amount, sold_at) and amount > 0:
            purchases[user].append((sold_at.date(), amount))
    latest_date = max(max(history)[0] for history in purchases.values())
    result = estimates.buyer_segments(spark, str(data_root / scale)).collect()
    assert Counter(row[:4] for row in result) == Counter(
        (
            user,
            len(history),
            sum(amount for _, amount in history),
            (latest_date - max(history)[0]).days,
        )
        for user, history in purchases.items()
    )
    log_rfm = np.log1p(np.array([row[1:4] for row in result], float))
    segments = np.array([row.segment for row in result])
    features = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    assert set(segments) <= set(range(5))
    inertia = sum(
        features[segments == segment].var(0).sum() * (segments == segment).sum()
        for segment in set(segments)
    )
    assert inertia <= 0.45 * (features**2).sum()


def test_segments_do_not_depend_on_partitioning(spark, rough_dir):
    baseline = to_multiset(estimates.buyer_segments(spark, rough_dir))
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_multiset(estimates.buyer_segments(spark, rough_dir)) == baseline


def test_identical_buyers_share_one_segment(spark, tmp_path):
    sales = [(user, "o", "r", "1", "c", Decimal("9.99"), START) for user in range(20)]
    result = estimates.buyer_segments(
        spark, write_dataset(tmp_path, region_sales=sales)
    )
    assert to_multiset(result.select("segment")) == {(0,): 20}
