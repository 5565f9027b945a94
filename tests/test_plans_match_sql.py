"""Compare each exact, deterministic plan with an independent SQL reference query."""

import pytest

from dimloom.plans import estimates
from dimloom.plans.index import all_plans
from tests.support import to_multiset, expected_result

PLANS = all_plans()
_SAME_RESULT = {"dim_sync_stream": "dim_sync", "rule_state_stream": "current_rules"}
_NON_DETERMINISTIC_PLANS = {
    "dim_sync_live_feeds",
    "sales_salt_spread",
    "salted_sales",
    "counts_per_salt",
    "region_partial_counts",
}
EXACT_PLANS = [
    name
    for name, plan in PLANS.items()
    if name not in _NON_DETERMINISTIC_PLANS and plan.__module__ != estimates.__name__
]


def assert_matches_sql(spark, data_dir, name):
    expected = expected_result(data_dir, _SAME_RESULT.get(name, name))
    result = PLANS[name](spark, str(data_dir)).toArrow()
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
    return result.num_rows


@pytest.mark.parametrize("name", ["dim_merge_into_store", "dim_user_versions"])
def test_matches_sql_with_broadcast_disabled(
    spark, rough_dir, as_if_large, nothing_pinned, name
):
    assert_matches_sql(spark, rough_dir, name)
