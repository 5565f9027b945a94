"""Test tie-breaking and boundary conditions on small inputs with hand-computed expected results."""

from collections import Counter
from datetime import timedelta

import pytest

from dimloom.plans import history, products, sales
from dimloom.plans.index import all_plans
from tests.support import START, to_multiset, change, rule, rule_edit, write_dataset


def test_reset_applies_before_change_with_same_seq(spark, tmp_path):
    user_rule = rule("user", "id,level")
    level_by_seq = {1: 1, 2: 1, 3: None, 4: 2, 6: 2, 7: 2}
    log = [
        change(seq, "user", "update", {"id": 1, "level": level})
        for seq, level in level_by_seq.items()
    ]
    data_dir = write_dataset(
        tmp_path,
        change_messages=[*log, change(5, "user", "delete", {"id": 1})],
        rule_snapshot=[user_rule],
        rule_messages=[rule_edit(7, "u", user_rule, user_rule)],
    )
    versions = history.dim_cell_history(spark, data_dir).where("qualifier = 'level'")
    assert to_multiset(
        versions.select("valid_from", "valid_to", "value", "ended_by")
    ) == Counter(
        [
            (1, 4, "1", "overwrite"),
            (4, 5, "2", "delete"),
            (6, 7, "2", "reset"),
            (7, None, "2", None),
        ]
    )


def test_order_lines_join_product_and_brand_as_of_seq(spark, tmp_path):
    cells = [
        ("dim_sku", "1", "price", "5"),
        ("dim_sku", "1", "brand_id", "7"),
        ("dim_brand", "7", "name", "Old"),
    ]
    log = [
        change(2, "sku", "update", {"id": 1, "price": 6}),
        change(4, "brand", "update", {"id": 7, "name": "New"}),
        change(6, "sku", "delete", {"id": 1}),
        *[
            change(seq, "order_line", "insert", {"id": seq, "sku_id": 1})
            for seq in (1, 3, 5, 7)
        ],
    ]
    data_dir = write_dataset(
        tmp_path,
        change_messages=log,
        rule_snapshot=[rule("sku", "id,price,brand_id"), rule("brand", "id,name")],
        stored_cells=[
            (table, key, "info", qualifier, value, START)
            for table, key, qualifier, value in cells
        ],
    )
    enriched_df = products.order_lines_enrich_as_of(spark, data_dir).select(
        "seq", "list_price", "brand_name"
    )
    assert to_multiset(enriched_df) == Counter(
        [(1, "5", "Old"), (3, "6", "Old"), (5, "6", "New"), (7, None, None)]
    )


def test_price_as_of_join_is_inclusive_and_breaks_ties_by_highest_seq(spark, tmp_path):
    noon = int(START.timestamp()) + 43_200
    log = [
        change(9, "sku", "update", {"id": 1, "price": 2}, ts=noon),
        change(8, "sku", "update", {"id": 1, "price": 1}, ts=noon),
        change(7, "sku", "update", {"id": 1, "price": None}, ts=noon + 1),
        change(6, "sku", "delete", {"id": 1, "price": 2}, ts=noon + 2),
    ]
    offsets = {"before": -0.001, "at": 0, "after null": 1.999, "deleted": 2}
    sales_rows = [
        (1, name, "r", "1", "c", None, START + timedelta(hours=12, seconds=offset))
        for name, offset in offsets.items()
    ]
    priced_df = sales.sales_price_as_of(
        spark, write_dataset(tmp_path, change_messages=log, region_sales=sales_rows)
    )
    assert to_multiset(
        priced_df.select("order_no", "list_price", "price_seq")
    ) == Counter(
        [
            ("before", None, None),
            ("at", "2", 9),
            ("after null", "2", 9),
            ("deleted", None, 6),
        ]
    )


@pytest.mark.parametrize(
    "name",
    [
        "dim_sync",
        "warehouse_ingest_stream",
        "consumer_group_catch_up",
        "warehouse_maintain",
        "business_events_stream",
        "dim_merge_daily_increments",
        "dim_wide_export",
        "dim_point_in_time",
        "change_stream_land",
        "category_paths",
        "change_volume_forecast",
        "buyer_segments",
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert all_plans()[name](spark, write_dataset(tmp_path)).collect() == []
