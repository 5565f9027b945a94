"""Typed, denormalized and point-in-time views of the product dimension for fact jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions import json_values as J
from dimloom.functions.text import to_decimal, to_flag, to_long, to_utc_time
from dimloom.operators.cells import select_dimension, pivot
from dimloom.operators.envelopes import INSERT, once, with_payload
from dimloom.operators.history import change_events, lookup_as_of
from dimloom.operators.rules import RuleSet
from dimloom.operators.skew import lookup
from dimloom.shop import BRAND, CATEGORY, INFO_FAMILY, SKU
from dimloom.workspace import materialize

_CONVERSIONS = {
    "price": lambda text: to_decimal(text, 16, 2),
    "weight": lambda text: to_decimal(text, 16, 4),
    "stock": to_long,
    "brand_id": to_long,
    "category_id": to_long,
    "is_sale": to_flag,
    "create_time": to_utc_time,
}

# The column qualifiers that each function below reads.
TYPED_COLUMNS = ("name", "type", *_CONVERSIONS, "attrs")
FLATTENED_COLUMNS = ("name", "brand_id", "category_id", "parent_id")
PRICED_COLUMNS = ("name", "price", "brand_id")


def typed_products(cells: DataFrame) -> DataFrame:
    """Return products with typed columns. Values that fail conversion become null and are counted in `bad_cells`."""
    products = pivot(
        cells.where(F.col("sink_table") == SKU), INFO_FAMILY, TYPED_COLUMNS
    )
    non_null_count = F.array_size(F.array_compact(F.array(*_CONVERSIONS)))
    converted_count = sum(F.col(name).isNotNull().cast("int") for name in _CONVERSIONS)
    return (
        J.with_parsed_json(products, "attributes", F.col("attrs"))
        .withColumns(
            {
                "present": non_null_count,
                **{
                    name: convert(F.col(name)) for name, convert in _CONVERSIONS.items()
                },
            }
        )
        .select(
            "row_key",
            "name",
            "type",
            *_CONVERSIONS,
            J.exact_members(F.col("attributes"))["color"].alias("color"),
            (F.col("present") - converted_count).alias("bad_cells"),
        )
    )


def flattened_products(cells: DataFrame) -> DataFrame:
    """Join each product to its brand, category and parent category; unmatched foreign keys yield nulls."""
    dimension_rows = materialize(
        pivot(cells, INFO_FAMILY, FLATTENED_COLUMNS), "dimension_rows"
    )
    products = select_dimension(
        dimension_rows,
        SKU,
        sku_key="row_key",
        sku_name="name",
        brand_key="brand_id",
        category_key="category_id",
    )
    brands = select_dimension(
        dimension_rows, BRAND, brand_key="row_key", brand_name="name"
    )
    categories = select_dimension(
        dimension_rows,
        CATEGORY,
        category_key="row_key",
        category_name="name",
        parent_key="parent_id",
    )
    categories = lookup(
        categories,
        select_dimension(
            dimension_rows, CATEGORY, parent_key="row_key", parent_name="name"
        ),
        ["parent_key"],
    )
    return lookup(
        lookup(products, brands, ["brand_key"]),
        categories,
        ["category_key"],
        key_source=products,
    ).select(
        "sku_key",
        "sku_name",
        "brand_key",
        "brand_name",
        "category_key",
        "category_name",
        "parent_key",
        "parent_name",
    )


def order_lines_as_sold(
    changes: DataFrame, routed: DataFrame, rules: RuleSet, stored: DataFrame
) -> DataFrame:
    """Enrich each inserted order line with its product and brand attributes as of the line's `seq`."""
    data = F.col("data")
    order_lines = with_payload(
        changes.where((F.col("source_table") == "order_line") & (F.col("op") == INSERT))
    ).select("seq", data["id"].alias("line_key"), data["sku_id"].alias("sku_key"))
    history_kwargs = {
        "changes": change_events(routed),
        "rules": rules,
        "stored": stored,
    }
    product_columns = {
        "sku_name": "name",
        "list_price": "price",
        "brand_key": "brand_id",
    }
    priced_lines = lookup_as_of(
        once(order_lines),
        "sku_key",
        SKU,
        INFO_FAMILY,
        product_columns,
        **history_kwargs,
    )
    return lookup_as_of(
        priced_lines,
        "brand_key",
        BRAND,
        INFO_FAMILY,
        {"brand_name": "name"},
        **history_kwargs,
    )
