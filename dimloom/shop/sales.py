"""Reports on sales data that is heavily skewed towards one region and one product.

Aggregate reports pre-aggregate sales before any join or ranking, which eliminates hot keys.
Row-level reports distribute hot keys across tasks using `operators.skew` or `operators.ordered`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.times import epoch_seconds, utc_day
from dimloom.operators.cells import (
    ROW_PARTITION_COLUMNS,
    cell_value,
    select_dimension,
    pivot,
)
from dimloom.operators.envelopes import DELETE, with_payload
from dimloom.operators.ordered import Timeline
from dimloom.operators.skew import lookup, top_per_group
from dimloom.shop import BRAND, CATEGORY, INFO_FAMILY, SKU, USER
from dimloom.workspace import materialize

# Foreign keys between dimensions: (name, referencing table, referencing qualifier, referenced table).
_DIMENSION_FOREIGN_KEYS = (
    ("sku_brand", SKU, "brand_id", BRAND),
    ("sku_category", SKU, "category_id", CATEGORY),
    ("category_parent", CATEGORY, "parent_id", CATEGORY),
)
# Foreign keys from sales to dimensions: (name, sales column, referenced table).
_SALES_FOREIGN_KEYS = (
    ("sale_product", "product_no", SKU),
    ("sale_user", "userid", USER),
)

FOREIGN_KEY_COLUMNS = tuple(qualifier for _, _, qualifier, _ in _DIMENSION_FOREIGN_KEYS)


def totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by `keys` into `row_count` and the exact total `amount`."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.sum("sale_amount").alias("amount")
    )


def roll_up_totals(subtotals: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of `totals` to a coarser grain."""
    amount = F.sum("amount").cast("decimal(26,2)")
    return subtotals.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), amount.alias("amount")
    )


def summarize_sales(sales: DataFrame) -> DataFrame:
    """Compute row count, amount and exact distinct order and buyer counts per region and day, per region and overall.

    Each sale is exploded into one row for its order and one for its buyer. Each rollup level aggregates the
    distinct ids of the previous level rather than the raw sales.
    """
    ids = F.posexplode(F.array("order_no", F.col("userid").cast("string"))).alias(
        "kind", "id"
    )
    subtotals = sales.select(
        "region", utc_day(F.col("ts")).alias("sale_day"), "sale_amount", ids
    )
    subtotals = totals(subtotals, "region", "sale_day", "kind", "id")
    is_order, level_summaries = F.col("kind") == 0, []
    for level, rollup_column in (
        ("region_day", None),
        ("region", "sale_day"),
        ("total", "region"),
    ):
        if rollup_column:
            subtotals = subtotals.withColumn(
                rollup_column,
                F.lit(None).cast(subtotals.schema[rollup_column].dataType),
            )
            subtotals = roll_up_totals(subtotals, "region", "sale_day", "kind", "id")
        metrics = subtotals.groupBy("region", "sale_day").agg(
            F.sum(F.when(is_order, F.col("row_count"))).alias("row_count"),
            F.sum(F.when(is_order, F.col("amount")))
            .cast("decimal(26,2)")
            .alias("amount"),
            F.count(F.when(is_order, F.col("id"))).alias("order_count"),
            F.count(F.when(~is_order, F.col("id"))).alias("buyer_count"),
        )
        level_summaries.append(metrics.select(F.lit(level).alias("level"), "*"))
    return reduce(DataFrame.unionByName, level_summaries)


def top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's `top_n` products by sales amount."""
    valid_sales = sales.where(
        (F.col("product_no") != "") & F.col("sale_amount").isNotNull()
    )
    sort_order = [F.desc("amount"), F.asc("product_no")]
    ranked = top_per_group(
        totals(valid_sales, "region", "product_no"), "region", sort_order, top_n
    )
    return ranked.select("region", "position", "product_no", "amount", "row_count")


def with_attributes(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """Enrich every sale with its product's name and brand and its buyer's level and region."""
    qualifiers = ("name", "brand_id", "level", "region")
    attribute_cells = cells.where(
        F.col("sink_table").isin(SKU, USER) & F.col("qualifier").isin(*qualifiers)
    )
    dimension_rows = materialize(
        pivot(attribute_cells, INFO_FAMILY, qualifiers), "dimension_rows"
    )
    products = select_dimension(
        dimension_rows, SKU, product_no="row_key", sku_name="name", brand_key="brand_id"
    )
    users = select_dimension(
        dimension_rows,
        USER,
        user_key="row_key",
        user_level="level",
        user_region="region",
    )
    keyed_sales = sales.withColumn("user_key", F.col("userid").cast("string"))
    enriched = lookup(
        lookup(keyed_sales, products, ["product_no"]),
        users,
        ["user_key"],
        key_source=keyed_sales,
    )
    return enriched.select(
        *sales.columns, "sku_name", "brand_key", "user_level", "user_region"
    )


def with_list_price(sales: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Enrich every sale with its product's list price as of the time of sale.

    The as-of join unions and sorts each product's sales and price changes, so the work is linear in both.
    """
    data = F.col("data")
    is_delete = F.col("op") == DELETE
    price = F.struct(
        F.col("seq").alias("price_seq"),
        F.when(~is_delete, data["price"]).alias("list_price"),
    )
    prices = (
        with_payload(product_changes)
        .withColumn("product", data["id"])
        .where(
            (F.col("product") != "")
            & F.col("commit_s").isNotNull()
            & (is_delete | (data["price"] != ""))
        )
        .groupBy("product", F.col("commit_s").alias("second"))
        .agg(F.max(price).alias("price"))
    )
    # Sales without a timestamp get a null product key, so they match no price. The hash breaks ties between
    # sales in the same second, so that they can still be distributed across tasks.
    sale_events = sales.select(
        F.when(F.col("ts").isNotNull(), F.col("product_no")).alias("product"),
        F.coalesce(epoch_seconds(F.col("ts")), F.lit(0)).alias("second"),
        F.xxhash64(*sales.columns).alias("sale_hash"),
        F.struct("*").alias("sale"),
    )
    events = materialize(prices, "prices").unionByName(
        sale_events, allowMissingColumns=True
    )
    timeline = Timeline.of(events, ["product"], F.struct("second", "sale_hash"))
    priced_sales = timeline.previous(in_force=F.col("price")).rows.where(
        F.col("sale_hash").isNotNull()
    )
    return priced_sales.select("sale.*", "in_force.list_price", "in_force.price_seq")


def brand_revenue(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute row count and amount per region and brand; sales of unknown products are grouped under a null brand."""
    dimension_rows = materialize(
        pivot(cells, INFO_FAMILY, ["name", "brand_id"]), "dimension_rows"
    )
    products = select_dimension(
        dimension_rows, SKU, product_no="row_key", brand_key="brand_id"
    )
    product_totals = totals(sales, "region", "product_no").join(
        products, "product_no", "left"
    )
    return (
        roll_up_totals(product_totals, "region", "brand_key")
        .join(
            select_dimension(
                dimension_rows, BRAND, brand_key="row_key", brand_name="name"
            ),
            "brand_key",
            "left",
        )
        .select("region", "brand_key", "brand_name", "row_count", "amount")
    )


def _reference_struct(name: str, target_table: str, key: Column) -> Column:
    return F.struct(
        F.lit(name).alias("reference_name"),
        F.lit(target_table).alias("sink_table"),
        key.alias("row_key"),
    )


def orphan_references(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """Find foreign keys in sales and dimensions that match no dimension row, with reference counts in `referrers`."""
    foreign_key_aggs = [
        cell_value(INFO_FAMILY, qualifier) for qualifier in FOREIGN_KEY_COLUMNS
    ]
    dimension_rows = materialize(
        cells.groupBy(*ROW_PARTITION_COLUMNS).agg(*foreign_key_aggs), "dimension_rows"
    )
    dimension_refs = [
        _reference_struct(
            name, target_table, F.when(F.col("sink_table") == table, F.col(qualifier))
        )
        for name, table, qualifier, target_table in _DIMENSION_FOREIGN_KEYS
    ]
    sales_refs = [
        _reference_struct(name, target_table, F.col(key).cast("string"))
        for name, key, target_table in _SALES_FOREIGN_KEYS
    ]
    return (
        dimension_rows.select(F.inline(F.array(*dimension_refs)))
        .unionByName(sales.select(F.inline(F.array(*sales_refs))))
        .where(F.col("row_key") != "")
        .groupBy("reference_name", *ROW_PARTITION_COLUMNS)
        .agg(F.count("*").alias("referrers"))
        .join(dimension_rows, list(ROW_PARTITION_COLUMNS), "left_anti")
        .select("reference_name", F.col("row_key").alias("missing_key"), "referrers")
    )
