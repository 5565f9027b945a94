"""Category hierarchy traversal that handles arbitrary depth, cycles and missing parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.cells import select_dimension, pivot
from dimloom.operators.links import CYCLE, follow_links, subtree_sums
from dimloom.operators.skew import lookup
from dimloom.shop import CATEGORY, INFO_FAMILY, SKU
from dimloom.shop.sales import roll_up_totals, totals
from dimloom.workspace import materialize


def _category_nodes(dimension_rows: DataFrame) -> DataFrame:
    categories = select_dimension(
        dimension_rows, CATEGORY, node="row_key", parent="parent_id"
    ).replace("", None, "parent")
    parent_lookup = categories.select(
        F.col("node").alias("parent"), F.col("node").alias("link")
    )
    # Traversal ends at a root (null parent) or an orphan (parent not found).
    terminal_status = F.when(F.col("parent").isNull(), "rooted").otherwise("orphan")
    return lookup(categories, parent_lookup, ["parent"]).withColumn(
        "label", terminal_status
    )


def paths(cells: DataFrame) -> DataFrame:
    """Return each category's status (rooted, orphan or cycle) and, if rooted, its path from the root."""
    traversals = follow_links(
        _category_nodes(
            materialize(pivot(cells, INFO_FAMILY, ["parent_id"]), "dimension_rows")
        ),
        with_paths=True,
    )
    is_rooted = F.col("end") == "rooted"
    return traversals.select(
        F.col("node").alias("category_key"),
        F.when(F.col("state") == CYCLE, "cycle")
        .otherwise(F.col("end"))
        .alias("status"),
        F.when(is_rooted, F.get("path", 0)).alias("root_key"),
        F.when(is_rooted, F.col("hops").cast("int")).alias("depth"),
        F.when(is_rooted, F.col("path")).alias("path"),
    )


def sales_by_subtree(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each rooted category's direct sales count and the totals for its entire subtree.

    Sales are aggregated by product and then by category before being rolled up the hierarchy.
    """
    dimension_rows = materialize(
        pivot(cells, INFO_FAMILY, ["parent_id", "category_id"]), "dimension_rows"
    )
    products = select_dimension(
        dimension_rows, SKU, product_no="row_key", category_key="category_id"
    )
    category_totals = roll_up_totals(
        totals(sales, "product_no").join(products, "product_no"), "category_key"
    )
    nodes = _category_nodes(dimension_rows)
    rooted_nodes = materialize(
        nodes.join(
            follow_links(nodes).where(F.col("end") == "rooted"), "node", "left_semi"
        )
        .join(category_totals.withColumnRenamed("category_key", "node"), "node", "left")
        .fillna(0, ["row_count", "amount"])
        .withColumn("categories", F.lit(1).cast("bigint")),
        "category_sales",
    )
    subtree_totals = subtree_sums(rooted_nodes, ["categories", "row_count", "amount"])
    return subtree_totals.join(
        rooted_nodes.selectExpr("node", "row_count AS own_rows"), "node"
    ).select(
        F.col("node").alias("category_key"),
        (F.col("categories") - 1).alias("descendants"),
        "own_rows",
        F.col("row_count").alias("total_rows"),
        F.col("amount").alias("total_amount"),
    )
