"""Plans that aggregate the skewed sales data and join it with the dimensions."""

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators import skew
from dimloom.operators.skew import DEFAULT_SALTS
from dimloom.plans.inputs import Inputs, resolve_output_path
from dimloom.shop import BRAND, CATEGORY, SKU, USER, categories, sales
from dimloom.sinks.folders import write_partitioned
from dimloom.sources.parquet import with_row_id


def _sales_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_row_id(Inputs(spark, data_dir).sales())


def region_count_salted(
    spark: SparkSession,
    data_dir: str,
    column: str = "region",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Count sales per region with a two-stage salted aggregation, so the hot region causes no straggler task."""
    return skew.salted_count(
        _sales_with_row_id(spark, data_dir), column, salts, "row_id"
    )


def salted_sales(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Return all sales rows with an added salt column, evenly distributed within each region."""
    return skew.with_salt(_sales_with_row_id(spark, data_dir), salts, "row_id").drop(
        "row_id"
    )


def sales_salt_spread(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Write the sales partitioned by region and salt, so the hot region is split into evenly sized partitions."""
    rebalanced_df = salted_sales(spark, data_dir, salts).hint(
        "rebalance", "region", "salt"
    )
    return write_partitioned(
        rebalanced_df, resolve_output_path(spark, output), "region", ["salt"]
    )


def counts_per_salt(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Count rows per region and salt, omitting unused salts. This is the first stage of the salted count."""
    return skew.partial_counts(salted_sales(spark, data_dir, salts), "region")


def region_partial_counts(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Return each region's salt distribution: the count per salt, including unused salts, and the region total."""
    balance_df = skew.salt_balance(
        salted_sales(spark, data_dir, salts), "region", salts
    )
    return balance_df.withColumnRenamed("key_count", "region_count")


def sales_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in each sales key column, and how many salts each needs in a join or aggregation."""
    return skew.find_heavy_hitters(
        Inputs(spark, data_dir).sales(), ["region", "product_no", "color_no", "userid"]
    )


def region_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums and exact distinct counts per region and day, per region, and overall."""
    return sales.summarize_sales(Inputs(spark, data_dir).sales())


def region_top_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the best-selling products in each region."""
    return sales.top_products(Inputs(spark, data_dir).sales(), count)


def sales_enrich_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with product and buyer attributes from the stored cells."""
    return sales.with_attributes(
        _sales_with_row_id(spark, data_dir), Inputs(spark, data_dir).stored()
    ).drop("row_id")


def sales_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its product's list price at the time of sale."""
    product_changes_df = Inputs(spark, data_dir).changes(["sku"])
    return sales.with_list_price(
        _sales_with_row_id(spark, data_dir), product_changes_df
    ).drop("row_id")


def region_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per region and brand, after merging the topic into the dimensions."""
    inputs = Inputs(spark, data_dir)
    return sales.brand_revenue(
        inputs.sales(), inputs.merged_cells([SKU, BRAND], ["name", "brand_id"])
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales for each category, including all of its descendants."""
    inputs = Inputs(spark, data_dir)
    cells_df = inputs.merged_cells([SKU, CATEGORY], ["category_id", "parent_id"])
    return categories.sales_by_subtree(inputs.sales(), cells_df)


def dim_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the sales and dimensions that have no matching row in the merged store."""
    inputs = Inputs(spark, data_dir)
    cells_df = inputs.merged_cells(
        [SKU, BRAND, CATEGORY, USER], sales.FOREIGN_KEY_COLUMNS
    )
    return sales.orphan_references(inputs.sales(), cells_df)
