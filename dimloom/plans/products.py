"""Plans that provide the product and category dimensions to fact jobs."""

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators.cells import replay
from dimloom.plans.inputs import Inputs
from dimloom.shop import BRAND, CATEGORY, SKU, categories, products


def dim_sku_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synced product dimension as a typed table, with a count of cells that fail to cast."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rules.for_targets([SKU], products.TYPED_COLUMNS)
    return products.typed_products(replay(inputs.routed(rules), rules))


def dim_sku_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the product, brand and category dimensions into one lookup table."""
    cells_df = Inputs(spark, data_dir).merged_cells(
        [SKU, BRAND, CATEGORY], products.FLATTENED_COLUMNS
    )
    return products.flattened_products(cells_df)


def order_lines_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with the product and brand attributes as of its log position."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rules.for_targets([SKU, BRAND], products.PRICED_COLUMNS)
    return products.order_lines_as_sold(
        inputs.changes(["order_line"]), inputs.routed(rules), rules, inputs.stored()
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the category hierarchy into paths of any depth, flagging cycles and missing parents."""
    return categories.paths(
        Inputs(spark, data_dir).merged_cells([CATEGORY], ["parent_id"])
    )
