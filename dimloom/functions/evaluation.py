"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a regular column's expression into every filter that references it. Generator output
    is not inlined, while filters on other columns are still pushed down past it.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))
