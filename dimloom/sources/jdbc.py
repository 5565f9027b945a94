"""JDBC source for the rule table. Requires the database's JDBC driver on the cluster."""

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators.rules import bind_rule_columns


def read_rule_table(
    spark: SparkSession, url: str, table: str, **options: str
) -> DataFrame:
    """Read a rule snapshot, matching column names regardless of case and naming style."""
    return bind_rule_columns(
        spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()
    )
