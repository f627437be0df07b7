"""Sales dashboard and market-basket jobs over the order tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from razao.operators import sales
from razao.tables import read_table


def sales_dashboard_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, volume, best sellers and customer-segment measures."""
    return sales.sales_dashboard_measures(
        read_table(spark, folder, "lineitem"), read_table(spark, folder, "orders"),
        read_table(spark, folder, "part"), read_table(spark, folder, "customer"))


def market_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules between brands bought in the same order."""
    return sales.market_basket_rules(read_table(spark, folder, "lineitem"),
                                     read_table(spark, folder, "part"))
