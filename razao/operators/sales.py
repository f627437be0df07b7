"""Sales measures and market-basket rules over an order/line-item star schema.

These are the measures a sales dashboard shows (revenue, volume, best
sellers, customer behaviour) and the association rules of market-basket
analysis (products bought together), over ``orders``, ``lineitem``,
``part`` and ``customer``.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _long(df: DataFrame, section: str, key: str, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into (section, key, metric, value) rows."""
    stacked = df.select(
        F.lit(section).alias("section"),
        F.col(key).cast("string").alias("key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                     F.col(m).cast("double").alias("value")) for m in metrics]))
        .alias("m"),
    )
    return stacked.select("section", "key", "m.metric", "m.value")


def sales_lines(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Line items with their order's customer and month and net revenue."""
    lines = lineitem.select(
        "l_orderkey", "l_partkey", "l_quantity",
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    heads = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey",
                          F.date_format("o_orderdate", "yyyy-MM").alias("month"))
    return lines.join(heads, "l_orderkey", "inner")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, units, orders, customers and order value per month.

    Distinct orders and customers are counted exactly by aggregating per
    (month, order) first, so no distinct set of a month is held in one task.
    """
    per_order = lines.groupBy("month", "l_orderkey", "o_custkey").agg(
        F.sum("revenue").alias("revenue"), F.sum("l_quantity").alias("units"))
    per_customer = per_order.groupBy("month", "o_custkey").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"))
    return per_customer.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.when(F.col("orders") > 1, 1.0).otherwise(0.0)).alias("repeat_customer_share"),
    ).withColumn("avg_order_value", F.col("revenue") / F.col("orders"))


def best_sellers(lines: DataFrame, part: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, with units sold."""
    by_part = lines.groupBy("l_partkey").agg(F.sum("revenue").alias("revenue"),
                                              F.sum("l_quantity").alias("units"))
    top = by_part.orderBy(F.col("revenue").desc(), "l_partkey").limit(k)
    names = part.select(F.col("p_partkey").alias("l_partkey"), "p_name")
    return top.join(names, "l_partkey", "left").withColumn(
        "product", F.concat_ws(" ", F.col("l_partkey").cast("string"), F.col("p_name")))


def customer_segments(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Per market segment: customers buying, orders per customer, order value."""
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("spent"))
    segments = customer.select(F.col("c_custkey").alias("o_custkey"), "c_mktsegment")
    joined = per_customer.join(segments, "o_custkey", "inner")
    return joined.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("orders").alias("orders_per_customer"),
        (F.sum("spent") / F.sum("orders")).alias("avg_order_value"),
        F.sum("spent").alias("revenue"),
    )


def sales_dashboard_measures(lineitem: DataFrame, orders: DataFrame, part: DataFrame,
                             customer: DataFrame) -> DataFrame:
    """All dashboard measures as (section, key, metric, value) rows."""
    lines = sales_lines(lineitem, orders)
    monthly = _long(monthly_sales(lines), "monthly", "month",
                    ["revenue", "units", "orders", "customers", "avg_order_value",
                     "repeat_customer_share"])
    sellers = _long(best_sellers(lines, part), "best_sellers", "product", ["revenue", "units"])
    segments = _long(customer_segments(orders, customer), "customer_segments", "c_mktsegment",
                     ["customers", "orders_per_customer", "avg_order_value", "revenue"])
    return monthly.unionByName(sellers).unionByName(segments)


def baskets(lineitem: DataFrame, part: DataFrame, item_col: str = "p_brand") -> DataFrame:
    """One basket per order: the set of product groups on its lines."""
    items = part.select(F.col("p_partkey").alias("l_partkey"), F.col(item_col).alias("item"))
    lines = lineitem.select("l_orderkey", "l_partkey").join(items, "l_partkey", "inner")
    return lines.where(F.col("item").isNotNull()).groupBy("l_orderkey").agg(
        F.collect_set("item").alias("items"))


def market_basket_rules(lineitem: DataFrame, part: DataFrame, min_support: float = 0.01,
                        min_confidence: float = 0.05, item_col: str = "p_brand") -> DataFrame:
    """Association rules between product groups bought in the same order.

    FP-growth counts item sets in parallel over the baskets; no pairs are
    enumerated per order. Each rule has its support, confidence and lift.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(baskets(lineitem, part, item_col))
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), " + ").alias("antecedent"),
        F.array_join(F.array_sort("consequent"), " + ").alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    ).orderBy(F.col("lift").desc(), F.col("confidence").desc(), "antecedent", "consequent")
