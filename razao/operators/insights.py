"""Spending insights built on the ledger: recurring payments and monthly change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.functions.text import description_key
from razao.operators.reports import DESCRIPTION_KEY_SQL, category_month_report


def recurring_payments(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Debits of one merchant charged in at least ``min_months`` consecutive months.

    Rows are reduced to one per (account, description key, month) first; the
    runs of consecutive months are then found with the gaps-and-islands trick
    (month number minus its rank is constant within a run). The window spans
    the months of one account and merchant, a calendar-bounded set.
    """
    debits = ledger.where(F.col("value") < 0).select(
        "account", description_key("description").alias("key"),
        (F.year("date") * 12 + F.month("date") - 1).alias("month_no"), "value")
    monthly = debits.groupBy("account", "key", "month_no").agg(
        F.sum("value").alias("month_total"), F.count(F.lit(1)).alias("charges"))
    w = Window.partitionBy("account", "key").orderBy("month_no")
    runs = monthly.withColumn("run", F.col("month_no") - F.row_number().over(w))
    grouped = runs.groupBy("account", "key", "run").agg(
        F.min("month_no").alias("first_no"), F.max("month_no").alias("last_no"),
        F.count(F.lit(1)).alias("months"), F.sum("charges").alias("charges"),
        F.sum("month_total").alias("total"))

    def month_text(no):
        return F.format_string("%04d-%02d", F.floor(no / 12).cast("int"),
                               (no % 12 + 1).cast("int"))

    return (grouped.where(F.col("months") >= min_months).select(
        "account", "key",
        month_text(F.col("first_no")).alias("first_month"),
        month_text(F.col("last_no")).alias("last_month"),
        F.col("months").cast("bigint").alias("months"),
        F.col("charges").cast("bigint").alias("charges"),
        (F.col("total") / F.col("months")).cast("double").alias("avg_monthly_total"),
    ).orderBy("account", "key", "first_month"))


def category_month_change(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's monthly total beside the previous calendar month's.

    ``previous_total`` is null when the category had no rows the month
    before. Both sides are the small per (category, month) report.
    """
    report = category_month_report(ledger, categories).select(
        "category", "month", "txn_count", "total")
    previous = report.select(
        "category",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1),
                      "yyyy-MM").alias("month"),
        F.col("total").alias("previous_total"))
    joined = report.join(previous, ["category", "month"], "left")
    return joined.select(
        "category", "month", "txn_count", "total", "previous_total",
        (F.col("total") - F.col("previous_total")).alias("change"),
    ).orderBy("category", "month")


RECURRING_PAYMENTS_SQL = """
WITH keyed AS (
  SELECT account, @KEY@ AS key,
         year(date) * 12 + month(date) - 1 AS month_no, value
  FROM ledger_entries WHERE value < 0
), monthly AS (
  SELECT account, key, month_no, sum(value) AS month_total, count(*) AS charges
  FROM keyed GROUP BY 1, 2, 3
), runs AS (
  SELECT *, month_no - row_number() OVER (PARTITION BY account, key ORDER BY month_no) AS run
  FROM monthly
), grouped AS (
  SELECT account, key, run, min(month_no) AS first_no, max(month_no) AS last_no,
         count(*) AS months, sum(charges) AS charges, sum(month_total) AS total
  FROM runs GROUP BY 1, 2, 3
)
SELECT account, key,
       printf('%04d-%02d', CAST(floor(first_no / 12) AS INTEGER), CAST(first_no % 12 + 1 AS INTEGER))
         AS first_month,
       printf('%04d-%02d', CAST(floor(last_no / 12) AS INTEGER), CAST(last_no % 12 + 1 AS INTEGER))
         AS last_month,
       months, charges, CAST(total / months AS DOUBLE) AS avg_monthly_total
FROM grouped WHERE months >= 3
""".replace("@KEY@", DESCRIPTION_KEY_SQL.format(col="description"))

CATEGORY_MONTH_CHANGE_SQL = """
WITH report AS (
  SELECT c.name AS category, strftime(l.date, '%Y-%m') AS month, count(*) AS txn_count,
         CAST(sum(l.value) AS DOUBLE) AS total
  FROM ledger_entries l JOIN categories c ON l.category_id = c.id GROUP BY 1, 2
)
SELECT r.category, r.month, r.txn_count, r.total, p.total AS previous_total,
       r.total - p.total AS change
FROM report r LEFT JOIN report p
  ON p.category = r.category
 AND strftime(CAST(p.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = r.month
ORDER BY 1, 2
"""
