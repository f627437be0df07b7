"""Running balance per account.

A window partitioned by account would send a whole account to one task, and
one account can hold a large share of the ledger, so the balance is a
distributed prefix sum (see :mod:`razao.operators.prefix`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.operators.prefix import running_total

BALANCE = "decimal(28,2)"


def running_balance(ledger: DataFrame, partitions: int | None = None) -> DataFrame:
    """Balance after each row of its account, in (date, id) order.

    Accounts are compared exactly and null is its own account. A null amount
    leaves the balance unchanged.
    """
    rows = ledger.select("id", "account", "date",
                         F.col("value").cast("decimal(18,2)").alias("value"))
    amount = F.coalesce(F.col("value"), F.lit(0).cast("decimal(18,2)"))
    out = running_total(rows, ["account"], ["date", "id"], amount, "balance",
                        partitions=partitions)
    return out.select("id", "account", "date", "value",
                      F.col("balance").cast(BALANCE).alias("balance"))


RUNNING_BALANCE_SQL = """
SELECT id, account, date, value,
       CAST(coalesce(sum(value) OVER (PARTITION BY account ORDER BY date, id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,2))
         AS balance
FROM ledger_entries
"""
