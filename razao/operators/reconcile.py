"""Comparing the ledger with the received statements.

Both comparisons put the two sides into one table and group it, which treats
null accounts as equal and needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.dates import month_of
from razao.operators.prefix import running_total


def reconcile(statement_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Match statement rows with ledger rows one to one, and list what is left over.

    Rows match when account, date and value are equal; nulls equal each other.
    Among equal rows the n-th statement row (by file and position) takes the
    n-th ledger row (by id), so two equal purchases need two ledger rows. Equal
    rows are numbered and matched in one task, except those of a very common
    amount: their numbers come from a distributed prefix sum and are part of the
    key that the rows are grouped by, which spreads them over many tasks.
    """
    same = ["account", "date", "value"]
    no_number = F.lit(None).cast("bigint")
    rows = statement_rows.select(
        *same, "file_id", "source_pos", no_number.alias("ledger_id")
    ).unionByName(ledger.select(
        *same, no_number.alias("file_id"), no_number.alias("source_pos"),
        F.col("id").alias("ledger_id")))
    numbered = running_total(
        rows.withColumn("in_ledger", F.col("ledger_id").isNotNull()), [*same, "in_ledger"],
        ["file_id", "source_pos", "ledger_id"], F.lit(1).cast("bigint"), "n",
        together=same)
    status = (F.when(F.col("ledger_id").isNull(), "missing_in_ledger")
              .when(F.col("file_id").isNull(), "not_in_statements").otherwise("matched"))
    return numbered.groupBy(*same, "n").agg(
        *[F.max(c).alias(c) for c in ("file_id", "source_pos", "ledger_id")]
    ).select("file_id", "source_pos", "ledger_id", status.alias("status"), *same)


def statement_gaps(statement_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Months in which an account has ledger rows but no statement file, or the reverse.

    A file covers the months of its accepted rows; one without any covers nothing.
    """
    zero = F.lit(0).cast("bigint")
    covered = statement_rows.select("account", month_of("date").alias("month"), "file_id").distinct()
    counts = ledger.groupBy("account", month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("ledger_rows"), zero.alias("files")).unionByName(
        covered.groupBy("account", "month").agg(
            zero.alias("ledger_rows"), F.count(F.lit(1)).alias("files")))
    both = counts.groupBy("account", "month").agg(
        F.sum("ledger_rows").alias("ledger_rows"), F.sum("files").alias("files"))
    gap = F.when(F.col("files") == 0, "no_file").when(F.col("ledger_rows") == 0, "no_ledger_rows")
    return both.select("account", "month", gap.alias("gap"), "ledger_rows", "files").where(
        F.col("gap").isNotNull())
