"""Cleaning a stored ledger: garbled texts, account spellings and repeated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.text import fold_name, repair_double_encoding

# Rows equal in these are one transaction, saved repeatedly.
SAME_TRANSACTION = ["source_file", "source_pos", "account", "date", "description", "value",
                    "external_id"]


def account_spellings(ledger: DataFrame) -> DataFrame:
    """Per ``account`` as written, the ``spelling`` that most rows of its variants have.

    Variants differ in case or surrounding spaces. Ties go to the first spelling
    in binary order.
    """
    written = ledger.where(F.col("account").isNotNull()).groupBy("account").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("folded", fold_name("account"))
    best = written.groupBy("folded").agg(
        F.min(F.struct(-F.col("rows"), "account")).getField("account").alias("spelling"))
    return written.join(best, "folded").select("account", "spelling")


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with its texts repaired and each transaction once.

    Of repeated rows one labelled by hand stays before others, then the one with
    the smallest id. Equal purchases at different positions of a file all stay.
    A clean ledger stays as it is.
    """
    repaired = ledger.withColumn("description", repair_double_encoding("description")).join(
        account_spellings(ledger), "account", "left").withColumn(
        "account", F.coalesce("spelling", "account")).drop("spelling")
    others = [c for c in ledger.columns if c not in {*SAME_TRANSACTION, "id"}]
    by_hand = F.col("label_source").eqNullSafe(F.lit("manual"))
    first = F.min(F.struct((~by_hand).alias("guessed"), "id", *others)).alias("first")
    return repaired.groupBy(*SAME_TRANSACTION).agg(first).select(
        *SAME_TRANSACTION, "first.*").select(*ledger.columns)
