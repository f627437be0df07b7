"""Spending per merchant, whatever prefix, instalment or spelling the bank wrote.

Names are cleaned first, so most transactions of a merchant already share one.
Misspellings are found among the distinct names: each name is listed under its
forms with one letter taken out, each form keeps only its most used name, and a
name looks up the best one among its forms. So no pairs of names are compared,
however many share a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.merchants import merchant_name, merchant_text, one_letter_less
from razao.functions.text import without_id
from razao.session import checkpoint_root

# Shorter names have too many neighbours, longer ones are no merchant's name.
MISSPELT_LENGTHS = (5, 64)
# How many times more rows the right spelling has.
MISSPELT_RATIO = 10


def right_spellings(names: DataFrame, ratio: int = MISSPELT_RATIO) -> DataFrame:
    """Map each ``name`` with its ``rows`` to the ``merchant`` it is a misspelling of.

    That is the most used name one letter away, if it has at least ``ratio``
    times the rows; the mapping is followed to its end. Other names stay.
    """
    checkpoint_root(names.sparkSession)
    length = F.length("name")
    entries = names.where(length.between(*MISSPELT_LENGTHS)).select(
        "name", "rows", F.explode(one_letter_less(F.col("name"))).alias("form"))
    best = entries.groupBy("form").agg(F.max(F.struct("rows", "name")).alias("best"))
    near = entries.join(best, "form").groupBy("name").agg(F.max("best").alias("best"))
    links = names.join(near, "name", "left").select(
        "name", F.when(F.col("best.rows") >= ratio * F.col("rows"), F.col("best.name"))
        .otherwise(F.col("name")).alias("merchant")).checkpoint()
    # Rows grow along a chain of links, so it ends; every step halves what is left.
    while True:
        ends = links.select(F.col("name").alias("merchant"), F.col("merchant").alias("end"))
        moved = links.join(ends, "merchant").select("name", F.col("end").alias("merchant"),
                                                    (F.col("merchant") != F.col("end")).alias("moved"))
        moved = moved.checkpoint()
        if not moved.where("moved").take(1):
            return links
        links = moved.drop("moved")


def merchant_spending(ledger: DataFrame, ratio: int = MISSPELT_RATIO) -> DataFrame:
    """Money spent at and received from each merchant, the largest spending first.

    ``merchant`` is the most used way its name is written, ``spellings`` counts the
    different descriptions that name it. Rows without a description are one
    merchant with an empty name.
    """
    value = F.coalesce("value", F.lit(0)).cast("decimal(18,2)")
    written = ledger.groupBy(without_id("description").alias("description")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.sum(F.greatest(-value, F.lit(0))).alias("spent"),
        F.sum(F.greatest(value, F.lit(0))).alias("received"))
    # The cleaning is costly and runs once for each different description.
    texts = written.groupBy(merchant_text("description").alias("text")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("spent").alias("spent"), F.sum("received").alias("received")
    ).withColumn("name", merchant_name(F.col("text"))).checkpoint()
    merchants = right_spellings(texts.groupBy("name").agg(F.sum("rows").alias("rows")), ratio)
    money = lambda c: F.sum(c).cast("decimal(28,2)").alias(c)
    return texts.join(merchants, "name").groupBy(F.col("merchant").alias("name")).agg(
        F.max_by("text", F.struct("rows", "text")).alias("merchant"),
        F.sum("rows").alias("txn_count"), money("spent"), money("received"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("spellings").alias("spellings")
    ).drop("name").orderBy(F.desc("spent"), "merchant")
