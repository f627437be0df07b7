"""Ledger changes: manual corrections and appending a categorised batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.text import description_key
from razao.operators.ids import assign_ids
from razao.operators.imports import next_id


def winning_edits(edits: DataFrame, categories: DataFrame) -> DataFrame:
    """Per transaction, the valid edit with the highest ``seq``.

    An edit is valid when it names a category (null means "keep") that
    exists. Exact duplicates carry the same seq, so they count once;
    ``edited_at`` plays no part. The aggregation is partial per task, so a
    transaction edited many times ships one row per task.
    """
    valid = (edits.where(F.col("category_id").isNotNull())
             .join(categories.select(F.col("id").alias("category_id")), "category_id",
                   "left_semi"))
    return valid.groupBy("transaction_id").agg(
        F.max(F.struct("seq", "category_id")).alias("w")
    ).select("transaction_id", F.col("w.seq").alias("seq"),
             F.col("w.category_id").alias("new_category_id"))


def apply_edits(ledger: DataFrame, winners: DataFrame) -> DataFrame:
    """Every ledger row once; rows with a winning edit take it as a manual label."""
    joined = ledger.join(winners.select("transaction_id", "new_category_id"),
                         ledger["id"] == winners["transaction_id"], "left")
    edited = F.col("new_category_id").isNotNull()
    cols = []
    for c in ledger.columns:
        if c == "category_id":
            cols.append(F.when(edited, F.col("new_category_id")).otherwise(F.col("category_id"))
                        .cast("bigint").alias(c))
        elif c == "label_source":
            cols.append(F.when(edited, F.lit("manual")).otherwise(F.col("label_source")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def apply_corrections(ledger: DataFrame, edits: DataFrame, categories: DataFrame) -> DataFrame:
    """The ledger after manual corrections; row count and amounts are preserved."""
    return apply_edits(ledger, winning_edits(edits, categories))


def decided_keys(ledger: DataFrame, winners: DataFrame) -> DataFrame:
    """Per description key, the category of its transactions' latest winning edit.

    The empty key names no merchant and is never decided.
    """
    edited = ledger.join(winners, ledger["id"] == winners["transaction_id"]).select(
        description_key("description").alias("key"), "seq", "new_category_id")
    return edited.where(F.col("key") != "").groupBy("key").agg(
        F.max_by("new_category_id", F.struct("seq", "new_category_id")).alias("key_category_id"))


def propagate_edits(ledger: DataFrame, winners: DataFrame, decided: DataFrame) -> DataFrame:
    """Every ledger row once, with corrections carried over to equal descriptions.

    A row's own edit comes first and is a manual label. Other rows take the
    category decided for their key as a model label, unless a label was set by
    hand. So a second run changes nothing.
    """
    own = apply_edits(ledger, winners)
    keyed = own.withColumn("_key", description_key("description")).join(
        decided.withColumnRenamed("key", "_key"), "_key", "left")
    takes = F.col("key_category_id").isNotNull() & ~F.col("label_source").eqNullSafe(F.lit("manual"))
    changed = {
        "category_id": F.when(takes, F.col("key_category_id")).otherwise(F.col("category_id")),
        "label_source": F.when(takes, F.lit("model")).otherwise(F.col("label_source")),
    }
    return keyed.select(*[changed.get(c, F.col(c)).alias(c) for c in ledger.columns])


def new_category_names(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Staged category names the category table lacks, with new consecutive ids."""
    names = (staged.where(F.col("category").isNotNull())
             .select(F.col("category").alias("name")).distinct()
             .join(categories.select("name"), "name", "left_anti"))
    start = F.coalesce(categories.agg(F.max("id")).scalar(), F.lit(0)) + 1
    return assign_ids(names, ["name"], start).select("id", "name")


def append_batch(staged: DataFrame, ledger: DataFrame, categories: DataFrame
                 ) -> tuple[DataFrame, DataFrame]:
    """The new category rows and the ledger rows a staged batch appends.

    Category names resolve exactly; a null name gives a null id. New ids
    follow the largest ledger id and increase with ``source_pos`` within
    each source file. Repeated staged rows are all kept.
    """
    new_names = new_category_names(staged, categories)
    names = categories.select("id", "name").unionByName(new_names)
    ids = names.groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("_category_id"))
    resolved = staged.join(ids, staged["category"] == ids["_name"], "left")
    numbered = assign_ids(resolved, ["source_file", "source_pos"], next_id(ledger))
    rows = numbered.select(
        "id", "date", "description", "value",
        F.col("_category_id").cast("bigint").alias("category_id"),
        "account", "external_id", "source_file", "source_pos",
        F.lit("model").alias("label_source"),
    )
    return new_names, rows


APPLY_CORRECTIONS_SQL = """
WITH valid AS (
  SELECT e.transaction_id, e.category_id, e.seq
  FROM category_edits e
  WHERE e.category_id IS NOT NULL AND e.category_id IN (SELECT id FROM categories)
), winners AS (
  SELECT transaction_id, arg_max(category_id, seq) AS new_category_id
  FROM valid GROUP BY transaction_id
)
SELECT l.id, l.date, l.description, l.value,
       coalesce(w.new_category_id, l.category_id) AS category_id,
       l.account, l.external_id, l.source_file, l.source_pos,
       CASE WHEN w.new_category_id IS NOT NULL THEN 'manual' ELSE l.label_source END
         AS label_source
FROM ledger_entries l LEFT JOIN winners w ON l.id = w.transaction_id
"""
