"""Category table changes: seeding, additions, removals and the request log.

Names are compared exactly (case, accents and spaces matter) and never
trimmed. Changes are pure functions from tables to new tables; writing them
is the caller's choice, facts before categories on removal and categories
before facts on addition, so no category id ever dangles on disk.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from razao.functions.text import fold_name
from razao.operators.ids import assign_ids
from razao.tables import CATEGORIES_SCHEMA, DEFAULT_CATEGORIES


def default_categories(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, name) for i, name in enumerate(DEFAULT_CATEGORIES)]
    return spark.createDataFrame(rows, CATEGORIES_SCHEMA)


def init_categories(spark: SparkSession, categories: DataFrame | None) -> DataFrame:
    """The table a ledger starts from: the defaults only when none exists.

    An existing non-empty table is returned unchanged, so a removed default
    is never seeded again and running twice changes nothing.
    """
    defaults = default_categories(spark)
    if categories is None:
        return defaults
    existing = categories.select("id", "name")
    return existing.unionByName(defaults.where(~existing.exists()))


def _next_category_id(categories: DataFrame):
    return F.coalesce(categories.agg(F.max("id")).scalar(), F.lit(0)) + 1


def add_categories(categories: DataFrame, requests: DataFrame) -> DataFrame:
    """The category table after every requested, non-empty, new name is added.

    Each name is added once, with ids continuing from the largest existing
    id in the order of its first request.
    """
    adds = (requests.where((F.col("action") == "add") & F.col("name").isNotNull()
                           & (F.col("name") != ""))
            .groupBy("name").agg(F.min("request_id").alias("first_request")))
    new = adds.join(categories.select("name"), "name", "left_anti")
    numbered = assign_ids(new, ["first_request"], _next_category_id(categories))
    return categories.select("id", "name").unionByName(numbered.select("id", "name"))


def removed_categories(categories: DataFrame, requests: DataFrame) -> DataFrame:
    names = requests.where(F.col("action") == "remove").select("name").distinct()
    return categories.join(names, "name", "left_semi").select("id", "name")


def drop_category_ids(ledger: DataFrame, kept: DataFrame) -> DataFrame:
    """Null ``category_id`` on ledger rows whose category is not in ``kept``."""
    ids = kept.select(F.col("id").alias("_kept_id")).distinct()
    joined = ledger.join(ids, ledger["category_id"] == ids["_kept_id"], "left")
    cols = [F.when(F.col("_kept_id").isNotNull(), F.col("category_id")).cast("bigint")
            .alias("category_id") if c == "category_id" else F.col(c) for c in ledger.columns]
    return joined.select(*cols)


def remove_categories(ledger: DataFrame, categories: DataFrame, requests: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """The ledger and category table after the requested removals.

    Rows of a removed category lose it (label_source unchanged); row count,
    amounts and the monthly report are preserved.
    """
    removed = removed_categories(categories, requests)
    kept = categories.join(removed.select("id"), "id", "left_anti").select("id", "name")
    removed_ids = removed.select(F.col("id").alias("_removed_id"))
    joined = ledger.join(removed_ids, ledger["category_id"] == removed_ids["_removed_id"], "left")
    cols = [F.when(F.col("_removed_id").isNull(), F.col("category_id")).cast("bigint")
            .alias("category_id") if c == "category_id" else F.col(c) for c in ledger.columns]
    return joined.select(*cols), kept


def replay_category_requests(categories: DataFrame, requests: DataFrame) -> DataFrame:
    """The category table after the whole request log, in request order.

    Each request acts on the state the earlier ones left: an add inserts a
    new, non-empty name with the largest id present plus one, so a name
    removed and added again gets a new id. The replay is a fold over the
    request log, a short user action log of fixed size: one aggregation
    gathers the category table and the sorted log as two arrays, and
    ``aggregate`` folds the log over the table. ``stored`` tells the categories
    that were there before from added ones, which may reuse a removed one's id.
    """
    entries = categories.select(
        F.struct(F.col("id").cast("bigint").alias("id"), F.col("name").alias("name"),
                 F.lit(True).alias("stored")).alias("cat"),
        F.lit(None).cast("struct<request_id:bigint,action:string,name:string>").alias("req"))
    logged = requests.select(
        F.lit(None).cast("struct<id:bigint,name:string,stored:boolean>").alias("cat"),
        F.struct(F.col("request_id").cast("bigint").alias("request_id"),
                 F.col("action").alias("action"), F.col("name").alias("name")).alias("req"))
    gathered = entries.unionByName(logged).agg(
        F.collect_list("cat").alias("state"),
        F.array_sort(F.collect_list("req")).alias("log"))

    def step(state, req):
        name = req["name"]
        present = F.exists(state, lambda c: c["name"] == name)
        next_id = F.coalesce(F.array_max(F.transform(state, lambda c: c["id"])), F.lit(0)) + 1
        added = F.array_append(state, F.struct(next_id.cast("bigint").alias("id"),
                                               name.alias("name"),
                                               F.lit(False).alias("stored")))
        can_add = name.isNotNull() & (name != "") & ~present
        return (F.when((req["action"] == "add") & can_add, added)
                .when(req["action"] == "remove", F.filter(
                    state, lambda c: ~c["name"].eqNullSafe(name)))
                .otherwise(state))

    final = gathered.select(F.aggregate(F.col("log"), F.col("state"), step).alias("state"))
    return final.select(F.explode("state").alias("c")).select("c.id", "c.name", "c.stored")


@F.pandas_udf(StringType())
def _without_marks(names: pd.Series) -> pd.Series:
    """Names decomposed (NFKD) and freed of combining marks."""
    return names.map(lambda name: "".join(
        c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)))


def variant_targets(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Map each category that is a variant of a more used one (``id``) to it (``into``).

    Variants differ in case, accents or surrounding spaces. Ties go to the smallest id.
    """
    used = ledger.groupBy(F.col("category_id").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    counted = categories.join(used, "id", "left").select(
        "id", fold_name(_without_marks("name")).alias("folded"),
        F.coalesce("rows", F.lit(0)).alias("rows"))
    stays = counted.groupBy("folded").agg(
        F.min(F.struct(-F.col("rows"), "id")).getField("id").alias("into"))
    return counted.join(stays, "folded").where("id <> into").select("id", "into")


def move_to_targets(ledger: DataFrame, targets: DataFrame) -> DataFrame:
    """The ledger with the rows of each mapped category in the one it goes into."""
    moved = ledger.join(targets.select(F.col("id").alias("_from"), F.col("into").alias("_into")),
                        F.col("category_id") == F.col("_from"), "left")
    return moved.select(*[F.coalesce("_into", "category_id").alias(c) if c == "category_id"
                          else F.col(c) for c in ledger.columns])


INIT_LEDGER_SQL = "SELECT id, name FROM categories"

ADD_CATEGORIES_SQL = """
WITH adds AS (
  SELECT name, min(request_id) AS first_request FROM category_requests
  WHERE action = 'add' AND name IS NOT NULL AND name <> '' GROUP BY name
), fresh AS (
  SELECT name, first_request FROM adds WHERE name NOT IN (SELECT name FROM categories)
)
SELECT id, name FROM categories
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM categories)
            + row_number() OVER (ORDER BY first_request) AS BIGINT) AS id, name
FROM fresh
"""

REMOVE_CATEGORIES_SQL = """
WITH removed AS (
  SELECT id FROM categories
  WHERE name IN (SELECT name FROM category_requests WHERE action = 'remove')
)
SELECT l.id, l.date, l.description, l.value,
       CASE WHEN l.category_id IN (SELECT id FROM removed) THEN NULL ELSE l.category_id END
         AS category_id,
       l.account, l.external_id, l.source_file, l.source_pos, l.label_source
FROM ledger_entries l
"""
