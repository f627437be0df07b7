"""Ledger audits: duplicates, integrity rules, name variants, heavy hitters and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.dates import month_of
from razao.functions.formatting import statement_line
from razao.functions.text import description_key, fold_name, repair_double_encoding, word_tokens
from razao.operators.reports import DESCRIPTION_KEY_SQL, STRIP_SQL
from razao.tables import LABEL_SOURCES


def duplicate_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Groups of rows equal in account, date, description and value.

    An audit list only: identical purchases can both be real, so nothing is
    removed. Nulls compare equal, as grouping does.
    """
    keys = ["account", "date", "description", "value"]
    groups = ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return groups.where(F.col("copies") > 1).select(*keys, "copies", "first_id", "last_id")


def ledger_integrity_check(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per (id, rule) that a stored ledger row breaks.

    Rules: duplicate_id, dangling_category, null_date, null_description and
    bad_label_source. Clean data gives no rows.
    """
    duplicate = (ledger.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1)
                 .select("id", F.lit("duplicate_id").alias("rule")))
    category_ids = categories.select(F.col("id").alias("category_id"))
    dangling = (ledger.where(F.col("category_id").isNotNull())
                .join(category_ids, "category_id", "left_anti")
                .select("id", F.lit("dangling_category").alias("rule")))
    per_row = ledger.select(
        "id",
        F.explode(F.array_compact(F.array(
            F.when(F.col("date").isNull(), F.lit("null_date")),
            F.when(F.col("description").isNull(), F.lit("null_description")),
            F.when(F.col("label_source").isNull()
                   | ~F.col("label_source").isin(*LABEL_SOURCES), F.lit("bad_label_source")),
        ))).alias("rule"),
    )
    return duplicate.unionByName(dangling.unionByName(per_row).distinct())


def account_name_variants(ledger: DataFrame, statement_files: DataFrame) -> DataFrame:
    """Account spellings that differ only in case or surrounding spaces."""
    in_ledger = (ledger.where(F.col("account").isNotNull())
                 .groupBy(F.col("account").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("ledger_rows")))
    in_files = (statement_files.where(F.col("account").isNotNull())
                .groupBy(F.col("account").alias("spelling"))
                .agg(F.count(F.lit(1)).alias("files")))
    spellings = in_ledger.join(in_files, "spelling", "full_outer").select(
        "spelling",
        fold_name("spelling").alias("folded"),
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )
    variants = (spellings.groupBy("folded").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2).select("folded"))
    return (spellings.join(variants, "folded", "left_semi")
            .select("folded", "spelling", "ledger_rows", "files")
            .orderBy("folded", "spelling"))


def frequent_descriptions(ledger: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Description keys holding at least ``min_share`` of all ledger rows.

    Counts are exact: a partial aggregation per task then one shuffle of
    (key, count) pairs. The total row count is a scalar subquery, so no join
    or driver round trip is needed.
    """
    total = ledger.agg(F.count(F.lit(1))).scalar()
    counts = (ledger.select(description_key("description").alias("key"))
              .where(F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") >= F.lit(min_share) * total)
            .select("key", F.col("n").cast("double").alias("est_count"))
            .orderBy(F.col("est_count").desc(), "key"))


def approx_distinct_descriptions_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct keys per month."""
    return (ledger.groupBy(month_of("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(description_key("description"), rsd)
                 .cast("double").alias("distinct_keys"))
            .orderBy(F.col("month").desc()))


def approx_amount_quantiles_by_category(ledger: DataFrame, categories: DataFrame,
                                        accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of absolute amounts per category.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregation bounds what each task ships whatever the group size.
    """
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    rows = (ledger.where(F.col("category_id").isNotNull() & F.col("value").isNotNull())
            .select("category_id", F.abs(F.col("value")).cast("double").alias("size"))
            .join(names, "category_id", "inner"))
    q = F.percentile_approx("size", [0.5, 0.9], accuracy)
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("category", "rows", F.col("q")[0].alias("median"),
                    F.col("q")[1].alias("p90"))
            .orderBy("category"))


def format_statement_lines(ledger: DataFrame) -> DataFrame:
    """Each ledger row as a fixed-width display line."""
    return ledger.select("id", statement_line("date", "description", "value").alias("line"))


def repair_descriptions(ledger: DataFrame) -> DataFrame:
    """Ledger descriptions with doubly encoded UTF-8 undone."""
    fixed = repair_double_encoding("description")
    return ledger.select(
        "id",
        fixed.alias("description_fixed"),
        (~F.col("description").eqNullSafe(fixed)).alias("changed"),
    )


def description_tokens(ledger: DataFrame, max_tokens: int = 64) -> DataFrame:
    """The word tokens of each description key, at most ``max_tokens``."""
    return ledger.select("id", word_tokens(description_key("description"), max_tokens)
                         .alias("tokens"))


DUPLICATE_LEDGER_ROWS_SQL = """
SELECT account, date, description, value, count(*) AS copies,
       min(id) AS first_id, max(id) AS last_id
FROM ledger_entries
GROUP BY account, date, description, value
HAVING count(*) > 1
"""

LEDGER_INTEGRITY_CHECK_SQL = """
SELECT id, 'duplicate_id' AS rule FROM ledger_entries GROUP BY id HAVING count(*) > 1
UNION
SELECT id, 'dangling_category' FROM ledger_entries
 WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION
SELECT id, 'null_date' FROM ledger_entries WHERE date IS NULL
UNION
SELECT id, 'null_description' FROM ledger_entries WHERE description IS NULL
UNION
SELECT id, 'bad_label_source' FROM ledger_entries
 WHERE label_source IS NULL OR label_source NOT IN ('model', 'manual', 'default')
"""

FORMAT_STATEMENT_LINES_SQL = """
SELECT id,
  CASE WHEN value IS NOT NULL THEN
    strftime(date, '%Y-%m-%d') || ' | ' || rpad(substr(description, 1, 30), 30, ' ')
    || ' | R$ ' || lpad(CAST(value AS VARCHAR), CAST(greatest(9, length(CAST(value AS VARCHAR))) AS INTEGER), ' ')
  END AS line
FROM ledger_entries
"""

ACCOUNT_NAME_VARIANTS_SQL = """
WITH names AS (
  SELECT account AS spelling, count(*) AS ledger_rows, 0 AS files
  FROM ledger_entries WHERE account IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT account, 0, count(*) FROM statement_files WHERE account IS NOT NULL GROUP BY 1
), spellings AS (
  SELECT spelling, sum(ledger_rows) AS ledger_rows, sum(files) AS files FROM names GROUP BY 1
), folded AS (
  SELECT lower(@STRIP@) AS folded, spelling, ledger_rows, files FROM spellings
)
SELECT folded, spelling, CAST(ledger_rows AS BIGINT) AS ledger_rows, CAST(files AS BIGINT) AS files
FROM folded
WHERE folded IN (SELECT folded FROM folded GROUP BY folded HAVING count(*) >= 2)
ORDER BY 1, 2
""".replace("@STRIP@", STRIP_SQL.format(col="spelling"))

FREQUENT_DESCRIPTIONS_SQL = """
WITH keyed AS (SELECT @KEY@ AS key FROM ledger_entries),
counts AS (SELECT key, count(*) AS n FROM keyed WHERE key IS NOT NULL GROUP BY key)
SELECT key, CAST(n AS DOUBLE) AS est_count FROM counts
WHERE n >= 0.005 * (SELECT count(*) FROM ledger_entries)
""".replace("@KEY@", DESCRIPTION_KEY_SQL.format(col="description"))

FEATURIZE_DESCRIPTIONS_SQL = """
SELECT id,
       coalesce(list_slice(regexp_extract_all(@KEY@, '[\\p{L}\\p{Nd}]+'), 1, 64), [])
         AS tokens
FROM ledger_entries
""".replace("@KEY@", DESCRIPTION_KEY_SQL.format(col="description"))
