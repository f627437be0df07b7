"""Transaction and category listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LISTING_SIZE = 50
REVIEW_QUEUE_SIZE = 100
REVIEW_AGE_DAYS = 30


def _names(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))


def listing_size(n) -> int | None:
    """The listing size: 50 for a non-integer, ``None`` (no limit) when negative."""
    if isinstance(n, bool):
        return DEFAULT_LISTING_SIZE
    if isinstance(n, int):
        return None if n < 0 else n
    if isinstance(n, str):
        try:
            value = int(n.strip())
        except ValueError:
            return DEFAULT_LISTING_SIZE
        return None if value < 0 else value
    return DEFAULT_LISTING_SIZE


def transactions_with_category(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Every ledger row with its category name; uncategorised rows keep null."""
    joined = ledger.join(_names(categories), "category_id", "left")
    return joined.select("id", "date", "description", "value", "category", "account",
                         "label_source")


def latest_transactions(ledger: DataFrame, categories: DataFrame, n=DEFAULT_LISTING_SIZE
                        ) -> DataFrame:
    """The newest ``n`` rows by date, ties by id, with their category names.

    The top ``n`` is taken before the category lookup, so only ``n`` rows
    reach the join.
    """
    size = listing_size(n)
    ordered = ledger.select("id", "date", "description", "value", "category_id", "account")
    order = [F.col("date").desc(), F.col("id").asc()]
    top = ordered.orderBy(*order)
    if size is not None:
        top = top.limit(size)
    named = top.join(_names(categories), "category_id", "left")
    return named.select("id", "date", "description", "value", "category", "account"
                        ).orderBy(*order)


def review_queue(ledger: DataFrame, categories: DataFrame,
                 as_of: dt.date | str = "2026-06-30", size: int = REVIEW_QUEUE_SIZE
                 ) -> DataFrame:
    """The newest rows needing review: uncategorised or under 30 days old.

    Age 29 is in, age 30 is out and future dates are in. The age test is
    written on ``date`` itself so the scan can skip row groups.
    """
    cutoff = F.date_sub(F.to_date(F.lit(str(as_of))), REVIEW_AGE_DAYS)
    pending = ledger.where(F.col("category_id").isNull() | (F.col("date") > cutoff))
    order = [F.col("date").desc(), F.col("id").asc()]
    top = pending.select("id", "date", "description", "value", "category_id"
                         ).orderBy(*order).limit(size)
    named = top.join(_names(categories), "category_id", "left")
    return named.select("id", "date", "description", "value", "category").orderBy(*order)


def list_categories(categories: DataFrame) -> DataFrame:
    """All categories by name in binary order, then id."""
    return categories.select("id", "name").orderBy("name", "id")


def training_examples(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Each categorised ledger description with its category name."""
    joined = ledger.select("description", "category_id").join(
        _names(categories), "category_id", "inner")
    return joined.select("description", "category")


LATEST_TRANSACTIONS_SQL = """
SELECT l.id, l.date, l.description, l.value, c.name AS category, l.account
FROM ledger_entries l LEFT JOIN categories c ON l.category_id = c.id
ORDER BY l.date DESC, l.id ASC
LIMIT 50
"""

REVIEW_QUEUE_SQL = """
SELECT l.id, l.date, l.description, l.value, c.name AS category
FROM ledger_entries l LEFT JOIN categories c ON l.category_id = c.id
WHERE l.category_id IS NULL OR DATE '2026-06-30' - l.date < 30
ORDER BY l.date DESC, l.id ASC
LIMIT 100
"""

LIST_CATEGORIES_SQL = "SELECT id, name FROM categories ORDER BY name, id"

TRANSACTIONS_WITH_CATEGORY_SQL = """
SELECT l.id, l.date, l.description, l.value, c.name AS category, l.account, l.label_source
FROM ledger_entries l LEFT JOIN categories c ON l.category_id = c.id
"""

TRAINING_EXAMPLES_SQL = """
SELECT l.description, c.name AS category
FROM ledger_entries l JOIN categories c ON l.category_id = c.id
"""
