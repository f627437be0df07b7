"""Ledger change and categorizer jobs over a folder of stored tables.

Jobs that change the ledger write their results into a ledger store (by
default a new folder under the session's checkpoint folder) and return what
they wrote, read back from disk, so the returned rows are exactly the saved
ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao import tables as T
from razao.operators import categories as cats
from razao.operators import categorizer as ml
from razao.operators import cleaning, imports
from razao.operators import ledger as led
from razao.operators.store import (
    TRANSACTIONS_SCHEMA, LedgerStore, open_store, path_exists, read_categories, read_ledger)
from razao.plans.ingest import sources
from razao.session import checkpoint_root, work_dir


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return T.read_table(spark, folder, name)


# --- category table -------------------------------------------------------

def init_ledger(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Create the store's tables when absent; seed defaults only for a new ledger."""
    path = T.table_path(folder, T.CATEGORIES)
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    store = LedgerStore(spark, f"{store_root or work_dir(spark, 'init')}/ledger")
    if not store.has_categories():
        store.replace_categories(cats.init_categories(spark, existing))
    if not store.has_transactions():
        store.replace_transactions(spark.createDataFrame([], TRANSACTIONS_SCHEMA))
    return store.categories()


def add_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category table after the requested additions."""
    return cats.add_categories(read_categories(spark, folder),
                               _t(spark, folder, T.CATEGORY_REQUESTS))


def remove_categories(spark: SparkSession, folder: str, store_root: str | None = None
                      ) -> DataFrame:
    """The ledger after the requested removals; facts are written before categories."""
    store, ledger, categories = open_store(spark, folder, "remove-categories", store_root)
    requests = _t(spark, folder, T.CATEGORY_REQUESTS)
    facts = store.change_transactions(
        ledger, lambda rows: cats.remove_categories(rows, categories, requests)[0])
    store.replace_categories(cats.remove_categories(ledger, categories, requests)[1])
    return facts


def apply_category_requests(spark: SparkSession, folder: str, store_root: str | None = None,
                            step: str = "") -> DataFrame:
    """The category table after replaying the whole request log."""
    store, ledger, categories = open_store(spark, folder, "category-requests", store_root)
    final = cats.replay_category_requests(categories, _t(spark, folder, T.CATEGORY_REQUESTS))
    # An added category may have taken the id of a removed one; its rows are not the new one's.
    store.change_transactions(
        ledger, lambda rows: cats.drop_category_ids(rows, final.where("stored")), step)
    return store.replace_categories(final, step)


def merge_category_variants(spark: SparkSession, folder: str, store_root: str | None = None
                            ) -> DataFrame:
    """The ledger after categories that differ in case, accents or spaces became one."""
    store, ledger, categories = open_store(spark, folder, "merge-categories", store_root)
    checkpoint_root(spark)
    targets = cats.variant_targets(ledger, categories).checkpoint()  # fixed before rows move
    merged = store.change_transactions(ledger, lambda rows: cats.move_to_targets(rows, targets))
    store.replace_categories(categories.join(targets, "id", "left_anti"))
    return merged


def register_new_categories(spark: SparkSession, folder: str, store_root: str | None = None
                            ) -> DataFrame:
    """Add the names a staged batch uses that the category table lacks; returns the new rows."""
    store, _, categories = open_store(spark, folder, "register-categories", store_root)
    if not store.has_categories():
        store.replace_categories(categories)
    return store.append_categories(led.new_category_names(_t(spark, folder, T.STAGED), categories))


def append_transactions(spark: SparkSession, folder: str, store_root: str | None = None,
                        step: str = "") -> DataFrame:
    """Save a staged batch: new category names first, then the facts in one job."""
    store, ledger, categories = open_store(spark, folder, "append", store_root)
    new_names, rows = led.append_batch(_t(spark, folder, T.STAGED), ledger, categories)
    if not store.has_categories():
        store.replace_categories(categories)
    store.append_categories(new_names, step)
    return store.append_transactions(rows, step)


def apply_corrections(spark: SparkSession, folder: str, store_root: str | None = None,
                      step: str = "") -> DataFrame:
    """The corrected ledger; of a store's own ledger only the months with a change are written."""
    store, ledger, categories = open_store(spark, folder, "corrections", store_root)
    edits = _t(spark, folder, T.CATEGORY_EDITS)
    return store.change_transactions(
        ledger, lambda rows: led.apply_corrections(rows, edits, categories), step)


def propagate_corrections(spark: SparkSession, folder: str, store_root: str | None = None
                          ) -> DataFrame:
    """The ledger after each correction has settled all transactions of its description."""
    store, ledger, categories = open_store(spark, folder, "propagate", store_root)
    winners = led.winning_edits(_t(spark, folder, T.CATEGORY_EDITS), categories)
    # Transactions of all months speak for a description, so this comes before the change.
    decided = led.decided_keys(ledger, winners)
    return store.change_transactions(
        ledger, lambda rows: led.propagate_edits(rows, winners, decided))


def clean_ledger(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The ledger with repaired texts, one spelling per account and no transaction saved twice.

    The rows taken out are kept in the store's table ``removed_transactions``.
    """
    store, ledger, _ = open_store(spark, folder, "clean", store_root)
    kept = store.replace_transactions(cleaning.clean_ledger(ledger))
    store.append("removed_transactions", ledger.join(kept.select("id"), "id", "left_anti"))
    return kept


# --- categorizer ----------------------------------------------------------

def _fitted(spark: SparkSession, folder: str) -> ml.Categorizer:
    """The categorizer fitted on a folder's ledger as it is now."""
    return ml.fit_categorizer(ml.training_rows(
        read_ledger(spark, folder), read_categories(spark, folder)))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Category names of the trusted training rows with their class index."""
    return ml.encode_labels(read_ledger(spark, folder), read_categories(spark, folder))


def train_categorizer(spark: SparkSession, folder: str, model_path: str | None = None
                      ) -> DataFrame:
    """Fit on the trusted labels, save the model, and score the training rows."""
    model = _fitted(spark, folder)
    model.save(model_path or os.path.join(work_dir(spark, "model"), "categorizer"))
    rows = ml.training_rows(read_ledger(spark, folder), read_categories(spark, folder))
    return model.score(rows).select("id", F.col("category").alias("label"), "predicted")


def predict_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every scorable ledger row with its predicted category."""
    return ml.predict_ledger(_fitted(spark, folder), read_ledger(spark, folder))


def predict_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct description key scored once."""
    return ml.predict_distinct(_fitted(spark, folder), read_ledger(spark, folder))


def score_staged(spark: SparkSession, staged: DataFrame, model_path: str) -> DataFrame:
    """Score a staged batch with a saved model, or fall back when there is none."""
    if not path_exists(spark, model_path):
        return ml.fallback_scores(staged)
    model = ml.Categorizer.load(model_path)
    scored = model.score(ml.with_tokens(staged.select("source_file", "source_pos", "description")))
    return scored.select("source_file", "source_pos", "predicted",
                         F.lit("model").alias("label_source"))


def score_with_saved_model(spark: SparkSession, folder: str, model_path: str | None = None
                           ) -> DataFrame:
    """Score the staged batch with the model saved at ``model_path``, in a new session.

    Without a path, a model is trained on the ledger and saved first. A path
    that holds no model gives every row the fallback category.
    """
    path = model_path
    if path is None:
        path = os.path.join(work_dir(spark, "model"), "categorizer")
        _fitted(spark, folder).save(path)
    later = spark.newSession()
    return score_staged(later, T.read_table(later, folder, T.STAGED), path)


def categorizer_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on the held-out fifth of trusted labels (ids divisible by 5)."""
    rows = ml.training_rows(read_ledger(spark, folder), read_categories(spark, folder))
    held_out = F.col("id") % 5 == 0
    model = ml.fit_categorizer(rows.where(~held_out))
    scored = model.score(rows.where(held_out))
    train_n = rows.where(~held_out).agg(F.count(F.lit(1))).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"),
    ).select(train_n.cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"), "accuracy")


def find_mislabelled_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose model label disagrees with what the hand labels teach, for review."""
    return ml.mislabelled(read_ledger(spark, folder), read_categories(spark, folder))


def rescore_uncategorized(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted categories for the uncategorised ledger rows."""
    ledger = read_ledger(spark, folder)
    pending = ledger.where(F.col("category_id").isNull())
    scored = ml.predict_ledger(_fitted(spark, folder), pending)
    with_ids = ml.category_ids_for(scored, read_categories(spark, folder), "category")
    return with_ids.select("id", F.col("category_id").cast("bigint"),
                           F.lit("model").alias("label_source"))


def correct_and_retrain(spark: SparkSession, folder: str, store_root: str | None = None
                        ) -> DataFrame:
    """Apply corrections, retrain on them and rescore every row not labelled by hand."""
    store, ledger, categories = open_store(spark, folder, "retrain", store_root)
    edits = _t(spark, folder, T.CATEGORY_EDITS)
    model = ml.fit_categorizer(ml.training_rows(
        led.apply_corrections(ledger, edits, categories), categories))
    model.save(f"{store.root}/categorizer")
    return store.change_transactions(ledger, lambda rows: ml.rescore(
        model, led.apply_corrections(rows, edits, categories), categories)
    ).select("id", "category_id", "label_source")


def categorize_new_imports(spark: SparkSession, folder: str, store_root: str | None = None
                           ) -> DataFrame:
    """Import every received file and categorise it with the ledger-trained model."""
    store, ledger, categories = open_store(spark, folder, "categorized-import", store_root)
    model = ml.fit_categorizer(ml.training_rows(ledger, categories))
    return imports.import_statements(sources(spark, folder), ledger, categories, store,
                                     ml.categorize_with(model))
