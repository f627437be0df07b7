import os

import pytest
from pyspark.sql import functions as F

from razao.operators import categorizer as ml
from razao.plans import ledger_jobs
from razao.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, sf_medium):
    ledger = read_table(spark, sf_medium, "ledger_entries")
    categories = read_table(spark, sf_medium, "categories")
    rows = ml.training_rows(ledger, categories).cache()
    return ml.fit_categorizer(rows), rows, ledger, categories


def test_training_laws(fitted):
    model, rows, _, _ = fitted
    scored = model.score(rows).select("key", "category", "predicted").cache()
    names = {r.category for r in rows.select("category").distinct().collect()}
    assert {r.predicted for r in scored.select("predicted").distinct().collect()} <= names
    per_key = scored.groupBy("key").agg(F.countDistinct("predicted").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    agree = scored.agg(F.avg((F.col("predicted") == F.col("category")).cast("double"))).first()[0]
    assert agree >= 0.80


def test_held_out_accuracy(spark, sf_medium):
    row = ledger_jobs.categorizer_accuracy(spark, sf_medium).first()
    assert row.n_train > 0 and row.n_test > 0 and row.accuracy >= 0.75


def test_refuses_fewer_than_twenty_rows(spark, fitted):
    _, rows, _, _ = fitted
    few = rows.orderBy("id").limit(19)
    with pytest.raises(ml.TooFewTrainingRows):
        ml.fit_categorizer(few)
    assert ml.fit_categorizer(rows.orderBy("id").limit(20)).labels


def test_saved_model_predicts_the_same(spark, fitted, scratch):
    model, _, ledger, _ = fitted
    path = os.path.join(scratch, "model")
    model.save(path)
    loaded = ml.Categorizer.load(path)
    before = {r.id: r.category for r in ml.predict_ledger(model, ledger).collect()}
    after = {r.id: r.category for r in ml.predict_ledger(loaded, ledger).collect()}
    assert before == after and loaded.labels == model.labels


def test_distinct_scoring_matches_row_scoring(fitted):
    model, _, ledger, _ = fitted
    from razao.functions.text import description_key

    per_row = ml.predict_ledger(model, ledger)
    keyed = ledger.select("id", description_key("description").alias("key"))
    joined = keyed.join(ml.predict_distinct(model, ledger), "key").select(
        "id", F.col("category").alias("via_key"))
    diff = per_row.join(joined, "id").where(F.col("category") != F.col("via_key"))
    assert diff.count() == 0 and joined.count() == per_row.count()


def test_fallback_without_model(spark, sf_small, scratch):
    staged = read_table(spark, sf_small, "staged_transactions")
    out = ledger_jobs.score_staged(spark, staged, os.path.join(scratch, "missing"))
    assert {(r.predicted, r.label_source) for r in out.collect()} == {("Outros", "default")}
    assert out.count() == staged.count()


def test_manual_rows_mostly_agree(fitted):
    model, rows, _, _ = fitted
    manual = model.score(rows.where(F.col("label_source") == "manual"))
    share = manual.agg(F.avg((F.col("predicted") == F.col("category")).cast("double"))).first()[0]
    assert share >= 0.75


def test_rescore_gives_equal_keys_equal_ids(spark, sf_medium):
    from razao.functions.text import description_key

    out = ledger_jobs.rescore_uncategorized(spark, sf_medium)
    ledger = read_table(spark, sf_medium, "ledger_entries")
    pending = ledger.where(F.col("category_id").isNull())
    assert out.count() == pending.count()
    keyed = out.join(pending.select("id", description_key("description").alias("key")), "id")
    per_key = keyed.groupBy("key").agg(F.countDistinct("category_id").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    assert out.where(F.col("category_id").isNull()).count() == 0


def test_saved_model_scores_every_staged_row(spark, sf_small, scratch):
    path = os.path.join(scratch, "model")
    ledger_jobs.train_categorizer(spark, sf_small, model_path=path)
    out = ledger_jobs.score_with_saved_model(spark, sf_small, model_path=path)
    staged = read_table(spark, sf_small, "staged_transactions")
    rows = out.collect()
    assert len(rows) == staged.count()
    labels = set(ml.Categorizer.load(path).labels)
    assert {r.predicted for r in rows} <= labels and {r.label_source for r in rows} == {"model"}
