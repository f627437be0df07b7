"""The ledger cycle, its restarts, and jobs that change a stored ledger in part."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from razao import tables as T
from razao.operators.categorizer import Categorizer, with_tokens
from razao.operators.store import LedgerStore
from razao.plans import cycle, ledger_jobs


class Stopped(Exception):
    pass


@pytest.fixture()
def few_files(spark, sf_small, scratch):
    """The smallest tables with a few statement files of each format."""
    files = spark.read.parquet(f"{sf_small}/statement_files.parquet").withColumn(
        "format", F.lower(F.element_at(F.split("path", r"\."), -1)))
    ends = files.groupBy("format").agg(F.min("file_id").alias("a"), F.max("file_id").alias("b"))
    few = files.join(ends, "format").where("file_id in (a, b)")
    few.drop("format", "a", "b").write.parquet(T.table_path(scratch, T.STATEMENT_FILES))
    for name in os.listdir(sf_small):
        if not os.path.exists(os.path.join(scratch, name)):
            os.symlink(os.path.join(sf_small, name), os.path.join(scratch, name))
    return scratch


DAY = dt.date(2025, 1, 10)


def made_up_ledger(spark, rows):
    """Rows of (id, day, description, category, account, position, label)."""
    return spark.createDataFrame(
        [(i, day, text, Decimal("-1.00"), category, account, None, "f.csv", position, label)
         for i, day, text, category, account, position, label in rows], T.LEDGER_SCHEMA)


def put(spark, folder, **tables):
    for name, rows in tables.items():
        rows.write.parquet(T.table_path(folder, name))


def test_changes_leave_other_months_their_files(spark, scratch):
    march = dt.date(2025, 3, 1)
    put(spark, scratch,
        ledger_entries=made_up_ledger(spark, [(1, DAY, "a", 1, "x", 1, "model"),
                                              (2, march, "b", 2, "x", 2, "model")]),
        categories=spark.createDataFrame([(1, "A"), (2, "B")], T.CATEGORIES_SCHEMA),
        category_edits=spark.createDataFrame(
            [(1, 2, 1), (2, 2, 2)], "transaction_id long, category_id long, seq long"),
        category_requests=spark.createDataFrame(
            [(1, "remove", None), (2, "remove", "B")], "request_id long, action string, name string"))
    books = f"{scratch}/books"
    store = LedgerStore(spark, f"{books}/ledger")

    def written():
        return [[f for f in sorted(os.listdir(b[3])) if f.startswith("month=")]
                for b in store.batches("transactions")]

    ledger_jobs.apply_corrections(spark, scratch, books)
    assert written() == [["month=2025-01", "month=2025-03"]] * 2
    ledger_jobs.apply_corrections(spark, scratch, books)  # nothing left to change
    assert written()[2:] == [[]]
    store.append_transactions(made_up_ledger(spark, [(3, march, "c", 1, "x", 3, "model")]))
    ledger_jobs.remove_categories(spark, scratch, books)
    assert {r.id: r.category_id for r in store.transactions().collect()} == {1: None, 2: None, 3: 1}
    ledger_jobs.apply_category_requests(spark, scratch, books)
    assert [r.name for r in store.categories().collect()] == ["A"]  # no name removes nothing
    assert written()[5:] == [[]]
    assert {r.id: r.category_id for r in store.transactions().collect()} == {1: None, 2: None, 3: 1}


def test_a_correction_settles_equal_descriptions(spark, scratch):
    rows = [(1, "Padaria (x1)", 1, "model"), (2, "PADARIA ", None, "default"),
            (3, "padaria", 3, "manual"), (4, "padaria (x2)", 1, "model"), (5, " ", 1, "model"),
            (6, "", 1, "model"), (7, "posto", 1, None)]
    put(spark, scratch,
        ledger_entries=made_up_ledger(
            spark, [(i, DAY, text, c, "x", i, label) for i, text, c, label in rows]),
        categories=spark.createDataFrame([(i, str(i)) for i in range(1, 5)], T.CATEGORIES_SCHEMA),
        category_edits=spark.createDataFrame(
            [(1, 2, 5), (4, 4, 9), (4, 99, 10), (5, 2, 11), (7, None, 12)],
            "transaction_id long, category_id long, seq long"))
    want = {1: (2, "manual"), 2: (4, "model"), 3: (3, "manual"), 4: (4, "manual"), 5: (2, "manual"),
            6: (1, "model"), 7: (1, None)}
    for _ in range(2):
        got = ledger_jobs.propagate_corrections(spark, scratch, f"{scratch}/books")
        assert {r.id: (r.category_id, r.label_source) for r in got.collect()} == want


def test_cleaning_a_small_ledger(spark, scratch):
    rows = [(1, DAY, "pão", 1, "Conta", 1, "model"), (2, DAY, "pÃ£o", 2, " conta", 1, "manual"),
            (3, DAY, "pão", 2, "Conta", 1, "manual"), (4, DAY, "pão", 1, "conta", 2, "model"),
            (5, DAY, "pão", 1, None, 1, "model"), (6, DAY, "pão", 1, None, 1, None),
            (7, DAY, "x", None, "B", 1, "model"), (8, DAY, "x", None, "b", 1, "model")]
    put(spark, scratch, ledger_entries=made_up_ledger(spark, rows),
        categories=spark.createDataFrame([(1, "A"), (2, "B")], T.CATEGORIES_SCHEMA))
    books = f"{scratch}/books"
    want = {(2, "pão", "Conta", 2, "manual"), (4, "pão", "Conta", 1, "model"),
            (5, "pão", None, 1, "model"), (7, "x", "B", None, "model")}
    for taken in (4, 4):
        got = ledger_jobs.clean_ledger(spark, scratch, books).collect()
        assert {(r.id, r.description, r.account, r.category_id, r.label_source) for r in got} == want
        assert LedgerStore(spark, f"{books}/ledger").read("removed_transactions").count() == taken


def test_category_variants_become_one(spark, scratch):
    names = ["Saúde", "saude", "SAÚDE\u00a0", "Lazer", "lazer ", "Outros"]
    categories = [2, 2, 1, 5, 4, None, 77, 6]
    put(spark, scratch,
        ledger_entries=made_up_ledger(spark, [(i, DAY, "a", c, "x", i, "manual")
                                              for i, c in enumerate(categories)]),
        categories=spark.createDataFrame(list(enumerate(names, 1)), T.CATEGORIES_SCHEMA))
    books = f"{scratch}/books"
    for _ in range(2):
        got = ledger_jobs.merge_category_variants(spark, scratch, books).collect()
        assert [r.category_id for r in sorted(got, key=lambda r: r.id)] == [2, 2, 2, 4, 4, None, 77, 6]
        assert {r.label_source for r in got} == {"manual"}
        kept = LedgerStore(spark, f"{books}/ledger").categories().collect()
        assert {r.name for r in kept} == {"saude", "Lazer", "Outros"}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_laws_of_cleaning_and_propagation(spark, request, which):
    folder = request.getfixturevalue(which)
    ledger = T.read_table(spark, folder, T.LEDGER)
    clean = ledger_jobs.clean_ledger(spark, folder)
    assert 0 < clean.count() < ledger.count() and clean.columns == ledger.columns
    assert clean.select("id").distinct().count() == clean.count()
    after = ledger_jobs.propagate_corrections(spark, folder)
    total = [F.count("*"), F.sum("value"), F.sum(F.xxhash64("id", "date", "account") % 1000)]
    assert after.agg(*total).collect() == ledger.agg(*total).collect()
    by_hand = ledger.where("label_source = 'manual'").join(
        T.read_table(spark, folder, T.CATEGORY_EDITS), F.col("id") == F.col("transaction_id"), "left_anti")
    assert by_hand.select("id", "category_id").exceptAll(after.select("id", "category_id")).count() == 0
