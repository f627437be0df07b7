import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from razao.operators import categories as cats
from razao.operators import ledger as led
from razao.operators import listings
from razao.tables import LEDGER_SCHEMA

D = dt.date


@pytest.fixture()
def small(spark):
    """A six-row ledger over the seven default categories (made up for the test)."""
    rows = [
        (1, D(2025, 1, 10), "Padaria Sol", Decimal("-30.00"), 1, "a"),
        (2, D(2025, 1, 15), "Salário", Decimal("1000.00"), None, "a"),
        (3, D(2025, 3, 1), "Estorno padaria", Decimal("10.00"), 1, "a"),
        (4, D(2025, 3, 2), "Posto Azul", Decimal("-80.00"), 2, "b"),
        (5, D(2025, 3, 2), "Pedágio", None, 2, "b"),
        (6, D(2025, 4, 5), "Aluguel", Decimal("-500.00"), 3, "a"),
    ]
    ledger = spark.createDataFrame(
        [r + (None, "f.csv", r[0], "model") for r in rows], LEDGER_SCHEMA)
    return ledger, cats.default_categories(spark)


def test_listings(small):
    ledger, categories = small
    assert [r.id for r in listings.latest_transactions(ledger, categories, 2).collect()] == [6, 4]
    assert listings.latest_transactions(ledger, categories, -1).count() == 6
    assert listings.latest_transactions(ledger, categories, "x").count() == 6
    queue = listings.review_queue(ledger, categories, "2025-03-31").collect()
    assert [r.id for r in queue] == [6, 4, 5, 2]


def test_apply_corrections(spark, small):
    ledger, categories = small
    edits = spark.createDataFrame(
        [(2, 4, 1), (2, 7, 2), (1, None, 3), (2, 7, 2), (99, 1, 4), (3, 42, 5)],
        "transaction_id bigint, category_id bigint, seq bigint")
    out = {r.id: (r.category_id, r.label_source)
           for r in led.apply_corrections(ledger, edits, categories).collect()}
    assert out[2] == (7, "manual") and out[1] == (1, "model") and out[3] == (1, "model")
    assert len(out) == 6


def test_add_categories_and_replay(spark):
    base = spark.createDataFrame([(1, "A"), (5, "B")], "id bigint, name string")
    requests = spark.createDataFrame(
        [(10, "add", "C"), (20, "add", " C"), (30, "add", ""), (40, "add", None),
         (50, "add", "A"), (60, "add", "C"), (70, "remove", "B"), (80, "add", "D"),
         (90, "remove", "C"), (100, "add", "C")],
        "request_id bigint, action string, name string")
    added = sorted((r.id, r.name) for r in cats.add_categories(base, requests).collect())
    assert added == [(1, "A"), (5, "B"), (6, "C"), (7, " C"), (8, "D")]
    replayed = sorted((r.id, r.name) for r in cats.replay_category_requests(base, requests)
                      .collect())
    # C=6, " C"=7, B removed, D=8, C removed, C again = 9.
    assert replayed == [(1, "A"), (7, " C"), (8, "D"), (9, "C")]


def test_init_categories(spark):
    seeded = cats.init_categories(spark, None).orderBy("id").collect()
    assert [r.name for r in seeded][0] == "Alimentação" and len(seeded) == 7
    empty = spark.createDataFrame([], "id bigint, name string")
    assert cats.init_categories(spark, empty).count() == 7
    custom = spark.createDataFrame([(3, "X")], "id bigint, name string")
    assert [(r.id, r.name) for r in cats.init_categories(spark, custom).collect()] == [(3, "X")]


def test_append_batch(spark, small):
    ledger, categories = small
    # A staged batch made up for the test.
    staged = spark.createDataFrame(
        [("f1", 2, D(2025, 5, 1), "x", Decimal("1.00"), "Outros", "a", None),
         ("f1", 1, D(2025, 5, 1), "y", None, "outros", "a", None),
         ("f0", 9, D(2025, 5, 2), "z", Decimal("2.00"), None, "a", None),
         ("f1", 1, D(2025, 5, 1), "y", None, "outros", "a", None)],
        "source_file string, source_pos bigint, date date, description string, "
        "value decimal(18,2), category string, account string, external_id string")
    new_names, rows = led.append_batch(staged, ledger, categories)
    assert [(r.id, r.name) for r in new_names.collect()] == [(8, "outros")]
    got = sorted((r.source_file, r.source_pos, r.id, r.category_id) for r in rows.collect())
    ids = [g[2] for g in got]
    assert len(set(ids)) == 4 and min(ids) == 7
    assert got[0] == ("f0", 9, 7, None)
    assert {g[3] for g in got[1:3]} == {8} and got[3][3] == 7


def test_running_balance_against_window(spark, small):
    from razao.operators.balances import running_balance

    ledger, _ = small
    got = {r.id: r.balance for r in running_balance(ledger, partitions=3).collect()}
    assert got == {1: Decimal("-30.00"), 2: Decimal("970.00"), 3: Decimal("980.00"),
                   6: Decimal("480.00"), 4: Decimal("-80.00"), 5: Decimal("-80.00")}


def test_reused_category_id_does_not_take_over_old_rows(spark):
    base = spark.createDataFrame([(1, "A"), (5, "B")], "id bigint, name string")
    requests = spark.createDataFrame(
        [(1, "remove", "B"), (2, "add", "C"), (3, "add", "D"), (4, "remove", "C")],
        "request_id bigint, action string, name string")
    final = sorted(tuple(r) for r in cats.replay_category_requests(base, requests).collect())
    assert final == [(1, "A", True), (3, "D", False)]
    requests = requests.where("request_id < 2").union(
        spark.createDataFrame([(2, "add", "C"), (3, "add", "D"), (4, "add", "E"), (5, "add", "F")],
                              requests.schema))
    final = {r.id: r.stored for r in cats.replay_category_requests(base, requests).collect()}
    assert final == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_import_after_init_and_a_half_written_batch(spark, sf_small, scratch):
    import os

    from razao.operators.store import LedgerStore
    from razao.plans import ingest, ledger_jobs

    ledger_jobs.init_ledger(spark, sf_small, scratch)
    store = LedgerStore(spark, f"{scratch}/ledger")
    assert store.transactions().count() == 0
    rows = ingest.import_statements(spark, sf_small, scratch).count()
    assert store.transactions().count() == rows > 0
    batches = [b[3] for b in store.batches("transactions") if any(
        n.startswith("month=") for n in os.listdir(b[3]))]
    # A stop before the commit leaves files without the mark of completion.
    os.remove(os.path.join(batches[0], "_SUCCESS"))
    assert store.transactions().count() == 0


def test_models_follow_the_ledger_and_a_missing_one_falls_back(spark, sf_small, scratch):
    from razao.plans import ledger_jobs

    scored = ledger_jobs.score_with_saved_model(spark, sf_small, f"{scratch}/none")
    assert {r.predicted for r in scored.select("predicted").distinct().collect()} == {"Outros"}


def test_all_jobs_share_one_ledger(spark, scratch):
    """Every table is made up for the test."""
    from razao import tables as T
    from razao.operators.store import LedgerStore
    from razao.plans import ledger_jobs, reporting

    books = f"{scratch}/books"

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(T.table_path(scratch, name))

    day = dt.date(2025, 1, 10)
    put(T.CATEGORIES, [(1, "Lazer"), (4, "Outros")], T.CATEGORIES_SCHEMA)
    put(T.STAGED, [("a.csv", 1, day, "cinema", Decimal("-10.00"), "Lazer", "x", None),
                   ("a.csv", 2, dt.date(2025, 2, 1), "pão", Decimal("-2.50"), "Padaria", "x", None)],
        "source_file string, source_pos long, date date, description string, "
        "value decimal(18,2), category string, account string, external_id string")
    put(T.CATEGORY_EDITS, [(1, 4, 1, None)],
        "transaction_id long, category_id long, seq long, edited_at timestamp")
    put(T.CATEGORY_REQUESTS, [(1, "remove", "Padaria", None)],
        "request_id long, action string, name string, requested_at timestamp")

    ledger_jobs.init_ledger(spark, scratch, books)
    ledger_jobs.append_transactions(spark, scratch, books)
    again = ledger_jobs.append_transactions(spark, scratch, books)
    assert sorted(r.id for r in again.collect()) == [3, 4]
    ledger_jobs.apply_corrections(spark, scratch, books)
    names = {r.id: r.name for r in reporting.list_categories(spark, books).collect()}
    assert names == {1: "Lazer", 4: "Outros", 5: "Padaria"}
    ledger_jobs.remove_categories(spark, scratch, books)

    store = LedgerStore(spark, f"{books}/ledger")
    assert {r.id: r.category_id for r in store.transactions().collect()} == {
        1: 4, 2: None, 3: 1, 4: None}
    assert {r.name for r in store.categories().collect()} == {"Lazer", "Outros"}
    report = [tuple(r)[:3] for r in reporting.monthly_report(spark, books).collect()]
    assert report == [("2025-02", 2, -5), ("2025-01", 2, -20)]

    # A stopped change leaves the ledger as it was.
    stopped = f"{books}/ledger/transactions/batch=00000099-whole-"
    store.transactions().write.parquet(f"{stopped}/month=2025-01")
    assert store.transactions().count() == 4


def test_command_line_passes_job_options(monkeypatch):
    from razao import __main__ as cli

    seen = {}

    class Shown:
        def show(self, *args, **kwargs):
            pass

    def job(spark, folder, store_root=None):
        seen.update(folder=folder, store=store_root)
        return Shown()

    monkeypatch.setattr(cli, "jobs", lambda: {"job": job})
    monkeypatch.setattr(cli, "build_session", lambda app_name: None)
    cli.main(["run", "job", "/in", "--store", "/books"])
    assert seen == {"folder": "/in", "store": "/books"}
    with pytest.raises(SystemExit):
        cli.main(["run", "job", "/in", "--n", "5"])
