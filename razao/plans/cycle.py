"""The whole ledger cycle on one store, which may be stopped and started again anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from razao.operators import imports
from razao.operators.categories import drop_category_ids
from razao.operators.ledger import apply_corrections, new_category_names
from razao.operators.store import LedgerStore, read_categories, read_ledger
from razao.plans import ledger_jobs, reporting
from razao.plans.ingest import sources
from razao.session import work_dir
from razao.tables import CATEGORY_EDITS, FALLBACK_CATEGORY, read_table


def ledger_cycle(spark: SparkSession, folder: str, store_root: str | None = None,
                 run: str = "cycle") -> DataFrame:
    """Correct, import, save the staged batch, change categories, then export the reports.

    Each job reads what the one before left in the store. Their batches carry the
    name of the ``run`` and of the step, so a run that was stopped is completed by
    calling it again with the same name and store: finished steps are left out
    and no row is lost or repeated. Another name starts the next cycle, which
    imports new files only. Returns the rows of the two reports.
    """
    root = store_root or work_dir(spark, "cycle")
    store = LedgerStore(spark, f"{root}/ledger")
    if not store.has_categories():
        store.replace_categories(read_categories(spark, folder))
    if not store.has_transactions():
        # The first ledger is written with its corrections, not once before and once
        # after them. Ids without a category count as none.
        edits, categories = read_table(spark, folder, CATEGORY_EDITS), store.categories()
        store.change_transactions(
            drop_category_ids(read_ledger(spark, folder), categories),
            lambda rows: apply_corrections(rows, edits, categories), f"{run}-corrections")
    elif not store.done("transactions", f"{run}-corrections"):
        ledger_jobs.apply_corrections(spark, folder, root, f"{run}-corrections")
    if not store.done("import_summary", f"{run}-import"):
        if not store.categories().where(f"name = '{FALLBACK_CATEGORY}'").take(1):
            fallback = spark.createDataFrame([(FALLBACK_CATEGORY,)], "category string")
            store.append_categories(new_category_names(fallback, store.categories()))
        imports.import_statements(sources(spark, folder), store.transactions(), store.categories(),
                                  store, step=f"{run}-import")
    if not store.done("transactions", f"{run}-staged"):
        ledger_jobs.append_transactions(spark, folder, root, f"{run}-staged")
    if not store.done("categories", f"{run}-requests"):
        ledger_jobs.apply_category_requests(spark, folder, root, f"{run}-requests")
    return reporting.export_reports(spark, root, out_dir=f"{root}/reports")
