"""Statement ingest jobs over a folder of stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao import tables as T
from razao.operators import imports, reconcile
from razao.operators.categorizer import Categorizer, categorize_with
from razao.operators.store import LedgerStore, open_store, path_exists, read_ledger
from razao.session import checkpoint_root, work_dir
from razao.operators.categories import init_categories
from razao.sources import csv_files, files, ofx, pdf, sheets, statements


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return T.read_table(spark, folder, name)


def detect_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Text encoding of every CSV or TXT file."""
    return csv_files.detect_encodings(_t(spark, folder, T.STATEMENT_FILES),
                                      _t(spark, folder, T.CSV_LINES))


def detect_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Field separator of every CSV or TXT file."""
    return csv_files.detect_delimiters(_t(spark, folder, T.STATEMENT_FILES),
                                       _t(spark, folder, T.CSV_LINES))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV header field mapped to its target field."""
    return csv_files.normalize_headers(_t(spark, folder, T.STATEMENT_FILES),
                                       _t(spark, folder, T.CSV_LINES))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw CSV date texts and their dates."""
    return csv_files.parse_dates(_t(spark, folder, T.STATEMENT_FILES),
                                 _t(spark, folder, T.CSV_LINES))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw CSV amount texts and their decimals."""
    return csv_files.parse_amounts(_t(spark, folder, T.STATEMENT_FILES),
                                   _t(spark, folder, T.CSV_LINES))


def read_csv_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions of every CSV statement."""
    return csv_files.read_csv_statements(_t(spark, folder, T.STATEMENT_FILES),
                                         _t(spark, folder, T.CSV_LINES))


def sources(spark: SparkSession, folder: str) -> statements.StatementSources:
    """The manifest and content tables of a folder."""
    return statements.StatementSources(
        statement_files=_t(spark, folder, T.STATEMENT_FILES),
        csv_lines=_t(spark, folder, T.CSV_LINES),
        sheet_cells=_t(spark, folder, T.SHEET_CELLS),
        pdf_pages=_t(spark, folder, T.PDF_PAGES),
        ofx_documents=_t(spark, folder, T.OFX_DOCUMENTS),
    )


def read_excel_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions of every spreadsheet statement."""
    return sheets.read_excel_statements(_t(spark, folder, T.STATEMENT_FILES),
                                        _t(spark, folder, T.SHEET_CELLS))


def extract_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions found in PDF page text."""
    return pdf.extract_statement_lines(_t(spark, folder, T.STATEMENT_FILES),
                                       _t(spark, folder, T.PDF_PAGES))


def pdf_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Opening plus movements against the closing balance of each PDF."""
    return pdf.pdf_balance_check(_t(spark, folder, T.STATEMENT_FILES),
                                 _t(spark, folder, T.PDF_PAGES))


def read_ofx_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions of every OFX document."""
    return ofx.read_ofx_statements(_t(spark, folder, T.STATEMENT_FILES),
                                   _t(spark, folder, T.OFX_DOCUMENTS))


def statement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused unit of the four readers with its reason."""
    return statements.statement_rejects(sources(spark, folder))


def import_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Refused units per arrival month, file format and reason."""
    return statements.rejects_by_reason(sources(spark, folder))


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and refused counts per received file."""
    return statements.import_summary(sources(spark, folder))


def import_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five parsed transactions of each file."""
    return statements.import_preview(sources(spark, folder))


def dedupe_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files re-sent with identical content, with their originals."""
    return statements.dedupe_resent_files(sources(spark, folder))


def reconcile_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Which statement rows the ledger holds, and which ledger rows no statement backs.

    Files sent again count once, by their first arrival.
    """
    checkpoint_root(spark)
    src = sources(spark, folder)
    copies = statements.dedupe_resent_files(src).select("file_id")
    files = src.statement_files.join(copies, "file_id", "left_anti").checkpoint()
    first = replace(src, statement_files=files)
    rows = statements.accepted_rows(first).checkpoint()  # parsed once, read several times
    return reconcile.reconcile(rows, read_ledger(spark, folder))


def account_statement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which an account has ledger rows but no statement file, or the reverse."""
    return reconcile.statement_gaps(statements.accepted_rows(sources(spark, folder)),
                                    read_ledger(spark, folder))


def import_statements(spark: SparkSession, folder: str, store_root: str | None = None
                      ) -> DataFrame:
    """Cold-start import of every received file into a ledger store.

    Every row gets the fallback category. The store defaults to a new folder
    under the session's checkpoint folder.
    """
    store, ledger, categories = open_store(spark, folder, "import", store_root)
    return imports.import_statements(sources(spark, folder), ledger, categories, store)


def import_overlapping_statements(spark: SparkSession, folder: str, store_root: str | None = None
                                  ) -> DataFrame:
    """Import received files so that each transaction is saved once, however many files list it."""
    store, ledger, categories = open_store(spark, folder, "overlapping-import", store_root)
    return imports.import_statements(sources(spark, folder), ledger, categories, store,
                                     choose=lambda rows: imports.not_saved_yet(rows, ledger))


def saved_categorizer(spark: SparkSession, model_path: str | None):
    """How to label imported rows: by the model saved at a path, else with the fallback category."""
    if model_path and path_exists(spark, model_path):
        return categorize_with(Categorizer.load(model_path))
    return imports.default_categorize


def import_with_saved_model(spark: SparkSession, folder: str, model_path: str | None = None,
                            account: str | None = None, store_root: str | None = None) -> DataFrame:
    """Import every received file and categorise it with a model that an earlier run saved.

    The model knows categories by name, so ids are looked up in the store's table
    as it is now: a category added anew gives its new id, one that is gone gives
    none. Without a model at the path every row gets the fallback category.
    ``account`` replaces the one noted with each file.
    """
    store, ledger, categories = open_store(spark, folder, "saved-model-import", store_root)
    src = sources(spark, folder)
    if account is not None:
        src = replace(src, statement_files=src.statement_files.withColumn("account", F.lit(account)))
    return imports.import_statements(src, ledger, categories, store,
                                     saved_categorizer(spark, model_path))


def import_statement_folder(spark: SparkSession, folder: str, store_root: str | None = None,
                            account: str | None = None, statement_year: int | None = None,
                            model_path: str | None = None) -> DataFrame:
    """Import the statement files found under ``folder`` into a ledger store.

    Unlike the other jobs, ``folder`` holds the statement files themselves
    (CSV, TXT, XLSX, XLS, PDF, OFX). Files already imported into the store
    (same path and modification time) are skipped; the store's manifest,
    ledger, rejects and summaries grow with each run. The model saved at
    ``model_path`` categorises the rows; without one all get the fallback.
    """
    root = store_root or work_dir(spark, "import-folder")
    store = LedgerStore(spark, f"{root}/ledger")
    known = store.read("statement_files", "file_id bigint, path string, account string, "
                       "received_at timestamp, size_bytes bigint, statement_year int")
    src = files.load_statement_folder(spark, folder, account, statement_year, known)
    if not store.has_categories():
        store.replace_categories(init_categories(spark, None))
    rows = imports.import_statements(src, store.transactions(), store.categories(), store,
                                     saved_categorizer(spark, model_path))
    store.append("statement_files", src.statement_files)  # known only once imported
    return rows
