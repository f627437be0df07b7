"""Names and schemas of the stored tables, and how to load them.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Loading is
lazy: Catalyst prunes the columns and pushes the filters of each query into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_FILES = "statement_files"
CSV_LINES = "csv_lines"
SHEET_CELLS = "sheet_cells"
PDF_PAGES = "pdf_pages"
OFX_DOCUMENTS = "ofx_documents"
CATEGORIES = "categories"
LEDGER = "ledger_entries"
CATEGORY_EDITS = "category_edits"
STAGED = "staged_transactions"
CATEGORY_REQUESTS = "category_requests"

LEDGER_COLUMNS = [
    "id",
    "date",
    "description",
    "value",
    "category_id",
    "account",
    "external_id",
    "source_file",
    "source_pos",
    "label_source",
]

LEDGER_SCHEMA = (
    "id bigint, date date, description string, value decimal(18,2), "
    "category_id bigint, account string, external_id string, "
    "source_file string, source_pos bigint, label_source string"
)
CATEGORIES_SCHEMA = "id bigint, name string"

# The categories a new ledger starts with, in id order 1 to 7.
DEFAULT_CATEGORIES = [
    "Alimentação",
    "Transporte",
    "Moradia",
    "Lazer",
    "Saúde",
    "Educação",
    "Outros",
]
FALLBACK_CATEGORY = "Outros"

LABEL_SOURCES = ("model", "manual", "default")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one table as it is stored."""
    return spark.read.parquet(table_path(folder, name))
