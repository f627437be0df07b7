"""Where a ledger's tables live on disk, and how they grow and change.

A store is a folder with one folder per table, and each write adds a batch to a
table: rows to append, all rows anew, or all rows of some months. Readers take
the batches that Spark marked as complete, in order, so a write that was stopped
half-way is never seen and a change of a few rows rewrites only their months. A
batch may carry the name of the step that wrote it. A job that is started again
under the same name finds the steps it has finished and leaves them out.
Transactions are partitioned by month. One writer at a time is assumed; batches
that newer ones replace stay on disk.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao import tables as T
from razao.functions.dates import month_of
from razao.session import work_dir

TRANSACTIONS_SCHEMA = f"{T.LEDGER_SCHEMA}, file_id bigint"
# What a batch holds: further rows, the whole table, or some months of it.
ADDED, WHOLE, MONTHS = "added", "whole", "months"


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


class LedgerStore:
    """A ledger folder: categories, transactions, rejects, import summaries and more."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _folders(self, path: str) -> list[str]:
        fs, p = _file_system(self.spark, path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def _begun(self, table: str) -> list[tuple[int, str, str, str]]:
        """Number, kind, step and folder of every batch that was begun, oldest first."""
        found = ((re.fullmatch(r"batch=(\d+)-([a-z]+)-(.*)", f), f)
                 for f in self._folders(self.path(table)))
        return sorted((int(m[1]), m[2], m[3], f"{self.path(table)}/{f}") for m, f in found if m)

    def batches(self, table: str) -> list[tuple[int, str, str, str]]:
        """The complete ones among them."""
        return [b for b in self._begun(table) if path_exists(self.spark, f"{b[3]}/_SUCCESS")]

    def done(self, table: str, step: str) -> bool:
        """Whether a step of this name has written its batch of the table."""
        return any(b[2] == step for b in self.batches(table))

    def _write(self, table: str, kind: str, rows: DataFrame, step: str) -> str:
        """Write one batch; returns its folder. A step that is done is not repeated."""
        for _, _, name, folder in self.batches(table):
            if step and name == step:
                return folder
        number = max((b[0] for b in self._begun(table)), default=0) + 1
        folder = f"{self.path(table)}/batch={number:08d}-{kind}-{step}"
        writer = rows.write
        if table == "transactions":
            writer = writer.partitionBy("month")
        writer.parquet(folder)
        return folder

    # --- tables without months ---

    def exists(self, table: str) -> bool:
        return bool(self.batches(table))

    def read(self, table: str, schema: str | None = None) -> DataFrame | None:
        """A table; without one, an empty table of ``schema`` or None."""
        folders = []
        for _, kind, _, folder in self.batches(table):
            folders = [folder] if kind == WHOLE else [*folders, folder]
        if folders:
            return self.spark.read.parquet(*folders)
        return self.spark.createDataFrame([], schema) if schema else None

    def append(self, table: str, rows: DataFrame, step: str = "") -> None:
        self._write(table, ADDED, rows, step)

    def replace(self, table: str, rows: DataFrame, step: str = "") -> None:
        self._write(table, WHOLE, rows, step)

    def has_categories(self) -> bool:
        return self.exists("categories")

    def categories(self) -> DataFrame:
        return self.read("categories", T.CATEGORIES_SCHEMA)

    def append_categories(self, rows: DataFrame, step: str = "") -> DataFrame:
        return self._categories(ADDED, rows, step)

    def replace_categories(self, rows: DataFrame, step: str = "") -> DataFrame:
        return self._categories(WHOLE, rows, step)

    def _categories(self, kind: str, rows: DataFrame, step: str) -> DataFrame:
        return self.spark.read.schema(T.CATEGORIES_SCHEMA).parquet(
            self._write("categories", kind, rows.select("id", "name"), step))

    # --- transactions ---

    def has_transactions(self) -> bool:
        return self.exists("transactions")

    def transactions(self, months: list[str] | None = None) -> DataFrame:
        """The ledger rows, with the ``file_id`` of imported ones; all or those of some months."""
        current: dict[str, list[str]] = {}
        for _, kind, _, folder in self.batches("transactions"):
            found = [f for f in self._folders(folder) if f.startswith("month=")]
            if kind == WHOLE:
                current = {}
            for month in found:
                older = current.get(month, []) if kind == ADDED else []
                current[month] = [*older, f"{folder}/{month}"]
        wanted = current if months is None else [f"month={m}" for m in months]
        folders = [path for month in wanted for path in current.get(month, [])]
        if not folders:
            return self.spark.createDataFrame([], TRANSACTIONS_SCHEMA)
        return self.spark.read.schema(TRANSACTIONS_SCHEMA).parquet(*folders)

    def append_transactions(self, rows: DataFrame, step: str = "",
                            columns: list[str] = T.LEDGER_COLUMNS) -> DataFrame:
        """Append ledger rows as one batch; returns ``columns`` of them as written."""
        return self._transactions(ADDED, rows, step, columns)

    def replace_transactions(self, rows: DataFrame, step: str = "") -> DataFrame:
        """Make ``rows`` the whole ledger; returns them as written."""
        return self._transactions(WHOLE, rows, step)

    def change_transactions(self, ledger: DataFrame, change: Callable[[DataFrame], DataFrame],
                            step: str = "") -> DataFrame:
        """Change categories or labels of ``ledger``; returns all rows as they are then.

        ``change`` maps each row to one row and keeps columns it does not know. In
        the store's own ledger only the months with a changed row are written; a
        new store takes over the whole changed ledger.
        """
        if not self.has_transactions():
            return self.replace_transactions(change(ledger), step)
        if not (step and self.done("transactions", step)):
            label = F.struct("category_id", "label_source")
            months = [r.month for r in change(ledger.withColumn("_before", label))
                      .where(~label.eqNullSafe(F.col("_before")))
                      .select(month_of("date").alias("month")).distinct().collect()]
            self._transactions(MONTHS, change(self.transactions(months)), step)
        return self.transactions().select(*T.LEDGER_COLUMNS)

    def _transactions(self, kind: str, rows: DataFrame, step: str,
                      columns: list[str] = T.LEDGER_COLUMNS) -> DataFrame:
        """Write few, even files per month: small months together, large ones split."""
        by_month = rows.withColumn("month", month_of("date")).hint("rebalance", "month")
        folder = self._write("transactions", kind, by_month, step)
        return self.spark.read.schema(f"{TRANSACTIONS_SCHEMA}, month string").parquet(folder).select(
            *columns)


def _own_store(spark: SparkSession, folder: str) -> LedgerStore:
    return LedgerStore(spark, f"{folder.rstrip('/')}/ledger")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of a folder: that of its store if jobs have made one, else the stored table."""
    store = _own_store(spark, folder)
    if store.has_transactions():
        return store.transactions().select(*T.LEDGER_COLUMNS)
    return T.read_table(spark, folder, T.LEDGER)


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The categories of a folder, found like its ledger."""
    store = _own_store(spark, folder)
    return store.categories() if store.has_categories() else T.read_table(
        spark, folder, T.CATEGORIES)


def open_store(spark: SparkSession, folder: str, purpose: str, root: str | None
               ) -> tuple[LedgerStore, DataFrame, DataFrame]:
    """The store a job writes to, with the ledger and categories it starts from.

    A store at a given ``root`` is the ledger of all jobs that name it; one
    without tables first takes over those of ``folder``. Without a root the
    job's results go to a new store under the session's checkpoint folder.
    """
    if root is None:
        store = _own_store(spark, work_dir(spark, purpose))
        return store, read_ledger(spark, folder), read_categories(spark, folder)
    store = _own_store(spark, root)
    if not store.has_categories():
        store.replace_categories(read_categories(spark, folder))
    if not store.has_transactions():
        store.replace_transactions(read_ledger(spark, folder))
    return store, store.transactions(), store.categories()
