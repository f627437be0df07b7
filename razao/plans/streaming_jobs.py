"""Streaming jobs over a folder of stored tables, run until the input is drained.

Each job starts a Structured Streaming query with an ``availableNow``
trigger over a stored table, waits for it to process everything present,
and returns the result the query maintains. Outputs and checkpoints live in
a new folder under the session's checkpoint folder unless one is given; a
restart with the same folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from razao import tables as T
from razao.operators.imports import IMPORT_COLUMNS
from razao.operators.store import LedgerStore
from razao.plans.ingest import sources
from razao.session import work_dir
from razao.streaming import corrections, imports, monthly
from razao.streaming.sources import stream_table


def streaming_monthly_report(spark: SparkSession, folder: str, run_dir: str | None = None
                             ) -> DataFrame:
    """The monthly report maintained over the ledger read as a stream."""
    root = run_dir or work_dir(spark, "stream-monthly")
    stream = stream_table(spark, T.table_path(folder, T.LEDGER))
    query = monthly.start_monthly_report(stream, f"{root}/report", f"{root}/checkpoint")
    query.awaitTermination()
    return monthly.latest_report(spark, f"{root}/report")


def stream_corrections(spark: SparkSession, folder: str, run_dir: str | None = None
                       ) -> DataFrame:
    """The ledger with category edits applied as they stream in."""
    root = run_dir or work_dir(spark, "stream-corrections")
    edits = stream_table(spark, T.table_path(folder, T.CATEGORY_EDITS))
    categories = T.read_table(spark, folder, T.CATEGORIES)
    query = corrections.start_corrections(edits, categories, f"{root}/winners",
                                          f"{root}/checkpoint")
    query.awaitTermination()
    return corrections.corrected_ledger(spark, T.read_table(spark, folder, T.LEDGER),
                                        f"{root}/winners")


def continuous_import(spark: SparkSession, folder: str, run_dir: str | None = None
                      ) -> DataFrame:
    """Every row imported by the manifest stream, copies of earlier files skipped."""
    root = run_dir or work_dir(spark, "stream-import")
    store = LedgerStore(spark, f"{root}/ledger")
    manifest = stream_table(spark, T.table_path(folder, T.STATEMENT_FILES))
    query = imports.start_continuous_import(
        spark, manifest, sources(spark, folder), T.read_table(spark, folder, T.LEDGER),
        T.read_table(spark, folder, T.CATEGORIES), store, f"{root}/checkpoint")
    query.awaitTermination()
    return store.transactions().select(*IMPORT_COLUMNS).orderBy("file_id", "source_pos")


