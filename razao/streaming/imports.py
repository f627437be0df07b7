"""Continuous import: statement files imported as their manifest rows arrive.

The manifest is read as a stream. Each micro-batch takes the newly arrived
files, fingerprints their content, drops every file whose content equals an
earlier original (one already imported, or an earlier arrival in the same
batch), records the new originals and imports them with the batch import.
Both steps skip what is already recorded, so a retried batch or a restart
from the checkpoint loses no file and imports none twice. Files that arrive
long after their period are imported like any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.operators import imports
from razao.operators.store import LedgerStore
from razao.session import checkpoint_root
from razao.sources import statements

FINGERPRINT = ["format", "units", "h1", "h2"]


def import_batch(spark: SparkSession, batch_files: DataFrame, src: statements.StatementSources,
                 ledger: DataFrame, categories: DataFrame, store: LedgerStore,
                 categorize: Callable[[DataFrame, DataFrame], DataFrame]
                 = imports.default_categorize) -> None:
    """Import one micro-batch of newly arrived manifest rows."""
    batch = statements.restricted(src, batch_files)
    checkpoint_root(spark)
    prints = statements.content_fingerprints(batch).checkpoint()  # one row per file
    known = store.read("originals", "file_id bigint, received_at timestamp, format string, "
                       "units bigint, h1 decimal(38,0), h2 decimal(38,0)")
    # A file is a copy when an earlier original (recorded, or first in this
    # batch) has the same fingerprint.
    first_in_batch = prints.groupBy(*FINGERPRINT).agg(
        F.min(F.struct("received_at", "file_id")).alias("first"))
    candidates = prints.join(first_in_batch, FINGERPRINT, "inner")
    batch_copies = candidates.where(F.col("file_id") != F.col("first.file_id")).select("file_id")
    known_copies = (prints.join(known.select(*FINGERPRINT, F.col("file_id").alias("orig")),
                                FINGERPRINT, "inner")
                    .where(F.col("file_id") != F.col("orig")).select("file_id"))
    copies = batch_copies.unionByName(known_copies).distinct()
    originals = (prints.join(copies, "file_id", "left_anti")
                 .join(known.select("file_id"), "file_id", "left_anti")
                 .select("file_id", "received_at", "format", "units", "h1", "h2"))
    store.append("originals", originals)
    keep = batch_files.join(copies, "file_id", "left_anti")
    imports.import_statements(replace(batch, statement_files=keep), ledger, categories, store, categorize)


def start_continuous_import(spark: SparkSession, manifest_stream: DataFrame,
                            src: statements.StatementSources, ledger: DataFrame,
                            categories: DataFrame, store: LedgerStore, checkpoint: str,
                            available_now: bool = True):
    """Start the import stream; each micro-batch is imported in arrival order."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        import_batch(spark, batch, src, ledger, categories, store)

    writer = (manifest_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
