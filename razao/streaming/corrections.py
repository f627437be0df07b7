"""Category corrections arriving as a stream, applied to the ledger as an upsert.

The winning edit of a transaction is the valid edit with the highest
``seq``; arrival order and ``edited_at`` play no part. The streaming state
keeps the running maximum of ``(seq, category_id)`` per transaction, and
each micro-batch appends the changed winners to an epoch folder. Because the
maximum is idempotent, a retried or restarted batch can never let an older
edit replace a newer one, and the final winners are the maximum over all
epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.operators.ledger import apply_edits


def valid_edits(edit_stream: DataFrame, categories: DataFrame) -> DataFrame:
    """Edits that name an existing category (a stream-static semi join)."""
    ids = categories.select(F.col("id").alias("category_id"))
    return (edit_stream.where(F.col("category_id").isNotNull())
            .join(ids, "category_id", "left_semi"))


def start_corrections(edit_stream: DataFrame, categories: DataFrame, output: str,
                      checkpoint: str, available_now: bool = True):
    winners = valid_edits(edit_stream, categories).groupBy("transaction_id").agg(
        F.max(F.struct("seq", "category_id")).alias("w"))

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.select("transaction_id", F.col("w.seq").alias("seq"),
                     F.col("w.category_id").alias("new_category_id")
                     ).write.mode("overwrite").parquet(f"{output}/epoch={epoch}")

    writer = (winners.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_epoch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_winners(spark: SparkSession, output: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(output)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], "transaction_id bigint, seq bigint, new_category_id bigint")
    updates = spark.read.parquet(output)
    return updates.groupBy("transaction_id").agg(
        F.max(F.struct("seq", "new_category_id")).alias("w")
    ).select("transaction_id", F.col("w.seq").alias("seq"),
             F.col("w.new_category_id").alias("new_category_id"))


def corrected_ledger(spark: SparkSession, ledger: DataFrame, output: str) -> DataFrame:
    """The ledger with every winning streamed edit applied."""
    return apply_edits(ledger, current_winners(spark, output))
