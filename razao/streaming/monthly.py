"""The monthly report kept current while ledger rows arrive as a stream.

Per-month partial sums (row count, exact decimal total, amount count) live
in the streaming state store, so rows for long-past or future months are
folded in whenever they arrive; nothing is dropped for lateness and no
watermark is needed because the state holds one small row per month. Each
micro-batch writes the full report to its own epoch folder, which makes a
retried batch idempotent; the checkpoint makes a restart resume without
counting any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.functions.dates import month_of


def monthly_partials(ledger_stream: DataFrame) -> DataFrame:
    return ledger_stream.groupBy(month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("value").alias("total_exact"),
        F.count("value").alias("value_count"),
    )


def finish_report(partials: DataFrame) -> DataFrame:
    total = F.col("total_exact").cast("double")
    return partials.select(
        "month",
        F.col("txn_count").cast("bigint").alias("txn_count"),
        total.alias("total"),
        F.try_divide(total, F.col("value_count")).alias("mean"),
    ).orderBy(F.col("month").desc())


def start_monthly_report(ledger_stream: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True):
    """Start the streaming query; every epoch writes ``output/epoch=<n>``."""

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/epoch={epoch}")

    writer = (monthly_partials(ledger_stream).writeStream
              .outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_epoch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_report(spark: SparkSession, output: str) -> DataFrame:
    """The report as of the last completed epoch."""
    epochs = spark.read.parquet(output)
    last = epochs.agg(F.max("epoch")).scalar()
    return finish_report(epochs.where(F.col("epoch") == last).drop("epoch"))
