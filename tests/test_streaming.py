import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from razao.operators import ledger as led
from razao.operators.store import LedgerStore
from razao.streaming import corrections
from razao.streaming.sources import stream_table
from razao.tables import read_table


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files that arrive in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))


def test_stream_corrections_equal_batch(spark, sf_small, scratch):
    ledger = read_table(spark, sf_small, "ledger_entries")
    categories = read_table(spark, sf_small, "categories")
    edits = read_table(spark, sf_small, "category_edits")
    staging = os.path.join(scratch, "edits")
    # Newest edits arrive first.
    _split_into_files(edits, staging, 3, F.col("seq").desc())
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch, "winners"), os.path.join(scratch, "ckpt")
    for i in range(1, 4):
        src = os.path.join(staging, f"part-{i:03d}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(incoming, f"{i}-{name}"))
        corrections.start_corrections(stream_table(spark, incoming), categories, out,
                                      ckpt).awaitTermination()
    got = sorted(tuple(r) for r in corrections.corrected_ledger(spark, ledger, out).collect())
    want = sorted(tuple(r) for r in led.apply_corrections(ledger, edits, categories).collect())
    assert got == want
