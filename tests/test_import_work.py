"""How often imports read, move and write their rows."""

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from razao.operators import categorizer as ml
from razao.plans import cycle, ingest
from razao.sources import csv_files


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def counted(spark, column):
    """A column as it is, and a counter of the rows it was computed for."""
    seen = spark.sparkContext.accumulator(0)

    def see(value):
        seen.add(1)
        return value

    return F.udf(see, "string")(column), seen


def test_training_reads_its_rows_once_and_weighs_terms_by_all_of_them(spark):
    texts = [("pix mercado", "A"), ("pix mercado", "B"), ("pix luz", "B"), ("", "A")]
    rows = spark.createDataFrame([t for i, t in enumerate(texts) for _ in range(10 * i + 7)],
                                 "text string, category string")
    text, seen = counted(spark, F.col("text"))
    model = ml.fit_categorizer(rows.select(F.split(text, " ").alias("tokens"), "category"))
    assert seen.value == rows.count()
    tokens = rows.select(F.split("text", " ").alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=ml.HASH_FEATURES).transform(tokens)
    assert np.allclose(model.model.stages[2].getScalingVec().toArray(),
                       IDF(inputCol="tf").fit(tf).idf.toArray(), rtol=1e-12)
    got = model.score(tokens.distinct()).collect()
    assert {" ".join(r.tokens): r.predicted for r in got}["pix luz"] == "B"


def test_the_first_ledger_of_a_cycle_is_written_once(spark, sf_small, tmp_path):
    cycle.ledger_cycle(spark, sf_small, str(tmp_path))
    batches = cycle.LedgerStore(spark, f"{tmp_path}/ledger").batches("transactions")
    assert Counter(step for _, _, step, _ in batches) == {
        "cycle-corrections": 1, "": 1, "cycle-staged": 1, "cycle-requests": 1}


def test_csv_lines_are_not_sorted_to_meet_their_layout(spark, sf_small):
    src = ingest.sources(spark, sf_small)
    plan = plan_of(csv_files.csv_data_lines(src.statement_files, src.csv_lines))
    assert "ShuffledHashJoin" in next(line for line in plan.splitlines() if "Join" in line)
