"""The transaction categorizer: an MLlib text classifier over description keys.

Descriptions are reduced to their key (trimmed, lower-cased, external-id
suffix removed), split into at most 64 word tokens, hashed into term counts,
weighted by IDF and fed to a multinomial naive Bayes model. Training is one
distributed pass over the labelled rows, which counts equal texts, and a few
over these counts, with no vocabulary gathered on the driver; scoring is a
map-side transform. The
label list (category names in binary order) is part of the saved pipeline,
so a loaded model decodes exactly as it was trained.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IndexToString, StringIndexer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.functions.text import description_key, word_tokens
from razao.session import checkpoint_root
from razao.tables import FALLBACK_CATEGORY

MIN_TRAINING_ROWS = 20
MAX_TOKENS = 64
HASH_FEATURES = 1 << 16
TRUSTED_LABELS = ("model", "manual")


class TooFewTrainingRows(ValueError):
    """Raised when fewer than the minimum number of labelled rows exist."""


def with_tokens(df: DataFrame, description_col: str = "description") -> DataFrame:
    """Add the description key and its word tokens."""
    key = description_key(description_col)
    return df.withColumn("key", key).withColumn("tokens", word_tokens(F.col("key"), MAX_TOKENS))


def training_rows(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Trusted labelled rows: categorised by the model or by hand, with a name.

    Rows labelled by the cold-start default are left out, so guesses are
    never learned back.
    """
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    rows = (ledger.where(F.col("label_source").isin(*TRUSTED_LABELS))
            .select("id", "description", "category_id", "label_source")
            .join(names, "category_id", "inner"))
    return with_tokens(rows)


def term_weights(texts: DataFrame) -> DenseVector:
    """Each hashed term's inverse document frequency, over texts that stand for ``rows`` each."""
    present = HashingTF(inputCol="tokens", outputCol="present", numFeatures=HASH_FEATURES, binary=True)
    found = present.transform(texts).agg(
        Summarizer.metrics("sum").summary(F.col("present"), F.col("rows")).alias("s"),
        F.sum("rows").alias("rows")).first()
    return DenseVector(np.log((found.rows + 1) / (np.rint(found.s["sum"].toArray()) + 1)))


def fit_pipeline(texts: DataFrame) -> PipelineModel:
    """The model of distinct labelled texts, each counted as many times as it has ``rows``."""
    stages = [
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc",
                      handleInvalid="error").fit(texts),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        ElementwiseProduct(scalingVec=term_weights(texts), inputCol="tf", outputCol="features"),
    ]
    bayes = NaiveBayes(featuresCol="features", labelCol="label", weightCol="rows", smoothing=0.1,
                       modelType="multinomial", predictionCol="prediction_index",
                       probabilityCol="probability", rawPredictionCol="raw_prediction")
    return PipelineModel([*stages, bayes.fit(PipelineModel(stages).transform(texts))])


class Categorizer:
    """A fitted categorizer: the pipeline model and its label list."""

    def __init__(self, model: PipelineModel):
        self.model = model
        self.labels = list(model.stages[0].labels)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``: the highest-scoring category name, no threshold.

        ``df`` needs a ``tokens`` column (see :func:`with_tokens`).
        """
        decoder = IndexToString(inputCol="prediction_index", outputCol="predicted",
                                labels=self.labels)
        scored = self.model.transform(df.drop("label"))
        return decoder.transform(scored).drop(
            "tf", "features", "raw_prediction", "probability", "prediction_index", "label")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "Categorizer":
        return Categorizer(PipelineModel.load(path))


def fit_categorizer(rows: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> Categorizer:
    """Fit on ``rows`` (tokens and category); refuse fewer than ``min_rows``.

    The check takes at most ``min_rows`` rows instead of counting them all. Most
    rows repeat the text of others, so equal ones are counted first, in the only
    pass over all rows, and the model is fitted on the counts.
    """
    n = len(rows.select(F.lit(1)).take(min_rows))
    if n < min_rows:
        raise TooFewTrainingRows(f"{n} labelled rows; at least {min_rows} are needed")
    checkpoint_root(rows.sparkSession)
    texts = rows.groupBy("tokens", "category").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    return Categorizer(fit_pipeline(texts))


def encode_labels(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Category names of the training rows with their 0-based class index."""
    names = training_rows(ledger, categories).select("category").distinct()
    # One row per category name: the window spans the category dimension only.
    w = Window.orderBy("category")
    return names.select("category", (F.row_number().over(w) - 1).cast("double").alias("label"))


def predict_ledger(model: Categorizer, ledger: DataFrame) -> DataFrame:
    """Every scorable ledger row with its predicted category name."""
    rows = with_tokens(ledger.where(F.col("description").isNotNull()).select("id", "description"))
    return model.score(rows).select("id", F.col("predicted").alias("category"))


def categorize_with(model: Categorizer) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A function that labels imported rows with the model's categories."""
    def categorize(rows: DataFrame, categories: DataFrame) -> DataFrame:
        scored = model.score(with_tokens(rows)).drop("key", "tokens")
        with_ids = category_ids_for(scored, categories, "predicted").drop("predicted")
        return with_ids.withColumn("label_source", F.lit("model"))

    return categorize


def rescore(model: Categorizer, ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """The ledger with every row not labelled by hand in its predicted category.

    Rows without a description lose their category. Columns stay as they are.
    """
    scored = model.score(with_tokens(ledger)).drop("key", "tokens").withColumnsRenamed(
        {"category_id": "_stored", "label_source": "_label"})
    new = category_ids_for(scored, categories)
    by_hand = F.coalesce(F.col("_label") == "manual", F.lit(False))
    found = F.when(F.col("description").isNotNull(), F.col("category_id"))
    changed = {
        "category_id": F.when(by_hand, F.col("_stored")).otherwise(found).cast("bigint"),
        "label_source": F.when(by_hand, F.col("_label")).otherwise(F.lit("model")),
    }
    return new.select(*[changed.get(c, F.col(c)).alias(c) for c in ledger.columns])


def mislabelled(ledger: DataFrame, categories: DataFrame, min_votes: int = 20,
                min_percent: int = 80) -> DataFrame:
    """Rows labelled by the model whose category the hand labels contradict.

    Hand labels decide directly for a description key that has ``min_votes`` of
    them, ``min_percent`` of these in one category. For all other keys a
    categorizer fitted on the hand labels alone decides. With too few hand
    labels to fit one, nothing is listed.
    """
    rows = training_rows(ledger, categories)
    by_hand = rows.where(F.col("label_source") == "manual")
    judged = rows.where(F.col("label_source") == "model")
    try:
        model = fit_categorizer(by_hand)
    except TooFewTrainingRows:
        return judged.select("id", "category", F.col("category").alias("suggested")).where("false")
    votes = by_hand.groupBy("key", "category").agg(F.count(F.lit(1)).alias("votes"))
    clear = votes.groupBy("key").agg(
        F.sum("votes").alias("all_votes"), F.max("votes").alias("most"),
        F.max_by("category", "votes").alias("shared")
    ).where((F.col("all_votes") >= min_votes)
            & (F.col("most") * 100 >= F.col("all_votes") * min_percent)).select("key", "shared")
    suggested = F.coalesce("shared", "predicted")
    return model.score(judged).join(clear, "key", "left").where(
        F.col("category") != suggested).select("id", "category", suggested.alias("suggested"))


def predict_distinct(model: Categorizer, ledger: DataFrame) -> DataFrame:
    """Each distinct description key scored once, with its row count."""
    keys = (ledger.where(F.col("description").isNotNull())
            .groupBy(description_key("description").alias("key"))
            .agg(F.count(F.lit(1)).alias("rows")))
    keyed = keys.withColumn("tokens", word_tokens(F.col("key"), MAX_TOKENS))
    return model.score(keyed).select("key", "rows", F.col("predicted").alias("category"))


def category_ids_for(predicted: DataFrame, categories: DataFrame,
                     name_col: str = "predicted") -> DataFrame:
    """Attach ``category_id``: the id of the category named ``name_col``."""
    ids = categories.groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("category_id"))
    return predicted.join(ids, predicted[name_col] == ids["_name"], "left").drop("_name")


def fallback_scores(staged: DataFrame) -> DataFrame:
    return staged.select("source_file", "source_pos",
                         F.lit(FALLBACK_CATEGORY).alias("predicted"),
                         F.lit("default").alias("label_source"))


ENCODE_LABELS_SQL = """
WITH names AS (
  SELECT DISTINCT c.name AS category
  FROM ledger_entries l JOIN categories c ON l.category_id = c.id
  WHERE l.label_source IN ('model', 'manual')
)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS DOUBLE) AS label
FROM names ORDER BY category
"""
