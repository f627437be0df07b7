"""The quality classifier on odd rows and without anything to learn from."""

from razao.llm import quality_classifier


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "a text", "clash"), (1, "a text", "clash"), (None, None, ""),
                                  (3, "", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int")
    for rows in (docs, docs.limit(0)):
        scored = quality_classifier.score_quality(rows, quality_classifier.train_on(rows, labels))
        assert scored.columns == ["doc_id", "text", "score", "predicted"]
        found = scored.collect()
        assert len(found) == rows.count() and {(r.score, r.predicted) for r in found} <= {(0.5, 1)}
