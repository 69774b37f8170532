"""Line quality on held-out documents, and the whole pipeline on tables with gaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from hearth.llm.line_quality import LineChain, chain_features, score_documents, train
from hearth.llm.queries import line_quality_scores


def test_marginals_equal_those_of_all_labelings():
    rng = np.random.default_rng(3)
    lengths, measures = np.array([3, 1, 4]), rng.random((8, 6))
    model = LineChain(rng.normal(size=19), rng.normal(size=(2, 2)), 0.5)
    features = chain_features(measures, lengths)
    got, _ = model.marginals(features, lengths)
    start = 0
    for n in lengths:
        weight, good = 0.0, np.zeros(n)
        for code in range(1 << n):
            labels = [code >> i & 1 for i in range(n)]
            w = np.exp(sum(y * features[start + i] @ model.weights for i, y in enumerate(labels))
                       + sum(model.change[a, b] for a, b in zip(labels, labels[1:])))
            weight, good = weight + w, good + w * np.array(labels)
        assert np.allclose(got[start:start + n], good / weight)
        start += n


def test_held_out_documents(spark, sf_small):
    scored = line_quality_scores(spark, sf_small).where("held_out").join(
        spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id")
    rows = scored.collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, " \n"), (None, "x")], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    scores = [r.score for r in score_documents(docs.withColumn("score", F.lit("old")), model).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[1] == scores[2] == 0.5


def test_pipeline_on_rows_with_gaps(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, odd_dir).collect(), docs.schema)
        assert kept.columns == columns and 0.6 * docs.count() < kept.count() < 1.6 * docs.count(), name
        docs = kept
    assert corpus_pipeline.encoded_documents(spark, docs, odd_dir).count() == docs.count()
