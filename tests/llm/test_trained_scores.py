"""Trained scores on held-out documents and on odd rows."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tillpoint.llm import jobs, quality_classifier, toxicity
from tillpoint.session import join_path


@pytest.mark.parametrize("job, label, least", [(jobs.document_quality, "quality", 0.93), (jobs.document_toxicity, "toxic", 0.9)])
def test_held_out_documents_are_told_apart(spark, job, label, least):
    location = data_dir("sf0.01")
    scored = job(spark, location).join(spark.read.parquet(join_path(location, "labels.parquet")), "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right >= least


@pytest.mark.parametrize("job, label", [(jobs.document_quality, "quality"), (jobs.document_toxicity, "toxic")])
def test_held_out_documents_of_each_class_are_found(spark, job, label):
    location = data_dir("sf0.1")
    scored = job(spark, location).join(spark.read.parquet(join_path(location, "labels.parquet")), "doc_id").where("held_out")
    counts = {(r["truth"], r["predicted"]): r["count"] for r in
              scored.where(f"{label} IS NOT NULL").groupBy(F.col(label).cast("int").alias("truth"), "predicted").count().collect()}
    found = counts[1, 1]
    assert found / (found + counts.get((1, 0), 0)) >= 0.85
    assert found / (found + counts.get((0, 1), 0)) >= 0.85


@pytest.mark.parametrize("module, score", [(quality_classifier, quality_classifier.score_quality), (toxicity, toxicity.score_toxicity)])
@pytest.mark.parametrize("rows", [[], [("some plain words here", 1)], [("plain words here " * 9, 0), ("awful stuff there " * 9, 1)]])
def test_any_rows_and_any_training_set_give_scores(spark, module, score, rows):
    documents = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "word " * 50_000, None)], "doc_id long, text string, score string")
    found = score(documents, module.train(rows)).collect()
    assert len(found) == 3 and all(0 <= r["score"] <= 1 for r in found)
    assert score(documents.limit(0), module.train(rows)).count() == 0


def test_spelled_out_words_are_joined():
    assert toxicity.join_spelled_out("you l o s e r, i.d.i.o.t and a b end") == "you loser, idiot and a b end"
