"""The corpus pipeline on a small scale: every stage's decision takes effect."""

import corpus_pipeline
from tests.helpers import data_dir
from tillpoint.llm.jobs import read


def test_stages_keep_columns_and_reduce_what_they_should(spark):
    location = data_dir("sf0.001")
    docs = read(spark, location, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, location)
        assert after.columns == docs.columns
        counts.append(after.count())
        docs = after
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, location)
    assert tokens.count() == counts[-1]


def test_different_texts_under_one_id_are_kept(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[1]), (2, texts[2]), (3, texts[2]), (None, texts[0])]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[5]], key=str)
