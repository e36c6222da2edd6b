import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from loanframe.llm.text_rows import documents


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and dict(out.dtypes) == dict(docs.dtypes), name
        n, before = out.count(), docs.count()
        assert 0.6 * before < n <= before, name
        docs = out.checkpoint()
    assert docs.count() == docs.select("doc_id", "text").distinct().count()
    got = run(spark, folder)
    assert {r.doc_id for r in got.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_stages_keep_clashing_columns_and_texts_of_repeated_ids(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = documents(spark, folder)
    names = ["leaked_items", "_content", "_meta", "_base", "_other", "_spans", "_row", "_more", "_text", "quality_score", "fp"]
    mine = docs.withColumns({n: F.lit(n) for n in names})
    for _, stage in STAGES[:-1]:
        mine = stage(spark, mine, folder).checkpoint()
        assert mine.where(" AND ".join(f"{n} = '{n}'" for n in names)).count() == mine.count() > 0
    assert STAGES[-1][1](spark, mine, folder).count() > 0
    words = [" ".join(f"{a}{i}" for i in range(50)) for a in "xyz"]
    rows = [(1, words[0]), (2, words[0]), (2, words[1]), (None, words[1]), (None, words[2]), (None, words[2])]
    kept = dict(STAGES)["near_duplicates"](spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, words[0]), (2, words[1]), (None, words[2])], key=str)


def test_empty_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = documents(spark, folder).limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, folder).count() == 0
