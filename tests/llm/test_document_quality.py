import os

import numpy as np
from pyspark.sql import functions as F

from loanframe.llm.boosting import fit_logistic, fit_trees, sigmoid
from loanframe.llm.quality import document_quality, fit_quality, with_quality
from loanframe.llm.text_rows import documents


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 5))
    y = (x[:, 1] > 0) ^ (x[:, 3] > 0.5)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.log_odds(x[3000:]) > 0) == y[3000:]).mean() > 0.95
    w = fit_logistic(x, x[:, 0] + 0.5 > 0)
    assert ((sigmoid(x @ w[:-1] + w[-1]) > 0.5) == (x[:, 0] + 0.5 > 0)).mean() > 0.97


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = documents(spark, folder), documents(spark, folder, "labels")
    model = fit_quality(docs, labels.where("doc_id % 3 != 0"))
    got = with_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").selectExpr("quality_score >= 0.5 AS said", "quality = 1 AS good").toPandas()
    assert got.said[got.good].mean() > 0.98
    assert got.said[~got.good].mean() < 0.1


def test_labels_count_among_many_unlabelled_documents(spark):
    # Made-up texts: 40 labelled documents among 4,000.
    text = F.when(F.col("id") % 2 == 0, F.lit("Plain words stand in a calm sentence.")).otherwise(F.lit("$$$ !!! 000 ||| $$$ !!!"))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(30).cast("long").alias("n_chars"))
    labels = docs.where("doc_id < 40").selectExpr("doc_id", "CAST(doc_id % 2 = 0 AS INT) AS quality")
    model = fit_quality(docs, labels, rows=100)
    assert model is not None
    got = with_quality(docs, model).groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.min("quality_score"), F.max("quality_score")).orderBy("odd").collect()
    assert got[0][1] > 0.5 > got[1][2]


def test_quality_of_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = documents(spark, folder)
    assert document_quality(spark, folder).count() == docs.count()
    odd = spark.createDataFrame(
        [(1, None, None, None, None, 5), (1, None, None, None, None, 5), (None, "", "en", "s", -1, 6), (2, "word " * 60_000, "en", "s", 300_000, 7)],
        "doc_id long, text string, lang string, source string, n_chars long, quality int",
    )
    model = fit_quality(docs, documents(spark, folder, "labels"))
    got = with_quality(odd, model).collect()
    assert len(got) == 4 and all(0 <= r.quality_score <= 1 for r in got)
    assert fit_quality(odd, documents(spark, folder, "labels").limit(0)) is None
    assert [r.quality_score for r in with_quality(odd, None).collect()] == [1.0] * 4
    assert with_quality(odd.limit(0), model).count() == 0
