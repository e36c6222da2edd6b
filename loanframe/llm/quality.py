"""Document quality by co-training two views: what a text looks like, and its metadata.

A classifier per view starts from the labelled documents. In each round, each one labels
the unlabelled documents it is sure about, and the other learns from them. At the end a
calibration on labelled rows that neither trained on weighs both views into one score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.llm.boosting import BoostedTrees, fit_logistic, fit_trees, sigmoid
from loanframe.llm.text_rows import documents, hashed_sample, map_texts, spare_name

# Labelled documents, and as many unlabelled ones, that the classifiers are fitted on; all documents are scored.
SAMPLE_ROWS = 24_000
ROUNDS = 3
SURE = 0.97
KEEP_FROM = 0.5
_BUCKETS = 16

_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\r", b".", b",", b"!", b"?", b"|", b"\"'()-:;",
    b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256)),
]
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _k] = 1


def content_features(text: str) -> list[float]:
    """Shares of character classes, word length, and how much of the words and lines is repeated."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    return [*(counts / max(1, len(raw))).tolist(), np.log1p(len(words)), len(raw) / n, len(set(words)) / n, len(set(lines)) / len(lines), len(words) / len(lines)]


def metadata_features(lang: str = "lang", source: str = "source", n_chars: str = "n_chars") -> Column:
    """Array of numbers from the metadata columns: size, and language and source in hashed buckets. Nulls count as a value."""
    size = F.log1p(F.greatest(F.coalesce(F.col(n_chars), F.lit(0)), F.lit(0)).cast("double")) / 10

    def flags(name: str) -> Column:
        bucket = F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(""))), F.lit(_BUCKETS))
        return F.transform(F.sequence(F.lit(0), F.lit(_BUCKETS - 1)), lambda i: (i == bucket).cast("double"))

    return F.concat(F.array(size, size * size), flags(lang), flags(source))


@dataclass
class QualityModel:
    """Both views' classifiers and the weights that combine their log-odds."""

    content: BoostedTrees
    metadata: np.ndarray
    weights: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return sigmoid(_views(self, content, metadata) @ self.weights[:-1] + self.weights[-1])


def _views(model, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
    """Log-odds of both views, side by side."""
    return np.column_stack([np.clip(model.content.log_odds(content), -8, 8), metadata @ model.metadata[:-1] + model.metadata[-1]])


def co_train(content: np.ndarray, metadata: np.ndarray, label: np.ndarray) -> QualityModel | None:
    """Fit from rows of both views; ``label`` is 1, 0 or NaN (unlabelled). None if a class has under four rows."""
    labelled = np.flatnonzero(~np.isnan(label))
    if min((label == 0).sum(), (label == 1).sum()) < 4:
        return None
    order = labelled[np.argsort(label[labelled], kind="stable")]  # every fourth row of each class is kept for calibration
    held, train = order[::4], np.delete(order, np.s_[::4])
    taught = [np.full(len(label), np.nan), np.full(len(label), np.nan)]
    for t in taught:
        t[train] = label[train]
    free = np.flatnonzero(np.isnan(label))
    for _ in range(ROUNDS):
        known = [np.flatnonzero(~np.isnan(t)) for t in taught]
        model = QualityModel(
            fit_trees(content[known[0]], taught[0][known[0]], trees=40, depth=3), fit_logistic(metadata[known[1]], taught[1][known[1]]), np.zeros(3)
        )
        sure = sigmoid(_views(model, content[free], metadata[free]))
        for teacher, pupil in ((0, 1), (1, 0)):
            for value, p in ((1.0, sure[:, teacher]), (0.0, 1 - sure[:, teacher])):
                taught[pupil][free[p >= SURE]] = value
    model.weights = fit_logistic(_views(model, content[held], metadata[held]), label[held])
    return model


def fit_quality(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Co-train on at most about ``rows`` labelled documents and as many unlabelled ones.

    The two are chosen apart, so the labels used don't get fewer as unlabelled documents are added.
    """
    df = df.select(*dict.fromkeys([id_col, text_col, "lang", "source", "n_chars"]))
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("double").alias("_label"))
    # Labels of documents that aren't in ``df`` don't count towards the bound.
    used = hashed_sample(df.select(id_col).join(known, id_col), id_col, rows).distinct()
    labelled = df.join(F.broadcast(used), id_col)  # ``used`` is bounded by ``rows``
    free = hashed_sample(df, id_col, rows).join(known, id_col, "left_anti").withColumn("_label", F.lit(None).cast("double"))
    chosen = labelled.unionByName(free).withColumn("_meta", metadata_features())
    sample = map_texts(chosen, [id_col, "_meta", "_label"], text_col, {"_content": "doubles"}, lambda: lambda texts: [[content_features(t) for t in texts]])
    got = sample.orderBy(id_col, "_content").select("_content", "_meta", "_label").toPandas()
    if not len(got):
        return None
    return co_train(np.stack(got["_content"]), np.stack(got["_meta"]), got["_label"].to_numpy(float))


def with_quality(df: DataFrame, model: QualityModel | None, text_col: str = "text", into: str = "quality_score") -> DataFrame:
    """``df`` with the probability that each row is of good quality; 1 everywhere if there was nothing to learn from."""
    if model is None:
        return df.withColumn(into, F.lit(1.0))
    shared = df.sparkSession.sparkContext.broadcast(model)
    make = lambda: lambda texts: [np.clip(shared.value.content.log_odds(np.array([content_features(t) for t in texts])), -8, 8)]
    content, meta = spare_name(df, "_content"), spare_name(df, "_meta")
    seen = map_texts(df, df.columns, text_col, {content: "double"}, make).withColumn(meta, metadata_features())
    weights = F.array(*(F.lit(float(w)) for w in model.metadata[:-1]))
    other = F.aggregate(F.zip_with(meta, weights, lambda a, b: a * b), F.lit(float(model.metadata[-1])), lambda a, b: a + b)
    a, b, c = map(float, model.weights)
    return seen.withColumn(into, 1 / (1 + F.exp(-(a * F.col(content) + b * other + c)))).drop(content, meta)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, score, keep) for every document; those under one half would be rejected."""
    docs = documents(spark, data_dir)
    scored = with_quality(docs, fit_quality(docs, documents(spark, data_dir, "labels")))
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= KEEP_FROM).alias("keep"))
