"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the same
columns; the last one returns the packed pieces. ``run`` stores every stage's result before
the next one reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.llm.decontamination import with_leaks
from loanframe.llm.packing import pack_documents
from loanframe.llm.quality import KEEP_FROM, fit_quality, with_quality
from loanframe.llm.secret_scan import fit_markov_ratio, identifier_samples, redact_secrets
from loanframe.llm.simhash import near_duplicates
from loanframe.llm.text_rows import documents, save, spare_name


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    model = fit_quality(docs, documents(spark, data_dir, "labels"))
    score = spare_name(docs, "quality_score")
    return with_quality(docs, model, into=score).where(F.col(score) >= KEEP_FROM).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies (three-word shingles, two bits).

    An id that comes with different texts stands for as many documents, so a text of its own is never
    lost because another one with its id is a copy. A document without id stays only where its group has no other.
    """
    row = spare_name(docs, "_row")
    key = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text"))
    docs = docs.withColumn(row, key)
    first = near_duplicates(docs, row, shingle_words=3, max_distance=2).where(F.col(row) == F.col("component_id")).select(row).distinct()
    return docs.join(first, row, "left_semi").dropDuplicates([row]).drop(row)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark text."""
    leaked = spare_name(docs, "leaked_items")
    found = with_leaks(docs, documents(spark, data_dir, "benchmark"), into=leaked)
    return found.where(F.size(leaked) == 0).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark and their length brought up to date."""
    clean = redact_secrets(docs, fit_markov_ratio(identifier_samples(spark)))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
