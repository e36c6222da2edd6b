"""Hard negatives: vectors of another label that score just below an anchor's own positives.

Scores are inner products of whole numbers, so they are the same on every machine. Anchors are
dealt into rounds of a bounded number, and each round into clusters of near ones. For a cluster,
the candidates are sorted once by an upper bound on their score with any member: the candidate's
length times the cosine of its angle to the cluster's centre less the widest angle of a member.
All members walk that shared list. A member stops as soon as the next bound is below the worst
score it still needs, so what it hasn't seen can't matter.

Every round scans the candidates where they lie and only broadcasts its own anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanframe.llm.neighbours import balanced_centroids
from loanframe.llm.text_rows import save
from loanframe.session import fresh_dir

# Anchors of one round: with 1,000 numbers each they are 160 MB at most.
ROUND_ANCHORS = 20_000
CLUSTER_ANCHORS = 64
# Candidates whose list is sorted at once, and how many of it a member reads before it looks at the bound again.
BLOCK_ROWS, STEP_ROWS = 20_000, 1_024
# Larger numbers would lose digits in sums over a few thousand components.
LARGEST = 1 << 20
NONE = -(1 << 62)
RESULT_TYPES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Cluster:
    """Anchors with a common centre; ``low`` and ``high`` bound the scores that each of their ``wants`` accepts."""

    vectors: np.ndarray  # anchors x components
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray  # anchors x wants
    high: np.ndarray
    same_label: bool

    def __post_init__(self):
        self.lengths = np.sqrt((self.vectors**2).sum(1))
        units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        centre = units.mean(0)
        self.centre = centre / max(np.sqrt((centre**2).sum()), 1e-300)
        self.angle = np.arccos(np.clip(units @ self.centre, -1, 1)).max()

    def bounds(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x``, no less than its score with any member over the member's length."""
        size = np.sqrt((x**2).sum(1))
        apart = np.arccos(np.clip(x @ self.centre / np.maximum(size, 1e-300), -1, 1))
        return size * np.cos(np.maximum(0, apart - self.angle)) + 1e-6 * (1 + size)


def best_of(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` entries of each row: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    start = np.flatnonzero(np.r_[True, np.diff(rows[order]) != 0]) if len(rows) else np.zeros(0, int)
    nth = np.arange(len(rows)) - np.repeat(start, np.diff(np.r_[start, len(rows)]))
    return order[nth < k]


def walk(cluster: Cluster, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(anchor, want, candidate id, score) of the ``k`` best candidates for every want of every member.

    Raises ``cluster.low`` to the k-th best score found, so that the next block of candidates ends sooner. Such
    a score bounds the final k-th best from below whichever task found it, so it may outlive a task in its worker.
    """
    bounds = cluster.bounds(x)
    order = np.argsort(-bounds, kind="stable")
    wants = cluster.low.shape[1]
    kept = [np.zeros(0, np.int64) for _ in range(3)]  # anchor * wants + want, id, score
    open_wants = cluster.low <= cluster.high
    for at in range(0, len(x), STEP_ROWS):
        needed = np.where(open_wants, cluster.low, np.iinfo(np.int64).max).min(1)
        live = np.flatnonzero(open_wants.any(1) & (cluster.lengths * bounds[order[at]] + 1e-6 >= needed))
        if not len(live):
            break
        part = order[at : at + STEP_ROWS]
        scores = np.rint(cluster.vectors[live] @ x[part].T).astype(np.int64)
        fits = (cluster.labels[live][:, None] == labels[part]) == cluster.same_label
        fits &= cluster.ids[live][:, None] != ids[part]
        found = [kept]
        for want in range(wants):
            row, col = np.nonzero(fits & (scores >= cluster.low[live, want][:, None]) & (scores <= cluster.high[live, want][:, None]))
            found.append([live[row] * wants + want, ids[part[col]], scores[row, col]])
        if sum(len(f[0]) for f in found[1:]):
            kept = [np.concatenate(c) for c in zip(*found)]
            best = best_of(kept[0], kept[2], kept[1], k)
            kept = [c[best] for c in kept]
            last = np.flatnonzero(np.r_[kept[0][1:] != kept[0][:-1], True])
            full = last[np.diff(np.r_[-1, last]) == k]
            cluster.low.reshape(-1)[kept[0][full]] = kept[2][full]
    return kept[0] // wants, kept[0] % wants, kept[1], kept[2]


def _clusters(anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same_label: bool) -> list[Cluster]:
    x = np.stack(anchors["vec"]).astype(float)
    units = x / np.maximum(np.sqrt((x**2).sum(1)), 1e-300)[:, None]
    centres = balanced_centroids(units, max(1, len(x) // CLUSTER_ANCHORS))
    nearest = np.concatenate([(units[a : a + 4096] @ centres.T - (centres**2).sum(1) / 2).argmax(1) for a in range(0, len(x), 4096)])
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    return [Cluster(x[m], ids[m], labels[m], low[m], high[m], same_label) for c in range(len(centres)) if len(m := np.flatnonzero(nearest == c))]


def _found(rows: DataFrame, clusters: list[Cluster], k: int) -> DataFrame:
    """(anchor_id, want, id, score): the best candidates that each task has seen, for every want of every anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(clusters)
    names = ["anchor_id", "want", "id", "score"]

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        x = table["vec"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(float)
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        for cluster in shared.value:
            anchor, want, other, score = walk(cluster, x, ids, labels, k)
            if len(anchor):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cluster.ids[anchor], want, other, score)], names=names)

    def run(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield from search(held)
                held, n = [], 0
        if n:
            yield from search(held)

    return rows.select("id", "label", "vec").mapInArrow(run, "anchor_id long, want long, id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, steps: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``is_anchor`` holds.

    A vector's components are rounded down to whole ``steps`` of one; a score is the inner product of two
    such vectors. An anchor's positives are the other rows of its label with the highest scores. Each gets
    the best rows of other labels that score from ``lowest`` to ``highest`` per cent of the positive's own
    score, so a negative is hard but not likely to be a mislabelled positive. Ties go to the smaller id.

    Rows take no part without id, label or vector, with null, non-finite or huge components (over a million
    steps), or if their vector has another size than most. Of rows with one id the greatest by label and
    vector stays. Anchors without a fitting row, and empty tables, give no rows. Other columns are ignored.
    """
    spark = df.sparkSession
    real = F.transform(df[vector_col], lambda v: v.cast("double"))
    usable = F.forall(real, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST / steps))
    whole = F.when(usable, F.transform(real, lambda v: F.floor(v * steps).cast("int")))
    rows = df.select(df[id_col].cast("long").alias("id"), df[label_col].cast("long").alias("label"), whole.alias("vec"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(vec) > 0")
    rows = save(rows.groupBy("id").agg(F.max(F.struct("label", "vec", "asks")).alias("row")).select("id", "row.*"), "negatives")
    sizes = rows.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], RESULT_TYPES)
    rows = rows.where(F.size("vec") == sizes[0])
    rounds = -(-rows.where("asks").count() // ROUND_ANCHORS)
    out = fresh_dir(spark, "negatives")
    spark.createDataFrame([], RESULT_TYPES).write.parquet(out)
    for number in range(rounds):
        # A hash deals anchors evenly; a round is bounded but for chance.
        anchors = rows.where("asks").where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).orderBy("id").toPandas()
        if not len(anchors):
            continue
        every = lambda value, n: np.full((len(anchors), n), value, np.int64)
        near = _first(_found(rows, _clusters(anchors, every(NONE, 1), every(-NONE, 1), True), positives), positives).toPandas()
        if not len(near):
            continue
        at = pd.Index(anchors["id"]).get_indexer(near["anchor_id"])
        low, high = every(1, positives), every(0, positives)  # accepts nothing where there are fewer positives
        low[at, near["rank"] - 1] = -(-lowest * near["score"] // 100)
        high[at, near["rank"] - 1] = highest * near["score"] // 100
        far = _first(_found(rows, _clusters(anchors, low, high, False), negatives), negatives)
        own = pd.DataFrame({"anchor_id": near["anchor_id"], "want": near["rank"].astype("int64") - 1, "positive_id": near["id"], "positive_score": near["score"]})
        own = spark.createDataFrame(own, "anchor_id long, want long, positive_id long, positive_score long")
        named = far.join(F.broadcast(own), ["anchor_id", "want"])  # at most ``positives`` rows per anchor of the round
        named.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return spark.read.schema(RESULT_TYPES).parquet(out)
