"""Approximate nearest neighbours over balanced posting lists.

The vector space is cut into lists of similar size, each with a centroid. Only centroids are
held in memory, with a graph that links near ones; a vector finds its lists by walking that
graph. Vectors near a border are posted to several lists. A query reads every list whose centroid
is within some ratio of the nearest one's distance. Which ratio it takes depends on the table, so
that is measured: for a sample of queries the true neighbours are found by comparing all vectors,
and the ratio is the least that finds the wanted share of those. Posting lists live in a Spark shuffle and are
searched block by block, so no list has to fit into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanframe.llm.text_rows import documents, save

# Vectors that the lists' centroids are fitted on; all vectors are indexed.
SAMPLE_ROWS = 50_000
LIST_ROWS = 400
MAX_LISTS = 16_384
# A vector is posted to lists within this ratio of the nearest centroid's distance, up to a number of lists.
POST_RATIO, POST_LISTS = 1.1, 3
# Share of the true neighbours that the lists read must hold, and the queries on which that is measured.
RECALL, TRIAL_QUERIES = 0.97, 200
GRAPH_LINKS, BEAM = 24, 20
# Lists that the graph is first asked for on behalf of a query.
FIRST_LISTS = 32
# Vectors that walk the graph together.
WALK_ROWS = 256
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def balanced_centroids(x: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` equally large parts: each part is halved along its direction of greatest spread."""
    parts = [(x, lists)]
    done = []
    while parts:
        part, n = parts.pop()
        if n <= 1 or len(part) < 2:
            done.append(part.mean(0))
            continue
        centred = part - part.mean(0)
        way = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(centred @ way, kind="stable")
        cut = len(part) * (n // 2) // n
        parts += [(part[order[:cut]], n // 2), (part[order[cut:]], n - n // 2)]
    return np.array(done)


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        n = min(GRAPH_LINKS, len(centroids))
        links = np.vstack([
            np.argpartition(_squared(centroids[a : a + 512], centroids), n - 1, 1)[:, :n] for a in range(0, len(centroids), 512)
        ])
        # A few far links keep the graph connected between distant groups.
        own = np.arange(len(centroids))[:, None]
        far = (own * 31 + np.arange(1, 5) * max(1, len(centroids) // 5)) % len(centroids)
        links = np.sort(np.hstack([links, far]), 1)
        # A link that occurs twice leads back to the centroid itself the second time, which is never new.
        links[:, 1:] = np.where(links[:, 1:] == links[:, :-1], own, links[:, 1:])
        return cls(centroids, links)

    def nearest(self, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of about the ``n`` nearest centroids of each row, nearest first, by best-first search.

        Each row keeps the nearest centroids found so far, in order, and follows the links of the first one not
        yet opened. A centroid is measured once per row. That takes a flag per row and centroid, so pass rows in slices.
        """
        width = min(max(BEAM, n + n // 4), len(self.centroids))
        start = np.linspace(0, len(self.centroids) - 1, width).astype(np.int64)
        apart = _squared(x, self.centroids[start])
        order = np.argsort(apart, 1, kind="stable")
        found, apart = start[order], np.take_along_axis(apart, order, 1)
        opened = ~np.isfinite(apart)
        met = np.zeros((len(x), len(self.centroids)), bool)
        met[:, start] = True
        rows = np.arange(len(x))
        while len(rows := rows[~opened[rows].all(1)]):
            first = opened[rows].argmin(1)
            opened[rows, first] = True
            links = self.links[found[rows, first]]
            row, col = np.nonzero(~met[rows[:, None], links])
            new = links[row, col]
            met[rows[row], new] = True
            gap = np.full(links.shape, np.inf)
            gap[row, col] = ((self.centroids[new] - x[rows[row]]) ** 2).sum(1)
            nearer = (gap <= apart[rows, -1:]).any(1)
            at = rows[nearer]
            ids, gaps = np.hstack([found[at], links[nearer]]), np.hstack([apart[at], gap[nearer]])
            seen = np.hstack([opened[at], np.isinf(gap[nearer])])
            keep = np.lexsort((ids, gaps))[:, :width]
            found[at], apart[at], opened[at] = (np.take_along_axis(v, keep, 1) for v in (ids, gaps, seen))
        return found[:, :n], np.sqrt(apart[:, :n])


def _usable(vector: str, size: int) -> Column:
    """Whether a vector has the common size, only finite components, and is not zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _posted(df: DataFrame, graph) -> DataFrame:
    """Rows of (id, vec), once for every list within POST_RATIO of the nearest centroid's distance."""

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, WALK_ROWS):
                b = whole.slice(at, WALK_ROWS)
                x = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1)
                ids, apart = graph.value.nearest(x, POST_LISTS)
                row, col = np.nonzero(apart <= POST_RATIO * apart[:, :1])
                yield pa.RecordBatch.from_arrays([pa.array(ids[row, col]), *(c.take(pa.array(row)) for c in b.columns)], names=["list", "id", "vec"])

    return df.mapInArrow(run, "list long, id long, vec array<double>")


def _asked(df: DataFrame, graph, ratio: float) -> DataFrame:
    """Rows of (id, vec), once for every list within ``ratio`` of the nearest centroid's distance.

    The graph is asked for more lists until the last one found lies beyond the ratio.
    """

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, WALK_ROWS):
                b, most = whole.slice(at, WALK_ROWS), FIRST_LISTS
                x, open_rows = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1), np.arange(b.num_rows)
                while len(open_rows):
                    ids, apart = graph.value.nearest(x[open_rows], most)
                    enough = (apart[:, -1] > ratio * apart[:, 0]) | (most >= len(graph.value.centroids))
                    row, col = np.nonzero((apart <= ratio * apart[:, :1]) & enough[:, None])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row, col]), *(c.take(pa.array(open_rows[row])) for c in b.columns)], names=["list", "id", "vec"])
                    open_rows, most = open_rows[~enough], 2 * most

    return df.mapInArrow(run, "list long, id long, vec array<double>")


def ratio_to_read(posted: DataFrame, queries: pd.DataFrame, graph, k: int) -> float:
    """Up to which distance, as a multiple of the nearest centroid's, a query must read lists to find RECALL of the ``k`` true neighbours.

    Measured on ``queries``.
    """
    if len(graph.value.centroids) == 1 or not len(queries):
        return float("inf")
    shared = posted.sparkSession.sparkContext.broadcast((queries["id"].to_numpy(), np.stack(queries["vec"])))

    def run(batches):
        asked, q = shared.value
        reach = np.sqrt(_squared(q, graph.value.centroids))  # of each list from each query
        reach /= np.maximum(reach.min(1, keepdims=True), 1e-300)
        best = None
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                b = whole.slice(at, 4096)
                own, ids = b.column(0).to_numpy(), b.column(1).to_numpy()
                apart = _squared(q, b.column(2).flatten().to_numpy().reshape(b.num_rows, -1))
                apart[asked[:, None] == ids] = np.inf
                new = [apart, np.tile(ids, (len(q), 1)), reach[:, own]]
                best = new if best is None else [np.hstack(pair) for pair in zip(best, new)]
                # A vector stands in up to POST_LISTS lists, so that many rows may be one neighbour.
                most = min(k * POST_LISTS, best[0].shape[1])
                keep = np.argpartition(best[0], most - 1, 1)[:, :most]
                best = [np.take_along_axis(v, keep, 1) for v in best]
        if best is not None:
            row, col = np.nonzero(np.isfinite(best[0]))
            yield pa.RecordBatch.from_arrays([pa.array(asked[row]), *(pa.array(v[row, col]) for v in (best[1], best[0], best[2]))], names=["query", "id", "apart", "reach"])

    near = posted.mapInArrow(run, "query long, id long, apart double, reach double")
    near = near.groupBy("query", "id").agg(F.min("apart").alias("apart"), F.min("reach").alias("reach"))
    nth = F.row_number().over(Window.partitionBy("query").orderBy("apart", "id"))
    reaches = near.withColumn("nth", nth).where(F.col("nth") <= k).select("reach").toPandas()["reach"].to_numpy()  # at most k a query
    return float(np.quantile(reaches, RECALL, method="higher")) * (1 + 1e-9) if len(reaches) else float("inf")


def _search(k: int):
    def run(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(asked):
            x, ids = np.stack(own["vec"]), own["id"].to_numpy()
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                q = np.stack(part["vec"])
                rough = _squared(q, x)
                rough[part["id"].to_numpy()[:, None] == ids] = np.inf
                last = np.partition(rough, min(k, len(x)) - 1, 1)[:, min(k, len(x)) - 1]
                for i, qid in enumerate(part["id"]):
                    # The quick distances round a little differently, so near ties at the cut are judged exactly.
                    near = np.flatnonzero((rough[i] <= last[i] * (1 + 1e-9) + 1e-9) & np.isfinite(rough[i]))
                    exact = np.sqrt(((x[near] - q[i]) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))[:k]
                    out += zip([qid] * len(best), ids[near][best], exact[best])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every row where ``is_query`` holds.

    Nearness is Euclidean distance in double precision; ties go to the smaller id. Rows with
    the query's own id are left out. Rows take no part without an id, or if their vector is
    null, zero, of another size than most, or has null or non-finite components. Copies of a
    row count once. Small tables are searched whole. Too few or no rows give fewer or no results.
    """
    spark = df.sparkSession
    rows = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("vec"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = df.groupBy(F.size(df[vector_col]).alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n = sizes
    # Looking through a whole vector costs most, so rows that a step doesn't need are left out before that.
    usable = F.col("id").isNotNull() & _usable("vec", size)
    share = min(1.0, SAMPLE_ROWS / n)
    sampled = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))
    sample = rows.where(sampled).where(usable).select("id", "vec").toPandas().sort_values("id", kind="stable")
    lists = min(MAX_LISTS, max(1, n // LIST_ROWS), max(1, len(sample) // 8))
    points = np.stack(sample["vec"]) if len(sample) else np.zeros((1, size))
    graph = spark.sparkContext.broadcast(CentroidGraph.of(balanced_centroids(points, lists)))
    posted = save(_posted(rows.where(usable).select("id", "vec"), graph), "neighbours")
    queries = rows.where("asks").where(usable).select("id", "vec")
    trial = queries.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(TRIAL_QUERIES).toPandas().drop_duplicates("id")
    asked = save(_asked(queries, graph, ratio_to_read(posted, trial, graph, k)), "neighbours")
    # Crowded lists are split into blocks of vectors and of queries; every pair of blocks is one task's group.
    blocks = (
        posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vs"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("qs")), "list")
    )
    blocks = F.broadcast(blocks)  # one row per list, at most MAX_LISTS
    salt = lambda most: F.pmod(F.xxhash64("id"), F.col(most))
    every = lambda most: F.explode(F.sequence(F.lit(0), F.col(most) - 1))
    left = posted.join(blocks, "list").select("list", "id", "vec", salt("vs").alias("v"), every("qs").alias("q"))
    right = asked.join(blocks, "list").select("list", "id", "vec", every("vs").alias("v"), salt("qs").alias("q"))
    keys = ["list", "v", "q"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return nearest_neighbours(documents(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
