"""Approximate nearest neighbours by inner product over balanced posting lists.

Centroids come from a bounded sample, split until no cluster is much larger than the
others.  They are searched through a graph of their nearest neighbours, held in memory by
each worker.  A vector near a boundary is written to the lists of all centroids about as
near as its nearest, and a query reads the lists whose centroids lie within a ratio of its
nearest one's distance.  Every vector is indexed; scores are exact.

Inner product becomes distance by one more component, which brings all vectors to the same
length.  Lists are cut into chunks of bounded size, and so are their queries, so a list that
holds a third of all vectors is searched by many tasks.

Defined cases: vectors that are null, zero, or hold null or non-finite components take no
part; ties go to the smaller id; a repeated row is one candidate; fewer candidates than ``k``
are all returned; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

SAMPLE = 20_000       # vectors that the centroids are fitted to, at most
LISTS = 256           # posting lists, at most
NEIGHBOURS = 24       # edges of a centroid in the graph
BEAM = 64             # centroids that a search keeps
CHUNK = 4096          # vectors or queries of a list in one group


@dataclass
class CentroidGraph:
    """Centroids with, for each, the positions of its nearest others, and common entry points."""
    centroids: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of about the ``BEAM`` nearest centroids, nearest first."""
        out = [self._search(vectors[at:at + 256]) for at in range(0, len(vectors), 256)]
        width = min(BEAM, len(self.centroids))
        if not out:
            return np.empty((0, width), int), np.empty((0, width))
        return tuple(np.concatenate(x) for x in zip(*out))

    def _distances(self, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(((self.centroids[at] - vectors[:, None, :]) ** 2).sum(axis=2), 0))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = min(BEAM, len(self.centroids))
        beam = np.tile(self.entries, (len(vectors), 1))
        near = self._distances(vectors, beam)
        spread = 0
        while True:
            order = np.argsort(near, axis=1)[:, :width]
            beam, near = np.take_along_axis(beam, order, 1), np.take_along_axis(near, order, 1)
            total = near.sum()
            if spread and total >= spread - 1e-9 * abs(spread) and beam.shape[1] == width:
                return beam, near
            spread = total if beam.shape[1] == width else 0
            front = beam[:, :8] if spread and len(self.centroids) > width else beam
            new = self.edges[front].reshape(len(vectors), -1)
            both = np.sort(np.concatenate([beam, new], axis=1), axis=1)
            distances = self._distances(vectors, both)
            distances[:, 1:][both[:, 1:] == both[:, :-1]] = np.inf
            beam, near = both, distances


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Means of clusters that were split in two until none exceeds its share of the sample."""
    rng = np.random.default_rng(seed)
    most = max(1.0, 1.5 * len(sample) / lists)
    todo, done = [sample], []
    while todo:
        part = todo.pop()
        if len(part) <= most or np.ptp(part, axis=0).max() < 1e-12:
            done.append(part.mean(axis=0))
            continue
        centres = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(12):
            side = (part @ (centres[1] - centres[0])) > (centres[1] @ centres[1] - centres[0] @ centres[0]) / 2
            if side.all() or not side.any():
                break
            centres = np.stack([part[~side].mean(axis=0), part[side].mean(axis=0)])
        if side.all() or not side.any() or min(side.sum(), (~side).sum()) < len(part) / 8:
            along = part @ rng.normal(size=part.shape[1]) if side.all() or not side.any() else part @ (centres[1] - centres[0])
            order = np.argsort(along, kind="stable")
            side = np.zeros(len(part), dtype=bool)
            side[order[len(part) // 2:]] = True
        todo += [part[~side], part[side]]
    return np.unique(np.stack(done), axis=0)


def centroid_graph(sample: np.ndarray, lists: int) -> CentroidGraph:
    centroids = balanced_centroids(sample, lists)
    edges = []
    for at in range(0, len(centroids), 256):
        part = centroids[at:at + 256]
        distance = (part ** 2).sum(axis=1)[:, None] - 2 * part @ centroids.T + (centroids ** 2).sum(axis=1)
        edges.append(np.argsort(distance, axis=1)[:, :min(NEIGHBOURS, len(centroids))])
    # Entry points all over the space keep far clusters reachable.
    entries = np.unique(np.linspace(0, len(centroids) - 1, min(64, len(centroids))).astype(int))
    return CentroidGraph(centroids, np.concatenate(edges), entries)


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.array(rows, dtype=np.float64).reshape(len(rows), -1)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", boundary: float = 1.07, reach: float = 1.35) -> DataFrame:
    """``query_id``, ``rank``, ``id``, ``score``: each query's ``k`` nearest other vectors found.

    ``queries`` tells which rows are queries.  A vector is written to the lists of centroids
    within ``boundary`` times its nearest one's distance; a query reads those within ``reach``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].cast("long").alias("id"),
                          vectors[vector_col].cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = rows.where(_usable(F.col("vector")) & F.col("id").isNotNull())
    longest, n = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))), F.count("*")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    sample = rows.select("vector", F.xxhash64("id").alias("draw")).orderBy("draw").limit(SAMPLE).collect()
    lengthen = lambda m: np.hstack([m / longest, np.sqrt(np.maximum(1 - ((m / longest) ** 2).sum(axis=1, keepdims=True), 0))])
    lists = int(min(LISTS, max(1, len(sample) // 50)))
    shared = spark.sparkContext.broadcast(centroid_graph(lengthen(np.array([r["vector"] for r in sample])), lists))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1))
            if not len(matrix):
                continue
            found = []
            for query in (False, True):
                own = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False).astype(bool)) if query \
                    else np.arange(len(matrix))
                points = lengthen(matrix[own])
                if query:
                    points[:, -1] = 0
                at, distance = shared.value.search(points)
                row, place = np.nonzero(distance <= distance[:, :1] * (reach if query else boundary) + 1e-12)
                found.append((own[row], at[row, place], np.full(len(row), query)))
            row, cluster, query = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(cluster, pa.int32()),
                 pa.array(query)], names=["id", "vector", "list", "asks"])

    path = scratch_path(spark, "postings")
    rows.select("id", "vector", F.coalesce("asks", F.lit(False)).alias("asks")) \
        .mapInArrow(assign, "id long, vector array<double>, list int, asks boolean").write.parquet(path)
    postings = spark.read.parquet(path)
    # One row for each list: at most twice LISTS.
    sizes = postings.groupBy("list").agg(
        F.ceil(F.count_if(~F.col("asks")) / CHUNK).cast("int").alias("chunks"),
        F.ceil(F.count_if("asks") / CHUNK).cast("int").alias("query_chunks")).where("chunks > 0 AND query_chunks > 0")
    dealt = postings.join(F.broadcast(sizes), "list")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id", "vector"), F.col(n)).cast("int")
    lists_side = dealt.where("NOT asks").withColumn("chunk", own("chunks")) \
        .select("list", "chunk", every("query_chunks").alias("query_chunk"), "id", "vector")
    query_side = dealt.where("asks").withColumn("query_chunk", own("query_chunks")) \
        .select(F.col("list").alias("asked_list"), every("chunks").alias("asked_chunk"),
                F.col("query_chunk").alias("asking"), F.col("id").alias("asker"), F.col("vector").alias("point"))

    def compare(listed: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if len(listed) and len(asking):
            ids, matrix = listed["id"].to_numpy(), _matrix(listed["vector"])
            order = np.argsort(ids, kind="stable")
            order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
            ids, matrix = ids[order], matrix[order]
            names, points = asking["asker"].to_numpy(), _matrix(asking["point"])
            for at in range(0, len(names), 512):
                for name, scores in zip(names[at:at + 512], points[at:at + 512] @ matrix.T):
                    scores = np.where(ids == name, -np.inf, scores)
                    if len(scores) > k:
                        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    else:
                        near = np.arange(len(scores))
                    best = near[np.argsort(-scores[near], kind="stable")][:k]
                    out += [(int(name), int(ids[i]), float(scores[i])) for i in best if ids[i] != name]
        return pa.table({"query_id": pa.array([x[0] for x in out], pa.int64()), "id": pa.array([x[1] for x in out], pa.int64()),
                         "score": pa.array([x[2] for x in out], pa.float64())})

    hits = lists_side.groupBy("list", "chunk", "query_chunk") \
        .cogroup(query_side.groupBy("asked_list", "asked_chunk", "asking")) \
        .applyInArrow(compare, "query_id long, id long, score double")
    best = hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors["vec_id"] % 20 == 0).withColumnRenamed("id", "vec_id")
