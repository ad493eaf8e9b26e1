"""Nearest neighbours from balanced posting lists.

Centroids come from a bounded sample by halving clusters until all are small, so lists are about equally long.
A vector near a boundary goes to several lists.  Queries find lists through a small in-memory neighbour graph of
centroids and search those whose centroid is not much farther than the closest one.  Distances to the vectors in
the lists are exact.  Vectors are searched among those of their own size, each size with its own centroids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.llm.common import read, settled

SAMPLE_ROWS = 20_000
LIST_ROWS = 400
LEAST_SAMPLED = 8
REPLICA_RATIO = 1.08
SEARCH_RATIO = 1.35
CELL_ROWS = 4_000


def halved(rows: np.ndarray, limit: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Clusters of at most ``limit`` rows, by repeated halving along the axis between two far rows."""
    todo, done = [rows], []
    while todo:
        part = todo.pop()
        if len(part) <= limit:
            done.append(part)
            continue
        a = part[rng.integers(len(part))]
        b = part[np.argmax(((part - a) ** 2).sum(axis=1))]
        for _ in range(4):  # two-means, with the cut at the median so that both halves are equal
            order = np.argsort(part @ (b - a), kind="stable")
            low, high = part[order[:len(part) // 2]], part[order[len(part) // 2:]]
            a, b = low.mean(axis=0), high.mean(axis=0)
        todo += [low, high]
    return done


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones; ``entries`` are where searches begin."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24, entries: int = 16) -> CentroidGraph:
        squares = (centroids ** 2).sum(axis=1)
        links = [np.argsort(squares - 2 * (c @ centroids.T), kind="stable")[:degree + 1] for c in centroids]
        return cls(centroids, np.array(links), np.linspace(0, len(centroids) - 1, min(entries, len(centroids))).astype(int))

    def nearest(self, vector: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """(lists, distances) of about the ``breadth`` closest centroids, closest first."""
        seen = np.zeros(len(self.centroids), bool)
        found, distance, open_ = np.zeros(0, int), np.zeros(0), np.zeros(0, bool)
        new = self.entries
        while len(new):
            seen[new] = True
            found = np.concatenate([found, new])
            distance = np.concatenate([distance, np.sqrt(((self.centroids[new] - vector) ** 2).sum(axis=1))])
            open_ = np.concatenate([open_, np.ones(len(new), bool)])
            best = np.argsort(distance, kind="stable")[:breadth]
            found, distance, open_ = found[best], distance[best], open_[best]
            new = found[:0]
            while not len(new) and open_.any():
                step = np.flatnonzero(open_)[:4]
                open_[step] = False
                new = np.unique(self.links[found[step]])
                new = new[~seen[new]]
        return found, distance


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v): distinct rows whose vector has a length above 0 and only finite components."""
    v = F.col(vector).cast("array<double>")
    return (vectors.select(F.col(key).cast("long").alias("id"), v.alias("v")).where("id is not null and size(v) > 0")
            .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
            .where(F.exists("v", lambda x: x != 0)))


def fit_graphs(rows: DataFrame, sample_rows: int = SAMPLE_ROWS, list_rows: int = LIST_ROWS) -> dict[int, tuple[int, CentroidGraph]]:
    """For each vector size met in a sample, the number of its first list and its centroids.

    The sample has up to ``sample_rows`` vectors, in the order of a hash; lists get about ``list_rows``."""
    total = rows.count()
    sample = rows.select("v", F.xxhash64("v", "id").alias("h")).orderBy("h", "v").limit(sample_rows).select("v").toArrow()
    by_size = defaultdict(list)
    for vector in sample["v"].to_pylist():
        by_size[len(vector)].append(vector)
    limit, graphs, first = max(LEAST_SAMPLED, list_rows * sample.num_rows // max(total, 1)), {}, 0
    for size, points in sorted(by_size.items()):
        parts = halved(np.array(points, float), limit, np.random.default_rng(0))
        graphs[size] = first, CentroidGraph.build(np.array([part.mean(axis=0) for part in parts]))
        first += len(parts)
    return graphs


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _to_lists(graphs: dict[int, tuple[int, CentroidGraph]], ratio: float, breadth: int):
    """Deals vectors to lists; those of a size that the sample lacks share one list, numbered minus their size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists = [], []
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            sizes = pc.list_value_length(batch.column(1)).to_numpy()
            for i, (size, end) in enumerate(zip(sizes.tolist(), np.cumsum(sizes).tolist())):
                if size not in graphs:
                    rows.append(i)
                    lists.append(-size)
                    continue
                first, graph = graphs[size]
                found, distance = graph.nearest(flat[end - size:end], breadth)
                near = first + found[distance <= ratio * distance[0]]
                rows += [i] * len(near)
                lists += near.tolist()
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([pa.array(lists, pa.int64()), *taken.columns], ["list", "id", "v"])

    return run


def _search(nearest: int):
    def run(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, out = held["id"].to_numpy(), []
        vectors = _matrix(held["v"].combine_chunks()) if len(ids) else None
        for query, vector in zip(asked["id"].to_pylist(), _matrix(asked["v"].combine_chunks())) if len(ids) else ():
            distance = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
            other = np.flatnonzero(ids != query)
            best = other[np.lexsort((ids[other], distance[other]))[:nearest]]
            out += zip([query] * len(best), ids[best].tolist(), distance[best].tolist())
        query, found, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 10, key: str = "vec_id",
                       vector: str = "embedding", search_ratio: float = SEARCH_RATIO, breadth: int = 96) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``nearest`` rows found among ``vectors``.

    The score is the Euclidean distance in double precision; ties go to the smaller key, and a row is no
    neighbour of its own key.  Vectors that are null, zero, or hold null or non-finite parts take no part.  Vectors of
    different sizes have no distance and are no neighbours.  Of equal vectors only the ``nearest`` + 1 smallest keys can be results, so
    only these are held.  Long lists are split into cells.  Empty tables give an empty result."""
    rows, asked = usable(vectors, key, vector), usable(queries, key, vector)
    same = Window.partitionBy("v").orderBy("id")
    rows = settled(rows.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= nearest + 1).drop("copy"),
                   "vectors")
    if rows.isEmpty():
        return rows.selectExpr("id query_id", "1 rank", "id vec_id", "0D score")
    graphs = fit_graphs(rows)
    held = settled(rows.mapInArrow(_to_lists(graphs, REPLICA_RATIO, 8), "list long, id long, v array<double>"), "postings")
    cells = F.broadcast(held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("cells")))  # a row per centroid or rare size
    held = held.join(cells, "list").withColumn("cell", F.pmod(F.xxhash64("id"), "cells")).drop("cells")
    asked = (asked.distinct().mapInArrow(_to_lists(graphs, search_ratio, breadth), "list long, id long, v array<double>")
             .join(cells, "list").withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))).drop("cells"))
    found = (asked.groupBy("list", "cell").cogroup(held.groupBy("list", "cell"))
             .applyInArrow(_search(nearest), "query_id long, vec_id long, score double").distinct())
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose key is divisible by 100."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
