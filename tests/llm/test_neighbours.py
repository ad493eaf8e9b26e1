import numpy as np

from cellarml.llm import neighbours
from cellarml.llm.common import read
from cellarml.llm.neighbours import embedding_neighbours, nearest_neighbours


def exact(ids, vectors, query, nearest=10):
    distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:nearest]
    return ids[order].tolist(), distance[order]


def test_recall_against_all_pairs(spark, sf):
    rows = read(spark, sf, "embeddings").where("embedding is not null").toPandas().drop_duplicates("vec_id")
    rows = rows[[np.isfinite(np.array(v, float)).all() and np.any(v) for v in rows.embedding]]
    ids, vectors = rows.vec_id.to_numpy(), np.array(rows.embedding.tolist(), float)
    found = embedding_neighbours(spark, sf).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    assert set(found.query_id) == {i for i in ids if i % 100 == 0}
    for query, part in found.groupby("query_id"):
        want, distance = exact(ids, vectors, query)
        assert part["rank"].tolist() == list(range(1, len(want) + 1))
        assert np.allclose(part.score, [np.linalg.norm(vectors[ids == v][0] - vectors[ids == query][0]) for v in part.vec_id], rtol=1e-12)
        hits, total = hits + len(set(part.vec_id) & set(want)), total + len(want)
    assert hits / total >= 0.9


def test_odd_vectors_ties_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0, 0.0]), (None, [2.0, 2.0]), (10, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as id", "'x' as list", "'x' as v")
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(table, table.where("vec_id in (0, 3, 4)")).collect()]
    assert sorted(found) == [(0, 1, 9, 0.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]
    assert nearest_neighbours(table.where("false"), table).count() == nearest_neighbours(table, table.where("false")).count() == 0


def test_many_equal_vectors_and_equal_queries(spark):
    table = spark.range(3000).selectExpr("id as vec_id", "if(id % 3 = 0, array(1D, 2D), array(id * 1D + 9, id % 7 + 1D)) as embedding")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    hot = found[(found.query_id % 300 == 0)].sort_values(["query_id", "rank"]).groupby("query_id").vec_id.apply(list)
    for query, near in hot.items():
        assert near == [i for i in range(0, 36, 3) if i != query][:10]


def test_vectors_of_every_size_are_searched_among_their_own(spark, monkeypatch):
    table = spark.range(600).selectExpr("id as vec_id", "transform(sequence(1, if(id % 10 = 0, 3, if(id = 7 or id = 8, 5, 2))), "
                                        "i -> double(pmod(hash(id, i), 1000) + 1)) as embedding").cache()
    vectors = {r.vec_id: np.array(r.embedding) for r in table.collect()}
    for sampled in (20_000, 3):  # the second sample lacks some sizes
        monkeypatch.setattr(neighbours.fit_graphs, "__defaults__", (sampled, 400))
        found = nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id = 7"), search_ratio=1e9).collect()
        for query in (0, 7, 100, 500):
            own = sorted((float(np.linalg.norm(v - vectors[query])), i) for i, v in vectors.items()
                         if i != query and len(v) == len(vectors[query]))[:10]
            assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [i for _, i in own]
