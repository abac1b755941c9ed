"""Nearest neighbours against comparing each query with every vector."""

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import nearest as n


def brute_force(rows, asked, k):
    """Nearest of ``rows`` by inner product, summed component by component."""
    usable = {i: [float(c) for c in x] for i, x in rows
              if i is not None and x and None not in x and np.isfinite(x).all() and np.any(x)}
    out = {}
    for q in asked:
        if q in usable:
            scores = []
            for i, x in usable.items():
                if i != q and len(x) == len(usable[q]):
                    total = 0.0
                    for a, b in zip(usable[q], x):
                        total += a * b
                    scores.append((-total, i))
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def run(spark, rows, asked, k, kind="double"):
    table = spark.createDataFrame([(i, x, "a") for i, x in rows],
                                  f"vec_id long, embedding array<{kind}>, score string")
    found = {}
    for r in n.nearest(table, table.filter(F.col("vec_id").isin(asked)), k).orderBy(
            "query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_small_table_with_odd_rows_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(100, 140)] + [rows[5], rows[5]]
    rows += [(200, None), (201, []), (202, [0.0] * 8), (203, [1.0, None] * 4),
             (204, [float("nan")] * 8), (205, [float("inf")] * 8), (None, rows[0][1]),
             (206, [1.0, 2.0]), (207, [3.0, 4.0]), (208, [1e3] * 8)]
    asked = [0, 3, 5, 17, 110, 139, 200, 204, 206]
    want = brute_force(rows, asked, 6)
    assert run(spark, rows, asked, 6) == want
    monkeypatch.setattr(n, "TILE_BYTES", 64)  # now the part is compared in many tiles
    assert run(spark, rows, asked, 6) == want


def test_fewer_candidates_than_asked_for(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 2.0])]
    assert run(spark, rows, [1], 20, "float") == {1: [(2, 0.5), (3, 0.0)]}
    assert run(spark, rows[:1], [1], 20) == {}
    assert run(spark, [], [], 20) == {}


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    points = centres[rng.integers(0, 40, 6000)] + 0.25 * rng.standard_normal((6000, 16))
    # Lengths differ, so the largest inner product is not the smallest angle.
    points *= rng.uniform(0.5, 2, (6000, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    asked = list(range(0, 6000, 100))
    want, found = brute_force(rows, asked, 20), run(spark, rows, asked, 20)
    hits = [len(set(want[q]) & set(found[q])) / 20 for q in asked]
    assert np.mean(hits) >= 0.9
    assert all(len(found[q]) == 20 for q in asked)


def test_equal_keys_meet_in_every_part(spark):
    rng = np.random.default_rng(6)
    rows = [(i, x.tolist()) for i, x in enumerate(rng.standard_normal((3000, 12)))]
    asked = list(range(0, 3000, 100))
    want, found = brute_force(rows, asked, 20), run(spark, rows, asked, 20)
    assert np.mean([len(set(want[q]) & set(found[q])) / 20 for q in asked]) >= 0.9


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 12))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    points = np.repeat(centres, 128, axis=0) + 0.05 * rng.standard_normal((1024, 12))
    graph = n.neighbour_graph(points, points, 10, same=True)
    part = n.balanced_parts(graph, 8, rng)
    assert np.bincount(part).tolist() == [128] * 8
    assert (part[graph] == part[:, None]).mean() > 0.8
    router = n.fit_router(points, 8)
    assert router.visits <= 3
