"""Near-duplicate vectors against comparing all pairs."""

import numpy as np

from paddock.llm import vectors as v


def brute_force(rows, least=0.9):
    usable = {}
    for i, x in rows:
        if x and None not in x and np.isfinite(x).all() and np.any(x):
            usable[i] = np.array(x) / np.linalg.norm(x)
    links = {i: [j for j in usable if j != i and i in usable and len(usable[i]) == len(usable[j])
                 and usable[i] @ usable[j] >= least] for i, _ in rows}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def run(spark, rows):
    frame = spark.createDataFrame([(i, x, "a") for i, x in rows],
                                  "vec_id long, embedding array<double>, key string")
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in v.near_vectors(frame).collect()}


def test_all_links_of_clear_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = []
    for size in [1, 1, 2, 3, 5, 60, 1, 1]:
        centre = rng.standard_normal(24)
        rows += [centre + 0.08 * rng.standard_normal(24) for _ in range(size)]
    rows += [rows[5]] * 4 + [rows[9] * 1e140, rng.standard_normal(7)]
    ids = rng.permutation(len(rows)).tolist()
    table = [(i, x.tolist()) for i, x in zip(ids, rows)]
    table += [(500, None), (501, []), (502, [0.0] * 24), (503, [1.0, None] * 12),
              (504, [float("nan")] * 24), (505, [float("inf")] + [1.0] * 23)]
    want = brute_force(table)
    assert run(spark, table) == want
    monkeypatch.setattr(v, "TILE", 10)  # the large group is now compared in many tiles
    assert run(spark, table) == want


def test_recall_at_the_threshold():
    rng = np.random.default_rng(5)
    left = v._unit(rng.standard_normal((3000, 64)))
    side = rng.standard_normal((3000, 64))
    side = v._unit(side - (side * left).sum(axis=1, keepdims=True) * left)
    right = 0.9 * left + np.sqrt(1 - 0.81) * side
    lines = v.line_count(50_000)
    a, b = v.window_codes(left, lines), v.window_codes(right, lines)
    shared = (a[:, :, None] == b[:, None, :]).sum(axis=(1, 2))
    assert (shared >= 2).mean() > 0.98


def test_no_vectors(spark):
    assert run(spark, []) == {}
