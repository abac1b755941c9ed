"""Approximate nearest neighbours by inner product, with learned partitions.

A bounded sample is linked to its nearest neighbours, and that graph is cut
into halves of equal size again and again, so that few links cross a cut. A
softmax classifier then learns in which parts the neighbours of a vector lie.
It places every vector of the table in its most probable part, and sends a
query to its most probable parts, where all vectors are compared exactly.

How many parts a query visits is calibrated: as few as find ``TARGET_RECALL``
of the neighbours of sample vectors that were left out of the fit. Vectors
with a clear structure need one or two parts, vectors close to noise need many.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.shared import land, map_batches, read_corpus
from paddock.session import ship_package

TARGET_RECALL = 0.96
LEAST_PARTS, MOST_PARTS = 32, 512
SAMPLE_ROWS = 8192  # at least; larger tables use up to 64 rows for each part
PART_ROWS = 1 << 16
HELD_OUT = 8  # one sample vector in so many only measures recall
GRAPH_DEGREE = 20
TILE_BYTES = 1 << 24


@dataclass
class Router:
    """Softmax weights of the parts, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        width = len(self.weights) - 1
        shaped = np.zeros((len(vectors), width))
        shaped[:, :vectors.shape[1]] = vectors[:, :width]
        return _with_bias(_directions(shaped)) @ self.weights


def _directions(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small values stay finite.
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _with_bias(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.full((len(vectors), 1), 0.1)])


def neighbour_graph(queries: np.ndarray, vectors: np.ndarray, degree: int,
                    same: bool) -> np.ndarray:
    """Positions of the ``degree`` vectors with the largest inner product for
    each query; with ``same``, the query at its own position is left out."""
    found = np.empty((len(queries), degree), np.int64)
    for at in range(0, len(queries), 512):
        scores = queries[at:at + 512] @ vectors.T
        if same:
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found[at:at + 512] = np.argpartition(-scores, degree - 1, axis=1)[:, :degree]
    return found


def halve(count: int, left: np.ndarray, right: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph of ``count`` nodes with links left-right into two equal
    halves that few links cross. Returns which nodes are in the second half."""
    degree = np.bincount(left, minlength=count) + np.bincount(right, minlength=count) + 1e-9

    def pull(x: np.ndarray) -> np.ndarray:
        return np.bincount(left, x[right], count) + np.bincount(right, x[left], count)

    # Averaging over neighbours leaves the smoothest way to lay the nodes on a line.
    place = rng.standard_normal(count)
    for _ in range(40):
        place -= (place * degree).sum() / degree.sum()
        place = (place + pull(place) / degree) / 2
        place /= np.abs(place).max() + 1e-300
    second = np.zeros(count, bool)
    second[np.argsort(place, kind="stable")[count // 2:]] = True
    # Swap pairs of nodes across the cut while that saves links.
    for _ in range(20):
        sign = np.where(second, 1.0, -1.0)
        gain = -sign * pull(sign)
        ones, twos = (side[np.argsort(-gain[side], kind="stable")]
                      for side in (np.flatnonzero(~second), np.flatnonzero(second)))
        pairs = min(len(ones), len(twos))
        better = int((gain[ones[:pairs]] + gain[twos[:pairs]] > 0).sum())
        if not better:
            break
        swapped = (better + 1) // 2
        second[ones[:swapped]], second[twos[:swapped]] = True, False
    return second


def balanced_parts(graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Part of every node, after log2(parts) rounds of halving."""
    left, right = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    part, position = np.zeros(len(graph), np.int64), np.empty(len(graph), np.int64)
    for _ in range(parts.bit_length() - 1):
        halves = part * 2
        inside = part[left] == part[right]
        for one in range(int(part.max()) + 1):
            nodes = np.flatnonzero(part == one)
            position[nodes] = np.arange(len(nodes))
            links = inside & (part[left] == one)
            second = halve(len(nodes), position[left[links]], position[right[links]], rng)
            halves[nodes[second]] += 1
        part = halves
    return part


def fit_router(sample: np.ndarray, parts: int, seed: int = 7) -> Router:
    """Partition the neighbour graph of ``sample`` and learn to route to it."""
    rng = np.random.default_rng(seed)
    held = np.arange(len(sample)) % HELD_OUT == 0
    base, tests = sample[~held], sample[held]
    parts = min(parts, 1 << max((len(base) // 64).bit_length() - 1, 0))
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(base, base, GRAPH_DEGREE, same=True)
    part = balanced_parts(graph, parts, rng)
    wanted = np.zeros((len(base), parts))
    np.add.at(wanted, (np.arange(len(base))[:, None], part[graph]), 1 / GRAPH_DEGREE)
    router = Router(_fit_softmax(_with_bias(_directions(base)), wanted, rng), 1)
    # A neighbour is found if the query visits the part where the classifier places it.
    found = router.logits(base).argmax(axis=1)[
        neighbour_graph(tests, base, GRAPH_DEGREE, same=False)]
    order = np.argsort(np.argsort(-router.logits(tests), axis=1), axis=1)
    visits = np.sort(np.take_along_axis(order, found, axis=1).ravel())
    router.visits = int(visits[int(np.ceil(TARGET_RECALL * len(visits))) - 1]) + 1
    return router


def _fit_softmax(inputs: np.ndarray, wanted: np.ndarray, rng: np.random.Generator,
                 epochs: int = 30, batch: int = 512) -> np.ndarray:
    weights = np.zeros((inputs.shape[1], wanted.shape[1]))
    mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for epoch in range(epochs):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            logits = inputs[rows] @ weights
            share = np.exp(logits - logits.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            slope = inputs[rows].T @ (share - wanted[rows]) / len(rows)
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope ** 2
            weights -= (0.3 * (1 - epoch / epochs) * (mean / (1 - 0.9 ** step))
                        / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8))
    return weights


def matrices(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a list column as (positions, matrix), one pair for
    each length. Null, empty and zero vectors and those with null or
    non-finite components are left out."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    starts, out = np.cumsum(lengths) - lengths, []
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        out.append((rows[good], matrix[good]))
    return out


def _sample(vectors: DataFrame, rows: int, total: int) -> np.ndarray:
    """About ``rows`` different usable vectors. They are chosen by a hash of
    their values, so a vector with very many copies counts once."""
    slices = 1 << 20
    share = min(slices, int(rows / max(total, 1) * slices) + 1)
    chosen = (vectors.filter(F.pmod(F.xxhash64("embedding"), F.lit(slices)) < share)
              .select("embedding").distinct().limit(2 * rows).toArrow())
    found = [m for chunk in chosen.column(0).chunks for _, m in matrices(chunk)]
    if not found:
        return np.zeros((0, 1))
    widths = [m.shape[1] for m in found for _ in range(len(m))]
    width = max(set(widths), key=widths.count) if widths else 1
    sample = np.concatenate([m for m in found if m.shape[1] == width])
    return sample[np.lexsort(sample.T)]


def _packed(vectors: DataFrame, router: Router, visits: int, sizes: np.ndarray | None,
            least: int) -> DataFrame:
    """(vec_id, vector, parts): usable vectors as bytes with their most
    probable parts. With ``sizes``, parts are added until they hold ``least``
    vectors."""
    narrow = vectors.schema["embedding"].dataType.elementType == T.FloatType()

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        positions, packed, parts = [np.zeros(0, np.int64)], [], []
        for rows, matrix in matrices(batch.column(1)):
            logits = router.logits(matrix)
            order = np.argsort(-logits, axis=1, kind="stable")
            count = np.full(len(rows), visits)
            if sizes is not None:
                held = np.cumsum(sizes[order], axis=1)
                count = np.clip((held < least).sum(axis=1) + 1, visits, order.shape[1])
            positions.append(rows)
            packed += [v.tobytes() for v in matrix.astype("<f4" if narrow else "<f8")]
            parts += [o[:c] for o, c in zip(order, count)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.concatenate(positions))).cast(pa.int64()),
             pa.array(packed, pa.binary()), pa.array(parts, pa.list_(pa.int32()))],
            ["vec_id", "vector", "parts"])

    return map_batches(vectors.select("vec_id", "embedding"), step,
                       "vec_id long, vector binary, parts array<int>")


def compare(queries: pa.Table, candidates: pa.Table, k: int, kind: str) -> pa.Table:
    """The ``k`` best candidates of each query in one tile, other than rows
    with its own id, as (query_id, vec_id, score). Only vectors of equal length
    are compared."""
    out = []
    sides = [(t.column("vec_id").to_numpy(), t.column("vector").to_pylist())
             for t in (queries, candidates)]
    for size in {len(v) for v in sides[0][1]} & {len(v) for v in sides[1][1]}:
        (asked, q), (ids, c) = (
            (i[[len(v) == size for v in vs]],
             np.frombuffer(b"".join(v for v in vs if len(v) == size), kind)
             .reshape(-1, size // np.dtype(kind).itemsize).astype(np.float64)) for i, vs in sides)
        reach = np.linalg.norm(c, axis=1).max()
        for at in range(0, len(q), 256):
            block, names = q[at:at + 256], asked[at:at + 256]
            scores = np.where(names[:, None] == ids, -np.inf, block @ c.T)
            worst = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            # Products of matrices round by position. Whatever may be among the k best is
            # summed again component by component, so that equal vectors tie exactly.
            slack = 1e-12 * reach * np.linalg.norm(block, axis=1)
            row, col = np.nonzero((scores >= (worst - slack)[:, None]) & (scores > -np.inf))
            exact = np.zeros(len(row))
            for x, y in zip(block.T, c.T):
                exact += x[row] * y[col]
            order = np.lexsort((ids[col], -exact, row))
            row, col, exact = row[order], col[order], exact[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append((names[row[best]], ids[col[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                     "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have vec_id and embedding; other columns are ignored. Returns
    (query_id, rank, vec_id, score), nearest first, ties to the smaller
    vec_id; all candidates if there are fewer than ``k``. A query never finds
    rows with its own vec_id. Rows without vec_id, and vectors that are null,
    empty or zero or hold null or non-finite components, take no part.
    Repeated rows count once; a query id with several vectors finds what is
    nearest to any of them. Vectors of different length don't find each other. Recall is about ``TARGET_RECALL``; scores are exact.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = (d.filter("vec_id is not null") for d in (vectors, queries))
    total = vectors.count()
    parts = min(max(1 << (total // PART_ROWS).bit_length(), LEAST_PARTS), MOST_PARTS)
    sample = _sample(vectors, max(SAMPLE_ROWS, 64 * parts), total)
    router = fit_router(sample, parts)
    # Of equal vectors, only the k + 1 with the smallest ids can be among the k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    index = land(_packed(vectors, router, 1, None, 0)
                 .withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1)
                 .dropDuplicates(["vector", "vec_id"])
                 .select("vec_id", "vector", F.col("parts")[0].alias("part")))
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for row in index.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    asked = land(_packed(queries, router, router.visits, sizes, k + 1).distinct())
    visits = np.zeros_like(sizes)
    for row in asked.select(F.explode("parts").alias("part")).groupBy("part").count().collect():
        visits[row["part"]] = row["count"]

    # Both sides of a part are cut into tiles, so its size does not matter.
    tile = max(TILE_BYTES // (8 * max(sample.shape[1], 1)), 64)
    index_tiles, query_tiles = (F.array(*[F.lit(int(-(-n // tile)) or 1) for n in side])
                                for side in (sizes, visits))

    def cut(side: DataFrame, own: Column, other: Column, names: list[str]) -> DataFrame:
        # Both sides need keys of one type, or equal keys are sent to different tasks.
        part = F.col("part")
        return (side.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.get(own, part)).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.get(other, part) - 1))))

    candidates = cut(index, index_tiles, query_tiles, ["block", "turn"])
    visitors = cut(asked.select("vec_id", "vector", F.explode("parts").alias("part")),
                   query_tiles, index_tiles, ["turn", "block"])
    narrow = vectors.schema["embedding"].dataType.elementType == T.FloatType()
    kind = "<f4" if narrow else "<f8"
    keys = ["part", "block", "turn"]
    found = visitors.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        lambda q, c: compare(q, c, k, kind), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
