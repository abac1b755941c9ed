"""Near-duplicate embeddings by counting collisions of random projections.

Every vector is projected on many random lines. Where a line's projections
are sorted, a vector only looks around itself at the two ends: it enters the
windows of the few lines on which it lies furthest out. Close vectors stand
out on the same lines, others rarely do. Pairs that collide in at least two
windows are compared exactly.

The count is part of the key: a vector is listed under every pair of its
windows, so two vectors meet exactly when they share two of them, and no pair
is formed before that. Lists that are longer than a tile are cut into tiles, each
compared in a task of its own. Of the lists in which two vectors meet, only
the first one counts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.shared import connected_components, land, read_corpus
from paddock.session import ship_package

# With 12 windows, two vectors of cosine 0.9 share two of them in over 99 of 100 cases.
WINDOWS = 12
TILE = 2048
_FIRST, _SECOND = map(list, zip(*combinations(range(WINDOWS), 2)))


def line_count(vectors: int) -> int:
    """Lines to project on: enough that a vector shares two windows with only
    a handful of unrelated vectors, however many there are."""
    return 1 << int(np.ceil(np.log2(max(WINDOWS ** 2 * np.sqrt(max(vectors, 1)) / 8, 256))))


def window_codes(units: np.ndarray, lines: int, seed: int = 17) -> np.ndarray:
    """Sorted codes of the ``WINDOWS`` line ends at which each row lies
    furthest out."""
    directions = np.random.default_rng(seed).standard_normal((units.shape[1], lines),
                                                             dtype=np.float32)
    codes = np.empty((len(units), WINDOWS), np.int32)
    for at in range(0, len(units), 256):
        values = units[at:at + 256].astype(np.float32) @ directions
        top = np.argpartition(-np.abs(values), WINDOWS, axis=1)[:, :WINDOWS]
        codes[at:at + 256] = 2 * top + (np.take_along_axis(values, top, 1) > 0)
    return np.sort(codes, axis=1)


def _rows(column: pa.Array, kind: str) -> np.ndarray:
    """Binary column of equally long vectors as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def listings(vectors: DataFrame, lines: int) -> DataFrame:
    """(vec_id, copies, vector, codes, keys) of every row (vec_id, copies,
    vector): its window codes, and a key for each pair of them."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) for v in batch.column(2)], np.int64)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                codes = window_codes(_unit(_rows(part.column(2), "<f8")), lines).astype(np.int64)
                keys = (size // 8 << 44) + (codes[:, _FIRST] << 22) + codes[:, _SECOND]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.astype("<i4").tobytes() for c in codes]),
                     pa.array(list(keys), pa.list_(pa.int64()))],
                    ["vec_id", "copies", "vector", "codes", "keys"])

    return vectors.mapInArrow(run, "vec_id long, copies long, vector binary, codes binary, "
                                   "keys array<long>")


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small values stay finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def tile_links(key: int, cross: bool, block: np.ndarray, copies: np.ndarray, units: np.ndarray,
               codes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the vectors listed under one key, as (weighted number of
    links, smallest position reachable) per row. A pair counts only under the
    first key it shares. With ``cross`` only pairs from both blocks count."""
    low, high = key >> 22 & 0x3FFFFF, key & 0x3FFFFF
    # A pair shares an earlier key if it also shares a window before the second one of this key.
    earlier = np.where((codes < high) & (codes != low), codes, -1)
    named = np.unique(earlier[earlier >= 0])
    marks = np.zeros((len(codes), len(named) + 1), np.float32)
    marks[np.arange(len(codes))[:, None], np.where(earlier >= 0, np.searchsorted(named, earlier),
                                                   len(named))] = 1
    marks = marks[:, :-1]
    linked = (units @ units.T >= least) & (marks @ marks.T == 0)
    np.fill_diagonal(linked, False)
    if cross:
        linked &= block[:, None] != block[None, :]
    label = np.arange(len(units))
    while True:
        nearest = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        nearest = nearest[nearest]
        if (nearest == label).all():
            return linked @ copies, label
        label = nearest


def near_pairs(vectors: DataFrame, least: float) -> DataFrame:
    """Partial results (vec_id, links, other): numbers of links to add up per
    vector, and one linked vector for each row."""
    lists = land(listings(vectors, line_count(vectors.count())))
    keyed = lists.select("vec_id", F.explode("keys").alias("key"))
    met = land(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    tiles = F.ceil(F.col("n") / TILE)
    placed = (keyed.join(met, "key")
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), tiles))
              .withColumn("with", F.explode(F.sequence(F.lit(0), tiles - 1)))
              .select("vec_id", "key", "block", F.least("block", "with").alias("low"),
                      F.greatest("block", "with").alias("high")))
    tile = ["key", "low", "high"]
    rows = (placed.join(lists.drop("keys"), "vec_id").repartition(*tile)
            .sortWithinPartitions(*tile)
            .select(*tile, "block", "vec_id", "copies", "vector", "codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in _with_end(batches):
            table = [t for t in (waiting, batch) if t is not None]
            if not table:
                return
            whole = pa.Table.from_batches(table).combine_chunks().to_batches()[0]
            marks = np.stack([whole.column(i).to_numpy() for i in range(3)])
            starts = np.flatnonzero(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0)))
            # The last tile may go on in the next batch.
            ends = np.append(starts[1:], len(whole)) if batch is None else starts[1:]
            waiting = None if batch is None else whole.slice(int(starts[-1]))
            starts = starts[:len(ends)]
            close = _may_link(whole.column(6), starts, ends, least)
            found = [_compare(whole.slice(a, b - a), least)
                     for a, b in zip(starts[close].tolist(), ends[close].tolist())]
            found = [f for f in found if f is not None]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["vec_id", "links", "other"])

    return rows.mapInArrow(run, "vec_id long, links long, other long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _may_link(vectors: pa.Array, starts: np.ndarray, ends: np.ndarray, least: float) -> np.ndarray:
    """Which tiles can hold a link. Most tiles are chance meetings of two
    vectors; all of those are compared at once."""
    close = ends - starts > 2
    lengths = pc.binary_length(vectors).to_numpy()
    two = np.flatnonzero(ends - starts == 2)
    for length in np.unique(lengths[starts[two]]):
        some = two[lengths[starts[two]] == length]
        left = _unit(_rows(vectors.take(pa.array(starts[some])), "<f8"))
        right = _unit(_rows(vectors.take(pa.array(starts[some] + 1)), "<f8"))
        # The exact comparison follows; the margin is far above rounding errors.
        close[some] = np.einsum("ij,ij->i", left, right) >= least - 1e-9
    return close


def _compare(rows: pa.RecordBatch, least: float) -> tuple[np.ndarray, ...] | None:
    key, low, high = (rows.column(i)[0].as_py() for i in range(3))
    ids, copies = rows.column(4).to_numpy(), rows.column(5).to_numpy()
    links, label = tile_links(key, low != high, rows.column(3).to_numpy(), copies,
                              _unit(_rows(rows.column(6), "<f8")), _rows(rows.column(7), "<i4"),
                              least)
    has = links > 0
    return (ids[has], links[has], ids[label][has]) if has.any() else None


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    ``vectors`` has vec_id and embedding. Returns one row per vector: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links) and kept. Equal vectors are compared once. Vectors
    that are null, empty or zero or hold null or non-finite values link with
    nothing, and neither do vectors of different length.
    """
    values = F.col("embedding").cast(T.ArrayType(T.DoubleType()))
    usable = F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", values.alias("v")).withColumn("v", F.when(usable, F.col("v")))
    named = land(rows.select("vec_id", F.when(F.col("v").isNull(), F.col("vec_id")).alias("alone"),
                             "v"))
    groups = land(named.groupBy("alone", "v").agg(F.min("vec_id").alias("first"),
                                                  F.count("*").alias("copies")))
    packed = _pack(groups.filter("v is not null").select(F.col("first").alias("vec_id"), "copies",
                                                         "v"))
    found = land(near_pairs(packed, least))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    known = (groups.join(links, "first", "left")
             .join(parts.withColumnRenamed("node", "first"), "first", "left")
             .select("alone", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    same = named["alone"].eqNullSafe(known["alone"]) & named["v"].eqNullSafe(known["v"])
    return named.join(known, same).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _pack(vectors: DataFrame) -> DataFrame:
    """Arrays of numbers as bytes, which take less room in shuffles."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [v.values.to_numpy().astype("<f8").tobytes() for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())],
                                             ["vec_id", "copies", "vector"])

    return vectors.mapInArrow(run, "vec_id long, copies long, vector binary")


def near_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding at cosine 0.9 or more."""
    return near_vectors(read_corpus(spark, folder, "embeddings"), least=0.9)
