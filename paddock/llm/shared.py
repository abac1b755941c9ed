"""Steps that several corpus operators share: reading the corpus tables,
cutting lineage through the shared folder, Arrow batch mapping and connected
components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.session import ship_package, work_dir


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def land(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back. Later steps
    then neither recompute it nor depend on any executor's disk."""
    spark = df.sparkSession
    path = work_dir(spark, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df``, written once, with a number ``row_key`` for every row. Unlike
    an id from the data, it is never null or repeated."""
    return land(df.withColumn("row_key", F.monotonically_increasing_id()))


def with_place(df: DataFrame) -> DataFrame:
    """``df`` with the file and line that each row is stored at, as columns
    ``file_`` and ``row_``. They tell rows apart without another copy of the
    table. One is written only if ``df`` is not read straight from files."""
    stored = {"file_": F.col("_metadata.file_path"), "row_": F.col("_metadata.row_index")}
    try:
        return df.withColumns(stored)
    except AnalysisException:
        return land(df).withColumns(stored)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str | StructType) -> DataFrame:
    """Apply ``step`` to every Arrow batch of ``df``; batches without rows
    are skipped."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield step(batch)

    return df.mapInArrow(run, schema)


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, component).

    ``links`` holds undirected links (a, b) between integer nodes. Rounds of
    two steps turn every component into a star around its smallest node:
    first each node's larger neighbours move to its smallest neighbour, then
    each node's smaller ones do. Only minima are aggregated, so a node with
    very many links is never gathered into one task. Each round is written to
    the shared folder; the driver sees one row of totals per round.
    """
    edges = land(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a <> b").distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a")
        edges = land(moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .union(moved.select("a", "low")).filter("a <> b").distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
