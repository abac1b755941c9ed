"""Best-fit packing of documents into fixed-size training sequences.

Documents go, longest first, into the open bin with the least room that still
takes them. A bin refuses a document if it already holds a copy of it (same
duplicate cluster) or enough documents of its source; the search then goes on
to the next larger room until a bin accepts. Each bin carries both facts as
bitmaps, so a refusal costs one bit test.

Documents are dealt to groups of bounded size by a hash of their id. A source
or cluster with a third of all rows is so spread over all groups, which are
packed independently.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import land, read_corpus, with_place
from paddock.session import ship_package

CAPACITY = 16_384
PER_SOURCE = 3
GROUP_ROWS = 20_000
_OUT = ("doc_id long, piece int, start long, length long, bin_id long, position long, "
        "room_left long")


class Packer:
    """Open bins of one group, ordered by the room they have left."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.used: list[int] = []
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []  # per bin: sources seen at least 1, 2, .. times
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if some bin has room r

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece of ``size`` into the tightest bin that accepts it, or a
        new one, and return (bin, position in it). ``source`` and ``cluster``
        are single-bit masks, 0 where nothing can conflict."""
        rest = self.rooms >> size
        room = size
        while rest:
            step = (rest & -rest).bit_length()
            room += step - 1
            for at, b in enumerate(self.by_room[room]):
                if not (self.clusters[b] & cluster or self.sources[b][-1] & source):
                    self.by_room[room].pop(at)
                    if not self.by_room[room]:
                        self.rooms ^= 1 << room
                    return self._add(b, size, source, cluster)
            rest >>= step
            room += 1
        self.used.append(0)
        self.clusters.append(0)
        self.sources.append([0] * self.per_source)
        return self._add(len(self.used) - 1, size, source, cluster)

    def _add(self, b: int, size: int, source: int, cluster: int) -> tuple[int, int]:
        position = self.used[b]
        self.used[b] += size
        self.clusters[b] |= cluster
        seen = self.sources[b]
        for times in range(self.per_source):
            if not seen[times] & source:
                seen[times] |= source
                break
        room = self.capacity - self.used[b]
        self.by_room[room].append(b)
        self.rooms |= 1 << room
        return b, position


def pack_group(rows: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Pack one group. Full-size pieces of long documents fill bins of their
    own; the rest of each document and its end mark are placed best-fit."""
    rows = rows.assign(rest=rows["length"] % capacity + 1)
    rows = rows.sort_values(["rest", "order"], ascending=[False, True])
    source = pd.factorize(rows["source"], use_na_sentinel=False)[0]
    # A cluster with one row in the group cannot conflict and needs no bit.
    repeated = rows["cluster"].duplicated(keep=False) & rows["cluster"].notna()
    cluster = pd.factorize(rows["cluster"].where(repeated))[0]
    packer, out = Packer(capacity, per_source), []
    for doc, length, size, s, c in zip(rows["doc_id"], rows["length"], rows["rest"], source,
                                       cluster):
        full = length // capacity
        for piece in range(full):
            b, position = packer.place(capacity, 0, 0)
            out.append((doc, piece, piece * capacity, capacity, b, position))
        b, position = packer.place(size, 1 << int(s), 1 << int(c) if c >= 0 else 0)
        out.append((doc, full, full * capacity, size - 1, b, position))
    packed = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "bin_id", "position"])
    packed["room_left"] = capacity - pd.Series(packer.used, dtype="int64").loc[packed["bin_id"]].values
    return packed


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE,
         group_rows: int = GROUP_ROWS, key: str = "doc_id") -> DataFrame:
    """Assign every piece of every document to a bin.

    ``docs`` has doc_id, length, source and cluster (null: no known copies).
    A null source is a source like any other. Lengths are in the unit of
    ``capacity``; each document also takes one unit for its end mark, so an
    empty one still has a place. Returns one row per piece: doc_id, piece,
    start and length within the document, bin_id, position within the bin and
    the bin's room_left. Where doc_id can be null or repeated, ``key`` names a
    column that tells the rows apart; it is returned in place of doc_id.
    """
    ship_package(docs.sparkSession)
    groups = docs.count() // group_rows + 1

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(rows, capacity, per_source)
        packed["bin_id"] += int(key[0]) << 32
        return packed

    return (docs.select(F.col(key).alias("doc_id"), "source", "cluster",
                        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
                        F.coalesce("doc_id", "cluster", F.lit(0)).alias("order"))
            .withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
            .groupBy("_group").applyInPandas(run, _OUT))


def text_lengths(docs: DataFrame) -> DataFrame:
    """Documents as ``pack`` takes them: lengths in characters, and equal
    texts as one cluster."""
    return docs.withColumns({"length": F.length("text"), "cluster": F.xxhash64("text")}).drop("text")


def packed_texts(docs: DataFrame, packed: DataFrame, capacity: int = CAPACITY,
                 end_mark: str = "\x1e", key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per bin: bin_id, doc_ids in order, and the joined text, in
    which ``end_mark`` follows every finished document. ``key`` names the
    columns that tell the rows of both tables apart."""
    # Each text is cut once, from start to end, however many pieces it has.
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{capacity}}}"), F.lit(0))
    cut = docs.select(*key, F.posexplode(pieces).alias("piece", "part"))
    part = F.concat(F.coalesce("part", F.lit("")),
                    F.when(F.col("length") < capacity, end_mark).otherwise(""))
    return (packed.join(cut, [*key, "piece"], "left")
            .groupBy("bin_id").agg(F.array_sort(F.collect_list(
                F.struct("position", "doc_id", part.alias("part")))).alias("p"))
            .select("bin_id", F.col("p.doc_id").alias("doc_ids"),
                    F.concat_ws("", "p.part").alias("text")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Whole ``docs`` as sequences of ``CAPACITY`` characters: bin_id, doc_ids
    and text. Null or repeated ids are kept; null texts are empty."""
    rows = with_place(docs.select("doc_id", "source", "text"))
    place = ("file_", "row_")
    lengths = land(text_lengths(rows).withColumn("number", F.monotonically_increasing_id()))
    packed = pack(lengths, key="number").withColumnRenamed("doc_id", "number")
    named = land(packed.join(lengths.select("number", "doc_id", *place), "number"))
    return packed_texts(rows.select(*place, "text"), named, key=place)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 16,384 characters."""
    return pack(text_lengths(read_corpus(spark, folder, "documents")))
