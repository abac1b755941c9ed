"""Groups of spelling variants: words one letter apart, led by the frequent one.

Two words are near if one inserted, deleted or replaced letter separates them.
Every word of the vocabulary generates its deletions and replacements and looks
them up in Bloom filters, one for each word length, that every task has in
memory. Only edits that a filter knows are sent to the vocabulary, where an
exact join drops the false positives.

An edit is never spelled out for the lookup. A word's code is the exclusive or
of one number for each letter and place, so the code of an edit follows from
the word's own in one step.

Filters are cut into segments, and a pass over the words uses no more of them
than ``FILTER_BYTES``. A larger vocabulary takes more passes, not more memory.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import land, map_batches
from paddock.session import ship_package

SHORTEST = 5
RAREST = 3
LETTERS = "A-Za-zÀ-ÿ"
FILTER_BYTES = 1 << 25
SEGMENT_WORDS = 1 << 17
BITS_A_WORD = 16
PROBES = 8
BLOCK_BITS = 512
EDITS_AT_ONCE = 1 << 20


def word_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word) of every run of at least ``shortest`` letters in the
    whole texts, with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_codes(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return _mix((places.astype(np.uint64) << np.uint64(21)) | letters.astype(np.uint64))


def letter_matrices(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as (positions in the list, matrix of letters)."""
    lengths = np.array([len(w) for w in words])
    out = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        joined = "".join(words[i] for i in rows).encode("utf-32-le", "surrogatepass")
        out.append((rows, np.frombuffer(joined, "<u4").reshape(len(rows), length)))
    return out


def word_codes(letters: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(letter_codes(np.arange(letters.shape[1]), letters), axis=1)


@dataclass
class Shard:
    """Segments ``first`` to ``end`` of the filter for one word length."""

    segments: int
    blocks: int
    first: int
    end: int
    bits: np.ndarray | None = None

    def has(self, codes: np.ndarray) -> np.ndarray:
        """Positions of the codes that may belong to a word."""
        segment = (codes >> np.uint64(32)) % np.uint64(self.segments)
        left = np.flatnonzero((segment >= self.first) & (segment < self.end))
        codes, segment = codes[left], segment[left]
        start = ((segment - np.uint64(self.first)) * np.uint64(self.blocks)
                 + codes % np.uint64(self.blocks)) * np.uint64(BLOCK_BITS // 64)
        places = _mix(codes)
        for probe in range(PROBES):
            word, bit = _bit(places, probe)
            found = self.bits[start + word] >> bit & np.uint64(1) == 1
            left, start, places = left[found], start[found], places[found]
        return left


def _bit(places: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
    at = places >> np.uint64(7 * probe)
    return at >> np.uint64(6) & np.uint64(7), at & np.uint64(63)


def fill_segment(codes: np.ndarray, blocks: int) -> np.ndarray:
    """Bits of one filter segment that holds the given word codes."""
    bits = np.zeros(blocks * BLOCK_BITS // 64, np.uint64)
    start, places = codes % np.uint64(blocks) * np.uint64(BLOCK_BITS // 64), _mix(codes)
    for probe in range(PROBES):
        word, bit = _bit(places, probe)
        np.bitwise_or.at(bits, start + word, np.uint64(1) << bit)
    return bits


def plan_passes(counts: dict[int, int]) -> list[dict[int, Shard]]:
    """Split the filters for ``counts`` words of each length into passes of at
    most ``FILTER_BYTES``."""
    passes, room = [{}], FILTER_BYTES
    for length, words in sorted(counts.items()):
        segments = -(-words // SEGMENT_WORDS)
        blocks = -(-words * BITS_A_WORD // (segments * BLOCK_BITS))
        size, first = blocks * BLOCK_BITS // 8, 0
        while first < segments:
            fit = min(segments - first, room // size)
            if fit:
                passes[-1][length] = Shard(segments, blocks, first, first + fit)
                first, room = first + fit, room - fit * size
            if first < segments:
                passes.append({})
                room = max(FILTER_BYTES, size)
    return passes


def known_edits(letters: np.ndarray, alphabet: np.ndarray,
                filters: dict[int, Shard]) -> tuple[np.ndarray, np.ndarray]:
    """Deletions and replacements that the filters know, as (row, code). A
    letter is only replaced by later ones: the other word finds the reverse."""
    rows, length = letters.shape
    places, found = np.arange(length), []
    own = letter_codes(places, letters)
    whole = np.bitwise_xor.reduce(own, axis=1)
    if length - 1 in filters:
        before = np.bitwise_xor.accumulate(own, axis=1) ^ own
        moved = letter_codes(np.maximum(places - 1, 0), letters)
        after = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1] ^ moved
        # Deleting any letter of a double one gives the same word.
        last = np.ones(letters.shape, bool)
        last[:, :-1] = letters[:, :-1] != letters[:, 1:]
        row, place = np.nonzero(last)
        codes = (before ^ after)[row, place]
        known = filters[length - 1].has(codes)
        found.append((row[known], codes[known]))
    if length in filters:
        width = max(EDITS_AT_ONCE // (rows * len(alphabet)), 1)
        for at in range(0, length, width):
            some = places[at:at + width]
            new = letter_codes(some[:, None], alphabet[None, :])
            codes = (whole[:, None] ^ own[:, some])[:, :, None] ^ new
            row, place, letter = np.nonzero(letters[:, some, None] < alphabet)
            codes = codes[row, place, letter]
            known = filters[length].has(codes)
            found.append((row[known], codes[known]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(side) for side in zip(*found))


def coded(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` (word, n) with each word's length and code."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = np.zeros(batch.num_rows, np.uint64)
        lengths = np.zeros(batch.num_rows, np.int32)
        for rows, letters in letter_matrices(batch.column(0).to_pylist()):
            codes[rows], lengths[rows] = word_codes(letters), letters.shape[1]
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(lengths), pa.array(codes.view(np.int64))],
            ["word", "n", "length", "code"])

    return map_batches(vocabulary.select("word", "n"), step,
                       "word string, n long, length int, code long")


def _filled(words: DataFrame, filters: dict[int, Shard]) -> dict[int, Shard]:
    """Fill the segments of one pass, each in a task of its own."""
    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        length, segment = (k.as_py() for k in key)
        codes = rows.column("code").to_numpy().view(np.uint64)
        bits = fill_segment(codes, filters[length].blocks)
        return pa.table({"length": pa.array([length], pa.int32()),
                         "segment": pa.array([segment], pa.int64()),
                         "bits": pa.array([bits.tobytes()], pa.binary())})

    plan = words.sparkSession.createDataFrame(
        [(length, s.segments, s.first, s.end) for length, s in filters.items()],
        "length int, segments long, first long, end long")
    segment = F.pmod(F.shiftrightunsigned("code", 32), F.col("segments"))
    parts = (words.select("length", "code").join(F.broadcast(plan), "length")
             .select("length", "code", segment.alias("segment"), "first", "end")
             .filter("segment >= first and segment < end").select("length", "segment", "code")
             .groupBy("length", "segment")
             .applyInArrow(fill, "length int, segment long, bits binary").collect())
    full = {length: Shard(s.segments, s.blocks, s.first, s.end,
                          np.zeros((s.end - s.first) * s.blocks * BLOCK_BITS // 64, np.uint64))
            for length, s in filters.items()}
    for part in parts:
        shard = full[part.length]
        bits = np.frombuffer(part.bits, np.uint64)
        at = (part.segment - shard.first) * len(bits)
        shard.bits[at:at + len(bits)] = bits
    return full


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, n, near, near_n) of different words one edit apart, in
    both directions. ``words`` is a stored vocabulary as ``coded`` returns it."""
    spark = words.sparkSession
    ship_package(spark)
    counts = {r.length: r["count"] for r in words.groupBy("length").count().collect()}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), np.uint32)
    found = None
    for filters in plan_passes(counts):
        shared = spark.sparkContext.broadcast(_filled(words, filters))

        def probe(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            codes, edits = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for _, matrix in letter_matrices(batch.column(0).to_pylist()):
                own = word_codes(matrix)
                step = max(EDITS_AT_ONCE // (matrix.shape[1] * len(alphabet)), 1)
                for at in range(0, len(matrix), step):
                    row, edit = known_edits(matrix[at:at + step], alphabet, shared.value)
                    codes.append(own[at + row])
                    edits.append(edit)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).view(np.int64)) for c in (codes, edits)],
                ["code", "edit"])

        reached = [n for length in filters for n in (length, length + 1)]
        hits = map_batches(words.filter(F.col("length").isin(reached)).select("word"), probe,
                           "code long, edit long")
        found = hits if found is None else found.union(hits)
    near = words.select(F.col("code").alias("edit"), F.col("word").alias("near"),
                        F.col("n").alias("near_n"))
    pairs = land(found.join(near, "edit").join(words.select("code", "word", "n"), "code")
                 .filter(F.levenshtein("word", "near", 1) == 1)
                 .select("word", "n", "near", "near_n"))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the chain from each word ends, as (word, root). ``forms`` has
    (word, form); chains have no loops. Each round doubles the steps taken."""
    roots = land(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = land(roots.join(further, "root", "left")
                     .select("word", F.coalesce("next", "root").alias("root"),
                             F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = SHORTEST,
                      rarest: int = RAREST) -> DataFrame:
    """Group the spellings of ``words``, a table with one row for each
    occurrence of a ``word``; other columns are ignored.

    Returns every distinct word of at least ``shortest`` code points and
    ``rarest`` occurrences: word, form, root, n, n_near and form_n. ``form``
    is the most frequent near word (ties: the smallest), if it is at least
    twice as frequent, else null. ``root`` is where following the forms ends,
    the word itself without a form. Null words are left out.
    """
    vocabulary = (words.filter(F.length("word") >= shortest).groupBy("word")
                  .agg(F.count("*").alias("n")).filter(F.col("n") >= rarest))
    known = land(coded(vocabulary))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    led = land(near_words(known).groupBy("word", "n")
               .agg(F.count("*").alias("n_near"), best.alias("best"))
               .withColumn("form_n", F.when(-F.col("best.rank") >= 2 * F.col("n"), -F.col("best.rank")))
               .select("word", "n_near", "form_n",
                       F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form")))
    roots = last_forms(led.filter("form is not null"))
    return (known.select("word", "n").join(led, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
