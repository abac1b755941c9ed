"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

A space becomes the mark U+2581 at the start of the next word, and each word
is split into pieces. The distinct words of a batch are sorted, which lays them
out as a trie in depth-first order: each word keeps the state of the prefix it
shares with the one before and only works out the characters after it.
Characters without a piece become byte pieces, so every text decodes to exactly
itself.

The state of a prefix depends on how the vocabulary was trained. If its scores
are log probabilities, it is the highest total score of any split. If they are
ranks of merged pairs, it is the last piece: merging leaves exactly one for each
prefix, and a piece may follow another only if merging their joined text gives
these two again.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import map_batches, read_corpus

SPACE = "▁"
# Stands for a U+2581 of the text itself. It cannot occur in a valid text.
LITERAL_MARK = "\ud800"
MODEL_FILE = "piece_bpe_32k.model"
ROWS_AT_ONCE = 500
PAIRS_KEPT = 1 << 18
WORDS_KEPT = 1 << 18
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class SpelledWords:
    """Ids of the words of the last texts, which mostly come up again. A word is
    numbered when it is first looked up; the ids of all words lie end to end, as
    a list for each word would take several times the memory."""

    def __init__(self):
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.sizes = array("i"), array("i")

    def learn(self, vocabulary: Vocabulary) -> None:
        """Split the words that were numbered since the last call."""
        new = list(islice(self.numbers, len(self.sizes), None))
        split = split_words(new, vocabulary)
        for word in new:
            self.ids.extend(split[word])
            self.sizes.append(len(split[word]))


@dataclass
class Vocabulary:
    """Scores and ids by piece, ids of the 256 byte pieces, and the bytes that
    each id stands for."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    content: list[bytes]

    @cached_property
    def endings(self) -> dict[str, float]:
        """Scores by ending of a piece, minus infinity where the ending itself
        is no piece. Stretches that are not listed need not be extended."""
        return {p[i:]: -math.inf for p in self.scores for i in range(len(p))} | self.scores

    @cached_property
    def unknown(self) -> float:
        """Score of a character that only byte pieces can spell."""
        return min(self.scores.values(), default=0.0) - 10.0

    @cached_property
    def ranked(self) -> bool:
        """Whether the scores are ranks of merges, which are whole numbers."""
        return all(score == int(score) for score in self.scores.values())

    @cached_property
    def pairs(self) -> dict[str, bool]:
        """Answers of ``may_follow`` so far, by both pieces with a space between
        them. A word has none, and one text takes less memory than a pair."""
        return {}

    @cached_property
    def spelled(self) -> SpelledWords:
        return SpelledWords()

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging keeps ``piece`` apart from the piece before it. At
        the start of a word, ``before`` is empty."""
        pair = f"{before} {piece}"
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            wanted = [before, piece] if before else [piece]
            known = self.pairs[pair] = merge_pairs(before + piece, self.scores) == wanted
        return known

    def spell(self, char: str) -> list[int]:
        char = SPACE if char == LITERAL_MARK else char
        return [self.byte_ids[b] for b in char.encode("utf-8")]


def merge_pairs(text: str, scores: dict[str, float]) -> list[str]:
    """Join neighbours, the best-scored pair first and the left one of equals,
    until no pair is a piece."""
    parts = list(text)
    while True:
        best, at = -math.inf, -1
        for i in range(len(parts) - 1):
            score = scores.get(parts[i] + parts[i + 1], -math.inf)
            if score > best:
                best, at = score, i
        if at < 0:
            return parts
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=4)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Vocabulary of a serialised model. It must have all byte pieces.
    Control pieces are never produced from text."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores, ids, byte_ids, content = {}, {}, [0] * 256, []
    for i in range(reader.get_piece_size()):
        piece = reader.id_to_piece(i)
        if reader.is_byte(i):
            byte = int(piece[3:-1], 16)
            byte_ids[byte] = i
            content.append(bytes([byte]))
        elif reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i):
            content.append(b"")
        else:
            scores[piece], ids[piece] = reader.get_score(i), i
            content.append(piece.replace(SPACE, " ").encode())
    return Vocabulary(scores, ids, byte_ids, content)


def split_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, list[int]]:
    """Ids of every marked word's pieces."""
    if vocabulary.ranked:
        return _merged_words(words, vocabulary)
    look_up, unknown, ids_of = vocabulary.endings.get, vocabulary.unknown, vocabulary.ids.get
    best, back, before, out = [0.0], [0], "", {}
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], back[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top_start = end - 1
            top = best[top_start] + unknown
            for start in range(top_start, -1, -1):
                score = look_up(word[start:end])
                if score is None:
                    break
                score += best[start]
                if score > top:
                    top, top_start = score, start
            best.append(top)
            back.append(top_start)
        ids, end = [], len(word)
        while end:
            start = back[end]
            known = ids_of(word[start:end])
            if known is None:
                ids += vocabulary.spell(word[start:end])[::-1]
            else:
                ids.append(known)
            end = start
        ids.reverse()
        out[word] = ids
        before = word
    return out


def _merged_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, list[int]]:
    scores, asked, may_follow = vocabulary.scores, vocabulary.pairs.get, vocabulary.may_follow
    ids_of, last, back, before, out = vocabulary.ids, [""], [0], "", {}
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del last[shared + 1:], back[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                if piece in scores or start == end - 1:
                    follows = asked(f"{last[start]} {piece}")
                    if follows or follows is None and may_follow(last[start], piece):
                        break
            last.append(piece)
            back.append(start)
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece in ids_of:
                ids.append(ids_of[piece])
            else:
                ids += vocabulary.spell(piece)[::-1]
            end = back[end]
        ids.reverse()
        out[word] = ids
        before = word
    return out


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Piece ids of every text; none for a null or empty one."""
    spelled = vocabulary.spelled
    # Numbered words without a size are left from texts that failed.
    if len(spelled.numbers) > WORDS_KEPT or len(spelled.numbers) != len(spelled.sizes):
        spelled = vocabulary.spelled = SpelledWords()
    number, numbered = spelled.numbers.__getitem__, []
    for text in texts:
        words = _WORD.findall(SPACE + text.replace(SPACE, LITERAL_MARK).replace(" ", SPACE)
                              ) if text else []
        numbered.append(np.fromiter(map(number, words), np.int32, len(words)))
    spelled.learn(vocabulary)
    pool, sizes = np.array(spelled.ids, np.int32), np.array(spelled.sizes, np.int64)
    starts = np.cumsum(sizes) - sizes
    out = []
    for at in numbered:
        size = sizes[at]
        first = np.cumsum(size) - size
        out.append(pool[np.repeat(starts[at] - first, size) + np.arange(size.sum())])
    return out


def decode_ids(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text that ``ids`` were encoded from."""
    content = vocabulary.content
    return b"".join([content[i] for i in ids]).decode("utf-8", "replace")[1:]


def _read_model(spark: SparkSession, path: str) -> bytes:
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids) of every document. The model file may lie on the driver
    or in any store that Spark reads; its contents are sent to the tasks."""
    model = docs.sparkSession.sparkContext.broadcast(_read_model(docs.sparkSession, model_path))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = load_vocabulary(model.value)
        ids = [i for at in range(0, batch.num_rows, ROWS_AT_ONCE) for i in encode_texts(
            batch.column(1).slice(at, ROWS_AT_ONCE).to_pylist(), vocabulary)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()),
             pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, text) of every encoded document; null ids count as none."""
    model = encoded.sparkSession.sparkContext.broadcast(
        _read_model(encoded.sparkSession, model_path))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = load_vocabulary(model.value)
        texts = [decode_ids(row.values.to_numpy() if row.is_valid else (), vocabulary)
                 for row in batch.column(1)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                          ["doc_id", "ids", "text"])

    return map_batches(encoded.select("doc_id", "ids"), step,
                       "doc_id long, ids array<int>, text string")


def pieces_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and a digest of the text
    they decode to. The model defaults to the one in TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode(read_corpus(spark, folder, "documents"), path)
    return decode(encoded, path).select("doc_id", "ids", F.size("ids").alias("n_pieces"),
                        F.sha2("text", 256).alias("decoded_sha256"))
