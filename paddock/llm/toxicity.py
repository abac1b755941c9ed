"""Toxicity scores from a weighted lexicon.

The lexicon holds word beginnings and short words that are much more frequent in
documents labelled toxic than in others, weighted by their log odds. Texts are folded
first (look-alike letters of other scripts and digits that stand for letters
become plain letters), then searched with one Aho-Corasick automaton. Hits
inside an exception phrase do not count. A logistic curve, fitted on the same
labelled rows, turns the weight found and the length of the text into a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.sampling import hash_share, remainder
from paddock.llm.shared import map_batches, read_corpus

TRAINING_ROWS = 20_000
SHORTEST, LONGEST = 4, 12
LEAST_DOCS = 3

# Letters of other scripts, and digits and signs, that are written in place of a Latin letter.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
    "ԁ": "d", "һ": "h", "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a",
    "ο": "o", "ι": "i", "ν": "v", "ρ": "p", "τ": "t", "κ": "k", "ε": "e", "υ": "u", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
# Signs that show nothing and can split a word: soft hyphen, zero-width signs, byte order mark.
INVISIBLE = "­​‌‍⁠﻿"
# Phrases in which an insulting word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "idiot proof",
              "oxymoron", "pond scum", "soap scum")


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters occur."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of the ASCII characters
            char = chr(code - 0xFEE0).lower()
        char = LOOKALIKES.get(char, char)
        self[code] = "" if char in INVISIBLE else char if char.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Lower-case text with look-alikes as Latin letters and everything that
    is no letter as a space."""
    return text.lower().translate(_FOLDING)


@dataclass
class ToxicityModel:
    """``weights`` by word beginning; ``curve`` holds the logistic terms for
    (1, weight found, log length)."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-2.0, 1.0, 0.0)
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def automaton(self):
        if self._automaton is None:
            found = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                found.add_word(" " + stem, (len(stem), weight))
            for phrase in self.exceptions:
                found.add_word(f" {fold(phrase)} ", (len(phrase) + 1, 0.0))
            if self.weights or self.exceptions:
                found.make_automaton()
            self._automaton = found
        return self._automaton

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Log of the total weight found in the text, and log of its length in
        characters. Of several entries that match a word the heaviest counts."""
        folded = f" {fold(text or '')} "
        words: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        if len(self.automaton()):
            for end, (size, weight) in self.automaton().iter(folded):
                if weight:
                    words[end - size] = max(weight, words.get(end - size, 0.0))
                else:
                    harmless.append((end - size, end))
        for start, end in harmless:
            for at in [at for at in words if start <= at < end]:
                del words[at]
        return float(np.log1p(sum(words.values()))), float(np.log1p(len(folded)))

    def score(self, text: str | None) -> float:
        weight, length = self.evidence(text)
        base, slope, by_length = self.curve
        return float(1 / (1 + np.exp(-np.clip(base + slope * weight + by_length * length,
                                              -30, 30))))


def word_stems(text: str | None) -> set[str]:
    """All word beginnings of 4 to 12 letters in the folded text. Shorter words
    count whole, with the space after them."""
    words = set(fold(text or "").split())
    return ({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
            | {w + " " for w in words if len(w) < SHORTEST})


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Weighted word beginnings from rows with ``text`` and ``toxic`` (0/1).

    Texts that hold a beginning are counted per label in Spark, equal texts
    once, because copies prove nothing. All beginnings with enough evidence
    are returned; the sample bounds their number. Of those that tell the same,
    only one is kept."""
    def stems(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sorted(word_stems(t.as_py())) for t in batch.column(0)]
        toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), [len(f) for f in found])
        return pa.RecordBatch.from_arrays([pa.array([s for f in found for s in f], pa.string()),
                                           pa.array(toxic.astype(np.int64))], ["stem", "toxic"])

    sample = sample.select("text", F.col("toxic").cast("int")).distinct().persist()
    docs = {r["toxic"]: r["n"] for r in
            sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = docs.get(1, 0), docs.get(0, 0)
    if not bad or not good:
        return {}
    odds = F.log((F.col("bad") + 0.1) / (bad + 0.2)) - F.log((F.col("good") + 0.1) / (good + 0.2))
    held_by = (map_batches(sample, stems, "stem string, toxic long")
               .groupBy("stem").agg(F.sum("toxic").alias("bad"),
                                    F.sum(1 - F.col("toxic")).alias("good")).persist())
    # Some of the beginnings lie in toxic texts by chance. The more there are, the stronger the
    # evidence has to be.
    base, share = bad / (bad + good), F.col("bad") / (F.col("bad") + F.col("good"))
    evidence = (F.col("bad") * F.log(share / base)
                + F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - base)))
                .otherwise(0))
    best = (held_by.filter(F.col("bad") >= LEAST_DOCS).withColumn("odds", odds)
            .filter((F.col("odds") > 2.5) & (evidence > float(np.log(max(held_by.count(), 1)))))
            .collect())
    held_by.unpersist()
    sample.unpersist()
    held = {r["stem"]: r["bad"] for r in best}
    # The longest beginning that all of a word's documents share is the most specific.
    general = {stem[:n] for stem, bad in held.items() for n in range(SHORTEST, len(stem))
               if bad >= 0.9 * held.get(stem[:n], np.inf)}
    weights: dict[str, float] = {}
    for row in sorted(best, key=lambda r: (len(r["stem"]), r["stem"])):
        stem, odds = row["stem"], float(row["odds"])
        shorter = [weights[stem[:n]] for n in range(SHORTEST, len(stem)) if stem[:n] in weights]
        if stem not in general and (not shorter or odds > max(shorter) + 1):
            weights[stem] = odds
    return weights


def fit_curve(points: np.ndarray, toxic: np.ndarray, steps: int = 50
              ) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small ridge term."""
    x = np.column_stack([np.ones(len(points)), points])
    terms = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ terms, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        terms += np.clip(np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * terms), -2, 2)
    return tuple(float(t) for t in terms)


def fit(rows: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon and curve from rows with doc_id, ``text`` and ``toxic``.
    About ``training_rows`` rows are used, chosen by a hash of doc_id. Rows
    without a label are left out; without both labels every score is low."""
    rows = rows.select("doc_id", "text", F.col("toxic").cast("int")).filter("toxic in (0, 1)")
    sample = rows.filter(hash_share(rows, training_rows)).persist()
    model = ToxicityModel(learn_lexicon(sample))

    def evidence(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([model.evidence(t.as_py()) for t in batch.column(0)])
        return pa.RecordBatch.from_arrays(
            [pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)],
            ["weight", "length", "toxic"])

    if model.weights:
        seen = map_batches(sample.select("text", "toxic"), evidence,
                           "weight double, length double, toxic int").toPandas()
        model.curve = fit_curve(seen[["weight", "length"]].to_numpy(), seen["toxic"].to_numpy())
    sample.unpersist()
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every row, from its whole text alone.
    Null texts score like empty ones."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.array([model.score(t.as_py()) for t in batch.column(1)])
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(scores),
             pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(docs.select("doc_id", "text"), step,
                       "doc_id long, score double, predicted int")


def fit_on_labels(spark: SparkSession, folder: str) -> ToxicityModel:
    """Model of the labelled documents; those of the held-out fifth take no part."""
    labels = read_corpus(spark, folder, "labels").select("doc_id", "toxic").filter(
        remainder("doc_id", 5) != 0)
    return fit(read_corpus(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth is held out and marked."""
    scored = score(read_corpus(spark, folder, "documents"), fit_on_labels(spark, folder))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         "predicted")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more. Each row is
    judged by its text alone, whatever its doc_id."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([model.score(t.as_py()) < 0.5 for t in batch.column("text")]))

    return map_batches(docs, step, docs.schema)
