"""Quality classifier trained without labels.

Several simple heuristics vote on each document: good, poor or no opinion.
Expectation-maximisation over how often each pattern of votes occurs
estimates how accurate every heuristic is and how likely a document with that
pattern is good. These probabilities are the training labels of a linear
scorer over hashed features of the whole text, which then rates every
document, also where the heuristics disagree or abstain.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.ngrams import gram_buckets
from paddock.llm.sampling import hash_share
from paddock.llm.shared import map_batches, read_corpus

TRAINING_ROWS = 6_000
BITS = 10
FEWEST_WORDS = 8
FALSE_ALARMS = 0.002

_KNOWN = 0x530  # Latin, Greek and Cyrillic code points; the last entry stands for all others
_LETTER = np.array([chr(i).isalpha() for i in range(_KNOWN)] + [True])
_CAPITAL = np.array([chr(i).isupper() for i in range(_KNOWN)] + [False])
_SIGN = np.array([chr(i) in "#$%&*+<=>@\\^_`{|}~" for i in range(_KNOWN)] + [False])
_STOP = np.array([chr(i) in ".!?;:" for i in range(_KNOWN)] + [False])

# (name, measure below which a text looks good, measure above which it looks poor)
HEURISTICS = (
    ("signs", 0.01, 0.05),           # share of signs among letters and signs
    ("capitals", 0.15, 0.45),        # share of capitals among letters
    ("top_word", 0.15, 0.30),        # share of the most frequent word
    ("repeated_pairs", 0.35, 0.60),  # share of word pairs that occurred before
    ("stops", 0.25, 0.50),           # stops per word: shouting and fragments
    ("repeated_lines", 0.20, 0.40),  # share of lines that occurred before
)


def measures(text: str) -> np.ndarray | None:
    """The figure each heuristic judges by, or None for a text with fewer
    than eight words, about which they have no opinion."""
    words = text.split()
    if len(words) < FEWEST_WORDS:
        return None
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), _KNOWN)
    letters = int(_LETTER[codes].sum())
    signs = int(_SIGN[codes].sum())
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    return np.array([
        signs / max(letters + signs, 1), _CAPITAL[codes].sum() / max(letters, 1),
        max(Counter(words).values()) / len(words), 1 - pairs / (len(words) - 1),
        _STOP[codes].sum() / len(words), 1 - len(set(lines)) / len(lines)])


_GOOD_BELOW = np.array([h[1] for h in HEURISTICS])
_POOR_ABOVE = np.array([h[2] for h in HEURISTICS])


def votes(figures: np.ndarray | None) -> list[int]:
    """One vote per heuristic: 1 good, 0 poor, -1 no opinion."""
    if figures is None:
        return [-1] * len(HEURISTICS)
    return np.where(figures < _GOOD_BELOW, 1, np.where(figures > _POOR_ABOVE, 0, -1)).tolist()


def features(text: str, figures: np.ndarray | None) -> np.ndarray:
    """Hashed feature vector of unit length: character n-grams of the whole
    text, weighted by the root of their share, and the heuristics' figures in
    steps of a tenth."""
    tally = np.zeros(1 << BITS)
    for buckets in gram_buckets(text, 2, BITS):
        tally += np.bincount(buckets, minlength=1 << BITS)
    vector = np.sqrt(tally / max(tally.sum(), 1))
    if figures is not None:
        steps = np.minimum(figures * 10, 10).astype(int)
        vector[(np.arange(len(steps)) * 11 + steps) * 7919 % (1 << BITS)] += 0.5
    return (vector / max(np.linalg.norm(vector), 1e-9)).astype(np.float32)


@dataclass
class LabelModel:
    """``good``: share of good documents; ``poor_vote``[heuristic, class]: how
    often a heuristic with an opinion votes poor on poor (0) and good (1)
    documents. Having no opinion tells nothing about a document."""

    good: float
    poor_vote: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of each vote pattern's documents being good."""
        poor, fine = (patterns == 0).astype(float), (patterns == 1).astype(float)
        logs = (np.log([1 - self.good, self.good]) + poor @ np.log(self.poor_vote)
                + fine @ np.log(1 - self.poor_vote))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))


def fit_labels(patterns: np.ndarray, counts: np.ndarray, false_alarms: float = FALSE_ALARMS,
               rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns and their counts.

    Each heuristic looks for one kind of poor text, so most poor documents get
    a single poor vote. What tells the classes apart is that a good document
    hardly ever gets one: ``false_alarms`` bounds how often a heuristic may do
    that. The start is that any poor vote makes a document poor."""
    good = np.where((patterns == 0).any(axis=1), 0.05, 0.95)
    poor, cast = (patterns == 0).astype(float), (patterns >= 0).astype(float)
    for _ in range(rounds):
        weight = np.column_stack([(1 - good) * counts, good * counts])
        given = (poor.T @ weight + 0.05) / (cast.T @ weight + 1)
        given[:, 1] = np.minimum(given[:, 1], false_alarms)
        share = (weight[:, 1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(float(share), np.clip(given, 1e-4, 1 - 1e-4))
        now = model.posterior(patterns)
        if np.abs(now - good).max() < 1e-6:
            break
        good = now
    return model


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 300, ridge: float = 1e-4
               ) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps. Poor
    texts are rarer, so both classes get the same total weight."""
    x = np.column_stack([x.astype(float), np.ones(len(x))])
    share = np.clip(good.mean(), 0.02, 0.98)
    weight = (good * 0.5 / share + (1 - good) * 0.5 / (1 - share)) / len(x)
    terms = ahead = np.zeros(x.shape[1])
    for step in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - 2.0 * (x.T @ (weight * (p - good)) + ridge * ahead)
        ahead, terms = new + step / (step + 3) * (new - terms), new
    return terms


def fit(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of the scorer, learned from the texts of ``docs`` alone.

    Votes of all documents are counted by pattern. The scorer is fitted on
    about ``training_rows`` documents, chosen by a hash of doc_id. Without
    documents the weights are zero and every score is 0.5."""
    docs = docs.select("doc_id", "text").filter("text is not null")

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [votes(measures(t.as_py())) for t in batch.column(0)]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["votes"])

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.as_py() for t in batch.column(0)]
        figures = [measures(t) for t in texts]
        return pa.RecordBatch.from_arrays(
            [pa.array([votes(f) for f in figures], pa.list_(pa.int32())),
             pa.array([features(t, f).tobytes() for t, f in zip(texts, figures)], pa.binary())],
            ["votes", "features"])

    patterns = (map_batches(docs.select("text"), judge, "votes array<int>")
                .groupBy("votes").count().toPandas())
    if patterns.empty:
        return np.zeros((1 << BITS) + 1)
    labels = fit_labels(np.array(patterns["votes"].tolist()), patterns["count"].to_numpy(float))
    sample = map_batches(docs.filter(hash_share(docs, training_rows)).select("text"), describe,
                         "votes array<int>, features binary").toPandas()
    if sample.empty:
        return np.zeros((1 << BITS) + 1)
    x = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(len(sample), -1)
    return fit_scorer(x, labels.posterior(np.array(sample["votes"].tolist())))


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of each text that it is good. Null texts count as empty."""
    texts = [t.as_py() or "" for t in texts]
    sums = np.array([features(t, measures(t)) @ weights[:-1] + weights[-1] for t in texts])
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score, predicted): probability that the whole text is good,
    and 1 where it is 0.5 or more. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = score_texts(batch.column(1), shared.value)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(scores),
             pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(docs.select("doc_id", "text"), step,
                       "doc_id long, score double, predicted int")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_corpus(spark, folder, "documents")
    return score(docs, fit(docs))


def drop_poor(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents rated poor by a scorer fitted on them.
    Each row is judged by its text alone, whatever its doc_id."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(score_texts(batch.column("text"), shared.value) >= 0.5))

    return map_batches(docs, step, docs.schema)
