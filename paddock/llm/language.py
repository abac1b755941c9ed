"""Language identification: multinomial naive Bayes over hashed character
n-grams.

Fitting counts n-grams per language in Spark; only the table of log
probabilities (buckets x languages) reaches the driver and is broadcast.
Scoring looks up just the buckets that occur in a text, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.ngrams import gram_buckets
from paddock.llm.sampling import hash_share, remainder
from paddock.llm.shared import map_batches, read_corpus

LONGEST_GRAM = 3
BITS = 16
TRAINING_ROWS = 20_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # buckets x languages


def fit(rows: DataFrame, training_rows: int = TRAINING_ROWS, smoothing: float = 0.5
        ) -> LanguageModel:
    """Fit on the columns ``text`` and ``lang``. About ``training_rows`` rows
    are used, chosen by a hash of doc_id. Rows without text or language are
    left out."""
    rows = rows.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sample = rows.filter(hash_share(rows, training_rows))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals: dict[str, np.ndarray] = {}
        for text, lang in zip(batch.column(0), batch.column(1)):
            tally = totals.setdefault(lang.as_py(), np.zeros((1 << BITS) + 1, np.int64))
            tally[-1] += 1
            for buckets in gram_buckets(text.as_py().lower(), LONGEST_GRAM, BITS):
                tally[:-1] += np.bincount(buckets, minlength=1 << BITS)
        seen = {lang: np.flatnonzero(t) for lang, t in totals.items()}
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(list(seen), object), [len(b) for b in seen.values()]),
                      pa.string()),
             pa.array(np.concatenate(list(seen.values())).astype(np.int32)),
             pa.array(np.concatenate([totals[lang][b] for lang, b in seen.items()]))],
            ["lang", "bucket", "n"])

    counts = (map_batches(sample.select("text", "lang"), count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << BITS) + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, docs = table[:-1] + smoothing, table[-1]
    return LanguageModel(list(languages), np.log(docs / max(docs.sum(), 1)),
                         np.log(grams / grams.sum(axis=0)).astype(np.float32))


def predict_one(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Most probable language of a whole text and its posterior probability;
    ``und`` with score 0 for a text without letters, or if nothing was learned."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    logs = model.log_prior.copy()
    for buckets in gram_buckets(text.lower(), LONGEST_GRAM, BITS):
        logs += model.log_prob.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
    odds = np.exp(logs - logs.max())
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        best = [predict_one(shared.value, t.as_py()) for t in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array([b[0] for b in best], pa.string()),
             pa.array([b[1] for b in best], pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), step,
                       "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents is
    held out of the fit and marked."""
    docs = read_corpus(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit(docs.filter(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
