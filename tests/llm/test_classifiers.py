"""Language, toxicity and quality models on small texts and held-out files.

Corrupted, shouted and insulting texts are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import language, quality, toxicity
from paddock.llm.ngrams import CHARS_AT_ONCE, gram_buckets
from paddock.llm.shared import read_corpus

ODD = [None, "", " \n", "123 !!!", "ok", "word " * 40_000]


def odd_rows(spark):
    return spark.createDataFrame([(i, t, "x", 3.0) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, score string, predicted double")


def test_long_texts_give_the_same_grams():
    rng = np.random.default_rng(0)
    text = "".join(map(chr, rng.integers(97, 122, CHARS_AT_ONCE * 2 + 5)))
    whole = sum(len(b) for b in gram_buckets(text, 3, 12))
    assert whole == len(text) * 3 - 3
    tally = sum(np.bincount(b, minlength=4096) for b in gram_buckets(text, 3, 12))
    halves = sum(np.bincount(b, minlength=4096) for part in (text[:9], text[9:])
                 for b in gram_buckets(part, 3, 12))
    assert np.abs(tally - halves).sum() <= 6


def test_languages_held_out(spark, sf_dir):
    langs = read_corpus(spark, sf_dir, "documents").select("doc_id", "lang")
    rows = language.language_report(spark, sf_dir).join(langs, "doc_id").filter("held_out")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"),
         ("lost", None)])], "doc_id long, text string, lang string")
    model = language.fit(rows)
    assert model.languages == ["de", "en"]
    got = {r.doc_id: r for r in language.predict(odd_rows(spark), model).collect()}
    assert [got[i].lang_pred == "und" for i in range(len(ODD))] == [True] * 4 + [False] * 2
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.predict_one(model, "the dog")[0] == "en"
    assert {language.predict_one(model, t)[0] for t in ("½ ²", "①", "_ 7", "٣")} == {"und"}
    nothing = language.fit(rows.limit(0))
    assert language.predict_one(nothing, "the dog") == ("und", 0.0)


def test_toxicity_held_out(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    rows = toxicity.toxicity_report(spark, folder).join(
        read_corpus(spark, folder, "labels"), "doc_id").filter("held_out")
    table = {(r.toxic, r.predicted): r["count"]
             for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert table[1, 1] > 0.85 * (table[1, 1] + table.get((1, 0), 0))
    assert table.get((0, 1), 0) < 0.02 * table[0, 0]


@pytest.mark.parametrize("text, hit", [
    ("you are an idiot", True), ("you 1d10t!", True), ("an іdiоt", True), ("ｉｄｉｏｔ", True),
    ("id​iot", True), ("idiots", True), ("put it in the trash can", False), ("", False),
    ("trash", True), ("trash can, trash", True), ("voidiot", False), (None, False)])
def test_folding_and_exceptions(text, hit):
    model = toxicity.ToxicityModel({"idiot": 3.0, "trash": 2.0})
    assert (model.evidence(text)[0] > 0) == hit


def test_lexicon_takes_short_words_and_no_chance_finds(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(30)]
        rows.append((" ".join(words + ["zut"] * (i % 10 == 0) + ["zuton"] * (i % 10 == 1)),
                     int(i % 10 == 0)))
    rows += [("copied nonsense again", 1)] * 40
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert list(lexicon) == ["zut "]
    model = toxicity.ToxicityModel(lexicon)
    assert model.evidence("ZUT!")[0] > 0 and model.evidence("zuton a zu t")[0] == 0


def test_toxicity_of_odd_texts(spark):
    rows = odd_rows(spark).withColumn("toxic", F.lit(None).cast("int"))
    model = toxicity.fit(rows)
    assert model.weights == {}
    got = toxicity.score(odd_rows(spark), model).collect()
    assert len(got) == len(ODD) and all(r.predicted == 0 for r in got)
    left = toxicity.drop_toxic(odd_rows(spark), toxicity.ToxicityModel({"word": 9.0}))
    assert left.columns == odd_rows(spark).columns and left.count() == len(ODD) - 1


def test_label_model_recovers_accuracies():
    rng = random.Random(4)
    table = {}
    for _ in range(20_000):
        good = rng.random() < 0.8
        pattern = tuple(-1 if rng.random() < 0.1 else
                        int(good if rng.random() < (0.98 if good else right) else not good)
                        for right in (0.9, 0.7, 0.6, 0.8))
        table[pattern] = table.get(pattern, 0) + 1
    model = quality.fit_labels(np.array(list(table)), np.array(list(table.values()), float), 0.1)
    assert abs(model.good - 0.8) < 0.03
    assert np.abs(model.poor_vote[:, 0] - [0.9, 0.7, 0.6, 0.8]).max() < 0.06


def test_quality_against_labels(spark, sf_dir):
    rows = quality.quality_report(spark, sf_dir).join(
        read_corpus(spark, sf_dir, "labels"), "doc_id")
    good = rows.groupBy("quality").agg(F.avg("predicted")).collect()
    share = {r[0]: r[1] for r in good}
    assert share[1] > 0.97 and share[0] < 0.2


def test_quality_of_odd_texts(spark):
    got = quality.score(odd_rows(spark), quality.fit(odd_rows(spark))).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert quality.drop_poor(odd_rows(spark).limit(0)).count() == 0
