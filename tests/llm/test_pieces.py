"""Piece encoding against exhaustive splits, and exact round trips."""

import os
import random
import tracemalloc

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

from paddock.llm import pieces as p
from paddock.llm.shared import read_corpus

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], p.MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    with open(MODEL, "rb") as file:
        return p.load_vocabulary(file.read())


def small_vocabulary(pieces):
    return p.Vocabulary(pieces, {w: 300 + i for i, w in enumerate(pieces)}, list(range(256)),
                        [bytes([b]) for b in range(256)] + [b""] * 44
                        + [w.replace(p.SPACE, " ").encode() for w in pieces])


def best_score(word, vocabulary):
    if not word:
        return 0.0
    options = [vocabulary.unknown + best_score(word[1:], vocabulary)]
    for end in range(1, len(word) + 1):
        if word[:end] in vocabulary.scores:
            options.append(vocabulary.scores[word[:end]] + best_score(word[end:], vocabulary))
    return max(options)


def test_splits_are_the_best_of_all():
    rng = random.Random(8)
    for _ in range(20):
        names = {"".join(rng.choices("ab▁", k=rng.randrange(1, 5))) for _ in range(12)}
        vocabulary = small_vocabulary({n: -rng.random() * 9 for n in names})
        words = ["".join(rng.choices("abc▁", k=rng.randrange(1, 9))) for _ in range(60)]
        for word, ids in p.split_words(words, vocabulary).items():
            spelled = "".join(vocabulary.content[i].decode() for i in ids if i >= 300)
            score = sum(list(vocabulary.scores.values())[i - 300] for i in ids if i >= 300)
            chars = b"".join(vocabulary.content[i] for i in ids).decode().replace(p.SPACE, " ")
            assert chars == word.replace(p.SPACE, " ")
            score += vocabulary.unknown * (len(word) - len(spelled))
            assert abs(score - best_score(word, vocabulary)) < 1e-9


def test_ranked_vocabularies_give_what_merging_gives():
    rng = random.Random(4)
    for _ in range(60):
        pieces = list("ab▁")
        for _ in range(rng.randrange(1, 25)):
            pieces.append(rng.choice(pieces) + rng.choice(pieces))
        vocabulary = small_vocabulary({n: -float(i) for i, n in enumerate(dict.fromkeys(pieces))})
        words = {"".join(rng.choices("aab▁c", k=rng.randrange(1, 14))) for _ in range(80)}
        for word, ids in p.split_words(words, vocabulary).items():
            merged = p.merge_pairs(word, vocabulary.scores)
            assert ids == [i for m in merged for i in (
                [vocabulary.ids[m]] if m in vocabulary.ids else vocabulary.spell(m))]


def test_ids_are_those_of_the_models_own_library(sf_dir, vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = pq.read_table(f"{sf_dir}/documents.parquet").column("text").to_pylist()
    for text, ids in zip(texts, p.encode_texts(texts, vocabulary)):
        assert ids.tolist() == library.encode(text or "")


def test_texts_decode_to_themselves(vocabulary):
    rng = random.Random(2)
    texts = ["", " ", "  two  spaces ", "▁ ▁▁x", "line\nbreak\t", "日本語 🏁 é", "<s> </s> <0x41>",
             "x" * 50_000, "\x00 ﷐"]
    texts += ["".join(rng.choices("ab é▁\n🏁.", k=rng.randrange(40))) for _ in range(300)]
    for text, ids in zip(texts, p.encode_texts(texts, vocabulary)):
        assert p.decode_ids(ids, vocabulary) == text
    assert len(p.encode_texts([None], vocabulary)[0]) == 0


def test_documents_round_trip(spark, sf_dir):
    docs = read_corpus(spark, sf_dir, "documents")
    rows = p.pieces_report(spark, sf_dir, MODEL).join(docs, "doc_id")
    wrong = F.sha2(F.coalesce("text", F.lit("")), 256) != F.col("decoded_sha256")
    assert rows.count() == docs.count() and rows.filter(wrong).count() == 0
    assert p.encode(docs.limit(0), MODEL).count() == 0


def test_texts_are_not_held_as_words(vocabulary):
    texts = ["the car is out on the track " * 150] * 400
    p.encode_texts(texts[:1], vocabulary)
    tracemalloc.start()
    p.encode_texts(texts, vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * 400 * 150 * 7
