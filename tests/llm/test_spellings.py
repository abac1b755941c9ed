"""Spelling variants against an index of all edits in plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from paddock.llm import spellings as s


def neighbours(counts):
    """For each word, the others one edit apart."""
    near, holes = defaultdict(set), defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            holes[i, w[:i], w[i + 1:]].add(w)
            if w[:i] + w[i + 1:] in counts:
                near[w].add(w[:i] + w[i + 1:])
                near[w[:i] + w[i + 1:]].add(w)
    for same in holes.values():
        for w in same:
            near[w] |= same - {w}
    return near


def brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near, form = neighbours(counts), {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def made_up_words(rng, letters):
    """Random words with misspelt copies of random frequency."""
    words = []
    for _ in range(120):
        word = "".join(rng.choice(letters, rng.integers(4, 9)))
        words += [word] * int(rng.integers(1, 40))
        for _ in range(4):
            at, change = rng.integers(0, len(word)), rng.integers(0, 3)
            word = word[:at] + ["", word[at] + rng.choice(letters), rng.choice(letters)][change] \
                + word[at + 1:]
            words += [word] * int(rng.integers(1, 12))
    return words


@pytest.mark.parametrize("letters", ["abc", "aeißÿ日😀"])
def test_equals_index_of_all_edits(spark, monkeypatch, letters):
    words = made_up_words(np.random.default_rng(len(letters)), list(letters))
    words += [None, "", "x"] * 5 + ["z" * 3000] * 8 + ["z" * 2999] * 4 + ["z" * 1500 + "y" + "z" * 1499] * 3
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    want = brute_force(words)
    assert any(row[2] not in (row[0], row[1]) for row in want)  # some chains have two steps
    assert sorted(map(tuple, s.spelling_variants(table).collect())) == want
    # Now the filters are cut into segments that need several passes.
    monkeypatch.setattr(s, "SEGMENT_WORDS", 16)
    monkeypatch.setattr(s, "FILTER_BYTES", 256)
    assert len(s.plan_passes({5: 100, 6: 40})) > 2
    assert sorted(map(tuple, s.spelling_variants(table).collect())) == want


def test_no_words(spark):
    table = spark.createDataFrame([], "word string")
    assert s.spelling_variants(table).collect() == []


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Élan ÉCOLE don't Straße9word_wörter\nabcd"), (2, None), (3, "")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in s.word_runs(docs).collect()] == [
        (1, "École"), (1, "straße"), (1, "wörter")]


def test_filters_know_their_words():
    rng = np.random.default_rng(9)
    codes = rng.integers(0, 2 ** 63, 40_000).astype(np.uint64)
    blocks = len(codes[::2]) * s.BITS_A_WORD // s.BLOCK_BITS
    shard = s.Shard(1, blocks, 0, 1, s.fill_segment(codes[::2], blocks))
    assert len(shard.has(codes[::2])) == 20_000
    assert len(shard.has(codes[1::2])) < 200
