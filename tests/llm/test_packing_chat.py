"""Packing constraints and chat round trips. All conversations are made up for the tests."""

import random

from pyspark.sql import functions as F

from paddock.llm import chat, packing

TRICKY = ["", "\\", "\\\\", "</turn>", "\\</turn>", "\\\\</turn>\\", "<turn user>", "a\\b<turn",
          "</turn></turn>\\\\", "\n\n", "é\u2028", "<", "</tur", "n>", " \\### Assistant: </turn> ok"]


def test_turns_read_back_exactly():
    rng = random.Random(0)
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "a>b\n", "", "<turn x>"]),
                  "".join(rng.choices(TRICKY, k=rng.randrange(4)))) for _ in range(rng.randrange(5))]
        formatted, spans = chat.format_turns(turns)
        assert chat.read_turns(formatted) == turns
        assert [chat.unescape(formatted[a:b]) for a, b in spans] == [
            text for role, text in turns if role == "assistant"]


def test_threads_match_walking_up(spark):
    rng = random.Random(5)
    rows, walks = [], {}
    for tree in range(6):
        size = [1, 2, 9, 40, 40, 70][tree]
        up = {n: rng.randrange(max(0, n - 3), n) if n else None for n in range(size)}
        rows += [(tree, n, p, f"r{n}", f"t{n}", float(rng.randrange(9)), "extra")
                 for n, p in up.items()]
        for leaf in set(up) - set(up.values()):
            path, at = [], leaf
            while at is not None:
                path.append(at)
                at = up[at]
            walks[tree, leaf] = path
    frame = spark.createDataFrame(rows, "tree_id long, node long, parent long, role string, "
                                        "text string, score double, leaf string")
    got = {}
    for r in chat.threads(frame).collect():
        got.setdefault((r.tree_id, r.leaf), {})[r.height] = r.node
    assert {k: [v[h] for h in range(len(v))] for k, v in got.items()} == walks
    score = {(r[0], r[1]): r[5] for r in rows}
    for r in chat.format_chats(frame).collect():
        totals = {leaf: (-sum(score[t, n] for n in path), leaf)
                  for (t, leaf), path in walks.items() if t == r.tree_id}
        assert r.leaf == min(totals, key=totals.get)
        assert chat.read_turns(r.formatted) == [
            (f"r{n}", f"t{n}") for n in reversed(walks[r.tree_id, r.leaf])]


def test_repeated_and_null_turns(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.tree_id: chat.read_turns(r.formatted)
           for r in chat.format_chats(chat.reply_chains(frame)).collect()}
    assert got == {1: [("user", "hi"), ("user", "hi"), ("assistant", "")], 2: [("", "x")]}
    assert chat.chat_digests(chat.format_chats(chat.reply_chains(frame.limit(0)))).count() == 0


def test_messages_without_a_conversation_id_are_one_conversation(spark):
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "yes"), (0, 0, "user", "other")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    trees = chat.reply_chains(frame)
    got = {r.tree_id: chat.read_turns(r.formatted) for r in chat.format_chats(trees).collect()}
    assert got == {None: [("user", "hi"), ("assistant", "yes")], 0: [("user", "other")]}
    assert sorted((r.tree_id is None, r.node) for r in chat.threads(trees).collect()) == [
        (False, 1), (True, 1), (True, 2)]
    digests = chat.chat_digests(chat.format_chats(trees)).collect()
    assert {r.conv_id: r.n_turns for r in digests} == {None: 2, 0: 1}


def test_packing_is_whole_and_without_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 1, 5, 30, 99, 100, 101, 250]), rng.choice(["hot", "hot", "b", None]),
             rng.choice([None, 7, 7, 8, i])) for i in range(700)] + [(700, None, "b", None)]
    frame = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster long")
    got = packing.pack(frame, capacity=100, per_source=2, group_rows=300).collect()
    info = {r[0]: r for r in rows}
    pieces, bins = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        bins.setdefault(r.bin_id, []).append(r)
    assert len(pieces) == len(rows)
    for doc, parts in pieces.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == (info[doc][1] or 0)
    for held in bins.values():
        at = 0
        for r in sorted(held, key=lambda r: r.position):
            assert r.position == at
            at += r.length + (r.length < 100)
        assert at == 100 - held[0].room_left <= 100
        ends = [info[r.doc_id] for r in held if r.length < 100]
        clusters = [d[3] for d in ends if d[3] is not None]
        assert len(clusters) == len(set(clusters))
        assert all([d[2] for d in ends].count(s) <= 2 for s in ("hot", "b", None))


def test_best_fit_takes_the_tightest_room_that_accepts():
    packer = packing.Packer(10, 1)
    assert packer.place(7, 1, 1) == (0, 0)
    assert packer.place(6, 2, 0) == (1, 0)
    assert packer.place(3, 4, 1) == (1, 6)  # bin 0 is tighter but holds a copy
    assert packer.place(3, 8, 0) == (0, 7)


def test_packed_texts_hold_every_document(spark):
    texts = [(i, t, "s") for i, t in enumerate(["abc", None, "", "x" * 25, "é" * 10])]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    packed = packing.pack(packing.text_lengths(frame), capacity=10)
    got = packing.packed_texts(frame, packed, capacity=10, end_mark="|").collect()
    joined = "".join(sorted("".join(r.text for r in got)))
    assert joined == "".join(sorted("".join((t or "") + "|" for _, t, _ in texts)))
    assert all(len(r.text) <= 10 for r in got)


def test_documents_without_ids_and_very_long_ones(spark):
    texts = [(None, "same", "s")] * 30 + [(1, "twice", "s")] * 2 + [(2, "é\n" * 200_000, None), (3, None, "s")]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = packing.pack_documents(frame).collect()
    joined = "".join(r.text for r in got)
    assert len(joined) == sum(len(t or "") + 1 for _, t, _ in texts)
    assert joined.count("same\x1e") == 30 and joined.count("twice\x1e") == 2
    assert sum(r.text.count("é") for r in got) == 200_000
    assert packing.pack_documents(frame.limit(0)).collect() == []


def test_equal_texts_without_ids_are_spread(spark):
    frame = spark.createDataFrame([(None, "same", "s")] * 2000, "doc_id long, text string, source string")
    rows = packing.text_lengths(frame).withColumn("number", F.monotonically_increasing_id())
    bins = packing.pack(rows, group_rows=500, key="number")
    sizes = [r["count"] for r in bins.groupBy(F.shiftright("bin_id", 32)).count().collect()]
    assert len(sizes) > 3 and max(sizes) < 700
