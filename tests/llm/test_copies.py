"""Exact and near copies against brute force."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import exact_copies as exact
from paddock.llm import simhash
from paddock.llm.shared import connected_components

SCHEMA = "doc_id long, text string, name string, block string, bits int"


def docs(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in zip(ids, texts)], SCHEMA)


def union_find(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_match_grouping(spark, weak):
    rng = random.Random(3)
    parts = ["ab", "ba", "é", "\n", " ", "aaaa", "abab"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(0, 14))) for _ in range(60)]
    texts += [None, "", "", "a" * 100, "a" * 101, "a" * 100, " a", "a", "A"] + ["same text"] * 25
    # A mark with three values makes different blocks collide all the time.
    mark = F.octet_length("block") % 3 if weak else None
    got = {r.doc_id: r for r in exact.exact_copies(docs(spark, texts), 4, mark).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (
            max(same), len(same), i == max(same))


def test_exact_copies_on_files(spark, sf_dir, duck):
    duck.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf_dir}/documents.parquet'")
    rows = exact.exact_copies_report(spark, sf_dir)
    want = duck.sql(exact.EXACT_COPIES_SQL).fetchall()
    got = rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_rows(spark):
    assert exact.exact_copies(docs(spark, [])).count() == 0
    assert simhash.near_copies(docs(spark, [])).count() == 0


def test_drop_copies_keeps_columns(spark):
    left = exact.drop_copies(docs(spark, ["a", "a", "b"], [5, 9, 7]))
    assert left.columns == ["doc_id", "text", "name", "block", "bits"]
    assert sorted(r.doc_id for r in left.collect()) == [7, 9]


def plain_fingerprint(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("k", [1, 3, 5])
def test_fingerprint_by_definition(k):
    rng = random.Random(k)
    for size in [0, 1, 2, 3, 4, 50, 400]:
        text = " ".join(rng.choice(["The", "ÄB", "x y", "\t", "a\nb", " "])
                        for _ in range(size))
        assert simhash.fingerprint(text, k) == plain_fingerprint(text, k)
    assert simhash.fingerprint(None, k) == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_find_every_pair_within_the_distance(spark, max_bits):
    rng = random.Random(max_bits)
    codes = {0, (1 << 64) - 1}
    for _ in range(12):
        code = rng.getrandbits(64)
        for _ in range(6):
            codes.add(code)
            for b in rng.sample(range(64), rng.randrange(1, 4)):
                code ^= 1 << b
    codes = sorted(codes)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    index = {bits: i for i, bits in enumerate(signed)}
    frame = spark.createDataFrame([(s,) for s in signed], "bits long")
    found = [(index[r.a], index[r.b]) for r in simhash.ball_links(frame, max_bits).collect()]
    assert all((codes[a] ^ codes[b]).bit_count() <= max_bits for a, b in found)
    close = [(i, j) for i in range(len(codes)) for j in range(i)
             if (codes[i] ^ codes[j]).bit_count() <= max_bits]
    assert union_find(len(codes), found) == union_find(len(codes), close)


def test_near_copies_group_edited_texts(spark):
    rng = random.Random(1)
    base = [f"word{rng.randrange(5000)}" for _ in range(3000)]
    edited = base[:1500] + ["changed"] + base[1501:]
    other = [f"other{rng.randrange(5000)}" for _ in range(3000)]
    texts = [" ".join(base), " ".join(edited), " ".join(other), None, "", " ".join(base).upper()]
    got = {r.doc_id: r.component_id for r in simhash.near_copies(docs(spark, texts), 3, 4).collect()}
    assert got[0] == got[1] == got[5] == 0 and got[2] == 2 and got[3] == got[4] == 3


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(200, i) for i in range(201, 260)]
    ring = [(300 + i, 300 + (i + 7) % 30) for i in range(30)]
    links = chain + star + ring + [(5, 5), (101, 100)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    want = union_find(400, links)
    assert got == {n: want[n] for link in links if link != (5, 5) for n in link}
