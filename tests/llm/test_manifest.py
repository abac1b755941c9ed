"""Dataset manifests against hashing whole levels in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paddock.llm import manifest as m

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    """Root of a list of digests, and each one's siblings on the way up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf_at in members[i]:
                    proofs[leaf_at] += [nodes[j] for j in run if j != i]
        members = [[x for i in run for x in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def brute_force(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        docs = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[s] = docs, *levels([leaf(d) for d in docs])
    root, above = levels([trees[s][1] for s in order])
    return sorted((str(d[0]), leaf(d), trees[s][1], root, digest("".join(proof + above[i])))
                  for i, s in enumerate(order) for d, proof in zip(trees[s][0], trees[s][2]))


def proven(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    changed = F.regexp_replace("text", "bad", "")
    now = [F.col(c) for c in m.FIELDS[:-1]]
    leaves = docs.select("doc_id", "source", m.leaf_digest(*now, F.col("text")).alias("leaf"),
                         m.leaf_digest(*now, changed).alias("claim"))
    return m.check_claims(m.dataset_manifest(leaves)).withColumn("proof", m.proof_digest())


@pytest.mark.parametrize("block_height", [1, 2, 8])
def test_equals_hashing_whole_levels(spark, monkeypatch, block_height):
    monkeypatch.setattr(m, "BLOCK_HEIGHT", block_height)
    rows = [(i, f"s{i % 2}", "en", i, f"text {i}\n", "x") for i in range(40)]
    rows += [(100 + i, None, None, None, None, None) for i in range(7)]
    rows += [(200, "é", "fr", 3, "déjà", "x"), (None, "s1", "en", 0, "", "x"),
             (3, "s1", "en", 3, "text 3\n", "x"), (4, "s0", "de", 1, "other", "x"),
             (5, "long", "en", 900_000, "word " * 180_000, "x")]
    got = proven(spark, rows).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == \
        brute_force(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_documents_fail(spark):
    rows = [(i, "s", "en", 1, "bad" if i % 5 == 0 else "good", None) for i in range(31)]
    got = {r.doc_id: r.verified for r in proven(spark, rows).collect()}
    assert got == {i: i % 5 != 0 for i in range(31)}


def test_one_document_and_none(spark):
    only = proven(spark, [(7, "s", "en", 1, "a", None)]).first()
    assert only.leaf == only.subroot == only.root and only.verified
    assert only.proof == digest("")
    assert proven(spark, []).collect() == []
