"""The whole pipeline on a small archive."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import exact_copies
from paddock.llm.packing import text_lengths
from paddock.llm.shared import land, read_corpus


def test_stages_keep_clean_documents(spark, sf_dir):
    docs = read_corpus(spark, sf_dir, "documents")
    labels = read_corpus(spark, sf_dir, "labels").collect()
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = land(stage(spark, docs, sf_dir))
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = [r.doc_id for r in labels if not r.toxic]
    good = [r.doc_id for r in labels if r.quality and r.doc_id in kept[0]]
    assert sum(i in kept[0] for i in clean) > 0.97 * len(clean)
    assert sum(i in kept[1] for i in good) > 0.97 * len(good)
    assert docs.select("text").distinct().count() == docs.count()
    bins = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()
    assert {i for b in bins for i in b.doc_ids} == kept[-1]
    chars = sum(r.length or 0 for r in text_lengths(docs).collect())
    assert sum(len(b.text) for b in bins) == chars + len(kept[-1])


def test_run_on_files(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.001")
    assert corpus_pipeline.run(spark, folder).columns == ["bin_id", "doc_ids", "text"]


def test_stages_with_null_ids_and_repeated_rows(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.001")
    docs = read_corpus(spark, folder, "documents")
    stages = dict(corpus_pipeline.STAGES)
    # Ids are taken away from every third document, and every row is there twice.
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 != 0, F.col("doc_id")))
    odd = land(odd.union(odd))
    texts = Counter(r.text or "" for r in odd.select("text").collect())
    for name in ("toxicity", "quality"):
        left = stages[name](spark, odd, folder).select("doc_id", "text").collect()
        kept = Counter(r.text or "" for r in left)
        assert any(r.doc_id is None for r in left)
        assert all(n == texts[text] for text, n in kept.items())
    once = land(stages["exact copies"](spark, odd, folder))
    assert Counter(r.text or "" for r in once.collect()) == Counter(set(texts))
    groups = exact_copies.exact_copies(odd)
    assert groups.count() == odd.count() and groups.filter("kept").count() == len(texts)
    near = land(stages["near copies"](spark, odd, folder))
    assert near.count() == stages["near copies"](spark, docs, folder).count()
    assert near.filter("doc_id is null").count() > 0
    bins = stages["packing"](spark, odd, folder).collect()
    assert sum(len(b.text) for b in bins) == sum((len(t) + 1) * n for t, n in texts.items())
    ids = Counter(r.doc_id for r in odd.select("doc_id").collect())
    assert Counter(i for b in bins for i in b.doc_ids).keys() == ids.keys()
