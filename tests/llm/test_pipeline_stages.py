"""Stages of the corpus pipeline, one by one and together, on documents made up for the tests:
nulls, empty and repeated rows, and extra columns named like the operators' own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

EXTRA = {"score": "0.25", "_text": "'own'", "cut": "array(7)", "removed_lines": "-1", "_row": "doc_id * 10", "_times": "5", "items": "array('mine')", "n_words": "-2", "content": "'c'", "spans": "0"}


def sentence(n, seed):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [sentence(60, i) for i in range(40)]
    near = texts[0].split()
    near[5] = "changed"
    item = sentence(30, 99)
    shared = "\n".join(sentence(20, 200 + i) for i in range(3))
    texts += [" ".join(near), texts[1], f"{sentence(40, 50)} {item} {sentence(40, 51)}", f"{sentence(50, 52)}\n{shared}", f"{sentence(50, 53)}\n{shared}", None, "", "  ", "short"]
    rows = [(i, t, None if t is None else len(t)) for i, t in enumerate(texts)] + [(2, texts[2], len(texts[2]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = spark.createDataFrame([(i, int(i % 9 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, docs, texts


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:4])
def test_other_columns_pass_through(spark, corpus, name, stage):
    folder, docs, _ = corpus
    wide = docs.selectExpr("*", *[f"{value} AS {column}" for column, value in EXTRA.items()])
    out = stage(spark, wide, folder)
    assert out.columns == wide.columns and dict(out.dtypes) == dict(wide.dtypes)
    plain = stage(spark, docs, folder)
    assert sorted(map(str, out.select(*docs.columns).collect())) == sorted(map(str, plain.collect()))
    changed = out.filter(" OR ".join(f"NOT ({column} <=> {value})" for column, value in EXTRA.items()))
    assert changed.isEmpty() and not plain.isEmpty()
    assert stage(spark, wide.limit(0), folder).count() == 0


def kept(spark, corpus, stage):
    folder, docs, _ = corpus
    return sorted((r.doc_id, r.text, r.n_chars) for r in stage(spark, docs, folder).filter("doc_id IS NOT NULL").collect() if r.text is not None)


def test_one_document_of_each_group_stays(spark, corpus):
    ids = [r[0] for r in kept(spark, corpus, pipeline.one_of_near_duplicates)]
    # 40 is a near copy of 0, 41 one of 1, and row 2 is there twice.
    assert ids == [i for i in range(49) if i not in (40, 41, 45)]


def test_repeated_lines_go_and_lengths_follow(spark, corpus):
    found = {r[0]: r for r in kept(spark, corpus, pipeline.new_lines)}
    texts = corpus[2]
    assert found[43][1] == texts[43] and found[44][1] == texts[44].split("\n")[0]
    assert all(n == len(t) for _, t, n in found.values())


def test_documents_with_benchmark_passages_go(spark, corpus):
    ids = {r[0] for r in kept(spark, corpus, pipeline.without_benchmark)}
    assert 42 not in ids and len(ids) == 47


def test_all_stages(spark, corpus):
    pieces = pipeline.run(spark, corpus[0])
    tokens = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert tokens.filter("n <> all").isEmpty() and {40, 41, 42}.isdisjoint(r.doc_id for r in tokens.collect()) and tokens.count() > 20
