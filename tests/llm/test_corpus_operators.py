"""Corpus operators against brute-force versions on small rows made up for the tests,
with nulls, empty and repeated rows, ties, and columns named like the operators' own."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import decontamination, fingerprints, jaccard, language_model, lines, packing, quality, strings, toxicity, urls

SCHEMA = "doc_id long, text string, score double, _text string, part int"


def words(n, seed, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    base, passage = words(300, 1), " ".join(words(90, 2))
    near = [" ".join(w if random.Random(i * 1000 + j).random() > 0.02 else f"x{i}" for j, w in enumerate(base)) for i in range(14)]
    texts = [None, "", "  \n\t ", "one", "Éa " * 300, *near, near[0], near[0].upper(), passage, f"{passage} {' '.join(words(80, 3))}", f"{' '.join(words(60, 4))}\n{passage}\nend"]
    texts += ["\n".join([f"line {i}", "shared a", "shared b", "shared c", f"tail {i}"]) for i in range(3)]
    return [(i, t) for i, t in enumerate(texts)] + [(3, "one"), (None, "no key at all here ok"), (7, "same key other text")]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame([(k, t, 0.5, "clash", 1) for k, t in corpus], SCHEMA).repartition(3).cache()


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_near_duplicate_classes(documents, corpus):
    found = [shingles(t) for _, t in corpus]
    parent = list(range(len(corpus)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(found):
        for j, b in enumerate(found[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    expected = Counter()
    for i, (key, _) in enumerate(corpus):
        keys = [k for j, (k, _) in enumerate(corpus) if root(j) == root(i) and k is not None]
        expected[(key, len(found[i]), min(keys, default=None))] += 1
    got = jaccard.near_duplicate_classes(documents).select("doc_id", "n_shingles", "component").collect()
    assert Counter(map(tuple, got)) == expected


def test_string_dedup(documents, corpus):
    raw = [(k, (t or "").encode()) for k, t in corpus]
    starts = Counter(b[i : i + 400] for _, b in raw for i in range(len(b) - 399))
    expected = Counter()
    for key, b in raw:
        gone = set()
        for i in range(len(b) - 399):
            if starts[b[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        expected[(key, len(b), bytes(x for i, x in enumerate(b) if i not in gone))] += 1
    got = strings.without_repeated_strings(documents).select("doc_id", "n_bytes", "kept").collect()
    assert Counter((k, n, bytes(x)) for k, n, x in got) == expected


def test_suffix_order_sorts_rows():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 3, (500, 6)).astype(np.uint64)
    rows[::3] = rows[0]
    group = rng.integers(0, 4, 500)
    order = strings.suffix_order(group, rows)
    sorted_rows = [(int(group[i]), *map(int, rows[i])) for i in order]
    assert sorted_rows == sorted(sorted_rows) and sorted(order) == list(range(500))


def test_line_dedup_keeps_first_runs(documents, corpus):
    kept = {(r.doc_id, r.removed_lines): r.text for r in lines.without_repeated_lines(documents).collect()}
    last = max(k for k, _ in corpus if k is not None)
    assert kept[(last - 2, 0)].count("shared") == 3
    assert kept[(last, 3)] == "line 2\ntail 2"


def test_line_dedup_finds_passages_on_few_lines(spark):
    two = "\n".join(" ".join(words(n, n)) for n in (30, 33))
    assert all(len(line) < 200 for line in two.split("\n"))
    short_words = " ".join("abcdefghij"[i % 7] for i in range(55))
    few = "a short line\nand another"
    texts = [f"{p}\n{i} end" for p in (two, short_words, few) for i in range(2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(rows).collect()}
    assert got == {0: (texts[0], 0), 1: ("1 end", 2), 2: (texts[2], 0), 3: ("1 end", 1), 4: (texts[4], 0), 5: (texts[5], 0)}


def test_packing_round_trip(documents, corpus):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k"
    pieces = packing.pack(documents, path, length=64).collect()
    line = {}
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), "<u4")
        assert len(ids) == p.length
        for i, x in enumerate(ids):
            assert line.setdefault(p.sequence_id * 64 + p.offset + i, int(x)) == x
    assert sorted(line) == list(range(len(line)))
    assert len(line) == sum(p.length for p in pieces)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{path}.json")
    got = Counter(tokenizer.decode(x) for x in " ".join(str(line[i]) for i in sorted(line)).split(" 1 ") for x in [[int(y) for y in x.split()]])
    assert sum(got.values()) >= 1 and sum(1 for v in line.values() if v == 1) >= len(corpus)


def test_benchmark_passages(spark, documents, corpus):
    long = next(t for _, t in corpus if t and t.startswith("w") and len(t.split()) == 90)
    items = spark.createDataFrame([(10, " ".join(long.upper().split()[20:35])), (9, "one"), (8, None), (7, "never seen words")], "item_id long, text string")
    got = {(r.doc_id, r.n_words): r for r in decontamination.find_passages(documents, items).collect()}
    hits = [r for r in got.values() if "10" in r["items"]]
    assert len(hits) == 3 and all(sum(s["length"] for s in r.spans) == 15 for r in hits)
    assert got[(3, 1)]["items"] == ["9"] and got[(0, 0)]["items"] == []
    assert decontamination.find_passages(documents, items.limit(0)).filter(F.size("items") > 0).count() == 0


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    cases = {
        "http://Example.com/en/x": "example.com/en/", "https://a.www.example.com/en/?q": "www.example.com/en/", "http://example.com/fr/": "com/",
        "http://x.net/es/1": "net/es/", "http://x.net/e": None, "http://com.net/": None, "no scheme": None, None: None, "http://x.com": None, "http://myexample.com/en/": "com/",
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)] * 2, "page_id long, url string, key string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "verdict string, rule string")).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert r.rule == cases[r.url] and r.verdict == dict((b, a) for a, b in rules).get(r.rule, "allow")


def test_fingerprints(documents, corpus):
    got = fingerprints.with_next(documents, "text", {"tree": fingerprints.merkle_tree(F.col("text"))}).select("doc_id", "text", F.col("next.text").alias("next"), fingerprints.root(F.col("tree")).alias("root")).collect()
    order = sorted(corpus, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    following = Counter((k, t, order[(i + 1) % len(order)][1]) for i, (k, t) in enumerate(order))
    assert Counter((r.doc_id, r.text, r.next) for r in got) == following
    assert len({r.root for r in got}) == len({t or "" for _, t in corpus})


def test_language_model_beats_unigrams(documents, corpus):
    got = language_model.score_texts(documents, F.col("doc_id") % 4 != 0).collect()
    assert len(got) == len(corpus)
    assert all(np.isfinite(r.score) and r.n_known <= r.n_tokens for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert all(np.isfinite(r.score) for r in language_model.score_texts(documents, F.lit(False)).collect())


def test_every_word_has_its_own_bigrams(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), F.col("doc_id") % 4 != 0).collect()}
    lines_of = [["", *t.split(), ""] for t in texts]
    pairs = Counter(p for i, w in enumerate(lines_of) if i % 4 for p in zip(w, w[1:]))
    single, after = Counter(), {}
    for (h, w), n in pairs.items():
        single[w] += n
        after.setdefault(h, {})[w] = n
    tokens, once, twice = sum(single.values()), *(sum(n == r for n in single.values()) for r in (1, 2))
    new = min(0.5, once / tokens)
    unigram = lambda w: (1 - new) * single[w] / tokens if single[w] else new / max(1, once**2 / (2 * max(1, twice)))
    spectrum = Counter(min(n, language_model.DISCOUNTED + 2) for n in pairs.values())
    discounts = language_model.good_turing(np.array([spectrum[r] for r in range(language_model.DISCOUNTED + 3)]))
    kept = lambda n: n * (discounts[n - 1] if n <= language_model.DISCOUNTED else 1)

    def probability(h, w):
        seen = after.get(h, {})
        if w in seen:
            return kept(seen[w]) / (single[h] + 1)
        return (1 - sum(map(kept, seen.values())) / (single[h] + 1)) / (1 - sum(map(unigram, seen))) * unigram(w)

    for i, w in enumerate(lines_of):
        assert got[i].score == pytest.approx(sum(np.log10(probability(*p)) for p in zip(w, w[1:])))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w) - 1, sum(single[x] > 0 for x in w[1:]), tokens)


def test_a_repeated_phrase_does_not_fill_one_part(spark):
    texts = spark.createDataFrame([(i, "one phrase " * 5000) for i in range(40)], "doc_id long, _text string").withColumn("_train", F.lit(True)).coalesce(1)
    shared = spark.sparkContext.broadcast(language_model.unigrams(language_model.word_counts(texts)))
    dealt = texts.mapInArrow(language_model._deal(shared), language_model.PACKED).filter(F.col("kind") == language_model.BIGRAMS)
    assert dealt.agg(F.sum(F.length("a") + F.length("b") + F.length("c") + F.length("d"))).first()[0] < 2000


def test_backoff_is_normalised():
    size, counts = 5, {0: 3, 1: 1, 2: 7}
    unigram = np.array([0.3, 0.2, 0.25, 0.15, 0.1])
    discounts = language_model.good_turing(np.array([0, 9, 4, 2, 1, 1, 1, 0]))
    facts = np.zeros((size, language_model.DISCOUNTED + 2))
    facts[2, [2, 0]], facts[2, -2], facts[2, -1] = 1, 7, unigram[[0, 1, 2]].sum()
    weight = language_model.backoff_weights(facts, discounts)[2]
    seen = sum(c * (discounts[c - 1] if c <= language_model.DISCOUNTED else 1) / 12 for c in counts.values())
    assert seen + weight * unigram[[3, 4]].sum() == pytest.approx(1)


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        bad = i % 3 == 0
        text = " ".join(words(40, i) + (["blarg!!"] * 4 if bad else ["fine."] * 4))
        rows.append((i, text, int(bad)))
    rng.shuffle(rows)
    rows += [(900, None, None), (901, "", None), (901, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = documents.filter("doc_id < 300").select("doc_id", "label")
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        got = score(documents, fit(documents, labels, "label"), keep=("doc_id", "label")).collect()
        held_out = [r for r in got if r.label is not None and r.doc_id >= 300]
        assert np.mean([(r.score > 0.5) == (r.label == 1) for r in held_out]) > 0.9
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert score(documents.limit(0), fit(documents, labels.limit(0), "label")).count() == 0


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert jaccard.near_duplicate_classes(none).count() == 0
    assert strings.without_repeated_strings(none).count() == 0
    assert lines.without_repeated_lines(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert packing.pack(none, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k").count() == 0
    assert fingerprints.with_next(none, "text", {}).count() == 0


def test_bitmaps_of_long_sets_rule_out_pairs_just_below_the_limit():
    # Sets of 400 numbers, 335 of them shared: similarity 72 %.
    numbers = jaccard.mix(np.arange(465, dtype=np.uint64))
    a, b = jaccard.bitmap(numbers[:400]), jaccard.bitmap(numbers[65:])
    assert not jaccard.close(np.array([400]), np.array([400]), jaccard._differing([a], [b]))[0]
