"""Tokenizer round trips, vector codes and draws against plain versions, on small rows made
up for the tests, with nulls, empty and repeated rows, ties and clashing column names."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import bpe, jobs, resampling, vector_codes

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k"


# ---- tokenizer ------------------------------------------------------------------------


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{PATH}.json")


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    runs = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("ab", "theiranon", "é漢字ß", "0123456789", "=-", " \n", "\n", "abc'") for n in (30, 333)]
    mixed = ["".join(rng.choice([*runs[::3], " it's", "  ", "\n\n", "<|endoftext|>", " word", "😀", "\u0000", "<|endof"]) for _ in range(12)) for _ in range(40)]
    return [None, "", " ", "one", "<|endoftext|>", *runs, *mixed, mixed[0], runs[0]]


@pytest.mark.parametrize("long", [1, 7, 100, bpe.LONG])
def test_ids_are_those_of_the_library(spark, library, odd_texts, long):
    rows = [(i % 50, t, "clash", 1) for i, t in enumerate(odd_texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(3)
    codec = bpe.Codec(PATH, long)
    got = Counter((r.doc_id, tuple(np.frombuffer(bytes(r.ids), "<u4").tolist()), r.text) for r in codec.decode(codec.encode(table)).collect())
    expected = Counter()
    for key, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[(key, tuple(ids), library.decode(ids, skip_special_tokens=False))] += 1
        assert library.decode(ids, skip_special_tokens=False) == (text or "")
    assert got == expected
    assert codec.encode(table.limit(0)).count() == 0


def test_joins_repair_what_halves_got_wrong(library):
    tokenizer = bpe.Tokenizer(open(f"{PATH}.json").read(), open(f"{PATH}.tiktoken", "rb").read())
    rng, repaired = random.Random(6), 0
    for _ in range(300):
        text = "".join(rng.choice("aehintrs") for _ in range(rng.randrange(2, 200)))
        cut = rng.randrange(1, len(text))
        left, right = (list(tokenizer.piece(x)) for x in (text[:cut], text[cut:]))
        whole = library.encode(text).ids
        repaired += left + right != whole
        assert tokenizer.join(left, right, window=1) == whole
    assert repaired > 100


def test_ids_that_cannot_be_text(spark, library):
    ids = [np.array(x, "<u4").tobytes() for x in ([155, 220], [50256, 4_000_000_000, 64], [])] + [None]
    table = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids binary")
    got = {r.doc_id: r.text for r in bpe.Codec(PATH).decode(table).collect()}
    assert got == {0: library.decode([155, 220], skip_special_tokens=False), 1: "<|endoftext|>a", 2: "", 3: None}


# ---- vector codes ---------------------------------------------------------------------


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = [[math.floor(1024 * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[w[p * width : (p + 1) * width] for p in range(parts)] for w in whole]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        members = [[[] for _ in books[p]] for p in range(parts)]
        for row in cut:
            for p in range(parts):
                members[p][nearest(row[p], p)[1]].append(row[p])
        books = [[[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(members[p], books[p])] for p in range(parts)]
    best = [[nearest(row[p], p) for p in range(parts)] for row in cut]
    return [[i for _, i in b] for b in best], [sum(d for d, _ in b) for b in best], books


@pytest.mark.parametrize("scale", [1, 500])
def test_codes_match_plain_search(spark, scale):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, scale) for _ in range(8)] for _ in range(90)]
    vectors += [vectors[5]] * 20 + [[-x for x in vectors[6]], [0.0] * 8]
    rows = [(i, v, None if i % 5 == 0 else i % 3, "clash") for i, v in enumerate(vectors)]
    bad = [(-1, None, 1, ""), (-2, [1.0] * 7 + [math.nan], 1, ""), (-3, [None] + [1.0] * 7, 1, ""), (-4, [math.inf] * 8, 1, ""), (500, [1.0] * 4, 1, "")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int, codes string").repartition(4)
    coded, books = vector_codes.compress(table, entries=12)
    codes, errors, expected = plain_codes(vectors, 4, 12, 4)
    assert books.entries.tolist() == expected
    sums = Counter()
    for (_, _, label, _), e in zip(rows, errors):
        sums[label] += e
    got = {r.vec_id: (list(r.codes), r.error, r.label_error) for r in coded.collect()}
    assert got == {i: (codes[i], errors[i], sums[rows[i][2]]) for i in range(len(rows))}


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, None), (1, [0.5] * 4, None), (2, [0.25] * 4, 7)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table)
    assert books.entries.shape == (4, 3, 1) and sorted((r.vec_id, bytes(r.codes), r.error) for r in coded.collect()) == [(1, bytes(4), 0), (1, bytes(4), 0), (2, bytes([2] * 4), 0)]
    assert vector_codes.compress(table.limit(0))[0].count() == 0


# ---- draws ----------------------------------------------------------------------------


def plain_buckets(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draws_match_a_plain_version(spark, longest):
    rng = random.Random(longest)
    word = lambda: rng.choice(["Tree", "house", "Éa", "x9", "漢字", "a", "b", "c"]) + rng.choice([" ", "-", "\n", "\u0000", ". "])
    texts = ["".join(word() for _ in range(rng.randrange(60))) for _ in range(150)] + [None, "", "...", "one"]
    rows = [(i, t, 0, "clash") for i, t in enumerate(texts)] + [(7, texts[7], 0, ""), (None, texts[8], 0, "")]
    target = ["tree house tree " * 5, None, "a b c"]
    buckets = 50
    count = lambda found: [Counter(b for t in found for b in plain_buckets(t, longest, buckets)[1])[b] for b in range(buckets)]
    s, t = count([r[1] for r in rows]), count(target)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    expected = []
    for key, text, *_ in rows:
        words, found = plain_buckets(text, longest, buckets)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found)
        expected.append((key, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((-r[4], -1 if r[0] is None else r[0], i) for i, r in enumerate(expected) if r[1] >= 20)
    ranks = {i: n + 1 for n, (_, _, i) in enumerate(eligible[: len(eligible) * 30 // 100])}
    table = spark.createDataFrame(rows, "doc_id long, text string, score int, key string").repartition(5)
    items = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.resample(table, items, longest, buckets, percent=30).collect()
    drop = lambda r: (r[:5], r[5] if r[0] != 7 else r[5] is None)
    assert Counter(drop(tuple(r)) for r in got) == Counter(drop((*r, ranks.get(i))) for i, r in enumerate(expected))
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(ranks) + 1)) and len(ranks) > 5


def test_draws_from_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, None)], none.schema)
    assert resampling.resample(none, some).count() == 0
    assert [(r.weight, r.rank) for r in resampling.resample(some, none).filter("doc_id = 2").collect()] == [(0, None)]


# ---- jobs -----------------------------------------------------------------------------


def test_digests_of_the_jobs(spark, data_dir, library):
    tables = str(data_dir / "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in jobs.token_round_trip(spark, tables).collect()}
    assert got.keys() == texts.keys()
    for key in list(texts)[::7]:
        ids = library.encode(texts[key], add_special_tokens=False).ids
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), texts[key].encode())]
        assert [got[key].n_tokens, got[key].ids_sha256, got[key].decoded_sha256] == [len(ids), *digests]

    vectors = sorted((r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").filter(vector_codes.usable("embedding")).collect())
    codes, errors, books = plain_codes([v for _, v in vectors], 4, 256, 0)
    coded = {r.vec_id: r for r in jobs.vector_codes_and_errors(spark, tables).collect()}
    assert sorted(coded) == [k for k, _ in vectors] and all(re.fullmatch("[0-9a-f]{8}", r.code) for r in coded.values())
    assert sum(r.error for r in coded.values()) <= sum(errors) and len({r.codebooks_sha256 for r in coded.values()}) == 1
    drawn = jobs.drawn_like_benchmark(spark, tables)
    assert drawn.count() == len(texts) and drawn.filter(F.col("rank").isNotNull()).count() > 0
