"""Operators against plain versions over whole small tables: packing, benchmark passages, URL
rules, repeated lines and the likeness of fingerprints."""

import hashlib
import os
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import jobs, lines, urls

LOWER = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def read(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def test_packed_pieces_hold_the_tokenizer_ids(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in read(spark, odd, "documents", "doc_id", "text")}
    pieces = jobs.packed_sequences(spark, odd).collect()
    taken = Counter()
    for p in pieces:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert len(own) == p.length and p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        taken.update((p.doc_id, i) for i in range(p.start, p.start + p.length))
    assert len(taken) == sum(map(len, ids.values())) and set(taken.values()) == {1}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048 and sum(n < 2048 for n in filled.values()) <= 1


def test_benchmark_hits_match_plain_search(spark, odd):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", LOWER(text))
    windows = {}
    for item, text in read(spark, odd, "benchmark", "item_id", "text"):
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    expected = Counter()
    for key, text in read(spark, odd, "documents", "doc_id", "text"):
        w, hit, items = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                found = windows.get(tuple(w[i : i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        expected[(key, len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))] += 1
    assert Counter(map(tuple, jobs.benchmark_passages(spark, odd).collect())) == expected
    assert sum(k[-1] for k in expected) > 10


def test_url_verdicts_match_plain_rules(spark, odd):
    rules = {tuple(rule.split("/", 1)): (verdict, rule) for verdict, rule in jobs.URL_RULES}
    got = {r.page_id: r for r in jobs.url_verdicts(spark, odd).collect()}
    pages = dict(read(spark, odd, "pages", "page_id", "url"))
    assert got.keys() == pages.keys()
    for page, url in pages.items():
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = LOWER(host)
        fits = [(len(h) + len(p), rule) for (h, p), (_, rule) in rules.items() if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        best = max(fits, default=(0, None))[1]
        assert (got[page].host, got[page].path, got[page].rule) == (host, path, best), quote(url or "")
        assert best is None or got[page].verdict == next(v for v, rule in jobs.URL_RULES if rule == best)


def test_repeated_runs_of_lines_match_plain_search(spark):
    import random

    rng = random.Random(12)
    texts = ["\n".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randrange(1, 14))) for _ in range(60)] + [None, "", "\n\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(table).collect()}
    seen, expected = set(), {}
    for key, text in enumerate(texts):
        w = (text or "").split("\n")
        filled, gone = [i for i, x in enumerate(w) if x], set()
        for a in range(len(filled) - 2):
            run = tuple(w[i] for i in filled[a : a + 3])
            if run in seen:
                gone.update(range(filled[a], filled[a + 2] + 1))
            seen.add(run)
        expected[key] = (text if not gone else "\n".join(x for i, x in enumerate(w) if i not in gone), len(gone))
    assert got == expected and sum(n for _, n in expected.values()) > 50


def test_likeness_follows_the_share_that_stayed(spark, odd):
    rows = jobs.document_fingerprints(spark, odd).filter(F.col("n_chars") > 0).collect()
    texts = {k: t or "" for k, t in read(spark, odd, "documents", "doc_id", "text")}
    order = sorted(texts)
    for i, key in enumerate(order):
        following = texts[order[(i + 1) % len(order)]]
        cut = len(texts[key]) // 4
        texts[key, "edited"] = texts[key][: len(texts[key]) - cut] + following[:cut]
    for r in rows:
        assert r.edited_sha256 == hashlib.sha256(texts[r.doc_id, "edited"].encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if r.fingerprint == r.edited_fingerprint:
            assert r.near_edited == 1
    assert np.mean([r.near_edited for r in rows]) > np.mean([r.near_next for r in rows]) + 0.2
