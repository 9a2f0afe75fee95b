"""Ranked search and phrase mining on made-up texts, against plain Python."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import phrases, ranking
from tradelens.llm.phrases import _Filter

# All texts are made up for these tests.
WORDS = ["the", "Of", "red", "fox", "über", "runs", "a1", "jump's", "x", "日本", "blue", "sky"]


def made_up_texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "; ", "\x0b", " - "]
    texts = ["".join(draw.choice(WORDS[:draw.choice([3, 6, 12])]) + draw.choice(marks) for _ in range(draw.choice([0, 3, 40, 300])))
             for _ in range(n)]
    return [None, "", " .. ", "the", *texts, "the red fox runs. " * 30, "the red fox runs. " * 30, "long " * 50_000]


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("bucket,block", [(7, 8_000_000), (2000, 60)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(ranking, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block)
    texts = made_up_texts(1, 150)
    docs = [(i * 3 % 1000, t, "clash") for i, t in enumerate(texts)] + [(None, "blue sky", None)]
    items = [(1, "the Red fox"), (2, "blue blue SKY, unknown"), (3, None), (4, "..."), (5, "unknown"), (6, "日本 über a1"),
             (7, " ".join(WORDS)), (8, "long")]
    got = ranking.ranked_search(spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3),
                                spark.createDataFrame(items, "item_id long, text string"), top=9).collect()
    found = [(i, Counter(terms_of(t))) for i, t, _ in docs]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    size, tokens = len(found), sum(n for _, _, n in found)
    df = Counter(t for _, c, _ in found for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, c, n in found:
            m = 100 - 25 + 25 * n * size // tokens
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms_of(text) if t in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        want += [(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:9], 1)]
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == want and len(want) > 30


def test_search_without_rows(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "red fox")]))
    items = some.withColumnRenamed("doc_id", "item_id")
    assert ranking.ranked_search(none, items).count() == 0
    assert ranking.ranked_search(some, items.limit(0)).count() == 0


def test_pruned_documents_never_rank():
    """The bounds leave documents out, but none that belongs to the best."""
    draw = np.random.default_rng(2)
    scored = []
    items = [ranking._Item(0, np.arange(12), np.arange(12, 0, -1) ** 3, 5)]
    for bucket in range(40):
        impact = draw.integers(1, 1000 // (bucket + 1) + 2, (50, 12))
        lengths = np.sqrt((impact.astype(float) ** 2).sum(axis=1))
        ids = np.arange(50) + 50 * bucket
        ranking._search_bucket(items, ids, lengths, np.repeat(np.arange(50), 12), np.tile(np.arange(12), 50), impact.ravel(), 12)
        scored += list(zip((-(impact @ np.arange(12, 0, -1) ** 3)).tolist(), ids.tolist()))
    assert list(zip((-items[0].scores).tolist(), items[0].ids.tolist())) == sorted(scored)[:5]


def brute_collocations(rows, min_count: int, top: int):
    f, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            f.update((lang or "und", tuple(w[i:i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    kept = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= min_count}
    inside = {(lang, g[i:j]) for (lang, g), a in kept.items() for i in range(len(g)) for j in range(i + 1, len(g) + 1)
              if j - i < len(g) and f[lang, g[i:j]] == a}
    out = []
    for lang in total:
        own = []
        for (x, g), a in kept.items():
            if x == lang and (lang, g) not in inside:
                cuts = [(1000 * a * total[lang] // (f[lang, g[:k]] * f[lang, g[k:]]), k) for k in range(1, len(g))]
                score, k = min(cuts)
                own.append((-score, -a, " ".join(g).encode(), f[lang, g[:k]], f[lang, g[k:]]))
        out += [(lang, rank, g.decode(), -a, left, right, total[lang], -s)
                for rank, (s, a, g, left, right) in enumerate(sorted(own)[:top], 1)]
    return out


@pytest.mark.parametrize("bits,pairs,top", [(26, 4_000_000, 2000), (10, 500, 7)])
def test_collocations_equal_brute_force(spark, monkeypatch, bits, pairs, top):
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    monkeypatch.setattr(phrases, "PAIRS_AT_ONCE", pairs)
    rows = [(t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate(made_up_texts(4, 200))]
    rows += [("one two three four five six seven", "en")] * 12 + [("only pair", "fr")] * 10 + [("rare words here", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs, min_count=10, top=top).collect()))
    want = sorted(brute_collocations(rows, 10, top))
    assert got == want and len(want) > 20


def test_scores_past_64_bits(spark, monkeypatch):
    found = spark.createDataFrame([("en", "a b", 2, 10**13), ("en", "a", 1, 10**13 + 1), ("en", "b", 1, 2 * 10**13)],
                                  "lang string, phrase string, words int, n long")
    totals = spark.createDataFrame([("en", 9 * 10**13)], "lang string, total long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (found, totals))
    (row,) = phrases.collocations(None).collect()
    assert row.score == 1000 * 10**13 * 9 * 10**13 // ((10**13 + 1) * 2 * 10**13)


def test_no_phrases(spark):
    for rows in ([], [(None, "en"), ("", None), ("a b", "en")]):
        assert phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0


def test_a_filter_takes_little_more_memory_than_its_bits(spark):
    hashes = spark.range(200_000).select(F.xxhash64("id").alias("hash"))
    tracemalloc.start()
    found = _Filter(hashes, 200_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * found.cells.nbytes
    assert found.has(np.array([r.hash for r in hashes.limit(100).collect()]).astype(np.uint64)).all()
