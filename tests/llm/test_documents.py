"""Corpus operators on small made-up documents, against plain Python."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradelens.llm import lm, ngram_join, packing
from tradelens.llm.language import identify_language, learn_languages
from tradelens.llm.licenses import scan_licences, word_rarity
from tradelens.llm.mixing import block_schedule, in_mixed_order, mix_sources, whole_units
from tradelens.llm.quality import good_documents, judge_quality, language_profiles, text_statistics
from tradelens.llm.sharding import stratified_shards

# All texts are made up for these tests.
PROSE = " ".join(f"the word{i} of page{i * 7 % 50} and line{i % 9}" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, source string, slot string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    parts = PROSE.split()
    texts = [None, "", " \t\n", "one", "One", "two words", PROSE, PROSE, PROSE.upper(),
             " ".join(parts[:150] + ["changed"] + parts[151:]), " ".join(parts[:-4]), " ".join(parts[200:]),
             " ".join(parts[100:] + parts[:100]), "a b c d e", "A B\nC\x0bD E", "a b c d e f", "é è É ü " * 30,
             PROSE + " " + " ".join(f"tail{i}" for i in range(3000)), "repeat this line\n" * 40, "x" * 5000, "** %% || " * 50]
    # The last is near to both others, which aren't near to each other.
    chain = [f"c{i}" for i in range(200)]
    texts += [" ".join(["new"] * 12 + chain[12:]), " ".join(chain[:-12] + ["other"] * 12), " ".join(chain)]
    rows = [(i * 3, t, ["en", "fr", None][i % 3], ["a", "a", None, "b"][i % 4], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, PROSE, "en", "a", None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size,percent,chunk", [(4, 85, 2_000_000), (5, 80, 2_000_000), (4, 85, 200)])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, size, percent, chunk):
    monkeypatch.setattr(ngram_join, "CHUNK_SHINGLES", chunk)
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = words_of(r.text)
        sets[r.doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    linked, low = Counter(), {i: i for i in sets}
    pairs = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in pairs:
        linked.update((a, b))
    for _ in sets:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    got = ngram_join.ngram_jaccard_join(docs, words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(s), low[i]) for i, s in sets.items()}
    assert len(pairs) > 5 and len(got) == docs.count()
    if chunk > 200:
        kept = ngram_join.keep_first_of_each_class(docs, words=size, percent=percent)
        assert {r.doc_id for r in kept.collect()} == {i for i in sets if low[i] == i} | {None}
        assert kept.columns == docs.columns


def test_shared_passages_do_not_tie_unlike_documents(spark):
    passages = [" ".join(f"p{k}-{i}" for i in range(60)) for k in range(6)]
    rows = []
    for k in range(40):
        own = " ".join(f"w{k}-{i}" for i in range(200))
        text = f"{passages[k % 6]} {own} {passages[(k + 1) % 6]}"
        rows += [(k, text)] + [(100 + k, text + " more")] * (1 + k % 2) * (k < 10)
    docs = spark.createDataFrame(rows, "id long, text string")
    blocks = ngram_join._blocks_by_rarest(docs, 5, 80).collect()
    assert sorted(map(tuple, blocks)) == sorted((i, i % 100) for i in [*range(10), *range(100, 110)])


def test_repeated_rows_keep_their_links(spark):
    rows = []
    for k, size in enumerate((12, 25, 50, 100, 200)):
        for n in range(10):
            base, words = 1000 * k + 10 * n, [f"w{k}-{n}-{i}" for i in range(size + 3)]
            rows += [(base + 1, " ".join(words))] * (5 if size > 100 else 2) + [(base + 2, " ".join([*words, "more"]))]
            # The smallest id has one signature of the repeated row at most.
            rows += [(base, " ".join([*words[:size // 2], *(f"x{k}-{n}-{i}" for i in range(size))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = ngram_join.ngram_jaccard_join(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id, r.n_links) for r in got} == {
        (i, i if i % 10 == 0 else i - i % 10 + 1, int(i % 10 > 0)) for i, _ in rows}


def test_one_row_of_a_repeated_id_stays(spark):
    rows = [(1, PROSE, "b"), (1, PROSE, "a"), (1, PROSE + " end", "c"), (2, PROSE, "a"), (3, "one two", "x"), (3, "one two", "x"),
            (4, " ", "x"), (4, None, "x"), (5, "", "x"), (5, "other words", "x"), (None, PROSE, "x"), (None, PROSE, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = ngram_join.keep_first_of_each_class(docs)
    assert Counter(map(tuple, got.collect())) == Counter([rows[2], rows[4], *rows[6:]])


def test_schedule_is_never_a_block_off():
    units = whole_units({"a": 0.5, "b": 0.3, None: 0.15, "c": 0.05}, 200)
    done: Counter = Counter()
    for source, block, release, deadline, slot in block_schedule(units):
        assert release <= slot < deadline and block == done[source]
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * u / 200) < 1 for s, u in units.items())
    assert done == units


def test_mixing_places_every_row_once(docs, empty):
    rows = mix_sources(docs, {"a": 3.0}, block_bytes=500).select("row.doc_id", "slot", "release", "deadline").collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert all(r.release <= r.slot < r.deadline for r in rows)
    assert in_mixed_order(docs).columns == docs.columns
    assert mix_sources(empty).count() == 0


def test_shards_hold_the_mixture(spark, docs, empty):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") % 4 == 0, "rare").otherwise("hot").alias("source"))
    got = stratified_shards(rows, 7).collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(n))
        assert abs(sum(r.source == "rare" for r in own) - n / 4) <= 1
    odd = stratified_shards(docs, 16).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert len(odd) == docs.count()
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in odd)
    assert stratified_shards(empty).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = f"file://{folder}/byte_bpe_50k.json"
    more = [(-1, "text with <|endoftext|> inside"), (-2, " " * 1_000_000 + "end")]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(more, "doc_id long, text string"))
    got = packing.pack_documents(docs, vocabulary, length=64).collect()
    want = Counter()
    for r in docs.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[r.doc_id, piece, a, b - a, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a:b]))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    places: dict[int, list] = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert len(places) <= math.ceil(sum(r.length for r in got) / 64) + 1
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_packed_sequences_follow_the_mixed_stream(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", 20)
    # Both sources have about the same size, so half of any stretch is from each.
    rows = [(i, " a" * 900, "long") for i in range(100)] + [(1000 + i, " b" * 90, "short") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = corpus_pipeline.packing(spark, corpus_pipeline.source_mix(spark, docs, ""), "").collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    ids = sorted({r.sequence_id for r in got})
    for i in range(0, len(ids) - 40, 40):
        own = [r for r in got if ids[i] <= r.sequence_id < ids[i + 40]]
        share = sum(r.length for r in own if r.doc_id < 1000) / sum(r.length for r in own)
        assert 0.3 < share < 0.7
    places = Counter()
    for r in got:
        places[r.sequence_id] += r.length
    assert max(places.values()) <= 1024 and len(ids) < 1.1 * sum(places.values()) / 1024 + 1


def test_language_of_held_out_texts(spark, docs, empty):
    en, fr = "the cat sat on this mat with their hats".split(), "le chat est sur cette table avec des chapeaux".split()
    rows = [(i, " ".join((en if i % 2 else fr)[j * i % 9] for j in range(1, 9)), "en" if i % 2 else "fr") for i in range(60)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("the hats sat")[0] == "en" and model.predict("chats chapeau")[0] == "fr"
    got = {r.doc_id: r for r in identify_language(docs, model).select("row.doc_id", "row.text", "lang_pred", "score").collect()}
    assert len(got) == docs.count()
    for r in got.values():
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1
    assert learn_languages(empty).predict("word") == ("und", 0.0)
    assert all(model.predict(x)[0] == "und" for x in ("½", "²", "Ⅷ", "_1"))


def test_texts_in_unlearned_languages_are_rejected(spark):
    en = "the cat sat on this mat with their hats and then went to sleep in a warm room near our old house".split()
    fr = "le chat est sur cette table avec des chapeaux et puis il va dormir dans une chambre chaude de la maison".split()
    rows = [(i, " ".join((en if i % 2 else fr)[j * (i % 5 + 1) % 21] for j in range(12)), "en" if i % 2 else "fr")
            for i in range(60)]
    finnish = "suomen kesä on lyhyt mutta valoisa ja ihmiset viettävät paljon aikaa järvien rannoilla uiden"
    rows += [(100, finnish, None), (101, finnish + " ja saunoen", "en"), (102, "the old cat went to sleep", None),
             (103, "le chat va dormir", None), (104, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.language_id(spark, docs, "").collect()}
    assert got == {**{r[0]: r[2] for r in rows[:60]}, 102: "en", 103: "fr"}


def test_rare_languages_are_learned_from_large_corpora(spark):
    rows = [(f"the cat number {i} sat here", "en") for i in range(3000)] + [("le chat est sur cette table", "fr")] * 2
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), max_documents=100)
    assert model.languages == ["en", "fr"] and model.predict("le chat est sur")[0] == "fr"
    assert model.counts[0]["le"] == [0, 2] and 50 < model.counts[0]["the"][0] < 200


def test_licence_notices(spark, empty):
    rows = [(1, "x. Under the MIT License, under the MIT-licence; under the mit license"), (2, None), (3, "no licence"),
            (4, "This is licensed under the GNU General Public License."), (5, "Apache License, Version 2.0 and CC BY-NC"),
            (6, "permission " * 3000 + "is hereby granted, free"), (7, "the license mit under the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in scan_licences(docs, word_rarity(docs)).select("row.doc_id", "*").drop("row").collect()}
    assert got[1][1:6] == (2, 1, 9, "mit", "mit") and got[5][1:6] == (2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert got[2] == (0, 0, None, None, "", "", 0.0) and got[4][4:6] == ("", "gpl")
    assert all(got[i][4:6] == ("", "") for i in (3, 6, 7)) and got[6][0] == 3004
    assert scan_licences(empty, word_rarity(empty)).count() == 0


def test_quality_counts_and_verdict(docs, empty):
    stats = text_statistics(docs)
    got = judge_quality(stats, language_profiles(stats)).select("row.doc_id", "*").collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got:
        t = texts[r.doc_id]
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {i + j for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert len(got) == docs.count() and {r.kept for r in got} == {True, False}
    assert good_documents(docs).columns == docs.columns and good_documents(empty).count() == 0


def test_quality_filter_reads_counts_instead_of_repeating_them(docs):
    stats = text_statistics(docs)
    kept = judge_quality(stats, {}).where("kept")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("regexp" in line for line in filters)


def test_quality_of_texts_in_other_scripts(spark):
    russian = " ".join(f"слово{i} и дом{i * 7 % 50} на улице{i % 9}" for i in range(60))
    rows = [(1, russian, "ru"), (2, russian + " конец", None), *((i, PROSE + f" {i}", "en") for i in range(3, 9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in good_documents(docs).collect()} == set(range(1, 9))


@pytest.mark.parametrize("held", [300_000, 5])
def test_word_scores_equal_brute_force(docs, monkeypatch, held):
    monkeypatch.setattr(lm, "HELD_WORDS", held)
    got = lm.score_documents(docs, F.col("doc_id") % 2 == 0).select("row.doc_id", "*").collect()
    counts = Counter(w for r in docs.collect() if r.doc_id is not None and r.doc_id % 2 == 0 for w in [*words_of(r.text), None])
    n, texts = sum(counts.values()), {r.doc_id: r.text for r in docs.collect()}
    for r in got:
        own = [*words_of(texts[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(got) == docs.count()


def test_every_token_trains_the_recurrent_model(spark):
    lengths = [1, 2, 31, 32, 33, 64, 65, 200]
    ends = np.append(0, np.cumsum(lengths))
    found = np.concatenate([lm.training_windows(np.arange(ends[-1]), ends, turn).ravel() for turn in range(lm.ROUNDS)])
    assert sorted(found[found >= 0]) == list(range(ends[-1]))
    assert lm.training_windows(np.zeros(0, np.int64), np.zeros(1, np.int64), 0).shape == (0, lm.WINDOW)


def test_short_texts_train_the_recurrent_model(spark):
    # Each word follows from the one before, which word counts alone don't show.
    docs = spark.createDataFrame([(i, ["red apple", "blue sky"][i // 2 % 2] + " now" * (i % 2)) for i in range(4000)]
                                 + [(-1, "red apple"), (-2, "red sky")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in lm.score_documents(docs, F.col("doc_id") >= 0).where("row.doc_id < 0")
           .select("row.doc_id", "base_score", "score").collect()}
    assert abs(got[-1].base_score - got[-2].base_score) < 0.01 and got[-1].score > got[-2].score + 0.1


def test_scores_without_texts_to_learn_from(docs, empty):
    assert {r.n_known for r in lm.score_documents(docs, F.lit(False)).collect()} == {0}
    assert lm.score_documents(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_no_link_between_short_texts_is_lost(size, percent):
    """Every two linked sets share a signature, however few shingles they have."""
    draw = np.random.default_rng(size)
    checked = 0
    for n in range(1, 45):
        for _ in range(300):
            left = np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64))
            gone = int(draw.integers(0, n * (100 - percent) // percent + 1))
            right = np.sort(np.concatenate([draw.permutation(left)[gone // 2:], draw.integers(0, 1 << 63, gone - gone // 2).astype(np.uint64)]))
            both = len(np.intersect1d(left, right))
            if not both or 100 * both < percent * (len(left) + len(right) - both):
                continue
            found, row, needed = ngram_join._signatures(np.concatenate([left, right]), np.cumsum([0, len(left), len(right)]), percent)
            shared = len(np.intersect1d(found[row == 0], found[row == 1]))
            assert shared >= max(needed), (n, gone)
            checked += 1
    assert checked > 5000


def test_texts_that_differ_by_one_word_are_linked(spark):
    rows = [(10 * i + j, " ".join(f"w{i}-{k}" for k in range(10 - j))) for i in range(500) for j in range(2)]
    got = ngram_join.ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i // 10 * 10) for i, _ in rows}


def test_duplicates_go_whatever_the_columns_are_called(spark):
    rows = [(1, PROSE, True, "x"), (2, PROSE, False, "y"), (3, "other words", True, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, worded boolean, component_id string")
    got = ngram_join.keep_first_of_each_class(docs)
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == [rows[0], rows[2]]


def test_characters_are_counted_not_bytes(spark):
    stats = text_statistics(spark.createDataFrame([("a" * 400 + "中" * 400, None)], "text string, lang string")).first()
    assert stats.classes[:2] == [400.0, 400.0]
