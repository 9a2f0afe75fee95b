"""Phrases whose words stand together more often than by chance.

Phrases are counted in a weighted de Bruijn graph.  Its nodes are runs of words,
and each of its edges is one of the longest phrases, which joins the node that it
begins with to the node that it ends with.

1. A phrase can't be frequent unless each pair of neighbouring words in it is.
   Texts are therefore cut between words that aren't a frequent pair.
2. Every place in what remains gives one edge: the longest phrase that begins
   there.  Only edges are counted over the corpus.
3. A shorter phrase occurs as often as the edges that leave it together, and
   where it ends a piece and no edge can leave.  Each length follows from
   the next longer one.
4. Where a frequent phrase only ever goes on in one way, or is only ever
   reached in one way, the path doesn't branch, and the longer phrase stands
   for the shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.words import folded_values, mix, text_slices, word_hashes, word_starts
from tradelens.llm.work import saved

LONGEST = 5
PAIRS_AT_ONCE = 1_000_000
FILTER_BITS = 26
NO_LANGUAGE = "und"
_U = np.uint64
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_APART = _ENDS.copy()
_APART[[9, 32]] = True
_VALUES = folded_values(_APART)
_BETWEEN = bytes(np.flatnonzero(_APART).tolist())


def _worded(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of whole texts: bytes, where words begin, their hashes, which
    differ by language, if the next word stands in the same piece, and the
    language of each."""
    languages = pc.dictionary_encode(pc.fill_null(batch.column("lang"), NO_LANGUAGE))
    names = np.array(languages.dictionary.to_pylist(), dtype=object)
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], dtype=_U)
    codes = languages.indices.to_numpy()
    for row, data, bounds in text_slices(batch.column("text")):
        starts, first = word_starts(data, bounds, _APART)
        own = np.repeat(codes[row:row + len(bounds) - 1], np.diff(first))
        words = mix(word_hashes(data, starts, _VALUES) + salts[own] if len(starts) else np.zeros(0, _U))
        piece = np.append(0, np.cumsum(_ENDS[data]))[starts]
        joined = np.zeros(len(starts), dtype=bool)
        joined[:-1] = piece[1:] == piece[:-1]
        joined[first[1:][first[1:] > 0] - 1] = False
        yield data, starts, words, joined, names, own


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often neighbouring words stand together, a million places at a time, which
    bounds the memory of a task."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        both = np.concatenate(waiting, axis=1)
        waiting.clear()
        _, at, n = np.unique(mix(both[0] * _U(0xD6E8FEB86659FD93) + both[1]), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(both[0, at].view(np.int64)), pa.array(both[1, at].view(np.int64)),
                                           pa.array(n)], names=["a", "b", "n"])

    for batch in batches:
        for _, _, words, joined, _, _ in _worded(batch):
            at = np.flatnonzero(joined)
            waiting.append(np.stack([words[at], words[at + 1]]) if len(at) else np.zeros((2, 0), _U))
            if sum(x.shape[1] for x in waiting) > PAIRS_AT_ONCE:
                yield counted()
    if waiting:
        yield counted()


class _Filter:
    """Set of hashes in at most 2 ^ FILTER_BITS bits.  It holds every hash that
    was put in; the more there are, the more others it seems to hold.

    Its cells are fetched as Arrow columns, as a million rows of Python objects
    would take many times the space of the filter."""

    def __init__(self, hashes: DataFrame, members: int):
        self.bits = min(FILTER_BITS, max(10, (16 * members).bit_length()))
        slot = F.col("hash").bitwiseAND(F.lit((1 << self.bits) - 1))
        rows = (hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell"))
                .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow())
        self.cells = np.zeros(1 << (self.bits - 6), dtype=np.int64)
        self.cells[rows["cell"].to_numpy()] = rows["bits"].to_numpy()

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes & _U((1 << self.bits) - 1)).astype(np.int64)
        return (self.cells[slot >> 6] >> (slot & 63)) & 1 == 1


def _pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a ^ (b << _U(1))


def _edges(pairs: _Filter, singles: _Filter, longest: int):
    """Rows (lang, phrase, n): edges; counts of single words that are part of a
    frequent pair; and without a phrase, counts of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, words, joined, names, own in _worded(batch):
                if not len(starts):
                    continue
                places = np.arange(len(starts))
                joined[:-1] &= pairs.has(_pair_hash(words[:-1], words[1:]))
                cut = np.minimum.accumulate(np.where(joined, len(starts), places)[::-1])[::-1]
                more = np.minimum(cut - places, longest - 1)
                one = np.flatnonzero(singles.has(words))
                at = np.flatnonzero(more)
                gram = words[at]
                for j in range(1, longest):
                    on = more[at] >= j
                    gram[on] = mix(gram[on] * _U(0xD6E8FEB86659FD93) + words[at[on] + j] + _U(j))
                raw = data.tobytes().lower()
                phrases, languages, counts = [], [], []
                for grams, where in ((words[one], one), (gram, at)):
                    _, first, n = np.unique(grams, return_index=True, return_counts=True)
                    begin, last = where[first], where[first] + (more[where[first]] if grams is gram else 0)
                    upto = np.append(starts, len(data))[last + 1]
                    # What stands after the last word and before the next one isn't part of it.
                    phrases += [b" ".join(raw[a:b].rstrip(_BETWEEN).split()) for a, b in zip(starts[begin].tolist(), upto.tolist())]
                    languages.append(own[begin])
                    counts.append(n)
                every = np.bincount(own, minlength=len(names))
                languages = names[np.concatenate([*languages, np.arange(len(names))])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(languages, pa.string()), pa.array([x.decode() for x in phrases] + [None] * len(names), pa.string()),
                     pa.array(np.concatenate([*counts, every]))], names=["lang", "phrase", "n"])
    return run


def phrase_counts(docs: DataFrame, min_count: int = 100, longest: int = LONGEST, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of each language as (lang, phrase, words, n), single
    words included, and all words of each as (lang, total).

    A single word is counted if it is part of a frequent pair.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    frequent = saved(rows.mapInArrow(_pairs, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= min_count).select("a", "b"), "frequent-pairs")
    members = frequent.count()
    pairs = _Filter(frequent.select(F.col("a").bitwiseXOR(F.shiftleft("b", 1)).alias("hash")), members)
    singles = _Filter(frequent.select(F.explode(F.array("a", "b")).alias("hash")), members)
    edges = saved(rows.mapInArrow(_edges(pairs, singles, longest), "lang string, phrase string, n long")
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                  .withColumn("words", F.size(F.split("phrase", " "))), "phrase-edges")
    flow, levels = edges.where(F.col("words") == longest), []
    for words in range(longest, 1, -1):
        if words < longest:
            shorter = flow.select("lang", F.substring_index("phrase", " ", words).alias("phrase"), "n")
            flow = (shorter.union(edges.where(F.col("words") == words).select("lang", "phrase", "n"))
                    .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
        levels.append(flow.select("lang", "phrase", F.lit(words).alias("words"), "n"))
    single = edges.where("phrase is not null and words = 1").select("lang", "phrase", "words", "n")
    counts = reduce(DataFrame.union, levels, single).where(F.col("n") >= min_count)
    return counts, edges.where("phrase is null").select("lang", F.col("n").alias("total"))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, longest: int = LONGEST,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language that score highest.

    Phrases have 2 to ``longest`` words and occur ``min_count`` times or more.
    With a occurrences, among n words, a phrase cut into parts with l and r
    occurrences scores 1000 * a * n / (l * r), rounded down; its lowest
    score counts, for equal scores that of the earliest cut.  A phrase inside
    a longer one that is as frequent is left out.

    Returns (lang, rank, phrase, a, l, r, n, score).  A-Z are lower-cased.
    Phrases don't cross punctuation or line ends.  A null language is ``und``;
    null and empty texts have no words; repeated rows count each time.
    """
    found, totals = phrase_counts(docs, min_count, longest, text_col, lang_col)
    counts = saved(found, "phrase-counts")
    several = counts.where("words > 1")
    # Frequencies can't rise with length, so a longer phrase as frequent as this one goes through one a single word longer.
    inner = several.where("words > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "n")
    kept = several.join(inner, ["lang", "phrase", "n"], "left_anti")
    cuts = (kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.explode(F.expr(
                "map('l', substring_index(phrase, ' ', cut), 'r', substring_index(phrase, ' ', cut - words))")).alias("side", "part")))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("found"))
    exact = "decimal(38,0)"
    scored = (cuts.join(parts, ["lang", "part"]).groupBy("lang", "phrase", "a", "cut")
              .agg(*[F.max(F.when(F.col("side") == x, F.col("found"))).alias(x) for x in "lr"])
              .join(totals, "lang")
              .withColumn("score", F.expr(f"cast(cast(a as {exact}) * total * 1000 div (cast(l as {exact}) * r) as long)"))
              .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
