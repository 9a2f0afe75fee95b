"""Ranked search: the documents that score highest for each item.

A document is a vector of impacts, one for each of its terms; an item is a
vector of term weights; the score is their inner product.

1. Documents are cut down to the terms of the items.
2. Each task takes its vectors in order of length, in buckets.  An inner product
   is never larger than the product of both lengths, so for an item whose
   best documents so far score higher than that, a bucket is left out.
3. In the other buckets an item's heaviest terms are added up first.  What the
   rest of the two vectors can add is bounded in the same way, and documents
   that can't reach the best so far are left out.
4. The others get their exact score, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.words import folded_values, text_slices, word_hashes, word_starts
from tradelens.llm.work import saved

TOP = 20
BUCKET_ROWS = 2_000
FOCUS_TERMS = 6
# Items are searched in blocks of about so many bytes, each held by every task.
BLOCK_BYTES = 8_000_000
# Bounds are worked out in floating point, so they get some room.
ROOM = 1 + 1e-9
NO_ID = np.iinfo(np.int64).max
_APART = np.ones(256, dtype=bool)
_APART[48:58] = _APART[65:91] = _APART[97:123] = _APART[128:] = False
_VALUES = folded_values(_APART)


def _spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of several runs, one after the other."""
    upto = np.cumsum(size)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(begin - upto + size, size)


def _item_terms(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hashes of all terms, and for each text the numbers of its terms and how often it has them."""
    found = []
    for _, data, bounds in text_slices(pa.array(texts, pa.string())):
        starts, first = word_starts(data, bounds, _APART)
        found += np.split(word_hashes(data, starts, _VALUES), first[1:-1])
    terms = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    return terms, [np.unique(np.searchsorted(terms, x), return_counts=True) for x in found]


def _term_counts(terms: np.ndarray):
    """Number of terms of each document, and how often it has those of the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                starts, first = word_starts(data, bounds, _APART)
                words = word_hashes(data, starts, _VALUES)
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = terms[at] == words
                doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))[known]
                both, tf = np.unique(doc * len(terms) + at[known], return_counts=True)
                ends = np.searchsorted(both, np.arange(len(bounds)) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(bounds) - 1), pa.array(np.diff(first)),
                     *[pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (both % len(terms), tf)]],
                    names=["id", "n", "terms", "tf"])
    return run


def _holders(n_terms: int):
    """Documents that hold each term, counted once a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "df"])
    return run


def _impacts(docs: int, tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy()))
            tf = batch.column("tf").flatten().to_numpy()
            m = 100 - 25 + 25 * batch.column("n").to_numpy() * docs // tokens
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(m, np.diff(ends)))
            squares = np.append(0, np.cumsum(impact.astype(np.float64) ** 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("terms"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(impact)),
                 pa.array(np.sqrt(squares[ends[1:]] - squares[ends[:-1]]))], names=["id", "terms", "impacts", "length"])
    return run


class _Item:
    """Weights of an item, heaviest first, and its best documents so far."""

    def __init__(self, number: int, terms: np.ndarray, weights: np.ndarray, top: int):
        order = np.argsort(-weights, kind="stable")
        self.number, self.top = number, top
        self.terms, self.weights = terms[order], weights[order]
        squares = self.weights.astype(np.float64) ** 2
        self.length, self.rest = math.sqrt(squares.sum()), math.sqrt(squares[FOCUS_TERMS:].sum())
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[best], ids[best]


def _search_bucket(items: list[_Item], ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray,
                   impact: np.ndarray, n_terms: int) -> None:
    """Offer the documents of one bucket to every item."""
    order = np.argsort(term, kind="stable")
    doc, impact = doc[order], impact[order]
    begin = np.searchsorted(term[order], np.arange(n_terms + 1))
    for item in items:
        least = item.least()
        if item.length * lengths.max() * ROOM < least:
            continue
        size = begin[item.terms + 1] - begin[item.terms]
        focus = _spans(begin[item.terms[:FOCUS_TERMS]], size[:FOCUS_TERMS])
        score = np.zeros(len(ids), dtype=np.int64)
        np.add.at(score, doc[focus], np.repeat(item.weights[:FOCUS_TERMS], size[:FOCUS_TERMS]) * impact[focus])
        left = lengths ** 2 - np.bincount(doc[focus], impact[focus].astype(np.float64) ** 2, len(ids))
        left = np.sqrt(np.maximum(left, 0) + lengths ** 2 * 1e-9)
        alive = (score + item.rest * left) * ROOM >= least
        if not alive.any():
            continue
        others = _spans(begin[item.terms[FOCUS_TERMS:]], size[FOCUS_TERMS:])
        weights = np.repeat(item.weights[FOCUS_TERMS:], size[FOCUS_TERMS:])
        if not alive.all():
            reached = alive[doc[others]]
            others, weights = others[reached], weights[reached]
        np.add.at(score, doc[others], weights * impact[others])
        found = np.flatnonzero(alive & (score >= least))
        if len(found):
            item.offer(score[found], ids[found])


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], n_terms: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [_Item(*query, top) for query in queries]
        for batch in batches:
            ids, lengths = batch.column("id").fill_null(NO_ID).to_numpy(), batch.column("length").to_numpy()
            ends = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy()))
            term, impact = (batch.column(c).flatten().to_numpy() for c in ("terms", "impacts"))
            for a in range(0, len(ids), BUCKET_ROWS):
                b = min(a + BUCKET_ROWS, len(ids))
                own = slice(ends[a], ends[b])
                _search_bucket(items, ids[a:b], lengths[a:b], np.repeat(np.arange(b - a), np.diff(ends[a:b + 1])),
                               term[own], impact[own], n_terms)
        for item in items:
            yield pa.RecordBatch.from_arrays(
                [pa.array([item.number] * len(item.ids), pa.int64()), pa.array(item.ids, mask=item.ids == NO_ID),
                 pa.array(item.scores)], names=["item", "id", "score"])
    return run


def _ranked_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()
    terms, own = _item_terms([r["text"] for r in rows])
    results = "item_id long, item long, id long, score long"
    if not len(terms):
        return spark.createDataFrame([], results)
    vectors = saved(docs.mapInArrow(_term_counts(terms), "id long, n long, terms array<long>, tf array<long>")
                    .where("n > 0"), "term-counts")
    size, tokens = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = vectors.select("terms").mapInArrow(_holders(len(terms)), "term long, df long").groupBy("term").agg(F.sum("df"))
    weights = np.zeros(len(terms), dtype=np.int64)
    for term, df in held.collect():
        weights[term] = math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1)))
    queries = [(i, x[weights[x] > 0], (weights[x] * n)[weights[x] > 0]) for i, (x, n) in enumerate(own)]
    found = (vectors.where(F.size("terms") > 0)
             .mapInArrow(_impacts(size, tokens), "id long, terms array<long>, impacts array<long>, length double")
             .sortWithinPartitions(F.desc("length"))
             .mapInArrow(_search([q for q in queries if len(q[1])], len(terms), top), "item long, id long, score long"))
    names = spark.createDataFrame([(r["id"], i) for i, r in enumerate(rows)], "item_id long, item long")
    return found.join(F.broadcast(names), "item").select("item_id", "item", "id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` rows of ``docs`` that score highest for every row of ``items``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z are
    lower-cased.  Of N documents with terms, df hold a term, which weighs
    1000 * ln((2 N + 2) / (2 df + 1)), rounded down.  tf occurrences in a
    document have an impact of 10^9 tf / (1000 tf + 12 m), rounded down,
    where m is 75 plus 25 times the document's length over the mean length,
    rounded down.  The score adds weight times impact over the item's terms,
    repeats included.

    Returns (item id, rank, document id, score) for scores above 0; ties go to
    the smaller document id, and rows without an id come last.  Null and empty texts have no
    terms and are never found; repeated documents are ranked one by one, and so
    are repeated items.  Each block of items of BLOCK_BYTES is a search of its own.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).cast("long").alias("id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    found = [_ranked_block(docs, items.where(block == i), top).withColumn("block", F.lit(i)) for i in range(blocks)]
    best = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
