"""Language identification from known words, and letter n-grams for the rest."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOCUMENTS = 20_000
MAX_WORDS = 100_000
MAX_GRAMS = 50_000
LONGEST_GRAM = 4
REMEMBERED_WORDS = 300_000
UNKNOWN = "und"
_WORD = regex.compile(r"\p{L}+")


class LanguageModel:
    """Log frequencies of words and letter n-grams in each language.

    They are worked out when the first text is judged, so a model that is only
    sent on holds nothing but counts."""

    def __init__(self, languages: list[str], words: dict[str, list[int]], grams: dict[str, list[int]]):
        self.languages, self.counts = languages, (words, grams)
        self.seen: dict[str, np.ndarray] = {}

    @cached_property
    def words(self) -> dict[str, np.ndarray]:
        return self._frequencies(self.counts[0])

    @cached_property
    def grams(self) -> list[dict[str, np.ndarray]]:
        return [self._frequencies({g: c for g, c in self.counts[1].items() if len(g) == n})
                for n in range(1, LONGEST_GRAM + 1)]

    @cached_property
    def usual(self) -> np.ndarray:
        """Share of a language's words that it has more than once: what another text of it would find known."""
        words = self.counts[0]
        table = np.array(list(words.values()), dtype=np.float64).reshape(len(words), len(self.languages))
        return (table * (table > 1)).sum(axis=0) / np.maximum(table.sum(axis=0), 1)

    def _frequencies(self, counts: dict[str, list[int]]) -> dict[str, np.ndarray]:
        if not counts:
            return {}
        table = np.array(list(counts.values()), dtype=np.float64)
        logs = np.log(table + 0.1) - np.log(table.sum(axis=0) + 0.1 * len(table))
        return dict(zip(counts, logs.astype(np.float32)))

    def word(self, word: str) -> np.ndarray:
        """A known word's log frequencies; else the mean over its longest known n-grams."""
        found = self.words.get(word)
        if found is None:
            found = self.seen.get(word)
        if found is None:
            found = np.zeros(len(self.languages), dtype=np.float32)
            marked = f"_{word}_"
            for n in range(LONGEST_GRAM, 0, -1):
                known = self.grams[n - 1]
                hits = [known[g] for g in (marked[i:i + n] for i in range(len(marked) - n + 1)) if g in known]
                if hits:
                    found = np.mean(hits, axis=0)
                    break
            if len(self.seen) >= REMEMBERED_WORDS:
                self.seen.clear()
            self.seen[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language of a text and its probability among those known."""
        return self.judge(text)[:2]

    def judge(self, text: str | None) -> tuple[str, float, float]:
        """Likeliest language, its probability among those known, and how well
        the text fits it: the share of known words, relative to what is usual
        in that language.  A word is known if the language has it more often
        than the text itself, so a text can't vouch for its own words."""
        counts = Counter(_WORD.findall((text or "").lower()))
        if not counts or not self.languages:
            return UNKNOWN, 0.0, 0.0
        scores = np.fromiter(counts.values(), np.float64, len(counts)) @ np.stack([self.word(w) for w in counts])
        best = int(np.argmax(scores))
        table = self.counts[0]
        known = sum(n for w, n in counts.items() if w in table and table[w][best] > n) / counts.total()
        fit = min(1.0, known / self.usual[best]) if self.usual[best] else 0.0
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum()), float(fit)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Fit a model on the rows of ``docs`` with a language, or on a hashed
    sample of about ``max_documents`` whole texts if there are more.  Languages
    share the sample evenly; those with fewer texts are taken whole.  It keeps
    the MAX_WORDS most frequent words and MAX_GRAMS most frequent n-grams."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")
    known = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages, left, rates = sorted(known), max_documents, {}
    for i, lang in enumerate(sorted(known, key=lambda x: (known[x], x))):
        share = min(known[lang], max(1, left // (len(known) - i)))
        left -= share
        if share < known[lang]:
            rates[lang] = -(-1_000_000 * share // known[lang])
    if rates:
        rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col("lang")]
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.coalesce(rate, F.lit(1_000_000)))
    words = (labelled.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
                             .alias("term")).groupBy("term", "lang").count())
    marked = F.concat(F.lit("_"), "term", F.lit("_"))

    def pieces(n: int) -> Column:
        """All runs of ``n`` characters; none if the word is shorter."""
        starts = F.slice(F.sequence(F.lit(1), F.length(marked)), F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))

    grams = F.flatten(F.array(*[pieces(n) for n in range(1, LONGEST_GRAM + 1)]))
    grams = words.select("lang", "count", F.explode(grams).alias("term")).groupBy("term", "lang").agg(
        F.sum("count").alias("count"))

    def most_frequent(counts: DataFrame, limit: int) -> dict[str, list[int]]:
        rows = counts.groupBy("term").agg(
            F.sum("count").alias("total"),
            *[F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("count"))), F.lit(0)).alias(f"n{i}")
              for i, lang in enumerate(languages)]).orderBy(F.desc("total"), "term").limit(limit)
        return {r[0]: list(r[2:]) for r in rows.collect()}

    return LanguageModel(languages, most_frequent(words, MAX_WORDS), most_frequent(grams, MAX_GRAMS))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with ``lang_pred``, ``score`` and ``fit`` (0 to 1).

    ``score`` compares the known languages with each other; a text in none of
    them has a low ``fit``.  A null text or one without letters is ``und`` with
    0 for both.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, *model.counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = LanguageModel(*shared.value).judge
        for batch in batches:
            found = [judge(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([x for x, _, _ in found], pa.string()),
                 pa.array([x for _, x, _ in found], pa.float64()), pa.array([x for _, _, x in found], pa.float64())],
                names=["row", "lang_pred", "score", "fit"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit")).schema
    return rows.mapInArrow(run, schema)


def held_out(id_col: str, folds: int) -> Column:
    """True for the rows of the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
