"""Score documents with language models learned from a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.gated_model import PADDING, SYMBOLS, WINDOW, Trainer, log_likelihood, new_parameters
from tradelens.llm.words import SHAPES, text_slices, word_hashes, word_shapes, word_starts
from tradelens.llm.work import saved

# Words whose counts every task holds; the others are looked up by a join.
HELD_WORDS = 300_000
TEXTS_PER_STEP = 128
RATE = 0.01
ROUNDS = 2
MERGED_AT_ONCE = 32
END = 0
FIRST_WORD = 1 + SHAPES


class Vocabulary(NamedTuple):
    """The most frequent words by hash, and totals of the training tokens.

    Symbols of the recurrent model: the end of a text, a shape for each word
    that has no symbol of its own, and the most frequent words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ends: int
    tokens: int
    distinct: int
    shape_tokens: np.ndarray
    shape_distinct: np.ndarray

    def base(self, count):
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def within_shape(self, count, shape):
        return np.log10((count + 0.1) / (self.shape_tokens[shape] + 0.1 * (self.shape_distinct[shape] + 1)))

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hash, shape, count (0 if not held), symbol and place of each word's
        text, and the words before each text."""
        starts, first = word_starts(data, bounds)
        hashes, shapes = word_hashes(data, starts).view(np.int64), word_shapes(data, starts)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        held = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        counts = np.where(held, self.counts[at], 0) if len(self.hashes) else np.zeros(len(hashes), np.int64)
        symbols = np.where(held, self.symbols[at], -1) if len(self.hashes) else np.full(len(hashes), -1)
        return hashes, shapes, counts, np.where(symbols < 0, shapes + 1, symbols), first

    def sequences(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' symbols, each text followed by the end, and their bounds."""
        return np.insert(symbols, first[1:], END), first + np.arange(len(first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in text_slices(batch.column("text")):
            starts, _ = word_starts(data, bounds)
            hashes, at, n = np.unique(word_hashes(data, starts), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(word_shapes(data, starts)[at]), pa.array(n)],
                names=["word", "shape", "n"])


def _vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """Held words are those above the smallest count that at most HELD_WORDS reach."""
    spread, cut = counts.groupBy("n").count().orderBy(F.desc("n")), None
    kept = 0
    for n, words in spread.collect():
        if kept + words > HELD_WORDS:
            break
        kept, cut = kept + words, n
    held = counts.where(F.col("n") >= cut if cut else F.lit(False)).toPandas().sort_values("word")
    by_use = held.sort_values(["n", "word"], ascending=[False, True]).index[:SYMBOLS - FIRST_WORD]
    symbols = pd.Series(-1, index=held.index)
    symbols[by_use] = FIRST_WORD + np.arange(len(by_use))
    shapes = np.zeros((2, SHAPES), dtype=np.int64)
    for shape, tokens, distinct in counts.groupBy("shape").agg(F.sum("n"), F.count("*")).collect():
        shapes[:, shape] = tokens, distinct
    tokens, distinct = shapes.sum(axis=1) + [ends, ends > 0]
    own = held.loc[by_use]
    np.subtract.at(shapes[0], own["shape"].to_numpy(), own["n"].to_numpy())
    np.subtract.at(shapes[1], own["shape"].to_numpy(), 1)
    return Vocabulary(held["word"].to_numpy(), held["n"].to_numpy(), symbols.to_numpy(), ends, int(tokens), int(distinct), *shapes)


def _symbol_counts(vocabulary: Vocabulary) -> np.ndarray:
    counts = np.zeros(SYMBOLS)
    own = vocabulary.symbols >= 0
    counts[vocabulary.symbols[own]] = vocabulary.counts[own]
    counts[END], counts[1:FIRST_WORD] = vocabulary.ends, vocabulary.shape_tokens
    return counts


def _pack(parameters: dict[str, np.ndarray]) -> bytes:
    return b"".join(x.tobytes() for x in parameters.values())


def _unpack(blob: bytes, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    flat, out, at = np.frombuffer(blob, dtype=np.float32), {}, 0
    for k, x in like.items():
        out[k], at = flat[at:at + x.size].reshape(x.shape), at + x.size
    return out


def _mean(group: pd.DataFrame) -> pd.DataFrame:
    total = group["steps"].sum()
    flat = sum(np.frombuffer(b, np.float32) * np.float32(n / total) for b, n in zip(group["weights"], group["steps"]))
    return pd.DataFrame({"part": [int(group["part"].min()) // MERGED_AT_ONCE], "steps": [total], "weights": [flat.tobytes()]})


def training_windows(symbols: np.ndarray, ends: np.ndarray, turn: int) -> np.ndarray:
    """The windows (a row each) that train in round ``turn``.

    Texts are cut into windows of WINDOW symbols, the last one filled up with
    PADDING.  Over all rounds every window trains once.  The round depends on
    the text alone, not on its place among the others.
    """
    lengths = np.diff(ends)
    windows = -(-lengths // WINDOW)
    number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    own = (number + np.repeat(lengths, windows)) % ROUNDS == turn
    begin = (np.repeat(ends[:-1], windows) + WINDOW * number)[own]
    at = begin[:, None] + np.arange(WINDOW)
    return np.where(at < np.repeat(ends[1:], windows)[own][:, None], symbols[np.minimum(at, len(symbols) - 1)], PADDING)


def saved_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of texts that were saved as 16-bit numbers, and their bounds."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data.view("<u2").astype(np.int64), (bounds - bounds[0]) // 2


def train_recurrent(texts: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Gated recurrent model of the texts' saved ``symbols``.

    In each round every task trains a copy on windows of its own texts, by
    backpropagation within the window, and the copies are averaged in steps of
    MERGED_AT_ONCE.  The rounds share out the windows, and all of them train.
    """
    spark = texts.sparkSession
    parameters = new_parameters(_symbol_counts(vocabulary))
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(parameters)

        def run(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            trainer = Trainer(shared.value, RATE / (turn + 1))
            waiting: list[np.ndarray] = []
            for batch in batches:
                waiting.append(training_windows(*saved_symbols(batch.column("symbols")), turn))
                ready = np.concatenate(waiting)
                full = len(ready) // TEXTS_PER_STEP * TEXTS_PER_STEP
                for i in range(0, full, TEXTS_PER_STEP):
                    trainer.learn(ready[i:i + TEXTS_PER_STEP].T, END)
                waiting = [ready[full:]]
            rest = np.concatenate(waiting) if waiting else np.zeros((0, WINDOW), np.int64)
            if len(rest):
                trainer.learn(rest.T, END)
            if trainer.steps:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()]), pa.array([trainer.steps]), pa.array([_pack(trainer.parameters)])],
                    names=["part", "steps", "weights"])

        schema = "part long, steps long, weights binary"
        copies = saved(texts.mapInArrow(run, schema), "model-copies")
        while (n := copies.count()) > 1:
            copies = saved(copies.withColumn("group", F.expr(f"part div {MERGED_AT_ONCE}"))
                           .groupBy("group").applyInPandas(_mean, schema), "model-copies")
            if n == copies.count():
                copies = copies.withColumn("part", F.expr(f"part div {MERGED_AT_ONCE}"))
        if n:
            parameters = _unpack(bytes(copies.first()["weights"]), parameters)
    return parameters


def score_documents(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, scored by models learned from the rows for
    which ``learn`` holds.

    Tokens are the lower-cased words of the whole text and one end.  Adds
    ``n_tokens``; ``n_known``, those seen in training; ``train_tokens``;
    ``base_score``, the log10 probability under smoothed word frequencies; and
    ``score``, that under the recurrent model, which carries its state through
    the whole text.  It spells words without a symbol of their own by their
    shape and their frequency among words of that shape.  A null text is only
    its end; without rows to learn from every score is that of unseen tokens.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    texts = rows.where("learn").select("text")
    counts = saved(texts.mapInArrow(_count_words, "word long, shape long, n long")
                   .groupBy("word", "shape").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = _vocabulary(counts, texts.count())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, with its symbols, and one for each of its words that isn't held."""
        known = Vocabulary(*shared.value)
        for batch in batches:
            symbols, lengths, sums = [], [], []
            for at, data, bounds in text_slices(batch.column("text")):
                hashes, shapes, counts, own, first = known.read(data, bounds)
                n = len(first) - 1
                row = np.repeat(np.arange(n), np.diff(first))
                rare, spelled = counts == 0, own < FIRST_WORD
                base = np.bincount(row[~rare], known.base(counts[~rare]), n) + known.base(known.ends)
                inner = spelled & ~rare
                score = np.bincount(row[inner], known.within_shape(counts[inner], shapes[inner]), n).astype(np.float64)
                sums.append((base, score, np.bincount(row[~rare], minlength=n) + (known.ends > 0)))
                sequence, ends = known.sequences(own, first)
                sequence = sequence.astype("<u2")
                symbols += [sequence[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                lengths.append(np.diff(ends))
                number = batch.column("number").slice(at, n).take(pa.array(row[rare]))
                yield pa.RecordBatch.from_arrays(
                    [number, pa.nulls(len(number), batch.column("row").type), pa.nulls(len(number), pa.bool_()),
                     pa.array(hashes[rare]), pa.array(shapes[rare]),
                     *[pa.nulls(len(number), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())]],
                    names=names)
            if not symbols:
                continue
            base, score, seen = map(np.concatenate, zip(*sums))
            lengths = np.concatenate(lengths)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:3]), pa.nulls(len(lengths), pa.int64()), pa.nulls(len(lengths), pa.int64()),
                 *map(pa.array, (lengths, seen, base, score)), pa.array(symbols, pa.binary())], names=names)

    names = ["number", "row", "learn", "word", "shape", "n_tokens", "n_known", "base_score", "score", "symbols"]
    rows = rows.withColumn("number", F.monotonically_increasing_id()).select("number", "row", "learn", "text")
    zero = F.lit(0).cast("long")
    schema = rows.select("number", "row", "learn", zero.alias("word"), zero.alias("shape"), zero.alias("n_tokens"), zero.alias("n_known"),
                         F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"), F.lit(b"").alias("symbols")).schema
    for field in schema:
        field.nullable = True
    found = saved(rows.mapInArrow(read, schema), "text-scores")
    texts = found.where("word is null").select("number", "row", "learn", "n_tokens", "n_known", "base_score", "score", "symbols")
    trained = docs.sparkSession.sparkContext.broadcast(train_recurrent(texts.where("learn").select("symbols"), vocabulary))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the recurrent model's log probability to ``score``."""
        for batch in batches:
            score = batch.column("score").to_numpy() + log_likelihood(
                trained.value, *saved_symbols(batch.column("symbols")), END) / np.log(10)
            yield batch.drop_columns(["symbols", "score"]).append_column("score", pa.array(score))

    texts = texts.mapInArrow(follow, texts.drop("symbols", "score").withColumn("score", F.lit(0.0)).schema)
    others = found.where("word is not null").groupBy("number", "word", "shape").agg(F.count("*").alias("times"))
    count = F.coalesce("n", F.lit(0))
    per_shape = F.array(*[F.lit(float(t + 0.1 * (d + 1))) for t, d in zip(vocabulary.shape_tokens, vocabulary.shape_distinct)])
    whole = vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)
    others = (others.join(counts.select("word", "n"), "word", "left").groupBy("number").agg(
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((count + 0.1) / F.lit(whole))).alias("more_base"),
        F.sum(F.col("times") * F.log10((count + 0.1) / F.get(per_shape, F.col("shape").cast("int")))).alias("more_score")))
    return texts.join(others, "number", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
