"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.byte_tokens import load_vocabulary, shared_tokenizer
from tradelens.llm.work import running_total, saved, slice_bits

LENGTH = 1024
END_ID = 2
PIECES_PER_GROUP = 100_000
# Of a stream, stretches of so many sequences are packed at a time.
STRETCH = 1000


def _cut(vocabulary: bytes, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(vocabulary)
        for batch in batches:
            for first_row, found, bounds in tokenizer.encode(batch.column(1)):
                rows: list[tuple[int, int, int, int, int]] = []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first_row):
                    ids = np.append(found[a:b], END_ID).astype("<u4")
                    first = len(ids) % length or length
                    for piece, start in enumerate([0, *range(first, len(ids), length)]):
                        part = ids[start:start + (length if piece else first)]
                        rows.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
                at, piece, start, size, crc = np.array(rows, dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)),
                     *map(pa.array, (start, size, crc)), batch.column(2).take(pa.array(at))],
                    names=["id", "piece", "start", "length", "ids_crc32", "place"])
    return run


def sum_of_squares_packing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each size (1 .. length), largest sizes first.

    A piece goes to the open sequence after which the squared counts of open
    sequences per remaining gap add up to the least; a new one is opened only
    when no open one has room.
    """
    open_at: list[list[int]] = [[] for _ in range(length + 1)]
    count = np.zeros(length + 1, dtype=np.int64)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        # Moving one sequence from gap g to g - size changes the sum by
        # 2 * (count[g - size] - count[g]) + 2; a full one isn't counted.
        change = count[:length - size + 1] - count[size:]
        change[0] = -count[size]
        change[count[size:] == 0] = 2 * len(sizes)
        change[-1] = len(sizes)
        gap = int(np.argmin(change)) + size
        if gap == length:
            sequence[i], used = used, used + 1
        else:
            sequence[i] = open_at[gap].pop()
            count[gap] -= 1
        offset[i] = length - gap
        if gap > size:
            open_at[gap - size].append(sequence[i])
            count[gap - size] += 1
    return sequence, offset


def _pack(length: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares_packing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=(group["part"].to_numpy() << 32 | sequence) * 2, offset=offset).drop(columns="part")
    return run


def _pack_stretch(length: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Sequences are numbered by where their largest piece stands in the stream."""
        group = group.sort_values("before")
        sequence, offset = sum_of_squares_packing(group["length"].to_numpy(), length)
        largest = np.flatnonzero(offset == 0)
        number = np.empty(len(largest), np.int64)
        number[sequence[largest]] = np.arange(len(largest))
        return group.assign(sequence_id=group["part"].to_numpy() << 32 | number[sequence],
                            offset=offset).drop(columns=["part", "before"])
    return run


def _packed_in_order(pieces: DataFrame, length: int, columns: str) -> DataFrame:
    """Pack each stretch of the stream on its own."""
    rows, last = pieces.agg(F.count("*"), F.max("place")).first()
    spread = (F.col("place") / F.lit(float((last or 0) + 1)) * F.lit(2.0 ** 62)).cast("long")
    placed = running_total(pieces.withColumn("spread", spread), [], "spread",
                           [F.col(c) for c in ("place", "id", "piece", "ids_crc32")], {"before": "length"}, slice_bits(rows))
    return (placed.withColumn("part", F.expr(f"before div {STRETCH * length}"))
            .select("id", "piece", "start", "length", "ids_crc32", "part", "before")
            .groupBy("part").applyInPandas(_pack_stretch(length), columns + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text", place: Column | None = None) -> DataFrame:
    """Tokenise every row of ``docs`` and pack it into sequences of ``length`` tokens.

    ``vocabulary_path`` names a byte-level BPE vocabulary in JSON, readable by Spark.  Each
    document ends with the id 2.  Longer ones are cut into full pieces, which
    fill a sequence each, after a shorter first one; the shorter pieces are
    packed in groups of about PIECES_PER_GROUP, a task each.

    With ``place``, a whole number from 0 on that says where a row stands in a
    stream, sequence ids follow the stream: stretches of about STRETCH
    sequences are packed one by one, so no piece leaves its stretch.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset) per
    piece.  A null or empty text is one piece, the end id.  Repeated rows and
    rows without an id are packed like any other.
    """
    vocabulary = load_vocabulary(docs.sparkSession, vocabulary_path)
    columns = "id long, piece int, start long, length long, ids_crc32 long"
    at = F.lit(0) if place is None else place
    pieces = saved(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                               at.cast("long").alias("place"))
                   .mapInArrow(_cut(vocabulary, length), columns + ", place long"), "pieces")
    if place is not None:
        return _packed_in_order(pieces, length, columns).withColumnRenamed("id", id_col)
    pieces = pieces.drop("place")
    number = F.monotonically_increasing_id()
    full = (pieces.where(F.col("length") == length)
            .select("*", (number * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    short = pieces.where(F.col("length") < length)
    groups = max(1, round(short.count() / PIECES_PER_GROUP))
    short = (short.withColumn("part", F.pmod(F.xxhash64(number), F.lit(groups)))
             .groupBy("part").applyInPandas(_pack(length), columns + ", sequence_id long, offset long"))
    return full.union(short).withColumnRenamed("id", id_col)
