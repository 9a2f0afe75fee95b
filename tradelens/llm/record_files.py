"""Tokenised documents in files of length-delimited binary records.

A record is what TFRecord readers expect: the payload's length (8 bytes), its
masked checksum, the payload, and the payload's masked checksum, all little
endian; checksums are CRC-32C.  The payload is the document's id (8 bytes) and
its token ids, 2 bytes each when the vocabulary has no more than 65,536
tokens, else 4.  Every block of records ends with a record without payload,
which readers pass over.

Files hold the documents in ascending order of their ids.  A separate index
says where each record begins, for reads in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.byte_tokens import load_vocabulary, shared_tokenizer

END_ID = 0
# Files are read whole, so they are closed after so many blocks.
BLOCKS_PER_FILE = 24
NO_ID = -(1 << 63)
CHECKED_AT_ONCE = 4_000_000
_HEADER = "<QI"


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    return table


def _moved(state: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Checksum states after the zero bytes that ``tables`` stand for."""
    return (tables[0][state & 255] ^ tables[1][(state >> 8) & 255]
            ^ tables[2][(state >> 16) & 255] ^ tables[3][state >> 24])


def _zero_tables() -> list[np.ndarray]:
    """For 1, 2, 4 ... zero bytes: what they make of each byte of a state."""
    each = np.arange(256, dtype=np.uint32)
    bytewise = np.stack([each << np.uint32(8 * i) for i in range(4)])
    tables = [_byte_table()[bytewise & 255] ^ (bytewise >> 8)]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()
_BLOCK = 6  # 64 bytes, as a power of two


@cache
def _pair_tables() -> list[np.ndarray]:
    """What each pair of bytes adds to the state of a block, for each of its places."""
    one = _byte_table()
    tables = [(_moved(one, _ZEROS[0])[None, :] ^ one[:, None]).ravel()]
    for _ in range((1 << _BLOCK) // 2 - 1):
        tables.append(_moved(tables[-1], _ZEROS[1]))
    return tables[::-1]


def masked_checksums(stretches: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each of ``stretches``, which are four bytes long at least.

    They are filled up in front to whole blocks of 64 bytes, which changes
    nothing; the states of all blocks are worked out at once, then joined.
    """
    if not stretches:
        return np.zeros(0, dtype=np.uint32)
    width = 1 << _BLOCK
    zeros = [bytes(i) for i in range(width)]
    filled = np.frombuffer(bytearray().join(x for s in stretches for x in (zeros[-len(s) % width], s)), dtype=np.uint8)
    size = np.array([len(x) for x in stretches])
    blocks = -(-size >> _BLOCK)
    ends = np.cumsum(blocks)
    filled[((ends << _BLOCK) - size)[:, None] + np.arange(4)] ^= 255
    pairs = filled.view("<u2").reshape(-1, width // 2)
    state = np.zeros(len(pairs), dtype=np.uint32)
    for place, table in enumerate(_pair_tables()):
        state ^= table[pairs[:, place]]
    after = np.repeat(ends, blocks) - np.arange(len(state)) - 1
    for bit in range(int(after.max()).bit_length()):
        behind = (after >> bit) & 1 == 1
        state[behind] = _moved(state[behind], _ZEROS[_BLOCK + bit])
    state = ~np.bitwise_xor.reduceat(state, ends - blocks)
    return ((state >> 15) | (state << 17)) + np.uint32(0xA282EAD8)


def _framed(payloads: list[bytes]) -> bytes:
    lengths = [struct.pack("<Q", len(x)) for x in payloads]
    return b"".join(x for length, head, payload, check in zip(
        lengths, masked_checksums(lengths).tolist(), payloads, masked_checksums(payloads).tolist())
        for x in (length, struct.pack("<I", head), payload, struct.pack("<I", check)))


# The checksum of no bytes at all is 0, masked like any other.
EMPTY_RECORD = struct.pack(_HEADER, 0, int(masked_checksums([bytes(8)])[0])) + struct.pack("<I", 0xA282EAD8)


def _blocks(vocabulary: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(vocabulary)
        end = np.array([end_id], f"<u{tokenizer.width}").tobytes()
        for batch in batches:
            names = batch.column(0).fill_null(NO_ID).to_numpy()
            for row, ids, bounds in tokenizer.encode(batch.column(1)):
                ids = ids.astype(f"<u{tokenizer.width}")
                yield pa.RecordBatch.from_arrays([pa.array([_framed(
                    [names[row + i].tobytes() + ids[a:b].tobytes() + end
                     for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))])], pa.binary())], names=["block"])
    return run


def _payloads(content: bytes) -> Iterator[tuple[list[int], list[bytes]]]:
    """Where records begin, and their payloads, some MB at a time, all checked."""
    at, begin, found, size = 0, [], [], 0
    while at < len(content):
        length, _ = struct.unpack_from(_HEADER, content, at)
        if at + length + 16 > len(content):
            raise ValueError(f"the record at byte {at} is cut off")
        if length:
            begin.append(at)
            found.append(content[at + 12:at + 12 + length])
            size += length
        at += length + 16
        if found and (size > CHECKED_AT_ONCE or at == len(content)):
            if _framed(found) != b"".join(content[a:a + len(x) + 16] for a, x in zip(begin, found)):
                raise ValueError(f"a record between bytes {begin[0]} and {at} doesn't match its checksums")
            yield begin, found
            begin, found, size = [], [], 0


def _described(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                before = 0
                for begin, found in _payloads(content.as_py()):
                    ids = [np.frombuffer(x, f"<u{width}", offset=8).astype("<u4") for x in found]
                    names = np.frombuffer(b"".join(x[:8] for x in found), "<i8")
                    sizes = np.array([len(x) for x in ids], dtype=np.int64)
                    upto = before + np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_ID), pa.array([file.as_py()] * len(ids)), pa.array(begin, pa.int64()),
                         pa.array(upto - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in ids], pa.int64())],
                        names=["id", "file", "offset", "before", "n_tokens", "ids_crc32"])
                    before = int(upto[-1])
    return run


def _files(spark: SparkSession, location: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(f"{location}/records")
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def write_token_records(docs: DataFrame, vocabulary_path: str, location: str, id_col: str = "doc_id",
                        text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every row of ``docs`` and write it to record files under
    ``location``, a folder that doesn't exist yet; then read the files back to
    write their index, which is returned: see ``record_index``.

    ``vocabulary_path`` names a byte-level BPE vocabulary in JSON.  Each document ends with
    ``end_id``.  A null or empty text is that id alone.  Repeated rows are
    written one by one; rows without an id come first and have none in the index.
    """
    spark = docs.sparkSession
    vocabulary = load_vocabulary(spark, vocabulary_path)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    blocks = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_blocks(vocabulary, end_id), "block binary"))
    # The text writer puts bytes as they are, and the empty record after each block.
    (blocks.select(F.col("block").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", EMPTY_RECORD.decode("latin-1")).option("maxRecordsPerFile", BLOCKS_PER_FILE)
     .option("compression", "none").text(f"{location}/records"))
    (_files(spark, location).mapInArrow(
        _described(shared_tokenizer(vocabulary).width),
        "id long, file string, offset long, before long, n_tokens long, ids_crc32 long")
     .withColumnRenamed("id", id_col).write.parquet(f"{location}/index"))
    return record_index(spark, location)


def record_index(spark: SparkSession, location: str) -> DataFrame:
    """One row per record: the document's id, ``start`` (tokens of all records
    before it), ``n_tokens``, ``ids_crc32`` (of the ids as 32-bit numbers), and
    ``file`` and ``offset``, where the record begins."""
    rows = spark.read.parquet(f"{location}/index")
    # part-00012-...-c003.txt: files follow each other by these two numbers.
    numbers = [F.regexp_extract("file", r"part-(\d+)-", 1).cast("long"), F.regexp_extract("file", r"-c(\d+)\.", 1).cast("long")]
    before = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select(
        "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier"))
    others = [c for c in rows.columns if c not in ("file", "offset", "before", "n_tokens", "ids_crc32")]
    return rows.join(files, "file").select(
        *others, (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32", "file", "offset")


def _picked(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, wanted in zip(batch.column(0), batch.column(1)):
                content = content.as_py()
                for at in wanted.as_py():
                    length, _ = struct.unpack_from(_HEADER, content, at)
                    _, (payload,) = next(_payloads(content[at:at + length + 16]))
                    name = int.from_bytes(payload[:8], "little", signed=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([None if name == NO_ID else name], pa.int64()),
                         pa.array([np.frombuffer(payload, f"<u{width}", offset=8).astype(np.int64)], pa.list_(pa.int64()))],
                        names=["id", "ids"])
    return run


def read_token_records(wanted: DataFrame, location: str, id_col: str = "doc_id", width: int = 2) -> DataFrame:
    """(id, ids) of the records that ``wanted``, any rows of the index, names."""
    spark = wanted.sparkSession
    offsets = wanted.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    return (_files(spark, location).join(offsets, "file").select("content", "offsets")
            .mapInArrow(_picked(width), "id long, ids array<long>").withColumnRenamed("id", id_col))
