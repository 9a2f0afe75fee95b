"""Binary record files against the plain tokenizer and a plain reader."""

from __future__ import annotations

import glob
import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradelens.llm import byte_tokens, record_files

# All texts are made up for these tests.
PIECES = [" ", " ", "  ", "\n", "a", "b", "é", "\xa0", " ", "'s", "1", "!", "　", "日", "<|endoftext|>", "\x1c", "\x85", "​", ".", "|"]
ODD = ["", None, " ", "  ", "a  b", "\n b", "x \xa0b", "a<|endoftext|> b", " <|endoftext|>  x", " " * 1_000_000 + "x", "it's 's  's",
       "one two\nthree. four, five " * 5000]


def vocabulary_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    with open(vocabulary_path(), "rb") as f:
        return byte_tokens.ByteTokenizer(f.read())


def test_word_by_word_ids_are_those_of_whole_texts(tokenizer, monkeypatch):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 30))) for _ in range(5000)]
    want = [x.ids for x in tokenizer.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for held in (10, 1_000_000):
        monkeypatch.setattr(byte_tokens, "HELD_WORDS", held)
        monkeypatch.setattr(byte_tokens, "SLICE_BYTES", 20_000)
        got = [ids[a:b].tolist() for _, ids, bounds in tokenizer.encode(pa.array(texts)) for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == want


def unmasked(x: int) -> int:
    x = (x - 0xA282EAD8) & 0xFFFFFFFF
    return ((x >> 17) | (x << 15)) & 0xFFFFFFFF


def crc32c(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
    return state ^ 0xFFFFFFFF


def test_checksums():
    assert crc32c(b"123456789") == 0xE3069283
    sizes = [9, 4, 5, 63, 64, 65, 128, 1000, 4097]
    draw = np.random.default_rng(3)
    stretches = [draw.bytes(n) for n in sizes]
    assert [unmasked(x) for x in record_files.masked_checksums(stretches).tolist()] == [crc32c(x) for x in stretches]


def plain_records(path: str) -> list[bytes]:
    """Payloads of one file, read record by record."""
    with open(path, "rb") as f:
        data, at, out = f.read(), 0, []
    while at < len(data):
        length, head = struct.unpack_from("<QI", data, at)
        payload, (check,) = data[at + 12:at + 12 + length], struct.unpack_from("<I", data, at + 12 + length)
        assert unmasked(head) == crc32c(data[at:at + 8]) and (len(payload) > 5000 or unmasked(check) == crc32c(payload))
        out += [payload] if payload else []
        at += 16 + length
    return out


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_out, monkeypatch):
    monkeypatch.setattr(record_files, "BLOCKS_PER_FILE", 1)
    rows = [(i * 7 % 97 - 5, t, "clash") for i, t in enumerate(ODD * 3)] + [(None, "no id", "x"), (3, "again", None), (3, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)
    index = record_files.write_token_records(docs, f"file://{vocabulary_path()}", f"{tmp_out}/out")
    got = index.orderBy("start").collect()
    want = {}
    for i, text, _ in rows:
        ids = [*tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.setdefault(i, []).append((len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    found = {}
    for r in got:
        found.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_crc32))
    assert {i: sorted(x) for i, x in found.items()} == {i: sorted(x) for i, x in want.items()}
    payloads = [p for f in sorted(glob.glob(f"{tmp_out}/out/records/part-*")) for p in plain_records(f)]
    assert [(len(p) - 8) // 2 for p in payloads] == [r.n_tokens for r in got]
    some = record_files.read_token_records(index.where(F.col("doc_id") % 2 == 0), f"{tmp_out}/out").collect()
    assert sorted((r.doc_id, len(r.ids), r.ids[-1]) for r in some) == sorted(
        (r.doc_id, r.n_tokens, 0) for r in got if r.doc_id is not None and r.doc_id % 2 == 0)
    with pytest.raises(Exception, match="exist"):
        record_files.write_token_records(docs, f"file://{vocabulary_path()}", f"{tmp_out}/out")


def test_damaged_records_are_noticed(tokenizer):
    content = bytearray(record_files._framed([b"12345678ab", b"12345678cdef"]) + record_files.EMPTY_RECORD)
    assert [p for _, found in record_files._payloads(bytes(content)) for p in found] == [b"12345678ab", b"12345678cdef"]
    content[20] ^= 1
    with pytest.raises(ValueError, match="checksums"):
        list(record_files._payloads(bytes(content)))


def test_no_documents(spark, tmp_out):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert record_files.write_token_records(docs, f"file://{vocabulary_path()}", f"{tmp_out}/none").count() == 0
