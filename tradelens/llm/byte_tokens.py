"""Token ids of whole text columns, for byte-level BPE vocabularies.

Such a vocabulary cuts texts before words and marks and never joins
tokens across a cut, so each distinct word of a batch is encoded once, with the
space before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tradelens.llm.words import BYTE_VALUES, text_slices, word_hashes

SLICE_BYTES = 1_000_000
WORDS_AT_ONCE = 5_000
# Ids of so many words are kept from batch to batch.
HELD_WORDS = 400_000
SPACE = 32
# Bytes that begin a character which is certainly not white space.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[33:127] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:0xF5] = True
_PLAIN = re.compile(rb" [!-~\xC3-\xE0\xE4-\xF4][^ ]*").fullmatch
_LETTER, _MARK = np.zeros((2, 256), dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK[list(b".,;:!?()")] = True


def load_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Content of a vocabulary file in JSON, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class ByteTokenizer:
    """The ``tokenizers`` library, a batch of texts at a time."""

    def __init__(self, vocabulary: bytes):
        # Spark runs a task on every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        # The byte-level alphabet writes a space as U+0120.
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _learn(self, words: list[bytes]) -> None:
        """Encode words and hold their ids."""
        # Words with their only space in front can be encoded in one text and told apart again.
        plain, other = [], []
        for w in words:
            (plain if _PLAIN(w) else other).append(w)
        ids, _ = self._encode([b"".join(plain[i:i + WORDS_AT_ONCE]).decode() for i in range(0, len(plain), WORDS_AT_ONCE)])
        sizes = np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))
        more, more_sizes = self._encode([w.decode() for w in other])
        ends = len(self.ids) + np.cumsum(np.concatenate([sizes, more_sizes]))
        self.held.update(zip(chain(plain, other), range(len(self.held), len(self.held) + len(words))))
        self.ids = np.concatenate([self.ids, ids, more])
        self.ends = np.concatenate([self.ends, ends])

    def _words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin in ``self.ids``, and their number."""
        if len(self.held) > HELD_WORDS:
            self._forget()
        new = list(dict.fromkeys(w for w in words if w not in self.held))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.held.__getitem__, words), np.int64, len(words))
        return self.ends[at], self.ends[at + 1] - self.ends[at]

    def _forget(self) -> None:
        self.held: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, row bounds within them) for runs of whole texts.  Null counts as empty."""
        for row, data, bounds in text_slices(texts, SLICE_BYTES):
            if not len(data):
                yield row, np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
                continue
            filled = np.diff(bounds) > 0
            cut = np.zeros(len(data), dtype=bool)
            cut[:-1] = (data[:-1] == SPACE) & _SOLID[data[1:]]
            cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
            cut[bounds[1:][filled] - 1] = False
            cut[bounds[:-1][filled]] = True
            starts = np.flatnonzero(cut)
            ends, raw = np.append(starts[1:], len(data)), data.tobytes()
            _, at, which = np.unique(word_hashes(data, starts, BYTE_VALUES), return_index=True, return_inverse=True)
            size = ends - starts
            if not np.array_equal(size, size[at][which]) or not np.array_equal(
                    data, data[np.arange(len(data)) + np.repeat(starts[at][which] - starts, size)]):
                # Two words have one hash: look every word up by itself.
                at = which = np.arange(len(starts))
            begin, length = self._words([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            begin, length = begin[which], length[which]
            upto = np.append(0, np.cumsum(length))
            yield row, self.ids[np.arange(upto[-1]) + np.repeat(begin - upto[:-1], length)], upto[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def shared_tokenizer(vocabulary: bytes) -> ByteTokenizer:
    """The tokenizer of this Python process, which keeps its words from task to task."""
    return ByteTokenizer(vocabulary)
