"""Token counts of whole texts, huge ones by overlapping chunks.

A text is cut where a run of white space follows another character. The
byte-level pre-tokenizers begin a new piece at each such place, whatever stands
further left, so tokens never cross it and the words between two cuts can be
encoded by themselves, each distinct one once.

A huge document is encoded in chunks that overlap. A chunk may begin inside a
word, so its first tokens can be wrong; where both chunks have a cut, their
tokens agree from there on, and they are spliced there. If the overlap has no
such place (one unbroken word, say), it is widened until there is one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retentia.llm import text as T

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
KEPT_WORDS = 700_000  # distinct words whose encoding a worker remembers
LONG_WORD = 64  # characters from which a word is not remembered

_UNITS = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
# White space beyond space, tab and line ends; runs that mix both kinds are not cut.
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")


def tokenizer_bytes(file: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_bytes()


@lru_cache(maxsize=4)
def load_tokenizer(content: bytes):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_buffer(content)


class Remembered:
    """Encodings of words, computed for many new words at once; long ones are forgotten at the next call, all when there are too many."""

    def __init__(self, encode: Callable[[list[str]], Iterable], most: int = KEPT_WORDS):
        self.encode, self.most, self.known, self.long = encode, most, {}, []

    def of(self, words: list[str]) -> list:
        for word in self.long:
            self.known.pop(word, None)
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > self.most:
            self.known = {}
            new = list(set(words))
        if new:
            self.known.update(zip(new, self.encode(new)))
        self.long = [w for w in new if len(w) > LONG_WORD]
        return list(map(self.known.__getitem__, words))


class Chunk(NamedTuple):
    """Encoded part of a text: cuts inside it, with the number of its tokens before each, and all its tokens."""

    end: int
    cuts: np.ndarray
    before: np.ndarray
    tokens: int


def _units(text: str) -> list[str]:
    return [text] if _OTHER_SPACE.search(text) else _UNITS.findall(text)


def encode_chunk(text: str, begin: int, end: int, lengths: Remembered) -> Chunk:
    units = _units(text[begin:end])
    at = begin + np.cumsum([len(u) for u in units], dtype=np.int64)
    before = np.cumsum(lengths.of(units), dtype=np.int64)
    return Chunk(min(end, len(text)), at[:-1], before[:-1], int(before[-1]) if len(before) else 0)


def count_spliced(text: str, lengths: Remembered, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, encoded in overlapping chunks and spliced at cuts that two chunks share."""
    left, start, skipped, total = encode_chunk(text, 0, chunk, lengths), 0, 0, 0
    while left.end < len(text):
        width = overlap
        while True:
            begin = max(start, left.end - width)
            right = encode_chunk(text, begin, left.end + max(chunk, left.end - start), lengths)
            shared = np.intersect1d(left.cuts, right.cuts)
            if len(shared) or begin == start:
                break
            width *= 2
        if len(shared):
            start = int(shared[-1])
            total += int(left.before[np.searchsorted(left.cuts, start)]) - skipped
            skipped = int(right.before[np.searchsorted(right.cuts, start)])
        else:  # no cut since the last splice: the longer chunk takes the place of the shorter one
            skipped = 0
        left = right
    return total + left.tokens - skipped


def count_tokens(
    docs: DataFrame, tokenizer: bytes, text: str = "text", out: str = "n_tokens",
    chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``docs`` with the number of tokens of each text, for a byte-level tokenizer file.

    No begin, end or padding tokens are added; strings of special tokens inside
    a text count as the tokenizer has them. A null or empty text has 0 tokens.
    An existing column named ``out`` is replaced.
    """
    spark = T.prepare(docs.sparkSession)
    docs = docs.drop(out)
    sent = spark.sparkContext.broadcast(tokenizer)

    def run(batches):
        tok = load_tokenizer(sent.value)
        lengths = Remembered(lambda words: [len(e) for e in tok.encode_batch_fast(words, add_special_tokens=False)])
        for batch in T.parts(batches):
            texts = T.texts(batch.column(text))
            short = [_units(t) if len(t) <= chunk_chars else [] for t in texts]
            counts = iter(lengths.of([u for units in short for u in units]))
            n = [sum(islice(counts, len(units))) for units in short]
            for k, t in enumerate(texts):
                if len(t) > chunk_chars:
                    n[k] = count_spliced(t, lengths, chunk_chars, overlap_chars)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n, pa.int64())], names=[*batch.schema.names, out]
            )

    return docs.mapInArrow(run, T.with_column(docs, out, "bigint"))
