"""Benchmark passages in training documents, found with Wu-Manber multi-pattern search.

The searched strings are the windows of 13 consecutive words of the benchmark
items; an item of fewer words is one string of its own length. Strings of one
length share a search: a table of shifts over blocks of two words tells how far
the search may skip, so most words of a clean document are never looked at; a
block that ends some string opens the bucket of strings with that suffix, and a
direct comparison with the document's words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm import text as T

WINDOW_WORDS = 13
SHARE_PARTS = 20  # contaminated: at least one word in so many is inside a benchmark window
BLOCK_CHARS = 2_000_000  # benchmark text searched for at once, and broadcast; about 100 bytes a character in each worker

# Letters A-Z become small; digits, small letters and all non-ASCII bytes stay; the rest separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def plain_words(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_WORD_BYTES).split()


class WuManber:
    """Search for many strings of the same number of words."""

    def __init__(self, strings: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for string, items in strings.items():
            for end in range(self.block, length + 1):
                block = string[end - self.block : end]
                self.shift[block] = min(length - end, self.shift.get(block, length))
            self.buckets[string[-self.block :]][string] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence."""
        length, block, shift = self.length, self.block, self.shift.get
        skip, end, n = length - block + 1, length, len(words)
        while end <= n:
            suffix = tuple(words[end - block : end])
            step = shift(suffix, skip)
            if not step:
                items = self.buckets[suffix].get(tuple(words[end - length : end]))
                if items is not None:
                    yield end - length, items
                step = 1
            end += step


def searches(items: list[tuple[str | None, str]], window: int) -> list[WuManber]:
    """One search for each length of the benchmark's strings."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(plain_words(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][words[start : start + length]].update([] if item_id is None else [item_id])
    return [WuManber(strings, length) for length, strings in by_length.items()]


@lru_cache(maxsize=2)
def _searches(key: str, broadcast, window: int) -> list[WuManber]:
    return searches(broadcast.value, window)


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans as maximal spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])
FOUND_DDL = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    out: str = "found", window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, spans of hit words, ids of items with a hit.

    The benchmark is searched for in blocks of about ``block_chars`` characters,
    each broadcast for one pass over the documents; passes after the first read
    what the last one stored. Null and empty texts have no words, hence no hit;
    items without words match nothing; repeated rows are judged each by itself.
    Words of items without an id are hit like others, only the list of ids lacks them.
    An existing column named ``out`` is replaced.
    """
    spark = T.prepare(docs.sparkSession)
    docs = docs.drop(out)
    wanted = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    schema = T.with_column(docs, out, FOUND_DDL)
    for k in range(blocks):
        part = wanted if blocks == 1 else wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        sent = spark.sparkContext.broadcast([(r.id, r.text) for r in part.toLocalIterator()])
        docs = docs.mapInArrow(_pass(sent, f"{spark.sparkContext.applicationId}-{sent._jbroadcast.id()}", text, out, window), schema)
        if k < blocks - 1:
            docs = T.stored(docs)
    return docs


def _pass(sent, key: str, text: str, out: str, window: int):
    def run(batches):
        tables = _searches(key, sent, window)
        for batch in T.parts(batches):
            rows = []
            before = batch.column(out).to_pylist() if out in batch.schema.names else [None] * batch.num_rows
            for t, old in zip(T.texts(batch.column(text)), before):
                words = plain_words(t)
                spans, items = [], set()
                for table in tables:
                    for start, which in table.find(words):
                        spans.append((start, start + table.length))
                        items |= which
                if old:
                    spans += [(s["start"], s["end"]) for s in old["spans"]]
                    items |= set(old["items"])
                rows.append({
                    "n_words": len(words), "spans": [{"start": a, "end": b} for a, b in joined(spans)],
                    "items": sorted(items),
                })
            kept = [n for n in batch.schema.names if n != out]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in kept] + [pa.array(rows, FOUND)], names=[*kept, out]
            )

    return run


def judged(found: DataFrame, column: str = "found") -> DataFrame:
    """Adds n_hit (words in hit spans) and contaminated, from the struct of :func:`find_passages`."""
    hits = F.aggregate(f"{column}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hits).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (SHARE_PARTS * F.col("n_hit") >= F.col(f"{column}.n_words"))
    )
