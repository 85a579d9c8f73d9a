"""Quality rules: counts of bad signs, and how far a text's histograms are from its language.

A language's references are the shares of character classes and of its most
common words in all documents of that language. A document is held against the
nearest reference by the Jensen-Shannon distance (from 0, alike, to 1). Texts
too short for the counting rules are not, as their histograms say little.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm import text as T

LEAST_WORDS = 50
REPEAT_PERCENT = 50
COMMON_WORDS = 100
CHAR_LIMIT, WORD_LIMIT = 0.27, 0.32  # largest distances of a good text that is very long
WORD_NOISE = 2.0  # over the root of the number of words: what chance adds to a shorter text's distance

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
# One class each for small letters, capitals, digits, white space, marks of a sentence, symbols, and what begins a non-ASCII character.
_CLASS = np.full(256, 5)
_CLASS[list(range(97, 123))], _CLASS[list(range(65, 91))], _CLASS[list(range(48, 58))] = 0, 1, 2
_CLASS[list(SPACES)], _CLASS[list(b".,;:!?'\"()-")], _CLASS[list(range(192, 256))] = 3, 4, 6
_CLASS[list(range(128, 192))] = 7  # the rest of a non-ASCII character, not counted
_CLASSES = np.eye(8)[_CLASS][:, :7]


class Reference(NamedTuple):
    chars: np.ndarray
    words: dict[bytes, int]
    shares: np.ndarray  # of the common words, and last that of all others


class SideBySide(NamedTuple):
    """The references of all languages, a row each, so that a text is held against all at once."""

    chars: np.ndarray
    shares: np.ndarray  # of the common words, and in the last column that of all others
    places: dict[bytes, np.ndarray]  # where a word stands in the flat ``shares``


def side_by_side(refs: list[Reference]) -> SideBySide:
    shares, places = np.zeros((len(refs), max(len(r.shares) for r in refs))), defaultdict(list)
    for row, r in enumerate(refs):
        shares[row, : len(r.words)], shares[row, -1] = r.shares[:-1], r.shares[-1]
        for w, k in r.words.items():
            places[w].append(row * shares.shape[1] + k)
    return SideBySide(np.stack([r.chars for r in refs]), shares, {w: np.array(p) for w, p in places.items()})


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distances (base 2) of histograms that sum to 1, row by row."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.maximum(0.0, terms.sum(axis=-1) / 2))


def _counted(batches):
    """Per language: each word with its count (byte null), and each byte value with its count (word null)."""
    words: dict = defaultdict(Counter)
    values: dict = defaultdict(lambda: np.zeros(256, np.int64))

    def rows():
        out = [(la, w, None, n) for la, c in words.items() for w, n in c.items()]
        out += [(la, None, k, n) for la, v in values.items() for k, n in enumerate(v.tolist())]
        words.clear()
        values.clear()
        kinds = (pa.string(), pa.binary(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["lang", "word", "byte", "n"]
        )

    for batch in T.parts(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), T.texts(batch.column("text"))):
            data = text.encode()
            values[lang] += np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            words[lang].update(data.lower().split())
        if sum(map(len, words.values())) > 500_000:
            yield rows()
    if values:
        yield rows()


def references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, Reference]:
    """References of each language, counted over all its documents; none without languages or texts."""
    T.prepare(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counted = rows.mapInArrow(_counted, "lang string, word binary, byte int, n bigint")
    counted = T.stored(counted.groupBy("lang", "word", "byte").agg(F.sum("n").alias("n")))
    words = counted.where("word is not null")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).collect()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top: dict = defaultdict(dict)
    for r in words.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).collect():
        top[r.lang][bytes(r.word)] = r.n
    chars: dict = defaultdict(lambda: np.zeros(8))
    kind = F.lit(_CLASS.tolist())[F.col("byte")].alias("kind")
    for r in counted.where("word is null").groupBy("lang", kind).agg(F.sum("n").alias("n")).collect():
        chars[r.lang][r.kind] = r.n
    out = {}
    for lang, total in totals:
        own = chars[lang][:7]
        common = sorted(top[lang], key=lambda w: (-top[lang][w], w))
        shares = np.array([*(top[lang][w] for w in common), total - sum(top[lang].values())], float)
        out[lang] = Reference(own / own.sum(), {w: k for k, w in enumerate(common)}, shares / total)
    return out


def _judge(text: str, refs: SideBySide | None) -> tuple:
    data = text.encode()
    words = data.split()
    n = len(words)
    values = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    starts = int(values.sum() - values[128:192].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if n >= 3:
        h = T.window_hashes(T.word_hashes(words), 3)
        order = np.argsort(h)
        same = h[order[1:]] == h[order[:-1]]
        hit = np.zeros(n, bool)
        again = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            hit[again + k] = True
        repeated = int(hit.sum())
    chars = common = None
    if refs and n >= LEAST_WORDS:
        classes = values @ _CLASSES
        chars = float(distances(classes / classes.sum(), refs.chars).min())
        counts = Counter(data.lower().split())
        own = np.zeros(refs.shares.size)
        for w in counts.keys() & refs.places.keys():
            own[refs.places[w]] = counts[w]
        own = own.reshape(refs.shares.shape)
        own[:, -1] = n - own.sum(axis=1)
        common = float(distances(own / n, refs.shares).min())
    return (
        n, starts - int(values[list(SPACES)].sum()), int(values[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
        repeated, chars, common,
    )


_KINDS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "char_distance": "double", "word_distance": "double",
}


def judge_quality(docs: DataFrame, refs: dict[str, Reference], text: str = "text") -> DataFrame:
    """``docs`` with the counts, both distances, base_failed and kept.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows of three. ``kept`` is false for these, and for texts too far from
    every reference. A null or empty text has no words and fails. The distances
    are null for texts of fewer than 50 words and without references. Existing columns of
    these names are replaced.
    """
    spark = T.prepare(docs.sparkSession)
    docs = docs.drop(*_KINDS, "base_failed", "kept")
    sent = spark.sparkContext.broadcast(tuple(side_by_side(list(refs.values()))) if refs else None)

    def run(batches):
        own = sent.value and SideBySide(*sent.value)
        for batch in T.parts(batches):
            rows = list(zip(*(_judge(t, own) for t in T.texts(batch.column(text)))))
            types = [pa.float64() if k == "double" else pa.int64() for k in _KINDS.values()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(rows, types))], names=[*batch.schema.names, *_KINDS]
            )

    schema = T.with_column(docs, "n_words", "bigint") + "".join(f", {k} {v}" for k, v in list(_KINDS.items())[1:])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    word_limit = WORD_LIMIT + WORD_NOISE / F.sqrt("n_words")
    far = F.coalesce((F.col("char_distance") > CHAR_LIMIT) | (F.col("word_distance") > word_limit), F.lit(False))
    return docs.mapInArrow(run, schema).withColumn("base_failed", failed).withColumn("kept", ~failed & ~far)
