"""Passages repeated across documents, found by Rabin-Karp hashes of every word window.

1. Each task hashes all windows of its documents and sends each distinct hash of
   a document once, packed in binary rows per range of hash values. Where a
   window recurs among the documents of one task, only the smallest document's
   hash goes to the hash's range; the others are known repeats already and go
   to ranges in turn, so a passage found everywhere loads no single range.
2. Each range counts its hashes and sends on those of a document that also start
   in a smaller one, packed again for groups of documents.
3. Each group gathers its documents' lists of repeated windows.
4. Joined to the documents, these windows merge into maximal spans to remove.

Windows are compared by the range of their hash and its 56 lower bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm import text as T

WINDOW_WORDS = 13
TASK_WINDOWS = 2_000_000  # windows that a task holds before it sends them
RANGE_CHARS = 20_000_000  # text whose windows are counted in one range of hash values, at most

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_COLUMNS = [("bucket", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())]
_SENT = "bucket int, known boolean, docs binary, counts binary, hashes binary"
_FOUND = "doc_id bigint, hashes binary"


def _buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    """Equal ranges of the hash values."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _packed(hashes: np.ndarray) -> bytes:
    """The lower seven bytes of each hash; the range stands for the highest one."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :7]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 7, 8), np.uint8)
    out[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return out.reshape(-1).view(np.uint64)


def _rows(ids: np.ndarray, owner: np.ndarray, hashes: np.ndarray, bucket: np.ndarray, known: bool):
    """One row for each bucket: documents, number of hashes of each, hashes in the documents' order."""
    order = np.lexsort((owner, bucket))
    owner, hashes, bucket = owner[order], hashes[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(bucket)]):
        if b > a:
            starts = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
            yield (
                int(bucket[a]), known, ids[owner[a:b][starts]].tobytes(),
                np.diff(starts, append=b - a).astype(np.uint32).tobytes(), _packed(hashes[a:b]),
            )


def _send(width: int, n_buckets: int):
    def flush(held: list[tuple[int, np.ndarray]], seed: int):
        held.sort(key=lambda x: x[0])
        ids = np.array([d for d, _ in held], np.int64)
        owner = np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for _, h in held])
        hashes = np.concatenate([h for _, h in held])
        order = np.argsort(hashes, kind="stable")
        ranked, by = hashes[order], ids[owner[order]]
        same = np.zeros(len(order), bool)
        same[1:] = ranked[1:] == ranked[:-1]
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        again = np.zeros(len(order), bool)
        again[order] = by > by[first]
        del order, ranked, by, first, same
        rows = list(_rows(ids, owner[~again], hashes[~again], _buckets(hashes[~again], n_buckets), False))
        if again.any():
            turn = (owner[again].astype(np.int64) + seed) % n_buckets
            rows += _rows(ids, owner[again], hashes[again], turn, True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), _COLUMNS)], schema=pa.schema(_COLUMNS))

    def run(batches):
        held, size = [], 0
        for batch in T.parts(batches):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                h = np.unique(T.window_hashes(T.word_hashes((text or "").encode().split()), width))
                if len(h):
                    held.append((doc, h))
                    size += len(h)
                if size > TASK_WINDOWS:
                    yield flush(held, held[0][0])
                    held, size = [], 0
        if held:
            yield flush(held, held[0][0])

    return run


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash, and whether it is known to repeat, of all that the rows hold."""
    ids, hashes, known = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, bool)]
    for row in table.select(["known", "docs", "counts", "hashes"]).to_pylist():
        ids.append(np.repeat(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.uint32)))
        hashes.append(_unpacked(row["hashes"]))
        known.append(np.full(len(ids[-1]), row["known"]))
    return np.concatenate(ids), np.concatenate(hashes), np.concatenate(known)


def _counted(groups: int):
    def run(table: pa.Table) -> pa.Table:
        """The windows that also start in a smaller document, packed by group of documents."""
        ids, hashes, known = _read(table)
        fresh = np.flatnonzero(~known)
        order = fresh[np.lexsort((ids[fresh], hashes[fresh]))]
        starts = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[:1]] + np.uint64(1)))
        least = np.repeat(ids[order[starts]], np.diff(starts, append=len(order)))
        found = np.concatenate([order[ids[order] > least], np.flatnonzero(known)])
        docs, owner = np.unique(ids[found], return_inverse=True)
        group = _buckets(T.mix(docs.view(np.uint64)), groups)[owner]
        columns = list(zip(*_rows(docs, owner, hashes[found], group, True))) or [()] * len(_COLUMNS)
        return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, _COLUMNS)], schema=pa.schema(_COLUMNS))

    return run


def _gathered(table: pa.Table) -> pa.Table:
    """One row a document: all its repeated windows."""
    ids, hashes, _ = _read(table)
    order = np.argsort(ids, kind="stable")
    docs, starts = np.unique(ids[order], return_index=True)
    lists = [_packed(hashes[order[a:b]]) for a, b in zip(starts, [*starts[1:], len(order)])]
    return pa.table({"doc_id": docs, "hashes": pa.array(lists, pa.binary())})


def _removed(width: int):
    def run(batches):
        for batch in T.parts(batches):
            n_words, kept, spans = [], [], []
            for text, repeated in zip(T.texts(batch.column("text")), batch.column("hashes").to_pylist()):
                words = text.encode().split()
                n_words.append(len(words))
                spans.append([])
                if repeated:
                    own = T.window_hashes(T.word_hashes(words), width) & np.uint64((1 << 56) - 1)
                    hit = np.zeros(len(words) + 1, np.int32)
                    starts = np.flatnonzero(np.isin(own, _unpacked(repeated)))
                    hit[starts] += 1
                    hit[starts + width] -= 1
                    covered = np.diff(np.cumsum(hit) > 0, prepend=False).nonzero()[0].reshape(-1, 2).tolist()
                    spans[-1] = [{"start": a, "end": b} for a, b in covered]
                    for a, b in reversed(covered):
                        del words[a:b]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(spans, _SPANS), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "removed", "kept_text"],
            )

    return run


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS, ranges: int | None = None
) -> DataFrame:
    """Per document: doc_id, n_words, the spans of words removed, and the kept words joined by spaces.

    A word goes if a window of ``width`` words that covers it also starts in a
    document with a smaller id; so each passage stays in the smallest document
    that has it, and repeats within one document stay. Windows are judged on
    the input. A null text counts as empty; documents of fewer words than the
    window, or without an id, are left whole; rows that share an id don't
    affect each other. ``ranges`` is how many parts the hash values are counted
    in; by default it grows with the text, so that a part does not.
    """
    spark = T.prepare(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    if not ranges:
        chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + chars // RANGE_CHARS)
    found = (
        docs.where("doc_id is not null and text is not null")
        .mapInArrow(_send(width, ranges), _SENT)
        .groupBy("bucket").applyInArrow(_counted(ranges), _SENT)
        .groupBy("bucket").applyInArrow(_gathered, _FOUND)
    )
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "hashes").mapInArrow(
        _removed(width),
        "doc_id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string",
    )
