"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

A code table for the whole corpus comes from the counts of all its ids, with no
code longer than 18 bits; canonical codes follow from their lengths alone. The
files are Parquet, one row a block: the ids of its documents, their numbers of
tokens, the code bits, and the bit offset of every 256th token. Any block
decodes by itself, and its stretches of 256 tokens side by side, each step
looking 18 bits up in a table.

A folder holds ``lengths`` (id, length), ``blocks`` and ``parts`` (tokens before
each part of the corpus). Documents stand in ascending order of their ids.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.llm import text as T
from retentia.llm.token_counts import load_tokenizer

MOST_BITS = 18
STRETCH = 256
BLOCK_TOKENS = 1 << 18
WORDS_A_CALL = 100  # distinct words that the tokenizer gets as one text
MARKS = r"(\pL)([.,;:!?#$%&*])"


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Code length of each symbol by package-merge: the shortest code with no length above ``most``; 0 if unused."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} symbols need codes of more than {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(most):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))
        both = both[rank]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        out[order[:n]] += 1
        take = 2 * (take - n)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of length, then symbol."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    for size in range(1, int(lengths.max(initial=0)) + 1):
        code <<= size - last
        group = order[lengths[order] == size]
        codes[group] = np.arange(code, code + len(group), dtype=np.uint64)
        code, last = code + len(group), size
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """Code bits of the ids, highest first, in 64-bit words, and the bit offset of every 256th id."""
    size = lengths[ids]
    ends = np.cumsum(size)
    at = ends - size
    if not len(ids):
        return b"", b""
    word, room = at >> 6, 64 - (at & 63) - size
    code = codes[ids]
    over = room < 0
    first = np.where(over, code >> np.where(over, -room, 0).astype(np.uint64), code << np.where(over, 0, room).astype(np.uint64))
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    bits = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
    bits[word[starts]] = np.add.reduceat(first, starts)
    bits[word[over] + 1] += code[over] << (64 + room[over]).astype(np.uint64)
    return bits.tobytes(), at[::STRETCH].astype(np.uint64).tobytes()


@lru_cache(maxsize=2)
def decoding_table(lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every value of the next 18 bits."""
    size = np.frombuffer(lengths, np.uint8).astype(np.int64)
    codes = canonical_codes(size)
    used = np.flatnonzero(size)
    used = used[np.lexsort((used, size[used]))]
    spread = 1 << (MOST_BITS - size[used])
    ids, steps = np.zeros(1 << MOST_BITS, np.uint32), np.ones(1 << MOST_BITS, np.int64)
    filled = int(spread.sum())
    assert not len(used) or int(codes[used[0]]) == 0
    ids[:filled], steps[:filled] = np.repeat(used, spread), np.repeat(size[used], spread)
    return ids, steps


def unpack(bits: bytes, offsets: bytes, n: int, lengths: bytes) -> np.ndarray:
    """The ``n`` ids of a block: all stretches advance together, one id a step."""
    ids, steps = decoding_table(lengths)
    words, at = np.frombuffer(bits, np.uint64), np.frombuffer(offsets, np.uint64).astype(np.int64)
    out = np.empty((STRETCH, len(at)), np.uint32)
    for k in range(STRETCH):
        if k == n - (len(at) - 1) * STRETCH:
            at = at[:-1]  # the last stretch is shorter
        word, used = at >> 6, (at & 63).astype(np.uint64)
        ahead = (words[word] << used) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - used))
        key = (ahead >> np.uint64(64 - MOST_BITS)).astype(np.int64)
        out[k, : len(at)] = ids[key]
        at = at + steps[key]
    return out.T.reshape(-1)[:n]


class WordIds:
    """Ids of words, for a tokenizer that drops white space: known words are looked up, new ones share calls.

    All ids stand in one array, and a word's place in it is one number: start and
    length, 32 bits each. Long words are encoded each time, and all words are
    forgotten when there are too many, so the memory has a limit.
    """

    def __init__(self, tok, end_id: int, most: int = 1_000_000, longest: int = 64):
        self.tok, self.most, self.longest = tok, most, longest
        self.known: dict[str, int] = {}
        self.ids, self.used = np.array([end_id], "<u4"), 1
        vocabulary = tok.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tok.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str]) -> dict[str, int]:
        """Encodes words and puts their ids behind those in use; their places.

        Words of letters alone share a call. The tokenizer marks the last token of
        each piece with ``</w>``, which shows where they end. If there are more ends
        than words, some word has several pieces, and the group is encoded word by word.
        """
        letters = [w for w in words if w.isalpha()]
        groups = [letters[k : k + WORDS_A_CALL] for k in range(0, len(letters), WORDS_A_CALL)]
        single = [w for w in words if not w.isalpha()]
        done, ids, sizes = [], [np.empty(0, "<u4")], [np.empty(0, np.int64)]
        for group, found in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.last[found])
            if len(ends) == len(group):
                done += group
                ids.append(found)
                sizes.append(np.diff(ends, prepend=-1))
            else:
                single += group
        ids += self._encode(single)
        size = np.concatenate([*sizes, [len(i) for i in ids[len(ids) - len(single) :]]]).astype(np.int64)
        start = self.used + np.cumsum(size) - size
        ids = np.concatenate(ids)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + 2 * len(ids), "<u4")])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return dict(zip(done + single, (start << 32 | size).tolist()))

    def of(self, words: list[str]) -> np.ndarray:
        """Places of distinct words in ``ids``, until the next call."""
        if len(self.known) > self.most:
            self.known, self.used = {}, 1
        places = list(map(self.known.get, words))
        new = [k for k, place in enumerate(places) if place is None]
        found = self._add([words[k] for k in new if len(words[k]) <= self.longest])
        self.known.update(found)
        kept = self.used
        found |= self._add([words[k] for k in new if len(words[k]) > self.longest])
        self.used = kept  # the next call puts its ids in the place of the long words'
        for k in new:
            places[k] = found[words[k]]
        return np.array(places, np.int64)


@lru_cache(maxsize=1)
def _word_ids(tokenizer: bytes, end_id: int) -> WordIds:
    """Remembers words from task to task of one Python worker."""
    return WordIds(load_tokenizer(tokenizer), end_id)


def _ids_of(texts: pa.Array, known: WordIds) -> pa.Array:
    """The ids of each text and the end id."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    # Marks behind a letter are a piece of their own, unless they belong to a special token.
    texts = pc.if_else(pc.match_substring(texts, "<"), texts, pc.replace_substring_regex(texts, MARKS, r"\1 \2"))
    # Only plain spaces and line ends are cut at: all of them are white space to any tokenizer.
    split = pc.split_pattern(texts, " ")
    words = split.flatten()
    # Capitals count as small letters, but not in special tokens, nor before a combining mark.
    plain = pc.and_(pc.string_is_ascii(words), pc.invert(pc.match_substring(words, "<")))
    words = pc.if_else(plain, pc.ascii_lower(words), words).dictionary_encode()
    places = known.of(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
    ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
    places = np.insert(places, ends, 1)  # the end id: start 0, length 1
    size = places & 0xFFFFFFFF
    upto = np.cumsum(size)
    ids = known.ids[np.arange(upto[-1]) + np.repeat((places >> 32) - upto + size, size)]
    offsets = np.concatenate([[0], 4 * upto[ends + np.arange(len(ends))]])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())


def encode_ids(docs: DataFrame, tokenizer: bytes, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id and its ids with the end id, as little-endian 32-bit integers.

    For tokenizers that drop white space and case: words between spaces are encoded
    by themselves, each distinct one once. No special tokens are added. A null text has only the end id.
    """
    spark = T.prepare(docs.sparkSession)
    sent = spark.sparkContext.broadcast(tokenizer)

    def run(batches):
        known = _word_ids(sent.value, end_id)
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _ids_of(batch.column("text"), known)], names=["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary")


def _counts(batches):
    total = np.zeros(1, np.int64)
    for batch in T.parts(batches):
        n = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2"))
        total = np.pad(total, (0, max(0, len(n) - len(total))))
        total[: len(n)] += n
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])


def _narrow(batches):
    """Two bytes an id."""
    for batch in T.parts(batches):
        ids = [np.frombuffer(i, "<u4") for i in batch.column("ids").to_pylist()]
        if any(i.max() >> 16 for i in ids):
            raise ValueError("the format holds ids below 65536")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([i.astype("<u2").tobytes() for i in ids], pa.binary())], names=["doc_id", "ids"]
        )


def _blocks(sent):
    def row(part: int, block: int, before: int, docs: list, held: list[np.ndarray], codes, lengths):
        bits, offsets = pack(np.concatenate(held), codes, lengths)
        sizes = [len(h) for h in held]
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
        values = (part, block, before, sum(sizes), docs, sizes, offsets, bits)
        return pa.RecordBatch.from_arrays(
            [pa.array([v], k) for v, k in zip(values, kinds)],
            names=["part", "block", "before", "n_tokens", "doc_ids", "sizes", "offsets", "bits"],
        )

    def run(batches):
        lengths = np.frombuffer(sent.value, np.uint8).astype(np.int64)
        codes, part = canonical_codes(lengths), TaskContext.get().partitionId()
        block = before = size = 0
        docs, held = [], []
        for batch in T.parts(batches):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append(doc)
                held.append(np.frombuffer(ids, "<u2"))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield row(part, block, before, docs, held, codes, lengths)
                    block, before, size, docs, held = block + 1, before + size, 0, [], []
        if docs:
            yield row(part, block, before, docs, held, codes, lengths)

    return run


def write_id_files(encoded: DataFrame, folder: str) -> None:
    """Writes the rows of :func:`encode_ids` to a new folder in ascending order of doc_id.

    Ids must be below 65536. Rows without a doc_id come first; repeated rows stay. No rows give empty files.
    """
    spark = T.prepare(encoded.sparkSession)
    encoded.mapInArrow(_narrow, "doc_id bigint, ids binary").write.option("compression", "zstd").parquet(f"{folder}/plain")
    plain = spark.read.parquet(f"{folder}/plain")
    # One row for each id of the vocabulary.
    counts = plain.select("ids").mapInArrow(_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << 16, np.int64)
    total[counts.column("id").to_numpy()] = counts.column("n").to_numpy()
    lengths = code_lengths(total).astype(np.uint8)
    spark.createDataFrame(pa.table({"lengths": pa.array([lengths.tobytes()], pa.binary())})).write.parquet(f"{folder}/lengths")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _blocks(spark.sparkContext.broadcast(lengths.tobytes())),
        "part int, block int, before bigint, n_tokens bigint, doc_ids array<bigint>, sizes array<bigint>, "
        "offsets binary, bits binary",
    ).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")
    # One row for each part that was written.
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts.select("part", before.alias("part_before")).write.parquet(f"{folder}/parts")


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens and ids (little-endian 32-bit)."""
    T.prepare(spark)
    sent = spark.sparkContext.broadcast(spark.read.parquet(f"{folder}/lengths").first().lengths)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                b = batch.slice(row, 1).to_pylist()[0]
                ids = unpack(b["bits"], b["offsets"], b["n_tokens"], bytes(sent.value)).astype("<u4")
                ends = np.cumsum(b["sizes"])
                starts = ends - b["sizes"]
                first = b["part_before"] + b["before"]
                for k in range(0, len(ends), 500):
                    a, e = starts[k : k + 500], ends[k : k + 500]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(b["doc_ids"][k : k + 500], pa.int64()), pa.array(first + a), pa.array(e - a),
                            pa.array([ids[x:y].tobytes() for x, y in zip(a, e)], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    blocks, parts = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/parts")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
