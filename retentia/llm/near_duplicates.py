"""Groups of near-duplicate documents, by fast similarity sketching.

A document's set holds its distinct five-word shingles. Its sketch has one
value for each of 288 bins: in every round a hash function places each element
into one bin, and a bin keeps the least value of the first round that reaches
it; after as many rounds as bins, each further round places all elements into
one bin of its own, so every bin is filled. Two sketches agree in a bin with a
probability equal to the sets' Jaccard similarity, and the number of agreements
is as concentrated as with independent hash functions.

1. Bands of six bins make 48 keys a document; a pair of similarity 0.75 shares
   none with a chance below 1 in 10,000, and then mostly meets through others.
2. Documents that share a key are compared with the least document of the key,
   on their full sets; confirmed links form components.
3. Keys that still join several components are compared within, in blocks of
   bounded size: the pair whose sketches agree most comes first, pairs that are
   connected by then are skipped, and the others are confirmed on full sets down
   to five standard deviations below the threshold.

So a group of many copies costs one comparison a copy, not one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm import text as T
from retentia.llm.components import components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_BINS = 48, 6
BINS = BANDS * BAND_BINS
BLOCK = 1000  # members of one key compared with each other at once


def shingles(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer words than ``width`` are one shingle."""
    h = T.word_hashes(text.encode().lower().split())
    if 0 < len(h) < width:
        return T.mix(T.window_hashes(h, len(h)) + np.uint64(len(h)))
    return np.unique(T.window_hashes(h, width))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets' intersection is at least 75 percent of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILAR_PERCENT * (len(a) + len(b) - both)


def sketch(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values for each of the (not empty) sets."""
    values = np.full((len(sets), bins), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    flat, low = values.reshape(-1), np.uint64((1 << 32) - 1)
    for k in range(2 * bins):
        h = T.mix(elements + np.uint64((k + 1) * T.BASE % (1 << 64)))
        into = (((h >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64) if k < bins else k - bins
        np.minimum.at(flat, owner * bins + into, (np.uint64(k) << np.uint64(32)) | (h & low))
        if k < 8 or k % 16 == 0:
            open_rows = (values == np.iinfo(np.uint64).max).any(axis=1)
            if not open_rows.any():
                break
            left = open_rows[owner]
            owner, elements = owner[left], elements[left]
    return values


def _band_keys(values: np.ndarray) -> np.ndarray:
    bands = values.reshape(len(values), BANDS, BAND_BINS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_BINS):
        keys = T.mix(keys * np.uint64(T.BASE) + bands[:, :, k])
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.parts(batches):
        sets = [shingles(t) for t in T.texts(batch.column("text"))]
        full = [k for k, s in enumerate(sets) if len(s)]
        values = sketch([sets[k] for k in full])
        keys, small = _band_keys(values).view(np.int64), (values & np.uint64(255)).astype(np.uint8)
        nodes, bands, bytes_ = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        for row, k in enumerate(full):
            nodes[k] = int(T.mix(sets[k]).sum(dtype=np.uint64).view(np.int64))
            bands[k], bytes_[k] = keys[row], small[row].tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(bytes_, pa.binary()),
            ],
            names=["doc_id", "text_key", "n_shingles", "node", "bands", "sketch"],
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, left = None, None
    for batch in T.parts(batches):
        hits = []
        for k, (a, x, y) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b")))):
            if a != last:
                last, left = a, shingles(x)
            right = shingles(y)
            if similar(left, right):
                hits.append(k)
        yield batch.select(["a", "b"]).take(pa.array(hits, pa.int64()))


def _linked_in_block(table: pa.Table) -> pa.Table:
    """Links that connect the components of a block, each confirmed on full sets."""
    table = table.take(pa.array(np.unique(table.column("node").to_numpy(), return_index=True)[1]))
    node, texts = table.column("node").to_pylist(), table.column("text").to_pylist()
    group = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
    values = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), BINS)
    share = SIMILAR_PERCENT / 100
    least = BINS * share - 5 * (BINS * share * (1 - share)) ** 0.5
    near = [np.empty((3, 0), np.int64)]
    for k in range(len(node) - 1):
        agree = (values[k + 1 :] == values[k]).sum(axis=1)
        other = np.flatnonzero((agree >= least) & (group[k + 1 :] != group[k]))
        near.append(np.stack([-agree[other], np.full(len(other), k), k + 1 + other]))
    pairs = np.concatenate(near, axis=1)
    sets: dict[int, np.ndarray] = {}
    links = []
    for a, b in pairs[1:, np.argsort(pairs[0], kind="stable")].T.tolist():
        if group[a] != group[b]:
            for k in (a, b):
                if k not in sets:
                    sets[k] = shingles(texts[k])
            if similar(sets[a], sets[b]):
                links.append((node[a], node[b]))
                group[group == group[b]] = group[a]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _texts(nodes: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of one document of each node."""
    pick = sketches.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("pick"))
    pick = nodes.distinct().join(pick, "node").select("node", "pick.*")
    same = docs.doc_id.eqNullSafe(pick.doc_id) & (docs.text_key == pick.text_key)
    return T.stored(docs.join(pick, same).select("node", "text").dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar, judged on the texts of one document of each."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return T.stored(pairs.join(first, "a").join(second, "b").mapInArrow(_similar, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, text_key, n_shingles, group_key, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links of similar
    documents, ``kept`` marks the document with that id. Equal sets are one node
    of the graph, so exact copies need no comparison. A null, empty or blank
    text has no shingles and is linked with nothing. Among rows without an id,
    each is kept if nothing with an id is like it. ``text_key`` tells rows of
    one id apart that have different texts. ``group_key`` is the same for all
    rows of a group and for no others, even where ids repeat or are missing; it
    is null for a text without shingles.
    """
    T.prepare(docs.sparkSession)
    docs = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key")
    )
    rows = T.stored(docs.mapInArrow(
        _sketches,
        "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>, sketch binary",
    ))
    full = rows.where("node is not null")
    keys = full.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least <> most")
    members = T.stored(keys.join(T.stored(shared.select("key", "least")), "key").distinct())
    pairs = members.where("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    texts = _texts(members.select("node"), full, docs)
    links = _confirmed(pairs, texts)
    groups = components(links)

    named = members.where("node <> least").join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")
    )
    undecided = T.stored(
        named.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
        .where("x <> y").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    if not undecided.isEmpty():
        own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        sketches = full.groupBy("node").agg(F.first("sketch").alias("sketch"))
        cells = (
            named.join(undecided, "key").withColumn("own", own).withColumn("other", other)
            .join(sketches, "node").join(texts, "node")
            .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        )
        links = links.union(T.stored(cells.applyInArrow(_linked_in_block, "a bigint, b bigint").distinct()))
        groups = components(links)

    # The groups are stored, so that Spark can split the join at a node that very many copies share.
    named = T.stored(rows.select("doc_id", "text_key", "n_shingles", "node").join(T.stored(groups), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    ))
    least = T.stored(named.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("least")))
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return named.join(least, "component", "left").select(
        "doc_id", "text_key", "n_shingles", F.col("component").alias("group_key"), component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, component_id.isNull()).alias("kept"),
    )
