"""The source mix, the filter audit and the dataset manifest against brute force.

All documents here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from retentia.llm import filter_audit, manifest, mixing, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Names that the operators use inside stand in the table too.
DOCS = "doc_id long, source string, lang string, n_chars long, text string, size string, place string, copy int, tree string"


def _documents(n: int) -> list[dict]:
    """Documents of sources and languages of very different size, some without, with copies and odd texts."""
    r = random.Random(n)
    odd = [None, "", " \n\t", "$", "Ünï çödé 😀", "A B C D", "x " * 5000]
    rows = []
    for k in range(n):
        text = r.choice(odd) if r.random() < 0.2 else " ".join(
            "".join(r.choice("abcdeFg") for _ in range(r.randint(1, 3))) for _ in range(r.choice((5, 150, 250)))
        )
        if rows and r.random() < 0.2:
            text = r.choice(rows)["text"]
        source = r.choice(["hot"] * 9 + ["a", "B", "é", "", None, f"s{k % 40}"])
        rows.append({
            "doc_id": 3 * k - 50, "source": source, "lang": r.choice(["en", "de", None, ""]), "n_chars": r.choice([None, k]), "text": text,
        })
    return rows


def _frame(spark, rows):
    return spark.createDataFrame([(*d.values(), "x", "y", 7, "z") for d in rows], DOCS)


def _by_name(key):
    return key is not None, (key or "").encode()


# ------------------------------------------------------------ mix


def _targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    out, left = {}, total
    while len(out) < len(sizes):
        level = left / sum(weights[k] for k in sizes if k not in out)
        over = [k for k in sizes if k not in out and weights[k] * level > most * sizes[k]]
        if not over:
            return out | {k: weights[k] * level for k in sizes if k not in out}
        for k in over:
            out[k] = most * sizes[k]
            left -= out[k]
    return out


@pytest.mark.parametrize("share, most", [(1.5, 2), (0.3, 1), (9.0, 2.5)])
def test_mix_meets_the_targets(spark, share, most):
    docs = _documents(400)
    size, of_source = {d["doc_id"]: len(WORD.findall(d["text"] or "")) for d in docs}, Counter()
    for d in docs:
        of_source[d["source"]] += size[d["doc_id"]]
    names = sorted(of_source, key=lambda k: (k is None, (k or "").encode()))
    want = _targets(of_source, {k: (3, 1, 2)[i % 3] for i, k in enumerate(names)}, share * sum(size.values()), most)
    mix = mixing.mix_sources(_frame(spark, docs), (3, 1, 2), share, most).collect()
    assert sorted(r.doc_id for r in mix) == sorted(size)
    taken = Counter()
    for r in mix:
        assert (r.size, r.source_size) == (size[r.doc_id], of_source[r.source])
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= -(-most // 1) * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[k] - want[k]) <= 0.5 for k in names)


def test_mix_depends_on_seed_and_ids_alone(spark):
    docs = _frame(spark, _documents(200))
    first = mixing.mix_sources(docs, (3, 1, 2), 1.5).orderBy("doc_id").collect()
    assert mixing.mix_sources(docs.repartition(7), (3, 1, 2), 1.5).orderBy("doc_id").collect() == first
    assert mixing.mix_sources(docs, (3, 1, 2), 1.5, seed=1).orderBy("doc_id").collect() != first


def test_mixed_texts_hold_the_words_taken(spark):
    docs = _frame(spark, _documents(150))
    mix = mixing.mix_sources(docs, (3, 1, 2), 1.5)
    texts = defaultdict(list)
    for r in mixing.mixed_texts(docs, mix).orderBy("doc_id", "copy").collect():
        assert r.copy == len(texts[r.doc_id])
        texts[r.doc_id].append(r.text)
    for r in mix.collect():
        assert sum(len(WORD.findall(t)) for t in texts[r.doc_id]) == r.taken


def test_mix_of_repeated_rows_and_of_nothing(spark):
    rows = [{"doc_id": k, "source": "a", "lang": None, "n_chars": None, "text": "one two three"} for k in (1, 1, None, None)]
    mix = mixing.mix_sources(_frame(spark, rows), share=1.5).collect()
    assert sum(r.taken for r in mix) == 18 and all(r.taken <= 6 for r in mix)
    assert mixing.mix_sources(_frame(spark, [])).collect() == []


# ------------------------------------------------------------ filters


def _failures(docs: list[dict]) -> dict:
    seen, out = set(), {}
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        text = d["text"] or ""
        words = WORD.findall(text)
        out[d["doc_id"]] = {f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }.items() if fails}
        seen.add(text)
    return out


def test_audit_equals_applying_the_filters_in_every_order(spark):
    docs, r = _documents(300), random.Random(4)
    labels = {d["doc_id"]: (r.choice([0, 1, None]), r.choice([0, 1])) for d in docs if r.random() < 0.7}
    fails, parts = _failures(docs), defaultdict(list)
    for d in docs:
        parts[d["lang"] or ""].append(d["doc_id"])
    want = {}
    for part, ids in parts.items():
        over_all, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left, gone = ids, []
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                marks = [labels.get(i, (0, 0)) for i in removed]
                redundant = sum(f in fails[i] for i in gone)
                left, gone = [i for i in left if f not in fails[i]], gone + removed
                over_all[f] += len(removed)
                steps["".join(order), step] = (
                    len(left), len(removed), redundant, sum(fails[i] == {f} for i in ids), sum(q == 1 for q, _ in marks), sum(t for _, t in marks)
                )
        want |= {(part, *key): (*row, over_all[key[0][key[1] - 1]]) for key, row in steps.items()}
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(_frame(spark, docs), marks)
    got = filter_audit.audit(filter_audit.coalition_removals(counts)).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_shapley_weights_are_those_of_the_orders():
    for n in (2, 3, 5):
        weights = [Counter() for _ in range(n)]
        for order in permutations(range(n)):
            before = 0
            for f in order:
                weights[f][before | 1 << f] += 1
                weights[f][before] -= 1
                before |= 1 << f
        for got, want in zip(filter_audit.shapley_weights(n), weights):
            assert got[1:] == [want[s] for s in range(1, 1 << n)]


def test_audit_of_repeated_rows_and_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [{"doc_id": k, "source": None, "lang": "en", "n_chars": None, "text": "same"} for k in (1, 1, None)]
    counts = filter_audit.failure_counts(_frame(spark, rows), none)
    copies = counts.where(F.col("failed").bitwiseAND(16) != 0).agg(F.sum("n")).first()[0]
    assert copies == 2
    assert filter_audit.audit(filter_audit.coalition_removals(filter_audit.failure_counts(_frame(spark, []), none))).collect() == []


# ------------------------------------------------------------ manifest


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(d: dict, text: str | None) -> str:
    values = (d["doc_id"], d["source"], d["lang"], d["n_chars"], text)
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][k : k + 16])) for k in range(0, len(levels[-1]), 16)])
    return levels


def _manifest(docs: list[dict], changed) -> dict:
    sources = defaultdict(list)
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        sources[d["source"]].append(d)
    names = sorted(sources, key=_by_name)
    trees = [_levels([_leaf(d, d["text"]) for d in sources[k]]) for k in names]
    top, out = _levels([t[-1][0] for t in trees]), {}
    for s, (name, tree) in enumerate(zip(names, trees)):
        for k, d in enumerate(sources[name]):
            small = d["text"] and re.sub("[A-Z]", lambda m: m[0].lower(), d["text"])
            digest, siblings = _leaf(d, small) if changed(d["doc_id"]) else tree[0][k], []
            for levels, at in ((tree, k), (top, s)):
                for level in levels[:-1]:
                    run = level[at // 16 * 16 :][:16]
                    siblings += run[: at % 16] + run[at % 16 + 1 :]
                    run[at % 16] = digest
                    digest, at = _sha("".join(run)), at // 16
            out[d["doc_id"]] = (tree[0][k], tree[-1][0], top[-1][0], _sha("".join(siblings)), digest, digest == top[-1][0])
    return out


@pytest.mark.parametrize("n", [1, 2, 17, 600])
def test_manifest_equals_brute_force(spark, scratch, n):
    docs = _documents(n)
    want = _manifest(docs, lambda i: zlib.crc32(str(i).encode()) % 5 == 0)
    _frame(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    got = queries.verify_document_manifest(spark, scratch).collect()
    assert len(got) == n
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_one_source_is_the_root(spark, scratch):
    docs = [d | {"source": "a"} for d in _documents(40)]
    _frame(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    got = queries.verify_document_manifest(spark, scratch).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _manifest(docs, lambda i: zlib.crc32(str(i).encode()) % 5 == 0)


def test_manifest_of_repeated_rows_and_of_nothing(spark, scratch):
    rows = [(k, s, _sha(x)) for k, s, x in ((1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, None, "z"))]
    for name, leaves in (("some", rows), ("none", [])):
        manifest.build(spark.createDataFrame(leaves, "doc_id long, source string, leaf string"), f"{scratch}/{name}")
        found = manifest.climb(manifest.read_leaves(spark, f"{scratch}/{name}"), manifest.read_nodes(spark, f"{scratch}/{name}")).collect()
        assert sorted(r.leaf for r in found) == sorted(r[2] for r in leaves)
        assert all(r.verified for r in found)
