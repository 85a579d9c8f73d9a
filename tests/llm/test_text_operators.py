"""Text operators against brute force, the tokenizer libraries, exact round trips and held-out accuracy.

All documents here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from retentia.llm import (
    components, contamination, id_files, language_id, near_duplicates, pieces, private_data, quality, repeats, text,
    token_counts, url_filter,
)

DOCS = "doc_id long, text string, lang string, found string, kept string"


def _words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeinrst") for _ in range(r.randint(2, 7))) for _ in range(n))


def _table(spark, texts):
    return spark.createDataFrame([(k, t, "en", "x", None) for k, t in enumerate(texts)], DOCS)


ODD = [None, "", "   \n", "One", "é 😀 ü", "a" * 3000, "a  b\t\n c ", "x\x1cy  z", "<|endoftext|> a", _words(1, 4000)]


def test_token_counts_equal_the_library(spark):
    model = token_counts.tokenizer_bytes("byte_bpe_50k.json")
    tok = token_counts.load_tokenizer(model)
    want = [len(tok.encode(t or "", add_special_tokens=False).ids) for t in ODD]
    for chunk, overlap in ((16384, 256), (40, 3)):
        got = token_counts.count_tokens(_table(spark, ODD), model, chunk_chars=chunk, overlap_chars=overlap)
        assert [r.n_tokens for r in got.orderBy("doc_id").collect()] == want


def test_pieces_equal_the_library(spark):
    import sentencepiece

    model = token_counts.tokenizer_bytes("piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    r = random.Random(2)
    texts = ODD + ["".join(r.choice("the rain  \n▁é") for _ in range(60)) for _ in range(200)]
    for row, t in zip(pieces.encode_pieces(_table(spark, texts), model).orderBy("doc_id").collect(), texts):
        assert row.ids == sp.encode(t or "")
        assert row.decoded == sp.decode(row.ids)


def test_id_files_round_trip(spark, scratch):
    model = token_counts.tokenizer_bytes("word_bpe_49k.json")
    tok = token_counts.load_tokenizer(model)
    texts = ODD + [_words(k, 300).title() + ", end." for k in range(30)]
    texts += ["\u0958 İx ﬁn ΟΔΟΣ ab's it's, x'll' &&& a&&& <a>&& b'$$ 12$ é\u0301. e\u0301!) 한국 \u1112\u1161\u11ab ⅷ ªb"]  # odd letters and marks
    id_files.write_id_files(id_files.encode_ids(_table(spark, texts), model, 2), f"{scratch}/ids")
    start = 0
    for row, t in zip(id_files.read_id_files(spark, f"{scratch}/ids").orderBy("doc_id").collect(), texts):
        want = tok.encode(t or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_huffman_lengths_are_limited_and_complete():
    lengths = id_files.code_lengths(np.array([1 << k for k in range(40)]), 9)
    assert lengths.max() == 9 and sum(2.0**-n for n in lengths.tolist()) == 1


def test_near_duplicates_equal_brute_force(spark):
    base, r = _words(3, 200).split(), random.Random(3)
    texts = [None, "", "two words", "Two Words"]
    for _ in range(60):  # copies of one text with changes, near each other or not
        copy = list(base)
        for k in r.sample(range(200), r.randint(0, 9)):
            copy[k] = "changed"
        texts.append(" ".join(copy))
    texts += [_words(k, 120) for k in range(10, 30)]
    sets = [set(near_duplicates.shingles(t or "").tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = group[a], group[b]
                group = [min(x, y) if g in (x, y) else g for g in group]
    rows = near_duplicates.near_duplicates(_table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))
    ]


def test_one_of_each_group_where_ids_are_missing_or_repeat(spark):
    a, b, c, d = (_words(k, 60) for k in range(40, 44))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (8, d), (7, c), (None, " "), (None, ""), (9, ""), (9, "")]
    docs = spark.createDataFrame([(k, t, "en", "x", None) for k, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    want = [(None, a), (None, b), (7, c), (7, d), (None, " "), (None, ""), (9, "")]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_components_of_a_path_and_loops(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    got = {r.node: r.component for r in components.components(edges).collect()}
    assert got == {**{k: 0 for k in range(21)}, 60: 60, 61: 60}


def test_passages_of_benchmark_items(spark):
    item, short = _words(5, 20), "tiny item"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "?!")], "item_id long, text string")
    texts = [None, "", _words(6, 30) + " " + item.upper(), " ".join(item.split()[:12]), "a Tiny, ITEM here", _words(7, 900) + " " + item]
    for block in (10**6, 60):  # all items at once, or in blocks
        found = contamination.judged(contamination.find_passages(_table(spark, texts), bench, block_chars=block))
        rows = [(r.n_hit, r.found["items"], r.contaminated) for r in found.orderBy("doc_id").collect()]
        assert rows == [(0, [], False), (0, [], False), (20, ["1"], True), (0, [], False), (2, ["2"], True), (20, ["1"], False)]


def test_passages_of_items_without_an_id(spark):
    item, other = _words(5, 20), _words(8, 20)
    bench = spark.createDataFrame([(None, item), (None, other), (1, other)], "item_id long, text string")
    for block in (10**6, 60):
        found = contamination.judged(contamination.find_passages(_table(spark, [item, other]), bench, block_chars=block))
        rows = [(r.n_hit, r.found["items"], r.contaminated) for r in found.orderBy("doc_id").collect()]
        assert rows == [(20, [], True), (20, ["1"], True)]


def test_repeats_stay_in_the_smallest_document(spark):
    shared = _words(8, 15)
    texts = [None, "few words", f"{_words(9, 5)} {shared} end", f"{shared} own words", shared, _words(9, 4)]
    rows = repeats.remove_repeats(_table(spark, texts), ranges=7).orderBy("doc_id").collect()
    assert [r.kept_text for r in rows] == ["", texts[1], texts[2], "own words", "", texts[5]]


def test_window_hashes_depend_on_the_words_alone():
    words = _words(10, 50).encode().split()
    h = text.word_hashes(words + words)
    w = text.window_hashes(h, 13)
    assert (w[:38] == w[50:]).all() and len(set(w.tolist())) == 50


def test_quality_keeps_prose_and_drops_junk(spark):
    common = ["the", "of", "and", "to"]
    r = random.Random(11)
    prose = [" ".join(r.choice(common) if r.random() < 0.4 else w for w in _words(k, 150).split()) for k in range(40)]
    junk = [None, "too short", "again " * 200, " ".join(f"{w}###" for w in _words(50, 150).split())]
    docs = _table(spark, prose + junk)
    judged = quality.judge_quality(docs, quality.references(docs)).orderBy("doc_id").collect()
    assert [r.kept for r in judged] == [True] * 40 + [False] * 4
    assert quality.references(docs.limit(0)) == {}


def test_quality_judges_the_shortest_texts_that_may_pass(spark):
    common = ["the", "of", "and", "to"]
    r = random.Random(12)
    prose = [" ".join(r.choice(common) if r.random() < 0.4 else w for w in _words(k, 50).split()) for k in range(40)]
    docs = _table(spark, prose + [" ".join(f"{w}###" for w in _words(50, 50).split())])  # the last one is made-up junk
    judged = quality.judge_quality(docs, quality.references(docs)).orderBy("doc_id").collect()
    assert [r.kept for r in judged] == [True] * 40 + [False]


def test_quality_has_a_reference_for_every_language(spark):
    docs = spark.createDataFrame([(k, _words(k, 150), f"l{k}", "x", None) for k in range(130)], DOCS)
    refs = quality.references(docs)
    assert len(refs) == 130 and quality.judge_quality(docs, refs).where("not kept").count() == 0


def test_personal_data_spans_and_mask(spark):
    texts = [
        None, "", "write to ann.b@mail.example.com.", "host 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 now",
        "call +1 (555) 010-9999 today", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "Version 2.0 of 2019",
    ]
    rows = private_data.find_private(_table(spark, texts), mask=True).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r.rule_spans] for r in rows] == [[], [], ["email"], ["ip"], ["card"], ["phone"], [], []]
    assert rows[2].text == "write to [EMAIL]." and rows[6].text == 'token = "[SECRET]" end' and rows[7].text == texts[7]


def test_field_on_held_out_passages():
    weights = private_data.train_field()
    held_out = list(private_data._examples(200, seed=99))
    assert sum(private_data.best_split(weights, w) == s for w, s in held_out) >= 0.9 * len(held_out)


def test_long_number_tables_have_no_span_twice():
    r = random.Random(13)
    words = [f"{r.randint(200, 999)}-{r.randint(200, 999)}-{r.randint(1000, 9999)}" for _ in range(900)]  # made-up numbers
    weights = private_data.train_field()
    spans = sorted(s[1:] for s in private_data.field_spans(" ".join(words), weights))
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert len(spans) > 800


def test_long_words_are_not_remembered():
    known = token_counts.Remembered(lambda words: list(map(len, words)))
    assert known.of(["a", "b" * 100, "a"]) == [1, 100, 1] and known.of(["b" * 100]) == [100] and known.of(["cc"]) == [2]
    assert set(known.known) == {"a", "cc"}


@pytest.mark.parametrize("pattern, find", [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", private_data._emails),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: [("", *m.span()) for m in private_data._IP.finditer(t)]),
])
def test_fast_rules_equal_plain_patterns(pattern, find):
    r = random.Random(12)
    for _ in range(3000):
        t = "".join(r.choice("a1.@-_ 2.") for _ in range(r.randrange(40)))
        assert [m.span() for m in re.finditer(pattern, t)] == [(a, b) for _, a, b in find(t)]


def test_url_rules_and_classifier(spark):
    rows = {
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"),
        "http://A.Example.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "https://casino-win.example.com/en/5": ("casino-win.example.com", "/en/5", None, "block"),
    }
    pages = spark.createDataFrame([(u, "x") for u in rows], "url string, features string")
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, model).collect()}
    assert got == rows


def test_languages_held_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text is not null and lang is not null")
    model = language_id.train_language_model(docs.where("doc_id % 3 <> 1"))
    got = language_id.identify(docs.where("doc_id % 3 = 1"), model)
    assert got.where("lang = lang_pred").count() >= 0.95 * got.count()
    odd = language_id.identify(_table(spark, [None, "", "123", "½ ² ①"]), model).collect()
    assert {r.lang_pred for r in odd} == {"und"}
    assert language_id.train_language_model(docs.limit(0)).predict(["a"]) == (["und"], [0.0])


def test_empty_tables(spark):
    none = _table(spark, ["x"]).limit(0)
    model = token_counts.tokenizer_bytes("piece_bpe_32k.model")
    bench = none.selectExpr("doc_id as item_id", "text")
    for result in (
        near_duplicates.near_duplicates(none), repeats.remove_repeats(none), contamination.find_passages(none, bench),
        pieces.encode_pieces(none, model), private_data.find_private(none), quality.judge_quality(none, {}),
    ):
        assert result.isEmpty()
