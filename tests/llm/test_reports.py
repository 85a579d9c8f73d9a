"""The text reports, digests included, against plain readings of their rules.

All documents and benchmark items here are made up for the tests, as are the personal data in them.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from retentia.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Names that the operators use inside stand in the table too.
DOCS = "doc_id long, text string, lang string, found string, spans string, hashes string, n_words int"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _items(r: random.Random) -> dict:
    items = {f"i{k}": " ".join(r.choice("abcdefgh") + r.choice("xyz") for _ in range(n)) for k, n in enumerate((30, 13, 14, 5, 1, 40))}
    return items | {"none": None, "marks": "?! --", "I9": items["i0"].upper()}


def _texts(r: random.Random, items: dict) -> list:
    """Texts with passages of items and of each other, and made-up personal data, right and nearly right."""
    personal = [
        "ann@x.example.org", "a@b", "x@@y.de", "1.2.3.4", "1.2.3.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+49 (30) 123-4567", "+1 2", "+123456789012345678", "4111111111111111+49 30 1234567@q.r.s", "½ 12", "10.0.0.1@mail.example.com",
    ]
    texts = [None, "", " \n\t", "one", "Ünï çödé 😀 " * 30, "a b c\n" * 40, "# * $ | <x>\n\n# * $ | <x>", "12 " * 300, "x" * 200_000, "a " * 60_000]
    for _ in range(120):
        words = [r.choice("abcdefgh") + r.choice("xyz") for _ in range(r.choice((4, 40, 300)))]
        for _ in range(r.randrange(4)):
            part = r.choice([r.choice(personal), r.choice(list(items.values())) or "", *(" ".join((t or "").split()[:20]) for t in r.sample(texts[11:] or [""], 1))])
            words.insert(r.randrange(len(words)), r.choice([part, part.title(), f"{part}\n{part}\n"]))
        texts.append(r.choice([" ", "  ", "\n"]).join(words))
    return texts + texts[-5:]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    r = random.Random(5)
    items = _items(r)
    texts = dict(enumerate(_texts(r, items), 3))
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, r.choice(["en", "de", None]), "x", "y", "z", 7) for k, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def _rows(frame, n: int) -> dict:
    rows = [tuple(row)[:n] for row in frame.collect()]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def _luhn(number: str) -> bool:
    digits = [int(d) for d in re.sub(r"\D", "", number)]
    return sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, corpus):
    folder, texts, _ = corpus
    digits = lambda t: len(re.findall("[0-9]", t))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= digits(t) <= 19 and _luhn(t)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= digits(t) <= 15),
    }
    got = _rows(queries.find_personal_data(spark, folder), 7)
    assert set(got) == set(texts)
    for k, t in texts.items():
        if len(t or "") >= 200_000:
            continue  # the plain pattern takes the square of an unbroken word's length
        found = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(p, t or "") if right(m[0])] for kind, (p, right) in rules.items()}
        base = [s for spans in found.values() for s in spans]
        assert got[k][:5] == (*map(len, found.values()), _sha(",".join(base)))
        spans = got[k][5].split(",") if got[k][5] else []
        assert set(base) <= set(spans) and len(set(spans)) == len(spans)


def test_benchmark_passages(spark, corpus):
    folder, texts, items = corpus
    small = lambda t: PLAIN_WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = {}
    for item, t in items.items():
        words = small(t)
        n = min(13, len(words))
        for a in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[a : a + n]), set()).add(item)
    lengths, want = {len(w) for w in windows}, {}
    for k, t in texts.items():
        words, hit, found = small(t), set(), set()
        for n in lengths:
            for a in range(len(words) - n + 1):
                which = windows.get(tuple(words[a : a + n]))
                if which:
                    found |= which
                    hit.update(range(a, a + n))
        want[k] = (len(words), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words))
    assert _rows(queries.find_benchmark_passages(spark, folder), 6) == want


def test_quality_counts(spark, corpus):
    folder, texts, _ = corpus
    got = {row.doc_id: row for row in queries.judge_document_quality(spark, folder).collect()}
    assert set(got) == set(texts)
    for k, t in texts.items():
        words = WORD.findall(t or "")
        lines = [line for line in (t or "").split("\n") if WORD.search(line)]
        places = {}
        for a in range(len(words) - 2):
            places.setdefault(tuple(words[a : a + 3]), []).append(a)
        repeated = {a + d for found in places.values() if len(found) > 1 for a in found for d in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated), failed
        )
        assert not (failed and row.kept)


def test_repeated_passages(spark, corpus):
    folder, texts, _ = corpus
    seen, want = set(), {}
    for k, t in sorted(texts.items()):
        words = WORD.findall(t or "")
        windows = [tuple(words[a : a + 13]) for a in range(len(words) - 12)]
        gone = {a + d for a, w in enumerate(windows) if w in seen for d in range(13)}
        seen.update(windows)
        want[k] = (len(words), len(gone), _sha(" ".join(w for a, w in enumerate(words) if a not in gone)))
    assert _rows(queries.remove_repeated_passages(spark, folder), 4) == want
