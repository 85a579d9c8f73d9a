"""Personal data in texts: fixed rules, and a semi-Markov conditional random field.

The rules find e-mail and IP addresses, payment cards and international phone
numbers. The field judges whole candidate spans of up to five words by features
of the span and the word before it, and finds the best split of a passage into
spans and plain words by dynamic programming. It adds what the rules miss:
secrets such as access tokens, and numbers written another way. Only passages
around a digit or an ``@`` are looked at; other words cannot be in a span.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retentia.llm import text as T

KINDS = ["email", "ip", "card", "phone", "secret"]
LONGEST = 5  # words of a span
CONTEXT = 2  # plain words around a passage
STRETCH = 200  # words of a passage whose features are held at once

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
_EDGES = "\"'`()[]{}<>.,;:!?|*#$%&="

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Looks left and right of each ``@``, so a long text without one costs nothing."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        left = text[free:at]
        start = free + len(left.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return out


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules by kind, then start; a match that fails its check is dropped."""
    out = _emails(text)
    if not _DIGIT.search(text):
        return out
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


CUES = {
    "mail": {"mail", "email", "e-mail", "contact", "write"},
    "net": {"ip", "host", "server", "address", "from"},
    "pay": {"card", "visa", "mastercard", "credit", "account"},
    "call": {"phone", "tel", "call", "mobile", "fax", "telephone"},
    "key": {"token", "key", "secret", "password", "api_key", "passwd", "apikey"},
    "plain": {"version", "v", "chapter", "page", "order", "invoice", "section", "year", "no", "number", "isbn", "in", "id"},
}
_SHAPES = [
    re.compile(p) for p in (
        r"[^@\s]+@[^@\s]+\.[^@\s]+", r"[0-9]{1,3}(\.[0-9]{1,3}){3}", r"[0-9]{4}([ -]?[0-9]{4}){3}", r"\+[0-9].*",
        r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", r"[A-Za-z0-9_+/=-]{20,}", r"[0-9a-f]{32,}", r"[0-9]+", r"[0-9]+([.,][0-9]+)+",
        r"[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]{1,4}", r"[^0-9@]+",
        r"[A-Za-z_]+[=:]\S{12,}",
    )
]


@lru_cache(maxsize=1 << 16)
def span_features(words: tuple[str, ...], before: tuple[str, ...]) -> np.ndarray:
    """What a whole span looks like, and whether a cue stands up to two words before it."""
    text = " ".join(words).strip(_EDGES)
    digits = sum(c.isdigit() for c in text)
    letters = sum(c.isalpha() for c in text)
    cues = {w.strip(_EDGES).lower() for w in before}
    shape = [bool(p.fullmatch(text)) for p in _SHAPES]
    return np.array([
        1, *shape, *(len(words) == n for n in range(2, LONGEST + 1)), digits == 0, 7 <= digits <= 15, digits in (10, 11),
        digits == 16 and letters == 0, digits > 4 and letters > 4, letters > digits, *(bool(cues & c) for c in CUES.values()),
        shape[5] and digits > 4 and bool(cues & CUES["key"]), any(w.strip(_EDGES) == "" for w in words),
        not (words[0][-1:].isdigit() or words[-1].strip(_EDGES)[-1:].isdigit()),
    ], float)


def _segments(words: list[str], first: int = 0, end: int | None = None) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Features and places of the candidate spans that start at words ``first`` to ``end``."""
    starts = range(first, min(len(words), end or len(words)))
    at = [(a, a + n) for a in starts for n in range(1, min(LONGEST, len(words) - a) + 1)]
    return np.array([span_features(tuple(words[a:b]), tuple(words[max(0, a - 2) : a])) for a, b in at]), at


def _scores(weights: np.ndarray, x: np.ndarray, at: list[tuple[int, int]]) -> np.ndarray:
    """A row for each segment: as plain text (column 0; one word only), and as each kind."""
    s = x @ weights
    s[[b - a > 1 for a, b in at], 0] = -np.inf
    return s


def _gradient(weights: np.ndarray, x: np.ndarray, at: list, gold: list[tuple[int, int]]) -> np.ndarray:
    """Of the log-likelihood of the right split: its features less those expected under the model."""
    n, s = at[-1][1], _scores(weights, x, at)
    total = np.logaddexp.reduce(s, axis=1)
    head, tail = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    head[0] = tail[n] = 0
    for k, (a, b) in enumerate(at):  # by start: all that ends at a came before
        head[b] = np.logaddexp(head[b], head[a] + total[k])
    for k in range(len(at) - 1, -1, -1):
        a, b = at[k]
        tail[a] = np.logaddexp(tail[a], tail[b] + total[k])
    ends = np.array(at)
    expected = np.exp(s + (head[ends[:, 0]] + tail[ends[:, 1]] - head[n])[:, None])
    right = np.zeros_like(s)
    for k, kind in gold:
        right[k, kind] = 1
    return x.T @ (right - expected)


def _examples(n: int, seed: int = 7):
    """Made-up passages: words, and the spans in them as (start, end, kind)."""
    r = random.Random(seed)
    digits = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    name = lambda: "".join(r.choice("abcdefghiklmnoprstu") for _ in range(r.randint(2, 10)))
    quote = lambda w: r.choice(["{}", "{},", "{}.", '"{}"', "({})"]).format(w)
    cue = lambda c: [r.choice(sorted(CUES[c])), *r.choice([[], [], ["="], [":"], ["is"]])] if r.random() < 0.6 else []
    secret = lambda: "".join(r.choice(r.choice(["0123456789abcdef", "ABCDEFGHabcdefghijk0123456789"])) for _ in range(r.randint(24, 44)))
    kinds = {
        1: lambda: (cue("mail"), quote(f"{name()}{r.choice(['', '.', digits(2)])}{name()}@{name()}.{r.choice(['com', 'org', 'de'])}")),
        2: lambda: (cue("net"), quote(".".join(str(r.randint(0, 255)) for _ in range(4)))),
        3: lambda: (cue("pay"), r.choice(["", " ", "-"]).join(digits(4) for _ in range(4))),
        4: lambda: (cue("call"), r.choice(["+{} ({}) {}-{}", "({1}) {2}-{3}", "{1}-{2}-{3}", "+{} {} {} {}"]).format(digits(1), digits(3), digits(3), digits(4))),
        5: lambda: (
            ([r.choice(sorted(CUES["key"])), *r.choice([["="], [":"], []])], quote(secret())) if r.random() < 0.6
            else ([], f"{r.choice(sorted(CUES['key']))}{r.choice('=:')}{secret()[: r.randint(12, 30)]}")
        ),
    }
    plain = [
        lambda: f"{digits(1)}.{digits(1)}", lambda: r.choice(["19", "20"]) + digits(2), lambda: digits(r.randint(1, 7)),
        lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}.{digits(2)}.{digits(4)}", lambda: f"{digits(2)},{digits(3)}.{digits(2)}",
        lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: f"@{name()}", lambda: f"{name()}{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
    ]
    for _ in range(n):
        words, spans = [name() for _ in range(r.randint(0, 3))], []
        for _ in range(r.randint(1, 2)):
            if r.random() < 0.5:
                kind = r.randint(1, 5)
                before, value = kinds[kind]()
                words += before
                spans.append((len(words), len(words) + len(value.split()), kind))
                words += value.split()
            else:
                words += cue("plain") + [r.choice(plain)() for _ in range(r.randint(1, 3))]
            words += [name() for _ in range(r.randint(1, 3))]
        yield words, spans


@lru_cache(maxsize=1)
def train_field(examples: int = 500, rounds: int = 12, rate: float = 0.1) -> np.ndarray:
    """Weights (features by plain and each kind), fitted to made-up passages by conditional likelihood."""
    rows = []
    for words, spans in _examples(examples):
        x, at = _segments(words)
        inside = {k for a, b, _ in spans for k in range(a, b)}
        index = {s: k for k, s in enumerate(at)}
        gold = [(index[a, b], kind) for a, b, kind in spans]
        rows.append((x, at, gold + [(index[k, k + 1], 0) for k in range(len(words)) if k not in inside]))
    weights = np.zeros((rows[0][0].shape[1], len(KINDS) + 1))
    for k in range(rounds):
        for x, at, gold in rows:
            weights += rate / (1 + k / 3) * (_gradient(weights, x, at, gold) - 1e-3 * weights)
    return weights


def best_split(weights: np.ndarray, words: list[str]) -> list[tuple[int, int, int]]:
    """The spans (start, end, kind) of the best split of a passage."""
    best, back = [0.0] + [-np.inf] * len(words), [(0, 0)] * (len(words) + 1)
    for first in range(0, len(words), STRETCH):
        x, at = _segments(words, first, first + STRETCH)
        s = _scores(weights, x, at)
        for (a, b), kind, score in zip(at, s.argmax(axis=1).tolist(), s.max(axis=1).tolist()):
            if best[a] + score > best[b]:
                best[b], back[b] = best[a] + score, (a, kind)
    out, end = [], len(words)
    while end:
        start, which = back[end]
        if which:
            out.append((start, end, which))
        end = start
    return out[::-1]


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """Spans that the field finds, without quotes and punctuation around them."""
    if "@" not in text and not _DIGIT.search(text):
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    marked = [k for k, (a, b) in enumerate(words) if _DIGIT.search(text, a, b) or text.find("@", a, b) >= 0]
    out, k = [], 0
    while k < len(marked):
        last = k
        while last + 1 < len(marked) and marked[last + 1] - marked[last] <= 2 * CONTEXT:
            last += 1
        first = max(0, marked[k] - CONTEXT)
        passage = words[first : marked[last] + CONTEXT + 1]
        for a, b, kind in best_split(weights, [text[x:y] for x, y in passage]):
            start, end = passage[a][0], passage[b - 1][1]
            value = text[start:end]
            start += len(value) - len(value.lstrip(_EDGES.replace("(", "") if kind == 4 else _EDGES))
            end -= len(value) - len(value.rstrip(_EDGES))
            if end > start:
                out.append((KINDS[kind - 1], start, end))
        k = last + 1
    return out


def private_spans(text: str, weights: np.ndarray) -> list[Span]:
    """All spans of the rules, and those of the field that overlap none of them, by kind, then start."""
    base = rule_spans(text)
    more = [s for s in field_spans(text, weights) if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
    return sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def masked(text: str, spans: list[Span]) -> str:
    """The text with ``[KIND]`` in place of each span; overlapping spans become one."""
    out, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join([*out, text[free:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_SPAN_DDL = "struct<kind: string, start: bigint, end: bigint>"


def find_private(docs: DataFrame, text: str = "text", mask: bool = False) -> DataFrame:
    """``docs`` with rule_spans and spans: arrays of kind, start and end in characters.

    With ``mask`` the text's spans are replaced by their kinds. A null text stays
    null and has no spans. Existing columns named rule_spans or spans are replaced.
    """
    spark = T.prepare(docs.sparkSession)
    docs = docs.drop("rule_spans", "spans")
    sent = spark.sparkContext.broadcast(train_field())

    def run(batches):
        weights = sent.value
        for batch in T.parts(batches):
            texts = batch.column(text).to_pylist()
            found = [private_spans(t or "", weights) for t in texts]
            base = [rule_spans(t or "") if f else [] for t, f in zip(texts, found)]
            columns = dict(zip(batch.schema.names, batch.columns))
            if mask:
                columns[text] = pa.array([t and masked(t, f) for t, f in zip(texts, found)], pa.string())
            for name, spans in (("rule_spans", base), ("spans", found)):
                columns[name] = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, T.with_column(docs, "rule_spans", f"array<{_SPAN_DDL}>") + f", spans array<{_SPAN_DDL}>")
