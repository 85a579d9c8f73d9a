"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1; each bit has a logistic classifier on
hashed byte trigrams of the text. A text's margins are compared with every
codeword by their logistic loss, the least loss wins, and a close second marks
the text as ambiguous.
"""

from __future__ import annotations

import itertools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm import text as T

FEATURES = 2048
SAMPLE = 500  # labelled documents of each language that the classifiers are fitted on, about
CLEAR = 0.8  # a lower score is ambiguous
UNKNOWN = "und"
_SIGN = re.compile(r"[^\W\d_]")  # letters, and numerals such as ½


def features(texts: list[str], size: int = FEATURES) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams (A-Z lower-cased, digits left out)."""
    out = np.zeros((len(texts), size), np.float32)
    for k, t in enumerate(texts):
        b = np.frombuffer(b" " + t.encode().lower() + b" ", np.uint8)
        b = b[(b < 48) | (b > 57)].astype(np.uint32)
        if len(b) > 2:
            h = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)
            out[k] = np.sqrt(np.bincount(h % np.uint32(size), minlength=size) / len(h))
    return out


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes: every split of few classes, or far-apart random ones."""
    if n <= 5:
        bits = [(1, *b) for b in itertools.product((1, -1), repeat=n - 1) if -1 in b] or [(1,)]
        return np.array(bits, np.float32).T
    rng = np.random.default_rng(n)
    width = 10 * int(np.ceil(np.log2(n)))
    tries = [rng.choice(np.array([-1, 1], np.float32), (n, width)) for _ in range(50)]
    return max(tries, key=lambda c: -np.max(c @ c.T - 2 * width * np.eye(n)))


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text; texts without a letter, and all without languages, are ``und``."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        margins = features(texts) @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        best = loss.argmin(axis=1)
        known = [any(m[0].isalpha() for m in _SIGN.finditer(t)) for t in texts]
        return (
            [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)],
            [s if k else 0.0 for s, k in zip(share.max(axis=1).astype(float).tolist(), known)],
        )


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE, steps: int = 300
) -> LanguageModel:
    """Fits the classifiers on about ``sample`` texts of each language, chosen by a hash of ``key``.

    Rows without text or language are left out. No rows give a model that knows no language.
    """
    T.prepare(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("h")).where(
        "text is not null and lang is not null"
    )
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    share = F.element_at(
        F.create_map(*(F.lit(x) for la in languages for x in (la, min(1.0, sample / sizes[la])))), F.col("lang")
    )
    few = rows.where(F.pmod("h", F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")

    def run(batches):
        for batch in T.parts(batches):
            x = features(T.texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r.tobytes() for r in x], pa.binary())], names=["lang", "x"]
            )

    got = few.mapInArrow(run, "lang string, x binary").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    if not got.num_rows:
        return train_language_model(docs, text, lang, key, max(sizes.values()), steps)
    x = np.frombuffer(b"".join(got.column("x").to_pylist()), np.float32).reshape(-1, FEATURES)
    codes = codewords(len(languages))
    y = codes[np.searchsorted(languages, got.column("lang").to_pylist())]
    mean = x.mean(axis=0)
    weights, bias, speed = np.zeros((FEATURES, y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32), 0.0
    for _ in range(steps):  # logistic loss, by gradient steps with momentum
        slope = -y / (1 + np.exp(y * ((x - mean) @ weights + bias)))
        speed = 0.9 * speed + (x - mean).T @ slope / len(y) + 1e-4 * weights
        weights -= 2.0 * speed
        bias -= 0.5 * slope.mean(axis=0)
    return LanguageModel(languages, codes, weights, bias - mean @ weights)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", clear: float = CLEAR) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous; existing columns of these names are replaced."""
    spark = T.prepare(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "ambiguous")
    sent = spark.sparkContext.broadcast(tuple(model))

    def run(batches):
        own = LanguageModel(*sent.value)
        for batch in T.parts(batches):
            names, scores = own.predict(T.texts(batch.column(text)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array([s < clear for s in scores])],
                names=[*batch.schema.names, "lang_pred", "score", "ambiguous"],
            )

    return docs.mapInArrow(run, T.with_column(docs, "lang_pred", "string") + ", score double, ambiguous boolean")
