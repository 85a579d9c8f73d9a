"""SentencePiece encoding and decoding of whole texts in vectorised merge rounds.

The model's pieces are merged as its BPE does: in each word the neighbours that
form the piece of the best rank become one symbol, the leftmost first, until no
pair forms a piece. All new words of a batch are merged together, as one flat
array of symbols: a round finds the least rank of each word, merges every
leftmost pair of that rank at once, and closes the gaps. A merge that makes a
new pair of the same or a better rank ends its word's round, as that pair comes
next; so the result is that of one merge at a time.

Pieces have the space mark only in front, so no merge crosses the start of a
run of spaces, and each distinct word is encoded once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retentia.llm import text as T
from retentia.llm.token_counts import Remembered

MARK = "▁"  # stands for a space in pieces
NONE = np.iinfo(np.int64).max
_WORDS = re.compile(" *[^ ]+| +")


class PieceModel:
    """Tables of a SentencePiece BPE model with byte fallback and the identity normaliser."""

    def __init__(self, content: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(sp.vocab_size())
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        pieces = {sp.id_to_piece(i): i for i in plain}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece has the space mark behind another character")
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size = sp.vocab_size()
        self.surface = [b""] * self.size
        for i in ids:
            if sp.is_byte(i):
                self.surface[i] = bytes([int(sp.id_to_piece(i)[3:5], 16)])
            elif sp.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
        for p, i in pieces.items():
            self.surface[i] = p.replace(MARK, " ").encode()
        # A single character is its piece's id, or its code point above all ids.
        self.symbol = {p: i for p, i in pieces.items() if len(p) == 1}
        scores = sorted({sp.get_score(i) for i in plain}, reverse=True)
        rank = {s: k for k, s in enumerate(scores)}
        pairs = {}
        for p, i in pieces.items():
            for k in range(1, len(p)):
                a, b = (pieces.get(x, self.size + ord(x) if len(x) == 1 else None) for x in (p[:k], p[k:]))
                if a is not None and b is not None:
                    pairs[(a << 32) | b] = (rank[sp.get_score(i)], i)
        order = sorted(pairs)
        self.keys = np.array([*order, NONE], np.int64)
        self.ranks = np.array([*(pairs[k][0] for k in order), NONE], np.int64)
        self.merged = np.array([*(pairs[k][1] for k in order), -1], np.int64)

    def pair(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbours; NONE if they form no piece."""
        key = (a << np.int64(32)) | b
        at = np.searchsorted(self.keys, key)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], NONE), np.where(hit, self.merged[at], -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each (not empty) word as little-endian 32-bit integers; a space is the mark."""
        joined = "".join(words).replace(" ", MARK)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        kinds, which = np.unique(points, return_inverse=True)
        sym = np.array([self.symbol.get(chr(c), self.size + c) for c in kinds.tolist()], np.int64)[which]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        out: list[bytes] = [b""] * len(words)
        rank, into = self._neighbours(sym, word)
        while len(sym):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(rank, starts)
            done = best == NONE
            if done.any():
                self._finish(sym, word, starts[done], sizes[done], out)
                left = np.repeat(~done, sizes)
                sym, word, rank, into = sym[left], word[left], rank[left], into[left]
                best, sizes = best[~done], sizes[~done]
                if not len(sym):
                    break
            sym, word, rank, into = self._round(sym, word, rank, into, np.repeat(best, sizes))
        return out

    def _neighbours(self, sym: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, into = np.full(len(sym), NONE), np.full(len(sym), -1)
        at = np.flatnonzero(word[1:] == word[:-1])
        rank[at], into[at] = self.pair(sym[at], sym[at + 1])
        return rank, into

    def _round(self, sym, word, rank, into, best):
        n = len(sym)
        hit = np.flatnonzero(rank == best)
        # Of overlapping pairs every other one counts, from the left.
        run = np.arange(len(hit)) - np.maximum.accumulate(
            np.where(np.diff(hit, prepend=-2) != 1, np.arange(len(hit)), 0)
        )
        hit = hit[run % 2 == 0]
        new = into[hit]
        # The symbols beside each merge, at the time of the merge.
        before = np.where(hit > 0, sym[hit - 1], -1)
        follows = np.flatnonzero(np.diff(hit) == 2) + 1
        before[follows] = new[follows - 1]
        has_left = (hit > 0) & (word[hit - 1] == word[hit])
        after = np.minimum(hit + 2, n - 1)
        has_right = (hit + 2 < n) & (word[after] == word[hit])
        left = np.where(has_left, self.pair(before, new)[0], NONE)
        right = np.where(has_right, self.pair(new, sym[after])[0], NONE)
        stops = np.minimum(left, right) <= best[hit]
        if stops.any():
            owner = word[hit]
            first = np.full(int(owner[-1]) + 1, n)
            np.minimum.at(first, owner[stops], hit[stops])
            kept = hit <= first[owner]
            hit, new = hit[kept], new[kept]
        sym[hit] = new
        stay = np.ones(n, bool)
        stay[hit + 1] = False
        changed = np.zeros(n, bool)
        changed[hit] = True
        sym, word, rank, into, changed = sym[stay], word[stay], rank[stay], into[stay], changed[stay]
        changed[:-1] |= changed[1:]
        at = np.flatnonzero(changed)
        nxt = np.minimum(at + 1, len(sym) - 1)
        r, m = self.pair(sym[at], sym[nxt])
        inside = (at + 1 < len(sym)) & (word[nxt] == word[at])
        rank[at], into[at] = np.where(inside, r, NONE), np.where(inside, m, -1)
        return sym, word, rank, into

    def _finish(self, sym, word, starts, sizes, out) -> None:
        data = sym.astype("<u4").tobytes()
        unknown = np.add.reduceat(np.concatenate([sym >= self.size, [False]]), np.stack([starts, starts + sizes], 1).ravel())[::2]
        for w, a, n, odd in zip(word[starts].tolist(), starts.tolist(), sizes.tolist(), unknown.tolist()):
            if odd:
                ids = []
                for s in sym[a : a + n].tolist():
                    ids += [s] if s < self.size else [self.byte_ids[b] for b in chr(s - self.size).encode()]
                out[w] = np.array(ids, "<u4").tobytes()
            else:
                out[w] = data[4 * a : 4 * (a + n)]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the space that encoding puts in front."""
        data = b"".join(map(self.surface.__getitem__, ids))
        return data.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def split_words(text: str) -> list[str]:
    """A text's words with the spaces in front of them, after the space that the model adds."""
    return _WORDS.findall(" " + text.replace(MARK, " ")) if text else []


def encode_pieces(
    docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """``docs`` with the ids of each text and the text that they decode to.

    The ids are those of the SentencePiece library, without begin and end ids. A
    null or empty text has no ids and decodes to an empty one. Existing columns
    named ``ids`` or ``decoded`` are replaced.
    """
    spark = T.prepare(docs.sparkSession)
    docs = docs.drop(ids, decoded)
    sent = spark.sparkContext.broadcast(model)

    def run(batches):
        pieces = load_model(sent.value)
        known = Remembered(pieces.encode_words)
        for batch in T.parts(batches):
            texts = [split_words(t) for t in T.texts(batch.column(text))]
            codes = iter(known.of([w for words in texts for w in words]))
            rows = [np.frombuffer(b"".join(islice(codes, len(words))), "<i4") for words in texts]
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns, pa.ListArray.from_arrays(offsets, np.concatenate(rows)),
                    pa.array([pieces.decode(r.tolist()) for r in rows], pa.string()),
                ],
                names=[*batch.schema.names, ids, decoded],
            )

    return docs.mapInArrow(run, T.with_column(docs, ids, "array<int>") + f", `{decoded}` string")
