"""Words, rolling hashes and Arrow batches shared by the text operators.

Words are handled as UTF-8 bytes: ``bytes.split`` cuts at exactly the six ASCII
white-space characters and ``bytes.lower`` changes exactly A-Z, whatever the
language of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from retentia import session

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text jobs: small Arrow batches, as a text may be many megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return session.prepare(spark)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, with its lineage cut."""
    return df.checkpoint()


def parts(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(column: pa.Array) -> list[str]:
    """The column's texts, a null as an empty one."""
    return [t or "" for t in column.to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``n``."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 15)
        for k, b in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, b, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``width`` word hashes, from one running sum.

    The sum of ``h[i] * BASE**-i`` up to each word gives any window's polynomial
    as a difference of two sums, scaled by the power at the window's start.
    Fewer words than ``width`` give no window.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    up, down = _powers_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * down, out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * up[: n - width + 1])


def with_column(df: DataFrame, name: str, kind: str) -> str:
    """The schema of ``df`` and one more column, as DDL."""
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema]
    return ", ".join([*fields, f"`{name}` {kind}"])
