"""How quality filters interact: what each removes alone, in any order, and on average over all orders.

Every document fails some of the five filters. Counting documents by the set of
filters they fail gives, for each of the 32 coalitions of filters, how many
documents it removes. The rest follows from this small table:

* a step removes what the coalition of the filters up to it removes, less what
  those before it do, whatever the order;
* the Shapley value of a filter, its removals on average over all orders, is the
  solution of a least-squares fit: one value a filter, whose sums come closest
  to the removals of all coalitions, weighted by the Shapley kernel, while all
  five add up to what all filters remove together. The fit is linear in the
  removals, so its normal equations are solved once, in fractions, and the
  solution is applied to every part of the corpus as whole numbers.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm import text as T

FILTERS = "ABCDE"
COPY = "E"  # the filter that depends on other documents
WORD = r"([^\x20\x09-\x0D]+)"
STEP = "array<struct<filter_order:string,step:int,filter:int,before:int,after:int,alone:int,others:int>>"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone, and when it fails them.

    A: under 200 words; B: distinct words are less than half of them; C: more
    than 3% capital letters A-Z; D: one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(1))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents by part, failed filters (a bit for each), and the labels good and toxic: part, failed, good, toxic, n.

    A null text is an empty one, and a null part the empty one. A document fails
    E if a smaller doc_id has the same text. Rows without an id come last; among
    rows that repeat the least id of a text, one passes. Of labels that repeat,
    a 1 counts. No documents give no rows.
    """
    T.prepare(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text")
    )
    failed = sum((F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in text_failures(F.col("text")).items()), F.lit(0))
    rows = rows.select("doc_id", "part", F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)).alias("same"), failed.alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    rows = T.stored(rows.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        "doc_id", "same", F.struct("part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")).alias("kind")
    ))
    # Of each text one document is the first. All others count as copies, without a join back to them.
    first = rows.groupBy("same").agg(F.min_by("kind", F.struct(F.isnull("doc_id"), "doc_id")).alias("kind"))
    all_, first = (d.groupBy("kind").agg(F.count("*").alias("n")) for d in (rows, first))
    copy = F.lit(1 << FILTERS.index(COPY))
    parts = [(all_, copy, 1), (first, copy, -1), (first, F.lit(0), 1)]
    counted = [
        d.select("kind.part", F.col("kind.failed").bitwiseOR(bit).alias("failed"), "kind.good", "kind.toxic", (sign * F.col("n")).alias("n"))
        for d, bit, sign in parts
    ]
    return counted[0].union(counted[1]).union(counted[2]).groupBy("part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n")
    ).where("n > 0")


def coalition_removals(counts: DataFrame, filters: int = len(FILTERS)) -> DataFrame:
    """What every coalition of filters removes: part, coalition (a bit for each filter), removed, good_lost, toxic_lost, documents."""
    every = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))))
    hit = F.when(F.col("coalition").bitwiseAND(F.col("failed")) != 0, F.col("n")).otherwise(0)
    return every.groupBy("part", "coalition").agg(
        F.sum(hit).alias("removed"), F.sum(F.when(F.col("good"), hit).otherwise(0)).alias("good_lost"),
        F.sum(F.when(F.col("toxic"), hit).otherwise(0)).alias("toxic_lost"), F.sum("n").alias("documents"),
    )


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The solution of ``matrix @ x = right`` for every column of ``right``, exactly."""
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    n = len(rows)
    for k in range(n):
        pivot = next(r for r in range(k, n) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [row[n:] for row in rows]


def shapley_weights(filters: int = len(FILTERS)) -> list[list[int]]:
    """For each filter, the weight of every coalition's removals in its Shapley value, times the number of orders.

    Minimises the kernel-weighted squares of (removals of S - sum of the values
    in S) over all coalitions S but the empty and the full one, with all values
    adding up to the removals of the full one.
    """
    full = (1 << filters) - 1
    inner = range(1, full)
    kernel = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count())) for s in inner}
    has = [[s >> i & 1 for s in range(full + 1)] for i in range(filters)]
    normal = [[sum((kernel[s] for s in inner if has[i][s] and has[j][s]), Fraction(0)) for j in range(filters)] + [Fraction(1)] for i in range(filters)]
    normal.append([Fraction(1)] * filters + [Fraction(0)])
    right = [[kernel[s] * has[i][s] if s in kernel else Fraction(0) for s in range(full + 1)] for i in range(filters)]
    right.append([Fraction(s == full) for s in range(full + 1)])
    values = [[x * factorial(filters) for x in row] for row in solve(normal, right)[:filters]]
    assert all(x.denominator == 1 for row in values for x in row)
    return [[int(x) for x in row] for row in values]


def audit(removals: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step, from the removals of all coalitions.

    kept: documents left after the step; removed: those that it removes;
    redundant: those that fail its filter but were removed before; unique_fails:
    those that fail its filter only; good_lost and toxic_lost: good and toxic
    ones among the removed; shapley: removals of the filter over all orders.
    """
    full = (1 << len(names)) - 1
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            steps.append({
                "filter_order": "".join(names[i] for i in order), "step": step, "filter": f, "before": before,
                "after": after, "alone": 1 << f, "others": full ^ 1 << f,
            })
            before = after
    # One entry for each coalition, in their order.
    table = F.array_sort(F.collect_list(F.struct("coalition", "removed", "good_lost", "toxic_lost")))
    parts = removals.groupBy("part").agg(table.alias("by"), F.max("documents").alias("documents"))
    values = [
        sum((F.lit(w) * F.col("by")[s]["removed"] for s, w in enumerate(weights) if w), F.lit(0)) for weights in shapley_weights(len(names))
    ]
    parts = parts.withColumn("values", F.array(*values))
    rows = parts.withColumn("s", F.explode(F.from_json(F.lit(json.dumps(steps)), STEP)))

    def of(coalition: str, what: str) -> Column:
        return F.col("by")[F.col(coalition)][what]

    removed = of("s.after", "removed") - of("s.before", "removed")
    return rows.select(
        "part", "s.filter_order", "s.step", (F.col("documents") - of("s.after", "removed")).alias("kept"), removed.alias("removed"),
        (of("s.alone", "removed") - removed).alias("redundant"),
        (F.col("by")[full]["removed"] - of("s.others", "removed")).alias("unique_fails"),
        (of("s.after", "good_lost") - of("s.before", "good_lost")).alias("good_lost"),
        (of("s.after", "toxic_lost") - of("s.before", "toxic_lost")).alias("toxic_lost"),
        F.col("values")[F.col("s.filter")].alias("shapley"),
    )
