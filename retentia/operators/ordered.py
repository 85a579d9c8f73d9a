"""Running values along each key's ordered rows, without one task per key.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one
task, and one bulk account can hold a large share of all events. Here each
key's rows are also cut into coarse buckets (an hour of event time, a block of
arrival ids) that follow the row order. Rows are shuffled once on
(key, bucket); running values are computed inside each bucket and then shifted
by a carry-in derived from a small table with one row per (key, bucket).

Supported running values:

* sums: inclusive running sums, optionally restarting at rows where ``resets``
  is true (the reset row belongs to the new segment);
* lags: the previous row's values in order (null for a key's first row).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bkt"
_R = "__rst"
_LR = "__lrst"
_MAXLR = "__maxlrst"
_LAG = "__lagv"
_PREV = "__prevv"


def ordered_scan(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    sums: Mapping[str, Column] | None = None,
    lags: Mapping[str, Column] | None = None,
    resets: Column | None = None,
    descending: bool = False,
    merge: bool = False,
) -> DataFrame:
    """Add running sums and previous-row values per key.

    ``order`` names columns that order each key's rows totally (all ascending,
    or all descending with ``descending``), and ``bucket`` must never decrease
    along that order. Sums treat null as 0.

    Without resets the per-bucket summary is a partial aggregation of the
    input, so rows cross the network once. With resets the summary needs the
    order inside each bucket and is taken after the shuffle.

    ``merge`` joins rows and carry-ins in order, which spills where memory is
    short. Parsed records need it: the planner takes them for far smaller than
    they are and would copy all of them into the memory of every task.
    """
    sums = dict(sums or {})
    lags = dict(lags or {})
    key = list(key)
    cols = df.columns
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]

    d = df.withColumn(_B, bucket)
    for n, c in sums.items():
        d = d.withColumn(f"__m_{n}", F.coalesce(c, F.lit(0)))
    if lags:
        d = d.withColumn(_LAG, F.struct(*[c.alias(n) for n, c in lags.items()]))
    if resets is not None:
        d = d.withColumn(_R, resets.cast("int"))

    in_bucket = Window.partitionBy(*key, _B).orderBy(*sort)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    if resets is None:
        pick = F.min_by if descending else F.max_by
        aggs = [F.sum(f"__m_{n}").alias(f"__t_{n}") for n in sums]
        if lags:
            aggs.append(pick(_LAG, F.struct(*order)).alias("__last"))
        summ = d.groupBy(*key, _B).agg(*aggs)
        for n in sums:
            d = d.withColumn(f"__l_{n}", F.sum(f"__m_{n}").over(upto))
        if lags:
            d = d.withColumn(_PREV, F.lag(_LAG).over(in_bucket))
        by_bucket = Window.partitionBy(*key).orderBy(_B)
        before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
        keep = [*key, _B]
        for n in sums:
            summ = summ.withColumn(f"__in_{n}", F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)))
            keep.append(f"__in_{n}")
        if lags:
            summ = summ.withColumn("__cin", F.lag("__last").over(by_bucket))
            keep.append("__cin")
        carried = summ.select(*keep).hint("merge") if merge else summ.select(*keep)
        out = d.join(carried, on=[*key, _B], how="inner")
        extra = [(F.col(f"__in_{n}") + F.col(f"__l_{n}")).alias(n) for n in sums]
    else:
        d = d.withColumn(_LR, F.sum(_R).over(upto))
        # Local segments: the rows of one bucket between resets. Partitioning by
        # a superset of (key, bucket) reuses the same exchange.
        seg = (
            Window.partitionBy(*key, _B, _LR)
            .orderBy(*sort)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for n in sums:
            d = d.withColumn(f"__l_{n}", F.sum(f"__m_{n}").over(seg))
        if lags:
            d = d.withColumn(_PREV, F.lag(_LAG).over(in_bucket))
            whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            d = d.withColumn("__lastv", F.last(_LAG).over(whole))
        d = d.withColumn(_MAXLR, F.max(_LR).over(Window.partitionBy(*key, _B)))

        # One row per (key, bucket): totals, the part after the last reset, last row.
        aggs = [F.max(_R).alias("__h")]
        for n in sums:
            aggs.append(F.sum(f"__m_{n}").alias(f"__t_{n}"))
            tail = F.sum(F.when(F.col(_LR) == F.col(_MAXLR), F.col(f"__m_{n}")))
            aggs.append(F.coalesce(tail, F.lit(0)).alias(f"__tail_{n}"))
        if lags:
            aggs.append(F.any_value("__lastv").alias("__last"))
        summ = d.groupBy(*key, _B).agg(*aggs)

        by_bucket = Window.partitionBy(*key).orderBy(_B)
        summ = summ.withColumn(
            "__g", F.sum("__h").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        # Carry into a bucket = what flows out of the previous one. Buckets
        # after the same last reset form a run; the run's running total is the carry.
        run = Window.partitionBy(*key, "__g").orderBy(_B).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        keep = [*key, _B]
        for n in sums:
            contrib = F.when(F.col("__h") == 1, F.col(f"__tail_{n}")).otherwise(F.col(f"__t_{n}"))
            summ = summ.withColumn(f"__s_{n}", F.sum(contrib).over(run))
            summ = summ.withColumn(f"__in_{n}", F.coalesce(F.lag(f"__s_{n}").over(by_bucket), F.lit(0)))
            keep.append(f"__in_{n}")
        if lags:
            summ = summ.withColumn("__cin", F.lag("__last").over(by_bucket))
            keep.append("__cin")
        carried = summ.select(*keep).hint("merge") if merge else summ.select(*keep)
        out = d.join(carried, on=[*key, _B], how="inner")
        extra = [
            F.when(F.col(_LR) == 0, F.col(f"__in_{n}") + F.col(f"__l_{n}")).otherwise(F.col(f"__l_{n}")).alias(n)
            for n in sums
        ]
    if lags:
        prev = F.coalesce(F.col(_PREV), F.col("__cin"))
        for n in lags:
            extra.append(prev.getField(n).alias(n))
    return out.select(*[F.col(c) for c in cols if c not in sums and c not in lags], *extra)


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """1-based position of each row in a total order (ascending columns), without one task.

    Rows are dealt into ranges of equal size along the whole order and stored,
    so it does not matter how many share a day or a count. Positions inside a
    range are shifted by the number of rows in the ranges before it.
    """
    ranges = df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint(eager=True)
    ranked = ordered_scan(ranges, [], order, F.col("__range"), sums={name: F.lit(1)})
    return ranked.withColumn(name, F.col(name).cast("int")).drop("__range")


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order with their 1-based rank.

    ``limit`` after ``orderBy`` plans a distributed top-k; only k rows are
    ranked in the final window.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def last_where(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column, where: Column, value: Column, name: str
) -> DataFrame:
    """Add ``name``: the ``value`` of the latest earlier row of the key that meets ``where``; null if none does.

    ``order`` and ``bucket`` are as in :func:`ordered_scan`. Within a bucket the
    value is carried from row to row; what a bucket hands on comes from a table
    with one row per (key, bucket).
    """
    key = list(key)
    rows = df.withColumn(_B, bucket).withColumn("__hit", F.when(where, F.struct(value.alias("v"))))
    before = Window.partitionBy(*key, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("__hit", F.when(F.col("__hit").isNotNull(), F.struct(*order)))
    ends = rows.groupBy(*key, _B).agg(latest.alias("__end"))
    earlier = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*key, _B, F.last("__end", ignorenulls=True).over(earlier).alias("__carried"))
    rows = rows.withColumn("__within", F.last("__hit", ignorenulls=True).over(before)).join(ends, [*key, _B])
    return rows.select(*df.columns, F.coalesce("__within", "__carried")["v"].alias(name))
