"""Linear and tree models: storage, scoring as Columns, training, evaluation.

A linear model is a small table: per feature a centre c, a scale s and a
weight w, plus an intercept b. Its probability is 1 / (1 + exp(-z)) with
z = b + sum w * (x - c) / s (a term is 0 when s = 0). Scoring is a Column
expression with the coefficients as literals, so it runs inside whole-stage
code generation in batch and streaming jobs alike. Only model-sized results
(coefficients, a 2 x 2 confusion matrix) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.sources import sinks


@dataclass(frozen=True)
class Term:
    name: str
    centre: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    terms: tuple[Term, ...]
    intercept: float
    meta: Mapping[str, float] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return [t.name for t in self.terms]

    def margin(self, columns: Mapping[str, Column] | None = None) -> Column:
        """z as a Column; ``columns`` maps feature names to other expressions."""
        columns = columns or {}
        z = F.lit(float(self.intercept))
        for t in self.terms:
            if t.scale == 0 or t.weight == 0:
                continue
            x = columns.get(t.name, F.col(t.name)).cast("double")
            z = z + F.lit(float(t.weight)) * (x - F.lit(float(t.centre))) / F.lit(float(t.scale))
        return z

    def probability(self, columns: Mapping[str, Column] | None = None) -> Column:
        return sigmoid(self.margin(columns))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t.name, float(t.centre), float(t.scale), float(t.weight)) for t in self.terms]
        rows.append(("intercept", None, None, float(self.intercept)))
        schema = "term string, centre double, scale double, weight double"
        return spark.createDataFrame(rows, schema)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def model_from_rows(rows: Sequence) -> LinearModel:
    terms, b = [], 0.0
    for r in rows:
        if r["term"] == "intercept":
            b = float(r["weight"])
        else:
            terms.append(Term(r["term"], float(r["centre"]), float(r["scale"]), float(r["weight"])))
    return LinearModel(tuple(terms), b)


def save_model(model: LinearModel, root: str, spark: SparkSession) -> int:
    """Store the model as a new version below ``root``; returns the version."""
    return sinks.write_version(model.to_frame(spark).coalesce(1), root)


def load_model(spark: SparkSession, root: str, version: int | None = None) -> LinearModel | None:
    """The newest (or given) stored version, or None when nothing is stored."""
    df = sinks.read_version(spark, root, version)
    if df is None:
        return None
    return model_from_rows(df.collect())


def require_features(model: LinearModel, df: DataFrame) -> None:
    missing = [f for f in model.features if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {missing}")


def score(df: DataFrame, model: LinearModel, keys: Sequence[str], out: str,
          probe: DataFrame | None = None) -> DataFrame:
    """Probability per row; fails, writing nothing, on empty input or missing features.

    ``probe`` is a cheap frame that is empty exactly when ``df`` is (for
    example the filtered input rows); testing it stops at the first row
    instead of computing ``df`` twice.
    """
    require_features(model, df)
    if (probe if probe is not None else df).isEmpty():
        raise ValueError("no rows to score")
    return df.select(*keys, model.probability().alias(out))


# The live churn model: regularised logistic regression on standardised
# event count and gap hours, fitted on the activity rows.
LIVE_CHURN_MODEL = LinearModel(
    (
        Term("event_count", 7.625, 6.243747, -0.712528),
        Term("gap_hours", 22.25, 24.200981, 1.086293),
    ),
    -0.721633,
)

# Starting churn model over event features, used until a refreshed model is stored.
DEFAULT_CHURN_MODEL = LinearModel(
    (
        Term("days_since_last_login", 30.0, 30.0, 1.5),
        Term("avg_order_value", 0.0, 0.0, 0.0),
        Term("purchase_frequency", 0.5, 0.5, -1.0),
    ),
    -0.5,
)

# Starting cart abandonment model over session features.
DEFAULT_CART_MODEL = LinearModel(
    (
        Term("cart_events", 2.0, 2.0, 0.4),
        Term("items_added", 3.0, 3.0, 0.3),
        Term("cart_value_sum", 100.0, 100.0, 0.2),
        Term("had_checkout", 0.5, 0.5, 0.8),
    ),
    0.5,
)


def linear_score_sql(model: LinearModel, alias: str) -> str:
    """The model's probability as SQL over columns named like its features."""
    z = repr(float(model.intercept))
    for t in model.terms:
        if t.scale == 0 or t.weight == 0:
            continue
        z += f" + {t.weight!r} * (CAST({t.name} AS DOUBLE) - {t.centre!r}) / {t.scale!r}"
    return f"1.0 / (1.0 + exp(-({z}))) AS {alias}"


# ---------------------------------------------------------------- training


def train_test_split(df: DataFrame, key: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``split``: test or train, by a hash of (seed, key).

    The assignment depends only on the seed and the row key, not on
    partitioning or row order, and adding rows never moves existing ones.
    """
    h = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(key)), F.lit(1_000_000))
    return df.withColumn(
        "split", F.when(h < F.lit(int(test_share * 1_000_000)), F.lit("test")).otherwise(F.lit("train"))
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, l2: float = 1.0, tol: float = 1e-12, max_iter: int = 500
) -> LinearModel:
    """L2 logistic regression on standardised features with MLlib.

    Minimises 0.5 * l2 * |w|^2 + sum of log-losses (intercept unpenalised), as
    MLlib's mean loss with ``regParam = l2 / n``. A feature with zero spread
    gets weight 0.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    # Feature moments, row count and label balance in one pass.
    aggs = [F.count(F.lit(1)).alias("__n"), F.avg(F.col(label).cast("double")).alias("__rate")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    r = df.agg(*aggs).first()
    n = int(r["__n"])
    if n == 0:
        raise ValueError("no training rows")
    stats = {f: (float(r[f"m_{f}"] or 0.0), float(r[f"s_{f}"] or 0.0)) for f in features}
    live = [f for f in features if stats[f][1] > 0]
    terms = {f: Term(f, stats[f][0], stats[f][1], 0.0) for f in features}
    rate = float(r["__rate"] or 0.0)
    if not live or rate in (0.0, 1.0):
        # Nothing to separate: intercept at the log-odds of the label rate.
        rate = min(max(rate, 1e-9), 1 - 1e-9)
        return LinearModel(tuple(terms[f] for f in features), math.log(rate / (1 - rate)), {"rows": n})
    scaled = df.select(
        *[((F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1])).alias(f) for f in live],
        F.col(label).cast("double").alias("label"),
    )
    vec = VectorAssembler(inputCols=live, outputCol="features").transform(scaled)
    lr = LogisticRegression(
        regParam=l2 / n, elasticNetParam=0.0, standardization=False, fitIntercept=True,
        tol=tol, maxIter=max_iter,
    )
    m = lr.fit(vec)
    w = dict(zip(live, m.coefficients.toArray().tolist()))
    out = tuple(Term(f, stats[f][0], stats[f][1], w.get(f, 0.0)) for f in features)
    return LinearModel(out, float(m.intercept), {"rows": n})


def model_table(model: LinearModel, spark: SparkSession) -> DataFrame:
    """term, mean, std, coefficient; mean and std null for the intercept."""
    rows = [(t.name, float(t.centre), float(t.scale), float(t.weight)) for t in model.terms]
    rows.append(("intercept", None, None, float(model.intercept)))
    return spark.createDataFrame(rows, "term string, mean double, std double, coefficient double")


def log_loss(df: DataFrame, model: LinearModel, label: str) -> float:
    """Mean log-loss of the model on the rows."""
    p = F.least(F.greatest(model.probability(), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label).cast("double")
    r = df.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    return float(r) if r is not None else float("nan")


def sgd_pass(
    df: DataFrame, model: LinearModel, label: str, key: str, batches: int = 4, rate: float = 0.5,
    l2: float = 1e-4, seed: int = 7,
) -> LinearModel:
    """One pass of mini-batch gradient descent on log-loss, from ``model``.

    Rows go to ``batches`` mini-batches by a hash of their key; each step is
    one distributed aggregation of the gradient over its batch, so the pass
    does not depend on partitioning. Scaling is the model's own.
    """
    live = [t for t in model.terms if t.scale != 0]
    terms = {t.name: t for t in model.terms}
    w = {t.name: t.weight for t in live}
    b = model.intercept
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(batches))
    data = df.select(
        part.alias("__batch"),
        F.col(label).cast("double").alias("__y"),
        *[((F.col(t.name).cast("double") - F.lit(t.centre)) / F.lit(t.scale)).alias(t.name) for t in live],
    ).cache()
    try:
        for i in range(batches):
            z = F.lit(b)
            for t in live:
                z = z + F.lit(w[t.name]) * F.col(t.name)
            err = sigmoid(z) - F.col("__y")
            g = (
                data.filter(F.col("__batch") == i)
                .agg(F.count(F.lit(1)).alias("n"), F.sum(err).alias("gb"),
                     *[F.sum(err * F.col(t.name)).alias(f"g_{t.name}") for t in live])
                .first()
            )
            if not g["n"]:
                continue
            n = g["n"]
            b -= rate * g["gb"] / n
            for t in live:
                w[t.name] -= rate * (g[f"g_{t.name}"] / n + l2 * w[t.name])
    finally:
        data.unpersist()
    out = tuple(Term(t.name, terms[t.name].centre, terms[t.name].scale, w.get(t.name, 0.0)) for t in model.terms)
    return LinearModel(out, b, dict(model.meta))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, f1 and support, accuracy, macro and weighted means.

    Computed from a 2 x 2 confusion matrix aggregated on the cluster; a 0/0
    ratio is 0.
    """
    spark = df.sparkSession
    counts = {
        (int(r[0]), int(r[1])): int(r[2])
        for r in df.groupBy(F.col(label).cast("int"), F.col(prediction).cast("int")).count().collect()
    }

    def div(a: float, b: float) -> float:
        return a / b if b else 0.0

    total = sum(counts.values())
    rows, stats = [], {}
    for c in (0, 1):
        tp = counts.get((c, c), 0)
        pred = sum(v for (t, p), v in counts.items() if p == c)
        sup = sum(v for (t, p), v in counts.items() if t == c)
        pr, rc = div(tp, pred), div(tp, sup)
        f1 = div(2 * pr * rc, pr + rc)
        stats[c] = (pr, rc, f1, sup)
        rows.append((str(c), pr, rc, f1, sup))
    acc = div(sum(counts.get((c, c), 0) for c in (0, 1)), total)
    rows.append(("accuracy", None, None, acc, total))
    rows.append(("macro avg", *[sum(stats[c][i] for c in (0, 1)) / 2 for i in range(3)], total))
    rows.append(("weighted avg", *[div(sum(stats[c][i] * stats[c][3] for c in (0, 1)), total) for i in range(3)], total))
    schema = T.StructType([
        T.StructField("row_name", T.StringType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("support", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT CAST({label} AS INTEGER) AS t, CAST({prediction} AS INTEGER) AS p FROM ({rows})),
k AS (
  SELECT cls,
    count(*) FILTER (WHERE t = cls AND p = cls) AS tp,
    count(*) FILTER (WHERE p = cls) AS pred,
    count(*) FILTER (WHERE t = cls) AS sup,
    (SELECT count(*) FROM c) AS total
  FROM c, (VALUES (0), (1)) v(cls) GROUP BY cls
), m AS (
  SELECT cls, sup, total,
    CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS pr,
    CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS rc
  FROM k
), f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1 FROM m)
SELECT CAST(cls AS VARCHAR) AS row_name, pr AS precision, rc AS recall, f1, sup AS support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL,
  CASE WHEN max(total) > 0 THEN (SELECT count(*) FILTER (WHERE t = p) FROM c) / max(total) ELSE 0.0 END, max(total) FROM f
UNION ALL
SELECT 'macro avg', avg(pr), avg(rc), avg(f1), max(total) FROM f
UNION ALL
SELECT 'weighted avg',
  CASE WHEN max(total) > 0 THEN sum(pr * sup) / max(total) ELSE 0.0 END,
  CASE WHEN max(total) > 0 THEN sum(rc * sup) / max(total) ELSE 0.0 END,
  CASE WHEN max(total) > 0 THEN sum(f1 * sup) / max(total) ELSE 0.0 END, max(total) FROM f
"""


def train_boosted_trees(
    df: DataFrame, features: Sequence[str], label: str, rounds: int = 200, depth: int = 4,
    rate: float = 0.1, row_sample: float = 0.8, column_sample: float = 0.8, seed: int = 42,
):
    """Gradient-boosted trees with MLlib; returns the fitted PipelineModel.

    Each round passes over all rows several times, so the rows are dealt evenly to the cores first.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    gbt = GBTClassifier(
        featuresCol="features", labelCol="__label", maxIter=rounds, maxDepth=depth, stepSize=rate,
        subsamplingRate=row_sample, featureSubsetStrategy=str(column_sample), seed=seed,
    )
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), gbt])
    return pipe.fit(even_waves(df.withColumn("__label", F.col(label).cast("double"))))


def even_waves(df: DataFrame) -> DataFrame:
    """The rows in a whole multiple of the cluster's cores, if they are in more partitions than that.

    With 13 partitions on 12 cores every pass takes twice as long as with 12:
    the last partition is read while 11 cores wait.
    """
    cores, parts = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if parts <= cores or parts % cores == 0:
        return df
    return df.repartition(round(parts / cores) * cores)
