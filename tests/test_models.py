"""Model fitting, scoring, reports and the seeded split."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from retentia.operators import models
from retentia.session import prepare

# The eight labelled activity rows the live churn model was first fitted on.
ROWS = [(2, 48.0, 1), (5, 12.0, 0), (8, 3.0, 0), (1, 72.0, 1), (15, 2.0, 0), (7, 10.0, 0), (3, 30.0, 1), (20, 1.0, 0)]


def test_activity_model_coefficients(spark):
    df = spark.createDataFrame(ROWS, "event_count long, avg_time_diff_hours double, label int")
    m = models.fit_logistic(df, ["event_count", "avg_time_diff_hours"], "label")
    t = {x.name: x for x in m.terms}
    assert round(t["event_count"].centre, 3) == 7.625 and round(t["avg_time_diff_hours"].centre, 2) == 22.25
    assert round(t["event_count"].scale, 6) == 6.243747
    assert round(t["avg_time_diff_hours"].scale, 6) == 24.200981
    assert round(t["event_count"].weight, 5) == round(-0.712528, 5)
    assert round(t["avg_time_diff_hours"].weight, 5) == round(1.086293, 5)
    assert round(m.intercept, 5) == round(-0.721633, 5)


def test_constant_feature_gets_zero_weight(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1), (2.0, 5.0, 0), (3.0, 5.0, 1), (4.0, 5.0, 0)], "a double, b double, y int")
    m = models.fit_logistic(df, ["a", "b"], "y")
    assert {t.name: t.weight for t in m.terms}["b"] == 0.0


def test_one_class_input_does_not_fail(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, y int")
    m = models.fit_logistic(df, ["a"], "y")
    assert m.intercept > 0


def test_score_guards(spark):
    df = spark.createDataFrame([("u", 1.0)], "user_id string, days_since_last_login double")
    try:
        models.score(df, models.DEFAULT_CHURN_MODEL, ["user_id"], "p")
        raise AssertionError("missing features must fail")
    except ValueError:
        pass
    empty = spark.createDataFrame([], "user_id string, days_since_last_login double, avg_order_value double, "
                                      "purchase_frequency double")
    try:
        models.score(empty, models.DEFAULT_CHURN_MODEL, ["user_id"], "p")
        raise AssertionError("empty input must fail")
    except ValueError:
        pass


def test_probability_matches_formula(spark):
    m = models.DEFAULT_CART_MODEL
    df = spark.createDataFrame([(3, 4, 50.0, 1)], "cart_events long, items_added long, cart_value_sum double, had_checkout int")
    p = df.select(m.probability().alias("p")).first().p
    z = m.intercept + sum(t.weight * (x - t.centre) / t.scale for t, x in zip(m.terms, (3, 4, 50.0, 1)))
    assert abs(p - 1 / (1 + math.exp(-z))) < 1e-12


def test_report_counts_and_zero_division(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    r = {x.row_name: x for x in models.classification_report(df, "label", "prediction").collect()}
    assert (r["1"].precision, r["1"].recall, r["1"].support) == (1.0, 0.5, 2)
    assert r["accuracy"].f1 == 0.75 and r["accuracy"].precision is None
    none = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    r2 = {x.row_name: x for x in models.classification_report(none, "label", "prediction").collect()}
    assert r2["1"].precision == 0.0 and r2["1"].f1 == 0.0


def test_split_is_stable_and_near_share(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.1", "training_rows.parquet")).select("row_id")
    a = models.train_test_split(rows, "row_id")
    b = models.train_test_split(rows.repartition(7).orderBy(F.rand(1)), "row_id")
    assert a.join(b, "row_id").filter(a.split != b.split).count() == 0
    n = rows.count()
    share = a.filter("split = 'test'").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    more = models.train_test_split(rows.limit(100), "row_id")
    assert more.join(a, "row_id").filter(more.split != a.split).count() == 0


def test_sgd_pass_lowers_loss(spark):
    prepare(spark)
    df = spark.createDataFrame(
        [(float(i % 17), float((i * 7) % 11), int((i % 17) > 8), str(i)) for i in range(400)],
        "a double, b double, y int, k string",
    )
    start = models.LinearModel((models.Term("a", 8.0, 5.0, 0.0), models.Term("b", 5.0, 3.0, 0.0)), 0.0)
    before = models.log_loss(df, start, "y")
    after = models.log_loss(df, models.sgd_pass(df, start, "y", "k"), "y")
    assert after < before
