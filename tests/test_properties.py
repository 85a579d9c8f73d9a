"""Property tests: results equal a plain Python definition and ignore partitioning."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import ts
from retentia.operators import sessions

LOG = "id long, user_id string, event_name string, properties string, timestamp timestamp"
NAMES = ["add_to_cart", "cart_update", "checkout_started", "purchase", "page_view"]
T0 = ts("2024-03-01T00:00:00")

# Made up for the test: generated log rows (user, name, quantity or none, minutes after T0).
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "hot"]),
        st.sampled_from(NAMES),
        st.one_of(st.none(), st.integers(min_value=-2, max_value=3)),
        st.integers(min_value=0, max_value=600),
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    out = []
    for i, (user, name, qty, minute) in enumerate(rows):
        props = "{}" if qty is None else f'{{"qty": {qty}, "cart_value": {qty * 2.5}}}'
        out.append((i + 1, user, name, props, T0 + timedelta(minutes=minute)))
    return spark.createDataFrame(out, LOG)


def _expected_running(rows):
    totals, out = {}, {}
    for i, (user, name, qty, _minute) in enumerate(rows):
        items, value = totals.get(user, (0, 0.0))
        if name == "purchase":
            items, value = 0, 0.0
        elif name in ("add_to_cart", "cart_update", "checkout_started"):
            q = 1 if qty is None else qty
            items += q
            value += 0.0 if qty is None else qty * 2.5
        totals[user] = (items, value)
        out[i + 1] = (items, round(value, 6))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_running_cart_matches_definition(spark, rows):
    got = {r.id: (r.items, round(r.cart_value, 6)) for r in sessions.running_cart(_frame(spark, rows)).collect()}
    assert got == _expected_running(rows)


def test_sessions_do_not_depend_on_partitioning(spark):
    import random

    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", "hot", "hot"]), rng.choice(NAMES), rng.choice([None, 1, 2]), rng.randrange(2000))
            for _ in range(800)]
    log = _frame(spark, rows)
    as_of = "2024-03-02T00:00:00"
    base = sessions.cart_training_frame(log, as_of).collect()
    for n in (1, 7):
        again = sessions.cart_training_frame(log.repartition(n, F.rand(n)), as_of).collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, base))
