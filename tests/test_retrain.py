"""When the models are refreshed while events stream in."""

from __future__ import annotations

from helpers import ts
from retentia.sources import sinks
from retentia.streaming import retrain, topics

PARSED = "topic string, ingest_ts timestamp"


def test_refresh_after_every_third_user_and_fifth_cart_event(spark, scratch):
    ran, at = [], ts("2025-03-01T00:00:00")
    sinks.write_version(spark.createDataFrame([(-1, 0, 0, False, False)], retrain.RUN_LOG_SCHEMA), scratch, 0)
    trigger = retrain.RetrainTrigger(scratch, 3, 5, lambda s: ran.append("churn"), lambda s: ran.append("cart"))
    batches = [("uu", []), ("u", ["churn"]), ("cccc", []), ("ucuuuuu", ["churn", "cart"]), ("", []), ("uuucccc", ["churn"]), ("c", ["cart"])]
    for k, (events, want) in enumerate(batches):
        rows = [({"u": "user_events", "c": "cart_events"}[e], at) for e in events]
        for _ in range(2):  # a batch that runs again refreshes nothing
            trigger(spark.createDataFrame(rows, PARSED), k)
        assert ran == want, k
        ran.clear()
    log = [tuple(r)[1:] for r in retrain.run_log(spark, scratch).orderBy("batch_id").collect()]
    assert log[3] == (9, 5, True, True) and log[-1] == (12, 10, False, True)


def test_tap_shows_records_unchanged(spark, scratch):
    rows = [("user_events", ts("2025-03-01T00:00:00")), (None, None)]
    spark.createDataFrame(rows, PARSED).write.parquet(f"{scratch}/rows")
    query = topics.start_tap(spark.readStream.schema(PARSED).parquet(f"{scratch}/rows"), "tapped")
    query.processAllAvailable()
    query.stop()
    assert spark.table("tapped").count() == 2
