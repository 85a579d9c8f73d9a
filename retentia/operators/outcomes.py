"""What followed: purchases after cart alerts, and the campaign that brought each purchase.

Both match rows of one user by time. No two tables are joined by a range: the rows
of both kinds are put in one order, and each takes what it needs from the rows next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions import jsonvals as J
from retentia.functions.timecols import elapsed_micros, hour_bucket
from retentia.operators.ordered import last_where, ordered_scan
from retentia.operators.retention import purchase_amount
from retentia.operators.user_log import identified

HOUR = 3_600_000_000  # microseconds


def arrived_purchases(parsed: DataFrame) -> DataFrame:
    """Purchase records of the topics by the time they arrived, with their amount if they have one."""
    rows = J.with_parsed(parsed.where("event_name = 'purchase'"), "properties", "__p")
    amount = J.as_double(J.first_present(J.field(F.col("__p"), "$.amount"), J.field(F.col("__p"), "$.total_amount")))
    return rows.select("user_id", F.col("ingest_ts").alias("time"), "topic", "partition", "offset", amount.alias("amount"))


def cart_alert_outcomes(alerts: DataFrame, purchases: DataFrame, horizon_hours: float = 24) -> DataFrame:
    """Each alert with the user's earliest purchase after it, within the horizon and before the next alert.

    ``alerts`` has user_id, fired_at, items and cart_value; ``purchases`` user_id,
    time, amount, topic, partition and offset. Purchases at the very time of an
    alert belong to none. So the purchase that recovers an alert can only be the
    user's next row, and no purchase serves two alerts.
    """
    one = F.struct("fired_at", "items", "cart_value")
    rows = alerts.select("user_id", F.col("fired_at").alias("time"), one.alias("alert"), F.lit(None).cast("struct<topic:string,partition:int,offset:bigint,amount:double>").alias("bought"))
    bought = purchases.select("user_id", "time", F.lit(None).cast(rows.schema["alert"].dataType).alias("alert"), F.struct("topic", "partition", "offset", "amount").alias("bought"))
    moments = rows.union(bought).groupBy("user_id", "time").agg(F.max("alert").alias("alert"), F.min("bought").alias("bought"))
    # Rows without a user or time match nothing. Left in, the scan would drop them from only one of its two reads
    # of the rows, and each read would shuffle all alerts and purchases anew.
    hour = -hour_bucket(F.col("time"))
    moments = moments.where(F.col("user_id").isNotNull() & hour.isNotNull())
    # The next purchase is the previous one in descending order; none where the next row is an alert.
    buys = F.when(F.col("alert").isNull(), F.struct("time", F.col("bought.amount").alias("amount")))
    found = ordered_scan(moments, ["user_id"], ["time"], hour, lags={"next": buys}, descending=True, merge=True).where("alert is not null")
    recovered = F.coalesce(elapsed_micros(F.col("time"), F.col("next.time")) <= F.lit(int(horizon_hours * HOUR)), F.lit(False))
    return found.select(
        "user_id", F.col("time").alias("fired_at"), "alert.items", "alert.cart_value", recovered.alias("recovered"),
        F.when(recovered, F.col("next.time")).alias("purchased_at"), F.when(recovered, F.col("next.amount")).alias("amount"),
    )


def campaign_attribution(log: DataFrame, lookback_days: float = 30) -> DataFrame:
    """Visits, buyers and revenue of each campaign; a purchase counts for the user's latest visit before it.

    A visit is a page view with a campaign. Purchases without a visit within
    ``lookback_days`` stand under an empty campaign and source.
    """
    rows = identified(log.select("id", "user_id", "event_name", "properties", "timestamp")).where(F.col("event_name").isin("page_view", "purchase"))
    rows = J.with_parsed(rows, "properties", "__p", empty_object=True)
    p, buys = F.col("__p"), F.col("event_name") == "purchase"
    campaign = F.when(~buys, J.as_string(J.field(p, "$.utm_campaign")))
    rows = rows.select(
        "id", "user_id", "timestamp", buys.alias("buys"), campaign.alias("campaign"),
        F.coalesce(J.as_string(J.field(p, "$.utm_source")), F.lit("")).alias("source"), F.when(buys, purchase_amount(p)).alias("amount"),
    ).where("buys or campaign <> ''")
    visit = F.struct("timestamp", "campaign", "source")
    # At equal times visits come before purchases, and the visit with the largest id last.
    rows = last_where(rows, ["user_id"], ["timestamp", "buys", "id"], hour_bucket(F.col("timestamp")), ~F.col("buys"), visit, "visit")
    near = elapsed_micros(F.col("visit.timestamp"), F.col("timestamp")) <= F.lit(int(lookback_days * 24 * HOUR))
    credited = F.when(~F.col("buys"), F.struct("campaign", "source")).when(near, F.struct("visit.campaign", "visit.source")).otherwise(
        F.struct(F.lit("").alias("campaign"), F.lit("").alias("source"))
    )
    # First by user, so that distinct users are plain counts.
    users = rows.groupBy(credited.alias("c"), "user_id").agg(
        F.count_if(~F.col("buys")).alias("visits"), F.count_if("buys").alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")
    )
    return users.groupBy(F.col("c.campaign").alias("utm_campaign"), F.col("c.source").alias("utm_source")).agg(
        F.sum("visits").alias("visits"), F.count_if(F.col("visits") > 0).alias("visitors"), F.sum("purchases").alias("purchases"),
        F.count_if(F.col("purchases") > 0).alias("buyers"), F.sum("revenue").alias("revenue"),
    )
