"""Daily traffic and campaign results of a web store from its ``events``.

An event is one row: who did what, and when. Repeated deliveries of the same
row count once. Sessions depend on the time between a user's consecutive
events, so events are put in order per user with
:func:`casebook.operators.numbering.previous_in_groups`, which cuts a very
active user's events into slices on several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.nearest import join_nearest
from casebook.operators.numbering import previous_in_groups
from casebook.sources.tables import read_table

SESSION_GAP_MINUTES = 30


def daily_traffic(events: DataFrame, session_gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Users, new users, sessions and events of each calendar day.

    A session starts with a user's first event and after every pause of at
    least ``session_gap_minutes``; it belongs to the day it starts on. Events
    without a time or a user are ignored.
    """
    seen = (events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).distinct()
            .groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n")))
    # Events of one user at one moment can only start a session together, so a moment is one row.
    moments = previous_in_groups(seen, ["user_id"], ["ts"], ["ts"])
    first = F.col("prev_ts").isNull()
    # The times carry no zone, and are subtracted as they are.
    starts = first | (F.col("ts") - F.col("prev_ts") >= F.make_dt_interval(mins=F.lit(session_gap_minutes)))
    per_user = moments.groupBy(F.to_date("ts").alias("day"), "user_id").agg(
        F.sum("n").alias("events"), F.count(F.when(first, True)).alias("new"), F.count(F.when(starts, True)).alias("sessions"))
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"), F.sum("new").alias("new_users"),
        F.sum("sessions").alias("sessions"), F.sum("events").alias("events"))


DAILY_TRAFFIC_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT *, LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM e)
SELECT CAST(ts AS DATE) AS day, COUNT(DISTINCT user_id) AS users, COUNT(*) FILTER (WHERE before IS NULL) AS new_users,
       COUNT(*) FILTER (WHERE before IS NULL OR ts - before >= INTERVAL 30 MINUTE) AS sessions, COUNT(*) AS events
FROM p GROUP BY 1
"""


def run_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return daily_traffic(read_table(spark, folder, "events"))


def campaign_performance(events: DataFrame) -> DataFrame:
    """Clicks and users of each campaign, and the purchases that followed from it.

    A purchase is credited to the campaign of its user's latest click at or
    before it. Purchases without an earlier click share a row without a
    campaign. Repeated deliveries of an event count once.
    """
    seen = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).distinct()
    clicks = seen.where((F.col("event_type") == "click") & F.col("props").isNotNull())
    last = F.max(F.struct("event_id", "props"))["props"].alias("campaign")  # of several clicks at one moment
    bought = seen.where(F.col("event_type") == "purchase").select("user_id", "ts", "value")
    credited = (join_nearest(bought, clicks.groupBy("user_id", F.col("ts").alias("clicked_at")).agg(last), ["user_id"],
                             "ts", "clicked_at")
                .groupBy("campaign").agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue")))
    # Counted per user first, so that a large campaign's users are not brought together.
    reached = (clicks.groupBy(F.col("props").alias("campaign"), "user_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("campaign").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("users")))
    return reached.join(credited, "campaign", "full").na.fill(0, ["clicks", "users", "purchases", "revenue"]).select(
        "campaign", "clicks", "users", "purchases", "revenue")


CAMPAIGN_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT * FROM e WHERE event_type = 'click' AND props IS NOT NULL),
p AS (SELECT ROW_NUMBER() OVER () AS k, * FROM e WHERE event_type = 'purchase'),
m AS (SELECT p.k, p.value, c.props, ROW_NUMBER() OVER (PARTITION BY p.k ORDER BY c.ts DESC NULLS LAST,
                                                       c.event_id DESC, c.props DESC) AS place
      FROM p LEFT JOIN c ON c.user_id = p.user_id AND c.ts <= p.ts),
r AS (SELECT props AS campaign, 0 AS clicks, NULL AS user_id, 1 AS purchases, value FROM m WHERE place = 1
      UNION ALL SELECT props, 1, user_id, 0, NULL FROM c)
SELECT campaign, SUM(clicks) AS clicks, COUNT(DISTINCT user_id) AS users, SUM(purchases) AS purchases,
       COALESCE(SUM(value), 0) AS revenue
FROM r GROUP BY 1
"""


def run_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_performance(read_table(spark, folder, "events"))
