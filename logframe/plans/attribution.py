"""Jobs that follow a user over several requests: what they responded to before, and which request earned a conversion.

Exposures and conversions name only their request; its users come from the
recommendation log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.operators.running import recent_items, running_values
from logframe.plans.instances import INSTANCE_KEY, instances, labels
from logframe.sources.tables import read_table


def request_users(spark: SparkSession, root: str) -> DataFrame:
    """``req_id, user_id``: the known users of every request, each once."""
    record = read_table(spark, root, "rec_log").select(F.col("req.reqId").alias("req_id"), F.col("req.user.uid").alias("user_id"))
    return record.dropna().distinct()


def user_recent_positives(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """For every exposed request and user, the last ``size`` items that the user responded to before it, newest first.

    A request happens at its first exposure. Responses at that moment or later are left
    out, as they would give the label away in training.
    """
    rows, users = instances(spark, root), request_users(spark, root)
    no_item = F.lit(None).cast("bigint")
    requests = rows.groupBy("req_id").agg(F.min("time").alias("as_of")).withColumn("item_id", no_item)
    responses = rows.where("is_positive").select("req_id", F.col("time").alias("as_of"), "item_id").distinct()
    events = requests.unionByName(responses).join(users, "req_id").select("user_id", "req_id", "as_of", "item_id")
    return recent_items(events, "user_id", "as_of", "item_id", size)


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """For every reported conversion and user, the last time the user was shown the item up to then, and in which request.

    Also counts the requests that had shown it. If several requests showed it at that
    last moment, the conversion's own one wins, else the least id.
    """
    users, pair = request_users(spark, root), ["user_id", "item_id"]
    exposed = instances(spark, root).groupBy(*INSTANCE_KEY).agg(F.collect_set("time").alias("times"))
    conversions = (
        labels(spark, root).select(*INSTANCE_KEY, "label_time").distinct()
        .join(users, "req_id")
        .join(exposed.withColumnRenamed("times", "own_times"), INSTANCE_KEY, "left")
    )
    # Each time of a touch or conversion once, with the requests that showed the item for the first time then.
    touches = exposed.join(users, "req_id").select(*pair, "req_id", F.array_min("times").alias("first"), F.explode("times").alias("at"))
    new = (F.col("at") == F.col("first")).cast("bigint")
    moments = touches.select(*pair, "at", new.alias("requests"), "req_id").unionByName(
        conversions.select(*pair, F.col("label_time").alias("at"), F.lit(0).cast("bigint").alias("requests"), F.lit(None).cast("string").alias("req_id"))
    )
    touch = F.when(F.col("least").isNotNull(), F.struct(F.col("at").alias("time"), F.col("least").alias("req_id")))
    moments = moments.groupBy(*pair, "at").agg(F.sum("requests").alias("requests"), F.min("req_id").alias("least"))
    moments = moments.select(*pair, "at", "requests", touch.alias("touch"))
    history = running_values(moments, pair, "at", sums=["requests"], maxima=["touch"]).withColumnRenamed("at", "label_time")
    own = F.array_contains("own_times", F.col("touch.time"))
    return conversions.join(history, [*pair, "label_time"]).select(
        "user_id",
        "req_id",
        "item_id",
        "label_time",
        F.col("requests").alias("touched_requests"),
        F.col("touch.time").alias("last_time"),
        F.when(own, F.col("req_id")).otherwise(F.col("touch.req_id")).alias("last_req_id"),
    )


# Reference SQL (DuckDB).
_USERS_CTE = """
WITH users AS (
  SELECT DISTINCT req.reqId AS req_id, req."user".uid AS user_id FROM rec_log
  WHERE req.reqId IS NOT NULL AND req."user".uid IS NOT NULL
)
"""
USER_RECENT_POSITIVES_SQL = _USERS_CTE + """,
requests AS (SELECT user_id, req_id, min(time) AS as_of FROM instances JOIN users USING (req_id) GROUP BY 1, 2),
responses AS (SELECT user_id, item_id, time FROM instances JOIN users USING (req_id) WHERE is_positive),
latest AS (
  SELECT user_id, req_id, as_of, item_id, max(time) AS time
  FROM requests r LEFT JOIN responses p USING (user_id) WHERE p.time < r.as_of GROUP BY ALL
)
SELECT user_id, req_id, as_of, coalesce(list(item_id ORDER BY time DESC, item_id DESC)
         FILTER (item_id IS NOT NULL), [])[1:50] AS history
FROM requests LEFT JOIN latest USING (user_id, req_id, as_of) GROUP BY ALL
"""
LAST_TOUCH_ATTRIBUTION_SQL = _USERS_CTE + """,
conversions AS (SELECT DISTINCT user_id, req_id, item_id, label_time FROM positive_labels JOIN users USING (req_id)),
touches AS (SELECT DISTINCT user_id, req_id, item_id, time FROM instances JOIN users USING (req_id))
SELECT c.user_id, c.req_id, c.item_id, label_time, count(DISTINCT t.req_id)::BIGINT AS touched_requests,
       max(time) AS last_time, arg_min(t.req_id, (-time, t.req_id <> c.req_id, t.req_id)) AS last_req_id
FROM conversions c LEFT JOIN touches t ON t.user_id = c.user_id AND t.item_id = c.item_id AND time <= label_time
GROUP BY 1, 2, 3, 4
"""
