"""What viewers do over time: sessions, months in which they come back, and views without a contract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcart.plans.catalog import distinct_views
from reelcart.sources.tables import read_table

#: Stands for the end of a contract without one.
OPEN_END = dt.date.max


def viewing_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Group each user's events into sessions, which end where no event follows within ``gap``.

    Events are first grouped within each user's hours. Sessions that run from
    one hour into the next are then joined over one row per user and hour, so
    no task has to read all events of a busy user in a row. Events without a
    user or a time are left out; an event id counts once per session.
    """
    gap = F.expr(f"INTERVAL {gap}")
    hour = Window.partitionBy("user_id", "hour").orderBy("ts")
    first_after_gap = F.coalesce(F.col("ts") >= F.lag("ts").over(hour) + gap, F.lit(True))
    found = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", "ts", "event_id", F.date_trunc("hour", "ts").alias("hour"))
    found = found.withColumn("begins", F.when(first_after_gap, F.col("ts"))).withColumn("start", F.max("begins").over(hour))

    hours = found.groupBy("user_id", "hour").agg(
        F.min("ts").alias("start"), F.max("ts").alias("last"), F.max("start").alias("last_start"))
    user = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.withColumn("continues", F.coalesce(F.col("start") < F.lag("last").over(user) + gap, F.lit(False)))
    # The start of the session that an hour ends with, unless it is one of an earlier hour.
    own = F.when((F.col("last_start") > F.col("start")) | ~F.col("continues"), F.col("last_start"))
    hours = hours.withColumn("open", F.last(own, ignorenulls=True).over(user))
    carried = hours.withColumn("session_start", F.lag("open").over(user)).where("continues")

    sessions = found.join(carried.select("user_id", "hour", "start", "session_start"), ["user_id", "hour", "start"], "left")
    sessions = sessions.withColumn("session_start", F.coalesce("session_start", "start"))
    return sessions.groupBy("user_id", "session_start", "event_id").agg(F.max("ts").alias("ts")).groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("event_id").alias("num_events"))


VIEWING_SESSIONS_SQL = """
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS num_events
FROM (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS session
      FROM (SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE
                           THEN 0 ELSE 1 END AS begins
            FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id, session
"""


def views_without_valid_contract(views: DataFrame, contracts: DataFrame) -> DataFrame:
    """Views on days when none of the user's contracts was valid, with the last one that had ended by then.

    Of the user's contracts that have started by a day, the latest end tells
    both: if it has not passed, the day is covered; if it has, it is the last
    end. Views meet it by user and month: one row holds the contracts that
    start in the month (at most one per day) and the latest end of earlier ones.
    """
    views = distinct_views(views).withColumn("month", F.trunc("view_date", "month"))
    periods = contracts.where("start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)").groupBy(
        "user_nickname", "start_date").agg(F.max(F.coalesce("end_date", F.lit(OPEN_END))).alias("end_date"))
    months = views.select("user_nickname", "month").distinct().unionByName(periods.select(
        "user_nickname", F.trunc("start_date", "month").alias("month"), F.struct("start_date", "end_date").alias("period")),
        allowMissingColumns=True)
    earlier = Window.partitionBy("user_nickname").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.groupBy("user_nickname", "month").agg(
        F.collect_list("period").alias("started"), F.max("period.end_date").alias("latest_end")
    ).withColumn("end_before", F.max("latest_end").over(earlier)).drop("latest_end").where("end_before IS NOT NULL OR size(started) > 0")

    day = F.col("view_date")
    end_in_month = F.array_max(F.transform(F.filter("started", lambda c: c["start_date"] <= day), lambda c: c["end_date"]))
    return views.join(months, ["user_nickname", "month"], "left").withColumn(
        "last_end", F.greatest("end_before", end_in_month)).where("last_end IS NULL OR last_end < view_date").select(
        "user_nickname", "movie_title", "movie_director", "view_date", "last_end",
        F.datediff("view_date", "last_end").alias("days_lapsed"))


VIEWS_WITHOUT_VALID_CONTRACT_SQL = """
WITH c AS (SELECT * FROM contracts WHERE end_date IS NULL OR end_date >= start_date),
v AS (SELECT DISTINCT user_nickname, movie_title, movie_director, view_date FROM movie_views),
w AS (SELECT v.*, (SELECT max(end_date) FROM c WHERE c.user_nickname = v.user_nickname AND end_date < view_date) AS last_end
      FROM v WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_nickname = v.user_nickname AND start_date <= view_date
                               AND (end_date IS NULL OR end_date >= view_date)))
SELECT *, CAST(view_date - last_end AS INTEGER) AS days_lapsed FROM w
"""


def viewer_retention(views: DataFrame) -> DataFrame:
    """How many viewers of each first-view month still watch in every later month, up to the last month with a view.

    Views are first reduced to one row per viewer and month, so a viewer is
    never more rows than there are months. Views without a viewer or a date
    are left out; an empty table has no cohorts.
    """
    months = views.where("user_nickname IS NOT NULL AND view_date IS NOT NULL").select(
        "user_nickname", F.trunc("view_date", "month").alias("month")).distinct()
    first_month = F.min("month").over(Window.partitionBy("user_nickname").orderBy("month"))
    active = months.withColumn("cohort", first_month).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("viewers"))
    last_month = F.trunc(views.agg(F.max("view_date")).scalar(), "month")
    calendar = active.where("cohort = month").select(
        "cohort", F.col("viewers").alias("size"), F.explode(F.sequence("cohort", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    viewers = F.coalesce("viewers", F.lit(0))
    return calendar.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), viewers.alias("viewers"),
        (viewers / F.col("size")).alias("retention"))


VIEWER_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT user_nickname, CAST(date_trunc('month', view_date) AS DATE) AS month FROM movie_views),
c AS (SELECT user_nickname, min(month) AS cohort FROM v GROUP BY user_nickname),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort),
g AS (SELECT cohort, size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM v), INTERVAL 1 MONTH)) AS DATE) AS month FROM s)
SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
       count(v.user_nickname) AS viewers, count(v.user_nickname) / g.size AS retention
FROM g LEFT JOIN (SELECT * FROM v JOIN c USING (user_nickname)) v ON v.cohort = g.cohort AND v.month = g.month
GROUP BY g.cohort, g.month, g.size
"""


def viewing_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each user, ended by half an hour without an event. Reads ``events``."""
    return viewing_sessions(read_table(spark, base_dir, "events"))


def views_without_valid_contract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views on days without a valid contract. Reads ``movie_views`` and ``contracts``."""
    return views_without_valid_contract(read_table(spark, base_dir, "movie_views"), read_table(spark, base_dir, "contracts"))


def viewer_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers who come back, by the month of their first view. Reads ``movie_views``."""
    return viewer_retention(read_table(spark, base_dir, "movie_views"))
