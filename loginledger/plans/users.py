"""User-level login analytics from the Avro topic.

Distinct counts group by (key, user) first so a hot account is collapsed
map-side; time-ordered analyses (sessions, bursts, country hops) use the
bucketed operators in ``operators.timeline`` so no user lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.functions import eventtime as et
from loginledger.model import DEFAULT_COUNTRY
from loginledger.operators import counting as cnt
from loginledger.operators import timeline as tl
from loginledger.plans import tables

# Relative standard deviation asked of HyperLogLog++ sketches; well inside
# a 5% error bound at three standard deviations.
SKETCH_RSD = 0.01


def distinct_users_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.distinct_count_by(tables.monthly(spark, folder), "month", "user_id", "users")


def approx_distinct_users_per_month(spark: SparkSession, folder: str, rsd: float = SKETCH_RSD) -> DataFrame:
    """Monthly active users estimated with a HyperLogLog++ sketch (one small state per month)."""
    return (tables.monthly(spark, folder).groupBy("month")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def approx_distinct_users_by_country_month(spark: SparkSession, folder: str,
                                           rsd: float = SKETCH_RSD) -> DataFrame:
    return (tables.monthly(spark, folder).groupBy("month", "country")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    days = tables.logins(spark, folder).withColumn("day", et.epoch_day(F.col("timestamp")))
    return cnt.distinct_count_by(days, "day", "user_id", "users")


def _first_months(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("user_id").agg(F.min("month").alias("cohort_month"))


def new_users_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose earliest login month is each month."""
    first = _first_months(tables.monthly(spark, folder))
    return cnt.count_by(first.withColumnRenamed("cohort_month", "month"), "month", "new_users")


def monthly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each first-login cohort that log in during each later month."""
    active = tables.monthly(spark, folder).select("user_id", "month").distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    return cnt.count_by(active.join(first, "user_id"), ["cohort_month", "month"], "users")


def user_login_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: logins, first and last login time, distinct countries and browsers (one pass)."""
    return tables.logins(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"), F.min("timestamp").alias("first_login"),
        F.max("timestamp").alias("last_login"), F.count_distinct("country").alias("countries"),
        F.count_distinct("browser_info").alias("browsers"))


def top_users_by_logins(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    counts = cnt.count_by(tables.logins(spark, folder), "user_id", "logins")
    order = [F.col("logins").desc(), F.col("user_id").asc()]
    return cnt.top_n(counts, n, order).select("position", "user_id", "logins")


def approx_heavy_hitter_users(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all logins, for bot and abuse screening.

    Per-user counts come from a partial/final aggregation, so the estimate is
    the exact count; the share threshold is applied against the exact total.
    """
    counts = cnt.count_by(tables.logins(spark, folder), "user_id", "logins")
    all_logins = counts.agg(F.sum("logins")).scalar()
    return (counts.where(F.col("logins") >= F.lit(share) * all_logins)
            .select("user_id", F.col("logins").cast("double").alias("logins_estimate")))


def users_multiple_browsers(spark: SparkSession, folder: str) -> DataFrame:
    per_user = tables.logins(spark, folder).groupBy("user_id").agg(
        F.count_distinct("browser_info").alias("browsers"), F.count(F.lit(1)).alias("logins"))
    return per_user.where(F.col("browsers") >= 2)


def country_hopping_users(spark: SparkSession, folder: str, reach: int = 3600) -> DataFrame:
    """Users with logins from different countries within ``reach`` seconds of each other."""
    rows = tables.logins(spark, folder).where(F.col("country") != DEFAULT_COUNTRY)
    flagged = tl.mixed_neighbourhood(rows, "country", reach)
    return (flagged.groupBy("user_id")
            .agg(F.sum(F.when(F.col("mixed"), F.col("n")).otherwise(0)).cast("long").alias("hops"),
                 F.sum("n").cast("long").alias("logins"))
            .where(F.col("hops") > 0))


def login_bursts(spark: SparkSession, folder: str, threshold: int = 10, span: int = 60) -> DataFrame:
    """Users with at least ``threshold`` logins inside one ``span``-second window, and its earliest start."""
    dense = tl.densest_span(tables.logins(spark, folder), span)
    return (dense.where(F.col("max_per_span") >= threshold)
            .select("user_id", F.col("max_per_span").alias("max_per_minute"),
                    F.col("span_start").alias("burst_start")))


def login_sessions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    return tl.sessions(tables.logins(spark, folder), gap).select(
        "user_id", "session_start", "session_end", "logins")


def browser_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each browser text among a country's logins.

    Country totals are a second aggregate joined back on the country, rather
    than a window per country, so a busy country's many browser texts do not
    meet in one task.
    """
    pairs = cnt.count_by(tables.logins(spark, folder), ["country", "browser_info"], "logins")
    totals = pairs.groupBy("country").agg(F.sum("logins").alias("country_logins"))
    return (pairs.join(totals, "country")
            .select("country", "browser_info", "logins",
                    (F.col("logins") / F.col("country_logins")).cast("double").alias("share")))


def first_seen_country_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's country at their earliest login (ties: smallest country text)."""
    rows = tables.logins(spark, folder).where(F.col("country") != DEFAULT_COUNTRY)
    first = rows.groupBy("user_id").agg(F.min(F.struct("timestamp", "country")).alias("f"))
    return first.select("user_id", F.col("f.country").alias("country"), F.col("f.timestamp").alias("first_login"))


def hot_key_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all logins held by the busiest user and by the busiest country (ties: smallest text).

    One pass over the logins counts per user and per country as grouping
    sets; a two-row summary (largest count and total per dimension) is then
    broadcast back to pick the key, so no key's rows meet in one task.
    """
    rows = tables.logins(spark, folder).select(F.col("user_id").cast("string").alias("user_id"), "country")
    sets = (rows.groupingSets([["user_id"], ["country"]], "user_id", "country")
            .agg(F.count(F.lit(1)).alias("logins"), F.grouping_id().alias("gid")))
    keyed = sets.select(F.when(F.col("gid") == 1, F.lit("user_id")).otherwise(F.lit("country")).alias("dimension"),
                        F.coalesce("user_id", "country").alias("value"), "logins")
    best = keyed.groupBy("dimension").agg(F.max("logins").alias("logins"), F.sum("logins").alias("all_logins"))
    top = (keyed.join(F.broadcast(best), ["dimension", "logins"])
           .groupBy("dimension", "logins", "all_logins").agg(F.min("value").alias("value")))
    return top.select("dimension", "value", F.col("logins").cast("long"),
                      (F.col("logins") / F.col("all_logins")).cast("double").alias("share"))
