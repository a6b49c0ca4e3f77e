"""Countries for logins of old clients, which never sent one.

A login without a country takes that of the same user's nearest login in time.  Logins first
collapse to one row per user and second, and are then looked at day by day;
what a day knows about its neighbours comes from a summary with one row per user
and day.  So no user's logins have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginledger.model import DEFAULT_COUNTRY
from loginledger.operators.timeline import DAY_SECONDS
from loginledger.plans import tables
from loginledger.session import checkpoint_root


def nearest_countries(logins: DataFrame) -> DataFrame:
    """``user_id, timestamp, earlier, later``: known countries around every second in which a user logged in.

    ``earlier`` is that of the latest second up to this one, ``later`` that of the first one after it.  Of
    several countries in a second the smallest text counts.
    """
    known = F.when(F.col("country") != DEFAULT_COUNTRY, F.col("country"))
    checkpoint_root(logins.sparkSession)
    seconds = (logins.groupBy("user_id", "timestamp").agg(F.min(known).alias("known"))
               .withColumn("day", F.floor(F.col("timestamp") / DAY_SECONDS)).checkpoint())
    within_day = Window.partitionBy("user_id", "day").orderBy("timestamp")
    up_to = within_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = within_day.rowsBetween(1, Window.unboundedFollowing)

    days = seconds.where("known is not null").groupBy("user_id", "day").agg(
        F.min_by("known", "timestamp").alias("first"), F.max_by("known", "timestamp").alias("last"))
    days = seconds.select("user_id", "day").distinct().join(days, ["user_id", "day"], "left")
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select("user_id", "day",
                       F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"),
                       F.first("first", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("day_after"))
    near = seconds.withColumns({"before": F.last("known", ignorenulls=True).over(up_to),
                                "next": F.first("known", ignorenulls=True).over(after)})
    return near.join(days, ["user_id", "day"]).select(
        "user_id", "timestamp", F.coalesce("before", "day_before").alias("earlier"), F.coalesce("next", "day_after").alias("later"))


def login_country_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable login with a country, and where that comes from.

    ``origin`` is 'own', or 'earlier' or 'later' for the country of the user's nearest login in time; earlier ones
    go first.  A user whose logins all lack a country keeps the default, with origin 'none'.
    """
    logins = tables.logins(spark, folder).select("partition", "offset", "user_id", "timestamp", "country")
    own = F.col("country") != DEFAULT_COUNTRY
    found = logins.join(nearest_countries(logins), ["user_id", "timestamp"])
    return found.select(
        "partition", "offset", "user_id", "timestamp",
        F.when(own, F.col("country")).otherwise(F.coalesce("earlier", "later", "country")).alias("country"),
        F.when(own, "own").when(F.col("earlier").isNotNull(), "earlier").when(F.col("later").isNotNull(), "later")
        .otherwise("none").alias("origin"))
