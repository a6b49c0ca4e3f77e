"""Open-ended login analytics: forecasting, anomalies, bot scoring, behaviour clusters.

These build on the same decoded logins as the counting jobs.  Per-user
features are aggregated first (one row per user), so the models and scores
work on a table whose size follows the number of users, not of logins.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginledger.functions import eventtime as et
from loginledger.model import DEFAULT_COUNTRY
from loginledger.operators import counting as cnt
from loginledger.operators import timeline as tl
from loginledger.plans import tables
from loginledger.plans.monthly import monthly_counts
from loginledger.session import checkpoint_root


def _month_index(month):
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def forecast_months(counts: DataFrame, last_month: str, history: int = 12, horizon: int = 3) -> DataFrame:
    """Least-squares linear trend over the ``history`` months up to ``last_month``, projected ``horizon`` months."""
    idx = _month_index(F.col("month"))
    end = _month_index(F.lit(last_month))
    hist = counts.where(F.col("month").rlike("^[0-9]{4}-[0-9]{2}$")).withColumn("x", idx) \
        .where((F.col("x") > end - history) & (F.col("x") <= end))
    fit = hist.agg(F.regr_slope("total_logins", "x").alias("slope"),
                   F.regr_intercept("total_logins", "x").alias("intercept"),
                   F.count(F.lit(1)).alias("months_used"))
    projected = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = end + F.col("step")
    return projected.select(
        F.format_string("%04d-%02d", F.floor(x / 12).cast("int"), (x % 12 + 1).cast("int")).alias("month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x).cast("double").alias("forecast_logins"),
        F.col("slope").cast("double").alias("trend_per_month"), F.col("months_used"))


def login_volume_forecast(spark: SparkSession, folder: str, history: int = 12, horizon: int = 3) -> DataFrame:
    """Next months' login totals from the trend of the last ``history`` complete months.

    The last complete month is the month before the latest broker arrival, so
    events dated in the future do not stretch the history.
    """
    rows = tables.monthly(spark, folder)
    last = rows.agg(et.month_label(F.add_months(F.max("broker_time"), -1))).first()[0]
    return forecast_months(monthly_counts(rows), last, history, horizon)


def _zscores(counts: DataFrame, entity: str, dimension: str, threshold: float) -> DataFrame:
    w = Window.partitionBy(entity)
    scored = (counts.withColumn("expected", F.avg("total_logins").over(w))
              .withColumn("spread", F.stddev_pop("total_logins").over(w))
              .withColumn("z_score", F.when(F.col("spread") > 0,
                                            (F.col("total_logins") - F.col("expected")) / F.col("spread"))))
    return scored.where(F.abs("z_score") >= threshold).select(
        F.lit(dimension).alias("dimension"), F.col(entity).cast("string").alias("entity"), "month",
        F.col("total_logins").alias("logins"), F.col("expected").cast("double"), F.col("z_score").cast("double"))


def login_anomaly_detection(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Months, (country, month) and (user, month) login volumes at least ``threshold`` deviations from usual.

    Each entity is compared with its own months: the whole topic's months, each
    country's months, each user's months.
    """
    rows = tables.monthly(spark, folder).where(F.col("month").isNotNull())
    months = monthly_counts(rows).withColumn("all", F.lit("all"))
    countries = cnt.count_by(rows, ["country", "month"])
    users = cnt.count_by(rows, ["user_id", "month"])
    return (_zscores(months, "all", "month", threshold)
            .unionByName(_zscores(countries, "country", "country", threshold))
            .unionByName(_zscores(users, "user_id", "user_id", threshold)))


def user_features(logins: DataFrame) -> DataFrame:
    """Per-user behaviour features used for scoring and clustering.

    Logins are first reduced to counts per (user, second, country, browser)
    and checkpointed, so the topic is decoded once and every feature below
    reads that smaller table.
    """
    checkpoint_root(logins.sparkSession)
    fine = tl.per_second(logins, extra=("country", "browser_info")).checkpoint()
    hour = F.hour(et.epoch_to_timestamp(F.col("timestamp")))
    n = F.col("n")
    base = fine.groupBy("user_id").agg(
        F.sum(n).alias("logins"),
        F.sum(F.when(F.length("browser_info") > 100, n).otherwise(0)).alias("long_browser"),
        F.sum(F.when(hour < 6, n).otherwise(0)).alias("night"),
        F.sum(F.when((hour >= 6) & (hour < 12), n).otherwise(0)).alias("morning"),
        F.sum(F.when((hour >= 12) & (hour < 18), n).otherwise(0)).alias("afternoon"),
        F.min("timestamp").alias("first_login"), F.max("timestamp").alias("last_login"),
        F.count_distinct(F.when(F.col("country") != DEFAULT_COUNTRY, F.col("country"))).alias("countries"),
        F.count_distinct("browser_info").alias("browsers"))
    dense = tl.densest_span(fine, 60).select("user_id", F.col("max_per_span").alias("max_per_minute"))
    hops = (tl.mixed_neighbourhood(fine.where(F.col("country") != DEFAULT_COUNTRY), "country", 3600)
            .groupBy("user_id").agg((F.sum(F.when(F.col("mixed"), F.col("n")).otherwise(0)) / F.sum("n"))
                                    .alias("hop_share")))
    days = F.greatest(F.lit(1.0), (F.col("last_login") - F.col("first_login")) / 86400.0)
    return (base.join(dense, "user_id", "left").join(hops, "user_id", "left")
            .select("user_id", F.col("logins").cast("long").alias("logins"), "countries", "browsers",
                    "max_per_minute", F.coalesce("hop_share", F.lit(0.0)).alias("hop_share"),
                    (F.col("long_browser") / F.col("logins")).alias("long_browser_share"),
                    (F.col("logins") / days).alias("logins_per_day"),
                    (F.col("night") / F.col("logins")).alias("night_share"),
                    (F.col("morning") / F.col("logins")).alias("morning_share"),
                    (F.col("afternoon") / F.col("logins")).alias("afternoon_share")))


def bot_account_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score 0-1 of how scripted each account looks: burst density, machine browser text, rate, hopping.

    The score is a logistic combination of four signals, each scaled to about
    0-1: the densest minute (10 logins or more is not human), the share of
    logins with a long automation browser string, logins per active day
    relative to 50, and the share of logins that hop countries within an hour.
    """
    f = user_features(tables.logins(spark, folder))
    burst = F.least(F.lit(1.0), F.col("max_per_minute") / 10.0)
    rate = F.least(F.lit(1.0), F.col("logins_per_day") / 50.0)
    raw = 4.0 * burst + 4.0 * F.col("long_browser_share") + 2.0 * rate + 2.0 * F.col("hop_share") - 4.0
    score = 1.0 / (1.0 + F.exp(-raw))
    return f.select("user_id", "logins", "max_per_minute", F.col("long_browser_share").cast("double"),
                    F.col("logins_per_day").cast("double"), F.col("hop_share").cast("double"),
                    score.cast("double").alias("bot_score"), (score >= 0.5).alias("likely_bot"))


def user_behavior_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of users by time of day, browser and country variety, and volume."""
    inputs = ["night_share", "morning_share", "afternoon_share", "browsers", "countries", "log_logins",
              "long_browser_share"]
    # Scaling, clustering and the result each read the features, so these are kept once worked out.
    f = (user_features(tables.logins(spark, folder)).withColumn("log_logins", F.log1p("logins"))
         .select("user_id", "logins", *inputs).checkpoint())
    vec = VectorAssembler(inputCols=inputs, outputCol="raw_features").transform(f.fillna(0, subset=inputs))
    scaled = StandardScaler(inputCol="raw_features", outputCol="features").fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "user_id", F.col("cluster").cast("int"), "logins", "browsers", "countries",
        F.col("night_share").cast("double"), F.col("morning_share").cast("double"),
        F.col("afternoon_share").cast("double"), F.col("long_browser_share").cast("double"))
