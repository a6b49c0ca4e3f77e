"""Login counts by calendar period, from the Avro topic.

Each job takes the folder of login tables and returns its result as a
DataFrame; logins are the messages whose value decodes under the writer
schema named in their frame, repeats included, with month and day taken
from the login time (epoch seconds, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.functions import eventtime as et
from loginledger.functions import jsontext as jt
from loginledger.operators import counting as cnt
from loginledger.operators.logins import decode_latest, json_parsed, with_event_month
from loginledger.plans import tables
from loginledger.session import scratch_path
from loginledger.streaming import serving_table as st


def monthly_counts(logins_with_month: DataFrame) -> DataFrame:
    """month, total_logins."""
    return cnt.count_by(logins_with_month, "month").select("month", F.col("total_logins").cast("long"))


def avro_monthly_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the monthly serving table from the whole Avro topic, replacing it whole."""
    target = target or scratch_path(spark, "monthly-backfill")
    st.replace_all(monthly_counts(tables.monthly(spark, folder)), target)
    return st.read_current(spark, target, ["month"]).select("month", "total_logins")


def monthly_logins_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Logins per (month, country); the default text "null" is a country of its own."""
    return cnt.count_by(tables.monthly(spark, folder), ["month", "country"])


def monthly_logins_by_browser(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.count_by(tables.monthly(spark, folder), ["month", "browser_info"])


def monthly_logins_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.count_by(tables.monthly(spark, folder), ["user_id", "month"])


def daily_login_counts(spark: SparkSession, folder: str) -> DataFrame:
    days = tables.logins(spark, folder).withColumn("day", et.epoch_day(F.col("timestamp")))
    return cnt.count_by(days, "day")


def hourly_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Logins by ISO weekday (1 = Monday) and hour of day, for load planning."""
    ts = et.epoch_to_timestamp(F.col("timestamp"))
    rows = tables.logins(spark, folder).select((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
    return cnt.count_by(rows, ["weekday", "hour"])


def broker_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per month of broker arrival, and how many of them decode."""
    rows = tables.decoded(spark, folder).withColumn("month", et.month_label(F.col("broker_time")))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("decode_error").isNull(), F.lit(1))).alias("decoded"))


def busiest_months_topk(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    """The n months with most logins, busiest first (ties: earlier month first)."""
    order = [F.col("total_logins").desc(), F.col("month").asc()]
    return cnt.top_n(monthly_counts(tables.monthly(spark, folder)), n, order).select(
        "position", "month", "total_logins")


# Monthly count over a registered view of decoded logins; {view} is the view name.
MONTHLY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY month) AS INT) AS position, month, total_logins
FROM (SELECT month, count(*) AS total_logins FROM {view} GROUP BY month)
ORDER BY month
"""


def monthly_counts_sql_view(spark: SparkSession, folder: str, view: str = "logins") -> DataFrame:
    """Register decoded logins as ``view`` and answer the monthly count in SQL, oldest month first."""
    tables.monthly(spark, folder).select("month", "user_id", "timestamp", "browser_info", "country") \
        .createOrReplaceTempView(view)
    return spark.sql(MONTHLY_COUNT_SQL.format(view=view))


def monthly_counts_dense(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """All twelve months of ``year``, zero where a month has no logins."""
    return cnt.dense_months(monthly_counts(tables.monthly(spark, folder)), year)


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.with_previous_month(monthly_counts(tables.monthly(spark, folder)))


def cumulative_logins_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.running_total(monthly_counts(tables.monthly(spark, folder)), "month", "total_logins",
                             "cumulative_logins")


def rolling_7day_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Daily logins next to the total of that day and the six days before it."""
    daily = daily_login_counts(spark, folder)
    return cnt.trailing_days(daily, "day", "total_logins", 7, "last_7_days")


def monthly_counts_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts where each topic position (topic, partition, offset) counts once."""
    rows = tables.monthly(spark, folder).dropDuplicates(["topic", "partition", "offset"])
    return monthly_counts(rows)


def monthly_counts_without_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts where messages with equal key and value bytes count once."""
    rows = tables.monthly(spark, folder).select("key", "value", "month").dropDuplicates(["key", "value"])
    return monthly_counts(rows)


def schema_version_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Logins per event month and writer schema version, to follow a schema migration."""
    return cnt.count_by(tables.monthly(spark, folder), ["month", "schema_version"], "logins")


def default_country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, logins whose writer schema had no country field and so carry the default."""
    rows = tables.monthly(spark, folder)
    defaulted = F.array_contains(F.col("defaulted"), "country")
    return (rows.groupBy("month")
            .agg(F.count(F.lit(1)).alias("logins"), F.count(F.when(defaulted, F.lit(1))).alias("defaulted"))
            .withColumn("share", (F.col("defaulted") / F.col("logins")).cast("double")))


def monthly_counts_latest_schema_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts reading every value with the latest value schema, skipping what does not fit."""
    rows = decode_latest(tables.decodable_topic(spark, folder), tables.registry(spark, folder), check_magic=True)
    return monthly_counts(with_event_month(rows.where(F.col("decode_error").isNull())))


def cross_month_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event month, logins that reached the broker in a later calendar month."""
    rows = tables.monthly(spark, folder).withColumn("broker_month", et.month_label(F.col("broker_time")))
    later = F.col("broker_month") > F.col("month")
    return (rows.groupBy("month")
            .agg(F.count(F.lit(1)).alias("logins"), F.count(F.when(later, F.lit(1))).alias("arrived_later"))
            .withColumn("share", (F.col("arrived_later") / F.col("logins")).cast("double")))


def json_written_months(messages: DataFrame) -> DataFrame:
    """JSON topic rows with the month written in their timestamp (NULL when unusable)."""
    return json_parsed(messages).withColumn("month", jt.written_month(F.col("ts_text")))


def combined_topics_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly logins over both topics, for the period when producers migrate from JSON to Avro."""
    avro = monthly_counts(tables.monthly(spark, folder)).withColumnRenamed("total_logins", "avro_logins")
    json = (cnt.count_by(json_written_months(tables.json_topic(spark, folder)).where(F.col("month").isNotNull()),
                         "month", "json_logins"))
    both = avro.join(json, "month", "full")
    a = F.coalesce(F.col("avro_logins"), F.lit(0)).cast("long")
    j = F.coalesce(F.col("json_logins"), F.lit(0)).cast("long")
    return both.select("month", a.alias("avro_logins"), j.alias("json_logins"), (a + j).alias("total_logins"))
