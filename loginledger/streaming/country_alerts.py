"""Alerts for accounts that log in from a country they have never used before.

The alert table keeps the first login of every user from every country.  A first login is
an alert if its user was known from other countries by then.  Every micro-batch is reduced to one row per user and
country before it is compared with the table, so an account that sends much of the topic adds no more than
a few rows to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginledger.model import DEFAULT_COUNTRY, VALUE_SUBJECT
from loginledger.session import path_kind
from loginledger.sources.registry import SchemaRegistry
from loginledger.streaming import jobs
from loginledger.streaming import serving_table as st

ARRIVAL = ["arrived", "partition", "offset"]
ALERT_FIELDS = "user_id int, country string, partition int, offset long, arrived timestamp, known_countries long"


def first_logins(spark: SparkSession, target: str) -> DataFrame:
    """The stored first login of every user and country, with the ``batch_id`` that found it."""
    schema = f"{ALERT_FIELDS}, batch_id long"
    return spark.read.schema(schema).parquet(target) if path_kind(spark, target) else spark.createDataFrame([], schema)


class FirstLoginSink:
    """``foreachBatch`` target that stores the logins from countries that are new to their user."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = first_logins(batch.sparkSession, self.path).where(F.col("batch_id") < batch_id)
        firsts = batch.groupBy("user_id", "country").agg(F.min(F.struct(*ARRIVAL)).alias("first"))
        new = (firsts.join(earlier.select("user_id", "country"), ["user_id", "country"], "left_anti")
               .join(earlier.groupBy("user_id").agg(F.count("*").alias("known")), "user_id", "left"))
        before = F.row_number().over(Window.partitionBy("user_id").orderBy("first")) - 1
        st.write_batch(new.select("user_id", "country", "first.partition", "first.offset", "first.arrived",
                                  (F.coalesce("known", F.lit(0)) + before).alias("known_countries")), self.path, batch_id)


def new_country_alerts(spark: SparkSession, source: jobs.StreamSource, registry_table: DataFrame, target: str,
                       checkpoint: str, available_now: bool = True):
    """Write an alert for every login from a country that is new to its user.

    Messages must reach the stream in order of arrival; within a micro-batch they may have any
    order.  Logins whose writer knew no country are left out, and a position that is read again changes nothing.
    A micro-batch repeated after a restart replaces its own alerts.
    """
    registry = SchemaRegistry.from_table(registry_table, [VALUE_SUBJECT])
    logins = jobs.avro_logins_stream(spark, source, registry).where(F.col("decode_error").isNull() & (F.col("country") != DEFAULT_COUNTRY))
    logins = logins.select("user_id", "country", F.col("broker_time").alias("arrived"), "partition", "offset")
    return jobs.run(logins, FirstLoginSink(target), checkpoint, "append", available_now)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return first_logins(spark, target).where(F.col("known_countries") > 0).drop("batch_id")
