"""Publish what is known of each user as one nested message, for services that do not read the login history."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.functions.avro_nested import decode_body, encode_body
from loginledger.model import DEFAULT_COUNTRY
from loginledger.plans import tables
from loginledger.plans.outbox import DEFAULT_PARTITIONS, append_messages
from loginledger.session import scratch_path, share_package
from loginledger.sources.topics import read_topic

PROFILE_TOPIC = "user-profiles"
PROFILE_SCHEMA = json.dumps({"type": "record", "name": "UserProfile", "fields": [
    {"name": "user_id", "type": "int"},
    {"name": "last_login", "type": "long"},
    {"name": "country", "type": ["null", "string"]},
    {"name": "browsers", "type": {"type": "array", "items": {"type": "record", "name": "BrowserUse", "fields": [
        {"name": "browser_info", "type": "string"}, {"name": "logins", "type": "long"}]}}}]})


def user_profiles(logins: DataFrame) -> DataFrame:
    """``user_id, last_login, country, browsers`` of every user.

    The country is that of the latest login which names one (of equally late ones the first by its
    text), or NULL.  Browsers come with their logins, most used first.  Logins are counted per user and
    browser before a user's rows meet, so a busy account is a few rows by then.
    """
    # Complementing a time reverses its order, and cannot overflow as a change of sign can.
    named = F.when(F.col("country") != DEFAULT_COUNTRY, F.struct(F.bitwise_not("timestamp").alias("age"), "country"))
    used = logins.groupBy("user_id", "browser_info").agg(
        F.count("*").alias("logins"), F.max("timestamp").alias("last_login"), F.min(named).alias("latest"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("logins")).alias("rank"), "browser_info", "logins")))
    return used.groupBy("user_id").agg(
        F.max("last_login").alias("last_login"), F.min("latest")["country"].alias("country"),
        F.transform(ranked, lambda b: F.struct(b["browser_info"].alias("browser_info"), b["logins"].alias("logins"))).alias("browsers"))


def publish_profiles(profiles: DataFrame, topic_path: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Append every profile to a topic keyed by the user id as text; a user's offset rises with the id."""
    key = F.encode(F.col("user_id").cast("string"), "UTF-8")
    messages = profiles.select(key.alias("key"), encode_body(F.struct(*profiles.columns), PROFILE_SCHEMA).alias("value"),
                               F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
                               F.current_timestamp().alias("timestamp"), F.col("user_id").cast("long").alias("order"))
    return append_messages(messages, topic_path, PROFILE_TOPIC)


def read_profiles(spark: SparkSession, topic_path: str) -> DataFrame:
    """``value`` of every message of a profile topic beside the fields in it."""
    share_package(spark)
    return read_topic(spark, topic_path).select("value", decode_body(F.col("value"), PROFILE_SCHEMA).alias("profile")).select(
        "profile.*", "value")


def user_profile_topic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish all users' profiles to a new topic and return them as read back from it.

    Fails if a message does not hold exactly the profile that was published.
    """
    target = target or scratch_path(spark, "profile-topic")
    table = scratch_path(spark, "profiles")
    user_profiles(tables.logins(spark, folder)).write.parquet(table)
    profiles = spark.read.parquet(table)
    publish_profiles(profiles, target)
    sent = profiles.select("user_id", F.struct("last_login", "country", "browsers").alias("sent"))
    stored = read_profiles(spark, target).join(sent, "user_id", "full")
    same = F.struct("last_login", "country", "browsers").eqNullSafe(F.col("sent"))
    wrong = F.raise_error(F.concat(F.lit("profile differs for user "), F.col("user_id").cast("string")))
    value = F.when(same, F.col("value")).otherwise(wrong)
    return stored.select("user_id", "last_login", "country", value.alias("value"))
