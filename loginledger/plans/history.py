"""One clean login history from both topics.

The history is a stored table with one row per topic position, whichever topic
the login came from and however often its position was read.  Messages that hold no
usable login are kept beside it, with the reason, and are looked at again by the next run:
a schema registered in the meantime turns them into logins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.functions import eventtime as et
from loginledger.functions import jsontext as jt
from loginledger.model import DEFAULT_COUNTRY
from loginledger.plans import json_topic, tables
from loginledger.session import path_kind, scratch_path

POSITION = ["topic", "partition", "offset"]
LOGIN = ["user_id", "timestamp", "browser_info", "country"]
#: ``state`` is 'login' or 'unusable'; the other columns of ``LOGIN`` or of the message are NULL.
STORED_SCHEMA = ("partition int, offset long, user_id int, timestamp long, browser_info string, country string, "
                 "value binary, reason string, state string, topic string")
MAX_USER_ID = 2 ** 31 - 1


def _outcome(rows: DataFrame, reason: Column, login: dict[str, Column]) -> DataFrame:
    """Messages as logins, or with the reason why they are none."""
    rows = rows.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return rows.select(*POSITION, *[F.when(good, c).alias(name) for name, c in login.items()], F.when(~good, F.col("value")).alias("value"),
                       "reason", F.when(good, "login").otherwise("unusable").alias("state"))


def avro_history(decoded: DataFrame) -> DataFrame:
    return _outcome(decoded, F.col("decode_error"), {
        "user_id": F.col("user_id"), "timestamp": F.col("timestamp"),
        "browser_info": jt.normalize_browser(F.col("browser_info")), "country": F.col("country")})


def json_history(parsed: DataFrame) -> DataFrame:
    """JSON logins need a numeric user id and a timestamp that denotes an instant; they never carry a country."""
    user, instant = jt.numeric_user_id(F.col("user_id")), jt.written_instant(F.col("ts_text"))
    reason = (F.when(F.col("value").isNull(), "null_value").when(~F.col("is_object"), "malformed")
              .when(user.isNull() | (user > MAX_USER_ID), "bad_user_id").when(instant.isNull(), "bad_timestamp"))
    return _outcome(parsed, reason, {
        "user_id": user.cast("int"), "timestamp": et.whole_seconds(instant),
        "browser_info": jt.normalize_browser(F.col("browser_info")), "country": F.lit(DEFAULT_COUNTRY)})


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def merge_positions(rows: DataFrame, messages: DataFrame, path: str) -> None:
    """Append ``rows`` to the history at ``path``, each position once, without those it holds already.

    ``messages`` are the topic rows that ``rows`` came from.  Only stored rows within their range of offsets are
    compared, so appending newer messages reads next to nothing of a long history.
    """
    spark = messages.sparkSession
    rows = rows.dropDuplicates(POSITION)
    if path_kind(spark, path):
        low, high = messages.agg(F.min("offset"), F.max("offset")).first()
        stored = read_history(spark, path).where(F.col("offset").between(low, high)).select("state", *POSITION)
        rows = rows.join(stored, ["state", *POSITION], "left_anti")
    rows.write.mode("append").partitionBy("state", "topic").parquet(path)


def unified_login_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge both topics into the stored history and return its logins.

    User ids are numbers, times are whole epoch seconds and browser names are trimmed and in lower
    case.  Running the job again, on the same or on overlapping dumps, adds no position twice.
    """
    path = path or scratch_path(spark, "login-history")
    merge_positions(avro_history(tables.decoded(spark, folder)), tables.avro_topic(spark, folder), path)
    merge_positions(json_history(json_topic.parsed(spark, folder)), tables.json_topic(spark, folder), path)
    return read_history(spark, path).where("state = 'login'").select(*POSITION, *LOGIN)


def unusable_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages of both topics that hold no usable login, with the reason."""
    logins = read_history(spark, path).where("state = 'login'").select(*POSITION)
    return (read_history(spark, path).where("state = 'unusable'").join(logins, POSITION, "left_anti")
            .select(*POSITION, "value", "reason"))
