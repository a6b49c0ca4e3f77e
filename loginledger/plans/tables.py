"""Loading the login tables of a folder.

A folder holds one Parquet file per table: ``avro_messages`` and
``json_messages`` (topic dumps with the envelope columns), ``login_outbox``,
``registered_schemas`` and ``served_counts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginledger.model import KEY_SUBJECT, VALUE_SUBJECT
from loginledger.operators.logins import avro_decoded, avro_logins, with_event_month
from loginledger.session import tune_for_decoding, use_utc
from loginledger.sources.registry import SchemaRegistry
from loginledger.sources.topics import read_table, read_topic, table_path

AVRO_MESSAGES = "avro_messages"
JSON_MESSAGES = "json_messages"
OUTBOX = "login_outbox"
SCHEMAS = "registered_schemas"
SERVED = "served_counts"


def registry_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCHEMAS)


def registry(spark: SparkSession, folder: str) -> SchemaRegistry:
    return SchemaRegistry.from_table(registry_table(spark, folder), [VALUE_SUBJECT, KEY_SUBJECT])


def avro_topic(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(folder, AVRO_MESSAGES))


def json_topic(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(folder, JSON_MESSAGES))


def outbox(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, OUTBOX)


def served(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, SERVED)


def decodable_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The Avro topic prepared for decoding: codegen sized for the JIT, small inputs spread over cores."""
    tune_for_decoding(spark)
    return avro_topic(spark, folder)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every Avro message with its decode outcome."""
    return avro_decoded(decodable_topic(spark, folder), registry(spark, folder))


def logins(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable Avro logins, repeats kept."""
    return avro_logins(decodable_topic(spark, folder), registry(spark, folder))


def monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable Avro logins with their event ``month``."""
    return with_event_month(logins(spark, folder))
