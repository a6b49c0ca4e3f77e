"""Decoded login tables built from the topic dumps.

``avro_decoded`` keeps every message with its decode outcome; ``avro_logins``
keeps the messages whose value decodes.  Both rename the envelope's broker
``timestamp`` to ``broker_time`` so that ``timestamp`` is always the login
time (epoch seconds) from the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.functions import eventtime as et
from loginledger.functions import jsontext as jt
from loginledger.model import KEY_SUBJECT, VALUE_SUBJECT
from loginledger.operators.avro_decode import decode_framed, decode_values, writer_schemas
from loginledger.sources.registry import SchemaRegistry


def with_broker_time(messages: DataFrame) -> DataFrame:
    return messages.withColumnRenamed("timestamp", "broker_time")


def avro_decoded(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Every message, with schema_id, schema_version, decode_error, defaulted and the record fields."""
    return decode_values(with_broker_time(messages), registry, VALUE_SUBJECT)


def avro_logins(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Messages whose value decodes, repeats kept."""
    return avro_decoded(messages, registry).where(F.col("decode_error").isNull())


def with_event_month(logins: DataFrame, column: str = "timestamp") -> DataFrame:
    return logins.withColumn("month", et.epoch_month(F.col(column)))


def decode_keys(messages: DataFrame, registry: SchemaRegistry, field_prefix: str = "key_") -> DataFrame:
    """Decode the framed message key under the key subject; adds ``<prefix><field>`` and ``key_decode_error``."""
    reader = registry.latest(KEY_SUBJECT).record
    return decode_framed(messages, "key", writer_schemas(registry, KEY_SUBJECT), reader,
                         field_prefix=field_prefix, status_prefix="key_", keep_writer_info=False)


def decode_latest(messages: DataFrame, registry: SchemaRegistry, check_magic: bool) -> DataFrame:
    """Decode every value with the latest value schema, ignoring the id in the frame."""
    reader = registry.latest(VALUE_SUBJECT).record
    return decode_framed(with_broker_time(messages), "value", {}, reader, forced_writer=reader,
                         check_magic=check_magic, keep_writer_info=False)


def json_parsed(messages: DataFrame) -> DataFrame:
    """JSON topic rows with the three text fields and an ``is_object`` flag."""
    parsed = jt.parse_login_json(F.col("value"))
    return with_broker_time(messages).withColumn("_j", parsed).select(
        "*", F.col("_j.user_id").alias("user_id"), F.col("_j.timestamp").alias("ts_text"),
        F.col("_j.browser_info").alias("browser_info"), F.col("_j.is_object").alias("is_object")).drop("_j")
