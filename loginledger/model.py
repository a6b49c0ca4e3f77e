"""Names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic and registry subject names used by the login producers.
AVRO_TOPIC = "login-events-avro"
JSON_TOPIC = "login-events-json"
VALUE_SUBJECT = f"{AVRO_TOPIC}-value"
KEY_SUBJECT = f"{AVRO_TOPIC}-key"

# Message envelope, the column layout of a Kafka source row.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The three text fields of a JSON login message.
JSON_LOGIN_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("browser_info", T.StringType()),
])

# Producer outbox: what a service asked to publish.
OUTBOX_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("browser_info", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Write log of a keyed serving table (one row per document write).
def serving_log_schema(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(list(key_fields) + [
        T.StructField("total_logins", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ])


# Text the Avro login schemas use as the default country.
DEFAULT_COUNTRY = "null"
