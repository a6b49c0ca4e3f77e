"""Topic dump health: framing, decoding outcomes, duplicates, lag and layout.

These jobs answer questions about the messages themselves (how they are
framed, where they are stored, how late they arrive), so several of them read
every row of the topic, decodable or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.functions import avro as av
from loginledger.functions import eventtime as et
from loginledger.operators.logins import decode_keys, decode_latest
from loginledger.plans import tables
from loginledger.session import scratch_path
from loginledger.sources.topics import ENVELOPE_COLUMNS, replay_from_offsets


def _lag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lag", (F.unix_seconds(F.col("broker_time")) - F.col("timestamp")).cast("long"))


def arrival_lag_by_month(spark: SparkSession, folder: str, late_after: int = 3600) -> DataFrame:
    """Per event month: logins, how many arrived more than ``late_after`` seconds late, worst and mean lag."""
    rows = _lag(tables.monthly(spark, folder))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count(F.when(F.col("lag") > late_after, F.lit(1))).alias("late_logins"),
        F.max("lag").alias("max_lag"), F.avg("lag").cast("double").alias("mean_lag"))


def approx_arrival_lag_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of arrival lag per broker month (rank error about 1/accuracy)."""
    rows = _lag(tables.logins(spark, folder)).withColumn("month", et.month_label(F.col("broker_time")))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("month").agg(q.alias("q"))
            .select("month", *[F.col("q")[i].cast("double").alias(n)
                               for i, n in enumerate(["lag_p50", "lag_p90", "lag_p99"])]))


def implausible_event_times(spark: SparkSession, folder: str, skew: int = 300,
                            floor: int = 946684800) -> DataFrame:
    """Logins dated before ``floor`` or more than ``skew`` seconds ahead of their broker time."""
    rows = _lag(tables.logins(spark, folder))
    reason = (F.when(F.col("timestamp") < floor, F.lit("before_floor"))
              .when(F.col("lag") < -skew, F.lit("ahead_of_broker")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "user_id", "timestamp", "lag", "reason"))


# Result stated in SQL (DuckDB dialect) for the producer-retry report.
RETRY_DUPLICATES_SQL = """
SELECT key, value, count(DISTINCT (partition, "offset")) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM avro_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(DISTINCT (partition, "offset")) >= 2
"""

def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Identical key and value bytes stored at two or more positions (producer retries)."""
    rows = tables.avro_topic(spark, folder).where(F.col("value").isNotNull())
    positions = rows.select("key", "value", "partition", "offset").distinct()
    return (positions.groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("copies") >= 2))


# Result stated in SQL (DuckDB dialect) for positions read more than once.
REREAD_ROWS_SQL = """
SELECT partition, "offset", count(*) AS copies FROM avro_messages
GROUP BY partition, "offset" HAVING count(*) > 1
"""

def reread_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Topic positions that occur in more than one row (overlapping dumps)."""
    return (tables.avro_topic(spark, folder).groupBy("partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


# Result stated in SQL (DuckDB dialect) for the per-partition summary.
PARTITION_OFFSET_SUMMARY_SQL = """
SELECT partition, count(*) AS rows, count(DISTINCT "offset") AS positions,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(key) AS keyed, count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM avro_messages GROUP BY partition
"""

def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.avro_topic(spark, folder)
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("positions"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count("key").alias("keyed"), F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("tombstones"))


def key_partition_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per decoded key country: messages, distinct partitions, and whether it stayed in one."""
    keyed = decode_keys(tables.decodable_topic(spark, folder), tables.registry(spark, folder), field_prefix="")
    rows = keyed.where(F.col("key_decode_error").isNull())
    return (rows.groupBy("country")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").alias("partitions"))
            .withColumn("consistent", F.col("partitions") == 1))


# Result stated in SQL (DuckDB dialect) for the compacted topic.
LATEST_MESSAGE_PER_KEY_SQL = """
SELECT key, partition, "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM avro_messages WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

def latest_message_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted topic: newest message per key bytes, keys whose newest message is a tombstone removed."""
    rows = tables.avro_topic(spark, folder).where(F.col("key").isNotNull())
    newest = F.max(F.struct("timestamp", "partition", "offset", "value"))
    return (rows.groupBy("key").agg(newest.alias("m")).where(F.col("m.value").isNotNull())
            .select("key", F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"),
                    F.col("m.value").alias("value")))


def topic_replay_from_offsets(spark: SparkSession, folder: str,
                              starts: dict[int, int] | None = None) -> DataFrame:
    """Replay the topic from a starting offset per partition (unlisted partitions from the start)."""
    return replay_from_offsets(tables.avro_topic(spark, folder), starts or {})


# Result stated in SQL (DuckDB dialect) for messages with both key and value.
COMPLETE_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", timestampType
FROM avro_messages WHERE key IS NOT NULL AND value IS NOT NULL
"""

def complete_avro_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with both a key and a value, as a polling consumer keeps them."""
    rows = tables.avro_topic(spark, folder)
    return rows.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(*ENVELOPE_COLUMNS)


# Result stated in SQL (DuckDB dialect): frame header fields and body of each value.
UNFRAME_VALUES_SQL = """
SELECT partition, "offset", CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) AS magic,
       CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS schema_id, unhex(substr(hex(value), 11)) AS body
FROM avro_messages WHERE octet_length(value) >= 5
"""

def unframe_avro_values(spark: SparkSession, folder: str) -> DataFrame:
    """Magic byte, schema id and body of every value at least five bytes long, unchecked."""
    rows = tables.avro_topic(spark, folder).where(F.length("value") >= 5)
    v = F.col("value")
    return rows.select("partition", "offset", av.frame_magic(v).alias("magic"),
                       av.frame_schema_id(v).alias("schema_id"), av.frame_body(v).alias("body"))


# Result stated in SQL (DuckDB dialect): messages per schema id named in the frame.
MESSAGES_PER_SCHEMA_SQL = """
WITH framed AS (
  SELECT CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS schema_id FROM avro_messages
  WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00')
SELECT f.schema_id, r.subject, r.version, count(*) AS messages
FROM framed f LEFT JOIN registered_schemas r ON CAST(r.schema_id AS BIGINT) = f.schema_id
GROUP BY f.schema_id, r.subject, r.version
"""

def messages_per_writer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per schema id in their frames, with the registry subject and version of the id."""
    v = F.col("value")
    framed = tables.avro_topic(spark, folder).where((F.length(v) >= 5) & (av.frame_magic(v) == 0))
    counts = framed.groupBy(av.frame_schema_id(v).alias("schema_id")).agg(F.count(F.lit(1)).alias("messages"))
    ids = tables.registry_table(spark, folder).select(
        F.col("schema_id").cast("long").alias("schema_id"), "subject", F.col("version").cast("int"))
    return counts.join(ids, "schema_id", "left").select("schema_id", "subject", "version", "messages")


def avro_frame_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Messages whose value does not decode, with the first reason, written to their own table."""
    rows = tables.decoded(spark, folder).where(F.col("decode_error").isNotNull())
    out = rows.select("partition", "offset", "value", F.col("decode_error").alias("reason"))
    target = target or scratch_path(spark, "avro-quarantine")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def decode_avro_by_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Flat login records from messages of mixed schema versions, each decoded by its writer schema."""
    return tables.logins(spark, folder).select(
        "partition", "offset", "schema_version", "user_id", "timestamp", "browser_info", "country")


def decode_avro_keys(spark: SparkSession, folder: str) -> DataFrame:
    keyed = decode_keys(tables.decodable_topic(spark, folder), tables.registry(spark, folder), field_prefix="")
    return keyed.where(F.col("key_decode_error").isNull()).select("partition", "offset", "country")


def decode_avro_latest_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every non-NULL value with the latest value schema; any value that does not fit fails the job."""
    rows = decode_latest(tables.decodable_topic(spark, folder), tables.registry(spark, folder), check_magic=False)
    rows = rows.where(F.col("value").isNotNull())
    failure = F.raise_error(F.concat(F.lit("value does not fit the latest schema at partition "),
                                     F.col("partition").cast("string"), F.lit(" offset "),
                                     F.col("offset").cast("string")))
    # A filter, so that the check runs whichever columns are read.
    fits = F.when(F.col("decode_error").isNotNull(), failure.cast("boolean")).otherwise(True)
    return rows.where(fits).select("user_id", "timestamp", "browser_info", "country")


def avro_complete_message_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose key and value both decode, rendered as the consumer's readable text."""
    reg = tables.registry(spark, folder)
    rows = tables.decoded(spark, folder)
    rows = decode_keys(rows, reg, field_prefix="key_")
    ok = rows.where(F.col("decode_error").isNull() & F.col("key_decode_error").isNull())
    line = F.concat(F.lit("login_event_value record "), F.col("key_country"), F.lit(": user_id: "),
                    F.col("user_id").cast("string"), F.lit("\n\ttimestamp: "), F.col("timestamp").cast("string"),
                    F.lit("\n\tbrowser_info: "), F.col("browser_info"), F.lit("\n"))
    return ok.select("partition", "offset", line.alias("line"))
