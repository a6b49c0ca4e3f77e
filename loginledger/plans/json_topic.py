"""Jobs over the older JSON login topic.

Values are read as UTF-8 JSON with three text fields.  The month of a JSON
login is the date *as written* in its timestamp (any offset ignored), which
is how the JSON consumer has always counted; ``json_monthly_counts_by_instant``
gives the UTC-instant alternative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginledger.functions import avro as av
from loginledger.functions import eventtime as et
from loginledger.functions import jsontext as jt
from loginledger.model import VALUE_SUBJECT
from loginledger.operators import counting as cnt
from loginledger.operators.logins import json_parsed
from loginledger.plans import tables
from loginledger.session import scratch_path
from loginledger.sources.registry import SchemaRegistry


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    return json_parsed(tables.json_topic(spark, folder))


def decode_json_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Flat user, timestamp text and browser per message; bad messages are all-NULL rows."""
    return parsed(spark, folder).select("partition", "offset", "user_id", F.col("ts_text").alias("timestamp"),
                                        "browser_info")


def quarantine_reason(rows: DataFrame) -> DataFrame:
    """First reason a JSON message carries no usable login month (NULL when it does)."""
    ts = F.col("ts_text")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("malformed"))
              .when(ts.isNull(), F.lit("no_timestamp"))
              .when(jt.written_month(ts).isNull(), F.lit("bad_timestamp")))
    return rows.withColumn("reason", reason)


def json_message_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Messages without a usable login month, with the reason, written to their own table."""
    rows = quarantine_reason(parsed(spark, folder)).where(F.col("reason").isNotNull())
    out = rows.select("partition", "offset", F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
                      "reason")
    target = target or scratch_path(spark, "json-quarantine")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def normalized(rows: DataFrame) -> DataFrame:
    return rows.select("partition", "offset", jt.numeric_user_id(F.col("user_id")).alias("user_id"),
                       jt.written_instant(F.col("ts_text")).alias("event_time"),
                       jt.normalize_browser(F.col("browser_info")).alias("browser"))


def json_logins_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Typed JSON logins: numeric user id, event instant and normalised browser name."""
    return normalized(parsed(spark, folder))


def json_browser_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw browser texts on the JSON topic, what each normalises to, and how often each occurs."""
    counts = cnt.count_by(parsed(spark, folder).select(F.col("browser_info").alias("raw_browser")),
                          "raw_browser", "messages")
    return counts.select("raw_browser", jt.normalize_browser(F.col("raw_browser")).alias("normalized"), "messages")


def json_user_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """User id texts that are not exactly 'user' followed by ASCII digits, with their message counts."""
    rows = parsed(spark, folder).select("user_id")
    bad = rows.where(F.col("user_id").isNull() | ~F.col("user_id").rlike(jt.USER_ID_PATTERN))
    return cnt.count_by(bad, "user_id", "messages")


def json_monthly_logins_by_browser(spark: SparkSession, folder: str) -> DataFrame:
    rows = parsed(spark, folder).select(jt.written_month(F.col("ts_text")).alias("month"),
                                        jt.normalize_browser(F.col("browser_info")).alias("browser"))
    return cnt.count_by(rows, ["month", "browser"])


def json_monthly_counts_by_instant(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly JSON counts by the UTC month of the instant each timestamp denotes."""
    rows = parsed(spark, folder).select(et.month_label(jt.written_instant(F.col("ts_text"))).alias("month"))
    return cnt.count_by(rows, "month")


def json_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly JSON counts by the month as written, NULL month included."""
    rows = parsed(spark, folder).select(jt.written_month(F.col("ts_text")).alias("month"))
    return cnt.count_by(rows, "month")


def migrate_to_avro(rows: DataFrame, registry: SchemaRegistry, version: int = 1) -> DataFrame:
    """Usable JSON logins as framed Avro values under ``version`` of the value subject.

    A row is usable when its user id is 'user<n>' or '<n>' with 0 <= n < 2^31,
    its timestamp is a full instant, and its browser is present.  The body
    holds n, the instant's whole epoch seconds and the normalised browser.
    """
    entry = next(e for e in registry.versions(VALUE_SUBJECT) if e.version == version)
    n = jt.numeric_user_id(F.col("user_id"))
    instant = jt.written_instant(F.col("ts_text"))
    usable = (n.isNotNull() & (n >= 0) & (n < 2 ** 31) & instant.isNotNull() & F.col("browser_info").isNotNull())
    fields = {"user_id": n, "timestamp": et.whole_seconds(instant),
              "browser_info": jt.normalize_browser(F.col("browser_info"))}
    values = {f.name: fields[f.name] for f in entry.record.fields}
    value = av.framed(entry.schema_id, av.encode_record_hex(entry.record, values))
    return rows.where(usable).select("partition", "offset", value.alias("value"))


def json_to_avro_migration(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Re-publish usable JSON logins as unkeyed framed Avro messages (first value schema version)."""
    from loginledger.plans.outbox import append_messages
    migrated = migrate_to_avro(parsed(spark, folder), tables.registry(spark, folder), version=1)
    # A position that was read several times yields several messages; each gets an offset of its own.
    copies = migrated.groupBy("partition", "offset").count().agg(F.max("count")).first()[0] or 1
    copy = F.row_number().over(Window.partitionBy("partition", "offset").orderBy("value"))
    topic = topic or scratch_path(spark, "avro-topic")
    append_messages(migrated.select(F.lit(None).cast("binary").alias("key"), "value",
                                    F.col("partition").cast("int").alias("partition"),
                                    F.current_timestamp().alias("timestamp"),
                                    (F.col("offset") * copies + copy).alias("order")), topic, "login-events-avro")
    return migrated
