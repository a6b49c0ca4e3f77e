"""Structured Streaming jobs over login topics.

Every job takes the topic, its target table(s) and a checkpoint location as
parameters.  The topic is read from its earliest offset with the envelope
schema; counts are kept in Spark's state store with no watermark, so a late
event revises its month however old it is, and the checkpoint lets a restart
resume without recounting.  Counting jobs emit in update mode and upsert the
changed keys into a serving table (see ``serving_table``); record jobs append
idempotently per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginledger.functions import jsontext as jt
from loginledger.model import VALUE_SUBJECT
from loginledger.operators.logins import avro_decoded, json_parsed, with_event_month
from loginledger.session import tune_for_decoding
from loginledger.sources.registry import SchemaRegistry
from loginledger.sources.topics import stream_kafka, stream_topic
from loginledger.streaming import serving_table as st


@dataclass
class StreamSource:
    """Where a topic stream comes from: a file-backed topic path or broker options.

    ``max_files_per_trigger`` limits how much of a file-backed topic one
    micro-batch reads; a broker topic is limited through its own options.
    """
    path: str | None = None
    kafka_options: dict[str, str] | None = None
    max_files_per_trigger: int | None = None

    def open(self, spark: SparkSession) -> DataFrame:
        if self.kafka_options is not None:
            df = stream_kafka(spark, self.kafka_options)
        else:
            df = stream_topic(spark, self.path, self.max_files_per_trigger)
        return df


def _start(df: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run(df: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream into ``sink``; with ``available_now``, wait until all present messages are taken up."""
    return _finish(_start(df, sink, checkpoint, output_mode, available_now, None), available_now)


def avro_logins_stream(spark: SparkSession, source: StreamSource, registry: SchemaRegistry) -> DataFrame:
    """Decoded login stream; registry schemas are resolved once, before the query starts."""
    tune_for_decoding(spark)
    return avro_decoded(source.open(spark), registry)


def monthly_totals(spark: SparkSession, source: StreamSource, registry_table: DataFrame) -> DataFrame:
    """Stream of decodable logins counted by event month."""
    registry = SchemaRegistry.from_table(registry_table, [VALUE_SUBJECT])
    rows = avro_logins_stream(spark, source, registry).where(F.col("decode_error").isNull())
    return with_event_month(rows).groupBy("month").agg(F.count(F.lit(1)).alias("total_logins"))


def monthly_counts(spark: SparkSession, source: StreamSource, registry_table: DataFrame | None,
                   target: str, checkpoint: str, fmt: str = "avro", keys: tuple[str, ...] = ("month",),
                   distinct_positions: bool = False, available_now: bool = True) -> StreamingQuery:
    """Running login counts per event month (and other keys), upserted into ``target``.

    ``fmt="avro"`` decodes values by their writer schema and counts the
    decodable ones; ``fmt="json"`` parses JSON values and counts every
    message under the month written in its timestamp (NULL when unusable).
    With ``distinct_positions`` each (topic, partition, offset) counts once.
    """
    if fmt == "avro":
        registry = SchemaRegistry.from_table(registry_table, [VALUE_SUBJECT])
        rows = avro_logins_stream(spark, source, registry).where(F.col("decode_error").isNull())
        rows = with_event_month(rows)
    elif fmt == "json":
        rows = json_parsed(source.open(spark)).withColumn("month", jt.written_month(F.col("ts_text")))
    else:
        raise ValueError(f"unknown topic format {fmt!r}")
    if distinct_positions:
        rows = rows.dropDuplicates(["topic", "partition", "offset"])
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_logins"))
    query = _start(counts, st.UpsertSink(target), checkpoint, "update", available_now, None)
    return _finish(query, available_now)


def monthly_distinct_users(spark: SparkSession, source: StreamSource, registry_table: DataFrame,
                           target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Exact distinct users per event month: (month, user) pairs are deduplicated in state, then counted."""
    registry = SchemaRegistry.from_table(registry_table, [VALUE_SUBJECT])
    rows = with_event_month(avro_logins_stream(spark, source, registry).where(F.col("decode_error").isNull()))
    pairs = rows.select("month", "user_id").dropDuplicates(["month", "user_id"])
    counts = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("total_logins"))
    query = _start(counts, st.UpsertSink(target), checkpoint, "update", available_now, None)
    return _finish(query, available_now)


DECODED_COLUMNS = ["partition", "offset", "broker_time", "schema_version", "user_id", "timestamp",
                   "browser_info", "country"]


def _quarantine_columns():
    return ["partition", "offset", "broker_time", "value", F.col("decode_error").alias("reason")]


def decoded_records(spark: SparkSession, source: StreamSource, registry_table: DataFrame, target: str,
                    quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append decoded login records to ``target`` and undecodable messages to ``quarantine``."""
    registry = SchemaRegistry.from_table(registry_table, [VALUE_SUBJECT])
    rows = avro_logins_stream(spark, source, registry).withColumn("ok", F.col("decode_error").isNull())
    sink = st.AppendSink(target, quarantine, "ok", DECODED_COLUMNS, _quarantine_columns())
    return _finish(_start(rows, sink, checkpoint, "append", available_now, None), available_now)


JSON_RECORD_COLUMNS = ["partition", "offset", "user_id", "browser_info", "event_time"]


def _json_quarantine_columns():
    return ["partition", "offset", "broker_time", F.make_valid_utf8(F.col("value").cast("string")).alias("value")]


def json_records(spark: SparkSession, source: StreamSource, target: str, quarantine: str,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append typed JSON logins with a usable instant to ``target``, the rest to ``quarantine``."""
    rows = (json_parsed(source.open(spark))
            .withColumn("event_time", jt.written_instant(F.col("ts_text")))
            .withColumn("ok", F.col("event_time").isNotNull()))
    sink = st.AppendSink(target, quarantine, "ok", JSON_RECORD_COLUMNS, _json_quarantine_columns())
    return _finish(_start(rows, sink, checkpoint, "append", available_now, None), available_now)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended by a record job (without its batch folders' ids)."""
    return spark.read.parquet(path).drop("batch_id")
