"""Start the monthly index on a long history: one batch for old messages, a stream for the rest.

A partition is handed over at its first message from the chosen time on.  What lies before
is counted once and served at once; the stream begins at the handover offsets and adds its own counts.
Documents always hold the sum of both, so neither the handover time nor a restart changes a total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginledger.model import VALUE_SUBJECT
from loginledger.operators.logins import avro_logins, with_event_month
from loginledger.session import path_kind
from loginledger.sources.registry import SchemaRegistry
from loginledger.streaming.index_service import FolderIndex
from loginledger.streaming.jobs import StreamSource

COUNTS = ("backfilled", "streamed", "total_logins")


def monthly(messages: DataFrame, registry: SchemaRegistry, name: str) -> DataFrame:
    return with_event_month(avro_logins(messages, registry)).groupBy("month").agg(F.count("*").alias(name))


def backfill(topic: DataFrame, registry: SchemaRegistry, handover: dt.datetime, history: str) -> None:
    """Write the handover offsets and the monthly counts of all messages before them to the folder ``history``.

    A partition without a message from ``handover`` on is handed over behind its last one.
    """
    first = F.min(F.when(F.col("timestamp") >= F.lit(handover), F.col("offset")))
    starts = topic.groupBy("partition").agg(F.coalesce(first, F.max("offset") + 1).alias("start"))
    starts.repartition(1).write.mode("overwrite").parquet(f"{history}/starts")
    starts = topic.sparkSession.read.parquet(f"{history}/starts")
    old = topic.join(F.broadcast(starts), "partition").where("offset < start").select(topic.columns)
    monthly(old, registry, "backfilled").repartition(1).write.mode("overwrite").parquet(f"{history}/counts")


def start_after_backfill(spark: SparkSession, topic: DataFrame, source: StreamSource, registry_table: DataFrame, index: FolderIndex,
                         checkpoint: str, history: str, handover: dt.datetime, interval: str = "10 seconds") -> StreamingQuery:
    """Backfill, serve the result, then stream from the handover offsets until stopped.

    ``history`` keeps the backfill.  Started again on the same folders, the service neither repeats it nor moves the
    handover.  Partitions that are new since then are streamed as a whole.
    """
    registry = SchemaRegistry.from_table(registry_table, [VALUE_SUBJECT])
    if not path_kind(spark, f"{history}/counts/_SUCCESS"):
        backfill(topic, registry, handover, history)
    old = spark.read.parquet(f"{history}/counts")
    if not path_kind(spark, checkpoint):
        index(old.select("month", "backfilled", F.lit(0).cast("long").alias("streamed"), F.col("backfilled").alias("total_logins")), -1)

    starts = F.broadcast(spark.read.parquet(f"{history}/starts"))
    rest = source.open(spark).join(starts, "partition", "left").where("start is null or offset >= start")

    def serve(changed: DataFrame, batch_id: int) -> None:
        both = changed.join(F.broadcast(old), changed["month"].eqNullSafe(old["month"]), "left")
        backfilled = F.coalesce("backfilled", F.lit(0))
        index(both.select(changed["month"], backfilled.alias("backfilled"), "streamed", (backfilled + F.col("streamed")).alias("total_logins")), batch_id)

    return (monthly(rest.select(topic.columns), registry, "streamed").writeStream.outputMode("update").foreachBatch(serve)
            .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())
