"""Alerts for outbox records that did not reach the topic before their deadline.

One stream reads the outbox and the topic together.  Every micro-batch writes a single folder that holds its
alerts, the records that still wait, and the latest arrivals, which the next micro-batch reads.  A batch
that is repeated after a restart replaces its own folder, so no alert is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.model import VALUE_SUBJECT
from loginledger.session import use_utc
from loginledger.sources.registry import SchemaRegistry
from loginledger.streaming import jobs

LOGIN = ["user_id", "timestamp", "browser_info", "country"]
RECORD_SCHEMA = "seq long, user_id int, timestamp long, browser_info string, country string, created_at timestamp"
WATCHED_SCHEMA = f"{RECORD_SCHEMA}, arrived timestamp, due timestamp"
DEADLINE_SECONDS = 300
#: How long arrivals are kept for records that are read after them.
KEEP_SECONDS = 86_400


class DeliveryWatch:
    """``foreachBatch`` target that sorts records into delivered, waiting and missed ones."""

    def __init__(self, target: str, keep: int = KEEP_SECONDS):
        self.target, self.keep = target.rstrip("/"), keep

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id:
            before = batch.sparkSession.read.schema(f"{WATCHED_SCHEMA}, part string").parquet(f"{self.target}/batch_id={batch_id - 1}")
            rows = rows.unionByName(before.where("part != 'missed'").drop("part"))
        rows = rows.persist()
        try:
            clock, sent = rows.agg(F.unix_micros(F.max("arrived")), F.unix_micros(F.max("created_at"))).first()
            arrivals, records = rows.where("arrived is not null").distinct(), rows.where("due is not null")
            logins = arrivals.select(*[F.col(c).alias(f"arrived_{c}") for c in LOGIN], F.col("arrived").alias("at"))
            delivered = F.col("at").between(F.col("created_at"), F.col("due"))
            for c in LOGIN:
                delivered = delivered & (F.col(c) == F.col(f"arrived_{c}"))
            late = F.unix_micros("due") < F.lit(clock)
            undelivered = records.join(logins, delivered, "left_anti").withColumn("part", F.when(late, "missed").otherwise("waiting"))
            if clock is not None and sent is not None:
                arrivals = arrivals.where(F.unix_micros("arrived") >= min(clock, sent) - self.keep * 1_000_000)
            (undelivered.unionByName(arrivals.withColumn("part", F.lit("arrival")))
             .write.mode("overwrite").partitionBy("part").parquet(f"{self.target}/batch_id={batch_id}"))
        finally:
            rows.unpersist()


def watch_deliveries(spark: SparkSession, outbox: DataFrame, source: jobs.StreamSource, registry_table: DataFrame, target: str,
                     checkpoint: str, deadline: int = DEADLINE_SECONDS, keep: int = KEEP_SECONDS, available_now: bool = True):
    """Report every record of the stream ``outbox`` without an equal login on the topic within ``deadline`` seconds.

    A record is missed once the topic holds a message from after its deadline; a later arrival does not withdraw
    the alert.  Topic partitions should be read at about the same pace, and records no more than ``keep``
    seconds behind the topic.  Records without a creation time, or with a NULL field, cannot be
    delivered; the former are left out.
    """
    use_utc(spark)
    registry = SchemaRegistry.from_table(registry_table, [VALUE_SUBJECT])
    none = F.lit(None)
    due = F.timestamp_micros(F.unix_micros("created_at") + deadline * 1_000_000)
    records = outbox.select("seq", *LOGIN, "created_at", none.cast("timestamp").alias("arrived"), due.alias("due"))
    usable = F.col("decode_error").isNull()
    # Undecodable messages deliver nothing, but they show how far the topic has been read.
    arrivals = jobs.avro_logins_stream(spark, source, registry).select(
        none.cast("long").alias("seq"), *[F.when(usable, F.col(c)).alias(c) for c in LOGIN],
        none.cast("timestamp").alias("created_at"), F.col("broker_time").alias("arrived"), none.cast("timestamp").alias("due"))
    return jobs.run(records.unionByName(arrivals), DeliveryWatch(target, keep), checkpoint, "append", available_now)


def read_missed(spark: SparkSession, target: str) -> DataFrame:
    """``seq``, the record's login, ``created_at`` and ``due`` of every alert."""
    stored = spark.read.schema(f"{WATCHED_SCHEMA}, batch_id long, part string").parquet(target)
    return stored.where("part = 'missed'").select("seq", *LOGIN, "created_at", "due")
