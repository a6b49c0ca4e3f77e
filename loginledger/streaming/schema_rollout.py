"""Monthly counts that stay complete while producers move to a new schema.

A producer may use a schema before it is registered.  Such messages wait in a
table of their own, and are counted with the first micro-batch that finds their schema in the registry, which
is read anew for every micro-batch.  Each micro-batch stores what it adds to the counts under
its own number, so one that is repeated after a restart adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.functions.avro import frame_schema_id
from loginledger.model import ENVELOPE_SCHEMA, VALUE_SUBJECT
from loginledger.operators.logins import avro_logins, with_event_month
from loginledger.session import path_kind
from loginledger.sources.registry import SchemaRegistry
from loginledger.sources.topics import ENVELOPE_COLUMNS
from loginledger.streaming.index_service import FolderIndex

ADDED_SCHEMA = "month string, logins long, waited long, batch_id long"
#: Before any message, and after all of them.
BEGINNING, END = dt.datetime(1, 1, 2), dt.datetime(9999, 12, 30)


class RolloutSink:
    """``foreachBatch`` target that counts messages as soon as their schema is known.

    ``read_registry`` gives the registry's current rows; one counts from its ``registered_at`` on.  The time is that of the
    newest message so far.  Everything is kept below ``path``; ``index`` serves the totals.
    """

    def __init__(self, read_registry: Callable[[], DataFrame], path: str, index: FolderIndex):
        self.read_registry, self.path, self.index = read_registry, path, index

    def _stored(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        """What earlier batches stored under ``name``."""
        if not path_kind(spark, f"{self.path}/{name}"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/{name}").where(F.col("batch_id") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.take(batch, batch_id, batch.agg(F.max("timestamp")).first()[0])

    def finish(self, spark: SparkSession, batch_id: int) -> None:
        """Count what still waits, with all schemas that are registered by now."""
        self.take(spark.createDataFrame([], ENVELOPE_SCHEMA), batch_id, END)

    def take(self, batch: DataFrame, batch_id: int, now: dt.datetime | None) -> None:
        spark = batch.sparkSession
        before = self._stored(spark, "times", "time timestamp, batch_id long", batch_id).agg(F.max("time")).first()[0] or BEGINNING
        now = max(now or before, before)
        schemas = self.read_registry().where(F.col("subject") == VALUE_SUBJECT)
        known = schemas.where(F.col("registered_at") <= F.lit(now))
        new = [r[0] for r in known.where(F.col("registered_at") > F.lit(before)).select("schema_id").collect()]

        schema_id = F.when(F.length("value") >= 5, frame_schema_id(F.col("value")))
        waiting = self._stored(spark, "waiting", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENVELOPE_SCHEMA) + ", batch_id long", batch_id)
        released = waiting.where(schema_id.isin(new)).select(*ENVELOPE_COLUMNS)
        unknown = ~F.coalesce(schema_id.isin([r[0] for r in known.select("schema_id").collect()]), F.lit(False))
        # Frames that name no schema at all never will be counted.
        batch.where(unknown & schema_id.isNotNull()).select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/waiting/batch_id={batch_id}")

        added = spark.createDataFrame([], "month string, logins long, waited long")
        if known.limit(1).count():
            registry = SchemaRegistry.from_table(known)
            times = F.broadcast(known.select("schema_id", "registered_at"))
            logins = with_event_month(avro_logins(batch.select(*ENVELOPE_COLUMNS).union(released), registry)).join(times, "schema_id")
            waited = F.count_if(F.col("broker_time") < F.col("registered_at"))
            added = logins.groupBy("month").agg(F.count("*").alias("logins"), waited.alias("waited"))
        added.write.mode("overwrite").parquet(f"{self.path}/added/batch_id={batch_id}")
        spark.createDataFrame([(now,)], "time timestamp").write.mode("overwrite").parquet(f"{self.path}/times/batch_id={batch_id}")

        stored = self._stored(spark, "added", ADDED_SCHEMA, batch_id + 1)
        changed = stored.where(F.col("batch_id") == batch_id).select(F.col("month").alias("changed"))
        totals = stored.join(F.broadcast(changed), stored["month"].eqNullSafe(F.col("changed")), "left_semi").groupBy("month").agg(
            F.sum("logins").alias("total_logins"), F.sum("waited").alias("waited"))
        self.index(totals, batch_id)
