"""A keyed serving table kept as a write log of Parquet batches.

Each write stores its rows under ``<path>/batch_id=<n>/`` with the time of the
write.  Writing batch ``n`` again replaces that folder, so a micro-batch that
is replayed after a restart changes nothing.  The current document of a key
is its row with the highest ``batch_id`` (then the latest ``written_at``,
then the largest total), so keys a batch does not touch keep their document.
Totals are stored as absolute values and never incremented in place.

Readers take the current documents with one aggregation per key; ``compact``
writes them out as a table with one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE = "total_logins"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of documents; replaces an earlier write of the same batch."""
    (df.withColumn("written_at", F.current_timestamp())
       .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}"))


def replace_all(df: DataFrame, path: str, batch_id: int = 0) -> None:
    """Replace the whole table with one batch of documents."""
    (df.withColumn("written_at", F.current_timestamp()).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").partitionBy("batch_id").parquet(path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All document writes, with ``batch_id`` as a long."""
    return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))


def current_documents(log: DataFrame, keys: list[str], value: str = VALUE) -> DataFrame:
    """Latest document per key; NULL is a key like any other."""
    latest = F.max(F.struct("batch_id", "written_at", value))
    return (log.groupBy(*keys).agg(latest.alias("doc"))
            .select(*keys, F.col(f"doc.{value}").alias(value), F.col("doc.batch_id").alias("batch_id")))


def read_current(spark: SparkSession, path: str, keys: list[str], value: str = VALUE) -> DataFrame:
    return current_documents(read_log(spark, path), keys, value)


def compact(current: DataFrame, path: str) -> None:
    """Write the current documents as a table with one row per key."""
    current.write.mode("overwrite").parquet(path)


class UpsertSink:
    """``foreachBatch`` target: each micro-batch upserts the keys it changed."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id)


class AppendSink:
    """``foreachBatch`` target that appends rows idempotently, split by a predicate.

    Rows where ``is_good`` holds go to ``path``; others go to ``quarantine``.
    Each batch replaces its own folder in both tables.
    """

    def __init__(self, path: str, quarantine: str, is_good: str, good_columns: list[str],
                 bad_columns: list[str]):
        self.path, self.quarantine = path, quarantine
        self.is_good, self.good_columns, self.bad_columns = is_good, good_columns, bad_columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col(self.is_good)).select(*self.good_columns)
            bad = batch.where(~F.col(self.is_good)).select(*self.bad_columns)
            good.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/batch_id={int(batch_id)}")
            bad.write.mode("overwrite").parquet(f"{self.quarantine.rstrip('/')}/batch_id={int(batch_id)}")
        finally:
            batch.unpersist()
