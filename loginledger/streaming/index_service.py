"""A service that keeps an index of monthly login totals current.

The service reads the topic from its earliest offset, takes up new messages at a
chosen interval and runs until it is stopped.  After every micro-batch it
replaces the documents of the months that changed, with the month as document id
and the absolute total as content.  A micro-batch that is repeated after a restart
therefore writes the same documents again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loginledger.streaming import jobs

DOCUMENT_ID = "month"


@dataclass
class FolderIndex:
    """An index kept as a Parquet folder with one stored document per month.

    Every month has a folder of its own.  A write replaces the folders of its
    months and leaves the others, so nothing superseded stays behind, and the index
    never grows beyond one document a month.
    """
    path: str
    counts: tuple[str, ...] = ("total_logins",)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        # One task writes the few documents. coalesce(1) would have it do all of the counting before them as well.
        (changed.select(*self.counts, DOCUMENT_ID).repartition(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DOCUMENT_ID).parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored documents; NULL is the month of logins whose time no calendar holds."""
        schema = ", ".join([*(f"{c} long" for c in self.counts), f"{DOCUMENT_ID} string"])
        return spark.read.schema(schema).parquet(self.path).select(DOCUMENT_ID, *self.counts)


@dataclass
class ConnectorIndex:
    """An external index reached through a Spark connector.

    ``options`` go to the connector unchanged: connection settings, and the option by
    which it takes the column ``month`` as document id, so that a write replaces
    the month's earlier document.
    """
    format: str
    options: dict[str, str] = field(default_factory=dict)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.select(DOCUMENT_ID, "total_logins").write.format(self.format).options(**self.options).mode("append").save()


def start_index_service(spark: SparkSession, source: jobs.StreamSource, registry_table: DataFrame,
                        index: FolderIndex | ConnectorIndex, checkpoint: str, interval: str = "10 seconds") -> StreamingQuery:
    """Start the service and return its running query; ``stop()`` ends it.

    Started again on the same checkpoint and index, it resumes behind the last
    message that it counted.
    """
    counts = jobs.monthly_totals(spark, source, registry_table)
    return (counts.writeStream.outputMode("update").foreachBatch(index).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
