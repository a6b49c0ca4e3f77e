"""Topic sources and sinks.

A topic is read either from a message broker (``format("kafka")``, options
passed through) or from a file-backed topic: a Parquet dataset with the
broker's envelope columns.  A file-backed topic can be one Parquet file or a
folder of them; as a stream, every new file is a new slice of the topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginledger.model import ENVELOPE_SCHEMA
from loginledger.session import path_kind

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Whole file-backed topic as a batch table (envelope columns)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Batch read of a broker topic; ``options`` go to the Kafka source unchanged."""
    return spark.read.format("kafka").options(**options).load()


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet") and path_kind(spark, stripped) == "file":
        return os.path.dirname(stripped), os.path.basename(stripped)
    return stripped, None


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: StructType | str = ENVELOPE_SCHEMA) -> DataFrame:
    """File-backed topic (or other table of ``schema``) as a stream, from the earliest slice."""
    folder, single = _split_file(spark, path)
    reader = spark.readStream.schema(schema)
    if single:
        reader = reader.option("pathGlobFilter", single)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Broker topic as a stream; defaults to the earliest offsets."""
    opts = {"startingOffsets": "earliest", **options}
    return spark.readStream.format("kafka").options(**opts).load()


def replay_from_offsets(topic: DataFrame, starts: dict[int, int] | DataFrame | None) -> DataFrame:
    """Rows at or after a starting offset per partition; unlisted partitions start at their first offset.

    ``starts`` may be a dict or a DataFrame of (partition, offset) pairs; the
    pairs are few (one per partition), so they are broadcast.
    """
    if starts is None:
        return topic
    spark = topic.sparkSession
    if isinstance(starts, dict):
        starts = spark.createDataFrame([(int(p), int(o)) for p, o in starts.items()],
                                       "partition int, start_offset long")
    else:
        starts = starts.select(F.col("partition").cast("int"), F.col("offset").cast("long").alias("start_offset"))
    joined = topic.join(F.broadcast(starts), "partition", "left")
    return (joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
            .select(*ENVELOPE_COLUMNS))
