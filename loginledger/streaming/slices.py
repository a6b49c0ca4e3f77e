"""Feed a stored topic to a stream slice by slice, in order of arrival.

A topic dump holds years of messages in files of any order.  ``slice_topic`` deals it
out by arrival time in one parallel write, and ``feed`` then hands the slices over
one after another, by renaming a slice's folder into the folder that the stream watches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.session import scratch_path
from loginledger.sources.topics import ENVELOPE_COLUMNS


def arrival_slice(cuts: Sequence[dt.datetime] | None = None) -> Column:
    """Name of a message's slice, sorted by time: its calendar month, or the number of ``cuts`` reached."""
    if cuts is None:
        return F.date_format("timestamp", "yyyyMM")
    reached = sum(((F.col("timestamp") >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    return F.lpad(reached.cast("string"), 6, "0")


def slice_topic(topic: DataFrame, cuts: Sequence[dt.datetime] | None = None) -> str:
    """Write the topic in slices to a new folder and return its path."""
    path = scratch_path(topic.sparkSession, "topic-slices")
    topic.select(*ENVELOPE_COLUMNS, arrival_slice(cuts).alias("slice")).write.partitionBy("slice").parquet(path)
    return path


def feed(spark: SparkSession, slices: str, watched: str) -> Iterator[str]:
    """Move the folders of ``slice_topic`` into ``watched``, in order, and yield each slice's name once it is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(slices).getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path(watched))
    names = sorted(f.getPath().getName() for f in system.listStatus(path(slices)) if f.isDirectory())
    for name in names:
        label = name.removeprefix("slice=")
        if not system.rename(path(f"{slices}/{name}"), path(f"{watched}/slice-{label}")):
            raise OSError(f"could not move {name} to {watched}")
        yield label


def watched_files(watched: str) -> str:
    """The path to stream from."""
    return f"{watched}/slice-*"
