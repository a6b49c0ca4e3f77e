"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginledger.session import scratch_path


def materialise(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared scratch folder and read it back.

    The returned table has no lineage: the loss of an executor, or a second
    use, never recomputes what is behind it.
    """
    path = f"{scratch_path(df.sparkSession, name)}/rows"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
