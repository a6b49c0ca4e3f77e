"""Output edges: connector pass-throughs, whole-table overwrite and previews.

The serving table in ``serving_table`` is the tested target.  When a search
index or other connector is the target instead, these functions hand the
same DataFrames to ``format(...)`` with the caller's options unchanged
(connection settings and credentials come from the caller, never from code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def overwrite(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Replace the whole target with ``df`` (no key)."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if target:
        writer.save(target)
    else:
        writer.save()


def upsert_to_connector(counts: DataFrame, fmt: str, options: dict[str, str], checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Stream update-mode rows to a connector that upserts by a key option (e.g. a document id field)."""
    writer = (counts.writeStream.outputMode("update").format(fmt).options(**options)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def preview(df: DataFrame, n: int = 20, schema: bool = False) -> None:
    """Print the first ``n`` rows (and optionally the schema) of a batch table."""
    if schema:
        df.printSchema()
    df.show(n, truncate=False)


def console(df: DataFrame, checkpoint: str, output_mode: str = "update") -> StreamingQuery:
    """Print each micro-batch of a stream."""
    return (df.writeStream.outputMode(output_mode).format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint).start())
