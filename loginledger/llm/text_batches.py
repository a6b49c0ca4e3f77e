"""Run a Python function over the texts of a table, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary()}
#: Texts handed over together hold about this many bytes, or one longer text.
PART_BYTES = 4_000_000
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package also where it runs from a source folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of about PART_BYTES, unless the session sets a size.

    Spark's own limit of 10,000 rows lets every task hold several copies of some 30 MB of texts.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(PART_BYTES))


def with_fields(schema: StructType, kinds: dict[str, str]) -> StructType:
    """``schema`` followed by new fields, given as SQL type names."""
    new = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))
    return StructType([*schema.fields, *new.fields])


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose values in ``column`` hold about PART_BYTES."""
    step = max(1, int(batch.num_rows * PART_BYTES / max(PART_BYTES, batch.column(column).nbytes)))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def map_texts(docs: DataFrame, text_col: str, keep: Sequence[str], returns: dict[str, str],
              compute: Callable[[list[str | None]], tuple[Sequence[int] | None, Sequence[Sequence]]]) -> DataFrame:
    """The columns ``keep`` of every row beside new columns computed from its text.

    ``compute`` takes the texts of some rows and returns the row each result
    belongs to (None: one result per row, in order) and one sequence for every
    name in ``returns``.  Kept values pass through as they are, NULLs included.
    """
    share_package(docs.sparkSession)
    limit_batches(docs.sparkSession)
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)],
                       F.col(f"`{text_col}`").cast("string").alias("text"))
    kinds = [ARROW_TYPES[kind] for kind in returns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, len(names)):
                owners, columns = compute(part.column(len(names)).to_pylist())
                kept = [part.column(i) for i in range(len(names))]
                if owners is not None:
                    kept = [c.take(pa.array(owners, pa.int64())) for c in kept]
                made = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*kept, *made], [*names, *returns])
        # The worker lives on for other tasks.
        pa.default_memory_pool().release_unused()

    schema = with_fields(StructType(rows.schema.fields[:-1]), returns)
    return rows.mapInArrow(run, schema).toDF(*keep, *returns)
