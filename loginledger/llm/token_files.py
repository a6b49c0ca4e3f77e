"""Token files: frequency-ranked ids in byte-aligned variable-length codes.

The ids of a corpus are replaced by their rank of frequency, so that common
ones are small.  A rank takes one to four bytes.  The lengths stand apart from
the bytes: a control byte holds those of four ids, two bits each.  A folder of
token files holds ``ranks`` (one row: the ids in order of frequency) and
``documents`` (rows in ascending order of document id across its files).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.llm.storage import materialise
from loginledger.llm.text_batches import map_texts, parts, with_fields
from loginledger.llm.token_cache import word_encoder

END_ID = 2
#: Byte lengths of the four ids that each control byte describes.
CODE_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit numbers."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    used = np.arange(4) <= extra[:, None]
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[:len(ranks)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`encode_ranks` has written."""
    lengths = CODE_LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").reshape(-1)


def stored_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each row, whose bytes hold numbers of the row's ``width``."""
    return [np.frombuffer(ids.as_buffer(), dtype=f"<u{width}")
            for width, ids in zip(batch.column("width").to_pylist(), batch.column("ids"))]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every whole text, append ``end_id`` and write token files to ``folder``.

    A NULL or empty text has its end id alone.  NULL ids come first; rows that
    repeat an id lie side by side.  ``folder`` must not hold token files yet.
    """
    spark = docs.sparkSession

    def tokenise(texts: list[str | None]):
        encoded = [np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(end_id)) for ids in word_encoder(tokenizer_file).encode(texts)]
        widths = [2 if ids.max() < 1 << 16 else 4 for ids in encoded]
        return None, (widths, [ids.astype(f"<u{width}").tobytes() for width, ids in zip(widths, encoded)])

    rows = map_texts(docs, text_col, [id_col], {"width": "int", "ids": "binary"}, tokenise).toDF("id", "width", "ids")
    tokens = materialise(rows, "token-ids", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for part in parts(batch, 1):
                found = np.bincount(np.concatenate(stored_ids(part)), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counted = tokens.select("width", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    by_frequency = [r["token"] for r in counted.orderBy(F.desc("n"), "token").collect()]  # the vocabulary at most
    spark.createDataFrame([(by_frequency,)], "ids array<long>").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(by_frequency, default=0) + 1, dtype=np.uint32)
    rank_of[by_frequency] = np.arange(len(by_frequency))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in parts(batch, 2):
                ids = stored_ids(part)
                control, data = zip(*(encode_ranks(rank_of[x]) for x in ids))
                counts = np.array([len(x) for x in ids], dtype=np.int64)
                ends = start + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts), pa.array(control, pa.binary()), pa.array(data, pa.binary()),
                     pa.array(np.full(len(ids), file, dtype=np.int64)), pa.array(ends - counts)],
                    ["id", "n_tokens", "control", "data", "file", "start_in_file"])
                start = int(ends[-1])

    schema = with_fields(tokens.select("id").schema, {"n_tokens": "long", "control": "binary", "data": "binary",
                                                      "file": "long", "start_in_file": "long"})
    # Sorted before they are encoded: range partitioning samples its input, which would encode everything twice.
    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (32-bit, as bytes)."""
    stored = spark.read.parquet(f"{folder}/documents")
    [(by_frequency,)] = spark.read.parquet(f"{folder}/ranks").collect()
    id_of = np.array(by_frequency, dtype="<u4")
    before, total = {}, 0
    for file, n in sorted(stored.groupBy("file").agg(F.sum("n_tokens")).collect()):  # one row per file
        before[file], total = total, total + n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 3):
                counts = part.column("n_tokens").to_pylist()
                ids = [id_of[decode_ranks(c.as_py(), d.as_py(), n)].tobytes()
                       for c, d, n in zip(part.column("control"), part.column("data"), counts)]
                starts = [before[f] + s for f, s in zip(part.column("file").to_pylist(), part.column("start_in_file").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(starts, pa.int64()), part.column("n_tokens"), pa.array(ids, pa.binary())],
                    ["id", "start", "n_tokens", "ids"])

    schema = with_fields(stored.select("id").schema, {"start": "long", "n_tokens": "long", "ids": "binary"})
    return stored.select("id", "n_tokens", "control", "data", "file", "start_in_file").mapInArrow(decode, schema)


def id_checksums(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens`` and ``ids_crc32`` of decoded token files."""
    return tokens.select(F.col("id").alias(id_col), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
