"""Exact duplicates by distributed most-significant-digit radix partitioning.

A document is read as its length followed by its bytes.  Every level splits
the groups left open by the next, wider block of bytes; a group is finished
once it holds one document or its bytes have ended.  Bytes are compared
themselves, so equality rests on no digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.llm.shingle_join import marked
from loginledger.llm.storage import materialise

FIRST_BLOCK = 32
SECOND_BLOCK = 4096
BLOCK_GROWTH = 32


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: the duplicate group it belongs to and whether it stays.

    Returns ``id_col``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and the columns named in ``carry`` (which may include the text).
    Of equal texts the row with the largest id stays.  A NULL text equals an
    empty one; NULL ids rank lowest; of rows that repeat the largest id exactly
    one stays.  An empty table gives an empty result.

    Texts whose length and first bytes no other text has are neither shuffled nor
    stored.  Groups of copies are counted before they are shuffled, and the counts are
    written out before they are joined back.  Both sides of such a join are
    plain shuffles with one row per group on one of them, so a group that holds
    much of the table is split by adaptive skew handling.
    """
    body = F.coalesce(F.col("body"), F.lit("")).cast("binary")
    extra = [c for c in carry if c != text_col]
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("body"),
        F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(extra)]).alias("carried"))
    rows = rows.withColumns({"size": F.length(body), "digit": F.substring(body, 1, FIRST_BLOCK)})

    key = F.xxhash64("size", "digit")
    shared = materialise(rows.groupBy("size", "digit").agg(F.count("*").alias("n"))
                         .where("n > 1").select("size", "digit", F.lit(True).alias("open")), "radix-groups")
    rows = marked(rows.withColumn("key", key), "key", shared.select(key))
    first = rows.where("asked").join(shared.hint("merge"), ["size", "digit"], "left")
    ended_body = F.col("body") if text_col in carry else F.lit(None).cast("string")
    level = materialise(first.select(
        "id", "carried", "size", F.coalesce("open", F.lit(False)).alias("open"),
        F.monotonically_increasing_id().alias("row"),
        F.when(F.col("open"), F.col("body")).otherwise(ended_body).alias("body"),
        F.when(F.col("open"), F.concat_ws(":", "size", F.base64("digit"))).alias("group")), "radix")

    def single(ended: DataFrame) -> DataFrame:
        return ended.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                            F.lit(True).alias("kept"), "carried", ended_body.alias("body"))

    finished = [single(rows.where("not asked")), single(level.where("not open"))]

    start, width = FIRST_BLOCK, SECOND_BLOCK
    still_open = level.where("open")
    while not still_open.isEmpty():
        rows = still_open.select("id", "carried", "size", "row", "body", "group",
                                 F.substring(body, start + 1, width).alias("digit"))
        groups = materialise(rows.groupBy("group", "digit").agg(
            F.count("*").alias("n"), F.max(F.struct("id", "row")).alias("keeper")), "radix-groups")
        start, width = start + width, width * BLOCK_GROWTH
        split = rows.join(groups.hint("merge"), ["group", "digit"])
        more = (F.col("n") > 1) & (F.col("size") > start)
        level = materialise(split.select(
            "id", "carried", "size", "row", "n", "keeper", more.alias("open"),
            F.when(more, F.col("body")).otherwise(ended_body).alias("body"),
            F.col("keeper.row").cast("string").alias("group")), "radix")
        finished.append(level.where("not open").select(
            "id", F.col("keeper.id").alias("keep_id"), F.col("n").alias("group_size"),
            (F.col("row") == F.col("keeper.row")).alias("kept"), "carried", "body"))
        still_open = level.where("open")

    result = reduce(DataFrame.unionByName, finished)
    carried = {c: F.col(f"carried.c{i}") for i, c in enumerate(extra)} | {text_col: F.col("body")}
    return result.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                         *[carried[c].alias(c) for c in carry])


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a larger id repeats."""
    others = [c for c in docs.columns if c != id_col]
    marks = {c: f"kept_column_{i}" for i, c in enumerate(others)}
    renamed = docs.select(F.col(id_col), *[F.col(c).alias(marks[c]) for c in others])
    kept = exact_duplicates(renamed, id_col, marks[text_col], list(marks.values())).where("kept")
    return kept.select(*[F.col(marks.get(c, c)).alias(c) for c in docs.columns])
