"""Near duplicates by fingerprints that differ in a few bits at most, compared exactly.

Every distinct fingerprint is compared by exclusive-or and bit count with all
that can be near it.  Two fingerprints within the radius agree on at least one of
RADIUS + 1 slices of their bits, so those with an equal slice form a bucket.  A
bucket is sorted by population count and cut into tiles; pairs of tiles
whose population counts lie further apart than the radius are skipped.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.llm.components import connected_components
from loginledger.llm.storage import materialise
from loginledger.llm.text_batches import map_texts, share_package

WORDS = 3
SEED = 42
#: Fingerprints that differ in this many bits or fewer are linked.
RADIUS = 2
#: Shingles whose bits are summed at once.
SHINGLES = 50_000
#: Fingerprints compared with each other in one step.
TILE = 512
#: A bucket with more fingerprints than this is split into parts, and each pair of parts is a task's work.
BUCKET_ROWS = 8192
#: Fingerprints that one task compares, bucket by bucket.
BLOCK_ROWS = 400_000


def bit_majority(text: str | None) -> int:
    """Fingerprint of a text: the bits set in over half of its shingles' hashes, as a signed number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[min(WORDS, len(words)) - 1:] if words else []
    starts = [0, *ends]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), SHINGLES):
        hashes = [xxhash.xxh64_intdigest(joined[s:e - 1], SEED)
                  for s, e in zip(starts[at:at + SHINGLES], last[at:at + SHINGLES])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` of every text; one without words has fingerprint 0."""
    return map_texts(docs, text_col, [id_col], {"fingerprint": "long"}, lambda texts: (None, [[bit_majority(t) for t in texts]]))


def bit_slices(radius: int) -> list[int]:
    """Masks of ``radius`` + 1 slices that cover all 64 bits, as signed numbers."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``n`` items that connect the same items as ``a, b`` do, fewer than ``n``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(n))
            return moved, label[moved]


def near_in_bucket(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket within ``radius``; ``prints`` rise in population count."""
    ones = np.bitwise_count(prints).astype(np.int64)
    a = b = np.zeros(0, dtype=np.int64)
    for s in range(0, len(prints), TILE):
        own = prints[s:s + TILE]
        most = ones[s:s + TILE][-1] + radius
        found = [(a, b)]
        for t in range(s, len(prints), TILE):
            if ones[t] > most:
                break
            near = np.bitwise_count(own[:, None] ^ prints[None, t:t + TILE]) <= radius
            x, y = np.nonzero(near)
            found.append((x + s, y + t))
        a, b = spanning_links(*(np.concatenate(side) for side in zip(*found)), len(prints))
    return prints[a], prints[b]


def near_links(prints: DataFrame) -> DataFrame:
    """``a, b``: links that connect all distinct ``fingerprint`` values within the radius of each other."""
    share_package(prints.sparkSession)
    slices = F.array(*[F.struct(F.lit(i).alias("slice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                       for i, mask in enumerate(bit_slices(RADIUS))])
    rows = materialise(prints.select("fingerprint", F.explode(slices).alias("s"))
                       .select("fingerprint", F.xxhash64("s.slice", "s.bits").alias("bucket")), "buckets")
    wide = materialise(rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_ROWS)
                       .select("bucket", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("parts")), "wide-buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    rows = (rows.join(wide, "bucket", "left").select("fingerprint", "bucket", own.alias("own"), F.explode(others).alias("other"))
            .select("fingerprint", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    blocks = math.ceil((rows.count() + 1) / BLOCK_ROWS)

    def compare(table: pa.Table) -> pa.Table:
        values, buckets = (table.column(c).to_numpy() for c in ("fingerprint", "bucket"))
        values = values.view(np.uint64)
        order = np.lexsort((np.bitwise_count(values), buckets))
        values, buckets = values[order], buckets[order]
        edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True])
        several = np.flatnonzero(np.diff(edges) > 1)
        links = [near_in_bucket(values[edges[i]:edges[i + 1]]) for i in several.tolist()]
        a, b = (np.concatenate([np.zeros(0, dtype=np.uint64), *side]).view(np.int64) for side in (list(zip(*links)) or [[], []]))
        return pa.table({"a": a, "b": b})

    return (rows.withColumn("block", F.pmod("bucket", F.lit(blocks))).groupBy("block").applyInArrow(compare, "a long, b long"))


def link_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by fingerprints that differ in two bits or fewer.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that links reach.  A text's shingles are its runs of three words, repeats included,
    or all its words if there are fewer; words are runs of characters other than ASCII white
    space, with A to Z in lower case.  Texts that are NULL or without words have fingerprint
    zero and are linked like any other.  A row with a NULL id takes part and gets its component's id;
    rows that repeat an id are treated by their own texts.  No documents give no rows.
    """
    prints = materialise(fingerprints(docs, id_col, text_col).toDF("id", "fingerprint"), "fingerprints")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    labels = connected_components(materialise(near_links(distinct), "near-fingerprints")).toDF("fingerprint", "label")
    labelled = materialise(distinct.join(labels, "fingerprint", "left")
                           .withColumn("label", F.coalesce("label", "fingerprint")), "labelled-fingerprints")
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    found = materialise(labelled.join(least, "label").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(found, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
