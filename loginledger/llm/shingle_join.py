"""Documents that share most of their word shingles, by a blocked sparse matrix product.

The incidence matrix has a row for every distinct shingle set and a column for
every shingle.  Its product with its own transpose counts how many shingles two
sets share.  Sets of sizes n and m are similar only if they share at least
3/7 (n + m) shingles, so it is enough to multiply the first columns of each
row, in an order that puts frequent columns last.  Columns are dealt to blocks;
a block is multiplied within one task.

Groups never yield all their pairs.  In every column each set is first compared
with one leader.  What is similar is merged, and only sets of the same column
that are still in different components are compared in a second step.  Pairs are held
against the size-derived bound by small sketches first, which lose no similar
pair; only the texts of the pairs that are left travel and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginledger.llm.components import connected_components
from loginledger.llm.shingles import chunks, mix, shingle_sets
from loginledger.llm.storage import materialise
from loginledger.llm.text_batches import map_texts, parts

#: Columns found this often among the texts of one chunk are reported as frequent.
FREQUENT_IN_CHUNK = 4
#: So many frequent columns are ordered by how frequent they are; this only affects speed.
MAX_FREQUENT = 100_000
#: Columns with more sets than this are spread over tasks instead of being multiplied in one.
WIDE = 200
#: Entries of the matrix that one block holds on average.
BLOCK_ENTRIES = 500_000
#: Bits of the filter that keeps texts nobody asks for out of a shuffle; it takes 64 of them a row.
FILTER_BITS = 1 << 24
#: Two sets a and b are similar if 7 * |a & b| >= 3 * (|a| + |b|), that is, at a Jaccard index of 0.75.
SHARE = (3, 7)


def least_overlap(n, m):
    """Shingles that sets of sizes ``n`` and ``m`` must share to be similar."""
    return -(-SHARE[0] * (n + m) // SHARE[1])


def prefix_length(n):
    """Leading entries of a set of size ``n`` that are multiplied.

    A similar set lacks at most a quarter of all entries.  Half as many again are
    taken, so that more than an eighth of ``n`` must be shared among them.
    """
    return n // 4 + n // 8 + 1


def set_keys(owners: np.ndarray, hashes: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, key) of every text's shingle set; the 64-bit key stands for the set."""
    sizes = np.bincount(owners, minlength=n_texts)
    keys = np.zeros(n_texts, dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        keys[filled] = mix(np.add.reduceat(mix(hashes), (np.cumsum(sizes) - sizes)[filled]))
    return sizes, keys.view(np.int64)


def describe_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per document (``id, row_key, size, key``) and rows of frequent columns (``column, n``)."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))

    def describe(texts: list[str | None]):
        out: list[list] = [[], [], [], [], []]
        for first, held in chunks(texts):
            owners, hashes = shingle_sets(held)
            described = [x.tolist() for x in set_keys(owners, hashes, len(held))]
            columns, counts = np.unique(hashes, return_counts=True)
            often = counts >= FREQUENT_IN_CHUNK
            columns, counts = columns[often].view(np.int64).tolist(), counts[often].tolist()
            out[0] += [*range(first, first + len(held)), *[first] * len(columns)]
            for values, extra in zip(out[1:3], described):
                values += [*extra, *[None] * len(columns)]
            out[3] += [*[None] * len(held), *columns]
            out[4] += [*[None] * len(held), *counts]
        return out[0], out[1:]

    return map_texts(rows, "text", ["id", "row_key"],
                     {"size": "long", "key": "long", "column": "long", "n": "long"}, describe)


def matrix_blocks(docs: DataFrame, text_col: str, frequent: dict[int, int], blocks: int) -> DataFrame:
    """The leading entries of every set, packed by block of columns: ``block, entries``.

    Very frequent columns are dealt to negative blocks, whatever their hash.
    """
    known = np.array(sorted(frequent), dtype=np.int64)
    often = np.array([frequent[c] for c in known.tolist()], dtype=np.int64)

    def split(texts: list[str | None]):
        out: list[list] = [[], []]
        for first, held in chunks(texts):
            owners, hashes = shingle_sets(held)
            sizes, keys = set_keys(owners, hashes, len(held))
            distinct = np.zeros(len(held), dtype=bool)
            distinct[np.unique(keys, return_index=True)[1]] = True
            columns, times = hashes.view(np.int64), np.zeros(len(hashes), dtype=np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, columns), len(known) - 1)
                times = np.where(known[at] == columns, often[at], 0)
            order = np.lexsort((columns, times, owners))
            owners, columns, times = owners[order], columns[order], times[order]
            position = np.arange(len(owners)) - (np.cumsum(sizes) - sizes)[owners]
            leading = (position < prefix_length(sizes[owners])) & distinct[owners]
            owners, columns, times, position = owners[leading], columns[leading], times[leading], position[leading]
            block = np.where(times > WIDE, -1 - owners % blocks, ((columns.view(np.uint64) >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64))
            order = np.argsort(block, kind="stable")
            entries = np.stack([columns, keys[owners], sizes[owners], position], axis=1)[order]
            found, starts = np.unique(block[order], return_index=True)
            out[0] += found.tolist()
            out[1] += [_pack(b, x) for b, x in zip(found.tolist(), np.split(entries, starts[1:]))]
        return [0] * len(out[0]), out

    return map_texts(docs, text_col, [], {"block": "long", "entries": "binary"}, split)


def _pack(block: int, entries: np.ndarray) -> bytes:
    """Entries (column, set, size, position) in order of sets, with each set written once.

    A block holds few enough columns for half of their hash to tell them apart;
    two that look alike only make more candidates.  Positions matter for very
    frequent columns alone.
    """
    starts = np.flatnonzero(np.r_[True, entries[1:, 1] != entries[:-1, 1]])
    head = [np.array([len(entries), len(starts)], dtype="<u4"), entries[starts, 1],
            entries[starts, 2].astype("<u4"), np.diff(np.r_[starts, len(entries)]).astype("<u4")]
    columns = [entries[:, 0].astype("<u4")] if block >= 0 else [np.ascontiguousarray(entries[:, 0]), entries[:, 3].astype("<u4")]
    return b"".join(x.tobytes() for x in head + columns)


def _unpack(block: int, data: bytes) -> np.ndarray:
    n, m = np.frombuffer(data, "<u4", 2).tolist()
    keys = np.frombuffer(data, "<i8", m, 8)
    sizes, times = np.frombuffer(data, "<u4", 2 * m, 8 + 8 * m).reshape(2, m)
    at = 8 + 16 * m
    if block >= 0:
        columns, positions = np.frombuffer(data, "<u4", n, at) + np.int64((block + 1) << 32), np.zeros(n, dtype=np.int64)
    else:
        columns, positions = np.frombuffer(data, "<i8", n, at), np.frombuffer(data, "<u4", n, at + 8 * n)
    return np.stack([columns, np.repeat(keys, times), np.repeat(sizes, times), positions], axis=1)


ENTRY_FIELDS = ("column", "key", "size", "position", "shared")


def multiply_block(block: int, packed: list[bytes]) -> np.ndarray:
    """Rows of ENTRY_FIELDS for the columns of a block that several sets share.

    Columns of the same sets are kept once and named after them, so that other
    blocks call them the same.
    A further row per set, with column 0, counts its shared columns.  All
    columns of negative blocks count as shared.
    """
    entries = np.concatenate([_unpack(block, x) for x in packed])
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
    entries = entries[np.r_[True, (entries[1:, :2] != entries[:-1, :2]).any(axis=1)]]
    starts = np.flatnonzero(np.r_[True, entries[1:, 0] != entries[:-1, 0]])
    count = np.diff(np.r_[starts, len(entries)])
    held = np.repeat(count if block >= 0 else np.full(len(count), WIDE + 1), count)
    members = np.add.reduceat(mix(entries[:, 1].view(np.uint64)), starts)
    first = np.zeros(len(starts), dtype=bool)
    first[np.unique(members, return_index=True)[1]] = True
    if block >= 0:
        kept = entries[(held > 1) & np.repeat(first, count)]
        kept[:, 0] = np.repeat(mix(members), count)[(held > 1) & np.repeat(first, count)].view(np.int64)
    else:
        kept = entries
    keys, at, times = np.unique(entries[held > 1, 1], return_index=True, return_counts=True)
    sizes = entries[held > 1, 2][at]
    zeros = np.zeros_like(keys)
    return np.concatenate([np.pad(kept, ((0, 0), (0, 1))), np.stack([zeros, keys, sizes, zeros, times], axis=1)])


def shared_columns(blocks: DataFrame) -> DataFrame:
    def multiply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = multiply_block(key[0].as_py(), table.column("entries").to_pylist())
        return pa.table({name: rows[:, i] for i, name in enumerate(ENTRY_FIELDS)})

    return blocks.groupBy("block").applyInArrow(multiply, ", ".join(f"`{name}` long" for name in ENTRY_FIELDS))


def parity_sketch(hashes: np.ndarray) -> bytes:
    """About one bit per shingle: whether an odd number of them falls on it."""
    bits = max(64, 1 << (len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: bytes, n: int, b: bytes, m: int) -> bool:
    """False only if sets of sizes ``n`` and ``m`` with these sketches differ in too many shingles.

    Each shingle that one set lacks changes one bit at most.
    """
    if len(a) > len(b):
        a, b = b, a
    x, y, bits = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while bits > 8 * len(a):
        bits //= 2
        y = (y >> bits) ^ (y & ((1 << bits) - 1))
    return (x ^ y).bit_count() <= n + m - 2 * least_overlap(n, m)


def set_sketches(texts: DataFrame) -> DataFrame:
    """``key, size, sketch`` of every text."""
    def sketch(held_texts: list[str | None]):
        out: list[list] = [[], []]
        for _, held in chunks(held_texts):
            owners, hashes = shingle_sets(held)
            for own in np.split(hashes, np.searchsorted(owners, np.arange(1, len(held)))):
                out[0].append(len(own))
                out[1].append(parity_sketch(own))
        return None, out

    return map_texts(texts, "text", ["key"], {"size": "long", "sketch": "binary"}, sketch)


def within_bound(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` without those whose sketches show that they share too few shingles."""
    both = pairs
    for side in ("a", "b"):
        both = both.join(sketches.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"),
                                         F.col("sketch").alias(f"sketch_{side}")), side)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(i).to_pylist() for i in range(2, 6))
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(*x) for x in zip(*sides)], pa.bool_()))

    return both.select("a", "b", "sketch_a", "size_a", "sketch_b", "size_b").mapInArrow(check, "a long, b long")


def marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``asked``, false for most of those whose ``column`` is not in the one column of ``wanted``.

    However many values are wanted, the filter never has more than FILTER_BITS / 64 rows.
    """
    def word(name: str) -> Column:
        return F.floor(F.pmod(name, F.lit(FILTER_BITS)) / 64)

    def bit(name: str) -> Column:
        return F.pmod(name, F.lit(64)).cast("int")

    marks = wanted.toDF("value").groupBy(word("value").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit("value"))).alias("bits"))
    return (rows.withColumn("word", word(column)).join(F.broadcast(marks), "word", "left")
            .select(*rows.columns, F.coalesce(F.getbit("bits", bit(column)) == 1, F.lit(False)).alias("asked")))


def asked_for(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in the one column of ``wanted``.

    This keeps them out of the shuffle of a join.
    """
    return marked(rows, column, wanted).where("asked").select(*rows.columns)


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (keys ``a``, ``b``) whose shingle sets are similar.

    ``texts`` has one text per key.
    """
    texts = asked_for(texts, "key", pairs.select(F.explode(F.array("a", "b"))))
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 3):
                sides = [part.column(i).dictionary_encode() for i in (2, 3)]
                sets = []
                for side in sides:
                    own = []
                    for _, held in chunks(side.dictionary.to_pylist()):
                        owners, hashes = shingle_sets(held)
                        own += np.split(hashes, np.searchsorted(owners, np.arange(1, len(held))))
                    sets.append(own)
                similar = []
                for i, j in zip(*(side.indices.to_pylist() for side in sides)):
                    a, b = sets[0][i], sets[1][j]
                    together = np.concatenate([a, b])
                    together.sort()
                    similar.append(int((together[1:] == together[:-1]).sum()) >= least_overlap(len(a), len(b)))
                yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def ordered_pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs of different keys whose sizes allow similarity."""
    return (rows.where("a != b and 4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def label_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, row_key, size, label`` of every row; linked rows have the same label, NULL for texts without words."""
    described = materialise(describe_sets(docs, id_col, text_col), "shingle-sets")
    sizes = described.where("size is not null")
    counted = (described.where("`column` is not null").groupBy("column").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "column").limit(MAX_FREQUENT).collect())
    entries = sizes.agg(F.sum(F.expr("size div 4 + 1"))).first()[0] or 0
    blocks = matrix_blocks(docs, text_col, {r["column"]: r["n"] for r in counted}, 1 + entries // BLOCK_ENTRIES)
    shared = materialise(shared_columns(blocks), "shared-columns")

    # Sets that share too few of their leading entries with all others together are similar to none.
    able = materialise(shared.where("`column` = 0").groupBy("key", "size").agg(F.sum("shared").alias("shared"))
                       .where("shared > size div 8").select("key"), "able-sets")
    members = materialise(shared.where("`column` != 0").select("column", "key", "size", "position")
                          .join(able, "key", "left_semi").distinct(), "column-members")
    leaders = materialise(members.groupBy("column").agg(F.min(F.struct("position", "key", "size")).alias("first"))
                          .select("column", F.col("first.key").alias("b"), F.col("first.size").alias("size_b")), "leaders")
    first_pairs = materialise(ordered_pairs(members.join(leaders, "column").select(
        F.col("key").alias("a"), "b", F.col("size").alias("size_a"), "size_b")), "pairs")

    # One text for every set that is left.
    chosen = (sizes.where("size > 0").groupBy("key").agg(F.min("row_key").alias("row_key"))
              .join(able, "key", "left_semi"))
    chosen = materialise(chosen, "chosen")
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    texts = materialise(asked_for(texts, "row_key", chosen.select("row_key")).join(chosen, "row_key").select("key", "text"), "set-texts")
    sketches = materialise(set_sketches(texts), "sketches")

    close = materialise(within_bound(first_pairs, sketches), "close-pairs")
    links = materialise(similar_pairs(close, texts), "similar")
    rest = open_pairs(members, connected_components(links)).join(first_pairs, ["a", "b"], "left_anti")
    close = materialise(within_bound(materialise(rest, "pairs"), sketches), "close-pairs")
    links = links.union(materialise(similar_pairs(close, texts), "similar"))
    labels = materialise(connected_components(links), "components")

    labels = labels.withColumnRenamed("node", "key")
    return materialise(sizes.join(labels, "key", "left").select(
        "id", "row_key", "size", F.when(F.col("size") > 0, F.coalesce("label", "key")).alias("label")), "labelled-documents")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard index of at least 0.75 of their five-word shingles.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Words are runs of characters other than ASCII white space,
    with A to Z in lower case.  Rows with equal sets are linked; those without
    words are linked with nothing.  A row with a NULL id takes part and gets its
    component's id; rows that repeat an id are treated by their own texts.
    """
    labelled = label_documents(docs, id_col, text_col)
    least = materialise(labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("component_id")), "least-ids")
    return (labelled.where("label is not null").join(least, "label").select("id", "size", "component_id")
            .union(labelled.where("label is null").select("id", "size", F.col("id").alias("component_id")))
            .toDF(id_col, "n_shingles", "component_id"))


def open_pairs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of a column whose sets are in different components.

    Sets of a column's largest component are only paired with those outside it.
    """
    labels = materialise(labels.withColumnRenamed("node", "key"), "components")
    members = materialise(members.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key")),
                          "column-members")
    largest = (members.groupBy("column", "label").agg(F.count("*").alias("n"))
               .groupBy("column").agg(F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("labels"))
               .where("labels > 1").select("column", F.col("top.label").alias("largest")))
    members = materialise(members.join(materialise(largest, "open-columns"), "column"), "open-members")
    outside = members.where("label != largest").select(
        "column", F.col("key").alias("a"), F.col("size").alias("size_a"), F.col("label").alias("label_a"),
        F.col("position").alias("position_a"))
    inside = members.select("column", F.col("key").alias("b"), F.col("size").alias("size_b"),
                            F.col("label").alias("label_b"), F.col("position").alias("position_b"))
    # A similar pair shares a column that comes early enough in both sets.
    needed = F.expr("(3 * (size_a + size_b) + 6) div 7")
    early = (F.col("size_a") - F.col("position_a") >= needed) & (F.col("size_b") - F.col("position_b") >= needed)
    near = F.expr("4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)")
    return ordered_pairs(outside.join(inside, "column").where((F.col("label_a") != F.col("label_b")) & near & early))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every component: the one with the smallest id.

    Texts without words all stay.  A row without an id stays only if no row of
    its component has one.  Rows that repeat both id and text stay together.
    """
    labelled = label_documents(docs, id_col, text_col)
    first = labelled.where("label is not null").groupBy("label").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "row_key")).alias("first"))
    keep = materialise(first.select("first.row_key").union(labelled.where("label is null").select("row_key")).distinct(), "kept-rows")
    return docs.join(keep, F.xxhash64(docs[id_col], docs[text_col]) == keep["row_key"], "left_semi")
