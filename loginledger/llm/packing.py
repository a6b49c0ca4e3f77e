"""Pack tokenised documents into as few fixed-length sequences as possible.

Bulk-synchronous best fit over documents in order of falling length.  Pieces
of documents are range-sorted and ranked by length across the cluster.  Gaps
are kept as runs: neighbouring sequences that have the same space left.  Each
superstep takes all pieces of one length, sweeps the runs from the smallest
gap that fits upwards, gives lower ranks the smaller gaps, and updates the
runs.  Lengths and gaps have at most ``capacity`` values each, so the sweeps
work on counts whose number does not grow with the table.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.llm.storage import materialise
from loginledger.llm.text_batches import map_texts, with_fields
from loginledger.llm.token_cache import word_encoder

CAPACITY = 2048
END_ID = 0


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, n_tokens, capacity)]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids and its end id, cut into pieces: ``id_col, piece, start, length, ids_crc32``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(texts: list[str | None]):
        rows = []
        for owner, ids in enumerate(word_encoder(tokenizer_file).encode(texts)):
            ids += end
            for piece, (start, length) in enumerate(cut_pieces(len(ids) // 4, capacity)):
                rows.append((owner, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
        owners, *columns = zip(*rows)
        return owners, columns

    return map_texts(docs, text_col, [id_col],
                     {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}, cut)


@dataclass
class Gaps:
    """Open sequences as runs (first sequence, how many) by the space they have left."""

    capacity: int
    opened: int = 0
    runs: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    sizes: list[int] = field(default_factory=list)

    def add(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in self.runs:
                self.runs[gap] = []
                insort(self.sizes, gap)
            self.runs[gap].append((first, count))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """A run with the smallest gap that fits ``length``: (gap, first sequence, how many)."""
        at = bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        first, count = self.runs[gap].pop()
        if not self.runs[gap]:
            del self.runs[gap], self.sizes[at]
        return gap, first, count

    def place(self, length: int, pieces: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Superstep for the ``pieces`` of one length: (length, first rank, how many, first sequence, offset)."""
        rank = 0
        while rank < pieces:
            left = pieces - rank
            found = self.take(length)
            if found is None:
                count = -(-left // (self.capacity // length))
                found = self.capacity, self.opened, count
                self.opened += count
            gap, first, count = found
            fit, offset = gap // length, self.capacity - gap
            full = min(count, left // fit)
            for slot in range(fit if full else 0):
                yield length, rank, full, first, offset + slot * length
                rank += full
            self.add(gap - fit * length, first, full)
            if full < count:
                some = min(pieces - rank, fit)
                for slot in range(some):
                    yield length, rank, 1, first + full, offset + slot * length
                    rank += 1
                self.add(gap - some * length, first + full, 1)
                self.add(gap, first + full + 1, count - full - 1)


def rank_pieces(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Range-sort by length and number the pieces of a length within each partition.

    Adds ``part`` and ``rank``.  Equal lengths are spread by the columns in ``order``.
    """
    ordered = pieces.repartitionByRange("length", *order).sortWithinPartitions("length", *order)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), -1, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column("length").to_numpy()
            at = np.arange(len(lengths))
            starts = np.flatnonzero(np.r_[True, lengths[1:] != lengths[:-1]])
            ranks = at - np.repeat(starts, np.diff(np.r_[starts, len(lengths)]))
            if lengths[0] == last:
                ranks[lengths == last] += seen
            last, seen = lengths[-1], int(ranks[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part, dtype=np.int64)), pa.array(ranks)],
                [*batch.schema.names, "part", "rank"])

    return ordered.mapInArrow(number, with_fields(ordered.schema, {"part": "long", "rank": "long"}))


def best_fit_sequences(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("id", "piece")) -> DataFrame:
    """Place every row of ``pieces`` (with a ``length`` up to ``capacity``) in a sequence.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence lie without
    gaps from offset 0.  An empty table stays empty.
    """
    ranked = materialise(rank_pieces(pieces, list(order)), "pieces")
    counts = sorted((r["length"], r["part"], r["n"])  # partitions + lengths rows at most
                    for r in ranked.groupBy("part", "length").agg(F.count("*").alias("n")).collect())
    before: dict[tuple[int, int], int] = {}
    totals: dict[int, int] = {}
    for length, part, n in counts:
        before[part, length] = totals.get(length, 0)
        totals[length] = before[part, length] + n
    gaps = Gaps(capacity)
    plan = [row for length in sorted(totals, reverse=True) for row in gaps.place(length, totals[length])]
    plan.sort()
    lengths, ranks, _, firsts, offsets = np.array(plan, dtype=np.int64).reshape(-1, 5).T
    bounds = {int(length): (int(np.searchsorted(lengths, length)), int(np.searchsorted(lengths, length, "right")))
              for length in totals}

    names = [*pieces.columns, "sequence_id", "offset"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy().copy()
            part, sequence, offset = batch.column("part").to_numpy(), np.empty_like(rank), np.empty_like(rank)
            for p, size in set(zip(part.tolist(), length.tolist())):
                rows = (length == size) & (part == p)
                rank[rows] += before[p, size]
                low, high = bounds[size]
                at = low + np.searchsorted(ranks[low:high], rank[rows], "right") - 1
                sequence[rows] = firsts[at] + rank[rows] - ranks[at]
                offset[rows] = offsets[at]
            kept = [c for c, name in zip(batch.columns, batch.schema.names) if name not in ("part", "rank")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             names)

    return ranked.mapInArrow(assign, with_fields(pieces.schema, {"sequence_id": "long", "offset": "long"}))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every whole text and pack all of them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col, piece, start, length, ids_crc32,
    sequence_id, offset``.  A NULL or empty text is a document of one end id.
    Only documents longer than ``capacity`` are cut.  Rows with NULL or repeated
    ids are packed like any other.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col).withColumnRenamed(id_col, "id")
    pieces = materialise(pieces, "token-pieces")
    return best_fit_sequences(pieces, capacity).withColumnRenamed("id", id_col)
