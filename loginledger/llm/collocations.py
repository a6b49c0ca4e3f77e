"""Phrases whose words occur together more often than chance would have it.

Phrases are counted in tries of word ids (``phrase_trie``), one for each task and
language.  A full trie spills whole subtrees as sorted runs.  A phrase's first word decides its
slot, and very common first words have several slots, among which the second word decides.  A run
has one row for each slot, however many words there are, and the runs are merged slot by slot.

A phrase cannot be more frequent than its parts.  Words are therefore counted first,
then pairs of frequent words, then longer phrases made of frequent pairs.  What is
frequent travels to the tasks as a bitmap of fixed size; words or pairs that share a bit
with a frequent one are merely counted in vain.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginledger.llm.phrase_trie import PhraseTrie
from loginledger.llm.storage import materialise
from loginledger.llm.text_batches import share_package

LONGEST = 5
#: Sequences that the tries of a task hold before they spill.
ROOM = 400_000
#: Phrases of spilled subtrees that are handed on together, or one larger subtree.
RUN_ROWS = 100_000
#: Slots that phrases are dealt to.  Those with the same first word get as many as their share.
SLOTS = 2048
#: Words that a task has numbered before it spills all and starts anew.
VOCABULARY = 1_000_000
#: Bytes of text that are numbered and counted at once, or one longer text.
CHUNK_BYTES = 6_000_000
#: Bits of the map of frequent words or pairs.  More of them spare work on larger corpora.
FILTER_BITS = 1 << 26
SEED = 42
#: Parts into which a language's phrases are dealt to find the best of each part first.
RANKING_PARTS = 64

#: Characters that end a piece of text; A to Z become lower case.
_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_TABLE = bytes.maketrans(_ENDS + bytes(range(65, 91)), b"." * len(_ENDS) + bytes(range(97, 123)))


class Words(dict):
    """Numbers words as they come, and keeps their hashes.  Number 0 ends a piece and has no text."""

    def __init__(self):
        super().__init__({b".": 0})
        self.names, self.hashes = [b""], array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, SEED))
        return number


def word_ids(text: bytes, words: Words) -> np.ndarray:
    """Numbers of the words of ``text`` in order, with a 0 between pieces."""
    data = np.frombuffer(text.translate(_TABLE).replace(b".", b" . ") + b" ", dtype=np.uint8)
    inside = (data != 32) & (data != 9)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    offsets = np.r_[0, np.cumsum(edges[1::2] - edges[::2])].astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = found.dictionary_encode()
    distinct = np.array([words[w] for w in coded.dictionary.to_pylist()], dtype=np.uint32)
    return distinct[coded.indices.to_numpy()]


def frequent_bits(frequent: DataFrame) -> np.ndarray:
    """Bitmap of the ``phrase`` values, which have one or two words, by their words' hashes."""
    words = F.split("phrase", " ")
    second = F.when(F.size(words) > 1, F.shiftrightunsigned(F.xxhash64(F.get(words, F.lit(1))), 1)).otherwise(0)
    place = F.xxhash64(F.get(words, F.lit(0))).bitwiseXOR(second).bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = frequent.select(place.alias("place")).groupBy(F.shiftright("place", 3).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("place").bitwiseAND(7).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def countable(ids: np.ndarray, hashes: np.ndarray, shortest: int, bits: np.ndarray | None) -> np.ndarray:
    """Marks the words, or for phrases the pairs of neighbours, that may belong to a frequent phrase."""
    word = ids > 0
    if shortest == 1:
        return word
    if shortest == 2:
        word &= passes(bits, hashes[ids])
        return word[:-1] & word[1:]
    return word[:-1] & word[1:] & passes(bits, hashes[ids[:-1]] ^ (hashes[ids[1:]] >> np.uint64(1)))


def common_words(words: DataFrame) -> dict[bytes, int]:
    """The slots of the words (``phrase, n``) that need more than one; there are fewer of them than SLOTS."""
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") * SLOTS > total)
    return {row["phrase"].encode("utf-8"): -(-row["n"] * SLOTS // total) for row in common.collect()}


def count_phrases(docs: DataFrame, shortest: int, longest: int, bits: np.ndarray | None = None,
                  common: dict[bytes, int] | None = None) -> DataFrame:
    """``part, phrase, n``: how often each phrase of ``shortest`` to ``longest`` words occurs in a part's texts.

    ``docs`` has columns ``part`` and ``text``.  With ``bits``, phrases are left out that hold a word
    (pairs) or a pair (longer phrases) which is not among the frequent ones.  ``common`` holds the slots of common words.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries = Words(), {}

        def spilled(keep: float) -> Iterator[pa.RecordBatch]:
            for part, trie in tries.items():
                held: list[tuple[bytes, int]] = []
                for subtree in trie.spill(int(trie.size * keep)):
                    held += subtree
                    if len(held) >= RUN_ROWS:
                        yield sorted_run(part, held, words, common or {})
                        held = []
                if held:
                    yield sorted_run(part, held, words, common or {})

        for part, text in chunks_by_part(batches):
            ids = word_ids(text, words)
            fits = countable(ids, np.array(words.hashes), shortest, shared.value)
            trie = tries.setdefault(part, PhraseTrie())
            for length in range(shortest, longest + 1):
                starts = fits[:max(0, len(ids) - length + 1)].copy()
                for i in range(1, length - 1):
                    starts &= fits[i:i + len(starts)]
                add_phrases(trie, ids, np.flatnonzero(starts), length)
            if len(words) > VOCABULARY:
                yield from spilled(0)
                words, tries = Words(), {}
            elif sum(t.size for t in tries.values()) > ROOM:
                yield from spilled(0.5)
        yield from spilled(0)

    runs = docs.select("part", "text").mapInArrow(run, "part string, slot int, phrases string, counts array<long>")
    rows = runs.repartition("part", "slot").select(
        "part", "slot", F.inline(F.arrays_zip(F.split("phrases", "\n"), "counts")).alias("phrase", "n"))
    return rows.groupBy("part", "slot", "phrase").agg(F.sum("n").alias("n")).select("part", "phrase", "n")


def add_phrases(trie: PhraseTrie, ids: np.ndarray, at: np.ndarray, length: int) -> None:
    """Count the phrases of ``length`` words that start at the places ``at``, one first word after another."""
    if not len(at):
        return
    if length == 1:
        found, times = np.unique(ids[at], return_counts=True)
        trie.add(b"", dict(zip(found.view("V4").tolist(), times.tolist())))
        return
    at = at[np.argsort(ids[at], kind="stable")]
    rests = np.stack([ids[at + i] for i in range(1, length)], axis=1).view(f"V{4 * (length - 1)}").ravel().tolist()
    firsts = ids[at]
    edges = np.flatnonzero(np.r_[True, firsts[1:] != firsts[:-1], True])
    for first, start, end in zip(firsts[edges[:-1]].view("V4").tolist(), edges.tolist(), edges[1:].tolist()):
        trie.add(first, rests[start:end])


def sorted_run(part: str, phrases: list[tuple[bytes, int]], words: Words, common: dict[bytes, int]) -> pa.RecordBatch:
    """A row for each slot: its phrases, sorted, and their counts.  Phrases are given by word ids."""
    names, hashes = pa.array(words.names, pa.binary()), np.array(words.hashes)
    slots = np.ones(len(names), dtype=np.uint64)
    slots[0] = SLOTS
    for word in common.keys() & words.keys():
        slots[words[word]] = common[word]
    by_length: dict[int, tuple[list[bytes], list[int]]] = {}
    for phrase, n in phrases:
        texts, counts = by_length.setdefault(len(phrase) // 4, ([], []))
        texts.append(phrase)
        counts.append(n)
    tables = []
    for length, (texts, counts) in by_length.items():
        ids = np.frombuffer(b"".join(texts), dtype=np.uint32).reshape(-1, length)
        first, second = ids.T[:2] if length > 1 else (np.zeros(len(ids), dtype=np.uint32), ids[:, 0])
        tables.append(pa.table({
            "slot": (hashes[first] + hashes[second] % slots[first]) % np.uint64(SLOTS),
            "phrase": pc.binary_join_element_wise(*[names.take(pa.array(column)) for column in ids.T], b" "),
            "n": pa.array(counts, pa.int64())}))
    run = pa.concat_tables(tables).sort_by("phrase")
    run = run.take(pa.array(np.argsort(run["slot"].to_numpy(), kind="stable"))).combine_chunks()
    slot = run["slot"].to_numpy()
    starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
    offsets = pa.array(np.r_[starts, len(slot)], pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, run["phrase"].combine_chunks()), b"\n")
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(starts), pa.string()), pa.array(slot[starts].astype(np.int32)), joined.cast(pa.string()),
         pa.ListArray.from_arrays(offsets, run["n"].combine_chunks())], ["part", "slot", "phrases", "counts"])


def chunks_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(part, its texts joined by full stops), about CHUNK_BYTES at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for part, text in zip(batch.column(0), batch.column(1)):
            held.setdefault(part.as_py(), []).append(raw := text.as_py().encode("utf-8", "surrogatepass"))
            size += len(raw)
            if size >= CHUNK_BYTES:
                yield from ((p, b".".join(texts)) for p, texts in held.items())
                held, size = {}, 0
    yield from ((p, b".".join(texts)) for p, texts in held.items())


def association(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact for counts of up to 16 digits."""
    wide = [c.cast("decimal(17,0)") for c in (a, n, left, right)]
    return F.call_function("div", wide[0] * wide[1] * F.lit(1000).cast("decimal(4,0)"), wide[2] * wide[3]).cast("long")


def weakest_cuts(phrases: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r``, ``n`` and ``score`` of the cut that scores lowest, the first of equal ones."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")
    sides = phrases.select("part", "phrase", F.col("n").alias("a"), cut).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.lit(LONGEST)), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        sides = sides.join(frequent.select("part", F.col("phrase").alias(side), F.col("n").alias(name)), ["part", side])
    sides = sides.join(totals, "part")
    scored = sides.withColumn("score", association(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    return (scored.groupBy("part", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
            .select("part", "phrase", "a", "low.l", "low.r", "n", "low.score"))


def covered(phrases: DataFrame) -> DataFrame:
    """``part, phrase`` of those that never occur but inside one longer phrase."""
    words = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(1, size(words) - 1), i -> transform(sequence(2, size(words) - i + 1), "
                   "k -> array_join(slice(words, i, k), ' '))))")
    parts = (phrases.withColumn("words", words).where("size(words) > 2")
             .select("part", F.explode(inner).alias("inner"), F.col("phrase").alias("longer"), "n").where("inner != longer"))
    most = parts.groupBy("part", F.col("inner").alias("phrase")).agg(F.max("n").alias("most"))
    return phrases.join(most, ["part", "phrase"]).where("most >= n").select("part", "phrase")


def collocations(docs: DataFrame, text_col: str = "text", part_col: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of every part, by how much their words attract each other.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and these into words at spaces and tabs, with
    A to Z in lower case.  Phrases lie within a piece and occur at least ``least`` times in the part's texts.
    A phrase is scored by its weakest cut in two: 1000 times its count ``a`` times the number ``n`` of all words, over the
    counts ``l`` and ``r`` of both sides.  Phrases that only occur inside one longer frequent phrase are left out.

    Returns ``part_col``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores are ranked by count,
    then by the phrase's bytes.  A NULL text is empty, and a NULL part is called ``und``.  Repeated
    rows count each time.  Without frequent phrases the result is empty.
    """
    rows = docs.select(F.coalesce(F.col(part_col).cast("string"), F.lit("und")).alias("part"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = materialise(count_phrases(rows, 1, 1), "words")
    totals = materialise(words.groupBy("part").agg(F.sum("n").alias("n")), "word-totals")
    frequent_words, common = words.where(F.col("n") >= least), common_words(words)
    pairs = materialise(count_phrases(rows, 2, 2, frequent_bits(frequent_words), common).where(F.col("n") >= least), "pairs")
    longer = materialise(count_phrases(rows, 3, LONGEST, frequent_bits(pairs), common).where(F.col("n") >= least), "long-phrases")
    phrases = pairs.union(longer)

    open_phrases = phrases.join(materialise(covered(phrases), "covered-phrases"), ["part", "phrase"], "left_anti")
    scored = materialise(weakest_cuts(open_phrases, frequent_words.union(phrases), totals), "scored-phrases")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = Window.partitionBy("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*best)
    ranked = scored.withColumn("rank", F.row_number().over(dealt)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select(F.col("part").alias(part_col), "rank", "phrase", "a", "l", "r", "n", "score")
