"""Delete passages that repeat an earlier document, by winnowing over word hashes.

Every stretch of ``min_words`` words is a window, marked by the smallest hash of
the short runs of words near its start.  Equal windows have equal marks, so only
windows whose mark occurs again are compared.  Neighbouring windows marked by
the same run of words form a span.  Spans that equal an earlier one repeat as a
whole; where spans of one mark differ, as at the ends of a repeated passage,
their windows are compared one by one.  So every repeated window is found,
wherever lines begin and end.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginledger.llm.shingle_join import asked_for
from loginledger.llm.storage import materialise

#: A line ends at a line break or at the end of a sentence; its separators belong to it.
LINE = r"[^\n.!?]*(?:[.!?]+[ \t]*\n*|\n+|$)"
#: Shorter repeated passages stay.
MIN_WORDS = 50


def count_lines(text: Column) -> Column:
    return F.size(F.filter(F.regexp_extract_all(text, F.lit(LINE), F.lit(0)), lambda line: line != ""))


def run_lengths(min_words: int) -> tuple[int, int]:
    """Words in a run and runs looked at in a window, powers of two that together fit ``min_words``."""
    runs = 1 << (max(1, 2 * min_words // 3).bit_length() - 1)
    return max(1, runs // 2), runs


def doubled(rows: DataFrame, column: str, length: int, combine) -> DataFrame:
    """``column`` with every value combined with the ``length - 1`` that follow it."""
    step = 1
    while step < length:
        rows = rows.withColumn(column, F.transform(column, lambda value, i: combine(value, F.get(column, i + F.lit(step)))))
        step *= 2
    return rows


def word_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` with ``runs`` in place of ``text``: at every word the hash of the run that starts there."""
    words = F.filter(F.split("text", r"\s+"), lambda word: word != "")
    rows = docs.withColumn("runs", F.transform(words, lambda word: F.xxhash64(word))).drop("text")
    return doubled(rows.where(F.size("runs") >= min_words), "runs", run_lengths(min_words)[0], F.xxhash64)


def marked_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, row_key, mark, start, size, content`` of all spans: first window, number of windows, hash of the words."""
    length, looked_at = run_lengths(min_words)
    rows = doubled(word_runs(docs, min_words).withColumn("least", F.col("runs")), "least", looked_at, F.least)
    windows = F.size("runs") - min_words + 1
    # A span ends where its marking run leaves the window or an equal or smaller one enters.
    rows = rows.withColumn("starts", F.filter(F.sequence(F.lit(0), windows - 1), lambda i: ~F.get("least", i).eqNullSafe(
        F.get("least", i - 1)) | (F.get("runs", i + looked_at - 1) == F.get("least", i))))

    def span(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), windows)
        last = end + (min_words - 1 - length)
        inner = F.transform(F.sequence(start, last, F.lit(length)), lambda i: F.get("runs", i))
        return F.struct(F.get("least", start).alias("mark"), start.alias("start"), (end - start).alias("size"),
                        F.xxhash64(end - start, inner, F.get("runs", last)).alias("content"))

    return rows.select("id", "row_key", F.inline(F.transform("starts", span)))


def first_places(places: DataFrame, *others: str) -> DataFrame:
    """``content, first`` and ``again``: where each content occurs first, and whether it does elsewhere."""
    at = F.struct("id", "row_key", "start")
    return places.groupBy("content").agg(F.min(at).alias("first"), (F.min(at) != F.max(at)).alias("again"),
                                         *[F.max(c).alias(c) for c in others])


def later_places(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """The ``places`` whose content occurs earlier."""
    return places.join(firsts.where("again").select("content", "first"), "content").where(
        F.struct("id", "row_key", "start") != F.col("first"))


def windows_of(spans: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    """``id, row_key, start, content`` of every single window in the ``spans`` (``row_key, start, size``)."""
    length = run_lengths(min_words)[0]
    asked = materialise(spans.groupBy("row_key").agg(F.collect_list(F.struct("start", "size")).alias("spans")), "differing-spans")
    rows = word_runs(asked_for(docs, "row_key", asked.select("row_key")).join(asked, "row_key"), min_words)
    offsets = [*range(0, min_words - length, length), min_words - length]
    starts = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return rows.select("id", "row_key", F.inline(F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.xxhash64(*[F.get("runs", i + F.lit(o)) for o in offsets]).alias("content")))))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row_key, start, end`` (word numbers, end exclusive) of what occurs earlier in ``docs`` (``id, row_key, text``).

    Neither starts nor ends of a text's passages lie within each other.
    """
    spans = materialise(marked_spans(docs, min_words), "spans")
    shared = materialise(spans.groupBy("mark").count().where("count > 1").select("mark"), "shared-marks")
    spans = materialise(asked_for(spans, "mark", shared), "shared-spans")
    firsts = materialise(first_places(spans, "mark", "size"), "first-spans")
    differing = materialise(firsts.groupBy("mark").count().where("count > 1").select("mark"), "differing-marks")
    differing = firsts.join(differing, "mark", "left_semi").select("first.row_key", "first.start", "size")
    windows = materialise(windows_of(differing, docs, min_words), "windows")
    first_windows = materialise(first_places(windows).where("again"), "first-windows")
    return later_places(spans, firsts).select("row_key", "start", (F.col("start") + F.col("size") + (min_words - 1)).alias("end")).union(
        later_places(windows, first_windows).select("row_key", "start", (F.col("start") + min_words).alias("end")))


def delete_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every text without the passages that repeat an earlier document or place.

    Returns ``id_col``, ``n_lines``, ``n_deleted`` (how many fewer lines are
    left) and the ``text`` that is left.  Every ``min_words`` successive words
    that also occur earlier are deleted, with the white space after them;
    white space does not count in comparing.  Earlier means a smaller id, then
    an earlier word.  NULL texts stay NULL with no lines; rows that repeat both
    id and text count as one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))
    passages = materialise(repeated_passages(rows, min_words).groupBy("row_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("passages")), "passages")
    rows = rows.join(passages, "row_key", "left").withColumn(
        "words", F.when(F.col("passages").isNotNull(), F.regexp_extract_all("text", F.lit(r"\S+\s*"), F.lit(0))))
    gone = F.flatten(F.transform("passages", lambda p, k: F.sequence(
        F.greatest(p["start"], F.get("passages", k - 1)["end"]), p["end"] - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("words") - 1), gone)
    left = F.concat(F.regexp_extract("text", r"^\s*", 0), F.array_join(F.transform(kept, lambda i: F.get("words", i)), ""))
    rows = rows.select("id", "text", F.when(F.col("passages").isNotNull(), left).alias("left"),
                       F.coalesce(count_lines(F.col("text")), F.lit(0)).alias("n_lines"))
    return rows.select(F.col("id").alias(id_col), "n_lines",
                       F.when(F.col("left").isNotNull(), F.col("n_lines") - count_lines(F.col("left"))).otherwise(0).alias("n_deleted"),
                       F.coalesce("left", "text").alias("text"))
