"""What filters remove, alone and behind one another, for every order of applying them.

Documents are first counted by the set of filters that they fail.  Each of these
few cells then folds across all orders, which yields one weighted struct for
every step of every order; sums over the cells give the report.  The cost of
the orders does not depend on the number of documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginledger.llm.storage import materialise

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

#: Follows one order through a cell: who fails an earlier filter is gone.
FOLD = """
flatten(transform(orders, o -> aggregate(
    sequence(1, length(o)),
    named_struct('gone', false, 'steps', cast(array() as array<struct<
        filter_order: string, step: int, kept: bigint, removed: bigint, redundant: bigint,
        unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)),
    (state, i) -> named_struct(
        'gone', state.gone or contains(failing, substr(o, i, 1)),
        'steps', array_append(state.steps, named_struct(
            'filter_order', o,
            'step', i,
            'kept', if(state.gone or contains(failing, substr(o, i, 1)), 0L, n),
            'removed', if(not state.gone and contains(failing, substr(o, i, 1)), n, 0L),
            'redundant', if(state.gone and contains(failing, substr(o, i, 1)), n, 0L),
            'unique_fails', if(failing = substr(o, i, 1), n, 0L),
            'good_lost', if(not state.gone and contains(failing, substr(o, i, 1)), good, 0L),
            'toxic_lost', if(not state.gone and contains(failing, substr(o, i, 1)), toxic, 0L)))),
    state -> state.steps)))
"""


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions that look at one text alone, by the letter of their filter."""
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_cells(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``part, failing, n, good, toxic``: documents by part and by the letters of the filters they fail.

    A text's first document passes the last filter, E, and its copies fail it.
    All documents are counted as copies at first, then every text's first one is
    moved; so no group of copies has to meet in one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).alias("text"))
    letters = [F.when(fails, letter).otherwise("") for letter, fails in text_rules(text).items()]
    rows = rows.select("id", "part", F.concat(*letters).alias("failing"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = (labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id"))
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    rows = materialise(rows.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "failing-filters")

    first = (rows.groupBy("digest").agg(F.min(F.struct("id", "part", "failing", "good", "toxic")).alias("first"))
             .select("first.part", "first.failing", "first.good", "first.toxic"))
    as_copy = F.concat("failing", F.lit("E")).alias("failing")
    count = F.lit(1).cast("long").alias("n")
    moves = (rows.select("part", as_copy, count, "good", "toxic")
             .union(first.select("part", as_copy, -count, -F.col("good"), -F.col("toxic")))
             .union(first.select("part", "failing", count, "good", "toxic")))
    return moves.groupBy("part", "failing").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """One row for every part, order of the five filters A to E, and step of that order.

    A document fails A with under 200 words, B if fewer than half of its words
    are distinct, C if over 3 % of its characters are A to Z, D if it holds one
    of ``#$%&*|``, and E if a document with a smaller id has the same text.

    Returns ``part``, ``filter_order``, ``step``, and counts of documents after
    or at that step: ``kept``, ``removed``, ``redundant`` (fail its filter but
    were removed before), ``unique_fails`` (fail its filter only), ``good_lost``
    and ``toxic_lost`` (removed ones that ``labels`` calls good or toxic) and
    ``shapley`` (what its filter removes, summed over all orders).

    A NULL text counts as empty and a NULL part as an empty string.  A NULL id is
    the smallest and has no labels.  Of rows that repeat a text's smallest id one passes
    E.  Repeated labels of a document count once, if any of them is set.  Without
    documents the report is empty.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations("ABCDE")])
    cells = materialise(failing_cells(docs, labels, id_col, text_col, part_col), "filter-cells")
    steps = cells.withColumn("orders", orders).select("part", F.inline(F.expr(FOLD)))
    report = steps.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])
    same_filter = Window.partitionBy("part", F.expr("substr(filter_order, step, 1)"))
    return report.withColumn("shapley", F.sum("removed").over(same_filter))
