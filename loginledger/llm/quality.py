"""Quality filtering: fixed text rules, then likeness to a trusted corpus.

Words and pairs of words are hashed to buckets.  Two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give every
document a log-likelihood ratio per feature, which is held against a threshold.
Everything runs as built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginledger.llm.storage import materialise

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
BUCKETS = 10_000
#: Weight of the whole corpus in a bucket's trusted share, in features.
SMOOTHING = 10.0
#: The threshold is the score that all but this share of the trusted documents reach.
TRUSTED_BELOW = 0.005


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


def text_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``words`` and the counts and verdict of the fixed rules.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``.  NULL counts as an empty text, which
    has too few words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.withColumns({"words": split_words(text), "lines": lines}).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])))})
    # Only texts with a repeated window are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    staged = staged.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = [lambda i: F.get("ordered", i - 1)["h"], lambda i: F.get("ordered", i + 1)["h"]]
    found = F.filter("ordered", lambda s, i: F.coalesce(s["h"] == near[0](i), F.lit(False))
                     | F.coalesce(s["h"] == near[1](i), F.lit(False)))
    places = F.sort_array(F.transform(found, lambda s: s["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda so_far, i: F.struct((so_far["n"] + F.least(F.lit(WINDOW), i - so_far["last"])).alias("n"), i.alias("last")),
        lambda done: done["n"])
    staged = staged.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return staged.withColumn("base_failed", failed).drop("lines", "windows", "ordered")


def features(words: str = "words") -> Column:
    """Buckets of the words and of the pairs of neighbouring words."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pairs = F.when(F.size(words) > 1, F.transform(
        F.sequence(F.lit(0), F.size(words) - 2),
        lambda i: F.pmod(F.xxhash64(F.get(words, i), F.get(words, i + 1)), F.lit(BUCKETS)).cast("int")))
    return F.concat(single, F.coalesce(pairs, F.array().cast("array<int>")))


def trusted_ids(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """The id of every document that ``labels`` marks 1, once."""
    return labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()


def all_but(scores: DataFrame, share: float) -> float | None:
    """The score that all rows but ``share`` of them reach; None without rows."""
    below = max(math.ceil(share * scores.count()) - 1, 0)
    found = scores.orderBy("score").offset(below).limit(1).first()
    return found and found[0]


def mean_log_ratio(weights: list[float]) -> Column:
    """Mean weight of a row's ``features``; 0 without any."""
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate("features", F.lit(0.0), lambda so_far, bucket: so_far + F.get(table, bucket))
    return F.when(F.size("features") > 0, total / F.size("features")).otherwise(0.0)


def rate_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Judge every whole text by the fixed rules and by its likeness to trusted documents.

    Trusted are all documents that ``labels`` marks 1.  Returns ``id_col``, the
    counts of :func:`text_rules`, ``score`` (mean log-likelihood ratio) and
    ``kept``.  Without trusted documents every text that the rules pass is kept.
    """
    trusted = trusted_ids(labels, id_col, label_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The words are split behind the join, which then moves texts and nothing larger. Labels grow with the corpus, so they are never broadcast.
    known = rows.join(trusted.hint("merge"), F.col("id") == F.col("trusted_id"), "left").withColumn(
        "words", split_words(F.coalesce("text", F.lit("")))).select("trusted_id", features().alias("features"))
    # Plain explode() adds a filter on the array, which would work out the words again for every feature.
    counted = known.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
                           F.explode_outer("features").alias("bucket")).where("bucket is not null")
    corpus, target = [0] * BUCKETS, [0] * BUCKETS
    for row in counted.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("trusted")).collect():
        corpus[row["bucket"]], target[row["bucket"]] = row["n"], row["trusted"]
    shares = [(n + 1) / (sum(corpus) + BUCKETS) for n in corpus]
    scale = sum(target) + SMOOTHING * BUCKETS
    weights = [math.log((t + SMOOTHING * BUCKETS * s) / scale / s) for t, s in zip(target, shares)]

    judged = text_rules(rows).withColumn("features", features()).withColumn("score", mean_log_ratio(weights))
    judged = materialise(judged.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed", "score"), "text-quality")
    threshold = all_but(judged.join(trusted, F.col("id") == F.col("trusted_id"), "left_semi").select("score"), TRUSTED_BELOW)
    liked = F.lit(True) if threshold is None else F.col("score") >= threshold
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & liked).alias("kept"), "score")
