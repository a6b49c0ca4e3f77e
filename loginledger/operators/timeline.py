"""Per-user time-ordered analyses that stay balanced under skewed users.

A single scripted account can own a large share of all logins, so a window
partitioned by user alone would put that account in one task.  These
operators first collapse logins to one row per (user, second[, country])
with a count, which bounds a user's rows by elapsed time rather than by
volume, and then work in (user, time bucket) partitions:

* neighbourhood windows (``[t - before, t + after]``) copy the few rows near
  a bucket edge into the adjacent bucket as read-only context;
* chains that cross bucket edges (sessions) are resolved on a per-bucket
  summary, which has one row per user and active bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginledger.session import checkpoint_root

# Width of a time bucket, in seconds.
DAY_SECONDS = 86400


def per_second(logins: DataFrame, user: str = "user_id", ts: str = "timestamp",
               extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (user, second[, extra]) with the number of logins ``n``.

    Input that already carries a count column ``n`` (a finer pre-aggregation)
    is summed instead of counted.
    """
    weight = F.sum("n") if "n" in logins.columns else F.count(F.lit(1))
    return logins.groupBy(user, ts, *extra).agg(weight.cast("long").alias("n"))


def with_halo_buckets(df: DataFrame, ts: str, width: int, before: int, after: int) -> DataFrame:
    """Assign each row to its bucket, plus context copies for neighbouring buckets.

    Adds ``bucket``, ``at`` (seconds since the bucket's start, which no login time
    can overflow) and ``native`` (False on context copies).  A row is copied
    into the previous bucket when it lies within ``after`` seconds of its
    bucket's start, and into the next bucket when it lies within ``before``
    seconds of its bucket's end, which is all a window of
    ``[t - before, t + after]`` needs when both are at most ``width``.
    """
    if before > width or after > width:
        raise ValueError("window reach must not exceed the bucket width")
    b, at = F.floor(F.col(ts) / width), F.pmod(F.col(ts), F.lit(width))

    def copy(shift: int) -> Column:
        return F.struct((b + shift).alias("bucket"), (at - shift * width).alias("at"), F.lit(shift == 0).alias("native"))

    copies = F.array(copy(0), F.when(at < after, copy(-1)), F.when(at >= width - before, copy(1)))
    exploded = df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
    return exploded.select("*", "_copy.*").drop("_copy")


def sessions(logins: DataFrame, gap: int = 1800, user: str = "user_id", ts: str = "timestamp",
             width: int = DAY_SECONDS) -> DataFrame:
    """Split each user's logins into sessions; a login more than ``gap`` seconds
    after the user's previous login starts a new one (equal times share a session).

    The per-second table is read three times (rows, bucket edges, carried
    session starts), so it is checkpointed once to cut the lineage back to the
    topic; it is bounded by users times active seconds, not by login volume.
    Returns user, session_start, session_end, logins.
    """
    checkpoint_root(logins.sparkSession)
    sec = per_second(logins, user, ts).withColumn("bucket", F.floor(F.col(ts) / width)).checkpoint()
    local = Window.partitionBy(user, "bucket").orderBy(ts)
    sec = sec.withColumn("local_prev", F.lag(ts).over(local))

    by_bucket = Window.partitionBy(user).orderBy("bucket")
    edges = (sec.groupBy(user, "bucket").agg(F.max(ts).alias("last_ts"))
             .withColumn("prev_last", F.lag("last_ts").over(by_bucket))
             .select(user, "bucket", "prev_last"))
    sec = sec.join(edges, [user, "bucket"])
    prev = F.coalesce(F.col("local_prev"), F.col("prev_last"))
    # A gap too large for a number is NULL, and a gap all the same.
    sec = sec.withColumn("is_start", F.coalesce(F.try_subtract(F.col(ts), prev) > gap, F.lit(True)))

    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sec = sec.withColumn("local_start", F.last(F.when(F.col("is_start"), F.col(ts)), ignorenulls=True).over(running))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carries = (sec.groupBy(user, "bucket").agg(F.max(F.when(F.col("is_start"), F.col(ts))).alias("bucket_start"))
               .withColumn("carry", F.last("bucket_start", ignorenulls=True).over(earlier))
               .select(user, "bucket", "carry"))
    sec = sec.join(carries, [user, "bucket"])
    sec = sec.withColumn("session_start", F.coalesce(F.col("local_start"), F.col("carry")))
    return (sec.groupBy(user, "session_start")
            .agg(F.max(ts).alias("session_end"), F.sum("n").cast("long").alias("logins")))


def densest_span(logins: DataFrame, span: int = 60, user: str = "user_id", ts: str = "timestamp",
                 width: int = DAY_SECONDS) -> DataFrame:
    """Per user, the most logins inside ``span`` consecutive seconds and the earliest span start.

    For a login second b, the span [b - span + 1, b] is the earliest span that
    contains b as its last second; the densest span always has this form, so
    it is enough to count, for every login second, the logins within the
    ``span - 1`` seconds before it.  Returns user, max_per_span, span_start.
    """
    sec = per_second(logins, user, ts)
    halo = with_halo_buckets(sec, ts, width, before=span - 1, after=0)
    w = Window.partitionBy(user, "bucket").orderBy("at").rangeBetween(-(span - 1), 0)
    counted = halo.withColumn("in_span", F.sum("n").over(w)).where("native")
    best = F.max(F.struct(F.col("in_span"), F.bitwise_not(F.col(ts)).alias("earliest")))
    return (counted.groupBy(user).agg(best.alias("b"))
            .select(user, F.col("b.in_span").cast("long").alias("max_per_span"),
                    F.try_subtract(F.bitwise_not(F.col("b.earliest")), F.lit(span - 1).cast("long")).alias("span_start")))


def mixed_neighbourhood(logins: DataFrame, attr: str, reach: int, user: str = "user_id",
                        ts: str = "timestamp", width: int = DAY_SECONDS) -> DataFrame:
    """Flag logins whose user has another login with a different ``attr`` within ``reach`` seconds.

    Returns one row per (user, second, attr) with ``n`` logins and ``mixed``.
    The row itself is inside its window, so the window holds a different
    value exactly when its smallest and largest values differ.
    """
    sec = per_second(logins, user, ts, (attr,))
    halo = with_halo_buckets(sec, ts, width, before=reach, after=reach)
    w = Window.partitionBy(user, "bucket").orderBy("at").rangeBetween(-reach, reach)
    flagged = halo.withColumn("mixed", F.min(attr).over(w) != F.max(attr).over(w)).where("native")
    return flagged.select(user, ts, attr, "n", "mixed")
