"""Counting operators over login tables.

Results keyed by month or day are small (one row per calendar period), so
the ordering and running-total steps that follow an aggregate run on that
aggregate, never on the login rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginledger.functions import eventtime as et


def count_by(df: DataFrame, keys, name: str = "total_logins") -> DataFrame:
    """Rows per key; NULL is a key of its own (partial, then final aggregation)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by(df: DataFrame, keys, counted: str, name: str) -> DataFrame:
    """Distinct values of ``counted`` per key.

    Grouping by (key, value) first collapses repeats map-side, so a hot key
    reaches the final aggregate as one partial row per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    pairs = df.where(F.col(counted).isNotNull()).select(*keys, counted).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in the given order; for small, already aggregated tables."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n(df: DataFrame, n: int, order: list[Column], name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their positions (a top-k, not a full sort)."""
    return with_position(df.orderBy(*order).limit(n), order, name)


def running_total(df: DataFrame, order_col: str, value: str, name: str) -> DataFrame:
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w).cast("long"))


def trailing_days(daily: DataFrame, day_col: str, value: str, days: int, name: str) -> DataFrame:
    """Sum of ``value`` over each day and the ``days - 1`` calendar days before it."""
    w = Window.orderBy(F.unix_date(F.col(day_col))).rangeBetween(-(days - 1), 0)
    return daily.withColumn(name, F.sum(value).over(w).cast("long"))


def dense_months(counts: DataFrame, year: int, value: str = "total_logins") -> DataFrame:
    """Twelve rows 'year-01'..'year-12' with ``value``, 0 where a month is absent."""
    spark = counts.sparkSession
    months = spark.range(1, 13).select(
        F.format_string("%04d-%02d", F.lit(year), F.col("id").cast("int")).alias("month"))
    in_year = counts.where(F.col("month").startswith(f"{year:04d}-"))
    return (months.join(in_year, "month", "left")
            .select("month", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)))


def with_previous_month(counts: DataFrame, value: str = "total_logins") -> DataFrame:
    """Each month next to the calendar month before it (0 when that month has no row)."""
    shifted = counts.where(F.col("month").isNotNull()).select(
        et.add_months_label(F.col("month"), 1).alias("month"), F.col(value).alias("previous_logins"))
    out = counts.join(shifted, "month", "left")
    previous = F.coalesce(F.col("previous_logins"), F.lit(0)).cast("long")
    change = (F.col(value) - previous).cast("long")
    return out.select(
        "month", F.col(value).cast("long").alias(value), previous.alias("previous_logins"),
        change.alias("change"),
        F.when(previous != 0, F.lit(100.0) * change / previous).cast("double").alias("change_pct"))
