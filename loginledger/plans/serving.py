"""Reading, reporting on and merging into the keyed monthly serving table.

The serving table is a write log: one row per document write with the month
key, the absolute total, the micro-batch that wrote it and the write time.
The current document of a month is its row of the highest batch (then the
latest write, then the largest total); NULL is a month like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.operators import counting as cnt
from loginledger.plans import tables
from loginledger.plans.monthly import monthly_counts
from loginledger.session import scratch_path
from loginledger.streaming import serving_table as st


# Result stated in SQL (DuckDB dialect): current document per month of the write log.
CURRENT_DOCUMENTS_SQL = """
SELECT month, total_logins, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY batch_id DESC, written_at DESC,
                                                         total_logins DESC) AS rn
  FROM served_counts)
WHERE rn = 1
"""

def serving_current_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current document of every month, written out as a compacted table."""
    current = st.current_documents(tables.served(spark, folder), ["month"])
    target = target or scratch_path(spark, "served-compacted")
    st.compact(current, target)
    return spark.read.parquet(target).select("month", "total_logins", "batch_id")


def report_year(current: DataFrame, year: int) -> DataFrame:
    """Served totals of the months of ``year`` in calendar order, with positions."""
    months = current.where(F.col("month").rlike(f"^{year:04d}-[0-9]{{2}}$"))
    return cnt.with_position(months.select("month", "total_logins"), [F.col("month")]).select(
        "position", "month", "total_logins")


# Result stated in SQL (DuckDB dialect): the 2022 report behind the monthly chart.
MONTHLY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, month, total_logins FROM (
  SELECT month, total_logins, row_number() OVER (PARTITION BY month ORDER BY batch_id DESC, written_at DESC,
                                                                       total_logins DESC) AS rn
  FROM served_counts WHERE regexp_matches(month, '^2022-[0-9]{2}$'))
WHERE rn = 1
"""

def monthly_login_report(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """The data behind the monthly bar chart: served total of each month of ``year``."""
    return report_year(st.current_documents(tables.served(spark, folder), ["month"]), year)


# Result stated in SQL (DuckDB dialect): how late data revised each served month.
REVISION_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT * FROM served_counts),
ranked AS (
  SELECT month, total_logins, batch_id,
         row_number() OVER (PARTITION BY month ORDER BY batch_id, written_at, total_logins) AS first_rn,
         row_number() OVER (PARTITION BY month ORDER BY batch_id DESC, written_at DESC, total_logins DESC) AS last_rn
  FROM log)
SELECT month,
       max(total_logins) FILTER (WHERE first_rn = 1) AS first_total,
       max(total_logins) FILTER (WHERE last_rn = 1) AS current_total,
       count(DISTINCT batch_id) - 1 AS revisions,
       max(total_logins) FILTER (WHERE last_rn = 1) - max(total_logins) FILTER (WHERE first_rn = 1) AS growth
FROM ranked GROUP BY month
"""

def served_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: first and current served total, number of rewrites, and growth from late data."""
    log = tables.served(spark, folder).dropDuplicates()
    first = F.min(F.struct("batch_id", "written_at", "total_logins"))
    last = F.max(F.struct("batch_id", "written_at", "total_logins"))
    agg = log.groupBy("month").agg(first.alias("f"), last.alias("l"),
                                   F.count_distinct("batch_id").alias("batches"))
    return agg.select("month", F.col("f.total_logins").alias("first_total"),
                      F.col("l.total_logins").alias("current_total"),
                      (F.col("batches") - 1).cast("long").alias("revisions"),
                      (F.col("l.total_logins") - F.col("f.total_logins")).cast("long").alias("growth"))


def merge_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """New totals win; months without a new total keep their stored document (NULL month included)."""
    s = stored.select(F.col("month").alias("s_month"), F.col("total_logins").alias("stored"))
    n = fresh.select(F.col("month").alias("n_month"), F.col("total_logins").alias("new"))
    both = s.join(n, F.col("s_month").eqNullSafe(F.col("n_month")), "full")
    has_new = F.col("n_month").isNotNull() | F.col("new").isNotNull()
    return both.select(
        F.when(has_new, F.col("n_month")).otherwise(F.col("s_month")).alias("month"),
        F.when(has_new, F.col("new")).otherwise(F.col("stored")).cast("long").alias("total_logins"),
        F.when(has_new, F.lit("new")).otherwise(F.lit("kept")).alias("source"))


def upsert_monthly_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge fresh Avro monthly counts into the stored serving documents and write the table back."""
    stored = st.current_documents(tables.served(spark, folder), ["month"])
    merged = merge_counts(stored, monthly_counts(tables.monthly(spark, folder)))
    target = target or scratch_path(spark, "served-merged")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
