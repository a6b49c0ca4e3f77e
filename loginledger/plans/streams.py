"""Streaming jobs run to completion over a topic table, returning their output tables.

Each job streams the topic from its earliest offset with an ``availableNow``
trigger into a target table and checkpoint under the session's checkpoint
folder, then returns what the target holds.  Running the same job again on
the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.plans import tables
from loginledger.session import scratch_path, use_utc
from loginledger.sources.topics import stream_topic, table_path
from loginledger.streaming import jobs
from loginledger.streaming import serving_table as st
from loginledger.streaming.country_alerts import new_country_alerts, read_alerts
from loginledger.streaming.delivery_watch import DEADLINE_SECONDS, RECORD_SCHEMA, read_missed, watch_deliveries
from loginledger.streaming.handover import COUNTS, start_after_backfill
from loginledger.streaming.index_service import ConnectorIndex, FolderIndex, start_index_service
from loginledger.streaming.schema_rollout import RolloutSink
from loginledger.streaming.slices import arrival_slice, feed, slice_topic, watched_files


#: Files of a topic that one micro-batch reads at most; all files are read, in several batches.
FILES_PER_TRIGGER = 64


def _source(spark: SparkSession, folder: str, name: str) -> jobs.StreamSource:
    return jobs.StreamSource(path=table_path(folder, name), max_files_per_trigger=FILES_PER_TRIGGER)


def run_monthly(spark: SparkSession, source: jobs.StreamSource, registry_table: DataFrame | None,
                target: str, checkpoint: str, fmt: str = "avro", keys: tuple[str, ...] = ("month",),
                distinct_positions: bool = False) -> DataFrame:
    """Run a monthly count stream until the topic is drained; return the current serving documents."""
    use_utc(spark)
    jobs.monthly_counts(spark, source, registry_table, target, checkpoint, fmt=fmt, keys=keys,
                        distinct_positions=distinct_positions)
    return st.read_current(spark, target, list(keys)).select(*keys, "total_logins")


def avro_topic_monthly_counts(spark: SparkSession, folder: str, target: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Main job: Avro topic -> decode by writer schema -> running monthly counts -> upsert by month."""
    return run_monthly(spark, _source(spark, folder, tables.AVRO_MESSAGES), tables.registry_table(spark, folder),
                       target or scratch_path(spark, "avro-monthly"),
                       checkpoint or scratch_path(spark, "avro-monthly-checkpoint"))


def json_topic_monthly_counts(spark: SparkSession, folder: str, target: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """JSON topic -> parse -> running counts per written month (NULL month included) -> upsert."""
    return run_monthly(spark, _source(spark, folder, tables.JSON_MESSAGES), None,
                       target or scratch_path(spark, "json-monthly"),
                       checkpoint or scratch_path(spark, "json-monthly-checkpoint"), fmt="json")


def stream_monthly_country_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return run_monthly(spark, _source(spark, folder, tables.AVRO_MESSAGES), tables.registry_table(spark, folder),
                       scratch_path(spark, "country-monthly"), scratch_path(spark, "country-monthly-checkpoint"),
                       keys=("month", "country"))


def stream_exactly_once_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_monthly(spark, _source(spark, folder, tables.AVRO_MESSAGES), tables.registry_table(spark, folder),
                       scratch_path(spark, "positions-monthly"),
                       scratch_path(spark, "positions-monthly-checkpoint"), distinct_positions=True)


def stream_distinct_users_per_month(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    target = scratch_path(spark, "users-monthly")
    jobs.monthly_distinct_users(spark, _source(spark, folder, tables.AVRO_MESSAGES), tables.registry_table(spark, folder),
                                target, scratch_path(spark, "users-monthly-checkpoint"))
    return st.read_current(spark, target, ["month"]).select("month", F.col("total_logins").alias("users"))


def stream_decoded_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously decode the Avro topic into an append-only table; bad messages go to a quarantine table."""
    use_utc(spark)
    target, quarantine = scratch_path(spark, "decoded-logins"), scratch_path(spark, "decoded-quarantine")
    jobs.decoded_records(spark, _source(spark, folder, tables.AVRO_MESSAGES), tables.registry_table(spark, folder),
                         target, quarantine, scratch_path(spark, "decoded-checkpoint"))
    return jobs.read_appended(spark, target).select(*jobs.DECODED_COLUMNS)


def stream_json_logins(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    target, quarantine = scratch_path(spark, "json-logins"), scratch_path(spark, "json-quarantine")
    jobs.json_records(spark, _source(spark, folder, tables.JSON_MESSAGES), target, quarantine,
                      scratch_path(spark, "json-logins-checkpoint"))
    return jobs.read_appended(spark, target).select(*jobs.JSON_RECORD_COLUMNS)


def monthly_index_service(spark: SparkSession, folder: str, index: FolderIndex | ConnectorIndex | None = None,
                          checkpoint: str | None = None, interval: str = "1 second") -> DataFrame:
    """Run the index service until it has taken up the whole topic, stop it and return the stored documents.

    A lasting deployment calls ``start_index_service`` itself and leaves the query running.
    """
    use_utc(spark)
    index = index or FolderIndex(scratch_path(spark, "monthly-index"))
    service = start_index_service(spark, _source(spark, folder, tables.AVRO_MESSAGES), tables.registry_table(spark, folder),
                                  index, checkpoint or scratch_path(spark, "monthly-index-checkpoint"), interval)
    try:
        service.processAllAvailable()
    finally:
        service.stop()
    return index.read(spark)


def new_country_login_alerts(spark: SparkSession, folder: str, target: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Logins from a country that their user had never used before, as written by the alert stream.

    Everything present is taken up in one micro-batch, because the files of a topic need not be in order of arrival.
    """
    use_utc(spark)
    target = target or scratch_path(spark, "country-alerts")
    new_country_alerts(spark, jobs.StreamSource(path=table_path(folder, tables.AVRO_MESSAGES)), tables.registry_table(spark, folder),
                       target, checkpoint or scratch_path(spark, "country-alerts-checkpoint"))
    return read_alerts(spark, target)


def monthly_count_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """What the running monthly count emits when the topic arrives month by month, one micro-batch each.

    Returns ``batch_id``, ``month`` and ``total_logins`` of every month that a batch changed.
    """
    use_utc(spark)
    slices, watched = slice_topic(tables.avro_topic(spark, folder)), scratch_path(spark, "arriving-topic")
    target, checkpoint = scratch_path(spark, "emissions"), scratch_path(spark, "emissions-checkpoint")
    running = None
    try:
        for _ in feed(spark, slices, watched):
            if running is None:
                counts = jobs.monthly_totals(spark, jobs.StreamSource(path=watched_files(watched)), tables.registry_table(spark, folder))
                running = (counts.writeStream.outputMode("update").foreachBatch(st.UpsertSink(target))
                           .option("checkpointLocation", checkpoint).start())
            running.processAllAvailable()
    finally:
        if running is not None:
            running.stop()
    if running is None:
        return spark.createDataFrame([], "batch_id long, month string, total_logins long")
    return st.read_log(spark, target).select("batch_id", "month", "total_logins")


def backfill_handover(spark: SparkSession, folder: str, handover: dt.datetime = dt.datetime(2023, 1, 1), path: str | None = None) -> DataFrame:
    """Monthly totals of a service that counts messages before ``handover`` (UTC) in one batch and streams the rest."""
    use_utc(spark)
    path = path or scratch_path(spark, "handover")
    index = FolderIndex(f"{path}/index", COUNTS)
    service = start_after_backfill(spark, tables.decodable_topic(spark, folder), _source(spark, folder, tables.AVRO_MESSAGES),
                                   tables.registry_table(spark, folder), index, f"{path}/checkpoint", f"{path}/history",
                                   handover.replace(tzinfo=handover.tzinfo or dt.timezone.utc), "1 second")
    try:
        service.processAllAvailable()
    finally:
        service.stop()
    return index.read(spark)


def schema_rollout_monthly_counts(spark: SparkSession, folder: str, cuts: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Monthly totals, and how many of the logins had to wait until their schema was registered.

    The topic arrives in slices (``cuts``, or calendar months), so that schemas appear while the stream runs.
    """
    use_utc(spark)
    slices, watched = slice_topic(tables.avro_topic(spark, folder), cuts), scratch_path(spark, "arriving-topic")
    path = scratch_path(spark, "schema-rollout")
    index = FolderIndex(f"{path}/index", ("total_logins", "waited"))
    sink = RolloutSink(lambda: tables.registry_table(spark, folder), path, index)
    batches = 0
    for _ in feed(spark, slices, watched):
        jobs.run(jobs.StreamSource(path=watched_files(watched)).open(spark), sink, f"{path}/checkpoint", "append")
        batches += 1
    sink.finish(spark, batches)
    return index.read(spark)


def missed_delivery_alerts(spark: SparkSession, folder: str, deadline: int = DEADLINE_SECONDS, path: str | None = None) -> DataFrame:
    """Outbox records that had not reached the Avro topic ``deadline`` seconds after they were written.

    Everything present is taken up in one micro-batch, because the files of a topic need not be in order of arrival.
    Under the same ``path`` a second run takes up where the first one stopped.
    """
    path = path or scratch_path(spark, "delivery-watch")
    outbox = stream_topic(spark, table_path(folder, tables.OUTBOX), schema=RECORD_SCHEMA)
    watch_deliveries(spark, outbox, jobs.StreamSource(path=table_path(folder, tables.AVRO_MESSAGES)), tables.registry_table(spark, folder),
                     f"{path}/alerts", f"{path}/checkpoint", deadline)
    return read_missed(spark, f"{path}/alerts")


def stream_restart_equivalence(spark: SparkSession, folder: str, cuts: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Monthly totals of a stream that is stopped and restarted after every slice of the topic.

    The topic is cut by arrival at ``cuts``, or into calendar months.  After every stop the served
    documents must equal a batch count of all slices so far; a difference ends the job with an error.
    """
    use_utc(spark)
    slices, watched = slice_topic(tables.avro_topic(spark, folder), cuts), scratch_path(spark, "arriving-topic")
    target, checkpoint = scratch_path(spark, "restarted"), scratch_path(spark, "restarted-checkpoint")
    arrived = tables.monthly(spark, folder).withColumnRenamed("timestamp", "event_time").withColumnRenamed("broker_time", "timestamp")
    expected = {}
    for r in arrived.groupBy(arrival_slice(cuts).alias("slice"), "month").count().collect():
        expected.setdefault(r["slice"], {})[r["month"]] = r["count"]
    totals: Counter = Counter()
    served = spark.createDataFrame([], "month string, total_logins long")
    for name in feed(spark, slices, watched):
        served = run_monthly(spark, jobs.StreamSource(path=watched_files(watched)), tables.registry_table(spark, folder), target, checkpoint)
        totals.update(expected.get(name, {}))
        found = {r["month"]: r["total_logins"] for r in served.collect()}
        if found != dict(totals):
            raise AssertionError(f"after slice {name} the stream serves {found}, a batch count gives {dict(totals)}")
    return served
