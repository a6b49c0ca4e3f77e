"""Alerts for undelivered outbox records.  Records and messages of the first test are made up."""

import datetime as dt

from loginledger.model import ENVELOPE_SCHEMA
from loginledger.plans import streams, tables
from loginledger.sources.topics import stream_topic
from loginledger.streaming import jobs
from loginledger.streaming.delivery_watch import RECORD_SCHEMA, read_missed, watch_deliveries
from tests.helpers import body, envelope_rows, frame, registry_df

START = dt.datetime(2022, 6, 1, 12)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_alerts_across_restarts(spark, scratch):
    outbox, topic, target = f"{scratch}/outbox", f"{scratch}/topic", f"{scratch}/alerts"

    def step(records, messages):
        rows = [(seq, user, 7, "edge", "US", None if created is None else at(created)) for seq, user, created in records]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(outbox)
        rows = [row for user, arrived in messages for row in envelope_rows(
            [b"\x00" if user is None else frame(5, body(user, 7, "edge", "US"))], broker=at(arrived))]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        watch_deliveries(spark, stream_topic(spark, outbox, schema=RECORD_SCHEMA), jobs.StreamSource(path=topic),
                         registry_df(spark), target, f"{scratch}/checkpoint")
        return sorted(r.seq for r in read_missed(spark, target).collect())

    # One arrival serves both records of user 1; user 2 arrives a second late, user 3 at the deadline.
    assert step([(1, 1, 0), (2, 1, 10), (3, 2, 0), (4, 3, 0), (5, None, 0), (6, 4, None)], [(1, 10), (1, 10), (3, 300)]) == []
    assert step([(7, 5, 100)], [(2, 301), (5, 99)]) == [3, 5]
    assert step([], [(None, 400)]) == [3, 5]
    # A message from after the deadline ends the wait; a record that is read late still finds its arrival.
    assert step([(8, 3, 200)], [(5, 401)]) == [3, 5, 7]
    assert step([], []) == [3, 5, 7]


def test_alerts_match_brute_force(spark, data_dir, scratch):
    for name in ("odd", "sf0.001"):
        folder, arrived = f"{data_dir}/{name}", {}
        for r in tables.logins(spark, folder).select("user_id", "timestamp", "browser_info", "country", "broker_time").collect():
            arrived.setdefault(r[:4], []).append(r.broker_time)
        newest = tables.avro_topic(spark, folder).agg({"timestamp": "max"}).first()[0]
        expected = set()
        for r in tables.outbox(spark, folder).collect():
            login = (r.user_id, r.timestamp, r.browser_info, r.country)
            if r.created_at is not None:
                due = r.created_at + dt.timedelta(seconds=300)
                on_time = None not in login and any(r.created_at <= t <= due for t in arrived.get(login, ()) if t)
                if not on_time and due < newest:
                    expected.add((r.seq, *login, r.created_at, due))
        for _ in range(2):
            found = streams.missed_delivery_alerts(spark, folder, path=f"{scratch}/{name}").collect()
            assert len(found) == len(expected) > 0 and {tuple(r) for r in found} == expected
