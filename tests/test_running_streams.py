"""Services that run until stopped, and streams fed slice by slice.  All messages are made up."""

import datetime as dt
import os

import pytest

from loginledger.model import ENVELOPE_SCHEMA
from loginledger.plans import monthly, streams
from loginledger.streaming import jobs
from loginledger.streaming.index_service import ConnectorIndex, FolderIndex, start_index_service
from tests.helpers import body, envelope_rows, frame, registry_df


def login(user, year, month, country="US"):
    return frame(5, body(user, int(dt.datetime(year, month, 5, tzinfo=dt.timezone.utc).timestamp()), "edge", country))


def write(spark, topic, values, start):
    spark.createDataFrame(envelope_rows(values, start_offset=start), ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def stored(spark, index):
    rows = index.read(spark).collect()
    assert len(rows) == len({r.month for r in rows})
    return {r.month: r.total_logins for r in rows}


def test_index_service_takes_up_new_messages_and_resumes(spark, scratch):
    topic, checkpoint = f"{scratch}/topic", f"{scratch}/checkpoint"
    index = FolderIndex(f"{scratch}/index")
    write(spark, topic, [login(1, 2022, 1), login(2, 2022, 1), login(3, 2022, 2), b"\x00", None], 0)

    def start():
        return start_index_service(spark, jobs.StreamSource(path=topic), registry_df(spark), index, checkpoint, "200 milliseconds")

    service = start()
    service.processAllAvailable()
    assert stored(spark, index) == {"2022-01": 2, "2022-02": 1}
    write(spark, topic, [login(4, 2022, 1), frame(5, body(1, 2 ** 62, "edge", "US"))], 10)
    service.processAllAvailable()
    assert service.isActive and stored(spark, index) == {"2022-01": 3, "2022-02": 1, None: 1}
    service.stop()
    write(spark, topic, [login(5, 2022, 3), login(5, 2022, 2)], 20)
    service = start()
    service.processAllAvailable()
    service.stop()
    assert stored(spark, index) == {"2022-01": 3, "2022-02": 2, "2022-03": 1, None: 1}
    files = [f for _, _, names in os.walk(index.path) for f in names if f.endswith(".parquet")]
    assert len(files) == 4


def test_repeated_batch_replaces_its_documents(spark, scratch):
    index = FolderIndex(f"{scratch}/index")
    batch = spark.createDataFrame([("2022-01", 5), ("2022-02", 1)], "month string, total_logins long")
    index(batch, 0)
    index(batch.where("month = '2022-01'").selectExpr("month", "7L total_logins"), 1)
    index(batch.where("month = '2022-01'").selectExpr("month", "7L total_logins"), 1)
    assert stored(spark, index) == {"2022-01": 7, "2022-02": 1}


def test_connector_gets_format_and_options(spark, scratch):
    batch = spark.createDataFrame([("2022-01", 5)], "month string, total_logins long")
    ConnectorIndex("json", {"path": f"{scratch}/json", "compression": "gzip"})(batch, 0)
    assert spark.read.json(f"{scratch}/json").collect()[0].total_logins == 5
    assert any(f.endswith(".json.gz") for f in os.listdir(f"{scratch}/json"))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stream_results_equal_the_batch_count(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    batch = {r.month: r.total_logins for r in monthly.avro_monthly_backfill(spark, folder).collect()}
    assert {r.month: r.total_logins for r in streams.monthly_index_service(spark, folder).collect()} == batch
    emitted = streams.monthly_count_emissions(spark, folder).collect()
    last = {}
    for r in sorted(emitted, key=lambda r: r.batch_id):
        assert r.total_logins > last.get(r.month, 0)
        last[r.month] = r.total_logins
    assert last == batch
    arrivals = monthly.broker_month_counts(spark, folder).count()
    assert {r.batch_id for r in emitted} == set(range(arrivals))
    cuts = [dt.datetime(2022, 3, 10), dt.datetime(2022, 3, 10, 5), dt.datetime(2022, 9, 1)]
    restarted = streams.stream_restart_equivalence(spark, folder, cuts)
    assert {r.month: r.total_logins for r in restarted.collect()} == batch
