"""A service that starts on a long history, and one that runs while schemas are being registered."""

import datetime as dt
from collections import Counter

import pytest
from pyspark import TaskContext

from loginledger.plans import insights, streams
from loginledger.streaming.index_service import FolderIndex
from tests.test_rewrites import avro_rows


def month(seconds):
    try:
        return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).strftime("%Y-%m")
    except OverflowError:
        return None


@pytest.mark.parametrize("size, handover", [("odd", dt.datetime(2022, 6, 1)), ("sf0.001", dt.datetime(2023, 1, 1)), ("sf0.001", dt.datetime(2030, 1, 1))])
def test_backfill_and_stream_meet_at_the_handover_offsets(spark, data_dir, scratch, size, handover):
    rows = avro_rows(spark, f"{data_dir}/{size}")[1]
    starts = {}
    for r, *_ in rows:
        if r.timestamp >= handover:
            starts[r.partition] = min(r.offset, starts.get(r.partition, r.offset))
    expected = {}
    for r, reason, _, login in rows:
        if reason is None:
            late = r.offset >= starts.get(r.partition, r.offset + 1)
            expected.setdefault(month(login["timestamp"]), [0, 0])[late] += 1
    for _ in range(2):
        got = streams.backfill_handover(spark, f"{data_dir}/{size}", handover, scratch).collect()
        assert len(got) == len(expected)
        assert {r.month: [r.backfilled, r.streamed] for r in got} == expected
        assert all(r.total_logins == r.backfilled + r.streamed for r in got)


@pytest.mark.parametrize("moved", [None, dt.datetime(2022, 5, 20), dt.datetime(2040, 1, 1)])
def test_messages_wait_for_their_schema(spark, data_dir, scratch, moved):
    """Also with the latest schema registered while the stream runs, or after its last message."""
    source, folder = f"{data_dir}/sf0.001", f"{scratch}/tables"
    latest, rows = avro_rows(spark, source)
    schemas = spark.read.parquet(f"{source}/registered_schemas.parquet").collect()
    changed = [(r.schema_id, r.subject, r.version, r.schema, moved if moved and r.schema_id == latest.schema_id else r.registered_at) for r in schemas]
    spark.createDataFrame(changed, "schema_id long, subject string, version int, schema string, registered_at timestamp").write.parquet(f"{folder}/registered_schemas.parquet")
    spark.read.parquet(f"{source}/avro_messages.parquet").write.parquet(f"{folder}/avro_messages.parquet")
    registered = {r[2]: r[4] for r in changed if r[1] == latest.subject}
    totals, waited = Counter(), Counter()
    for r, reason, version, login in rows:
        if reason is None:
            totals[month(login["timestamp"])] += 1
            waited[month(login["timestamp"])] += r.timestamp < registered[version]
    cuts = [dt.datetime(2022, 3, 1), dt.datetime(2022, 7, 1)]
    got = streams.schema_rollout_monthly_counts(spark, folder, cuts).collect()
    assert {r.month: (r.total_logins, r.waited) for r in got} == {m: (n, waited[m]) for m, n in totals.items()}
    assert len(got) == len(totals)


def test_counting_stays_spread_when_the_index_is_written(spark, scratch):
    def count(batches):
        for rows in batches:
            yield rows.assign(month=rows["id"].astype(str), total_logins=TaskContext.get().partitionId())[["month", "total_logins"]]

    index = FolderIndex(f"{scratch}/index")
    index(spark.range(0, 4, numPartitions=4).mapInPandas(count, "month string, total_logins long"), 0)
    assert {(r.month, r.total_logins) for r in index.read(spark).collect()} == {(str(i), i) for i in range(4)}


def test_clusters_come_from_stored_features(spark, data_dir):
    clusters = insights.user_behavior_clusters(spark, f"{data_dir}/sf0.001")
    assert "Join" not in clusters._jdf.queryExecution().toString()
    rows = clusters.collect()
    assert len({r.user_id for r in rows}) == len(rows) and {r.cluster for r in rows} == set(range(4))
