"""Streaming monthly counts: update-mode emissions, late data, restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loginledger.model import ENVELOPE_SCHEMA
from loginledger.streaming import jobs
from loginledger.streaming import serving_table as st
from tests.helpers import body, envelope_rows, frame, registry_df


def _epoch(y, m, d):
    return int(dt.datetime(y, m, d, tzinfo=dt.timezone.utc).timestamp())


# Three slices of a made-up topic; the third carries a late January login.
SLICES = [
    [frame(5, body(1, _epoch(2022, 1, 5), "edge", "US")), frame(5, body(2, _epoch(2022, 2, 5), "edge", "US")),
     frame(2, body(3, _epoch(2022, 2, 6), "safari"))],
    [frame(5, body(1, _epoch(2022, 3, 5), "edge", "US")), b"\x00\x00", None],
    [frame(5, body(4, _epoch(2022, 1, 20), "edge", "Spain")), frame(5, body(4, _epoch(2022, 3, 9), "edge", "Spain"))],
]


def _write_slice(spark, topic, i, values, start_offset=None):
    rows = envelope_rows(values, start_offset=100 * i if start_offset is None else start_offset)
    path = f"{topic}/slice-{i}"
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + i * 100
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def _source(topic):
    return jobs.StreamSource(path=f"{topic}/slice-*/*.parquet", max_files_per_trigger=1)


@pytest.fixture()
def paths(scratch):
    return {k: os.path.join(scratch, k) for k in ("topic", "target", "checkpoint", "quarantine")}


def test_update_mode_emits_changed_months_with_running_totals(spark, paths):
    for i, values in enumerate(SLICES):
        _write_slice(spark, paths["topic"], i, values)
    jobs.monthly_counts(spark, _source(paths["topic"]), registry_df(spark), paths["target"], paths["checkpoint"])
    log = {(r.batch_id, r.month): r.total_logins for r in st.read_log(spark, paths["target"]).collect()}
    assert log == {(0, "2022-01"): 1, (0, "2022-02"): 2, (1, "2022-03"): 1, (2, "2022-01"): 2, (2, "2022-03"): 2}
    current = {r.month: r.total_logins for r in st.read_current(spark, paths["target"], ["month"]).collect()}
    assert current == {"2022-01": 2, "2022-02": 2, "2022-03": 2}


def test_restart_resumes_without_recounting(spark, paths):
    _write_slice(spark, paths["topic"], 0, SLICES[0])
    jobs.monthly_counts(spark, _source(paths["topic"]), registry_df(spark), paths["target"], paths["checkpoint"])
    jobs.monthly_counts(spark, _source(paths["topic"]), registry_df(spark), paths["target"], paths["checkpoint"])
    for i in (1, 2):
        _write_slice(spark, paths["topic"], i, SLICES[i])
    jobs.monthly_counts(spark, _source(paths["topic"]), registry_df(spark), paths["target"], paths["checkpoint"])
    current = {r.month: r.total_logins for r in st.read_current(spark, paths["target"], ["month"]).collect()}
    assert current == {"2022-01": 2, "2022-02": 2, "2022-03": 2}


def test_replayed_batch_replaces_itself(spark, paths):
    df = spark.createDataFrame([("2022-01", 5)], "month string, total_logins long")
    st.write_batch(df, paths["target"], 3)
    st.write_batch(df.withColumn("total_logins", F.lit(6).cast("long")), paths["target"], 3)
    rows = st.read_log(spark, paths["target"]).collect()
    assert [(r.month, r.total_logins, r.batch_id) for r in rows] == [("2022-01", 6, 3)]


def test_decoded_records_and_quarantine(spark, paths):
    for i, values in enumerate(SLICES):
        _write_slice(spark, paths["topic"], i, values)
    jobs.decoded_records(spark, _source(paths["topic"]), registry_df(spark), paths["target"], paths["quarantine"],
                         paths["checkpoint"])
    jobs.decoded_records(spark, _source(paths["topic"]), registry_df(spark), paths["target"], paths["quarantine"],
                         paths["checkpoint"])
    good = jobs.read_appended(spark, paths["target"]).collect()
    bad = jobs.read_appended(spark, paths["quarantine"]).collect()
    assert len(good) == 6 and sorted(r.reason for r in bad) == ["null_value", "short_frame"]
    assert {r.country for r in good if r.user_id == 3} == {"null"}


def test_distinct_users_and_distinct_positions(spark, paths):
    values = SLICES[0] + SLICES[2]
    _write_slice(spark, paths["topic"], 0, values, start_offset=0)
    _write_slice(spark, paths["topic"], 1, values, start_offset=0)  # the same positions read again
    jobs.monthly_counts(spark, _source(paths["topic"]), registry_df(spark), paths["target"], paths["checkpoint"],
                        distinct_positions=True)
    current = {r.month: r.total_logins for r in st.read_current(spark, paths["target"], ["month"]).collect()}
    assert current == {"2022-01": 2, "2022-02": 2, "2022-03": 1}
    users_target = paths["target"] + "-users"
    jobs.monthly_distinct_users(spark, _source(paths["topic"]), registry_df(spark), users_target,
                                paths["checkpoint"] + "-users")
    users = {r.month: r.total_logins for r in st.read_current(spark, users_target, ["month"]).collect()}
    assert users == {"2022-01": 2, "2022-02": 2, "2022-03": 1}
