"""Appends with a ledger of offsets, redelivery, country backfill, and values at the edge of what a type holds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loginledger.functions import jsontext as jt
from loginledger.operators import timeline
from loginledger.plans import country_backfill, json_topic
from loginledger.sources.topics import read_topic
from tests.test_rewrites import SIZES, avro_rows


def messages(spark, orders, partition=0):
    rows = [(b"k", str(o).encode(), partition, dt.datetime(2022, 1, 1), o) for o in orders]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, timestamp timestamp, order long")


def positions(spark, topic):
    return sorted((r.offset, bytes(r.value)) for r in read_topic(spark, topic).collect())


def test_migrated_messages_have_offsets_of_their_own(spark, data_dir, scratch):
    topic = f"{scratch}/migrated"
    sent = json_topic.json_to_avro_migration(spark, f"{data_dir}/odd", topic).count()
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == sent


@pytest.mark.parametrize("size", SIZES)
def test_countries_come_from_the_nearest_login(spark, data_dir, size):
    logins = [(r, g) for r, reason, _, g in avro_rows(spark, f"{data_dir}/{size}")[1] if reason is None]
    known = {}
    for _, g in logins:
        if g["country"] != "null":
            known.setdefault(g["user_id"], []).append((g["timestamp"], g["country"].encode()))
    expected = []
    for r, g in logins:
        own, t = known.get(g["user_id"], []), g["timestamp"]
        country, origin = g["country"].encode(), "own"
        if g["country"] == "null":
            earlier, later = [x for x in own if x[0] <= t], [x for x in own if x[0] > t]
            if earlier:
                country, origin = min(c for at, c in earlier if at == max(earlier)[0]), "earlier"
            else:
                country, origin = (min(later)[1], "later") if later else (b"null", "none")
        expected.append((r.partition, r.offset, g["user_id"], t, country.decode(), origin))
    assert sorted(map(tuple, country_backfill.login_country_backfill(spark, f"{data_dir}/{size}").collect())) == sorted(expected)


def test_only_complete_json_objects_are_logins(spark):
    # Made-up broken messages: each closes an enclosing value early and opens another.
    good = ['{"user_id":"user1"}', ' {"user_id":"user1"} ']
    bad = ['{"user_id":"user1"},"x":{"a":1}', '{"user_id":"user1"},{"a":1}', '{"user_id":"user1"}],"x":[{"a":1}', '{"user_id":"user1"}}', "[]", "1"]
    rows = spark.createDataFrame([(v.encode(),) for v in good + bad], "value binary").select(jt.parse_login_json(F.col("value")).alias("j"))
    assert [r.j.is_object for r in rows.collect()] == [True] * len(good) + [False] * len(bad)


def test_timelines_hold_any_login_time(spark):
    low, high = -2 ** 63, 2 ** 63 - 1
    logins = spark.createDataFrame([(1, low, "a"), (1, low + 5, "b"), (1, 0, "a"), (1, high - 3, "a"), (1, high, "b")],
                                   "user_id int, timestamp long, country string")
    found = {(r.session_start, r.session_end, r.logins) for r in timeline.sessions(logins).collect()}
    assert found == {(low, low + 5, 2), (0, 0, 1), (high - 3, high, 2)}
    assert timeline.densest_span(logins).first().max_per_span == 2
    assert sum(r.mixed for r in timeline.mixed_neighbourhood(logins, "country", 3600).collect()) == 4
