"""History, topic rewrites and country alerts against plain-Python versions.  Broken messages are made up."""

import datetime as dt
import json
import re

import pytest

from loginledger.model import ENVELOPE_SCHEMA
from loginledger.plans import history, streams
from tests import brute
from tests.helpers import REGISTRY_ROWS, VALUE_V2, body, envelope_rows, frame, registry_df

SIZES = ["sf0.001", "odd"]


def avro_rows(spark, folder):
    """(message, reason, schema version, decoded fields) of every Avro message."""
    schemas = spark.read.parquet(f"{folder}/registered_schemas.parquet").where("subject = 'login-events-avro-value'").collect()
    writers = {r.schema_id: (r.version, brute.schema_fields(r.schema)) for r in schemas}
    latest = max(schemas, key=lambda r: r.version)
    reader = brute.schema_fields(latest.schema)
    return latest, [(r, *brute.decode_message(r.value and bytes(r.value), writers, reader))
                    for r in spark.read.parquet(f"{folder}/avro_messages.parquet").collect()]


def json_login(value):
    """The message's object with its numbers as text, or None."""
    try:
        found = json.loads(value.decode(), parse_int=str, parse_float=str)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def json_user(found):
    text = (found or {}).get("user_id")
    match = re.fullmatch(r"(?:user)?([0-9]+)", text.strip(), re.ASCII) if isinstance(text, str) else None
    return int(match[1]) if match else None


def epoch(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text, re.ASCII):
        return None
    try:
        return int(dt.datetime.fromisoformat(text).timestamp() // 1)
    except ValueError:
        return None


@pytest.mark.parametrize("size", SIZES)
def test_history_matches_plain_python_and_a_second_run_adds_nothing(spark, data_dir, scratch, size):
    folder, path = f"{data_dir}/{size}", f"{scratch}/history"
    expected = {}
    for r, reason, _, login in avro_rows(spark, folder)[1]:
        if reason is None:
            expected[r.topic, r.partition, r.offset] = (login["user_id"], login["timestamp"], login["browser_info"].strip().lower(), login["country"])
    for r in spark.read.parquet(f"{folder}/json_messages.parquet").collect():
        found = json_login(bytes(r.value)) if r.value is not None else None
        user, time = json_user(found), epoch((found or {}).get("timestamp"))
        if user is not None and user < 2 ** 31 and time is not None:
            browser = found.get("browser_info")
            expected[r.topic, r.partition, r.offset] = (user, time, browser and browser.strip().lower(), "null")
    for _ in range(2):
        rows = history.unified_login_history(spark, folder, path).collect()
        assert len(rows) == len(expected)
        assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected
    unusable = history.unusable_messages(spark, path).collect()
    assert unusable and all(r.reason for r in unusable) and not {tuple(r[:3]) for r in unusable} & set(expected)


def alerts_by_hand(rows):
    known, alerts = {}, {}
    for r, reason, _, login in sorted(rows, key=lambda x: (x[0].timestamp, x[0].partition, x[0].offset)):
        if reason is None and login["country"] != "null":
            own = known.setdefault(login["user_id"], [])
            if login["country"] not in own:
                if own:
                    alerts[login["user_id"], login["country"]] = (r.partition, r.offset, r.timestamp, len(own))
                own.append(login["country"])
    return alerts


@pytest.mark.parametrize("size", SIZES)
def test_country_alerts_match_plain_python(spark, data_dir, size):
    got = streams.new_country_login_alerts(spark, f"{data_dir}/{size}").collect()
    expected = alerts_by_hand(avro_rows(spark, f"{data_dir}/{size}")[1])
    assert len(got) == len(expected) and {tuple(r[:2]): tuple(r[2:]) for r in got} == expected


def test_country_alerts_survive_a_restart(spark, scratch):
    from loginledger.streaming import country_alerts, jobs
    writers = {i: (v, brute.schema_fields(t)) for i, s, v, t in REGISTRY_ROWS if s == "login-events-avro-value"}
    topic, target, seen = f"{scratch}/topic", f"{scratch}/alerts", []
    for day, countries in enumerate([["US", "US"], ["US", "Türkiye"], ["null"], ["Türkiye", "US", "Spain"]], 1):
        arrived = dt.datetime(2022, 6, day)
        rows = envelope_rows([frame(5, body(1, 5, "edge", c)) for c in countries], start_offset=10 * day, broker=arrived)
        made = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
        made.coalesce(1).write.mode("append").parquet(topic)
        seen += [(r, *brute.decode_message(bytes(r.value), writers, brute.schema_fields(VALUE_V2))) for r in made.collect()]
        country_alerts.new_country_alerts(spark, jobs.StreamSource(path=topic), registry_df(spark), target, f"{scratch}/checkpoint")
        got = country_alerts.read_alerts(spark, target).collect()
        assert {tuple(r[:2]): tuple(r[2:]) for r in got} == alerts_by_hand(seen)
    assert len(got) == 2


def test_country_alerts_of_a_topic_in_many_files(spark, scratch):
    """The files hold the messages from the last to the first."""
    countries = ["US", "Spain", "Türkiye"]
    rows = [r for i in range(70) for r in envelope_rows([frame(5, body(i % 2, 5, "edge", countries[i // 25]))], start_offset=i,
                                                        broker=dt.datetime(2022, 6, 1) + dt.timedelta(hours=i))]
    spark.createDataFrame(spark.sparkContext.parallelize(rows[::-1], 70), ENVELOPE_SCHEMA).write.parquet(f"{scratch}/avro_messages.parquet")
    registry_df(spark).write.parquet(f"{scratch}/registered_schemas.parquet")
    got = streams.new_country_login_alerts(spark, scratch).collect()
    assert sorted((r.user_id, r.country, r.offset, r.known_countries) for r in got) == [
        (0, "Spain", 26, 1), (0, "Türkiye", 50, 2), (1, "Spain", 25, 1), (1, "Türkiye", 51, 2)]
