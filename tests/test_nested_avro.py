"""Nested Avro records: golden bytes, damaged bytes, nested login schemas and the profile topic."""

import json
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loginledger.functions import avro_nested as nested
from loginledger.operators.logins import avro_decoded
from loginledger.plans import profiles
from loginledger.session import share_package
from loginledger.sources.registry import SchemaRegistry
from tests.helpers import body, envelope_rows, frame, registry_df

EVERY_TYPE = json.dumps({"type": "record", "name": "All", "fields": [
    {"name": "flag", "type": "boolean"}, {"name": "ratio", "type": "double"}, {"name": "small", "type": "float"},
    {"name": "colour", "type": {"type": "enum", "name": "Colour", "symbols": ["red", "green"]}},
    {"name": "note", "type": ["string", "null"]},
    {"name": "at", "type": {"type": "record", "name": "Place", "fields": [{"name": "x", "type": "int"}]}},
    {"name": "more", "type": {"type": "array", "items": "Place"}},
    {"name": "tags", "type": {"type": "map", "values": "long"}},
    {"name": "code", "type": {"type": "fixed", "name": "Code", "size": 2}}]})


def test_every_type_is_read(spark):
    start = b"\x01" + struct.pack("<d", 0.1) + struct.pack("<f", 1.5) + body(1)
    # Arrays come in blocks; a negative count is followed by the block's size in bytes.
    blocks = body(2, 7, -8) + body(-1, 1, 9) + body(0)
    good = start + body(0, "é") + body(-5) + blocks + body(1, "k", -1 << 63, 0) + b"\x00\xff"
    empty = start + body(1) + body(5) + body(0) + body(0) + b"ab"
    damaged = [good[:-1], good + b"\x00", b"\x02" + good[1:], b"", start[:-1] + body(2) + good[len(start):],
               start + body(1, 5) + body(1 << 40), None]
    share_package(spark)
    df = spark.createDataFrame([(i, b) for i, b in enumerate([good, empty, *damaged])], "i int, b binary")
    got = [r[0] for r in df.orderBy("i").select(nested.decode_body(F.col("b"), EVERY_TYPE)).collect()]
    assert got[0] == Row(flag=True, ratio=0.1, small=1.5, colour="green", note="é", at=Row(x=-5),
                         more=[Row(x=7), Row(x=-8), Row(x=9)], tags={"k": -1 << 63}, code=b"\x00\xff")
    assert (got[1].note, got[1].more, got[1].tags, got[1].code) == (None, [], {}, b"ab")
    assert got[2:] == [None] * len(damaged)


def test_unions_of_several_types_are_refused():
    with pytest.raises(nested.UnsupportedSchema):
        nested.spark_type(nested.parse_schema('["null", "int", "string"]'))


def test_logins_of_a_nested_schema_version_are_decoded(spark):
    text = json.dumps({"type": "record", "name": "V", "fields": [
        {"name": "user_id", "type": "int"}, {"name": "tags", "type": {"type": "array", "items": "string"}},
        {"name": "timestamp", "type": "long"}, {"name": "browser_info", "type": "string"},
        {"name": "country", "type": ["null", "string"]}]})
    unusable = text.replace('"int"', '"double"')
    schemas = registry_df(spark)
    for number, (schema_id, schema) in enumerate([(8, text), (9, unusable)], start=3):
        schemas = schemas.union(schemas.where("schema_id = 5").select(
            F.lit(schema_id).cast("long"), "subject", F.lit(number), F.lit(schema), "registered_at"))
    values = [frame(8, body(1, 1, "a", 0, 100, "FF", 1, "Chad")), frame(8, body(2, 0, 200, "IE", 0)), frame(8, body(3, 0)),
              frame(9, body(1)), frame(5, body(4, 400, "Opera", "Peru")), frame(2, body(5, 500, "Edge")), None]
    topic = spark.createDataFrame(envelope_rows(values), "key binary, value binary, topic string, partition int, offset long, "
                                                         "timestamp timestamp, timestampType int")
    got = avro_decoded(topic, SchemaRegistry.from_table(schemas)).orderBy("offset").select(
        "user_id", "timestamp", "browser_info", "country", "schema_version", "defaulted", "decode_error").collect()
    assert [tuple(r) for r in got] == [
        (1, 100, "FF", "Chad", 3, [], None), (2, 200, "IE", "null", 3, ["country"], None),
        (None, None, None, None, None, None, "bad_body"), (None, None, None, None, None, None, "unknown_schema"),
        (4, 400, "Opera", "Peru", 2, [], None), (5, 500, "Edge", "null", 1, ["country"], None),
        (None, None, None, None, None, None, "null_value")]


def profiles_by_hand(logins):
    users = defaultdict(list)
    for login in logins:
        users[login[0]].append(login[1:])
    for user, rows in users.items():
        named = [(-at, country) for at, _, country in rows if country != "null"]
        country = min(named)[1] if named else None
        browsers = sorted(Counter(b for _, b, _ in rows).items(), key=lambda b: (-b[1], b[0].encode()))
        last = max(at for at, _, _ in rows)
        uses = [x for browser in browsers for x in browser]
        yield user, last, country, body(user, last, *([1, country] if named else [0]), len(browsers), *uses, 0)


def test_profile_topic_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    logins = profiles.tables.logins(spark, folder).select("user_id", "timestamp", "browser_info", "country").collect()
    got = profiles.user_profile_topic(spark, folder).collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got) == sorted(profiles_by_hand(logins))


def test_profiles_at_the_limits_of_time(spark):
    rows = [(-7, -1 << 63, "b", "Chad"), (-7, -1 << 63, "a", "Benin"), (-7, 5, "b", "null"), (8, (1 << 63) - 1, "", "null")]
    df = spark.createDataFrame(rows, "user_id int, timestamp long, browser_info string, country string")
    got = profiles.user_profiles(df).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(-7, 5, "Benin", [Row(browser_info="b", logins=2), Row(browser_info="a", logins=1)]),
                                       (8, (1 << 63) - 1, None, [Row(browser_info="", logins=1)])]
