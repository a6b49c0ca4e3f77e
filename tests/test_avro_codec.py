"""Avro framing, encoding and decoding against golden bytes and a plain-Python decoder."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loginledger.functions import avro as av
from loginledger.model import ENVELOPE_SCHEMA, VALUE_SUBJECT
from loginledger.operators.avro_decode import decode_framed
from loginledger.operators.logins import avro_decoded, decode_keys, decode_latest
from loginledger.sources.registry import SchemaRegistry, latest_schemas
from tests import brute
from tests.helpers import body, decode_all, envelope_rows, frame, registry_df

# Bodies written by the Apache Avro library for an int, long, string, string record.
GOLDEN = [
    (7, 1647302400, "edge", "US", "0E80DCFEA20C0865646765045553"),
    (1, 1640995200, "safari", "Finland", "0280E6FC9C0C0C7361666172690E46696E6C616E64"),
    (64, 1643673599, "chrome", "India", "8001FEDFC39F0C0C6368726F6D650A496E646961"),
    (500, 1672444800, "firefox", "South Korea", "E80780EEFBBA0C0E66697265666F7816536F757468204B6F726561"),
    (-1, 0, "", "España", "0100000E45737061C3B161"),
]


def _registry(spark):
    return SchemaRegistry.from_table(registry_df(spark))


def test_encoder_matches_golden_bytes(spark):
    reg = _registry(spark)
    rec = reg.latest(VALUE_SUBJECT).record
    df = spark.createDataFrame([g[:4] for g in GOLDEN], "user_id int, timestamp long, browser_info string, country string")
    cols = {c: F.col(c) for c in ["user_id", "timestamp", "browser_info", "country"]}
    got = [r[0] for r in df.select(av.encode_record_hex(rec, cols)).collect()]
    assert got == [g[4] for g in GOLDEN]


def test_framed_message_layout(spark):
    df = spark.createDataFrame([("0E80DCFEA20C0865646765045553",)], "h string")
    got = df.select(F.hex(av.framed(3, F.col("h")))).first()[0]
    assert got == "00000000030E80DCFEA20C0865646765045553"


def test_decoder_reads_golden_bytes(spark):
    values = [frame(5, bytes.fromhex(g[4])) for g in GOLDEN]
    df = spark.createDataFrame(envelope_rows(values), ENVELOPE_SCHEMA)
    rows = avro_decoded(df, _registry(spark)).orderBy("offset").collect()
    assert [(r.user_id, r.timestamp, r.browser_info, r.country) for r in rows] == [g[:4] for g in GOLDEN]
    assert all(r.decode_error is None and r.schema_version == 2 for r in rows)


def test_decode_outcomes_for_bad_frames(spark):
    good_v1 = frame(2, body(7, 1647302400, "edge"))
    good_v2 = frame(5, body(7, 1647302400, "edge", "US"))
    values = [
        good_v1,                                   # older writer: country takes the default text
        good_v2,
        b"\x01" + good_v2[1:],                     # wrong magic byte
        frame(99, good_v2[5:]),                    # unknown schema id
        frame(3, body(7)),                         # registered, but under another subject
        good_v2[:7],                               # truncated body
        good_v2 + b"\x00",                         # a byte left over
        b"\x00\x00",                               # shorter than the header
        None,                                      # no payload
        frame(5, body(7, 1647302400, "edge")),     # v2 id, v1 body: too short
        b'{"user_id": 1}',                         # JSON sent by mistake
        frame(5, body(-2**31, -2**63, "x" * 300, "Türkiye")),
        frame(5, body(2**31 - 1, 2**63 - 1, "", "")),
        frame(5, bytes.fromhex("80808080100000")),  # int varint longer than five bytes
        frame(5, body(1, 2) + bytes.fromhex("FFFFFFFFFFFFFFFFFF01")),  # string length beyond the message
    ]
    df = spark.createDataFrame(envelope_rows(values), ENVELOPE_SCHEMA)
    rows = avro_decoded(df, _registry(spark)).orderBy("offset").collect()
    expected = decode_all(values)
    got = [(r.decode_error, r.schema_version,
            None if r.decode_error else dict(user_id=r.user_id, timestamp=r.timestamp,
                                             browser_info=r.browser_info, country=r.country)) for r in rows]
    assert got == expected
    assert [g[0] for g in got[:11]] == [None, None, "bad_magic", "unknown_schema", "unknown_schema", "bad_body",
                                        "bad_body", "short_frame", "null_value", "bad_body", "bad_magic"]
    assert got[0][2]["country"] == "null"
    assert rows[0].defaulted == ["country"] and rows[1].defaulted == []


def test_decoder_matches_plain_python_on_odd_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    messages = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/avro_messages.parquet")
    reg = SchemaRegistry.from_table(spark.read.parquet(f"{folder}/registered_schemas.parquet"))
    rows = avro_decoded(messages, reg).select("value", "decode_error", "schema_version", "user_id", "timestamp",
                                               "browser_info", "country").collect()
    schemas = pq.read_table(f"{folder}/registered_schemas.parquet").to_pylist()
    value_rows = [r for r in schemas if r["subject"] == VALUE_SUBJECT]
    writers = {r["schema_id"]: (r["version"], brute.schema_fields(r["schema"])) for r in value_rows}
    reader = brute.schema_fields(max(value_rows, key=lambda r: r["version"])["schema"])
    mismatches = 0
    for r in rows:
        exp = brute.decode_message(r.value, writers, reader)
        got = (r.decode_error, r.schema_version,
               None if r.decode_error else dict(user_id=r.user_id, timestamp=r.timestamp,
                                                browser_info=r.browser_info, country=r.country))
        mismatches += got != exp
    assert len(rows) > 1000 and mismatches == 0


def test_decoding_plan_does_not_grow_with_the_fields(spark):
    def steps(count):
        schema = av.RecordSchema("wide", tuple(av.AvroField(f"f{i}", "long") for i in range(count)))
        messages = spark.createDataFrame([(frame(1, bytes(2 * i for i in range(count))),)], "value binary")
        rows = decode_framed(messages, "value", {1: (1, schema)}, schema)
        assert [rows.first()[f"f{i}"] for i in range(count)] == list(range(count))
        return len(rows._jdf.queryExecution().optimizedPlan().toString().splitlines())

    assert steps(2) == steps(40)


def test_key_decoding_and_latest_schema_reading(spark):
    key = frame(1, body("US"))
    values = [frame(5, body(7, 1647302400, "edge", "US")), frame(2, body(7, 1647302400, "edge"))]
    rows = [(key, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    reg = _registry(spark)
    keys = decode_keys(df, reg, field_prefix="").select("country", "key_decode_error").collect()
    assert [tuple(r) for r in keys] == [("US", None), ("US", None)]
    latest = decode_latest(df, reg, check_magic=True).orderBy("offset").select("decode_error").collect()
    assert [r[0] for r in latest] == [None, "bad_body"]


def test_latest_schema_per_subject(spark):
    got = {r.subject: (r.version, r.schema_id) for r in latest_schemas(registry_df(spark)).collect()}
    assert got == {"login-events-avro-key": (1, 1), "login-events-avro-value": (2, 5),
                   "password-resets-value": (1, 3)}


def test_round_trip_of_encoded_records(spark):
    reg = _registry(spark)
    rec = reg.latest(VALUE_SUBJECT).record
    data = [(i * 7919 - 40000, i * 104729 * 1000 - 2**40, "b" * (i % 130), "c" * (i % 3)) for i in range(200)]
    df = spark.createDataFrame(data, "user_id int, timestamp long, browser_info string, country string")
    cols = {c: F.col(c) for c in ["user_id", "timestamp", "browser_info", "country"]}
    msgs = df.select(F.lit(None).cast("binary").alias("key"), av.framed(5, av.encode_record_hex(rec, cols)).alias("value"),
                     F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                     F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    back = avro_decoded(msgs, reg).select("user_id", "timestamp", "browser_info", "country", "decode_error").collect()
    assert sorted(tuple(r)[:4] for r in back) == sorted(data)
    assert all(r.decode_error is None for r in back)


def _write_tables(spark, folder, values):
    spark.createDataFrame(envelope_rows(values), ENVELOPE_SCHEMA).write.parquet(f"{folder}/avro_messages.parquet")
    registry_df(spark).write.parquet(f"{folder}/registered_schemas.parquet")


def test_strict_latest_decoding_fails_the_job_on_a_bad_value(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import CapturedException

    from loginledger.plans import topic_health
    clean = [frame(5, body(7, 1647302400, "edge", "US")), None, frame(99, body(1, 2, "x", "y"))]
    _write_tables(spark, scratch + "/clean", clean)
    rows = topic_health.decode_avro_latest_strict(spark, scratch + "/clean").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 2, "x", "y"), (7, 1647302400, "edge", "US")]
    _write_tables(spark, scratch + "/dirty", clean + [frame(2, body(7, 1647302400, "edge"))])
    with pytest.raises((CapturedException, PySparkException)):
        topic_health.decode_avro_latest_strict(spark, scratch + "/dirty").collect()
