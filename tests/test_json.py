"""JSON login parsing, month and instant rules, and JSON encoding."""

import datetime as dt
import json

from pyspark.sql import functions as F

from loginledger.functions import jsontext as jt
from loginledger.model import ENVELOPE_SCHEMA
from loginledger.operators.logins import json_parsed
from loginledger.plans.json_topic import migrate_to_avro, quarantine_reason
from loginledger.sources.registry import SchemaRegistry
from tests.helpers import body, frame, registry_df

# Made-up login messages covering the parser's edge cases.
EDGE_VALUES = [
    '{"user_id":"user1","timestamp":"2022-01-01T00:00:00Z","browser_info":"safari"}',
    '{"user_id":"user2","timestamp":"2022-01-31T23:59:59Z","browser_info":"chrome"}',
    '{"user_id":"user2","timestamp":"2022-01-31T23:59:59Z","browser_info":"chrome"}',
    '{"user_id":"user3","timestamp":"2022-02-01T00:00:00Z","browser_info":"edge","x":1}',
    '{"user_id":500,"timestamp":"2022-12-31T00:00:00Z"}',
    '{"user_id":"user4","timestamp":"2022-01-31T23:30:00-05:00","browser_info":"firefox"}',
    '{"user_id":"user5","timestamp":"junk","browser_info":"edge"}',
    '{bad',
    None,
]


def _topic(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "login-events-json", 0, i, dt.datetime(2022, 1, 1), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_written_month_counts(spark):
    parsed = json_parsed(_topic(spark, EDGE_VALUES)).withColumn("month", jt.written_month(F.col("ts_text")))
    counts = {r.month: r["count"] for r in parsed.groupBy("month").count().collect()}
    assert counts == {None: 3, "2022-01": 4, "2022-02": 1, "2022-12": 1}


def test_fields_read_as_text(spark):
    rows = json_parsed(_topic(spark, EDGE_VALUES)).orderBy("offset").collect()
    assert rows[4].user_id == "500" and rows[4].browser_info is None
    assert rows[7].user_id is None and rows[7].is_object is False
    assert rows[8].ts_text is None


def test_quarantine_reasons(spark):
    values = EDGE_VALUES + ['{"user_id":"u","browser_info":"x"}', '{"timestamp":null}', '[1,2]',
                            '{"timestamp":"2022-02-30"}', '{"timestamp":" 2022-03-01 10:00"}']
    rows = quarantine_reason(json_parsed(_topic(spark, values))).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, None, None, None, None, None, "bad_timestamp", "malformed",
                                        "null_value", "no_timestamp", "no_timestamp", "malformed",
                                        "bad_timestamp", None]


def test_instants_and_normalisation(spark):
    df = spark.createDataFrame([("2022-01-31T23:30:00-05:00", " user12 ", " CHROME"),
                                ("2022-01-31T23:30:00.123Z", "42", "Safari"),
                                ("2022-01-31 23:30:00Z", "user4x", None),
                                ("2022-01-31T24:00:00Z", "usér5", "edge")], "t string, u string, b string")
    rows = df.select(jt.written_instant(F.col("t")).alias("i"), jt.numeric_user_id(F.col("u")).alias("n"),
                     jt.normalize_browser(F.col("b")).alias("b")).collect()
    assert rows[0].i == dt.datetime(2022, 2, 1, 4, 30)
    assert rows[1].i == dt.datetime(2022, 1, 31, 23, 30, 0, 123000)
    assert rows[2].i is None and rows[3].i is None
    assert [r.n for r in rows] == [12, 42, None, None]
    assert [r.b for r in rows] == ["chrome", "safari", None, "edge"]


def test_json_encoding_matches_python_json(spark):
    # Made-up browser texts with quotes, control characters and non-ASCII letters.
    texts = ["chrome", 'say "hi"', "back\\slash", "tab\tnew\nline", "Türkiye", "emoji \U0001F600", "\x01", "日本"]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(jt.json_string_literal(F.col("t"))).collect()
    assert [r[0] for r in out] == [json.dumps(t) for t in texts]


def test_migration_to_avro_uses_first_version(spark):
    reg = SchemaRegistry.from_table(registry_df(spark))
    values = ['{"user_id":" user7 ","timestamp":"2022-03-15T00:00:00.9+01:00","browser_info":" Edge "}',
              '{"user_id":"user99999999999","timestamp":"2022-03-15T00:00:00Z","browser_info":"x"}',
              '{"user_id":"user1","timestamp":"2022-03-15","browser_info":"x"}']
    rows = migrate_to_avro(json_parsed(_topic(spark, values)), reg).collect()
    assert len(rows) == 1
    # 2022-03-15T00:00:00.9+01:00 is 2022-03-14T23:00:00.9Z; the fraction is dropped.
    assert rows[0].value == frame(2, body(7, 1647302400 - 3600, "edge"))
