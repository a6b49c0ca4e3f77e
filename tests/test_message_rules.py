"""Rules for single messages: what counts as JSON, literal numbers, strict Avro decoding."""

import json

import pytest
from pyspark.sql import functions as F

from loginledger.functions import jsontext as jt
from loginledger.plans import topic_health


@pytest.mark.parametrize("message, user_id, is_object", [
    ('{"user_id": "user1"}', "user1", True),
    ("{'user_id': 'user1'}", None, False),
    ('{"user_id": "user1"} junk', None, False),
    ('{"user_id": "user1"', None, False),
    ('{"user_id": 1.50}', "1.50", True),
    ('{"user_id": 1e5, "other": [1, {"a": 2}]}', "1e5", True),
    ('{"user_id": NaN}', None, False),
    ("[1]", None, False),
    ("null", None, False),
    (None, None, False),
])
def test_only_whole_json_objects_are_read(spark, message, user_id, is_object):
    row = spark.createDataFrame([(message,)], "v string").select(jt.parse_login_json(F.col("v").cast("binary")).alias("p")).first()
    assert (row.p.user_id, bool(row.p.is_object)) == (user_id, is_object)


def test_a_final_line_break_is_part_of_the_text(spark):
    row = spark.createDataFrame([("user5\n", "2022-01-01T00:00:00Z\n")], "u string, t string").select(
        F.col("u").rlike(jt.USER_ID_PATTERN).alias("u"), jt.written_instant(F.col("t")).alias("t"),
        jt.json_string_literal(F.col("u")).alias("j")).first()
    assert (row.u, row.t, json.loads(row.j)) == (False, None, "user5\n")


@pytest.mark.parametrize("read", [lambda df: df.count(), lambda df: df.select("country").collect()])
def test_strict_decoding_fails_whatever_is_read(spark, data_dir, read):
    with pytest.raises(Exception, match="does not fit the latest schema"):
        read(topic_health.decode_avro_latest_strict(spark, f"{data_dir}/sf0.001"))
