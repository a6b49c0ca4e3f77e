"""Builders for small framed-Avro topics used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from tests import brute

# Registry rows for the tests: key schema, value v1 (no country), value v2 (with a default country).
KEY_SCHEMA = json.dumps({"type": "record", "name": "K", "fields": [
    {"name": "country", "type": "string", "default": "null"}]})
VALUE_V1 = json.dumps({"type": "record", "name": "V", "fields": [
    {"name": "user_id", "type": "int"}, {"name": "timestamp", "type": "long"},
    {"name": "browser_info", "type": "string"}]}, indent=2)
VALUE_V2 = json.dumps({"type": "record", "name": "V", "fields": [
    {"name": "user_id", "type": "int"}, {"name": "timestamp", "type": "long"},
    {"name": "browser_info", "type": "string"}, {"name": "country", "type": "string", "default": "null"}]})
OTHER = json.dumps({"type": "record", "name": "P", "fields": [{"name": "user_id", "type": "int"}]})

REGISTRY_ROWS = [
    (1, "login-events-avro-key", 1, KEY_SCHEMA),
    (2, "login-events-avro-value", 1, VALUE_V1),
    (3, "password-resets-value", 1, OTHER),
    (5, "login-events-avro-value", 2, VALUE_V2),
]


def registry_df(spark):
    rows = [(sid, subj, ver, text, dt.datetime(2022, 1, 1)) for sid, subj, ver, text in REGISTRY_ROWS]
    return spark.createDataFrame(rows, "schema_id long, subject string, version int, schema string, "
                                       "registered_at timestamp")


def varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def zz(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def body(*fields) -> bytes:
    out = b""
    for f in fields:
        if isinstance(f, str):
            raw = f.encode("utf-8")
            out += varint(zz(len(raw))) + raw
        else:
            out += varint(zz(f) & ((1 << 64) - 1))
    return out


def frame(schema_id: int, payload: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + payload


def envelope_rows(values, partition=0, start_offset=0, key=None, broker=dt.datetime(2022, 6, 1)):
    return [(key, v, "login-events-avro", partition, start_offset + i, broker, 0) for i, v in enumerate(values)]


def decode_all(values):
    """Brute-force decode of framed values against the test registry."""
    writers = {sid: (ver, brute.schema_fields(text)) for sid, subj, ver, text in REGISTRY_ROWS
               if subj == "login-events-avro-value"}
    reader = brute.schema_fields(VALUE_V2)
    return [brute.decode_message(v, writers, reader) for v in values]
