"""Plain-Python versions of the decoders, used as brute-force checks in tests."""

from __future__ import annotations

import json


def read_varint(buf: bytes, pos: int, max_bytes: int):
    result, shift, i = 0, 0, 0
    while True:
        if pos + i >= len(buf) or i >= max_bytes:
            return None, pos
        b = buf[pos + i]
        result |= (b & 0x7F) << shift
        shift += 7
        i += 1
        if b < 0x80:
            return result, pos + i


def zigzag(u: int, bits: int) -> int:
    u &= (1 << bits) - 1
    n = (u >> 1) ^ -(u & 1)
    return n


def decode_body(body: bytes, fields: list[tuple[str, str]]):
    """Decode one Avro record of int/long/string fields; None unless it fits exactly."""
    pos, out = 0, {}
    for name, typ in fields:
        if typ == "int":
            u, pos2 = read_varint(body, pos, 5)
            if u is None:
                return None
            out[name] = zigzag(u, 32)
        elif typ == "long":
            u, pos2 = read_varint(body, pos, 10)
            if u is None:
                return None
            out[name] = zigzag(u, 64)
        else:
            u, pos2 = read_varint(body, pos, 10)
            if u is None:
                return None
            n = zigzag(u, 64)
            if n < 0 or pos2 + n > len(body):
                return None
            out[name] = body[pos2:pos2 + n].decode("utf-8", errors="surrogateescape")
            pos2 += n
        pos = pos2
    return out if pos == len(body) else None


def schema_fields(text: str) -> list[tuple[str, str, object]]:
    doc = json.loads(text)
    out = []
    for f in doc["fields"]:
        t = f["type"] if isinstance(f["type"], str) else f["type"]["type"]
        out.append((f["name"], t, f.get("default", None)))
    return out


def decode_message(value: bytes | None, writers: dict[int, tuple[int, list]], reader: list):
    """(reason, version, record) for a framed value, following the decoding rules."""
    if value is None:
        return "null_value", None, None
    if len(value) < 5:
        return "short_frame", None, None
    if value[0] != 0:
        return "bad_magic", None, None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in writers:
        return "unknown_schema", None, None
    version, wfields = writers[sid]
    rec = decode_body(value[5:], [(n, t) for n, t, _ in wfields])
    if rec is None:
        return "bad_body", None, None
    out = {}
    for name, _, default in reader:
        out[name] = rec.get(name, default)
    return None, version, out
