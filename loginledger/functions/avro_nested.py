"""Avro records with nullable, nested, repeated and enumerated fields.

Flat records of an Arrow batch are decoded together (``functions.avro_batches``).  Where an
array, a map or a union lies in a record, the messages take different steps, so such
records are decoded one by one.
Encoding needs no such steps and is a column expression for all types but ``float``
and ``double``.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from loginledger.functions.avro import MAX_VARINT_BYTES, UnsupportedSchema, encode_int_hex, encode_string_hex

SIMPLE_TYPES = {"null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
                "float": T.FloatType(), "double": T.DoubleType(), "string": T.StringType(), "bytes": T.BinaryType()}

#: Reads a value at a place of a message and returns it with the place behind it.
Reader = Callable[[bytes, int], tuple[Any, int]]


class BadBody(ValueError):
    """The bytes are no record of the schema."""


def parse_schema(text: str) -> dict:
    """Schema JSON with every type written as an object and every named type in place of its name."""
    return _expand(json.loads(text), {})


def _expand(node, named: dict[str, dict]) -> dict:
    if isinstance(node, list):
        return {"type": "union", "branches": [_expand(branch, named) for branch in node]}
    if isinstance(node, str):
        if node in SIMPLE_TYPES:
            return {"type": node}
        if node in named:
            return named[node]
        raise UnsupportedSchema(f"unknown Avro type {node!r}")
    kind = node["type"]
    if kind == "record":
        made = {"type": kind, "fields": [(f["name"], _expand(f["type"], named)) for f in node["fields"]]}
    elif kind == "enum":
        made = {"type": kind, "symbols": node["symbols"]}
    elif kind == "fixed":
        made = {"type": kind, "size": node["size"]}
    elif kind in ("array", "map"):
        return {"type": kind, "items": _expand(node["items" if kind == "array" else "values"], named)}
    else:
        return _expand(kind, named)
    named[node["name"]] = made
    return made


def nullable_branch(union: dict) -> tuple[int, dict]:
    """Position and type of the branch that is not null, in a union of null and one other type."""
    others = [(i, b) for i, b in enumerate(union["branches"]) if b["type"] != "null"]
    if len(others) != 1 or len(union["branches"]) != 2:
        raise UnsupportedSchema("only unions of null and one other type become a column")
    return others[0]


def spark_type(node: dict) -> T.DataType:
    kind = node["type"]
    if kind == "record":
        return T.StructType([T.StructField(name, spark_type(of)) for name, of in node["fields"]])
    if kind == "array":
        return T.ArrayType(spark_type(node["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(node["items"]))
    if kind == "union":
        return spark_type(nullable_branch(node)[1])
    return {"enum": T.StringType(), "fixed": T.BinaryType()}.get(kind) or SIMPLE_TYPES[kind]


# ---------------------------------------------------------------- decoding

def read_number(data: bytes, at: int, longest: int = MAX_VARINT_BYTES["long"]) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[at:at + longest]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            value &= (1 << 64) - 1
            return (value >> 1) ^ -(value & 1), at + i + 1
    raise BadBody("a number does not end")


def read_int(data: bytes, at: int) -> tuple[int, int]:
    value, at = read_number(data, at, MAX_VARINT_BYTES["int"])
    if not -1 << 31 <= value < 1 << 31:
        raise BadBody("a number is no int")
    return value, at


def read_bytes(data: bytes, at: int, size: int | None = None) -> tuple[bytes, int]:
    if size is None:
        size, at = read_number(data, at)
    if not 0 <= size <= len(data) - at:
        raise BadBody("a text is longer than the message")
    return data[at:at + size], at + size


def read_text(data: bytes, at: int) -> tuple[str, int]:
    raw, at = read_bytes(data, at)
    return raw.decode("utf-8", "replace"), at


def read_boolean(data: bytes, at: int) -> tuple[bool, int]:
    raw, at = read_bytes(data, at, 1)
    if raw > b"\x01":
        raise BadBody("a boolean is neither 0 nor 1")
    return raw == b"\x01", at


def floating(code: str) -> Reader:
    size = struct.calcsize(code)

    def read(data: bytes, at: int):
        raw, at = read_bytes(data, at, size)
        return struct.unpack(code, raw)[0], at
    return read


def choice(values: list) -> Callable[[bytes, int], tuple[Any, int]]:
    """Reads a position and returns the value there."""
    def read(data: bytes, at: int):
        i, at = read_number(data, at)
        if not 0 <= i < len(values):
            raise BadBody("an enum or union has no such member")
        return values[i], at
    return read


def blocks(read_item: Reader) -> Reader:
    def read(data: bytes, at: int):
        items = []
        while True:
            count, at = read_number(data, at)
            if count < 0:
                count, (_, at) = -count, read_number(data, at)
            if count > len(data):
                raise BadBody("a block has more items than the message has bytes")
            if not count:
                return items, at
            for _ in range(count):
                item, at = read_item(data, at)
                items.append(item)
    return read


def sequence(readers: list[Reader]) -> Reader:
    def read(data: bytes, at: int):
        values = []
        for reader in readers:
            value, at = reader(data, at)
            values.append(value)
        return tuple(values), at
    return read


def reader_of(node: dict) -> Reader:
    kind = node["type"]
    if kind == "record":
        names, read_values = [name for name, _ in node["fields"]], sequence([reader_of(of) for _, of in node["fields"]])

        def read_record(data: bytes, at: int):
            values, at = read_values(data, at)
            return dict(zip(names, values)), at
        return read_record
    if kind == "union":
        read_branch = choice([reader_of(branch) for branch in node["branches"]])

        def read_union(data: bytes, at: int):
            branch, at = read_branch(data, at)
            return branch(data, at)
        return read_union
    if kind == "array":
        return blocks(reader_of(node["items"]))
    if kind == "map":
        return blocks(sequence([read_text, reader_of(node["items"])]))
    if kind == "enum":
        return choice(node["symbols"])
    if kind == "fixed":
        return lambda data, at: read_bytes(data, at, node["size"])
    return {"null": lambda data, at: (None, at), "boolean": read_boolean, "int": read_int, "long": read_number,
            "float": floating("<f"), "double": floating("<d"), "string": read_text, "bytes": read_bytes}[kind]


def read_body(data: bytes | None, read: Reader) -> Any:
    """The record that takes up all of ``data``, or None."""
    if data is None:
        return None
    try:
        value, end = read(data, 0)
    except BadBody:
        return None
    return value if end == len(data) else None


def decode_body(body: Column, schema: str) -> Column:
    """Struct of the record in ``body`` (no frame); NULL where the bytes are not exactly one record.

    Bytes of a text that are not UTF-8 become replacement characters.
    Workers need this package: call ``session.share_package`` first.
    """
    node = parse_schema(schema)
    returns = spark_type(node)

    @F.arrow_udf(returns)
    def decode(bodies: pa.Array) -> pa.Array:
        read = reader_of(node)
        return pa.array([read_body(b, read) for b in bodies.to_pylist()], to_arrow_type(returns))

    return decode(body)


# ---------------------------------------------------------------- encoding

def encode_hex(node: dict, value: Column) -> Column:
    """Hex text of a value; arrays are written as one block."""
    kind = node["type"]
    if kind in ("int", "long"):
        return encode_int_hex(value)
    if kind == "string":
        return encode_string_hex(value)
    if kind == "bytes":
        return F.concat(encode_int_hex(F.octet_length(value)), F.hex(value))
    if kind == "boolean":
        return F.when(value, "01").otherwise("00")
    if kind == "enum":
        return encode_int_hex(F.array_position(F.array(*map(F.lit, node["symbols"])), value) - 1)
    if kind == "record":
        return F.concat(*[encode_hex(of, value[name]) for name, of in node["fields"]])
    if kind == "array":
        items = F.array_join(F.transform(value, lambda item: encode_hex(node["items"], item)), "")
        return F.when(F.size(value) == 0, "00").otherwise(F.concat(encode_int_hex(F.size(value)), items, F.lit("00")))
    if kind == "union":
        at, other = nullable_branch(node)
        return F.when(value.isNull(), encode_int_hex(F.lit(1 - at))).otherwise(
            F.concat(encode_int_hex(F.lit(at)), encode_hex(other, value)))
    raise UnsupportedSchema(f"cannot write Avro type {kind!r}")


def encode_body(record: Column, schema: str) -> Column:
    """Avro body (no frame) of a struct with the fields of ``schema``."""
    return F.unhex(encode_hex(parse_schema(schema), record))
