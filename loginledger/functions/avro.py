"""Avro binary encoding as Spark column expressions.

The login records are flat Avro records of ``int``, ``long`` and ``string``
fields.  Spark's own ``to_avro`` needs the spark-avro package, so records are
encoded with built-in expressions (``functions.avro_batches`` decodes them):

* an ``int`` or ``long`` is a zig-zag varint: 7-bit groups, least significant
  first, with the high bit set on every byte but the last;
* a ``string`` is a varint byte length followed by that many UTF-8 bytes;
* fields follow each other in schema order with no separators.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro primitive types the codec handles, with their Spark types.
SUPPORTED_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "string": T.StringType()}

# Longest varint per type, in bytes (Avro specification).
MAX_VARINT_BYTES = {"int": 5, "long": 10, "string": 10}


class UnsupportedSchema(ValueError):
    """The schema uses Avro features this codec does not decode."""


@dataclass(frozen=True)
class AvroField:
    name: str
    type: str
    has_default: bool = False
    default: object = None


@dataclass(frozen=True)
class RecordSchema:
    name: str
    fields: tuple[AvroField, ...] = field(default_factory=tuple)

    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def get(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, SUPPORTED_TYPES[f.type]) for f in self.fields])


def _type_name(avro_type) -> str:
    if isinstance(avro_type, str):
        return avro_type
    if isinstance(avro_type, dict) and isinstance(avro_type.get("type"), str) \
            and avro_type["type"] in SUPPORTED_TYPES and "logicalType" in avro_type:
        # A logical type over a supported primitive is stored as the primitive.
        return avro_type["type"]
    raise UnsupportedSchema(f"unsupported Avro type {json.dumps(avro_type)}")


def parse_record_schema(text: str) -> RecordSchema:
    """Parse Avro schema JSON text into a flat record description.

    Only records of ``int``, ``long`` and ``string`` fields are accepted; any
    other type is rejected by name.  A ``logicalType`` written next to the
    field type (not inside it) is ignored, as Avro itself ignores it.
    """
    doc = json.loads(text)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise UnsupportedSchema("schema is not a record")
    fields = []
    for f in doc.get("fields", []):
        type_name = _type_name(f.get("type"))
        if type_name not in SUPPORTED_TYPES:
            raise UnsupportedSchema(f"field {f.get('name')!r} has unsupported type {type_name!r}")
        fields.append(AvroField(f["name"], type_name, "default" in f, f.get("default")))
    return RecordSchema(doc.get("name", ""), tuple(fields))


# ---------------------------------------------------------------- frames

def frame_schema_id(binary: Column) -> Column:
    """Bytes 2-5 of a framed message as an unsigned big-endian integer."""
    return F.conv(F.hex(binary.substr(2, 4)), 16, 10).cast("long")


def frame_magic(binary: Column) -> Column:
    """Byte 1 of a framed message as an integer 0-255."""
    return F.conv(F.hex(binary.substr(1, 1)), 16, 10).cast("int")


def frame_body(binary: Column) -> Column:
    """Bytes after the five-byte frame header (possibly empty)."""
    return binary.substr(F.lit(6), F.greatest(F.length(binary) - 5, F.lit(0)))


# ---------------------------------------------------------------- encoding

def _zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint_hex(z: Column) -> Column:
    """Hex text of the varint of an unsigned 64-bit value held in a long."""
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(z, 7 * (i + 1))
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(127)
        byte = F.when(rest != 0, group.bitwiseOR(128)).otherwise(group)
        present = F.lit(True) if i == 0 else (F.shiftrightunsigned(z, 7 * i) != 0)
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.concat(*parts)


def encode_int_hex(n: Column) -> Column:
    """Hex of an Avro ``int`` or ``long`` value."""
    return varint_hex(_zigzag(n))


def encode_string_hex(s: Column) -> Column:
    """Hex of an Avro ``string``: byte length then the text's bytes, unchanged."""
    return F.concat(varint_hex(_zigzag(F.octet_length(s))), F.hex(s.cast("binary")))


def encode_record_hex(schema: RecordSchema, columns: dict[str, Column]) -> Column:
    """Hex text of the Avro body of one record, fields in schema order."""
    parts = []
    for f in schema.fields:
        col = columns[f.name]
        parts.append(encode_string_hex(col) if f.type == "string" else encode_int_hex(col))
    return F.concat(*parts)


def framed(schema_id: int, body_hex: Column) -> Column:
    """Binary message: magic byte 0, four-byte big-endian schema id, body."""
    header = "00" + format(schema_id, "08X")
    return F.unhex(F.concat(F.lit(header), body_hex))
