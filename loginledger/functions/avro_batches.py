"""Decode framed flat Avro records, all messages of an Arrow batch at once.

The messages of one writer schema are walked together, field by field: numpy
reads the varint at every message's current place, which is a number or the length of a
text, and moves the places on.  So the work per message is a few array operations,
and the plan of a query stays the same however many fields and schemas there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from loginledger.functions.avro import MAX_VARINT_BYTES, RecordSchema

# Reasons a message does not decode, in the order they are checked.
DECODE_ERRORS = ("null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body")
HEADER_BYTES = 5


def read_varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned value and length of the varint at each place; length 0 where no byte within ten ends it."""
    value, length = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
    going = np.arange(len(at))
    for i in range(MAX_VARINT_BYTES["long"]):
        byte = data[at[going] + i]
        value[going] |= (byte & 127).astype(np.uint64) << np.uint64(7 * i)
        length[going[byte < 128]] = i + 1
        going = going[byte >= 128]
        if not len(going):
            break
    return value, length


def unzigzag(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)


def texts_at(data: np.ndarray, start: np.ndarray, length: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Strings of the bytes at the given places, unchanged even if they are not UTF-8."""
    ends = np.concatenate([[0], np.cumsum(length)])
    chosen = data[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(start), [
        pa.py_buffer(np.packbits(valid, bitorder="little")), pa.py_buffer(ends), pa.py_buffer(chosen)])


class FrameDecoder:
    """Turns framed messages into rows of ``returns``.

    These hold ``decode_error``, ``schema_id``, ``schema_version``, ``defaulted`` and the
    reader's fields, in this order.  ``writers`` maps schema ids to (version, schema); with
    ``forced_writer`` every message is read by that schema, whatever id it names.
    """

    def __init__(self, writers: dict[int, tuple[int, RecordSchema]], reader: RecordSchema,
                 forced_writer: RecordSchema | None = None, check_magic: bool = True):
        self.reader, self.check_magic, self.forced = reader, check_magic, forced_writer is not None
        self.writers = {0: (0, forced_writer)} if self.forced else writers
        self.returns = T.StructType([
            T.StructField("decode_error", T.StringType()), T.StructField("schema_id", T.LongType()),
            T.StructField("schema_version", T.IntegerType()), T.StructField("defaulted", T.ArrayType(T.StringType())),
            *[T.StructField(f"field_{i}", f.dataType) for i, f in enumerate(reader.spark_schema())]])

    def __call__(self, frames: pa.Array) -> pa.Array:
        n = len(frames)
        null = np.asarray(frames.is_null())
        frames = frames.cast(pa.large_binary())
        _, offsets, content = frames.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[frames.offset:frames.offset + n + 1] if n else np.zeros(1, dtype=np.int64)
        start, end = offsets[:-1], offsets[1:]
        defaults = [str(f.default).encode() if f.type == "string" and f.default is not None else b"" for f in self.reader.fields]
        default_at = offsets[-1] + np.cumsum([0, *map(len, defaults)])
        # Default texts follow the messages, and then room for the bytes that are looked at beyond an end.
        data = np.frombuffer(b"".join([memoryview(content or b"")[:offsets[-1]], *defaults, bytes(16)]), dtype=np.uint8)

        short = end - start < HEADER_BYTES
        schema_id = np.zeros(n, dtype=np.int64)
        for i in range(1, HEADER_BYTES):
            schema_id = schema_id << 8 | data[start + i]
        named = np.zeros(n, dtype=np.int64) if self.forced else schema_id
        unmagic = (data[start] != 0) if self.check_magic else np.zeros(n, dtype=bool)
        error = np.select([null, short, unmagic, ~np.isin(named, list(self.writers))], [0, 1, 2, 3], 4)

        writer = np.zeros(n, dtype=np.int64)
        numbers = [np.zeros(n, dtype=np.int64) for _ in self.reader.fields]
        starts, lengths = [x.copy() for x in numbers], [x.copy() for x in numbers]
        good = np.zeros(n, dtype=bool)
        for w, (key, (_, schema)) in enumerate(self.writers.items()):
            rows = np.flatnonzero((error == 4) & (named == key))
            at, found = start[rows] + HEADER_BYTES, {}
            for field in schema.fields:
                value, size = read_varints(data, at)
                number = unzigzag(value & np.uint64(0xFFFFFFFF) if field.type == "int" else value)
                at = at + size
                fits = (size > 0) & (size <= MAX_VARINT_BYTES[field.type]) & (at <= end[rows])
                if field.type == "string":
                    fits &= (number >= 0) & (number <= end[rows] - at)
                rows, at, number = rows[fits], at[fits], number[fits]
                found = {name: (a[fits], b[fits]) for name, (a, b) in found.items()}
                found.setdefault(field.name, (number, at))
                if field.type == "string":
                    at = at + number
            whole = at == end[rows]
            rows = rows[whole]
            good[rows], writer[rows] = True, w
            for i, field in enumerate(self.reader.fields):
                if field.name in found:
                    number, place = found[field.name]
                    numbers[i][rows] = lengths[i][rows] = number[whole]
                    starts[i][rows] = place[whole]
                elif field.type == "string":
                    starts[i][rows], lengths[i][rows] = default_at[i], len(defaults[i])
                else:
                    numbers[i][rows] = int(field.default or 0)

        by_writer = pa.array(writer, mask=~good)
        missing = [[f.name for f in self.reader.fields if s.get(f.name) is None] for _, s in self.writers.values()]
        columns = [pa.array(DECODE_ERRORS).take(pa.array(error, mask=good)), pa.array(schema_id, mask=null | short),
                   pa.array([v for v, _ in self.writers.values()], pa.int32()).take(by_writer),
                   pa.array(missing, pa.list_(pa.string())).take(by_writer)]
        for i, field in enumerate(self.reader.fields):
            valid = good
            if field.default is None:
                valid = good & ~np.array([field.name in names for names in missing] or [False])[writer]
            columns.append(texts_at(data, starts[i], lengths[i], valid) if field.type == "string" else pa.array(numbers[i], mask=~valid))
        fields = list(to_arrow_type(self.returns))
        return pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, fields)], fields=fields)
