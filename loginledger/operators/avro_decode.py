"""Decode framed Avro message columns into typed record columns.

A framed message is ``0x00``, a four-byte big-endian schema id, then one Avro
record written with that (writer) schema.  Decoding resolves each writer to a
reader schema: fields are matched by name, a field the writer lacks takes the
reader's default, and writer fields the reader lacks are skipped.

A row decodes only if every field fits and the last field ends exactly at the
end of the message.  Rows that do not decode get a reason instead of values:

``null_value``, ``short_frame`` (under five bytes), ``bad_magic``,
``unknown_schema`` (id not registered under the subject) and ``bad_body``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from loginledger.functions.avro import RecordSchema
from loginledger.functions.avro_batches import FrameDecoder
from loginledger.functions.avro_nested import parse_schema, read_body, reader_of
from loginledger.session import share_package
from loginledger.sources.registry import SchemaRegistry

_TMP = "__av_"


def _resolvable(writer: RecordSchema, reader: RecordSchema) -> bool:
    for r in reader.fields:
        w = writer.get(r.name)
        if w is None:
            if not r.has_default:
                return False
        elif not (w.type == r.type or (w.type == "int" and r.type == "long")):
            return False
    return True


def decode_framed(df: DataFrame, column: str, writers: dict[int, tuple[int, RecordSchema]],
                  reader: RecordSchema, *, field_prefix: str = "", status_prefix: str = "",
                  check_magic: bool = True, forced_writer: RecordSchema | None = None,
                  keep_writer_info: bool = True) -> DataFrame:
    """Add decoded reader-schema columns for the framed Avro ``column``.

    ``writers`` maps schema id to (version, writer schema).  With
    ``forced_writer`` the id in the frame is ignored and every message is read
    with that one schema (the frame bytes are still skipped; the magic byte is
    checked only when ``check_magic``).

    Added columns: ``<status_prefix>schema_id``, ``<status_prefix>schema_version``,
    ``<status_prefix>decode_error`` (NULL when the message decodes),
    ``<status_prefix>defaulted`` (reader fields taken from defaults) and one
    column per reader field, named ``<field_prefix><field>``; field columns
    are NULL on rows that do not decode.
    """
    share_package(df.sparkSession)
    resolvable = {i: (v, w) for i, (v, w) in writers.items() if _resolvable(w, reader)}
    decoder = FrameDecoder(resolvable, reader, forced_writer, check_magic)
    carried = [c for c in df.columns if c != column]

    @F.arrow_udf(decoder.returns)
    def decode(frames: pa.Array) -> pa.Array:
        return decoder(frames)

    found = f"{_TMP}found"
    names = {f"{status_prefix}decode_error": "decode_error"}
    names |= {f"{field_prefix}{f.name}": f"field_{i}" for i, f in enumerate(reader.fields)}
    if keep_writer_info:
        names |= {f"{status_prefix}{c}": c for c in ("schema_id", "schema_version", "defaulted")}
    rows = df.select(*[F.col(f"`{c}`") for c in carried], column, decode(F.col(column)).alias(found))
    # Behind a generator, a filter on a decoded column is not pushed below the decoding, which would then run twice.
    packed = F.array(F.struct(*[F.col(found)[source].alias(name) for name, source in names.items()]))
    return rows.select(*[F.col(f"`{c}`") for c in carried], column, F.inline(packed))


def writer_schemas(registry: SchemaRegistry, subject: str) -> dict[int, tuple[int, RecordSchema]]:
    """All decodable versions of a subject, by schema id."""
    return {e.schema_id: (e.version, e.record) for e in registry.versions(subject) if e.record is not None}


def nested_writers(registry: SchemaRegistry, subject: str, reader: RecordSchema) -> dict[int, tuple[int, dict]]:
    """(version, parsed schema) by id of the versions whose nested types resolve to the flat ``reader``."""
    found = {}
    for entry in registry.versions(subject):
        if entry.record is None:
            try:
                node = parse_schema(entry.text)
            except (ValueError, KeyError, TypeError):
                continue
            if node["type"] == "record" and _nested_resolvable(dict(node["fields"]), reader):
                found[entry.schema_id] = entry.version, node
    return found


def _nested_resolvable(fields: dict[str, dict], reader: RecordSchema) -> bool:
    def kinds(node: dict) -> set[str]:
        return {b["type"] for b in node["branches"]} if node["type"] == "union" else {node["type"]}

    for r in reader.fields:
        # A null stands for a missing field, so it needs a default as well.
        found = kinds(fields[r.name]) if r.name in fields else {"null"}
        if not found <= {r.type, "null"} | ({"int"} if r.type == "long" else set()) or ("null" in found and not r.has_default):
            return False
    return True


def decode_nested(decoded: DataFrame, column: str, writers: dict[int, tuple[int, dict]], reader: RecordSchema) -> DataFrame:
    """``decoded``, as ``decode_framed`` returns it, with the messages filled in that nested ``writers`` wrote.

    A null takes the reader's default, as a missing field does.
    """
    share_package(decoded.sparkSession)
    fields = reader.spark_schema().fields
    returns = T.StructType([T.StructField("schema_version", T.IntegerType()), T.StructField("defaulted", T.ArrayType(T.StringType())), *fields])

    @F.arrow_udf(returns)
    def decode(frames: pa.Array) -> pa.Array:
        readers = {i: (version, reader_of(node)) for i, (version, node) in writers.items()}
        rows = []
        for frame in frames.to_pylist():
            version, read = readers[int.from_bytes(frame[1:5], "big")] if frame else (None, None)
            record = read_body(frame[5:], read) if frame else None
            if record is not None:
                missing = [f.name for f in reader.fields if record.get(f.name) is None]
                values = {f.name: f.default if f.name in missing else record[f.name] for f in reader.fields}
                record = {"schema_version": version, "defaulted": missing, **values}
            rows.append(record)
        return pa.array(rows, to_arrow_type(returns))

    ours = (F.col("decode_error") == "unknown_schema") & F.col("schema_id").isin(list(writers))
    found, ours_col = f"{_TMP}nested", f"{_TMP}ours"
    rows = decoded.withColumn(ours_col, F.coalesce(ours, F.lit(False)))
    rows = rows.withColumn(found, decode(F.when(F.col(ours_col), F.col(column))))
    error = F.when(~F.col(ours_col), F.col("decode_error")).when(F.col(found).isNull(), "bad_body")
    filled = {f.name: F.when(F.col(ours_col), F.col(found)[f.name]).otherwise(F.col(f.name)) for f in returns.fields}
    return rows.withColumns({**filled, "decode_error": error}).select(decoded.columns)


def decode_values(df: DataFrame, registry: SchemaRegistry, subject: str, column: str = "value") -> DataFrame:
    """Decode ``column`` by the writer schema each frame names, into the latest flat version.

    Versions with nullable or nested fields are read as well.
    """
    flat = [e.record for e in registry.versions(subject) if e.record is not None]
    reader = flat[-1] if flat else registry.latest(subject).record
    decoded = decode_framed(df, column, writer_schemas(registry, subject), reader)
    nested = nested_writers(registry, subject, reader)
    return decode_nested(decoded, column, nested, reader) if nested else decoded
