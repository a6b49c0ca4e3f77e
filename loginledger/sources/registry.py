"""Schema-registry table: subjects, versions, ids and Avro schema text.

The registry is metadata, a handful of rows per subject.  Jobs resolve the
schemas they need once, before planning, so that decoding expressions can be
generated for each writer schema.
Everything that answers a question *about* the registry (latest versions,
compatibility) stays a DataFrame plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.functions.avro import RecordSchema, UnsupportedSchema, parse_record_schema


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    text: str
    record: RecordSchema | None
    error: str | None = None


class SchemaRegistry:
    """Resolved schemas of some subjects, keyed by id."""

    def __init__(self, entries: list[RegisteredSchema]):
        self._by_id = {e.schema_id: e for e in entries}

    @classmethod
    def from_table(cls, schemas: DataFrame, subjects: list[str] | None = None) -> "SchemaRegistry":
        rows = schemas.select("schema_id", "subject", "version", "schema")
        if subjects is not None:
            rows = rows.where(F.col("subject").isin(list(subjects)))
        entries = []
        for r in rows.collect():
            try:
                record, error = parse_record_schema(r["schema"]), None
            except (UnsupportedSchema, ValueError) as exc:
                record, error = None, str(exc)
            entries.append(RegisteredSchema(int(r["schema_id"]), r["subject"], int(r["version"]),
                                            r["schema"], record, error))
        return cls(entries)

    def by_id(self, schema_id: int) -> RegisteredSchema | None:
        return self._by_id.get(schema_id)

    def versions(self, subject: str) -> list[RegisteredSchema]:
        return sorted((e for e in self._by_id.values() if e.subject == subject), key=lambda e: e.version)

    def latest(self, subject: str) -> RegisteredSchema:
        versions = self.versions(subject)
        if not versions:
            raise KeyError(f"subject {subject!r} is not registered")
        return versions[-1]


def latest_schemas(schemas: DataFrame) -> DataFrame:
    """Latest registered version of every subject (subjects compare exactly)."""
    best = F.max_by(F.struct("version", "schema_id", "schema"), "version")
    return (schemas.groupBy("subject").agg(best.alias("s"))
            .select("subject", F.col("s.version").alias("version"),
                    F.col("s.schema_id").cast("long").alias("schema_id"), F.col("s.schema").alias("schema")))
