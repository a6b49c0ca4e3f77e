"""Questions about the schema registry itself, answered as DataFrame plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginledger.plans import tables
from loginledger.sources.registry import latest_schemas


# Result stated in SQL (DuckDB dialect): latest registered version per subject.
LATEST_SCHEMAS_SQL = """
SELECT subject, version, CAST(schema_id AS BIGINT) AS schema_id, schema FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM registered_schemas)
WHERE rn = 1
"""

def latest_schema_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    return latest_schemas(tables.registry_table(spark, folder))


def schema_fields(schemas: DataFrame) -> DataFrame:
    """subject, version, fields: array of (name, type as JSON text, has_default) parsed from schema text."""
    raw = F.from_json(F.col("schema"), "struct<fields: array<string>>")

    def field(f):
        return F.struct(F.get_json_object(f, "$.name").alias("name"),
                        F.get_json_object(f, "$.type").alias("type"),
                        F.array_contains(F.json_object_keys(f), "default").alias("has_default"))

    return schemas.select("subject", F.col("version").cast("int").alias("version"),
                          F.transform(raw["fields"], field).alias("fields"))


def backward_compatibility(schemas: DataFrame) -> DataFrame:
    """Per version with an earlier one: added fields and whether the previous version's data stays readable."""
    fields = schema_fields(schemas)
    w = Window.partitionBy("subject").orderBy("version")
    paired = (fields.withColumn("previous_version", F.lag("version").over(w))
              .withColumn("previous_fields", F.lag("fields").over(w))
              .where(F.col("previous_version").isNotNull()))

    def in_prev(f):
        return F.exists("previous_fields", lambda p: p["name"] == f["name"])

    def same_type(f):
        return F.exists("previous_fields", lambda p: (p["name"] == f["name"]) & (p["type"] == f["type"]))

    added = F.size(F.filter("fields", lambda f: ~in_prev(f)))
    compatible = F.forall("fields", lambda f: F.when(in_prev(f), same_type(f)).otherwise(f["has_default"]))
    return paired.select("subject", "version", F.col("previous_version").cast("int"),
                         added.cast("long").alias("added"), compatible.alias("compatible"))


def schema_backward_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    return backward_compatibility(tables.registry_table(spark, folder))
