"""Jobs whose result SQL can state directly, compared with DuckDB over the same Parquet files."""

import datetime as dt
import decimal

import duckdb
import pytest

from loginledger.plans import registry_reports, serving, topic_health

CASES = [
    ("retry_duplicates", topic_health.retry_duplicates, topic_health.RETRY_DUPLICATES_SQL),
    ("reread_rows", topic_health.reread_rows, topic_health.REREAD_ROWS_SQL),
    ("partition_offset_summary", topic_health.partition_offset_summary, topic_health.PARTITION_OFFSET_SUMMARY_SQL),
    ("latest_message_per_key", topic_health.latest_message_per_key, topic_health.LATEST_MESSAGE_PER_KEY_SQL),
    ("complete_avro_messages", topic_health.complete_avro_messages, topic_health.COMPLETE_MESSAGES_SQL),
    ("unframe_avro_values", topic_health.unframe_avro_values, topic_health.UNFRAME_VALUES_SQL),
    ("messages_per_writer_schema", topic_health.messages_per_writer_schema, topic_health.MESSAGES_PER_SCHEMA_SQL),
    ("serving_current_documents", serving.serving_current_documents, serving.CURRENT_DOCUMENTS_SQL),
    ("monthly_login_report", serving.monthly_login_report, serving.MONTHLY_REPORT_SQL),
    ("served_revision_history", serving.served_revision_history, serving.REVISION_HISTORY_SQL),
    ("latest_schema_per_subject", registry_reports.latest_schema_per_subject, registry_reports.LATEST_SCHEMAS_SQL),
]
TABLES = ["avro_messages", "served_counts", "registered_schemas"]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, decimal.Decimal):
        return int(value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, data_dir, sf, name, job, sql):
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert got == expected
