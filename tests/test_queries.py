"""Whole jobs on the sf0.01 tables against plain-Python computations of the same rules."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from loginledger.model import VALUE_SUBJECT
from loginledger.plans import json_topic, monthly, serving, topic_health, users
from tests import brute


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def topic(folder):
    return pq.read_table(f"{folder}/avro_messages.parquet").to_pylist()


@pytest.fixture(scope="module")
def logins(folder, topic):
    schemas = [r for r in pq.read_table(f"{folder}/registered_schemas.parquet").to_pylist()
               if r["subject"] == VALUE_SUBJECT]
    writers = {r["schema_id"]: (r["version"], brute.schema_fields(r["schema"])) for r in schemas}
    reader = brute.schema_fields(max(schemas, key=lambda r: r["version"])["schema"])
    out = []
    for m in topic:
        reason, version, rec = brute.decode_message(m["value"], writers, reader)
        if reason is None:
            month = dt.datetime.fromtimestamp(rec["timestamp"], dt.timezone.utc).strftime("%Y-%m")
            out.append(dict(m, month=month, version=version, **{"event_" + k: v for k, v in rec.items()}))
    return out


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def test_monthly_backfill(spark, folder, logins):
    got = _as_dict(monthly.avro_monthly_backfill(spark, folder), "month", "total_logins")
    assert got == dict(collections.Counter(m["month"] for m in logins))


def test_monthly_by_country_and_distinct_users(spark, folder, logins):
    got = _as_dict(monthly.monthly_logins_by_country(spark, folder), ("month", "country"), "total_logins")
    assert got == dict(collections.Counter((m["month"], m["event_country"]) for m in logins))
    users_by_month = collections.defaultdict(set)
    for m in logins:
        users_by_month[m["month"]].add(m["event_user_id"])
    got = _as_dict(users.distinct_users_per_month(spark, folder), "month", "users")
    assert got == {k: len(v) for k, v in users_by_month.items()}


def test_exactly_once_and_without_retries(spark, folder, logins):
    positions = {(m["topic"], m["partition"], m["offset"]): m["month"] for m in logins}
    got = _as_dict(monthly.monthly_counts_exactly_once(spark, folder), "month", "total_logins")
    assert got == dict(collections.Counter(positions.values()))
    pairs = {(m["key"], m["value"]): m["month"] for m in logins}
    got = _as_dict(monthly.monthly_counts_without_retries(spark, folder), "month", "total_logins")
    assert got == dict(collections.Counter(pairs.values()))


def test_busiest_months_and_sql_view(spark, folder, logins):
    counts = collections.Counter(m["month"] for m in logins)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:12]
    got = [(r.position, r.month, r.total_logins) for r in monthly.busiest_months_topk(spark, folder).collect()]
    assert sorted(got) == [(i + 1, m, n) for i, (m, n) in enumerate(ranked)]
    got = [(r.position, r.month, r.total_logins) for r in monthly.monthly_counts_sql_view(spark, folder).collect()]
    assert got == [(i + 1, m, counts[m]) for i, m in enumerate(sorted(counts))]


def test_topic_duplicates(spark, folder, topic):
    copies = collections.Counter((m["partition"], m["offset"]) for m in topic)
    got = _as_dict(topic_health.reread_rows(spark, folder), ("partition", "offset"), "copies")
    assert got == {k: n for k, n in copies.items() if n > 1}
    groups = collections.defaultdict(set)
    for m in topic:
        if m["value"] is not None:
            groups[(m["key"], m["value"])].add((m["partition"], m["offset"]))
    got = _as_dict(topic_health.retry_duplicates(spark, folder), ("key", "value"), "copies")
    assert got == {k: len(v) for k, v in groups.items() if len(v) >= 2}


def test_json_monthly_counts_as_written(spark, folder):
    expected = collections.Counter()
    for r in pq.read_table(f"{folder}/json_messages.parquet").to_pylist():
        month = None
        try:
            doc = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            doc = None
        ts = doc.get("timestamp") if isinstance(doc, dict) else None
        if isinstance(ts, str):
            t = ts.strip()
            if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])", t):
                try:
                    dt.date.fromisoformat(t[:10])
                    month = t[:7]
                except ValueError:
                    pass
        expected[month] += 1
    assert _as_dict(json_topic.json_monthly_counts(spark, folder), "month", "total_logins") == dict(expected)


def test_serving_documents_and_report(spark, folder):
    log = pq.read_table(f"{folder}/served_counts.parquet").to_pylist()
    best = {}
    for r in log:
        k = (r["batch_id"], r["written_at"], r["total_logins"])
        if r["month"] not in best or k > best[r["month"]]:
            best[r["month"]] = k
    got = {r.month: (r.total_logins, r.batch_id)
           for r in serving.serving_current_documents(spark, folder).collect()}
    assert got == {m: (k[2], k[0]) for m, k in best.items()}
    report = [(r.position, r.month) for r in serving.monthly_login_report(spark, folder).collect()]
    months = sorted(m for m in best if m and m.startswith("2022-"))
    assert sorted(report) == [(i + 1, m) for i, m in enumerate(months)]


def test_upsert_keeps_untouched_months(spark, folder, logins):
    rows = serving.upsert_monthly_counts(spark, folder).collect()
    fresh = collections.Counter(m["month"] for m in logins)
    for r in rows:
        if r.month in fresh:
            assert (r.source, r.total_logins) == ("new", fresh[r.month])
        else:
            assert r.source == "kept"
    assert None in {r.month for r in rows}
