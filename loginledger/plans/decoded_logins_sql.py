"""The decoded Avro logins stated in SQL (DuckDB dialect), as an independent check.

``DECODED_LOGINS_SQL`` is a WITH-clause that defines ``logins``: one row per
message of ``avro_messages`` whose value decodes under the writer schema its
frame names (read from ``registered_schemas``), with the latest value
schema's fields.  It walks the record field by field over the hex text of the
value: a varint is matched by a regular expression, its 7-bit groups summed,
and the zig-zag undone; a string is its byte length then its bytes.
"""

from __future__ import annotations

# Longest supported record, in fields.
MAX_FIELDS = 4

_VARINT = "regexp_extract(substr(h, {p}, 20), '^((?:[89A-F][0-9A-F]){{0,9}}[0-7][0-9A-F])', 1)"
_UNSIGNED = ("coalesce(list_sum([((('0x' || substr({v}, 2 * i + 1, 2))::INTEGER & 127)::HUGEINT << (7 * i)) "
             "FOR i IN range(length({v}) // 2)]), 0) & 18446744073709551615::HUGEINT")


def _unzigzag(u: str) -> str:
    return f"(CASE WHEN ({u}) % 2 = 0 THEN ({u}) // 2 ELSE -(({u}) // 2) - 1 END)"


def _step(k: int) -> str:
    prev = f"s{k - 1}" if k else "f"
    t, p = f"t{k}", f"p{k}"
    v = _VARINT.format(p=p)
    u = f"({_UNSIGNED.format(v='v')})"
    u32 = f"(({u}) & 4294967295::HUGEINT)"
    nb = "(length(v) // 2)"
    strlen = _unzigzag(u)
    return f"""s{k} AS (
  SELECT *, CASE WHEN NOT ok OR {t} IS NULL THEN ok
                 WHEN {nb} < 1 THEN false
                 WHEN {t} = 'int' THEN {nb} <= 5
                 WHEN {t} = 'long' THEN true
                 WHEN {t} = 'string' THEN {strlen} >= 0 AND {p} + 2 * {nb} + 2 * {strlen} <= length(h) + 1
                 ELSE false END AS ok{k},
         CASE WHEN {t} = 'int' THEN {_unzigzag(u32)} WHEN {t} = 'long' THEN {_unzigzag(u)} END AS n{k},
         CASE WHEN {t} = 'string' AND {strlen} >= 0 AND {p} + 2 * {nb} + 2 * {strlen} <= length(h) + 1
              THEN decode(unhex(substr(h, {p} + 2 * {nb}, CAST(2 * {strlen} AS BIGINT)))) END AS x{k},
         CAST(CASE WHEN NOT ok OR {t} IS NULL OR {nb} < 1 THEN {p}
              WHEN {t} = 'string' AND {strlen} >= 0 AND {p} + 2 * {nb} + 2 * {strlen} <= length(h) + 1
                   THEN {p} + 2 * {nb} + 2 * {strlen}
              WHEN {t} = 'string' THEN {p}
              ELSE {p} + 2 * {nb} END AS BIGINT) AS q{k}
  FROM (SELECT *, {v} AS v FROM (SELECT * EXCLUDE (v) FROM {prev}) ) ),
s{k}b AS (SELECT * EXCLUDE (ok, v), ok{k} AS ok, q{k} AS p{k + 1} FROM s{k})"""


def _fields_cte() -> str:
    cols = ", ".join(
        f"json_extract_string(schema, '$.fields[{k}].type') AS t{k}, "
        f"json_extract_string(schema, '$.fields[{k}].name') AS a{k}" for k in range(MAX_FIELDS))
    return f"""writers AS (
  SELECT CAST(schema_id AS BIGINT) AS schema_id, version, {cols}
  FROM registered_schemas WHERE subject = 'login-events-avro-value'),
reader AS (
  SELECT json_extract_string(schema, '$.fields[3].default') AS country_default
  FROM registered_schemas WHERE subject = 'login-events-avro-value' ORDER BY version DESC LIMIT 1)"""


def _pick(name: str, cast: str) -> str:
    parts = " ".join(f"WHEN a{k} = '{name}' THEN CAST({('x' if cast == 'VARCHAR' else 'n')}{k} AS {cast})"
                     for k in range(MAX_FIELDS))
    return f"CASE {parts} END"


def _build() -> str:
    steps = []
    for k in range(MAX_FIELDS):
        step = _step(k)
        if k:
            step = step.replace(f"FROM (SELECT * EXCLUDE (v) FROM s{k - 1})", f"FROM (SELECT * FROM s{k - 1}b)")
        else:
            step = step.replace("FROM (SELECT * EXCLUDE (v) FROM f)", "FROM (SELECT * FROM f)")
        steps.append(step)
    steps_sql = ",\n".join(steps)
    last = f"s{MAX_FIELDS - 1}b"
    return f"""WITH {_fields_cte()},
m AS (SELECT *, hex(value) AS h FROM avro_messages),
f AS (
  SELECT m.*, w.version AS schema_version, {", ".join(f"w.t{k}, w.a{k}" for k in range(MAX_FIELDS))},
         (value IS NOT NULL AND octet_length(value) >= 5 AND substr(h, 1, 2) = '00' AND w.schema_id IS NOT NULL) AS ok,
         11 AS p0
  FROM m LEFT JOIN writers w
    ON octet_length(m.value) >= 5 AND w.schema_id = TRY_CAST(('0x' || substr(m.h, 3, 8)) AS BIGINT)),
{steps_sql},
logins AS (
  SELECT key, value, topic, partition, "offset", "timestamp" AS broker_time, schema_version,
         {_pick('user_id', 'INTEGER')} AS user_id,
         {_pick('timestamp', 'BIGINT')} AS "timestamp",
         {_pick('browser_info', 'VARCHAR')} AS browser_info,
         coalesce({_pick('country', 'VARCHAR')}, (SELECT country_default FROM reader)) AS country,
         strftime(make_timestamp(CAST({_pick('timestamp', 'BIGINT')} AS BIGINT) * 1000000), '%Y-%m') AS month
  FROM {last} WHERE ok AND p{MAX_FIELDS} = length(h) + 1)
"""


DECODED_LOGINS_SQL = _build()


# Results stated in SQL over the decoded logins, one per job.
MONTHLY_COUNTS_SQL = DECODED_LOGINS_SQL + "SELECT month, count(*) AS total_logins FROM logins GROUP BY month"
MONTHLY_BY_COUNTRY_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, country, count(*) AS total_logins FROM logins GROUP BY month, country")
MONTHLY_BY_BROWSER_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, browser_info, count(*) AS total_logins FROM logins GROUP BY month, browser_info")
MONTHLY_PER_USER_SQL = DECODED_LOGINS_SQL + (
    "SELECT user_id, month, count(*) AS total_logins FROM logins GROUP BY user_id, month")
DAILY_COUNTS_SQL = DECODED_LOGINS_SQL + (
    "SELECT CAST(make_timestamp(\"timestamp\" * 1000000) AS DATE) AS day, count(*) AS total_logins "
    "FROM logins GROUP BY 1")
HOURLY_WEEKDAY_SQL = DECODED_LOGINS_SQL + (
    "SELECT CAST(isodow(make_timestamp(\"timestamp\" * 1000000)) AS INTEGER) AS weekday, "
    "CAST(hour(make_timestamp(\"timestamp\" * 1000000)) AS INTEGER) AS hour, count(*) AS total_logins "
    "FROM logins GROUP BY 1, 2")
DISTINCT_USERS_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, count(DISTINCT user_id) AS users FROM logins GROUP BY month")
EXACTLY_ONCE_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, count(DISTINCT (topic, partition, \"offset\")) AS total_logins FROM logins GROUP BY month")
WITHOUT_RETRIES_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, count(DISTINCT (key, value)) AS total_logins FROM logins GROUP BY month")
SCHEMA_MIX_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, schema_version, count(*) AS logins FROM logins GROUP BY month, schema_version")
BY_WRITER_SQL = DECODED_LOGINS_SQL + (
    "SELECT partition, \"offset\", schema_version, user_id, \"timestamp\", browser_info, country FROM logins")
STREAM_DECODED_SQL = DECODED_LOGINS_SQL + (
    "SELECT partition, \"offset\", broker_time, schema_version, user_id, \"timestamp\", browser_info, country "
    "FROM logins")
USER_SUMMARY_SQL = DECODED_LOGINS_SQL + (
    "SELECT user_id, count(*) AS logins, min(\"timestamp\") AS first_login, max(\"timestamp\") AS last_login, "
    "count(DISTINCT country) AS countries, count(DISTINCT browser_info) AS browsers FROM logins GROUP BY user_id")
NEW_USERS_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, count(*) AS new_users FROM (SELECT user_id, min(month) AS month FROM logins GROUP BY user_id) "
    "GROUP BY month")
RETENTION_SQL = DECODED_LOGINS_SQL + (
    "SELECT c.cohort_month, l.month, count(DISTINCT l.user_id) AS users FROM logins l "
    "JOIN (SELECT user_id, min(month) AS cohort_month FROM logins GROUP BY user_id) c USING (user_id) "
    "GROUP BY 1, 2")
ARRIVAL_LAG_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, count(*) AS logins, count(*) FILTER (WHERE lag > 3600) AS late_logins, max(lag) AS max_lag, "
    "avg(lag) AS mean_lag FROM (SELECT month, CAST(floor(epoch(broker_time)) AS BIGINT) - \"timestamp\" AS lag "
    "FROM logins) GROUP BY month")
BROKER_MONTH_SQL = DECODED_LOGINS_SQL + (
    "SELECT a.month, a.messages, coalesce(d.decoded, 0) AS decoded FROM "
    "(SELECT strftime(\"timestamp\", '%Y-%m') AS month, count(*) AS messages FROM avro_messages GROUP BY 1) a "
    "LEFT JOIN (SELECT strftime(broker_time, '%Y-%m') AS month, count(*) AS decoded FROM logins GROUP BY 1) d "
    "USING (month)")

_OUTBOX_MONTH = "strftime(make_timestamp(\"timestamp\" * 1000000), '%Y-%m')"
UNDELIVERED_SQL = DECODED_LOGINS_SQL + (
    "SELECT seq, user_id, \"timestamp\", created_at FROM login_outbox o WHERE NOT EXISTS ("
    "SELECT 1 FROM logins l WHERE l.user_id = o.user_id AND l.\"timestamp\" = o.\"timestamp\" "
    "AND l.browser_info = o.browser_info AND l.country = o.country)")
RECONCILE_SQL = DECODED_LOGINS_SQL + (
    f", sent AS (SELECT {_OUTBOX_MONTH} AS month, count(*) AS sent FROM login_outbox GROUP BY 1), "
    "got AS (SELECT month, count(*) AS received FROM logins GROUP BY 1) "
    "SELECT month, coalesce(sent, 0) AS sent, coalesce(received, 0) AS received, "
    "coalesce(received, 0) - coalesce(sent, 0) AS difference FROM sent FULL JOIN got USING (month)")
DELIVERY_AUDIT_SQL = DECODED_LOGINS_SQL + (
    ", s AS (SELECT user_id, \"timestamp\", browser_info, country, count(*) AS sent FROM login_outbox GROUP BY ALL), "
    "r AS (SELECT user_id, \"timestamp\", browser_info, country, count(*) AS received FROM logins GROUP BY ALL), "
    "b AS (SELECT coalesce(sent, 0) AS sent, coalesce(received, 0) AS received "
    "FROM s FULL JOIN r USING (user_id, \"timestamp\", browser_info, country)) "
    "SELECT 'delivered' AS status, CAST(sum(least(sent, received)) AS BIGINT) AS count_rows FROM b "
    "UNION ALL SELECT 'missing', CAST(sum(sent - least(sent, received)) AS BIGINT) FROM b "
    "UNION ALL SELECT 'unexpected', CAST(sum(received - least(sent, received)) AS BIGINT) FROM b")

CROSS_MONTH_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, count(*) AS logins, count(*) FILTER (WHERE strftime(broker_time, '%Y-%m') > month) "
    "AS arrived_later, count(*) FILTER (WHERE strftime(broker_time, '%Y-%m') > month) / count(*) AS share "
    "FROM logins GROUP BY month")
FIRST_COUNTRY_SQL = DECODED_LOGINS_SQL + (
    "SELECT user_id, arg_min(country, (\"timestamp\", country)) AS country, min(\"timestamp\") AS first_login "
    "FROM logins WHERE country <> 'null' GROUP BY user_id")
TOP_USERS_SQL = DECODED_LOGINS_SQL + (
    "SELECT CAST(row_number() OVER (ORDER BY logins DESC, user_id) AS INTEGER) AS position, user_id, logins "
    "FROM (SELECT user_id, count(*) AS logins FROM logins GROUP BY user_id) ORDER BY logins DESC, user_id LIMIT 10")
BUSIEST_MONTHS_SQL = DECODED_LOGINS_SQL + (
    "SELECT CAST(row_number() OVER (ORDER BY total_logins DESC, month) AS INTEGER) AS position, month, total_logins "
    "FROM (SELECT month, count(*) AS total_logins FROM logins GROUP BY month) "
    "ORDER BY total_logins DESC, month LIMIT 12")
CUMULATIVE_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, total_logins, CAST(sum(total_logins) OVER (ORDER BY month) AS BIGINT) AS cumulative_logins "
    "FROM (SELECT month, count(*) AS total_logins FROM logins GROUP BY month)")
IMPLAUSIBLE_SQL = DECODED_LOGINS_SQL + (
    "SELECT partition, \"offset\", user_id, \"timestamp\", lag, "
    "CASE WHEN \"timestamp\" < 946684800 THEN 'before_floor' ELSE 'ahead_of_broker' END AS reason "
    "FROM (SELECT *, CAST(floor(epoch(broker_time)) AS BIGINT) - \"timestamp\" AS lag FROM logins) "
    "WHERE \"timestamp\" < 946684800 OR lag < -300")

_DAY = "CAST(make_timestamp(\"timestamp\" * 1000000) AS DATE)"
DAILY_ACTIVE_SQL = DECODED_LOGINS_SQL + f"SELECT {_DAY} AS day, count(DISTINCT user_id) AS users FROM logins GROUP BY 1"
ROLLING_7DAY_SQL = DECODED_LOGINS_SQL + (
    f", d AS (SELECT {_DAY} AS day, count(*) AS total_logins FROM logins GROUP BY 1) "
    "SELECT a.day, a.total_logins, CAST(sum(b.total_logins) AS BIGINT) AS last_7_days FROM d a JOIN d b "
    "ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day GROUP BY a.day, a.total_logins")
MONTH_OVER_MONTH_SQL = DECODED_LOGINS_SQL + (
    ", c AS (SELECT month, count(*) AS total_logins FROM logins GROUP BY month) "
    "SELECT a.month, a.total_logins, coalesce(b.total_logins, 0) AS previous_logins, "
    "a.total_logins - coalesce(b.total_logins, 0) AS change, "
    "CASE WHEN coalesce(b.total_logins, 0) = 0 THEN NULL "
    "ELSE 100.0 * (a.total_logins - b.total_logins) / b.total_logins END AS change_pct "
    "FROM c a LEFT JOIN c b ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')")
DEFAULT_COUNTRY_SQL = DECODED_LOGINS_SQL + (
    "SELECT month, count(*) AS logins, count(*) FILTER (WHERE schema_version = 1) AS defaulted, "
    "count(*) FILTER (WHERE schema_version = 1) / count(*) AS share FROM logins GROUP BY month")
MULTIPLE_BROWSERS_SQL = DECODED_LOGINS_SQL + (
    "SELECT user_id, count(DISTINCT browser_info) AS browsers, count(*) AS logins FROM logins GROUP BY user_id "
    "HAVING count(DISTINCT browser_info) >= 2")
DENSE_MONTHS_SQL = DECODED_LOGINS_SQL + (
    ", months AS (SELECT printf('2022-%02d', m) AS month FROM range(1, 13) t(m)) "
    "SELECT months.month, count(logins.month) AS total_logins FROM months LEFT JOIN logins USING (month) "
    "GROUP BY months.month")
