"""Reference SQL (DuckDB dialect) stating what the load jobs return.

Each statement reads the raw tables as views under their own names and
computes the same result as the Spark job, by a different route (window
functions and plain joins), so tests can compare the two.  Stamps are UTC.
"""

from __future__ import annotations

SENTINEL = "'_dbt_utils_surrogate_key_null_'"


def hash_sql(cols, alias: str = "") -> str:
    """The row hash in SQL: MD5 of the values cast to text, NULL as the sentinel, joined by '-'."""
    prefix = f"{alias}." if alias else ""
    parts = ", ".join(f"coalesce(CAST({prefix}{c} AS VARCHAR), {SENTINEL})" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def latest_sql(table: str, key, where: str = "TRUE", order: str = "modified_ts, created_ts, file_name") -> str:
    """One row per key: greatest in ``order``, NULL lowest."""
    keys = ", ".join(key)
    by = ", ".join(f"{c} DESC NULLS LAST" for c in order.split(", "))
    return (f"SELECT * FROM {table} WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {by}) = 1")


def interval_sql(start: str, end: str) -> str:
    return (f"((CAST(modified_ts AS DATE) >= DATE '{start}' AND CAST(modified_ts AS DATE) < DATE '{end}') OR "
            f"(CAST(created_ts AS DATE) >= DATE '{start}' AND CAST(created_ts AS DATE) < DATE '{end}'))")


def _select_business(key, tracked, casts) -> str:
    cols = []
    for c in [*key, *[t for t in tracked if t not in key]]:
        cols.append(f"CAST({c} AS {casts[c]}) AS {c}" if c in casts else c)
    return ", ".join(cols)


def two_load_sql(table: str, key, tracked, casts=None) -> str:
    """State after a first load of the pre-April snapshot and an incremental load of 2024-04-01..08."""
    casts = casts or {}
    business = [*key, *[t for t in tracked if t not in key]]
    cols = ", ".join(business)
    return f"""
WITH l0 AS ({latest_sql(table, key, "coalesce(modified_ts, created_ts) < TIMESTAMPTZ '2024-04-01 00:00:00+00'")}),
t0 AS (
  SELECT {cols}, {hash_sql(key)} AS tech_key_hash,
         TIMESTAMP '2024-04-01 06:00:00' AS dbt_loaded_at, '2024-03-25' AS data_interval_start,
         '2024-04-01' AS data_interval_end, 'run_0' AS job_id, TIMESTAMP '2024-04-01 06:00:00' AS created_ts,
         'loader_a' AS created_by, TIMESTAMP '2024-04-01 06:00:00' AS modified_ts, 'loader_a' AS modified_by
  FROM (SELECT {_select_business(key, tracked, casts)} FROM l0)
),
b1 AS (SELECT {_select_business(key, tracked, casts)} FROM ({latest_sql(table, key, interval_sql('2024-04-01', '2024-04-08'))})),
b1h AS (SELECT *, {hash_sql(key)} AS tech_key_hash, {hash_sql(tracked)} AS data_hash FROM b1),
t0h AS (SELECT tech_key_hash AS t_key, created_ts AS t_created_ts, created_by AS t_created_by,
               {hash_sql(tracked)} AS t_hash FROM t0),
changes AS (
  SELECT b1h.*, t_key, t_created_ts, t_created_by FROM b1h LEFT JOIN t0h ON b1h.tech_key_hash = t0h.t_key
  WHERE t_key IS NULL OR t_hash <> data_hash
)
SELECT * FROM t0 WHERE tech_key_hash NOT IN (SELECT tech_key_hash FROM changes)
UNION ALL
SELECT {cols}, tech_key_hash, TIMESTAMP '2024-04-08 06:00:00', '2024-04-01', '2024-04-08', 'run_1',
       CASE WHEN t_key IS NULL THEN TIMESTAMP '2024-04-08 06:00:00' ELSE t_created_ts END,
       CASE WHEN t_key IS NULL THEN 'loader_b' ELSE t_created_by END,
       TIMESTAMP '2024-04-08 06:00:00', 'loader_b'
FROM changes
"""


RESPONSE_TRACKED = ["survey_id", "contact_id", "channel", "status", "progress", "nps_score",
                    "csat_score", "comment", "file_name"]

# State of the persistent response table after the two standard loads.
RESPONSES_AFTER_TWO_LOADS_SQL = two_load_sql("survey_responses", ["response_id"], RESPONSE_TRACKED)
CONTACTS_AFTER_TWO_LOADS_SQL = two_load_sql(
    "contacts", ["contact_id"], ["email", "first_name", "last_name", "segment", "opted_out", "file_name"])
QUESTIONS_AFTER_TWO_LOADS_SQL = two_load_sql(
    "survey_questions", ["survey_id", "question_id"],
    ["question_type", "question_text", "scale_min", "scale_max", "file_name"])
ANSWERS_AFTER_TWO_LOADS_SQL = two_load_sql(
    "response_answers", ["response_id", "question_id"], ["survey_id", "answer_text", "answer_number", "file_name"],
    {"answer_number": "DECIMAL(18,2)"})
DISTRIBUTIONS_AFTER_TWO_LOADS_SQL = two_load_sql(
    "distributions", ["distribution_id"],
    ["survey_id", "contact_id", "channel", "delivery_status", "reminder_count", "file_name"])
SURVEYS_AFTER_TWO_LOADS_SQL = two_load_sql(
    "surveys", ["survey_id"], ["survey_name", "status", "owner_team", "file_name"])

# Key and payload hash of every raw response row.
RESPONSE_ROW_HASHES_SQL = f"""
SELECT response_id, file_name, {hash_sql(['response_id'])} AS tech_key_hash,
       {hash_sql(RESPONSE_TRACKED)} AS data_hash
FROM survey_responses
"""

# Full refresh of the response table from every source row.
RESPONSES_FULL_REFRESH_SQL = f"""
SELECT {', '.join(['response_id', *RESPONSE_TRACKED])}, {hash_sql(['response_id'])} AS tech_key_hash,
       TIMESTAMP '2024-07-01 06:00:00' AS dbt_loaded_at, '2024-01-01' AS data_interval_start,
       '2024-07-01' AS data_interval_end, 'full_1' AS job_id, TIMESTAMP '2024-07-01 06:00:00' AS created_ts,
       'loader_a' AS created_by, TIMESTAMP '2024-07-01 06:00:00' AS modified_ts, 'loader_a' AS modified_by
FROM ({latest_sql('survey_responses', ['response_id'])})
"""


def _stamps(run: str, start: str, end: str, job: str, actor: str) -> str:
    return (f"TIMESTAMP '{run}' AS dbt_loaded_at, '{start}' AS data_interval_start, '{end}' AS data_interval_end, "
            f"'{job}' AS job_id, TIMESTAMP '{run}' AS created_ts, '{actor}' AS created_by, "
            f"TIMESTAMP '{run}' AS modified_ts, '{actor}' AS modified_by")


_RESP_COLS = ", ".join(["response_id", *RESPONSE_TRACKED])
_LOAD0_RESPONSES = latest_sql("survey_responses", ["response_id"],
                              "coalesce(modified_ts, created_ts) < TIMESTAMPTZ '2024-04-01 00:00:00+00'")
_LOAD1_RESPONSES = latest_sql("survey_responses", ["response_id"], interval_sql("2024-04-01", "2024-04-08"))

# Batch of load 1 joined to the state after load 0, with both payload hashes.
_RESPONSE_DIFF = f"""
WITH t0 AS (SELECT *, {hash_sql(['response_id'])} AS tech_key_hash, {hash_sql(RESPONSE_TRACKED)} AS stored_hash
            FROM ({_LOAD0_RESPONSES})),
b1 AS (SELECT *, {hash_sql(['response_id'])} AS tech_key_hash, {hash_sql(RESPONSE_TRACKED)} AS batch_hash
       FROM ({_LOAD1_RESPONSES}))
SELECT b1.*, t0.tech_key_hash IS NULL AS is_new, t0.stored_hash, t0.file_name AS stored_file_name
FROM b1 LEFT JOIN t0 ON b1.tech_key_hash = t0.tech_key_hash
"""

# Rows load 1 writes: new keys and changed payloads, stamped with the run (before the merge).
RESPONSE_CHANGE_SET_SQL = f"""
SELECT {_RESP_COLS}, tech_key_hash, {_stamps('2024-04-08 06:00:00', '2024-04-01', '2024-04-08', 'run_1', 'loader_b')},
       CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change_type
FROM ({_RESPONSE_DIFF}) WHERE is_new OR stored_hash <> batch_hash
"""

NEW_RESPONSE_RECORDS_SQL = f"""
SELECT response_id, survey_id, file_name, tech_key_hash FROM ({_RESPONSE_DIFF}) WHERE is_new
"""

CHANGED_RESPONSE_RECORDS_SQL = f"""
SELECT response_id, tech_key_hash, stored_hash, batch_hash, stored_file_name, file_name AS batch_file_name
FROM ({_RESPONSE_DIFF}) WHERE NOT is_new AND stored_hash <> batch_hash
"""

# Load 1 tracks ces_score too; the stored rows read it as NULL.
_CES_TRACKED = ["survey_id", "contact_id", "channel", "status", "progress", "nps_score", "csat_score", "comment",
                "ces_score", "file_name"]
SCHEMA_EVOLUTION_RESPONSES_SQL = f"""
WITH t0 AS (SELECT {_RESP_COLS}, CAST(NULL AS INTEGER) AS ces_score, {hash_sql(['response_id'])} AS tech_key_hash
            FROM ({_LOAD0_RESPONSES})),
t0h AS (SELECT tech_key_hash AS t_key, {hash_sql(_CES_TRACKED)} AS t_hash FROM t0),
b1 AS (SELECT *, {hash_sql(['response_id'])} AS tech_key_hash, {hash_sql(_CES_TRACKED)} AS data_hash
       FROM ({_LOAD1_RESPONSES})),
ch AS (SELECT b1.* FROM b1 LEFT JOIN t0h ON b1.tech_key_hash = t_key WHERE t_key IS NULL OR t_hash <> data_hash)
SELECT response_id, survey_id, contact_id, channel, status, progress, nps_score, csat_score, comment, ces_score,
       file_name, tech_key_hash, {_stamps('2024-04-01 06:00:00', '2024-03-25', '2024-04-01', 'run_0', 'loader_a')}
FROM t0 WHERE tech_key_hash NOT IN (SELECT tech_key_hash FROM ch)
UNION ALL
SELECT response_id, survey_id, contact_id, channel, status, progress, nps_score, csat_score, comment, ces_score,
       file_name, tech_key_hash, TIMESTAMP '2024-04-08 06:00:00', '2024-04-01', '2024-04-08', 'run_1',
       CASE WHEN tech_key_hash IN (SELECT tech_key_hash FROM t0) THEN TIMESTAMP '2024-04-01 06:00:00'
            ELSE TIMESTAMP '2024-04-08 06:00:00' END,
       CASE WHEN tech_key_hash IN (SELECT tech_key_hash FROM t0) THEN 'loader_a' ELSE 'loader_b' END,
       TIMESTAMP '2024-04-08 06:00:00', 'loader_b'
FROM ch
"""

_OFFLINE_TRACKED = ["survey_id", "kiosk_code", "store_code", "nps_score", "comment", "file_name"]
LOAD_OFFLINE_RESPONSES_SQL = f"""
SELECT response_id, {', '.join(_OFFLINE_TRACKED)}, {hash_sql(['response_id'])} AS tech_key_hash,
       {_stamps('2024-07-01 06:00:00', '2024-01-01', '2024-07-01', 'offline_1', 'loader_k')}
FROM ({latest_sql('offline_responses', ['response_id'], order='created_ts, file_name')})
"""

_CONTACT_TRACKED = ["email", "first_name", "last_name", "segment", "opted_out", "file_name"]
FULL_REFRESH_CONTACTS_SQL = f"""
SELECT contact_id, {', '.join(_CONTACT_TRACKED)}, {hash_sql(['contact_id'])} AS tech_key_hash,
       {_stamps('2024-07-01 06:00:00', '2024-01-01', '2024-07-01', 'full_1', 'loader_c')}
FROM ({latest_sql('contacts', ['contact_id'])})
"""

# Current contacts loaded first, then each contact's earliest row replayed over them.
REPLAY_STALE_CONTACT_EXPORT_SQL = f"""
WITH cur AS (SELECT contact_id, {', '.join(_CONTACT_TRACKED)}, {hash_sql(_CONTACT_TRACKED)} AS h
             FROM ({latest_sql('contacts', ['contact_id'])})),
old AS (SELECT contact_id, {', '.join(_CONTACT_TRACKED)}, {hash_sql(_CONTACT_TRACKED)} AS h, modified_ts, created_ts
        FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id
          ORDER BY modified_ts ASC NULLS FIRST, created_ts ASC NULLS FIRST, file_name ASC NULLS FIRST) = 1),
sel AS (SELECT * FROM old WHERE {interval_sql('2024-01-01', '2024-07-01')})
SELECT c.contact_id, c.email, c.first_name, c.last_name, c.segment, c.opted_out, c.file_name,
       {hash_sql(['contact_id'], 'c')} AS tech_key_hash,
       {_stamps('2024-07-01 06:00:00', '2024-01-01', '2024-07-01', 'full_1', 'loader_a')}
FROM cur c WHERE c.contact_id NOT IN (SELECT s.contact_id FROM sel s JOIN cur USING (contact_id) WHERE s.h <> cur.h)
UNION ALL
SELECT s.contact_id, s.email, s.first_name, s.last_name, s.segment, s.opted_out, s.file_name,
       {hash_sql(['contact_id'], 's')}, TIMESTAMP '2024-07-02 06:00:00', '2024-01-01', '2024-07-01', 'replay_1',
       TIMESTAMP '2024-07-01 06:00:00', 'loader_a', TIMESTAMP '2024-07-02 06:00:00', 'loader_r'
FROM sel s JOIN cur USING (contact_id) WHERE s.h <> cur.h
"""

# Persistent state after the two loads against the latest versions, both ways.
CHECK_PSA_EQUALS_SOURCE_SQL = f"""
WITH a AS (SELECT {_RESP_COLS} FROM ({RESPONSES_AFTER_TWO_LOADS_SQL})),
b AS (SELECT {_RESP_COLS} FROM ({latest_sql('survey_responses', ['response_id'])}))
SELECT *, 'a_only' AS side FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT *, 'b_only' FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""
