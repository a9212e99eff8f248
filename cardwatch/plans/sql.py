"""Reference SQL for DuckDB that states what the monitor's results are.

These statements run over the same Parquet tables registered as views
under their names (``tx_records``, ``holder_changes``...) and serve as an
independent statement of each job's result in tests: they are written
from the rules, row by row where possible, not from the Spark plans.
DuckDB's ``json_type`` gives exact JSON types, and ``ASOF JOIN`` states the
point-in-time join directly.

Each public constant is one complete query named for what it computes.
"""

from __future__ import annotations

# Decoded transactions (accepted records), with the first failed check for the rest.
_TX_CLASSIFIED = r"""
tx_raw AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS record_ts,
         decode(value) AS s,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM tx_records WHERE value IS NOT NULL
),
tx_typed AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj
  FROM tx_raw
),
tx_checked AS (
  SELECT *,
    is_obj
    AND (json_type(j, '$.userid') IS NULL OR json_type(j, '$.userid') = 'NULL'
         OR (json_type(j, '$.userid') IN ('UBIGINT', 'BIGINT')
             AND TRY_CAST(json_extract(j, '$.userid') AS INTEGER) IS NOT NULL))
    AND (json_type(j, '$.transaction_id') IS NULL OR json_type(j, '$.transaction_id') = 'NULL'
         OR (json_type(j, '$.transaction_id') IN ('UBIGINT', 'BIGINT')
             AND TRY_CAST(json_extract(j, '$.transaction_id') AS INTEGER) IS NOT NULL))
    AND coalesce(json_type(j, '$.amount'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(j, '$.transaction_timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.ip_address'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.credit_card_number'), 'NULL') IN ('NULL', 'VARCHAR') AS well_formed
  FROM tx_typed
),
tx_values AS (
  SELECT topic, "partition", "offset", record_ts, s, j, well_formed,
    CASE WHEN well_formed THEN TRY_CAST(json_extract(j, '$.userid') AS INTEGER) END AS userid,
    CASE WHEN well_formed THEN json_extract_string(j, '$.transaction_timestamp') END AS transaction_timestamp,
    CASE WHEN well_formed THEN TRY_CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN well_formed THEN json_extract_string(j, '$.ip_address') END AS ip_address,
    CASE WHEN well_formed THEN TRY_CAST(json_extract(j, '$.transaction_id') AS INTEGER) END AS transaction_id,
    CASE WHEN well_formed THEN json_extract_string(j, '$.credit_card_number') END AS credit_card_number
  FROM tx_checked
),
tx_timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM tx_values
),
tx_class AS (
  SELECT *,
    CASE WHEN NOT well_formed THEN 'malformed'
         WHEN userid IS NULL THEN 'missing key'
         WHEN event_time IS NULL THEN 'bad time' END AS reason
  FROM tx_timed
),
tx AS (
  SELECT topic, "partition", "offset", record_ts, userid, transaction_timestamp, amount, ip_address,
         transaction_id, credit_card_number, event_time
  FROM tx_class WHERE reason IS NULL
)"""

# Decoded customer change events of the customer topic (tombstones and rejects excluded).
_CHANGES = r"""
ch_raw AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS change_ts,
         TRY_CAST(json_extract(decode("key"), '$.id') AS INTEGER) AS key_id,
         decode(value) AS s,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM holder_changes
  WHERE topic = 'cdc.public.cardholders' AND value IS NOT NULL
),
ch_checked AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false)
    AND coalesce(json_type(j, '$.op'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.after'), 'NULL') IN ('NULL', 'OBJECT')
    AND (json_type(j, '$.after.id') IS NULL OR json_type(j, '$.after.id') = 'NULL'
         OR (json_type(j, '$.after.id') IN ('UBIGINT', 'BIGINT')
             AND TRY_CAST(json_extract(j, '$.after.id') AS INTEGER) IS NOT NULL))
    AND coalesce(json_type(j, '$.after.first_name'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.after.last_name'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.after.dob'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.after.email'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.after.avg_credit_spend'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AS ok
  FROM ch_raw
),
ch AS (
  SELECT "partition", "offset", change_ts, key_id,
    json_extract_string(j, '$.op') AS op,
    TRY_CAST(json_extract(j, '$.after.id') AS INTEGER) AS id,
    json_extract_string(j, '$.after.first_name') AS first_name,
    json_extract_string(j, '$.after.last_name') AS last_name,
    json_extract_string(j, '$.after.dob') AS dob,
    json_extract_string(j, '$.after.email') AS email,
    TRY_CAST(json_extract(j, '$.after.avg_credit_spend') AS DOUBLE) AS avg_credit_spend
  FROM ch_checked WHERE ok
)"""

# Customer fold: latest non-null value per attribute by offset, deletes ignored.
_CUSTOMERS = """
customers AS (
  SELECT id AS customer_id,
    arg_max(first_name, "offset") FILTER (WHERE first_name IS NOT NULL) AS first_name,
    arg_max(last_name, "offset") FILTER (WHERE last_name IS NOT NULL) AS last_name,
    arg_max(dob, "offset") FILTER (WHERE dob IS NOT NULL) AS dob,
    arg_max(email, "offset") FILTER (WHERE email IS NOT NULL) AS email,
    arg_max(avg_credit_spend, "offset") FILTER (WHERE avg_credit_spend IS NOT NULL) AS avg_credit_spend
  FROM ch WHERE id IS NOT NULL GROUP BY id
)"""

# Fold state after every change time (all rows at or before that time).
_VERSIONS = """
ch_running AS (
  SELECT id, change_ts,
    (max(CASE WHEN first_name IS NOT NULL THEN {'o': "offset", 'v': first_name} END) OVER w).v AS first_name,
    (max(CASE WHEN last_name IS NOT NULL THEN {'o': "offset", 'v': last_name} END) OVER w).v AS last_name,
    (max(CASE WHEN dob IS NOT NULL THEN {'o': "offset", 'v': dob} END) OVER w).v AS dob,
    (max(CASE WHEN email IS NOT NULL THEN {'o': "offset", 'v': email} END) OVER w).v AS email,
    (max(CASE WHEN avg_credit_spend IS NOT NULL THEN {'o': "offset", 'v': avg_credit_spend} END) OVER w).v
      AS avg_credit_spend
  FROM ch WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY change_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
versions AS (SELECT DISTINCT * FROM ch_running)"""

_ENRICHED = """
enriched AS (
  SELECT t."partition", t."offset", t.record_ts, t.userid, t.credit_card_number, t.amount,
         t.transaction_timestamp, t.event_time, t.ip_address,
         concat_ws(' ', v.first_name, v.last_name) AS full_name,
         v.avg_credit_spend, v.email, v.change_ts AS version_from
  FROM tx t ASOF JOIN versions v ON t.userid = v.id AND t.event_time >= v.change_ts
)"""

_CORE = ",".join([_TX_CLASSIFIED, _CHANGES, _CUSTOMERS, _VERSIONS, _ENRICHED])


def _with(body: str) -> str:
    return "WITH " + _CORE + "\n" + body


TRANSACTION_DECODE_SQL = _with("""
SELECT topic, "partition", "offset", userid, transaction_timestamp, amount, ip_address, transaction_id,
       credit_card_number, event_time
FROM tx""")

TRANSACTION_REJECTS_SQL = _with("""
SELECT topic, "partition", "offset", reason, s AS payload FROM tx_class WHERE reason IS NOT NULL""")

CHANGE_LOG_DECODE_SQL = _with("""
SELECT "partition", "offset", change_ts, key_id, op, id, first_name, last_name, dob, email, avg_credit_spend
FROM ch""")

CHANGE_LOG_REJECTS_SQL = _with("""
SELECT "partition", "offset", 'malformed' AS reason, s AS payload FROM ch_checked WHERE NOT ok""")

CUSTOMER_TABLE_BUILD_SQL = _with("SELECT * FROM customers")

HOLDER_VERSIONS_SQL = _with("""
, changed AS (
  SELECT *, lag(change_ts) OVER (PARTITION BY id ORDER BY change_ts) AS prev_ts,
    lag({'a': first_name, 'b': last_name, 'c': dob, 'd': email, 'e': avg_credit_spend})
      OVER (PARTITION BY id ORDER BY change_ts) AS prev_v
  FROM versions
)
SELECT id AS customer_id, change_ts AS valid_from,
       lead(change_ts) OVER (PARTITION BY id ORDER BY change_ts) AS valid_to,
       first_name, last_name, dob, email, avg_credit_spend
FROM changed
WHERE prev_ts IS NULL
   OR prev_v IS DISTINCT FROM {'a': first_name, 'b': last_name, 'c': dob, 'd': email, 'e': avg_credit_spend}""")

ENRICHED_TRANSACTIONS_SQL = _with("""
SELECT userid, credit_card_number, amount, transaction_timestamp, full_name, avg_credit_spend, email,
       "partition", "offset"
FROM enriched""")

ENRICHED_TRANSACTIONS_CURRENT_SQL = _with("""
SELECT t.userid, t.credit_card_number, t.amount, t.transaction_timestamp,
       concat_ws(' ', c.first_name, c.last_name) AS full_name, c.avg_credit_spend, c.email,
       t."partition", t."offset"
FROM tx t JOIN customers c ON t.userid = c.customer_id""")

_WINDOWED = """
SELECT strftime(time_bucket(INTERVAL 2 HOUR, event_time), '%Y-%m-%d %H:%M:%S') AS window_start,
       userid, credit_card_number, full_name, email, transaction_timestamp,
       sum(amount) AS total_credit_spend, max(avg_credit_spend) AS avg_credit_spend
FROM {source}
WHERE userid IS NOT NULL AND credit_card_number IS NOT NULL AND full_name IS NOT NULL
  AND email IS NOT NULL AND transaction_timestamp IS NOT NULL
GROUP BY ALL"""

WINDOWED_SPEND_TOTALS_SQL = _with(_WINDOWED.format(source="enriched"))

STOLEN_CARD_ALERTS_SQL = _with(
    "SELECT * FROM (" + _WINDOWED.format(source="enriched") + ") WHERE total_credit_spend > avg_credit_spend"
)

ACCOUNT_OVERSPEND_ALERTS_SQL = _with("""
SELECT strftime(time_bucket(INTERVAL 2 HOUR, event_time), '%Y-%m-%d %H:%M:%S') AS window_start, userid,
       sum(amount) AS total_credit_spend, max(avg_credit_spend) AS avg_credit_spend
FROM enriched GROUP BY ALL
HAVING sum(amount) > max(avg_credit_spend)""")

STOLEN_CARD_ALERTS_CURRENT_SQL = _with(
    """, current_enriched AS (
  SELECT t.*, concat_ws(' ', c.first_name, c.last_name) AS full_name, c.avg_credit_spend, c.email
  FROM tx t JOIN customers c ON t.userid = c.customer_id
)
SELECT * FROM ("""
    + _WINDOWED.format(source="current_enriched")
    + ") WHERE total_credit_spend > avg_credit_spend"
)

REFUND_TRANSACTIONS_SQL = _with("""
SELECT "partition", "offset", userid, event_time, amount, credit_card_number FROM tx WHERE amount < 0""")

CARD_BURST_GROUPS_SQL = _with("""
SELECT userid, credit_card_number, transaction_timestamp, count(*) AS transactions, sum(amount) AS total_amount
FROM tx WHERE credit_card_number IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2""")

ARRIVAL_LAG_HISTOGRAM_SQL = _with("""
SELECT CAST(floor((epoch_us(record_ts) - epoch_us(event_time)) / 3600000000.0) AS BIGINT) AS lag_hours,
       count(*) AS transactions
FROM tx GROUP BY 1""")

DUPLICATE_PAYLOAD_AUDIT_SQL = """
SELECT decode(value) AS payload, count(*) AS copies,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM tx_records WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2"""

UNMATCHED_TRANSACTIONS_SQL = _with("""
SELECT t."partition", t."offset", t.userid, t.event_time, c.customer_id IS NOT NULL AS known_later
FROM tx t LEFT JOIN customers c ON t.userid = c.customer_id
WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e."partition" = t."partition" AND e."offset" = t."offset")""")

THRESHOLD_ASOF_VS_CURRENT_SQL = _with("""
SELECT e."partition", e."offset", e.userid, e.avg_credit_spend AS asof_threshold,
       c.avg_credit_spend AS current_threshold
FROM enriched e JOIN customers c ON e.userid = c.customer_id
WHERE e.avg_credit_spend IS DISTINCT FROM c.avg_credit_spend""")

ALERT_NULL_KEY_ROWS_SQL = _with("""
SELECT "partition", "offset", userid, credit_card_number IS NULL AS card_missing, email IS NULL AS email_missing
FROM enriched WHERE credit_card_number IS NULL OR email IS NULL""")

CUSTOMER_AVERAGE_WINDOW_SPEND_SQL = _with("""
, per_window AS (
  SELECT userid, time_bucket(INTERVAL 2 HOUR, event_time) AS ws, sum(amount) AS total
  FROM enriched GROUP BY ALL HAVING sum(amount) IS NOT NULL
)
SELECT w.userid, count(*) AS windows, avg(w.total) AS mean_window_spend, c.avg_credit_spend AS stored_threshold
FROM per_window w LEFT JOIN customers c ON w.userid = c.customer_id
GROUP BY w.userid, c.avg_credit_spend""")

ALERT_SHARE_BY_DAY_SQL = _with("""
, groups AS (
  SELECT time_bucket(INTERVAL 2 HOUR, event_time) AS ws, CAST(event_time AS DATE) AS day, userid,
         credit_card_number, full_name, email, transaction_timestamp,
         count(*) AS n, sum(amount) AS total, max(avg_credit_spend) AS threshold
  FROM enriched GROUP BY ALL
)
SELECT day, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(CASE WHEN credit_card_number IS NOT NULL AND email IS NOT NULL AND total > threshold
                     THEN n ELSE 0 END) AS BIGINT) AS alerting,
       sum(CASE WHEN credit_card_number IS NOT NULL AND email IS NOT NULL AND total > threshold
                THEN n ELSE 0 END) / sum(n) AS share
FROM groups GROUP BY day""")

BEYOND_GRACE_TRANSACTIONS_SQL = _with("""
, ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY record_ts, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_event_time
  FROM tx
)
SELECT "partition", "offset", userid, event_time, max_prior_event_time
FROM ordered WHERE event_time <= max_prior_event_time - INTERVAL 24 HOUR""")

HOT_KEY_SPEND_BY_WINDOW_SQL = _with("""
, counts AS (SELECT userid, count(*) AS n FROM tx GROUP BY userid),
ranked AS (
  SELECT userid, row_number() OVER (ORDER BY n DESC, userid) AS rank FROM counts QUALIFY rank <= 10
)
SELECT CAST(r.rank AS INTEGER) AS rank, t.userid,
       strftime(time_bucket(INTERVAL 2 HOUR, t.event_time), '%Y-%m-%d %H:%M:%S') AS window_start,
       count(*) AS transactions, sum(t.amount) AS total_amount
FROM tx t JOIN ranked r ON t.userid = r.userid GROUP BY ALL""")

LOG_OFFSET_AUDIT_SQL = """
WITH records AS (
  SELECT topic, "partition", "offset", "timestamp" FROM tx_records
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM holder_changes
),
per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n, max("timestamp") AS ts FROM records GROUP BY ALL
),
lagged AS (
  SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM per_offset
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(sum(n) AS BIGINT) AS records,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated,
       CAST(sum(CASE WHEN ts < prev_ts THEN n ELSE 0 END) AS BIGINT) AS late_records
FROM lagged GROUP BY ALL"""

_HOLDER_RULES = """
WITH ruled AS (
  SELECT id, first_name, last_name, dob, email, avg_credit_spend,
    CASE WHEN id IS NULL THEN 'null id'
         WHEN length(first_name) > 50 THEN 'first_name longer than 50'
         WHEN length(last_name) > 50 THEN 'last_name longer than 50'
         WHEN length(email) > 50 THEN 'email longer than 50'
         WHEN length(dob) > 10 THEN 'dob longer than 10' END AS rule
  FROM cardholders
),
variants AS (
  SELECT id, count(*) AS v
  FROM (SELECT DISTINCT id, first_name, last_name, dob, email, avg_credit_spend FROM ruled WHERE rule IS NULL)
  GROUP BY id
),
checked AS (
  SELECT r.id, r.first_name, r.last_name, r.dob, r.email, r.avg_credit_spend,
         coalesce(r.rule, CASE WHEN v.v > 1 THEN 'duplicate key' END) AS rule
  FROM ruled r LEFT JOIN variants v ON r.id = v.id
)"""

HOLDER_TABLE_LOAD_SQL = _HOLDER_RULES + """
SELECT DISTINCT id, first_name, last_name, dob, email, avg_credit_spend FROM checked WHERE rule IS NULL"""

HOLDER_LOAD_VIOLATIONS_SQL = _HOLDER_RULES + """
SELECT * FROM checked WHERE rule IS NOT NULL"""

THRESHOLD_BULK_UPDATE_SQL = """
WITH deltas AS (
  SELECT first_name, sum(delta) AS s FROM holder_edits
  WHERE first_name IS NOT NULL AND delta IS NOT NULL GROUP BY first_name
)
SELECT c.id, c.first_name, c.last_name, c.dob, c.email,
       CASE WHEN d.s IS NULL THEN c.avg_credit_spend ELSE c.avg_credit_spend + d.s END AS avg_credit_spend
FROM cardholders c LEFT JOIN deltas d ON c.first_name = d.first_name"""

CUSTOMER_UPSERT_TABLE_SQL = _with("""
, usable AS (
  SELECT key_id, "offset", false AS tomb, j FROM ch_checked WHERE ok
  UNION ALL
  SELECT TRY_CAST(json_extract(decode("key"), '$.id') AS INTEGER), "offset", true, NULL
  FROM holder_changes WHERE topic = 'cdc.public.cardholders' AND value IS NULL
),
last_record AS (
  SELECT key_id, arg_max({'tomb': tomb, 'j': j}, "offset") AS r FROM usable
  WHERE key_id IS NOT NULL GROUP BY key_id
)
SELECT CAST(key_id AS DOUBLE) AS customer_id,
       json_extract_string(r.j, '$.after.first_name') AS first_name,
       json_extract_string(r.j, '$.after.last_name') AS last_name,
       json_extract_string(r.j, '$.after.dob') AS dob,
       json_extract_string(r.j, '$.after.email') AS email,
       TRY_CAST(json_extract(r.j, '$.after.avg_credit_spend') AS DOUBLE) AS avg_credit_spend
FROM last_record
WHERE NOT r.tomb AND coalesce(json_type(r.j, '$.after'), 'NULL') = 'OBJECT'""")

LIVE_CUSTOMER_KEYS_SQL = """
WITH records AS (
  SELECT TRY_CAST(json_extract(decode("key"), '$.id') AS INTEGER) AS key_id, "offset",
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j,
         value IS NOT NULL AS has_value
  FROM holder_changes WHERE topic = 'cdc.public.cardholders'
),
flagged AS (
  SELECT key_id, "offset",
         has_value AND NOT coalesce(json_type(j) = 'OBJECT'
                                    AND coalesce(json_type(j, '$.after'), 'NULL') = 'NULL', false) AS present
  FROM records
)
SELECT CAST(key_id AS DOUBLE) AS customer_id
FROM (SELECT key_id, arg_max(present, "offset") AS present FROM flagged WHERE key_id IS NOT NULL GROUP BY key_id)
WHERE present"""
