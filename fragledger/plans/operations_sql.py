"""DuckDB reference queries for :mod:`fragledger.plans.operations`."""

from fragledger.plans import inputs_sql as base


def _kill_counts_per_record(pattern: str) -> str:
    return f"""(
        WITH kills AS {base.extract_kills_sql(base.DELIVERIES, pattern)}
        SELECT record_offset, k.msg_id, count(*) AS kills_found, count(n.hora) AS kills_new
        FROM kills k
            LEFT JOIN {base.new_events_sql(base.dedup_events_sql("kills"))} n USING (record_offset, line_no)
        GROUP BY ALL)"""


BATCH_METRICS = f"""
    SELECT batch_id, count(*) AS messages, count(*) FILTER (NOT good) AS bad_records,
        coalesce(sum(kills_found), 0)::BIGINT AS kills_parsed,
        coalesce(sum(kills_new), 0)::BIGINT AS kills_new, kills_parsed AS silver_records
    FROM {base.DECODED} LEFT JOIN {_kill_counts_per_record(base.STRICT_PATTERN)} USING (record_offset)
    GROUP BY batch_id"""

MESSAGE_METRICS = f"""
    SELECT *, (sum(kills_new) OVER (ORDER BY record_offset))::BIGINT AS total_new
    FROM {_kill_counts_per_record(base.DEFAULT_PATTERN)}"""

REDELIVERY_REPORT = f"""
    WITH repeated AS (
        SELECT msg_id, count(*) AS deliveries, count(DISTINCT content) AS versions,
            min(record_offset) AS first_offset, max(record_offset) AS last_offset,
            (epoch_us(max(appended_at)) - epoch_us(min(appended_at))) // 1000 AS spread_ms
        FROM {base.DELIVERIES} WHERE msg_id <> 0 GROUP BY msg_id HAVING count(*) > 1)
    SELECT r.*, count(*) FILTER (record_offset > first_offset) AS added_events
    FROM repeated r LEFT JOIN {base.TOPIC_EVENTS} USING (msg_id) GROUP BY ALL"""

RECOVER_SKIPPED_MESSAGES = f"""
    SELECT {base.KILL}, record_offset, line_no, errors_logged
    FROM {base.new_events_sql(base.TOPIC_EVENTS)}
        JOIN (SELECT {base.valid_id_sql("(doc ->> 'msg_id')")} AS msg_id, count(*) AS errors_logged
              FROM {base.LOGS} WHERE event = 'db_error' GROUP BY ALL) USING (msg_id)"""

LOG_TAIL = """
    SELECT line_no, service, line,
        (row_number() OVER (PARTITION BY service ORDER BY line_no DESC))::INT AS from_end
    FROM service_logs QUALIFY from_end <= 60"""

LOG_SEVERITY = f"""
    SELECT line_no, service, CASE
        WHEN regexp_matches(lower(line), '{base.ERROR_WORDS}') THEN 'err'
        WHEN regexp_matches(lower(line), 'warn|aviso|retry') THEN 'warn'
        WHEN regexp_matches(lower(line), 'kill|enviado|upsert|batch|commit|published|processado')
            THEN 'ok'
        ELSE 'none' END AS severity
    FROM service_logs"""

LOG_EVENT_ROLLUP = f"""
    SELECT service, date_trunc('hour', ts) AS hour_start, event, count(*) AS lines,
        min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM {base.LOGS} GROUP BY ALL"""

_FAILURES = f"""(
    SELECT service, event, ts, epoch_ms(ts) AS ms FROM {base.LOGS}
    WHERE ends_with(event, '_error') OR ends_with(event, '_unavailable'))"""

SERVICE_OUTAGES = f"""
    SELECT service, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures,
        first(event ORDER BY repeats DESC, event) AS main_event
    FROM (SELECT *, count(*) OVER (PARTITION BY service, chain_no, event) AS repeats
          FROM {base.sessionize_sql(_FAILURES, "service", 60_000)})
    GROUP BY service, chain_no"""
