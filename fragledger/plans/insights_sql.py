"""DuckDB reference queries for the exact values that :mod:`fragledger.plans.insights` estimates."""

from fragledger.plans import inputs_sql as base

NICKS_PER_DAY = (
    f"SELECT {base.DAY}, list(nick) FROM {base.outcomes_sql('kill_lines')} GROUP BY 1"
)

KILLERS_PER_DAY = (
    f"SELECT {base.DAY}, histogram(nick_kill) FROM {base.EVENTS} GROUP BY 1"
)

RATIOS_PER_WEEK = f"""
    SELECT week, list(kd)
    FROM (SELECT {base.WEEK} AS week, {base.kd_sql("sum(1 - role)", "sum(role)")} AS kd
          FROM {base.outcomes_sql(base.EVENTS)} GROUP BY week, nick)
    GROUP BY week"""

LAGS_PER_HOUR = f"""
    SELECT date_trunc('hour', make_timestamp(us)), list(us // 1000 - {base.epoch_ms_sql()})
    FROM (SELECT msg_id, epoch_us(arg_min(appended_at, record_offset)) AS us
          FROM {base.DELIVERIES} WHERE msg_id <> 0 GROUP BY msg_id)
    GROUP BY 1"""

BATCH_TIMES_PER_DAY = f"""
    SELECT ts::DATE, list(ms)
    FROM (SELECT ts, try_cast(doc ->> 'total_ms' AS BIGINT) AS ms FROM {base.LOGS}
          WHERE event = 'batch_processed' AND json_type(doc, '$.total_ms') LIKE '%BIGINT')
    WHERE ms IS NOT NULL GROUP BY 1"""
