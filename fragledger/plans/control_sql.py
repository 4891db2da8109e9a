"""DuckDB reference queries for :mod:`fragledger.plans.control`."""

from fragledger.plans import inputs_sql as base

_IN_RANGE = "msg_id > start_id AND (stop_id = 0 OR msg_id < stop_id)"
_STOP_LABEL = "if(stop_id = 0, '∞ (live)', stop_id::VARCHAR)"
_DURATION_MS = f"""(
    if(status = 'STOPPED', {base.epoch_ms_sql("max_id")}, {base.AS_OF_MS}) - {base.epoch_ms_sql("min_id")})"""
_MODE = "if(min_id IS NULL, 'Sem dados', if(status = 'STOPPED', 'Encerrada', 'Em andamento'))"
_SESSION_EVENTS = f"(SELECT * FROM {base.EVENTS} JOIN feed_sessions ON {_IN_RANGE})"


def _status(cursor: str) -> str:
    return f"if(stop_id <> 0 AND {cursor} >= stop_id - 1, 'STOPPED', 'LIVE')"


CONTROL_REPORT = f"""
    WITH summary AS (
        SELECT (SELECT count(*) FROM stored_stats) AS total_players,
            (SELECT count(*) FROM stored_events) AS total_events,
            (SELECT count(DISTINCT clan) FROM stored_stats) AS total_clans,
            (SELECT nullif(min(msg_id), 0) FROM stored_events) AS min_id,
            (SELECT nullif(max(msg_id), 0) FROM stored_events) AS max_id,
            last_msg_id, poll_interval, {_STOP_LABEL} AS stop_label,
            {_status("last_msg_id")} AS status
        FROM feed_sessions ORDER BY session_id LIMIT 1)
    SELECT * EXCLUDE (s), CASE
        WHEN s IS NULL THEN '—'
        WHEN s < 3600 THEN printf('%dm %02ds', s // 60, s % 60)
        ELSE printf('%dh %02dm %02ds', s // 3600, s // 60 % 60, s % 60) END AS duration,
        {_MODE} AS mode
    FROM (SELECT *, {_DURATION_MS} // 1000 AS s FROM summary)"""

KILLS_PER_MINUTE = """
    SELECT hora, (row_number() OVER (ORDER BY hora))::INT AS place, count(*) AS kills,
        max(kills) OVER () AS peak_kills, trunc(kills / peak_kills * 100)::INT AS pct
    FROM stored_events GROUP BY hora"""

RECENT_KILLS = f"""
    SELECT (row_number() OVER (ORDER BY msg_id DESC, record_offset DESC, line_no DESC))::INT
        AS place, {base.KILL}
    FROM {base.EVENTS} QUALIFY place <= 30"""

MESSAGE_PAGE = f"""
    WITH pages AS (
        SELECT *, (row_number() OVER (PARTITION BY session_id ORDER BY msg_id))::INT AS place,
            stop_id <> 0 AND msg_id >= stop_id AS cut
        FROM {base.CHANNEL} JOIN feed_sessions ON msg_id > coalesce(last_msg_id, start_id)
        QUALIFY place <= 100)
    SELECT session_id, place, msg_id, content,
        bool_or(cut) OVER (PARTITION BY session_id) AS reached_stop
    FROM pages QUALIFY NOT cut"""

SESSION_CURSORS = f"""
    SELECT session_id, count(msg_id) AS messages, coalesce(max(msg_id), start_id) AS end_cursor,
        count(msg_id) FILTER (last_msg_id IS NULL OR msg_id > last_msg_id) AS pending,
        {_STOP_LABEL} AS stop_label, {_status("end_cursor")} AS status
    FROM feed_sessions LEFT JOIN {base.CHANNEL} ON {_IN_RANGE}
    GROUP BY session_id, start_id, stop_id"""

SESSION_SUMMARIES = f"""
    WITH ranged AS {_SESSION_EVENTS},
    summary AS (
        SELECT session_id, coalesce(n_events, 0) AS total_events,
            coalesce(n_players, 0) AS total_players, coalesce(n_clans, 0) AS total_clans,
            nullif(low, 0) AS min_id, nullif(high, 0) AS max_id, {_status("last_msg_id")} AS status
        FROM feed_sessions
            LEFT JOIN (SELECT session_id, count(*) AS n_events, min(msg_id) AS low,
                           max(msg_id) AS high
                       FROM ranged GROUP BY ALL) USING (session_id)
            LEFT JOIN (SELECT session_id, count(*) AS n_players, count(DISTINCT clan) AS n_clans
                       FROM {base.stats_sql("ranged", base.ID_ORDER, "session_id, nick")}
                       GROUP BY ALL) USING (session_id))
    SELECT *, {_DURATION_MS} AS duration_ms, {_MODE} AS mode FROM summary"""

SESSION_PLAYER_STATS = f"""
    SELECT * FROM {base.stats_sql(_SESSION_EVENTS, base.ID_ORDER, "session_id, nick")}"""
