"""DuckDB batch reference queries for the final tables of :mod:`fragledger.plans.live`."""

from fragledger.plans import inputs_sql as base

_OUTCOMES = f"(SELECT *, {base.epoch_ms_sql()} AS ms FROM {base.outcomes_sql(base.TOPIC_EVENTS)})"

STREAM_DEDUP = f"SELECT {base.KILL}, record_offset, line_no FROM {base.TOPIC_EVENTS}"

STREAM_LATE_EVENTS = f"""
    WITH marks AS (
        SELECT record_offset, max(msg_id) OVER (ORDER BY record_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_id
        FROM {base.DELIVERIES})
    SELECT {base.KEY}, record_offset, high_water_id,
        {base.epoch_ms_sql("high_water_id")} - {base.epoch_ms_sql()} AS behind_ms
    FROM {base.TOPIC_EVENTS} JOIN marks USING (record_offset)
    WHERE msg_id <> 0 AND msg_id < high_water_id"""

STREAM_KILLS_PER_MINUTE = f"""
    SELECT date_trunc('minute', epoch_ms(ms)) AS minute_start, count(*) FILTER (role = 0) AS kills,
        count(DISTINCT nick) AS players
    FROM {_OUTCOMES} GROUP BY ALL"""

STREAM_REVENGE_KILLS = f"""
    WITH fights AS (
        SELECT *, {base.epoch_ms_sql()} AS ms FROM {base.TOPIC_EVENTS} WHERE nick_kill <> nick_death)
    SELECT r.msg_id, r.nick_kill, r.nick_death, r.hora, max(cause.msg_id) AS avenged_msg_id,
        min(r.ms - cause.ms) AS delay_ms
    FROM fights r JOIN fights cause
        ON cause.nick_kill = r.nick_death AND cause.nick_death = r.nick_kill
            AND r.ms - cause.ms BETWEEN 1 AND 300000
    GROUP BY ALL"""

STREAM_PLAYER_STATS = f"SELECT * FROM {base.stats_sql(base.EVENTS, base.ARRIVAL_ORDER)}"

STREAM_CLAN_LEADERBOARD = f"""
    SELECT clan, count(*) AS members, sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths
    FROM {base.stats_sql(base.TOPIC_EVENTS, base.ARRIVAL_ORDER)} GROUP BY clan"""

STREAM_STREAK_ALERTS = f"""
    SELECT record_offset, line_no, msg_id, nick, clan, opponent AS victim, streak::INT AS streak,
        {base.tier_sql("streak")} AS tier
    FROM {base.history_sql(base.TOPIC_EVENTS, base.ARRIVAL_ORDER)}
    WHERE role = 0 AND streak IN (3, 5, 10)"""

STREAM_PLAY_SESSIONS = f"""
    SELECT nick, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at,
        count(*) FILTER (role = 0) AS kills, count(*) FILTER (role = 1) AS deaths
    FROM {base.sessionize_sql(_OUTCOMES, "nick", 1_800_000)} GROUP BY nick, chain_no"""

STREAM_ERROR_BURSTS = f"""
    SELECT service, date_trunc('minute', ts) - to_minutes(back) AS window_start,
        count(*) FILTER (regexp_matches(lower(line), '{base.ERROR_WORDS}')) AS errors,
        count(*) AS lines
    FROM (SELECT *, unnest(range(5)) AS back FROM {base.LOGS} WHERE ts IS NOT NULL)
    GROUP BY ALL HAVING errors >= 5"""
