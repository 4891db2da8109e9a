"""DuckDB SQL equivalents of the queries in :mod:`fragledger.plans.serving`."""

from fragledger.plans import inputs_sql as base

DEDUP_EVENTS = f"""
    SELECT {base.KILL}, record_offset, line_no,
        make_timestamp(epoch_us(processed_at)) AS processed_at, copies
    FROM {base.EVENTS}
        JOIN (SELECT {base.KEY}, count(*) AS copies FROM {base.FILLED_LINES} GROUP BY ALL)
        USING ({base.KEY})"""

NEW_EVENTS = f"SELECT {base.KILL}, record_offset, line_no FROM {base.new_events_sql(base.EVENTS)}"

MERGE_EVENTS = f"""
    SELECT *, true AS inserted FROM ({NEW_EVENTS})
    UNION ALL SELECT {base.KILL}, NULL, NULL, false FROM stored_events"""

UPSERT_STATS = f"""
    SELECT * EXCLUDE (new_outcomes) FROM {base.upsert_stats_sql(base.EVENTS, base.ID_ORDER)}"""

MIGRATE_EVENTS_SCHEMA = f"""
    SELECT {base.KILL}, epoch_ms({base.AS_OF_MS}) AS processed_at FROM stored_events
    UNION ALL
    SELECT {base.KILL}, make_timestamp(epoch_us(processed_at)) FROM {base.new_events_sql(base.EVENTS)}"""

_STAT_TOTALS = """count(*) AS total_players, count(DISTINCT clan) AS total_clans,
    coalesce(sum(kills), 0)::BIGINT AS kills, coalesce(sum(deaths), 0)::BIGINT AS deaths"""

PUBLISH_SERVING = f"""
    SELECT unnest(['first', 'broken']) AS stage,
        (SELECT count(*) FROM stored_events) AS total_events, {_STAT_TOTALS}
    FROM stored_stats
    UNION ALL
    SELECT 'retried', (SELECT count(*) FROM ({MERGE_EVENTS})), {_STAT_TOTALS}
    FROM ({UPSERT_STATS})"""

RETRACT_DELETED_MESSAGES = f"""
    WITH posted AS (SELECT msg_id FROM {base.CHANNEL}),
    gone AS (
        SELECT * FROM stored_events ANTI JOIN posted USING (msg_id)
        WHERE msg_id BETWEEN (SELECT min(msg_id) FROM posted) AND (SELECT max(msg_id) FROM posted)),
    counts AS (
        SELECT nick, count(*) FILTER (role = 0) AS k, count(*) FILTER (role = 1) AS d
        FROM {base.outcomes_sql("gone")} GROUP BY nick)
    SELECT nick, clan, kills, deaths, {base.kd_sql("kills", "deaths")} AS kd,
        greatest(least(s.kill_streak, kills), 0) AS kill_streak,
        greatest(least(s.death_streak, deaths), 0) AS death_streak,
        greatest(least(s.cur_kill_streak, s.kill_streak, kills), 0) AS cur_kill_streak,
        greatest(least(s.cur_death_streak, s.death_streak, deaths), 0) AS cur_death_streak,
        k AS retracted_kills, d AS retracted_deaths
    FROM (SELECT * REPLACE (greatest(kills - k, 0) AS kills, greatest(deaths - d, 0) AS deaths)
          FROM stored_stats JOIN counts USING (nick)) s
    UNION ALL SELECT *, 0, 0 FROM stored_stats ANTI JOIN counts USING (nick)"""
