"""DuckDB SQL equivalents of the queries in :mod:`fragledger.plans.audits`."""

from fragledger.plans import inputs_sql as base

RECONCILE_EVENTS = f"""
    SELECT {base.DAY} AS day, count(*) FILTER (s.hora IS NULL) AS only_parsed,
        count(*) FILTER (p.hora IS NULL) AS only_stored,
        count(*) FILTER (p.cla_kill = s.cla_kill AND p.cla_death = s.cla_death) AS agreeing,
        count(*) - only_parsed - only_stored - agreeing AS clan_conflicts
    FROM {base.EVENTS} p FULL JOIN stored_events s USING ({base.KEY}) GROUP BY day"""

MISSING_ID_RANGES = f"""
    WITH checked AS (
        SELECT msg_id, count(*) - count(s.hora) AS missing,
            sum((missing = 0)::INT) OVER (ORDER BY msg_id) AS complete_before
        FROM {base.EVENTS} LEFT JOIN stored_events s USING ({base.KEY})
        WHERE msg_id <> 0 GROUP BY msg_id)
    SELECT min(msg_id) - 1 AS start_id, max(msg_id) + 1 AS stop_id, count(*) AS messages,
        sum(missing)::BIGINT AS missing_events
    FROM checked WHERE missing > 0 GROUP BY complete_before"""

AUDIT_STATS = f"""
    WITH compared AS (
        SELECT *, coalesce(k, 0) AS event_kills, coalesce(d, 0) AS event_deaths
        FROM stored_stats
            FULL JOIN (SELECT nick, count(*) FILTER (role = 0) AS k, count(*) FILTER (role = 1) AS d
                       FROM {base.outcomes_sql("stored_events")} GROUP BY nick) USING (nick)),
    checked AS (
        SELECT nick, event_kills, event_deaths, s.kills IS NULL AS missing_row,
            s.kills <> event_kills AS kills, s.deaths <> event_deaths AS deaths,
            s.kd::DOUBLE <> {base.kd_sql("s.kills", "s.deaths")} AS kd,
            (cur_kill_streak > 0)::INT + (cur_death_streak > 0)::INT <> 1 AS open_streaks,
            least(cur_kill_streak, cur_death_streak) < 0
                OR kill_streak NOT BETWEEN cur_kill_streak AND s.kills
                OR death_streak NOT BETWEEN cur_death_streak AND s.deaths AS streak_bounds,
            s.clan IS NULL AND s.kills IS NOT NULL AS clan
        FROM compared s)
    SELECT nick, problem, event_kills, event_deaths
    FROM checked UNPIVOT (fails FOR problem IN
        (missing_row, kills, deaths, kd, open_streaks, streak_bounds, clan))
    WHERE fails"""

REPAIR_LATE_STREAKS = f"""
    SELECT t.* EXCLUDE (kills, deaths, kd), live.clan AS live_clan,
        live.kill_streak AS live_kill_streak, live.death_streak AS live_death_streak,
        live.cur_kill_streak AS live_cur_kill_streak, live.cur_death_streak AS live_cur_death_streak
    FROM {base.stats_sql(base.EVENTS, base.ID_ORDER)} t
        JOIN {base.stats_sql(base.EVENTS, base.ARRIVAL_ORDER)} live ON t.nick = live.nick
    WHERE t <> live"""

POSTED_CLOCK_OFFSETS = f"""
    WITH offsets AS (
        SELECT {base.DAY} AS day, if(regexp_full_match(posted, '([01][0-9]|2[0-3]):[0-5][0-9]'),
            try_cast(posted[1:2] AS INT) * 60 + try_cast(posted[4:5] AS INT), NULL)
                - {base.epoch_ms_sql()} // 60000 % 1440 AS ahead
        FROM {base.EVENTS} WHERE posted IS NOT NULL)
    SELECT day, ((ahead + 2160) % 1440 - 720)::INT AS offset_minutes, count(*) AS events,
        count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM offsets GROUP BY day, offset_minutes"""
