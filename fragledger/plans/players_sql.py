"""DuckDB SQL equivalents of the queries in :mod:`fragledger.plans.players`."""

from fragledger.plans import inputs_sql as base

_HISTORY = base.history_sql(base.EVENTS, base.ID_ORDER)
_DATED_EVENTS = f"(SELECT *, {base.DAY} AS day FROM {base.EVENTS})"

PLAYER_STATS = f"SELECT * FROM {base.stats_sql(base.EVENTS, base.ID_ORDER)}"

PLAYER_TOTALS = f"SELECT nick, clan, kills, deaths FROM ({PLAYER_STATS})"

PLAYER_OUTCOME_HISTORY = f"""
    SELECT record_offset, line_no, role, msg_id, {base.timestamp_sql()} AS event_time, nick, clan,
        opponent, kills_so_far, deaths_so_far, streak
    FROM {_HISTORY}"""

KILL_STREAK_RUNS = f"""
    SELECT nick, row_number() OVER (PARTITION BY nick ORDER BY deaths_so_far - role) AS run_no,
        count(*) FILTER (role = 0) AS kills, count(DISTINCT opponent) FILTER (role = 0) AS victims,
        min({base.timestamp_sql()}) FILTER (role = 0) AS started_at,
        max({base.timestamp_sql()}) FILTER (role = 0) AS last_kill_at,
        max(opponent) FILTER (role = 1) AS ended_by
    FROM {_HISTORY} GROUP BY nick, deaths_so_far - role HAVING kills >= 3"""

STREAK_TIERS = f"""
    SELECT nick, clan, kill_streak::BIGINT AS kill_streak, {base.tier_sql("kill_streak")} AS tier,
        count(*) OVER (PARTITION BY clan, tier) AS clan_peers
    FROM stored_stats"""

_SPELLS = f"""
    WITH moves AS (
        SELECT *, clan IS DISTINCT FROM
            lag(clan) OVER (PARTITION BY nick ORDER BY {base.ID_ORDER}, role) AS moved
        FROM {base.outcomes_sql("counted")}),
    numbered AS (
        SELECT *, (sum(moved::INT)
            OVER (PARTITION BY nick ORDER BY {base.ID_ORDER}, role))::BIGINT AS spell_no
        FROM moves)
    SELECT nick, spell_no, clan, min({base.timestamp_sql()}) AS valid_from,
        lead(valid_from) OVER (PARTITION BY nick ORDER BY spell_no) AS valid_to,
        count(*) FILTER (role = 0) AS kills, count(*) FILTER (role = 1) AS deaths
    FROM numbered GROUP BY nick, spell_no, clan"""

CLAN_MEMBERSHIP_HISTORY = f"WITH counted AS {base.EVENTS} SELECT * FROM ({_SPELLS})"

CLAN_TRANSFERS = f"""
    WITH counted AS (SELECT * FROM {base.EVENTS} WHERE msg_id <> 0)
    SELECT date_trunc('week', valid_to)::DATE AS week_start, clan AS from_clan, to_clan,
        count(*) AS moves, count(DISTINCT nick) AS players, sum(kills)::BIGINT AS kills_before
    FROM (SELECT *, lead(clan) OVER (PARTITION BY nick ORDER BY spell_no) AS to_clan
          FROM ({_SPELLS}))
    WHERE to_clan IS NOT NULL GROUP BY ALL"""

PLAYER_RIVALS = f"""
    SELECT nick, count(*) AS opponents,
        first(opponent ORDER BY wins DESC, opponent) FILTER (wins > 0) AS top_victim,
        max(wins) AS top_victim_kills,
        first(opponent ORDER BY losses DESC, opponent) FILTER (losses > 0) AS nemesis,
        max(losses) AS nemesis_kills,
        coalesce(first(wins ORDER BY losses DESC, opponent) FILTER (losses > 0), 0)
            AS kills_on_nemesis
    FROM (SELECT nick, opponent, count(*) FILTER (role = 0) AS wins,
              count(*) FILTER (role = 1) AS losses
          FROM {base.outcomes_sql(base.FIGHTS)} GROUP BY ALL)
    GROUP BY nick"""

DAILY_TOP_KILLERS = f"""
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY kills DESC, nick))::INT AS place,
        nick, clan, kills, deaths, kd, kill_streak
    FROM {base.stats_sql(_DATED_EVENTS, base.ID_ORDER, "day, nick")}
    WHERE kills > 0 QUALIFY place <= 10"""

ROLLING_PLAYER_FORM = f"""
    SELECT *, (sum(kills) OVER recent)::BIGINT AS kills_7d,
        (sum(deaths) OVER recent)::BIGINT AS deaths_7d,
        {base.kd_sql("kills_7d", "deaths_7d")} AS kd_7d,
        {base.kd_sql("(sum(kills) OVER ever)", "sum(deaths) OVER ever")} AS kd_to_date
    FROM (SELECT nick, day, count(*) FILTER (role = 0) AS kills,
              count(*) FILTER (role = 1) AS deaths
          FROM {base.outcomes_sql(_DATED_EVENTS)} GROUP BY ALL)
    WINDOW ever AS (PARTITION BY nick ORDER BY day),
        recent AS (PARTITION BY nick ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)"""

KILL_FARMING_PAIRS = f"""
    SELECT {base.DAY} AS day, nick AS nick_kill, opponent AS nick_death,
        count(*) FILTER (role = 0) AS kills, count(*) FILTER (role = 1) AS kills_back,
        kills / sum(kills) OVER (PARTITION BY day, nick) AS share_of_day
    FROM {base.outcomes_sql(base.FIGHTS)} GROUP BY day, nick, opponent
    QUALIFY kills >= 10 AND 10 * kills_back <= kills"""

WEEKLY_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT nick, {base.WEEK} AS week, min(week) OVER (PARTITION BY nick) AS cohort_week
        FROM {base.outcomes_sql("kill_lines")} WHERE msg_id <> 0)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_players,
        first(active_players) OVER (PARTITION BY cohort_week ORDER BY week) AS cohort_size,
        active_players / cohort_size AS retention
    FROM active GROUP BY cohort_week, week"""
