"""DuckDB reference queries for :mod:`fragledger.plans.clans`."""

from fragledger.plans import inputs_sql as base
from fragledger.plans.defaults import LEFT_CLAN, RIGHT_CLAN, WATCHED_CLANS

_CLAN_OUTCOMES = f"""(
    SELECT *, least(cla_kill, cla_death) AS clan_a, greatest(cla_kill, cla_death) AS clan_b,
        {base.epoch_ms_sql()} AS ms
    FROM {base.outcomes_sql(base.EVENTS)} WHERE cla_kill <> cla_death)"""
_PAIR_SCORE = """count(*) FILTER (role = 0 AND clan = clan_a) AS a_kills,
    count(*) FILTER (role = 0 AND clan = clan_b) AS b_kills"""
_LEADING_CLAN = (
    "CASE sign(a_kills - b_kills) WHEN 1 THEN clan_a WHEN -1 THEN clan_b END"
)

CLAN_LEADERBOARD = """
    SELECT row_number() OVER (ORDER BY kills DESC, clan NULLS LAST) AS place, *,
        printf('%.2f', kills / nullif(deaths, 0))::DOUBLE AS kd,
        coalesce(regexp_replace(printf('%.2f', kd), '0$', ''), '∞') AS kd_label
    FROM (SELECT clan, count(*) AS members, sum(kills)::BIGINT AS kills,
              sum(deaths)::BIGINT AS deaths
          FROM stored_stats GROUP BY clan)"""

DISTINCT_CLANS = (
    "SELECT clan FROM stored_stats WHERE clan IS NOT NULL GROUP BY clan ORDER BY clan"
)

CLAN_TOTALS = f"""
    SELECT clan, count(nick) AS members, sum(coalesce(kills, 0))::BIGINT AS kills,
        sum(coalesce(deaths, 0))::BIGINT AS deaths
    FROM (SELECT unnest({list(WATCHED_CLANS)}) AS clan) LEFT JOIN stored_stats USING (clan)
    GROUP BY clan"""

CLAN_RANKINGS = """
    SELECT clan, row_number() OVER (PARTITION BY clan ORDER BY kills DESC, nick) AS place, nick,
        kills::BIGINT AS kills, kill_streak::BIGINT AS kill_streak, deaths::BIGINT AS deaths,
        death_streak::BIGINT AS death_streak, kd::DOUBLE AS kd
    FROM stored_stats WHERE clan IS NOT NULL"""

CLAN_VERSUS_DASHBOARD = f"""
    SELECT side, coalesce(place, 0) AS place, clan, nick, kills, kill_streak, deaths, death_streak,
        kd, {base.tier_sql("kill_streak")} AS tier, count(nick) OVER w AS members,
        coalesce(sum(kills) OVER w, 0)::BIGINT AS clan_kills,
        coalesce(sum(deaths) OVER w, 0)::BIGINT AS clan_deaths
    FROM (VALUES ('left', '{LEFT_CLAN}'), ('right', '{RIGHT_CLAN}')) sides(side, clan)
        LEFT JOIN ({CLAN_RANKINGS}) USING (clan)
    WINDOW w AS (PARTITION BY side)"""

CLAN_VERSUS_TIMELINE = f"""
    SELECT *, (sum(left_kills) OVER w)::BIGINT AS left_total,
        (sum(right_kills) OVER w)::BIGINT AS right_total,
        ['right', 'tie', 'left'][sign(left_total - right_total) + 2] AS leader
    FROM (SELECT date_trunc('minute', {base.timestamp_sql()}) AS minute_start,
              count(*) FILTER (cla_kill = '{LEFT_CLAN}') AS left_kills,
              count(*) FILTER (cla_kill = '{RIGHT_CLAN}') AS right_kills
          FROM {base.EVENTS}
          WHERE list_sort([cla_kill, cla_death]) = {sorted([LEFT_CLAN, RIGHT_CLAN])} GROUP BY ALL)
    WINDOW w AS (ORDER BY minute_start)"""

CLAN_HEAD_TO_HEAD = f"""
    SELECT clan_a, clan_b, {_PAIR_SCORE},
        count(DISTINCT nick) FILTER (clan = clan_a) AS a_players,
        count(DISTINCT nick) FILTER (clan = clan_b) AS b_players,
        epoch_ms(max(ms)) AS last_fight_at, {_LEADING_CLAN} AS leader
    FROM {_CLAN_OUTCOMES} GROUP BY clan_a, clan_b"""

CLAN_BATTLES = f"""
    SELECT clan_a, clan_b, chain_no AS battle_no, min(msg_id) AS first_msg_id,
        max(msg_id) AS last_msg_id, max(ms) - min(ms) AS duration_ms, {_PAIR_SCORE},
        count(DISTINCT nick) AS players, {_LEADING_CLAN} AS winner
    FROM {base.sessionize_sql(_CLAN_OUTCOMES, "clan_a, clan_b", 600_000)}
    GROUP BY clan_a, clan_b, chain_no"""

BATTLE_SCOREBOARDS = f"""
    SELECT clan_a, clan_b, battle_no, clan, row_number() OVER (
            PARTITION BY clan_a, clan_b, battle_no, clan ORDER BY kills DESC, nick) AS place,
        nick, kills, list_max([length(run) FOR run IN string_split(word, 'D')]) AS kill_streak,
        deaths, list_max([length(run) FOR run IN string_split(word, 'K')]) AS death_streak,
        {base.kd_sql("kills", "deaths")} AS kd
    FROM (SELECT clan_a, clan_b, chain_no AS battle_no, clan, nick,
              count(*) FILTER (role = 0) AS kills, count(*) FILTER (role = 1) AS deaths,
              string_agg(if(role = 0, 'K', 'D'), '' ORDER BY {base.ID_ORDER}, role) AS word
          FROM {base.sessionize_sql(_CLAN_OUTCOMES, "clan_a, clan_b", 600_000)} GROUP BY ALL)"""

CLAN_STANDINGS_HISTORY = f"""
    WITH played AS (
        SELECT *, {base.DAY} AS played_on FROM {base.outcomes_sql(base.EVENTS)} WHERE msg_id <> 0),
    players AS (
        SELECT day, last(clan ORDER BY {base.ID_ORDER}, role) AS clan,
            count(*) FILTER (role = 0) AS kills, count(*) FILTER (role = 1) AS deaths
        FROM played JOIN (SELECT DISTINCT played_on AS day FROM played) ON played_on <= day
        GROUP BY day, nick)
    SELECT day, clan, count(*) AS members, sum(kills)::BIGINT AS kills,
        sum(deaths)::BIGINT AS deaths,
        row_number() OVER (PARTITION BY day ORDER BY sum(kills) DESC, clan) AS place
    FROM players GROUP BY day, clan"""

CLAN_CREDIT_SHIFT = f"""
    WITH tagged AS (
        SELECT nick, role, clan AS tag, first(clan) OVER (PARTITION BY nick
            ORDER BY msg_id DESC, record_offset DESC, line_no DESC, role DESC) AS home
        FROM {base.outcomes_sql(base.EVENTS)})
    SELECT clan, count(DISTINCT nick) FILTER (home = clan) AS members,
        count(*) FILTER (role = 0 AND tag = clan) AS earned_kills,
        count(*) FILTER (role = 1 AND tag = clan) AS earned_deaths,
        count(*) FILTER (role = 0 AND home = clan) AS credited_kills,
        count(*) FILTER (role = 1 AND home = clan) AS credited_deaths,
        count(*) FILTER (role = 0 AND tag <> clan) AS kills_brought,
        count(*) FILTER (role = 0 AND home <> clan) AS kills_lost
    FROM (SELECT *, unnest(list_distinct([tag, home])) AS clan FROM tagged) GROUP BY clan"""
