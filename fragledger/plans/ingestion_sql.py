"""DuckDB reference queries for :mod:`fragledger.plans.ingestion`."""

from fragledger.plans import inputs_sql as base


def _active_messages(after_id: str) -> str:
    return f"""(
        SELECT m.* FROM {base.CHANNEL} m JOIN (FROM feed_sessions ORDER BY session_id LIMIT 1)
            ON msg_id > {after_id} AND (stop_id = 0 OR msg_id < stop_id))"""


_SESSION_EVENTS = base.dedup_events_sql(
    base.extract_kills_sql(_active_messages("start_id"))
)
_STRICT_EVENTS = base.dedup_events_sql(
    base.extract_kills_sql(base.DELIVERIES, base.STRICT_PATTERN)
)

PUBLISH_CHANNEL = f"""
    SELECT msg_id, content, row_number() OVER (ORDER BY msg_id) AS place,
        max(msg_id) OVER () AS saved_cursor
    FROM {_active_messages("coalesce(last_msg_id, start_id)")}"""

CONSUME_KILL_FEED = f"""
    SELECT * EXCLUDE (new_outcomes, action)
    FROM {base.upsert_stats_sql(base.TOPIC_EVENTS, base.ARRIVAL_ORDER)}"""

STREAM_SILVER_GOLD = f"""
    SELECT *, kills AS silver_kills FROM {base.stats_sql(_STRICT_EVENTS, base.ARRIVAL_ORDER)}"""

RESUME_AFTER_FAILURE = f"""
    WITH accepted AS {base.TOPIC_EVENTS}
    SELECT * FROM {base.stats_sql("accepted", base.ARRIVAL_ORDER)}
        JOIN (SELECT nick, count(DISTINCT (record_offset, line_no)) AS event_rows
              FROM {base.outcomes_sql("accepted")} GROUP BY nick) USING (nick)"""

CHANNEL_TO_CLAN_STANDINGS = f"""
    SELECT clan, count(*) AS members, sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths,
        max(kill_streak) AS best_kill_streak, first(nick ORDER BY s.kills DESC, nick) AS top_nick,
        row_number() OVER (ORDER BY sum(kills) DESC, clan) AS place
    FROM {base.stats_sql(base.dedup_events_sql(base.extract_kills_sql(base.CHANNEL)), base.ID_ORDER)} s
    GROUP BY clan"""

REWIND_REPLAY = f"""
    SELECT * EXCLUDE (action) FROM {base.upsert_stats_sql(_SESSION_EVENTS, base.ID_ORDER)}"""

RESET_REBUILD = f"SELECT * FROM {base.stats_sql(_SESSION_EVENTS, base.ID_ORDER)}"

ARCHIVE_TOPIC = f"""
    SELECT make_timestamp(epoch_us(r.appended_at))::DATE AS day, count(*) AS records,
        count(*) FILTER (NOT good) AS bad_records,
        sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
        min(record_offset) AS first_offset, max(record_offset) AS last_offset,
        min(nullif(msg_id, 0)) AS min_msg_id, max(nullif(msg_id, 0)) AS max_msg_id
    FROM topic_records r JOIN {base.DECODED} USING (record_offset) GROUP BY day"""

STREAM_TO_DATABASE = f"""
    WITH kept AS (
        SELECT {base.KILL} FROM stored_events
        UNION ALL SELECT {base.KILL} FROM {base.new_events_sql(base.TOPIC_EVENTS)})
    SELECT s.*, coalesce(k, 0) AS event_kills, coalesce(d, 0) AS event_deaths
    FROM ({CONSUME_KILL_FEED}) s
        LEFT JOIN (SELECT nick, count(*) FILTER (role = 0) AS k, count(*) FILTER (role = 1) AS d
                   FROM {base.outcomes_sql("kept")} GROUP BY nick) USING (nick)"""
