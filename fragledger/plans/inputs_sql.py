"""Shared DuckDB SQL fragments that implement the feed's core logic for the reference queries.

These statements are written for clarity, with plain windows and joins. They share no code with
the Spark jobs that they validate.
"""

# The two kill line formats, in DuckDB regex syntax.
_WHITESPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
DEFAULT_PATTERN = (
    rf":crossed_swords:{_WHITESPACE}(?:`(\p{{Nd}}{{2}}:\p{{Nd}}{{2}})`{_WHITESPACE})?"
    rf"(?:<[^>]+>{_WHITESPACE})*`\[(.+?)\]`\*\*(.+?)\*\*{_WHITESPACE}matou{_WHITESPACE}"
    rf"(?:<[^>]+>{_WHITESPACE})*`\[(.+?)\]`\*\*(.+?)\*\*"
)
STRICT_PATTERN = (
    rf":crossed_swords:{_WHITESPACE}`(\p{{Nd}}{{2}}:\p{{Nd}}{{2}})`{_WHITESPACE}"
    rf"<[^>]+>{_WHITESPACE}`\[(.+?)\]`\*\*(.+?)\*\*{_WHITESPACE}matou{_WHITESPACE}"
    rf"<[^>]+>{_WHITESPACE}`\[(.+?)\]`\*\*(.+?)\*\*"
)

KEY = "msg_id, nick_kill, nick_death, hora"
KILL = "msg_id, hora, cla_kill, nick_kill, cla_death, nick_death"
ARRIVAL_ORDER = "record_offset, line_no"
ID_ORDER = "msg_id, record_offset, line_no"
AS_OF_MS = "epoch_ms(TIMESTAMP '2025-12-08')"


def epoch_ms_sql(msg_id: str = "msg_id") -> str:
    """Return SQL that converts a message id to Unix epoch milliseconds."""
    return f"({msg_id} // 4194304 + 1420070400000)"


def timestamp_sql(msg_id: str = "msg_id") -> str:
    """Return SQL that converts a message id to a UTC timestamp."""
    return f"epoch_ms({epoch_ms_sql(msg_id)})"


DAY = f"{timestamp_sql()}::DATE"
WEEK = f"date_trunc('week', {timestamp_sql()})::DATE"


def valid_id_sql(raw_id: str) -> str:
    """Return SQL that parses an id string as BIGINT, yielding null if it is invalid."""
    return f"if(regexp_full_match({raw_id}, '0|[1-9][0-9]*'), try_cast({raw_id} AS BIGINT), NULL)"


def kd_sql(kills: str, deaths: str) -> str:
    """Return SQL for a player's K/D, rounded half up to two decimals with integer arithmetic."""
    divisor = f"greatest({deaths}, 1)"
    return f"(((200 * {kills}::BIGINT + {divisor}) // (2 * {divisor}))::DOUBLE / 100)"


def tier_sql(streak: str) -> str:
    """Return SQL that maps a streak length to its dashboard colour."""
    return f"""CASE WHEN {streak} >= 10 THEN 'red' WHEN {streak} >= 5 THEN 'orange'
        WHEN {streak} >= 3 THEN 'yellow' WHEN {streak} < 3 THEN 'transparent' END"""


def split_lines_sql(messages: str) -> str:
    """Return SQL that explodes ``content`` into one row per line."""
    return f"""(
        SELECT * EXCLUDE (content, parts), unnest(parts) AS line,
            (generate_subscripts(parts, 1) - 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '[\\r\\n]+') AS parts FROM {messages}))"""


def extract_kills_sql(messages: str, pattern: str = DEFAULT_PATTERN) -> str:
    """Return SQL that parses kill lines, deriving a missing ``hora`` from the message id."""
    group_names = "['posted', 'cla_kill', 'nick_kill', 'cla_death', 'nick_death']"
    return f"""(
        SELECT *, if(posted <> '', posted, strftime({timestamp_sql()}, '%H:%M')) AS hora
        FROM (SELECT * EXCLUDE (line), unnest(regexp_extract(line, '{pattern}', {group_names}))
              FROM {split_lines_sql(messages)} WHERE regexp_matches(line, '{pattern}')))"""


def dedup_events_sql(kills: str) -> str:
    """Return SQL that deduplicates by event key, keeping the first row to arrive."""
    return f"""(
        SELECT * FROM {kills}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {ARRIVAL_ORDER}) = 1)"""


def new_events_sql(events: str) -> str:
    """Return SQL that selects events whose key is not in ``stored_events``."""
    return f"(SELECT * FROM {events} ANTI JOIN stored_events USING ({KEY}))"


def outcomes_sql(events: str) -> str:
    """Return SQL that explodes each event into a kill row and a death row."""
    return f"""(
        SELECT *, [nick_kill, nick_death][role + 1] AS nick,
            [cla_kill, cla_death][role + 1] AS clan, [nick_death, nick_kill][role + 1] AS opponent
        FROM (SELECT *, unnest([0, 1]) AS role FROM {events}))"""


def history_sql(events: str, order_by: str) -> str:
    """Return SQL for each player's outcomes with running totals and current streak length."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY nick, role, if(role = 0, deaths_so_far, kills_so_far) ORDER BY {order_by}
        ) AS streak
        FROM (SELECT *, (sum(1 - role) OVER w)::BIGINT AS kills_so_far,
                  (sum(role) OVER w)::BIGINT AS deaths_so_far
              FROM {outcomes_sql(events)} WINDOW w AS (PARTITION BY nick ORDER BY {order_by}, role)))"""


def _outcome_sequences_sql(events: str, order_by: str, keys: str) -> str:
    """Return SQL that encodes each player's outcomes as a string of K and D to derive streaks."""
    return f"""(
        SELECT *, list_max([length(run) FOR run IN string_split(word, 'D')]) AS kill_streak,
            list_max([length(run) FOR run IN string_split(word, 'K')]) AS death_streak,
            length(word) - length(rtrim(word, 'K')) AS cur_kill_streak,
            length(word) - length(rtrim(word, 'D')) AS cur_death_streak
        FROM (SELECT {keys}, last(clan ORDER BY {order_by}, role) AS clan,
                  sum(1 - role)::BIGINT AS kills, sum(role)::BIGINT AS deaths,
                  {kd_sql("kills", "deaths")} AS kd,
                  string_agg(if(role = 0, 'K', 'D'), '' ORDER BY {order_by}, role) AS word
              FROM {outcomes_sql(events)} GROUP BY {keys}))"""


def stats_sql(events: str, order_by: str, keys: str = "nick") -> str:
    """Return SQL that computes player stats from events with no prior state."""
    return f"(SELECT * EXCLUDE (word) FROM {_outcome_sequences_sql(events, order_by, keys)})"


def upsert_stats_sql(events: str, order_by: str) -> str:
    """Return SQL for the stored stats merged with new events, with each row's upsert action."""
    return f"""(
        SELECT nick, coalesce(n.clan, s.clan) AS clan,
            coalesce(s.kills, 0) + coalesce(n.kills, 0) AS kills,
            coalesce(s.deaths, 0) + coalesce(n.deaths, 0) AS deaths,
            coalesce({kd_sql("(s.kills + n.kills)", "s.deaths + n.deaths")}, n.kd, s.kd) AS kd,
            greatest(s.kill_streak, n.kill_streak, s.cur_kill_streak
                + nullif(length(word) - length(ltrim(word, 'K')), 0)) AS kill_streak,
            greatest(s.death_streak, n.death_streak, s.cur_death_streak
                + nullif(length(word) - length(ltrim(word, 'D')), 0)) AS death_streak,
            coalesce(n.cur_kill_streak, 0)
                + if(n.deaths > 0, 0, coalesce(s.cur_kill_streak, 0)) AS cur_kill_streak,
            coalesce(n.cur_death_streak, 0)
                + if(n.kills > 0, 0, coalesce(s.cur_death_streak, 0)) AS cur_death_streak,
            coalesce(length(word), 0) AS new_outcomes,
            if(s.kills IS NULL, 'inserted', if(word IS NULL, 'kept', 'updated')) AS action
        FROM stored_stats s
            FULL JOIN {_outcome_sequences_sql(new_events_sql(events), order_by, "nick")} n USING (nick))"""


def sessionize_sql(relation: str, keys: str, gap_ms: int) -> str:
    """Return SQL that adds ``chain_no``, incremented when ``ms`` jumps by ``gap_ms`` or more."""
    return f"""(
        SELECT *, (sum(opens) OVER (PARTITION BY {keys} ORDER BY ms))::BIGINT AS chain_no
        FROM (SELECT *, if(ms - lag(ms) OVER (PARTITION BY {keys} ORDER BY ms) < {gap_ms}, 0, 1)
                  AS opens
              FROM {relation}))"""


MESSAGE_TEXTS = f"""(
    SELECT id, {valid_id_sql("id")} AS msg_id,
        coalesce(array_to_string([p FOR p IN pieces IF p <> ''], chr(10)), '') AS content
    FROM (SELECT id, list_concat([content], flatten([
              list_concat([e.title, e.description],
                          [concat(f.name, ' ', f.value) FOR f IN e.fields IF f IS NOT NULL])
              FOR e IN embeds])) AS pieces
          FROM chat_messages))"""

CHANNEL = f"""(
    SELECT msg_id, msg_id AS record_offset, content
    FROM {MESSAGE_TEXTS} WHERE msg_id IS NOT NULL)"""

DECODED = f"""(
    SELECT record_offset, batch_id, appended_at,
        coalesce(json_type(doc) = 'OBJECT' AND id IS NOT NULL AND body IS NOT NULL, false) AS good,
        if(good, id, NULL) AS msg_id, if(good, body, NULL) AS content
    FROM (SELECT *,
              if(coalesce(doc ->> 'id', '') = '', 0, {valid_id_sql("(doc ->> 'id')")}) AS id,
              CASE coalesce(json_type(doc, '$.content'), 'NULL')
                  WHEN 'NULL' THEN '' WHEN 'VARCHAR' THEN doc ->> 'content' END AS body
          FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM topic_records)))"""

DELIVERIES = f"(SELECT * FROM {DECODED} WHERE good)"
TOPIC_EVENTS = dedup_events_sql(extract_kills_sql(DELIVERIES))

FILLED_LINES = f"""(
    SELECT * REPLACE (coalesce(hora, strftime({timestamp_sql()}, '%H:%M')) AS hora), hora AS posted
    FROM kill_lines)"""
EVENTS = dedup_events_sql(FILLED_LINES)
FIGHTS = f"(SELECT * FROM {EVENTS} WHERE nick_kill <> nick_death)"

LOGS = rf"""(
    SELECT line_no, service, line, doc, if(name IS NULL, NULL, stamp) AS ts,
        if(stamp IS NULL, NULL, name) AS event
    FROM (SELECT *, if(json_type(doc, '$.event') = 'VARCHAR', doc ->> 'event', NULL) AS name,
              if(regexp_full_match(doc ->> 'ts', '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
                 try_strptime(doc ->> 'ts', '%Y-%m-%dT%H:%M:%SZ'), NULL) AS stamp
          FROM (SELECT *, try_cast(line AS JSON) AS doc FROM service_logs)))"""
ERROR_WORDS = "error|exception|traceback|errno|failed|critical"
