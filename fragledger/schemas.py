"""Schemas, key columns and sort orders.

Column names follow the feed's Portuguese: ``hora`` is the HH:MM label of a kill, ``cla`` a clan,
``*_kill`` the killer's columns and ``*_death`` the victim's.
"""

MESSAGE_SCHEMA = (
    "id STRING, content STRING, embeds ARRAY<STRUCT<title: STRING, description: STRING, "
    "fields: ARRAY<STRUCT<name: STRING, value: STRING>>>>"
)
RECORD_SCHEMA = "record_offset BIGINT, appended_at TIMESTAMP, payload BINARY"
KILL_SCHEMA = (
    "msg_id BIGINT, hora STRING, cla_kill STRING, nick_kill STRING, "
    "cla_death STRING, nick_death STRING"
)
EVENT_SCHEMA = (
    f"{KILL_SCHEMA}, record_offset BIGINT, line_no INT, processed_at TIMESTAMP"
)
STATS_SCHEMA = (
    "nick STRING, clan STRING, kills BIGINT, deaths BIGINT, kd DOUBLE, kill_streak BIGINT, "
    "death_streak BIGINT, cur_kill_streak BIGINT, cur_death_streak BIGINT"
)
SESSION_SCHEMA = "session_id BIGINT, start_id BIGINT, stop_id BIGINT, poll_interval INT, last_msg_id BIGINT"
LOG_SCHEMA = "line_no BIGINT, service STRING, line STRING"

KILL_COLUMNS = ("msg_id", "hora", "cla_kill", "nick_kill", "cla_death", "nick_death")
STREAK_COLUMNS = ("kill_streak", "death_streak", "cur_kill_streak", "cur_death_streak")
STATS_COLUMNS = ("nick", "clan", "kills", "deaths", "kd", *STREAK_COLUMNS)

# Deduplication key for kill lines. Clan and position columns are excluded.
EVENT_KEY = ("msg_id", "nick_kill", "nick_death", "hora")

# Arrival order, as seen by a streaming processor, and event-time order.
ARRIVAL_ORDER = ("record_offset", "line_no")
ID_ORDER = ("msg_id", "record_offset", "line_no")

# The two roles in an event. The kill sorts first, so a self-kill's final outcome is a death.
KILL, DEATH = 0, 1

# Number of messages per page of history returned by the chat service.
PAGE_SIZE = 100
