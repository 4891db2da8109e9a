"""DuckDB reference queries for :mod:`fragledger.plans.parsing`."""

from fragledger.plans import inputs_sql as base

LOAD_MESSAGE_PAGES = """
    SELECT id, content, length(boxes)::INT AS embed_count, length(cells)::INT AS field_count,
        coalesce(list_sum([length(concat(e.title, e.description)) FOR e IN boxes]
            || [length(concat(f.name, f.value)) FOR f IN cells]), 0)::BIGINT AS embed_chars
    FROM (SELECT *, [f FOR f IN flatten([e.fields FOR e IN boxes]) IF f IS NOT NULL] AS cells
          FROM (SELECT *, coalesce([e FOR e IN embeds IF e IS NOT NULL], []) AS boxes
                FROM chat_messages))"""

FLATTEN_EMBEDS = f"""
    SELECT id, msg_id, {base.epoch_ms_sql()} AS event_ms, {base.timestamp_sql()} AS event_time, content
    FROM {base.MESSAGE_TEXTS}"""

CLASSIFY_LINES = f"""
    SELECT msg_id, line_no, line, CASE
        WHEN regexp_matches(line, '{base.STRICT_PATTERN}') THEN 'strict'
        WHEN regexp_matches(line, '{base.DEFAULT_PATTERN}') THEN 'default'
        WHEN contains(line, ':crossed_swords:') THEN 'near_miss'
        WHEN line = '' THEN 'empty' ELSE 'other' END AS kind
    FROM {base.split_lines_sql(base.CHANNEL)}"""

EXTRACT_KILLS = f"""
    SELECT msg_id, line_no, hora, cla_kill, nick_kill, cla_death, nick_death,
        coalesce(posted <> '', false) AS time_posted
    FROM {base.extract_kills_sql(base.CHANNEL)}"""

GRAMMAR_COVERAGE = f"""
    SELECT day, count(DISTINCT msg_id) AS messages,
        messages - count(DISTINCT msg_id) FILTER (hora IS NOT NULL) AS silent_messages,
        count(hora) AS default_kills, count(*) FILTER (kind = 'strict') AS strict_kills,
        count(*) FILTER (kind = 'near_miss') AS near_misses,
        count(DISTINCT ({base.KEY})) FILTER (hora IS NOT NULL) AS events,
        default_kills - events AS folded_kills
    FROM (SELECT *, {base.DAY} AS day FROM ({CLASSIFY_LINES}))
        LEFT JOIN ({EXTRACT_KILLS}) USING (msg_id, line_no)
    GROUP BY day"""

DECODE_ENVELOPES = f"""
    SELECT record_offset, good, msg_id, content, CASE
        WHEN good THEN NULL
        WHEN payload IS NULL THEN 'no payload'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not one UTF-8 JSON object'
        WHEN (doc ->> 'id') <> '' AND {base.valid_id_sql("(doc ->> 'id')")} IS NULL THEN 'invalid id'
        ELSE 'content is not a string' END AS reason
    FROM {base.DECODED}
        JOIN (SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM topic_records)
        USING (record_offset)"""

EXTRACT_KILLS_STRICT = f"""
    SELECT record_offset, line_no, {base.KILL}, processed_at
    FROM {base.extract_kills_sql(base.DELIVERIES, base.STRICT_PATTERN)}
        JOIN (SELECT batch_id, make_timestamp(epoch_us(max(appended_at))) AS processed_at
              FROM topic_records GROUP BY batch_id) USING (batch_id)"""

UNMATCHED_SAMPLE = f"""
    SELECT record_offset, msg_id, if(content = '', '(vazio)', left(content, 120)) AS content_head
    FROM {base.DELIVERIES} ANTI JOIN {base.extract_kills_sql(base.DELIVERIES)} USING (record_offset)
    ORDER BY record_offset LIMIT 3"""
