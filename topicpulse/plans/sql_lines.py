"""DuckDB SQL fragments shared by the reference SQL of the batch queries.

The fragments restate the record rules in plain SQL over the input tables,
so each query's SQL can be checked against its Spark plan. UTF-8 decoding is
spelled out on the hex text of the bytes: every byte becomes a token
``XX `` and a regular expression keeps well-formed sequences and marks each
maximal ill-formed subpart (the longest prefix of a well-formed sequence, or
a single byte), which is then replaced by U+FFFD or deleted.
"""

from __future__ import annotations

#: One continuation byte token (80-BF).
_CONT = "[89AB][0-9A-F] "

#: Well-formed UTF-8 sequences, as byte tokens.
WELL_FORMED = "|".join(
    [
        "[0-7][0-9A-F] ",
        f"(?:C[2-9A-F]|D[0-9A-F]) {_CONT}",
        f"E0 [AB][0-9A-F] {_CONT}",
        f"E[1-9ABCEF] {_CONT}{_CONT}",
        f"ED [89][0-9A-F] {_CONT}",
        f"F0 (?:9[0-9A-F]|[AB][0-9A-F]) {_CONT}{_CONT}",
        f"F[1-3] {_CONT}{_CONT}{_CONT}",
        f"F4 8[0-9A-F] {_CONT}{_CONT}",
    ]
)

#: Maximal ill-formed subparts, longest first, then any single byte.
ILL_FORMED = "|".join(
    [
        f"F0 (?:9[0-9A-F]|[AB][0-9A-F]) {_CONT}",
        "F0 (?:9[0-9A-F]|[AB][0-9A-F]) ",
        f"F[1-3] {_CONT}{_CONT}",
        f"F[1-3] {_CONT}",
        f"F4 8[0-9A-F] {_CONT}",
        "F4 8[0-9A-F] ",
        "E0 [AB][0-9A-F] ",
        f"E[1-9ABCEF] {_CONT}",
        "ED [89][0-9A-F] ",
        "[0-9A-F][0-9A-F] ",
    ]
)


def _marked(blob: str) -> str:
    tokens = f"regexp_replace(hex({blob}), '(..)', '\\1 ', 'g')"
    return f"regexp_replace({tokens}, '({WELL_FORMED})|({ILL_FORMED})', '\\1<\\2>', 'g')"


def utf8_replacing_sql(blob: str) -> str:
    """SQL text decoding ``blob`` with U+FFFD for each maximal ill-formed subpart."""
    fixed = f"regexp_replace(replace({_marked(blob)}, '<>', ''), '<[^>]*>', 'EF BF BD ', 'g')"
    return f"decode(unhex(replace({fixed}, ' ', '')))"


def utf8_dropping_sql(blob: str) -> str:
    """SQL text decoding ``blob`` with every ill-formed byte deleted."""
    fixed = f"regexp_replace(replace({_marked(blob)}, '<>', ''), '<[^>]*>', '', 'g')"
    return f"decode(unhex(replace({fixed}, ' ', '')))"


#: CTE ``decoded(file_name, line_no, value, fields)`` over ``gkg_lines``.
DECODED_LINES = f"""
decoded AS (
    SELECT file_name, line_no, value, string_split(value, chr(9)) AS fields
    FROM (SELECT file_name, line_no, {utf8_replacing_sql('line')} AS value FROM gkg_lines)
)"""

#: Topic list of a names field: trailing ';' removed, split, text before the first comma.
def topics_sql(names: str) -> str:
    stripped = f"regexp_replace({names}, ';+$', '')"
    return (
        f"CASE WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE list_distinct(list_transform(string_split({stripped}, ';'), lambda e: split_part(e, ',', 1))) END"
    )


#: Typed time of field 1: 14 digits as yyyyMMddHHmmss, else null.
TYPED_TIME = (
    "CASE WHEN regexp_full_match(fields[2], '[0-9]{14}') "
    "THEN try_strptime(fields[2], '%Y%m%d%H%M%S') END"
)

#: CTE ``records(file_name, line_no, ts, day, topics)``: the typed reading.
RECORDS = f"""{DECODED_LINES},
records AS (
    SELECT file_name, line_no, ts, CAST(ts AS DATE) AS day, {topics_sql('fields[24]')} AS topics
    FROM (SELECT *, {TYPED_TIME} AS ts FROM decoded)
    WHERE len(fields) >= 24 AND fields[24] <> '' AND ts IS NOT NULL
)"""

#: CTE ``mentions(file_name, line_no, day, topic)`` on top of ``records``.
MENTIONS = f"""{RECORDS},
mentions AS (
    SELECT file_name, line_no, day, unnest(topics) AS topic FROM records
)"""


def long_from_bytes_sql(blob: str) -> str:
    """SQL text reading an 8-byte big-endian signed integer, else null."""
    unsigned = f"('0x' || hex({blob}))::UBIGINT::HUGEINT"
    return (
        f"CASE WHEN octet_length({blob}) = 8 THEN "
        f"({unsigned} - CASE WHEN {unsigned} >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END)::BIGINT END"
    )


#: CTE ``updates(name, count, ts, ord)`` of valid count changelog messages.
COUNT_UPDATES = f"""updates AS (
    SELECT {utf8_replacing_sql('key')} AS name, {long_from_bytes_sql('value')} AS count, timestamp AS ts,
           (timestamp, partition, "offset") AS ord
    FROM count_updates
    WHERE key IS NOT NULL AND octet_length(value) = 8
)"""

#: CTE ``occurrences(key, name, ts)`` from ``messages(msg, key, ts, fields)``: names as the stream counts them.
OCCURRENCES = """usable AS (
    SELECT msg, key, ts, regexp_replace(fields[24], ';+$', '') AS stripped
    FROM messages WHERE len(fields) >= 24 AND fields[24] <> ''
),
entries AS (
    SELECT msg, key, ts, split_part(e, ',', 1) AS name, pos
    FROM (SELECT msg, key, ts, unnest(string_split(stripped, ';')) AS e,
                 generate_subscripts(string_split(stripped, ';'), 1) AS pos
          FROM usable WHERE stripped <> '')
),
firsts AS (SELECT msg, key, ts, name, min(pos) AS first_pos FROM entries GROUP BY msg, key, ts, name),
lasts AS (SELECT msg, arg_max(name, first_pos) AS last_name, count(*) AS k FROM firsts GROUP BY msg),
occurrences AS (
    SELECT f.key, lower(f.name) AS name, f.ts FROM firsts f JOIN lasts l ON l.msg = f.msg
    WHERE NOT (f.name = '' AND l.last_name = '' AND l.k > 1)
    UNION ALL
    SELECT key, '' AS name, ts FROM usable WHERE stripped = ''
)"""

#: CTE ``occurrences(key, name, ts)`` of the record topic.
MESSAGE_NAMES = f"""messages AS (
    SELECT row_number() OVER () AS msg, {utf8_replacing_sql('key')} AS key, timestamp AS ts,
           string_split({utf8_replacing_sql('value')}, chr(9)) AS fields
    FROM record_topic
),
{OCCURRENCES}"""

#: CTE ``trailing_log(name, ts, delta, count)`` on top of ``occurrences``.
TRAILING_EVENTS = """trailing_events AS (
    SELECT name, ts, 1 AS delta FROM occurrences
    UNION ALL
    SELECT name, ts + INTERVAL 1 HOUR AS ts, -1 AS delta FROM occurrences
),
trailing_log AS (
    SELECT name, ts, delta::INT AS delta,
           (sum(delta) OVER (PARTITION BY name ORDER BY ts, delta ROWS UNBOUNDED PRECEDING))::BIGINT AS count
    FROM trailing_events
)"""


#: CTE ``trailing_log`` of the record topic.
TRAILING_LOG = f"""{MESSAGE_NAMES},
{TRAILING_EVENTS}"""


def top_after_ticks_sql(n: int = 100) -> str:
    """CTEs ``ticks(tick)`` and ``top(tick, name, count, r)``, the top n after each tick, from a
    CTE ``updates(name, count, ts, ord)``, by brute force."""
    return f"""coalesced AS (
    SELECT date_trunc('second', ts) AS tick, name, arg_max(count, ord) AS count FROM updates GROUP BY 1, 2
),
ticks AS (SELECT DISTINCT tick FROM coalesced),
names AS (SELECT DISTINCT name FROM coalesced),
grid AS (SELECT t.tick, n.name FROM ticks t CROSS JOIN names n),
state AS (
    SELECT g.tick, g.name, c.count FROM grid g ASOF JOIN coalesced c ON g.name = c.name AND g.tick >= c.tick
),
top AS (
    SELECT tick, name, count, r FROM (
        SELECT *, row_number() OVER (PARTITION BY tick ORDER BY count DESC, name) AS r FROM state WHERE count > 0
    ) WHERE r <= {n}
)"""


def leaderboard_sql(n: int = 100) -> str:
    """Per-tick top-n changes from a CTE ``updates(name, count, ts, ord)``, by brute force."""
    return f"""{top_after_ticks_sql(n)},
steps AS (SELECT tick, lag(tick) OVER (ORDER BY tick) AS prev FROM ticks),
cur AS (SELECT s.tick, t.name, t.count FROM steps s JOIN top t ON t.tick = s.tick),
prv AS (SELECT s.tick, t.name, t.count FROM steps s JOIN top t ON t.tick = s.prev)
SELECT tick, name, count FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM prv p WHERE p.tick = c.tick AND p.name = c.name AND p.count = c.count)
UNION ALL
SELECT tick, name, 0::BIGINT AS count FROM prv p
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.tick = p.tick AND c.name = p.name)"""
