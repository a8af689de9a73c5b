"""The status feed and message stream queries in DuckDB SQL."""

from moodline.functions.clock import MONTHS

_IS_BLANK = r"regexp_full_match(raw_line, '[ \t\n\v\f\r]*')"

# Reject trailing commas, NaN and Infinity: DuckDB accepts them, but they are not valid JSON.
_JSON_OBJECT = r"""CASE
    WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(raw_line, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[]}]|nan|inf'
    ) THEN raw_line
END"""

# Patterns over hex-encoded UTF-8: a complete character, or the longest prefix of a truncated one.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89]."
_UTF8_FOUR_BYTE_PREFIX = f"F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48."
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.|{_UTF8_THREE_BYTE_PREFIX}|(?:{_UTF8_FOUR_BYTE_PREFIX}){_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_THREE_BYTE_PREFIX}|(?:{_UTF8_FOUR_BYTE_PREFIX})(?:{_UTF8_CONTINUATION_BYTE})?|.."


def _extract_json_string(name: str) -> str:
    """Build SQL that extracts the top-level field `name` from `object`, or NULL if not a string.

    If the key is duplicated, its last occurrence is used.
    """
    index_from_end = f"list_position(list_reverse(json_keys(object)), '{name}')"
    value = f"json_extract(object, '$.*')[-{index_from_end}]"
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


TRIAGED_STATUSES = f"""
    SELECT *,
        CASE
            WHEN {_IS_BLANK} THEN 'blank'
            WHEN object IS NULL THEN 'bad_json'
            WHEN status_text IS NULL THEN 'no_text'
            WHEN lang IS DISTINCT FROM 'en' THEN 'other_language'
            WHEN len(pieces) >= 6 THEN 'forwarded'
            ELSE 'bad_time'
        END AS outcome,
        replace(status_text, chr(10), '') AS body
    FROM (
        SELECT *, {_extract_json_string("text")} AS status_text, {_extract_json_string("lang")} AS lang,
            string_split({_extract_json_string("created_at")}, ' ') AS pieces
        FROM (SELECT *, {_JSON_OBJECT} AS object FROM raw_statuses)
    )"""

STATUS_OUTCOMES = f"SELECT line_id, outcome, lang FROM ({TRIAGED_STATUSES})"

MESSAGE_LINES = f"""
    SELECT * FROM (
        SELECT shard_id, sequence_no, generate_subscripts(lines, 1)::INT AS line_no, arrived_at,
            unnest(lines) AS raw_line
        FROM (
            SELECT *, string_split(array_to_string(list_transform(
                regexp_extract_all(hex(payload), '((?:{_UTF8_VALID_SEQUENCE})+)|{_UTF8_INVALID_SEQUENCE}', 1),
                lambda h: coalesce(decode(unhex(nullif(h, ''))), chr(65533))
            ), ''), chr(10)) AS lines
            FROM stream_records
        )
    ) WHERE NOT {_IS_BLANK}"""

PARSED_MESSAGES = f"""
    SELECT shard_id, sequence_no, line_no, arrived_at,
        CASE WHEN object IS NULL THEN 'bad_json' WHEN body IS NULL THEN 'no_content'
            ELSE 'ok' END AS outcome,
        body,
        CASE WHEN body IS NOT NULL AND NOT prefix(stamp, '0000') AND regexp_full_match(
            stamp,
            '[0-9]{{4}}/({"|".join(MONTHS)})/[0-9][0-9]?/([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}'
        ) THEN timezone('UTC', try_strptime(stamp, '%Y/%b/%d/%H:%M:%S')) END AS posted_at
    FROM (
        SELECT *, {_extract_json_string("content")} AS body,
            {" || '/' || ".join(map(_extract_json_string, ["year", "month", "date", "time"]))} AS stamp
        FROM (SELECT *, {_JSON_OBJECT} AS object FROM ({MESSAGE_LINES}))
    )"""

SHARD_LOAD = """
    WITH records AS (
        SELECT shard_id, any_value(partition_key) AS partition_key, count(*) AS n_copies,
            coalesce(max(length(hex(payload)) // 2), 0) AS size
        FROM stream_records GROUP BY shard_id, sequence_no
    ),
    keyed AS (SELECT *, count(*) OVER (PARTITION BY shard_id, partition_key) AS n FROM records)
    SELECT shard_id, count(*) AS n_records, sum(n_copies - 1)::BIGINT AS n_redelivered,
        sum(size)::BIGINT AS n_bytes, count(DISTINCT partition_key) AS n_keys,
        first(partition_key ORDER BY n DESC, partition_key) AS top_key,
        max(n) / count(*) AS top_key_share
    FROM keyed GROUP BY shard_id"""

REPLAYED_MESSAGES = """
    SELECT message_id::VARCHAR AS message_key, replace(body, chr(10), '') AS content,
        printf('%04d', year(utc)) AS msg_year, strftime(utc, '%b') AS msg_month,
        strftime(utc, '%d') AS msg_date, strftime(utc, '%H:%M:%S') AS msg_time
    FROM (SELECT *, timezone('UTC', posted_at) AS utc FROM messages)
    WHERE body IS NOT NULL AND year(utc) BETWEEN 1 AND 9999"""
