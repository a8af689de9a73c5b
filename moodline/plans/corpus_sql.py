"""The corpus queries in DuckDB SQL. XML parsing supports only elements, attributes and entities."""

_FORBIDDEN_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"

_PARSED_LINES = r"""
    SELECT line_id, file_name,
        CASE WHEN len(fields) >= 3 THEN fields[1] END AS doc_id,
        CASE WHEN len(fields) >= 3 AND fields[2] IN ('positive', 'negative') THEN fields[2] END
            AS label,
        trim(regexp_replace(replace(fields[3], '"', ''), '[ \t\n\v\f]+', ' ', 'g'), ' ') AS body
    FROM (
        SELECT *, string_split(replace(raw_line, chr(13), ''), '%%%') AS fields FROM corpus_lines
    )"""

LINE_OUTCOMES = f"""
    SELECT line_id,
        CASE WHEN doc_id IS NULL THEN 'short' WHEN label IS NULL THEN 'unlabelled'
            ELSE 'labelled' END AS outcome,
        doc_id, label, body
    FROM ({_PARSED_LINES})"""

CONVERTED_RECORDS = f"""
    SELECT file_name || '.xml' AS xml_name, doc_id, label, body
    FROM ({_PARSED_LINES})
    WHERE NOT regexp_matches(doc_id || body, '[{_FORBIDDEN_XML_CHARS}]')"""


def _filter_topics(
    topics: str, labels: tuple[str, ...] = ("negative", "positive")
) -> str:
    return f"list_filter({topics}, lambda t, i: t IN {labels} AND list_position({topics}, t) = i)"


def _decode_xml_entities(text: str) -> str:
    return f"""coalesce(array_to_string(list_transform(
        regexp_extract_all({text}, '&[^;]*;|[^&]+'),
        lambda p: CASE
            WHEN prefix(p, '&#x') THEN chr(('0x' || p[4:-2])::INT)
            WHEN prefix(p, '&#') THEN chr(p[3:-2]::INT)
            ELSE CASE p WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&amp;' THEN '&'
                WHEN '&quot;' THEN '"' WHEN '&apos;' THEN '''' ELSE p END
        END
    ), ''), '')"""


_IS_CORPUS_FILE = r"regexp_full_match(file_path, 'data/[^/]*\.xml')"
_TOKEN = (
    rf"[^<&{_FORBIDDEN_XML_CHARS}]|&(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);"
    r'|<[A-Za-z]\w*(?:\s+\w+="[^<"]*")*\s*/?>|</\w+\s*>'
)

_XML_RECORDS = rf"""
    WITH file_records AS (
        SELECT file_path, regexp_extract_all(
            array_to_string(list_transform(
                regexp_extract_all(hex(file_bytes), '(?:[0-7].)+|..'),
                lambda h: CASE WHEN h < '8' THEN decode(unhex(h)) ELSE chr(('0x' || h)::INT) END
            ), ''),
            '(?s)<TWEET.*?(?:</TWEET>|$)'
        ) AS listed
        FROM corpus_files WHERE {_IS_CORPUS_FILE}
    ),
    framed AS (
        SELECT file_path, generate_subscripts(listed, 1)::INT AS record_no,
            regexp_replace(unnest(listed), '\r\n?', chr(10), 'g') AS record
        FROM file_records
    ),
    checked AS MATERIALIZED (
        SELECT *, regexp_full_match(record, '(?:{_TOKEN})*')
            AND regexp_matches(record, '^<TWEET\s(?:[^>]*\s)?NEWID="')
            AND list_reduce(
                regexp_extract_all(record, '<(/?\w+)(?:[^>]*[^>/])?>', 1),
                lambda open, tag: CASE
                    WHEN NOT prefix(tag, '/') THEN open || '/' || tag
                    WHEN suffix(open, tag) THEN left(open, length(open) - length(tag))
                    ELSE '!'
                END,
                ''
            ) = '' AS is_sound
        FROM framed
    ),
    fields AS (
        SELECT file_path, record_no, is_sound,
            CASE WHEN is_sound THEN record END AS xml,
            regexp_extract(xml, '\sNEWID="([^"]*)"', 1) AS id_text,
            regexp_extract_all(
                regexp_extract(xml, '(?s)<TOPICS>(.*?)</TOPICS>', 1), '<D>([^<]*)</D>', 1
            ) AS topics,
            regexp_extract(xml, '<BODY>([^<]*)</BODY>', 1) AS body_text
        FROM checked
    )
    SELECT file_path, record_no, is_sound, {_decode_xml_entities("id_text")} AS doc_id,
        {_filter_topics("topics")} AS kept_topics, kept_topics[1] AS label,
        regexp_replace({_decode_xml_entities("body_text")}, '^\s+|\s+$', '', 'g') AS body
    FROM fields"""

XML_DOCUMENTS = f"""
    SELECT file_path, record_no, doc_id, label, kept_topics, body
    FROM ({_XML_RECORDS}) WHERE label IS NOT NULL"""

FILE_AUDIT = f"""
    WITH sizes AS MATERIALIZED (
        SELECT file_path, length(hex(file_bytes)) // 2 AS n_bytes, {_IS_CORPUS_FILE} AS is_read
        FROM corpus_files
    )
    SELECT file_path, n_bytes, is_read,
        IF(is_read, count(record_no), NULL) AS n_records,
        IF(is_read, count(*) FILTER (NOT is_sound), NULL) AS n_quarantined,
        IF(is_read, count(*) FILTER (is_sound AND label IS NULL), NULL) AS n_unlabelled,
        IF(is_read, count(*) FILTER (label = 'positive'), NULL) AS n_positive,
        IF(is_read, count(*) FILTER (label = 'negative'), NULL) AS n_negative
    FROM sizes LEFT JOIN ({_XML_RECORDS}) USING (file_path)
    GROUP BY file_path, n_bytes, is_read"""


def labelled_documents(labels: tuple[str, ...] = ("negative", "positive")) -> str:
    """Build SQL for the `corpus_docs` with any of `labels`, adding `kept_topics` and `label`."""
    return f"""
        SELECT *, kept_topics[1] AS label
        FROM (SELECT *, {_filter_topics("topics", labels)} AS kept_topics FROM corpus_docs)
        WHERE len(kept_topics) > 0"""


TRAINING_DOCUMENTS = (
    f"SELECT row_id, doc_id, kept_topics, label FROM ({labelled_documents()})"
)

CURRENT_DOCUMENTS = f"""
    SELECT doc_id, row_id, label, body, added_at,
        count(*) OVER same_id AS n_versions,
        count(DISTINCT label) OVER same_id > 1 AS relabelled
    FROM ({labelled_documents()})
    WINDOW same_id AS (PARTITION BY doc_id)
    QUALIFY row_number() OVER (same_id ORDER BY added_at DESC, row_id DESC) = 1"""
