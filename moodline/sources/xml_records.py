"""Parse and serialize XML corpus records: TWEET elements with an ID, topics and a body."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.labels import LABELS, filter_allowed_topics
from moodline.functions.parsing import ASCII_WHITE_SPACE, evaluate_once

RECORD_START = "<TWEET"
RECORD_END = "</TWEET>"

# Characters forbidden in XML 1.0, and the entities used to escape markup characters.
FORBIDDEN_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

_SCHEMA = """
    TWEET struct<
        `@NEWID`: string,
        TOPICS: array<struct<D: array<string>>>,
        TEXT: array<struct<BODY: array<string>>>
    >,
    `#corrupt` string
"""
_OPTIONS = {
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "#corrupt",
}

# `from_xml` ignores case and namespace prefixes in names, and skips or copies elements that are not
# in the schema. The few records this could affect are reparsed with exact XPath expressions.
_ELEMENT_NAME_PATTERN = r"(?:TWEET|TOPICS|D|TEXT|BODY)[\s/>]"
_IRREGULAR_XML_PATTERN = (
    r"<(?:BODY[^>]*+>[^<]*+<(?!/)"
    r"|TOPICS[^>]*+>(?:[^<]++|<D>[^<]*+</D>)*+<(?!/)"
    rf"|[\w.-]++:|(?!{_ELEMENT_NAME_PATTERN})(?i:{_ELEMENT_NAME_PATTERN}))"
    r"|:(?i:NEWID)|\s(?!NEWID)(?i:NEWID)"
)
_SPECIAL_SECTION_PATTERN = r"(?s)<!--.*?-->|<\?.*?\?>|(<!\[CDATA\[.*?]]>)"
_TWEET_XPATH = "/record/TWEET[last()]"


def parse_records(raw_df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Parse `raw_record` and add `doc_id`, `kept_topics`, `label`, `body` and `reason` columns.

    `reason` is null for valid records, otherwise `cut_off`, `malformed` or `no_id`. `raw_record`
    is retained only for invalid records, so they can be quarantined.
    """
    text = F.col("raw_record")
    parsed = F.col("parsed")
    tweet = F.col("tweet")
    # Wrap in a root element so the parser also checks any content after the record's closing tag.
    wrapped_xml = F.concat(F.lit("<record>"), text, F.lit("</record>"))
    is_well_formed = parsed["#corrupt"].isNull()
    xpath_fallback = F.when(
        is_well_formed & text.rlike(_IRREGULAR_XML_PATTERN),
        _extract_by_xpath(wrapped_xml, labels),
    )
    fields = {
        "doc_id": tweet["id"],
        "kept_topics": filter_allowed_topics(tweet["topics"], labels),
        "body": F.btrim(F.concat_ws("", tweet["texts"]), F.lit(ASCII_WHITE_SPACE)),
        "reason": F.when(~text.endswith(RECORD_END), "cut_off")
        .when(~is_well_formed, "malformed")
        .when(tweet["id"].isNull(), "no_id"),
    }
    return (
        raw_df.withColumn(
            "parsed", evaluate_once(F.from_xml(wrapped_xml, _SCHEMA, _OPTIONS))
        )
        .withColumn(
            "tweet",
            evaluate_once(
                xpath_fallback.otherwise(_extract_by_schema(parsed["TWEET"]))
            ),
        )
        .withColumns(fields)
        .withColumn("label", F.get("kept_topics", 0))
        .withColumn("raw_record", F.when(F.col("reason").isNotNull(), text))
        .drop("parsed", "tweet")
    )


def _extract_by_schema(tweet: Column) -> Column:
    return build_struct(
        id=tweet["@NEWID"],
        topics=F.flatten(F.array_compact(tweet["TOPICS"]["D"])),
        texts=F.flatten(F.array_compact(tweet["TEXT"]["BODY"])),
    )


def _extract_by_xpath(wrapped_xml: Column, labels: Sequence[str]) -> Column:
    # `xpath` drops CDATA sections adjacent to other text, so separate them with empty comments.
    xml = F.regexp_replace(wrapped_xml, _SPECIAL_SECTION_PATTERN, "<!---->$1<!---->")

    def locate_label(label: str) -> Column:
        first_match = f"({_TWEET_XPATH}/TOPICS//D[. = '{label}'])[1]"
        position = F.xpath_int(
            xml, F.lit(f"count({first_match} | {first_match}/preceding::D)")
        )
        return build_struct(place=position, label=label)

    matched_topics = F.filter(
        F.array(*map(locate_label, labels)), lambda topic: topic["place"] > 0
    )
    return build_struct(
        id=F.get(F.xpath(xml, F.lit(f"{_TWEET_XPATH}/@*[name() = 'NEWID']")), 0),
        topics=F.sort_array(matched_topics)["label"],
        texts=F.xpath(xml, F.lit(f"{_TWEET_XPATH}/TEXT/BODY//text()")),
    )


def filter_labelled_records(records_df: DataFrame) -> DataFrame:
    """Return valid records that have a label."""
    return records_df.filter("reason IS NULL AND label IS NOT NULL").drop(
        "reason", "raw_record"
    )


def filter_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return invalid records with their source location and rejection reason."""
    invalid_df = records_df.filter("reason IS NOT NULL")
    return invalid_df.select("file_path", "record_no", "reason", "raw_record")


def format_record(doc_id: Column, label: Column, body: Column) -> Column:
    """Serialize a record as XML, omitting the TOPICS element if the label is null."""
    escaped_id = _escape(doc_id)
    fragments = (
        '<TWEET TOPICS="YES" OLDID="',
        escaped_id,
        '" NEWID="',
        escaped_id,
        '">\n',
        F.concat(F.lit("<TOPICS><D>"), label, F.lit("</D></TOPICS>\n")),
        "<TEXT>\n<BODY>",
        _escape(body),
        "</BODY>\n</TEXT>\n</TWEET>\n",
    )
    return F.concat_ws("", *map(F.lit, fragments))


def _escape(text: Column) -> Column:
    """Escape text to printable ASCII that round-trips as XML content or an attribute value."""
    is_plain = text.rlike(rf"\A[ -~&&[^{''.join(ENTITIES)}]]*+\z")
    escaped = text
    for character, entity in ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))

    def escape_token(token: Column) -> Column:
        code = F.ascii(token)
        return F.when(code.between(32, 126), token).otherwise(
            F.format_string("&#%d;", code)
        )

    tokens = F.regexp_extract_all(escaped, F.lit("(?s)[ -~]++|."), 0)
    return F.when(is_plain, text).otherwise(
        F.array_join(F.transform(tokens, escape_token), "")
    )
