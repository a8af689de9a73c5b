"""Validation jobs for stored feeds. Each line is parsed once for both output and quarantine."""

from pyspark.sql import DataFrame

from moodline.sources.records import parse_messages, filter_invalid_lines
from moodline.sources.statuses import filter_malformed_lines, parse_statuses
from moodline.storage.scratch import materialize
from moodline.storage.versions import publish_table


def validate_statuses(statuses_df: DataFrame, quarantine: str) -> DataFrame:
    """Return `outcome` and `lang` per `line_id`, and publish malformed lines to `quarantine`."""
    parsed_df = materialize(parse_statuses(statuses_df).drop("message"))
    publish_table(filter_malformed_lines(parsed_df), quarantine)
    return parsed_df.select("line_id", "outcome", "lang")


def validate_messages(records_df: DataFrame, quarantine: str) -> DataFrame:
    """Return all parsed message lines, and also publish the invalid ones to `quarantine`."""
    parsed_df = materialize(parse_messages(records_df))
    publish_table(filter_invalid_lines(parsed_df), quarantine)
    return parsed_df.drop("raw_line")
