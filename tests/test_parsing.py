"""Tests for parsing JSON lines, posting times and payloads. The malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, parse_calendar_time, period_start, utc_day
from moodline.functions.parsing import parse_json_strings
from moodline.sources.records import (
    split_payload_lines,
    from_kafka,
    parse_messages,
    union_sources,
)
from moodline.sources.statuses import to_stream_records, parse_statuses
from tests import samples
from tests.compare import evaluate_column_function, create_input_df, rows
from tests.samples import START


def parse_with_python(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    return {
        name: value[name] if isinstance(value.get(name), str) else None for name in "ab"
    }


def test_json_parsing_matches_standard_library_strictness(spark):
    valid_lines = [
        r'{"a": "x\"y\\", "b": "\n"}',
        '{"a":"first","b":"","a":"last"}',
        '{"a": 5, "c": {"a": "inner", "b": [1, "2"]}, "b": "outer"}',
        ' {"b": {"x": 1, "x": 2}, "a": null}\r',
    ]
    lines = [
        *valid_lines,
        "null",
        "[]",
        '"a"',
        '{"a": NaN}',
        "{'a': 'x'}",
        '{},{"end":true}]}',
        "{}{}",
    ]
    rng = random.Random(2)
    for line in rng.choices(valid_lines, k=3000):
        position = rng.randrange(len(line) + 1)
        replacement = rng.choice(["", *'{}[]",:\\ \t1e'])
        lines.append(
            line[:position] + replacement + line[position + rng.randint(0, 2) :]
        )
    actual = evaluate_column_function(
        spark, lambda line: parse_json_strings(line, ["a", "b"]), lines
    )
    assert dict(zip(lines, actual)) == {line: parse_with_python(line) for line in lines}


def test_accepts_only_valid_calendar_times(spark):
    expected = {
        "2024 Feb 29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "2023 Jan 1 00:00:00": datetime(2023, 1, 1, tzinfo=UTC),
        "2023 Feb 29 00:00:00": None,
        "2023 jan 1 00:00:00": None,
        "23 Jan 1 00:00:00": None,
        "2023 Jan 1 24:00:00": None,
    }

    def parse(text):
        return parse_calendar_time(*(F.split(text, " ")[index] for index in range(4)))

    assert evaluate_column_function(spark, parse, expected) == [*expected.values()]


def test_truncates_pre_epoch_timestamps_in_utc(spark):
    timestamp = F.timestamp_micros(F.lit(-1))
    expected_hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    actual_df = spark.range(1).select(period_start(timestamp, HOUR), utc_day(timestamp))
    assert rows(actual_df) == [(expected_hour, expected_hour.date())]


def test_union_keeps_duplicates_and_line_numbers_count_blank_lines(spark):
    shard_df = create_input_df(
        spark, "stream_records", [(1, "a", "key", START, b"\none\r\n \ncaf\xe9\n\n")]
    )
    lines_df = split_payload_lines(union_sources(shard_df, shard_df)).select(
        "line_no", "raw_line"
    )
    assert rows(lines_df) == 2 * [(2, "one\r")] + 2 * [
        (4, "caf\N{REPLACEMENT CHARACTER}")
    ]


def test_classifier_parses_producer_output(spark):
    statuses_df = create_input_df(
        spark, "raw_statuses", [(7, START, samples.status_json('go\nod "é"'))]
    )
    parsed_df = parse_messages(to_stream_records(parse_statuses(statuses_df)))
    assert rows(parsed_df.select("sequence_no", "body", "posted_at")) == [
        (7, 'good "é"', START)
    ]


def test_duplicate_texts_are_distributed_evenly_across_shards(spark):
    duplicates = [
        (line_id, START, samples.status_json("same")) for line_id in range(2000)
    ]
    records_df = to_stream_records(
        parse_statuses(create_input_df(spark, "raw_statuses", duplicates)), n_shards=4
    )
    shard_counts = [count for _, count in rows(records_df.groupBy("shard_id").count())]
    assert len(shard_counts) == 4 and min(shard_counts) > 400


def test_kafka_partitions_map_to_shards(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame([(None, b"{}", "posts", 3, 17, START)], schema)
    assert rows(from_kafka(kafka_df)) == [(17, "posts-3", "", START, b"{}")]
