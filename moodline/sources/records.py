"""Read and parse sharded stream records with newline-delimited JSON payloads."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import parse_calendar_time
from moodline.functions.parsing import (
    decode,
    is_blank,
    parse_json_strings,
    evaluate_once,
)
from moodline.sources.text_files import stream_lines

MESSAGE_FIELDS = ("content", "year", "month", "date", "time")
MESSAGE_KEY = ("shard_id", "sequence_no", "line_no")
QUARANTINE_SCHEMA = (
    "shard_id string, sequence_no bigint, line_no int, arrived_at timestamp, reason string, "
    "raw_line string"
)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to stream records, mapping each topic partition to a shard."""
    return kafka_df.select(
        F.col("offset").alias("sequence_no"),
        F.concat_ws("-", "topic", "partition").alias("shard_id"),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("partition_key"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert stream records to the `key` and `value` columns expected by the Kafka sink."""
    return records_df.selectExpr("partition_key AS key", "string(payload) AS value")


def stream_text_records(spark: SparkSession, directory: str) -> DataFrame:
    """Stream JSON Lines files from a directory, producing one record per line."""
    return stream_lines(spark, directory).selectExpr(
        "line_id AS sequence_no",
        "'text' AS shard_id",
        "hex(line_id) AS partition_key",
        "written_at AS arrived_at",
        "value AS payload",
    )


def union_sources(*source_dfs: DataFrame) -> DataFrame:
    """Union record sources without deduplicating. Shard IDs should not overlap between sources."""
    return reduce(DataFrame.unionByName, source_dfs)


def split_payload_lines(records_df: DataFrame) -> DataFrame:
    """Explode payloads into lines. Blank lines are dropped but still count towards `line_no`."""
    lines = F.split(decode(F.col("payload")), "\n")
    return (
        records_df.select("*", F.posexplode(lines).alias("index", "raw_line"))
        .filter(~is_blank("raw_line"))
        .selectExpr(
            "shard_id", "sequence_no", "index + 1 AS line_no", "arrived_at", "raw_line"
        )
    )


def parse_messages(records_df: DataFrame) -> DataFrame:
    """Parse the lines from `split_payload_lines`, adding `outcome`, `body` and `posted_at`.

    The outcome is `bad_json`, `no_content` or `ok`. A message with an invalid timestamp is still
    `ok`. `raw_line` is set to null for `ok` rows.
    """
    message = F.col("message")
    content, *time_fields = (message[name] for name in MESSAGE_FIELDS)
    outcome = F.when(message.isNull(), "bad_json").when(content.isNull(), "no_content")
    columns = {
        "outcome": outcome.otherwise("ok"),
        "raw_line": F.when(content.isNull(), F.col("raw_line")),
        "body": content,
        "posted_at": F.when(content.isNotNull(), parse_calendar_time(*time_fields)),
    }
    parsed = evaluate_once(parse_json_strings("raw_line", MESSAGE_FIELDS))
    return (
        split_payload_lines(records_df)
        .withColumn("message", parsed)
        .withColumns(columns)
        .drop("message")
    )


def filter_valid_messages(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `ok` rows with their message key, `arrived_at`, `body` and any extra columns."""
    return parsed_df.filter("outcome = 'ok'").select(
        *MESSAGE_KEY, "arrived_at", "body", *extra_cols
    )


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rows that are not `ok`, projected to `QUARANTINE_SCHEMA`."""
    return parsed_df.filter("outcome != 'ok'").selectExpr(
        *MESSAGE_KEY, "arrived_at", "outcome AS reason", "raw_line"
    )
