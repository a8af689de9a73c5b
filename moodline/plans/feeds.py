"""Batch queries that inspect the raw status feed and the sharded message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.jobs.feeds import validate_messages, validate_statuses
from moodline.jobs.replay import replay_archive
from moodline.reports.shards import summarize_shard_load
from moodline.sources.datasets import load
from moodline.sources.records import MESSAGE_FIELDS, split_payload_lines
from moodline.storage.scratch import create_scratch_folder
from moodline.storage.versions import read_table


def triage_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the producer forwards or drops each status line, and quarantine malformed ones."""
    statuses = load(spark, data_dir, "raw_statuses")
    return validate_statuses(statuses, f"{create_scratch_folder(spark)}/quarantine")


def frame_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the payloads from all shards into individual message lines."""
    return split_payload_lines(load(spark, data_dir, "stream_records", spread=False))


def parse_stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the content and posting time of each message line, and quarantine invalid lines."""
    records = load(spark, data_dir, "stream_records")
    return validate_messages(records, f"{create_scratch_folder(spark)}/quarantine")


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's record, byte and redelivery counts, and its hottest partition key."""
    return summarize_shard_load(load(spark, data_dir, "stream_records", spread=False))


def replay_archive_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message archive as keyed JSON in the stream's wire format, and read it back."""
    scratch_dir = create_scratch_folder(spark)
    replay_archive(
        load(spark, data_dir, "messages"), scratch_dir, f"{scratch_dir}/quarantine"
    )
    fields = F.json_tuple("value", *MESSAGE_FIELDS)
    return read_table(spark, f"{scratch_dir}/keyed").select(
        F.col("key").alias("message_key"),
        fields.alias("content", "msg_year", "msg_month", "msg_date", "msg_time"),
    )
