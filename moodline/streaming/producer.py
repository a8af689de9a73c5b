"""Streaming jobs that convert the raw status feed to messages and monitor feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.sources.records import to_kafka
from moodline.sources.statuses import (
    MALFORMED_OUTCOMES,
    filter_malformed_lines,
    to_stream_records,
    parse_statuses,
)
from moodline.storage.tables import UpsertTable, partition_by_day
from moodline.streaming.runner import Runner, file_sink_writer
from moodline.streaming.windows import apply_watermark, upsert_windows

SINK_FORMATS = ("records", "keyed", "text")

HEALTH_COUNTS = {
    "n_forwarded": ("forwarded",),
    "n_other_language": ("other_language",),
    "n_without_text": ("blank", "no_text"),
    "n_broken": MALFORMED_OUTCOMES,
}


def produce(
    runner: Runner,
    statuses: DataFrame,
    sink_path: str,
    quarantine_path: str,
    sink_format: str = "records",
) -> None:
    """Write English statuses to a Spark file sink and quarantine malformed lines in another.

    `sink_format` selects the output: `records` (stream records as Parquet), `keyed` (key-value
    pairs as Parquet) or `text` (one message per line).
    """
    if sink_format not in SINK_FORMATS:
        raise ValueError(f"sink_format must be one of {', '.join(SINK_FORMATS)}")
    parsed = parse_statuses(statuses)
    records = to_stream_records(parsed)
    if sink_format == "text":
        message_writer = file_sink_writer(
            to_kafka(records).select("value"), sink_path, "text"
        )
    else:
        message_writer = file_sink_writer(
            to_kafka(records) if sink_format == "keyed" else records, sink_path
        )
    runner.start(
        messages=message_writer,
        broken_lines=file_sink_writer(filter_malformed_lines(parsed), quarantine_path),
    )


def monitor_feed(
    runner: Runner, statuses: DataFrame, location: str, retention: str | None = None
) -> None:
    """Maintain a table of per-minute line counts, broken down by parse outcome."""
    count_cols = ["n_lines", *HEALTH_COUNTS]
    schema = ", ".join(
        ["minute_start timestamp", *(f"{name} bigint" for name in count_cols)]
    )
    table = UpsertTable(
        runner.spark, location, schema, partition_by_day("minute_start")
    )
    outcome_counts = (
        F.count_if(F.col("outcome").isin(*outcomes)).alias(name)
        for name, outcomes in HEALTH_COUNTS.items()
    )
    minute_counts = (
        apply_watermark(parse_statuses(statuses), "received_at", retention)
        .groupBy(F.window("received_at", "1 minute"))
        .agg(F.count("*").alias("n_lines"), *outcome_counts)
        .select(F.col("window.start").alias("minute_start"), *count_cols)
    )
    runner.start_windowed(upsert_windows(minute_counts, table))
