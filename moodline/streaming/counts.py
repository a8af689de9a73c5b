"""Sliding-window sentiment counts by arrival time, posting time or processing time.

Scoring aggregates over a message's terms, and a streaming query cannot chain a second aggregation
that emits open windows. One query therefore classifies each micro-batch into a table, and a second
reads that table as a stream and runs the stateful window aggregation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import sums
from moodline.functions.clock import MICROS_PER_SECOND, micros_between
from moodline.functions.labels import LABEL_COUNTS, LABELS, has_sentiment, label_counts
from moodline.models.naive_bayes import DEFAULT_CONFIG, ModelConfig
from moodline.operators.windows import (
    WINDOW_COUNT_SCHEMA,
    LAST_MINUTE,
    SLIDE_COUNT_SCHEMA,
    SlidingWindows,
)
from moodline.sources.snapshots import format_snapshot, write_snapshots
from moodline.storage.files import Location
from moodline.storage.scratch import cached
from moodline.storage.tables import AppendTable, UpsertTable, partition_by_day
from moodline.streaming.classifier import ClassifiedBatch, Classifier, store_messages
from moodline.streaming.runner import Runner, foreach_batch_writer, file_sink_writer
from moodline.streaming.windows import apply_watermark, upsert_windows

MAX_CLOCK_OFFSET_SECONDS = 120


@dataclass(frozen=True)
class SnapshotSink:
    """Writes window counts to a folder as text snapshots and calls `echo` once per window."""

    folder: str
    echo: Callable[[str], None] = print

    def publish(self, windows: DataFrame) -> None:
        """Write and echo rows with columns `window_end`, `n_positive` and `n_negative`."""
        with cached(windows):
            write_snapshots(windows, self.folder)
            formatted_df = windows.select(
                F.unix_millis("window_end").alias("millis"), format_snapshot()
            )
            for millis, text in formatted_df.orderBy("millis").toLocalIterator():
                self.echo(" ".join([f"{millis} ms:", *text.split()]))


def run_application(
    runner: Runner,
    corpus_path: str,
    records: DataFrame,
    output_path: str,
    retention: str | None = None,
    echo: Callable[[str], None] = print,
    recipe: ModelConfig = DEFAULT_CONFIG,
) -> None:
    """Train, classify the stream, and snapshot one-minute windows to `output_path/sentiment`."""
    classifier = Classifier.from_corpus(
        runner, corpus_path, f"{output_path}/quarantine", recipe
    )
    count_by_arrival_time(
        classifier, records, SnapshotSink(f"{output_path}/sentiment", echo), retention
    )


def run_with_processing_time(
    runner: Runner,
    corpus_path: str,
    records: DataFrame,
    output_path: str,
    echo: Callable[[str], None] = print,
    recipe: ModelConfig = DEFAULT_CONFIG,
) -> None:
    """Like `run_application`, but window by processing time, for records with no arrival time."""
    classifier = Classifier.from_corpus(
        runner, corpus_path, f"{output_path}/quarantine", recipe
    )
    count_by_processing_time(
        classifier, records, SnapshotSink(f"{output_path}/sentiment", echo)
    )


def count_by_arrival_time(
    classifier: Classifier,
    records: DataFrame,
    sink: SnapshotSink,
    retention: str | None = None,
    windows: SlidingWindows = LAST_MINUTE,
) -> None:
    """Publish sentiment counts for each `arrived_at` window whenever they are updated."""
    runner = classifier.runner
    Location(runner.spark, sink.folder).make_folder()
    slot_counts_table = AppendTable(
        runner.spark, f"{runner.checkpoint}/tallies", SLIDE_COUNT_SCHEMA
    )

    def write_batch(batch: ClassifiedBatch) -> None:
        slot_counts_table.append(windows.tally(batch.messages, "arrived_at"), batch.id)

    classifier.start(records, write_batch)
    slot_counts_df = slot_counts_table.read_stream(runner.window_session)
    window_counts_df = windows.count(apply_watermark(slot_counts_df, "slot", retention))
    runner.start_windowed(
        foreach_batch_writer(
            window_counts_df, lambda updates_df, _: sink.publish(updates_df)
        )
    )


def count_by_posting_time(
    classifier: Classifier,
    records: DataFrame,
    output_path: str,
    retention: str | None = None,
    windows: SlidingWindows = LAST_MINUTE,
) -> None:
    """Maintain sentiment counts for each `posted_at` window in `output_path/counts`.

    Deduplicated messages are stored in `output_path/messages`. Each posting time is checked only
    against that message's arrival time, so a message dated far in the future cannot advance the
    watermark past the others. Late, early and undated messages go to `output_path/off_time`, with
    the reason.
    """
    runner = classifier.runner
    messages_table = store_messages(classifier, records, f"{output_path}/messages")
    delay_micros = micros_between("posted_at", "arrived_at")
    max_offset_micros = MAX_CLOCK_OFFSET_SECONDS * MICROS_PER_SECOND
    reason = (
        F.when(delay_micros.isNull(), "undated")
        .when(delay_micros > max_offset_micros, "late")
        .when(delay_micros < -max_offset_micros, "early")
    )
    flagged_df = messages_table.read_stream(runner.window_session).withColumn(
        "reason", reason
    )
    slot_counts_df = flagged_df.filter(
        "reason IS NULL AND sentiment IS NOT NULL"
    ).select(
        F.col("posted_at").alias("slot"),
        *(has_sentiment(label).cast("bigint").alias(f"n_{label}") for label in LABELS),
    )
    counts_table = UpsertTable(
        runner.spark,
        f"{output_path}/counts",
        WINDOW_COUNT_SCHEMA,
        partition_by_day("window_end"),
    )
    runner.start_windowed(
        upsert_windows(
            windows.count(apply_watermark(slot_counts_df, "slot", retention)),
            counts_table,
        ),
        off_time=file_sink_writer(
            flagged_df.filter("reason IS NOT NULL"), f"{output_path}/off_time"
        ),
    )


def count_by_processing_time(
    classifier: Classifier, records: DataFrame, sink: SnapshotSink, length: int = 60
) -> None:
    """After each batch, publish the counts for the last `length` seconds of processing time.

    Records do not need a timestamp. Snapshots are named after the checkpointed batch timestamp, so
    a replayed batch writes to the same folder. A heartbeat stream keeps triggering batches, so
    messages expire from the window even while the source is idle.
    """
    runner = classifier.runner
    Location(runner.spark, sink.folder).make_folder()
    recent_counts_table = UpsertTable(
        runner.spark, f"{runner.checkpoint}/recent", SLIDE_COUNT_SCHEMA
    )

    def write_batch(batch: ClassifiedBatch) -> None:
        timestamp_row = batch.records.select(
            F.unix_micros("arrived_at").alias("micros")
        ).first()
        if timestamp_row is None:
            return
        batch_time = F.timestamp_micros(F.lit(timestamp_row["micros"]))
        is_in_window = micros_between("slot", batch_time) < length * MICROS_PER_SECOND
        batch_counts_df = batch.messages.groupBy(batch_time.alias("slot")).agg(
            *label_counts(weight="n_copies")
        )
        recent_counts_table.merge(
            batch_counts_df, lambda df: df.filter(is_in_window), batch.id
        )
        sink.publish(
            recent_counts_table.read()
            .groupBy(batch_time.alias("window_end"))
            .agg(*sums(*LABEL_COUNTS))
        )

    heartbeat_df = runner.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    combined_df = records.unionByName(
        heartbeat_df.drop(*heartbeat_df.columns), allowMissingColumns=True
    )
    classifier.start(
        combined_df.withColumn("arrived_at", F.current_timestamp()), write_batch
    )
