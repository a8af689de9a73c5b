"""CLI commands for streaming jobs. Each job resumes from its checkpoint on restart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodline.functions.text import Analyzer
from moodline.models.naive_bayes import ModelConfig
from moodline.sources.datasets import read_input, stream_input
from moodline.sources.records import stream_text_records, union_sources
from moodline.sources.statuses import stream_status_files
from moodline.streaming import (
    classifier,
    counts,
    deletions,
    learning,
    producer,
    summaries,
)
from moodline.streaming.classifier import Classifier
from moodline.streaming.runner import Runner


def _read_statuses(runner: Runner, input_dir: str, status_format: str) -> DataFrame:
    if status_format == "text":
        return stream_status_files(runner.spark, input_dir)
    return stream_input(runner.spark, "raw_statuses", input_dir)


def _read_records(
    runner: Runner, input_dirs: Sequence[str], start: str, stream_format: str
) -> DataFrame:
    if stream_format == "text":
        shard_dfs = (stream_text_records(runner.spark, path) for path in input_dirs)
    else:
        shard_dfs = (
            stream_input(runner.spark, "stream_records", path) for path in input_dirs
        )
    return classifier.apply_start_position(runner, union_sources(*shard_dfs), start)


def _read_messages(runner: Runner, input_dir: str) -> DataFrame:
    return stream_input(runner.spark, "messages", input_dir)


def produce(
    runner: Runner,
    statuses: str,
    output: str,
    quarantine: str,
    status_format: str = "text",
    output_format: str = "records",
) -> None:
    """Convert the raw status feed into a stream of English messages."""
    statuses_df = _read_statuses(runner, statuses, status_format)
    producer.produce(runner, statuses_df, output, quarantine, output_format)


def monitor_feed(
    runner: Runner,
    statuses: str,
    output: str,
    status_format: str = "text",
    retention: str | None = None,
) -> None:
    """Count the producer's forwarded, filtered and malformed input lines per minute."""
    producer.monitor_feed(
        runner, _read_statuses(runner, statuses, status_format), output, retention
    )


def run(
    runner: Runner,
    corpus: str,
    stream: Sequence[str],
    output: str,
    start: str = "earliest",
    stream_format: str = "records",
    words: str = "simple",
    clock: str = "arrival",
    retention: str | None = None,
) -> None:
    """Train a model, classify the stream, and show and save the last minute's counts."""
    records_df = _read_records(runner, stream, start, stream_format)
    config = ModelConfig(analyzer=Analyzer(unicode_boundaries=words == "unicode"))
    if clock == "arrival":
        counts.run_application(
            runner, corpus, records_df, output, retention, recipe=config
        )
    else:
        counts.run_with_processing_time(
            runner, corpus, records_df, output, recipe=config
        )


def classify(
    runner: Runner,
    model: str,
    stream: Sequence[str],
    output: str,
    quarantine: str,
    start: str = "earliest",
    stream_format: str = "records",
    with_content: bool = False,
) -> None:
    """Classify the stream and write each message to a table exactly once."""
    records_df = _read_records(runner, stream, start, stream_format)
    classifier.store_messages(
        Classifier(runner, model, quarantine), records_df, output, with_content
    )


def count_by_posting_time(
    runner: Runner,
    model: str,
    stream: Sequence[str],
    output: str,
    quarantine: str,
    start: str = "earliest",
    stream_format: str = "records",
    retention: str | None = None,
) -> None:
    """Maintain sliding-window counts by posting time, quarantining late and misdated messages."""
    records_df = _read_records(runner, stream, start, stream_format)
    counts.count_by_posting_time(
        Classifier(runner, model, quarantine), records_df, output, retention
    )


def track_shards(
    runner: Runner,
    model: str,
    stream: Sequence[str],
    output: str,
    quarantine: str,
    start: str = "earliest",
    stream_format: str = "records",
) -> None:
    """Maintain a table of read progress and sentiment per shard."""
    records_df = _read_records(runner, stream, start, stream_format)
    classifier.track_shard_progress(
        Classifier(runner, model, quarantine), records_df, output
    )


def top_terms(
    runner: Runner,
    model: str,
    stream: Sequence[str],
    output: str,
    quarantine: str,
    start: str = "earliest",
    stream_format: str = "records",
) -> None:
    """Maintain the top terms per sentiment for each ten-minute window."""
    records_df = _read_records(runner, stream, start, stream_format)
    summaries.maintain_top_terms(
        Classifier(runner, model, quarantine), records_df, output
    )


def hourly_totals(runner: Runner, model: str, messages: str, output: str) -> None:
    """Maintain hourly totals per feed, updating past hours when late messages arrive."""
    summaries.keep_hourly_totals(
        runner, _read_messages(runner, messages), model, output
    )


def negative_bursts(runner: Runner, model: str, messages: str, output: str) -> None:
    """Group each feed's negative messages into bursts."""
    summaries.keep_negative_bursts(
        runner, _read_messages(runner, messages), model, output
    )


def classify_daily(
    runner: Runner, documents: str, model: str, messages: str, output: str
) -> None:
    """Classify messages with a model that is retrained daily at midnight."""
    spark = runner.spark
    models = learning.DailyModels(
        spark, model, lambda: read_input(spark, "corpus_docs", documents)
    )
    learning.classify_with_daily_models(
        runner, _read_messages(runner, messages), models, output
    )


def document_frequencies(runner: Runner, documents: str, output: str) -> None:
    """Update document frequencies as labelled documents arrive."""
    documents_df = stream_input(runner.spark, "corpus_docs", documents)
    learning.maintain_document_frequencies(runner, documents_df, output)


def keep_statuses(
    runner: Runner, model: str, statuses: str, output: str, status_format: str = "text"
) -> None:
    """Maintain a table of classified statuses, removing those referenced by delete notices."""
    deletions.store_statuses(
        runner, _read_statuses(runner, statuses, status_format), model, output
    )


COMMANDS = (
    produce,
    keep_statuses,
    monitor_feed,
    run,
    classify,
    count_by_posting_time,
    track_shards,
    top_terms,
    hourly_totals,
    negative_bursts,
    classify_daily,
    document_frequencies,
)
