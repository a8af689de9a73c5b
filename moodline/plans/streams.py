"""Queries that replay a stored table through a streaming job and return the job's output."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.labels import label_counts
from moodline.functions.text import Analyzer
from moodline.jobs.corpus import convert_lines
from moodline.models.naive_bayes import ModelConfig
from moodline.operators.windows import unpivot_sentiment_counts
from moodline.plans import inputs
from moodline.session import run_concurrently
from moodline.sources.datasets import (
    load,
    load_stream,
    read_input,
    replay_in_batches,
    stream_input,
)
from moodline.sources.records import MESSAGE_FIELDS, stream_text_records, union_sources
from moodline.sources.snapshots import read_snapshots
from moodline.storage.scratch import materialize, create_scratch_folder
from moodline.storage.versions import read_table
from moodline.streaming import counts, deletions, learning, producer, summaries
from moodline.streaming.classifier import (
    Classifier,
    apply_start_position,
    store_messages,
    track_shard_progress,
)
from moodline.streaming.runner import Runner

_log = logging.getLogger(__name__)


def _create_job(spark: SparkSession) -> tuple[Runner, str]:
    """Create a runner with a fresh checkpoint and a folder for the job's outputs."""
    work_dir = create_scratch_folder(spark)
    return Runner(spark, f"{work_dir}/checkpoint"), work_dir


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    return inputs.save_scratch_model(inputs.train_delivered_model(spark, data_dir))


def _create_classifier(spark: SparkSession, data_dir: str) -> tuple[Classifier, str]:
    runner, work_dir = _create_job(spark)
    return (
        Classifier(
            runner, _train_and_save_model(spark, data_dir), f"{work_dir}/quarantine"
        ),
        work_dir,
    )


def _get_arrival_midpoint(spark: SparkSession, data_dir: str) -> datetime:
    """Return the midpoint of the records' arrival time range, rounded up to a whole microsecond."""
    arrival_micros = F.unix_micros("arrived_at")
    records = load(spark, data_dir, "stream_records", spread=False)
    (min_max_sum,) = records.select(
        F.min(arrival_micros) + F.max(arrival_micros)
    ).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(
        microseconds=((min_max_sum or 0) + 1) // 2
    )


def produce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw status feed to a stream of English JSON messages and read them back."""
    runner, work_dir = _create_job(spark)
    statuses = load_stream(spark, data_dir, "raw_statuses")
    producer.produce(runner, statuses, f"{work_dir}/records", f"{work_dir}/quarantine")
    fields = F.json_tuple(F.col("payload").cast("string"), *MESSAGE_FIELDS)
    return read_input(
        spark, "stream_records", f"{work_dir}/records", spread=False
    ).select(
        F.col("sequence_no").alias("line_id"),
        fields.alias("content", "msg_year", "msg_month", "msg_date", "msg_time"),
    )


def run_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main application: train, classify the stream, and save one-minute sliding counts."""
    runner, work_dir = _create_job(spark)
    corpus_dir = inputs.unpack_corpus_to_scratch(spark, data_dir)
    records = load_stream(spark, data_dir, "stream_records")
    counts.run_application(runner, corpus_dir, records, work_dir, echo=_log.info)
    return read_snapshots(spark, f"{work_dir}/sentiment").withColumnRenamed(
        "saved_at", "window_end"
    )


def resume_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the main application at the arrival time midpoint and restart it from its checkpoint."""
    work_dir = create_scratch_folder(spark)
    corpus_dir = inputs.unpack_corpus_to_scratch(spark, data_dir)
    records = load(spark, data_dir, "stream_records")
    is_before_midpoint = F.col("arrived_at") < _get_arrival_midpoint(spark, data_dir)

    def append_and_run(new_records: DataFrame) -> DataFrame:
        new_records.write.mode("append").parquet(f"{work_dir}/records")
        stream = stream_input(spark, "stream_records", f"{work_dir}/records")
        runner = Runner(spark, f"{work_dir}/checkpoint")
        counts.run_application(runner, corpus_dir, stream, work_dir, echo=_log.info)
        snapshots = read_snapshots(spark, f"{work_dir}/sentiment")
        return snapshots.select(
            F.col("saved_at").alias("window_end"), "sentiment", "n_messages"
        )

    counts_at_stop = materialize(append_and_run(records.filter(is_before_midpoint)))
    final_counts = append_and_run(records.filter(~is_before_midpoint))
    previous_counts = counts_at_stop.withColumnRenamed("n_messages", "n_before_stop")
    return final_counts.join(
        previous_counts, ["window_end", "sentiment"], "left"
    ).fillna(0, "n_before_stop")


def statuses_to_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the converter, producer, trainer and classifier end to end, from raw inputs to counts."""
    runner, work_dir = _create_job(spark)
    corpus_dir, sink_dir, quarantine_dir = (
        f"{work_dir}/{name}" for name in ("xml", "records", "quarantine")
    )
    lines = load(spark, data_dir, "corpus_lines")
    statuses = load_stream(spark, data_dir, "raw_statuses")
    run_concurrently(
        spark,
        lambda: convert_lines(lines, corpus_dir, f"{quarantine_dir}/lines"),
        lambda: producer.produce(
            runner, statuses, sink_dir, f"{quarantine_dir}/statuses"
        ),
    )
    records = stream_input(spark, "stream_records", sink_dir)
    counts.run_application(runner, corpus_dir, records, work_dir, echo=_log.info)
    return (
        read_snapshots(spark, f"{work_dir}/sentiment")
        .groupBy(F.col("saved_at").alias("window_end"))
        .agg(*label_counts(weight="n_messages"))
    )


def stream_wall_clock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiments in one-minute processing-time windows, for records with no arrival time."""
    runner, work_dir = _create_job(spark)
    corpus_dir = inputs.unpack_corpus_to_scratch(spark, data_dir)
    records = load_stream(spark, data_dir, "stream_records").drop("arrived_at")
    counts.run_with_processing_time(
        runner, corpus_dir, records, work_dir, echo=_log.info
    )
    return read_snapshots(spark, f"{work_dir}/sentiment")


def stream_classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the stream and store each message in a table exactly once."""
    classifier, work_dir = _create_classifier(spark, data_dir)
    records = load_stream(spark, data_dir, "stream_records")
    return (
        store_messages(classifier, records, f"{work_dir}/messages")
        .read()
        .drop("posted_at")
    )


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiments in sliding event-time windows, quarantining messages with bad timestamps."""
    classifier, work_dir = _create_classifier(spark, data_dir)
    records = load_stream(spark, data_dir, "stream_records")
    counts.count_by_posting_time(classifier, records, work_dir)
    return unpivot_sentiment_counts(
        read_table(spark, f"{work_dir}/counts"), "window_end"
    )


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start classifying at the arrival time midpoint, skip the backlog, and aggregate by shard."""
    classifier, work_dir = _create_classifier(spark, data_dir)
    records = load_stream(spark, data_dir, "stream_records")
    new_records = apply_start_position(
        classifier.runner, records, "latest", now=_get_arrival_midpoint(spark, data_dir)
    )
    track_shard_progress(classifier, new_records, f"{work_dir}/shards")
    return read_table(spark, f"{work_dir}/shards")


def stream_combined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the union of the producer's output and the other shards, and aggregate by shard."""
    classifier, work_dir = _create_classifier(spark, data_dir)
    statuses = load_stream(spark, data_dir, "raw_statuses")
    producer.produce(
        classifier.runner,
        statuses,
        f"{work_dir}/records",
        f"{work_dir}/broken_statuses",
    )
    producer_records = stream_input(spark, "stream_records", f"{work_dir}/records")
    records = union_sources(
        producer_records, load_stream(spark, data_dir, "stream_records")
    )
    track_shard_progress(classifier, records, f"{work_dir}/shards")
    return read_table(spark, f"{work_dir}/shards")


def stream_upsert_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly totals per feed, updating past hours as late messages arrive."""
    runner, work_dir = _create_job(spark)
    messages, model_path = run_concurrently(
        spark,
        lambda: replay_in_batches(spark, data_dir, "messages", n_batches=3),
        lambda: _train_and_save_model(spark, data_dir),
    )
    summaries.keep_hourly_totals(runner, messages, model_path, f"{work_dir}/totals")
    return read_table(spark, f"{work_dir}/totals")


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten terms per sentiment for each ten-minute window of the stream."""
    classifier, work_dir = _create_classifier(spark, data_dir)
    records = load_stream(spark, data_dir, "stream_records")
    summaries.maintain_top_terms(classifier, records, f"{work_dir}/top_terms")
    return read_table(spark, f"{work_dir}/top_terms")


def stream_negative_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's negative messages into bursts as the stream runs."""
    runner, work_dir = _create_job(spark)
    messages = load_stream(spark, data_dir, "messages")
    model_path = _train_and_save_model(spark, data_dir)
    summaries.keep_negative_bursts(runner, messages, model_path, f"{work_dir}/bursts")
    return summaries.read_bursts(spark, f"{work_dir}/bursts")


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a stream with a model that is retrained daily at midnight."""
    runner, work_dir = _create_job(spark)
    models = learning.DailyModels(
        spark, f"{work_dir}/models", lambda: load(spark, data_dir, "corpus_docs")
    )
    messages = load_stream(spark, data_dir, "messages")
    return learning.classify_with_daily_models(
        runner, messages, models, f"{work_dir}/labels"
    ).read()


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain document frequencies as labelled documents stream in."""
    runner, work_dir = _create_job(spark)
    documents = load_stream(spark, data_dir, "corpus_docs")
    learning.maintain_document_frequencies(runner, documents, f"{work_dir}/frequencies")
    return learning.read_document_frequencies(spark, f"{work_dir}/frequencies")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the producer's forwarded, filtered and malformed input lines per minute."""
    runner, work_dir = _create_job(spark)
    producer.monitor_feed(
        runner, load_stream(spark, data_dir, "raw_statuses"), f"{work_dir}/health"
    )
    return read_table(spark, f"{work_dir}/health")


def classify_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the payloads from a folder of plain text files, with Unicode word boundaries."""
    runner, work_dir = _create_job(spark)
    payloads = (
        load(spark, data_dir, "stream_records").selectExpr("string(payload)").dropna()
    )
    payloads.write.text(f"{work_dir}/text")
    config = ModelConfig(analyzer=Analyzer(unicode_boundaries=True))
    corpus_dir = inputs.unpack_corpus_to_scratch(spark, data_dir)
    classifier = Classifier.from_corpus(
        runner, corpus_dir, f"{work_dir}/quarantine", config
    )
    records = stream_text_records(spark, f"{work_dir}/text")
    message_table = store_messages(
        classifier, records, f"{work_dir}/messages", with_content=True
    )
    return message_table.read().selectExpr(
        "content AS body", "posted_at", "n_known", "sentiment"
    )


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of classified statuses, removing those that match the feed's delete notices."""
    runner, work_dir = _create_job(spark)
    lines = load_stream(spark, data_dir, "raw_statuses")
    model_path = _train_and_save_model(spark, data_dir)
    deletions.store_statuses(runner, lines, model_path, f"{work_dir}/statuses")
    return read_table(spark, f"{work_dir}/statuses").drop("received_at")
