"""Test that streaming matches batch results regardless of row order, batching, restarts and replays."""

import random
import time
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from moodline.operators.windows import unpivot_sentiment_counts
from moodline.plans import inputs, streams_sql
from moodline.plans.corpus_sql import XML_DOCUMENTS
from moodline.plans.feeds_sql import PARSED_MESSAGES, STATUS_OUTCOMES
from moodline.plans.streams import (
    classify_text_stream,
    stream_combined_sources,
    stream_wall_clock_counts,
)
from moodline.sources.datasets import load, stream_input
from moodline.sources.snapshots import read_snapshots
from moodline.storage.versions import Versions, read_table
from moodline.streaming import counts, deletions, learning, producer, summaries
from moodline.streaming.classifier import (
    Classifier,
    apply_start_position,
    store_messages,
    track_shard_progress,
)
from moodline.streaming.counts import SnapshotSink
from moodline.streaming.runner import Runner, foreach_batch_writer
from tests import by_hand, samples
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_input_df,
    get_physical_plan,
    rows,
    run_sql,
)
from tests.samples import timestamp_at, message_json


class StreamingJobHarness:
    """Manage a streaming job's directories, supply its input and simulate failures."""

    def __init__(self, spark, folder: Path, model: str):
        self.spark = spark
        self.folder = folder
        self.model = model
        self.output = f"{folder}/output"
        self.quarantine = f"{folder}/quarantine"

    def deliver(self, table: str, table_rows: list[tuple]) -> DataFrame:
        """Add a file to the source directory and return the source as a streaming DataFrame."""
        file_index = len([*self.folder.glob("source/*.parquet")])
        samples.write_table(self.folder / "arriving", table, table_rows)
        (self.folder / "source").mkdir(exist_ok=True)
        (self.folder / "arriving").rename(self.folder / f"source/{file_index}.parquet")
        return stream_input(
            self.spark, table, f"{self.folder}/source", files_per_batch=1
        )

    def runner(self, **options) -> Runner:
        return Runner(self.spark, f"{self.folder}/checkpoint", **options)

    def classifier(self, **options) -> Classifier:
        return Classifier(self.runner(**options), self.model, self.quarantine)

    def crash(self) -> None:
        """Delete each query's latest commit to simulate a crash between writing and committing."""
        for commits_dir in self.folder.glob("checkpoint/queries/*/commits"):
            if batch_ids := [int(commit.name) for commit in commits_dir.glob("[0-9]*")]:
                (commits_dir / str(max(batch_ids))).unlink()
                (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)

    def run_roughly(self, table: str, job: Callable[[DataFrame], object]) -> object:
        """Run a job on half the shuffled sample rows, simulate a crash, and restart on the rest."""
        shuffled_rows = samples.build_all_tables()[table]
        random.Random(11).shuffle(shuffled_rows)
        job(self.deliver(table, shuffled_rows[::2]))
        self.crash()
        return job(self.deliver(table, shuffled_rows[1::2]))


@pytest.fixture
def site(spark, tmp_path, saved_model) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path, saved_model)


def make_stream_record(sequence_no: int, second: float, *contents: str) -> tuple:
    payload = "\n".join(map(message_json, contents)).encode()
    return (sequence_no, "shard", "key", timestamp_at(second), payload)


def test_application_restores_model_and_open_windows_on_restart(spark, odd_dir, site):
    corpus_paths = iter(
        [
            inputs.unpack_corpus_to_scratch(spark, odd_dir),
            "no corpus is needed for a restart",
        ]
    )
    echoed_lines = []

    def run_job(records_df):
        corpus_path = next(corpus_paths)
        counts.run_application(
            site.runner(),
            corpus_path,
            records_df,
            site.output,
            echo=echoed_lines.append,
        )

    site.run_roughly("stream_records", run_job)
    snapshots_df = read_snapshots(spark, f"{site.output}/sentiment")
    windows_df = snapshots_df.withColumnRenamed("saved_at", "window_end")
    assert_matches_sql(windows_df, streams_sql.WINDOW_SNAPSHOTS, odd_dir)
    assert dict(line.split(" ms: ") for line in echoed_lines) == {
        part.parent.name.removeprefix("no_"): " ".join(part.read_text().split())
        for part in site.folder.glob("output/sentiment/*/part-00000")
    }


def test_producer_writes_each_line_exactly_once(spark, odd_dir, site):
    def run_job(statuses_df):
        producer.produce(site.runner(), statuses_df, site.output, site.quarantine)

    site.run_roughly("raw_statuses", run_job)
    forwarded_df = spark.read.parquet(site.output).selectExpr(
        "sequence_no", "'forwarded'"
    )
    quarantined_df = spark.read.parquet(site.quarantine).selectExpr(
        "line_id", "reason AS outcome"
    )
    outcome_filter = "outcome IN ('forwarded', 'bad_json', 'bad_time')"
    expected_sql = (
        f"SELECT line_id, outcome FROM ({STATUS_OUTCOMES}) WHERE {outcome_filter}"
    )
    assert_matches_sql(quarantined_df.union(forwarded_df), expected_sql, odd_dir)


def test_feed_health_accumulates_across_batches(spark, odd_dir, site):
    def run_job(statuses_df):
        producer.monitor_feed(site.runner(), statuses_df, site.output)

    site.run_roughly("raw_statuses", run_job)
    assert_matches_sql(read_table(spark, site.output), streams_sql.FEED_HEALTH, odd_dir)


def test_messages_and_invalid_lines_are_stored_exactly_once(spark, odd_dir, site):
    def run_job(records_df):
        return store_messages(site.classifier(), records_df, site.output)

    messages_df = site.run_roughly("stream_records", run_job).read().drop("posted_at")
    assert_matches_sql(messages_df, streams_sql.CLASSIFIED_MESSAGES, odd_dir)
    key_columns = ["shard_id", "sequence_no", "line_no"]
    invalid_lines_sql = f"SELECT DISTINCT {', '.join(key_columns)} FROM ({PARSED_MESSAGES}) WHERE outcome != 'ok'"
    assert_matches_sql(
        spark.read.parquet(site.quarantine).select(key_columns),
        invalid_lines_sql,
        odd_dir,
    )


def test_batch_is_fully_parsed_and_cached_before_messages_are_read(spark, site):
    def get_cached_fractions() -> dict[int, float]:
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            info.id(): info.numCachedPartitions() / info.numPartitions()
            for info in rdd_infos
        }

    def capture_batch(batch):
        observed["shares"] = [
            fraction
            for rdd_id, fraction in get_cached_fractions().items()
            if rdd_id not in already_cached
        ]
        observed["messages"] = rows(
            batch.messages.select("sequence_no", "n_copies", "sentiment")
        )

    # The malformed payloads are synthetic test data.
    malformed_records = [
        (n, "shard", "key", timestamp_at(0), payload)
        for n, payload in enumerate([b"{", b"", None])
    ]
    records_df = site.deliver(
        "stream_records", 2 * [*malformed_records, make_stream_record(3, 0, "good")]
    )
    already_cached = get_cached_fractions()
    observed = {}
    site.classifier().start(records_df, capture_batch)
    assert observed == {"shares": [1.0], "messages": [(3, 2, "positive")]}
    assert rows(spark.read.parquet(site.quarantine).select("raw_line")) == [("{",)]


def test_event_time_windows_count_only_on_time_messages(spark, odd_dir, site):
    def run_job(records_df):
        counts.count_by_posting_time(
            site.classifier(), records_df, site.output, retention="1 day"
        )

    site.run_roughly("stream_records", run_job)
    windows_df = unpivot_sentiment_counts(
        read_table(spark, f"{site.output}/counts"), "window_end"
    )
    assert_matches_sql(windows_df, streams_sql.POSTING_WINDOWS, odd_dir)
    counts_by_reason = dict(
        rows(spark.read.parquet(f"{site.output}/off_time").groupBy("reason").count())
    )
    n_on_time = sum(n_messages for _, _, n_messages in rows(windows_df)) / 6
    assert set(counts_by_reason) == {"early", "late", "undated"}
    n_stored = spark.read.parquet(f"{site.output}/messages").count()
    assert sum(counts_by_reason.values()) + n_on_time == n_stored


def test_top_terms_aggregate_across_batches(spark, odd_dir, site):
    def run_job(records_df):
        summaries.maintain_top_terms(site.classifier(), records_df, site.output)

    site.run_roughly("stream_records", run_job)
    assert_matches_sql(read_table(spark, site.output), streams_sql.TOP_TERMS, odd_dir)


@pytest.mark.parametrize(
    ("keep", "read", "expected"),
    [
        (summaries.keep_hourly_totals, read_table, streams_sql.HOURLY_TOTALS),
        (
            summaries.keep_negative_bursts,
            summaries.read_bursts,
            streams_sql.NEGATIVE_BURSTS,
        ),
    ],
    ids=["hourly_totals", "negative_bursts"],
)
def test_late_messages_update_summary(spark, odd_dir, site, keep, read, expected):
    site.run_roughly(
        "messages",
        lambda messages_df: keep(site.runner(), messages_df, site.model, site.output),
    )
    assert_matches_sql(read(spark, site.output), expected, odd_dir)


def test_messages_use_their_daily_model_regardless_of_batch(spark, odd_dir, site):
    corpus_df = load(spark, odd_dir, "corpus_docs")
    models = learning.DailyModels(spark, f"{site.folder}/models", lambda: corpus_df)

    def run_job(messages_df):
        return learning.classify_with_daily_models(
            site.runner(), messages_df, models, site.output
        )

    labels_df = site.run_roughly("messages", run_job).read()
    assert_matches_sql(labels_df, streams_sql.DAILY_MODEL_LABELS, odd_dir)


def test_incremental_daily_model_update_matches_full_retraining(spark, tmp_path):
    texts = enumerate(samples.generate_labelled_texts(40, 3))
    corpus_rows = [
        (n, n % 30, text, [label], timestamp_at(n % 2 * 86_400))
        for n, (label, text) in texts
    ]
    models = learning.DailyModels(
        spark, str(tmp_path), lambda: create_input_df(spark, "corpus_docs", corpus_rows)
    )
    for n_days in (1, 2):
        (model,) = models.for_days([timestamp_at(n_days * 86_400).date()]).values()
    assert len(Versions(spark, f"{tmp_path}/latest").get().parts("documents")) == 2
    reference_model = by_hand.NaiveBayes.of_table(corpus_rows, smoothing=1.0)
    likelihoods_df = model.terms.selectExpr("term", "exp(log_likelihoods.positive)")
    actual = [
        (term, likelihood * reference_model.totals["positive"])
        for term, likelihood in rows(likelihoods_df)
    ]
    assert_same_rows(actual, reference_model.masses["positive"].items())


def test_delete_notices_erase_statuses_regardless_of_arrival_order(spark, site):
    def make_status(status_id: str, text: str) -> str:
        return f'{samples.status_json(text)[:-1]}, "id": {status_id}}}'

    def make_deletion(status_id: str) -> str:
        return '{"delete": {"status": {"id": ' + status_id + "}}}"

    first_batch = [
        make_status("1", "good secret"),
        make_deletion("2"),
        make_deletion('"3"'),
        make_status('4, "id": 4.0', "bad"),
    ]
    second_batch = [
        make_deletion("1"),
        make_status("2", "bad secret"),
        make_status("3", "good"),
        make_deletion("2"),
        make_deletion("4"),
    ]
    third_batch = [
        make_status("1", "good secret"),
        make_deletion("3")[:-1],
        make_status("9223372036854775808", "bad"),
    ]
    status_rows = [
        (n, timestamp_at(700 * n), line)
        for n, line in enumerate(first_batch + second_batch + third_batch)
    ]
    site.deliver("raw_statuses", status_rows[:4])
    for batch_rows in (status_rows[4:9], status_rows[9:]):
        lines_df = site.deliver("raw_statuses", batch_rows)
        deletions.store_statuses(site.runner(), lines_df, site.model, site.output)
        site.crash()
    assert rows(read_table(spark, site.output).drop("received_at")) == rows(
        [
            (0, 1, None, None, timestamp_at(2800)),
            (3, None, "bad", "negative", None),
            (5, 2, None, None, timestamp_at(700)),
            (6, 3, "good", "positive", None),
            (9, 1, None, None, timestamp_at(2800)),
            (11, None, "bad", "negative", None),
        ]
    )
    all_files_df = spark.read.parquet(site.output, recursiveFileLookup=True)
    assert all_files_df.filter("content LIKE '%secret'").count() == 0


def test_text_stream_classifies_every_valid_line_using_unicode_words(spark, odd_dir):
    corpus = run_sql(f"SELECT doc_id, label, body FROM ({XML_DOCUMENTS})", odd_dir)
    reference_model = by_hand.NaiveBayes(rows(corpus), split=by_hand.unicode_words)
    actual_df = classify_text_stream(spark, odd_dir)
    valid_messages_sql = (
        f"SELECT body, posted_at FROM ({PARSED_MESSAGES}) WHERE outcome = 'ok'"
    )
    assert_matches_sql(
        actual_df.select("body", "posted_at"), valid_messages_sql, odd_dir
    )
    assert all(
        sentiment == reference_model.sentiment(body)
        for body, *_, sentiment in rows(actual_df)
    )


def test_keeping_content_column_avoids_sort_aggregation(site):
    plans = []
    records_df = site.deliver("stream_records", [make_stream_record(1, 0, "good")])
    site.classifier().start(
        records_df,
        lambda batch: plans.append(get_physical_plan(batch.messages)),
        keep=["content"],
    )
    (partial_sum_node,) = (
        line for line in plans[0].splitlines() if "partial_sum" in line
    )
    assert "- HashAggregate" in partial_sum_node


def test_content_is_preserved_for_duplicates_empty_texts_and_null_keys(site):
    undated_record = (3, "shard", "key", timestamp_at(0), b'{"content": "bad rain"}')
    null_key_record = (None, None, "key", timestamp_at(0), message_json("bad").encode())
    null_payload_record = (4, "shard", "key", timestamp_at(0), None)
    input_rows = 2 * [
        make_stream_record(1, 0, "good", "good"),
        make_stream_record(2, 0, ""),
        undated_record,
        null_key_record,
    ]
    records_df = site.deliver("stream_records", [*input_rows, null_payload_record])
    stored_df = store_messages(
        site.classifier(), records_df, site.output, with_content=True
    ).read()
    actual_df = stored_df.selectExpr(
        "sequence_no", "line_no", "posted_at IS NULL", "content"
    )
    assert rows(actual_df) == rows(
        [
            (1, 1, False, "good"),
            (1, 2, False, "good"),
            (2, 1, False, ""),
            (3, 1, True, "bad rain"),
            (None, 1, False, "bad"),
        ]
    )
    labels = dict(rows(stored_df.filter("n_known > 0").select("content", "sentiment")))
    assert labels == {"good": "positive", "bad": "negative", "bad rain": "negative"}


def test_duplicate_doc_id_counts_once_in_document_frequency(spark, odd_dir, site):
    def run_job(documents_df):
        learning.maintain_document_frequencies(site.runner(), documents_df, site.output)

    site.run_roughly("corpus_docs", run_job)
    frequencies_df = learning.read_document_frequencies(spark, site.output)
    assert_matches_sql(frequencies_df, streams_sql.DOCUMENT_FREQUENCIES, odd_dir)


def test_restart_resumes_from_checkpoint_instead_of_latest_position(spark, site):
    backlog_record = make_stream_record(1, 0, "good")
    rows_by_start_time = {
        100: [backlog_record, make_stream_record(2, 100, "good")],
        900: [backlog_record, make_stream_record(3, 500, "bad")],
    }
    for start_time, batch_rows in rows_by_start_time.items():
        classifier = site.classifier()
        records_df = site.deliver("stream_records", batch_rows)
        new_records_df = apply_start_position(
            classifier.runner, records_df, "latest", timestamp_at(start_time)
        )
        track_shard_progress(classifier, new_records_df, site.output)
    assert rows(read_table(spark, site.output)) == [("shard", 2, 3, 2, 1, 1)]


def test_combined_stream_includes_messages_from_both_sources(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path,
        corpus_docs=samples.corpus_docs(),
        raw_statuses=[
            (1, timestamp_at(0), samples.status_json("bad")),
            (2, timestamp_at(0), "cut off"),
        ],
        stream_records=2 * [make_stream_record(1, 0, "good", "good")],
    )
    record_shard_row, status_shard_row = rows(stream_combined_sources(spark, data_dir))
    assert record_shard_row == ("shard", 1, 1, 2, 4, 0)
    assert status_shard_row[0].startswith("status-") and status_shard_row[1:] == (
        1,
        1,
        1,
        0,
        1,
    )


def test_windows_past_retention_drop_late_rows(spark, site):
    sink = SnapshotSink(site.output)
    for sequence_no, second in enumerate([1000, 0]):
        records_df = site.deliver(
            "stream_records", [make_stream_record(sequence_no, second, "good")]
        )
        counts.count_by_arrival_time(
            site.classifier(), records_df, sink, retention="5 minutes"
        )
    window_ends_df = read_snapshots(spark, site.output).select("saved_at")
    assert rows(window_ends_df) == [
        (timestamp_at(second),) for second in range(1010, 1070, 10)
    ]


def test_processing_time_windows_count_each_recent_batch_once(site):
    def run_batch(window_length: int, *contents: str) -> None:
        records_df = site.deliver(
            "stream_records", [make_stream_record(len(contents), 0, *contents)]
        )
        sink = SnapshotSink(site.output)
        counts.count_by_processing_time(
            site.classifier(), records_df.drop("arrived_at"), sink, window_length
        )

    run_batch(3600, "good")
    site.crash()
    run_batch(3600, "bad", "bad")
    site.crash()
    time.sleep(1)
    run_batch(1, "good", "good", "good")
    snapshots = [
        part.read_text() for part in sorted(site.folder.glob("output/no_*/part-00000"))
    ]
    assert snapshots == [
        "(1,positive)\n",
        "(2,negative)\n(1,positive)\n",
        "(3,positive)\n",
    ]


def test_live_processing_time_job_writes_snapshots_while_source_is_idle(site):
    echo_queue = Queue()
    classifier = site.classifier(live=True, interval="200 milliseconds")
    records_df = site.deliver(
        "stream_records", [make_stream_record(1, 0, "good")]
    ).drop("arrived_at")
    counts.count_by_processing_time(
        classifier, records_df, SnapshotSink(site.output, echo_queue.put), length=3600
    )
    try:
        snapshots = dict(echo_queue.get(timeout=120).split(" ms: ") for _ in range(2))
    finally:
        classifier.runner.stop()
    assert [*snapshots.values()] == 2 * ["(1,positive)"]


def test_processing_time_snapshot_counts_all_newly_read_messages(spark, odd_dir):
    started_at = datetime.now(UTC)
    snapshots_df = stream_wall_clock_counts(spark, odd_dir)
    totals_sql = f"""
        SELECT sentiment, (sum(n_messages) // 6)::BIGINT AS n_messages
        FROM ({streams_sql.WINDOW_SNAPSHOTS}) GROUP BY sentiment"""
    assert_matches_sql(
        snapshots_df.select("sentiment", "n_messages"), totals_sql, odd_dir
    )
    ((saved_at,),) = rows(snapshots_df.select("saved_at").distinct())
    assert started_at < saved_at < datetime.now(UTC)


def test_live_job_processes_records_as_they_arrive(site):
    classifier = site.classifier(live=True, interval="200 milliseconds")
    records_df = site.deliver("stream_records", [make_stream_record(1, 0, "good")])
    counts.count_by_arrival_time(classifier, records_df, SnapshotSink(site.output))
    site.deliver("stream_records", [make_stream_record(2, 5, "good", "bad")])
    try:
        for query in 2 * classifier.runner.queries:
            query.processAllAvailable()
    finally:
        classifier.runner.stop()
    snapshot_path = (
        site.folder / f"output/no_{timestamp_at(10).timestamp() * 1000:.0f}/part-00000"
    )
    assert snapshot_path.read_text() == "(2,positive)\n(1,negative)\n"


def test_query_failure_stops_all_queries_in_job(site):
    def fail_batch(batch_df, batch_id):
        raise OSError("made-up failure")

    runner = site.runner(live=True)
    records_df = site.deliver("stream_records", [make_stream_record(1, 0, "good")])
    runner.start(
        sound=records_df.writeStream.format("noop"),
        failing=foreach_batch_writer(records_df, fail_batch),
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        runner.wait()
    assert not any(query.isActive for query in runner.queries)
