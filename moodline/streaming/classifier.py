"""Classify the sharded message stream using the same query plan as batch scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import total
from moodline.functions.labels import LABEL_COUNTS, label_counts
from moodline.jobs.training import train_from_folder
from moodline.models.naive_bayes import DEFAULT_CONFIG, ModelConfig
from moodline.models.scoring import Scorer
from moodline.models.store import load_model
from moodline.operators.corpus import columns_except
from moodline.sources.records import (
    MESSAGE_KEY,
    QUARANTINE_SCHEMA,
    parse_messages,
    filter_invalid_lines,
    filter_valid_messages,
)
from moodline.storage.files import Location
from moodline.storage.scratch import cached
from moodline.storage.tables import AppendTable, UpsertTable, partition_by_hour
from moodline.storage.versions import Versions
from moodline.streaming.runner import Runner, foreach_batch_writer

START_POSITIONS = ("earliest", "latest")

MESSAGE_SCHEMA = (
    "shard_id string, sequence_no bigint, line_no int, arrived_at timestamp, posted_at timestamp, "
    "n_known bigint, sentiment string"
)
SHARD_SCHEMA = (
    "shard_id string, first_sequence_no bigint, last_sequence_no bigint, n_records bigint, "
    "n_positive bigint, n_negative bigint"
)


@dataclass(frozen=True)
class ClassifiedBatch:
    """A micro-batch of stream records and their scored messages.

    Messages from duplicate records within the batch appear once, with `n_copies` greater than 1.
    """

    id: str
    records: DataFrame
    messages: DataFrame


class Classifier:
    """Classifies stream records with the model saved at `model`.

    Invalid lines are deduplicated and written to `quarantine`.
    """

    def __init__(self, runner: Runner, model: str, quarantine: str):
        self.runner = runner
        self._scorer = Scorer(load_model(runner.spark, model)).prepared()
        self._quarantine = AppendTable(
            runner.spark, quarantine, QUARANTINE_SCHEMA, partition_by_hour("arrived_at")
        )

    @classmethod
    def from_corpus(
        cls,
        runner: Runner,
        corpus_path: str,
        quarantine: str,
        config: ModelConfig = DEFAULT_CONFIG,
    ) -> "Classifier":
        """Train a model on an XML corpus folder on the first run, and reuse it on restarts."""
        model_path = f"{runner.checkpoint}/model"
        if Versions(runner.spark, model_path).current is None:
            bad_records_path = f"{quarantine}/corpus"
            train_from_folder(
                runner.spark,
                corpus_path,
                model_path,
                bad_records_path,
                config,
                term_ids=False,
            )
        return cls(runner, model_path, f"{quarantine}/messages")

    def start(
        self,
        records: DataFrame,
        write_batch: Callable[[ClassifiedBatch], None],
        posting_times: bool = False,
        keep: Sequence[str] = (),
    ) -> None:
        """Start the classification query, calling `write_batch` for each micro-batch.

        Messages include `posted_at` only if `posting_times` is set. `keep` selects the optional
        `terms` and `content` columns.
        """
        time_cols = ["posted_at"] if posting_times else []

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            lines_df = parse_messages(batch_df)
            with cached(
                lines_df if posting_times else lines_df.drop("posted_at")
            ) as parsed_df:
                # This write warms the cache. Otherwise concurrent readers each parse the batch.
                invalid_df = filter_invalid_lines(parsed_df).distinct()
                self._quarantine.append_new(invalid_df, batch_id, MESSAGE_KEY)
                messages_df = filter_valid_messages(parsed_df, *time_cols)
                if "content" in keep:
                    scored_df = self._classify_with_content(messages_df, keep)
                else:
                    scored_df = self._scorer.classify(messages_df, keep)
                write_batch(ClassifiedBatch(batch_id, batch_df, scored_df))

        self.runner.start(classify=foreach_batch_writer(records, process_batch))

    def _classify_with_content(
        self, messages_df: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        """Score cached messages, then join each message's `body` back as `content`.

        Carrying the text through scoring would make Spark sort all tokens in a task instead of
        keeping one running sum per message. The join key is a struct so that null fields match.
        """
        join_key = F.struct(*columns_except(messages_df, "body")).alias("key")
        keyed_df = messages_df.select(join_key, "body")
        scored_df = self._scorer.classify(
            keyed_df, [name for name in keep if name != "content"]
        )
        content_df = keyed_df.dropDuplicates(["key"]).withColumnRenamed(
            "body", "content"
        )
        return scored_df.join(content_df, "key").select("key.*", "*").drop("key")


def apply_start_position(
    runner: Runner, records: DataFrame, position: str, now: datetime | None = None
) -> DataFrame:
    """Filter the stream by start position: `earliest` keeps the backlog and `latest` skips it.

    The first run saves the position and start time in the checkpoint, and restarts reuse them.
    Records are filtered on `arrived_at`, so the backlog is excluded even if it is redelivered.
    """
    if position not in START_POSITIONS:
        raise ValueError(f"position must be one of {', '.join(START_POSITIONS)}")
    start_file = Location(runner.spark, runner.checkpoint) / "start.json"
    if not start_file.exists():
        started_at = (now or datetime.now(UTC)).astimezone(UTC)
        start_file.write_json(
            {"position": position, "started_at": started_at.isoformat()}
        )
    start_metadata = start_file.read_json()
    if start_metadata["position"] == "earliest":
        return records
    return records.filter(
        F.col("arrived_at") >= datetime.fromisoformat(start_metadata["started_at"])
    )


def store_messages(
    classifier: Classifier,
    records: DataFrame,
    location: str,
    with_content: bool = False,
) -> AppendTable:
    """Append classified messages to a table, deduplicating redelivered messages."""
    schema = f"{MESSAGE_SCHEMA}, content string" if with_content else MESSAGE_SCHEMA
    table = AppendTable(
        classifier.runner.spark, location, schema, partition_by_hour("arrived_at")
    )

    def write_batch(batch: ClassifiedBatch) -> None:
        table.append_new(batch.messages, batch.id, MESSAGE_KEY)

    classifier.start(
        records,
        write_batch,
        posting_times=True,
        keep=["content"] if with_content else [],
    )
    return table


def track_shard_progress(
    classifier: Classifier, records: DataFrame, location: str
) -> None:
    """Maintain a table of each shard's sequence number range, record count and sentiment counts."""
    table = UpsertTable(classifier.runner.spark, location, SHARD_SCHEMA)

    def aggregate_by_shard(df: DataFrame) -> DataFrame:
        return df.groupBy("shard_id").agg(
            F.min("first_sequence_no").alias("first_sequence_no"),
            F.max("last_sequence_no").alias("last_sequence_no"),
            *(total(name).alias(name) for name in ("n_records", *LABEL_COUNTS)),
        )

    def write_batch(batch: ClassifiedBatch) -> None:
        offsets_df = batch.records.groupBy("shard_id").agg(
            F.min("sequence_no").alias("first_sequence_no"),
            F.max("sequence_no").alias("last_sequence_no"),
            F.count("*").alias("n_records"),
        )
        counts_df = batch.messages.groupBy("shard_id").agg(
            *label_counts(weight="n_copies")
        )
        table.merge(
            offsets_df.unionByName(counts_df, allowMissingColumns=True),
            aggregate_by_shard,
            batch.id,
        )

    classifier.start(records, write_batch)
