"""Summary tables maintained incrementally from a stream.

Each micro-batch is aggregated and merged into the affected time partitions. No state is held in
memory, and late messages are never dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from moodline.functions.aggregates import sums
from moodline.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    period_start,
)
from moodline.functions.labels import (
    LABEL_COUNTS,
    NEGATIVE,
    has_sentiment,
    label_counts,
)
from moodline.models.scoring import Scorer
from moodline.models.store import load_model
from moodline.operators.corpus import explode_distinct_terms
from moodline.operators.ordering import top_k_per_group
from moodline.operators.timelines import RunMerger
from moodline.storage.tables import TimePartitioning, UpsertTable, partition_by_day
from moodline.storage.versions import read_table
from moodline.streaming.classifier import ClassifiedBatch, Classifier
from moodline.streaming.runner import Runner, foreach_batch_writer

TERM_WINDOW_SECONDS = 10 * MINUTE
BURST_GAP_SECONDS = 5 * MINUTE

HOURLY_TOTAL_SCHEMA = (
    "feed string, posting_hour timestamp, n_positive bigint, n_negative bigint, "
    "last_arrived_at timestamp"
)
TERM_COUNT_SCHEMA = (
    "window_end timestamp, sentiment string, term string, n_messages bigint"
)
TOP_TERM_SCHEMA = (
    "window_end timestamp, sentiment string, place int, term string, n_messages bigint"
)
BURST_SCHEMA = "feed string, first_at timestamp, last_at timestamp, n_messages bigint"


def keep_hourly_totals(
    runner: Runner, messages: DataFrame, model: str, location: str
) -> None:
    """Maintain sentiment totals per feed and posting hour, falling back to the arrival hour."""
    scorer = Scorer(load_model(runner.spark, model)).prepared()
    table = UpsertTable(
        runner.spark, location, HOURLY_TOTAL_SCHEMA, partition_by_day("posting_hour")
    )
    posting_hour = period_start(F.coalesce("posted_at", "arrived_at"), HOUR).alias(
        "posting_hour"
    )

    def merge_totals(df: DataFrame) -> DataFrame:
        last_arrived_at = F.max("last_arrived_at").alias("last_arrived_at")
        return df.groupBy("feed", "posting_hour").agg(
            *sums(*LABEL_COUNTS), last_arrived_at
        )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        updates = (
            scorer.classify(batch)
            .groupBy("feed", posting_hour)
            .agg(
                *label_counts(weight="n_copies"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )
        table.merge(updates, merge_totals, batch_id)

    runner.start(totals=foreach_batch_writer(messages, process_batch))


def maintain_top_terms(
    classifier: Classifier, records: DataFrame, location: str, k: int = 10
) -> None:
    """Maintain the top `k` terms by message count per sentiment and ten-minute arrival window.

    Counts for all terms are stored in the checkpoint directory, so the ranking is exact.
    """
    runner = classifier.runner
    group_cols = ["window_end", "sentiment"]
    partitioning = TimePartitioning("epoch_window", "window_end", TERM_WINDOW_SECONDS)
    counts_table = UpsertTable(
        runner.spark, f"{runner.checkpoint}/terms", TERM_COUNT_SCHEMA, partitioning
    )
    top_terms_table = UpsertTable(runner.spark, location, TOP_TERM_SCHEMA, partitioning)
    window_end = (
        period_index("arrived_at", TERM_WINDOW_SECONDS) + 1
    ) * TERM_WINDOW_SECONDS

    def sum_term_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols, "term").agg(*sums("n_messages"))

    def process_batch(batch: ClassifiedBatch) -> None:
        message_terms = explode_distinct_terms(
            batch.messages.filter("sentiment IS NOT NULL")
        ).withColumns(
            {
                "window_end": F.timestamp_seconds(window_end),
                "n_messages": F.col("n_copies"),
            }
        )
        counts_table.merge(sum_term_counts(message_terms), sum_term_counts, batch.id)
        updated_counts = counts_table.read(counts_table.last_replaced())
        top_terms_table.replace(
            top_k_per_group(
                updated_counts, group_cols, [F.desc("n_messages"), "term"], k
            )
        )

    classifier.start(records, process_batch, keep=["terms"])


def _within_gap(order: WindowSpec) -> Column:
    max_previous_end = F.max(F.lag("last_at").over(order)).over(order)
    return (
        micros_between(max_previous_end, "first_at")
        <= BURST_GAP_SECONDS * MICROS_PER_SECOND
    )


_BURSTS = RunMerger(["feed"], _within_gap, {"n_messages": F.sum})


def keep_negative_bursts(
    runner: Runner, messages: DataFrame, model: str, location: str
) -> None:
    """Sessionize each feed's negative messages into bursts.

    Stored bursts are split at hour boundaries; `read_bursts` merges them.
    """
    scorer = Scorer(load_model(runner.spark, model)).prepared()
    table = UpsertTable(
        runner.spark, location, BURST_SCHEMA, partition_by_day("first_at")
    )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        # Messages in the same gap-sized time bucket always belong to the same burst, so
        # pre-aggregate high-volume feeds to one row per bucket before sorting.
        time_buckets = (
            scorer.classify(batch.select("message_id", "feed", "arrived_at", "body"))
            .filter(has_sentiment(NEGATIVE))
            .groupBy(
                "feed", period_index("arrived_at", BURST_GAP_SECONDS).alias("cell")
            )
            .agg(
                F.min("arrived_at").alias("first_at"),
                F.max("arrived_at").alias("last_at"),
                F.sum("n_copies").alias("n_messages"),
            )
        )
        table.merge(time_buckets.drop("cell"), _BURSTS.within_hours, batch_id)

    runner.start(bursts=foreach_batch_writer(messages, process_batch))


def read_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Return the bursts in which consecutive negative messages are at most five minutes apart."""
    bursts = _BURSTS.across_hours(read_table(spark, location))
    return bursts.withColumnsRenamed(
        {"first_at": "burst_start", "last_at": "burst_end"}
    )
