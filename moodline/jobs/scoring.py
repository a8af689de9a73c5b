"""Batch jobs that score stored messages with a saved model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.clock import HOUR, period_start
from moodline.models.scoring import Scorer
from moodline.models.store import load_model, read_model
from moodline.session import run_concurrently
from moodline.sources.records import (
    QUARANTINE_SCHEMA,
    parse_messages,
    filter_invalid_lines,
    filter_valid_messages,
)
from moodline.storage.scratch import materialize, scratch_scope
from moodline.storage.tables import UpsertTable, partition_by_hour
from moodline.storage.versions import Versions, has_table, publish_table, read_table

HOURLY_SCHEMA = (
    "shard_id string, sequence_no bigint, line_no int, arrival_hour timestamp, "
    "posted_at timestamp, sentiment string"
)


@scratch_scope()
def score_archive(messages: DataFrame, model: str, output: str) -> None:
    """Score messages and publish `n_known`, the scores and `sentiment` for each `message_id`."""
    scorer = Scorer(load_model(messages.sparkSession, model))
    publish_table(
        scorer.classify(messages.select("message_id", "body")).drop("n_copies"), output
    )


@scratch_scope()
def refresh_sentiments(messages: DataFrame, model: str, table: str) -> None:
    """Rescore messages with the latest model version and upsert them into a sentiment table.

    New messages are inserted. An existing row is updated only if its label changes, in which case
    it records the previous label and the `model_version` that changed it.
    """
    spark = messages.sparkSession
    version = Versions(spark, model).get()

    def build_result(previous_sentiment: Column) -> Column:
        return build_struct(
            sentiment=F.col("sentiment"),
            previous_sentiment=previous_sentiment,
            model_version=version.number,
        )

    scored = Scorer(read_model(version)).classify(messages.select("message_id", "body"))
    if has_table(spark, table):
        fields = F.struct("sentiment", "previous_sentiment", "model_version")
        existing = read_table(spark, table).select("message_id", fields.alias("old"))
        old = F.col("old")
        is_unchanged = old.isNotNull() & old["sentiment"].eqNullSafe(F.col("sentiment"))
        keep_existing = is_unchanged | F.col("n_copies").isNull()
        result = F.when(keep_existing, old).otherwise(build_result(old["sentiment"]))
        updated = scored.join(existing, "message_id", "full").withColumn(
            "result", result
        )
    else:
        updated = scored.withColumn("result", build_result(F.lit(None).cast("string")))
    publish_table(updated.select("message_id", "result.*"), table)


@scratch_scope()
def backfill(
    records: DataFrame,
    model: str,
    table: str,
    quarantine: str,
    hours: range | None = None,
) -> None:
    """Deduplicate and score stored stream records into a table partitioned by arrival hour.

    `hours` is a range of hours since the Unix epoch. Only those hours are read and overwritten.
    It defaults to all hours present in `records`.
    """
    spark = records.sparkSession
    if hours is not None:
        start, stop = (
            F.timestamp_seconds(F.lit(h * HOUR)) for h in (hours.start, hours.stop)
        )
        records = records.filter(
            (F.col("arrived_at") >= start) & (F.col("arrived_at") < stop)
        )
    parsed = materialize(parse_messages(records))
    scored = Scorer(load_model(spark, model)).classify(
        filter_valid_messages(parsed, "posted_at")
    )
    hourly = scored.withColumn("arrival_hour", period_start("arrived_at", HOUR))
    output_table = UpsertTable(
        spark, table, HOURLY_SCHEMA, partition_by_hour("arrival_hour")
    )
    error_table = UpsertTable(
        spark, quarantine, QUARANTINE_SCHEMA, partition_by_hour("arrived_at")
    )
    run_concurrently(
        spark,
        lambda: output_table.replace(hourly, emptied=hours or ()),
        lambda: error_table.replace(
            filter_invalid_lines(parsed).distinct(), emptied=hours or ()
        ),
    )
