"""Maintain a table of classified statuses and apply the feed's delete notices to it.

The table is partitioned by `received_at`. A narrow ledger in the checkpoint directory records when
each status and delete notice was received, keyed by status id. It is used to find the partitions a
notice affects and to match late or duplicate statuses to their notices, without scanning the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.clock import MINUTE
from moodline.functions.parsing import parse_json_integer
from moodline.models.scoring import Scorer
from moodline.models.store import load_model
from moodline.operators.lookup import Lookup
from moodline.sources.statuses import parse_statuses
from moodline.storage.layers import add_layer, clustered_by, filter_by_key_buckets
from moodline.storage.scratch import materialize
from moodline.storage.tables import TimePartitioning, UpsertTable
from moodline.storage.versions import Versions
from moodline.streaming.runner import Runner, foreach_batch_writer

STATUS_SCHEMA = (
    "line_id bigint, status_id bigint, content string, sentiment string, deleted_at timestamp, "
    "received_at timestamp"
)

_PERIODS = TimePartitioning("epoch_span", "received_at", 10 * MINUTE)


def store_statuses(
    runner: Runner, lines_df: DataFrame, model_path: str, location: str
) -> None:
    """Store forwarded statuses with their sentiment, redacting content and sentiment on deletion.

    A redacted row keeps its ids, and `deleted_at` is set to the time of its earliest delete notice.
    Files superseded by the running job are deleted immediately, so they cannot retain redacted text.
    """
    scorer = Scorer(load_model(runner.spark, model_path)).prepared()
    table = UpsertTable(runner.spark, location, STATUS_SCHEMA, _PERIODS, n_retained=1)
    ledger = Versions(runner.spark, f"{runner.checkpoint}/ledger")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        id_cols = {
            "status_id": parse_json_integer("raw_line", "id"),
            "withdrawn_id": parse_json_integer("raw_line", "delete", "status", "id"),
        }
        parsed_df = materialize(
            parse_statuses(batch_df.withColumns(id_cols)).filter(
                "outcome != 'bad_json'"
            )
        )
        statuses_df = _select_forwarded_statuses(parsed_df)
        entries_df = _build_ledger_entries(parsed_df)
        previous_version = ledger.current
        with ledger.publish() as draft:
            add_layer(draft, previous_version, entries_df, clustered_by("status_id"))
        ledger.remove_superseded(1)

        status_id_lookup = Lookup.store(
            entries_df.select("status_id").distinct(), "status_id"
        )
        history_df = materialize(
            status_id_lookup.join(
                filter_by_key_buckets(draft.read(), entries_df, "status_id")
            )
        )
        earliest_notices_df = history_df.groupBy("status_id").agg(
            F.min("noticed_at").alias("noticed_at")
        )
        notice_lookup = Lookup.store(earliest_notices_df.dropna(), "status_id")
        received_times_df = (
            notice_lookup.join(history_df)
            .select("received_at")
            .union(statuses_df.select("received_at"))
        )
        (affected_partitions,) = received_times_df.select(
            F.collect_set(_PERIODS.column())
        ).first()

        scored_df = scorer.classify(
            statuses_df.withColumn("body", F.col("content")), keep=["content"]
        )
        combined_df = table.read(set(affected_partitions)).unionByName(
            scored_df, allowMissingColumns=True
        )
        if not table.holds(batch_id):
            table.replace(
                _redact_deleted_statuses(notice_lookup.join(combined_df, "left")),
                batch_id=batch_id,
            )

    runner.start(statuses=foreach_batch_writer(lines_df, process_batch))


def _select_forwarded_statuses(parsed_df: DataFrame) -> DataFrame:
    content = F.from_json("message", "content string")["content"].alias("content")
    forwarded_df = parsed_df.filter("outcome = 'forwarded'")
    return forwarded_df.select("line_id", "status_id", "received_at", content)


def _build_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    notices_df = parsed_df.selectExpr(
        "withdrawn_id AS status_id", "received_at AS noticed_at"
    )
    statuses_df = _select_forwarded_statuses(parsed_df).select(
        "status_id", "received_at"
    )
    return notices_df.unionByName(statuses_df, allowMissingColumns=True).filter(
        "status_id IS NOT NULL"
    )


def _redact_deleted_statuses(df: DataFrame) -> DataFrame:
    deleted_at = F.least("deleted_at", "noticed_at")
    redacted_cols = {
        name: F.when(deleted_at.isNull(), F.col(name))
        for name in ("content", "sentiment")
    }
    return df.withColumns(redacted_cols | {"deleted_at": deleted_at})
