"""Streaming jobs that update models and term statistics as the corpus grows."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions.clock import utc_day
from moodline.jobs.training import update_model, write_updatable_model
from moodline.models.naive_bayes import Model
from moodline.models.store import load_model, save_model
from moodline.models.validation import (
    MODELS_PER_PASS,
    distinct_days,
    score_by_day,
    train_on_prior_days,
)
from moodline.operators.corpus import analyze, filter_labelled_documents
from moodline.operators.features import MIN_DF, build_postings
from moodline.operators.lookup import Lookup
from moodline.operators.ordering import top_k_per_group
from moodline.session import run_concurrently
from moodline.storage.layers import add_layer, clustered_by, filter_by_key_buckets
from moodline.storage.scratch import materialize
from moodline.storage.tables import RETAINED_VERSIONS, AppendTable
from moodline.storage.versions import Versions
from moodline.streaming.runner import Runner, foreach_batch_writer

LABEL_SCHEMA = "message_id bigint, model_day date, n_train bigint, sentiment string"
DOCUMENT_SCHEMA = "doc_id bigint, terms array<string>"
FREQUENCY_SCHEMA = "term string, df bigint, earliest array<struct<added_at: timestamp, doc_id: bigint>>"


class DailyModels:
    """Stores one model per day, trained on the documents delivered before that day.

    Each model is trained lazily, on the corpus that `read_corpus` returns at that time.
    """

    def __init__(
        self, spark: SparkSession, location: str, read_corpus: Callable[[], DataFrame]
    ):
        self._spark = spark
        self._location = location
        self._latest = f"{location}/latest"
        self._read_corpus = read_corpus

    def for_days(self, days: Sequence[date]) -> dict[date, Model]:
        """Return the model for each day, training and saving any that are missing.

        If only one day is missing and it is after the latest model's day (e.g. at midnight), that
        model is updated incrementally. Otherwise, models are trained from scratch in shared passes.
        """
        model_paths = {day: f"{self._location}/{day.isoformat()}" for day in days}
        missing_days = [
            day
            for day in days
            if Versions(self._spark, model_paths[day]).current is None
        ]
        if missing_days:
            latest_version = Versions(self._spark, self._latest).current
            latest_day = (
                date.fromisoformat(latest_version.notes["day"])
                if latest_version
                else date.min
            )
            if (
                latest_version
                and len(missing_days) == 1
                and missing_days[0] > latest_day
            ):
                models = {missing_days[0]: self._update(missing_days[0])}
            else:
                models = self._train(missing_days, latest_day)
            save_tasks = (
                partial(save_model, models[day], model_paths[day])
                for day in missing_days
            )
            run_concurrently(self._spark, *save_tasks)
        return {day: load_model(self._spark, path) for day, path in model_paths.items()}

    def _documents(self) -> DataFrame:
        documents = filter_labelled_documents(self._read_corpus())
        return documents.withColumn("delivery_day", utc_day("added_at"))

    def _update(self, day: date) -> Model:
        # Detect new documents by id rather than by date, because documents can arrive late.
        eligible_docs = self._documents().filter(F.col("delivery_day") < day)
        trained_docs = Versions(self._spark, self._latest).get().read("documents")
        new_ids = eligible_docs.select("row_id").join(
            trained_docs, F.expr("row_id = doc_key"), "anti"
        )
        update_model(
            Lookup.store(new_ids, "row_id").join(eligible_docs),
            self._latest,
            day=day.isoformat(),
        )
        return load_model(self._spark, self._latest)

    def _train(self, days: Sequence[date], latest_day: date) -> dict[date, Model]:
        columns = ("row_id AS doc_key", "doc_id", "label", "body", "delivery_day")
        corpus = materialize(analyze(self._documents().selectExpr(*columns)))
        models = train_on_prior_days(corpus, days)
        max_day = max(days)
        if max_day > latest_day:
            with Versions(self._spark, self._latest).publish(
                day=max_day.isoformat()
            ) as draft:
                training_docs = corpus.filter(F.col("delivery_day") < max_day).drop(
                    "delivery_day"
                )
                draft.write(training_docs, "documents")
                write_updatable_model(models[max_day], draft)
        return models


def classify_with_daily_models(
    runner: Runner, messages: DataFrame, models: DailyModels, location: str
) -> AppendTable:
    """Classify each message with the model for its arrival day, regardless of processing time."""
    table = AppendTable(runner.spark, location, LABEL_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        dated_messages = batch.select(
            "message_id", utc_day("arrived_at").alias("model_day"), "body"
        )
        scored_dfs = [
            score_by_day(analyze(dated_messages), "model_day", models.for_days(days))
            for days in batched(
                distinct_days(dated_messages, "model_day"), MODELS_PER_PASS
            )
        ]
        if scored_dfs:
            table.append(reduce(DataFrame.unionByName, scored_dfs), batch_id)

    runner.start(classify=foreach_batch_writer(messages, process_batch))
    return table


def maintain_document_frequencies(
    runner: Runner, documents: DataFrame, location: str
) -> None:
    """Incrementally maintain each term's document frequency (`df`) and `earliest` documents.

    Each micro-batch adds a layer containing only its own terms. Terms are also logged per `doc_id`,
    so an id is counted once even if it reappears much later. Log lookups are pruned to the buckets
    of the batch's ids.
    """
    versions = Versions(runner.spark, location)
    if versions.current is None:
        with versions.publish(batch_id=None) as draft:
            draft.declare(StructType.fromDDL(FREQUENCY_SCHEMA), [], "layers")
            draft.declare(StructType.fromDDL(DOCUMENT_SCHEMA), [], "log")

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        previous = versions.current
        if previous.notes["batch_id"] == batch_id:
            return
        new_docs = materialize(
            analyze(
                filter_labelled_documents(batch).select("doc_id", "added_at", "body")
            )
        )
        logged_docs = (
            filter_by_key_buckets(previous.read("log"), new_docs, "doc_id")
            if previous.parts("log")
            else None
        )
        postings = materialize(
            build_postings(new_docs, logged_docs, F.min("added_at").alias("added_at"))
        )
        with versions.publish(batch_id=batch_id) as draft:
            add_layer(
                draft,
                previous,
                _build_frequency_updates(postings),
                _merge_frequencies,
                "layers",
            )
            add_layer(
                draft,
                previous,
                new_docs.drop("added_at"),
                clustered_by("doc_id"),
                "log",
            )
        versions.remove_superseded(RETAINED_VERSIONS)

    runner.start(frequencies=foreach_batch_writer(documents, process_batch))


def _build_frequency_updates(postings: DataFrame) -> DataFrame:
    increments = postings.groupBy("term").agg(F.count_if("is_new").alias("df"))
    earliest = top_k_per_group(
        postings, ["term"], ["added_at", "doc_id"], MIN_DF
    ).select("term", F.array(F.struct("added_at", "doc_id")).alias("earliest"))
    return increments.unionByName(earliest, allowMissingColumns=True)


def _merge_frequencies(rows: DataFrame) -> DataFrame:
    """Sum each term's `df` and keep its `MIN_DF` earliest distinct documents.

    The collected list stays small: each of the few layers adds at most `MIN_DF` entries per term.
    """
    doc_ids = F.col("earliest.doc_id")
    deduplicated_entries = F.filter(
        "earliest",
        lambda entry, index: F.array_position(doc_ids, entry["doc_id"]) == index + 1,
    )
    sorted_entries = F.sort_array(F.flatten(F.collect_list("earliest")))
    return (
        rows.groupBy("term")
        .agg(F.sum("df").alias("df"), sorted_entries.alias("earliest"))
        .withColumn("earliest", F.slice(deduplicated_entries, 1, MIN_DF))
    )


def read_document_frequencies(spark: SparkSession, location: str) -> DataFrame:
    """Return each term's `df`, its `first_seen` time and when it reached `MIN_DF` (`kept_since`)."""
    return _merge_frequencies(Versions(spark, location).get().read("layers")).select(
        "term",
        "df",
        F.get("earliest", 0)["added_at"].alias("first_seen"),
        F.get("earliest", MIN_DF - 1)["added_at"].alias("kept_since"),
    )
