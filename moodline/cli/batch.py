"""CLI commands for batch jobs."""

from datetime import datetime

from pyspark.sql import SparkSession

from moodline.functions.clock import HOUR
from moodline.jobs import corpus as corpus_jobs
from moodline.jobs import replay, scoring, training
from moodline.jobs import snapshots as snapshot_jobs
from moodline.models import training as fitting
from moodline.models.naive_bayes import DEFAULT_CONFIG, ModelConfig
from moodline.models.store import save_model
from moodline.operators.corpus import filter_labelled_documents
from moodline.plans.catalog import find_query
from moodline.sources.datasets import read_input
from moodline.sources.delimited import read_delimited_files
from moodline.sources.snapshots import read_snapshot_lines
from moodline.storage.versions import publish_table


def prepare_corpus(
    spark: SparkSession,
    lines: str,
    output: str,
    quarantine: str,
    encoding: str = "UTF-8",
) -> None:
    """Load delimited corpus files into a table of labelled documents."""
    corpus_jobs.prepare_lines(
        read_delimited_files(spark, lines, encoding), output, quarantine
    )


def convert_corpus(
    spark: SparkSession,
    lines: str,
    output: str,
    quarantine: str,
    encoding: str = "UTF-8",
) -> None:
    """Convert delimited corpus files to an XML training corpus."""
    corpus_jobs.convert_lines(
        read_delimited_files(spark, lines, encoding), output, quarantine
    )


def publish_corpus(
    spark: SparkSession,
    lines: str,
    output: str,
    quarantine: str,
    encoding: str = "UTF-8",
) -> None:
    """Convert each delimited corpus file to a plain XML file in a flat output directory."""
    corpus_jobs.publish_folder(
        read_delimited_files(spark, lines, encoding), output, quarantine
    )


def replay_archive(
    spark: SparkSession, messages: str, output: str, quarantine: str
) -> None:
    """Write archived messages in the stream's JSON format, as keyed records and text lines."""
    replay.replay_archive(read_input(spark, "messages", messages), output, quarantine)


def merge_deliveries(spark: SparkSession, documents: str, output: str) -> None:
    """Upsert labelled documents into a corpus table, replacing existing rows with corrections."""
    corpus_jobs.merge_deliveries(read_input(spark, "corpus_docs", documents), output)


def train(
    spark: SparkSession,
    corpus: str,
    model: str,
    quarantine: str,
    min_df: int = DEFAULT_CONFIG.min_df,
    smoothing: float = DEFAULT_CONFIG.smoothing,
) -> None:
    """Train a model on an XML corpus and save it."""
    training.train_from_folder(
        spark, corpus, model, quarantine, ModelConfig(min_df, smoothing)
    )


def train_on_table(
    spark: SparkSession,
    documents: str,
    model: str,
    min_df: int = DEFAULT_CONFIG.min_df,
    smoothing: float = DEFAULT_CONFIG.smoothing,
) -> None:
    """Train a model on a table of labelled documents and save it."""
    labelled_df = filter_labelled_documents(read_input(spark, "corpus_docs", documents))
    save_model(
        fitting.train(labelled_df, ModelConfig(min_df, smoothing)), model, term_ids=True
    )


def update_model(spark: SparkSession, documents: str, model: str) -> None:
    """Incrementally train on labelled documents, updating the model created by the first run."""
    training.update_model(
        filter_labelled_documents(read_input(spark, "corpus_docs", documents)), model
    )


def score(spark: SparkSession, model: str, messages: str, output: str) -> None:
    """Classify archived messages with a saved model."""
    scoring.score_archive(read_input(spark, "messages", messages), model, output)


def rescore(spark: SparkSession, model: str, messages: str, output: str) -> None:
    """Refresh a sentiment table using the latest model version."""
    scoring.refresh_sentiments(read_input(spark, "messages", messages), model, output)


def backfill(
    spark: SparkSession,
    model: str,
    records: str,
    output: str,
    quarantine: str,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> None:
    """Classify stored stream records into an hourly table, overwriting only the hours loaded."""
    hour_bounds = [
        int(time.timestamp() // HOUR) for time in (first_hour, last_hour) if time
    ]
    hours = range(hour_bounds[0], hour_bounds[-1] + 1) if hour_bounds else None
    scoring.backfill(
        read_input(spark, "stream_records", records), model, output, quarantine, hours
    )


def import_snapshots(
    spark: SparkSession, snapshots: str, output: str, quarantine: str
) -> None:
    """Import saved text snapshots into a single typed table."""
    snapshot_jobs.import_snapshots(
        read_snapshot_lines(spark, snapshots), output, quarantine
    )


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on a directory of input tables and save or show the result."""
    result_df = find_query(name)(spark, data)
    if output:
        publish_table(result_df, output)
    else:
        result_df.show()


COMMANDS = (
    prepare_corpus,
    convert_corpus,
    publish_corpus,
    replay_archive,
    merge_deliveries,
    train,
    train_on_table,
    update_model,
    score,
    rescore,
    backfill,
    import_snapshots,
    query,
)
