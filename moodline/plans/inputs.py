"""Shared query inputs: the two labelled corpora and the messages in a data folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.models.naive_bayes import Model
from moodline.models.scoring import Scorer
from moodline.models.store import save_model
from moodline.models.training import train
from moodline.operators.corpus import analyze, stage_corpus, filter_labelled_documents
from moodline.operators.features import Vocabulary
from moodline.sources import xml_corpus
from moodline.sources.datasets import load, table_path
from moodline.sources.xml_records import filter_labelled_records
from moodline.storage.files import Location
from moodline.storage.scratch import create_scratch_folder
from moodline.storage.versions import publish_table, read_table


def load_delivered_documents(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Load the labelled documents from `corpus_docs`."""
    return filter_labelled_documents(load(spark, data_dir, "corpus_docs", spread))


def stage_delivered_corpus(
    spark: SparkSession, data_dir: str, *extra_columns: Column | str
) -> DataFrame:
    """Stage the delivered documents for training, including any extra columns."""
    documents = load_delivered_documents(spark, data_dir)
    return stage_corpus(documents.select("doc_id", "label", "body", *extra_columns))


def build_delivered_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Build the delivered corpus vocabulary, for queries that need no second pass over the corpus."""
    n_docs = load_delivered_documents(spark, data_dir, spread=False).count()
    return Vocabulary.build(analyze(load_delivered_documents(spark, data_dir)), n_docs)


def train_delivered_model(spark: SparkSession, data_dir: str) -> Model:
    """Train a model on the delivered documents."""
    return train(load_delivered_documents(spark, data_dir))


def in_first_delivery(spark: SparkSession, data_dir: str) -> Column:
    """Return a predicate matching the delivered documents with the earliest `added_at`."""
    documents = load_delivered_documents(spark, data_dir, spread=False)
    (earliest_micros,) = documents.select(F.unix_micros(F.min("added_at"))).first()
    return F.col("added_at") == F.timestamp_micros(F.lit(earliest_micros or 0))


def load_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the XML records from `corpus_files` without unpacking the archive."""
    n_tasks = Location(spark, table_path(data_dir, "corpus_files")).n_tasks()
    return xml_corpus.read_archive(
        load(spark, data_dir, "corpus_files", spread=False), n_tasks
    )


def load_archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `doc_id`, `label` and `body` for the labelled documents in `corpus_files`."""
    return filter_labelled_records(load_archived_records(spark, data_dir)).select(
        "doc_id", "label", "body"
    )


def unpack_corpus_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Unpack `corpus_files` into a scratch folder, for jobs that read a training folder."""
    corpus_dir = f"{create_scratch_folder(spark)}/data"
    xml_corpus.unpack_archive(
        load(spark, data_dir, "corpus_files", spread=False), corpus_dir
    )
    return corpus_dir


def messages(
    spark: SparkSession, data_dir: str, *extra_columns: Column | str
) -> DataFrame:
    """Load `message_id`, `body` and any extra columns from the `messages` table."""
    return load(spark, data_dir, "messages").select(
        "message_id", "body", *extra_columns
    )


def load_scored_messages(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: Column | str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load the messages and classify them with a model trained on the delivered documents."""
    scorer = Scorer(train_delivered_model(spark, data_dir))
    return scorer.classify(messages(spark, data_dir, *extra_columns), keep)


def save_scratch_model(model: Model) -> str:
    """Save a model to a scratch folder and return its path, for jobs that take a model path."""
    model_path = f"{create_scratch_folder(model.table.sparkSession)}/model"
    save_model(model, model_path)
    return model_path


def publish_scratch_table(df: DataFrame) -> DataFrame:
    """Publish a table to a scratch folder and read it back."""
    output_path = f"{create_scratch_folder(df.sparkSession)}/table"
    publish_table(df, output_path)
    return read_table(df.sparkSession, output_path)
