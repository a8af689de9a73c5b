"""Queries that train, update and apply sentiment models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, period_index
from moodline.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from moodline.functions.text import Analyzer
from moodline.jobs.scoring import backfill, refresh_sentiments, score_archive
from moodline.jobs.training import train_from_folder, update_model
from moodline.models.adaptation import adapt_to_messages
from moodline.models.logistic import classify_logistic, train_logistic
from moodline.models.naive_bayes import ModelConfig
from moodline.models.scoring import Scorer
from moodline.models.store import load_model, load_parameters, save_model
from moodline.models.training import train, train_models
from moodline.operators.corpus import analyze, filter_labelled_documents
from moodline.plans import inputs
from moodline.session import run_concurrently
from moodline.sources.datasets import load
from moodline.storage.scratch import materialize, create_scratch_folder
from moodline.storage.versions import read_table

# Only non-empty buckets are stored as rows, so the bucket count can be the maximum 32-bit int.
N_HASH_BUCKETS = (1 << 31) - 1

_PARAMETER_COLUMNS = ("label", "term", "term_id", "idf", "log_likelihood", "log_prior")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the XML corpus folder, save the model, and return its parameters by label and term."""
    work_dir = create_scratch_folder(spark)
    corpus_dir = inputs.unpack_corpus_to_scratch(spark, data_dir)
    train_from_folder(spark, corpus_dir, f"{work_dir}/model", f"{work_dir}/quarantine")
    return load_parameters(spark, f"{work_dir}/model").select(*_PARAMETER_COLUMNS)


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every archived message with a saved model and store the scores."""
    output_path = f"{create_scratch_folder(spark)}/scores"
    model_path = inputs.save_scratch_model(
        inputs.train_delivered_model(spark, data_dir)
    )
    score_archive(inputs.messages(spark, data_dir), model_path, output_path)
    return read_table(spark, output_path)


def score_three_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score with three classes: negative, neutral and positive."""
    config = ModelConfig(labels=(NEGATIVE, NEUTRAL, POSITIVE))
    model = train(
        filter_labelled_documents(load(spark, data_dir, "corpus_docs"), config.labels),
        config,
    )
    best_score = F.greatest(*(f"score_{label}" for label in config.labels)).alias(
        "best_score"
    )
    scored = Scorer(model).classify(inputs.messages(spark, data_dir))
    return scored.select("message_id", "sentiment", best_score)


def score_with_unicode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score with full Unicode word boundaries, for feeds with many non-Latin scripts."""
    config = ModelConfig(analyzer=Analyzer(unicode_boundaries=True))
    scorer = Scorer(train(inputs.load_delivered_documents(spark, data_dir), config))
    return scorer.classify(inputs.messages(spark, data_dir)).drop("n_copies")


def backfill_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored stream records into an hourly table, then reprocess the latest hour."""
    work_dir = create_scratch_folder(spark)
    model_path = inputs.save_scratch_model(
        train(inputs.load_archived_documents(spark, data_dir))
    )
    paths = (model_path, f"{work_dir}/messages", f"{work_dir}/quarantine")
    records = load(spark, data_dir, "stream_records")
    backfill(records, *paths)
    (latest_hour,) = records.select(period_index(F.max("arrived_at"), HOUR)).first()
    if latest_hour is not None:
        backfill(records, *paths, hours=range(latest_hour, latest_hour + 1))
    return read_table(spark, f"{work_dir}/messages")


def update_model_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first delivery, update the saved model with later ones, and flag new terms."""
    model_path = f"{create_scratch_folder(spark)}/model"
    documents = inputs.load_delivered_documents(spark, data_dir)
    is_first_delivery = inputs.in_first_delivery(spark, data_dir)
    update_model(documents.filter(is_first_delivery), model_path)
    update_model(documents.filter(~is_first_delivery), model_path)
    initial_terms = load_model(spark, model_path, version=1).terms.select(
        "term", F.col("df").alias("old_df")
    )
    updated = load_parameters(spark, model_path).join(initial_terms, "term", "left")
    return updated.select(*_PARAMETER_COLUMNS, F.col("old_df").isNull().alias("is_new"))


def rescore_after_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store predictions from a first-delivery model, then update those a full model changes."""
    work_dir = create_scratch_folder(spark)
    corpus = inputs.stage_delivered_corpus(spark, data_dir, "added_at")
    subsets = [inputs.in_first_delivery(spark, data_dir), F.lit(True)]
    for model in train_models(corpus, subsets=subsets):
        save_model(model, f"{work_dir}/model")
        refresh_sentiments(
            inputs.messages(spark, data_dir),
            f"{work_dir}/model",
            f"{work_dir}/sentiments",
        )
    return read_table(spark, f"{work_dir}/sentiments")


def hashed_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and score with feature hashing, so the model stores no raw text."""
    config = ModelConfig(analyzer=Analyzer(n_slots=N_HASH_BUCKETS))
    model_path = inputs.save_scratch_model(
        train(inputs.load_delivered_documents(spark, data_dir), config)
    )
    scored = Scorer(load_model(spark, model_path)).classify(
        inputs.messages(spark, data_dir)
    )
    return scored.select("message_id", "sentiment")


def semi_supervised_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt the model to the unlabelled messages using soft labels, then score those messages."""
    model, texts = run_concurrently(
        spark,
        lambda: inputs.train_delivered_model(spark, data_dir),
        lambda: materialize(analyze(inputs.messages(spark, data_dir))),
    )
    scored = Scorer(adapt_to_messages(model, texts)).score(texts)
    return scored.select("message_id", "score_negative", "score_positive", "sentiment")


def logistic_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model on the XML corpus and score the delivered documents."""
    model_path = f"{create_scratch_folder(spark)}/model"
    train_logistic(inputs.load_archived_documents(spark, data_dir), model_path)
    documents = inputs.load_delivered_documents(spark, data_dir).select(
        "row_id", "label", "body"
    )
    return classify_logistic(documents, model_path)
