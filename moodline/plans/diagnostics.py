"""Queries for model explainability and drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import utc_day
from moodline.models.explanation import top_contributing_terms, top_terms_by_label
from moodline.models.scoring import Scorer
from moodline.models.training import train
from moodline.operators.corpus import analyze
from moodline.operators.features import compute_term_statistics
from moodline.plans import inputs
from moodline.reports import drift
from moodline.session import run_concurrently


def _load_daily_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    day = utc_day("arrived_at").alias("arrival_day")
    return analyze(inputs.messages(spark, data_dir, day, *columns))


def polar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 retained terms for each sentiment by log-likelihood ratio."""
    return top_terms_by_label(inputs.train_delivered_model(spark, data_dir))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each message's predicted sentiment."""
    texts = analyze(inputs.messages(spark, data_dir))
    return top_contributing_terms(texts, inputs.train_delivered_model(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary coverage and the number of prior-only predictions per day and feed."""
    vocabulary = inputs.build_delivered_vocabulary(spark, data_dir)
    return drift.compute_coverage(
        _load_daily_texts(spark, data_dir, "feed"), vocabulary, "arrival_day", "feed"
    )


def top_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 out-of-vocabulary terms (unseen or pruned) by message count."""
    term_stats = compute_term_statistics(
        analyze(inputs.load_delivered_documents(spark, data_dir))
    )
    return drift.unknown_terms(
        analyze(inputs.messages(spark, data_dir, "arrived_at")), term_stats
    )


def term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon divergence (bits) between daily and corpus term distributions."""
    corpus = analyze(inputs.load_delivered_documents(spark, data_dir))
    return drift.compute_js_divergence(
        corpus, _load_daily_texts(spark, data_dir), "arrival_day"
    )


def compare_two_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predictions per feed from models trained on the XML and delivered corpora."""
    models = run_concurrently(
        spark,
        lambda: train(inputs.load_archived_documents(spark, data_dir)),
        lambda: inputs.train_delivered_model(spark, data_dir),
    )
    model_indices = {"current": 0, "candidate": 1}
    sentiment_cols = (
        F.col(name)["sentiment"].alias(f"{name}_sentiment") for name in model_indices
    )
    scored = Scorer(*models).score_each(
        analyze(inputs.messages(spark, data_dir, "feed")), model_indices
    )
    return scored.groupBy("feed", *sentiment_cols).agg(F.count("*").alias("n_messages"))
