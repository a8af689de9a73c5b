"""Approximate queries with stated error bounds, for results that are costly to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from moodline.models.scoring import Scorer
from moodline.operators.corpus import analyze
from moodline.plans import inputs
from moodline.reports import estimates
from moodline.sources.datasets import load


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct term counts from stored sketches."""
    texts = analyze(inputs.messages(spark, data_dir, "arrived_at"))
    return estimates.estimate_vocabulary_growth(
        inputs.publish_scratch_table(estimates.build_daily_term_sketches(texts))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sentiment's most frequent terms without counting the whole vocabulary."""
    return estimates.estimate_frequent_terms(
        inputs.load_scored_messages(spark, data_dir, keep=["terms"])
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per feed, to help choose a late-data threshold."""
    return estimates.estimate_delay_quantiles(
        load(spark, data_dir, "messages", spread=False)
    )


def sampled_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's positive share by classifying a 10% sample of the messages."""
    scorer = Scorer(inputs.train_delivered_model(spark, data_dir))
    return estimates.estimate_daily_positive_share(
        inputs.messages(spark, data_dir, "arrived_at"), scorer
    )
