"""Queries that report on the sentiment of the message archive."""

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.clock import HOUR
from moodline.functions.labels import NEGATIVE, has_sentiment
from moodline.models.scoring import Scorer, filter_known_terms
from moodline.operators.windows import SlidingWindows
from moodline.plans import inputs
from moodline.reports import tags, terms, trends
from moodline.reports.themes import cluster_texts


def _score_tagged_messages(
    spark: SparkSession, data_dir: str, signs: str, *columns: str
) -> DataFrame:
    tagged = tags.extract_tags(inputs.messages(spark, data_dir, *columns), signs)
    return Scorer(inputs.train_delivered_model(spark, data_dir)).classify(
        tagged, keep=["tags"]
    )


def sliding_counts_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiments per feed in six-hour windows over `posted_at`, sliding every hour."""
    scored = inputs.load_scored_messages(spark, data_dir, "feed", "posted_at")
    return trends.count_by_feed_window(
        scored, SlidingWindows(length=6 * HOUR, slide=HOUR)
    )


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by feed and posting day, with subtotals and a grand total."""
    return trends.roll_up_sentiment(
        inputs.load_scored_messages(spark, data_dir, "feed", "posted_at")
    )


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose share of positive messages deviates sharply from the previous 24 hours."""
    return trends.detect_sentiment_shifts(
        inputs.load_scored_messages(spark, data_dir, "arrived_at")
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing terms per hour, with their positive message counts."""
    return terms.top_trending_terms(
        inputs.load_scored_messages(spark, data_dir, "arrived_at", keep=["terms"])
    )


def phrases_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams for each sentiment (positive and negative)."""
    return terms.top_bigrams(
        inputs.load_scored_messages(spark, data_dir, keep=["terms"])
    )


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message sentiment for each hashtag and mention."""
    return tags.sentiment_by_tag(
        _score_tagged_messages(spark, data_dir, "#@", "arrived_at")
    )


def propagate_tag_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the polarity of rare hashtags using the polarity of co-occurring hashtags."""
    return tags.propagate_polarity(_score_tagged_messages(spark, data_dir, "#"))


def cluster_negative_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the negative messages into eight themes and store each theme's size and top terms."""
    model = inputs.train_delivered_model(spark, data_dir)
    scored = Scorer(model).classify(inputs.messages(spark, data_dir), keep=["terms"])
    negative_messages = scored.filter(has_sentiment(NEGATIVE)).select(
        "message_id", "terms"
    )
    clusters = cluster_texts(filter_known_terms(negative_messages, model))
    inputs.publish_scratch_table(clusters.leading_terms())
    return clusters.members
