"""Trending terms and top bigrams in scored messages. Inputs must include the `terms` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, period_index
from moodline.functions.labels import label_counts
from moodline.functions.text import bigrams
from moodline.operators.corpus import explode_distinct_terms
from moodline.operators.ordering import top_k_per_group
from moodline.operators.windows import unpivot_sentiment_counts


def top_trending_terms(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` terms per `arrived_at` hour by hour-over-hour growth in message count."""
    # Each window partition holds at most one row per hour, regardless of the term's message volume.
    previous_hour = Window.partitionBy("term").orderBy("hour").rangeBetween(-1, -1)
    trending = (
        explode_distinct_terms(scored)
        .groupBy("term", period_index("arrived_at", HOUR).alias("hour"))
        .agg(F.count("*").alias("n_messages"), *label_counts())
        .withColumn("n_before", F.zeroifnull(F.sum("n_messages").over(previous_hour)))
        .filter("n_messages > n_before")
        .withColumn("growth", (F.col("n_messages") + 1) / (F.col("n_before") + 1))
    )
    top_terms = top_k_per_group(
        trending, ["hour"], [F.desc("growth"), F.desc("n_messages"), "term"], k
    )
    hour = F.timestamp_seconds(F.col("hour") * HOUR).alias("arrival_hour")
    return top_terms.select(
        hour, "place", "term", "n_messages", "n_before", "growth", "n_positive"
    )


def top_bigrams(scored: DataFrame, k: int = 100) -> DataFrame:
    """Return each sentiment's top `k` bigrams by message count, with opposite-sentiment counts."""
    counts = (
        scored.select(
            "sentiment", F.explode(F.array_distinct(bigrams("terms"))).alias("phrase")
        )
        .groupBy("phrase")
        .agg(*label_counts())
        .withColumn("n_both", F.col("n_positive") + F.col("n_negative"))
    )
    unpivoted = unpivot_sentiment_counts(counts, "phrase", "n_both")
    top_phrases = top_k_per_group(
        unpivoted, ["sentiment"], [F.desc("n_messages"), "phrase"], k
    )
    n_other = F.col("n_both") - F.col("n_messages")
    return top_phrases.select(
        "sentiment", "place", "phrase", "n_messages", n_other.alias("n_other")
    )
