"""Drift metrics between the training corpus and messages. Input texts must already be analysed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import total
from moodline.operators.corpus import (
    explode_distinct_terms,
    explode_terms,
    columns_except,
)
from moodline.operators.features import MIN_DF, Vocabulary, count_terms
from moodline.operators.lookup import Lookup
from moodline.operators.ordering import top_k_rows
from moodline.session import run_concurrently
from moodline.storage.scratch import materialize, materialize_with_totals


def compute_coverage(texts: DataFrame, vocabulary: Vocabulary, *keys: str) -> DataFrame:
    """Count known, pruned and unseen term occurrences, and texts with no known terms, by `keys`."""
    return (
        vocabulary.whole("df", "idf")
        .join(explode_terms(texts), "left")
        .groupBy(*columns_except(texts, "terms"))
        .agg(
            F.count("idf").alias("n_known"),
            (F.count("df") - F.count("idf")).alias("n_pruned"),
            (F.count("term") - F.count("df")).alias("n_unseen"),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_messages"),
            *(F.sum(name).alias(name) for name in ("n_known", "n_pruned", "n_unseen")),
            F.count_if(F.col("n_known") == 0).alias("n_prior_only"),
        )
    )


def unknown_terms(
    messages: DataFrame, term_stats: DataFrame, k: int = 100, min_df: int = MIN_DF
) -> DataFrame:
    """Return the top `k` out-of-vocabulary terms (corpus `df` below `min_df`) by message count."""
    oov_terms = (
        explode_distinct_terms(messages)
        .groupBy("term")
        .agg(F.count("*").alias("n_messages"), F.min("arrived_at").alias("first_seen"))
        .join(term_stats, "term", "left")
        .filter(F.zeroifnull("df") < min_df)
    )
    return top_k_rows(oov_terms, [F.desc("n_messages"), "term"], k).select(
        "place",
        "term",
        "n_messages",
        "first_seen",
        F.col("df").isNotNull().alias("was_pruned"),
    )


def compute_js_divergence(corpus: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Compute the Jensen-Shannon `divergence` in bits between text and corpus terms, per `key`."""
    corpus_counts = count_terms(corpus).withColumnRenamed("n_occurrences", "in_corpus")
    group_counts = count_terms(texts, key).withColumnRenamed(
        "n_occurrences", "in_group"
    )
    (corpus_counts, totals), group_counts = run_concurrently(
        corpus.sparkSession,
        lambda: materialize_with_totals(corpus_counts, size=total("in_corpus")),
        lambda: materialize(group_counts),
    )
    group_sizes = Lookup.store(
        group_counts.groupBy(key).agg(F.sum("in_group").alias("n_occurrences")), key
    )
    p = F.try_divide(F.zeroifnull("in_corpus"), F.lit(totals["size"]))
    q = F.col("in_group") / F.col("n_occurrences")

    def kl_contribution(prob: Column) -> Column:
        return F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)

    # A corpus term missing from a group contributes exactly its corpus probability, so only the
    # group's terms need to be joined.
    missing_mass = F.try_divide(
        totals["size"] - total("in_corpus"), F.lit(totals["size"])
    )
    divergence = (F.sum(kl_contribution(p) + kl_contribution(q)) + missing_mass) / 2
    clamped = (
        F.when(divergence < 0, 0.0).when(divergence > 1, 1.0).otherwise(divergence)
    )
    return (
        group_sizes.join(group_counts.join(corpus_counts, "term", "left"))
        .groupBy(key, "n_occurrences")
        .agg(clamped.alias("divergence"))
    )
