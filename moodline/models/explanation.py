"""Explain a binary classifier. Results are empty unless both labels have training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.labels import LABELS, NEGATIVE, POSITIVE, best_label
from moodline.functions.parsing import evaluate_once
from moodline.models.naive_bayes import Model
from moodline.operators.corpus import columns_except
from moodline.operators.features import compute_term_weights
from moodline.operators.ordering import top_k_per_group


def top_terms_by_label(model: Model, k: int = 50) -> DataFrame:
    """Return the top `k` vocabulary terms for each `label`, ranked by `log_ratio`."""
    ratios = (
        model.terms.filter(F.col("idf").isNotNull() & _has_both_labels(model))
        .withColumn("label", F.explode(F.lit(list(LABELS))))
        .withColumn("log_ratio", _log_ratio(F.col("log_likelihoods"), F.col("label")))
    )
    top_terms = top_k_per_group(
        ratios, ["label"], [F.round("log_ratio", 9).desc(), "term"], k
    )
    return top_terms.select("label", "place", "term", "df", "log_ratio")


def top_contributing_terms(texts: DataFrame, model: Model, k: int = 3) -> DataFrame:
    """Return up to `k` terms per analysed text with the highest `contribution` to its sentiment."""

    def score(label: str) -> Column:
        return F.aggregate(
            "features",
            F.lit(model.log_priors[label]).cast("double"),
            lambda acc, feature: acc
            + feature["weight"] * feature["log_likelihoods"][label],
        )

    def to_contribution(feature: Column) -> Column:
        contribution = feature["weight"] * _log_ratio(
            feature["log_likelihoods"], F.col("sentiment")
        )
        return build_struct(
            order=-F.floor(contribution * 1e6 + 0.5),
            term=feature["term"],
            contribution=contribution,
        )

    # Rank on contributions rounded to six decimals so that floating-point noise cannot break ties.
    positive_contributions = F.filter(
        F.transform("features", to_contribution), lambda x: x["order"] < 0
    )
    top_terms = F.posexplode(F.slice(F.sort_array(positive_contributions), 1, k))
    key_cols = columns_except(texts, "terms")
    return (
        compute_term_weights(
            texts, model.kept("idf", "log_likelihoods"), "term", "log_likelihoods"
        )
        .filter(_has_both_labels(model))
        .withColumn(
            "scores",
            evaluate_once(build_struct(**{label: score(label) for label in LABELS})),
        )
        .withColumn(
            "sentiment", best_label({label: F.col("scores")[label] for label in LABELS})
        )
        .select(*key_cols, "sentiment", top_terms.alias("index", "each"))
        .select(*key_cols, (F.col("index") + 1).alias("place"), "sentiment", "each.*")
        .drop("order")
    )


def _has_both_labels(model: Model) -> Column:
    return F.lit(None not in model.log_priors.values())


def _log_ratio(log_likelihoods: Column, target_label: Column) -> Column:
    positive = log_likelihoods[POSITIVE]
    negative = log_likelihoods[NEGATIVE]
    return F.when(target_label == POSITIVE, positive - negative).otherwise(
        negative - positive
    )
