"""Logistic regression on the same terms as Naive Bayes, for well-calibrated probabilities.

Weights are stored in a table keyed by term, so vocabulary size is unbounded. They are fitted by
gradient descent with momentum. Each term's step is divided by a bound on its curvature, so there
is no learning rate to tune per corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import total
from moodline.functions.labels import NEGATIVE, POSITIVE, has_label
from moodline.functions.text import Analyzer
from moodline.operators.corpus import (
    analyze,
    explode_terms,
    columns_except,
    stage_corpus,
)
from moodline.operators.features import MIN_DF, count_terms
from moodline.operators.lookup import Lookup, Size
from moodline.storage.scratch import (
    IterationScratch,
    cached,
    materialize_with_totals,
    scratch_scope,
)
from moodline.storage.versions import Versions

_ANALYZER = Analyzer(distinct=True)
_MOMENTUM = 0.6


@dataclass(frozen=True)
class _GradientDescentState:
    """Optimizer state. Each `weight` is stored with its momentum lookahead value, `ahead`."""

    terms: Lookup
    intercept: float
    intercept_ahead: float


@scratch_scope()
def train_logistic(
    documents: DataFrame,
    location: str,
    penalty: float = 0.2,
    min_df: int = MIN_DF,
    iterations: int = 10,
) -> None:
    """Train on documents with `label` and `body`, and publish the model to `location`.

    Features are L2-normalized binary indicators of terms found in at least `min_df` documents. If
    either label is missing, the model is constant: the positive rate with add-one smoothing.
    """
    targets = documents.select(has_label(POSITIVE).cast("int").alias("target"), "body")
    examples = stage_corpus(targets, _ANALYZER)
    n_docs, n_positive = examples.select(F.count("*"), total("target")).first()
    vocabulary = count_terms(examples).filter(F.col("n_occurrences") >= min_df)
    initial_weights = vocabulary.select(
        "term", F.lit(0.0).alias("weight"), F.lit(0.0).alias("ahead")
    )
    prior_log_odds = math.log((n_positive + 1) / (n_docs - n_positive + 1))
    state = _GradientDescentState(
        Lookup.store(initial_weights, "term"), prior_log_odds, prior_log_odds
    )
    scratch = IterationScratch()
    if 0 < n_positive < n_docs:
        with cached(examples, "doc_key") as cached_examples:
            for _ in range(iterations):
                with scratch.next():
                    state = _step(cached_examples, n_docs, state, penalty)
    metadata = {"intercept": state.intercept, "size": vars(state.terms.size)}
    with Versions(documents.sparkSession, location).publish(**metadata) as draft:
        draft.write(state.terms.table.select("term", "weight"))


def classify_logistic(texts: DataFrame, location: str) -> DataFrame:
    """Score texts using the model at `location`, replacing `body` with `p_positive` and `sentiment`.

    The remaining columns must uniquely identify each text.
    """
    version = Versions(texts.sparkSession, location).get()
    weights = Lookup(version.read(), "term", Size(**version.notes["size"]))
    return (
        weights.join(explode_terms(weights.staged(analyze(texts, _ANALYZER))), "left")
        .groupBy(*columns_except(texts, "body"))
        .agg(
            _predict_probability("weight", version.notes["intercept"]).alias(
                "p_positive"
            )
        )
        .withColumn(
            "sentiment", F.when(F.col("p_positive") > 0.5, POSITIVE).otherwise(NEGATIVE)
        )
    )


def _predict_probability(weight_col: str, intercept: float) -> Column:
    """Aggregate a text's term weights into a probability. Decimals make the sum order-independent."""
    weight_sum = F.sum(F.col(weight_col).cast("decimal(18, 12)")).cast("double")
    return 1 / (
        1
        + F.exp(
            -intercept
            - F.zeroifnull(F.try_divide(weight_sum, F.sqrt(F.count(weight_col))))
        )
    )


def _step(
    examples: DataFrame, n_docs: int, state: _GradientDescentState, penalty: float
) -> _GradientDescentState:
    errors = (
        state.terms.join(explode_terms(examples), "left")
        .groupBy("doc_key", "target")
        .agg(
            F.collect_list(F.when(F.col("ahead").isNotNull(), F.col("term"))).alias(
                "terms"
            ),
            (1 / F.sqrt(F.greatest(F.count("ahead"), F.lit(1)))).alias("value"),
            (
                _predict_probability("ahead", state.intercept_ahead) - F.col("target")
            ).alias("error"),
        )
    )
    value, error = F.col("value"), F.col("error")
    # The L2 penalty applies to standardized features, so it scales with a term's sum of squares.
    l2_strength = penalty * F.sum(value**2)
    gradient = F.sum(error * value) + l2_strength * F.max("ahead")
    weight = F.max("ahead") - gradient / (F.sum(1 + value) / 4 + l2_strength)
    updated_weights, totals = materialize_with_totals(
        explode_terms(errors.select("terms", "value", "error"))
        .unionByName(state.terms.table, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            weight.alias("weight"),
            (weight + _MOMENTUM * (weight - F.max("weight"))).alias("ahead"),
            F.sum(error * value**2).alias("error_share"),
        ),
        error=total("error_share"),
    )
    intercept = state.intercept_ahead - totals["error"] / n_docs
    terms = Lookup(
        updated_weights.filter("term IS NOT NULL").drop("error_share"),
        "term",
        state.terms.size,
    )
    return _GradientDescentState(
        terms, intercept, intercept + _MOMENTUM * (intercept - state.intercept)
    )
