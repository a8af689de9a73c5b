"""Sentiment labels."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"

# A label's index is its ID. Ties resolve to the earlier label.
LABELS = (NEGATIVE, POSITIVE)
LABEL_COUNTS = ("n_positive", "n_negative")

# Relative tolerance for tied scores, allowing for floating-point error from summation order.
TIE_TOLERANCE = 1e-12


def filter_allowed_topics(
    topics: Column | str, labels: Sequence[str] = LABELS
) -> Column:
    """Return the distinct topics that exactly match one of `labels`, preserving order."""
    return F.array_intersect(F.coalesce(topics, F.array()), F.lit(list(labels)))


def label_id(label_col: str = "label", labels: Sequence[str] = LABELS) -> Column:
    """Map the label in `label_col` to its ID."""
    return (F.array_position(F.lit(list(labels)), F.col(label_col)) - 1).cast("int")


def label_name(
    label_id_col: str = "label_id", labels: Sequence[str] = LABELS
) -> Column:
    """Map the ID in `label_id_col` to its label."""
    return F.lit(list(labels))[F.col(label_id_col)]


def has_label(label: str) -> Column:
    """Check whether the ground-truth `label` column equals the given label."""
    return F.col("label") == label


def has_sentiment(label: str) -> Column:
    """Check whether the predicted `sentiment` column equals the given label."""
    return F.col("sentiment") == label


def struct_by_label(
    value_fn: Callable[[str], Column], labels: Sequence[str] = LABELS
) -> Column:
    """Build a struct with one field named after each label."""
    return F.struct(*(value_fn(label).alias(label) for label in labels))


def best_label(scores: Mapping[str, Column]) -> Column:
    """Return the highest-scoring label (the first on a tie), or null if all scores are null."""
    max_score = F.greatest(*scores.values())
    threshold = max_score - F.abs(max_score) * TIE_TOLERANCE
    return F.coalesce(
        *(F.when(score >= threshold, label) for label, score in scores.items())
    )


def label_counts(
    label_col: str = "sentiment", weight: str | None = None
) -> list[Column]:
    """Build the `LABEL_COUNTS` aggregates: row counts, or sums of the `weight` column if given."""
    row_weight = F.col(weight) if weight else F.lit(1)
    return [
        F.sum(F.when(F.col(label_col) == label, row_weight).otherwise(0)).alias(
            f"n_{label}"
        )
        for label in (POSITIVE, NEGATIVE)
    ]
