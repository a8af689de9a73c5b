"""Multinomial Naive Bayes. The model is stored as a table because it grows with the vocabulary.

With N documents, V terms and smoothing s:

    log_prior      = ln((n + s) / (N + s * L))    n: the label's documents, L: labels with documents
    log_likelihood = ln((S + s) / (T + s * V))    S: the term's weight in the label's documents,
                                                  T: the total weight in those documents

Weights are TF-IDF. The table stores each term's document frequency (df) and term frequency (tf)
sums, which can be updated incrementally. The idf and likelihoods are derived from them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct, total
from moodline.functions.labels import LABELS, struct_by_label
from moodline.functions.text import ENGLISH, Analyzer
from moodline.operators.features import MIN_DF
from moodline.operators.lookup import Lookup, Size
from moodline.storage.scratch import materialize_with_totals

WEIGHTINGS = ("ratio_idf", "log_idf", "counts")


@dataclass(frozen=True)
class ModelConfig:
    """Model settings, saved with the model to keep scoring consistent with training.

    Attributes:
        min_df: The minimum number of distinct `doc_id`s a term must appear in to be kept.
        weighting: `ratio_idf` is tf * N/df and `log_idf` is tf * ln(N/df), where tf is the term's
            relative frequency among a text's kept terms. `counts` uses raw occurrence counts.
    """

    min_df: int = MIN_DF
    smoothing: float = 1.0
    weighting: str = "ratio_idf"
    labels: tuple[str, ...] = LABELS
    analyzer: Analyzer = ENGLISH

    def __post_init__(self) -> None:
        if self.min_df < 1 or self.smoothing <= 0:
            raise ValueError("min_df must be at least 1, and smoothing above 0")
        if self.weighting not in WEIGHTINGS:
            raise ValueError(f"weighting must be one of {', '.join(WEIGHTINGS)}")
        if len(set(self.labels)) < 2:
            raise ValueError("a model needs at least two labels")

    @property
    def divides_by_length(self) -> bool:
        """Whether tf is normalized by text length, counting only kept terms."""
        return self.weighting != "counts"

    def idf(self, doc_freq: Column, n_docs: int) -> Column:
        """Compute a term's idf from its document frequency; null if the term is pruned."""
        ratio = n_docs / doc_freq if self.divides_by_length else F.lit(1.0)
        return F.when(
            doc_freq >= self.min_df,
            F.ln(ratio) if self.weighting == "log_idf" else ratio,
        )


DEFAULT_CONFIG = ModelConfig()


@dataclass(frozen=True)
class ModelTotals:
    """Corpus-level and per-label totals for a model."""

    n_docs: int
    n_terms: int
    n_kept_terms: int
    label_docs: Mapping[str, float]
    label_tf: Mapping[str, float]
    label_weight: Mapping[str, float]


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted model.

    Attributes:
        table: One row per `term`, shared by models that were fitted together.
        column: The name of the struct column with this model's `df` and `tf_sums`. The idf is
            stored in `{column}_idf`.
        kept_size: The size of the rows kept by at least one of the models sharing the table.
    """

    recipe: ModelConfig
    totals: ModelTotals
    table: DataFrame
    column: str
    kept_size: Size

    @property
    def log_priors(self) -> dict[str, float | None]:
        """Log priors by label; None for a label without documents, which is never predicted."""
        smoothing = self.recipe.smoothing
        smoothed = {
            label: n + smoothing for label, n in self.totals.label_docs.items() if n
        }
        priors = {
            label: math.log(n / sum(smoothed.values())) for label, n in smoothed.items()
        }
        return {label: priors.get(label) for label in self.recipe.labels}

    @property
    def idf(self) -> Column:
        """This model's idf column in `table`; null for pruned terms."""
        return F.col(f"{self.column}_idf")

    def log_likelihood(self, label: str) -> Column:
        """Compute the log-likelihood of each term in `table` given the label."""
        smoothing = float(self.recipe.smoothing)
        weight = F.zeroifnull(self.idf * F.col(f"{self.column}.tf_sums")[label])
        total_weight = self.totals.label_weight[label] + smoothing * max(
            self.totals.n_terms, 1
        )
        return F.ln((weight + smoothing) / total_weight)

    @property
    def terms(self) -> DataFrame:
        """One row per `term`, with `df`, `idf`, and per-label `tf_sums` and `log_likelihoods`."""
        likelihoods = struct_by_label(self.log_likelihood, self.recipe.labels)
        return self.table.select(
            "term",
            f"{self.column}.*",
            self.idf.alias("idf"),
            likelihoods.alias("log_likelihoods"),
        ).filter("df > 0")

    def kept(self, *columns: str) -> Lookup:
        """Return a lookup of the given columns of `terms`, excluding pruned terms."""
        table = self.terms.filter("idf IS NOT NULL").select("term", *columns)
        return Lookup(
            table, "term", self.kept_size, len(columns) * len(self.recipe.labels)
        )


@dataclass(frozen=True)
class TrainingStatistics:
    """Inputs for fitting a model: document counts by label and a column of `df` and `tf_sums`."""

    recipe: ModelConfig
    label_docs: Mapping[str, int]
    column: str

    @property
    def n_docs(self) -> int:
        """The total number of documents across all labels."""
        return sum(self.label_docs.values())

    def idf(self) -> Column:
        """Return the idf column, aliased as `Model` expects; null for pruned terms."""
        return self.recipe.idf(F.col(f"{self.column}.df"), self.n_docs).alias(
            f"{self.column}_idf"
        )

    def aggregate(self) -> Column:
        """Build a struct of the `ModelTotals` fields aggregated from term statistics and idf."""
        idf = F.col(f"{self.column}_idf")
        tf_sums = F.col(f"{self.column}.tf_sums")
        is_kept = idf.isNotNull()
        labels = self.recipe.labels
        return build_struct(
            n_terms=F.count_if(F.col(f"{self.column}.df") > 0),
            n_kept_terms=F.count(idf),
            label_tf=struct_by_label(
                lambda label: total(tf_sums[label], is_kept), labels
            ),
            label_weight=struct_by_label(
                lambda label: total(idf * tf_sums[label]), labels
            ),
        )


def fit(terms: DataFrame, statistics: Sequence[TrainingStatistics]) -> list[Model]:
    """Materialize a table with one row per `term` and build a model for each set of statistics.

    Statistics that share a column may differ only in smoothing.
    """
    stats_by_column = {stats.column: stats for stats in statistics}
    is_kept_by_any = F.coalesce(
        *(f"{column}_idf" for column in stats_by_column)
    ).isNotNull()
    table, sums = materialize_with_totals(
        terms.select("*", *(stats.idf() for stats in stats_by_column.values())),
        kept_size=Size.aggregate("term", is_kept_by_any),
        **{column: stats.aggregate() for column, stats in stats_by_column.items()},
    )

    def build_model(stats: TrainingStatistics) -> Model:
        totals = ModelTotals(
            n_docs=stats.n_docs, label_docs=stats.label_docs, **sums[stats.column]
        )
        return Model(
            stats.recipe, totals, table, stats.column, Size(**sums["kept_size"])
        )

    return [*map(build_model, statistics)]
