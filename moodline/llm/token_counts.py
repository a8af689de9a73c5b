"""Exact token statistics from a single histogram of tokenized lengths.

The corpus is tokenized once, and only per-length counts are shuffled. Suffix sums over the counts
give totals, quantiles and truncation losses for any context limit without rescanning the texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.tokenizer import Tokenizer
from moodline.operators.ordering import add_running_totals
from moodline.storage.scratch import materialize_with_totals


@dataclass(frozen=True)
class LengthHistogram:
    """The distribution of document lengths in a corpus, in tokens.

    Attributes:
        table: One row per `length` from 0 to the maximum. `n_documents` counts documents of exactly
            that length; `n_longer` and `longer_tokens` count longer documents and their tokens.
            With `length` as the context limit, `share_fitting` is the fraction of documents that
            fit, `truncated_tokens` the tokens retained and `lost_tokens` the tokens dropped.
    """

    table: DataFrame
    n_documents: int
    n_tokens: int

    def quantiles(self, probabilities: Sequence[float]) -> list[int | None]:
        """Return the minimum length covering each fraction of documents (None if there are none)."""
        ranks = (
            max(math.ceil(Fraction(str(p)) * self.n_documents), 1)
            for p in probabilities
        )
        cumulative_count = self.n_documents - F.col("n_longer")
        quantile_exprs = (
            F.min(F.when(cumulative_count >= rank, F.col("length"))) for rank in ranks
        )
        return self.table.agg(F.array(*quantile_exprs)).first()[0]

    def truncated_totals(self, limits: Sequence[int]) -> list[int]:
        """Return the total token count after truncating every document to each limit."""
        if min(limits, default=0) < 0:
            raise ValueError("a context limit cannot be negative")
        rows = self.table.filter(F.col("length").isin(*limits)).select(
            "length", "truncated_tokens"
        )
        totals = dict(rows.collect())
        return [totals.get(limit, self.n_tokens) for limit in limits]


def length_histogram(documents: DataFrame, tokenizer: Tokenizer) -> LengthHistogram:
    """Count rows by the tokenized length of their full `text`. No other column is read.

    Null texts have length 0, and duplicate rows are counted. Empty input yields one row of zeros.
    """
    lengths = tokenizer.with_counts(documents.select("text"))
    counts = lengths.groupBy("n_tokens").count().toDF("length", "n_documents")
    counts, stats = materialize_with_totals(counts, longest=F.max("length"))
    all_lengths = documents.sparkSession.range(stats.get("longest", 0) + 1).toDF(
        "length"
    )
    histogram = (
        all_lengths.join(counts, "length", "left")
        .fillna(0)
        .withColumn("n_tokens", F.col("length") * F.col("n_documents"))
    )
    suffix_sums, totals = add_running_totals(
        histogram,
        F.desc("length"),
        documents_from="n_documents",
        tokens_from="n_tokens",
    )
    n_documents = totals["documents_from"]
    n_tokens = totals["tokens_from"]
    n_longer = F.col("documents_from") - F.col("n_documents")
    longer_tokens = F.col("tokens_from") - F.col("n_tokens")
    lost_tokens = longer_tokens - n_longer * F.col("length")
    table = suffix_sums.select(
        "length",
        "n_documents",
        n_longer.alias("n_longer"),
        longer_tokens.alias("longer_tokens"),
        F.try_divide(n_documents - n_longer, F.lit(n_documents)).alias("share_fitting"),
        (n_tokens - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
    )
    return LengthHistogram(table, n_documents, n_tokens)
