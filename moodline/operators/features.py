"""Vocabulary building and TF-IDF feature extraction."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.parsing import evaluate_once
from moodline.operators.corpus import (
    explode_distinct_terms,
    explode_terms,
    columns_except,
)
from moodline.operators.lookup import Lookup, Size
from moodline.operators.ordering import add_row_index
from moodline.storage.scratch import materialize_with_totals

MIN_DF = 4


def count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_occurrences`, grouped by `term` and any additional `keys`."""
    terms = texts.select(*keys, F.explode("terms").alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("n_occurrences"))


def compute_term_statistics(corpus: DataFrame) -> DataFrame:
    """Compute `df` (the number of distinct `doc_id`s) and `n_occurrences` for each `term`.

    Aggregating by term and ID first avoids skew from frequent terms or frequent IDs.
    """
    return (
        count_terms(corpus, "doc_id")
        .groupBy("term")
        .agg(F.count("*").alias("df"), F.sum("n_occurrences").alias("n_occurrences"))
    )


def build_postings(
    new_docs: DataFrame, existing_docs: DataFrame | None, *aggregates: Column
) -> DataFrame:
    """Return one row per `term` and `doc_id` in `new_docs`, with any additional `aggregates`.

    `is_new` is true if the pair increases the term's df, meaning no existing document with that ID
    contains the term. Existing documents are shuffled only if their ID appears in `new_docs`.
    """
    documents = new_docs.withColumn("is_new", F.lit(True))
    if existing_docs is not None:
        ids = Lookup.store(new_docs.select("doc_id").distinct(), "doc_id")
        matched = ids.join(
            existing_docs.select("doc_id", "terms", F.lit(False).alias("is_new"))
        )
        documents = documents.unionByName(matched, allowMissingColumns=True)
    return (
        explode_distinct_terms(documents)
        .groupBy("term", "doc_id")
        .agg(
            F.bool_and("is_new").alias("is_new"),
            F.bool_or("is_new").alias("in_new"),
            *aggregates,
        )
        .filter("in_new")
        .drop("in_new")
    )


def with_idf(statistics: DataFrame, n_docs: int, min_df: int = MIN_DF) -> DataFrame:
    """Add `idf` as the raw ratio `n_docs / df`; null for terms below `min_df`."""
    return statistics.withColumn(
        "idf", F.when(F.col("df") >= min_df, n_docs / F.col("df"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """All terms in a corpus, with columns `term`, `df`, `n_occurrences`, `idf` (null if pruned)."""

    terms: DataFrame
    size: Size
    kept_size: Size

    @classmethod
    def build(
        cls, corpus: DataFrame, n_docs: int, min_df: int = MIN_DF
    ) -> "Vocabulary":
        """Build a vocabulary from `n_docs` documents, marking terms below `min_df` as pruned."""
        terms, totals = materialize_with_totals(
            with_idf(compute_term_statistics(corpus), n_docs, min_df),
            size=Size.aggregate("term"),
            kept_size=Size.aggregate("term", F.col("idf").isNotNull()),
        )
        return cls(terms, Size(**totals["size"]), Size(**totals["kept_size"]))

    def numbered(self) -> "Vocabulary":
        """Return a copy with a zero-based `term_id` assigned in code-point order."""
        return replace(self, terms=add_row_index(self.terms, "term", "term_id"))

    def kept(self, *columns: str) -> Lookup:
        """Return a lookup of the given columns, excluding pruned terms."""
        table = self.terms.filter("idf IS NOT NULL").select("term", *columns)
        return Lookup(table, "term", self.kept_size)

    def whole(self, *columns: str) -> Lookup:
        """Return a lookup of the given columns, including pruned terms."""
        return Lookup(self.terms.select("term", *columns), "term", self.size)


def compute_term_weights(
    texts: DataFrame, term_lookup: Lookup, *fields: str
) -> DataFrame:
    """Replace `terms` with a `features` array, counting unknown and pruned terms in `n_unknown`.

    There is one feature per distinct kept term, with `n_occurrences`, `tf`, `weight` and the given
    `fields` of `term_lookup`, which also supplies `idf`. The first field must uniquely identify the
    term and is the array's sort key. Only kept terms count in the denominator of tf.

    The other columns of `texts` must form a unique key. One row per text is shuffled.
    """
    keys = columns_except(texts, "terms")
    term_struct = F.when(F.col("idf").isNotNull(), F.struct(*fields, "idf"))
    grouped = (
        term_lookup.join(explode_terms(term_lookup.staged(texts)), "left")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(term_struct)).alias("known"),
            (F.count("term") - F.count("idf")).alias("n_unknown"),
        )
    )

    # Run-length encode the sorted array: term counts are the gaps between consecutive run ends.
    def get_run_end(term: Column, index: Column) -> Column:
        return F.when(
            ~F.get("known", index + 1)[fields[0]].eqNullSafe(term[fields[0]]), index
        )

    def build_feature(end: Column, run_index: Column) -> Column:
        term = F.get("known", end)
        n_occurrences = (
            end - F.coalesce(F.get("ends", run_index - 1), F.lit(-1))
        ).cast("bigint")
        tf = n_occurrences / F.size("known")
        values = {name: term[name] for name in fields}
        return build_struct(
            **values, n_occurrences=n_occurrences, tf=tf, weight=tf * term["idf"]
        )

    return (
        grouped.withColumn(
            "ends", evaluate_once(F.array_compact(F.transform("known", get_run_end)))
        )
        .withColumn("features", evaluate_once(F.transform("ends", build_feature)))
        .select(*keys, "features", "n_unknown")
    )


def build_sparse_vectors(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per text, with ascending `term_ids`, their `weights`, and `n_unknown`.

    The vocabulary must have `term_id`s. A text without kept terms gets two empty arrays.
    """
    return compute_term_weights(
        texts, vocabulary.kept("term_id", "idf"), "term_id"
    ).select(
        *columns_except(texts, "terms"),
        F.col("features.term_id").alias("term_ids"),
        F.col("features.weight").alias("weights"),
        "n_unknown",
    )


def sum_weights_by_term(
    vectors: DataFrame, dictionary: DataFrame, *keys: str
) -> DataFrame:
    """Sum sparse vectors grouped by `keys`, and map each `term_id` to its term via `dictionary`.

    Returns `term`, `n_vectors` and `total_weight`. Aggregating before the join avoids skew from
    frequent terms.
    """
    entries = F.inline(F.arrays_zip("term_ids", "weights")).alias("term_id", "weight")
    return (
        vectors.select(*keys, entries)
        .groupBy(*keys, "term_id")
        .agg(F.count("*").alias("n_vectors"), F.sum("weight").alias("total_weight"))
        .join(dictionary, "term_id")
        .select(*keys, "term", "n_vectors", "total_weight")
    )
