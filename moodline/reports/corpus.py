"""Data quality, label and vocabulary statistics for a training corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct, sums, total
from moodline.functions.labels import LABEL_COUNTS, LABELS, has_label, label_counts
from moodline.operators.corpus import analyze, explode_distinct_terms, explode_terms
from moodline.operators.features import MIN_DF, Vocabulary
from moodline.operators.summaries import aggregate_to_rows


def audit_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add XML record counts by outcome to each `file_path`. Counts are null unless `is_read`."""
    is_valid = F.col("reason").isNull()
    conditions = {
        "n_records": F.lit(True),
        "n_quarantined": ~is_valid,
        "n_unlabelled": is_valid & F.col("label").isNull(),
        **{f"n_{label}": is_valid & has_label(label) for label in reversed(LABELS)},
    }
    counts = records.groupBy("file_path").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    counts_if_read = {
        name: F.when(F.col("is_read"), F.zeroifnull(name)) for name in conditions
    }
    return files.join(counts, "file_path", "left").withColumns(counts_if_read)


def build_label_dictionary(
    documents: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return the id, document counts and smoothed log prior of each label in `kept_topics`."""
    n_docs = {label: F.count_if(has_label(label)) for label in labels}
    smoothed_total = sum(F.when(n > 0, n + 1).otherwise(0) for n in n_docs.values())
    entries = (
        build_struct(
            label=label,
            label_id=labels.index(label),
            n_listed=F.count_if(F.array_contains("kept_topics", label)),
            n_docs=n,
            log_prior=F.when(n > 0, F.ln((n + 1) / smoothed_total)),
        )
        for label, n in n_docs.items()
    )
    return aggregate_to_rows(documents, entries).filter("n_listed > 0")


def compute_corpus_sizes(corpus: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row of document, id, term and vocabulary counts for a staged corpus."""
    return (
        vocabulary.kept("df")
        .join(explode_terms(corpus), "left")
        .groupBy("doc_key", "doc_id")
        .agg(F.count("term").alias("length"), F.count("df").alias("n_known"))
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct("doc_id").alias("n_doc_ids"),
            total("length").alias("n_occurrences"),
            F.lit(vocabulary.size.n_rows).cast("bigint").alias("n_vocabulary"),
            F.lit(vocabulary.kept_size.n_rows).cast("bigint").alias("n_kept_terms"),
            F.count_if(F.col("n_known") == 0).alias("n_featureless"),
        )
    )


def sweep_cutoffs(
    corpus: DataFrame, vocabulary: Vocabulary, cutoffs: Sequence[int]
) -> DataFrame:
    """Count retained terms, their occurrences and featureless documents for each `min_df`."""
    documents = (
        vocabulary.whole("df")
        .join(explode_terms(corpus), "left")
        .groupBy("doc_key")
        .agg(F.zeroifnull(F.max("df")).alias("highest_df"))
    )

    def build_cutoff_stats(min_df: int) -> Column:
        is_retained = F.col("df") >= min_df
        return build_struct(
            min_df=min_df,
            n_terms=F.count_if(is_retained),
            n_occurrences=total("n_occurrences", is_retained),
            n_featureless=F.count_if(F.col("highest_df") < min_df),
        )

    terms_and_documents = vocabulary.terms.unionByName(
        documents, allowMissingColumns=True
    )
    return aggregate_to_rows(terms_and_documents, map(build_cutoff_stats, cutoffs))


def compute_term_chi_square(documents: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Compute document counts by label and `chi_square` for each term that meets `min_df`."""
    n_positive, n_negative = (
        float(n or 0) for n in documents.agg(*label_counts("label")).first()
    )
    n_docs = n_positive + n_negative
    n_with_term = F.col("n_positive") + F.col("n_negative")
    determinant = F.col("n_positive") * n_negative - F.col("n_negative") * n_positive
    chi_square = F.try_divide(
        determinant * determinant * n_docs,
        n_with_term * (n_docs - n_with_term) * n_positive * n_negative,
    )
    return (
        explode_distinct_terms(analyze(documents))
        .groupBy("term", "doc_id")
        .agg(*label_counts("label"))
        .groupBy("term")
        .agg(F.count("*").alias("df"), *sums(*LABEL_COUNTS))
        .filter(F.col("df") >= min_df)
        .select("term", *LABEL_COUNTS, chi_square.alias("chi_square"))
    )
