"""Vocabulary and feature extraction queries for the training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.labels import label_id, label_name
from moodline.operators.corpus import analyze
from moodline.operators.features import (
    Vocabulary,
    sum_weights_by_term,
    build_sparse_vectors,
    count_terms,
    compute_term_statistics,
    compute_term_weights,
    with_idf,
)
from moodline.operators.ordering import add_row_index
from moodline.plans import inputs
from moodline.reports.corpus import (
    compute_corpus_sizes,
    compute_term_chi_square,
    build_label_dictionary,
    sweep_cutoffs,
)
from moodline.sources.datasets import load

MIN_DF_CUTOFFS = (1, 2, 4, 8, 16, 32, 64)


def _build_corpus_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Vocabulary]:
    corpus = inputs.stage_delivered_corpus(spark, data_dir, "row_id")
    return corpus, Vocabulary.build(corpus, corpus.count())


def _build_training_set_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    corpus, vocabulary = _build_corpus_and_vocabulary(spark, data_dir)
    indexed_vocabulary = vocabulary.numbered()
    texts = corpus.select("row_id", label_id().alias("label_id"), "terms")
    vector_size = F.lit(vocabulary.size.n_rows).cast("bigint").alias("vector_size")
    columns = ("row_id", "label_id", vector_size, "term_ids", "weights")
    return (
        inputs.publish_scratch_table(
            build_sparse_vectors(texts, indexed_vocabulary).select(*columns)
        ),
        indexed_vocabulary.terms,
    )


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the full training vocabulary in code-point order and store it as a table."""
    term_counts = count_terms(analyze(inputs.load_delivered_documents(spark, data_dir)))
    indexed_terms = add_row_index(term_counts, "term", "term_id")
    return inputs.publish_scratch_table(
        indexed_terms.select("term", "term_id", "n_occurrences")
    )


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF of terms that meet the minimum document frequency."""
    n_docs = inputs.load_delivered_documents(spark, data_dir, spread=False).count()
    term_stats = compute_term_statistics(
        analyze(inputs.load_delivered_documents(spark, data_dir))
    )
    return (
        with_idf(term_stats, n_docs)
        .filter("idf IS NOT NULL")
        .select("term", "df", "idf")
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each retained term in each training document."""
    corpus, vocabulary = _build_corpus_and_vocabulary(spark, data_dir)
    term_weights = compute_term_weights(
        corpus.select("row_id", "terms"), vocabulary.kept("idf"), "term"
    )
    return term_weights.select("row_id", F.inline("features"))


def training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set, one labelled sparse vector per document, and store it as a table."""
    vectors, _ = _build_training_set_and_dictionary(spark, data_dir)
    return vectors


def decode_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored training vectors into terms and sum the weights per label and term."""
    vectors, dictionary = _build_training_set_and_dictionary(spark, data_dir)
    return sum_weights_by_term(
        vectors.withColumn("label", label_name()), dictionary, "label"
    )


def message_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as a sparse vector in the feature space of the training corpus."""
    vocabulary = inputs.build_delivered_vocabulary(spark, data_dir).numbered()
    return build_sparse_vectors(analyze(inputs.messages(spark, data_dir)), vocabulary)


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label dictionary with document counts and smoothed priors."""
    return build_label_dictionary(
        inputs.load_delivered_documents(spark, data_dir, spread=False)
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training corpus's documents, distinct IDs, vocabulary terms and retained terms."""
    n_rows = F.lit(load(spark, data_dir, "corpus_docs", spread=False).count()).cast(
        "bigint"
    )
    sizes = compute_corpus_sizes(*_build_corpus_and_vocabulary(spark, data_dir))
    return sizes.select(n_rows.alias("n_rows"), "*")


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and corpus coverage across minimum document frequency cutoffs."""
    return sweep_cutoffs(*_build_corpus_and_vocabulary(spark, data_dir), MIN_DF_CUTOFFS)


def term_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic between each retained term and the label."""
    return compute_term_chi_square(inputs.load_delivered_documents(spark, data_dir))
