"""Update a fitted model with new labelled documents, or adapt it to unlabelled messages."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct, total
from moodline.functions.labels import has_label, struct_by_label
from moodline.models.naive_bayes import Model, TrainingStatistics, fit
from moodline.models.scoring import Scorer
from moodline.models.training import count_documents_by_label
from moodline.operators.corpus import (
    explode_distinct_terms,
    explode_terms,
    columns_except,
)
from moodline.operators.features import build_postings
from moodline.operators.lookup import Lookup, Size
from moodline.session import run_concurrently
from moodline.storage.scratch import IterationScratch, cached, materialize_with_totals


def rare_postings(model: Model, corpus: DataFrame) -> DataFrame:
    """Return (`term`, `doc_key`) postings for the terms pruned from the model's vocabulary."""
    postings = model.kept("df").join(
        explode_distinct_terms(corpus.select("doc_key", "terms")), "left"
    )
    return postings.filter("df IS NULL").select("term", "doc_key")


def add_documents(
    model: Model, existing_docs: DataFrame, postings: DataFrame, new_docs: DataFrame
) -> Model:
    """Incrementally update a model of `existing_docs`, equivalent to retraining on both corpora.

    Both corpora must be analysed and have unique `doc_key`s. Existing documents are scanned, but
    only shuffled if their `doc_id` reappears (to avoid double-counting document frequency) or they
    contain a term that has just reached `min_df` (which changes their tf values). The latter are
    found through `postings`, the `rare_postings` of the existing documents.
    """
    labels = model.recipe.labels
    new_doc_counts, (terms, vocabulary, promoted_terms) = run_concurrently(
        new_docs.sparkSession,
        lambda: new_docs.select(count_documents_by_label(labels)).first()[0],
        lambda: _grow_vocabulary(model, existing_docs, new_docs),
    )
    affected_keys = promoted_terms.join(postings).select("doc_key").distinct()
    affected_docs = (
        Lookup.store(affected_keys, "doc_key")
        .join(existing_docs)
        .withColumn("is_known", F.lit(True))
    )
    delta_docs = affected_docs.unionByName(
        new_docs.withColumn("is_known", F.lit(False))
    )

    def compute_tf(in_vocabulary: Column) -> Column:
        doc_length = F.count_if(in_vocabulary).over(Window.partitionBy("doc_key"))
        return F.when(
            in_vocabulary, 1 / doc_length if model.recipe.divides_by_length else 1.0
        ).otherwise(0.0)

    delta_by_label = struct_by_label(
        lambda label: F.when(has_label(label), F.col("change")), labels
    )
    tf_deltas = (
        vocabulary.join(explode_terms(delta_docs))
        .withColumn(
            "change",
            compute_tf(F.lit(True)) - compute_tf(F.col("is_known") & F.col("was_kept")),
        )
        .select("term", delta_by_label.alias("tf_sums"))
    )
    label_docs = {
        label: n + new_doc_counts[label] for label, n in model.totals.label_docs.items()
    }
    return _refit(model, terms, tf_deltas, label_docs)


def adapt_to_messages(model: Model, texts: DataFrame, iterations: int = 5) -> Model:
    """Run expectation-maximization: assign soft labels to unlabelled texts, refit, and repeat.

    `texts` must be materialized, with `terms` and a unique key. They are shuffled once; after that,
    only per-term sums are shuffled. The vocabulary and idf values stay fixed. Each refit starts
    from the labelled statistics, so soft labels do not accumulate across iterations.
    """
    if not model.recipe.divides_by_length:
        raise ValueError(
            "only models with a tf-idf weighting can be adapted to messages"
        )
    labels = model.recipe.labels
    base_totals = model.totals
    scores = {label: F.col(f"score_{label}") for label in labels}
    max_score = F.greatest(*scores.values())
    odds = {
        label: F.coalesce(F.exp(score - max_score), F.lit(0.0))
        for label, score in scores.items()
    }
    soft_tf = struct_by_label(
        lambda label: odds[label] / sum(odds.values()) / F.col("n_known"), labels
    )

    current_model, scratch = model, IterationScratch()
    with cached(texts, *columns_except(texts, "terms")) as cached_texts:
        for _ in range(iterations):
            with scratch.next():
                scored = (
                    Scorer(current_model)
                    .score(cached_texts, keep=["terms"])
                    .filter("n_known > 0")
                )
                tf_deltas = explode_terms(
                    scored.select("terms", soft_tf.alias("tf_sums"))
                )
                current_model = _refit(
                    model, model.terms, tf_deltas, base_totals.label_docs
                )
            # Each text's tf values sum to 1, so a label's tf delta equals its document count delta.
            label_docs = {
                label: n
                + current_model.totals.label_tf[label]
                - base_totals.label_tf[label]
                for label, n in base_totals.label_docs.items()
            }
            current_model = replace(
                current_model,
                totals=replace(current_model.totals, label_docs=label_docs),
            )
    return current_model


def _grow_vocabulary(
    model: Model, existing_docs: DataFrame, new_docs: DataFrame
) -> tuple[DataFrame, Lookup, Lookup]:
    """Return all terms with updated `df`, plus lookups of the vocabulary and its new additions."""
    doc_freq_deltas = (
        build_postings(new_docs, existing_docs)
        .groupBy("term")
        .agg(F.count_if("is_new").alias("gain"))
    )
    in_vocabulary = F.col("df") >= model.recipe.min_df
    is_promoted = in_vocabulary & ~F.col("was_kept")
    terms, sizes = materialize_with_totals(
        model.terms.join(doc_freq_deltas, "term", "full").select(
            "term",
            (F.zeroifnull("df") + F.zeroifnull("gain")).alias("df"),
            F.col("idf").isNotNull().alias("was_kept"),
            "tf_sums",
        ),
        kept=Size.aggregate("term", in_vocabulary),
        promoted=Size.aggregate("term", is_promoted),
    )
    vocabulary = Lookup(
        terms.filter(in_vocabulary).select("term", "was_kept"),
        "term",
        Size(**sizes["kept"]),
    )
    promoted_terms = Lookup(
        terms.filter(is_promoted).select("term"), "term", Size(**sizes["promoted"])
    )
    return terms, vocabulary, promoted_terms


def _refit(
    model: Model, terms: DataFrame, tf_deltas: DataFrame, label_docs: Mapping[str, int]
) -> Model:
    """Refit the model after adding the `tf_sums` in `tf_deltas` to those in `terms`."""
    tf_sums = struct_by_label(
        lambda label: total(F.col("tf_sums")[label]), model.recipe.labels
    )
    term_stats = (
        terms.select("term", "df", "tf_sums")
        .unionByName(tf_deltas, allowMissingColumns=True)
        .groupBy("term")
        .agg(build_struct(df=F.max("df"), tf_sums=tf_sums).alias("statistics"))
        .filter("statistics.df > 0")
    )
    return fit(
        term_stats, [TrainingStatistics(model.recipe, label_docs, "statistics")]
    )[0]
