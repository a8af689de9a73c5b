"""Training by aggregation: one pass counts document frequencies, a second sums term frequencies.

Several models can be trained in the same two passes. Each adds a few columns but no rows.
A preliminary pass over only IDs and labels counts the documents and finds duplicate IDs.
"""

import json
from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from moodline.functions.aggregates import alias_columns, build_struct, total
from moodline.functions.labels import has_label, struct_by_label
from moodline.models.naive_bayes import (
    DEFAULT_CONFIG,
    Model,
    ModelConfig,
    TrainingStatistics,
    fit,
)
from moodline.operators.corpus import (
    explode_distinct_terms,
    group_by_doc_id,
    flag_duplicate_ids,
    explode_terms,
    stage_corpus,
)
from moodline.operators.lookup import Lookup, Size
from moodline.storage.scratch import materialize_split


def train(documents: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> Model:
    """Fit a model to documents with `doc_id`, `label` and `body`."""
    corpus = stage_corpus(documents.select("doc_id", "label", "body"), config.analyzer)
    return train_models(corpus, [config])[0]


def train_models(
    corpus: DataFrame,
    configs: Sequence[ModelConfig] = (DEFAULT_CONFIG,),
    subsets: Sequence[Column] = (),
) -> list[Model]:
    """Fit one model per config and subset of a corpus from `stage_corpus`, ordered by config first.

    Each subset is a filter condition; the default is a single subset of all documents. The configs
    must have the same labels and use the analyzer the corpus was staged with. To reuse documents
    across training runs, apply `flag_duplicate_ids` beforehand and that step is skipped here.
    """
    labels = configs[0].labels
    flags = {f"subset_{i}": subset for i, subset in enumerate(subsets or [F.lit(True)])}
    id_flags = ["shares_id"] if "shares_id" in corpus.columns else []
    documents = corpus.select(
        "doc_key", "doc_id", "label", "terms", *id_flags, *alias_columns(flags)
    )
    label_counts, flagged = _count_labels(documents, flags, labels)
    term_lookup, pruned = _count_document_frequencies(
        flagged, flags, min(config.min_df for config in configs)
    )

    tf_exprs, columns, statistics = {}, {}, []
    for config, flag in product(configs, flags):
        name = f"{flag}_{config.weighting}_{config.min_df}"
        statistics.append(TrainingStatistics(config, label_counts[flag], name))
        if name not in columns:
            tf_exprs[name] = _tf_per_occurrence(config, flag)
            columns[name] = build_struct(df=F.col(f"{flag}_df"), tf_sums=F.col(name))

    # Shuffle numeric term IDs instead of strings. Pruned terms have no tf and are not shuffled.
    tf_sums = (
        term_lookup.join(explode_terms(documents))
        .groupBy("doc_key", "label", *flags)
        .agg(F.collect_list("term_no").alias("term_nos"), *alias_columns(tf_exprs))
        .select(F.explode("term_nos").alias("term_no"), "label", *tf_exprs)
        .groupBy("term_no")
        .agg(*(_sums_by_label(name, labels).alias(name) for name in tf_exprs))
    )
    # The join key is unique on both sides, so there is no skew and a hash join avoids the sort.
    joined = tf_sums.join(term_lookup.table.hint("shuffle_hash"), "term_no")
    zero_tf = dict.fromkeys(tf_exprs, struct_by_label(lambda _: F.lit(0.0), labels))
    term_stats = joined.unionByName(pruned.withColumns(zero_tf)).select(
        "term", *alias_columns(columns)
    )
    return fit(term_stats, statistics)


def count_documents_by_label(
    labels: Sequence[str], condition: Column | bool = True
) -> Column:
    """Build a struct with the number of rows matching `condition` for each `label`."""
    return struct_by_label(
        lambda label: F.count_if(has_label(label) & condition), labels
    )


def _sums_by_label(column: str, labels: Sequence[str]) -> Column:
    return struct_by_label(lambda label: total(column, has_label(label)), labels)


def _tf_per_occurrence(config: ModelConfig, flag: str) -> Column:
    """Compute each occurrence's contribution to tf; null for documents outside the subset."""
    length = F.count_if(F.col(f"{flag}_df") >= config.min_df)
    return F.when(
        F.col(flag), F.try_divide(F.lit(1), length) if config.divides_by_length else 1.0
    )


def _count_labels(
    documents: DataFrame, flags: Collection[str], labels: Sequence[str]
) -> tuple[dict, DataFrame]:
    """Count each subset's documents by label, adding `shares_id` in the same pass if missing."""
    counts = (
        count_documents_by_label(labels, F.col(flag)).alias(flag) for flag in flags
    )
    if "shares_id" in documents.columns:
        return documents.select(*counts).first().asDict(recursive=True), documents

    def sum_label_counts(flag: str) -> Column:
        return struct_by_label(lambda label: total(F.col(flag)[label]), labels).alias(
            flag
        )

    observation = Observation()
    label_counts = F.to_json(F.struct(*map(sum_label_counts, flags))).alias(
        "label_docs"
    )
    id_stats = group_by_doc_id(documents, *counts).observe(observation, label_counts)
    flagged = flag_duplicate_ids(documents, id_stats)
    return json.loads(observation.get["label_docs"]), flagged


def _count_document_frequencies(
    documents: DataFrame, flags: Collection[str], min_df: int
) -> tuple[Lookup, DataFrame]:
    """Compute each term's document frequency per subset and assign it an arbitrary `term_no`.

    Returns a lookup of the terms that reach `min_df` in any subset, and the pruned terms.
    Documents with a unique ID are counted map-side. Only those with a duplicate ID are shuffled
    by term and ID, so that each ID counts once.
    """
    duplicate_id = F.when(F.col("shares_id"), F.col("doc_id")).alias("shared_id")

    def count_distinct_ids(n_docs: Column) -> Column:
        return F.when(F.col("shares_id"), F.least(n_docs, F.lit(1))).otherwise(n_docs)

    doc_freqs = {f"{flag}_df": F.sum(count_distinct_ids(F.col(flag))) for flag in flags}
    meets_min_df = F.array_max(F.array(*doc_freqs)) >= min_df
    kept_terms, pruned_terms, totals = materialize_split(
        explode_distinct_terms(documents)
        .groupBy("term", "shares_id", duplicate_id)
        .agg(*(F.count_if(flag).alias(flag) for flag in flags))
        .groupBy("term")
        .agg(*alias_columns(doc_freqs))
        .withColumn("term_no", F.monotonically_increasing_id()),
        meets_min_df,
        size=Size.aggregate("term", meets_min_df),
    )
    return Lookup(kept_terms, "term", Size(**totals["size"])), pruned_terms
