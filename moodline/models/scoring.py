"""Naive Bayes scoring, using one join to look up term scores and one aggregation per text."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import complex_literal, alias_columns, build_struct
from moodline.functions.labels import best_label
from moodline.models.naive_bayes import Model
from moodline.operators.corpus import analyze, explode_terms, columns_except
from moodline.operators.lookup import Lookup, Size
from moodline.storage.scratch import materialize


class Scorer:
    """Labels texts with one model, or with several that have the same labels and analyzer.

    A text is identified by all its columns but `terms` and those in `keep`. Rows that agree in
    them are copies of one text: they give one row, which counts them in `n_copies`. A text's terms
    are summed where the text lies, so only one row per text is shuffled.
    """

    def __init__(self, *models: Model):
        if len({(model.recipe.labels, model.recipe.analyzer) for model in models}) != 1:
            raise ValueError("a scorer needs models with the same labels and analyzer")
        self._models = models
        self._recipe = models[0].recipe
        self._evidence = _evidence(models)

    def prepared(self) -> "Scorer":
        """Materialize the term score lookup for reuse across streaming micro-batches."""
        self._evidence = replace(
            self._evidence, table=materialize(self._evidence.table)
        )
        return self

    def classify(self, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Tokenize each text's raw `body`, then apply `score`."""
        return self.score(
            self._evidence.staged(analyze(texts, self._recipe.analyzer)), keep=keep
        )

    def score(
        self, texts: DataFrame, model_index: Column | int = 0, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Add `n_known`, a `score_LABEL` per label, and the predicted `sentiment` to each text.

        `model_index` selects the model, as a constant or an expression over the text's columns.
        `keep` lists large columns to pass through, such as `terms`.
        """
        scored = self.score_each(texts, {"result": model_index}, keep)
        return scored.select(*columns_except(scored, "result"), "result.*")

    def score_each(
        self,
        texts: DataFrame,
        model_indices: Mapping[str, Column | int],
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Score with several models in one pass, adding a struct column per `model_indices` key."""
        keys = columns_except(texts, "terms", *keep)
        if not keys:
            raise ValueError("texts need a column that identifies them")
        is_first = F.coalesce("position", F.lit(0)) == 0
        exploded = texts.select(
            "*", F.posexplode_outer("terms").alias("position", "term")
        ).select(
            *keys,
            "term",
            is_first.alias("is_first"),
            *(F.when(is_first, F.col(name)).alias(name) for name in keep),
        )
        return (
            self._evidence.join(exploded, "left")
            .groupBy(*keys)
            .agg(
                *(F.get(F.collect_set(name), 0).alias(name) for name in keep),
                F.count_if("is_first").alias("n_copies"),
                *(
                    self._scores(F.lit(index)).alias(name)
                    for name, index in model_indices.items()
                ),
            )
            .withColumns(
                {name: self._with_sentiment(F.col(name)) for name in model_indices}
            )
        )

    def _scores(self, model_index: Column) -> Column:
        labels = self._recipe.labels
        term_scores = {
            label: F.col(f"evidence_{i}")[model_index] for i, label in enumerate(labels)
        }
        n_known = F.count(term_scores[labels[0]])
        n_copies = F.count_if("is_first")
        is_normalized = [model.recipe.divides_by_length for model in self._models]
        divisor = F.when(
            complex_literal(is_normalized, "array<boolean>")[model_index], n_known
        ).otherwise(n_copies)

        def score_label(label: str) -> Column:
            priors = complex_literal(
                [model.log_priors[label] for model in self._models], "array<double>"
            )
            likelihood = F.coalesce(
                F.try_divide(F.sum(term_scores[label]), divisor), F.lit(0.0)
            )
            return priors[model_index] + likelihood

        scores = {f"score_{label}": score_label(label) for label in labels}
        return build_struct(n_known=(n_known / n_copies).cast("bigint"), **scores)

    def _with_sentiment(self, result: Column) -> Column:
        scores = {label: result[f"score_{label}"] for label in self._recipe.labels}
        return result.withField("sentiment", best_label(scores))


def filter_known_terms(texts: DataFrame, model: Model) -> DataFrame:
    """Remove unknown and pruned terms from each text's `terms`. Order is not preserved."""
    lookup = model.kept("df")
    return (
        lookup.join(explode_terms(lookup.staged(texts)), "left")
        .groupBy(*columns_except(texts, "terms"))
        .agg(
            F.collect_list(F.when(F.col("df").isNotNull(), F.col("term"))).alias(
                "terms"
            )
        )
    )


def _evidence(models: Sequence[Model]) -> Lookup:
    """Build a lookup of each term's score per occurrence, before length normalization.

    Each label has an `evidence_N` array with one entry per model, null if the model prunes the
    term. The schema is flat because optimizing nested structs for dozens of models is too slow.
    """
    labels = models[0].recipe.labels
    sizes_by_table = {model.table: model.kept_size for model in models}

    def select_term_scores(table: DataFrame) -> DataFrame:
        table_models = {
            i: model for i, model in enumerate(models) if model.table is table
        }
        is_kept = F.coalesce(
            *(model.idf for model in table_models.values())
        ).isNotNull()
        score_columns = (
            (model.idf * model.log_likelihood(label)).alias(
                f"entry_{label_index}_{model_index}"
            )
            for model_index, model in table_models.items()
            for label_index, label in enumerate(labels)
        )
        return table.filter(is_kept).select("term", *score_columns)

    scores, *others = map(select_term_scores, sizes_by_table)
    if others:
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), others, scores
        )
        aggregates = (
            F.max(name).alias(name) for name in columns_except(unioned, "term")
        )
        scores = unioned.groupBy("term").agg(*aggregates)
    score_arrays = {
        f"evidence_{label_index}": F.array(
            *(f"entry_{label_index}_{i}" for i in range(len(models)))
        )
        for label_index in range(len(labels))
    }
    size = sum(sizes_by_table.values(), Size())
    n_values = len(labels) * (len(models) + 2)
    return Lookup(
        scores.select("term", *alias_columns(score_arrays)), "term", size, n_values
    )
