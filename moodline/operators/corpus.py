"""Operators for building a tokenized training corpus from labelled documents."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.labels import LABELS, filter_allowed_topics
from moodline.functions.parsing import evaluate_once
from moodline.functions.text import ENGLISH, Analyzer
from moodline.storage.scratch import materialize


def filter_labelled_documents(
    documents: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Keep documents with an allowed label in `topics`, using the first match as `label`."""
    return (
        documents.withColumn("kept_topics", filter_allowed_topics("topics", labels))
        .withColumn("label", F.get("kept_topics", 0))
        .filter("label IS NOT NULL")
        .drop("topics")
    )


def analyze(texts: DataFrame, analyzer: Analyzer = ENGLISH) -> DataFrame:
    """Replace `body` with the `terms` array produced by the analyzer."""
    return texts.select(*columns_except(texts, "body"), _body_terms_expr(analyzer))


@cache
def _body_terms_expr(analyzer: Analyzer) -> Column:
    """Build the `terms` expression, cached to avoid rebuilding hundreds of nodes per micro-batch."""
    return evaluate_once(analyzer(F.col("body"))).alias("terms")


def stage_corpus(documents: DataFrame, analyzer: Analyzer = ENGLISH) -> DataFrame:
    """Tokenize and materialize documents for reuse across training passes.

    Adds a unique `doc_key`, as rows that share a `doc_id` are still separate documents.
    """
    tokenized = analyze(documents, analyzer)
    return materialize(tokenized.withColumn("doc_key", F.monotonically_increasing_id()))


def group_by_doc_id(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per `doc_id`, with a `shares_id` duplicate flag and any `aggregates`."""
    return documents.groupBy("doc_id").agg(
        (F.count("*") > 1).alias("shares_id"), *aggregates
    )


def flag_duplicate_ids(documents: DataFrame, id_stats: DataFrame) -> DataFrame:
    """Add the `shares_id` flag from `group_by_doc_id`. Null IDs count as a single duplicate ID.

    The number of duplicate IDs grows with the corpus, so Spark chooses the join strategy. They are
    materialized first so that Spark knows their size and can split skewed keys across tasks.
    """
    duplicate_ids = materialize(
        id_stats.filter("shares_id").select("doc_id", "shares_id")
    )
    flagged = documents.join(duplicate_ids, "doc_id", "left")
    return flagged.withColumn(
        "shares_id", F.coalesce("shares_id", F.col("doc_id").isNull())
    )


def explode_terms(texts: DataFrame) -> DataFrame:
    """Explode `terms` into one `term` row per occurrence. Texts without terms get a null `term`."""
    return texts.select(
        *columns_except(texts, "terms"), F.explode_outer("terms").alias("term")
    )


def explode_distinct_terms(texts: DataFrame) -> DataFrame:
    """Explode `terms` into one row per text and distinct `term`."""
    distinct_term = F.explode(F.array_distinct("terms"))
    return texts.select(*columns_except(texts, "terms"), distinct_term.alias("term"))


def columns_except(frame: DataFrame, *excluded: str) -> list[str]:
    """Return the DataFrame's column names, except those in `excluded`."""
    return [name for name in frame.columns if name not in excluded]
