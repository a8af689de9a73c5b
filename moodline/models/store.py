"""Model persistence. Each save creates a new version, so readers of earlier ones are unaffected."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.text import Analyzer
from moodline.models.naive_bayes import Model, ModelConfig, ModelTotals
from moodline.operators.lookup import Size
from moodline.operators.ordering import add_row_index
from moodline.storage.versions import Version, Versions


def save_model(model: Model, location: str, term_ids: bool = False) -> None:
    """Publish the model as the next version at `location`."""
    with Versions(model.table.sparkSession, location).publish() as draft:
        write_model(model, draft, term_ids)


def load_model(spark: SparkSession, location: str, version: int | None = None) -> Model:
    """Load a saved model, defaulting to the latest version."""
    return read_model(Versions(spark, location).get(version))


def load_parameters(
    spark: SparkSession, location: str, version: int | None = None
) -> DataFrame:
    """Load `log_likelihood` and `log_prior` for each term and each `label` that has documents."""
    saved_version = Versions(spark, location).get(version)
    label_structs = (
        build_struct(
            label=label,
            log_likelihood=F.col("log_likelihoods")[label],
            log_prior=F.lit(log_prior).cast("double"),
        )
        for label, log_prior in saved_version.notes["log_priors"].items()
    )
    parameters = saved_version.read("terms").select(
        "*", F.inline(F.array(*label_structs))
    )
    return parameters.filter("log_prior IS NOT NULL").drop("tf_sums", "log_likelihoods")


def write_model(model: Model, draft: Version, term_ids: bool = False) -> None:
    """Write the term table, with the config, label IDs, priors and totals as metadata.

    If `term_ids` is set, also index the terms in code-point order. Scoring does not need this sort.
    """
    draft.write(
        add_row_index(model.terms, "term", "term_id") if term_ids else model.terms,
        "terms",
    )
    draft.notes.update(
        recipe=asdict(model.recipe),
        label_ids={
            label: label_id for label_id, label in enumerate(model.recipe.labels)
        },
        log_priors=model.log_priors,
        totals=asdict(model.totals),
        kept_size=asdict(model.kept_size),
    )


def read_model(version: Version) -> Model:
    """Read a model written by `write_model`."""
    metadata = version.notes
    settings = version.notes["recipe"]
    parsed = {
        "labels": tuple(settings["labels"]),
        "analyzer": Analyzer(**settings["analyzer"]),
    }
    config = ModelConfig(**(settings | parsed))
    totals = ModelTotals(**metadata["totals"])
    table = version.read("terms").select(
        "term",
        F.struct("df", "tf_sums").alias("saved"),
        F.col("idf").alias("saved_idf"),
    )
    return Model(config, totals, table, "saved", Size(**metadata["kept_size"]))
