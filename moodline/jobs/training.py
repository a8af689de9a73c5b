"""Jobs that train and save models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.models.adaptation import add_documents, rare_postings
from moodline.models.naive_bayes import DEFAULT_CONFIG, Model, ModelConfig
from moodline.models.store import read_model, save_model, write_model
from moodline.models.training import train_models
from moodline.operators.corpus import analyze, stage_corpus
from moodline.session import run_concurrently
from moodline.sources import xml_corpus
from moodline.sources.xml_records import filter_labelled_records, filter_invalid_records
from moodline.storage.scratch import scratch_scope
from moodline.storage.versions import Version, Versions, publish_table


@scratch_scope()
def train_from_folder(
    spark: SparkSession,
    folder: str,
    model: str,
    quarantine: str,
    recipe: ModelConfig = DEFAULT_CONFIG,
    term_ids: bool = True,
) -> None:
    """Train and save a model on the XML corpus in `folder`, quarantining invalid records."""
    records = stage_corpus(
        xml_corpus.read_folder(spark, folder, recipe.labels), recipe.analyzer
    )
    (trained_model,), _ = run_concurrently(
        spark,
        lambda: train_models(filter_labelled_records(records), [recipe]),
        lambda: publish_table(filter_invalid_records(records), quarantine),
    )
    save_model(trained_model, model, term_ids)


@scratch_scope()
def update_model(
    documents: DataFrame,
    location: str,
    recipe: ModelConfig = DEFAULT_CONFIG,
    **notes: object,
) -> None:
    """Incrementally train a saved model on documents with `row_id`, `doc_id`, `label` and `body`.

    The first call trains a new model using `recipe`. Each version stores the term lists of the
    documents it added, so no body is analysed twice. Previously ingested `row_id`s are skipped.
    """
    versions = Versions(documents.sparkSession, location)
    batch = documents.select(
        F.col("row_id").alias("doc_key"), "doc_id", "label", "body"
    )
    previous = versions.current
    if previous and "postings" not in previous.notes["tables"]:
        raise ValueError(
            f"the model at {location} was saved without the state that updates need"
        )
    with versions.publish(**notes) as draft:
        if previous is None:
            draft.write(analyze(batch, recipe.analyzer), "documents")
            write_updatable_model(
                train_models(draft.read("documents"), [recipe])[0], draft
            )
            return
        model, existing_docs = read_model(previous), previous.read("documents")
        new_docs = batch.join(
            existing_docs.join(batch, "doc_key", "semi"), "doc_key", "anti"
        )
        draft.write(analyze(new_docs, model.recipe.analyzer), "documents")
        model = add_documents(
            model, existing_docs, previous.read("postings"), draft.read("documents")
        )
        write_updatable_model(model, draft)
        for name in ("documents", "postings"):
            draft.declare(
                draft.read(name).schema, previous.parts(name) + draft.parts(name), name
            )


def write_updatable_model(model: Model, draft: Version) -> None:
    """Write a model and `rare_postings` to a draft that already contains the new `documents`."""
    run_concurrently(
        model.table.sparkSession,
        lambda: write_model(model, draft, term_ids=True),
        lambda: draft.write(rare_postings(model, draft.read("documents")), "postings"),
    )
