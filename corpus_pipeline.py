"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from Parquet in the cluster's shared directory. All
stages except the last preserve their input columns. See the individual operators for how nulls,
duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.language import filter_identified, learn_languages
from moodline.llm.mixing import Mixer
from moodline.llm.near_duplicates import drop_near_duplicates
from moodline.llm.packing import Packer
from moodline.llm.queries import alternating_weights, load
from moodline.llm.secret_scan import redact_secrets
from moodline.llm.tokenizer import Tokenizer
from moodline.storage.scratch import IterationScratch, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the existing language labels, drop unidentified documents, and set `lang`."""
    return filter_identified(docs, learn_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group with at least 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, to match the target source weights."""
    return Mixer(alternating_weights, whole_documents=True).mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sampled document a position in a training sequence."""
    return Packer().pack(docs, Tokenizer.load())


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, retaining only the latest stage's output."""
    docs = load(spark, sf_dir, "documents")
    scratch = IterationScratch()
    for _, stage in STAGES:
        with scratch.next():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
