"""Queries that run each operator on its full table in a data folder, with production parameters."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.archive import Archive, build_page_index
from moodline.llm.language import learn_languages
from moodline.llm.main_text import extract_main_text
from moodline.llm.minhash import Similarity
from moodline.llm.mixing import Mixer
from moodline.llm.near_duplicates import near_duplicate_groups
from moodline.llm.neighbours import VectorIndex
from moodline.llm.packing import Packer
from moodline.llm.quality import calibrate
from moodline.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from moodline.llm.text_measures import measure_texts
from moodline.llm.token_counts import length_histogram
from moodline.llm.tokenizer import Tokenizer
from moodline.llm.warc import read_warc, write_warc
from moodline.sources.datasets import table_path
from moodline.storage.scratch import materialize, create_scratch_folder


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def alternating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = load(spark, data_dir, "documents")
    documents = documents.withColumn("held_out", is_held_out.eqNullSafe(True))
    model = learn_languages(documents.filter(~F.col("held_out")))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    documents = load(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(measure_texts(documents).drop("text"))
    thresholds = calibrate(metrics, load(spark, data_dir, "labels"))
    return thresholds.judge(metrics).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a Jaccard similarity of 85% or more."""
    return near_duplicate_groups(
        load(spark, data_dir, "documents"), Similarity(percent=85)
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram, with what each context limit would keep and truncate."""
    return length_histogram(load(spark, data_dir, "documents"), Tokenizer.load()).table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = load(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, rebuild WARC files from the archive, and return their page index."""
    scratch_dir = create_scratch_folder(spark)
    archive = Archive(spark, f"{scratch_dir}/archive")
    archive.write_pages(load(spark, data_dir, "pages"))
    write_warc(archive.records(), f"{scratch_dir}/warc")
    return build_page_index(read_warc(spark, f"{scratch_dir}/warc"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return the placements."""
    return Packer().pack(load(spark, data_dir, "documents"), Tokenizer.load())


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = load(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    return Mixer(alternating_weights).mix(load(spark, data_dir, "documents")).usage()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the base rule matches.

    A base rule's span covers its whole match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(load(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
