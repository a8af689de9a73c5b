"""Queries for inspecting tokenization, normalization and stemming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.porter import stem_words
from moodline.functions.segmentation import unicode_words, word_kind
from moodline.functions.text import (
    DIGIT_OR_DOT,
    STOP_WORDS,
    fold_case,
    strip_possessive,
    words,
)
from moodline.operators.corpus import analyze
from moodline.sources.datasets import load


def _explode_words_with_position(
    texts: DataFrame, key: str, word_array: Column
) -> DataFrame:
    exploded = texts.select(key, F.posexplode(word_array).alias("index", "word"))
    return exploded.select(key, (F.col("index") + 1).alias("word_no"), "word")


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stemmed English terms, as used in training and scoring."""
    return analyze(load(spark, data_dir, "corpus_docs").select("row_id", "body"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into raw tokens with 1-based positions."""
    return _explode_words_with_position(
        load(spark, data_dir, "corpus_docs"), "row_id", words(F.col("body"))
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token's normalized form, stem and the filter that drops it, if any."""
    normal_form = F.col("normal_form")
    is_stop_word = normal_form.isin(*STOP_WORDS)
    outcome = F.when(is_stop_word, "stop_word").when(
        normal_form.rlike(DIGIT_OR_DOT), "digit_or_dot"
    )
    return (
        tokenize_documents(spark, data_dir)
        .groupBy("word")
        .agg(F.count("*").alias("n_occurrences"))
        .withColumn("normal_form", strip_possessive(fold_case(F.col("word"))))
        .withColumn("stem", F.when(~is_stop_word, stem_words(F.array(normal_form))[0]))
        .withColumn("outcome", outcome.otherwise("term"))
    )


def segment_words_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize messages using full Unicode word boundary rules and add each token's type."""
    messages = load(spark, data_dir, "messages")
    tokens = _explode_words_with_position(messages, "message_id", unicode_words("body"))
    return tokens.withColumn("kind", word_kind(F.col("word")))
