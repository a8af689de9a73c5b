"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams, and all filters use the same hash
functions. They are stored side by side, one bit per language in each cell, so the AND of an
n-gram's cells is the mask of all languages that contain it. A text is assigned the language with
the most hits, after correcting for each filter's false positive rate.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.aggregates import complex_literal
from moodline.llm.batches import (
    SLICE_BYTES,
    mix,
    numbers,
    iter_slices,
    with_text_fields,
)
from moodline.llm.frames import prepare_python_tasks, uniform_hash, sanitize_text
from moodline.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512
LONGEST_NGRAM = 4

_N_PROBES = 3
_MAX_CELL_BITS = 64 // _N_PROBES
# With a larger window, the arrays would be released to the OS and paged in again on each iteration.
_WINDOW = 1 << 13
_SPACE_CODE_POINT = ord(" ")
_FIRST_PLANE_WITHOUT_LETTERS = 0x40000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters, one per language.

    Attributes:
        languages: Language labels in descending order of frequency.
        cells: One row of bytes for every eight languages; language `i` is bit `i % 8` of its row.
        false_rates: The false positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_rates: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, based only on each row's full `text`. Does not shuffle.

        The score is the estimated fraction of the text's n-grams that belong to the language. Ties,
        e.g. for an unknown script, resolve to the most frequent label. Null texts and texts without
        letters get `und` with score 0, as do all texts if no language was learned. Duplicate rows
        are preserved, and existing `lang_pred` and `score` columns are overwritten.
        """
        filters = documents.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return with_text_fields(
            documents, "text", lambda texts: filters.value.decide(texts), schema
        )

    def decide(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the predicted language and score for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = numbers(pc.match_substring_regex(texts, r"\pL"))
            hit_rates = self.shares(texts)[has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letter] = hit_rates.max(axis=1)
        return {"lang_pred": predictions, "score": scores}

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.cells), 8))
        n_ngrams = np.zeros(len(texts))
        cell_bits = self.cells.shape[1].bit_length() - 1
        for text_idx, ngrams, is_ngram in _ngram_windows(texts):
            span = slice(text_idx[0], text_idx[-1] + 1)
            local_idx = text_idx - span.start
            n_texts = span.stop - span.start
            n_ngrams[span] += np.bincount(
                local_idx, is_ngram.sum(axis=0, dtype=np.uint8)
            )
            probes = [
                (ngrams >> cell_bits * i) & (1 << cell_bits) - 1
                for i in range(_N_PROBES)
            ]
            for row_idx, row in enumerate(self.cells):
                masks = (
                    np.bitwise_and.reduce([row.take(cell) for cell in probes])
                    * is_ngram
                )
                mask_counts = np.bincount(
                    (local_idx * 256 + masks).ravel(), minlength=n_texts * 256
                )
                hits[span, row_idx] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        popcounts = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        raw_rates = popcounts / np.maximum(n_ngrams, 1)[:, None]
        return np.clip(
            (raw_rates - self.false_rates) / np.maximum(1 - self.false_rates, 1e-9),
            0,
            1,
        )


@scratch_scope()
def learn_languages(
    documents: DataFrame,
    texts_per_language: int = 4000,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    cell_bits: int = 20,
) -> LanguageFilters:
    """Train the filters on rows where both `text` and `lang` are non-null.

    Duplicate texts count once. The filters use 2^cell_bits bytes for every eight languages,
    regardless of corpus size. Raises `ValueError` for more than `MAX_LANGUAGES` distinct labels,
    which indicates bad input.

    Args:
        texts_per_language: Expected training sample size per language. Languages with more rows
            are downsampled by text hash.
        min_rate: Minimum relative frequency of an n-gram in a language for it to count as typical.
        min_relative_rate: Minimum ratio of that frequency to the n-gram's highest frequency in any
            language. Keeps quotations and mislabelled texts from saturating the filters as the
            sample grows.
    """
    if not 6 <= cell_bits <= _MAX_CELL_BITS:
        raise ValueError(f"cell_bits must be from 6 to {_MAX_CELL_BITS}")
    labelled = documents.select("lang", "text").dropna()
    labelled = labelled.select(sanitize_text("lang").alias("lang"), "text")
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    languages = sorted(counts, key=lambda lang: (-counts[lang], lang))

    language_no = (
        F.array_position(complex_literal(languages, "array<string>"), F.col("lang")) - 1
    )
    sample_rates = complex_literal(
        [texts_per_language / counts[lang] for lang in languages], "array<double>"
    )
    sample = (
        labelled.filter(uniform_hash("text") < sample_rates[language_no])
        .select(language_no.alias("language_no"), sanitize_text("text").alias("text"))
        .distinct()
    )
    typical_ngrams = _select_typical_ngrams(sample, min_rate, min_relative_rate)
    return _build_filters(typical_ngrams, languages, cell_bits)


def filter_identified(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.35
) -> DataFrame:
    """Drop rows that are `und` or score below `min_score`, and set `lang` to the prediction."""
    nested = documents.select(F.struct("*").alias("row"), "text")
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    relabelled = F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    return (
        filters.identify(nested).filter(is_accepted).select(relabelled).select("row.*")
    )


def _select_typical_ngrams(
    sample: DataFrame, min_rate: float, min_relative_rate: float
) -> DataFrame:
    prepare_python_tasks(sample.sparkSession)
    partial_counts = sample.mapInArrow(
        _count_ngrams, "language_no bigint, ngram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("language_no", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts.groupBy("language_no").sum("n").collect())
    ordered_totals = [totals.get(i, 1) for i in range(max(totals, default=0) + 1)]
    rate = (
        F.col("n")
        / complex_literal(ordered_totals, "array<bigint>")[F.col("language_no")]
    )
    return (
        counts.filter(rate >= min_rate)
        .withColumn("top_rate", F.max(rate).over(Window.partitionBy("ngram")))
        .filter(rate >= F.col("top_rate") * min_relative_rate)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language_no in batch["language_no"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language_no"], language_no))
            for chunk in iter_slices(texts, 2 * SLICE_BYTES):
                valid_ngrams = [
                    ngrams[is_ngram] for _, ngrams, is_ngram in _ngram_windows(chunk)
                ]
                ngram, n = pa.chunked_array(valid_ngrams).value_counts().flatten()
                columns = {
                    "language_no": np.full(len(n), language_no),
                    "ngram": ngram,
                    "n": n,
                }
                yield pa.record_batch(columns)


def _build_filters(
    ngrams: DataFrame, languages: list[str], cell_bits: int
) -> LanguageFilters:
    """Aggregate the bits on the executors so the driver collects only the finished filters."""
    shifted = map(
        partial(F.shiftright, "ngram"), range(0, cell_bits * _N_PROBES, cell_bits)
    )
    probes = F.array(*(col.bitwiseAND((1 << cell_bits) - 1) for col in shifted))
    bitset_words = (
        ngrams.select("language_no", F.explode(probes).alias("cell"))
        .groupBy("language_no", F.shiftright("cell", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(cell & 63))")))
    )
    language_no, word_idx, word = map(numbers, bitset_words.toArrow().columns)
    packed = np.zeros((len(languages), 1 << cell_bits - 6), "<i8")
    packed[language_no, word_idx] = word
    cells = np.zeros((-(-len(languages) // 8), 1 << cell_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for i, row in enumerate(packed):
        bits = np.unpackbits(row.view(np.uint8), bitorder="little")
        cells[i // 8] |= bits << i % 8
        fill_ratios[i] = bits.mean()
    return LanguageFilters(tuple(languages), cells, fill_ratios**_N_PROBES)


def _ngram_windows(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash all n-grams, one window of positions at a time, to bound memory use on long texts.

    Yields the text index of each position, the hashes of the n-grams starting there, and a validity
    mask. The last two have one row per n. A valid n-gram lies within a single word, and may include
    the surrounding spaces.
    """
    strings = texts.to_pylist()
    joined = " ".join(["", *strings, " " * LONGEST_NGRAM])
    end_offsets = np.cumsum([len(string) + 1 for string in strings])
    for start in range(0, end_offsets[-1], _WINDOW):
        size = min(_WINDOW, end_offsets[-1] - start)
        encoded = joined[start : start + size + LONGEST_NGRAM].encode("utf-32-le")
        folded = (
            _case_folding_table()
            .take(np.frombuffer(encoded, "<u4"), mode="clip")
            .astype(np.uint64)
        )
        in_word = folded != _SPACE_CODE_POINT
        hashes = [folded[:size]]
        for offset in range(1, LONGEST_NGRAM):
            hashes.append(
                hashes[-1] * _HASH_MULTIPLIER + folded[offset : offset + size]
            )
        next_in_word = in_word[1 : size + 1]
        is_ngram = [in_word[:size], in_word[:size] | next_in_word, next_in_word]
        for inner_offset in range(2, LONGEST_NGRAM - 1):
            is_ngram.append(is_ngram[-1] & in_word[inner_offset : inner_offset + size])
        n_positions = np.diff(np.clip(end_offsets, start, start + size), prepend=start)
        text_idx = np.repeat(np.arange(len(strings)), n_positions)
        yield text_idx, np.stack([*map(mix, hashes)]).view(np.int64), np.stack(is_ngram)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase, others to a space."""
    characters = map(chr, range(_FIRST_PLANE_WITHOUT_LETTERS + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)
