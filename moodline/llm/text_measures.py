"""Text metrics for quality rules, computed over full texts in a single pass."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodline.llm.batches import Pieces, numbers, with_text_fields

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)

_SYMBOL = "[#*$%&|<>]"
_WINDOW_DOUBLINGS = 3
_WINDOW_WORDS = 1 << _WINDOW_DOUBLINGS


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns for each row's `text`, overwriting any with the same names.

    Words are split on ASCII whitespace, and lines with no words are ignored. All metrics are 0 for
    a null or empty text.

    - `word_chars`: total code points in words.
    - `n_symbols`: occurrences of the characters # * $ % & | < >.
    - `n_dup_lines`: lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.
    - `n_upper_words`, `n_letterless_words`: uppercase words, and words with no letters.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASURES)
    return with_text_fields(
        documents, "text", _measure_batch, schema, slice_bytes=1 << 18
    )


def _measure_batch(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Pieces.words(texts)
    lines = Pieces.lines(texts)
    _, unique_line_indices = np.unique(
        _pair_ids(lines.text_no, lines.ids), return_index=True
    )
    n_words_with_letters = words.total(
        partial(pc.match_substring_regex, pattern=r"\pL")
    )
    return {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL),
        "n_dup_lines": lines.count()
        - np.bincount(lines.text_no[unique_line_indices], None, len(texts)),
        "n_repeat_words": np.bincount(
            words.text_no[_flag_repeated_windows(words)], None, len(texts)
        ),
        "n_lines": lines.count(),
        "n_upper_words": words.total(pc.utf8_is_upper),
        "n_letterless_words": words.count() - n_words_with_letters,
    }


def _flag_repeated_windows(words: Pieces) -> np.ndarray:
    """Flag words in repeated windows, using collision-free IDs for 1-, 2-, 4- and 8-grams."""
    ngram_ids = _pair_ids(words.text_no, words.ids)
    for level in range(_WINDOW_DOUBLINGS):
        ngram_ids = _pair_ids(ngram_ids[: -(1 << level)], ngram_ids[1 << level :])
    # N-grams that cross a text boundary are always unique, since their IDs encode the text index.
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(_WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return is_repeated


def _pair_ids(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return numbers(
        pa.array(left_ids.astype(np.int64) << 32 | right_ids)
        .dictionary_encode()
        .indices
    )
