"""Word shingles and MinHash sketches for tensored LSH banding.

Standard banding computes separate MinHash values for every table. Tensored banding (Andoni and
Indyk, 2006) computes two small collections of half keys, and uses one table for each pair of a left
and a right half. As a result, m * m tables need MinHash values for only 2 * m half keys.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from moodline.llm.batches import (
    Pieces,
    to_list_array,
    mix,
    offsets_from_sizes,
    with_text_fields,
)

Numeric = Column | np.ndarray | int


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text's shingle set contains the 64-bit hashes of its distinct sequences of `shingle_words`
    words, after ASCII lowercasing. A shorter text has one shingle; a text without words has none.

    Attributes:
        percent: Minimum Jaccard similarity, in percent, for two sets to be near duplicates.
        half_rows: Number of MinHash values per half key.
        miss_rate: Maximum false negative rate, i.e. the probability that two sets exactly at the
            threshold share no table key. It is far lower for more similar sets.
    """

    percent: int = 80
    shingle_words: int = 5
    half_rows: int = 3
    miss_rate: float = 1e-5

    @property
    def n_halves(self) -> int:
        """Number of half keys per side. A pair is missed if all half keys on either side differ."""
        mismatch_prob = 1 - (self.percent / 100) ** self.half_rows
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def holds(self, n_common: Numeric, size: Numeric, other_size: Numeric) -> Numeric:
        """Return whether two sets sharing `n_common` shingles meet the Jaccard threshold."""
        return 100 * n_common >= self.percent * (size + other_size - n_common)

    def with_sets(self, documents: DataFrame) -> DataFrame:
        """Add a `shingles` column with the shingle set of each `text`."""

        def compute_shingles(texts: pa.Array) -> dict:
            shingles, sizes = self._shingle(texts)
            return {"shingles": to_list_array(shingles.view(np.int64), sizes)}

        return with_text_fields(
            documents, "text", compute_shingles, "shingles array<bigint>"
        )

    def with_sketches(self, documents: DataFrame) -> DataFrame:
        """Add `n_shingles`, a 128-bit set `fingerprint`, and `halves` (half keys, left first)."""
        schema = "n_shingles bigint, fingerprint binary, halves array<bigint>"
        return with_text_fields(
            documents, "text", self.sketch, schema, slice_bytes=1 << 19
        )

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the `with_sketches` columns for an array of texts."""
        shingles, sizes = self._shingle(texts)
        offsets = offsets_from_sizes(sizes)
        starts = offsets[:-1][sizes > 0]
        n_permutations = 2 * self.n_halves * self.half_rows
        multipliers = mix(np.arange(1, n_permutations + 1, dtype=np.uint64)) | 1
        half_keys = np.zeros((len(texts), 2 * self.n_halves), np.uint64)
        for half_idx, permutations in enumerate(
            multipliers.reshape(-1, self.half_rows)
        ):
            keys = np.zeros(len(starts), np.uint64)
            for multiplier in permutations:
                keys = mix(keys + np.minimum.reduceat(shingles * multiplier, starts))
            half_keys[sizes > 0, half_idx] = keys
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ],
            "halves": to_list_array(
                half_keys.view(np.int64).ravel(),
                np.full(len(texts), half_keys.shape[1]),
            ),
        }

    def _shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sorted shingle sets of the texts, and the size of each set."""
        words = Pieces.words(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        # Zero padding keeps shingles from spanning texts and completes a short text's only shingle.
        padding = self.shingle_words
        padded = np.zeros(len(words.ids) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.ids)) + padding * words.text_no] = word_hashes[
            words.ids
        ]
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix(shingles + padded[offset : offset + len(shingles)])
        n_words = words.count()
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        sets = [
            _sorted_unique(shingles[i : i + n])
            for i, n in zip(offsets_from_sizes(n_words + padding), n_shingles)
        ]
        return np.concatenate(sets), np.fromiter(map(len, sets), np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
