"""Pretrained tokenizers, applied to full texts inside Python tasks."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from moodline.llm.batches import numbers, offsets_from_sizes, with_text_fields

EncodeFn = Callable[[str], list[int]]

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that byte-level BPE uses to split text before applying merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"]
)
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_BYTES = 32


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose vocabulary is serialized with tasks, so executors need no file access.

    Special token strings are encoded as ordinary text, and no special tokens are added.
    """

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken`, `.json` or `.model` file, by default from `$TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
        )
        if file.suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"{file.name} is not one of these kinds: {', '.join(_ENCODER_LOADERS)}"
            )
        return cls(file.suffix, file.read_bytes())

    def with_tokens(self, documents: DataFrame) -> DataFrame:
        """Add `tokens`, the token IDs of each `text` (empty for null)."""
        return with_text_fields(documents, "text", self._tokens, "tokens array<int>")

    def with_counts(self, documents: DataFrame) -> DataFrame:
        """Add `n_tokens`, the exact token count of each `text` (0 for null)."""
        return with_text_fields(
            documents, "text", self._counts, "n_tokens bigint", 4 << 20
        )

    def _tokens(self, texts: pa.Array) -> dict:
        return {"tokens": list(map(_get_encoder(self), texts.to_pylist()))}

    def _counts(self, texts: pa.Array) -> dict:
        if self.suffix == ".tiktoken":
            return {
                "n_tokens": _count_tokens_by_word(texts, _get_word_length_cache(self))
            }
        return {"n_tokens": list(map(len, map(_get_encoder(self), texts.to_pylist())))}


class _WordLengthCache:
    """A cache of token counts for short words, backed by arrays as a dict uses too much memory.

    When the cache is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(self, encode: EncodeFn, capacity: int = _MAX_CACHED_WORDS):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.binary())
        self._lengths = np.zeros(0, np.uint8)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word. Words must be distinct and non-empty."""
        indices = pc.index_in(self._words, words)
        lengths = np.zeros(len(words), np.int64)
        lengths[numbers(indices.drop_null())] = self._lengths[
            numbers(indices.is_valid())
        ]
        is_miss = lengths == 0
        uncached_words = numbers(words.filter(is_miss))
        lengths[is_miss] = [len(self._encode(word.decode())) for word in uncached_words]

        should_cache = is_miss & (
            numbers(pc.binary_length(words)) <= _MAX_CACHED_WORD_BYTES
        )
        n_retained = (
            len(self._words)
            if len(self._words) < self._capacity
            else self._capacity // 2
        )
        self._words = pa.concat_arrays(
            [self._words[:n_retained], words.filter(should_cache)]
        )
        self._lengths = np.concatenate(
            [self._lengths[:n_retained], lengths[should_cache].astype(np.uint8)]
        )
        return lengths


def _count_tokens_by_word(texts: pa.Array, cache: _WordLengthCache) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct word only once.

    The sum is exact because `SPLIT_PATTERN` always splits before a space not followed by whitespace.
    """
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = offsets_from_sizes(numbers(pc.binary_length(texts)))
    data = np.frombuffer(content, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_WHITESPACE_LEAD_BYTE_MASK[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    n_tokens = cache.of(words.dictionary.cast(pa.binary()))
    return np.diff(
        offsets_from_sizes(n_tokens[numbers(words.indices)])[
            np.searchsorted(word_offsets, text_offsets)
        ]
    )


def _load_tiktoken_encoder(content: bytes) -> EncodeFn:
    entries = map(bytes.split, filter(None, content.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    # Pre-tokenize here because tiktoken's regex engine fails on very long runs of whitespace.
    encoding = tiktoken.Encoding(
        "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    split = regex.compile(SPLIT_PATTERN).findall
    encode = encoding.encode_ordinary
    return lambda text: [token for piece in split(text) for token in encode(piece)]


def _load_json_encoder(content: bytes) -> EncodeFn:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    return lambda text: model.encode(text, add_special_tokens=False).ids


def _load_sentencepiece_encoder(content: bytes) -> EncodeFn:
    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_json_encoder,
    ".model": _load_sentencepiece_encoder,
}


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: Tokenizer) -> EncodeFn:
    return _ENCODER_LOADERS[tokenizer.suffix](tokenizer.content)


@lru_cache(maxsize=1)
def _get_word_length_cache(tokenizer: Tokenizer) -> _WordLengthCache:
    return _WordLengthCache(_get_encoder(tokenizer))
