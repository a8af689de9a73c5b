import random

import pyarrow as pa

from moodline.llm.tokenizer import _WordLengthCache


def test_lengths_remain_correct_after_cache_eviction():
    encoded_words, rng = [], random.Random(0)
    cache = _WordLengthCache(
        lambda word: encoded_words.append(word) or [*word], capacity=16
    )
    vocabulary = [
        "é" * size + str(number) for size in (1, 5, 300) for number in range(20)
    ]
    for _ in range(50):
        words = ["frequent", *rng.sample(vocabulary, rng.randrange(12))]
        assert cache.of(pa.array(words, pa.binary())).tolist() == [*map(len, words)]
    assert cache.of(pa.array([], pa.binary())).tolist() == []
    assert encoded_words.count("frequent") == 1 and len(cache._words) < 16 + 12
