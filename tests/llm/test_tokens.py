import base64
import os
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm import queries
from moodline.llm.packing import Packer, assemble_sequences
from moodline.llm.token_counts import length_histogram
from moodline.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, SPLIT_PATTERN, Tokenizer
from tests.compare import rows, read_table_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS = [
    (n, generate_text(n, n * n % 70, "bb")) for n in range(60)
] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encode(tokenizer):
    entries = map(bytes.split, tokenizer.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


def get_token_counts(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return list(tokenizer._counts(pa.array(texts))["n_tokens"])


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text("as'1.é漢😀   \n\t\x1c\x85  　"), min_size=1))
def test_per_word_token_counting_matches_full_text_encoding(tokenizer, encode, texts):
    assert get_token_counts(tokenizer, texts) == [len(encode(text)) for text in texts]


def test_handles_very_long_words_and_whitespace_runs(tokenizer):
    assert get_token_counts(tokenizer, ["ab" * 100_000, " " * 1_100_000 + "a"]) == [
        100_000,
        1_100_000,
    ]


def test_loads_json_and_sentencepiece_and_rejects_unknown_formats(encode):
    tokenizer_dir = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
    text = "Émile's  42 <|endoftext|>\n"
    assert get_token_counts(
        Tokenizer.load(tokenizer_dir / "byte_bpe_50k.json"), [text]
    ) == [len(encode(text))]
    pieces = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    ).encode(text)
    assert get_token_counts(
        Tokenizer.load(tokenizer_dir / "piece_bpe_32k.model"), [text, ""]
    ) == [len(pieces), 0]
    with pytest.raises(ValueError):
        Tokenizer.load(tokenizer_dir / "README.md")


def test_histogram_computes_totals_quantiles_and_truncated_totals(
    spark, tokenizer, encode
):
    lengths = sorted(len(encode(row[1] or "")) for row in DOCUMENTS)
    histogram = length_histogram(
        with_conflicting_columns(documents(spark, DOCUMENTS)), tokenizer
    )
    assert (histogram.n_documents, histogram.n_tokens) == (len(lengths), sum(lengths))
    assert histogram.quantiles([0, 0.5, 0.9, 1]) == [
        lengths[i] for i in (0, 35, 63, 70)
    ]
    limits = [0, 1, 17, lengths[40], 5000, lengths[-1], 10**9]
    assert histogram.truncated_totals(limits) == [
        sum(min(n, limit) for n in lengths) for limit in limits
    ]


def test_handles_empty_input(spark, tokenizer):
    histogram = length_histogram(documents(spark, []), tokenizer)
    assert rows(histogram.table) == [(0, 0, 0, 0, None, 0, 0)]
    assert histogram.quantiles([0.5]) == [None] and histogram.truncated_totals([9]) == [
        0
    ]
    assert Packer().pack(documents(spark, []), tokenizer).count() == 0


def test_token_lengths_query_covers_every_truncation_limit(spark, small_dir, encode):
    lengths = [
        len(encode(text)) for _, text, *_ in read_table_rows(small_dir, "documents")
    ]
    result_df = queries.token_lengths(spark, small_dir).select(
        "length", "n_documents", "lost_tokens"
    )
    limits = range(max(lengths) + 1)
    expected = [
        (limit, lengths.count(limit), sum(n - limit for n in lengths if n > limit))
        for limit in limits
    ]
    assert rows(result_df) == rows(expected)


def test_packer_uses_best_fit_across_sequence_lengths():
    packer = Packer((4, 8, 16), {4: 5, 8: 8, 16: 20}.get)
    assert packer.fit([11, 7, 6, 4, 2, 1]) == [
        (0, 16, 0),
        (1, 8, 0),
        (2, 8, 0),
        (0, 16, 11),
        (2, 8, 6),
        (0, 16, 15),
    ]


def test_new_sequences_use_lowest_cost_length_and_are_downsized():
    packer = Packer((10, 16), lambda length: 4 + length)
    assert packer.fit([9, 9, 9, 7]) == [(0, 16, 0), (1, 10, 0), (2, 10, 0), (0, 16, 9)]


def test_sequences_contain_every_token_exactly_once(spark, tokenizer, encode):
    packer = Packer((64, 256, 1024), pieces_per_shard=50)
    input_df = with_conflicting_columns(documents(spark, DOCUMENTS))
    pieces_df = packer.pack(input_df, tokenizer)
    sequences = {
        row[0]: row for row in rows(assemble_sequences(pieces_df, input_df, tokenizer))
    }
    piece_counts = Counter()
    for doc_id, _, _, start, n_tokens, sequence_id, _, offset in rows(pieces_df):
        tokens = (
            sequences[sequence_id][2][offset : offset + n_tokens] if n_tokens else []
        )
        piece_counts[doc_id, start, *tokens] += 1
    encoded = [(row[0], encode(row[1] or "")) for row in DOCUMENTS]
    assert piece_counts == Counter(
        (doc_id, i, *tokens[i : i + 1024])
        for doc_id, tokens in encoded
        for i in range(0, len(tokens) or 1, 1024)
    )
    for _, length, tokens, _ in sequences.values():
        assert length == min(
            capacity for capacity in packer.lengths if capacity >= len(tokens)
        )
    reordered_df = documents(spark, DOCUMENTS[::-1]).repartition(5)
    assert rows(packer.pack(reordered_df, tokenizer)) == rows(pieces_df)


def test_packing_query_exceeds_99_percent_utilization(spark, medium_dir):
    token_counts = defaultdict(int)
    for *_, n_tokens, sequence_id, length, _ in rows(
        queries.packed_pieces(spark, medium_dir)
    ):
        token_counts[sequence_id, length] += n_tokens
    assert len({length for _, length in token_counts}) > 2
    assert all(count <= length for (_, length), count in token_counts.items())
    assert sum(token_counts.values()) > 0.99 * sum(length for _, length in token_counts)
