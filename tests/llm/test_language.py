import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from moodline.llm import queries
from moodline.llm.language import _ngram_windows, filter_identified, learn_languages
from tests.compare import get_physical_plan, rows, read_table_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 150, lang), lang)
    for n, lang in enumerate([*SYLLABLES, "aa"] * 20)
]


@pytest.fixture(scope="module")
def filters(spark):
    mislabelled = [
        (500, generate_text("wrong", 150, "dd"), "aa"),
        (501, generate_text("wrong", 150, "aa"), "bb"),
    ]
    return learn_languages(
        with_conflicting_columns(
            documents(spark, LABELLED_DOCUMENTS + mislabelled + EDGE_CASE_DOCUMENTS)
        )
    )


def test_identifies_language_of_short_unseen_texts(filters):
    expected = [*SYLLABLES] * 50
    predictions = filters.decide(
        pa.array(generate_text(-n, 4, lang).upper() for n, lang in enumerate(expected))
    )
    assert np.mean(predictions["lang_pred"] == expected) >= 0.99


def test_prediction_uses_full_text(filters):
    text = generate_text(1, 20_000, "aa") + " " + generate_text(2, 30_000, "cc")
    assert filters.decide(pa.array([text]))["lang_pred"] == ["cc"]


def test_ngram_counts_match_padded_words_across_windows():
    texts = ["", generate_text(1, 9000, "dd"), "a", "x-y  Zz"]
    ngram_counts = np.zeros(len(texts))
    for text_indices, _, is_ngram in _ngram_windows(pa.array(texts)):
        ngram_counts += np.bincount(text_indices, is_ngram.sum(axis=0), len(texts))
    word_lengths = (
        [len(word) for word in text.replace("-", " ").split()] for text in texts
    )
    assert ngram_counts.tolist() == [
        sum(n + (n + 1) + n + (n - 1) for n in lengths) for lengths in word_lengths
    ]


def test_scores_are_corrected_for_filter_false_positives(spark):
    undersized_filters = learn_languages(
        documents(spark, LABELLED_DOCUMENTS), cell_bits=11
    )
    unseen_text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=20_000))
    )
    assert undersized_filters.false_rates.min() > 0.1
    assert undersized_filters.shares(pa.array([unseen_text])).max() < 0.03


def test_supports_more_than_eight_languages(spark):
    alphabets = {
        f"l{n}": [chr(0x4E00 + 9 * n + k) for k in range(9)] for n in range(11)
    }
    texts = {
        lang: "".join(random.Random(0).choices(alphabets[lang], k=300))
        for lang in alphabets
    }
    model = learn_languages(
        documents(spark, [(0, texts[lang], lang) for lang in alphabets])
    )
    predictions = model.decide(pa.array(text[::-1] for text in texts.values()))
    assert predictions["lang_pred"].tolist() == [*alphabets]


def test_training_sample_is_independent_of_ids_and_row_order(spark):
    renumbered = [(-doc_id, *rest) for doc_id, *rest in reversed(LABELLED_DOCUMENTS)]
    first, second = (
        learn_languages(documents(spark, records), texts_per_language=8)
        for records in (LABELLED_DOCUMENTS, renumbered)
    )
    assert first.languages == second.languages and (first.cells == second.cells).all()


def test_handles_edge_case_rows(spark, filters):
    input_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "漢字のみ")])
    )
    identified_df = filters.identify(input_df)
    assert "Exchange" not in get_physical_plan(identified_df)
    actual = rows(identified_df.select("doc_id", "lang_pred", "score"))
    by_id = {doc_id: rest for doc_id, *rest in actual}
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) + 1
    assert [by_id[doc_id] for doc_id in range(9001, 9005)] == [["und", 0.0]] * 4
    assert by_id[1] == ["aa", 0.0] and by_id[2**63 - 1][0] == "bb"
    filtered_df = filter_identified(input_df, filters)
    assert filtered_df.columns == input_df.columns
    expected = [(n, "extra") for n in (9006, 9006, None, -(2**63), 2**63 - 1)]
    assert rows(
        filtered_df.filter("NOT doc_id <=> 9005").select("doc_id", "score")
    ) == rows(expected)


def test_handles_empty_training_set(spark):
    model = learn_languages(documents(spark, []))
    assert model.decide(pa.array(["words"]))["lang_pred"] == ["und"]
    assert model.identify(documents(spark, [])).count() == 0


def test_held_out_accuracy(spark, small_dir):
    labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_table_rows(small_dir, "documents")
    }
    predictions = rows(queries.document_languages(spark, small_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.97
    )
