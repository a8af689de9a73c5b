"""Tests for tokenization, stemming, and term and tag extraction."""

import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodline.functions import porter, segmentation
from moodline.functions.segmentation import unicode_words, word_kind
from moodline.functions.text import ENGLISH, Analyzer, tags, words
from moodline.plans.text import segment_words_unicode
from tests import by_hand, samples
from tests.compare import evaluate_column_function, rows, read_table_rows

# Words from the examples in Porter's paper, with their stems after all steps.
PUBLISHED_STEMS = {
    "caresses": "caress",
    "ponies": "poni",
    "cats": "cat",
    "feed": "feed",
    "agreed": "agre",
    "plastered": "plaster",
    "bled": "bled",
    "motoring": "motor",
    "sing": "sing",
    "sized": "size",
    "hopping": "hop",
    "falling": "fall",
    "fizzed": "fizz",
    "filing": "file",
    "happy": "happi",
    "sky": "sky",
    "relational": "relat",
    "rational": "ration",
    "hopefulness": "hope",
    "replacement": "replac",
    "adoption": "adopt",
    "probate": "probat",
    "rate": "rate",
    "controll": "control",
    "generalizations": "gener",
    "oscillators": "oscil",
}


def stem(word):
    return porter.stem_words(F.array(word))[0]


def test_stems_match_published_examples(spark):
    assert (
        dict(
            zip(PUBLISHED_STEMS, evaluate_column_function(spark, stem, PUBLISHED_STEMS))
        )
        == PUBLISHED_STEMS
    )


def test_stemmer_skips_short_words_based_on_original_length(spark):
    assert evaluate_column_function(spark, stem, ["us", "ay", "ays", "eyed"]) == [
        "us",
        "ay",
        "ai",
        "ei",
    ]


def test_stemmer_matches_reference_on_random_words(spark):
    rng = random.Random(1)
    suffixes = [
        *porter.COMPOUND_SUFFIXES,
        *porter.DERIVATIONAL_SUFFIXES,
        *porter.FINAL_SUFFIXES,
    ]
    suffixes += 4 * [
        *porter.PLURAL_SUFFIXES,
        "ed",
        "eed",
        "ing",
        "y",
        "e",
        "ll",
        "ion",
        "at",
        "bl",
        "iz",
    ]
    random_words = [
        "".join(rng.choices("aeyybltswxé𐐨", k=rng.randint(0, 6)))
        + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(30_000)
    ]
    stems = dict(zip(random_words, evaluate_column_function(spark, stem, random_words)))
    assert {
        word: actual for word, actual in stems.items() if actual != by_hand.stem(word)
    } == {}


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("aeisSytdnoİΣé_1½.'’ #-\n😀", max_size=30), min_size=30))
def test_analyzer_matches_reference_on_arbitrary_text(spark, texts):
    texts = texts + samples.EDGE_CASE_TEXTS
    assert evaluate_column_function(spark, ENGLISH, texts) == [
        *map(by_hand.terms, texts)
    ]


@pytest.mark.parametrize(
    ("analyzer", "expected"),
    [
        (ENGLISH, ["poni", "meet", "meet"]),
        (Analyzer(stem=False), ["pony", "meetings", "meet"]),
        (Analyzer(negations=True), ["not", "poni", "meet", "meet"]),
        (Analyzer(pairs=True), ["poni", "meet", "meet", "poni meet", "meet meet"]),
        (Analyzer(distinct=True), ["poni", "meet"]),
        (Analyzer(n_slots=1), ["0", "0", "0"]),
    ],
)
def test_analyzer_options(spark, analyzer, expected):
    assert evaluate_column_function(
        spark, analyzer, ["Not the PONY's 2nd #meetings meet", None]
    ) == [expected, []]


def test_tokenizer_preserves_words_up_to_255_code_points(spark):
    texts = ["Don't @user s.example/ab", f"{'𝐰' * 255} {'x' * 256}", "a..b c'", None]
    expected = [["Don't", "user", "s.example", "ab"], ["𝐰" * 255], ["a", "b", "c"], []]
    assert evaluate_column_function(spark, words, texts) == expected


def test_hash_or_at_sign_inside_word_does_not_start_tag(spark):
    texts = ["a@b #a#b", "##Twice #twice @Ann_2", "# 𝐰#glued"]
    assert evaluate_column_function(spark, tags, texts) == [
        ["#a"],
        ["#twice", "@ann_2"],
        [],
    ]


def test_unicode_words_are_segmented_and_classified_by_script(spark):
    expected = [
        ("re:act", "alphanumeric"),
        ("cafe\N{COMBINING ACUTE ACCENT}", "alphanumeric"),
        ("1,200.5", "number"),
        ("東", "ideograph"),
        ("京", "ideograph"),
        ("の", "hiragana"),
        ("タワー", "katakana"),
        ("สวัสดี", "unspaced"),
        ("안녕", "hangul"),
    ]
    text = "re:act, cafe\N{COMBINING ACUTE ACCENT}: 1,200.5 東京のタワー 😀 ___ สวัสดี 안녕"
    (tokens,) = evaluate_column_function(spark, unicode_words, [text])
    assert [
        *zip(tokens, evaluate_column_function(spark, word_kind, tokens))
    ] == expected


def test_ascii_fast_paths_do_not_change_unicode_segmentation(spark):
    rng = random.Random(2)
    alphabet = [
        *map(chr, range(128)),
        *8 * "aZ 1_.:,'é東のタ😀\N{COMBINING ACUTE ACCENT}",
    ]
    texts = ["".join(rng.choices(alphabet, k=30)) for _ in range(3000)]
    pattern = F.lit(f"({segmentation._WORD})|{segmentation._CONNECTORS}")

    def segment_without_fast_paths(text):
        return F.array_remove(F.regexp_extract_all(text, pattern, 1), "")

    assert evaluate_column_function(
        spark, unicode_words, texts
    ) == evaluate_column_function(spark, segment_without_fast_paths, texts)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_unicode_word_boundaries_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    words_by_message = {}
    for message_id, word_no, word, _ in rows(segment_words_unicode(spark, data_dir)):
        words_by_message.setdefault(message_id, {})[word_no] = word
    comparable_messages = {
        message_id: body or ""
        for message_id, _, body, _, _ in read_table_rows(data_dir, "messages")
        if not regex.search(r"\p{Thai}|['’][aeiouAEIOU]", body or "")
    }
    assert len(comparable_messages) > 100
    for message_id, body in comparable_messages.items():
        assert words_by_message.get(message_id, {}) == dict(
            enumerate(by_hand.unicode_words(body), 1)
        )
