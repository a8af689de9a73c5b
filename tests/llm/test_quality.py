import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodline.llm import queries
from moodline.llm.quality import calibrate, clopper_pearson_upper_bound
from moodline.llm.text_measures import MEASURES, _measure_batch, measure_texts
from tests.compare import rows, read_table_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    table,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def measures_by_hand(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aé#  \n\r 😀", max_size=12).map(lambda s: s * len(s)), min_size=1)
)
def test_measures_match_reference_implementation(texts):
    actual = pa.table(_measure_batch(pa.array(texts))).select(MEASURES[:5]).to_pylist()
    assert [tuple(row.values()) for row in actual] == [*map(measures_by_hand, texts)]


def test_upper_bounds_are_exact():
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert (
        clopper_pearson_upper_bound(3, 3, 0.05)
        == clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )
    rate = clopper_pearson_upper_bound(7, 200, 0.01)
    tail = sum(math.comb(200, k) * rate**k * (1 - rate) ** (200 - k) for k in range(8))
    assert tail == pytest.approx(0.01)


def test_calibrates_thresholds_per_stratum_with_sufficient_labels(spark):
    """Symbol counts of good "code" and bad prose overlap; "rare" has too few labels to calibrate."""
    rng, records, labels = random.Random(0), [], []
    stratum_specs = (("prose", 3000, 20), ("code", 900, 300), ("rare", 40, 20))
    for stratum, n_rows, max_good_symbols in stratum_specs:
        for n in range(n_rows):
            is_good = stratum == "code" or n % 3 > 0
            n_symbols = (
                rng.randint(0, max_good_symbols) if is_good else rng.randint(101, 200)
            )
            lang = None if stratum == "prose" else stratum
            records.append((len(records), lang, n_symbols, is_good))
            labels += [(len(records) - 1, int(is_good))] * (n % 2)
    default_measures = {name: F.lit(0) for name in MEASURES if name != "n_symbols"}
    measures_df = table(
        spark, records, "doc_id bigint, lang string, n_symbols bigint, good boolean"
    )
    measures_df = measures_df.withColumns(
        default_measures | {"n_words": F.lit(200), "word_chars": F.lit(1000)}
    )

    thresholds = calibrate(measures_df, table(spark, labels, LABEL_SCHEMA))
    pass_rates_df = (
        thresholds.judge(measures_df)
        .groupBy("lang", "good")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = {(lang, good): rate for lang, good, rate in pass_rates_df.collect()}
    assert pass_rates[None, False] == 0 and pass_rates[None, True] == 1
    assert pass_rates["code", True] >= 0.95
    assert pass_rates["rare", False] == pass_rates["rare", True] == 1
    strata = {row.stratum: row for row in thresholds.table().collect()}
    code = strata["code"]
    assert code.risk_bound == pytest.approx(
        clopper_pearson_upper_bound(code.n_rejected, code.n_good, 0.05 / 3)
    )
    assert 0.02 <= strata[None].symbols < 0.101 < code.symbols
    assert strata["rare"].symbols is None and code.capitals is None


@pytest.mark.parametrize("listed", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_falls_back_to_base_checks_for_edge_case_rows_and_labels(spark, listed):
    labels = [(9006, 1), (9006, 0), (None, 1), (9001, None), (77, 1)] if listed else []
    measures_df = measure_texts(with_conflicting_columns(documents(spark, listed)))
    result_df = calibrate(
        measures_df, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA))
    ).judge(measures_df)
    expected = [
        (row[0], *measures_by_hand(row[1]), len(words(row[1])) >= 20) for row in listed
    ]
    assert rows(result_df.select("doc_id", *MEASURES[:5], "kept")) == rows(expected)


def test_quality_query_keeps_good_documents_and_rejects_low_quality(spark, medium_dir):
    texts = {
        doc_id: text for doc_id, text, *_ in read_table_rows(medium_dir, "documents")
    }
    labels = {
        doc_id: label for doc_id, label, _ in read_table_rows(medium_dir, "labels")
    }
    outcomes = Counter()
    for doc_id, *counts, base_failed, passed, _ in rows(
        queries.quality_verdicts(spark, medium_dir)
    ):
        assert tuple(counts) == measures_by_hand(texts.pop(doc_id))
        assert base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (base_failed and passed)
        outcomes[labels.get(doc_id), passed] += not base_failed
    assert not texts
    assert (
        outcomes[1, False] <= 0.02 * outcomes[1, True]
        and outcomes[0, False] > outcomes[0, True]
    )
