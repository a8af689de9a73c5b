"""Text analysis in DuckDB SQL, with Porter stemming based on consonant-vowel patterns."""

from moodline.functions.porter import (
    COMPOUND_SUFFIXES,
    DERIVATIONAL_SUFFIXES,
    FINAL_SUFFIXES,
    PLURAL_SUFFIXES,
)
from moodline.functions.text import STOP_WORDS

WORDS = r"""list_filter(
    regexp_extract_all(body, '[\pL\pN_]+(?:[.''’][\pL\pN_]+)*'), lambda w: length(w) <= 255
)"""


def _consonant_vowel_pattern(word: str) -> str:
    """Return SQL that maps each vowel in `word` to "a" and each consonant to "c"."""
    y_marked = rf"regexp_replace({word}, '(^|[aeiouy])y', '\1c', 'g')"
    return f"regexp_replace(regexp_replace({y_marked}, '[^aeiouy]', 'c', 'g'), '[^c]', 'a', 'g')"


def _porter_measure(word: str) -> str:
    return f"len(regexp_extract_all({_consonant_vowel_pattern(word)}, 'ac'))"


def _is_short(word: str) -> str:
    ends_with_cvc = f"suffix({_consonant_vowel_pattern(word)}, 'cac') AND {word}[-1] NOT IN ('w', 'x', 'y')"
    return f"({_porter_measure(word)} = 1 AND {ends_with_cvc})"


def _suffix_replacement_step(
    rules: dict[str, str], condition: str
) -> tuple[list[str], str]:
    cases = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in rules.items())
    return (
        list(rules),
        f"CASE WHEN {condition} THEN base || CASE ending {cases} END END",
    )


# Each step pairs its suffixes with a SQL expression that builds the new word from `base` and
# `ending`. A null result leaves the word unchanged.
_STEMMER_STEPS = [
    _suffix_replacement_step(PLURAL_SUFFIXES, "true"),
    (
        ["eed", "ed", "ing"],
        f"""CASE
            WHEN ending = 'eed' THEN CASE WHEN {_porter_measure("base")} > 0 THEN base || 'ee' END
            WHEN NOT contains({_consonant_vowel_pattern("base")}, 'a') THEN NULL
            WHEN base[-2:] IN ('at', 'bl', 'iz') OR {_is_short("base")} THEN base || 'e'
            WHEN base[-1] = base[-2] AND suffix({_consonant_vowel_pattern("base")}, 'c')
                AND base[-1] NOT IN ('l', 's', 'z') THEN base[:-2]
            ELSE base
        END""",
    ),
    _suffix_replacement_step(
        {"y": "i"}, f"contains({_consonant_vowel_pattern('base')}, 'a')"
    ),
    _suffix_replacement_step(COMPOUND_SUFFIXES, f"{_porter_measure('base')} > 0"),
    _suffix_replacement_step(DERIVATIONAL_SUFFIXES, f"{_porter_measure('base')} > 0"),
    _suffix_replacement_step(
        dict.fromkeys([*FINAL_SUFFIXES, "ion"], ""),
        f"{_porter_measure('base')} > 1 AND (ending != 'ion' OR base[-1] IN ('s', 't'))",
    ),
    _suffix_replacement_step(
        {"e": ""}, f"{_porter_measure('base')} > 0 AND NOT {_is_short('base')}"
    ),
    _suffix_replacement_step({"ll": "l"}, f"{_porter_measure('stem')} > 1"),
]


def with_stems(words_query: str, stemming: bool = True) -> str:
    """Add `normal_form` and `stem` to a query with a `word` column."""
    query = f"""
        SELECT *, regexp_replace(lower(word), '[''’]s$', '') AS normal_form, normal_form AS stem
        FROM ({words_query})"""
    for suffixes, replacement in _STEMMER_STEPS if stemming else []:
        pattern = f"^(.*?)({'|'.join(suffixes)})$"
        query = f"""
            SELECT * EXCLUDE (base, ending) REPLACE (
                coalesce(CASE WHEN ending != '' AND length(normal_form) > 2 THEN {replacement} END, stem)
                AS stem
            )
            FROM (
                SELECT *, regexp_extract(stem, '{pattern}', 1) AS base,
                    regexp_extract(stem, '{pattern}', 2) AS ending
                FROM ({query})
            )"""
    return query


def with_terms(
    texts_query: str, stop_words: tuple[str, ...] = STOP_WORDS, stemming: bool = True
) -> str:
    """Add `terms` to a query with a `body` column."""
    return f"""
        WITH bodies AS MATERIALIZED ({texts_query}),
        words AS MATERIALIZED (
            SELECT body, unnest(listed) AS word, generate_subscripts(listed, 1) AS word_no
            FROM (SELECT body, {WORDS} AS listed FROM (SELECT DISTINCT body FROM bodies))
        ),
        stemmed AS MATERIALIZED ({with_stems("SELECT DISTINCT word FROM words", stemming)}),
        term_lists AS (
            SELECT body, list(stem ORDER BY word_no) AS terms
            FROM words JOIN stemmed USING (word)
            WHERE normal_form NOT IN {stop_words} AND NOT regexp_matches(stem, '[0-9.]')
            GROUP BY body
        )
        SELECT bodies.*, coalesce(terms, []) AS terms
        FROM bodies LEFT JOIN term_lists USING (body)"""


DOCUMENT_TERMS = (
    f"SELECT row_id, terms FROM ({with_terms('SELECT row_id, body FROM corpus_docs')})"
)

DOCUMENT_WORDS = f"""
    SELECT row_id, generate_subscripts(listed, 1)::INT AS word_no, unnest(listed) AS word
    FROM (SELECT row_id, {WORDS} AS listed FROM corpus_docs)"""

_WORD_COUNTS = (
    f"SELECT word, count(*) AS n_occurrences FROM ({DOCUMENT_WORDS}) GROUP BY word"
)

WORD_STEMS = f"""
    SELECT word, n_occurrences, normal_form,
        CASE WHEN normal_form NOT IN {STOP_WORDS} THEN stemmed.stem END AS stem,
        CASE
            WHEN normal_form IN {STOP_WORDS} THEN 'stop_word'
            WHEN regexp_matches(stemmed.stem, '[0-9.]') THEN 'digit_or_dot'
            ELSE 'term'
        END AS outcome
    FROM ({with_stems(_WORD_COUNTS)}) stemmed"""
