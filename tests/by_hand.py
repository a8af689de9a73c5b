"""Pure-Python reference stemmer, analyzer and Naive Bayes for validating the Spark versions."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import cache

import regex

LABELS = ("negative", "positive")

# The 33 English stop words.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then "
    "there these they this to was will with"
).split()


def _parse_suffix_rules(spec: str) -> dict[str, str]:
    return dict(rule.partition(">")[::2] for rule in spec.split())


# Porter suffix rules as `suffix>replacement`, defined independently of the library under test.
PLURALS = _parse_suffix_rules("sses>ss ies>i ss>ss s")
COMPOUND_SUFFIXES = _parse_suffix_rules(
    "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e "
    "ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous "
    "aliti>al iviti>ive biliti>ble logi>log"
)
DERIVATIONAL_SUFFIXES = _parse_suffix_rules(
    "icate>ic ative alize>al iciti>ic ical>ic ful ness"
)
FINAL_SUFFIXES = _parse_suffix_rules(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize"
)


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _apply_suffix_rules(
    word: str, rules: Mapping[str, str], condition: Callable[[str], bool]
) -> str:
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    return base + rules[suffix] if suffix and condition(base) else word


def _strip_inflection(word: str) -> str:
    if word.endswith("eed"):
        return _apply_suffix_rules(word, {"eed": "ee"}, lambda base: _measure(base) > 0)
    base = _apply_suffix_rules(
        word, {"ed": "", "ing": ""}, lambda base: "v" in _consonant_vowel_pattern(base)
    )
    if base == word:
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    has_double_consonant = base.endswith(2 * base[-1]) and _consonant_vowel_pattern(
        base
    ).endswith("c")
    return base[:-1] if has_double_consonant and base[-1] not in "lsz" else base


@cache
def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    word = _strip_inflection(_apply_suffix_rules(word, PLURALS, lambda _: True))
    word = _apply_suffix_rules(
        word, {"y": "i"}, lambda base: "v" in _consonant_vowel_pattern(base)
    )
    word = _apply_suffix_rules(word, COMPOUND_SUFFIXES, lambda base: _measure(base) > 0)
    word = _apply_suffix_rules(
        word, DERIVATIONAL_SUFFIXES, lambda base: _measure(base) > 0
    )
    final_rules = {"ion": ""} if word.endswith(("sion", "tion")) else FINAL_SUFFIXES
    word = _apply_suffix_rules(word, final_rules, lambda base: _measure(base) > 1)
    word = _apply_suffix_rules(
        word, {"e": ""}, lambda base: _measure(base) > 0 and not _is_short(base)
    )
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def simple_words(text: str) -> list[str]:
    return regex.findall(r"[\pL\pN_]+(?:[.'’][\pL\pN_]+)*", text)


def unicode_words(text: str) -> list[str]:
    """Tokenize on Unicode word boundaries.

    Unlike the library's tokenizer, this splits unspaced scripts and handles French apostrophes.
    """
    segments = regex.split(r"(?V1w)\b", text)
    return [
        segment
        for segment in segments
        if regex.search(r"[\p{Alphabetic}\p{Nd}]", segment)
    ]


def terms(text: str | None, split: Callable = simple_words) -> list[str]:
    words = split(text or "")
    lowercased = (
        "".join(letter.lower()[0] for letter in word)
        for word in words
        if len(word) <= 255
    )
    tokens = (regex.sub("['’]s$", "", word) for word in lowercased)
    stems = (stem(token) for token in tokens if token not in STOP_WORDS)
    return [term for term in stems if not regex.search("[0-9.]", term)]


class NaiveBayes:
    """Reference model trained on (doc_id, label, body) tuples. Both labels must be present."""

    def __init__(
        self, documents: Iterable[tuple], min_df=4, smoothing=1, split=simple_words
    ):
        documents, self.split = list(documents), split
        postings = defaultdict(set)
        for doc_id, _, body in documents:
            for term in terms(body, split):
                postings[term].add(doc_id)
        self.df = {term: len(ids) for term, ids in postings.items()}
        self.idf = {
            term: len(documents) / df for term, df in self.df.items() if df >= min_df
        }
        self.sizes = dict.fromkeys(LABELS, smoothing)
        self.masses = {label: dict.fromkeys(postings, smoothing) for label in LABELS}
        for _, label, body in documents:
            self.sizes[label] += 1
            for term, weight in self.weights(body).items():
                self.masses[label][term] += weight
        self.totals = {
            label: sum(term_weights.values())
            for label, term_weights in self.masses.items()
        }

    @classmethod
    def of_table(cls, corpus_docs: Iterable[tuple], **settings) -> "NaiveBayes":
        """Train a model on the labelled rows of `corpus_docs`."""
        documents = (
            (doc_id, labels[0], body)
            for _, doc_id, body, topics, _ in corpus_docs
            if (labels := [topic for topic in topics or [] if topic in LABELS])
        )
        return cls(documents, **settings)

    def weights(self, body: str | None) -> dict[str, float]:
        term_counts = Counter(
            term for term in terms(body, self.split) if term in self.idf
        )
        return {
            term: self.idf[term] * n / term_counts.total()
            for term, n in term_counts.items()
        }

    def score(self, body: str | None, label: str) -> float:
        return math.log(self.sizes[label] / sum(self.sizes.values())) + sum(
            weight * math.log(self.masses[label][term] / self.totals[label])
            for term, weight in self.weights(body).items()
        )

    def sentiment(self, body: str | None) -> str:
        return max(LABELS, key=lambda label: self.score(body, label))
