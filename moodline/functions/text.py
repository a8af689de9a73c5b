"""English text analysis that extracts the terms used in both training and scoring."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.porter import stem_words
from moodline.functions.segmentation import unicode_words

# The classic list of 33 English stop words.
STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such that the their then "
    "there these they this to was will with".split()
)
NEGATIONS = ("no", "not")
POSSESSIVES = ("'s", "’s")
MAX_WORD_LENGTH = 255
DIGIT_OR_DOT = "[0-9.]"

_LETTERS = r"\p{L}\p{N}_"
_WORD = f"[{_LETTERS}]++(?:[.'’][{_LETTERS}]++)*+"

# Matches a whole word with no digits or dots. The first alternative is the common-case fast path.
_PLAIN_RUN = f"[{_LETTERS}&&[^0-9]]++"
_PLAIN_WORD = (
    f"[a-z]++(?![^ ])|{_PLAIN_RUN}(?:['’]{_PLAIN_RUN})*+(?![.'’]?[{_LETTERS}])"
)


def fold_case(text: Column) -> Column:
    """Lowercase each character independently of its context, preserving string length."""
    has_special_casing = text.contains("İ") | text.contains("Σ")
    return F.lower(
        F.when(has_special_casing, F.translate(text, "İΣ", "iσ")).otherwise(text)
    )


def strip_possessive(word: Column) -> Column:
    """Remove one trailing 's from a lowercase word."""
    has_straight_suffix, has_curly_suffix = map(word.endswith, POSSESSIVES)
    return F.when(
        has_straight_suffix | has_curly_suffix, F.left(word, F.length(word) - 2)
    ).otherwise(word)


def words(text: Column) -> Column:
    """Split text into unnormalized words, in order. Null input returns an empty array.

    A word is a run of letters, numbers and underscores. A single dot or apostrophe joins two runs.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)
    return F.filter(tokens, lambda word: F.length(word) <= MAX_WORD_LENGTH)


def tags(text: Column, signs: str = "#@") -> Column:
    """Extract distinct lowercased #hashtags and @mentions, ignoring `signs` inside a word."""
    tag_pattern = f"(?:^|[^{_LETTERS}])([{signs}][{_LETTERS}]++)"
    return F.array_distinct(
        F.regexp_extract_all(fold_case(text), F.lit(tag_pattern), 1)
    )


def bigrams(terms: Column | str) -> Column:
    """Return each pair of adjacent terms, joined by a space."""
    n_pairs = F.greatest(F.size(terms) - 1, F.lit(0))
    left_terms = F.slice(terms, 1, n_pairs)
    right_terms = F.slice(terms, 2, n_pairs)
    return F.zip_with(
        left_terms, right_terms, lambda left, right: F.concat_ws(" ", left, right)
    )


@dataclass(frozen=True)
class Analyzer:
    """Converts text to an array of terms, preserving order and duplicates.

    Words are lowercased, stripped of possessives and stemmed. Stop words and words containing a
    digit or a dot are removed: "Not the PONY's 2nd #meetings" yields "poni" and "meet". Null input
    returns an empty array.

    Attributes:
        stem: Whether to stem words.
        negations: Whether to keep the stop words "no" and "not".
        unicode_boundaries: Whether to tokenize like `unicode_words` instead of `words`.
        pairs: Whether to append bigrams as additional terms.
        distinct: Whether to deduplicate terms.
        n_slots: Number of feature hashing buckets. If set, each term is replaced by its bucket.
    """

    stem: bool = True
    negations: bool = False
    unicode_boundaries: bool = False
    pairs: bool = False
    distinct: bool = False
    n_slots: int | None = None

    def __call__(self, text: Column) -> Column:
        stop_words = [
            word for word in STOP_WORDS if not (self.negations and word in NEGATIONS)
        ]
        stop_word_forms = [
            word + suffix for word in stop_words for suffix in ("", *POSSESSIVES)
        ]
        # Stemming never removes a word's last digit or dot, so such words can be filtered first.
        tokens = self._plain_words(fold_case(F.coalesce(text, F.lit(""))))
        filtered_tokens = F.filter(
            tokens,
            lambda word: ~word.isin("", *stop_word_forms)
            & (F.length(word) <= MAX_WORD_LENGTH),
        )
        normalized_tokens = F.transform(filtered_tokens, strip_possessive)
        terms = stem_words(normalized_tokens) if self.stem else normalized_tokens
        # Bind the array to a lambda argument to evaluate it once, however often `refine` uses it.
        return (
            terms
            if self == self.unrefined
            else F.transform(F.array(terms), self.refine)[0]
        )

    @property
    def unrefined(self) -> "Analyzer":
        """The base analyzer, which runs only the expensive steps that precede `refine`."""
        return Analyzer(self.stem, self.negations, self.unicode_boundaries)

    def refine(self, terms: Column) -> Column:
        """Apply `pairs`, `distinct` and `n_slots` to the output of the `unrefined` analyzer."""
        if self.pairs:
            terms = F.concat(terms, bigrams(terms))
        if self.distinct:
            terms = F.array_distinct(terms)
        if self.n_slots:
            buckets = F.transform(
                terms, lambda term: F.pmod(F.xxhash64(term), self.n_slots)
            )
            terms = buckets.cast("array<string>")
        return terms

    def _plain_words(self, text: Column) -> Column:
        """Extract words with no digits or dots. Other words are dropped or become empty strings."""
        if self.unicode_boundaries:
            return F.filter(unicode_words(text), lambda word: ~word.rlike(DIGIT_OR_DOT))
        return F.regexp_extract_all(text, F.lit(f"({_PLAIN_WORD})|{_WORD}"), 1)


ENGLISH = Analyzer()
