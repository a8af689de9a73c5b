"""Porter stemmer (1980), implemented as column expressions over arrays of lowercase words.

Each step is a single pass over the array, so stemming needs neither a shuffle nor a Python worker.
Steps check the word's ending first and only evaluate a regular expression when one of their
suffixes matches.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix rules for steps 1a, 2, 3 and 4 of the algorithm. Step 2 includes Porter's two later
# revisions: "bli" in place of "abli", and "logi".
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
COMPOUND_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
    "",
)

# Patterns matching a whole stem. A "y" is a vowel after a consonant, and a consonant elsewhere.
# A stem's measure is its number of vowel-to-consonant transitions.
_ONSET = "y?+[^aeiouy]*+"
_VOWELS_AND_CONSONANT = "[aeiouy][aeiou]*+[^aeiou]"
_HAS_VOWEL = f"{_ONSET}[aeiouy].*"
_MEASURE_ABOVE_0 = f"{_ONSET}{_VOWELS_AND_CONSONANT}.*"
_MEASURE_ABOVE_1 = (
    f"{_ONSET}{_VOWELS_AND_CONSONANT}[^aeiouy]*+{_VOWELS_AND_CONSONANT}.*"
)
_ONE_SHORT_SYLLABLE = "[^aeiou][^aeiouy]*+[aeiouy][^aeiouwxy]"
_DOUBLED_CONSONANT = r".*(?:([^aeiouylsz])\1|(?:[^aeiouy]|[aeiou]y|\Ay)(?:yy)++)"


def stem_words(words: Column | str) -> Column:
    """Stem each word in an array.

    Words of one or two characters are unchanged. Characters outside a-z count as consonants.
    """
    steps = (_step_1a, _step_1b, _step_1c, _step_2, _step_3, _step_4, _step_5)
    return reduce(F.transform, steps, words)


def _step_1a(word: Column) -> Column:
    """Strip plurals (ponies -> poni). Pad short words with a space until step 1c to skip rules."""
    plural_cases = (
        (
            word.endswith(suffix),
            F.left(word, F.length(word) - (len(suffix) - len(replacement))),
        )
        for suffix, replacement in PLURAL_SUFFIXES.items()
    )
    cases = [
        (F.length(word) <= 2, F.concat(word, F.lit(" "))),
        (word.endswith("s"), _nested_when(plural_cases, word)),
    ]
    return _nested_when(cases, word)


def _step_1b(word: Column) -> Column:
    """Handle -ed and -ing (agreed -> agree, filing -> file, hopping -> hop, motoring -> motor)."""
    suffix_pattern = r"(?:ed|ing)\z"

    def stem_matches(stem_pattern: str) -> Column:
        return word.rlike(rf"\A(?:{stem_pattern}){suffix_pattern}")

    cases = [
        (~(word.endswith("ed") | word.endswith("ing")), word),
        (word.endswith("eed"), _replace_suffix(word, _MEASURE_ABOVE_0, "eed", "ee")),
        (~stem_matches(_HAS_VOWEL), word),
        (
            stem_matches(f".*(?:at|bl|iz)|{_ONE_SHORT_SYLLABLE}"),
            F.regexp_replace(word, suffix_pattern, "e"),
        ),
        (
            stem_matches(_DOUBLED_CONSONANT),
            F.regexp_replace(word, f".{suffix_pattern}", ""),
        ),
    ]
    return _nested_when(cases, F.regexp_replace(word, suffix_pattern, ""))


def _step_1c(word: Column) -> Column:
    """Replace a final "y" (happy -> happi). Unpad short words, as no later step can change them."""
    return F.when(
        word.endswith("y"), _replace_suffix(word, _HAS_VOWEL, "y", "i")
    ).otherwise(F.rtrim(word))


def _step_2(word: Column) -> Column:
    """Reduce compound suffixes (relational -> relate)."""
    return _replace_longest_suffix(word, _MEASURE_ABOVE_0, COMPOUND_SUFFIXES)


def _step_3(word: Column) -> Column:
    """Reduce derivational suffixes (hopeful -> hope)."""
    return _replace_longest_suffix(word, _MEASURE_ABOVE_0, DERIVATIONAL_SUFFIXES)


def _step_4(word: Column) -> Column:
    """Strip final suffixes (adjustment -> adjust). Only strip "ion" after an "s" or a "t"."""
    stem_pattern = f"{_MEASURE_ABOVE_1}(?!(?<![st])ion)"
    return _replace_longest_suffix(word, stem_pattern, FINAL_SUFFIXES | {"ion": ""})


def _step_5(word: Column) -> Column:
    """Strip a final "e" (probate -> probat) and reduce a final "ll" (controll -> control)."""

    def reduce_double_l(text: Column) -> Column:
        return _replace_suffix(text, f"{_MEASURE_ABOVE_1}(?<=l)", "l", "")

    without_e = _replace_suffix(
        word, rf"(?!{_ONE_SHORT_SYLLABLE}e\z){_MEASURE_ABOVE_0}", "e", ""
    )
    cases = [
        (word.endswith("lle"), reduce_double_l(without_e)),
        (word.endswith("e"), without_e),
        (word.endswith("ll"), reduce_double_l(word)),
    ]
    return _nested_when(cases, word)


def _replace_suffix(
    word: Column, stem_pattern: str, suffix: str, replacement: str
) -> Column:
    """Replace the suffix if the entire preceding stem matches `stem_pattern`."""
    return F.regexp_replace(word, rf"\A({stem_pattern}){suffix}\z", f"$1{replacement}")


def _replace_longest_suffix(
    word: Column, stem_pattern: str, rules: Mapping[str, str]
) -> Column:
    """Apply the longest matching suffix rule, with no fallback if the stem does not match."""

    def cases_ending_in(letter: str) -> Iterable[tuple[Column, Column]]:
        for suffix in sorted(rules, key=len, reverse=True):
            if suffix.endswith(letter):
                yield word.endswith(suffix), _replace_suffix(
                    word, stem_pattern, suffix, rules[suffix]
                )

    last_letters = sorted({suffix[-1] for suffix in rules})
    cases = (
        (word.endswith(last), _nested_when(cases_ending_in(last), word))
        for last in last_letters
    )
    return _nested_when(cases, word)


def _nested_when(cases: Iterable[tuple[Column, Column]], default: Column) -> Column:
    """Return the first matching case's value. In a lambda, nesting is faster than one long CASE."""
    result = default
    for condition, value in reversed(list(cases)):
        result = F.when(condition, value).otherwise(result)
    return result
