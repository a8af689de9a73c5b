"""Tokenization based on the word boundaries of Unicode Standard Annex #29 (UAX #29).

Unlike the simple tokenizer in `moodline.functions.text`, this one preserves combining marks and
does not split on a colon between letters or a comma between digits. It is also script-aware: each
ideograph or hiragana character is a token, while runs of katakana or unspaced scripts stay intact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# UAX #29 character classes, built from Unicode properties.
_IGNORED = r"[\p{M}\p{Cf}\uFF9E\uFF9F\x{1F3FB}-\x{1F3FF}&&[^\u200B]]"
_IDEOGRAPH = r"[\p{IsHan}\p{IsIdeographic}]"
_HIRAGANA = r"\p{IsHiragana}"
_KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
_UNSPACED_SCRIPT = (
    r"[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}"
    r"\p{IsTai_Tham}\p{IsTai_Viet}&&[\p{L}\p{M}]]"
)
_LETTER = rf"[\p{{IsAlphabetic}}&&[^{_IGNORED}{_IDEOGRAPH}{_HIRAGANA}{_KATAKANA}{_UNSPACED_SCRIPT}]]"
_DIGIT = r"[\p{Nd}\u066B]"
_CONNECTOR = r"[\p{Pc}\u202F]"
_MID_NUM_LET = r".'\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
_MID_LETTER = rf"[{_MID_NUM_LET}:\u00B7\u0387\u05F4\u2027\uFE13\uFE55\uFF1A]"
_MID_NUM = rf"[{_MID_NUM_LET},;\u037E\u0589\u060C\u060D\u066C\u2044\uFE50\uFF0C\uFF1B]"


def _char_with_marks(char_pattern: str) -> str:
    """Build a regex matching `char_pattern` followed by any attached marks."""
    return f"(?:(?:{char_pattern}){_IGNORED}*+)"


def _run_pattern(char_pattern: str, joiners: str) -> str:
    """Build a regex matching a run of `char_pattern`, allowing one joiner between characters."""
    return f"(?:{_char_with_marks(char_pattern)}++(?:{_char_with_marks(joiners)}{_char_with_marks(char_pattern)}++)*+)"


_LETTERS = _run_pattern(f"[a-zA-Z]++|{_LETTER}", _MID_LETTER)
_NUMBER = _run_pattern(_DIGIT, _MID_NUM)
_CORE = f"(?:(?:{_LETTERS}|{_NUMBER})++|{_char_with_marks(_KATAKANA)}++)"
_CONNECTORS = f"{_char_with_marks(_CONNECTOR)}++"
_WORD = "|".join(
    [
        f"(?:{_CONNECTORS})?+{_CORE}(?:{_CONNECTORS}{_CORE}?+)*+",
        f"{_char_with_marks(_UNSPACED_SCRIPT)}++",
        _char_with_marks(f"{_IDEOGRAPH}|{_HIRAGANA}"),
    ]
)

# Fast paths that skip Unicode property lookups for common ASCII words and separators.
_ASCII_WORD = "[a-zA-Z]++(?![^ ])"
_ASCII_GAP = r"[\x00-/:-@\[-^`{-\x7F]*+"

_TOKEN_TYPE_PATTERNS = {
    "ideograph": _char_with_marks(_IDEOGRAPH),
    "hiragana": _char_with_marks(_HIRAGANA),
    "katakana": f"{_char_with_marks(_KATAKANA)}++",
    "hangul": _char_with_marks(r"\p{IsHangul}") + "++",
    "unspaced": f"{_char_with_marks(_UNSPACED_SCRIPT)}++",
    "number": _NUMBER,
}


def unicode_words(text: Column | str) -> Column:
    """Split text into unnormalized words, in order, dropping whitespace, punctuation and emoji."""
    # Consume standalone connectors outside the capture group so long runs are scanned only once.
    pattern = f"(?:({_ASCII_WORD}|{_WORD})|{_CONNECTORS}){_ASCII_GAP}"
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def word_kind(word: Column) -> Column:
    """Return the token type of a word from `unicode_words`, defaulting to `alphanumeric`."""
    cases = (
        F.when(word.rlike(rf"\A{pattern}\z"), token_type)
        for token_type, pattern in _TOKEN_TYPE_PATTERNS.items()
    )
    return F.coalesce(*cases, F.lit("alphanumeric"))
