"""Detect and redact credentials using only DataFrame operations.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those. Rules with no required trigrams, such as a run of hex digits, are evaluated on every text.
Texts are never shuffled, regardless of corpus size: candidates are joined via a bounded broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import build_struct
from moodline.functions.parsing import evaluate_once
from moodline.llm.frames import temp_column_name, sanitize_text
from moodline.llm.id_bitmaps import bitmap_contains_id, with_folded_bitmaps
from moodline.llm.trigram_index import build_index, search_index
from moodline.llm.trigram_queries import MATCH_ALL, trigram_query

MeasureFn = Callable[[Column], Column]

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule: Java regexes for a `secret` and its required prefix, `lead`.

    The combined pattern is matched left to right without overlap. Matches whose secret is shorter
    than `min_length` characters are then dropped. A rule must not match the empty string.
    A finding spans only the secret, unless `whole_match` is set to include the prefix.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    whole_match: bool = False

    @property
    def pattern(self) -> str:
        """The combined regex, with `lead` as its first capture group."""
        return f"({self.lead})(?:{self.secret})"


# Password and token assignments, cloud access keys, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        secret="[A-Za-z0-9+/_.=-]+",
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=\s\\]{40,}",
        "-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", "[A-Za-z0-9._~+/=-]{20,}", r"\bBearer +"),
    Rule("url_password", r"[^\s/@]++(?=@)", r"://[^\s/@:]++:"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan each full `text` and add `secrets`, an array of (`kind`, `start`, `end`) findings.

    Offsets are zero-based code points with an exclusive end. Findings are sorted by start offset,
    then by rule order. Null texts have no findings. Duplicate rows are preserved, rows with a null
    `doc_id` are checked against every rule, and an existing `secrets` column is overwritten.

    Args:
        index: The persisted `build_index` output for these documents. If omitted, a small index
            is built first, covering only the trigrams that the rules need.
    """

    def to_finding(span: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules])[span["rule_no"]]
        return build_struct(kind=kind, start=span["start"], end=span["end"])

    scanned, spans_col = _with_spans(documents, rules, index, F.length)
    return scanned.withColumn("secrets", F.transform(spans_col, to_finding)).drop(
        spans_col
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each `find_secrets` finding in `text` with `REDACTED`, merging overlapping spans.

    Texts with no findings and all other columns are left unchanged.
    """
    scanned, spans_col = _with_spans(documents, rules, index, F.octet_length)
    # Binary values allow random access, whereas slicing a string rescans it from the start.
    content = sanitize_text("text").cast("binary")
    running_max_ends = _prefix_scan(
        F.array_prepend(F.col(spans_col)["end"], 0), F.greatest
    )

    def redact(inputs: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            gap_length = span["start"] - inputs["hidden_to"][i]
            gap = F.substring(inputs["content"], inputs["hidden_to"][i] + 1, gap_length)
            return F.when(
                gap_length >= 0, F.concat(gap.cast("string"), F.lit(REDACTED))
            )

        tail = F.substr(inputs["content"], F.element_at(inputs["hidden_to"], -1) + 1)
        return F.concat_ws(
            "", F.transform(spans_col, redact_segment), tail.cast("string")
        )

    redacted_text = _bind_once(
        build_struct(content=content, hidden_to=running_max_ends), redact
    )
    text = F.when(F.size(spans_col) > 0, redacted_text).otherwise(F.col("text"))
    return scanned.withColumn("text", text).drop(spans_col)


def _with_spans(
    documents: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    length_fn: MeasureFn,
) -> tuple[DataFrame, str]:
    """Add a temporary column of sorted match spans and return the DataFrame and column name."""
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    queries = {rule: query for rule, query in queries.items() if query != MATCH_ALL}
    bitmap_cols = {rule: temp_column_name() for rule in queries}
    if queries:
        if index is None:
            index = build_index(
                documents, set().union(*(q.trigrams() for q in queries.values()))
            )
        candidates = search_index(index, [*queries.values()])
        documents = with_folded_bitmaps(documents, candidates, [*bitmap_cols.values()])

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        text = sanitize_text("text")
        has_match = text.rlike(rule.pattern)
        if rule in bitmap_cols:
            is_candidate = F.coalesce(
                bitmap_contains_id(F.col(bitmap_cols[rule])), F.col("doc_id").isNull()
            )
            has_match = is_candidate & has_match
        return F.when(
            has_match, _find_match_spans(text, rule, rule_index, length_fn)
        ).otherwise(F.array())

    spans_col = temp_column_name()
    spans = F.sort_array(
        F.concat(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
    )
    return (
        documents.withColumn(spans_col, evaluate_once(spans)).drop(
            *bitmap_cols.values()
        ),
        spans_col,
    )


def _find_match_spans(
    text: Column, rule: Rule, rule_index: int, length_fn: MeasureFn
) -> Column:
    """Derive spans from cumulative match and gap lengths, as Spark does not return the offsets."""
    matches, prefixes = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group) for group in (0, 1)
    )
    gaps = F.split(text, rule.pattern)
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
    )
    ends = _prefix_scan(F.array_compact(segment_lengths), Column.__add__)
    hits = F.arrays_zip(
        ends.alias("end"), matches.alias("match"), prefixes.alias("lead")
    )

    def meets_min_length(hit: Column) -> Column:
        return F.length(hit["match"]) - F.length(hit["lead"]) >= rule.min_length

    def to_span(hit: Column) -> Column:
        start_offset = 0 if rule.whole_match else length_fn(hit["lead"])
        start = hit["end"] - length_fn(hit["match"]) + start_offset
        return build_struct(start=start, rule_no=rule_index, end=hit["end"])

    return F.transform(F.filter(hits, meets_min_length), to_span)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a numeric array, doubling the stride at each step."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda value, i: combine(value, F.zeroifnull(F.get(acc, i - stride)))
        )

    n_steps = F.log2(F.size(values) + 1).cast("int")
    initial = values.cast("array<int>")
    return F.aggregate(F.sequence(F.lit(0), n_steps), initial, step)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound as a lambda argument so that it is evaluated only once."""
    return F.transform(F.array(value), func)[0]
