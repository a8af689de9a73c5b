"""Derive the trigrams that a text must contain to match a regular expression (Cox, 2012).

The analysis runs once per rule, on the syntax tree from Python's regex parser. It must never cause
false negatives, so unsupported constructs are treated as matching any text.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
_MAX_REPEATS = 3


@dataclass(frozen=True)
class Query:
    """An AND or OR of lowercase trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams in this query and its subqueries."""
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, frozenset())

# The set of strings that a subexpression can match, or a query if there are too many to enumerate.
RegexSummary = frozenset[str] | Query

_EMPTY = frozenset([""])


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    if re.search(r"\\[v0-9]|\[(?:\\.|[^\]\\])*\[", pattern):
        # Java and Python interpret nested character classes and these escapes differently.
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_summarize_sequence(parser.parse(pattern, re.ASCII)))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    if len(queries) == 1:
        return queries.pop()
    terms = (
        query.terms if query.needs_all == needs_all else [query] for query in queries
    )
    return Query(needs_all, frozenset().union(*terms))


def _as_query(summary: RegexSummary) -> Query:
    if isinstance(summary, Query):
        return summary
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in summary
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _summarize_sequence(nodes: Iterable[tuple]) -> RegexSummary:
    return _concatenate(part for node in nodes for part in _parts(*node))


def _concatenate(parts: Iterable[RegexSummary]) -> RegexSummary:
    constraints, exact_strings = [], _EMPTY
    for part in parts:
        if isinstance(part, Query):
            constraints += [exact_strings, part]
            exact_strings = _EMPTY
        elif len(exact_strings) * len(part) > _MAX_STRINGS:
            constraints.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    return (
        _combine_queries(True, map(_as_query, [*constraints, exact_strings]))
        if constraints
        else exact_strings
    )


def _summarize_alternatives(branches: list[RegexSummary]) -> RegexSummary:
    if any(isinstance(branch, Query) for branch in branches):
        return _combine_queries(False, map(_as_query, branches))
    return frozenset().union(*branches)


def _summarize_characters(code_points: list[int]) -> RegexSummary:
    """Summarize a character class. Only ASCII is used: it is single-byte and lowercases portably."""
    if len(code_points) > _MAX_CHAR_CLASS_SIZE or max(code_points) > 127:
        return MATCH_ALL
    return frozenset(chr(code_point).lower() for code_point in code_points)


def _parts(opcode: int, value: object) -> list[RegexSummary]:
    """Convert a syntax tree node to a sequence of summaries."""
    match opcode, value:
        case op.LITERAL, code_point:
            return [_summarize_characters([code_point])]
        case op.IN, members if all(member_op is op.LITERAL for member_op, _ in members):
            return [_summarize_characters([code_point for _, code_point in members])]
        case op.SUBPATTERN, (_, flags, _, nodes) if not flags & re.UNICODE:
            return [_summarize_sequence(nodes)]
        case op.BRANCH, (_, branches):
            return [_summarize_alternatives([*map(_summarize_sequence, branches)])]
        case op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            nodes,
        ):
            if (min_count, max_count) == (0, 1):
                return [_summarize_alternatives([_EMPTY, _summarize_sequence(nodes)])]
            copies = [_summarize_sequence(nodes)] * min(min_count, _MAX_REPEATS)
            return copies if max_count == len(copies) else [*copies, MATCH_ALL, *copies]
        case op.AT | op.ASSERT | op.ASSERT_NOT, _:
            return []
    return [MATCH_ALL]
