"""Main text extraction from web pages using text-to-tag ratios (Weninger et al., 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel, which boosts short lines next to
long ones, and a two-cluster threshold identifies the dense lines. The element with the most dense
text is selected as the article, including its short lines. Link text and text that the markup
identifies as boilerplate are not counted.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import offsets_from_sizes, with_text_fields
from moodline.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_html_lines,
)

_SMOOTHING_RADIUS = 3
_GAUSSIAN_KERNEL = np.exp(
    -np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) ** 2 / 2
)
_HEADLINE_BONUS = 4
_LONG_LINE_CHARS = 80

# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(readers?'? )?"
    r"(comments?|responses|replies|commentaires|kommentare|comentarios)[\W\d]*",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article `text` of each full `html` page and its length in code points, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined by two newlines. Null pages and pages without an article produce an empty string, and
    malformed markup is parsed on a best-effort basis. Duplicate rows are preserved, and existing
    `text` and `n_chars` columns are overwritten. Does not shuffle.
    """
    extracted = with_text_fields(pages, "html", _extract_main_text_batch, "text string")
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_main_text_batch(pages: pa.Array) -> dict[str, list[str]]:
    return {"text": list(map(main_text, pages.to_pylist()))}


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    lines, blocks = parse_html_lines(html)
    is_candidate = _flag_candidate_lines(lines, blocks)
    n_chars = (
        np.array([len(line.text) * (1 - line.link_share) for line in lines])
        * is_candidate
    )
    if not n_chars.any():
        return ""
    is_dense = find_dense_lines(n_chars / [max(line.n_tags, 1) for line in lines])
    region = _ArticleRegion(lines, blocks, is_candidate, n_chars * is_dense)
    return "\n\n".join(lines[i].text for i in region.line_numbers())


def find_dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Flag dense lines by 2-means clustering of smoothed ratios, with the lower centroid fixed at 0.

    Taking square roots keeps one very long paragraph from dominating the rest of its article.
    """
    smoothed = np.convolve(np.sqrt(ratios), _GAUSSIAN_KERNEL)[
        _SMOOTHING_RADIUS:-_SMOOTHING_RADIUS
    ]
    is_dense = ratios > 0
    while not (
        meets_threshold := smoothed[is_dense] >= smoothed[is_dense].mean() / 2
    ).all():
        is_dense[is_dense] = meets_threshold
    return is_dense


def _flag_candidate_lines(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Flag the lines that the markup does not exclude from the article."""
    n_chars = np.array([len(line.text) * (1 - line.link_share) for line in lines])
    is_headline = np.array([line.block.tag == "h1" for line in lines], bool)
    chars_before, headlines_before = offsets_from_sizes(n_chars), offsets_from_sizes(
        is_headline
    )

    def has_headline(block: Element) -> bool:
        return headlines_before[block.end] > headlines_before[block.first]

    def text_fraction(block: Element) -> float:
        return (chars_before[block.end] - chars_before[block.first]) / max(
            chars_before[-1], 1
        )

    def is_page_wrapper(block: Element) -> bool:
        return (
            has_headline(block) and text_fraction(block) > 0.6 and block.tag != "header"
        )

    boilerplate: set[Element] = set()
    for block in blocks:
        if block.parent in boilerplate or (
            block.is_furniture and not is_page_wrapper(block)
        ):
            boilerplate.add(block)
    is_candidate = np.array([line.block not in boilerplate for line in lines], bool)
    for i, line in enumerate(lines):
        if line.block.tag in HEADING_TAGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            line.text
        ):
            is_candidate[i : line.block.parent.end] = False

    chars_before = offsets_from_sizes(n_chars * is_candidate)
    headlines_before = offsets_from_sizes(is_headline & is_candidate)
    articles = [block for block in blocks if block.tag in ("article", "main")]
    articles = [
        block
        for block in articles
        if has_headline(block) or text_fraction(block) > 1 / 3
    ]
    if articles:
        article = max(
            articles,
            key=lambda el: (has_headline(el), el.tag != "main", text_fraction(el)),
        )
        is_candidate[: article.first] = is_candidate[article.end :] = False
    return is_candidate


class _ArticleRegion:
    """Expands a page's dense lines to the boundaries of the enclosing article.

    Each line is assigned to its nearest enclosing multi-line container, stored in `_homes`.
    """

    def __init__(
        self,
        lines: list[Line],
        blocks: list[Element],
        is_candidate: np.ndarray,
        dense_chars: np.ndarray,
    ):
        self._lines = lines
        self._is_candidate = is_candidate
        self._dense = dense_chars.tolist()
        containers: dict[Element, Element] = {}
        for block in blocks:
            containers[block] = (
                block if self._is_home(block) else containers[block.parent]
            )
        self._homes = [containers[line.block] for line in lines]
        self._votes: Counter[Element] = Counter()
        self._headline_of: dict[Element, int] = {}
        headline_idx = None
        for i, (line, container) in enumerate(zip(lines, self._homes)):
            self._votes[container] += self._dense[i]
            if line.block.tag == "h1" and is_candidate[i]:
                headline_idx = i
            elif headline_idx is not None and self._dense[i]:
                self._headline_of.setdefault(container, headline_idx)
                headline_idx = None
        self._main = max(self._votes, key=self._standing)
        chars_by_style: Counter[str] = Counter()
        for i in range(self._main.first, self._main.end):
            chars_by_style[lines[i].block.style] += self._dense[i]
        self._paragraph_style = max(chars_by_style, key=chars_by_style.get)

    def line_numbers(self) -> list[int]:
        """Return the indices of the article's lines."""
        return [i for i in self._span() if self._is_content(i)]

    def _is_home(self, block: Element) -> bool:
        if block.parent is None:
            return True
        if block.tag not in CONTAINER_TAGS or block.end - block.first < 2:
            return block.tag == "article"
        return block.tag != "section" or self._lines[
            block.first
        ].block.tag not in HEADING_TAGS - {"h1"}

    def _standing(self, container: Element) -> float:
        return self._votes[container] * (
            _HEADLINE_BONUS if container in self._headline_of else 1
        )

    def _span(self) -> range:
        """Return the line range of the enclosing `<article>` element.

        Falls back to the main container, containers with the same template, and their headline.
        """
        main, ancestors = self._main, [self._main]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        for block in ancestors:
            if block.tag == "article":
                return range(block.first, block.end)
        containers = {
            container
            for container, score in self._votes.items()
            if score and self._is_twin(container)
        }
        line_indices = [
            i for i, container in enumerate(self._homes) if container in containers
        ]
        # If no element bounds the article, require a minimum length for its first and last lines.
        is_whole_page = main.end - main.first == len(self._lines)
        min_chars = is_whole_page * min(
            max(self._dense[i] for i in line_indices) / 4, _LONG_LINE_CHARS
        )
        content_indices = [
            j
            for j in line_indices
            if self._is_content(j) and self._dense[j] >= min_chars
        ]
        if not content_indices:
            return range(0)
        headlines = (
            self._headline_of[block]
            for block in ancestors
            if block in self._headline_of
        )
        start = next(headlines, content_indices[0])
        chars_before = sum(self._dense[content_indices[0] : start])
        return range(
            content_indices[0] if 3 * chars_before > self._votes[main] else start,
            content_indices[-1] + 1,
        )

    def _is_twin(self, container: Element) -> bool:
        """Return whether this is the main container or another part using the same template."""
        main = self._main
        if (
            container is main
            or container.style != main.style
            or container.style == "div"
        ):
            return container is main
        return (
            bool(container.parent and main.parent)
            and container.parent.parent is main.parent.parent
        )

    def _is_content(self, line_idx: int) -> bool:
        line = self._lines[line_idx]
        if not self._is_candidate[line_idx]:
            return False
        if line.block.tag in HEADING_TAGS:
            next_lines = self._lines[line_idx + 1 : line_idx + 3]
            precedes_links = len(next_lines) == 2 and all(
                ln.link_share > 0.8 for ln in next_lines
            )
            return (
                line.block.tag == "h1"
                or not precedes_links
                or line.block.parent.end == line_idx + 1
            )
        if line.block.tag in PROSE_TAGS:
            return (
                line.link_share <= 0.8
                or line.block.style == self._paragraph_style == "p"
            )
        is_paragraph = (
            line.block.style == self._paragraph_style or line.block is self._main
        )
        return line.link_share <= 0.5 and (
            is_paragraph or self._dense[line_idx] >= _LONG_LINE_CHARS
        )
