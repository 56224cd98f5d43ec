"""Extract the main text of web pages using each line's text-to-tag ratio.

The ratios are smoothed with a Gaussian kernel, so a short line between paragraphs counts as dense
and an isolated notice does not. Two-means clustering then picks a threshold for each page
(Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010). The dense lines locate the
content, and the region is expanded to their enclosing element to retain the title and short
trailing lines. Pages are independent, so the job is a single scan with no shuffle.
"""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    extract_visible_lines,
)

SIGMA_LINES = 1.5

# Lines above this link density are treated as link lists.
_MAX_LINK_SHARE = 0.7
# A card (comment or teaser) has at most this many lines, including a short byline with a link.
_CARD_LINES = 5
_BYLINE_CHARS = 60
# An <article> or <main> without the page title is trusted only above this fraction of the text.
_MIN_DECLARED_SHARE = 0.25
# Minimum dense text for an additional region, as a fraction of the top-scoring region's.
_MIN_REGION_SHARE = 0.5
# Score multiplier for containers with the page title, and how many lines to look back for a title.
_TITLE_WEIGHT = 3
_TITLE_REACH_LINES = 3


def extract_main_text(
    pages: DataFrame, html: str = "html", sigma: float = SIGMA_LINES
) -> DataFrame:
    """Add a ``text`` column with each page's main content, replacing any existing one.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line. ``sigma`` is the standard deviation of the smoothing
    kernel, in lines.

    Null or empty pages and pages without content yield an empty string. Malformed HTML is repaired
    much as it is in browsers. Each page is parsed independently and without truncation, so
    duplicate rows produce the same text.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py() or "", sigma) for page in html_batch], pa.string()
        )

    return pages.withColumn("text", F.arrow_udf(extract_batch, "string")(html))


def main_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Extract the main text of a single page."""
    lines = extract_visible_lines(html)
    is_candidate = _content_candidate_mask(lines)
    if not is_candidate.any():
        return ""
    char_counts = is_candidate * np.array(
        [max(len(line.text) - line.link_chars, 1) for line in lines]
    )
    ratios = char_counts / np.array([max(line.n_tags, 1) for line in lines])
    density = np.log1p(gaussian_smooth(ratios, sigma))
    threshold = min(two_means_threshold(density), density[is_candidate].max())
    dense_indices = np.flatnonzero(is_candidate & (density >= threshold))
    content_indices = _find_content_region(
        lines, np.flatnonzero(is_candidate), dense_indices, char_counts
    )
    return "\n\n".join(lines[i].text for i in content_indices)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal two-means split of ``values`` and zero."""
    sorted_values = np.sort(np.append(values, 0.0))
    n_below = np.arange(1, len(sorted_values))
    sum_below = np.cumsum(sorted_values)[:-1]
    split_scores = (
        sum_below**2 / n_below + (sorted_values.sum() - sum_below) ** 2 / n_below[::-1]
    )
    return sorted_values[split_scores.argmax() + 1]


def _content_candidate_mask(lines: list[Line]) -> np.ndarray:
    """Return a boolean mask of the lines that may be content, based on the page's markup."""
    char_offsets = [0, *accumulate(len(line.text) for line in lines)]

    def wraps_content(element: Element) -> bool:
        n_chars = char_offsets[element.end_line] - char_offsets[element.first_line]
        return element.holds_landmark and (
            element.tag == "article" or 2 * n_chars > char_offsets[-1]
        )

    def is_content_candidate(line: Line) -> bool:
        block = line.block
        if block.is_furniture or (block.suspect and not wraps_content(block.suspect)):
            return False
        is_link_heavy = line.link_chars > _MAX_LINK_SHARE * len(line.text)
        is_link_list = is_link_heavy and (block.tag != "p" or line.n_links > 1)
        return block.tag in HEADING_TAGS or not (is_link_list or block.is_heading_only)

    is_candidate = np.array([is_content_candidate(line) for line in lines], bool)
    for cards in _find_card_lists(lines):
        is_candidate[cards[0].first_line : cards[-1].end_line] = False
    char_counts = np.diff(char_offsets) * is_candidate
    for semantic_tag in ("article", "main"):
        containers = [getattr(line.block, semantic_tag) for line in lines]
        in_container = is_candidate & np.array(
            [container is not None for container in containers], bool
        )
        has_title = any(
            containers[i].holds_landmark for i in np.flatnonzero(in_container)
        )
        if (
            has_title
            or char_counts[in_container].sum() > _MIN_DECLARED_SHARE * char_counts.sum()
        ):
            return in_container | (
                is_candidate & np.array([line.block.tag == "h1" for line in lines])
            )
    return is_candidate


def _find_card_lists(lines: list[Line]) -> list[list[Element]]:
    """Find runs of small sibling containers that each have a byline, such as comments or teasers."""
    bylines = (
        line.block
        for line in lines
        if line.n_links
        and len(line.text) <= _BYLINE_CHARS
        and line.block.tag not in PROSE_TAGS
    )
    runs: list[list[Element]] = []
    for card in dict.fromkeys(map(_nearest_container, bylines)):
        if card.end_line - card.first_line <= _CARD_LINES and not card.holds_landmark:
            previous = runs[-1][-1] if runs else None
            if previous and (previous.parent, previous.end_line) == (
                card.parent,
                card.first_line,
            ):
                runs[-1].append(card)
            else:
                runs.append([card])
    return [run for run in runs if len(run) > 1]


def _find_content_region(
    lines: list[Line],
    candidates: np.ndarray,
    dense_indices: np.ndarray,
    char_counts: np.ndarray,
) -> list[int]:
    """Return candidate line indices in text-dense containers, trimming non-content at both ends."""
    containers = {i: _container(lines[i].block) for i in candidates}
    title_containers = {containers[i] for i in candidates if lines[i].block.tag == "h1"}
    scores = Counter()
    for i in dense_indices:
        container = containers[i]
        scores[container] += char_counts[i] * (
            _TITLE_WEIGHT if container in title_containers else 1
        )
    best = max(scores, key=scores.get)

    def is_matching_sibling(element: Element) -> bool:
        matches_best = (element.parent, *_style_key(element)) == (
            best.parent,
            *_style_key(best),
        )
        return (
            matches_best
            and element.tag != "article"
            and bool(best.classes or best.tag == "section")
        )

    in_region = np.zeros(len(lines), bool)
    for element in {best, *filter(is_matching_sibling, containers.values())}:
        in_region[element.first_line : element.end_line] = True
    for i, container in containers.items():
        in_region[i] |= scores[container] >= _MIN_REGION_SHARE * scores[best]

    dense_indices = dense_indices[in_region[dense_indices]]
    main_style = _style_key(
        lines[dense_indices[char_counts[dense_indices].argmax()]].block
    )

    def is_content_line(i: int) -> bool:
        block = lines[i].block
        is_prose = block.article is not None or block.tag in PROSE_TAGS
        return is_prose or block is best or _style_key(block) == main_style

    region = [i for i in candidates[in_region[candidates]] if is_content_line(i)]
    first, last = region[0], region[-1]
    # The title and lead often come just before the element that contains the body paragraphs.
    if best not in title_containers:
        preceding = candidates[
            (candidates < first) & (candidates >= first - _TITLE_REACH_LINES)
        ]
        start = min(
            (i for i in preceding if lines[i].block.tag in ("h1", "h2")), default=first
        )
        in_region[start:first], first = True, start
    return [i for i in candidates[in_region[candidates]] if first <= i <= last]


def _container(block: Element) -> Element:
    return block.article or _nearest_container(block)


def _nearest_container(element: Element) -> Element:
    """Return the innermost enclosing container that spans more than one line."""
    while element.parent and (
        element.tag not in CONTAINER_TAGS or element.end_line - element.first_line < 2
    ):
        element = element.parent
    return element


def _style_key(element: Element) -> tuple[str, str]:
    return element.tag, element.classes
