"""Extract the main text of web pages using text-to-tag ratios.

Body text has many characters per tag, while boilerplate has few. Each line's ratio is smoothed with
its neighbours', and the ratios are split into a low and a high cluster (Weninger, Hsu and Han,
"CETR: Content Extraction via Tag Ratios", 2010). Lines in the same container form a region. Any
region that reaches the high cluster is content and is kept in full, including its short lines.

Ratios cannot distinguish an article from a long comment. Elements marked up as boilerplate are
therefore treated as having no text, and content is limited to the common ancestor of the title and
the largest region.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from dealsync.llm.html_frames import flag_boilerplate_lines, flag_menu_lines
from dealsync.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines

# A plain line needs a container tag and a block tag. Regions averaging more per line are cluttered.
_MAX_PLAIN_TAGS = 2

# Matches typical legal and cookie notices.
_LEGAL_NOTICE_RE = re.compile(
    r"(?i)^(?:©|copyright\W+[0-9])|all rights reserved|\buses? cookies"
)


@dataclass(frozen=True)
class Region:
    """The indices of the ``lines`` in one container (``box``) and their non-link character count.

    A ``dense`` region is classified as content. A ``solid`` region has at least one line whose
    ratio is typical of the page's body text.
    """

    box: Element
    lines: list[int]
    n_chars: int
    cluttered: bool
    dense: bool
    solid: bool


def extract_main_text(
    pages: DataFrame,
    *,
    sigma: float = 1.0,
    html_column: str = "html",
    text_column: str = "text"
) -> DataFrame:
    """Add each page's article text as ``text_column``, with blocks in order between blank lines.

    Character references are decoded and whitespace within a block is collapsed. ``sigma`` is the
    smoothing width in lines. Each page is parsed in full and independently, however long or
    malformed, so duplicate rows get identical text and other columns have no effect. Ties for the
    largest region go to the first. Null pages and pages without an article produce an empty string.
    An empty DataFrame stays empty, and an existing ``text_column`` is replaced.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @arrow_udf("string")
    def extract_articles(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(html.as_py() or "", sigma) for html in html_batch),
            pa.string(),
        )

    return pages.withColumn(text_column, extract_articles(make_valid_utf8(html_column)))


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    lines, blocks = parse_lines(html)
    regions = classify_regions(
        lines, flag_boilerplate_lines(lines, blocks) | flag_menu_lines(lines), sigma
    )
    if not any(region.dense for region in regions):
        return ""
    heading_indices = sorted(
        i for region in regions for i in region.lines if _is_heading(lines[i])
    )
    title_index, container = _find_title_and_container(lines, regions, heading_indices)
    article_regions = [
        region
        for region in regions
        if container.first <= region.lines[0] < container.end
    ]
    content_indices = {
        i for region in article_regions if region.dense for i in region.lines
    }

    # Also include headings and the uncluttered lines between content lines, such as table cells.
    first = min(content_indices)
    last = max(content_indices)
    plain_indices = (
        i for region in article_regions if not region.cluttered for i in region.lines
    )
    content_indices.update(i for i in plain_indices if first < i < last)
    for i in reversed(heading_indices):
        if i == title_index or (i + 1 in content_indices and i + 1 != title_index):
            content_indices.add(i)
    return "\n\n".join(lines[i].text for i in sorted(content_indices))


def classify_regions(
    lines: list[Line], excluded: np.ndarray, sigma: float
) -> list[Region]:
    """Group the lines that are not ``excluded`` into regions and classify each by its ratios."""
    char_counts = np.where(
        excluded, 0, [len(line.text) - line.link_chars for line in lines]
    )
    if not char_counts.any():
        return []
    tag_counts = np.maximum([line.n_tags for line in lines], 1)
    # Use a log scale so that one very long paragraph can't form the high cluster on its own.
    ratios = np.log1p(char_counts / tag_counts)
    smoothed = gaussian_smoothing(ratios, sigma)
    threshold = cluster_threshold(smoothed)
    typical_ratio = min(2 * threshold, ratios.max())

    def classify_region(box: Element, indices: list[int]) -> Region:
        # Ignore headings unless the region contains nothing else.
        body_indices = [i for i in indices if not _is_heading(lines[i])] or indices
        max_ratio = ratios[indices].max()
        cluttered = tag_counts[body_indices].mean() > _MAX_PLAIN_TAGS
        dense = smoothed[body_indices].max() >= threshold
        if all(_LEGAL_NOTICE_RE.search(lines[i].text) for i in indices):
            cluttered, dense = True, False
        elif cluttered:
            # Smoothing may promote short lines, but cluttered ones must also pass on their raw
            # ratio, with a stricter threshold for text outside a paragraph.
            is_bare_text = all(lines[i].block is box for i in body_indices)
            dense &= max_ratio >= (
                (threshold + typical_ratio) / 2 if is_bare_text else threshold
            )
        solid = max_ratio >= typical_ratio
        return Region(
            box, indices, char_counts[indices].sum(), cluttered, dense or solid, solid
        )

    indices_by_box = defaultdict(list)
    for i in np.flatnonzero(~excluded).tolist():
        indices_by_box[lines[i].block.box].append(i)
    return [classify_region(box, indices) for box, indices in indices_by_box.items()]


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Replace each value with the Gaussian-weighted mean of the values around it."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the centroids of the two clusters that minimise squared error.

    The low centroid is fixed at zero so that a page containing only text is not split.
    """
    sums = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    return (sums / sizes)[np.argmax(sums**2 / sizes)] / 2


def _find_title_and_container(
    lines: list[Line], regions: list[Region], heading_indices: list[int]
) -> tuple[int | None, Element]:
    """Return the line index of the title, if any, and the element that contains the article."""
    largest = max(
        (region for region in regions if region.dense), key=lambda r: r.n_chars
    )
    h1_indices = [
        i
        for i in heading_indices
        if lines[i].block.tag == "h1" and i <= largest.lines[-1]
    ]
    title_index = max(h1_indices, default=None)
    if title_index is not None:
        boxes = [lines[title_index].block.box, largest.box]
    else:
        boxes = [largest.box, *(region.box for region in regions if region.solid)]
    article = boxes[0].article
    if article and article in (
        r.box.article for r in regions if r.dense and r.lines != [title_index]
    ):
        return title_index, article

    container = boxes[0]
    first = min(b.first for b in boxes)
    end = max(b.end for b in boxes)
    while container.first > first or container.end < end:
        container = container.parent
    # A section, or one of several siblings with the same class, holds only part of the article.
    sibling_key = container.parent, container.tag, container.classes
    siblings = [
        r for r in regions if (r.box.parent, r.box.tag, r.box.classes) == sibling_key
    ]
    is_partial = container.tag == "section" or (container.classes and len(siblings) > 1)
    return title_index, container.parent if is_partial else container


def _is_heading(line: Line) -> bool:
    return line.block.tag in HEADING_TAGS
