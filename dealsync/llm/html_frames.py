"""Detect boilerplate and menu lines from a page's markup."""

import re

import numpy as np

from dealsync.llm.html_lines import HEADING_TAGS, Element, Line

# A line counts as a link rather than prose if at least this fraction of its characters is link text.
_LINK_DENSITY_THRESHOLD = 0.6

# Minimum number of consecutive links that count as a menu.
_MIN_MENU_LINKS = 3

# Matches the heading of a comment section, with an optional comment count.
_COMMENTS_HEADING_RE = re.compile(
    r"(?i)[0-9 ]*(?:(?:reader )?comments?|replies|responses|comentarios|commentaires|kommentare)"
    r"[0-9 ():]*"
)


def flag_boilerplate_lines(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Flag lines in boilerplate, comment sections, and suspect blocks that don't wrap the page."""

    def is_comment_section(block: Element) -> bool:
        if block.end - block.first < 2 or block.end - block.first == len(lines):
            return False
        first_line = lines[block.first]
        return first_line.block.tag in HEADING_TAGS - {"h1"} and bool(
            _COMMENTS_HEADING_RE.fullmatch(first_line.text)
        )

    is_boilerplate = _flag_lines_inside(
        [block for block in blocks if block.frame or is_comment_section(block)],
        len(lines),
    )
    cumulative_chars = np.cumsum(
        [
            0,
            *np.where(
                is_boilerplate, 0, [len(line.text) - line.link_chars for line in lines]
            ),
        ]
    )
    content_blocks = [
        block
        for block in blocks
        if block.end > block.first and not is_boilerplate[block.first]
    ]
    main_starts = [
        block.first for block in content_blocks if block.tag in ("h1", "main")
    ]
    landmark_starts = main_starts + [
        block.first for block in content_blocks if block.tag == "article"
    ]

    def wraps_page(block: Element) -> bool:
        # For example, a form around the whole page or a layout named "sidebar-left".
        line_range = range(block.first, block.end)
        return 2 * (
            cumulative_chars[block.end] - cumulative_chars[block.first]
        ) > cumulative_chars[-1] and (
            any(i in line_range for i in main_starts)
            or (block.may_wrap and all(i in line_range for i in landmark_starts))
        )

    return is_boilerplate | _flag_lines_inside(
        [b for b in blocks if b.suspect and not wraps_page(b)], len(lines)
    )


def flag_menu_lines(lines: list[Line]) -> np.ndarray:
    """Flag link lists, and standalone links that are neither in a text block nor next to text."""
    is_link = np.array(
        [line.link_chars >= _LINK_DENSITY_THRESHOLD * len(line.text) for line in lines],
        bool,
    )
    run_ids = np.cumsum(~is_link)
    links_per_run = np.bincount(run_ids, is_link * [line.n_links for line in lines])
    text_blocks = (
        line.block for line, is_link_line in zip(lines, is_link) if not is_link_line
    )
    boxes_with_text = {
        block.box for block in text_blocks if block.tag not in HEADING_TAGS
    }
    is_standalone = [
        line.block.box is line.block and line.block not in boxes_with_text
        for line in lines
    ]
    return is_link & (
        np.array(is_standalone, bool) | (links_per_run[run_ids] >= _MIN_MENU_LINKS)
    )


def _flag_lines_inside(elements: list[Element], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, int)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return np.cumsum(depth_deltas)[:-1] > 0
