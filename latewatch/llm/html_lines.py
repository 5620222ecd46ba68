"""Parse HTML into lines of text and align the lines of two pages."""

import re
from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from html.parser import HTMLParser

import numpy as np

# Elements that begin and end a line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements with no end tag, and elements implicitly closed by the next sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Elements, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form iframe menu nav noscript object script select style "
    "svg template textarea title".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored".split()
)
# Prefixes of modifier classes that only describe the page, such as "has-sidebar".
_MODIFIER_PREFIXES = frozenset("category has no tag with".split())


class Zone(IntEnum):
    """Page regions, ordered by how strongly their markup indicates main content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


def extract_content_lines(html: str) -> tuple[list[str], Zone]:
    """Return the lines in the highest-ranked zone, and that zone. Boilerplate is never returned."""
    parser = _LineParser()
    # Browsers treat "<![" as the start of a comment, but some Python versions raise an error.
    parser.feed(html.replace("<![", "<!-["))
    # Flush pending text. Unlike close(), this doesn't emit a truncated tag or comment as text.
    parser.feed("<br>")
    parser.end_line()
    best_zone = max([Zone.UNMARKED, *(zone for _, zone in parser.lines)])
    return [text for text, zone in parser.lines if zone == best_zone], best_zone


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[tuple[str, Zone]] = []
        self._stack = [("", Zone.UNMARKED)]
        self._open = Counter()
        self._pieces, self._line_zone = [], Zone.FURNITURE

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
        if tag in _OPTIONAL_END_TAGS and self._stack[-1][0] == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._stack.append(
                (tag, _classify_zone(tag, dict(attrs), self._stack[-1][1]))
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        zone = self._stack[-1][1]
        if zone != Zone.FURNITURE:
            self._pieces.append(data)
            # Outside an article, treat link-only lines as navigation boilerplate.
            if not data.isspace() and (zone == Zone.ARTICLE or not self._open["a"]):
                self._line_zone = zone

    def end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.lines.append((text, self._line_zone))
        self._pieces, self._line_zone = [], Zone.FURNITURE

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1


def _classify_zone(tag: str, attributes: dict, parent_zone: Zone) -> Zone:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if (
        parent_zone == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
    ):
        return Zone.FURNITURE
    hints = (
        _extract_attribute_hints(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    is_page_header = parent_zone == Zone.UNMARKED and (
        tag == "header" or "header" in hints
    )
    if is_page_header or hints & _BOILERPLATE_KEYWORDS:
        return Zone.FURNITURE
    return Zone.ARTICLE if tag == "article" else parent_zone


def _extract_attribute_hints(attributes: dict) -> set[str]:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    names = [re.split("[-_]", name) for name in names.lower().split()]
    return {
        tokens[i]
        for tokens in names
        if tokens[0] not in _MODIFIER_PREFIXES
        for i in (0, -1)
    }


def lcs_indices(lines: Sequence[int], other_lines: Sequence[int]) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence (LCS) with ``other_lines``.

    Uses Hirschberg's algorithm, which runs in linear memory.
    """
    common_lines = set(lines) & set(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common_lines]
    a = [lines[i] for i in indices]
    b = [line for line in other_lines if line in common_lines]
    if len(a) <= 1 or a == b:
        return indices
    mid = len(a) // 2
    lengths = _lcs_lengths(a[:mid], b) + _lcs_lengths(a[: mid - 1 : -1], b[::-1])[::-1]
    split_index = int(lengths.argmax())
    left_indices = [indices[i] for i in lcs_indices(a[:mid], b[:split_index])]
    return left_indices + [
        indices[mid + i] for i in lcs_indices(a[mid:], b[split_index:])
    ]


def _lcs_lengths(lines: list[int], other_lines: list[int]) -> np.ndarray:
    """Return the LCS length between ``lines`` and each prefix of ``other_lines``."""
    values = np.array(other_lines)
    lengths = np.zeros(len(other_lines) + 1, np.int32)
    for line in lines:
        candidate_lengths = np.maximum(lengths[1:], lengths[:-1] + (values == line))
        lengths[1:] = np.maximum.accumulate(candidate_lengths)
    return lengths
