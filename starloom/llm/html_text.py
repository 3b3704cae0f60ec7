"""Extract the main text of web pages based on line-level text density.

Once the markup is stripped, an article is a dense region of long lines, whereas menus and notices
leave short, sparse lines. Text lengths are summed over a sliding window of lines. A region starts
where that sum rises from zero to a threshold, and ends where it falls back to zero.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import compress, dropwhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starloom.llm.batches import apply_text_udf
from starloom.llm.html_lines import Element, Line, extract_text_lines
from starloom.llm.html_threads import comment_thread_mask

# Score multipliers for a region that is marked up as an article or contains the headline.
_ARTICLE_WEIGHT = 4
_HEADLINE_WEIGHT = 5


@dataclass(frozen=True, eq=False)
class _TextRegion:
    """A run of consecutive lines and its maximum window sum."""

    lines: list[Line]
    peak: int

    @property
    def length(self) -> int:
        return sum(len(line.text) for line in self.lines)

    @property
    def weight(self) -> int:
        is_titled = self.has_headline and len(self.lines) > 1
        return _ARTICLE_WEIGHT ** (self.home.article != 0) * _HEADLINE_WEIGHT**is_titled

    @property
    def home(self) -> Element:
        return self.lines[0].home

    @property
    def has_headline(self) -> bool:
        return any(line.is_headline for line in self.lines)


def extract_main_text(html: Column | str, window: int = 3, surge: int = 80) -> Column:
    """Extract the article from each full HTML page, joining its blocks with single spaces.

    A region needs ``surge`` characters within ``window`` lines, unless no region has that many.
    Links and comment threads count as blank lines. The longest region is kept, along with other
    regions of the same article. Character references are decoded and whitespace is collapsed.

    Returns an empty string if the page is null, empty or has no article. Markup may be malformed or
    truncated. Pages are processed independently, so there is no shuffle.
    """
    if window < 1:
        raise ValueError("the window must hold at least one line")
    return apply_text_udf(
        html, partial(_extract_main_text_batch, window, surge), "string"
    )


def _extract_main_text_batch(window: int, surge: int, pages: list[str]) -> pa.Array:
    articles = (_extract_article(page, window, surge) for page in pages)
    return pa.array(
        [" ".join(line.text for line in lines) for lines in articles], pa.string()
    )


def _extract_article(page: str, window: int, surge: int) -> list[Line]:
    regions = _find_text_regions(page, window)
    dense_regions = [
        region for region in regions if region.peak * region.weight >= surge
    ]
    main = max(
        dense_regions or regions, key=lambda r: r.length * r.weight, default=None
    )
    if main is None:
        return []
    related = _regions_in_headline_container(
        main, regions, surge
    ) or _find_sibling_regions(main, regions, surge)
    first = regions.index(related[0])
    last = regions.index(related[-1])
    selected = {*related, *dense_regions}
    article = [
        line for r in regions[first : last + 1] if r in selected for line in r.lines
    ]
    if not main.home.in_article:
        article = _trim_before_headline(article)
    if main.home.is_page:
        article = _trim_boilerplate_edges(article)
    return _find_preceding_headline(article, regions[:first]) + article


def _regions_in_headline_container(
    main: _TextRegion, regions: list[_TextRegion], surge: int
) -> list[_TextRegion]:
    """Return the body regions in the headline's container if it wraps the article, not the page."""
    headline_regions = [r for r in regions[: regions.index(main) + 1] if r.has_headline]
    if (
        not headline_regions
        or (container := headline_regions[-1].home).is_page
        or container.tag == "section"
    ):
        return []
    candidates = [
        r
        for r in regions
        if container.holds(r.home) and r.home.article == container.article
    ]

    def is_article_body(region: _TextRegion) -> bool:
        if (
            region.home.path in (container.path, main.home.path)
            or region.home.tag == "section"
        ):
            return True
        first_line = region.lines[0]
        return region.peak >= surge and not (
            first_line.is_label or first_line.is_heading
        )

    return list(filter(is_article_body, candidates)) if main in candidates else []


def _find_sibling_regions(
    main: _TextRegion, regions: list[_TextRegion], surge: int
) -> list[_TextRegion]:
    """Return the regions that share the main region's article and container path.

    A container with the headline is assumed to hold the whole article, unless it is a ``section``.
    """
    container_key = main.home.article, main.home.path
    siblings = [
        region
        for region in regions
        if (region.home.article, region.home.path) == container_key
    ]
    if main.has_headline and main.home.tag != "section":
        siblings = [region for region in siblings if region.home is main.home]
    if main.home.article:
        return siblings
    # No markup delimits the article, so keep everything from the first to the last dense region.
    dense_indices = [i for i, r in enumerate(siblings) if r is main or r.peak >= surge]
    return siblings[dense_indices[0] : dense_indices[-1] + 1]


def _trim_before_headline(article: list[Line]) -> list[Line]:
    """Drop leading nested containers, such as notices, that precede the headline."""
    headline = next((line for line in article[:-1] if line.is_headline), None)
    if headline is None:
        return article
    return list(
        dropwhile(
            lambda line: line is not headline and line.box is not line.home, article
        )
    )


def _trim_boilerplate_edges(article: list[Line]) -> list[Line]:
    """Trim the notices around page-level text, identified by their different container paths."""
    length_by_path: Counter[int] = Counter()
    for line in article:
        length_by_path[line.box.path] += len(line.text)
    dominant_path = max(length_by_path, key=length_by_path.get)
    content_indices = [
        i
        for i, line in enumerate(article)
        if line.box is line.home or line.box.path == dominant_path or line.is_headline
    ]
    return article[content_indices[0] : content_indices[-1] + 1]


def _find_preceding_headline(
    article: list[Line], preceding_regions: list[_TextRegion]
) -> list[Line]:
    """Return the headline and its lead text if they immediately precede the article."""
    if not preceding_regions or any(line.is_headline for line in article):
        return []
    previous = preceding_regions[-1]
    # If the article has its own title, a headline separated from it by a menu is the site name.
    is_separated = previous.home.end_line < article[0].home.first_line
    if previous.has_headline and not (is_separated and article[0].is_heading):
        return list(dropwhile(lambda line: not line.is_headline, previous.lines))
    last_line = previous.lines[-1]
    return (
        [last_line]
        if last_line.tag == "h2" and last_line.home.holds(article[0].home)
        else []
    )


def _find_text_regions(page: str, window: int) -> list[_TextRegion]:
    """Split a page's prose into regions where the sliding window sum is nonzero."""
    lines, containers = extract_text_lines(page, window)
    is_prose = np.fromiter(map(_is_prose, lines), bool) & ~comment_thread_mask(
        lines, containers
    )
    if not (prose := list(compress(lines, is_prose))):
        return []
    line_numbers = np.cumsum([line.blanks_before + 1 for line in lines])[is_prose]
    lengths = np.zeros(line_numbers[-1] + 2, int)
    lengths[line_numbers] = [len(line.text) for line in prose]
    window_sums = np.convolve(lengths, np.ones(window, int))
    rising_edges, falling_edges = (
        (np.flatnonzero(np.diff(window_sums > 0)) + 1).reshape(-1, 2).T
    )
    starts, ends = np.searchsorted(line_numbers, [rising_edges, falling_edges])
    peaks = np.maximum.reduceat(window_sums, rising_edges)
    return [
        _TextRegion(prose[start:end], peak)
        for start, end, peak in zip(starts, ends, peaks)
    ]


def _is_prose(line: Line) -> bool:
    """Return True for non-link lines, and for linked headings or sentences in article markup."""
    if not line.is_link or (line.is_headline and line.home.article):
        return True
    is_text = line.is_heading or (line.tag == "p" and not line.is_label)
    return is_text and line.home.in_article and line.box is line.home
