"""Detect reader comments and teasers that cannot be identified by tag or class name.

A long thread is as dense as an article, so detection uses structure rather than text length: a
thread follows the article and consists of repeated containers that each start with a name or link.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from starloom.llm.html_lines import Element, Line

# Comment section titles in English, German, French and Spanish, with an optional count.
_THREAD_TITLE = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?comments?|responses|replies|leave a (?:comment|reply)"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)


def comment_thread_mask(lines: list[Line], containers: list[Element]) -> np.ndarray:
    """Return a mask of comment thread lines. Lines before the first paragraph are never flagged."""
    depth_deltas = np.zeros(len(lines) + 1, int)
    for entry in _entries(lines, containers):
        depth_deltas[entry.first_line] += 1
        depth_deltas[entry.end_line] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _entries(lines: list[Line], containers: list[Element]) -> Iterator[Element]:
    paragraph_index = _first_paragraph_index(lines)
    containers_by_path = defaultdict(list)
    for container in containers:
        if container.first_line > paragraph_index and _is_thread_title(
            lines[container.first_line]
        ):
            yield container
        # Repeated labelled containers in an article are content: steps, questions, table cells.
        if container.tag == "article" or not (
            container.in_article or container.tag == "td"
        ):
            containers_by_path[container.path].append(container)
    for siblings in containers_by_path.values():
        if len(siblings) > 1 and siblings[0].first_line > paragraph_index:
            if all(_opens_with_byline(container, lines) for container in siblings):
                yield from siblings


def _first_paragraph_index(lines: list[Line]) -> int:
    """Return the index of the first line of body text after the last headline."""
    headline_index = max(
        (i for i, line in enumerate(lines) if line.is_headline), default=0
    )
    for i, line in enumerate(lines[headline_index:], headline_index):
        if not (line.is_label or line.is_heading or line.is_link):
            return i
    return len(lines)


def _is_thread_title(line: Line) -> bool:
    return line.is_label and _THREAD_TITLE.fullmatch(line.text) is not None


def _opens_with_byline(container: Element, lines: list[Line]) -> bool:
    first = lines[container.first_line]
    if first.is_link or first.is_heading:
        return first.is_link and container.tag != "section"
    return first.is_signed or (
        first.is_label and container.end_line - container.first_line > 1
    )
