"""Extract the main text of web pages using the line-block text density distribution.

Once the markup is stripped, text lengths are summed over a sliding window of lines. Main content
is a run of lines where that sum reaches a threshold, ending when it drops to zero. Menus and
isolated notices stay below the threshold, since they are short, made of links, or separated by
blank lines.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from fragledger.llm.frames import text_or_empty
from fragledger.llm.markup import Line, extract_lines
from fragledger.llm.workers import with_computed_columns

_CHUNK_BYTES = 4 * 2**20


def extract_main_text(
    pages: DataFrame, window: int = 3, min_chars: int = 120
) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html``, joined by blank lines.

    The density threshold is ``min_chars`` characters within ``window`` lines, or the page's peak if
    that is lower. Pages are not truncated. A null page, or one with no main text, yields an empty
    string; malformed markup is parsed on a best-effort basis. Pages are processed independently, so
    duplicate rows, null ids and empty tables need no special handling.
    """

    def extract_chunk(chunk: pa.Array) -> list[list[str]]:
        return [
            [extract_page_text(page, window, min_chars) for page in chunk.to_pylist()]
        ]

    return with_computed_columns(
        pages, text_or_empty("html"), extract_chunk, "text STRING", _CHUNK_BYTES
    )


def extract_page_text(page: str, window: int = 3, min_chars: int = 120) -> str:
    """Return the main text of a single HTML page."""
    lines = extract_lines(page)
    top_priority = max(
        (line.standing for line in lines if _non_link_length(line)), default=0
    )
    lengths = [
        _non_link_length(line) if line.standing == top_priority else 0 for line in lines
    ]
    # Inside an article or main element, any non-zero density counts as content.
    ranges = _find_content_ranges(lengths, window, 1 if top_priority else min_chars)
    content_lines = (line for start, end in ranges for line in lines[start:end])
    return "\n\n".join(
        line.text
        for line in content_lines
        if line.text and line.standing == top_priority
    )


def _non_link_length(line: Line) -> int:
    """Count the characters outside links; a line that is mostly links counts as blank."""
    return len(line.text) - line.linked if 2 * line.linked <= len(line.text) else 0


def _find_content_ranges(
    lengths: list[int], window: int, min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the line range of each run of non-zero window sums that reaches the threshold."""
    prefix_sums = [0, *accumulate(lengths + [0] * window)]
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    threshold = max(1, min(min_chars, max(window_sums)))
    start, reached_threshold = None, False
    for index, window_sum in enumerate(window_sums):
        if not window_sum:
            if reached_threshold:
                yield start, index
            start, reached_threshold = None, False
        elif start is None and lengths[index]:
            start = index
        reached_threshold |= window_sum >= threshold
