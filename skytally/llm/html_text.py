"""Extract the main text of web pages using the line-block distribution algorithm (Chen Xin, 2010).

Stripping the markup leaves a sequence of lines, with blank lines at layout boundaries. The total
text length in a sliding window of lines rises sharply where an article begins (a surge) and drops
to zero where it ends. The text between those two points is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import iter_chunks, decode_texts
from skytally.llm.html_lines import UNMARKED, Line, extract_lines
from skytally.schemas import STRING, build_schema


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size, weights and thresholds for the line-block distribution.

    Lengths are summed over `window` lines. A sum is a surge if it reaches `surge_share` of the
    page's maximum, so even a one-line article is detected. A sum of `surge_length` (about two
    sentences) is a surge regardless of other blocks. A line has zero weight if its link density
    exceeds `max_link_share`. If the page marks an article, other lines are weighted by
    `unmarked_weight`, and only the relative threshold applies to them.
    """

    window: int = 3
    surge_share: float = 0.5
    max_link_share: float = 0.5
    unmarked_weight: float = 0.1
    surge_length: int = 140


def _iter_weighted_lines(
    lines: list[Line], config: LineBlockConfig
) -> Iterator[tuple[Line | None, float]]:
    """Yield (line, weighted length) pairs, using None for blank separator lines."""
    max_content_level = max(line.mark for line in lines)
    for prev_line, line in zip([lines[0], *lines], lines):
        if (line.mark == max_content_level) != (prev_line.mark == max_content_level):
            yield from [(None, 0.0)] * config.window
        elif line.mark == UNMARKED or line.owner != prev_line.owner:
            yield from [(None, 0.0)] * min(line.gap, config.window)
        is_prose = line.link_length <= config.max_link_share * len(line.text)
        weight = 1.0 if line.mark == max_content_level else config.unmarked_weight
        yield line, is_prose * weight * (len(line.text) - line.link_length)


def extract_page_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract one page's main text: the lines from each surge until the sum drops to zero."""
    if not (lines := extract_lines(html)):
        return ""
    lines, lengths = zip(*_iter_weighted_lines(lines, config))
    # window_sums[i] covers the window ending at line i.
    window_sums = np.convolve(lengths, np.ones(config.window))
    segment_bounds = np.flatnonzero(
        np.diff(window_sums > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    max_content_level = max(line.mark for line in lines if line)
    relative_threshold = config.surge_share * window_sums.max()
    content_threshold = min(relative_threshold, config.surge_length)
    surge_mask = [
        window_sums[start:end].max()
        >= (
            content_threshold
            if lines[start].mark == max_content_level
            else relative_threshold
        )
        for start, end in segment_bounds
    ]
    # Keep the rest of a marked article after a list of links, however short it is.
    content_element_ids = {
        lines[start].owner
        for start, _ in segment_bounds[surge_mask]
        if lines[start].mark
    }
    content_segments = (
        lines[start : end - config.window + 1]
        for (start, end), has_surge in zip(segment_bounds, surge_mask)
        if has_surge or lines[start].owner in content_element_ids
    )
    return "\n".join(
        line.text for segment in content_segments for line in segment if line
    )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return each page's `page_id`, `url`, and the article `text` extracted from its full `html`.

    Blocks are joined by a single newline; a `<br>` also ends a block. The text is empty for null or
    empty pages and for pages with only links and boilerplate. Malformed markup is parsed on a
    best-effort basis. Segments of equal weight are all kept, and duplicate rows get the same result.
    """

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = pa.array(
                [extract_page_text(html, config) for html in decode_texts(chunk)]
            )
            yield chunk.drop_columns("text").append_column("text", texts)

    html_bytes = F.coalesce("html", F.lit("")).cast("binary").alias("text")
    schema = build_schema(pages.select("page_id", "url").schema, text=STRING)
    return pages.select("page_id", "url", html_bytes).mapInArrow(extract_texts, schema)
