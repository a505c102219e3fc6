"""Main text extraction from web pages using line-block text density.

A page is stripped of markup and split into lines, with blank lines at container boundaries. Text
length summed over a sliding window of lines rises where the article begins and drops where it
ends; menus and other boilerplate score low, and link text is not counted. The dense region with
the highest weight is the core of the article. It can miss short leading and trailing lines or be
interrupted by embedded content, so its bounds are adjusted to the first and last lines that share
its main layout. An article may continue in differently styled containers, so neighboring blocks of
body text are also included, along with everything in between.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.llm.batches import chunk_texts
from squallmark.llm.markup import Element, Line, extract_text_lines
from squallmark.session import add_package_to_worker_path

WINDOW_LINES = 3
SURGE_CHARS = 120

_CHUNK_BYTES = 2 * 2**20
# Menu detection thresholds: minimum link count and link density per line.
_MENU_LINKS, _MENU_SHARE = 3, 0.7
# Weight multiplier for text under the headline, so a long user comment does not outscore it.
_HEADLINE_FACTOR = 5
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


def with_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    density_threshold: int = SURGE_CHARS,
) -> DataFrame:
    """Add or replace ``text``, extracted from the full ``html``, and its length ``n_chars``.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a space. Null,
    empty and boilerplate-only pages produce an empty string. Malformed or truncated markup is
    parsed on a best-effort basis, and ties between regions resolve to the first. Preserves all
    rows and other columns without a shuffle.
    """
    if min(window_lines, density_threshold) < 1:
        raise ValueError("window_lines and surge_chars must be at least 1")
    add_package_to_worker_path(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_texts(batch, _CHUNK_BYTES):
                html_pages = batch[chunk].fill_null("").to_pylist()
                texts = [
                    extract_main_text(html, window_lines, density_threshold)
                    for html in html_pages
                ]
                yield pa.array(texts, pa.string())

    extracted_df = pages.withColumn("text", extract_main_text_udf("html"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(
    html: str, window_lines: int = WINDOW_LINES, density_threshold: int = SURGE_CHARS
) -> str:
    """Extract the article text from one HTML page.

    A dense region starts when a window of ``window_lines`` lines reaches ``density_threshold``
    characters, or the page's maximum if that is lower. It ends at the next zero-weight window.
    """
    lines = _restrict_to_declared_content(_drop_menus(extract_text_lines(html)))
    padded_lines = _insert_blank_lines(lines, window_lines)
    weights = _compute_line_weights(padded_lines, window_lines)
    regions = [
        slice(*bounds)
        for bounds in find_dense_regions(weights, window_lines, density_threshold)
    ]
    if not regions:
        return ""
    best_region = max(regions, key=lambda region: sum(weights[region]))
    article = _trim_to_main_layout(
        [line for line in padded_lines[best_region] if line], lines
    )
    if lines[article.start].container.article:
        article = _extend_to_headline(article, lines)
    else:
        article = _PageRegions(
            padded_lines, weights, window_lines, density_threshold
        ).whole_article(article)
    return " ".join(lines[i].text for i in article)


def find_dense_regions(
    weights: list[int], window_lines: int, density_threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) indices where the window sum reaches the threshold, then falls to 0."""
    window_sums = [sum(weights[i : i + window_lines]) for i in range(len(weights) + 1)]
    threshold = max(min(density_threshold, max(window_sums)), 1)
    start = None
    for i, total in enumerate(window_sums):
        if start is None and total >= threshold:
            start = i
        elif start is not None and total == 0:
            yield start, i
            start = None


def _drop_menus(lines: list[Line]) -> list[Line]:
    """Drop runs of lines that are mostly links and separators, regardless of their markup."""

    def is_link_dense(line: Line) -> bool:
        menu_chars = line.link_chars + len(" | ") * line.links
        return not line.heading and menu_chars > _MENU_SHARE * len(line.text)

    runs = [
        (link_dense, list(run)) for link_dense, run in groupby(lines, is_link_dense)
    ]
    return [
        line
        for link_dense, run in runs
        if not link_dense or sum(line.links for line in run) < _MENU_LINKS
        for line in run
    ]


def _restrict_to_declared_content(lines: list[Line]) -> list[Line]:
    """Keep lines inside elements marked as content, or all lines if there are none."""
    return [line for line in lines if line.container.in_content] or lines


def _insert_blank_lines(lines: list[Line], max_blanks: int) -> list[Line | None]:
    """Insert up to ``max_blanks`` blanks between adjacent lines to mark container boundaries.

    A single-line container may be just a paragraph, so it adds one blank instead of two.
    """
    padded_lines: list[Line | None] = lines[:1]
    for line in lines[1:]:
        containers = [padded_lines[-1].container, line.container]
        num_blanks = 0
        while containers[0] is not containers[1] and num_blanks < max_blanks:
            deeper_index = containers[1].depth > containers[0].depth
            num_blanks += min(containers[deeper_index].lines, 2)
            containers[deeper_index] = containers[deeper_index].container
        padded_lines += [None] * min(num_blanks, max_blanks) + [line]
    return padded_lines


def _line_weight(line: Line) -> int:
    return max(len(line.text) - line.link_chars, 0)


def _compute_line_weights(
    padded_lines: list[Line | None], window_lines: int
) -> list[int]:
    """Compute line weights, boosting lines from an ``h1`` up to the next all-blank window."""
    weights, factor = [], 1
    for i, line in enumerate(padded_lines):
        if line and line.heading == "h1":
            factor = _HEADLINE_FACTOR
        elif not any(padded_lines[i : i + window_lines]):
            factor = 1
        weights.append(factor * _line_weight(line) if line else 0)
    return weights


def _layout_key(line: Line) -> Hashable:
    """Return a grouping key shared by lines in the same body of text.

    Lines are grouped by their ``article`` element or container. Siblings with the same style share
    a key if they are sections, are named, or each contain a single paragraph.
    """
    container = line.container
    if container.article:
        return container.article
    if container.lines == 1:
        return container.outermost.container, container.outermost.style, "paragraphs"
    is_repeatable = container.tag == "section" or container.style != container.tag
    return (
        (container.outermost.container, container.style) if is_repeatable else container
    )


def _trim_to_main_layout(region_lines: Iterable[Line], lines: list[Line]) -> range:
    """Return the range from the first to the last line with the region's highest-weight layout."""
    layout_weights = Counter()
    for line in region_lines:
        layout_weights[_layout_key(line)] += _line_weight(line)
    main_layout = max(layout_weights, key=layout_weights.get)
    indices = [i for i, line in enumerate(lines) if _layout_key(line) == main_layout]
    return range(indices[0], indices[-1] + 1)


def _extend_to_headline(article: range, lines: list[Line]) -> range:
    start, stop = article.start, article.stop
    h1_indices = [i for i in range(stop) if lines[i].heading == "h1"]
    # Outside declared content, a non-adjacent headline is more likely to be the site name.
    if h1_indices and (
        h1_indices[-1] == start - 1 or lines[start].container.in_content
    ):
        start = min(start, h1_indices[-1])
    return range(start, stop)


def _get_container_spans(lines: list[Line]) -> dict[Element, range]:
    """Map each container to the range of lines it contains, including those of its descendants."""
    first_indices, last_indices = {}, {}
    for bounds, indices in (
        (first_indices, range(len(lines))),
        (last_indices, reversed(range(len(lines)))),
    ):
        for i in indices:
            container = lines[i].container
            while container and container not in bounds:
                bounds[container], container = i, container.container
    return {
        container: range(start, last_indices[container] + 1)
        for container, start in first_indices.items()
    }


class _PageRegions:
    """Split a page into text blocks (line ranges) and determine which belong to the article."""

    def __init__(
        self,
        padded_lines: list[Line | None],
        weights: list[int],
        window_lines: int,
        density_threshold: int,
    ):
        self.lines = [line for line in padded_lines if line]
        self.surge_chars = density_threshold
        self.spans = _get_container_spans(self.lines)
        line_offsets = list(accumulate(map(bool, padded_lines), initial=0))
        # Use a threshold of 1, since opening and closing text may be too short to count as dense.
        bounds = find_dense_regions(weights, window_lines, 1)
        self.stretches = [
            range(line_offsets[start], line_offsets[stop]) for start, stop in bounds
        ]

    def whole_article(self, core: range) -> range:
        """Expand the core to neighboring blocks twice, as the first pass can enlarge its region."""
        article = _extend_to_headline(core, self.lines)
        comment_indices = self._comments(core)
        for _ in range(2):
            article = _extend_to_headline(
                self._widened(article, comment_indices), self.lines
            )
        return article

    def _widened(self, article: range, comment_indices: set[int]) -> range:
        """Expand in both directions, stopping at a long non-body block outside the region."""
        before = [
            range(block.start, min(block.stop, article.start))
            for block in self.stretches
        ]
        after = [
            range(max(block.start, article.stop), block.stop)
            for block in self.stretches
        ]
        region = self._region(article)
        included = [article[0], article[-1]]
        for blocks in (reversed(before), after):
            for block in filter(None, blocks):
                candidates = self._without_strays(
                    [i for i in block if i not in comment_indices]
                )
                included += [i for i in candidates if i in region]
                outside_region = [i for i in candidates if i not in region]
                if self._is_running_text(outside_region):
                    included += outside_region
                elif self._is_long(i for i in block if i not in region):
                    break
        return range(min(included), max(included) + 1)

    def _region(self, article: range) -> range:
        """Return the line range of the declared content, or else of the article's container.

        The container's range includes any wrapper elements that start on the same line.
        """
        element = self.lines[article.start].container
        if element.in_content:
            return range(len(self.lines))
        while article[-1] not in self.spans[element]:
            element = element.container
        if element.tag in ("", "body"):
            return range(article.start, self.spans[element].stop)
        start = self.spans[element].start
        while (
            element.container.tag not in ("", "body")
            and self.spans[element.container].start == start
        ):
            element = element.container
        return self.spans[element]

    def _without_strays(self, indices: list[int]) -> list[int]:
        """Drop isolated short labels, unless they are paragraphs, headings or declared content."""
        groups = [
            list(group)
            for _, group in groupby(indices, lambda i: self.lines[i].container)
        ]
        return [i for group in groups if not self._is_stray(group) for i in group]

    def _is_stray(self, indices: list[int]) -> bool:
        line = self.lines[indices[0]]
        has_content_markup = (
            line.container.in_content or line.in_paragraph or line.heading
        )
        return (
            len(indices) == 1 and not has_content_markup and self._is_label(indices[0])
        )

    def _is_running_text(self, indices: list[int]) -> bool:
        """Check whether the lines are body text, not a bare note or a label with one paragraph."""
        if len(indices) < 2:
            return self._is_long(indices) and self.lines[indices[0]].in_paragraph
        first_line = self.lines[indices[0]]
        last_line = self.lines[indices[-1]]
        starts_body_text = first_line.heading in ("h1", "h2") or not self._is_label(
            indices[0]
        )
        if self._is_long(indices):
            return starts_body_text or len(indices) > 2
        return starts_body_text and last_line.in_paragraph

    def _comments(self, core: range) -> set[int]:
        """Return the line indices of comment threads after the article core.

        A thread contains only an optional title and identically styled entries, each consisting
        of an author name followed by text.
        """
        spans_by_thread = defaultdict(list)
        for element, span in self.spans.items():
            if (
                element.container
                and self.spans[element.container].start >= core.stop
                and len(span) > 1
            ):
                has_author = self._is_label(span[0]) and not self.lines[span[0]].heading
                if has_author and element.tag != "section":
                    spans_by_thread[element.container, element.style].append(span)
        thread_spans = []
        for (thread, _), comment_spans in spans_by_thread.items():
            span = self.spans[thread]
            has_title = bool(self.lines[span[0]].heading)
            if len(comment_spans) > 1 and sum(
                map(len, comment_spans)
            ) + has_title == len(span):
                thread_spans.append(span)
        comment_indices = set()
        for span in sorted(thread_spans, key=len, reverse=True):
            if (
                span[0] not in comment_indices
                and not self.lines[span[0]].container.in_content
            ):
                comment_indices.update(span)
        return comment_indices

    def _is_label(self, index: int) -> bool:
        return not self._is_long([index]) and not self.lines[index].text.endswith(
            _SENTENCE_ENDS
        )

    def _is_long(self, indices: Iterable[int]) -> bool:
        return sum(_line_weight(self.lines[i]) for i in indices) >= self.surge_chars
