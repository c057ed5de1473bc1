"""Main content extraction from web pages using tag ratios (Weninger, Hsu and Han, 2010).

A streaming parser emits one line per text block without building a DOM tree. Each line's
text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering splits the results
into a low and a high cluster. Lines in the high cluster are treated as content. The selection is
then expanded to the containers that hold most of those lines, so an article's headings and short
paragraphs are retained.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.texts import sanitize_text, make_text_udf

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ARTICLE_TAGS = ("article", "main")
CONTAINER_TAGS = frozenset("article body center div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html li menu nav ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, e.g. <li> closes the previous <li>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)

SMOOTHING_SIGMA = 1.0
MAX_LINK_DENSITY = 0.5
# Containers below this fraction of the largest one's dense text are treated as notices or teasers.
MIN_REGION_SHARE = 0.35

# Python rejects integer strings with thousands of digits. Truncating to eight digits is safe
# because such values are already outside the Unicode range.
_OVERLONG_CHARREF_PATTERN = "&#0*([0-9]{1,8})[0-9]*"


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Malformed HTML is parsed on a best-effort basis. Null, empty
    and boilerplate-only pages produce empty text. Each input row produces exactly one output row,
    regardless of its id.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, sigma) for html in documents.to_pylist()],
            pa.string(),
        )

    extracted_df = pages.select(
        "page_id",
        "url",
        make_text_udf(extract_batch, "string")(sanitize_text("html")).alias("text"),
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Extract the main text from a single HTML page."""
    parser = _LineParser()
    parser.feed(_repair_html(html))
    parser.close()
    lines = parser.lines
    ratios = np.array([line.ratio for line in lines])
    if not ratios.any():
        return ""
    # Use a log scale so one very long paragraph does not push the others into the low cluster.
    density = gaussian_smooth(np.log1p(ratios), sigma)
    threshold = min(two_means_threshold(density), density[ratios > 0].max())
    dense_lines = [
        lines[idx] for idx in np.flatnonzero((density >= threshold) & (ratios > 0))
    ]
    return "\n".join(
        line.text
        for line in _expand_to_content_region(lines, dense_lines)
        if line.is_prose
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalising the kernel at the edges."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    centred = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[centred]
        / np.convolve(np.ones(len(values)), kernel)[centred]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the two-means threshold, fixing the low centroid at 0 so all values can be high."""
    threshold = values.max() / 2
    while (new_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return threshold


def _repair_html(html: str) -> str:
    """Strip a trailing incomplete tag and truncate overlong numeric character references."""
    incomplete_tag = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    return re.sub(
        _OVERLONG_CHARREF_PATTERN,
        r"&#\1",
        html[: incomplete_tag.start()] if incomplete_tag else html,
    )


@dataclass(eq=False, slots=True)
class _Element:
    """An open or closed HTML element with its inherited state and line range.

    Siblings with equivalent markup have the same ``style``.
    """

    tag: str
    style: tuple = ()
    first_line: int = 0
    end_line: int | None = None
    unseen: bool = False
    furniture_depth: int = 0
    link: bool = False
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None


@dataclass(slots=True)
class _Line:
    text: str
    parent: _Element
    n_tags: int
    n_linked: int
    furniture: bool = False

    def lies_in(self, tag: str) -> bool:
        """Return whether the nearest ``<article>`` or ``<main>`` ancestor has the given tag."""
        return self.parent.article is not None and self.parent.article.tag == tag

    @property
    def style(self) -> tuple:
        """Markup signature shared by lines in similarly structured blocks."""
        return self.parent.tag, self.parent.container.style

    @property
    def ratio(self) -> float:
        """Characters per tag, excluding link text and boilerplate."""
        n_characters = 0 if self.furniture else max(len(self.text) - self.n_linked, 0)
        return n_characters / max(self.n_tags, 1)

    @property
    def is_prose(self) -> bool:
        """Whether the line is neither boilerplate nor an item in a list of links."""
        is_link_item = self.parent.tag in (
            "li",
            "div",
        ) and self.n_linked > MAX_LINK_DENSITY * len(self.text)
        return not (self.furniture or is_link_item)


class _LineParser(HTMLParser):
    """Parses HTML into lines; each line's tag count covers all tags since the previous line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = _Element("")
        root.block = root.container = root
        self.lines: list[_Line] = []
        self._open, self._open_tags = [root], Counter()
        self._furniture: list[_Element] = []
        self._pieces: list[str] = []
        self._n_tags = self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._open[-1].block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._open[-1].block.tag)
        self._n_tags += 1
        if tag in VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        is_boilerplate = _is_boilerplate(tag, attributes, parent)
        element = _Element(
            tag,
            style=(
                parent,
                attributes.get("class"),
                attributes.get("id") if tag == "div" else tag,
            ),
            first_line=len(self.lines),
            unseen=parent.unseen
            or tag in NON_TEXT_TAGS
            or (is_boilerplate and tag not in BLOCK_TAGS),
            furniture_depth=parent.furniture_depth + is_boilerplate,
            link=parent.link or (tag == "a" and "href" in attributes),
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.article = element if tag in ARTICLE_TAGS else parent.article
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_boilerplate:
            self._furniture.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].link:
                self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base method raises on most of them."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Flush the last line and flag boilerplate lines.

        An element such as a form that wraps an entire structured page is not boilerplate.
        """
        super().close()
        self._end_line()
        full_page_ranges = ((0, None), (0, len(self.lines)))
        n_wrappers = sum(
            (element.first_line, element.end_line) in full_page_ranges
            for element in self._furniture
        )
        parents = [line.parent for line in self.lines]
        if not any(
            parent.furniture_depth > n_wrappers or parent.article for parent in parents
        ):
            n_wrappers = 0
        for line in self.lines:
            line.furniture = line.parent.furniture_depth > n_wrappers

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.end_line, closed_tag = len(self.lines), element.tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                _Line(text, self._open[-1].block, self._n_tags, self._n_linked)
            )
            self._n_tags = 0
        self._pieces, self._n_linked = [], 0


def _expand_to_content_region(
    lines: list[_Line], dense_lines: list[_Line]
) -> list[_Line]:
    """Expand the high-density lines to their enclosing content region."""
    # If <article> or <main> holds enough of the dense text, ignore dense text outside it.
    lines_by_tag = [
        [line for line in dense_lines if line.lies_in(tag)] for tag in ARTICLE_TAGS
    ]
    article_lines = max(lines_by_tag, key=_size)
    if _size(article_lines) >= MIN_REGION_SHARE * (
        _size(dense_lines) - _size(article_lines)
    ):
        articles = _select_main_containers(article_lines, "article")
        article_indices = {
            idx
            for article in articles
            for idx in range(len(lines))[article.first_line : article.end_line]
        }
        return [lines[idx] for idx in sorted(article_indices)]

    containers = _select_main_containers(dense_lines, "container")
    content_indices = [
        idx for idx, line in enumerate(lines) if line.parent.container in containers
    ]
    styles = {lines[idx].style for idx in content_indices}
    first = content_indices[0]
    last = content_indices[-1]

    def continues_region(line: _Line) -> bool:
        return line.furniture or line.style in styles

    while first and (
        continues_region(lines[first - 1])
        or lines[first - 1].parent.tag in HEADING_TAGS
    ):
        first -= 1
    for idx in range(last + 1, len(lines)):
        if continues_region(lines[idx]):
            last = last if lines[idx].furniture else idx
        elif lines[idx].parent.tag not in HEADING_TAGS:
            break
    return lines[first : last + 1]


def _select_main_containers(lines: list[_Line], ancestor_attr: str) -> set[_Element]:
    """Return articles or containers with at least ``MIN_REGION_SHARE`` of the largest's text."""
    sizes = Counter()
    for line in lines:
        sizes[getattr(line.parent, ancestor_attr)] += len(line.text)
    min_size = MIN_REGION_SHARE * max(sizes.values())
    return {element for element, size in sizes.items() if size >= min_size}


def _size(lines: list[_Line]) -> int:
    return sum(len(line.text) for line in lines)


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> bool:
    """Return whether an element's tag or attributes mark it as hidden or boilerplate."""
    if tag in ("html", "body", "main"):
        return False
    hints = {tag} & BOILERPLATE_TAGS
    if attributes:
        if "hidden" in attributes or re.search(
            r"display\s*:\s*none", attributes.get("style") or ""
        ):
            return True
        attr_values = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        # Ignore names such as has-sidebar, which describe the surrounding layout.
        attr_values = re.sub(r"\b(?:has|no|with|category|tag)[-_]\S+", "", attr_values)
        words = (
            attr_values.split()
            if tag == "article"
            else re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_values)
        )
        hints |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    # Keep headers inside an article because they contain its title.
    in_article = parent.article is not None and parent.article.tag == "article"
    return bool(hints - {"header"} if in_article else hints)
