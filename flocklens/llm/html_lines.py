"""Split HTML into lines of visible text and classify each line by its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from itertools import accumulate
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")

# HTML tags grouped by content type, and the class, id and role keywords that indicate boilerplate.
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header"
    " hgroup html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg"
    " template video".split()
)
_EXCLUDED_SECTION_KEYWORDS = set(
    "comment comments disqus recommended related replies reply".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo share sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]*"
)
_IMPLICITLY_CLOSED_TAGS = {"li", "dd", "dt", "td", "th"}
_ANYWHERE, _IN_MAIN, _IN_ARTICLE = range(3)


class LineRole(IntEnum):
    """Classification of a line based on its markup. ``FURNITURE`` means boilerplate."""

    PROSE = 0
    UNKNOWN = 1
    FURNITURE = 2


class Line(NamedTuple):
    """The whitespace-normalized text of one block, and its role."""

    text: str
    role: LineRole


class _Element(NamedTuple):
    """An open element. ``doubts`` marks it as boilerplate unless it wraps the main content."""

    tag: str = ""
    block: str = ""
    region: int = _ANYWHERE
    excluded: bool = False
    muted: bool = False
    doubts: bool = False
    first_line: int = 0


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's visible lines in order. Tolerates malformed HTML; runs in linear time."""
    reader, cursor = _Reader(), 0
    for token in _TOKEN.finditer(html):
        reader.add_text(html[cursor : token.start()])
        cursor = token.end()
        if token["closing"]:
            reader.close(token["tag"].lower())
        elif token["tag"]:
            reader.open(token["tag"].lower(), token["attributes"])
    reader.add_text(html[cursor:])
    reader.finish()

    lines = list(zip(reader.lines, _boilerplate_flags(reader), strict=True))
    region_sizes = Counter()
    for (text, element, _), is_boilerplate in lines:
        region_sizes[element.region] += 0 if is_boilerplate else len(text)
    # An article with at most 5% of the non-boilerplate text is a teaser, not the main content.
    candidates = (
        r
        for r in (_IN_ARTICLE, _IN_MAIN)
        if 20 * region_sizes[r] > region_sizes.total()
    )
    content_region = next(candidates, _ANYWHERE)
    return [
        Line(
            text,
            (
                LineRole.FURNITURE
                if is_boilerplate
                else _classify_line(element, is_link_dense, content_region)
            ),
        )
        for (text, element, is_link_dense), is_boilerplate in lines
    ]


def _boilerplate_flags(reader: "_Reader") -> Iterator[bool]:
    """Flag boilerplate lines.

    A suspected element that contains most of the text plus an ``h1``, article or main region is
    treated as a content wrapper instead.
    """
    elements = [element for _, element, _ in reader.lines]
    cum_sizes = [
        0,
        *accumulate(0 if e.excluded else len(text) for text, e, _ in reader.lines),
    ]
    cum_headings = [0, *accumulate(element.block == "h1" for element in elements)]
    cum_regions = [0, *accumulate(element.region for element in elements)]
    depth_deltas = [0] * (len(elements) + 1)
    for candidate, end in reader.doubted:
        start = candidate.first_line
        has_article = cum_regions[end] - cum_regions[start] > candidate.region * (
            end - start
        )
        has_most_text = 2 * (cum_sizes[end] - cum_sizes[start]) > cum_sizes[-1]
        if not (
            has_most_text and (has_article or cum_headings[end] > cum_headings[start])
        ):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    return (
        e.excluded or depth > 0 for e, depth in zip(elements, accumulate(depth_deltas))
    )


def _classify_line(
    element: _Element, is_link_dense: bool, content_region: int
) -> LineRole:
    if element.region < content_region:
        return LineRole.FURNITURE
    if content_region != _ANYWHERE and element.block in _PROSE_TAGS:
        return LineRole.PROSE
    return (
        LineRole.FURNITURE
        if is_link_dense and element.block != "h1"
        else LineRole.UNKNOWN
    )


class _Reader:
    """Tracks open elements and collects lines as (text, element, is_link_dense) tuples."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, _Element, bool]] = []
        self.doubted: list[tuple[_Element, int]] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._linked, self._holder = 0, self._stack[0]

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].muted:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._open["a"] else 0
            self._holder = self._stack[-1]

    def end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.lines.append((text, self._holder, 3 * self._linked > 2 * len(text)))
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        block = self._stack[-1].block
        if (block == "p" and tag in _BLOCK_TAGS) or {
            block,
            tag,
        } <= _IMPLICITLY_CLOSED_TAGS:
            self.close(block)
        self._stack.append(
            _make_child_element(self._stack[-1], tag, attributes, len(self.lines))
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open[tag] and self._pop() != tag:
            continue

    def finish(self) -> None:
        self.end_line()
        while len(self._stack) > 1:
            self._pop()

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self.end_line()
        if element.doubts:
            self.doubted.append((element, len(self.lines)))
        return element.tag


def _make_child_element(
    parent: _Element, tag: str, attributes: str, first_line: int
) -> _Element:
    attr_map = dict(_ATTRIBUTE.findall(attributes.lower())) if attributes else {}
    names = " ".join(
        attr_map[key] for key in ("class", "id", "role") if key in attr_map
    )
    keywords = set()
    if names and tag not in ("html", "body", "main"):
        keywords.update(re.findall("[a-z]+", _CONTENT_MODIFIER_CLASS.sub("", names)))

    region = parent.region
    if tag == "article":
        region = _IN_ARTICLE
    elif tag == "main" or "main" in attr_map.get("role", ""):
        region = max(region, _IN_MAIN)
    is_page_header = (tag == "header" or "header" in keywords) and region == _ANYWHERE
    maybe_boilerplate = (
        is_page_header
        or tag == "form"
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
        "style", ""
    ).replace(" ", "")
    is_non_content = (
        is_hidden
        or tag in _NON_CONTENT_TAGS
        or not keywords.isdisjoint(_EXCLUDED_SECTION_KEYWORDS)
    )
    if tag in _BLOCK_TAGS:
        is_excluded = parent.excluded or is_non_content
        return _Element(
            tag, tag, region, is_excluded, parent.muted, maybe_boilerplate, first_line
        )
    return _Element(
        tag,
        parent.block,
        region,
        parent.excluded,
        parent.muted or maybe_boilerplate or is_non_content,
    )
