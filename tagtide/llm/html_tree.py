"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import TypeVar

T = TypeVar("T")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Start tag -> (open tags it implicitly closes, container tags that bound the search).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), tuple(BLOCK_TAGS)),
}
# Elements whose text is never rendered as prose.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object rp script select style svg
    template textarea title video""".split()
)
# Matches a comment, tag or declaration, any of which may be unterminated in a truncated page.
MARKUP = re.compile(r"""(?sx) <!--(?: -?> | .*? (?: --!?> | \Z ) )
      | < (?P<closing>/)? (?P<tag>[A-Za-z][^\s/>]*+)
          (?P<attributes>(?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
      | <[!?/] [^>]*+ >?""")
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Inside these elements, only the matching end tag is parsed as markup.
RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its descendants are numbered from ``number + 1`` to ``last``."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    is_silent: bool = False
    last: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class Run:
    """A text node, with its parent element and whether it is inside a link."""

    element: Element
    text: str
    is_link: bool


@dataclass(slots=True)
class Block:
    """The text runs between two block boundaries, and their enclosing block element."""

    element: Element
    runs: list[Run] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The concatenated text of all runs."""
        return "".join(run.text for run in self.runs)

    def is_at_top_of(self, element: Element) -> bool:
        """Return whether this block is directly inside ``element`` or one of its children."""
        return element in (self.element, self.element.parent)


def first_value_per_element(
    element_values: Iterable[tuple[Element, T]],
) -> dict[Element, T]:
    """Map each element to the first value in its subtree, given pairs in document order."""
    first_values = {}
    for element, value in element_values:
        while element and element not in first_values:
            first_values[element], element = value, element.parent
    return first_values


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
        or "visibility:hidden" in style
    )


class Page:
    """A page's ``elements`` and ``blocks`` in document order, without hidden or non-content text.

    Parsing is iterative and runs in linear time, regardless of nesting depth.
    """

    def __init__(self, html: str) -> None:
        root = Element(0, "html", {}, None)
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_blocks = [root]
        self._open_by_tag = defaultdict(list)
        self._block = None
        self._read(OVERLONG_REFERENCE.sub(r"&#\1", html))
        for element in self._open:
            element.last = len(self.elements) - 1

    def subtree_sums(self, counts: Counter) -> Counter:
        """Add each element's count to those of all its ancestors, in place."""
        for element in reversed(self.elements):
            if element.parent and counts.get(element):
                counts[element.parent] += counts[element]
        return counts

    def _read(self, html: str) -> None:
        pos = 0
        while markup := MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._end(tag)
            elif tag:
                attr_matches = ATTRIBUTE.findall(markup["attributes"])
                self._start(
                    tag, {name.lower(): "".join(value) for name, *value in attr_matches}
                )
                if tag in NON_CONTENT_TAGS and markup["attributes"].endswith("/"):
                    self._end(tag)
                elif tag in RAW_TEXT_ENDS:
                    pos = RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._add_text(html[pos:])

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._block = None
            if tag != "br":
                self._close(("p",), ("button", "noscript", "object", "template"))
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        is_hidden = tag not in ("html", "body") and _is_hidden(attributes)
        skip_text = parent.is_silent or tag in NON_CONTENT_TAGS or is_hidden
        element = Element(len(self.elements), tag, attributes, parent, skip_text)
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block = None
        if tag in HEADINGS:
            self._close(HEADINGS)
        elif tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS or tag == "a":
            self._close((tag,))
        elif self._innermost((tag,)) > self._open_blocks[-1].number:
            # A misnested inline end tag must not close blocks opened after its start tag.
            self._close((tag,))

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not text or element.is_silent or (self._block is None and text.isspace()):
            return
        if self._block is None:
            self._block = Block(self._open_blocks[-1])
            self.blocks.append(self._block)
        links = self._open_by_tag["a"]
        is_link = bool(links) and "href" in links[-1].attributes
        self._block.runs.append(Run(element, unescape(text), is_link))

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        open_stacks = filter(None, map(self._open_by_tag.get, tags))
        return max((elements[-1].number for elements in open_stacks), default=0)

    def _close(
        self, tags: tuple[str, ...] | frozenset[str], scope_tags: tuple[str, ...] = ()
    ) -> None:
        """Close the innermost matching element and its descendants, unless it is out of scope."""
        target = self._innermost(tags)
        if not target or target < self._innermost(scope_tags):
            return
        while self._open[-1].number >= target:
            element = self._open.pop()
            element.last = len(self.elements) - 1
            self._open_by_tag[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._block = None
