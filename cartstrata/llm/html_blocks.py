"""Parse a web page into text blocks and their DOM positions, tolerating malformed HTML."""

import html
import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass

from cartstrata.llm.html_names import ADVERT_WORDS, extract_name_words

# Groups of element names from the HTML standard.
_RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
_NON_PROSE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
_IMPLIED_TAGS = {"body", "head", "html"}
_FORMATTING_TAGS = set(
    "b big em font i nobr s small strike strong sub sup tt u".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NON_ELEMENT_TAGS = _VOID_TAGS | _IMPLIED_TAGS | _FORMATTING_TAGS | _RAW_TEXT_TAGS

# No alternative backtracks once it starts matching, so a scan takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-z]))[^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python cannot parse integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SENTENCE_END_CHARS = tuple('.!?…。！？"”»')
_SHORT_BLOCK_CHARS = 60
_LINK_DENSITY_THRESHOLD = 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An element in the page's DOM tree.

    ``words`` holds the name tokens from its tag and attributes, and ``block`` is its nearest
    block-level ancestor, or the element itself if it is block-level.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    block: "Element | None" = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False
    words: Set[str] = frozenset()


@dataclass(slots=True)
class Block:
    """Text between two block boundaries.

    ``element`` is the deepest element containing all of the text, ``link_share`` is its link
    density, and ``distance`` is the tree distance from the previous block.
    """

    text: str
    element: Element
    link_share: float
    distance: int

    @property
    def tag(self) -> str:
        return self.element.block.tag

    @property
    def ends_sentence(self) -> bool:
        return self.text.endswith(_SENTENCE_END_CHARS)

    @property
    def is_short(self) -> bool:
        return len(self.text) < _SHORT_BLOCK_CHARS

    @property
    def is_link(self) -> bool:
        return self.link_share > _LINK_DENSITY_THRESHOLD

    @property
    def is_label(self) -> bool:
        """Whether this is a link, or a short phrase that is neither a sentence nor an h1-h3 heading."""
        is_phrase = self.is_short and not self.ends_sentence
        return self.is_link or (is_phrase and self.tag not in ("h1", "h2", "h3"))


class Page:
    """A parsed page: ``elements``, parents before children, and visible ``blocks`` in document order.

    Character references are decoded and whitespace is collapsed to single spaces. One <br> counts
    as whitespace, and two in a row end a block. Adverts inside a paragraph are excluded from its
    text. ``controls`` lists the elements that contain a form control outside any form.
    """

    def __init__(self, markup: str):
        self._open = self._holder = Element("", {})
        self._open.block = self._open
        self.elements = [self._open]
        self.blocks = []
        self.controls = []
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._chars = 0
        self._after_break = False
        # The minimum depth since the last text node, and its value when the current block began.
        self._shallowest = self._shared_depth = 0

        position = 0
        markup = markup.removeprefix("\ufeff")
        while match := _MARKUP_PATTERN.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            closing_slash, tag, raw_attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                tag = tag.lower()
                if tag in _RAW_TEXT_TAGS and not raw_attributes.endswith("/"):
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(markup, position).start()
                    )
                self._start(tag, raw_attributes)
        self._add_text(markup[position:])
        self._end_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if (
            tag in _FORM_CONTROL_TAGS
            and not self._open.hidden
            and not self._open_tags["form"]
        ):
            self.controls.append(self._open)
        if tag in _NON_ELEMENT_TAGS:
            return
        if tag in ("br", "hr"):
            self._break_line(ends_block=tag == "hr" or self._after_break)
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open.block.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(open_tag)
        elif tag == "a":
            self._end("a")
        elif raw_attributes.endswith("/"):
            return
        matches = _ATTRIBUTE_PATTERN.findall(raw_attributes)
        self._enter(tag, {name.lower(): "".join(values) for name, *values in matches})

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open
        self._open = element = Element(
            tag, attributes, parent, parent.block, parent.depth + 1
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        # A heading usually has an id derived from its title, and often an anchor link to that id.
        in_heading = element.block.tag in HEADING_TAGS
        if attributes or "-" in tag:
            element.words = extract_name_words(tag, attributes, use_id=not in_heading)
        href = attributes.get("href") if tag == "a" else None
        is_link = href is not None and not (in_heading and href[:1] == "#" != href)
        element.in_link = parent.in_link or is_link
        element.hidden = parent.hidden or _is_hidden(element)
        self.elements.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        while self._open_tags.get(tag):
            closed, self._open = self._open, self._open.parent
            self._open_tags[closed.tag] -= 1
            self._shallowest = min(self._shallowest, self._open.depth)
            if closed.block is closed:
                self._end_block()
            if closed.tag == tag:
                break

    def _break_line(self, ends_block: bool) -> None:
        self._parts.append(" ")
        self._after_break = True
        if ends_block:
            self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if self._open.hidden:
            return
        text = (
            html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if char_count := len(text.strip()):
            if not self._chars:
                self._holder, self._shared_depth = self._open, self._shallowest
            while self._chars and self._holder.depth > self._shallowest:
                self._holder = self._holder.parent
            self._chars += char_count
            self._link_chars += char_count * self._open.in_link
            self._shallowest, self._after_break = self._open.depth, False

    def _end_block(self) -> None:
        if self._chars:
            endpoints = (
                self._holder,
                self.blocks[-1].element if self.blocks else self._holder,
            )
            distance = sum(
                max(0, element.block.depth - self._shared_depth)
                for element in endpoints
            )
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._holder, self._link_chars / self._chars, distance)
            )
        self._parts, self._link_chars, self._chars = [], 0, 0


def _is_hidden(element: Element) -> bool:
    if element.tag in _NON_PROSE_TAGS or "hidden" in element.attributes:
        return True
    if element.block.tag == "p" and element.words & ADVERT_WORDS:
        return True
    style = element.attributes.get("style")
    return bool(style and _HIDDEN_STYLE_PATTERN.search(style))
