"""Page layout analysis that locates the article and boilerplate (menus, ads, comments, etc.)."""

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator

from cartstrata.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Block, Element, Page
from cartstrata.llm.html_names import ARTICLE_WORDS, BOILERPLATE_WORDS, STORY_WORDS

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"[\d\W]*((reader )?comments?|replies|responses|advertisement|sponsored|related articles"
    r"|kommentare?|anzeige|commentaires?|publicité|comentarios?|publicidad)[\d\W]*",
    re.IGNORECASE,
)
_COPYRIGHT_PATTERN = re.compile(r"©|all rights reserved", re.IGNORECASE)
_HEADER_MARKERS = {"banner", "header", "masthead"}
# Boilerplate markers that themes and frameworks also put on the wrapper of an entire article.
_FRAME_MARKERS = {"form", "side", "sidebar", "widget"}
_ARTICLE_TAGS = {"article", "main"}
_CONTAINER_TAGS = {"article", "div", "li", "section"}
_SECTION_TAGS = {"article", "section"}
_TABLE_TAGS = {"table", "tbody", "tr"}
_NOTICE_BLOCKS, _LEAD_BLOCKS = 3, 8

# Weights for scoring article candidates: the fraction of an element's prose score propagated to
# its parent, the weight of list item text, and the multiplier applied per article signal.
_PARENT_SCORE_WEIGHT = 0.75
_ITEM_SCORE_WEIGHT = 0.25
_ARTICLE_SIGNAL_WEIGHT = 3
# A headline adds one article signal per paragraph directly below it, up to this limit.
_HEADED_PARAGRAPHS = 2


class Layout:
    """Block indices of a page's boilerplate (``furniture``) and article container (``article``)."""

    def __init__(self, page: Page):
        self._blocks = blocks = page.blocks
        self._first, self._last = {}, {}
        for index, block in enumerate(blocks):
            _propagate_to_ancestors(self._first, block.element, index)
            _propagate_to_ancestors(
                self._last, blocks[~index].element, len(blocks) - 1 - index
            )
        self._elements = [
            element for element in page.elements if element in self._first
        ]
        self._signed = {
            el
            for el in self._elements
            if _count_article_signals(el) and not _get_markers(el)
        }
        self._landmarks = _with_ancestors(
            el for el in self._elements if el.tag in ("h1", "main")
        )
        self.furniture, self.article = set(), set()
        has_empty_article = any(
            el.tag == "article" and el not in self._first for el in page.elements
        )
        if blocks and (self._signed or self._landmarks or not has_empty_article):
            boilerplate = self._find_furniture(page.controls)
            self.furniture = self._numbers_in(boilerplate)
            self.article = self._find_article(boilerplate)

    def _find_furniture(self, controls: list[Element]) -> set[Element]:
        """Return boilerplate elements, including article headers except for their headings."""
        markers = self._marks()
        headers = set(
            self._story_headers([el for el in markers if markers[el] == {"header"}])
        )
        unmarked = self._captioned() | self._entries()
        unmarked.update(self._notices(controls), self._imprint())
        headings = _with_ancestors(
            block.element for block in self._blocks if block.tag in HEADING_TAGS
        )
        header_boilerplate = self._with_descendants(headers) - headings
        return (
            self._with_descendants(markers.keys() - headers | unmarked)
            | header_boilerplate
        )

    def _marks(self) -> dict[Element, set[str]]:
        """Map elements to their boilerplate markers, excluding wrappers around the article.

        A wrapper contains a landmark and most of the page's prose. If every article candidate is
        inside a marked element, it only needs a candidate and more prose than the unmarked content.
        """
        markers = {
            element: words
            for element in self._elements
            if (words := _get_markers(element))
        }
        marked = self._with_descendants(markers)
        scores = self._prose()
        unmarked_score = self._prose(marked)[None]
        candidates = self._signed.union(el for el in self._landmarks if el.tag == "h1")
        candidate_ancestors = (
            _with_ancestors(candidates) if candidates <= marked else set()
        )
        signal_ancestors = _with_ancestors(self._signed)

        def is_wrapper(element: Element) -> bool:
            if element.tag == "header":
                return False
            if element in self._landmarks and scores[element] > scores[None] / 2:
                return (
                    not markers[element] <= _HEADER_MARKERS
                    or element in signal_ancestors
                )
            if (
                element.tag == "form"
                and self._size(element) == len(self._blocks) > _NOTICE_BLOCKS
            ):
                return True
            may_wrap_article = (
                element in candidate_ancestors and markers[element] <= _FRAME_MARKERS
            )
            return may_wrap_article and scores[element] > unmarked_score

        return {
            element: words
            for element, words in markers.items()
            if not is_wrapper(element)
        }

    def _story_headers(self, headers: list[Element]) -> Iterator[Element]:
        """Yield headers inside an article, and menu-free headers in the body text's container."""
        if not headers:
            return
        articles = (
            el for el in self._elements if el.tag == "article" or el.words & STORY_WORDS
        )
        article_descendants, signal_descendants = map(
            self._with_descendants, (articles, self._signed)
        )
        link_ancestors = _with_ancestors(
            block.element for block in self._blocks if block.is_link
        )
        for header in headers:
            next_blocks = self._blocks[self._last[header] + 1 : self._last[header] + 2]
            precedes_paragraph = any(
                b.tag == "p" and b.element.block.parent is header.parent
                for b in next_blocks
            )
            is_near_text = header in signal_descendants or (
                precedes_paragraph and header.depth > 1
            )
            if header in article_descendants or (
                is_near_text and header not in link_ancestors
            ):
                yield header

    def _imprint(self) -> Iterator[Element]:
        """Yield the trailing copyright notice, unless it is a paragraph of the preceding text."""
        last_block = self._blocks[-1]
        if self._size(last_block.element) == 1 and _COPYRIGHT_PATTERN.search(
            last_block.text
        ):
            container = last_block.element.block
            if (
                last_block.tag != "p"
                or container.depth == 1
                or self._size(container.parent) == 1
            ):
                yield from {last_block.element} - self._with_descendants(self._signed)

    def _captioned(self) -> set[Element]:
        """Return boilerplate labels such as 'Comments' and the containers or sections they start."""
        labels = {
            block.element.block
            for block in self._blocks
            if _is_boilerplate_label(block)
        }
        containers = set()
        sections = set()
        open_heading_by_parent = {}
        for element in self._elements if labels else ():
            if element in self._landmarks:
                open_heading_by_parent.pop(element.parent, None)
                continue
            first_block = self._blocks[self._first[element]]
            if (
                element.tag in _CONTAINER_TAGS
                and self._size(element) > 1
                and _is_boilerplate_label(first_block)
            ):
                containers.add(element)
            if (
                element.tag in HEADING_TAGS
                and element.tag <= open_heading_by_parent.get(element.parent, "h6")
            ):
                open_heading_by_parent.pop(element.parent, None)
                if element in labels:
                    open_heading_by_parent[element.parent] = element.tag
            is_standalone_label = (
                element in labels and element.tag != "p" and self._size(element) == 1
            )
            if is_standalone_label or (
                element.parent in open_heading_by_parent and element.tag != "p"
            ):
                sections.add(element)
        return sections | containers - {container.parent for container in containers}

    def _entries(self) -> set[Element]:
        """Return similar siblings that each start with a name, date or link, or end with a link.

        These are comments and teasers. A plain heading could also start a section of the article.
        """
        groups = defaultdict(dict)
        for element in self._elements:
            if element.tag in _CONTAINER_TAGS:
                first = self._blocks[self._first[element]]
                last = self._blocks[self._last[element]]
                has_heading = first.tag in HEADING_TAGS and not first.is_link
                is_article_part = has_heading and (
                    element.tag == "section" or element.parent in self._signed
                )
                is_article_part |= (
                    element.parent if has_heading else element
                ) in self._landmarks
                is_article_part |= element.tag == last.tag == "li" or first.tag == "dt"
                is_entry = last is not first and (
                    first.is_label or last.link_share == 1
                )
                group_key = (
                    element.parent,
                    element.tag,
                    element.attributes.get("class"),
                )
                groups[group_key][element] = is_entry and not is_article_part
        return set().union(
            *(
                group
                for group in groups.values()
                if len(group) > 1 and all(group.values())
            )
        )

    def _notices(self, controls: list[Element]) -> Iterator[Element]:
        """Yield small containers with a form control and at most one call-to-action sentence."""
        for container in _with_ancestors(controls) - self._landmarks - self._signed:
            if (
                container.tag == "div"
                and container in self._first
                and self._size(container) <= _NOTICE_BLOCKS
            ):
                start = self._first[container]
                blocks = self._blocks[start : self._last[container] + 1]
                num_sentences = sum(
                    not block.is_label and block.tag not in HEADING_TAGS
                    for block in blocks
                )
                follows_heading = start and self._blocks[start - 1].tag in HEADING_TAGS
                if (
                    num_sentences <= 1
                    and not follows_heading
                    and all(block.tag != "pre" for block in blocks)
                ):
                    yield container

    def _find_article(self, boilerplate: set[Element]) -> set[int]:
        """Return the block indices of the subtree with the highest text density and its headline."""
        density = self._prose(boilerplate, _PARENT_SCORE_WEIGHT, _ITEM_SCORE_WEIGHT)
        headlines = self._headlines()
        # A linked headline may be the site name or point to another article.
        unlinked_headlines = {
            el: index
            for el, index in headlines.items()
            if not self._blocks[index].is_link
        }
        unlinked_h1s = (
            block.element
            for block in self._blocks
            if block.tag == "h1" and not block.is_link
        )
        articles_with_h1 = {
            element
            for element in _with_ancestors(unlinked_h1s)
            if element.tag == "article"
        }

        def score_candidate(element: Element) -> tuple[bool, float]:
            num_signals = _count_article_signals(element)
            if element in unlinked_headlines:
                stop = (
                    min(
                        self._last[element],
                        unlinked_headlines[element] + _HEADED_PARAGRAPHS,
                    )
                    + 1
                )
                next_blocks = self._blocks[unlinked_headlines[element] + 1 : stop]
                num_signals += max(
                    1,
                    sum(
                        block.tag == "p" and not block.is_label for block in next_blocks
                    ),
                )
            return (
                element in articles_with_h1,
                density[element] * _ARTICLE_SIGNAL_WEIGHT**num_signals,
            )

        candidates = (
            el for el in self._elements if el.block.tag not in PROSE_TAGS | _TABLE_TAGS
        )
        best = max(
            (el for el in candidates if el not in boilerplate),
            key=score_candidate,
            default=None,
        )
        if best is None:
            return set()
        continuations = {
            element
            for element in self._elements
            if _is_article_continuation(element, best)
        }
        article_indices = self._numbers_in(
            self._with_descendants({best, *continuations})
        )
        if best not in headlines:
            return article_indices.union(
                self._lead_in(best, min(article_indices), headlines)
            )
        # If no container separates the article from the top of the page, start at its headline.
        start = (
            headlines[best]
            if self._first[best] == 0 and not _count_article_signals(best)
            else 0
        )
        return {index for index in article_indices if index >= start} | {
            headlines[best]
        }

    def _lead_in(
        self, body: Element, start: int, headlines: dict[Element, int]
    ) -> range:
        """Return the indices of the headline and lead, or heading, above a body with no heading."""
        if (
            not start
            or self._blocks[start].tag in HEADING_TAGS
            or body in self._landmarks
        ):
            return range(0)
        headline_index = max(
            (index for index in headlines.values() if index < start), default=start
        )
        lead = range(headline_index, start)
        if 0 < len(lead) <= _LEAD_BLOCKS and not any(
            self._blocks[index].is_link for index in lead
        ):
            return lead
        return range(start - (self._blocks[start - 1].tag in HEADING_TAGS), start)

    def _headlines(self) -> dict[Element, int]:
        """Map each element that has a headline to the headline's block index.

        A headline belongs to the smallest element that starts with it and contains the next
        sentence. If their only common ancestor is a page wrapper, the sentence's container is used.
        When the site name occupies the ``h1``, a single ``h2`` also counts as a headline.
        """
        blocks = {
            index: block
            for index, block in enumerate(self._blocks)
            if index not in self.furniture
        }
        top_headings = [
            (block.tag, block.is_link)
            for block in blocks.values()
            if block.tag in ("h1", "h2")
        ]
        has_site_name = self._blocks[0].tag == "h1" and top_headings == [
            ("h1", True),
            ("h2", False),
        ]
        headline_tags = ("h1", "h2") if has_site_name else ("h1",)
        headlines, headline_index = {}, None
        for index, block in blocks.items():
            if block.tag in headline_tags:
                headline_index = index
            elif headline_index is not None and not block.is_label:
                container = self._blocks[headline_index].element.block
                start = self._first[container]
                while self._last[container] < index:
                    container = container.parent
                if self._first[container] < start or container.parent is None:
                    text_element = block.element.block
                    container = (
                        text_element.parent
                        if text_element.tag in PROSE_TAGS
                        else text_element
                    )
                headlines[container], headline_index = headline_index, None
        return headlines

    def _prose(
        self,
        excluded: Container[Element] = (),
        parent_weight: float = 1,
        item_weight: float = 1,
    ) -> dict[Element | None, float]:
        """Return weighted non-link character counts per subtree, with the page total under None."""
        scores = defaultdict(float)
        for block in self._blocks:
            if block.element not in excluded:
                weight = (1 - block.link_share) * (
                    item_weight if block.tag == "li" else 1
                )
                scores[block.element.block] += len(block.text) * weight
        for element in reversed(self._elements):
            scores[element.parent] += scores[element] * (
                1 if self._size(element) == 1 else parent_weight
            )
        return scores

    def _size(self, element: Element) -> int:
        return self._last[element] - self._first[element] + 1

    def _numbers_in(self, elements: set[Element]) -> set[int]:
        return {
            index
            for index, block in enumerate(self._blocks)
            if block.element in elements
        }

    def _with_descendants(self, roots: Iterable[Element]) -> set[Element]:
        found = set(roots)
        for element in self._elements if found else ():
            if element.parent in found:
                found.add(element)
        return found


def _propagate_to_ancestors(
    values: dict, element: Element | None, value: object
) -> None:
    """Assign ``value`` to an element and its ancestors, stopping at the first one already set."""
    while element and element not in values:
        values[element], element = value, element.parent


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    found = {}
    for element in elements:
        _propagate_to_ancestors(found, element, True)
    return set(found)


def _get_markers(element: Element) -> set[str]:
    """Return boilerplate markers, skipping code blocks, where names are for syntax highlighting."""
    if element.block.tag == "pre":
        return set()
    hidden_markers = (
        {"unread"} if element.attributes.get("aria-hidden") == "true" else set()
    )
    return (
        element.words & BOILERPLATE_WORDS
        | {element.tag} & _BOILERPLATE_TAGS
        | hidden_markers
    )


def _count_article_signals(element: Element) -> int:
    return (element.tag in _ARTICLE_TAGS) + bool(element.words & ARTICLE_WORDS)


def _is_boilerplate_label(block: Block) -> bool:
    is_item_or_cell = block.tag in ("li", "td", "th")
    return (
        block.is_short
        and not is_item_or_cell
        and bool(_BOILERPLATE_LABEL_PATTERN.fullmatch(block.text))
    )


def _is_article_continuation(element: Element, article: Element) -> bool:
    """Return whether ``element`` is a sibling that continues the article."""
    if element.parent is not article.parent or element.tag != article.tag:
        return False
    class_name = element.attributes.get("class")
    return class_name == article.attributes.get("class") and (
        bool(class_name) or element.tag in _SECTION_TAGS
    )
