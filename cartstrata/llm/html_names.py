"""Keyword extraction from HTML class names, ids, roles and labels."""

import re
from functools import lru_cache

# Keywords that identify ads, other boilerplate and article content.
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog discussion disqus foot footer gdpr header login masthead menu modal nav
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social subscribe tags toolbar topbar trending
    widget""".split()
)
STORY_WORDS = {"article", "entry", "post", "story"}
ARTICLE_WORDS = STORY_WORDS | {"content", "main"}

# Names with one of these prefixes describe a topic or layout rather than the element's purpose.
_QUALIFIERS = {"category", "has", "no", "tag", "with"}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Letters between digits in generated names such as "css-1ad4" must not be treated as words.
_GENERATED_NAME_PATTERN = re.compile(r"\d[a-wyzA-Z]")
# Matches a keyword joined to a position prefix or container suffix, e.g. "mainmenu" or "adbox".
_COMPOUND_NAME_PATTERN = re.compile(
    "(?:bottom|left|main|page|reader|right|site|sub|top|user)?"
    f"({'|'.join(sorted(BOILERPLATE_WORDS))})"
    "(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)


def extract_name_words(tag: str, attributes: dict[str, str], use_id: bool) -> set[str]:
    """Return the words in an element's naming attributes, and in its tag for custom elements."""
    names = [tag] if "-" in tag else []
    for attribute, value in attributes.items():
        if attribute in ("class", "role", "itemprop") or (attribute == "id" and use_id):
            names += value.split()
        elif attribute == "aria-label" and value.isalpha():
            names.append(value)
        elif attribute.split("-")[:2] == ["data", "ad"]:
            names.append("ad")
    return set().union(*map(_words, names))


@lru_cache(maxsize=4096)
def _words(name: str) -> tuple[str, ...]:
    words = [word.lower() for word in _WORD_PATTERN.findall(name)]
    if not words or words[0] in _QUALIFIERS or _GENERATED_NAME_PATTERN.search(name):
        return ()
    return tuple(
        match[1] if (match := _COMPOUND_NAME_PATTERN.fullmatch(word)) else word
        for word in words
    )
