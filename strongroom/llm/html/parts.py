"""Infer which page parts an element represents from its tag, classes, id and role."""

import re
from functools import lru_cache

# Keywords in tag names, classes, ids and roles, grouped by the page part they indicate.
_PART_KEYWORDS = {
    "story": "article content entry main post story text",
    "head": "header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "foot": "contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "form": "button form label login newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion disqus replies reply respond responses",
}
BOILERPLATE_PARTS = frozenset(_PART_KEYWORDS) - {"story", "head"}

_PART_BY_KEYWORD = {
    word: part for part, words in _PART_KEYWORDS.items() for word in words.split()
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A keyword with an optional position prefix or container suffix, e.g. "sitefooter", "commentlist".
_COMPOUND = re.compile(
    rf"(?:bottom|left|main|page|right|site|sub|top)??({'|'.join(_PART_BY_KEYWORD)})"
    r"(?:area|bar|block|box|container|list|section|slot|unit|wrap|wrapper)?"
)
# Classes that describe a topic or state rather than a page part, e.g. "tag-social", "has-comments".
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*")


@lru_cache(1 << 14)
def parts_named(names: str) -> frozenset[str]:
    """Return the page parts matched by the space-separated ``names``."""
    words = _WORD.findall(_MODIFIER.sub("", names))
    matches = (_COMPOUND.fullmatch(word.lower()) for word in words)
    return frozenset(_PART_BY_KEYWORD[match[1]] for match in matches if match)
