"""Extract classifier features from a block's ancestors, page position and text."""

from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from strongroom.llm.html.blocks import Element, Page
from strongroom.llm.html.parts import BOILERPLATE_PARTS, parts_named

IN_CLUTTER = "clutter"
IN_ARTICLE = "within=article"

# Weights for scoring content roots: a headline bonus, in characters, and a multiplier that favours
# a container with direct text over its parent.
_HEADLINE_WEIGHT, _OWN_TEXT_WEIGHT = 150, 1.25
_CONTAINER_TAGS = {"article", "div", "main", "section", "td"}
_ROOT_TAGS = ("", "body")


class _Lineage(NamedTuple):
    """The page parts matched by an element and its ancestors, and a hash of all their names."""

    parts: frozenset[str] = frozenset()
    path: int = 0
    in_teaser: bool = False


def _is_teaser(page: Page, element: Element) -> bool:
    """Return whether the element is an article that starts with a linked h2-h4 heading."""
    if element.tag != "article" or element.start == element.end:
        return False
    first_block = page.blocks[element.start]
    return (
        first_block.element.tag in ("h2", "h3", "h4") and first_block.link_share > 0.5
    )


def _build_lineages(page: Page) -> dict[Element | None, _Lineage]:
    """Map each element to its lineage.

    Boilerplate names are ignored on the body and on any element that contains both a headline and
    most of the page's text.
    """
    text_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    h1_counts = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    lineages = {None: _Lineage()}
    for element in page.elements:
        parent_lineage = lineages[element.parent]
        parts = parts_named(element.names)
        start, end = element.start, element.end
        has_main_text = (
            h1_counts[end] > h1_counts[start]
            and 2 * (text_offsets[end] - text_offsets[start]) > text_offsets[-1]
        )
        if has_main_text or element.tag == "body":
            parts -= BOILERPLATE_PARTS
        lineages[element] = _Lineage(
            parent_lineage.parts | parts,
            hash((parent_lineage.path, element.names)),
            parent_lineage.in_teaser or _is_teaser(page, element),
        )
    return lineages


def _find_container(element: Element) -> Element:
    """Return the parent or, if it wraps a single block, the grandparent when below the body."""
    parent = element.parent or element
    is_wrapper = (
        parent.end - parent.start == 1
        and parent.parent
        and parent.parent.tag not in _ROOT_TAGS
    )
    return parent.parent if is_wrapper else parent


def _find_content_roots(
    page: Page, lineages: dict[Element | None, _Lineage]
) -> tuple[Element, Element]:
    """Return the content root and the closest element that contains both it and its headline.

    The content root ("core" in feature names) is the element whose children contain the most prose.
    """
    scores, headline_positions = Counter(), []
    for position, (text, element, link_density) in enumerate(page.blocks):
        if not lineages[element].parts & BOILERPLATE_PARTS:
            score = (len(text) + _HEADLINE_WEIGHT * (element.tag == "h1")) * (
                1 - link_density
            )
            scores[_find_container(element)] += score
            if element.tag in _CONTAINER_TAGS:
                scores[element] += score * _OWN_TEXT_WEIGHT
            elif element.tag == "h1":
                headline_positions.append(position)
    content_root = article_root = max(scores, key=scores.get, default=page.elements[0])
    headline_position = max(
        (position for position in headline_positions if position < content_root.end),
        default=content_root.start,
    )
    while article_root.start > headline_position:
        article_root = article_root.parent
    return content_root, (
        content_root if article_root.tag in _ROOT_TAGS else article_root
    )


@lru_cache(1 << 14)
def _ancestor_features(
    tag: str, tags: frozenset[str], parts: frozenset[str]
) -> tuple[str, ...]:
    return (
        f"tag={tag or 'body'}",
        *(f"within={name}" for name in sorted(tags.difference(_ROOT_TAGS))),
        *(f"part={name}" for name in sorted(parts)),
    )


def block_features(page: Page) -> list[tuple[str, ...]]:
    """Return each block's feature names. Boilerplate parts are flagged regardless of position."""
    lineages = _build_lineages(page)
    content_root, article_root = _find_content_roots(page, lineages)
    has_article = "article" in content_root.tags
    has_story = "story" in lineages[content_root].parts
    features = []
    for position, (text, element, link_density) in enumerate(page.blocks):
        parts = lineages[element].parts
        matches_root = (
            element is content_root
            or lineages[_find_container(element)].path == lineages[content_root].path
        )
        region = (
            "before"
            if position < content_root.start
            else "in" if position < content_root.end else "after"
        )
        position_feature = f"{region}_core,alike={matches_root},titled={article_root.start <= position < article_root.end}"
        if lineages[element].in_teaser and not lineages[content_root].in_teaser:
            position_feature = "teaser"
        features.append(
            (
                *_ancestor_features(element.tag, element.tags, parts),
                IN_CLUTTER if parts & BOILERPLATE_PARTS else position_feature,
                f"beside_article={has_article and 'article' not in element.tags}",
                f"beside_story={has_story and 'story' not in parts}",
                f"length={min(len(text).bit_length() // 2, 3)}",
                f"links={round(3 * link_density)}",
                f"sentence={text[-1] in '.!?'}",
                f"copyright={'©' in text}",
            )
        )
    return features
