"""Extract the main text of web pages by scoring DOM elements.

Boilerplate is removed first. Each remaining paragraph is scored by length and comma count, and
the score is propagated to its ancestors with a weight that decays at each level. A container's
score is discounted by its link density. The highest-scoring container is selected, along with
any siblings that appear to be part of the same article.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

from pyspark.sql import DataFrame

from tagtide.llm.html_furniture import (
    ARTICLE_WORDS,
    find_boilerplate,
    is_landmark,
    extract_attribute_words,
)
from tagtide.llm.html_tree import HEADINGS, Element, Page, first_value_per_element
from tagtide.llm.tasks import make_text_udf

CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main text".split())
COMMA = re.compile("[,،、，]")

SUBHEADINGS = HEADINGS - {"h1"}
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "p pre li dd dt caption figcaption address summary".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table ul".split()
)
CONTAINER_TAGS = frozenset("center div dl header ol section table ul".split())
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5


class Paragraph(NamedTuple):
    """A block's non-boilerplate text and its number of link characters."""

    element: Element
    text: str
    link_chars: int


def _extract_paragraphs(page: Page) -> list[Paragraph]:
    boilerplate = find_boilerplate(page)
    paragraphs = []
    for block in page.blocks:
        runs = [run for run in block.runs if run.element not in boilerplate]
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.is_link
            )
            paragraphs.append(Paragraph(block.element, text, link_chars))
    return paragraphs


def _compute_link_densities(
    page: Page, paragraphs: list[Paragraph]
) -> dict[Element, float]:
    """Return the fraction of characters inside links for each element with text."""
    chars, link_chars = Counter(), Counter()
    for paragraph in paragraphs:
        chars[paragraph.element] += len(paragraph.text)
        link_chars[paragraph.element] += paragraph.link_chars
    chars, link_chars = page.subtree_sums(chars), page.subtree_sums(link_chars)
    return {element: link_chars[element] / count for element, count in chars.items()}


def _score_elements(
    paragraphs: list[Paragraph], densities: dict[Element, float]
) -> dict[Element, float]:
    scores = Counter()
    for element, text, _ in paragraphs:
        score = 1 + len(COMMA.findall(text)) + min(len(text) / 100, 3)
        score *= min(len(text) / FULL_PARAGRAPH_CHARS, 1) ** 2
        container = element.parent if element.tag in PARAGRAPH_TAGS else element
        for weight in ANCESTOR_WEIGHTS:
            if container:
                scores[container] += weight * score
                container = container.parent
    for element, score in scores.items():
        if is_landmark(element) or extract_attribute_words(element) & CONTENT_WORDS:
            scores[element] += min(4 * score, CONTENT_BONUS)
    return {
        element: score * (1 - densities[element]) for element, score in scores.items()
    }


def _find_sections(paragraphs: list[Paragraph]) -> dict[Element, str]:
    """Map containers after the page's ``h1`` that start with a subheading to that heading's tag."""
    first_blocks = first_value_per_element(
        (paragraph.element, paragraph.element) for paragraph in paragraphs
    )
    h1_index = next(
        (p.element.number for p in paragraphs if p.element.tag == "h1"), math.inf
    )
    return {
        element: first.tag
        for element, first in first_blocks.items()
        if element.number > h1_index
        and first.parent is element
        and first.tag in SUBHEADINGS
    }


def _expand_to_article(
    best: Element, paragraphs: list[Paragraph], sections: Container[Element]
) -> Element:
    """Expand the best container to its article or section, and to wrappers that add no text."""
    article = best
    while article and article.tag != "article":
        article = article.parent
    best = article or best
    positions = sorted(paragraph.element.number for paragraph in paragraphs)

    def count_paragraphs(element: Element) -> int:
        return bisect_right(positions, element.last) - bisect_left(
            positions, element.number
        )

    while parent := best.parent:
        is_section = parent in sections and not article
        if not is_section and count_paragraphs(parent) > count_paragraphs(best):
            break
        best = parent
    return best


def _style_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace normalised."""
    page = Page(html)
    paragraphs = _extract_paragraphs(page)
    densities = _compute_link_densities(page, paragraphs)
    scores = _score_elements(paragraphs, densities)
    top_candidate = max(
        scores, key=lambda element: (scores[element], -element.number), default=None
    )
    if top_candidate is None or not scores[top_candidate]:
        return ""
    sections = _find_sections(paragraphs)
    best = _expand_to_article(top_candidate, paragraphs, sections)
    # An <article> tag explicitly bounds the content; only its heading may come before it.
    has_article_tag = any(
        e.tag == "article" and best.holds(e) and e.holds(top_candidate)
        for e in page.elements
    )
    h1_counts = page.subtree_sums(
        Counter(p.element for p in paragraphs if p.element.tag == "h1")
    )

    def continues_article(sibling: Element) -> bool:
        if h1_counts[sibling] and not h1_counts[best] and sibling.number < best.number:
            return True
        # Divs without a class only count as similar if they are sections of the same heading level.
        is_same_level = best in sections and sections[best] == sections.get(sibling)
        is_similar = _style_signature(sibling) == _style_signature(best) and (
            is_same_level or _style_signature(best) != ("div", None)
        )
        has_high_score = (
            scores.get(sibling, 0) >= SIBLING_SCORE_RATIO * scores[top_candidate]
        )
        if has_article_tag or sibling.tag == "td":
            return is_similar and has_high_score
        return is_similar or has_high_score or sibling.tag in PROSE_TAGS

    selected = {best}
    for element in page.elements:
        is_parent_selected = element.parent in selected
        if element in densities and (
            is_parent_selected or element.parent is best.parent
        ):
            is_menu = densities[element] > MAX_LINK_DENSITY
            if is_parent_selected and (
                not is_menu or element.tag not in CONTAINER_TAGS
            ):
                selected.add(element)
            elif element.holds(top_candidate) or (
                not is_menu and continues_article(element)
            ):
                selected.add(element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in selected
    )


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``: each page's article, without menus, adverts, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. Each row is parsed independently and in full, with no shuffle.
    Null, empty and boilerplate-only pages produce an empty string. Ties between containers are
    broken by document order. Other columns are preserved; an existing ``text`` column is replaced.
    """
    return pages.withColumn(
        "text", make_text_udf(lambda: main_text, "string")(html_column)
    )
