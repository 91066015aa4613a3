"""Detect web page boilerplate: menus, notices, adverts, forms and reader comments.

Boilerplate is identified by tags, roles, class names and labels such as "3 comments". Class names
are the weakest signal, because a page wrapper or an article section may use them too.
"""

import re
from collections import Counter

from tagtide.llm.html_tree import (
    HEADINGS,
    Block,
    Element,
    Page,
    first_value_per_element,
)

BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search""".split()
)
# Keywords in class names and ids. BOILERPLATE_WORDS can also appear on page wrappers.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    consent cookie cookies copyright disclaimer foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice notices pager pagination popup promo rail recommended
    related share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
COMMENT_WORDS = frozenset(
    "comment commentbox commentlist comments discussion disqus replies reply respond".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# A heading or label marks boilerplate if it has one of LABEL_WORDS and uses only LABEL_VOCABULARY.
LABEL_WORDS = frozenset(
    "advertisement comment comments newsletter related replies reply sponsored subscribe".split()
)
LABEL_VOCABULARY = (BOILERPLATE_WORDS | COMMENT_WORDS | ARTICLE_WORDS).union(
    """a add articles content latest leave links main media our policy posts reader readers recent
    settings site stories the this to user""".split()
)
# Class names such as has-sidebar or comments-open describe the content, not the element.
DESCRIPTIVE_CLASS = re.compile(
    r"(?:has|is|no|with|without|tag|category)[-_]|comments[-_](?:open|enabled)$"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
TEXT_WORD = re.compile(r"[^\W\d_]+")


def extract_attribute_words(
    element: Element, attributes: tuple[str, ...] = ("class", "id")
) -> set[str]:
    """Return the lowercase words in the given attributes, skipping descriptive class names."""
    names = " ".join(
        element.attributes.get(attribute, "") for attribute in attributes
    ).split()
    identifying_names = (name for name in names if not DESCRIPTIVE_CLASS.match(name))
    return {
        word.lower() for name in identifying_names for word in NAME_WORD.findall(name)
    }


def is_landmark(element: Element) -> bool:
    """Return whether the element is explicitly marked up as the article or main content."""
    return (
        element.tag in ("article", "main")
        or element.attributes.get("role") in ("article", "main")
        or element.attributes.get("itemprop") == "articleBody"
    )


def _extract_text_words(text: str) -> set[str]:
    return set(TEXT_WORD.findall(text.lower()))


def _extract_hint_words(
    element: Element, first_block: Block, contains_h1: bool
) -> set[str]:
    """Extract hint words from an element's attributes and labels, given its first text block."""
    is_heading = first_block.element.tag in HEADINGS
    heading_words = (
        _extract_text_words(first_block.text)
        if is_heading and first_block.is_at_top_of(element)
        else set()
    )
    words = extract_attribute_words(element, ("class", "itemprop"))
    # An id that repeats a heading such as "Side effects" is just a link anchor.
    if (
        id_words := extract_attribute_words(element, ("id",))
    ) != heading_words or heading_words <= LABEL_VOCABULARY:
        words |= id_words
    for label in (
        heading_words,
        _extract_text_words(element.attributes.get("aria-label", "")),
    ):
        if (
            label
            and label <= LABEL_VOCABULARY
            and not (contains_h1 or is_landmark(element))
        ):
            words |= label & LABEL_WORDS
    return words


def _hint_words_by_element(page: Page) -> dict[Element, set[str]]:
    """Map elements with text to hint words. Skip code, whose classes are syntax highlighting."""
    first_blocks = first_value_per_element(
        (run.element, block)
        for block in page.blocks
        for run in block.runs
        if run.text.strip()
    )
    h1_counts = page.subtree_sums(Counter(e for e in page.elements if e.tag == "h1"))
    hints, in_code = {}, set()
    for element in page.elements:
        if element.parent in in_code or element.tag in ("pre", "code"):
            in_code.add(element)
        elif element in first_blocks and element.tag not in ("html", "body", "main"):
            hints[element] = _extract_hint_words(
                element, first_blocks[element], element in h1_counts
            )
    return hints


def _find_page_wrappers(page: Page, known_boilerplate: set[Element]) -> set[Element]:
    """Find the page's wrapper elements, regardless of their class names or ids.

    A wrapper contains an ``h1`` or landmark and most of the text outside ``known_boilerplate``. If
    the page has no ``h1`` or landmark, a wrapper contains a subheading and all of the text.
    """
    chars = Counter()
    for block in page.blocks:
        for run in block.runs:
            if not run.is_link and run.element not in known_boilerplate:
                chars[run.element] += len(run.text.strip())
    chars = page.subtree_sums(chars)
    if content_markers := [e for e in page.elements if e.tag == "h1" or is_landmark(e)]:
        candidates = page.subtree_sums(
            Counter(e for e in content_markers if e not in known_boilerplate)
        )
        return {
            element
            for element in candidates
            if 2 * chars[element] > chars[page.elements[0]]
        }
    block_counts = page.subtree_sums(Counter(block.element for block in page.blocks))
    candidates = page.subtree_sums(
        Counter(e for e in page.elements if e.tag in HEADINGS)
    )
    return {
        element for element in candidates if block_counts[element] == len(page.blocks)
    }


def find_boilerplate(page: Page) -> set[Element]:
    """Return all boilerplate elements and their descendants.

    Forms and elements with boilerplate keywords are exempt if they are page wrappers. An article's
    own header is treated as content.
    """
    hints = _hint_words_by_element(page)
    known_boilerplate = set()
    for element in page.elements:
        if (
            element.parent in known_boilerplate
            or element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
            or COMMENT_WORDS.intersection(hints.get(element, ()))
        ):
            known_boilerplate.add(element)

    boilerplate = set(known_boilerplate)
    wrappers = _find_page_wrappers(page, known_boilerplate)
    in_article = set()
    for element in page.elements:
        words = hints.get(element, set())
        if element.parent in in_article or is_landmark(element):
            in_article.add(element)
        is_header = element.tag == "header" or "header" in words
        context_words = words.union(hints.get(element.parent, ()))
        is_page_header = is_header and not (
            element in in_article or context_words & ARTICLE_WORDS
        )
        is_candidate = (
            element.tag == "form" or words & BOILERPLATE_WORDS or is_page_header
        )
        is_exempt = element in wrappers and element.tag != "header"
        if element.parent in boilerplate or (is_candidate and not is_exempt):
            boilerplate.add(element)
    return boilerplate
