"""Detect a page's article and boilerplate regions from its markup and layout."""

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

from pricelake.llm.html_blocks import Block, Element, Page

# Tags and class, id or role tokens that commonly identify page regions.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads alert aside author bio byline complementary consent contentinfo copyright crumbs cta "
    "dialog disclaimer discussion feedback foot gdpr legal login meta modal nav notice pager "
    "pagination popular popup rail recommended replies reply respond responses share sharing side "
    "signup social tags teaser toolbar trending".split()
)
# These also match as substrings, as in "commentlist".
BOILERPLATE_STEMS = re.compile(
    "adbox|adslot|advert|banner|breadcrumb|comment(?!ar)|cookie|footer|menu|navbar|navigation|"
    "newsletter|promo|related|sidebar|sponsor|subscri|widget"
)
HEADER_NAMES = frozenset("head header masthead topbar".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = frozenset("content main".split())
_ANY_CONTENT = ARTICLE_NAMES | CONTENT_NAMES

# Headings that start a post-article section, such as comments or related links.
_POST_ARTICLE_PATTERN = re.compile(
    r"\W*((\d+ |reader |user )?comments|\d+ (comment|replies|responses)|leave a (comment|reply)"
    r"|related( articles| posts| stories)?|you (may|might) also like|most read)[\W\d]*",
    re.IGNORECASE,
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_HEADLINE_BONUS = 10
# Text length thresholds, in characters.
_LONG_SLOGAN, _SHORT_ARTICLE = 100, 200
# The page title may include the site and section names as well as the headline.
_MAX_TITLE_TO_HEADLINE_RATIO = 3


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _has_any_name(element: Element, names: frozenset[str]) -> bool:
    return not names.isdisjoint(element.names) and element.tag not in ("body", "html")


@functools.lru_cache(maxsize=4096)
def _has_boilerplate_name(names: frozenset[str]) -> bool:
    return not names.isdisjoint(BOILERPLATE_NAMES) or any(
        map(BOILERPLATE_STEMS.search, names)
    )


def _find_headlines(page: Page) -> set[Element]:
    """Return every h1, plus the element of the longest block that matches the page title.

    That block must be the only one in its element. If the page has an h1 it must also be a heading,
    since a title containing only the site name would otherwise match the logo.
    """
    h1_elements = {e for e in page.elements if e.tag == "h1"}
    title = page.title.casefold()
    block_counts = Counter(block.box for block in page.blocks)
    title_matches = [
        block
        for block in page.blocks
        if len(title) <= _MAX_TITLE_TO_HEADLINE_RATIO * _non_link_text_length(block)
        and block.text.casefold() in title
        and block_counts[block.box] == 1
        and (
            not h1_elements
            or block.box in h1_elements
            or block.box.tag in _SUBHEADING_TAGS
        )
    ]
    best_match = max(
        title_matches,
        key=lambda block: (len(block.text), block.box in h1_elements),
        default=None,
    )
    return h1_elements | {best_match.box} if best_match else h1_elements


class Regions:
    """A page's regions as four sets of elements, each of which may be empty.

    `headlines`, `boilerplate` and `article` are derived from the markup. `densest` is the subtree
    of the container that scores highest as an article based on its text alone.
    """

    def __init__(self, page: Page):
        self._page, self._root = page, page.elements[0]
        self.headlines = _find_headlines(page)
        content_markers = (
            e for e in page.elements if e.tag == "main" or e in self.headlines
        )
        self._headed = self._totals((element, 1) for element in content_markers).keys()
        self.boilerplate = self._within(
            [*self._marked_boilerplate(), *self._afterwords()]
        )
        content_blocks = [
            block for block in page.blocks if block.element not in self.boilerplate
        ]
        self.article = self._marked_article(content_blocks)
        self.densest = self._densest_container(content_blocks)

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _totals(self, values: Iterable[tuple[Element, float]]) -> Counter:
        """Sum the values over each element and its descendants."""
        totals = Counter()
        for element, value in values:
            totals[element] += value
        for element in reversed(self._page.elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _marked_boilerplate(self) -> Iterator[Element]:
        """Return elements marked as boilerplate, except article wrappers such as "has-sidebar"."""
        text_lengths = self._totals(
            (block.element, _non_link_text_length(block)) for block in self._page.blocks
        )
        article_elements = self._within(
            e
            for e in self._page.elements
            if e.tag == "article" or _has_any_name(e, ARTICLE_NAMES)
        )

        def has_boilerplate_markup(element: Element) -> bool:
            if element.tag in BOILERPLATE_TAGS or _has_boilerplate_name(element.names):
                return True
            is_header = element.tag == "header" or _has_any_name(element, HEADER_NAMES)
            return is_header and element not in article_elements

        def is_wrapper(element: Element) -> bool:
            if element not in self._headed or element.tag in ("header", "nav"):
                return element.tag in ("body", "html")
            threshold = (
                _SHORT_ARTICLE
                if _has_any_name(element, _ANY_CONTENT)
                else text_lengths[self._root] / 2
            )
            return (
                element.tag in ("article", "main") or text_lengths[element] > threshold
            )

        return (
            e
            for e in self._page.elements
            if has_boilerplate_markup(e) and not is_wrapper(e)
        )

    def _afterwords(self) -> Iterator[Element]:
        """Yield post-article headings, such as "Comments", and their following siblings.

        A section ends at the next heading of the same or a higher level, or at a sibling whose
        subtree includes a headline or <main>.
        """
        headings = (
            block for block in self._page.blocks if block.box.tag in _SUBHEADING_TAGS
        )
        section_starts = {
            block.box
            for block in headings
            if _POST_ARTICLE_PATTERN.fullmatch(block.text)
        }
        open_levels = {}
        for element in self._page.elements if section_starts else ():
            level = open_levels.get(element.parent, "")
            if element in section_starts:
                open_levels[element.parent] = element.tag
            elif element in self._headed or "h2" <= element.tag <= level:
                open_levels.pop(element.parent, None)
            if element.parent in open_levels:
                yield element

    def _marked_article(self, blocks: list[Block]) -> set[Element]:
        """Return the article elements identified by the most explicit markup on the page.

        When several candidates share that markup, those without the headline or much shorter than
        the longest are treated as comments or teasers for other pages.
        """
        text_lengths = self._totals(
            (block.element, _non_link_text_length(block)) for block in blocks
        )
        boxes = [element for element in self._page.elements if element.box is element]
        non_empty = [box for box in boxes if text_lengths[box]]
        for candidates in (
            [box for box in non_empty if box.tag == "article" and box in self._headed],
            [box for box in non_empty if box.tag == "article"],
            [box for box in non_empty if _has_any_name(box, ARTICLE_NAMES)],
            [
                box
                for box in non_empty
                if box.tag == "main" or _has_any_name(box, CONTENT_NAMES)
            ],
        ):
            max_length = max((text_lengths[box] for box in candidates), default=0)
            if candidates and (
                candidates[0].tag == "article"
                or 5 * max_length > text_lengths[self._root]
            ):
                selected = (
                    box
                    for box in candidates
                    if 3 * text_lengths[box] > max_length or box in self.headlines
                )
                return self._within(selected)
        return set()

    def _densest_container(self, blocks: list[Block]) -> set[Element]:
        """Return the subtree of the container with the highest text score.

        Non-link text has full weight in its nearest multi-block container and half in the next.
        Reader comments can be longer than the article but do not include the headline, so a
        headline's container is boosted if it has more text than a site slogan would.
        """
        block_counts = self._totals((block.element, 1) for block in blocks)
        containers = {}
        for element in self._page.elements:
            is_container = element.tag in _CONTAINER_TAGS and block_counts[element] > 1
            containers[element] = (
                element if is_container else containers.get(element.parent, element)
            )
        scores = Counter()
        for block in blocks:
            container = containers[block.box]
            scores[container] += _non_link_text_length(block)
            if container.parent:
                scores[containers[container.parent]] += _non_link_text_length(block) / 2
        for container in {
            containers[block.box] for block in blocks if block.box in self.headlines
        }:
            if (
                scores[container] > _LONG_SLOGAN
                and block_counts[container] < block_counts[self._root]
            ):
                scores[container] *= _HEADLINE_BONUS
        return self._within(element for element, _ in scores.most_common(1))
