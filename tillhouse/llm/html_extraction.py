"""Extract the main text of web pages by scoring the element tree.

Boilerplate is pruned first. Each remaining paragraph is scored by its length and comma count, and the
score propagates to its ancestors with a weight that decays with distance. A container's score is
discounted by its link density. The top-scoring container is kept, along with any siblings that score
nearly as well or look like prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import with_arrow_columns
from tillhouse.llm.html_tree import (
    CONTAINER_TAGS,
    HEADINGS,
    TEXT_TAGS,
    Element,
    Page,
    TextRun,
    decode,
)

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Tags and keywords that indicate article content.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

# The fraction of a paragraph's score added to its parent, grandparent and further ancestors.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
MIN_PARAGRAPH_CHARS = 25
MIN_PROSE_CHARS = 80
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8

# Names such as "has-sidebar" describe an element's surroundings or topic, not the element itself.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_COMMENTS_HEADING = re.compile(
    r"\d+ (?:comments?|replies|responses)|comments \(\d+\)|reader comments|leave a (?:comment|reply)",
    re.I,
)
# Containers that are part of the text itself rather than layout wrappers around it.
_PROSE_CONTAINERS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Pages
    are parsed in full, however long, deeply nested or malformed. A null, empty or boilerplate-only page
    yields an empty string. Ties between containers are broken by document order. Each row is processed
    independently, including duplicates. Other columns pass through, and an existing ``text`` is overwritten.
    """

    def extract_batch(sources: pa.Array) -> dict:
        return {
            "text": [
                extract_article_text(source or "") for source in sources.to_pylist()
            ]
        }

    return with_arrow_columns(pages, extract_batch, "text string", html_column)


def extract_article_text(html: str) -> str:
    tree = _ScoredTree(Page(html))
    keep_mask = tree.article()
    return "\n".join(block.text for block in tree.blocks if keep_mask[block.element])


@dataclass(slots=True)
class _TextBlock:
    element: int
    text: str
    link_chars: int


@dataclass(slots=True)
class _Node:
    """Classification flags and statistics for an element. Character counts and points include descendants."""

    tag: str
    parent: int
    classes: str = ""
    furniture: bool = False
    suspect: bool = False
    header: bool = False
    content: bool = False
    in_link: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(1.0, self.link_chars / max(self.chars, 1))

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


def _classify_element(element: Element) -> _Node:
    """Classify an element, separating definite boilerplate from suspected boilerplate that may wrap the article."""
    tag = element.tag
    node = _Node(
        tag,
        element.parent,
        furniture=tag in BOILERPLATE_TAGS,
        content=tag in CONTENT_TAGS,
    )
    node.suspect, node.header = tag == "form", tag == "header"
    if element.attribute_text:
        attributes = element.attributes()
        node.classes = attributes.get("class", "")
        names = _MODIFIER.sub(
            "",
            f"{node.classes} {attributes.get('id', '')} {attributes.get('itemprop', '')}",
        )
        keywords = (
            set()
            if tag in HEADINGS
            else {word.lower() for word in _NAME_WORD.findall(names)}
        )
        roles = set(attributes.get("role", "").lower().split())
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden |= _HIDING_STYLE.search(attributes.get("style", "")) is not None
        node.furniture |= is_hidden or not BOILERPLATE_ROLES.isdisjoint(roles)
        node.suspect |= not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        node.header |= "header" in keywords
        node.content |= bool(roles & CONTENT_TAGS or keywords & CONTENT_KEYWORDS)
        node.content &= not (node.suspect or node.header)
        node.in_link = tag == "a" and "href" in attributes
    return node


class _ScoredTree:
    def __init__(self, page: Page):
        self.nodes = [_classify_element(element) for element in page.elements]
        self._suspect_comments(page)
        self._prune(page)
        self.blocks = [
            block
            for run in page.runs
            if (block := self._block(run.block, run.pieces)).text
        ]
        self._score()

    def _suspect_comments(self, page: Page) -> None:
        """Flag comment sections that cannot be identified by class name as suspected boilerplate.

        These are containers that start with a heading such as "3 comments", or articles that follow a
        paragraph within another article.
        """
        nodes = self.nodes
        nearest_articles = [0] * len(self.nodes)
        articles_with_paragraph = set()
        for index, node in enumerate(nodes[1:], 1):
            enclosing_article = nearest_articles[node.parent]
            nearest_articles[index] = (
                index if node.tag == "article" else enclosing_article
            )
            node.suspect |= (
                node.tag == "article" and enclosing_article in articles_with_paragraph
            )
            if node.tag == "p" and enclosing_article:
                articles_with_paragraph.add(enclosing_article)
        for run in page.runs:
            heading = nodes[run.block]
            is_leading_heading = (
                heading.tag in HEADINGS
                and heading.tag != "h1"
                and heading.parent == run.block - 1
            )
            if is_leading_heading and _COMMENTS_HEADING.fullmatch(
                decode("".join(text for _, text in run.pieces))
            ):
                nodes[heading.parent].suspect = True

    def _prune(self, page: Page) -> None:
        """Mark boilerplate elements and their descendants.

        A suspect element is exempt if it contains the page's main element, its first headline and most of its
        paragraphs, or all its text. If no prose remains, those wrapping the first titled article are also exempt.
        """
        nodes = self.nodes
        run_counts = self._totals(run.block for run in page.runs)
        paragraph_counts = self._totals(
            run.block for run in page.runs if nodes[run.block].tag == "p"
        )
        exempt = {
            *self._lineage("main"),
            *(
                index
                for index, count in enumerate(run_counts)
                if count == run_counts[0] > 2
            ),
        }
        exempt.update(
            index
            for index in self._lineage("h1")
            if 2 * paragraph_counts[index] > paragraph_counts[0]
        )
        prune_mask = self._pruned(exempt)
        if not any(
            self._is_prose(run) for run in page.runs if not prune_mask[run.block]
        ):
            for path in map(self._lineage, ("h1", "h2")):
                if any(
                    paragraph_counts[index]
                    and (nodes[index].content or nodes[index].tag == "article")
                    for index in path
                ):
                    prune_mask = self._pruned(exempt.union(path))
                    break
        for node, is_boilerplate in zip(nodes, prune_mask):
            node.furniture = is_boilerplate
        for node in nodes[1:]:
            node.in_link |= nodes[node.parent].in_link

    def _pruned(self, exempt: set[int]) -> list[bool]:
        """Return a mask of the elements to prune. A header inside an article counts as article content."""
        prune_mask, in_article = [False], [False]
        for index, node in enumerate(self.nodes[1:], 1):
            in_article.append(
                node.content or node.tag == "article" or in_article[node.parent]
            )
            is_suspect = node.suspect or (node.header and not in_article[index])
            prune_mask.append(
                node.furniture
                or prune_mask[node.parent]
                or (is_suspect and index not in exempt)
            )
        return prune_mask

    def _is_prose(self, run: TextRun) -> bool:
        node = self.nodes[run.block]
        return (
            node.content
            or node.tag in ("p", "h1")
            or sum(len(text) for _, text in run.pieces) >= MIN_PROSE_CHARS
        )

    def _totals(self, element_indices: Iterable[int]) -> list[int]:
        """Count how many of the given elements are in each element's subtree, including the element itself."""
        totals = [0] * len(self.nodes)
        for index in element_indices:
            totals[index] += 1
        for index in range(len(totals) - 1, 0, -1):
            totals[self.nodes[index].parent] += totals[index]
        return totals

    def _lineage(self, tag: str) -> list[int]:
        """Return the indices of the first element with the given tag and of its ancestors."""
        index = next(
            (index for index, node in enumerate(self.nodes) if node.tag == tag), -1
        )
        path = []
        while index >= 0:
            path.append(index)
            index = self.nodes[index].parent
        return path

    def _block(
        self, element_index: int, fragments: list[tuple[int, str]]
    ) -> _TextBlock:
        content_fragments = [
            (self.nodes[index], text)
            for index, text in fragments
            if not self.nodes[index].furniture
        ]
        link_chars = sum(
            len(decode(text)) for node, text in content_fragments if node.in_link
        )
        return _TextBlock(
            element_index,
            decode("".join(text for _, text in content_fragments)),
            link_chars,
        )

    def _score(self) -> None:
        nodes = self.nodes
        # Map each element to its nearest ancestor-or-self that can serve as an article container.
        containers = [0] * len(nodes)
        for index, node in enumerate(nodes[1:], 1):
            is_container = node.tag == "td" or (
                node.tag in CONTAINER_TAGS and node.tag not in _PROSE_CONTAINERS
            )
            containers[index] = index if is_container else containers[node.parent]
        for block in self.blocks:
            char_count = len(block.text)
            nodes[block.element].chars += char_count
            nodes[block.element].link_chars += block.link_chars
            comma_count = sum(map(block.text.count, ",，、،"))
            points = (
                min(char_count / MIN_PARAGRAPH_CHARS, 1)
                + comma_count
                + min(char_count / 100, 3)
            )
            container = containers[block.element]
            for weight in ANCESTOR_SCORE_WEIGHTS:
                nodes[container].points += points * weight
                if container == 0:
                    break
                container = containers[nodes[container].parent]
        for node in reversed(nodes[1:]):
            nodes[node.parent].chars += node.chars
            nodes[node.parent].link_chars += node.link_chars

    def _best(self) -> int:
        """Return the top-scoring container, expanded to its enclosing article or to wrappers that add no text."""
        nodes = self.nodes

        def score_candidate(index: int) -> float:
            node = nodes[index]
            return (node.points + CONTENT_BONUS * node.content) * (
                1 - node.link_density
            )

        best = ancestor = max(
            (index for index, node in enumerate(nodes) if node.points),
            key=score_candidate,
            default=0,
        )
        while ancestor > 0 and nodes[ancestor].tag != "article":
            ancestor = nodes[ancestor].parent
        if ancestor:
            return ancestor
        while best and nodes[nodes[best].parent].chars == nodes[best].chars:
            best = nodes[best].parent
        return best

    def article(self) -> list[bool]:
        """Return a mask of the elements whose text is kept, excluding link lists inside the article."""
        nodes, best = self.nodes, self._best()
        keep_mask = [best == 0] + [False] * (len(nodes) - 1)
        for index, node in enumerate(nodes[1:], 1):
            if node.parent == nodes[best].parent:
                keep_mask[index] = index == best or _is_article_sibling(
                    node, nodes[best], precedes=index < best
                )
            elif keep_mask[node.parent]:
                is_menu = (
                    node.tag in CONTAINER_TAGS
                    and node.link_density >= MENU_LINK_DENSITY
                )
                keep_mask[index] = node.header or not is_menu
        return keep_mask


def _is_article_sibling(sibling: _Node, best: _Node, precedes: bool) -> bool:
    """Return whether a sibling of the top-scoring container is part of the same article."""
    if sibling.link_density > MAX_SIBLING_LINK_DENSITY:
        return False
    if sibling.tag in HEADINGS or sibling.header:
        return precedes
    meets_threshold = sibling.score >= SIBLING_SCORE_RATIO * best.score
    if best.tag in CONTENT_TAGS:
        return sibling.content and meets_threshold
    if (sibling.tag, sibling.classes) == (best.tag, best.classes) and (
        best.classes or best.tag == "section"
    ):
        return True
    if sibling.tag in TEXT_TAGS or sibling.tag in _PROSE_CONTAINERS:
        return sibling.chars >= MIN_PROSE_CHARS and (
            sibling.tag != "td" or meets_threshold
        )
    return (
        sibling.chars >= MIN_PROSE_CHARS
        and meets_threshold
        and sibling.content >= best.content
    )
