"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's text density is its characters per tag, penalized by its link ratio. The main content is the element whose
children have the highest density sum. The minimum density on the path from that element to the body is the page's
threshold: other subtrees are considered only if they meet it, and link lists within the content are removed if they do
not. Density alone cannot distinguish a long user comment or notice from an article, so elements marked up as
boilerplate are excluded from the sums, and the search is restricted to the marked-up article or the headline's container.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from topicsieve.llm.batches import slice_batches, sanitize_text
from topicsieve.llm.dom import BLOCK_TAGS, CONTAINER_TAGS, Element, parse_page

# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sidebar signup social sponsor sponsored subscribe widget".split()
)
# Class/id keywords that identify a header as part of the article.
CONTENT_KEYWORDS = frozenset("article entry post story".split())
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MIN_ARTICLE_CHARS = 200
_LIST_LIKE_TAGS = CONTAINER_TAGS | {"dl", "ol", "table", "ul"}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` extracted from the full `html`, and its code point count `n_chars`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null, empty and boilerplate-only pages produce an empty string. Malformed markup and arbitrarily deep nesting are
    supported, and ties in density sum go to the first subtree. Each input row produces one output row, including
    duplicates and rows with a null id or URL. Other columns are ignored, and no shuffle is needed.
    """
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = pa.array(
                [Page(html).main_text() for html in batch["html"].to_pylist()],
                batch["html"].type,
            )
            yield batch.drop_columns("html").append_column("text", texts)

    texts = rows.mapInArrow(extract_batches, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", length("text").cast("bigint"))


class Page:
    """A parsed page with per-element statistics, in lists indexed by element number. All traversals are iterative."""

    def __init__(self, html: str):
        self.elements = parse_page(html)
        self._count()
        self._classify()
        element_stats = zip(self._chars, self._tags, self._link_chars, self._links)
        self.densities = [self._density(*stats) for stats in element_stats]
        self._sum_densities()

    def main_text(self) -> str:
        candidates = [
            element
            for element in self.elements
            if self.density_sums[element.number] > 0
        ]
        if not candidates:
            return ""
        for is_preferred in (self._is_marked, self._is_in_story):
            candidates = list(filter(is_preferred, candidates)) or candidates
        best = max(candidates, key=lambda element: self.density_sums[element.number])
        threshold = min(
            self.densities[element.number] for element in _path_to_body(best)
        )
        fragments = (
            fragment
            for subtree in self._selected(best, threshold)
            for fragment in self._parts(subtree, threshold)
        )
        return " ".join("".join(fragments).split())

    def _count(self) -> None:
        """Count the characters, tags, link characters and links under each element, and flag subtrees with an `h1`."""
        self._chars = [
            sum(len(node.strip()) for node in element.content if type(node) is str)
            for element in self.elements
        ]
        self._tags, self._link_chars, self._links = (
            [0] * len(self.elements) for _ in range(3)
        )
        self._has_headline = [element.tag == "h1" for element in self.elements]
        for element in self.elements[:0:-1]:
            index = element.number
            parent_index = element.parent.number
            is_link = (
                element.tag == "button"
                or element.tag == "a"
                and "href" in element.attributes
            )
            if is_link:
                self._link_chars[index] = self._chars[index]
            self._chars[parent_index] += self._chars[index]
            self._tags[parent_index] += self._tags[index] + 1
            self._link_chars[parent_index] += self._link_chars[index]
            self._links[parent_index] += self._links[index] + is_link
            self._has_headline[parent_index] |= self._has_headline[index]

    def _classify(self) -> None:
        """Record each element's enclosing article and whether it is inside boilerplate or the page's main region."""
        self._is_furniture, self._article, self._in_main = [False], [None], [False]
        for element in self.elements[1:]:
            parent_index = element.parent.number
            is_main = element.tag == "main" or element.attributes.get("role") == "main"
            self._is_furniture.append(
                self._is_furniture[parent_index] or self._declares_furniture(element)
            )
            self._article.append(
                self._article[parent_index]
                or (element if element.tag == "article" else None)
            )
            self._in_main.append(self._in_main[parent_index] or is_main)

    def _declares_furniture(self, element: Element) -> bool:
        attributes = element.attributes
        index = element.number
        if (
            element.tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
        ):
            return True
        if not attributes and element.tag not in ("form", "header"):
            return False
        keywords = _extract_attribute_keywords(element)
        if (
            "header" in (element.tag, *keywords)
            and keywords.isdisjoint(CONTENT_KEYWORDS)
            and not self._is_text(element.parent)
        ):
            keywords.add("masthead")
        # A form, or an element with a class like "has-sidebar", may wrap the article or the whole page.
        is_large = (
            element.tag in ("article", "main")
            or 2 * self._chars[index] > self._chars[0]
        )
        is_wrapper = element.tag != "header" and is_large and self._has_headline[index]
        return (
            element.tag == "form" or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
        ) and not is_wrapper

    def _is_text(self, element: Element) -> bool:
        return (
            self._is_marked(element)
            or _count_paragraphs(element) > 0
            and element.parent is not None
        )

    def _density(
        self, n_chars: int, n_tags: int, n_link_chars: int, n_links: int
    ) -> float:
        if not n_chars:
            return 0.0
        page_link_ratio = max(self._link_chars[0], 1) / self._chars[0]
        log_base = math.log(
            n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
            + page_link_ratio * n_chars
            + math.e
        )
        n_tags = max(n_tags, 1)
        return (
            n_chars
            / n_tags
            * math.log(
                1 + n_chars / max(n_link_chars, 1) * n_tags / max(n_links, 1), log_base
            )
        )

    def _sum_densities(self) -> None:
        """Sum the child densities of each container, treating its direct text and inline elements as one child."""
        self.density_sums = [0.0] * len(self.elements)
        self._prose = [
            0 if is_boilerplate else n_chars
            for is_boilerplate, n_chars in zip(self._is_furniture, self._chars)
        ]
        for element in self.elements[:0:-1]:
            index = element.number
            parent_index = element.parent.number
            if self._link_chars[index] == self._chars[index]:
                self._prose[index] = 0
            if not self._is_furniture[parent_index]:
                self._prose[parent_index] -= self._chars[index] - self._prose[index]
        for element in self.elements:
            if element.tag in CONTAINER_TAGS and self._prose[element.number]:
                self.density_sums[element.number] = self._density_sum(element)

    def _density_sum(self, container: Element) -> float:
        children = _child_elements(container)
        block_indices = [
            child.number
            for child in children
            if child.tag in BLOCK_TAGS and self._prose[child.number]
        ]
        inline_indices = [
            child.number
            for child in children
            if child.tag not in BLOCK_TAGS and self._chars[child.number]
        ]
        link_chars = [
            self._link_chars[i] for i in inline_indices if self._link_chars[i]
        ]
        inline_chars = (
            self._prose[container.number]
            - sum(self._prose[i] for i in block_indices)
            + sum(link_chars)
        )
        inline_density = self._density(
            inline_chars,
            sum(self._tags[i] + 1 for i in inline_indices),
            sum(link_chars),
            len(link_chars),
        )
        return inline_density + sum(
            self.densities[i] * self._prose[i] / self._chars[i] for i in block_indices
        )

    def _is_marked(self, element: Element) -> bool:
        return (
            self._article[element.number] is not None or self._in_main[element.number]
        )

    def _is_in_story(self, element: Element) -> bool:
        return (
            self._story is not None
            and 0
            <= element.number - self._story.number
            <= self._tags[self._story.number]
        )

    @cached_property
    def _headline(self) -> Element | None:
        """The `h1` that is neither boilerplate nor a link, or None unless there is exactly one."""
        headlines = [
            element
            for element in self.elements
            if element.tag == "h1" and self._prose[element.number]
        ]
        return headlines[0] if len(headlines) == 1 else None

    @cached_property
    def _story(self) -> Element | None:
        """The headline's nearest ancestor container with at least three paragraphs or enough other body text."""
        for element in _path_to_body(self._headline):
            non_headline_chars = (
                self._prose[element.number] - self._prose[self._headline.number]
            )
            has_enough_text = (
                non_headline_chars >= _MIN_ARTICLE_CHARS
                or _count_paragraphs(element) > 2
            )
            if (
                has_enough_text
                and element.tag in CONTAINER_TAGS
                and element.tag != "header"
            ):
                return element
        return None

    @cached_property
    def _story_stands_alone(self) -> bool:
        """Whether `_story` starts with the headline. If other text comes first, it may be a page layout wrapper."""
        headline_path = set(_path_to_body(self._headline))
        preceding = (
            element
            for element in self.elements[self._story.number : self._headline.number]
            if element not in headline_path
        )
        return self._story.parent is not None and not any(
            self._chars[element.number] for element in preceding
        )

    def _selected(self, best: Element, threshold: float) -> list[Element]:
        """Return the article enclosing `best` if any, otherwise `best` with its headline and continuation siblings."""
        if article := self._article[best.number]:
            return [article]
        siblings = _child_elements(best.parent) if best.parent else [best]
        selected = [
            sibling
            for sibling in siblings
            if sibling is best or self._continues(best, sibling, threshold)
        ]
        if (
            self._headline
            and self._headline.number + self._tags[self._headline.number]
            < selected[0].number
        ):
            return [self._headline, *selected]
        return selected

    def _continues(self, best: Element, sibling: Element, threshold: float) -> bool:
        """Return whether `sibling` continues the text of the top-scoring subtree.

        Siblings with the same tag and class qualify. Under a shared headline, so do paragraphs, and classless
        containers that start with a paragraph and meet the density threshold. This excludes user comments, which start
        with a heading or are wrapped individually.
        """
        has_same_tag_and_class = _tag_and_class(sibling) == _tag_and_class(best)
        if has_same_tag_and_class and (
            best.tag == "section" or "class" in best.attributes
        ):
            return self._reaches(sibling, threshold)
        if not (self._is_in_story(best.parent) and self._story_stands_alone):
            return False
        if sibling.tag == "p":
            return self._reaches(sibling, threshold)
        first_text_tag = next(
            (
                child.tag
                for child in _child_elements(sibling)
                if self._chars[child.number]
            ),
            None,
        )
        return (
            has_same_tag_and_class
            and first_text_tag == "p"
            and self.densities[sibling.number] >= threshold
        )

    def _reaches(self, element: Element, threshold: float) -> bool:
        """Check the density threshold. Short text also has low density, so only elements that are mostly links fail."""
        index = element.number
        return (
            self.densities[index] >= threshold
            or 2 * self._link_chars[index] <= self._chars[index]
        )

    def _parts(self, subtree: Element, threshold: float) -> Iterator[str]:
        stack: list[Element | str] = [subtree]
        while stack:
            node = stack.pop()
            if type(node) is str:
                yield node
                continue
            if node.tag in BLOCK_TAGS or node.tag == "br":
                yield " "
                stack.append(" ")
            is_link_list = (
                node is not subtree
                and node.tag in _LIST_LIKE_TAGS
                and not self._reaches(node, threshold)
            )
            if not (self._is_furniture[node.number] or is_link_list):
                stack.extend(reversed(node.content))


def _extract_attribute_keywords(element: Element) -> set[str]:
    """Return the lowercased words in an element's `class`, `id` and `itemprop` attributes.

    Headings use only `class`, since their ids repeat the heading text. Children of `code` and `pre` are skipped, since
    their attributes describe syntax highlighting.
    """
    if element.parent.tag in ("code", "pre"):
        return set()
    attribute_names = (
        ("class",) if element.tag in _HEADING_TAGS else ("class", "id", "itemprop")
    )
    return {
        word.lower()
        for name in attribute_names
        for word in _IDENTIFIER_WORD_PATTERN.findall(element.attributes.get(name) or "")
    }


def _child_elements(element: Element) -> list[Element]:
    return [node for node in element.content if type(node) is not str]


def _count_paragraphs(element: Element) -> int:
    return sum(child.tag == "p" for child in _child_elements(element))


def _tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
