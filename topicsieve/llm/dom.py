"""Lenient HTML parser that builds a DOM tree of a page's visible content."""

import re
from collections import Counter
from html.parser import HTMLParser

# Void elements, and elements whose content is not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that contain other blocks, and all elements that start a new text block.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li menu ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
# Elements with optional end tags: start tag -> (open tags it implicitly closes, tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A DOM element. `number` is its index in document order; `content` holds child elements and text in that order."""

    def __init__(
        self,
        number: int,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []


def parse_page(html: str) -> list[Element]:
    """Return the visible elements in document order, starting with the body.

    Character references are decoded. Any string is accepted, including malformed HTML.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "body", {}, None)]
        # Stack of open (tag, element) pairs. The element is None if it is not visible.
        self._open: list[tuple[str, Element | None]] = [("body", self.elements[0])]
        self._n_open: Counter[str] = Counter()

    def feed(self, data: str) -> None:
        # Truncate numeric character references to stay within Python's digit limit for int conversion.
        # Values that long are outside the Unicode range anyway.
        super().feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS or tag == "a":
            self.handle_endtag("a" if tag == "a" else "p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1][1]
        element = None
        attributes = dict(attrs)
        if (
            parent is not None
            and tag not in NON_TEXT_TAGS
            and not (attributes and _is_hidden(attributes))
        ):
            element = Element(len(self.elements), tag, attributes, parent)
            self.elements.append(element)
            parent.content.append(element)
        if tag not in VOID_TAGS:
            self._open.append((tag, element))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if (element := self._open[-1][1]) is not None:
            element.content.append(data)

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        if any(self._n_open[tag] for tag in sibling_tags):
            nearest_tag = next(
                tag
                for tag, _ in reversed(self._open)
                if tag in sibling_tags or tag in scope_tags
            )
            if nearest_tag in sibling_tags:
                self.handle_endtag(nearest_tag)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
