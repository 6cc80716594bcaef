"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised by its proportion of links. The container with
the highest sum of child densities is the main container. The minimum density on the path from that
container to the body is the threshold for including other elements in the article.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by layout behaviour.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_PARAGRAPH_TAGS = _name_set(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary"
)
_TEXT_FLOW_TAGS = _PARAGRAPH_TAGS | _name_set("blockquote dl figure ol table ul")
_BLOCK_TAGS = _TEXT_FLOW_TAGS | _name_set(
    "address article aside body br center details dialog div fieldset footer form header hgroup hr main menu nav "
    "section tbody td tfoot th thead tr"
)
_CONTAINER_TAGS = _BLOCK_TAGS - _PARAGRAPH_TAGS
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video"
)

# Start tag -> (open tags it implicitly closes, ancestor tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget"
)
_ARTICLE_WORDS = _name_set("article entry post story")

_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Fraction of the main container's density sum that a sibling needs to be included. A container inside
# article markup needs the same fraction to outrank one outside it.
_MIN_SIBLING_DENSITY_RATIO = 0.25


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, extracted from `html` by `extract_main_text`, and `n_chars`, its length in code points.

    Null, empty and textless pages yield an empty string. Each page is parsed in full and independently,
    without a shuffle, so duplicates are preserved and empty input returns no rows. Existing `text` and
    `n_chars` columns are overwritten; all other columns pass through.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py()) for html in documents], pa.string()
        )

    text = F.arrow_udf(extract_batch, "string")(F.expr("coalesce(html, '')"))
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_main_text(html: str) -> str:
    """Return the article text, one line per block, with character references decoded and whitespace collapsed.

    Handles malformed markup and arbitrarily deep nesting. Elements marked as boilerplate (menus, adverts,
    comments, etc.) are excluded regardless of density. Ties between containers go to the first in the document.
    """
    elements = _TreeBuilder().build(html)
    _compute_element_stats(elements)
    _mark_boilerplate(elements)
    _sum_densities(elements)
    path = _path_to_body(_find_main_container(elements))
    threshold = min(element.density for element in path)
    return _render_text(_select_article_parts(path, threshold), path, threshold)


class _Element:
    """A DOM node whose counts include all of its descendants."""

    chars = link_chars = tags = links = landmarks = 0
    density = density_sum = 0.0

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "_Element | None"
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.style_class = attributes.get("class", "")
        self.content: list[_Element | str] = []
        role = attributes.get("role")
        words = {
            word.lower()
            for word in _NAME_WORD.findall(
                f"{self.style_class} {attributes.get('id', '')}"
            )
        }
        self.is_link = tag == "a" and "href" in attributes
        self.is_article = bool(
            {tag, role, attributes.get("itemprop")} & {"article", "main", "articleBody"}
        )
        self.in_link = self.is_link or bool(parent and parent.in_link)
        self.in_code = tag in ("code", "pre") or bool(parent and parent.in_code)
        self.article = self if self.is_article else parent and parent.article
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDDEN_STYLE.search(attributes["style"])
        )
        self.is_unseen = tag in _NON_TEXT_TAGS or bool(
            is_hidden or (parent and parent.is_unseen)
        )
        is_site_header = (tag == "header" or "header" in words) and not (
            self.article or words & _ARTICLE_WORDS
        )
        self.is_furniture = (
            is_site_header or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        )
        self.is_suspect = tag == "form" or (
            bool(words & _BOILERPLATE_WORDS) and not self.in_code
        )

    @property
    def children(self) -> list["_Element"]:
        return [node for node in self.content if not isinstance(node, str)]


class _TreeBuilder(HTMLParser):
    """Builds an element tree from `HTMLParser` events, closing unclosed tags as a browser would."""

    def build(self, html: str) -> list[_Element]:
        """Parse the HTML and return its visible elements in document order, starting with the body."""
        self.elements = [_Element("body", {}, None)]
        self.stack, self.depths = self.elements[:], defaultdict(list)
        # Append an empty comment to close any unterminated tag or comment.
        self.feed(
            _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")) + "<!---->"
        )
        self.close()
        return self.elements

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and tag != "br":
            self._end(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = _Element(
            tag, {name: value or "" for name, value in attrs}, self.stack[-1]
        )
        if not element.is_unseen:
            element.parent.content.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self.depths[tag].append(len(self.stack))
            self.stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,))

    def handle_data(self, data: str) -> None:
        self.stack[-1].content.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self.stack) > depth:
                self.depths[self.stack.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )


def _compute_element_stats(elements: list[_Element]) -> None:
    for element in reversed(elements):
        element.own_chars = sum(
            len(node.strip()) for node in element.content if isinstance(node, str)
        )
        element.chars += element.own_chars
        element.link_chars += element.own_chars * element.in_link
        element.landmarks += element.tag in ("h1", "main")
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.links += element.links + element.is_link
            parent.landmarks += 0 if element.is_furniture else element.landmarks


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag forms and boilerplate class/id matches, unless they wrap the headline, as in a `has-sidebar` layout."""
    for element in elements[1:]:
        is_wrapper = 0 < element.landmarks == elements[0].landmarks
        element.is_furniture |= element.parent.is_furniture or (
            element.is_suspect and not is_wrapper
        )


def composite_density(
    n_chars: int, n_tags: int, n_link_chars: int, n_links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a log factor that penalises link text and link tags."""
    if n_chars == 0:
        return 0.0
    n_tags = max(n_tags, 1)
    base = math.log(
        n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
        + page_link_ratio * n_chars
        + math.e
    )
    return (
        n_chars
        / n_tags
        * math.log(n_chars / max(n_link_chars, 1) * n_tags / max(n_links, 1), base)
    )


def _sum_densities(elements: list[_Element]) -> None:
    """Compute each element's density and sum of child densities, treating its direct text as an extra child."""
    link_ratio = max(elements[0].link_chars, 1) / max(elements[0].chars, 1)
    for element in elements:
        element.density = composite_density(
            element.chars, element.tags, element.link_chars, element.links, link_ratio
        )
        element.density_sum = composite_density(
            0 if element.in_link else element.own_chars, 1, 0, 0, link_ratio
        )
        if element.parent and not element.is_furniture:
            element.parent.density_sum += element.density


def _find_main_container(elements: list[_Element]) -> _Element:
    """Return the container with the highest density sum, restricted to article markup with a headline if present."""
    containers = [
        node
        for node in elements
        if node.tag in _CONTAINER_TAGS and not node.is_furniture
    ]
    titled_articles = {
        node
        for node in containers
        if node.is_article and node.landmarks and node.chars > node.link_chars
    }
    if innermost := titled_articles - {node.parent.article for node in titled_articles}:
        containers = [node for node in containers if node.article in innermost]
    return max(
        containers,
        key=lambda node: node.density_sum
        * (1 if node.article else _MIN_SIBLING_DENSITY_RATIO),
    )


def _path_to_body(element: _Element) -> list[_Element]:
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _select_article_parts(path: list[_Element], threshold: float) -> list[_Element]:
    """Expand the main container to its article (by markup or `h1`), or else add dense siblings along the path."""
    for element in path:
        if element.is_article:
            return [element]
    parts = [path[0]]
    for current, parent in pairwise(path):
        if any(child.tag == "h1" for child in current.children):
            return [current]
        siblings = [
            node
            for node in parent.children
            if node is current
            or _is_article_continuation(node, current, path[0], threshold)
        ]
        parts = [
            part
            for sibling in siblings
            for part in (parts if sibling is current else [sibling])
        ]
    return parts


def _is_article_continuation(
    sibling: _Element, current: _Element, main_container: _Element, threshold: float
) -> bool:
    if sibling.density < threshold:
        return False
    same_tag_and_class = (sibling.tag, sibling.style_class) == (
        current.tag,
        current.style_class,
    )
    is_matching_section = same_tag_and_class and bool(
        current.style_class or current.tag == "section"
    )
    return (
        is_matching_section
        or sibling.tag in _TEXT_FLOW_TAGS
        or sibling.density_sum
        >= _MIN_SIBLING_DENSITY_RATIO * main_container.density_sum
    )


def _render_text(parts: list[_Element], path: list[_Element], threshold: float) -> str:
    """Render one line per block, skipping boilerplate and link lists below the density threshold."""
    blocks, stack = [[]], parts[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
            continue
        is_block = node is None or node.tag in _BLOCK_TAGS
        if is_block:
            blocks.append([])
        if node is None or node.is_furniture:
            continue
        is_link_list = (
            is_block
            and node.tag not in _PARAGRAPH_TAGS
            and 2 * node.link_chars > node.chars
        )
        if not (is_link_list and (node.density < threshold or node is path[0])):
            stack += [None] * is_block + node.content[::-1]
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
