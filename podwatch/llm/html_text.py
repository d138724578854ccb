"""Main text of web pages by composite text density.

Every element of a page has a density: its characters per tag, raised where few
of them are link text. An element's density sum adds up its children; the
element with the largest sum holds the article; an ``article`` or ``main`` element
around it is taken whole. Other parts of the page belong to the text when they
have dense children and are themselves at least as dense as the sparsest element
on the path from the first part to the body, or are articles that are not mostly links.
"""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import DataFrame

from .._shipping import ship_by_value
from .batches import add_columns

ship_by_value(__name__)

# Elements that never hold article text.
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe object "
                    "svg canvas dialog menu".split())
# Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title iframe noscript xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s "
                   "samp small span strike strong sub sup time tt u var img wbr".split())
# Elements that stand for the article.
ANCHORS = frozenset(("article", "main", "h1"))
# An element is closed by the start of another one of its set, within the given container.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
             "th": ({"td", "th"}, {"tr", "table"})}
# Words in class or id that mark adverts, notices, menus, sidebars and reader comments.
MARKED = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookie\w*|consent|notice|newsletter|"
                    r"popup|modal|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|respond|repl(?:y|ies)|"
                    r"share|social|related)(?:$|[\s_-])", re.I)
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|repl(?:y|ies))(?:$|[\s_-])", re.I)
# A form or marked element may wrap the whole page. It is kept when it holds an anchor or more than this share of the
# text outside links on a page without an article element. Reader comments, often longer than the article, must be nearly all there is.
MOST, NEARLY_ALL = 0.5, 0.9
NEVER = math.inf
HIDDEN_ROLE = re.compile(r"navigation|banner|contentinfo|complementary|search|alert|dialog", re.I)
NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
TAG_END = re.compile(r"""[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+>""")
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?(?=[\s/>"']|$)""", re.I)


class Node:
    __slots__ = ("tag", "parent", "children", "skip", "chars", "tags", "link_chars", "link_tags", "density", "total", "anchor",
                 "limit")

    def __init__(self, tag: str, parent: Node | None, limit: float):
        self.tag, self.parent, self.limit, self.skip = tag, parent, limit, limit == NEVER
        self.children: list[Node | str] = []
        self.anchor = tag in ANCHORS


def parse(page: str) -> Node:
    """Element tree of a page. Unclosed and misplaced tags are mended; stray ``<`` is text."""
    root = node = Node("#page", None, 0)
    at, size, quoted = 0, len(page), True
    opened: dict[str, int] = {}

    def close(tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies around it first."""
        nonlocal node
        if not any(opened.get(t) for t in tags):
            return
        up = node
        while up.tag not in tags:
            if up.tag in within:
                return
            up = up.parent
        while node is not up.parent:
            opened[node.tag] -= 1
            node = node.parent

    while at < size:
        opening = page.find("<", at)
        if opening < 0:
            node.children.append(page[at:])
            break
        if opening > at:
            node.children.append(page[at:opening])
        name = NAME.match(page, opening + 1)
        if not name:
            if page.startswith("<!--", opening):
                end = page.find("-->", opening + 4)
                at = size if end < 0 else end + 3
            elif page[opening + 1:opening + 2] in ("!", "?", "/"):
                end = page.find(">", opening)
                at = size if end < 0 else end + 1
            else:
                node.children.append("<")
                at = opening + 1
            continue
        closing = TAG_END.match(page, name.end()) if quoted else None
        if not closing:
            quoted = False  # a quote stays open to the end: from here on a tag ends at the next ">"
            end = page.find(">", name.end())
            if end < 0:
                break
            at = end + 1
        else:
            at = closing.end()
        tag, attributes = name[0].lower(), page[name.end():at - 1]
        if tag[0] == "/":
            close({tag[1:]}, set())
            continue
        if tag not in INLINE and tag != "br":
            close({"p"}, {"td", "th", "li", "div", "article", "section", "body", "table"})
        if tag in CLOSED_BY:
            for _ in range(2):
                close(*CLOSED_BY[tag])
        child = Node(tag, node, _limit(tag, attributes, node))
        if tag == "article" and MARKED.search(attributes.replace('"', " ")):
            child.anchor = False  # a reader's comment or an advert
        node.children.append(child)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            if not child.skip:
                child.children.append(page[at:end.start() if end else size])
            at = end.end() if end else size
        elif tag not in VOID:
            node = child
            opened[tag] = opened.get(tag, 0) + 1
    _settle(root)
    return root


def _limit(tag: str, attributes: str, parent: Node) -> float:
    """Share of the page's text that an element without an anchor must exceed to be kept."""
    if tag in SKIPPED:
        return NEVER
    if tag == "header":  # the heading of an article is text, the header of a page is not
        up: Node | None = parent
        while up is not None and up.tag not in ("article", "main"):
            up = up.parent
        return NEVER if up is None else 0
    limit = MOST if tag == "form" else 0
    if attributes and tag not in ("html", "body", "article", "main"):
        for key, value in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key == "hidden" or key == "role" and HIDDEN_ROLE.search(value):
                return NEVER
            if key != "role" and MARKED.search(value):
                limit = max(limit, NEARLY_ALL if READERS.search(value) else MOST)
    return limit


def _settle(root: Node) -> None:
    """Skip the forms and marked elements that do not hold the article."""
    order = [root]
    for node in order:  # grows while it is read
        order.extend(c for c in node.children if isinstance(c, Node) and not c.skip)
    if not any(n.limit for n in order):
        return
    held: dict[int, bool] = {}
    for node in reversed(order):
        inner = [c for c in node.children if isinstance(c, Node) and not c.skip]
        held[id(node)] = node.anchor or any(held[id(c)] for c in inner)
        node.chars = 0 if node.tag == "a" else sum(c.chars for c in inner) + sum(
            len(c.strip()) for c in node.children if isinstance(c, str))
    # Beside an article, however short, a long advert is still an advert.
    marked = any(n.anchor and n.tag != "h1" and n.chars for n in order)
    for node in order:
        node.skip = node.skip or bool(node.limit) and not held[id(node)] and (marked or node.chars <= node.limit * root.chars)


def measure(root: Node) -> list[Node]:
    """Densities and density sums of all elements that may hold text, parents before children."""
    order = [root]
    for node in order:  # grows while it is read
        order.extend(c for c in node.children if isinstance(c, Node) and not c.skip)
    for node in reversed(order):
        node.chars = node.link_chars = node.link_tags = node.tags = 0
        for c in node.children:
            if isinstance(c, str):
                node.chars += len(c.strip())
            elif not c.skip:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags + (c.tag == "a")
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
    page_share = root.link_chars / max(1, root.chars)
    for node in reversed(order):
        chars, tags = node.chars, max(1, node.tags)
        if chars:
            plain = max(1, chars - node.link_chars)
            base = math.log(chars / plain * node.link_chars + page_share * chars + math.e)
            ratio = chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
            node.density = chars / tags * max(0.0, math.log(ratio) / base)
        else:
            node.density = 0.0
        node.total = sum(c.density for c in node.children
                         if isinstance(c, Node) and not c.skip and c.tag not in INLINE)
    return order


def blocks(node: Node) -> list[str]:
    """Texts of the blocks below an element, in page order, with white space reduced to one blank."""
    found: list[str] = []
    run: list[str] = []

    def flush() -> None:
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            run.clear()
            if text:
                found.append(text)

    # An explicit stack: pages may be nested deeper than Python recurses. None ends a block.
    stack: list[Node | str | None] = [node]
    while stack:
        top = stack.pop()
        if top is None:
            flush()
        elif isinstance(top, str):
            run.append(top)
        elif top.skip:
            continue
        elif top.tag == "br":
            run.append(" ")
        else:
            inner = reversed(top.children)
            if top.tag in INLINE:
                stack.extend(inner)
            else:
                flush()
                stack.append(None)
                stack.extend(inner)
    flush()
    return found


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by blank lines, or an empty string."""
    if not page:
        return ""
    order = measure(parse(page))
    root = next((n for n in order if n.tag == "body"), order[0])
    inside = [n for n in order if n.chars]
    if not inside:
        return ""
    best = max(inside, key=lambda n: n.total)
    if not best.total:  # no element has a dense child: text without markup
        best = root if root.chars else order[0]
    path = [best]
    while path[-1] is not root and path[-1].parent is not None:
        path.append(path[-1].parent)
    # An article is taken whole, with the ones nested in it.
    whole = [i for tag in ("main", "article") for i, n in enumerate(path) if n.tag == tag]
    path = path[whole[-1] if whole else 0:]
    threshold, above = min(n.density for n in path), {id(n) for n in path[1:]}
    texts = []
    stack: list[Node] = [path[-1]]
    while stack:
        node = stack.pop()
        if node is path[0] or id(node) not in above and node.total and (
                node.density >= threshold or node.tag == "article" and node.anchor and 2 * node.link_chars < node.chars):
            texts += blocks(node)
        else:
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.skip)
    return "\n\n".join(texts)


def extract_text(pages: DataFrame, markup: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every page.

    Null or empty markup and pages without text give an empty string. Rows are
    neither dropped nor merged; columns with the added names are replaced. ``keep`` names the columns to pass on (all, unless given).
    """
    def compute(values: list) -> list:
        texts = [main_text(v) for v in values]
        return [texts, [len(t) for t in texts]]

    return add_columns(pages, markup, "text string, n_chars long", compute, keep)
