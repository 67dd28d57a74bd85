"""Main text of web pages, chosen by how densely the parts of a page hold text."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from lumenflow.llm.arrow import map_texts

#: A comment or declaration, a whole tag with its name and attributes, or a tag cut off at the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                    r"""|</?[a-zA-Z][^<>]*\Z""", re.DOTALL)
ROLES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
#: Elements without an end tag that break a text into two blocks, or not.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run inside a line of text and so are no parts of the page.
INLINE = {"abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}
#: Elements that never belong to the article.
CHROME = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head", "svg", "canvas", "object",
          "audio", "video", "map"}
#: Words in class, id or role that mark a part as chrome, adverts, notices or reader comments.
CHROME_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "complementary", "contentinfo", "consent", "cookie", "cookies", "disqus",
                "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                "promo", "promoted", "promotion", "related", "replies", "respond", "search", "share", "sharing",
                "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: What an article has and a form of controls has not.
PROSE = {"article", "h1", "h2", "h3", "main", "p", "section"}
#: A start tag of the first kind ends an open element of the second kind.
CLOSES = {"a": {"a"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
NOT_IN_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer",
                    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre",
                    "section", "table", "ul"}
WHOLE = {"html", "body", "main"}


class Node:
    """A part of the page: its text in blocks, and counts over its subtree.

    ``chrome`` is 2 for a part that never belongs to the article, 1 for one that may hold all of it, else 0.
    """

    __slots__ = ("chars", "children", "chrome", "link_chars", "link_tags", "name", "parent", "tags")

    def __init__(self, name: str, parent: Node | None, chrome: int):
        self.name, self.parent, self.chrome = name, parent, chrome
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0


def _chrome(name: str, attributes: str, parent: Node) -> int:
    """Whether a part looks like chrome. A name like ``has-sidebar`` only mentions it, and a form may be around the page."""
    if name in CHROME:
        return 2
    if name == "header":
        while parent and parent.name not in ("article", "main"):
            parent = parent.parent
        return 2 * (parent is None)
    if name in WHOLE:
        return 0
    names = [set(re.findall(r"[a-z]+", own)) for value in ROLES.findall(attributes) for own in "".join(value).lower().split()]
    if any(words and words <= CHROME_WORDS for words in names) or re.search(r"""(^|\s)hidden(\s|=|$)""", attributes):
        return 2
    return int(name == "form" or not CHROME_WORDS.isdisjoint(set().union(*names)))


def parse(page: str) -> Node:
    """The page as a tree. Unclosed and misplaced tags are mended the way browsers do in simple cases."""
    root = node = Node("html", None, 0)
    at, end, opened_now = 0, len(page), Counter()

    def leave(node: Node, last: Node) -> Node:
        """The parent of ``last``, after closing it and all that is open inside."""
        while node is not last.parent:
            opened_now[node.name] -= 1
            node = node.parent
        return node

    while at < end:
        tag = MARKUP.search(page, at)
        if text := page[at:tag.start() if tag else end]:
            node.children.append(text)
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if tag["close"]:
            if opened_now[name] > 0:
                opened = node
                while opened.name != name:
                    opened = opened.parent
                node = leave(node, opened)
            elif name not in INLINE:
                node.children.append("\n" if name in ("html", "body") else " ")
            continue
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else end
            continue
        if name in INLINE or name in EMPTY - {"hr"}:
            if name == "br":
                node.children.append(" ")
            continue
        ends = CLOSES.get(name, set()) | ({"p"} if name in NOT_IN_PARAGRAPH else set())
        opened = node
        while opened.parent and opened.name in ends | {"a"}:
            opened, last = opened.parent, opened
            node = leave(node, last) if last.name in ends else node
        child = Node(name, node, _chrome(name, tag["attributes"], node))
        node.children.append(child)
        if name != "hr":
            node = child
            opened_now[name] += 1
    return root


def _nodes(root: Node) -> list[Node]:
    """Every part outside chrome, parents first. What only may be chrome stays if it has most of the page's other text."""
    found = [root]
    for node in found:
        node.children = [c for c in node.children if isinstance(c, str) or c.chrome < 2]
        found += [c for c in node.children if isinstance(c, Node)]
    sizes, prose = dict.fromkeys(found, 0), {None}
    for node in reversed(found):
        sizes[node] += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.parent:
            sizes[node.parent] += sizes[node]
        if node in prose or node.name in PROSE:
            prose |= {node, node.parent}
    found = [root]
    for node in found:
        node.children = [c for c in node.children if isinstance(c, str) or not c.chrome or (sizes[c] * 2 > sizes[root] and c in prose)]
        found += [c for c in node.children if isinstance(c, Node)]
    return found


def _densities(nodes: list[Node]) -> dict[Node, float]:
    """Characters per tag of each part, lowered the more of them are links."""
    for node in reversed(nodes):
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    found = {}
    for node in nodes:
        chars, tags, links = node.chars, max(node.tags, 1), node.link_chars
        base = math.log(chars / max(chars - links, 1) * links + share * chars + math.e)
        ratio = chars / max(links, 1) * tags / max(node.link_tags, 1)
        found[node] = chars / tags * math.log(max(ratio, 1.0)) / base if chars else 0.0
    return found


def _blocks(node: Node, whole: bool, wanted: set[Node], blocks: list[str]) -> None:
    """Texts of the wanted parts in page order; each part's own text forms blocks around its children."""
    todo: list[tuple[Node | str, bool]] = [(node, whole)]
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    while todo:
        part, inside = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        else:
            inside = inside or part in wanted
            edges = part.name != "a"
            if edges:
                end_block()
                todo.append((None, False))
            todo += [(child, inside) for child in reversed(part.children)]
    end_block()


def main_text(page: str) -> str:
    """The article of one page, one line per block; empty if the page has no text.

    The part whose children have the highest summed density is the article's core. Parts
    elsewhere belong to it when they are at least as dense as the sparsest part on the way
    from the core up to the body. Tags that name an article only decide between equal sums.
    """
    nodes = _nodes(parse(page))
    density = _densities(nodes)
    sums = {node: sum(density[c] for c in node.children if isinstance(c, Node)) or density[node] for node in nodes}
    core = max(nodes, key=lambda node: (sums[node], node.name in ("article", "main")))
    threshold, up = density[core], core
    while up:
        threshold, up = min(threshold, density[up]), up.parent
    wanted = {core}
    wanted |= {node for node in nodes if density[node] >= threshold > 0 and node.name not in WHOLE and node.name != "a"}
    blocks: list[str] = []
    _blocks(nodes[0], False, wanted, blocks)
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The columns to ``keep``, the main text and its code points for each page; null and empty pages have none.

    Character references are decoded, white space inside a block is one space, and blocks
    are separated by one newline. Repeated pages are extracted each.
    """
    def work(texts: list[str]) -> dict[str, list]:
        found = [main_text(text) for text in texts]
        return {"text": found, "n_chars": [len(text) for text in found]}

    return map_texts(pages, list(keep), html_col, "text string, n_chars long", work)
