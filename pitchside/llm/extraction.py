"""Main text of web pages, by composite text density.

A page is read into a tree of its block elements. Each node's density is its
characters per tag, lowered the more of them are links. The node whose
children's densities have the largest sum holds the main text. If it lies in an
``article`` or ``main`` element, that whole element is the text. If not, the
blocks beside the path from it to the page's root, text that stands directly
in an element among them, join it where they are as dense as the least dense
node on that path.

Elements that are never main text (menus, forms, adverts, comments and so on,
told by tag, role or class) are left out before densities are taken. Forms and
class names are weaker signs: what they mark stays if it holds the page's only
article, or its paragraphs and headings rather than the rest of the page does.
How long it is says nothing: notices can be longer than the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pitchside.sources.tables import read_table

#: Elements inside a block: they neither end it nor count as tags.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without main text. A header or footer counts only outside an article.
OTHER = frozenset(
    "aside button canvas datalist dialog head iframe input menu nav noscript object script select style svg "
    "template textarea title".split())
EDGES = frozenset(("header", "footer"))
MAIN = frozenset(("article", "main"))
ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Words in an element's class or id that mark it as something beside the text.
MARKS = frozenset(
    "ad ads adv advert advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice notices outbrain pagination "
    "paywall popup promo promoted promotion related respond share sharing sidebar signup social sponsor sponsored "
    "subscribe taboola toolbar widget".split())
#: Those among them that mark frames of a whole page's layout too.
FRAMES = frozenset("banner footer header menu nav navbar navigation related share sharing sidebar social toolbar widget".split())
#: Marks of what readers wrote, which is never main text however long it is.
REPLIES = frozenset("comment comments disqus replies reply respond response responses".split())
#: Elements that prose is made of.
PROSE = frozenset("p h1 h2 h3 h4 blockquote".split())
#: Elements of a page's head; any other one ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Class names that tell what stands beside an element, not what it is.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
#: An open element of this kind ends where another of its group begins.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}


class Block(str):
    """Text that stands directly in an element, with its characters, those in links, and its links."""

    chars = link_chars = links = 0


class Node:
    __slots__ = ("tag", "parent", "children", "text", "chars", "link_chars", "tags", "links", "other", "density", "doubtful",
                 "ended")

    def __init__(self, tag: str, parent: Node | None, other: bool):
        self.tag, self.parent, self.other = tag, parent, other
        self.children: list[Node | Block] = []
        self.text: list[str] = []
        self.chars = self.link_chars = self.links = 0
        self.tags, self.density = 1, 0.0
        self.doubtful = ""
        self.ended = (0, 0, 0)


class _Page(HTMLParser):
    """Builds the tree of block elements; text goes to ``children`` as finished blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("", None, False)
        self.in_link = False
        self.open: Counter[str] = Counter()
        self.doubtful: list[Node] = []

    def end_block(self) -> None:
        node = self.node
        if node.text:
            if block := Block(" ".join("".join(node.text).split())):
                now = node.chars, node.link_chars, node.links
                block.chars, block.link_chars, block.links = (a - b for a, b in zip(now, node.ended))
                node.ended = now
                node.children.append(block)
            node.text = []

    def leave(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Closes the innermost open element of ``tags``, if there is one inside any of ``within``."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.node
        while node.parent and node.tag not in tags and node.tag not in within:
            node = node.parent
        if node.parent and node.tag in tags:
            self.end_block()
            while self.node is not node.parent:
                self.open[self.node.tag] -= 1
                self.node = self.node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open["head"] and (tag == "body" or self.node.tag == "head" and tag not in HEAD):
            self.leave(("head",))
        if tag in INLINE:
            if tag == "br":
                self.node.text.append(" ")
            elif tag == "a":
                self.in_link = True
                self.node.links += 1
            if tag in EMPTY or not self.marked(attrs):
                return
        self.end_block()
        if tag in _ENDS:
            self.leave(_ENDS[tag], ("ul", "ol", "dl", "table", "select"))
        elif tag not in INLINE:
            self.leave(("p",), ("table", "td", "th", "button"))
        if tag not in EMPTY:
            marked = "" if tag in ("html", "body") else self.marked(attrs)
            other = self.node.other or tag in OTHER or marked == "other" or tag in EDGES and not self.inside_main()
            self.node.children.append(node := Node(tag, self.node, other))
            if not other and (marked or tag == "form"):
                node.doubtful = marked or "frame"
                self.doubtful.append(node)
            self.node = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE or self.node.tag == tag:
            self.leave((tag,))

    def handle_data(self, data: str) -> None:
        if self.node.tag == "head" and data.strip():
            self.leave(("head",))
        node = self.node
        if not node.other:
            node.text.append(data)
            size = len(data) - data.count(" ")
            node.chars += size
            node.link_chars += size * self.in_link

    def inside_main(self) -> bool:
        node = self.node
        while node.parent and node.tag not in MAIN:
            node = node.parent
        return node.tag in MAIN

    @staticmethod
    def marked(attrs: list[tuple[str, str | None]]) -> str:
        """"other" for an element without main text, "notice" or "frame" if only its class or id says so, else empty."""
        found = ""
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in ROLES and value != "form":
                return "other"
            if name in ("class", "id") and value:
                words = re.split(r"[^a-z]+", _LAYOUT.sub("", value.lower()))
                if not REPLIES.isdisjoint(words):
                    return "other"
                if not MARKS.isdisjoint(words):
                    found = "notice" if found == "notice" or not (MARKS - FRAMES).isdisjoint(words) else "frame"
        return found


def _settle(page: _Page) -> None:
    """Leaves out the doubtful elements, but for those that hold the page's only article or its prose.

    What is marked as a notice holds the page's prose only if nothing else has text.
    """
    if not page.doubtful:
        return
    nodes = _in_order(page.root)
    # Of each element: articles, prose elements and characters in it, and the same outside doubtful elements.
    whole = {id(node): [node.tag in MAIN, node.tag in PROSE and node.chars > 0, node.chars] for node in nodes}
    plain = {key: list(counts) for key, counts in whole.items()}
    for node in reversed(nodes):
        if node.parent:
            for counts in (whole, plain) if not node.doubtful else (whole,):
                counts[id(node.parent)] = [a + b for a, b in zip(counts[id(node.parent)], counts[id(node)])]
    left = plain[id(page.root)]
    for node in sorted(page.doubtful, key=lambda node: -whole.get(id(node), (0, 0, 0))[2]):  # outer ones first
        if id(node) not in whole:
            continue
        articles, prose, chars = whole[id(node)]
        around = node.parent
        while around.parent and around.tag not in MAIN:
            around = around.parent
        if articles and not left[0] or not left[2] or (
                node.doubtful == "frame" and prose > max(1, left[1]) and chars > left[2] and not (
                    around.tag in MAIN and plain[id(around)][1])):
            left = [a + b for a, b in zip(left, plain[id(node)])]
        else:
            node.other = True


def _in_order(root: Node) -> list[Node]:
    """All nodes with main text to judge, parents before children."""
    nodes, found = [root], []
    while nodes:
        found.append(node := nodes.pop())
        nodes += [x for x in node.children if isinstance(x, Node) and not x.other]
    return found


def _measure(nodes: list[Node]) -> float:
    """Sums up characters, links and tags from the leaves and sets each node's density; returns the share of links."""
    for node in reversed(nodes):
        if node.parent:
            for k in ("chars", "link_chars", "tags", "links"):
                setattr(node.parent, k, getattr(node.parent, k) + getattr(node, k))
    share = nodes[0].link_chars / max(1, nodes[0].chars)
    for node in nodes:
        node.density = _density(node, node.tags, share)
    return share


def _density(part: Node | Block, tags: int, share: float) -> float:
    """Characters per tag, lowered the more of them are links; ``share`` is that of links on the whole page."""
    chars, links = part.chars, part.link_chars
    tags += part.links
    base = math.log(chars / max(1, chars - links) * links + share * chars + math.e)
    plain = chars / max(1, part.links) * tags / max(1, part.links)
    return chars / tags * math.log(max(1, plain)) / math.log(base + 1)


def _blocks(roots: list[Node | Block]) -> list[str]:
    """Text blocks below ``roots`` in page order."""
    found, nodes = [], [*reversed(roots)]
    while nodes:
        if isinstance(node := nodes.pop(), str):
            found.append(node)
        elif not node.other:
            nodes += reversed(node.children)
    return found


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block; empty for a null or empty page."""
    page = _Page()
    page.feed(html or "")
    page.close()
    while page.node.parent:
        page.end_block()
        page.node = page.node.parent
    page.end_block()
    _settle(page)
    nodes = _in_order(page.root)
    share = _measure(nodes)
    best = max(nodes, key=lambda node: sum(x.density for x in node.children if isinstance(x, Node) and not x.other)
               or node.density)
    path = [best]
    while path[-1].parent and path[-1].tag not in MAIN:
        path.append(path[-1].parent)
    if path[-1].tag in MAIN:
        return "\n".join(_blocks([path[-1]]))
    least = min(node.density for node in path)
    kept = {id(node) for node in path}
    roots: list[Node | Block] = [best]
    for child, node in zip(path, path[1:]):
        beside = [x for x in node.children if id(x) in kept or (
            x.density if isinstance(x, Node) else _density(x, 1, share)) >= least]
        at = next(i for i, x in enumerate(beside) if x is child)
        roots = [*beside[:at], *roots, *beside[at + 1:]]
    return "\n".join(_blocks(roots))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for each row of ``pages`` (page_id, url, html), whole pages; other columns are ignored."""
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(html) for html in frame.html])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    return extract_main_text(read_table(spark, base_dir, "pages")).selectExpr(
        "page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
