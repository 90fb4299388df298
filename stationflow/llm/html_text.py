"""Main text of web pages by composite text density.

The text density of a node is its characters per tag, lowered by the share of them in links.
The main text is found from the node whose children have the largest sum of densities. The lowest
density on the path from there up to the body is the threshold: blocks beside the path that reach it
belong to the main text too. An article element around the node is taken whole, and so are headings of
what is kept; elsewhere a block of links below the threshold is clutter.

An element named only by words for parts of a page ("comment-list") is clutter. One whose name has
other words too ("related-work", "market-share") may be a section of the text, so its name counts only
if most of it is links.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.common import batched, rows_of

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|svg|math|template|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/)?(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
SPACE = re.compile(r"\s+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# All that can stand in a head, apart from what MARKUP takes whole; anything else begins the body.
HEAD_TAGS = set("base link meta".split())
CLUTTER_TAGS = set("nav footer aside form button select head dialog menu".split())
CLUTTER_WORD = re.compile(
    "ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|comments?|respond|sidebar|menu|navbar|nav|navigation|breadcrumbs?|footer"
    "|cookies?|consent|notice|newsletter|subscribe|popup|modal|share|social|related|recommend[a-z]*|widget"
)
# Words that stand beside those in names of page parts.
PART_WORD = re.compile(
    "[0-9]*|area|articles?|bar|block|bottom|box|buttons?|column|container|content|entry|form|group|header|icons?|inner|items?|left|links?"
    "|list|main|media|outer|page|panel|posts?|primary|right|secondary|section|signup|site|slot|stories|thread|title|top|unit|wrap|wrapper"
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# An opening tag that ends an open element of the same kind, as browsers do.
CLOSES_ITSELF = set("p li dt dd tr td th option".split())


class Node:
    """An element: its text and tag counts, those within links, and its children or texts in order.

    A ``wrapper`` is clutter only by its class or as a form, and may hold the whole page. One that is
    ``hinted`` at by its name is clutter if most of it is links.
    """

    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "clutter", "wrapper", "hinted")

    def __init__(self, tag: str, parent: Node | None, clutter: bool = False, wrapper: bool = False, hinted: bool = False):
        self.tag, self.parent, self.parts = tag, parent, []
        self.clutter, self.wrapper, self.hinted = clutter, wrapper, hinted
        self.chars = self.tags = self.link_chars = self.link_tags = 0

    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


class OpenElements:
    """The elements open at some point of a page; the one to close is found without a walk up the tree."""

    def __init__(self, root: Node):
        self.nodes, self.blocks, self.depths = [root], [0], defaultdict(list)

    def push(self, node: Node) -> None:
        depth = len(self.nodes)
        self.depths[node.tag].append(depth)
        self.blocks.append(self.blocks[-1] if node.tag in INLINE else depth)
        self.nodes.append(node)

    def close(self, depth: int) -> None:
        """Close all elements from a depth on."""
        while len(self.nodes) > depth:
            self.depths[self.nodes.pop().tag].pop()
            self.blocks.pop()

    def end(self, tag: str) -> None:
        """Close the innermost element of a tag, if any; the end of a style does not end the block around it."""
        depths = self.depths[tag]
        if depths and (tag not in INLINE or depths[-1] > self.blocks[-1]):
            self.close(depths[-1])

    def end_last(self) -> None:
        self.close(len(self.nodes) - 1)

    def end_styles(self) -> None:
        self.close(self.blocks[-1] + 1)


@lru_cache(maxsize=10_000)
def part_named(names: str) -> str:
    """What an element's names say of it: "part" of a page, "hint" at one, or nothing."""
    found = ""
    for name in names.lower().split():
        words = re.split("[_-]+", name)
        others = [word for word in words if not CLUTTER_WORD.fullmatch(word)]
        if len(others) < len(words):
            if all(map(PART_WORD.fullmatch, others)):
                return "part"
            found = "hint"
    return found


def parse(page: str) -> Node:
    """The tree of a page, with unclosed elements closed where their parent ends."""
    root = Node("body", None)
    above, at = OpenElements(root), 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            if above.nodes[-1].tag == "head" and page[at : found.start()].strip():
                above.end_last()
            above.nodes[-1].parts.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if above.nodes[-1].tag == "head" and tag and not found["end"] and tag not in HEAD_TAGS:
            above.end_last()
        if not tag or tag in ("html", "body"):
            continue
        if found["end"]:
            above.end(tag)
            continue
        if tag not in INLINE:
            above.end_styles()
            last = above.nodes[-1].tag
            if tag in CLOSES_ITSELF and last == tag or last == "p" and tag not in VOID:
                above.end_last()
        names = " ".join(filter(None, (x for m in NAMED.findall(found["attrs"]) for x in m))) if found["attrs"] else ""
        header = tag == "header" and not above.depths["article"]
        always = header or tag in CLUTTER_TAGS and tag != "form"
        named = part_named(names) if names and tag not in HEADINGS else ""
        wrapper = not always and (tag == "form" or named == "part")
        child = Node(tag, above.nodes[-1], always or wrapper, wrapper, named == "hint")
        above.nodes[-1].parts.append(child)
        if tag not in VOID and not found["attrs"].endswith("/"):
            above.push(child)
    if above.nodes[-1].tag == "head" and page[at:].strip():
        above.end_last()
    above.nodes[-1].parts.append(page[at:])
    keep_wrappers(root)
    return root


def keep_wrappers(root: Node) -> None:
    """Take wrappers that hold the page's only article, or most of its text, for no clutter.

    None counts as one while an article lies outside it: long comments stay clutter.
    """
    nodes, open_ = [], [root]
    while open_:
        node = open_.pop()
        nodes.append(node)
        open_.extend(child for child in node.children() if not child.clutter or child.wrapper)
    if not any(node.wrapper for node in nodes):
        return
    chars, articles = {}, {}
    for node in reversed(nodes):
        inside = [child for child in node.children() if id(child) in chars]
        chars[id(node)] = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) + sum(chars[id(c)] for c in inside)
        articles[id(node)] = sum(articles[id(c)] for c in inside) + (node.tag == "article" and not node.wrapper)
    for node in nodes:
        if node.wrapper and articles[id(node)] == articles[id(root)]:
            node.clutter = articles[id(node)] != 1 and 2 * chars[id(node)] <= chars[id(root)]


def in_order(root: Node) -> list[Node]:
    """All nodes outside clutter, each before its children."""
    nodes, open_ = [], [root]
    while open_:
        node = open_.pop()
        nodes.append(node)
        open_.extend(child for child in reversed(node.children()) if not child.clutter)
    return nodes


def measure(nodes: list[Node]) -> None:
    """Fill in the counts of each node, the deepest first."""
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            elif not part.clutter:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1


def density(node: Node, body: Node) -> float:
    """Characters per tag, scaled down the more of them are links."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = node.tags or 1, node.link_chars or 1, node.link_tags or 1
    plain = max(1, node.chars - node.link_chars)
    base = math.log(node.chars / plain * links + body.link_chars / body.chars * node.chars + math.e)
    return node.chars / tags * max(0.0, math.log(max(1.0, node.chars / links * tags / link_tags)) / math.log(base))


def blocks_beside(path: list[Node], dense: dict[int, float], threshold: float) -> set[int]:
    """Ids of the blocks next to a path that belong to the main text: dense ones and their headings."""
    on_path, kept = {id(node) for node in path}, set()
    for node in path[1:]:
        follows = below = False
        for child in reversed(node.children()):
            if child.clutter or child.tag in INLINE or not child.chars:
                continue
            if id(child) in on_path:
                follows = below = True
            elif child.tag in HEADINGS:
                # The headline stands above all of the text, other headings right above their part.
                if follows or below and child.tag == "h1":
                    kept.add(id(child))
            else:
                follows = 2 * child.link_chars <= child.chars and dense[id(child)] >= threshold
                below = below or follows
                if follows:
                    kept.add(id(child))
    return kept


def main_text(page: str | None) -> str:
    """The blocks of a page's main text, joined by an empty line; empty if there is none."""
    body = parse(page or "")
    nodes = in_order(body)
    measure(nodes)
    if not body.chars:
        return ""
    dense = {id(node): density(node, body) for node in nodes}
    sums = {id(n): sum(dense[id(c)] for c in n.children() if not c.clutter and c.tag not in INLINE) for n in nodes}
    best = max(nodes, key=lambda node: sums[id(node)])
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(dense[id(node)] for node in path)
    path = path[next((k for k, node in enumerate(path) if node.tag == "article"), 0) :]
    whole = blocks_beside(path, dense, threshold) | {id(path[0])}
    above = {id(node) for node in path[1:]}
    wanted = above | whole
    in_article = path[0].tag == "article"
    blocks, line = [], []

    def is_menu(node: Node) -> bool:
        links = node.tag not in INLINE and 2 * node.link_chars > node.chars
        return links and (node.hinted or not in_article and dense[id(node)] < threshold)

    def end_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            blocks.append(text)

    open_: list = [body]
    while open_:
        part = open_.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif id(part) in above:
            end_block()
            open_.append(None)
            open_.extend(p for p in reversed(part.parts) if isinstance(p, Node) and id(p) in wanted)
        elif not part.clutter and not is_menu(part):
            if part.tag not in INLINE:
                end_block()
                open_.append(None)
            open_.extend(reversed(part.parts))
    end_block()
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every whole page, as (page_id, url, text).

    Null and empty pages, and those without text outside clutter, get an empty text. One row comes
    back per input row.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches) -> Iterator[tuple]:
        for page_id, url, page in rows_of(batches):
            yield page_id, url, main_text(page)

    return pages.select("page_id", "url", "html").mapInArrow(
        lambda b: batched(extract(b), schema, weight=lambda r: len(r[2])), "page_id long, url string, text string"
    )
