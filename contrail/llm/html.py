"""Main text of web pages, found by scoring the tree of their elements.

Paragraphs give points, for their length and commas, to the elements around
them. An element loses the share of its points that its share of link text
makes up. The element with the most points is the article's container; siblings
that score well or read like prose stay with it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S
)
RAW = frozenset("script style noscript template iframe object svg math textarea title select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# These begin only outside a paragraph, so they end an open one.
ENDS_PARAGRAPH = BLOCKS - {"caption", "td", "th", "tr", "tbody", "thead", "tfoot", "body", "html", "head"}
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LEFT_OUT = frozenset("nav header footer aside form button head menu dialog".split())
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|modal|nav\w*|newsletter|notice|pager|"
    r"pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
ARTICLE_TAGS = frozenset(("article", "main"))
SWALLOWS_REST = frozenset("script style textarea title".split())  # without an end tag, these take the rest of a page
PARAGRAPH_LEAST = 25  # characters of a paragraph that counts


class Node:
    __slots__ = ("tag", "parent", "content", "left_out", "score", "length", "linked", "depth", "block", "in_article")

    def __init__(self, tag: str, parent: Node | None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.content: list[Node | str] = []
        self.score = 0.0
        self.length = self.linked = 0
        self.depth = parent.depth + 1 if parent else 0
        self.block: Node | None = self if parent and tag in BLOCKS else parent.block if parent else None  # the nearest
        self.in_article: bool = tag in ARTICLE_TAGS or parent is not None and parent.in_article


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LEFT_OUT:
        return not (tag == "header" and in_article)
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
        if name in ("class", "id") and tag not in ("body", "html", "article", "main") and BOILERPLATE.search(value):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def parsed(page: str) -> Node:
    """The tree of a page; ``left_out`` marks elements that hold no article text."""
    root = node = Node("html", None)
    open_nodes: dict[str, list[Node]] = defaultdict(list)
    endless: set[str] = set()
    at = 0

    def closed(target: Node) -> Node:
        """Close ``target`` and all that is open inside it."""
        inner = node
        while inner is not target.parent:
            open_nodes[inner.tag].pop()
            inner = inner.parent
        return inner

    while at < len(page):
        match = TAG.search(page, at)
        if match is None:
            node.content.append(page[at:])
            break
        if match.start() > at:
            node.content.append(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            # An inline end tag doesn't close the blocks around it.
            if open_nodes[tag] and (tag in BLOCKS or node.block is None or node.block.depth < open_nodes[tag][-1].depth):
                node = closed(open_nodes[tag][-1])
            continue
        if tag in RAW:
            if not match[3].endswith("/") and tag not in endless:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in SWALLOWS_REST:
                    break
                else:
                    endless.add(tag)
            continue
        ends = SAME_ENDS.get(tag, frozenset()) | ({"p"} if tag in ENDS_PARAGRAPH else frozenset())
        if node.block is not None and node.block.tag in ends:
            node = closed(node.block)
        if tag in ("br", "hr"):
            node.content.append(" ")
        if tag in VOID:
            continue
        node.content.append(child := Node(tag, node, _is_boilerplate(tag, match[3], node.in_article)))
        if not match[3].endswith("/") or tag in BLOCKS:
            open_nodes[tag].append(child)
            node = child
    return root


def _in_order(root: Node) -> list[Node]:
    """Kept elements, parents first."""
    found, waiting = [], [root]
    while waiting:
        found.append(node := waiting.pop())
        waiting.extend(c for c in reversed(node.content) if isinstance(c, Node) and not c.left_out)
    return found


def _scored(root: Node) -> list[Node]:
    nodes = _in_order(root)
    for node in reversed(nodes):
        own = [c for c in node.content if isinstance(c, str)]
        kept = [c for c in node.content if isinstance(c, Node) and not c.left_out]
        text = sum(len(c.strip()) for c in own)
        node.length = text + sum(c.length for c in kept)
        node.linked = node.length if node.tag == "a" else sum(c.linked for c in kept)
        inline = sum(c.length for c in kept if c.tag not in BLOCKS)
        if node.tag in BLOCKS and text + inline >= PARAGRAPH_LEAST:
            points = 1 + sum(c.count(",") for c in own) + min((text + inline) / 100, 3)
            above, share = node.parent if node.tag in ("p", "pre", "li", "td", "blockquote", "h1", "h2", "h3") else node, 1.0
            while above is not None and share > 0.1:
                above.score += points * share
                above, share = above.parent, share / 2
    for node in nodes:
        node.score *= 1 - node.linked / max(node.length, 1)
    return nodes


def _blocks(nodes: list[Node]) -> list[str]:
    """The text of the blocks in ``nodes``, in page order, white space in each turned into one space."""
    found: list[str] = []
    line: list[str] = []

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            found.append(text)
        line.clear()

    waiting: list[Node | str | None] = list(reversed(nodes))
    while waiting:
        part = waiting.pop()
        if part is None:
            end_line()
        elif isinstance(part, str):
            line.append(part)
        elif not part.left_out:
            if part.tag in BLOCKS:
                end_line()
                waiting.append(None)
            waiting.extend(reversed(part.content))
    end_line()
    return found


def main_text(page: str | None) -> str:
    """The article of a page, one block a line; empty if there is none."""
    nodes = _scored(parsed(page or ""))
    if not nodes[0].length:
        return ""
    best = max(nodes, key=lambda n: n.score)
    if best.parent is None:
        return "\n".join(_blocks([best]))
    kept = []
    for sibling in best.parent.content:
        if isinstance(sibling, Node) and not sibling.left_out:
            links = sibling.linked / max(sibling.length, 1)
            prose = sibling.tag in ("p", "h1", "h2") and links < 0.25 and (sibling.length >= 80 or sibling.tag != "p")
            if sibling is best or sibling.score >= max(10, best.score / 5) or prose:
                kept.append(sibling)
    return "\n".join(_blocks(kept))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages(page_id, url, html)``.

    Other columns are ignored. A null or empty page, and one without an article,
    gives an empty text. Repeated rows give repeated results; an empty table
    gives none.
    """
    return pages.selectExpr("CAST(page_id AS long)", "CAST(url AS string)", "CAST(html AS string)").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long"
    )
