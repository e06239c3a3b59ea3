"""Main text of web pages by composite text density.

Every node gets a density: its characters per tag, lowered the more of them are link text. The node whose
children have the largest sum of densities holds the article. From there up to the body, neighbouring
subtrees that are at least as dense as the sparsest node on that path belong to it too. ``<article>`` and
``<main>`` are only a hint: they and their parts need half of that density, and their headings and parts without links
none. Sparse lists of links are left out everywhere.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
HINT = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "xmp"}
#: Elements that never belong to an article.
SIDE = {"nav", "footer", "header", "aside", "form", "button", "select", "menu", "dialog", "head", "fieldset", "datalist", "object", "canvas", "audio", "video"}
#: Words in a class, id or role that mark an element as no part of an article.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related respond search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Elements that only format the text of a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: What an opening tag closes, and where the search for it ends.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
IN_PARAGRAPH = INLINE | {"p"}
MARKED, HEADINGS = {"article", "main"}, {"h1", "h2", "h3", "h4", "h5", "h6"}


class Node:
    __slots__ = ("chars", "children", "items", "link_chars", "link_tags", "name", "parent", "side", "tags")

    def __init__(self, name: str, parent: Node | None, side: bool = False):
        self.name, self.parent, self.side = name, parent, side or bool(parent and parent.side)
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.children: list[Node] = []
        self.items: list[str | Node | None] = []  # text, children and breaks (None) in page order


def parse(page: str) -> Node:
    """Tree of the page's blocks; formatting tags are passed over, links are counted."""
    root = Node("body", None)
    open_: list[tuple[str, Node]] = [("body", root)]
    links, at = 0, 0

    def text(value: str) -> None:
        node = open_[-1][1]
        if value and not node.side:
            value = html.unescape(value)
            node.items.append(value)
            size = len("".join(value.split()))
            node.chars += size
            node.link_chars += size * bool(links)

    def close(until: int) -> None:
        nonlocal links
        links -= sum(name == "a" for name, _ in open_[until:])
        del open_[until:]

    while found := TOKEN.search(page, at):
        text(page[at : found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        ending, attributes = found[1] or found[4], found[3] or found[6] or ""
        if ending:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == name:
                    close(i)
                    break
                if name in IN_PARAGRAPH and open_[i][0] not in IN_PARAGRAPH:
                    break
            continue
        if name in ("html", "body"):
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style") else at
            continue
        node = open_[-1][1]
        if name == "br":
            node.items.append(None)
            continue
        if name not in INLINE:
            for i in range(len(open_) - 1, 0, -1):  # a block ends an open paragraph
                if open_[i][0] not in IN_PARAGRAPH:
                    break
                if open_[i][0] == "p":
                    close(i)
                    break
            if name in ENDS:
                closes, stops = ENDS[name]
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i][0] in stops:
                        break
                    if open_[i][0] in closes:
                        close(i)
                        break
            node = open_[-1][1]
        side = name in SIDE or "hidden" in attributes.lower().split() or any(SIDE_WORDS & set(re.split(r"[^a-z]+", "".join(h).lower())) for h in HINT.findall(attributes))
        if name in INLINE and not side:
            node.link_tags += name == "a"
            links += name == "a"
            if name not in EMPTY:
                open_.append((name, node))
            continue
        child = Node(name, node, side and name not in MARKED)
        node.children.append(child)
        node.items.append(child)
        if name not in EMPTY and not attributes.endswith("/"):
            links += name == "a"
            open_.append((name, child))
    text(page[at:])
    return root


def nodes_of(root: Node) -> list[Node]:
    """All nodes that may hold an article's text, parents first."""
    found = [root]
    for node in found:
        found += [c for c in node.children if not c.side]
    return found


def article(page: str) -> str:
    """The main text of a page: white space is single, blocks are joined by a space."""
    root = parse(page)
    nodes = nodes_of(root)
    for node in reversed(nodes):
        if node.parent:
            for part in ("chars", "link_chars", "link_tags", "tags"):
                setattr(node.parent, part, getattr(node.parent, part) + getattr(node, part))
    share = root.link_chars / max(root.chars, 1)

    def density(node: Node) -> float:
        chars, links = max(node.chars, 1), node.link_chars
        base = log(chars / max(chars - links, 1) * links + share * chars + e)
        return node.chars / node.tags * log(max(chars / max(links, 1) * node.tags / max(node.link_tags, 1), 1) + e) / log(base + 1)

    dense = {id(n): density(n) for n in nodes}
    best = max(nodes, key=lambda n: sum(dense[id(c)] for c in n.children if not c.side))
    path = [best]
    while path[-1] is not root:
        path.append(path[-1].parent)
    least = min(dense[id(n)] for n in path)
    on_path, above = {id(n) for n in path}, {id(n) for n in path[1:]}

    def belongs(node: Node, parent: Node) -> bool:
        if id(node) in on_path or node.side:
            return True
        if node.link_tags > 1 and 3 * node.link_chars > 2 * node.chars and dense[id(node)] < least:
            return False
        hint = parent.name in MARKED
        return id(parent) not in above or (hint and (node.name in HEADINGS or not node.link_tags)) or dense[id(node)] >= least / (2 if hint or node.name in MARKED else 1)

    blocks, now = [], []
    todo: list[str | Node | None] = [root]
    while todo:  # page order, without recursion, as pages can be nested very deeply
        item = todo.pop()
        if isinstance(item, str):
            now.append(item)
            continue
        blocks.append("".join(now))
        now = []
        if item is None or item.side:
            continue
        todo += [None, *reversed([x for x in item.items if not isinstance(x, Node) or belongs(x, item)])]
    return " ".join(" ".join([*blocks, *now]).split())


def extract_text(pages: DataFrame, page: str = "html", to: str = "text") -> DataFrame:
    """Add the column ``to`` with the main text of the HTML in ``page``.

    A null or empty page, or one without an article, gives an empty text. A column that is already called
    ``to`` is replaced; all others are kept.
    """
    pages = pages.drop(to) if to != page else pages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([article(x or "") for x in batch.column(page).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, to])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(run, f"{schema}, `{to}` string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length for every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "CAST(length(text) AS LONG) AS n_chars")
