"""Main text of web pages by composite text density.

Each node of the page gets a density: characters for each tag in it, lowered
where links hold much of the text. A container of real paragraphs stands out by
the sum of its children's densities. From the node with the largest sum the
choice widens to every parent that is still denser than the page's body, so
that an article in several sections stays whole.

Names such as sidebar or widget are hints only: they make a container less
likely to be the article, and keep out of it what else bears them. Names that
the article's own wrappers bear tell nothing on that page. Names that merely
hold such a word, as share-price does, keep out only what is thin or mostly links.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end one block of text and begin another.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
# Elements that never hold an article's text.
SKIPPED = frozenset("""aside button canvas datalist dialog footer form head iframe input label menu nav noscript object option script select
    style svg template textarea title""".split())
# Elements whose text counts for nothing.
UNREAD = frozenset(("script", "style", "head", "template"))
# Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies
    consent disqus footer masthead menu nav navbar navigation newsletter notice notices popup promo promoted promotion related respond share
    sharing sidebar social sponsor sponsored subscribe widget""".split())
# Those that mark the words of others, which may well outnumber the article's.
FOREIGN = frozenset("ad ads advert advertisement adverts comment comments cookie cookies consent disqus respond".split())
# Elements that hold text themselves: their names tell how it looks or what it is about.
TEXT = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# How many times denser than any other text an article must be to be found under such a name.
DOUBT, FOREIGN_DOUBT = 2, 20
# What an opening tag closes if it is still open, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Names such as with-sidebar tell how a wrapper is laid out, not what it is.
LAYOUT = re.compile(r"(has|with|no|without)[-_]")
SPACE = re.compile(r"\s+")


@lru_cache(maxsize=10_000)
def _marks(name: str) -> frozenset[str]:
    """The words of AROUND in a name, each as the name itself. Page builders call every part some kind of widget, so those are all one."""
    if LAYOUT.match(name):
        return frozenset()
    return frozenset("-widget" if w == "widget" != name else name for w in re.split(r"[^a-z]+", name) if w in AROUND)


@lru_cache(maxsize=10_000)
def _foreign(name: str) -> bool:
    return not FOREIGN.isdisjoint(re.split(r"[^a-z]+", name))


def _unclear(names: frozenset[str]) -> bool:
    """Whether all names only hold such words, as share-price and social-context do, and none is one."""
    return not any(name in AROUND or name == "-widget" or _foreign(name) for name in names)


class Node:
    __slots__ = ("tag", "parent", "children", "around", "marks", "doubt", "chars", "tags", "link_chars", "link_tags", "density", "total", "clear")

    def __init__(self, tag: str, parent: Node | None, around: bool):
        self.tag, self.parent, self.around = tag, parent, around
        self.marks: frozenset[str] = frozenset()
        self.doubt = 1
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = self.clear = 0.0


class Page(HTMLParser):
    """Builds the tree; unclosed and stray tags are settled as browsers do, as far as text is concerned."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and len(self.nodes) > 1:
            if tag == "body":
                while self.at.parent:
                    self.at = self.at.parent
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in ("main", "article", "h1"):
            self._open_wrappers(tag)
        names = [n for name, value in attrs if name in ("class", "id", "role") and value for n in value.lower().split()]
        hidden = any(name == "hidden" for name, _ in attrs)
        # A header within an article holds its title; elsewhere it belongs to the site.
        header = tag == "header" and not self._inside({"article", "main"})
        node = Node(tag, self.at, tag in SKIPPED or hidden or header)
        if tag not in ("html", "body", "article", "main"):
            node.marks = frozenset().union(*map(_marks, names))
            if node.marks:
                node.doubt = FOREIGN_DOUBT if any(map(_foreign, node.marks)) else DOUBT
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag doesn't reach beyond its block.
        self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _open_wrappers(self, tag: str) -> None:
        """What holds the main element doesn't lie around the article; nor does a form that holds a whole page.
        A name is no reason to doubt what holds the page's title."""
        node = self.at
        while node:
            if node.tag == "form" or tag == "main" and node.tag not in SKIPPED:
                node.around = False
            if tag == "main":
                node.marks = frozenset()
            if tag != "article":
                node.doubt = 1
            node = node.parent

    def _inside(self, tags: set[str]) -> bool:
        node = self.at
        while node:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def _close(self, tags: set[str], stop: frozenset[str] | set[str]) -> None:
        node = self.at
        while node.parent:
            if node.tag in tags:
                self.at = node.parent
                return
            if node.tag in stop:
                return
            node = node.parent


def _measure(nodes: list[Node]) -> None:
    """Counts and densities, children first: each node comes after its parent."""
    for node in reversed(nodes):
        if node.tag in UNREAD:
            continue
        node.chars += sum(len(SPACE.sub(" ", c).strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    in_links = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars * node.link_chars / plain + in_links * node.chars + math.e)
            tags = max(node.tags, 1)
            mix = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
            node.density = node.chars / tags * math.log(max(mix, 1)) / math.log(max(base, math.e ** 0.5))
        if node.parent and node.tag in BLOCKS:
            node.parent.total += node.density


def _discount(nodes: list[Node]) -> None:
    """Lower the sums by the share of doubtful text in each child."""
    if all(node.doubt == 1 for node in nodes):
        return
    for node in reversed(nodes):
        node.clear += node.chars / node.doubt
        if node.parent and node.tag not in UNREAD:
            node.parent.clear += node.clear - node.chars / node.parent.doubt
            if node.chars and node.tag in BLOCKS:
                node.parent.total -= node.density * (1 - node.clear / node.chars)


def _belongs(node: Node, article: Node, titled: set[int]) -> bool:
    """Whether what lies in the article under an unclear name is part of it: plain text, and as dense as the article or with the title."""
    return 2 * node.link_chars <= node.chars and (node.tag in TEXT or id(node) in titled or node.density >= article.density)


def main_text(html: str | None) -> str:
    """Text of the page's article: one paragraph for each block, two line ends between them."""
    page = Page()
    page.feed(html or "")
    page.close()
    _measure(page.nodes)
    body = next((n for n in page.nodes if n.tag == "body"), page.root)
    outside = set()  # what lies around the article can't be chosen
    for node in page.nodes:
        if node.around or id(node.parent) in outside:
            outside.add(id(node))
        elif node.parent:
            node.doubt = max(node.doubt, node.parent.doubt)
    if {n.tag for n in page.nodes if n.chars and n.doubt < FOREIGN_DOUBT and id(n) not in outside} >= {"h1", "p"}:
        for node in page.nodes:  # title and paragraphs stand elsewhere: however long a discussion is, it isn't the article
            if node.doubt == FOREIGN_DOUBT:
                node.doubt = math.inf
    _discount(page.nodes)
    open_ = [n for n in page.nodes if id(n) not in outside]
    best = max(open_, key=lambda n: n.total, default=body)  # the outermost of equals
    wrappers, own = set(), set()
    node = best
    while node:
        wrappers.add(id(node))
        own |= node.marks
        node = node.parent
    titled = set()
    for node in page.nodes:
        if node.tag == "h1":
            while node:
                titled.add(id(node))
                node = node.parent
    for node in page.nodes:
        names = node.marks - own
        if id(node.parent) in outside or id(node) not in wrappers and names and not (_unclear(names) and _belongs(node, best, titled)):
            outside.add(id(node))
    if best.total == 0:
        best = body
    while best.parent and best is not body and best.parent.density > body.density:
        best = best.parent

    blocks, words = [], []

    def ended() -> None:
        if text := SPACE.sub(" ", "".join(words)).strip():
            blocks.append(text)
        words.clear()

    todo: list[Node | str | None] = [best]
    while todo:
        x = todo.pop()
        if x is None:
            ended()
        elif isinstance(x, str):
            words.append(x)
        elif x.tag == "br":
            words.append(" ")
        elif id(x) not in outside:
            if x.tag in BLOCKS:
                ended()
                todo.append(None)
            todo.extend(reversed(x.children))
    ended()
    return "\n\n".join(blocks)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``row`` (the columns of ``pages`` but the html, as a struct) and ``text``, '' where a page is NULL, empty or has no text."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])

    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html_col])
    rows = pages.select(others.alias("row"), F.col(html_col).alias("html"))
    return rows.mapInArrow(each, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
