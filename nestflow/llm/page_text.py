"""Main text of web pages, with a style tree per site.

Pages of one site share their templates.  The site style tree merges the element trees
of all pages of a host: elements with the same path of tags and classes are one node.
A node's importance is the larger of two entropies over the host's pages, both scaled to
0..1: that of its presentation (which child elements it has) and that of its content (the
text below it).  A menu is the same everywhere and scores near 0, an article near 1.

A page keeps the text of its ``article`` or ``main`` elements or, without any, of its
whole body.  Elements whose tag or role says navigation, form and the like are left out,
and so are the branches of low importance outside ``article`` and ``main``.  Text that many
copied pages share is therefore safe where the page marks it as its article.

A class or id that speaks of advertising, comments or sharing lowers an element's importance,
also inside an article.  Of such an element only the presentation counts, as comments and adverts
differ in their text.  A name never decides alone: an article has headings such as
``related-work``.  It says nothing about the elements that hold the article or are it.

Tree statistics are counted per task before they are shuffled, so a host that holds a
third of all pages meets no single task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest, xxh64_intdigest

from nestflow.llm.url_filter import url_parts
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table

#: Branches below this importance go.
MIN_IMPORTANCE = 0.3
#: Pages of full importance that each branch starts with, so that a few equal pages say little.
PRIOR_PAGES = 2
#: What a listed name leaves of an element's importance.
NAMED_IMPORTANCE = 0.5

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
              "s samp small span strike strong sub sup time tt u var wbr".split())
_NOISE_TAGS = set("head script style noscript template nav aside footer form button select textarea dialog menu svg iframe "
                  "object canvas audio video".split())
_NOISE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
_NOISE_WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo promotion banner sidebar menu nav navbar "
                   "navigation breadcrumb breadcrumbs footer comment comments respond replies disqus notice notices cookie "
                   "cookies consent gdpr popup modal overlay newsletter subscribe share sharing social related recommended "
                   "widget toolbar pagination pager login signup".split())
_PAGE_HEADERS = {"header", "masthead"}
#: An opening tag also ends an open element of these kinds.
_ENDS = ({t: {"p"} for t in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
          "hr main menu nav ol p pre section table ul".split()}
         | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, "body": {"head"}})
#: Elements that an implied end does not reach beyond.
_SCOPES = set("article aside body div dl footer form header html main nav ol section table td th ul".split())
_WORD = re.compile(r"[a-z]+")


class Element:
    """An element of a page: its path of tags and classes, its parent, and whether its text can be main text.

    ``frame`` marks the page's frame: ``html``, ``body`` and all that hold an ``article`` or ``main``.
    ``named`` marks a listed word in its class or id, ``judged`` that its importance decides about it.
    """

    __slots__ = ("tag", "path", "parent", "noise", "main", "frame", "named", "judged", "kids", "texts")

    def __init__(self, tag: str, names: str, parent: Element | None):
        self.tag, self.parent, self.kids, self.texts = tag, parent, [], []
        self.path = xxh64_intdigest(f"{parent.path if parent else ''}/{tag}.{names}") >> 1
        self.main = bool(parent and parent.main) or tag in ("article", "main")
        self.noise = bool(parent and parent.noise)
        self.named = self.judged = False
        self.frame = tag in ("html", "body")
        if tag in ("article", "main"):
            while parent and not parent.frame:
                parent.frame, parent = True, parent.parent


class PageTree(HTMLParser):
    """The element tree of a page and its text in order: ``pieces`` of (element, text or None at a block's edge)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.at = Element("", "", None)
        self.elements, self.pieces = [self.top], []
        self.open: Counter[str] = Counter()  # open elements by tag
        self.feed(html)
        self.close()
        self._choose_judged()

    def _choose_judged(self) -> None:
        """Mark the elements that importance decides about: all outside articles, and named ones with all they hold."""
        if any(e.named for e in self.elements):
            size = self._text_sizes()
            node = self._article(size)
            # Without an article, what holds most of the text frames it.
            frame = [] if node else [e for e in self.elements if 2 * size[id(e)] > size[id(self.top)]]
            while node:
                frame.append(node)
                node = node.parent
            for node in frame:
                node.named = False
        for node in self.elements[1:]:
            node.named &= node.tag not in ("html", "body")
            node.judged = node.parent.judged or node.named or not (node.frame or node.main)

    def _text_sizes(self) -> dict[int, int]:
        """Characters of text in each element, except for what tags and roles rule out."""
        size = {id(e): 0 if e.noise else sum(map(len, e.texts)) for e in self.elements}
        for e in reversed(self.elements[1:]):
            size[id(e.parent)] += size[id(e)]
        return size

    def _article(self, size: dict[int, int]) -> Element | None:
        """The ``article`` with the most text or, without any, the ``main`` with the most."""
        for tag in ("article", "main"):
            if found := [e for e in self.elements if e.tag == tag and not e.noise]:
                return max(found, key=lambda e: size[id(e)])
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends, node = _ENDS.get(tag, ()), self.at
        while any(self.open[t] for t in ends):
            if node.tag in ends:
                self._leave(node)
            if node.tag in _SCOPES and node.tag not in ends:
                break
            node = node.parent
        given = dict(attrs) if attrs else {}
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower() if given else ""
        node = Element(tag, names, self.at)
        words = set(_WORD.findall(names)) if names else set()
        node.named = bool(words & _NOISE_WORDS) or not node.main and bool(words & _PAGE_HEADERS)
        node.noise |= (tag in _NOISE_TAGS or "hidden" in given or given.get("role") in _NOISE_ROLES
                       or not node.main and tag == "header")
        self.at.kids.append(tag)
        self.elements.append(node)
        if tag == "br":
            self.pieces.append((node, " "))
        elif tag not in _INLINE:
            self.pieces.append((node, None))
        if tag not in _VOID:
            self.at = node
            self.open[tag] += 1

    def _leave(self, node: Element) -> None:
        """End ``node`` and all open elements in it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        node = self.at
        while node.tag != tag:
            node = node.parent
        self._leave(node)
        if tag not in _INLINE:
            self.pieces.append((self.at, None))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.at, data))
        self.at.texts.append(data)


def main_text(html: str, unimportant: frozenset[int] = frozenset()) -> str:
    """Main text of a page: one line per block.

    ``unimportant`` holds the element paths of low importance on its site.  They stay if the
    page has no other text, as on sites made of copies.
    """
    tree = PageTree(html)
    for node in tree.elements[1:]:
        node.noise |= node.parent.noise or (node.judged and node.path in unimportant)
    whole = not any(e.main and not e.noise for e in tree.elements)
    blocks, block = [], []
    for node, text in [*tree.pieces, (tree.top, None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif not node.noise and (whole or node.main):
            block.append(text)
    text = "\n".join(b for b in blocks if b)
    return text if text or not unimportant else main_text(html)


def style_rows(html: str) -> Iterator[tuple[int, bool, int, int]]:
    """``(path, named, presentation, content)`` of each judged element path: hashes of the kinds of child tags and of the text below.

    ``named`` asks for child elements too: the structure of a single heading or link says nothing.
    """
    found: dict[int, tuple[bool, list[str], list[str]]] = {}
    for node in reversed(PageTree(html).elements):
        if node.judged and not node.noise:
            text = xxh64_hexdigest("".join(node.texts))
            node.parent.texts.append(text)
            _, kids, texts = found.setdefault(node.path, (node.named, [], []))
            kids.extend(node.kids)
            texts.append(text)
    for path, (named, kids, texts) in found.items():
        yield path, named and bool(kids), xxh64_intdigest(" ".join(sorted(set(kids)))) >> 1, xxh64_intdigest("".join(texts)) >> 1


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``(host, page, paths)`` from ``pages`` ``(host, page, html)``: the element paths of low importance on each page.

    An element is as important as its text or its structure varies between the host's pages.  Of
    one with a listed name, only the structure counts: comments and adverts differ in their text.
    Pages without unimportant paths are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *row) for k, html in enumerate(batch.column(2)) for row in style_rows(html.as_py() or "")]
            if rows:
                k, path, named, presentation, content = zip(*rows)
                own = batch.select([0, 1]).take(pa.array(k))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(path, pa.int64()), pa.array(named), pa.array(presentation, pa.int64()), pa.array(content, pa.int64())],
                    ["host", "page", "path", "named", "presentation", "content"])

    elements = cut_lineage(pages.mapInArrow(
        run, "host string, page long, path long, named boolean, presentation long, content long"), "page-elements")
    values = elements.select("host", "path", F.posexplode(F.array("presentation", "content")).alias("kind", "value"))
    values = values.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    spread = F.when(F.sum("n") > 1, 1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n")))).otherwise(1.0)
    pages_seen = F.sum("n")
    smoothed = (spread * pages_seen + PRIOR_PAGES) / (pages_seen + PRIOR_PAGES)
    nodes = values.groupBy("host", "path", "kind").agg(smoothed.alias("entropy"))
    nodes = nodes.groupBy("host", "path").agg(F.max("entropy").alias("importance"), F.max(F.when(F.col("kind") == 0, F.col("entropy"))).alias("structure"))
    low = nodes.where((F.col("importance") < MIN_IMPORTANCE) | (F.col("structure") * NAMED_IMPORTANCE < MIN_IMPORTANCE))
    importance = F.when(F.col("named"), F.col("structure") * NAMED_IMPORTANCE).otherwise(F.col("importance"))
    found = elements.join(cut_lineage(low, "site-styles"), ["host", "path"]).where(importance < MIN_IMPORTANCE)
    return found.groupBy("host", "page").agg(F.collect_set("path").alias("paths"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(id_column, url_column, text)`` for every row: the main text of its whole HTML.

    Blocks are joined by one line feed, white space inside a block is one space, and character
    references are decoded.  A null or empty HTML gives an empty text.  Pages without a host form
    one site.  Repeated rows are treated alike; other input columns are not carried along.
    """
    host = url_parts(F.col(url_column))[0]
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"),
                        F.xxhash64(html_column).alias("page"), F.col(html_column).alias("html"))
    branches = cut_lineage(unimportant_branches(rows.select("host", "page", "html")), "unimportant-branches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", frozenset(paths.as_py() or ())) for html, paths in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_column, url_column, "text"])

    key = pages.schema[id_column].dataType.simpleString()
    return rows.join(branches, ["host", "page"], "left").select("id", "url", "html", "paths").mapInArrow(
        run, f"`{id_column}` {key}, `{url_column}` string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    texts = extract_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
