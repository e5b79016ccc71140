"""Main text of web pages by wrapper induction.

All pages are parsed into trees of block elements, and each is aligned with one page of its host by simple
tree matching. Blocks that read the same at the same place on most of a host's articles are its template,
unless they stand in slots that don't correspond; the other slots hold what varies. A page's text is its
varying slots, without those that menus, adverts, forms, comments and the like occupy by their element or
class, and within its article where it marks one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimscope.llm.tables import new_folder, remove, stored

LEAST_ARTICLES = 4
OWN_SHARE = 0.1
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
NEVER_TEXT = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
NEVER_CLASS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
CLOSES_P = BLOCKS - {"body", "html", "head", "title", "option", "legend"}
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("article aside body div footer form header html main nav ol section table td th ul dl".split())


class Node:
    """A block element: its tag with class, its text blocks and the block elements in it."""

    __slots__ = ("label", "path", "children", "texts")

    def __init__(self, label: str, parent: Node | None):
        self.label, self.path = label, xxh64_intdigest(f"{parent.path if parent else ''}/{label}")
        self.children: list[Node] = []
        self.texts: list[str] = []
        if parent:
            parent.children.append(self)


class Page(HTMLParser):
    """Blocks of one page in order: (node, text, level), the level telling how surely it is article text."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.root = Node("", None)
        self.open: list[tuple[str, Node, bool, int]] = [("", self.root, False, 0)]
        self.buffer: list[str] = []
        self.blocks: list[tuple[Node, str, int]] = []
        self.feed(html or "")
        self.close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        text = " ".join("".join(self.buffer).split())
        self.buffer.clear()
        if text:
            _, node, _, level = self.open[-1]
            node.texts.append(text)
            self.blocks.append((node, text, level))

    def _close(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        """End the innermost open element of these tags, unless one of ``within`` is opened inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                if tags[0] in BLOCKS:
                    self._end_block()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.buffer.append(" ")
        if tag in CLOSES_P:
            self._close(("p",), SCOPES)
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], SCOPES - {"td", "th"} if tag == "tr" else SCOPES - {tag})
        if tag in BLOCKS:
            self._end_block()
        if tag in VOID:
            return
        _, node, dropped, level = self.open[-1]
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower()
        words = set(re.split(r"[^a-z]+", names))
        dropped = dropped or tag in NEVER_TEXT or bool(words & NEVER_CLASS) or (level == 0 and (tag == "header" or "header" in words)) or "hidden" in named
        level = 2 if tag == "article" or named.get("itemprop") == "articleBody" else max(level, int(tag == "main" or named.get("role") == "main"))
        self.open.append((tag, Node(f"{tag}.{named.get('class') or ''}", node) if tag in BLOCKS else node, dropped, level))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close((tag,), frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.buffer.append(data)

    def text(self, template: frozenset[int]) -> str:
        """Article text: every block at the surest level found that isn't part of the template."""
        best = max((level for _, _, level in self.blocks), default=0)
        return " ".join(text for node, text, level in self.blocks if level == best and _mark(node, text) not in template)


def _mark(node: Node, text: str) -> int:
    return xxh64_intdigest(f"{node.path} {text}") >> 1


class Outline:
    """A page's tree by structure: each node's size and shape, and what it reads like with all below it."""

    def __init__(self, page: Page):
        self.root = page.root
        order = [page.root]
        for node in order:
            order += node.children
        self.size: dict[Node, int] = {}
        self.shape: dict[Node, int] = {}
        self.content: dict[Node, int] = {}
        for node in reversed(order):
            self.size[node] = 1 + sum(self.size[c] for c in node.children)
            self.shape[node] = hash((node.label, *[self.shape[c] for c in node.children]))
            self.content[node] = hash((node.label, *node.texts, *[self.content[c] for c in node.children]))


def _best_in_order(weights: np.ndarray | list[np.ndarray], columns: int) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest pairs of rows and columns that keep the order of both, and their total weight."""
    best, used, grown = np.zeros(columns + 1, np.int64), [], []
    for row in weights:
        now = best.copy()
        np.maximum(best[1:], best[:-1] + row, out=now[1:])
        now = np.maximum.accumulate(now)
        used.append(np.packbits(now > best))
        grown.append(np.packbits(np.diff(now, prepend=0) > 0))
        best = now
    pairs, column = [], columns
    for row in range(len(used) - 1, -1, -1):
        if used[row][column >> 3] >> (7 - (column & 7)) & 1:
            column = int(np.flatnonzero(np.unpackbits(grown[row][: (column >> 3) + 1])[: column + 1])[-1]) - 1
            pairs.append((row, column))
    return int(best[-1]), pairs


class Alignment:
    """Simple tree matching of two pages: the most nodes that both have in the same order and nesting.

    Among equals, subtrees that read the same go together. Children alike at either end of their lists are
    paired first, which never costs a match; so are subtrees of one shape when sizes are compared.
    """

    def __init__(self, a: Outline, b: Outline):
        self.a, self.b = a, b
        self.shared: dict[tuple[int, int], int] = {}

    @staticmethod
    def _middle(xs: list[Node], ys: list[Node], x_key: dict[Node, int], y_key: dict[Node, int]) -> tuple[int, int, int]:
        """How many children are alike at the start, and where the rest ends in either list."""
        start, i, j = 0, len(xs), len(ys)
        while start < min(i, j) and x_key[xs[start]] == y_key[ys[start]]:
            start += 1
        while min(i, j) > start and x_key[xs[i - 1]] == y_key[ys[j - 1]]:
            i, j = i - 1, j - 1
        return start, i, j

    def _rows(self, xs: list[Node], ys: list[Node]) -> Iterator[np.ndarray]:
        """Nodes that each of ``xs`` shares with each of ``ys``, counted once for each two shapes."""
        shapes, columns = np.unique([self.b.shape[y] for y in ys], return_inverse=True)
        one = {self.b.shape[y]: y for y in ys}
        rows: dict[int, np.ndarray] = {}
        for x in xs:
            shape = self.a.shape[x]
            if shape not in rows:
                rows[shape] = np.array([self._known(x, one[s]) for s in shapes.tolist()])[columns]
            yield rows[shape]

    def _known(self, x: Node, y: Node) -> int | None:
        if x.label != y.label:
            return 0
        if self.a.shape[x] == self.b.shape[y]:
            return self.a.size[x]
        if not x.children or not y.children:
            return 1
        return self.shared.get((self.a.shape[x], self.b.shape[y]))

    def _count(self, pairs: list[tuple[Node, Node]]) -> None:
        """Find how many nodes the pairs' subtrees share, from the deepest up."""
        while pairs:
            x, y = pairs[-1]
            if self._known(x, y) is not None:
                pairs.pop()
                continue
            start, i, j = self._middle(x.children, y.children, self.a.shape, self.b.shape)
            xs, ys = x.children[start:i], y.children[start:j]
            unknown = self._unknown(xs, ys)
            if unknown:
                pairs += unknown
                continue
            alike = sum(self.a.size[c] for c in x.children[:start] + x.children[i:])
            self.shared[self.a.shape[x], self.b.shape[y]] = 1 + alike + (_best_in_order(self._rows(xs, ys), len(ys))[0] if xs and ys else 0)

    def _unknown(self, xs: list[Node], ys: list[Node]) -> list[tuple[Node, Node]]:
        """One pair for each two shapes among the nodes whose shared size isn't known yet."""
        left, right = {self.a.shape[x]: x for x in xs}, {self.b.shape[y]: y for y in ys}
        return [(x, y) for x in left.values() for y in right.values() if self._known(x, y) is None]

    def pairs(self) -> Iterator[tuple[Node, Node]]:
        """The matched nodes, parents before children."""
        todo = [(self.a.root, self.b.root)]
        while todo:
            a, b = todo.pop()
            yield a, b
            start, i, j = self._middle(a.children, b.children, self.a.content, self.b.content)
            todo += zip(a.children[:start] + a.children[i:], b.children[:start] + b.children[j:], strict=True)
            xs, ys = a.children[start:i], b.children[start:j]
            if len(xs) == len(ys) == 1:
                todo += [(xs[0], ys[0])] if xs[0].label == ys[0].label else []
            elif xs and ys:
                self._count(self._unknown(xs, ys))
                content = np.array([self.b.content[y] for y in ys])
                weights = (2 * row + ((content == self.a.content[x]) & (row > 0)) for x, row in zip(xs, self._rows(xs, ys), strict=True))
                todo += [(xs[m], ys[n]) for m, n in _best_in_order(weights, len(ys))[1]]


def corresponding(page: Page, other: Page, outline: Outline) -> dict[int, bool]:
    """The page's blocks that the other page has at the same path too: whether they stand in slots that correspond."""
    both = {_mark(node, text) for node, text, _ in page.blocks} & {_mark(node, text) for node, text, _ in other.blocks}
    if not both:
        return {}
    same = {_mark(a, text) for a, b in Alignment(Outline(page), outline).pairs() for text in a.texts if text in b.texts}
    return {mark: mark in same for mark in both}


def page_blocks(pages: DataFrame) -> DataFrame:
    """(host, page, blocks): the text blocks of each different page of a host, the longest first.

    A block has its mark, its size, and whether it corresponds to the same block of the host's page of median
    length; null if that page lacks it. Half of the pages are as long as that one, so handing it to each page
    at most triples what is read.
    """
    keyed = pages.where("host <> '' and html is not null").select("host", F.xxhash64("html").alias("page"), F.length("html").alias("size"), "html")
    median = keyed.groupBy("host").agg(F.expr("percentile_disc(0.5) within group (order by size)").cast("int").alias("size"))
    chosen = stored(keyed.join(median, ["host", "size"]).groupBy("host").agg(F.min("page").alias("page")))
    models = stored(keyed.join(chosen, ["host", "page"]).select("host", F.col("html").alias("model")).dropDuplicates(["host"]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("model").dictionary_encode()
            models = [(html, page, Outline(page)) for html in coded.dictionary.to_pylist() for page in [Page(html)]]
            blocks = []
            for html, at in zip(batch.column("html").to_pylist(), coded.indices.to_pylist(), strict=True):
                page = Page(html)
                model, other, outline = models[at]
                places = {} if html == model else corresponding(page, other, outline)
                found = sorted({_mark(node, text): len(text) for node, text, _ in page.blocks}.items(), key=lambda b: (-b[1], b[0]))
                blocks.append([{"mark": m, "size": n, "placed": places.get(m)} for m, n in found])
            kind = pa.list_(pa.struct([("mark", pa.int64()), ("size", pa.int32()), ("placed", pa.bool_())]))
            yield pa.record_batch([batch.column("host"), batch.column("page"), pa.array(blocks, kind)], ["host", "page", "blocks"])

    found = keyed.join(models, "host").select("host", "page", "html", "model")
    found = found.mapInArrow(scan, "host string, page long, blocks array<struct<mark: long, size: int, placed: boolean>>")
    return found.where("size(blocks) > 0").dropDuplicates(["host", "page"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): marks of the text blocks that at least half of a host's articles share, and at least four.

    A block that stands in slots that don't correspond on most pages isn't part of it.
    Pages are told apart by their longest block that most pages of the host don't have. Where such blocks are
    under a tenth of the text, the longest of all decides: copies of one article that differ in a detail
    count once, so that their text isn't taken for the template. A passage that two or three articles quote isn't either.
    """
    folder = new_folder(pages.sparkSession)
    found = stored(page_blocks(pages), folder)
    counts = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_ARTICLES)
    common = found.select("host", F.inline("blocks")).groupBy("host", "mark")
    common = common.agg(F.count("*").alias("n"), F.count("placed").alias("met"), F.count_if("placed").alias("placed")).join(counts, "host")
    common = stored(common.where("2 * n >= pages and 2 * placed >= met").groupBy("host").agg(F.collect_list("mark").alias("common")))

    own = F.filter("blocks", lambda b: ~F.array_contains("common", b["mark"]))
    total = lambda blocks: F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + b["size"])
    told = found.join(common, "host").withColumn("own", own)
    enough = (total(F.col("own")) >= OWN_SHARE * total(F.col("blocks"))) & (F.size("own") > 0)
    article = F.when(enough, F.get("own", F.lit(0))["mark"]).otherwise(F.get("blocks", F.lit(0))["mark"])
    told = told.select("host", article.alias("article"), F.array_intersect("blocks.mark", "common").alias("marks"))
    needed = told.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    shared = told.select("host", "article", F.explode("marks").alias("mark")).distinct().groupBy("host", "mark").agg(F.count("*").alias("n"))
    shared = shared.where(F.col("n") >= LEAST_ARTICLES).join(needed, "host").where("2 * n >= articles")
    templates = stored(shared.groupBy("host").agg(F.collect_list("mark").alias("template")))
    remove(pages.sparkSession, folder)
    return templates


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; a null or empty page, or one without an article, has empty text.

    Templates are a written table of known size, so Spark hands a small one to every task and splits large hosts
    in the join with a big one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = [frozenset(t or ()) for t in batch.column("template").to_pylist()]
            texts = [Page(html).text(t) for html, t in zip(batch.column("html").to_pylist(), templates, strict=True)]
            yield pa.record_batch([batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(host_templates(pages), "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, "page_id long, url string, text string")
