"""The main text of web pages, without what a site repeats on many of its pages.

Element subtrees are hashed and counted per host in Spark; a subtree that
recurs on many pages of one host is the site's template and is deleted.
Elements that name themselves as something else than content (navigation,
adverts, forms, comments and so on) go too, which also covers hosts with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.tables import read_table, written
from pluvia.llm.url_blocks import url_host

#: Pages of a host with different texts on which a subtree must occur to count as template, and their least share.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
#: Elements whose subtrees are compared between pages; prose such as p or h1 is never template by itself.
CONTAINER = frozenset("aside details dialog div dl fieldset footer form header menu nav ol section table ul".split())
DROPPED_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: Whole class, id or role values; part of a value says little ("with-sidebar", "no-comments", "related-work").
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice notices "
    "popup promo promoted related reply replies respond search share sharing sidebar social sponsor sponsored subscribe "
    "subscription toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper adsbygoogle comment-form comment-list comments-area cookie-banner cookie-consent "
    "cookie-notice main-menu main-nav main-navigation nav-bar nav-menu page-footer related-articles related-posts search-form "
    "share-buttons side-bar site-footer site-nav site-navigation social-links social-share".split()
)
MAIN_NAMES = frozenset("main main-content site-main".split())
#: Open elements that a start tag closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


#: Elements whose content is text only.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
UNFINISHED = re.compile(r"<[a-zA-Z!?/]")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """The class and role values of a start tag, and its id values."""
    names: tuple[set[str], set[str]] = set(), set()
    for key, value in ATTRIBUTE.findall(attributes):
        if (key := key.lower()) in ("class", "id", "role"):
            names[key == "id"].update(value.strip("\"'").lower().split())
    return names


class _Node:
    """An open element; ``hidden`` if its tag or one around it is never content, ``dropped`` if so or by a name."""

    __slots__ = ("tag", "hidden", "dropped", "main", "start", "subtree")

    def __init__(self, tag: str, hidden: bool, dropped: bool, main: bool, start: int):
        self.tag, self.hidden, self.dropped, self.main, self.start, self.subtree = tag, hidden, dropped, main, start, None


class PageBlocks:
    """The text blocks of a page, with the elements around each.

    Missing end tags are inferred; an unfinished tag at the end of the page is ignored.
    """

    def __init__(self, html: str):
        self.open: list[_Node] = [_Node("", False, False, False, 0)]
        self.seen: list[str] = []
        self.containers: list[_Node] = []
        self.blocks: list[tuple[str, _Node, list[_Node]]] = []
        self.text: list[str] = []
        at = 0
        while found := MARKUP.search(html, at):
            if found.start() > at:
                self._add_text(html[at:found.start()])
            at = found.end()
            if tag := found[2]:
                tag = tag.lower()
                if found[1]:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, found[3])
                    if tag in RAW:  # its content is no markup
                        end = re.compile(f"</{tag}", re.I).search(html, at)
                        at = end.start() if end else len(html)
        rest = html[at:]
        cut = UNFINISHED.search(rest)
        self._add_text(rest[:cut.start()] if cut else rest)
        self._end_block()
        self._close_to(1)

    def _add_text(self, raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        self.text.append(text)
        self.seen.append(text)

    def _end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((text, self.open[-1], [n for n in self.open if n.tag in CONTAINER]))
            self.text = []

    def _close_to(self, depth: int) -> None:
        for node in self.open[depth:]:
            if node.tag in CONTAINER:
                node.subtree = _hash("\0".join(self.seen[node.start:]))
                self.containers.append(node)
        del self.open[depth:]

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            self.text.append(" ")
            return
        if tag in BLOCK:
            self._end_block()
            closes = CLOSES.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in closes:
                    self._close_to(depth)
                    break
                if self.open[depth].tag in BLOCK:
                    break
        above = self.open[-1]
        names, ids = _names(attributes) if attributes else (set(), set())
        # the header of an article holds its title, any other header is the site's
        hidden = above.hidden or tag in DROPPED_TAGS or (tag == "header" and not above.main)
        if tag == "main":  # whatever the elements around it are called
            dropped = hidden
        else:
            # in an article, ids are anchors named after its headings
            named = tag not in ("html", "body", "article") and (names if above.main else names | ids) & DROPPED_NAMES
            dropped = hidden or above.dropped or bool(named)
        main = above.main or (not dropped and (tag in ("article", "main") or bool((names | ids) & MAIN_NAMES)))
        self.open.append(_Node(tag, hidden, dropped, main, len(self.seen)))
        self.seen.append(tag)

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK:
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close_to(depth)
                break

    def content(self) -> list[tuple[str, _Node, list[_Node]]]:
        """The blocks of the article, or of the whole page if it marks none."""
        left = [b for b in self.blocks if not b[1].dropped]
        return [b for b in left if b[1].main] or left


def page_subtrees(html: str) -> tuple[int, dict[int, bool]]:
    """A hash of the page's text, and for the hash of each container element whether it holds any of that text."""
    page = PageBlocks(html)
    content = page.content()
    filled = {n.subtree for _, _, around in content for n in around}
    return _hash("\n".join(text for text, _, _ in content)), {n.subtree: n.subtree in filled for n in page.containers}


def main_text(html: str, template: Collection[int] = ()) -> str:
    """The blocks of the article, or of the whole page if it marks none, joined by newlines.

    ``template`` holds hashes of subtrees to delete, the shortest first.  One that
    has over half of the text that is left is kept: it is what the page is about.
    """
    left = dict(enumerate(PageBlocks(html).content()))
    template, inside = set(template), {}
    for i, (_, _, around) in left.items():
        for subtree in {n.subtree: None for n in around if n.subtree in template}:
            inside.setdefault(subtree, []).append(i)

    def size(blocks: Collection[int]) -> int:
        return sum(len(left[i][0]) for i in blocks if i in left)

    total = size(left)
    for blocks in sorted(inside.values(), key=size):
        if 2 * (held := size(blocks)) <= total:
            total -= held
            for i in blocks:
                left.pop(i, None)
    return "\n".join(text for text, _, _ in left.values())


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Pages of one host with the same text count once.  A subtree is template when
    ``template_pages`` of them have it and these are at least ``template_share`` of all
    of the host's, so a passage that a few articles of a large site share stays.
    Null or empty html and pages without content give an empty text.  Pages
    without a host are compared with each other.
    """
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), url_host(F.col("url")).alias("host"))
    source = source.withColumn("page", F.xxhash64("host", "html"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(c.to_pylist() for c in batch.columns)):
                text, found = page_subtrees(html)
                rows += [(host, page, text, None, False), *((host, page, text, subtree, filled) for subtree, filled in found.items())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            )], ["host", "page", "text", "subtree", "filled"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, t or ()) for h, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = written(source.select("host", "page", "html").mapInArrow(
        subtrees, "host string, page long, text long, subtree long, filled boolean"
    ), "subtrees")
    # every page has one row without a subtree, which counts the pages of the host
    counts = (
        found.select("host", "subtree", "text").distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= template_pages)
    )
    hosts = counts.where("subtree is null").select("host", F.col("pages").alias("all_pages"))
    repeated = counts.where("subtree is not null").join(hosts, "host").where(F.col("pages") >= template_share * F.col("all_pages"))
    templates = found.where("filled").join(repeated, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))
    return source.join(templates, "page", "left").select("page_id", "url", "html", F.sort_array("template").alias("template")).mapInArrow(
        extract, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
