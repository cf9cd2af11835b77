"""Main text of web pages: subtrees that a host repeats on many pages are its template and go."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize
from .common import free_name

#: A subtree belongs to the template from so many different articles of a host on.
MANY_PAGES = 10
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Never part of the text, wherever they stand.
NO_TEXT = frozenset("script style title".split())
#: No article, unless they hold one.
ASIDES = frozenset("noscript template head svg math iframe object canvas audio video nav footer aside form button select textarea input dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu form".split())
#: These may also stand around a whole page.
WRAPPERS = frozenset("head form".split())
#: Names in a class or id of what isn't the article. A name that only contains such a word may be that of a wrapper, as in has-sidebar.
FURNITURE = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar share sharing social related recommended comment comments disqus respond replies".split())
#: Those of them whose own articles are answers or teasers.
ANSWERS = frozenset("related recommended comment comments disqus respond replies".split())
#: An open element of the first kind ends where one of the second begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
SCOPES = frozenset("table ul ol dl div article main section td th select body".split())
_NAME_PARTS = re.compile(r"[A-Za-z][a-z]*")


@dataclass
class _Element:
    tag: str
    dropped: bool
    first: int
    content: list[str] = field(default_factory=list)
    article: bool = False
    inside: bool = False
    furniture: bool = False
    answers: bool = False
    wrapper: bool = False
    shape: list[str] = field(default_factory=list)
    chars: int = 0
    links: int = 0
    linked: bool = False


class _Page(HTMLParser):
    """Blocks of text, and the hash and range of blocks of every subtree.

    ``subtrees`` holds (hash, first block, past the last block) of the closed
    elements that neither hold an article nor are paragraphs or headings in one,
    and of furniture around lesser articles. Elements outside articles that mostly consist of links have a second
    entry, whose hash covers tags and names alone: a menu stays the same however its links change.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self._open = [_Element("", False, 0)]
        self._text: list[str] = []
        self._plain: list[int] = []
        self._linked = 0
        self._furniture: list[tuple[_Element, int, int]] = []
        self._articles: list[tuple[str, int, int]] = []
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._end()
        self._break()
        self._drop_furniture()

    def _drop_furniture(self) -> None:
        """Drop what its tag, role, class or id names as furniture, the innermost first and however long it is.

        Two kinds stay: what holds the page's article, and on a page without one, a
        possible wrapper that holds most of the text that is left, links not counted.
        """
        sums = [0, *accumulate(self._plain)]
        size = lambda a, b: sums[b] - sums[a]
        _, a, b = max(self._articles, key=lambda x: (x[0] == "main" and size(*x[1:]) > 0, size(*x[1:])), default=("", -1, -1))
        left, gone = [0 if dropped else n for (_, dropped), n in zip(self.blocks, self._plain)], [0] * (len(self.blocks) + 1)
        for element, digest, past in self._furniture:
            first = element.first
            if element.article and (not element.answers or first <= a and b <= past):
                self.subtrees.append((digest, first, past))
                continue
            if element.wrapper and a < 0 and 2 * sum(left[first:past]) > sum(left):
                continue
            left[first:past] = [0] * (past - first)
            gone[first] += 1
            gone[past] -= 1
        self.blocks = [(text, dropped or n > 0) for (text, dropped), n in zip(self.blocks, accumulate(gone))]

    def _break(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._open[-1].dropped))
            self._plain.append(max(0, len(text) - self._linked))
        self._text, self._linked = [], 0

    def _end(self) -> None:
        top = self._open[-1]
        if top.tag not in INLINE:
            self._break()
        self._open.pop()
        parent = self._open[-1]
        digest = xxhash.xxh64_intdigest("\0".join([top.tag, *top.content]).encode("utf-8", "surrogatepass"))
        parent.content.append(f"{digest:x}")
        parent.article |= top.article
        shape = top.tag if top.tag in INLINE else f"{xxhash.xxh64_intdigest(' '.join(top.shape).encode('utf-8', 'surrogatepass')):x}"
        if shape not in parent.shape[-3:]:
            parent.shape.append(shape)
        parent.chars += top.chars
        parent.links += top.chars if top.tag == "a" else top.links
        if top.furniture:
            self._furniture.append((top, digest - (1 << 63), len(self.blocks)))
        if top.article and top.tag in ("article", "main"):
            self._articles.append((top.tag, top.first, len(self.blocks)))
        if top.tag not in INLINE and not top.article and not (top.inside and re.fullmatch(r"p|h\d|li|pre|blockquote", top.tag)):
            self.subtrees.append((digest - (1 << 63), top.first, len(self.blocks)))
            if 2 * top.links > top.chars and not top.inside:
                self.subtrees.append((xxhash.xxh64_intdigest(f"links {shape}") - (1 << 63), top.first, len(self.blocks)))

    def _ended_by(self, tag: str) -> int:
        """The place of the innermost open element that the start of ``tag`` ends, or 0."""
        for at in range(len(self._open) - 1, 0, -1):
            x = self._open[at].tag
            if x == "p" or tag in ENDS.get(x, ()):
                return at
            if x in SCOPES:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE | VOID:
            if tag == "br" or tag not in INLINE:
                self._text.append(" ")
            if tag in VOID:
                return
        else:
            while at := self._ended_by(tag):
                while len(self._open) > at:
                    self._end()
            self._break()
        outer = self._open[-1]
        if tag in INLINE and not attrs:
            self._open.append(_Element(tag, outer.dropped, len(self.blocks), inside=outer.inside or outer.article, linked=outer.linked or tag == "a"))
            return
        given = {k: v or "" for k, v in attrs}
        names = (given.get("class", "") + " " + given.get("id", "")).split()
        parts = {x.lower() for name in names for x in _NAME_PARTS.findall(name)}
        exact = {name.lower() for name in names} & FURNITURE
        lesser = parts & FURNITURE and any(x.tag == "article" for x in self._open)
        article = tag in ("article", "main") and not lesser and not any(x.answers and not x.wrapper for x in self._open)
        inside = outer.inside or outer.article
        role = given.get("role", "").lower()
        sure = bool(exact) or role in ROLES - WRAPPERS or tag in ASIDES - WRAPPERS or (tag == "header" and not inside) or "hidden" in given
        furniture = tag not in ("html", "body") and not article and (sure or bool(parts & FURNITURE) or role in WRAPPERS or tag in WRAPPERS)
        element = _Element(tag, outer.dropped or tag in NO_TEXT, len(self.blocks), article=article, inside=inside, furniture=furniture, wrapper=not sure, linked=outer.linked or tag == "a")
        element.answers = furniture and bool(parts & ANSWERS)
        element.shape = [tag, *sorted(names)]
        self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == tag:
                while len(self._open) > at:
                    self._end()
                return
            if tag in INLINE and self._open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in ("script", "style"):
            self._text.append(data)
            self._open[-1].content.append(data)
            shown = len(data.strip())
            self._open[-1].chars += shown
            if self._open[-1].linked:
                self._linked += shown

    def article(self) -> str:
        return "\n".join(text for text, dropped in self.blocks if not dropped)

    def without(self, template: set[int]) -> str:
        """The text without dropped elements and without the subtrees of ``template``."""
        gone = {i for digest, a, b in self.subtrees if digest in template for i in range(a, b)}
        return "\n".join(text for i, (text, dropped) in enumerate(self.blocks) if not dropped and i not in gone)


def host_templates(pages: DataFrame, many: int = MANY_PAGES) -> DataFrame:
    """(key, template) for pages (host, key, html): the hashes of their subtrees that the host repeats.

    Every subtree is counted once for each different article that it stands
    beside, so copies of an article don't make it a template. Counts are combined before the shuffle.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_Page(html or "") for html in batch["html"]]
            trees = [sorted({digest for digest, a, b in page.subtrees if b > a}) for page in found]
            texts = [xxhash.xxh64_intdigest(page.article().encode("utf-8", "surrogatepass")) - (1 << 63) for page in found]
            yield pd.DataFrame({"host": batch["host"], "key": batch["key"], "article": texts, "trees": trees})

    stored = materialize(pages.select("host", "key", "html").mapInPandas(hashed, "host string, key long, article long, trees array<long>"), "page_subtrees")
    trees = stored.select(F.xxhash64("host", F.lit(1)).alias("site"), "key", "article", F.explode("trees").alias("tree"))
    many_pages = trees.groupBy("site", "tree").agg(F.countDistinct("article").alias("n")).where(F.col("n") >= many)
    return trees.join(many_pages, ["site", "tree"]).groupBy("key").agg(F.collect_set("tree").alias("template"))


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text", many: int = MANY_PAGES) -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, which replaces a column of that name.

    Subtrees that stand on ``many`` pages of a host beside different articles
    are deleted, as are menus that recur there with other links. So are elements that by their tag, role, class or id are menus, headers,
    footers, sidebars, notices, adverts, forms, comments or code, however long, unless
    they hold the article, or might be wrapped around a page without one. Character
    references are decoded, white space within a block becomes one blank, and
    blocks are joined by line ends in page order.

    Null, empty and textless pages give an empty text. Pages without a host in
    their URL form one host. Repeated rows stay and count once. All other columns are returned as they are.
    """
    key, wanted, template, text = (free_name(pages, x) for x in ("page_key", "wanted_key", "template", "main_text"))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    page_key = F.xxhash64(host, html_col)
    templates = host_templates(pages.select(host.alias("host"), page_key.alias("key"), F.col(html_col).alias("html")), many)
    templates = templates.select(F.col("key").alias(wanted), F.col("template").alias(template))

    def extracted(html: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series([_Page(x).without(set() if h is None else set(h.tolist())) if x else "" for x, h in zip(html, hashes)], dtype=object)

    joined = pages.withColumn(key, page_key).join(templates, F.col(key) == F.col(wanted), "left")
    joined = joined.withColumn(text, F.pandas_udf(extracted, "string")(F.col(html_col), F.col(template)))
    return joined.select(*(c for c in pages.columns if c.lower() != text_col.lower()), F.col(text).alias(text_col))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
