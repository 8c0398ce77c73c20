"""Main text of web pages by removal of site templates.

Menus, notices and footers recur on many pages of a host, articles do not. Every
element is hashed with all that it holds; Spark counts on how many different pages
of its host each hash occurs, and elements that recur are deleted before the text
is taken. Elements that never belong to an article, such as scripts, forms and
navigation, go by their tag, class or id. If a page marks an article, only that is
its main text, and what recurs in it is deleted too. Inside it, names decide only
on reader comments and adverts, which differ from page to page.

Several pages may tell the same story, which is no template. A page's story is named
by the least hash of its word sequences, so that slightly changed copies mostly share
the name. A notice stands in many different stories, a paragraph of a story in one.

White space inside a block becomes one space, blocks are joined by one space. A
null or empty page has an empty text. A page without a host shares its template
with no other page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import join_measured, ship_package
from eventide.session import materialize

# An element is part of the template if it is on this many pages of its host and
# in as many stories, and has a story for every few pages. Short texts recur by
# chance, the more the larger the host: they must be on a share of its pages.
TEMPLATE_PAGES = 4
PAGES_PER_STORY = 4
TEMPLATE_SHARE = 0.2
LONG_TEXT = 20
# Bits of an element's hash that tell of a long text and of a place in a marked article.
LONG, INSIDE = 1, 2

# Pieces of words, so that writing without spaces has them too.
PIECE = re.compile(r"\w{1,8}")
STORY_PIECES = 4

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CLUTTER = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
CLUTTER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promotion related respond share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Whole names of comments and adverts inside an article, and the elements that they can stand for.
REMARK_NAMES = frozenset("ad ads advert adverts advertisement comment comments respond sponsored".split())
CONTAINERS = frozenset("article div li ol section ul".split())
# Elements that an opening tag closes although their end tag is missing.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
KEEPS_OPEN = frozenset("article body div html main ol section table td ul".split())


class Element:
    """An element with its texts and children in page order."""

    __slots__ = ("tag", "clutter", "content")

    def __init__(self, tag: str, clutter: bool):
        self.tag, self.clutter = tag, clutter
        self.content: list[str | Element] = []

    def walk(self) -> Iterator[Element]:
        """This element and all below it in page order, without clutter."""
        waiting = [self]
        while waiting:
            element = waiting.pop()
            yield element
            waiting += [x for x in reversed(element.content) if isinstance(x, Element) and not x.clutter]


class PageParser(HTMLParser):
    """Builds the element tree of a page, however badly its tags are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", False)
        self.open = [self.root]
        self.n_open: Counter[str] = Counter()  # open elements by tag

    def close_from(self, place: int) -> None:
        """Close the open element at ``place`` and all inside it."""
        self.n_open.subtract(x.tag for x in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        closes = CLOSES.get(tag, {"p"} if tag not in INLINE and tag not in VOID else set())
        if any(self.n_open[x] > 0 for x in closes):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in closes:
                    self.close_from(i)
                    break
                if self.open[i].tag in KEEPS_OPEN:
                    break
        named = " ".join(value or "" for key, value in attributes if key in ("class", "id", "role")).lower()
        inside = self.n_open["article"] + self.n_open["main"] > 0
        if inside or tag in ("article", "main"):
            clutter = tag in CLUTTER or tag in CONTAINERS and not REMARK_NAMES.isdisjoint(named.split())
        else:
            clutter = tag in CLUTTER or tag == "header" or not CLUTTER_NAMES.isdisjoint(re.split(r"[\W_]+", named))
        element = Element(tag, clutter)
        self.open[-1].content.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag] <= 0:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.close_from(i)
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].content.append(data)


def parse(html: str | None) -> Element:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def main_parts(root: Element) -> list[Element]:
    """The outermost articles, else main elements; none if the page marks neither."""
    for tag in ("article", "main"):
        found, waiting = [], [root]
        while waiting:
            element = waiting.pop()
            if element.tag == tag and not element.clutter:
                found.append(element)
            elif not element.clutter:
                waiting += [x for x in reversed(element.content) if isinstance(x, Element)]
        if found:
            return found
    return []


def subtree_hashes(root: Element, main: list[Element]) -> dict[int, int]:
    """Hash by ``id`` of every element with all it holds but clutter; the last bits are LONG and INSIDE ``main``."""
    inside = {id(x) for part in main for x in part.walk()}
    hashes: dict[int, int] = {}
    lengths: dict[int, int] = {}
    for element in reversed(list(root.walk())):  # children come before their parents
        digest, length = xxhash.xxh3_64(element.tag), 0
        for x in element.content:
            if isinstance(x, str):
                text = " ".join(x.split())
                digest.update(text)
                length += len(text)
            elif not x.clutter:
                digest.update(f"<{hashes[id(x)]}>")
                length += lengths[id(x)]
        bits = LONG * (length >= LONG_TEXT) + INSIDE * (id(element) in inside)
        hashes[id(element)] = (digest.intdigest() - (1 << 63)) & ~(LONG | INSIDE) | bits
        lengths[id(element)] = length
    return hashes


def story_of(text: str) -> int:
    """Name of the text's story: the least hash of its sequences of word pieces."""
    pieces = PIECE.findall(text)
    starts = range(max(1, len(pieces) - STORY_PIECES + 1))
    return min(xxhash.xxh3_64_intdigest(" ".join(pieces[i : i + STORY_PIECES])) for i in starts) - (1 << 63)


def may_recur(element: Element) -> bool:
    """Whether the element can be deleted as part of a template."""
    return element.tag not in INLINE and bool(element.content)


def text_of(parts: list[Element], hashes: dict[int, int], template: set[int]) -> str:
    """Text of the parts without clutter and without elements of the template."""
    out: list[str] = []
    waiting: list[str | Element] = parts[::-1]
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            out.append(x)
        elif not x.clutter and not (may_recur(x) and hashes.get(id(x)) in template):
            border = [] if x.tag in INLINE else [" "]
            waiting += border + x.content[::-1] + border
    return " ".join("".join(out).split())


def page_templates(pages: DataFrame) -> DataFrame:
    """(key, template): hashes of a page's elements that recur on its host, as a written table.

    ``pages`` has a key, host and html. Pages with the same elements throughout count
    once. A page's list holds only elements of its own, however many its host has.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def elements(column: pd.Series) -> pd.Series:
        def one(html: str | None) -> list[int]:
            root = parse(html)
            parts = main_parts(root)
            hashes = subtree_hashes(root, parts)
            story = story_of(text_of(parts or [root], {}, set()))
            return [hashes[id(root)], story, *{hashes[id(x)] for x in root.walk() if x is not root and may_recur(x)}]

        return pd.Series([one(html) for html in column], dtype=object)

    hashed = materialize(pages.where("host <> ''").select("key", "host", elements("html").alias("hashes")), "elements")
    page, story = F.get("hashes", F.lit(0)).alias("page"), F.get("hashes", F.lit(1)).alias("story")
    each = F.explode(F.slice("hashes", 3, 1 << 30)).alias("hash")
    n_pages = materialize(hashed.select("host", page).distinct().groupBy("host").agg(F.count("*").alias("n_pages")), "host-pages")
    stories = hashed.select("host", page, story, each).distinct().groupBy("host", "hash", "story").agg(F.count("*").alias("n"))
    counts = stories.groupBy("host", "hash").agg(F.sum("n").alias("n"), F.count("*").alias("stories"))

    common = F.col("n") >= TEMPLATE_SHARE * F.col("n_pages")
    varied = (F.col("stories") >= TEMPLATE_PAGES) & (F.col("stories") * PAGES_PER_STORY >= F.col("n"))
    long, inside = (F.col("hash").bitwiseAND(F.lit(bit)) != 0 for bit in (LONG, INSIDE))
    recurring = counts.where(F.col("n") >= TEMPLATE_PAGES).join(n_pages, "host").where(varied & (long | common) | common & ~inside)
    recurring = materialize(recurring.select("host", "hash"), "templates")
    found = join_measured(hashed.select("key", "host", each), recurring, ["host", "hash"], F.octet_length("host") + 72, "inner")
    return materialize(found.groupBy("key").agg(F.collect_set("hash").alias("template")), "page-templates")


def extract(pages: DataFrame, html: str = "html", url: str = "url", out: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html."""
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    key = F.unhex(F.md5(F.concat_ws("\n", host, F.col(html)).cast("binary")))
    templates = page_templates(pages.select(key.alias("key"), host.alias("host"), F.col(html).alias("html")))

    @F.pandas_udf(T.StringType())
    def text(column: pd.Series, template: pd.Series) -> pd.Series:
        def one(page: str | None, known: set[int]) -> str:
            root = parse(page)
            parts = main_parts(root)
            return text_of(parts or [root], subtree_hashes(root, parts) if known else {}, known)

        return pd.Series([one(a, set() if b is None else set(b.tolist())) for a, b in zip(column, template)], dtype=object)

    keep = [F.col(f"`{name}`") for name in pages.columns if name not in (html, out)]
    known = templates.select(F.col("key").alias("__key"), F.col("template").alias("__template"))
    joined = join_measured(pages.withColumn("__key", key), known, "__key", 8 * F.size("__template") + 80)
    return joined.select(*keep, text(F.col(f"`{html}`"), F.col("__template")).alias(out))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))
