"""Main text of web pages, from the place where each host keeps its articles.

Every element that can hold an article gets a score from the visible text in it: much for
running text, little for links, nothing for menus, adverts, forms and reader comments. An
element is known by its path, the tags and classes from the root down with numbers left out,
so pages built from one template share their paths. The pages of a host vote with their
scores, and each page's text is then taken from the place with the most votes among those it
has. One odd page, such as a long notice above a short article, is thus read like the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import free_name, stored, table
from bazaar.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Text in these is never shown.
UNSEEN = frozenset("head template noscript object svg math canvas select option datalist audio video".split())
NOT_ARTICLE = frozenset("nav aside footer form button menu dialog fieldset".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that an article may be kept in.
PLACES = frozenset("body main article section div td center".split())
ARTICLE_WORDS = frozenset("article content post entry story".split())
# Words in classes, ids and roles that mark what surrounds an article.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies disclaimer dialog footer form header login masthead menu modal "
    "nav navbar navigation newsletter notice notices notification pager pagination popup promo recommended related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
# Reader comments are often marked up as articles of their own.
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
NUMBERS = re.compile("[0-9]+")
DEEPEST = 512

ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)"""
# Comments, elements whose content is no markup, tags, other declarations, and a tag that the page ends in.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?i:(script|style|title|textarea|iframe|xmp|noframes))(?=[\s/>]){ATTRIBUTES}>.*?(?:</(?i:\1)(?=[\s/>])[^>]*+>|\Z)"
    rf"|<(/?)([A-Za-z][^\s/>]*+){ATTRIBUTES}>"
    r"|<[!?/][^>]*+>"
    r"|<[A-Za-z!?/].*", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")

BY_TAG, BY_NAME = 1, 2


@lru_cache(4096)
def _reading(tag: str, attributes: str) -> tuple[int, bool, str]:
    """What a tag says of its element: whether it surrounds the article, may be it, and its name in a path."""
    given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    words = {w.lower() for name in ("class", "id", "role") for w in WORDS.findall(given.get(name, ""))}
    named = not ARTICLE_WORDS.isdisjoint(words)
    comments = not named and tag not in INLINE and not COMMENT_WORDS.isdisjoint(words)
    around = BY_TAG if comments or tag in NOT_ARTICLE or "hidden" in given else \
        BY_NAME if tag not in INLINE and not AROUND_WORDS.isdisjoint(words) else 0
    favoured = named or tag in ("article", "main")
    return around, favoured, f"{tag}.{NUMBERS.sub('', given.get('class', ''))}" if tag in PLACES else ""


@lru_cache(65536)
def _below(path: int, name: str) -> int:
    """Number of the path that leads on from another to an element of this name."""
    digest = blake2b(f"{path}>{name}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


class Page:
    """Elements of a page in order, and its visible text in pieces between block borders."""

    def __init__(self, html: str):
        self.parent, self.tags, self.paths, self.around, self.favoured = [-1], ["body"], [0], [0], [False]
        self.pieces: list[tuple[int, str | None, bool]] = []
        self.open = [0]
        self.links = self.unseen = 0
        at = 0
        for m in MARKUP.finditer(html):
            if m.start() > at:
                self._text(html[at:m.start()])
            at = m.end()
            if m[4]:
                if m[3]:
                    self._end(m[4].lower())
                else:
                    self._start(m[4].lower(), m[5])
        if at < len(html):
            self._text(html[at:])
        self._keep_wrappers_of_articles()

    def _start(self, tag: str, attributes: str):
        if tag not in INLINE:
            self._border()
            self._close_implied(tag)
        elif tag == "br":
            self._text(" ")
        if tag in VOID or len(self.open) >= DEEPEST or tag == "html" or tag == "body":
            return
        around, favoured, name = _reading(tag, attributes)
        if tag == "header" and not self._in_article():
            around = BY_TAG
        above = self.open[-1]
        self.open.append(len(self.tags))
        self.parent.append(above)
        self.tags.append(tag)
        self.paths.append(_below(self.paths[above], name) if name else self.paths[above])
        self.around.append(around)
        self.favoured.append(favoured)
        self.links += tag == "a"
        self.unseen += tag in UNSEEN

    def _end(self, tag: str):
        if tag not in INLINE:
            self._border()
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.tags[self.open[depth]]
            if found == tag:
                self._close_from(depth)
                return
            if tag in INLINE and found not in INLINE:
                return

    def _text(self, data: str):
        if not self.unseen:
            self.pieces.append((self.open[-1], unescape(data) if "&" in data else data, self.links > 0))

    def _border(self):
        if self.pieces and self.pieces[-1][1] is not None:
            self.pieces.append((0, None, False))

    def _in_article(self) -> bool:
        return any(self.tags[e] in ("article", "main") for e in self.open)

    def _close_from(self, depth: int):
        for e in self.open[depth:]:
            self.links -= self.tags[e] == "a"
            self.unseen -= self.tags[e] in UNSEEN
        del self.open[depth:]

    def _close_implied(self, tag: str):
        """End a paragraph, list item or cell that the new block can't stand in."""
        same = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
                "tr": ("tr",)}.get(tag, ())
        until = ("ul", "ol", "dl", "table")
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.tags[self.open[depth]]
            if found == "p" or found in same or (found == "head" and tag not in UNSEEN):
                self._close_from(depth)
                if found == "p" and same:
                    continue
                return
            if found in until or (found not in INLINE and not same and found != "head"):
                return

    def _keep_wrappers_of_articles(self):
        """An element named like a menu or banner that holds the article or its title is part of the page's frame."""
        holds = [False] * len(self.tags)
        for e in range(len(self.tags) - 1, 0, -1):
            if self.around[e] == BY_NAME and holds[e]:
                self.around[e] = 0
            if not self.around[e] and (holds[e] or self.tags[e] in ("article", "main", "h1")):
                holds[self.parent[e]] = True

    def _outside(self) -> list[bool]:
        out = [False] * len(self.tags)
        for e in range(1, len(self.tags)):
            out[e] = self.around[e] > 0 or out[self.parent[e]]
        return out

    def scores(self) -> dict[int, tuple[int, int]]:
        """Score and depth of each path with text, links counting a quarter."""
        outside = self._outside()
        good, every = [0] * len(self.tags), [0] * len(self.tags)
        for e, text, link in self.pieces:
            if text is not None:
                size = len(text) - text.count(" ")
                every[e] += 4 * size
                good[e] += 0 if outside[e] else size if link else 4 * size
        depth = [0] * len(self.tags)
        for e in range(1, len(self.tags)):
            depth[e] = depth[self.parent[e]] + 1
        found: dict[int, tuple[int, int]] = {}
        for e in range(len(self.tags) - 1, -1, -1):
            if good[e] and self.tags[e] in PLACES:
                score = good[e] * good[e] * (3 if self.favoured[e] else 2) // every[e]
                found[self.paths[e]] = (found.get(self.paths[e], (0, 0))[0] + score, depth[e])
            if e:
                good[self.parent[e]] += good[e]
                every[self.parent[e]] += every[e]
        return found

    def text(self, path: int) -> str:
        """Blocks of text at a path, one a line."""
        outside = self._outside()
        inside = [path == 0] * len(self.tags)
        for e in range(1, len(self.tags)):
            inside[e] = inside[self.parent[e]] or self.paths[e] == path
        blocks, block = [], []
        for e, text, _ in [*self.pieces, (0, None, False)]:
            if text is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif inside[e] and not outside[e]:
                block.append(text)
        return "\n".join(filter(None, blocks))


def _scores_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(row, path, score, depth) for row, html in enumerate(batch.column("html"))
                for path, (score, depth) in Page(html.as_py() or "").scores().items()]
        row, path, score, depth = zip(*rows) if rows else ((), (), (), ())
        row = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(row), batch.column("host").take(row), pa.array(path, pa.int64()),
             pa.array(score, pa.int64()), pa.array(depth, pa.int32())], names=["key", "host", "path", "score", "depth"])


def _texts_of_batches(html: str, path: str, out: str):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(h.as_py() or "").text(p.as_py() or 0)
                     for h, p in zip(batch.column(html), batch.column(path))]
            kept = [c for c in batch.schema.names if c not in (html, path)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.string())],
                                             names=[*kept, out])
    return texts


def article_places(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """The path that each different page is read from: (key, path), the key a hash of url and html.

    Scores are summed per host and path; of the paths on a page the one with most votes wins,
    then the deepest. Pages without text outside menus and the like have no row.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1))
    scored = stored(pages.select(_key(html, url).alias("key"), host.alias("host"), F.col(html).alias("html"))
                    .mapInArrow(_scores_of_batches, "key bigint, host string, path bigint, score bigint, depth int"),
                    "page-places")
    votes = scored.groupBy("host", "path").agg(F.sum(F.col("score").cast("decimal(38, 0)")).alias("votes"))
    return scored.join(votes, ["host", "path"]).groupBy("key").agg(
        F.max_by("path", F.struct("votes", "depth", "path")).alias("path"))


def _key(html: str, url: str):
    return F.xxhash64(F.col(url), F.col(html))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """All rows and columns of ``pages`` but ``html``, which gives way to the main text in column ``into``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments. Character references are decoded, white space within a block becomes one
    space, and blocks stand in page order, one a line. Null and empty pages, and those without
    an article, get an empty text; repeated rows stay; a column that is named like ``into`` is
    replaced.
    """
    ship_package(pages.sparkSession)
    key, path = free_name(pages, "page_key"), free_name(pages, "page_path")
    places = article_places(pages, html, url).select(F.col("key").alias(key), F.col("path").alias(path))
    kept = pages.drop(into) if into != html else pages
    placed = kept.withColumn(key, _key(html, url)).join(places, key, "left").drop(key)
    schema = placed.drop(html, path).schema.add(into, "string")
    return placed.mapInArrow(_texts_of_batches(html, path, into), schema)


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page of a data folder, with its length."""
    return extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))
