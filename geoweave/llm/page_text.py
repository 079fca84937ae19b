"""The main text of web pages: markup first, then what a host's pages repeat.

Pages are read in blocks of text. Markup tells most of them apart: what lies in
an article is content; menus, footers, adverts, forms and comments are not. The
rest is judged by repetition: stretches of words that occur in several pages of a
host are boilerplate. Blocks that such stretches mostly cover are dropped.

Pages are dealt into groups of bounded size, whatever their host. A group lays
its pages' words end to end and sorts all places by the words that follow, as a
suffix array does, as deep as a stretch is long; equal stretches then lie side by
side. Each group names every stretch it holds once, by a hash of host and words;
stretches that pages of different wording hold, in one group or in several, go
back to the groups that hold them. So a whole host is compared, and a host with a third of all pages
is still spread over many tasks.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import Words, mix, powers, slices
from geoweave.llm.url_rules import host_of
from geoweave.plans.tables import spread
from geoweave.session import ensure_package_on_executors

#: Words that a repeated stretch has at least.
REPEATED = 8
#: Bytes of HTML in a group of pages, about.
TOGETHER = 4 << 20
#: Groups for each shuffle partition, at least, so that partitions get similar shares.
GROUPS = 4

WRAPPED, CONTENT, OPEN, BOILERPLATE = 3, 2, 1, 0

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no text of the page, or never a part of its article.
HIDDEN = frozenset("script style template noscript svg iframe object canvas select button textarea head title".split())
AROUND = frozenset("nav header footer form menu".split())
ASIDE = frozenset("aside dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
# Words in class, id and role attributes that mark what is no part of an article.
MARKS = frozenset("ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert newsletter "
                  "subscribe subscription signup comment comments disqus replies sidebar menu navbar nav navigation breadcrumb breadcrumbs footer header masthead related "
                  "recommended share sharing social widget popup modal login search pagination pager toolbar copyright complementary contentinfo".split())
# Marks that also stand on elements around a whole page, as in "page with-header": an article inside counts if the page has no other.
LAYOUT = frozenset("banner sidebar menu navbar nav navigation footer header masthead toolbar search notice alert widget".split())
# First words of names that tell how a page is laid out, such as "has-sidebar", and words that make a header part of its article.
ABOUT = frozenset("has with no without is".split())
OF_ARTICLE = frozenset("article post entry story".split())
# Start tags that end an open paragraph, and those that end an open element of the same list or table.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr "
                           "main menu nav ol p pre section summary table ul".split())
ENDS_SIBLING = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "table"), "th": ("td th", "table"),
                "tr": ("tr td th", "table"), "tbody": ("thead tbody tr td th", "table"), "tfoot": ("thead tbody tr td th", "table")}
PARAGRAPH_STAYS = "table td th caption button object template"
# What follows the last tag of a page, up to a tag that is never closed.
TAIL = re.compile(r"[^<]*(?:<(?![A-Za-z/!?])[^<]*)*")


def marks_of(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words of MARKS in an element's class, id and role."""
    out = set()
    for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split():
        words = name.replace("_", "-").split("-")
        if words[0] in ABOUT:
            continue
        found = MARKS.intersection(words)
        out |= found - {"header"} if OF_ARTICLE.intersection(words) else found
    return out


class _Blocks(HTMLParser):
    """Collects a page's blocks of text with the part of the page they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, set[str]]] = []
        self.blocks: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.part = OPEN

    def end_block(self):
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((text, self.part))
            self.text = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.close_open("p", PARAGRAPH_STAYS)
        if tag in ENDS_SIBLING:
            self.close_open(*ENDS_SIBLING[tag])
        if tag in VOID:
            return
        part, marks = self.part, marks_of(attrs)
        if tag in ("article", "main") or any(v and "main" in re.split(r"[\s_-]+", v.lower()) for k, v in attrs if k in ("class", "id", "role")):
            if part != BOILERPLATE or any(t in AROUND for t, _, _ in self.open):
                part = CONTENT
            elif not any(t in HIDDEN or t in ASIDE or m - LAYOUT for t, _, m in self.open):
                part = WRAPPED
        if tag in HIDDEN or tag in ASIDE or marks and tag not in ("html", "body", "article", "main"):
            part = BOILERPLATE
        elif tag in AROUND:
            part = BOILERPLATE
        elif tag in ("h1", "h2") and self.open and self.open[-1][0] == "header" and any(p in (CONTENT, WRAPPED) for _, p, _ in self.open):
            part = CONTENT
        if part != self.part:
            self.end_block()
        self.open.append((tag, part, marks))
        self.part = part

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.leave(k)
                return

    def leave(self, k: int):
        """Close the k-th open element and all within it."""
        part = self.open[k - 1][1] if k else OPEN
        if part != self.part:
            self.end_block()
        del self.open[k:]
        self.part = part

    def close_open(self, tags: str, until: str):
        """Close the outermost open element with one of the tags that lies within the innermost one of ``until``."""
        tags, until, found = tags.split(), until.split(), None
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in until:
                break
            if self.open[k][0] in tags:
                found = k
        if found is not None:
            self.leave(found)

    def handle_data(self, data):
        self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """Blocks of text in page order, each with CONTENT, OPEN or BOILERPLATE."""
    parser, html = _Blocks(), html or ""
    end = html.rfind(">") + 1
    parser.feed(html[:end])
    parser.close()
    parser.handle_data(unescape(TAIL.match(html, end)[0]))
    parser.end_block()
    main = any(part == CONTENT for _, part in parser.blocks)
    return [(text, (BOILERPLATE if main else CONTENT) if part == WRAPPED else part) for text, part in parser.blocks]


def stretch_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """For each place, the rank of the ``length`` words from there on: equal stretches have equal ranks.

    The order is that of a suffix array cut at ``length`` words, a power of two,
    and found by doubling: ranks of short stretches in pairs rank those twice as long.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    width = 1
    while width < length:
        after = np.full(len(rank), -1)
        after[:-width] = rank[width:]
        rank = np.unique(rank * (len(rank) + 1) + after + 1, return_inverse=True)[1]
        width *= 2
    return rank


class _Around:
    """The words of pages outside their articles, and everywhere in pages without one, with a key for each stretch of them."""

    def __init__(self, held: pa.RecordBatch | pa.Table):
        texts, parts, host = (held.column(c) for c in ("page_blocks", "page_parts", "page_host"))
        self.whole = texts.to_pylist()
        self.pages = [list(zip(t.split("\n"), map(int, p), strict=True)) if p else [] for t, p in zip(self.whole, parts.to_pylist(), strict=True)]
        self.blocks = [(p, k) for p, blocks in enumerate(self.pages) for k, (_, part) in enumerate(blocks) if part != CONTENT]
        self.page = np.array([p for p, _ in self.blocks], np.int64)
        words = Words(pa.array([self.pages[p][k][0] for p, k in self.blocks], pa.string()))
        self.n_words = np.diff(words.first)
        page = np.repeat(self.page, self.n_words)
        # stretches start where as many words of the same page follow
        self.start = np.flatnonzero(page[:-REPEATED + 1] == page[REPEATED - 1:])
        self.of = page[self.start]
        value = np.zeros(len(self.start), np.uint64)
        for k, power in enumerate(powers(REPEATED)):
            value += words.hash[self.start + k] * power
        self.rank = stretch_ranks(words.hash, REPEATED)[self.start]
        self.key = mix(mix(value) ^ host.to_numpy().view(np.uint64)[self.of]).view(np.int64)

    def wording(self) -> np.ndarray:
        """A number for each page's whole text; copies of a page share it."""
        return np.array([int.from_bytes(blake2b(t.encode(), digest_size=8).digest(), "big", signed=True) for t in self.whole], np.int64)

    def texts(self, repeated: np.ndarray) -> tuple[list[str], list[int]]:
        """Main texts of the pages, and how many of their other words lie in stretches with the given keys."""
        found, n = self.start[np.isin(self.key, repeated)], int(self.n_words.sum())
        step = np.bincount(found, minlength=n + 1) - np.bincount(found + REPEATED, minlength=n + 1)
        block = np.repeat(np.arange(len(self.blocks)), self.n_words)
        again = np.bincount(block[np.cumsum(step)[:-1] > 0], minlength=len(self.blocks))
        dropped = {x for x, a, b in zip(self.blocks, self.n_words, again, strict=True) if 2 * b > a}
        out = []
        for p, blocks in enumerate(self.pages):
            article = any(part == CONTENT for _, part in blocks)
            out.append("\n".join(t for k, (t, part) in enumerate(blocks) if part == CONTENT or part == OPEN and not article and (p, k) not in dropped))
        return out, np.bincount(self.page, again, len(self.pages)).astype(int).tolist()


def _stretches(batches):
    """From pages to the stretches of each group, once each, with the least and greatest wording of the pages that hold them."""
    for batch in slices(batches, "page_blocks", limit=TOGETHER):
        around = _Around(batch)
        page = around.of
        group, host, wording = batch.column("page_group").to_numpy()[page], batch.column("page_host").to_numpy()[page], around.wording()[page]
        order = np.lexsort((wording, around.rank, host, group))
        key, rank, host, group, wording = (x[order] for x in (around.key, around.rank, host, group, wording))
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = (rank[1:] != rank[:-1]) | (host[1:] != host[:-1]) | (group[1:] != group[:-1])
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (group[first], key[first], wording[first], wording[last])],
                                         ["held_in", "stretch", "least", "greatest"])


def main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with the ``text`` of their articles and ``n_repeated``, the words around it that the host's pages repeat.

    White space within a block becomes one space and blocks are joined by line
    breaks. A null or empty page has an empty text. Pages without a host form one
    host. Repeated rows are kept; pages with the same text do not count as
    repeating each other.
    """
    spark = pages.sparkSession
    ensure_package_on_executors(spark)
    keep = [c for c in (pages.columns if keep is None else keep) if c.lower() not in ("text", "n_repeated")]
    schema = T.StructType([pages.schema[c] for c in keep] + [T.StructField("main_text", T.StringType()), T.StructField("main_repeated", T.LongType())])

    size = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0
    groups = max(GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TOGETHER))
    # carried columns tell copies of a page apart, so that these are spread as well
    told = [c for c in dict.fromkeys([url, html, *keep]) if isinstance(pages.schema[c].dataType, T.AtomicType)]
    placed = pages.select(*dict.fromkeys([*keep, html]), F.xxhash64(host_of(F.col(url))).alias("page_host"),
                          F.pmod(F.xxhash64(*told), F.lit(groups)).alias("page_group"))
    carried = [*keep, "page_host", "page_group"]

    def parse(batches):
        for batch in slices(batches, html):
            blocks = [page_blocks(h) for h in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in carried] + [pa.array(["\n".join(t for t, _ in b) for b in blocks], pa.string()),
                                                                                   pa.array(["".join(str(part) for _, part in b) for b in blocks], pa.string())],
                                             [*carried, "page_blocks", "page_parts"])

    parsed = T.StructType([placed.schema[c] for c in carried] + [T.StructField(c, T.StringType()) for c in ("page_blocks", "page_parts")])
    grouped = spread(placed).mapInArrow(parse, parsed).repartition("page_group")

    every = Window.partitionBy("stretch")
    repeated = grouped.mapInArrow(_stretches, "held_in long, stretch long, least long, greatest long") \
        .select("held_in", "stretch", F.min("least").over(every).alias("least"), F.max("greatest").over(every).alias("greatest")) \
        .where("least != greatest").select("held_in", "stretch")

    def finish(held: pa.Table, known: pa.Table) -> pa.Table:
        text, n = _Around(held).texts(known.column("stretch").to_numpy())
        return pa.Table.from_arrays([held.column(c) for c in keep] + [pa.array(text, pa.string()), pa.array(n, pa.int64())],
                                    [*keep, "main_text", "main_repeated"])

    out = grouped.groupBy("page_group").cogroup(repeated.groupBy("held_in")).applyInArrow(finish, schema)
    return out.withColumnsRenamed({"main_text": "text", "main_repeated": "n_repeated"})


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    texts = main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), keep=["page_id", "url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")
