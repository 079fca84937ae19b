"""All pages here are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest

from geoweave.llm.page_text import CONTENT, main_text, page_blocks, stretch_ranks

ARTICLE = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
           "<p><b>One\n two<br>three<p>Four &lt;5&gt;</p><div class='newsletter-signup'>Join</div><section id='comments'><p>First!</p></section></article>"
           "<aside>More</aside><form>Name</form><footer>&copy; x")
SHARED = "this line stands on every page of the host and says nothing about it"


def test_articles_repeats_and_odd_pages(spark, prose):
    own = [prose(40) for _ in range(6)]
    pages = [(1, "http://a.example/1", ARTICLE), (2, None, None), (3, "http://a.example/2", "")]
    pages += [(10 + k, f"http://b.example/{k}", f"<body><div>{SHARED}</div><div>{t}</div><div>{SHARED}</div></body>") for k, t in enumerate(own)]
    pages.append((20, "http://c.example/", f"<div>{SHARED}</div>"))
    df = spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", "'clash' AS text")
    got = {r["page_id"]: r["text"] for r in main_text(df.coalesce(1)).collect()}
    assert got[1] == "A & B\nOne two three\nFour <5>"
    assert got[2] == got[3] == "" and got[20] == SHARED
    assert [got[10 + k] for k in range(6)] == own
    assert main_text(df.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark, prose):
    text = prose(40)
    pages = [(k, "http://a.example/same", f"<body><div>{text}</div></body>") for k in range(3)]
    got = main_text(spark.createDataFrame(pages, "page_id int, url string, html string").coalesce(1)).collect()
    assert [(r["text"], r["n_repeated"]) for r in got] == [(text, 0)] * 3


def test_repetition_is_found_across_partitions(spark, prose):
    own = [prose(40) for _ in range(6)]
    pages = [(k, f"http://a.example/{k}", f"<body><div>{SHARED}</div><div>{t}</div></body>") for k, t in enumerate(own)]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        got = {r["page_id"]: (r["text"], r["n_repeated"]) for r in main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    finally:
        spark.conf.unset(merge)
    assert got == {k: (t, len(SHARED.split())) for k, t in enumerate(own)}


def articles(html):
    return "\n".join(t for t, part in page_blocks(html) if part == CONTENT)


@pytest.mark.parametrize("html, text", [
    ("<div class='layout has-sidebar'><article><p>One<p>Two</article></div>", "One\nTwo"),
    ("<div class='page sidebar'><article>One</article></div>", "One"),
    ("<div class='sidebar'><article>Teaser</article></div><article>One</article>", "One"),
    ("<article><p>One<p class='ad'>Buy<p>Two<ul><li class='promo'>Buy<li>Three</ul></article>", "One\nTwo\nThree"),
    ("<article><div class='article-header'><h1>Title</h1></div><p>One</p><div class='article-footer'>Tags</div></article>", "Title\nOne"),
    ("<article>One<table><tr><td class='ad'>Buy<td>Two<tr><td>Three</table></article>", "One\nTwo\nThree"),
    ("<article>One</article><section id='comments'><article>First!</article></section>", "One"),
    ("<article>A < B &amp; 1 <2", "A < B & 1 <2"),
    ("<article>One <a href='x", "One"),
])
def test_markup_keeps_whole_articles(html, text):
    assert articles(html) == text


def test_broken_tags_take_linear_time():
    began = time.process_time()
    assert articles("<article>One</article>" + "<a b=" * 200_000) == "One"
    assert time.process_time() - began < 2


def test_equal_stretches_have_equal_ranks():
    words = np.random.default_rng(1).integers(0, 2, 300).astype(np.uint64)
    rank = stretch_ranks(words, 8)[:293]
    seen = [tuple(words[i:i + 8]) for i in range(293)]
    order = {s: k for k, s in enumerate(sorted(set(seen)))}
    assert (np.argsort(np.argsort([order[s] for s in seen], kind="stable")) == np.argsort(np.argsort(rank, kind="stable"))).all()
    assert len(set(rank)) == len(order)
