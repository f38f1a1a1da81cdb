"""Extracted articles equal those that the pages were built from."""

from __future__ import annotations

import html
import re

import pytest

from sluice.llm import page_text
from sluice.tables import read_table


def marked_article(page):
    """The text between the article tags of the given pages, which hold headings and paragraphs only."""
    if not page:
        return ""
    inner = re.search("<article>(.*)</article>", page, re.S)[1].replace("<br>", " ")
    blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:h1|p)>", inner))
    return "\n".join(b for b in blocks if b)


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_whole_table(spark, data_dir, name):
    base = f"{data_dir}/{name}"
    got = sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in page_text.page_texts(spark, base).collect())
    pages = read_table(spark, base, "pages").collect()
    assert got == sorted((p.page_id, p.url or "", t := marked_article(p.html), len(t)) for p in pages)


# Made up for the test: a site whose elements have names that say nothing.
SITE = """<html><head><title>Title {i}</title><body><div class=t1><a href=/>Start</a> <a href=/b>News and views of the day</a></div>
<div class=k7>We use {i} small files to remember you. Read on to agree to that, or leave this page now if you would rather not be remembered at all.</div>
<div class=m2><h1>Heading {w}</h1><div class=n3><p>First {w} paragraph &amp; <i>more</i><p>{body}</div><p class=z9>Write to us and win a prize</p></div>
<div class=r4><ul><li><a href=/1>Other {w} text</a><li><a href=/2>Another {w} text</a></ul></div><div class=f5>Phone 555-{i}</div></body>"""
WORDS = ["amber", "birch", "cedar", "dune", "ember", "fjord", "grove", "heath"]


def test_template_of_a_site(spark):
    rows = [(i, f"https://Site.example/{i}", SITE.format(i=i, w=w, body=f"All about {w}. " * (i + 1))) for i, w in enumerate(WORDS)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id int, url string, html string, text string, host int").repartition(3)
    got = {r.page_id: r.text for r in page_text.extract(df).collect()}
    assert got == {i: f"Heading {w}\nFirst {w} paragraph & more\n" + " ".join([f"All about {w}."] * (i + 1)) for i, w in enumerate(WORDS)}


PAGE = """<!doctype html><html><head><style>p{}</style><title>T</title></head><body class="home with-sidebar"><header><h1>Site</h1><nav>Menu</nav></header>
<div class="cookie-notice"><p>We use cookies</p></div><main><article class=post><header><h1>A &lt;title&gt;</h1></header><p>One<br>two&nbsp; three<p>Four <a href="/x>y">five</a>
<aside>See also</aside><div class="ad-slot">Buy</div><ul><li>Six<li>Seven</ul><form><button>Send</button></form><script>"</p>"</script></article>
<section id="comments"><article class="comment"><p>REPLY</p></article></section></main><div id="sidebar">Links</div><footer>&copy; Site</footer></body></html>"""


def test_single_pages():
    read = lambda text: page_text.main_text(page_text.read_page(text))
    assert read(PAGE.replace("REPLY", "I like it. " * 50)) == "A <title>\nOne two three\nFour five\nSix\nSeven"
    assert read("no markup  at\nall &am") == "no markup at all &am"
    assert read("<p>a<!-- b <p> --><script>never closed") == "a"
    assert read("<nav>only a menu</nav>") == read("") == read("<") .strip("<") == ""
    assert read("<div>" * 20000 + "deep" + "</p></div>" * 10) == "deep"
    assert read("<p>" + "long text " * 200000) == ("long text " * 200000).strip()


def test_few_rows(spark):
    schema = "page_id long, url string, html string"
    assert page_text.extract(spark.createDataFrame([], schema)).collect() == []
    got = page_text.extract(spark.createDataFrame([(1, None, None), (1, None, None), (None, "::", "<p>x")], schema)).collect()
    assert sorted(r.text for r in got) == ["", "", "x"]
