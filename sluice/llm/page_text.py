"""Main text of web pages, found by deducing the template that pages of a host share.

The tokens of a page are its elements, named by their path, and the texts that
stand in them. Tokens that occur equally often on each page of a host have the
same occurrence vector and form an equivalence class. Classes on enough pages
are valid; nested by their paths they are the template, and what stands between
their elements are its slots. A text in the class of its own element is part of
the template, such as a notice; all others fill slots. A page's main text is
what fills the heaviest slot, without the slots in it that hold menus, adverts
and the like. Pages of hosts with too few pages are templates of their own.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import read_table, ship_package, stored

#: Pages, and share of its host's pages, on which a class must occur to be valid; the share bounds a template's size.
MIN_PAGES, MIN_SHARE = 5, 0.02
#: Share of a slot's text that a slot within it must hold to take its place as the main one.
BULK = 0.7

#: Elements that end the block of text before them.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold main text, and words in the class, id or role of others that don't.
ASIDE_TAGS = set("aside audio button canvas dialog footer form head header iframe menu nav noscript object select svg template video".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related
    respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Open elements that a start tag closes; every other block closes a paragraph and the head.
CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <(script|style|title|textarea|xmp)\b.*?(?:</\1\s*>|\Z)
    | <(/?[a-z][^\s/>]*+)((?:[^'">]++|"[^"]*"|'[^']*')*+)> | <(/?[a-z][^\s/>]*+)([^>]*)> | <[!?/][^>]*>""", re.I | re.S | re.X)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """``path`` is a number for the names of the element and all around it; ``last`` is its last descendant's place."""

    path: int
    tag: str
    parent: int
    aside: bool
    article: bool
    marked: bool
    last: int = 0


@dataclass
class Page:
    """Elements in page order (the first is the page itself) and blocks as (element, text, characters in links)."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "", 0, False, False, False)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


@lru_cache(1 << 14)
def _kind(tag: str, attributes: str, path: int, aside: bool, article: bool) -> tuple[int, bool, bool, bool]:
    """``path``, ``aside``, ``article`` and ``marked`` of an element, from its start tag and those of the element around it."""
    found = [(name.lower(), a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)]
    words = [w.lower() for _, value in found for w in WORD.findall(value)]
    if tag == "article":
        article, here = True, not {"comment", "comments"}.isdisjoint(words)
    else:
        # An article's own header holds its title.
        names = {tag, *words} - ({"header"} if article else set())
        here = tag not in ("html", "body", "main") and (not names.isdisjoint(ASIDE_WORDS | ASIDE_TAGS) or ("hidden", "") in found)
    name = hashlib.blake2b(" ".join([str(path), tag, *words]).encode(), digest_size=8).digest()
    return int.from_bytes(name, signed=True), aside or here, article, bool(words)


def read_page(text: str) -> Page:
    """Elements and blocks of a page, however badly its tags are nested."""
    page, open_, tags, run = Page(), [0], Counter(), []
    elements = page.elements
    links, linked, at = 0, False, 0

    def end_block():
        nonlocal links, linked
        if run:
            if words := " ".join("".join(run).split()):
                page.blocks.append((open_[-1], words, min(links, len(words))))
            run.clear()
            links = 0
        linked = False

    def add(raw: str):
        nonlocal links
        if raw:
            run.append(html.unescape(raw) if "&" in raw else raw)
            links += len(run[-1]) if linked else 0

    def close() -> str:
        element = elements[open_.pop()]
        element.last = len(elements) - 1
        tags[element.tag] -= 1
        return element.tag

    # With this end, a tag that never closes takes the rest of the page, and is looked at once.
    for mark in MARKUP.finditer(text + ">"):
        add(text[at:mark.start()])
        at = mark.end()
        tag = (mark[2] or mark[4] or "").lower()
        name = tag.lstrip("/")
        if name == "br":
            run.append(" ")
        elif name == "a":
            linked = tag == "a"
        elif name == "hr":
            end_block()
        elif name in BLOCKS or name in ASIDE_TAGS:
            end_block()
            if tag != name:
                while tags[name] and close() != name:
                    pass
                continue
            while elements[open_[-1]].tag in CLOSED_BY.get(tag, {"p", "head"}):
                close()
            above = elements[open_[-1]]
            path, aside, article, marked = _kind(tag, mark[3] or mark[5] or "", above.path, above.aside, above.article)
            elements.append(Element(path, tag, open_[-1], aside, article, marked))
            open_.append(len(elements) - 1)
            tags[tag] += 1
    add(text[at:])
    end_block()
    while open_:
        close()
    return page


def _slots(page: Page, paths: Collection[int]) -> list[int]:
    """For each element the innermost one at or around it whose path is among ``paths``."""
    out = [0]
    for i, e in enumerate(page.elements[1:], 1):
        out.append(i if e.path in paths else out[e.parent])
    return out


def _single(page: Page) -> set[int]:
    return {path for path, n in Counter(e.path for e in page.elements).items() if n == 1}


def _fillings(page: Page, slots: list[int]) -> dict[int, tuple[int, int, int]]:
    """For each filled slot a number for its text, which counts and dates in it do not change, its characters and those in links."""
    texts: dict[int, list[tuple[str, int]]] = {}
    for element, text, links in page.blocks:
        texts.setdefault(slots[element], []).append((text, links))
    same = lambda found: zlib.crc32(re.sub(r"\d+", "0", "\n".join(t for t, _ in found)).encode("utf-8", "replace"))
    return {slot: (same(found), sum(len(t) for t, _ in found), sum(n for _, n in found)) for slot, found in texts.items()}


def main_text(page: Page, template: dict[int, tuple[float, float]] | None = None, fixed: Collection[tuple[int, int]] = ()) -> str:
    """Blocks of the main slot, one per line.

    ``template`` gives the mean characters, and those in links, that fill each
    slot; ``fixed`` the texts that belong to the template. Without a template,
    or where it knows no main text for this page, the page's own elements are the slots.
    """
    elements, template = page.elements, template or {}
    slots = _slots(page, template or _single(page))
    filled = _fillings(page, slots)
    is_fixed = {s for s, (text, *_) in filled.items() if (elements[s].path, text) in fixed}
    own, linked = [0.0] * len(elements), [0.0] * len(elements)
    for s, (_, chars, links) in filled.items():
        if not elements[s].aside and s not in is_fixed:
            own[s], linked[s] = template.get(elements[s].path, (chars, links))
    whole, heaviest = own[:], [0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        parent = elements[i].parent
        whole[parent] += whole[i]
        if whole[i] >= whole[heaviest[parent]] or not heaviest[parent]:
            heaviest[parent] = i
    if template and not whole[0]:
        return main_text(page)

    inside = lambda i, top: top <= i <= elements[top].last
    titles = [e for e, *_ in page.blocks if elements[e].tag == "h1" and not elements[e].aside and slots[e] not in is_fixed]
    main = 0
    while (below := heaviest[main]) and whole[below] >= BULK * whole[main] and not any(inside(t, main) and not inside(t, below) for t in titles):
        main = below

    def kept(element: int) -> bool:
        e, slot = elements[element], slots[element]
        if e.aside or not inside(element, main):
            return False
        if slot in is_fixed:
            return e.article and not elements[slot].marked
        return e.article or slot == main or linked[slot] <= BULK * own[slot]

    return "\n".join(text for element, text, _ in page.blocks if kept(element))


TOKENS = "host string, path bigint, text bigint, page bigint, times int, chars bigint, links bigint"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each element path of each page, with what fills it as a slot, and a row for the text in each slot."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    names, types = zip(*((name, kinds[kind]) for name, kind in map(str.split, TOKENS.split(", "))))
    for batch in batches:
        rows = []
        for host, key, text in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html"))):
            page = read_page(text or "")
            filled = {page.elements[s].path: f for s, f in _fillings(page, _slots(page, _single(page))).items()}
            rows += [(host, path, None, key, n, *filled.get(path, (0, 0, 0))[1:]) for path, n in Counter(e.path for e in page.elements).items()]
            rows += [(host, path, same, key, 1, 0, 0) for path, (same, *_) in filled.items()]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def templates(pages: DataFrame) -> DataFrame:
    """One row per ``host`` with enough pages: its ``slots`` (path, chars, links) and ``fixed`` texts (path, text).

    ``pages`` has ``host``, ``page`` (a number for its content) and ``html``.
    """
    tokens = pages.select("host", "page", "html").mapInArrow(_tokens, TOKENS).groupBy("host", "path", "text").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"), F.max("times").alias("times"),
        F.avg("chars").alias("chars"), F.avg("links").alias("links")).where(F.col("pages") >= MIN_PAGES)
    tokens = stored(tokens, "page_tokens")
    hosts = tokens.where("path = 0 AND text IS NULL").select("host", F.col("pages").alias("all_pages"))
    classes = tokens.join(hosts, "host").where(F.col("pages") >= MIN_SHARE * F.col("all_pages")).groupBy("host", "vector", "pages").agg(
        F.collect_list(F.struct("path", "text", "times", "chars", "links")).alias("tokens"))
    is_element = lambda t: t.text.isNull()
    slots = F.transform(F.filter("tokens", lambda t: is_element(t) & (t.times == 1)), lambda t: F.struct(t.path.alias("path"), t.chars.alias("chars"), t.links.alias("links")))
    fixed = F.filter("tokens", lambda t: ~is_element(t) & F.exists("tokens", lambda e: is_element(e) & (e.path == t.path)))
    return classes.groupBy("host").agg(
        F.flatten(F.collect_list(slots)).alias("slots"),
        F.flatten(F.collect_list(F.transform(fixed, lambda t: F.struct(t.path.alias("path"), t.text.alias("text"))))).alias("fixed"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and the main ``text`` of every page.

    Null, empty and unreadable pages have an empty text. Pages whose URL is
    null or names no host are taken as pages of one host. Repeated pages have a
    row each. ``pages`` is read twice.
    """
    ship_package(pages.sparkSession)
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         F.expr(f"coalesce(lower(try_parse_url(`{url_col}`, 'HOST')), '')").alias("host"))
    found = stored(templates(named.withColumn("page", F.xxhash64("html"))), "page_templates")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in batches:
            texts = []
            for i, (host, text) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    slots, fixed = (batch.column(c)[i].as_py() or [] for c in ("slots", "fixed"))
                    known[host] = {s["path"]: (s["chars"], s["links"]) for s in slots}, {(f["path"], f["text"]) for f in fixed}
                texts.append(main_text(read_page(text or ""), *known[host]))
            yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=[id_col, url_col, "text"])

    id_type = named.schema["id"].dataType.simpleString()
    return named.join(found, "host", "left").mapInArrow(extracted, f"`{id_col}` {id_type}, `{url_col}` string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article on every page, without what surrounds it."""
    return extract(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
