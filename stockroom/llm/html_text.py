"""Main text of web pages, with what a site repeats on its pages removed.

A page is parsed into elements.  Every subtree outside the article and every box inside
it is hashed and counted per host over all pages, and subtrees that recur there go.  Of
what is left, menus, forms, scripts and the like go by their tag or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.joins import broadcast_if_small
from stockroom.session import saved

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
DROPPED = frozenset("nav footer aside form script style noscript template head button select textarea iframe svg "
                    "object canvas dialog menu".split())
CONTENT = frozenset(["article", "main"])
# What these hold is set apart from the page's text, articles in them included.
APART = frozenset("nav footer aside script style noscript template".split())
# Words that mark page furniture when they are a whole part of a class, id or role,
# and inside the content when they are a whole class or role.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
PARAGRAPH_ENDS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 "
                           "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# A new one of these ends an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
MIN_PAGES = 3
# Elements whose text no reader sees.
HIDDEN = frozenset("head script style noscript template svg".split())
# What can be a box of its own inside an article.
BOXES = frozenset("aside details div dl fieldset footer form header menu nav ol section table ul".split())


class Element:
    __slots__ = ("tag", "names", "dropped", "content", "parts")

    def __init__(self, tag: str, names: list[tuple[str, str]]):
        self.tag, self.names, self.dropped, self.content = tag, names, False, False
        self.parts: list[Element | str] = []

    def furniture(self, whole: bool) -> bool:
        """Whether a class, id or role says so, or with ``whole`` only a whole class or role."""
        if whole:
            return any(not FURNITURE.isdisjoint(v.split()) for k, v in self.names if k != "id")
        return any(not FURNITURE.isdisjoint(re.split(r"[^a-z]+", v)) for _, v in self.names)


class PageParser(HTMLParser):
    """Builds the element tree of one page; unclosed and stray tags are allowed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("", [])
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in PARAGRAPH_ENDS:
            self._close({"p"})
        elif tag in SIBLINGS:
            self._close(SIBLINGS[tag])
        element = Element(tag, [(k, v.lower()) for k, v in attrs if v and k in ("class", "id", "role")])
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _close(self, tags: set[str]) -> None:
        """End the nearest open element of ``tags``, unless a container lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag not in INLINE and self.open[i].tag != "p":
                return

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _mark(root: Element) -> None:
    """Tell content and dropped elements from the rest.

    Content is every article, and a main element without one.  What encloses content
    is kept, whatever its tag or names, unless it is set apart from the page's text.
    """
    order, at = [(root, -1)], 0
    while at < len(order):
        order += [(p, at) for p in order[at][0].parts if isinstance(p, Element)]
        at += 1
    # Comments and teasers may be articles too, and say so; that counts beside an article that does not.
    plain = any(e.tag == "article" and not e.furniture(False) for e, _ in order)
    articles, mains = [False] * len(order), [False] * len(order)
    for at in range(len(order) - 1, 0, -1):
        element, parent = order[at]
        element.content = element.tag == "article" or element.tag == "main" and not articles[at]
        articles[parent] |= element.tag not in APART and (
            articles[at] or element.tag == "article" and not (plain and element.furniture(False)))
        mains[parent] |= mains[at] or element.tag == "main"
    sizes = [0 if element.tag in HIDDEN else _text_size(element) for element, _ in order]
    for at in range(len(order) - 1, 0, -1):
        sizes[order[at][1]] += sizes[at]
    inside, in_main = [False] * len(order), [False] * len(order)
    for at, (element, parent) in enumerate(order[1:], 1):
        tag, within = element.tag, inside[parent]
        inside[at] = within or element.content
        in_main[at] = in_main[parent] or tag in CONTENT
        if tag in CONTENT or tag in ("html", "body"):
            continue
        if not within and (mains[at] or articles[at] and tag not in APART):
            continue
        # A part of a name tells little about an element with most of the page's text.
        whole = within or 2 * sizes[at] > sizes[0]
        element.dropped = tag in DROPPED or tag == "header" and not in_main[at] or element.furniture(whole)


def parse(html: str) -> Element:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    _mark(parser.root)
    return parser.root


def text_blocks(element: Element, skip: frozenset | set = frozenset(), hashes: dict | None = None) -> list[str]:
    """The blocks of text below an element, in page order.

    Subtrees whose hash, as in ``hashes``, is in ``skip`` are left out.
    """
    blocks, run = [], []

    def flush() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    stack: list = [iter(element.parts)]
    ends: list[bool] = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                flush()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif not part.dropped and not (hashes and hashes.get(id(part)) in skip):
            block = part.tag not in INLINE
            if block:
                flush()
            stack.append(iter(part.parts))
            ends.append(block)
    flush()
    return blocks


def _text_size(element: Element) -> int:
    """Characters of text directly in an element, without blanks at its parts' ends."""
    return sum(len(part.strip()) for part in element.parts if isinstance(part, str))


def subtree_hashes(root: Element) -> tuple[dict[int, int], int]:
    """A 64-bit hash of tags and text for each element that may belong to the site's
    template, and one of the content's text, or of all text where a page has no content.

    Outside the content these are all elements, whatever their tag or names, but not the
    page itself and what encloses the content.  Inside it they are boxes, as articles may
    share headings and paragraphs.  What may be the text itself, as it holds more than
    half of it, is no template.
    """
    order, stack = [], [(root, False)]
    while stack:
        element, inside = stack.pop()
        order.append((element, inside))
        inside = inside or element.content
        stack += [(p, inside) for p in element.parts if isinstance(p, Element) and p.tag not in HIDDEN]
    sizes: dict[int, int] = {}
    for element, _ in reversed(order):
        sizes[id(element)] = _text_size(element) + sum(sizes.get(id(p), 0) for p in element.parts if isinstance(p, Element))
    marked = any(element.content for element, _ in order)
    body = blake2b(digest_size=8)
    digests: dict[int, bytes] = {}
    out: dict[int, int] = {}
    encloses: set[int] = set()
    for element, inside in reversed(order):
        if inside or element.content or not marked:
            body.update("".join(part.strip() for part in element.parts if isinstance(part, str)).encode(errors="replace"))
        if any(isinstance(p, Element) and (p.content or id(p) in encloses) for p in element.parts):
            encloses.add(id(element))
        digest = blake2b(element.tag.encode(), digest_size=8)
        for part in element.parts:
            digest.update(part.strip().encode(errors="replace") if isinstance(part, str) else b"<%b>" % digests.get(id(part), b""))
        digests[id(element)] = digest.digest()
        if (element.tag not in ("", "html", "body") and not element.content and id(element) not in encloses
                and (not inside or element.tag in BOXES) and sizes[id(element)]
                and (marked and not inside or 2 * sizes[id(element)] <= sizes[id(root)])):
            out[id(element)] = int.from_bytes(digest.digest(), "big", signed=True)
    return out, int.from_bytes(body.digest(), "big", signed=True)


def _subtrees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = []
        for host, same, html in zip(frame["host"], frame["same"], frame["html"]):
            hashes, body = subtree_hashes(parse(html))
            found += [(host, same, body, subtree) for subtree in set(hashes.values())]
        yield pd.DataFrame(found, columns=["host", "same", "body", "subtree"])


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = []
        for html, template in zip(frame["html"], frame["template"]):
            root = parse(html)
            hashes = subtree_hashes(root)[0] if template is not None and len(template) else None
            texts.append("\n\n".join(text_blocks(root, set(template) if hashes else frozenset(), hashes)))
        yield frame[["page", "url"]].assign(text=texts)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
              share: float = 0.2) -> DataFrame:
    """(key, url, text) for every row of ``pages``.

    White space inside a block becomes one blank, and blocks are joined by an empty
    line.  A subtree is taken for the site's template when enough pages of its host have
    it: ``share`` of them or, on larger hosts, the square root of their number, and at
    least three.  Pages with the same content are copies and count once.  Null and blank pages give an empty text.  A page without a host is
    cleaned by tags and classes alone.
    """
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z]+://([^/?#]+)", 1)).alias("host"))
    # Pages of a host with equal HTML have equal templates, so its hash stands for the page.
    rows = rows.withColumn("same", F.xxhash64("host", "html"))
    hosts = rows.where("host <> ''").groupBy("host").agg(F.count(F.lit(1)).alias("all"))
    subtrees = saved(rows.where("host <> ''").select("host", "same", "html").mapInPandas(
        _subtrees, "host string, same long, body long, subtree long"), "page-subtrees")
    enough = F.greatest(F.lit(MIN_PAGES), F.least(share * F.col("all"), F.sqrt("all")))
    common = saved(subtrees.groupBy("host", "subtree").agg(F.countDistinct("body").alias("pages")).join(hosts, "host")
                   .where(F.col("pages") >= enough).select("host", "subtree"), "site-subtrees")
    templates = saved(subtrees.join(broadcast_if_small(common), ["host", "subtree"])
                      .groupBy("same").agg(F.collect_set("subtree").alias("template")), "site-templates")
    return rows.join(templates, "same", "left").select("page", "url", "html", "template").mapInPandas(
        _extract, "page long, url string, text string").withColumnRenamed("page", key).withColumnRenamed("url", url)
