"""Main text of web pages, by deducing the template that the pages of a host share.

Pages of one host are filled in from a template, so the marks of the template
occur in step: equally often on every page. Each kind of region (its tag, class
and the regions around it) has an occurrence vector, its number on each page of
the host. Kinds with equal vectors form a class. A class is valid if it is on a
good part of the host's pages and nests in one place of the template; valid
classes together are the template, and the texts between their marks are its
slots.

Slots differ in what fills them. What the markup names (navigation, advert,
comments and the like, or an article) is known without looking. Of the others,
one that holds the same text on every page belongs to the template itself, and
one that consists of links is a menu. The texts of the rest are the page's own.

Occurrence vectors are never built: a class is recognised by a fingerprint,
the exclusive or of one hash per page and count, so a host may have any number
of pages.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.shared import over_slices, stored

#: Share of a host's pages that a class of the template is on, and the pages that tell a fixed text from a changing one.
LEAST_SHARE, LEAST_PAGES = 0.1, 5

#: Elements that hold text that is not shown, or not read as text.
_SILENT = frozenset("script style noscript template title textarea iframe object svg math select datalist xmp noframes".split())
#: Elements that make up a page's regions.
_REGIONS = frozenset("html head body div section article main nav header footer aside form ul ol dl table dialog menu search "
                     "details fieldset figure blockquote".split())
#: Elements that are no part of the main text, and class names that mark such regions.
_ASIDE = frozenset("head nav footer aside form dialog menu search".split())
_ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner notice notices cookie "
    "cookies consent gdpr alert popup modal overlay sidebar aside nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "pager footer comment comments reply replies disqus respond share sharing social related recommended newsletter subscribe "
    "subscription signup login search widget toolbar masthead contentinfo complementary".split())
#: Elements that begin and end a block of text; others run on within it.
_BLOCKS = _REGIONS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd br hr pre tr td th caption figcaption address center summary legend "
                               "thead tbody tfoot option hgroup".split())
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())

_MARK = re.compile(r"""<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/><]*)((?:[^<>"']|"[^"]*"|'[^']*')*+>|[^<>]*>?))""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")
#: Class names like "has-sidebar" tell what is elsewhere.
_ELSEWHERE = re.compile(r"(?<![\w-])(?:has|with|without|no|is)-[\w-]*")


class Region(NamedTuple):
    """An open region: its element, the hash of its kind, and what the markup says about its text."""

    tag: str
    kind: int
    aside: bool
    main: bool


class Block(NamedTuple):
    """A block of text, the region it stands in, and how much of it is linked."""

    text: str
    region: Region
    linked: int


def _kind(parent: int, label: str) -> int:
    return int.from_bytes(blake2b(label.encode("utf-8", "replace"), digest_size=8, key=parent.to_bytes(8, "big", signed=True)).digest(),
                          "big", signed=True)


def _region(parent: Region, tag: str, attributes: str) -> Region:
    # long numbers in class names belong to the page, not to the template
    classes = " ".join(sorted({re.sub(r"\d{3,}", "", x) for m in _CLASS.findall(attributes) for g in m for x in g.lower().split()}))
    named = set() if tag in ("html", "body", "main") else {
        x for m in _NAMES.findall(attributes) for g in m for x in _PARTS.findall(_ELSEWHERE.sub("", g.lower()))}
    main = parent.main or (tag in ("article", "main") and not parent.aside)
    # a header outside the article is the site's, one inside holds the headline
    aside = parent.aside or tag in _ASIDE or bool(named & _ASIDE_NAMES) or (not parent.main and (tag == "header" or "header" in named))
    return Region(tag, _kind(parent.kind, f"{tag} {classes}"), aside, main and not aside)


def read_page(page: str) -> tuple[list[Block], dict[int, tuple[int, int]]]:
    """The blocks of a page in order, and for each kind of region its number and the kind around it.

    Unclosed and misplaced tags are read as browsers do in the main: a closing
    tag closes its element and all inside it, or nothing.
    """
    regions = [Region("", 0, False, False)]
    blocks, kinds, text, known = [], {}, [], {}
    at = linked = 0
    in_link = False

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if in_link:
            linked += len(piece)

    def close() -> None:
        nonlocal linked
        whole = " ".join(markup.unescape("".join(text)).split()) if text else ""
        if whole:
            blocks.append(Block(whole, regions[-1], linked))
        text.clear()
        linked = 0

    while found := _MARK.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        comment, declaration, closing, tag, attributes = found.groups()
        if comment:
            end = page.find("-->", found.start() + 4)
            at = len(page) if end < 0 else end + 3
            continue
        if declaration:
            end = page.find(">", at)
            at = len(page) if end < 0 else end + 1
            continue
        tag = tag.lower()
        if tag in _SILENT and not closing:
            if not attributes.endswith("/>"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if tag in _BLOCKS:
            close()
        if tag in _REGIONS and tag not in _VOID:
            if closing:
                depth = next((i for i in range(len(regions) - 1, 0, -1) if regions[i].tag == tag), 0)
                if depth:
                    del regions[depth:]
                    in_link = False
            else:
                parent = regions[-1]
                key = parent, tag, attributes
                if key not in known:
                    known[key] = _region(parent, tag, attributes)
                regions.append(known[key])
                number, _ = kinds.get(known[key].kind, (0, 0))
                kinds[known[key].kind] = number + 1, parent.kind
    add(page[at:])
    close()
    return blocks, kinds


def main_text(page: str, left_out: set[int]) -> str:
    """The page's own text: that of its articles if it marks any, without the regions in ``left_out``."""
    blocks = [b for b in read_page(page)[0] if not b.region.aside and b.region.kind not in left_out]
    return " ".join(b.text for b in ([b for b in blocks if b.region.main] or blocks))


def _slots(part: pa.RecordBatch) -> pa.RecordBatch:
    """One row per page and kind of region: number, kind around it, text size, linked size and a hash of the text."""
    rows = []
    for page, host, html in zip(*(part.column(c).to_pylist() for c in ("page", "host", "html"))):
        blocks, kinds = read_page(html or "")
        own: dict[int, list] = {}
        for b in blocks:
            size = own.setdefault(b.region.kind, [0, 0, blake2b(digest_size=8), not b.region.aside, b.region.main])
            size[0] += len(b.text)
            size[1] += b.linked
            size[2].update(b.text.encode("utf-8", "replace"))
        for kind, (number, parent) in kinds.items():
            size, linked, text, shown, main = own.get(kind, (0, 0, None, False, False))
            rows.append((page, host, kind, parent, number, size, linked,
                         int.from_bytes(text.digest(), "big", signed=True) if text else 0, shown, main))
    columns = zip(*rows) if rows else [()] * len(_SLOT)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _SLOT)], names=[n for n, _ in _SLOT])


_SLOT = [("page", pa.int64()), ("host", pa.string()), ("kind", pa.int64()), ("parent", pa.int64()), ("number", pa.int32()), ("size", pa.int64()),
         ("linked", pa.int64()), ("text", pa.int64()), ("shown", pa.bool_()), ("main", pa.bool_())]


def deduce_templates(pages: DataFrame) -> DataFrame:
    """What to leave out on the pages of each host, from rows of ``page, host, html``: (host, left_out)."""
    slots = pages.select("page", "host", "html").mapInArrow(over_slices("html", _slots), (
        "page long, host string, kind long, parent long, number int, size long, linked long, text long, shown boolean, main boolean"))
    kinds = slots.groupBy("host", "kind", "parent").agg(
        F.count("*").alias("pages"), F.expr("bit_xor(xxhash64(page, number))").alias("vector"), F.sum("size").alias("size"),
        F.sum("linked").alias("linked"), (F.min("text") != F.max("text")).alias("changes"),
        F.bool_or("shown").alias("shown"), F.bool_or("main").alias("main"))
    hosts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = kinds.join(hosts, "host").where(F.col("pages") >= F.col("host_pages") * LEAST_SHARE)
    around = frequent.select("host", F.col("kind").alias("parent"), F.col("vector").alias("outer"))
    # what surrounds the members of a class, other than members, has to be one class
    outer = F.when(~F.col("outer").eqNullSafe(F.col("vector")), F.coalesce("outer", F.lit(0)))
    members = F.collect_list(F.when(F.col("shown"), F.struct("kind", "pages", "size", "linked", "changes", "main")))
    template = (frequent.join(around, ["host", "parent"], "left").groupBy("host", "vector")
                .agg(F.count_distinct(outer).alias("places"), members.alias("slots")).where("places <= 1")
                .groupBy("host").agg(F.flatten(F.collect_list("slots")).alias("slots")))
    changing = F.exists("slots", lambda x: x["changes"])

    def foreign(x: Column) -> Column:
        fixed = (x["pages"] >= LEAST_PAGES) & changing & ~x["changes"]
        return ~x["main"] & (fixed | (x["linked"] * 2 > x["size"]))

    return template.select("host", F.transform(F.filter("slots", foreign), lambda x: x["kind"]).alias("left_out"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by one space. Null
    and textless pages give an empty text. Pages without a host, or a null
    ``url``, share one template; rows that repeat a key are pages of their own.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"),
                        F.monotonically_increasing_id().alias("page"))
    # stored first, so that Spark knows whether they are small enough to spare it moving the pages
    templates = stored(deduce_templates(rows), "page-templates").withColumnRenamed("host", "template_host")

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page or "", set(left or ()))
                 for page, left in zip(part.column("html").to_pylist(), part.column("left_out").to_pylist())]
        return pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return (rows.join(templates, F.col("host") == F.col("template_host"), "left").select("key", "url", "html", "left_out")
            .mapInArrow(over_slices("html", extract), f"key {kind}, url string, text string").toDF(key, url, "text"))
