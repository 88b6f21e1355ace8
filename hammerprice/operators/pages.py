"""Extraction from stored web pages: search results, auction pages and rate pages.

Parsing is the one step that needs Python on the executors: pages are not
well-formed (unclosed tags, unquoted attributes), which Spark's XPath functions
reject.  Each extractor is a row-wise function of the html that returns raw
candidate strings per field as ``array<string>`` columns.  Row-wise functions get
about a hundred pages at a time, so a worker's memory does not grow with the table.
All cleaning and reduction afterwards is done with native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions import strip_unicode_space
from hammerprice.operators.sizing import computed_once

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                yield node
                stack.extend(reversed(node.children))

    def texts(self):
        """All text nodes below, in document order."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                stack.extend(reversed(node.children))
            else:
                out.append(node)
        return out

    def own_texts(self):
        return [c for c in self.children if isinstance(c, str)]

    def text(self):
        return "".join(self.texts())


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: void elements never open, an end tag closes the
    nearest open element of its name (and everything inside it), stray end tags
    are ignored.  Character references are decoded in text and attributes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        siblings = self.current.children
        if siblings and isinstance(siblings[-1], str):  # the parser splits text at a stray "<"
            siblings[-1] += data
        else:
            siblings.append(data)


def parse_html(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _with_class(nodes, tag, cls):
    return [n for n in nodes if (tag is None or n.tag == tag) and cls in n.classes()]


def _by_id(root, element_id):
    return [n for n in root.descendants() if n.attrs.get("id") == element_id]


def _parsed(pages: DataFrame, parse: Callable[[str | None], tuple], schema: str) -> DataFrame:
    """``page_id`` and the columns of ``schema`` that ``parse`` finds in each page's html."""
    found = F.udf(parse, f"struct<{schema}>", useArrow=False)
    return computed_once(pages.select("page_id", "html"), {"_found": found("html")}).select("page_id", "_found.*")


# ---- search result pages ------------------------------------------------------


def _search_page_parts(html: str):
    root = parse_html(html)
    ordered = []
    for node in root.descendants():
        if node.tag == "a" and "href" in node.attrs:
            parent = node.parent
            while parent is not None and parent.tag != "h3":
                parent = parent.parent
            if parent is not None:
                ordered.append(node.attrs["href"])
    next_href = None
    for node in root.descendants():
        if node.tag == "a" and node.text().strip() == "次へ":
            next_href = node.attrs.get("href")
            break
    return ordered, next_href


def search_page_parts(pages: DataFrame) -> DataFrame:
    """Per search page: ``hrefs`` of links inside ``h3`` headings in document order,
    and ``next_href`` of the first link whose trimmed text is 次へ (or null)."""
    return _parsed(pages, _search_page_parts, "hrefs: array<string>, next_href: string")


def auction_id_from_href(href: Column) -> Column:
    """The run of ASCII letters, digits and underscores right after the first ``auction/``."""
    return F.when(F.instr(href, "auction/") > 0, F.regexp_extract(href, r"(?s)^.*?auction/([A-Za-z0-9_]*)", 1))


def search_result_links(parts: DataFrame) -> DataFrame:
    """One row per result link: page_id, 1-based pos, href, auction_id."""
    exploded = parts.select("page_id", F.posexplode("hrefs").alias("pos0", "href"))
    return exploded.select(
        "page_id", (F.col("pos0") + 1).cast("int").alias("pos"), "href", auction_id_from_href(F.col("href")).alias("auction_id")
    )


# ---- auction item pages ---------------------------------------------------------

ITEM_FIELDS = [
    "auction_id",
    "title",
    "price",
    "bids",
    "categories",
    "condition",
    "tax",
    "auction_start",
    "auction_end",
    "auction_extension",
    "best_offer_accepted",
    "image_list",
]


def _item_fields(html: str) -> dict:
    root = parse_html(html)
    out = {f: [] for f in ITEM_FIELDS}
    nodes = list(root.descendants())
    for box in _by_id(root, "ProductTitle"):
        for h1 in box.descendants():
            if h1.tag == "h1":
                out["title"].extend(h1.own_texts())
    for sub in _by_id(root, "l-sub"):
        for dd in _with_class(sub.descendants(), "dd", "Price__value"):
            out["price"].extend(dd.own_texts())
            for span in dd.descendants():
                if span.tag == "span":
                    out["tax"].extend(span.own_texts())
    for node in _with_class(nodes, None, "Count__detail"):
        out["bids"].extend(node.own_texts())
    for ul in _with_class(nodes, "ul", "Section__categoryList"):
        for a in ul.descendants():
            if a.tag == "a":
                out["categories"].extend(a.own_texts())
    header_fields = {
        "状態": "condition",
        "開始日時": "auction_start",
        "終了日時": "auction_end",
        "早期終了": "best_offer_accepted",
        "自動延長": "auction_extension",
        "オークションID": "auction_id",
    }
    for table in _with_class(nodes, "table", "Section__table"):
        for tr in (n for n in table.descendants() if n.tag == "tr"):
            cells = [c for c in tr.children if isinstance(c, _Node) and c.tag in ("th", "td")]
            for i, th in enumerate(cells):
                if th.tag != "th":
                    continue
                field = header_fields.get(th.text().strip())
                if field is None or i + 1 >= len(cells) or cells[i + 1].tag != "td":
                    continue
                td = cells[i + 1]
                if field == "condition":
                    for a in td.descendants():
                        if a.tag == "a":
                            out[field].extend(a.own_texts())
                else:
                    out[field].extend(td.own_texts())
    for body in _with_class(nodes, "div", "ProductImage__body"):
        for img in body.descendants():
            if img.tag == "img" and "src" in img.attrs:
                out["image_list"].append(img.attrs["src"])
    return out


ITEM_SCHEMA = ", ".join(f"{f}: array<string>" for f in ITEM_FIELDS)


def extract_item_fields(pages: DataFrame) -> DataFrame:
    """Raw candidate texts of the twelve page fields of each auction page (X-path-free)."""
    return _parsed(pages, lambda html: tuple(_item_fields(html).values()), ITEM_SCHEMA)


def _strip_commas(c: Column) -> Column:
    return F.regexp_replace(strip_unicode_space(c), ",", "")


def _scrub_tax(c: Column) -> Column:
    stripped = strip_unicode_space(c)
    return F.regexp_replace(stripped, r"税込|税|\(|\)|,", "")


def _scrub_bids(c: Column) -> Column:
    return F.when(c == "終了", F.lit("0")).otherwise(F.regexp_replace(c, "件", ""))


def _scrub_time(c: Column) -> Column:
    s = _strip_commas(c)
    return F.concat(F.substring(s, 1, 10), F.lit(" "), F.substr(s, F.lit(14)))


SCRUBBERS = {
    "auction_id": strip_unicode_space,
    "price": _strip_commas,
    "tax": _scrub_tax,
    "bids": _scrub_bids,
    "condition": strip_unicode_space,
    "auction_start": _scrub_time,
    "auction_end": _scrub_time,
}


def scrub_item_fields(fields: DataFrame) -> DataFrame:
    """Clean every candidate value: strip, drop commas, tax words and brackets, bid
    suffixes and the weekday mark between date and time."""
    return fields.withColumns({f: F.transform(f, fn) for f, fn in SCRUBBERS.items()})


def _first_non_empty(c: str) -> Column:
    return F.get(F.filter(c, lambda x: x.isNotNull() & (x != "")), 0)


def reduce_item_fields(scrubbed: DataFrame) -> DataFrame:
    """Reduce candidates: the first non-empty value, a space-joined string, or the list."""
    single = [f for f in ITEM_FIELDS if f not in ("categories", "image_list")]
    return scrubbed.select(
        "page_id",
        *[_first_non_empty(f).alias(f) for f in single],
        F.col("categories"),
        F.when(F.size("image_list") > 0, F.array_join("image_list", " ")).alias("all_images"),
    )


DELETION_MARKER = "【削除予定】"


def listings_from_item_pages(pages: DataFrame) -> DataFrame:
    """One store-shaped listing row per fetched auction page (absent fields null)."""
    reduced = reduce_item_fields(scrub_item_fields(extract_item_fields(pages)))
    cats = F.col("categories")
    has_cats = F.size(cats) > 0
    meta = pages.select("page_id", "url", F.col("fetched_at").alias("scrape_time"))
    out = reduced.join(meta, "page_id").select(
        "page_id",
        "url",
        "auction_id",
        "title",
        "price",
        F.col("bids").try_cast("int").alias("bids"),
        "tax",
        "auction_start",
        "auction_end",
        "auction_extension",
        "best_offer_accepted",
        "all_images",
        F.when(has_cats, F.concat(F.lit("{"), F.array_join(cats, ","), F.lit("}"))).alias("categories"),
        "condition",
        F.when(has_cats, F.when(F.element_at(cats, -1).contains(DELETION_MARKER), "true").otherwise("false")).alias(
            "flag"
        ),
        "scrape_time",
    )
    return out


# ---- rate history pages ---------------------------------------------------------


def _rate_cells(html: str):
    root = parse_html(html)
    for table in root.descendants():
        if table.tag == "table" and table.attrs.get("data-test") == "historical-prices":
            for tr in (n for n in table.descendants() if n.tag == "tr"):
                tds = [c for c in tr.descendants() if c.tag == "td"]
                if tds:
                    return [td.text().strip() for td in tds[:5]]
            return None
    return None


def rate_page_cells(pages: DataFrame) -> DataFrame:
    """The stripped texts of the first five cells of the first body row of each page's
    historical-prices table (null when there is none)."""
    return _parsed(pages, lambda html: (_rate_cells(html),), "cells: array<string>")


def rate_quotes_from_pages(pages: DataFrame) -> DataFrame:
    """The day's quote from each rate page: page_id, fetched_at, date and four values."""
    cells = rate_page_cells(pages)
    meta = pages.select("page_id", "fetched_at")

    def value(i):
        return F.regexp_replace(F.get("cells", F.lit(i)), ",", "").try_cast("decimal(12,6)")

    quotes = cells.join(meta, "page_id").select(
        "page_id",
        "fetched_at",
        F.try_to_date(F.get("cells", F.lit(0)), "MMM d, yyyy").alias("date"),
        value(1).alias("open"),
        value(2).alias("high"),
        value(3).alias("low"),
        value(4).alias("close"),
    )
    return quotes.where(F.col("date").isNotNull())
