"""Search pages: links, page order with loops, the cursor cut and id batches."""

from __future__ import annotations

import datetime as dt

from hammerprice.operators import discovery as dc
from hammerprice.operators import pages as pg

PAGES = "page_id bigint, url string, html string, fetched_at timestamp_ntz"


def _page(ids, next_url=None):
    # Made-up result pages in the site's markup, deliberately not well-formed.
    items = "".join(
        f'<li><div class=img><a href="https://page.auction.example/jp/auction/{i}"><img src=x.jpg></a></div>'
        f'<h3 class=t><a href="https://page.auction.example/jp/auction/{i}?x=1&amp;y=2">{i}</a></h3><br>'
        for i in ids
    )
    pager = f'<div class=Pager><a href="{next_url}"> 次へ </a></div>' if next_url else "<div class=Pager>次へ</div>"
    return f"<html><body><ul>{items}</ul>{pager}</body></html>"


def _setup(spark, last_id, loop=False):
    first = dc.SEARCH_URL_PREFIX + "term+one" + dc.SEARCH_URL_SUFFIX
    second = first.replace("b=1", "b=101")
    t0 = dt.datetime(2024, 6, 1)
    pages = spark.createDataFrame(
        [
            (1, first, _page(["e", "d"], second), t0),
            (2, second, _page(["c", "b", "a"], first if loop else None), t0),
            (3, second, _page(["zz"]), t0 + dt.timedelta(hours=1)),
        ],
        PAGES,
    )
    cursors = spark.createDataFrame([(" term one ", last_id)], "search_term string, last_id string")
    parts = pg.search_page_parts(pages)
    order = dc.follow_pagination(dc.search_request_urls(cursors), pages, parts)
    results = dc.term_results(order, pg.search_result_links(parts))
    return cursors, order, results


def test_links_decode_entities_and_skip_image_links(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    _, _, results = _setup(spark, "empty")
    rows = sorted(results.collect(), key=lambda r: r.seq)
    assert [r.auction_id for r in rows] == ["e", "d", "c", "b", "a"]


def test_cursor_cut_and_next_cursor(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    expect = {"b": ["d", "c"], "e": [], "empty": ["d", "c", "b", "a"]}
    for cursor, ids in expect.items():
        cursors, order, results = _setup(spark, cursor, loop=(cursor == "b"))
        assert [r.page_no for r in order.orderBy("page_no").collect()] == [1, 2]
        got = [r.auction_id for r in dc.take_until_cursor(results, cursors).orderBy("seq").collect()]
        assert got == ids
        assert dc.advance_cursors(results, cursors).first().last_id == "e"
    with_head = dc.take_until_cursor(results, cursors, emit_head=True).orderBy("seq").collect()
    assert [r.auction_id for r in with_head] == ["e", "d", "c", "b", "a"]


def test_batches_of_25_and_anti_join(spark):
    ids = spark.createDataFrame([(f"id{i:03d}",) for i in range(60)], "auction_id string")
    batches = {r.batch_no: r.id_count for r in dc.id_batches(dc.number_batches(ids)).collect()}
    assert batches == {1: 25, 2: 25, 3: 10}
    assert dc.id_batches(dc.number_batches(ids.limit(0))).count() == 0
    stored = spark.createDataFrame([("id001",), ("ID002",)], "auction_id string")
    assert dc.new_ids(ids, stored).count() == 59


def test_page_order_of_long_chains_and_loops(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    t0 = dt.datetime(2024, 6, 1)
    follow = {f"u{k}": f"u{k + 1}" for k in range(12)} | {"u12": "u9", "s": "s", "end": "unstored", "last": None}
    pages = spark.createDataFrame([(k, url, "", t0) for k, url in enumerate(follow)], PAGES)
    parts = spark.createDataFrame([(k, [], target) for k, target in enumerate(follow.values())], "page_id bigint, hrefs array<string>, next_href string")
    starts = spark.createDataFrame([("a", "u0"), ("b", "u11"), ("c", "s"), ("d", "end"), ("e", "last"), ("f", "unstored")], "search_term string, url string")
    walks = {}
    for r in dc.follow_pagination(starts, pages, parts).orderBy("search_term", "page_no").collect():
        walks.setdefault(r.search_term, []).append((r.page_no, r.url))
    expect = {"a": [f"u{k}" for k in range(13)], "b": ["u11", "u12", "u9", "u10"], "c": ["s"], "d": ["end"], "e": ["last"]}
    assert walks == {term: list(enumerate(urls, 1)) for term, urls in expect.items()}
