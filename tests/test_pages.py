"""Auction and rate page extraction on made-up pages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hammerprice.operators import pages as pg

PAGES = "page_id bigint, url string, html string, fetched_at timestamp_ntz"

# A made-up auction page in the site's markup (unclosed tags, unquoted attributes).
ITEM = (
    "<html><body><div id=ProductTitle><h1>蒼穹の竜騎士 PSA鑑定 10</h1></div>"
    "<div class=ProductImage__body><img src=i0.jpg><img src=i1.jpg></div>"
    "<div id=l-sub><dl><dd class=Price__value>\n  1,400円<span>（税込 1,540 円）</span>\n</dd></dl>"
    "<ul><li><span class=Count__detail>12件</span><br></ul></div>"
    "<ul class=Section__categoryList><li><a href=/0>オークション</a><li><a href=/1>カード【削除予定】</a></ul>"
    "<table class=Section__table><tr><th>状態</th><td><a href=/c> 未使用 </a></td></tr>"
    "<tr><th>開始日時</th><td>2024.05.15（水）05:52</td></tr><tr><th>終了日時</th><td>2024.05.20（月）21:00</td></tr>"
    "<tr><th><a href=/e>早期終了</a></th><td>-</td></tr><tr><th><a href=/x>自動延長</a></th><td>あり</td></tr>"
    "<tr><th>オークションID</th><td> x1000000001 </td></tr></table></body></html>"
)


def test_listing_from_item_page(spark):
    when = dt.datetime(2024, 5, 21)
    pages = spark.createDataFrame(
        [(1, "https://page.auction.example/jp/auction/x1000000001", ITEM, when), (2, "https://page.auction.example/jp/auction/x2", "<html>error</html>", when)],
        PAGES,
    )
    rows = {r.page_id: r for r in pg.listings_from_item_pages(pages).collect()}
    r = rows[1]
    assert (r.auction_id, r.title, r.price, r.tax, r.bids) == ("x1000000001", "蒼穹の竜騎士 PSA鑑定 10", "1400円", "（ 1540 円）", 12)
    assert (r.auction_start, r.auction_end) == ("2024.05.15 05:52", "2024.05.20 21:00")
    assert (r.condition, r.best_offer_accepted, r.auction_extension) == ("未使用", "-", "あり")
    assert r.categories == "{オークション,カード【削除予定】}" and r.flag == "true" and r.all_images == "i0.jpg i1.jpg"
    assert r.scrape_time == when
    empty = rows[2]
    assert empty.title is None and empty.categories is None and empty.flag is None and empty.bids is None


def test_rate_quote_from_first_body_row(spark):
    # Made-up rate history pages: a good one, an unreadable date and a missing value.
    def page(first):
        return (
            "<table data-test=historical-prices><thead><tr><th><span>Date</span></th></tr></thead><tbody>"
            + first
            + "<tr><td><span>Aug 20, 2021</span></td><td>1</td><td>1</td><td>1</td><td>1</td></tr></tbody></table>"
        )

    good = page("<tr><td><span>Aug 23, 2021</span></td><td><span>110.53</span></td><td><span>110.94</span></td><td><span>-</span></td><td><span>110.92</span></td></tr>")
    bad = page("<tr><td><span>--</span></td><td>1</td><td>1</td><td>1</td><td>1</td></tr>")
    t0 = dt.datetime(2021, 8, 24)
    pages = spark.createDataFrame([(1, "u1", good, t0), (2, "u2", bad, t0)], PAGES)
    rows = pg.rate_quotes_from_pages(pages).collect()
    assert len(rows) == 1
    q = rows[0]
    assert q.date == dt.date(2021, 8, 23) and q.open == Decimal("110.53") and q.low is None


def test_pages_reach_workers_in_small_groups_and_are_parsed_once(spark):
    pages = spark.createDataFrame([(1, "u1", ITEM, None)], PAGES)
    for parsed in (pg.search_result_links(pg.search_page_parts(pages)), pg.reduce_item_fields(pg.extract_item_fields(pages)), pg.rate_page_cells(pages)):
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BatchEvalPython") == 1 and "MapInPandas" not in plan and "ArrowEvalPython" not in plan
