"""Stored listing tables after several batches equal the tables made in one go."""

from __future__ import annotations

from pyspark.sql import functions as F

from hammerprice.plans import jobs
from hammerprice.plans.listing_tables import ListingTables
from hammerprice.plans.price_history import Dictionary
from hammerprice.sources.tables import Tables


def test_batches_end_equal_to_whole_tables(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    store = ListingTables(spark, scratch, Dictionary(t.tags, t.patterns, t.rules))
    late_first = t.listings.where("id % 3 = 0"), t.listings.where("id % 3 > 0")  # copies arrive out of order
    assert store.refresh(late_first[0], t.rates, "first")
    assert store.refresh(late_first[1], t.rates, "second")
    versions = store.tables["clean"]._committed()
    assert not store.refresh(late_first[1], t.rates, "second")
    assert store.refresh(late_first[0], t.rates, "first under another name")
    assert store.tables["clean"].partitions(store._current("clean")) == store.tables["clean"].partitions(versions[-1])

    whole = {
        "clean": jobs.clean_listings,
        "priced": jobs.priced_listings,
        "tag_lists": jobs.listing_tag_lists,
        "products": jobs.listing_products,
        "classified": jobs.classified_listings,
    }
    for name, job in whole.items():
        expect = job(spark, small_dir)
        got = store.table(name).select(*expect.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expect.collect())), name
    overview = store.overview()
    assert overview.count() == t.listings.select("auction_id").distinct().count()
    assert overview.where(F.col("card_ids").isNotNull()).count() == store.table("classified").select("auction_id").distinct().count()
