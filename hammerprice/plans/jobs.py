"""Jobs over a folder of store tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one ``<table>.parquet`` per store table (see
``hammerprice.sources.tables``).  The jobs are thin: they read the tables they
need and compose operators and plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.operators import baselines as bl
from hammerprice.operators import conditions as cond
from hammerprice.operators import discovery as dc
from hammerprice.operators import listings as ls
from hammerprice.operators import medians as md
from hammerprice.operators import pages as pg
from hammerprice.operators import rates as rt
from hammerprice.operators import rules as rl
from hammerprice.operators import tagging as tg
from hammerprice.operators.rolling import rolling_median
from hammerprice.operators.store import VersionedTable
from hammerprice.plans import ingest as ig
from hammerprice.plans import market
from hammerprice.plans import price_history as ph
from hammerprice.plans.daily import NightlyRuns
from hammerprice.plans.dictionary_edits import unclassified_title_words as words_without_product
from hammerprice.plans.discovery_runs import DiscoveryRuns
from hammerprice.plans.exclusions import price_history_exclusions as exclusions
from hammerprice.plans.recovery import quarantined_pages, write_dated_id_arrays
from hammerprice.plans.recovery import recover_failed_auctions as recover
from hammerprice.plans.refresh import PriceStore
from hammerprice.plans.search_yield import saved_search_yield as search_yield
from hammerprice.session import fresh_folder, materialize
from hammerprice.sources.tables import RETRIED_ITEM_PAGES, Tables


def _dictionary(t: Tables) -> ph.Dictionary:
    return ph.Dictionary(t.tags, t.patterns, t.rules)


def _current(t: Tables) -> DataFrame:
    return ls.current_listings(t.listings)


def _clean(t: Tables) -> DataFrame:
    return ls.clean_listings(_current(t))


# ---- store view and cleaning -------------------------------------------------


def current_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing store as the transform sees it, as a table: one row per auction, smallest id first."""
    return materialize(_current(Tables(spark, base_dir)), "current-listings")


def normalize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded titles of the current listings."""
    return ls.normalize_titles(_current(Tables(spark, base_dir))).select("auction_id", "title")


def parse_listing_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed auction start and end times."""
    return ls.parse_listing_times(_current(Tables(spark, base_dir))).select("auction_id", "auction_start", "auction_end")


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digit-only price and raw tax amounts; a digitless text fails the query."""
    return ls.parse_amounts(_current(Tables(spark, base_dir))).select("auction_id", "price", "tax_raw")


def parse_amounts_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digit-only amounts with digitless texts set to null and labelled; labelled rows go to a quarantine table, too."""
    parsed = ls.parse_amounts_lenient(_current(Tables(spark, base_dir))).select("auction_id", "price", "tax_raw", "bad_amount")
    materialize(parsed.where("bad_amount"), "bad-amounts")
    return parsed


def derive_tax_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax and final yen price split from the raw tax field."""
    df = ls.derive_tax_total(ls.parse_amounts(_current(Tables(spark, base_dir))))
    return df.select("auction_id", "price", "tax", "final_price_yen")


def decode_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Auto-extension and early-finish flags as Yes/No."""
    return ls.decode_flags(_current(Tables(spark, base_dir))).select(
        "auction_id", "auction_extension", "best_offer_accepted"
    )


def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean listings, also as the session's view ``clean_listings``."""
    clean = _clean(Tables(spark, base_dir))
    clean.createOrReplaceTempView("clean_listings")
    return clean


def flag_deletion_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each listing's last category is flagged for deletion."""
    return ls.flag_deletion_category(_current(Tables(spark, base_dir))).select("auction_id", "flag")


def validate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constraint violations of every scraped row; rows with nulls or long titles go to a quarantine table, too."""
    listings = Tables(spark, base_dir).listings
    materialize(ls.quarantined(listings), "quarantined-listings")
    return ls.validate_listings(listings)


def listing_high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest stored scrape time and its date."""
    return ls.high_water_mark(Tables(spark, base_dir).listings)


# ---- rates and prices ----------------------------------------------------------


def observed_sale_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sale days."""
    return rt.observed_sale_days(_clean(Tables(spark, base_dir)))


def rank_rate_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rates ranked by date."""
    return rt.rank_rate_dates(Tables(spark, base_dir).rates)


def rate_gap_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-fill groups of sale days."""
    t = Tables(spark, base_dir)
    return rt.rate_gap_groups(rt.observed_sale_days(_clean(t)), rt.rank_rate_dates(t.rates))


def daily_rates_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale-day rates carried from earlier sale days only."""
    t = Tables(spark, base_dir)
    return rt.daily_rates(_clean(t), t.rates, "observed")


def daily_rates_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale-day rates as a true as-of lookup."""
    t = Tables(spark, base_dir)
    return rt.daily_rates(_clean(t), t.rates, "asof")


def priced_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean listings priced in dollars."""
    t = Tables(spark, base_dir)
    clean = _clean(t)
    day_rates = rt.daily_rates(clean, t.rates, "observed", days=rt.store_sale_days(t.listings))
    return materialize(rt.convert_currency(clean, day_rates).select(*rt.PRICED_COLUMNS), "priced-listings")


# ---- tags and products ----------------------------------------------------------


def _annotated(t: Tables, rate_mode: str = "observed") -> DataFrame:
    clean = _clean(t)
    days = rt.store_sale_days(t.listings)
    return ph.annotate(clean, rt.daily_rates(clean, t.rates, rate_mode, days=days), _dictionary(t))


def _tagged(t: Tables) -> DataFrame:
    return tg.with_tag_matches(_clean(t), tg.tag_pattern_lists(t.tags, t.patterns))


def compiled_tag_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tag's patterns merged into one expression."""
    t = Tables(spark, base_dir)
    return tg.compile_tag_patterns(t.tags, t.patterns)


def tag_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing and tag pairs whose pattern occurs in the folded title."""
    return tg.tag_listings(_tagged(Tables(spark, base_dir)))


def listing_tag_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned tag and group lists per tagged listing."""
    return materialize(tg.listing_tag_lists(_tagged(Tables(spark, base_dir))), "listing-tags")


def _matched(t: Tables) -> DataFrame:
    return rl.with_rule_matches(tg.listing_tag_lists(_tagged(t)), t.rules)


def match_product_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing and rule pairs where the rule's tag sets match."""
    return rl.match_product_rules(_matched(Tables(spark, base_dir)))


def listing_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing and product pairs with the best confidence."""
    return materialize(rl.listing_products(_matched(Tables(spark, base_dir))), "listing-products")


def classified_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product matches with tag lists and scrape time."""
    return materialize(rl.classified_listings(_matched(Tables(spark, base_dir))), "classified-listings")


def ambiguous_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings dropped for matching more than one product."""
    return rl.ambiguous_listings(_matched(Tables(spark, base_dir)))


def product_rule_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product rule, the sales that removing it would lose and gain."""
    t = Tables(spark, base_dir)
    return rl.rule_effects(_matched(t), t.rules)


def unclassified_title_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title words of the listings that match no product."""
    t = Tables(spark, base_dir)
    return words_without_product(t.listings, _dictionary(t))


def unambiguous_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings matching exactly one product, with dollar prices."""
    return ph.unambiguous_from(_annotated(Tables(spark, base_dir))).select(
        "auction_id", "card_id", "card_value", "tag_list", "group_list", "auction_end", "final_price_usd", "scrape_time"
    )


def listing_condition_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first condition tag of each unambiguous sale."""
    return cond.pick_group_tag(ph.unambiguous_from(_annotated(Tables(spark, base_dir)))).select(
        "auction_id", "regex_condition"
    )


def condition_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition buckets of the unambiguous sales."""
    picked = cond.pick_group_tag(ph.unambiguous_from(_annotated(Tables(spark, base_dir))))
    return cond.bucket_conditions(picked).select("auction_id", "regex_condition", "condition")


def dictionary_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows that cannot take effect."""
    t = Tables(spark, base_dir)
    return tg.dictionary_integrity_report(t.tag_groups, t.tags, t.patterns, t.rules)


# ---- sellable sales, medians and baselines ----------------------------------------------


def _sellable(t: Tables, rate_mode: str = "observed", extra: tuple[str, ...] = ()) -> DataFrame:
    return ph.sellable_from_listings(t.listings, t.rates, _dictionary(t), rate_mode, extra=extra)


def sellable_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unambiguous single-card sales with their condition bucket."""
    return _sellable(Tables(spark, base_dir))


def median_price_by_product_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact legacy median (nulls counted, sorted last) per product and condition."""
    m = md.exact_median(_sellable(Tables(spark, base_dir)), ["card_id", "condition"], "final_price_usd", "last")
    return m.select("card_id", "condition", F.col("n_all").alias("n_sales"), F.col("median").alias("median_usd"))


def median_price_ignoring_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact standard median (nulls ignored) per product and condition."""
    m = md.exact_median(_sellable(Tables(spark, base_dir)), ["card_id", "condition"], "final_price_usd", "ignore")
    return m.select("card_id", "condition", F.col("n_known").alias("n_priced"), F.col("median").alias("median_usd"))


def approx_monthly_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate monthly median per product and condition (rank error under 1%)."""
    sales = _sellable(Tables(spark, base_dir)).where(F.col("final_price_usd").isNotNull())
    return md.approx_median(sales, ["card_id", "condition", "month"], "final_price_usd").select(
        "card_id", "condition", "month", "n_priced", "approx_median"
    )


def monthly_baseline_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-month centred baseline medians of confidence-100 sales."""
    return bl.monthly_baseline_median(_sellable(Tables(spark, base_dir)))


def observed_product_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product, condition and months with a sellable sale."""
    return bl.observed_product_months(_sellable(Tables(spark, base_dir)))


def filled_monthly_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baselines carried forward into later sale months."""
    s = _sellable(Tables(spark, base_dir))
    return bl.filled_monthly_baselines(bl.observed_product_months(s), bl.monthly_baseline_median(s))


def _with_baseline(t: Tables) -> DataFrame:
    s = _sellable(t)
    filled = bl.filled_monthly_baselines(bl.observed_product_months(s), bl.monthly_baseline_median(s))
    return bl.attach_baseline(s, filled).select(*bl.SALES_WITH_BASELINE_COLUMNS)


def sales_with_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellable sales with their filled monthly baseline."""
    return _with_baseline(Tables(spark, base_dir))


def outlier_filter_below(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales under the outlier threshold (the legacy filter as written)."""
    return bl.filter_by_baseline(_with_baseline(Tables(spark, base_dir)), keep="below")


def outlier_filter_at_or_above(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales at or above the outlier threshold (the corrected filter)."""
    return bl.filter_by_baseline(_with_baseline(Tables(spark, base_dir)), keep="at_or_above")


def rolling_median_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sellable sale, the exact one-month rolling median before any outlier filter."""
    s = _sellable(Tables(spark, base_dir)).where(
        F.col("auction_end").isNotNull() & F.col("final_price_usd").isNotNull()
    )
    rolled = rolling_median(s, ["card_id", "condition"], "auction_end", "final_price_usd", months=1)
    return rolled.select(
        "auction_id", "card_id", "condition", "auction_end", "final_price_usd", "n_window", "rolling_median"
    )


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship price history with the legacy pipeline's rules."""
    t = Tables(spark, base_dir)
    history = ph.price_history(t.listings, t.rates, _dictionary(t), ph.LEGACY_RULES)
    return materialize(history, "price-history").orderBy(*ph.HISTORY_ORDER)


def price_history_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price history with as-of rates, null-free baselines and the corrected filter."""
    t = Tables(spark, base_dir)
    history = ph.price_history(t.listings, t.rates, _dictionary(t), ph.CORRECTED_RULES)
    return materialize(history, "corrected-price-history").orderBy(*ph.HISTORY_ORDER)


# ---- stored pages -------------------------------------------------------------------


def search_result_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result links inside headings of stored search pages, in page order."""
    return pg.search_result_links(pg.search_page_parts(Tables(spark, base_dir).search_pages))


def extract_item_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw candidate values of the page fields of each auction page."""
    return pg.extract_item_fields(Tables(spark, base_dir).item_pages)


def scrub_item_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scrubbed candidate values of the page fields."""
    return pg.scrub_item_fields(pg.extract_item_fields(Tables(spark, base_dir).item_pages))


def reduce_item_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page fields reduced to single values or lists."""
    return pg.reduce_item_fields(pg.scrub_item_fields(pg.extract_item_fields(Tables(spark, base_dir).item_pages)))


def listings_from_item_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One store-shaped listing per fetched auction page."""
    return pg.listings_from_item_pages(Tables(spark, base_dir).item_pages)


def rate_quotes_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's quote from each fetched rate page."""
    return pg.rate_quotes_from_pages(Tables(spark, base_dir).rate_pages)


# ---- discovery --------------------------------------------------------------------


def search_request_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-page search URLs of the saved searches."""
    return dc.search_request_urls(Tables(spark, base_dir).cursors)


def _grown_store(t: Tables) -> DataFrame:
    """The stored listings and those of the delivered id batches."""
    added, _ = ig.ingest_id_batches(t.id_batch_files, t.item_pages, t.listings)
    return t.listings.select(*ls.RAW_COLUMNS).unionByName(added)


def saved_search_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results, stored auctions and usable sales of each saved search, once the delivered batches are stored."""
    t = Tables(spark, base_dir)
    return search_yield(t.cursors, search_results(t), _grown_store(t), t.rates, _dictionary(t))


def _page_order(t: Tables) -> DataFrame:
    parts = pg.search_page_parts(t.search_pages)
    return dc.follow_pagination(dc.search_request_urls(t.cursors), t.search_pages, parts)


def search_page_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved search's stored pages numbered by following next links."""
    return _page_order(Tables(spark, base_dir))


def search_results(t: Tables) -> DataFrame:
    """All results of every saved search, in order: search_term, page_no, pos, seq, auction_id."""
    parts = materialize(pg.search_page_parts(t.search_pages), "search-pages")  # each page is parsed once
    order = dc.follow_pagination(dc.search_request_urls(t.cursors), t.search_pages, parts)
    return dc.term_results(order, pg.search_result_links(parts))


def ids_before_cursor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved search, result ids newer than its cursor (head not emitted)."""
    t = Tables(spark, base_dir)
    return dc.take_until_cursor(search_results(t), t.cursors, emit_head=False)


def _first_run(t: Tables) -> tuple[DiscoveryRuns, DataFrame]:
    """One discovery run in a folder of its own: batch files, then promoted cursors; and its finds."""
    runs = DiscoveryRuns(t.spark, fresh_folder(t.spark, "discovery"), t.cursors)
    return runs, runs.run("1", search_results(t), t.listings, emit_head=False)


def advance_cursors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next cursor of each saved search, promoted after the run's batch files were written."""
    return _first_run(Tables(spark, base_dir))[0].cursors()


def unseen_auction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discovered ids not yet in the listing store."""
    t = Tables(spark, base_dir)
    return dc.new_ids(dc.take_until_cursor(search_results(t), t.cursors), t.listings)


def write_id_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unseen ids in numbered batches of at most 25, written as one JSON array file each."""
    return dc.id_batches(_first_run(Tables(spark, base_dir))[1])


def discover_new_auctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily discovery: each unseen id with the number of the batch file that lists it."""
    return _first_run(Tables(spark, base_dir))[1]


def read_id_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per id listed in each delivered batch file."""
    return dc.read_id_feed_bodies(Tables(spark, base_dir).id_batch_files)


def item_request_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """One auction page URL per distinct id in the batch files."""
    return dc.item_request_urls(dc.read_id_feed_bodies(Tables(spark, base_dir).id_batch_files))


# ---- ingest ---------------------------------------------------------------------------


def _ingest(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The delivered batches ingested: tables of the rows added and of the ids still missing.

    Pages set aside become a table, the missing ids a JSON array file under their run date.
    """
    added, set_aside = ig.ingest_id_batches(t.id_batch_files, t.item_pages, t.listings)
    added = materialize(added, "listings-added")
    materialize(set_aside, "quarantine")
    missing = materialize(ig.dead_letter_ids(t.id_batch_files, t.listings, added), "missing-auctions")
    write_dated_id_arrays(missing, fresh_folder(t.spark, "failed"))
    return added, missing


def ingest_id_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """New store rows extracted from the pages of the delivered id batches."""
    return _ingest(Tables(spark, base_dir))[0]


def dead_letter_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested ids still missing after ingest (written only when two or more)."""
    return _ingest(Tables(spark, base_dir))[1]


def ingest_rate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched daily quotes for dates the rate table lacks, as a table to add to it."""
    t = Tables(spark, base_dir)
    return materialize(ig.ingest_rate_pages(t.rate_pages, t.rates), "rates-added")


def late_rate_repricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales whose dollar price changes once the fetched quotes are stored."""
    t = Tables(spark, base_dir)
    return ig.late_rate_repricing(t.listings, t.rates, ig.ingest_rate_pages(t.rate_pages, t.rates))


def quarantined_item_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages of requested auctions that ingest sets aside, with all reasons."""
    t = Tables(spark, base_dir)
    pages = {"item_pages": t.item_pages, "retried_item_pages": t.read(RETRIED_ITEM_PAGES)}
    return quarantined_pages(ig.requested_ids(t.id_batch_files), pages)


def recover_failed_auctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the delivered batches, then try the failed auctions again with the pages fetched later."""
    t = Tables(spark, base_dir)
    added = VersionedTable(spark, f"{fresh_folder(spark, 'recovery')}/listings-added")
    added.append(ig.ingest_id_batches(t.id_batch_files, t.item_pages, t.listings)[0], "1-ingest")
    return recover(ig.requested_ids(t.id_batch_files), t.item_pages, t.read(RETRIED_ITEM_PAGES), t.listings, added, "2-recovery")


# ---- whole runs ------------------------------------------------------------------------


def price_history_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every stored auction the step at which it leaves the price history, under both rule sets."""
    t = Tables(spark, base_dir)
    return exclusions(t.listings, t.rates, _dictionary(t))


def price_history_after_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly update: new listings and new rate days join their tables, then the stored history follows."""
    t = Tables(spark, base_dir)
    work = fresh_folder(spark, "nightly")
    store = PriceStore(spark, f"{work}/price-store", _dictionary(t))
    store.build(t.listings, t.rates)
    columns = ["date", "open", "high", "low", "close"]
    rates = VersionedTable(spark, f"{work}/rates")
    rates.append(t.rates.select(*columns), "1-stored")
    rates.append(ig.ingest_rate_pages(t.rate_pages, t.rates).select(*columns), "2-fetched")
    added, _ = ig.ingest_id_batches(t.id_batch_files, t.item_pages, t.listings)
    store.refresh_full(added, rates.all_parts(t.rates.select(*columns).schema), "nightly")
    return store.history()


def price_history_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales and median of medians per product and condition, from the stored price history."""
    t = Tables(spark, base_dir)
    history = materialize(ph.price_history(t.listings, t.rates, _dictionary(t), ordered=False), "price-history")
    months = md.exact_median(history, ["card_id", "condition", "month"], "median_cost")
    return materialize(
        months.select("card_id", "condition", "month", F.col("n_all").alias("sales_kept"), F.col("median").alias("median_of_medians")),
        "price-history-by-month",
    )


def value_new_auctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newly fetched sales beside the price of the same card and condition in the month before."""
    t = Tables(spark, base_dir)
    added, _ = ig.ingest_id_batches(t.id_batch_files, t.item_pages, t.listings)
    return market.value_new_auctions(added, t.listings, t.rates, _dictionary(t))


def market_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly price index of the whole market from the corrected price history."""
    t = Tables(spark, base_dir)
    return market.market_price_index(ph.price_history(t.listings, t.rates, _dictionary(t), ph.CORRECTED_RULES, ordered=False))


def daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nightly run (discovery to refresh) in a fresh work folder; the refreshed history."""
    t = Tables(spark, base_dir)
    runs = NightlyRuns(spark, fresh_folder(spark, "nightly-runs"), t)
    runs.run("1", search_results(t), t.item_pages, t.read(RETRIED_ITEM_PAGES), t.rate_pages)
    return runs.prices.history()


def rebuild_on_dictionary_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the derived tables, then rebuild them all after a dictionary edit.

    The edit applied here drops every rule of confidence below 100, so listings
    stored before the edit are re-classified by the new rule set.
    """
    t = Tables(spark, base_dir)
    store = PriceStore(spark, fresh_folder(spark, "rebuild"), _dictionary(t))
    store.build(t.listings, t.rates)
    edited = ph.Dictionary(t.tags, t.patterns, t.rules.where(F.col("card_value") >= 100))
    store.rebuild(t.rates, edited, "dictionary-edit-1")
    return store.history()
