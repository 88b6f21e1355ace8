"""The stored listing tables that analysts read, kept current as listings arrive.

Beside the listings themselves these are: clean listings, their dollar prices, tag lists,
products, and products with tag lists.  Each is kept by the month of scraping, so a batch
rewrites only the months it changes, and all of them become visible at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.functions import yen_to_usd
from hammerprice.operators.joint_tables import JointTables, Partitions
from hammerprice.operators.listings import CLEAN_COLUMNS, RAW_COLUMNS, clean_listings, current_listings
from hammerprice.operators.rates import PRICED_COLUMNS, daily_rates, observed_sale_days
from hammerprice.operators.rules import classified_listings, listing_products
from hammerprice.operators.sizing import broadcast_if_small
from hammerprice.operators.tagging import listing_tag_lists
from hammerprice.plans.price_history import Dictionary, annotate
from hammerprice.session import materialize


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("scrape_month", F.trunc(F.to_date("scrape_time"), "MM").cast("string"))


def _months(*frames: DataFrame) -> list[str | None]:
    """The distinct months of some rows: bounded by the calendar."""
    months = frames[0].select("scrape_month")
    for df in frames[1:]:
        months = months.unionByName(df.select("scrape_month"))
    return [r[0] for r in months.distinct().collect()]


class ListingTables(JointTables):
    """``listings`` and the five tables made from them, under one folder."""

    DERIVED = ("clean", "priced", "tag_lists", "products", "classified")

    def __init__(self, spark: SparkSession, root: str, dictionary: Dictionary):
        super().__init__(spark, root, "scrape_month", ("listings", *self.DERIVED), ("day_rates",))
        self.dictionary = dictionary

    def table(self, name: str) -> DataFrame:
        """The current rows of one table."""
        return self.latest(name).drop("scrape_month")

    def _made_from(self, listings: DataFrame, day_rates: DataFrame) -> dict[str, DataFrame]:
        """The listings and their rows of every derived table; titles are tagged once."""
        all_columns = materialize(annotate(clean_listings(listings), day_rates, self.dictionary), "annotated-listings")
        tagged = all_columns.where(F.size("tags") > 0)
        made = {
            "listings": listings,
            "clean": all_columns.select(*CLEAN_COLUMNS),
            "priced": all_columns.select(*PRICED_COLUMNS),
            "tag_lists": listing_tag_lists(tagged),
            "products": listing_products(tagged),
            "classified": classified_listings(tagged),
        }
        return {name: _by_month(df) for name, df in made.items()}

    def refresh(self, batch: DataFrame, rates: DataFrame, batch_id: str) -> bool:
        """Store a batch of listings and bring every table up to date; False if it was applied before.

        Of several copies of an auction the smallest id counts, in whatever order they
        arrive.  A new sale day can change the rate carried to later days; older listings
        of such days are priced again.
        """
        if self.applied(batch_id):
            return False
        batch = batch.select(*RAW_COLUMNS)
        if not self.is_built():
            listings = materialize(current_listings(batch), "new-listings")
            day_rates = materialize(daily_rates(clean_listings(listings), rates), "day-rates")
            self._publish({**self._made_from(listings, day_rates), "day_rates": day_rates}, batch_id)
            return True

        stored = materialize(self.latest("listings").join(batch.select("auction_id").distinct(), "auction_id", "left_semi"), "stored-copies")
        first = current_listings(stored.select(*RAW_COLUMNS).unionByName(batch))
        changed = materialize(first.join(stored.select("auction_id", "id"), ["auction_id", "id"], "left_anti"), "changed-listings")
        keys = changed.select("auction_id")

        ends = self.latest("clean").join(keys, "auction_id", "left_anti").select("auction_end")
        days = observed_sale_days(ends.unionByName(clean_listings(changed).select("auction_end")))
        day_rates = materialize(daily_rates(changed, rates, days=days), "day-rates")
        before = self.latest("day_rates").withColumnRenamed("usd_yen_rate", "_before")
        moved = day_rates.join(before, "sale_date", "left").where(~F.col("usd_yen_rate").eqNullSafe(F.col("_before"))).drop("_before")

        new = self._made_from(changed, day_rates)
        old_prices = self.latest("priced").join(keys, "auction_id", "left_anti").drop("usd_yen_rate")
        repriced = materialize(
            old_prices.join(broadcast_if_small(moved), F.to_date("auction_end") == F.col("sale_date"))
            .withColumn("final_price_usd", yen_to_usd("final_price_yen", "usd_yen_rate"))
            .select(*PRICED_COLUMNS, "scrape_month"),
            "repriced-listings",
        )
        months = _months(new["listings"], stored.join(keys, "auction_id", "left_semi"))
        frames = {}
        for name, rows in new.items():
            replaced, touched = keys, months
            if name == "priced":
                rows, replaced = rows.unionByName(repriced), keys.unionByName(repriced.select("auction_id"))
                touched = list({*months, *_months(repriced)})
            others = self._rows(name, touched).join(replaced, "auction_id", "left_anti")
            frames[name] = Partitions(others.unionByName(rows), touched)
        self._publish({**frames, "day_rates": day_rates}, batch_id)
        return True

    def overview(self) -> DataFrame:
        """One row per auction: title, end, prices, tags and sorted products (null without any)."""
        products = self.table("classified").groupBy("auction_id").agg(F.array_sort(F.collect_list("card_id")).alias("card_ids"))
        return (
            self.table("clean").select("auction_id", "title", "auction_end", "final_price_yen")
            .join(self.table("priced").select("auction_id", "final_price_usd"), "auction_id", "left")
            .join(self.table("tag_lists").select("auction_id", "tag_list"), "auction_id", "left")
            .join(products, "auction_id", "left")
        )
