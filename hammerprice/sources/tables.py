"""Named tables of a listing store kept as parquet files under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "auction_listings"
RATES = "yen_rates"
TAG_GROUPS = "tag_groups"
TAGS = "auction_tags"
PATTERNS = "tag_patterns"
RULES = "card_rules"
CURSORS = "search_cursors"
SEARCH_PAGES = "search_pages"
ITEM_PAGES = "item_pages"
RETRIED_ITEM_PAGES = "retried_item_pages"
RATE_PAGES = "rate_pages"
ID_BATCH_FILES = "id_batch_files"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, optionally keeping only some columns."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the store's tables in one folder; each is read at most once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def listings(self) -> DataFrame:
        return self.read(LISTINGS)

    @cached_property
    def rates(self) -> DataFrame:
        return self.read(RATES)

    @cached_property
    def tag_groups(self) -> DataFrame:
        return self.read(TAG_GROUPS)

    @cached_property
    def tags(self) -> DataFrame:
        return self.read(TAGS)

    @cached_property
    def patterns(self) -> DataFrame:
        return self.read(PATTERNS)

    @cached_property
    def rules(self) -> DataFrame:
        return self.read(RULES)

    @cached_property
    def cursors(self) -> DataFrame:
        return self.read(CURSORS)

    @cached_property
    def search_pages(self) -> DataFrame:
        return self.read(SEARCH_PAGES)

    @cached_property
    def item_pages(self) -> DataFrame:
        return self.read(ITEM_PAGES)

    @cached_property
    def rate_pages(self) -> DataFrame:
        return self.read(RATE_PAGES)

    @cached_property
    def id_batch_files(self) -> DataFrame:
        return self.read(ID_BATCH_FILES)
