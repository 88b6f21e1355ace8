"""Daily discovery over stored search pages: fetch lists, page order, the cursor cut,
new cursors, unseen ids and id batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.functions import strip_unicode_space
from hammerprice.session import materialize
from hammerprice.operators.sequence import dense_sequence
from hammerprice.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small, fits

SEARCH_URL_PREFIX = "https://auction.example/closedsearch/closedsearch?va="
SEARCH_URL_SUFFIX = "&b=1&n=100&select=6&min=100"
ITEM_URL_PREFIX = "https://page.auction.example/jp/auction/"
EMPTY_CURSOR = "empty"
BATCH_SIZE = 25
NEXT_TEXT = "次へ"


def build_request_urls(df: DataFrame, col: str, prefix: str, suffix: str = "", spaces_to_plus: bool = False) -> DataFrame:
    """One fetch URL per row: ``prefix + value + suffix``.

    With ``spaces_to_plus`` the value is stripped of Unicode white space at both
    ends and each remaining ASCII space becomes ``+`` (no other encoding).
    """
    value = F.col(col)
    if spaces_to_plus:
        value = F.regexp_replace(strip_unicode_space(value), " ", "+")
    return df.withColumn("url", F.concat(F.lit(prefix), value, F.lit(suffix)))


def search_request_urls(cursors: DataFrame) -> DataFrame:
    """The first-page search URL of each saved search term."""
    return build_request_urls(cursors, "search_term", SEARCH_URL_PREFIX, SEARCH_URL_SUFFIX, True).select(
        "search_term", "url"
    )


def item_request_urls(ids: DataFrame) -> DataFrame:
    """One auction page URL per distinct id."""
    distinct = ids.select("auction_id").where(F.col("auction_id").isNotNull()).distinct()
    return build_request_urls(distinct, "auction_id", ITEM_URL_PREFIX).select("auction_id", "url")


def _page_graph(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """One node per stored url (earliest fetch, then smaller page id) with its next link."""
    first = pages.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("_f")).select(
        "url", F.col("_f.page_id").alias("page_id")
    )
    return first.join(parts.select("page_id", "next_href"), "page_id")


def follow_pagination(starts: DataFrame, pages: DataFrame, parts: DataFrame) -> DataFrame:
    """Number each search's pages by following next links from its first page.

    ``starts`` holds (search_term, url) of page 1.  A search stops when its page has no next
    link, the target is not stored, or it was already visited by that search.  There is no
    depth limit: links are doubled, so after k rounds each search knows its first 2^k
    pages, and the loop ends when a round finds none.  A page met again keeps its first
    number; all pages after it were met before, too, so loops end by themselves.
    """
    graph = materialize(_page_graph(pages, parts), "page-graph")
    stored = graph.select("url", "page_id")
    links = graph.select(F.col("url").alias("_from"), F.col("next_href").alias("url")).join(stored.select("url"), "url", "left_semi")
    walk = materialize(starts.join(stored.select("url"), "url", "left_semi").select("search_term", "url", F.lit(1).alias("page_no")), "page-walk")
    known, found, step = 0, walk.count(), 1
    while found > known:
        links = materialize(links, "page-links")
        ahead = walk.withColumnRenamed("url", "_from").join(links, "_from")
        ahead = ahead.select("search_term", "url", (F.col("page_no") + step).alias("page_no"))
        walk = materialize(walk.unionByName(ahead).groupBy("search_term", "url").agg(F.min("page_no").alias("page_no")), "page-walk")
        known, found, step = found, walk.count(), 2 * step
        links = links.withColumnRenamed("url", "_via").join(links.select(F.col("_from").alias("_via"), "url"), "_via").drop("_via")
    return walk.join(stored, "url").select("search_term", F.col("page_no").cast("int").alias("page_no"), "page_id", "url")


def term_results(page_order: DataFrame, links: DataFrame) -> DataFrame:
    """Each term's result links numbered ``seq`` from 1 in page order, then link order.

    Offsets come from per-page link counts summed over the term's earlier pages
    (a window over pages, not links), so no window ever spans a term's results.
    """
    counts = links.groupBy("page_id").agg(F.count(F.lit(1)).alias("_links"))
    pages = page_order.join(counts, "page_id", "left").withColumn("_links", F.coalesce("_links", F.lit(0)))
    before = Window.partitionBy("search_term").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("_offset", F.coalesce(F.sum("_links").over(before), F.lit(0)))
    joined = pages.select("search_term", "page_no", "page_id", "_offset").join(links, "page_id")
    return joined.select(
        "search_term", "page_no", "pos", (F.col("_offset") + F.col("pos")).cast("int").alias("seq"), "auction_id"
    )


def take_until_cursor(results: DataFrame, cursors: DataFrame, emit_head: bool = False) -> DataFrame:
    """Per term, the results before the first one equal to its cursor (all when absent or ``empty``).

    The head (seq 1) becomes the next cursor and is emitted only with ``emit_head``.
    """
    cur = broadcast_if_small(cursors.select("search_term", "last_id"))
    marked = results.join(cur, "search_term")
    hit = marked.where((F.col("last_id") != EMPTY_CURSOR) & (F.col("auction_id") == F.col("last_id")))
    stop = hit.groupBy("search_term").agg(F.min("seq").alias("_stop"))
    kept = marked.join(stop, "search_term", "left").where(F.col("_stop").isNull() | (F.col("seq") < F.col("_stop")))
    if not emit_head:
        kept = kept.where(F.col("seq") > 1)
    return kept.select("search_term", "seq", "auction_id")


def advance_cursors(results: DataFrame, cursors: DataFrame) -> DataFrame:
    """Each term's next cursor: its first result, or the old cursor when it has none."""
    head = results.where(F.col("seq") == 1).select("search_term", F.col("auction_id").alias("_head"))
    return cursors.join(head, "search_term", "left").select(
        "search_term", F.coalesce("_head", "last_id").alias("last_id")
    )


def new_ids(candidates: DataFrame, stored: DataFrame, key: str = "auction_id") -> DataFrame:
    """Distinct candidate ids not present in ``stored`` (exact string match).

    The candidates of one run are few next to the store, so when their counted
    size allows they are broadcast into a semi join that scans only the store's
    key column; otherwise both sides shuffle into an anti join.
    """
    ids = candidates.select(key).where(F.col(key).isNotNull()).distinct()
    stored_keys = stored.select(key)
    if fits(ids, MAX_BROADCAST_ROWS):
        present = stored_keys.join(F.broadcast(ids), key, "left_semi").distinct()
        return ids.join(present, key, "left_anti")
    return ids.join(stored_keys, key, "left_anti")


def number_batches(ids: DataFrame, size: int = BATCH_SIZE, key: str = "auction_id") -> DataFrame:
    """Ids sorted ascending, numbered from 1, with ``batch_no = (n - 1) div size + 1``."""
    numbered = dense_sequence(ids.select(key), [key], "_n")
    return numbered.select(key, (F.floor((F.col("_n") - 1) / size) + 1).cast("int").alias("batch_no"))


def id_batches(numbered: DataFrame, key: str = "auction_id") -> DataFrame:
    """One row per batch: batch_no, its ids ascending, id_count."""
    return numbered.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(key)).alias("auction_ids"), F.count(F.lit(1)).cast("int").alias("id_count")
    )


def read_id_feed_bodies(files: DataFrame) -> DataFrame:
    """One row per id in each file's JSON array body: file_id, file_name, pos, auction_id."""
    parsed = files.select("file_id", "file_name", F.from_json("body", "array<string>").alias("_ids"))
    return parsed.select("file_id", "file_name", F.posexplode("_ids").alias("_p", "auction_id")).select(
        "file_id", "file_name", (F.col("_p") + 1).cast("int").alias("pos"), "auction_id"
    )


# Reference SQL (DuckDB) for the fetch lists and the id files.
ITEM_REQUEST_URLS_SQL = """
SELECT DISTINCT auction_id, 'https://page.auction.example/jp/auction/' || auction_id AS url
FROM (SELECT unnest(from_json(body, '["VARCHAR"]')) AS auction_id FROM id_batch_files)
WHERE auction_id IS NOT NULL
"""

READ_ID_FEED_FILES_SQL = """
SELECT file_id, file_name, CAST(pos AS INTEGER) AS pos, ids[pos] AS auction_id
FROM (SELECT file_id, file_name, ids, unnest(range(1, len(ids) + 1)) AS pos
      FROM (SELECT file_id, file_name, from_json(body, '["VARCHAR"]') AS ids FROM id_batch_files))
"""

_WHITE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SEARCH_REQUEST_URLS_SQL = f"""
SELECT search_term,
       'https://auction.example/closedsearch/closedsearch?va='
         || replace(regexp_replace(search_term, '^{_WHITE}+|{_WHITE}+$', '', 'g'), ' ', '+')
         || '&b=1&n=100&select=6&min=100' AS url
FROM search_cursors
"""
