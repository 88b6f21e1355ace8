"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

A window of benchmark words can only occur where its rarest shingle occurs.  Shingles are
ordered by how often the documents hold them, and only the rarest of each window (its
necessary prefix) is joined.  A join hit fixes where the item would lie in the document;
the words around it must fit within both texts and are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.llm.words import ALPHANUMERIC, Words, slices
from hammerprice.llm.worker_state import trimmed
from hammerprice.session import materialize
from hammerprice.sources.tables import read_table

_SHINGLE_WORDS = 3
_FILTER_BITS = 26

_SPOTS = "array<struct<hash:bigint,at:bigint,before:int,words:string>>"


def _lowered(texts: pa.Array) -> list[bytes]:
    return [(t.as_py() or b"").lower() for t in texts]


def _item_shingles(items: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """Every shingle of every item: ``item, n_words, size, at, hash`` and the words a window could reach."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            for key, text in zip(batch.column(0), _lowered(batch.column(1))):
                found = Words([text], ALPHANUMERIC)
                total = len(found.hashes)
                size = min(_SHINGLE_WORDS, total)
                if size:
                    hashes, at = found.runs(size)
                    words = [_around(found, a, size, window_words, 0, total) for a in at.tolist()]
                    n = len(at)
                    columns = [[key.as_py()] * n, [total] * n, [size] * n, at, hashes.view(np.int64), [w[0] for w in words], [w[1] for w in words]]
                    yield _batch(columns, "item n_words size at hash before words", "lilllis")

    rows = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    named = rows.select(F.monotonically_increasing_id().alias("item_row"), "item", "text")
    stored = materialize(named, "items")  # its row numbers must not change
    shingles = stored.select("item_row", "text").mapInArrow(
        cut, "item bigint, n_words int, size bigint, at bigint, hash bigint, before int, words string"
    )
    return stored.select(F.col("item_row"), F.col("item").alias("item_id")).join(shingles.withColumnRenamed("item", "item_row"), "item_row")


def _batch(columns: list, names: str, kinds: str) -> pa.RecordBatch:
    types = {"l": pa.int64(), "i": pa.int32(), "s": pa.string()}
    return pa.record_batch([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=names.split())


def _around(found: Words, at: int, size: int, window_words: int, first: int, last: int) -> tuple[int, str]:
    """The words that windows around a shingle can hold, within one text, and how many stand before it."""
    low, high = max(first, at - window_words + size), min(last, at + window_words)
    words = [found.data[a:b] for a, b in zip(found.starts[low:high].tolist(), found.ends[low:high].tolist())]
    return at - low, b" ".join(words).decode("utf-8", "replace")


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the hashes' low bits; its size is fixed whatever the number of hashes."""
    bits = hashes.select(
        F.expr(f"(hash >> 6) & {(1 << (_FILTER_BITS - 6)) - 1}").alias("place"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit")
    )
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    for row in bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).collect():
        out[row["place"]] = row["bits"]
    return out.view(np.uint64)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(6)) & np.uint64(len(bits) - 1)
    return np.flatnonzero((bits[place.astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1))


def _shingle_counts(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """``hash, n``: how often the documents hold each shingle that passes the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            texts = _lowered(batch.column("text"))
            for part in slices(texts):
                found = Words(texts[part], ALPHANUMERIC)
                for size in sizes:
                    hashes = found.runs(size)[0]
                    kept, n = np.unique(hashes[_passes(bits, hashes)], return_counts=True)
                    yield _batch([kept.view(np.int64), n], "hash n", "ll")

    return docs.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _document_spots(docs: DataFrame, bits: np.ndarray, sizes: list[int], window_words: int) -> DataFrame:
    """Each document with its number of words and the places where a prefix shingle may stand."""
    spot = pa.struct([("hash", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("words", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            texts = _lowered(batch.column("text"))
            for part in slices(texts):
                found = Words(texts[part], ALPHANUMERIC)
                spots: list[list[dict]] = [[] for _ in range(part.stop - part.start)]
                for size in sizes:
                    hashes, at = found.runs(size)
                    hits = _passes(bits, hashes)
                    text = np.searchsorted(found.first, at[hits], "right") - 1
                    for h, a, t in zip(hashes[hits].view(np.int64).tolist(), at[hits].tolist(), text.tolist()):
                        first = int(found.first[t])
                        before, words = _around(found, a, size, window_words, first, int(found.first[t + 1]))
                        spots[t].append({"hash": h, "at": a - first, "before": before, "words": words})
                yield pa.record_batch(
                    [batch.column("id").slice(part.start, len(spots)), pa.array(found.counts, pa.int64()), pa.array(spots, pa.list_(spot))],
                    names=["id", "n_words", "spots"],
                )

    return docs.mapInArrow(find, f"id bigint, n_words bigint, spots {_SPOTS}")


def _matches(ours: list[str], theirs: list[str]) -> int:
    """How many leading words agree."""
    same = [a == b for a, b in zip(ours, theirs)]
    return same.index(False) if False in same else len(same)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From aligned words of a document and an item, the span of words in common if it holds a window."""
    for batch in trimmed(batches):
        rows = []
        for r in batch.to_pylist():
            ours, theirs = r["words"].split(" "), r["item_words"].split(" ")
            i, j = r["before"], r["item_before"]
            low, high = _matches(ours[:i][::-1], theirs[:j][::-1]), _matches(ours[i:], theirs[j:])
            if high >= r["size"] and low + high >= r["window"]:
                rows.append((r["row"], r["item_id"], r["at"] - low, r["at"] + high))
        yield _batch(list(zip(*rows)) or [()] * 4, "row item_id start end", "lsll")


def overlaps(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id, n_words, spans, items``.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.  A
    window is ``window_words`` consecutive words of an item, or all words of a shorter
    one.  ``spans`` are the document's word intervals (end exclusive, in order, possibly
    overlapping) that windows cover; ``items`` are the ids, as sorted strings, of the
    items whose windows occur.  Null texts have no words; items without words or without
    an id match nothing; repeated documents and items are treated alike; empty tables are
    allowed on either side.
    """
    plain = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    shingles = materialize(_item_shingles(items, window_words, item_id_col, item_text_col), "item-shingles")
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())
    counts = materialize(_shingle_counts(plain, _filter(shingles), sizes), "shingle-counts")

    window = F.least("n_words", F.lit(window_words))
    ranked = shingles.join(counts, "hash", "left").withColumn("order", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "at"))
    reach = Window.partitionBy("item_row").orderBy("at").rowsBetween(0, max(0, window_words - _SHINGLE_WORDS))
    prefixes = (  # the rarest shingle of each window; a window with an absent shingle cannot occur
        ranked.withColumn("rarest", F.min("order").over(reach))
        .where((F.col("at") + window <= F.col("n_words")) & (F.col("rarest.n") > 0))
        .select("item_row", F.col("rarest.at").alias("at"))
        .distinct()
    )
    index = materialize(
        shingles.join(prefixes, ["item_row", "at"])
        .withColumn("window", window)
        .select("hash", "item_id", "size", "window", F.col("before").alias("item_before"), F.col("words").alias("item_words"))
        .distinct(),
        "prefix-index",
    )

    spots = _document_spots(plain, _filter(index), sizes, window_words)
    found = materialize(spots.withColumn("row", F.monotonically_increasing_id()), "document-spots")
    common = (
        found.select("row", F.inline("spots"))
        .join(index, "hash")
        .select("row", "item_id", "size", "window", "at", "before", "words", "item_before", "item_words")
        .mapInArrow(_compare, "row bigint, item_id string, start bigint, end bigint")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    none = {"spans": F.array().cast("array<struct<start:bigint,end:bigint>>"), "items": F.array().cast("array<string>")}
    return found.select("row", "id", "n_words").join(common, "row", "left").select(
        "id", "n_words", *[F.coalesce(name, empty).alias(name) for name, empty in none.items()]
    )


def covered_words(spans: str = "spans"):
    """How many words the sorted intervals of ``spans`` cover together."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))

    def add(sofar, span):
        return F.struct(
            (sofar["n"] + F.greatest(F.lit(0).cast("bigint"), span["end"] - F.greatest(span["start"], sofar["end"]))).alias("n"),
            F.greatest(span["end"], sofar["end"]).alias("end"),
        )

    return F.aggregate(spans, start, add, lambda last: last["n"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each row of the ``documents`` table shares with the ``benchmark`` table in windows of ten words."""
    found = overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window_words=10)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        covered_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
