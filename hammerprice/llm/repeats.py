"""Maximal repeated byte strings of a corpus, found with suffix arrays.

Every window of ``size`` bytes is dealt by its anchor, the seed (a short byte string
inside it) with the smallest hash, so equal windows always meet.  Neighbouring windows
with one anchor travel as one stretch of text, and equal stretches count once, however
many copies there are.  Stretches that share an anchor get a suffix array with common
prefix lengths; a stack scan over it gives the tree of common-prefix intervals, and an
interval whose occurrences differ in the byte before them is a maximal repeat.

Anchors with very many different stretches are split by the text that the windows around
them have in common, again and again, until no task holds more than a bounded number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hammerprice.llm.words import mix, slices
from hammerprice.session import materialize
from hammerprice.sources.tables import read_table

_BASE = 0x9E3779B97F4A7C15
_SEED_BYTES = 32
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_SUFFIXES_AT_ONCE = 1 << 15
_STRETCHES_A_KEY = 20_000
_COPIES_AT_ONCE = 10_000
_MOST_COMMON = 10_000

_STRETCH = "row bigint, start bigint, windows int, anchor int, width int, key bigint, mark binary"


def _seed_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of ``size`` bytes (a power of two) from every position, by doubling."""
    out, length = raw.astype(np.uint64) + np.uint64(1), 1
    while length < size:
        out = out[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + out[length:]
        length *= 2
    return mix(out)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[: n - width + 1], before[width - 1 : n])


def _anchored_runs(text: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """``start, windows, anchor, key`` of each run of windows with one anchor.

    ``anchor`` counts from ``start``; the leftmost of equal seeds in a window counts.
    """
    seed = 1 << (min(_SEED_BYTES, size).bit_length() - 1)
    raw = np.frombuffer(text, np.uint8)
    for at in range(0, len(raw) - size + 1, _BLOCK):
        hashes = _seed_hashes(raw[at : at + _BLOCK + size - 1], seed)
        ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_sliding_minimum(ranked, size - seed + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        counts = np.diff(starts, append=len(anchor))
        keys = hashes[anchor[starts]].view(np.int64)
        yield from zip((starts + at).tolist(), counts.tolist(), (anchor[starts] - starts).tolist(), keys.tolist())


def _halves(text: bytes, run: dict, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The run's windows parted by their distance from the anchor, keyed by what all at that distance share."""
    width = run["width"] // 2 if run["width"] else 1 << ((size - 1).bit_length() - 1)
    start, anchor, last = run["start"], run["anchor"], run["anchor"] - run["windows"] + 1
    place = start + anchor
    for part in range(last // width, anchor // width + 1):
        far, near = min(anchor, (part + 1) * width - 1), max(last, part * width)
        shared = text[place - part * width : place - (part + 1) * width + 1 + size]
        key = xxh3_64_intdigest(shared, seed=width) - (1 << 63)
        yield place - far, far - near + 1, far, width, key


def _stretches(texts: DataFrame, size: int) -> DataFrame:
    """Every run of windows of the stored ``row, text``, with a mark of its text but not the text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, documents = batch.column(0).to_pylist(), batch.column(1)
            for part in slices(documents.to_pylist()):
                rows = []
                for row, value in zip(ids[part], documents[part]):
                    text = value.as_py()
                    for start, windows, anchor, key in _anchored_runs(text, size):
                        mark = xxh3_128_digest(text[start : start + windows + size - 1])
                        rows.append((row, start, windows, anchor, 0, key, mark))
                yield _batch(rows, _STRETCH)

    return texts.mapInArrow(find, _STRETCH)


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.record_batch([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _beside_text(texts: DataFrame, parts: DataFrame, columns: list[str]) -> DataFrame:
    """``row, text, parts``: the texts that ``parts`` refers to, each with its parts in order."""
    listed = parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("parts"))
    return texts.join(listed.hint("merge"), "row")


def _split(texts: DataFrame, crowded: DataFrame, size: int) -> DataFrame:
    """The stretches of crowded keys, halved."""

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row, text, runs = (batch.column(c)[k].as_py() for c in range(3))
                found = [(part, run) for run in runs for part in _halves(text, run, size)]
                yield _batch(
                    [(row, s, n, a, w, key, xxh3_128_digest(text[s : s + n + size - 1])) for (s, n, a, w, key), _ in found], _STRETCH
                )

    return _beside_text(texts, crowded, ["start", "windows", "anchor", "width"]).mapInArrow(halve, _STRETCH)


def _distinct(stretches: DataFrame) -> DataFrame:
    """One row per key and different stretch: its number of copies, and where one of them is."""
    place = F.struct("row", "start", "windows", "anchor")
    return stretches.groupBy("key", "mark").agg(F.count("*").alias("copies"), F.min(place).alias("at"))


def _bounded_stretches(texts: DataFrame, size: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Stretches, and the different ones among those that may repeat, at most ``most`` a key."""
    stretches, done, repeated = materialize(_stretches(texts, size), "stretches"), [], []
    while True:
        distinct = materialize(_distinct(stretches), "distinct-stretches")
        keys = distinct.groupBy("key").agg(F.count("*").alias("n"), F.sum("copies").alias("total")).where("total > 1")
        crowded = materialize(keys.where(F.col("n") > most).select("key"), "crowded-keys")
        done.append(stretches)
        repeated.append(distinct.join(keys.where(F.col("n") <= most).select("key"), "key"))
        if crowded.isEmpty():
            return _union(done), _union(repeated)
        stretches = materialize(_split(texts, stretches.join(crowded, "key"), size), "stretches")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


class _Interval(NamedTuple):
    length: int
    first: int
    last: int


def _intervals(common: np.ndarray, first: int, last: int) -> Iterator[_Interval]:
    """Common-prefix intervals among suffixes ``first`` to ``last``, inner ones first.

    ``common[i]`` is the length that suffixes ``i - 1`` and ``i`` share.
    """
    stack = [(0, first)]
    for i, length in enumerate([*common[first + 1 : last + 1].tolist(), 0], first + 1):
        left = i - 1
        while stack[-1][0] > length:
            shared, left = stack.pop()
            yield _Interval(shared, left, i - 1)
        if stack[-1][0] < length:
            stack.append((length, left))


class _SuffixArray:
    """The sorted suffixes of some stretches, from the windows given, with common prefix lengths."""

    def __init__(self, pieces: list[bytes], piece: np.ndarray, offset: np.ndarray):
        lengths = np.array([len(p) for p in pieces], np.int64)
        width = -(-int((lengths[piece] - offset).max()) // 8) * 8
        gap = bytes(width)
        # Bytes move up by one, so that the zeros after a stretch sort before any byte.
        buffer = np.frombuffer(gap.join(pieces) + gap, np.uint8) + np.uint8(1)
        begin = np.cumsum(lengths + width) - lengths - width
        for end in begin + lengths:
            buffer[end : end + width] = 0
        suffixes = np.lib.stride_tricks.sliding_window_view(buffer, width)[begin[piece] + offset]
        order = np.argsort(suffixes.view(f"V{width}").ravel())
        self.text, self.piece, self.offset = suffixes[order], piece[order], offset[order]
        left = lengths[self.piece] - self.offset
        words = self.text.view("<u8")
        differ = words[1:] != words[:-1]
        word = differ.argmax(1)
        line = np.arange(len(word))
        change = words[1:][line, word] ^ words[:-1][line, word]
        lowest = (change & (~change + np.uint64(1))).astype(np.float64)
        byte = np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8
        same = change == 0
        self.common = np.zeros(len(order), np.int64)
        self.common[1:] = np.where(same, left[1:], word * 8 + byte)
        # The byte before a suffix; a stretch's first window has none, which counts as different.
        before = buffer[np.maximum(begin[self.piece] + self.offset - 1, 0)]
        opens = self.offset == 0
        self.varied = np.cumsum(opens | np.concatenate([[False], (before[1:] != before[:-1]) | opens[:-1]]))
        self.opens = opens

    def repeats(self, size: int) -> Iterator[_Interval]:
        """Maximal repeats of ``size`` bytes or more, inner intervals before those around them."""
        near = self.common >= size
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if self._extends_left(start - 1, stop - 1):
                continue  # so does every interval within
            for found in _intervals(self.common, start - 1, stop - 1):
                if found.length >= size and not self._extends_left(found.first, found.last):
                    yield found

    def _extends_left(self, first: int, last: int) -> bool:
        """True if the same byte stands before all these suffixes."""
        return not self.opens[first] and self.varied[first] == self.varied[last]


_FOUND = "key bigint, mark binary, start int, length int, repeat bigint, outer bigint"


def _repeats_of(rows: list[dict], size: int) -> Iterator[pa.RecordBatch]:
    """Maximal repeats among the stretches of whole keys.

    Rows with a mark are occurrences under their longest repeat; rows without one are the tree.
    """
    texts = [r["text"] for r in rows]
    # A stretch with copies stands twice in the array, so it repeats as a whole.
    listed = np.array([i for i, r in enumerate(rows) for _ in range(min(2, r["copies"]))], np.int64)
    counts = np.array([len(t) - size + 1 for t in texts], np.int64)[listed]
    piece = np.repeat(listed, counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal windows lie equally far from their anchor, so each distance can be searched by itself.
    key = np.unique([r["key"] for r in rows], return_inverse=True)[1].astype(np.int64)
    distance = np.array([r["anchor"] for r in rows], np.int64)[piece] - offset
    group = key[piece] * (size + 1) + distance
    order = np.argsort(group, kind="stable")
    piece, offset, group = piece[order], offset[order], group[order]
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    at = 0
    while at < len(group):
        stop = int(cuts[max(np.searchsorted(cuts, at + _SUFFIXES_AT_ONCE, "right") - 1, np.searchsorted(cuts, at, "right"))])
        yield _found(rows, texts, piece[at:stop], offset[at:stop], size)
        at = stop


def _found(rows: list[dict], texts: list[bytes], piece: np.ndarray, offset: np.ndarray, size: int) -> pa.RecordBatch:
    used, piece = np.unique(piece, return_inverse=True)
    array = _SuffixArray([texts[i] for i in used], piece, offset)
    owner: dict[int, tuple[int, int]] = {}
    out, waiting = [], []
    for found in array.repeats(size):
        name = xxh3_64_intdigest(array.text[found.first, : found.length].tobytes()) - (1 << 63)
        while waiting and waiting[-1][0].first >= found.first:
            inner, inner_name = waiting.pop()
            out.append((rows[used[array.piece[inner.first]]]["key"], None, None, inner.length, inner_name, name))
        waiting.append((found, name))
        for i in range(found.first, found.last + 1):
            owner.setdefault(i, (found.length, name))
    out += [(rows[used[array.piece[top.first]]]["key"], None, None, top.length, name, None) for top, name in waiting]
    placed = {}
    for i, (length, name) in owner.items():
        row = rows[used[array.piece[i]]]
        placed[row["key"], row["mark"], int(array.offset[i])] = (length, name)
    out += [(*place, length, name, None) for place, (length, name) in placed.items()]
    return _batch(out, _FOUND)


def _search(pieces: DataFrame, size: int) -> DataFrame:
    """Suffix arrays over the stretches, whole keys at a time."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != last and windows >= _SUFFIXES_AT_ONCE:
                    yield from _repeats_of(held, size)
                    held, windows = [], 0
                held.append(row)
                windows, last = windows + len(row["text"]) - size + 1, row["key"]
        if held:
            yield from _repeats_of(held, size)

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(scan, _FOUND)


class Repeats(NamedTuple):
    """What ``maximal_repeats`` finds."""

    #: ``row, text`` with every other column of the documents.
    texts: DataFrame
    #: ``row, start, repeats``: stretches of text with the repeats in them, each with its
    #: place ``inside`` the stretch, its ``length`` and its name ``repeat``.
    stretches: DataFrame
    #: ``repeat, length, outer``: the tree.  Occurrences of a repeat are its own and those of
    #: the repeats within it.
    tree: DataFrame

    def occurrences(self) -> DataFrame:
        """``row, start, length, repeat``: every occurrence, under the longest repeat that starts there."""
        each = self.stretches.select("row", "start", F.explode("repeats").alias("r"))
        return each.select("row", (F.col("start") + F.col("r.inside")).alias("start"), "r.length", "r.repeat")


def maximal_repeats(docs: DataFrame, size: int = 400, text_col: str = "text", most: int = _STRETCHES_A_KEY) -> Repeats:
    """Byte strings of ``size`` or more that occur twice or more, in one text or in several.

    Texts are UTF-8 bytes, null counts as empty, and no repeat crosses from one text to the
    next.  Rows are told apart by a number of their own, so null or equal ids do no harm.
    Repeats are maximal within a stretch of text around an anchor: longer ones come as
    several that overlap and together cover the whole.  An empty table gives empty results.
    ``most`` bounds the different stretches that one task compares at a time.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), text.alias("text"), F.struct(*_others(docs, text_col)).alias("rest"))
    stored = materialize(rows, "texts")
    texts = stored.select("row", "text")
    stretches, repeated = _bounded_stretches(texts, size, most)
    wanted = repeated.select("key", "mark", "copies", "at.*")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                text, parts = batch.column(1)[k].as_py(), batch.column(2)[k].as_py()
                yield _batch(
                    [(p["key"], p["mark"], p["copies"], p["anchor"], text[p["start"] : p["start"] + p["windows"] + size - 1]) for p in parts],
                    "key bigint, mark binary, copies bigint, anchor int, text binary",
                )

    pieces = _beside_text(texts, wanted, ["start", "windows", "anchor", "copies", "key", "mark"]).mapInArrow(
        take, "key bigint, mark binary, copies bigint, anchor int, text binary"
    )
    found = materialize(_search(pieces, size), "repeats")
    hit = F.struct(F.col("start").alias("inside"), "length", "repeat")
    hits = found.where("mark is not null").groupBy("key", "mark").agg(F.collect_list(hit).alias("repeats"))
    return Repeats(
        stored,
        _spread_join(stretches.select("key", "mark", "row", "start"), hits, repeated).select("row", "start", "repeats"),
        found.where("mark is null").select("repeat", "length", "outer").distinct(),
    )


def _spread_join(stretches: DataFrame, hits: DataFrame, counted: DataFrame) -> DataFrame:
    """Join by key and mark, with the copies of a very common stretch dealt over many tasks."""
    share = max(_COPIES_AT_ONCE, stretches.count() // _MOST_COMMON)  # so at most that many are common
    tasks = F.ceil(F.col("copies") / share).cast("bigint").alias("tasks")
    common = F.broadcast(counted.where(F.col("copies") > share).select("key", "mark", tasks))
    deal = F.coalesce(F.pmod(F.xxhash64("row", "start"), "tasks"), F.lit(0)).alias("deal")
    dealt = stretches.join(common, ["key", "mark"], "left").select("key", "mark", "row", "start", deal)
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("tasks", F.lit(1)) - 1)).alias("deal")
    return dealt.join(hits.join(common, ["key", "mark"], "left").select("key", "mark", "repeats", each).hint("merge"), ["key", "mark", "deal"])


def _others(docs: DataFrame, text_col: str) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(0).alias("none")]


def remove_repeats(docs: DataFrame, size: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, kept, n_bytes, removed``: each text without the bytes that a repeat covers.

    Every occurrence goes, the first one too.  ``kept`` is binary, as a cut can part a
    character; ``removed`` lists maximal intervals of bytes, end exclusive.
    """
    found = maximal_repeats(docs.select(id_col, text_col), size, text_col)
    covered = F.transform("repeats", lambda r: F.struct((F.col("start") + r["inside"]).alias("start"), r["length"].alias("length")))
    spans = found.stretches.select("row", covered.alias("spans")).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    kind = "id bigint, kept binary, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, removed = [], []
            texts = batch.column(1).to_pylist()
            for text, spans in zip(texts, batch.column(2).to_pylist()):
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["start"] + s["length"]) for s in spans or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for pair in merged for x in pair), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
            yield pa.record_batch(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pairs)],
                names=["id", "kept", "n_bytes", "removed"],
            )

    rows = found.texts.select("row", F.col(f"rest.{id_col}").cast("bigint").alias("id"), "text")
    return rows.join(spans.hint("merge"), "row", "left").select("id", "text", "spans").mapInArrow(cut, kind)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without any string of 400 bytes that occurs twice, as sizes and checksums."""
    found = remove_repeats(read_table(spark, folder, "documents"), size=400)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
