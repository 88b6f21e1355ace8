"""Toxicity by a chain of linear models over hashed word beginnings and character pairs.

The first category is predicted from the text alone; every later one also sees the
earlier categories' probabilities.  The chain is fitted on a bounded sample of labelled
documents and then scores every whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.linear import Sample, fit_chain, logistic
from hammerprice.llm.worker_state import trimmed
from hammerprice.llm.words import ALPHANUMERIC, Words, mix, slices
from hammerprice.sources.tables import read_table

_DIMS = 1 << 20
_SLICE_BYTES = 2 << 20
_STEM_BYTES = 5  # inflected insults share their beginning

#: The categories in chain order, as conditions on the ``labels`` table.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def _wide_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring non-ASCII characters: where each pair starts, and its bytes as one number.

    Scripts without spaces write a whole clause as one word, so its parts must count.
    """
    padded = np.frombuffer(data + bytes(8), np.uint8)
    size = np.zeros(256, np.int64)
    size[0xC0:], size[0xE0:], size[0xF0:] = 2, 3, 4
    at = np.flatnonzero(padded[: len(data)] >= 0xC0)
    after = at + size[padded[at]]
    at, after = (x[padded[after] >= 0xC0] for x in (at, after))
    length = after + size[padded[after]] - at
    eight = np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))[at]
    return at, eight & (np.uint64(2**64 - 1) >> (64 - 8 * length).astype(np.uint64))


def _features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the texts, and the text that each one belongs to."""
    words = Words([(t or b"").lower() for t in texts], ALPHANUMERIC, prefix=_STEM_BYTES)
    text = np.repeat(np.arange(len(texts)), words.counts)
    at, pairs = _wide_pairs(words.data)
    starts = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    found = np.concatenate([words.stems, mix(pairs)])
    return (found % np.uint64(_DIMS)).astype(np.int64), np.concatenate([text, np.searchsorted(starts, at, "right") - 1])


def _labelled_sample(docs: DataFrame, labels: DataFrame, categories: dict[str, str], most: int) -> list:
    """At most ``most`` labelled documents as lists of features, chosen by a hash of their ids."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            found, text = _features(batch.column("text").to_pylist())
            each = np.unique(text * _DIMS + found)  # each feature once a text
            ends = np.searchsorted(each, np.arange(1, batch.num_rows) * _DIMS)
            rows = [part.astype("<i4").tobytes() for part in np.split(each % _DIMS, ends)]
            yield pa.record_batch(
                [batch.column("id"), *(batch.column(c) for c in categories), pa.array(rows, pa.binary())],
                names=["id", *categories, "features"],
            )

    flags = {name: F.coalesce(F.expr(rule), F.lit(False)) for name, rule in categories.items()}
    known = (
        labels.where("doc_id is not null")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(*[F.max(flag).alias(name) for name, flag in flags.items()])
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    chosen = docs.join(F.broadcast(known), "id").select("id", *categories, "text")  # bounded by ``most``
    kinds = ", ".join(f"{c} boolean" for c in categories)
    return sorted(chosen.mapInArrow(features, f"id bigint, {kinds}, features binary").collect())


def toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, str] = CATEGORIES,
    sample_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Callable[[str], Column]:
    """Fit the chain and return its scoring function: text column -> struct of probabilities.

    ``categories`` maps names, in chain order, to conditions on ``labels``, which has one
    or more rows per ``doc_id`` (any that holds counts; null does not hold).  At most
    ``sample_rows`` labelled documents are fitted.  Null and empty texts have no features
    and get the base rate; repeated rows get equal scores; without labelled documents, as
    with empty tables, nothing is known and all probabilities are null.
    """
    plain = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = _labelled_sample(plain, labels, categories, sample_rows)
    names = list(categories)
    if not rows:
        return lambda text: F.struct(*[F.lit(None).cast("double").alias(n) for n in names])
    sample = Sample([np.frombuffer(r["features"], "<i4") for r in rows])
    chain = fit_chain(sample, [np.array([r[c] for r in rows], bool) for c in categories], _DIMS)
    # Only features that some model uses travel to the workers.
    used = np.flatnonzero(np.any([w != 0 for w, _ in chain], axis=0))
    weights, dense = [w[used] for w, _ in chain], [d for _, d in chain]

    def score(texts: list[bytes | None], place: np.ndarray) -> list[np.ndarray]:
        features, text = _features(texts)
        count = len(texts)
        hits = place[features] >= 0
        pairs = np.unique(text[hits] * len(used) + place[features[hits]])  # each feature once a text
        found: list[np.ndarray] = []
        for w, d in zip(weights, dense):
            total = np.bincount(pairs // len(used), w[pairs % len(used)], count) if len(used) else np.zeros(count)
            found.append(logistic(total + sum(x * y for x, y in zip(found, d)) + d[-1]))
        return found

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        place = np.full(_DIMS, -1, np.int64)
        place[used] = np.arange(len(used))
        for batch in trimmed(batches):
            texts = batch.tolist()
            found = [score(texts[part], place) for part in slices(texts, _SLICE_BYTES)]
            yield pd.DataFrame({n: np.concatenate([f[k] for f in found] or [[]]) for k, n in enumerate(names)})

    return lambda text: scores(F.col(text).cast("binary"))


def is_toxic(probability: str) -> Column:
    """The decision: well below one half, as a missed insult costs more than a second look.

    An unknown (null) probability is no reason to call a text toxic.
    """
    return F.coalesce(F.col(probability) >= 0.3, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities and the toxicity decision for every row of the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    score = toxicity_chain(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", score("text").alias("p")).select(
        "doc_id", F.col("p.low_quality").alias("p_low_quality"), F.col("p.toxic").alias("p_toxic"), is_toxic("p.toxic").alias("is_toxic")
    )
