"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change gives a document as it was and as it is now: nothing before for an insert,
nothing after for a delete, both for a revision.  A batch becomes a small table of
additive differences and is committed once under its name, so a replayed batch changes
nothing.  Totals are the sums of the committed differences; changes carry token counts,
so each text is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.tokens import tokenizer_json, word_encoder
from hammerprice.operators.store import VersionedTable

_TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, source, lang, n_tokens`` of every row of ``docs`` (null and empty texts: 0)."""
    definition = tokenizer_json(tokenizer)
    kept = ["id", "source", "lang"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition).encode
        for batch in batches:
            n = pa.array([len(encode(t.as_py())) // 4 for t in batch.column("text")], pa.int64())
            yield pa.record_batch([*(batch.column(c) for c in kept), n], names=[*kept, "n_tokens"])

    plain = docs.select(F.col(id_col).cast("bigint").alias("id"), "source", "lang", F.col(text_col).cast("binary").alias("text"))
    return plain.mapInArrow(count, "id bigint, source string, lang string, n_tokens bigint")


class TokenTotals:
    """The totals kept in one folder; every tokenizer version is a key of its own."""

    def __init__(self, spark: SparkSession, folder: str):
        self._batches = VersionedTable(spark, folder)

    def apply(self, batch: str, changes: DataFrame, version: str) -> bool:
        """Commit one batch; False, with nothing read or written, if ``batch`` is committed already.

        ``changes`` has two structs, ``before`` and ``after``, each of ``source, lang,
        n_tokens`` as ``token_counts`` gives them for tokenizer ``version``, or null.  Null
        sources and languages are keys like any other; a null count adds a document of no
        tokens; a change that is null on both sides changes nothing.
        """
        if self._batches.has(batch):
            return False
        sides = changes.select(
            F.explode(
                F.array(
                    F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")),
                    F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc")),
                )
            ).alias("side")
        ).where("side.doc is not null")
        differences = (
            sides.select("side.doc.source", "side.doc.lang", "side.doc.n_tokens", "side.sign")
            .groupBy("source", "lang")
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
            .select("source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens")
        )
        return self._batches.append(differences, batch)

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` of what is in the corpus now."""
        return (
            self._batches.all_parts(_TOTALS)
            .groupBy("source", "lang", "tokenizer")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0")
        )
