"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, and its decisions take effect: toxic
documents go, boilerplate lines go, one document of each near-duplicate group stays,
documents with benchmark passages go, and the rest is packed.  Between stages the
documents are a Parquet table with the columns of ``documents``.  Documents are removed
by id, so a row without an id stays, and rows with equal ids stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.benchmark_overlap import overlaps
from hammerprice.llm.packing import pack_documents
from hammerprice.llm.simhash import near_duplicates
from hammerprice.llm.site_lines import remove_site_boilerplate
from hammerprice.llm.tokens import default_tokenizer_path
from hammerprice.llm.toxicity import is_toxic, toxicity_chain
from hammerprice.session import materialize
from hammerprice.sources.tables import read_table


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the ids found; dealt by id at any size, as the ids grow with the corpus."""
    ids = found.select(F.col("id").alias("doc_id")).hint("merge")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labelled ones, does not find toxic."""
    score = toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select(F.struct("*").alias("document"), score("text").alias("scores"))  # no name can clash
    return scored.where(~is_toxic("scores.toxic")).select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that eight sources or more share; ``n_chars`` follows the text."""
    cleaned = remove_site_boilerplate(docs, min_sites=8)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    others = near_duplicates(docs, shingle_words=4, max_bits=4).where("id <> component")
    return _without(docs, others)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of ten words of a benchmark item."""
    found = overlaps(docs, read_table(spark, sf_dir, "benchmark"), window_words=10).where(F.size("items") > 0)
    return _without(docs, found)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens, as the pieces of documents that fill them, with their token ids."""
    return pack_documents(docs, default_tokenizer_path(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
