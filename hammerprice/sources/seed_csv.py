"""Seed CSV files: headed, UTF-8, CRLF line ends, every non-null field quoted with
inner quotes doubled, null as an empty unquoted field.  Read back by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.functions import brace_list_to_array

RULES_SCHEMA = "card_name string, tag_combinations string, tag_exclusions string, id int, card_value int"


def _field(c) -> "F.Column":
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).otherwise(quoted)


def write_seed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one seed CSV file in a new folder ``path``.

    Lines are built as text: a quoted header, then each non-null field quoted
    with inner quotes doubled and each null left empty and unquoted, joined by
    CRLF.  Seeds are dictionary-sized tables, so a single file (one writer task)
    is the published format.
    """
    spark = df.sparkSession
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    body = df.select(F.lit(1).alias("_part"), F.concat_ws(",", *[_field(F.col(c)) for c in df.columns]).alias("value"))
    head = spark.createDataFrame([(0, header)], "_part int, value string")
    lines = head.unionByName(body).coalesce(1).sortWithinPartitions("_part")
    lines.select("value").write.mode("errorifexists").option("lineSep", "\r\n").text(path)


def load_seed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed load of a headed seed CSV, columns matched by position.

    Doubled quotes are read as one quote (``escape='"'``); without that option a
    quoted field holding quotes is split into the wrong columns.  An unquoted
    empty field is null; a quoted empty field is the empty string.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "\x00")  # no field holds it, so a quoted empty field stays a text
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("enforceSchema", True)
        .csv(path)
    )


def parse_rule_arrays(rules: DataFrame) -> DataFrame:
    """Both tag columns of product rules read into arrays (quoted or bare elements)."""
    return rules.withColumns(
        {
            "tag_combinations": brace_list_to_array("tag_combinations"),
            "tag_exclusions": brace_list_to_array("tag_exclusions"),
        }
    )


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Product rules from a seed CSV, with tag sets as ``array<string>``."""
    return parse_rule_arrays(load_seed_csv(spark, path, RULES_SCHEMA))


def with_file_position(df: DataFrame, col: str = "_row") -> DataFrame:
    """Add a column that increases in file order (for "earlier in the same file" rules)."""
    return df.withColumn(col, F.monotonically_increasing_id())
