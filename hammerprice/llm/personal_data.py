"""Personal data in texts: fixed formats, and identifiers found by the company they keep.

Spans that match a known format are the seeds.  The words around seeds become lexical
patterns; patterns and the identifiers they surround form a graph whose scores are
improved round by round: a pattern is as good as the share of its identifiers already
believed, an identifier as good as its best pattern.  Identifiers of other formats that
stand in trusted patterns are added.  Everything runs in built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.operators.sizing import computed_once
from hammerprice.session import materialize
from hammerprice.sources.tables import read_table

#: Kinds in output order.  Possessive loops keep long runs linear; a match may only
#: begin inside a run of its own characters right after another match.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text cannot hold the kind.
_NEEDED = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "\\+"}

#: What may be an identifier: a known format; an address spelled with "(at)"; neighbouring words
#: that each hold a digit; or a word with an inner sign.  Ordinary words are only context.
_FORMAT = (
    r"(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"
    r"|\+[0-9][\x20().0-9-]+[0-9]|[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9]))"
)
_SPELLED = r"[\p{L}0-9._%+-]++ ?[(\[{](?i:at|arobase|arroba)[)\]}] ?[\p{L}0-9.-]++(?: ?[(\[{](?i:dot|punkt|point|punto)[)\]}] ?[\p{L}0-9.-]++)*+"
_SIGNS = r"@._%+()/-"
_WORD = rf"(?=[\p{{L}}{_SIGNS}]{{0,64}}[0-9])[+(\p{{L}}0-9][\p{{L}}0-9{_SIGNS}]*+"
_SIGNED = rf"\p{{L}}++[@._][\p{{L}}{_SIGNS}]*\p{{L}}"
#: It begins a word or follows a label ("tel:"), but not the colon of a time.
_IDENTIFIER = rf"(?<![^\s\"'(<\[:=])(?<![0-9]:)(?:{_FORMAT}|{_SPELLED}|{_WORD}(?: (?!{_FORMAT}){_WORD})*+|{_SIGNED})"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_MATCH = "array<struct<kind:int,n:int,gap:int,value:string,left:string,right:string>>"
_CONTEXT_CHARS = 80
_ROUNDS = 3


def _found(text: Column, kind: int, pattern: str, needed: str) -> Column:
    """Each match with its number and the length of what lies between it and the one before."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("gap"))
    rows = F.transform(
        zipped,
        lambda x, n: F.struct(
            F.lit(kind).alias("kind"), n.alias("n"), x["gap"].alias("gap"), x["value"].alias("value"), F.lit("").alias("left"), F.lit("").alias("right")
        ),
    )
    matches = F.filter(rows, lambda m: m["value"].isNotNull())
    return F.when(F.regexp(text, F.lit(needed)), matches).otherwise(F.array()).cast(_MATCH)


def _in_context(values: Column, between: Column, kind: int) -> Column:
    """Each of ``values`` with the two words on either side, from the texts ``between`` them.

    Other values read as ``#``, the text's start as ``^`` and its end as ``$``.  Both
    arguments are columns, as every match looks at its neighbours.
    """
    last = F.size(values)
    tail = lambda k: F.substring(F.get(between, k), -_CONTEXT_CHARS, _CONTEXT_CHARS)
    head = lambda k: F.substring(F.get(between, k), 1, _CONTEXT_CHARS)

    def row(value: Column, n: Column) -> Column:
        earlier = F.when(n == 0, "^ ^ ").otherwise(F.concat(F.when(n == 1, "^ ").otherwise("# "), tail(n - 1), F.lit(" # ")))
        later = F.when(n + 1 == last, " $ $").otherwise(F.concat(F.lit(" # "), head(n + 2), F.when(n + 2 == last, " $").otherwise(" #")))
        left = F.regexp_extract(F.regexp_replace(F.concat(earlier, tail(n)), r"[\s\"'(<\[]++$", ""), r"(?<!\S)(\S++\s++\S++)$", 1)
        right = F.regexp_extract(F.concat(head(n + 1), later), r"^\S*+\s++(\S++\s++\S++)", 1)
        return F.struct(
            F.lit(kind).alias("kind"), n.alias("n"), F.length(F.get(between, n)).alias("gap"), value.alias("value"),
            F.lower(left).alias("left"), F.lower(right).alias("right"),
        )

    return F.transform(values, row).cast(_MATCH)


def _patterns(left: Column, right: Column) -> Column:
    """Two words before, two after, and one on either side; each needs one real word next to the identifier."""
    before, after = F.element_at(F.split(left, r"\s+"), -1), F.get(F.split(right, r"\s+"), F.lit(0))
    real = lambda word: ~word.isin("", "^", "$", "#")
    return F.array_compact(
        F.array(
            F.when(real(before), F.concat(F.lit("before: "), left)),
            F.when(real(after), F.concat(F.lit("after: "), right)),
            F.when(real(before) | real(after), F.concat_ws(" _ ", before, after)),
        )
    )


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """What the format alone cannot say: octets, digit counts and check digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    return (
        F.when(kind == 0, True)
        .when(kind == 1, F.regexp(value, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")))
        .when(kind == 2, F.when(size.between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == 3, size.between(8, 15))
        .otherwise(True)
    )


def _discovered(seeds: DataFrame, identifiers: DataFrame, min_seeds: int, min_confidence: float) -> DataFrame:
    """Identifiers in trusted patterns: ``row, kind, start, end``.

    ``seeds`` has ``kind, value``; ``identifiers`` has ``row, start, end, value, left, right``.
    """
    seen = identifiers.select("row", "start", "end", "value", F.explode(_patterns(F.col("left"), F.col("right"))).alias("pattern"))
    graph = materialize(seen.groupBy("pattern", "value").agg(F.lit(1).alias("one")), "pattern-graph")
    sizes = materialize(graph.groupBy("pattern").agg(F.count("*").alias("identifiers")).where(F.col("identifiers") >= min_seeds), "pattern-sizes")
    start = materialize(seeds.distinct().select("kind", "value", F.lit(1.0).alias("belief")), "beliefs")
    beliefs, trusted = start, None
    for _ in range(_ROUNDS):
        trusted = materialize(
            graph.join(beliefs, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("belief").alias("belief"), F.count("*").alias("support"))
            .where(F.col("support") >= min_seeds)
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("belief") / F.col("identifiers")).alias("confidence"))
            .where(F.col("confidence") >= min_confidence),
            "trusted-patterns",
        )
        believed = graph.join(trusted, "pattern").select("kind", "value", F.col("confidence").alias("belief"))
        beliefs = materialize(start.union(believed).groupBy("kind", "value").agg(F.max("belief").alias("belief")), "beliefs")
    return seen.join(trusted, "pattern").groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("confidence", -F.col("kind"))).alias("kind"))


def find_personal_data(
    docs: DataFrame, min_seeds: int = 5, min_confidence: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id, base, added``, arrays of ``kind, start, end``.

    ``kind`` is a position in ``KINDS``; positions count code points, end exclusive; both
    arrays are sorted.  ``base`` has the spans of known format, ``added`` those that trusted
    patterns (at least ``min_seeds`` seeds, ``min_confidence`` of their identifiers believed)
    discover outside them.  Null and empty texts have no spans; repeated rows and rows
    without an id are treated like any other; an empty table gives an empty table.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    kinds = [_found(text, k, pattern, _NEEDED[name]) for k, (name, pattern) in enumerate(KINDS.items())]
    parts = {"values": F.regexp_extract_all(text, F.lit(_IDENTIFIER), F.lit(0)), "between": F.split(text, _IDENTIFIER, -1)}
    cut = computed_once(docs, {"known": F.concat(*kinds)} | parts)
    scanned = cut.select("row", "id", F.concat("known", _in_context(F.col("values"), F.col("between"), len(KINDS))).alias("matches"))
    rows = materialize(scanned, "format-matches")

    inside = Window.partitionBy("row", "kind").orderBy("n")
    placed = rows.select("row", F.inline("matches")).withColumn("end", F.sum(F.col("gap") + F.length("value")).over(inside).cast("int"))
    spans = materialize(
        placed.withColumn("start", (F.col("end") - F.length("value")).cast("int")).where(_valid(F.col("kind"), F.col("value"))), "spans"
    )
    base = spans.where(F.col("kind") < len(KINDS)).select("row", "kind", "start", "end", "value")
    trimmed = F.regexp_replace("value", r"[.,()/-]+$", "")
    others = spans.where(F.col("kind") == len(KINDS)).select(
        "row", "start", (F.col("start") + F.length(trimmed)).alias("end"), trimmed.alias("value"), "left", "right"
    )
    new = _discovered(base.select("kind", "value"), others, min_seeds, min_confidence)
    span = F.struct("kind", "start", "end")
    by_row = base.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("base"))
    more = new.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("added"))
    kind = "array<struct<kind:int,start:int,end:int>>"
    known, extra = (F.coalesce(F.col(c).cast(kind), F.array().cast(kind)) for c in ("base", "added"))
    apart = F.filter(extra, lambda x: ~F.exists(known, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return rows.select("row", "id").join(by_row, "row", "left").join(more, "row", "left").select("id", known.alias("base"), apart.alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of personal data in every row of the ``documents`` table, and counts of the known formats."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    every = F.array_sort(F.concat("base", "added"))
    counts = [_count("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(every).alias("spans")
    )
