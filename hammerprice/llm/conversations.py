"""Cheapest repairs of damaged conversations.

A conversation becomes a string with one symbol a row: the role's initial and the row's
fault.  Re-Pair replaces the commonest neighbouring symbols of all conversations by new
symbols, round after round.  Each symbol stands for a run of rows and has one min-plus
matrix: the cheapest edits of that run between any two states of the role grammar, with
their audit letters as a rope.  A rule's matrix is the product of its two parts, worked out
once for all conversations, and a conversation is the product of its few symbols.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.session import materialize

SPACE = " \t\n\x0b\x0c\r"
_ROUNDS = 8
_RULES_A_ROUND = 16
_FIRST_SYMBOL = 0xE000  # private use, so symbols are single characters

#: States of the role grammar ``(s?(ua)+)?``: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = "sua "  # the blank stands for any other role
_LEGAL = {"su", "ua", "au"}

_DELETE, _INSERT, _REROLE, _TRUNCATED = 3, 2, 2, 1

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> str:
    """The text of a rope: strings joined in pairs."""
    out, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            waiting += part[::-1]
    return "".join(out)


def _add(into: Matrix, move: tuple[int, int], cost: int, rope: Rope) -> None:
    """Keep the cheaper edits, and of equally cheap ones those whose letters come first."""
    known = into.get(move)
    if known is None or cost < known[0] or (cost == known[0] and letters(rope) < letters(known[1])):
        into[move] = (cost, rope)


def _times(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = {}
    for (i, k), (cost, rope) in a.items():
        for j in range(4):
            if (k, j) in b:
                _add(out, (i, j), cost + b[k, j][0], (rope, b[k, j][1]))
    return out


def _insertions() -> Matrix:
    """No insertion, one, or two; more would return to a state already reached."""
    out: Matrix = {}
    for state in range(4):
        one = _NEXT[state]
        for count, end in enumerate((state, one, _NEXT[one])):
            _add(out, (state, end), _INSERT * count, "I" * count)
    return out


_GAP = _insertions()


class Run(NamedTuple):
    """A run of rows: its edits, its first and last role initial, and its illegal neighbours."""

    edits: Matrix
    first: str
    last: str
    illegal: int

    def then(self, other: Run) -> Run:
        illegal = self.illegal + other.illegal + (self.last + other.first not in _LEGAL)
        return Run(_times(self.edits, other.edits), self.first, other.last, illegal)


def _row(initial: str, fault: int) -> Run:
    """One row, with the insertions that may precede it.  Faults: 0 none, 1 truncated, 2 to be deleted."""
    edits: Matrix = {}
    for state in range(4):
        _add(edits, (state, state), _DELETE, "D")
        if fault < 2:
            _add(edits, (state, _NEXT[state]), _REROLE + _TRUNCATED * fault, "R")
            if (state, initial) in _KEPT:
                _add(edits, (state, _KEPT[state, initial]), _TRUNCATED * fault, "K")
    return Run(_times(_GAP, edits), initial, initial, 0)


_ROWS = {chr(_FIRST_SYMBOL + 3 * i + fault): _row(initial, fault) for i, initial in enumerate(_INITIALS) for fault in range(3)}


def cheapest_edits(symbols: str, runs: dict[str, Run]) -> tuple[int, str, int]:
    """``cost, audit, illegal`` of a conversation that is not empty."""
    parts = [runs[s] for s in symbols]
    while len(parts) > 1:
        joined = [a.then(b) for a, b in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(joined) * 2 :]
    edits = _times(parts[0].edits, _GAP)
    ends = [(cost, letters(rope)) for (i, j), (cost, rope) in edits.items() if i == _START and j in (_START, _ASSISTANT)]
    return *min(ends), parts[0].illegal


def _grammar(strings: DataFrame) -> tuple[dict[str, Run], list[tuple[str, str]]]:
    """The runs of all symbols and the replacements, commonest pairs first, in the order to apply.

    Fewer rounds than could be made leave longer strings, never other results.
    """
    runs, rules = dict(_ROWS), []
    for _ in range(_ROUNDS):
        text = _compressed(F.col("symbols"), rules)
        places = F.sequence(F.lit(1), F.length("text") - 1)
        pairs = strings.select(text.alias("text")).where("length(text) > 1").select(
            F.explode(F.transform(places, lambda i: F.substring("text", i, 2))).alias("pair")
        )
        common = pairs.groupBy("pair").count().where("count > 1").orderBy(F.desc("count"), "pair").limit(_RULES_A_ROUND).collect()
        if not common:
            break
        for pair, _count in common:
            symbol = chr(_FIRST_SYMBOL + len(runs))
            runs[symbol] = runs[pair[0]].then(runs[pair[1]])
            rules.append((pair, symbol))
    return runs, rules


def _compressed(symbols: Column, rules: list[tuple[str, str]]) -> Column:
    for pair, symbol in rules:
        symbols = F.replace(symbols, F.lit(pair), F.lit(symbol))
    return symbols


_EDITS = "array<struct<row:bigint,edit:string,role:string>>"


def _edit_list(audit: str, segments: list[dict]) -> list[tuple]:
    """Each edit with the row that it applies to, and the role of inserted and re-roled rows."""
    rows = (row for s in segments for row in range(s["first"], s["first"] + s["n"]))
    # Users and assistants come in pairs, so an odd number of rows starts with the system's.
    place, out = -((len(audit) - audit.count("D")) % 2), []
    for edit in audit:
        out.append((None if edit == "I" else next(rows), edit, ("user", "assistant")[place % 2] if edit in "IR" else None))
        place += edit != "D"
    return out


class Repair(NamedTuple):
    """What ``repair_conversations`` finds."""

    #: ``id, gaps, blank, duplicate, truncated, illegal, cost, audit``, one row a conversation.
    report: DataFrame
    #: ``id, place, edit, role, text``: the rows of the repaired conversations, in order of ``place``.
    turns: DataFrame


def _numbered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The rows in order, with ``row`` numbers that rise with it and are gapless within a partition."""
    order = ["id", F.asc_nulls_first("turn"), "role", "text"]
    rows = turns.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))),
    )
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "turns")


def _with_faults(rows: DataFrame) -> DataFrame:
    """``id, turn, row, initial, fault`` with the first fault of each row: blank, duplicate, truncated or null."""
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    looks = F.when(end == "", "blank").when(end.isin(".", "!", "?"), None).otherwise("truncated")
    short = rows.select("id", "turn", "row", F.left("role", F.lit(1)).alias("initial"), "role", F.md5("text").alias("mark"), looks.alias("looks"))
    firsts = short.groupBy("id", "role", "mark").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    fault = F.when(F.col("looks") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate").otherwise(F.col("looks"))
    return short.join(firsts, "row", "left").select("id", "turn", "row", "initial", fault.alias("fault"))


def _symbol() -> Column:
    kind = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    return F.substring(F.lit("".join(_ROWS)), kind * 3 + fault + 1, F.lit(1))


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repair:
    """Find each conversation's faults and the cheapest edits that make its roles alternate.

    Rows are taken by turn, nulls first, then by role and text.  A row is blank (white space
    only), a duplicate (role and text seen earlier in the conversation) or truncated (it does
    not end in ``.``, ``!`` or ``?``).  Afterwards the role initials read system, if there is
    one, then user and assistant in pairs, or nothing is left.  Keeping a row is free, a new
    role or an inserted empty row costs 2, deleting costs 3 and is a must for blank and
    duplicate rows, and each truncated row that stays costs 1.  Of equally cheap repairs the
    one whose audit letters (D, I, K, R) come first counts.  ``gaps`` counts missing turns.
    A null role or text counts as one space; an empty table gives empty results.
    """
    rows = _numbered(turns, id_col, turn_col, role_col, text_col)
    marked = materialize(_with_faults(rows), "faults")
    # A partition's part of a conversation is one segment, so a huge conversation has many.
    part = F.shiftright("row", 33)
    segments = marked.groupBy("id", part.alias("part")).agg(
        F.min("row").alias("first"),
        F.count("*").alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", _symbol().alias("symbol")))), lambda x: x["symbol"]), "").alias("symbols"),
    )
    segments = materialize(segments, "segments")
    runs, rules = _grammar(segments.select("symbols").distinct())
    whole = F.array_sort(F.collect_list(F.struct("first", "n", _compressed(F.col("symbols"), rules).alias("symbols"))))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = lru_cache(1 << 16)(lambda symbols: cheapest_edits(symbols, runs))
        for batch in batches:
            costs, audits, illegal, edits = [], [], [], []
            for parts in batch.column(1).to_pylist():
                cost, audit, wrong = solve("".join(p["symbols"] for p in parts))
                costs.append(cost)
                audits.append(audit)
                illegal.append(wrong)
                edits.append([{"row": r, "edit": e, "role": role} for r, e, role in _edit_list(audit, parts)])
            kind = pa.list_(pa.struct([("row", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))
            yield pa.record_batch(
                [batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(illegal, pa.int64()), pa.array(edits, kind)],
                names=["id", "cost", "audit", "illegal", "edits"],
            )

    solved = segments.groupBy("id").agg(whole.alias("parts")).mapInArrow(
        repair, f"id bigint, cost bigint, audit string, illegal bigint, edits {_EDITS}"
    )
    solved = materialize(solved, "repairs")
    known = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("id").agg(
        F.coalesce(known, F.lit(0)).alias("gaps"),
        *(F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    edits = solved.select("id", F.posexplode("edits").alias("place", "e")).select("id", "place", "e.edit", "e.row", F.col("e.role").alias("new"))
    kept = edits.where("edit <> 'D'").join(rows.select("row", "role", "text"), "row", "left")
    return Repair(
        counts.join(solved.drop("edits"), "id").select("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        kept.select("id", "place", "edit", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``id, sha256`` of each conversation's lines ``role:text``, joined by newlines.

    Rows are hashed as they stream by in order, so a long conversation takes no more memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                line = f"{role}:{text}".encode()
                if state is not None and key == current:
                    state.update(b"\n" + line)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256(line)
            yield _digests(done)
        if state is not None:
            yield _digests([(current, state.hexdigest())])

    ordered = turns.repartition("id").sortWithinPartitions("id", "place")
    return ordered.select("id", "role", "text").mapInArrow(digest, "id bigint, sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    keys, values = zip(*rows) if rows else ((), ())
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(values, pa.string())], names=["id", "sha256"])
