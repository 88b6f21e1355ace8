"""Conversation repair against a plain search over all edits.  All chat turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from hammerprice.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, row int"  # the last two only clash with names in use


def _cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str, list[str]]:
    """Cheapest first over (cost, audit), with the repaired rows spelled out."""
    waiting = [(0, "", 0, "", ())]
    while waiting:
        cost, audit, done, initials, out = heapq.heappop(waiting)
        if done == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, [f"{role}:{text}" for role, text in out]
        if not re.fullmatch("s?(ua)*u?", initials) or len(audit) > 2 * len(rows) + 2:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", done, initials + role[0], (*out, (role, ""))))
        if done < len(rows):
            role, text, fault = rows[done]
            heapq.heappush(waiting, (cost + 3, audit + "D", done + 1, initials, out))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(waiting, (more, audit + "K", done + 1, initials + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (more + 2, audit + "R", done + 1, initials + new[0], (*out, (new, text))))
    raise AssertionError


def _faults(rows: list[tuple[str, str]]) -> list[tuple[str, str, str | None]]:
    out, seen = [], set()
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def _check(spark, conversations: dict[int, list[tuple]]) -> None:
    rows = [(c, *r, "x", 0) for c, part in conversations.items() for r in part]
    random.Random(0).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = {r.id: r for r in found.report.collect()}
    digests = dict(conversation_digests(found.turns).collect())
    assert report.keys() == conversations.keys()
    for c, part in conversations.items():
        ordered = sorted(part, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", " " if r[2] is None else r[2]))
        marked = _faults([(role or " ", " " if text is None else text) for _, role, text in ordered])
        cost, audit, lines = _cheapest(marked)
        r = report[c]
        assert (r.cost, r.audit) == (cost, audit)
        assert digests.get(c) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        assert [r.blank, r.duplicate, r.truncated] == [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(marked, marked[1:])
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
        turns = [t for t, _, _ in part if t is not None]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)


def test_equals_search_over_all_edits(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Hi.", "Well", "So?", "", None, "Fine! \n", "ok"]
    conversations = {
        c: [(rng.choice([None, *range(9)]), rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randint(1, 6))]
        for c in range(150)
    }
    _check(spark, conversations)


def test_long_conversation_spans_partitions(spark):
    talk = [(k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(2000)]
    del talk[700]
    found = repair_conversations(spark.createDataFrame([(1, *r, "x", 0) for r in talk], SCHEMA))
    report = found.report.collect()
    assert [(r.gaps, r.illegal, r.cost, len(r.audit)) for r in report] == [(1, 1, 2, 2000)]
    assert found.turns.count() == 2000 and report[0].audit.count("I") == 1


def test_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.report.count() == found.turns.count() == conversation_digests(found.turns).count() == 0
