"""Dictionary pattern preparation for Java regular expressions.

Java evaluates a look-behind with unbounded wildcards only within a computed
maximum length, and with two ``.*`` inside one look-behind it silently matches
nothing.  When only "does the pattern occur anywhere" matters, a *leading*
positive look-behind ``(?<=A)B`` occurs in a text exactly when ``AB`` does: a match
of ``A`` ending where ``B`` starts is a match of ``AB``.  So such patterns are
rewritten to ``(?:A)(?:B)``, which keeps their meaning at any text length.  In every
other look-behind, open-ended repeats get an upper bound of ``LONGEST_REPEAT``, with which
Java looks back far enough.  The rest is left exactly as written (spaces included).

Most dictionary patterns are plain texts, character classes and repeats.  These have a
``linear_form`` for Arrow's expressions, which read a text once instead of trying every
alternative at every character.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc

# Two nested repeats of this length still fit Java's count of characters.
LONGEST_REPEAT = 30_000

_TOKEN = re.compile(
    r"""\\Q.*?(?:\\E|\Z) | \\.                                            # quoted text, escapes
      | \[\^?\]?(?:\\.|\[(?:\\.|[^\]\\])*\]|[^\]\\])*\]                   # character classes
      | \(\?<[=!] | \(\?? | \)                                           # groups
      | (?P<open>\*|\+|\{\d+,\})(?P<how>[?+]?) | (?:\?|\{\d+(?:,\d+)?\})[?+]?  # repeats
      | .""",
    re.S | re.X,
)


def bounded_look_behinds(pattern: str) -> str:
    """``pattern`` with an upper bound for each open-ended repeat inside a look-behind."""
    behind, out = [False], []
    for token in _TOKEN.finditer(pattern):
        text = token[0]
        if text.startswith("("):
            behind.append(behind[-1] or text in ("(?<=", "(?<!"))
        elif text == ")" and len(behind) > 1:
            behind.pop()
        elif token["open"] and behind[-1]:
            least = {"*": "0", "+": "1"}.get(token["open"], token["open"][1:-2])
            text = f"{{{least},{LONGEST_REPEAT}}}{token['how']}"
        out.append(text)
    return "".join(out)


def _group_end(pattern: str, start: int) -> int | None:
    """Index of the ``)`` closing the group opened at ``start``, or None."""
    depth = 0
    in_class = 0
    i = start
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if pattern.startswith("\\Q", i):
                return None
            i += 2
            continue
        if in_class:
            if ch == "[":
                in_class += 1
            elif ch == "]":
                in_class -= 1
        elif ch == "[":
            in_class = 1
            if pattern.startswith("[]", i) or pattern.startswith("[^]", i):
                i += 2 if pattern[i + 1] == "]" else 3
                continue
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                return i
        i += 1
    return None


def _has_top_level_alternation(pattern: str) -> bool:
    depth = 0
    in_class = 0
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        if in_class:
            if ch == "[":
                in_class += 1
            elif ch == "]":
                in_class -= 1
        elif ch == "[":
            in_class = 1
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "|" and depth == 0:
            return True
        i += 1
    return False


def occurrence_form(pattern: str) -> str:
    """A pattern that occurs in a text exactly when ``pattern`` does, safe for Java.

    A leading positive look-behind followed by an alternation-free rest becomes a plain
    sequence; all other look-behinds only get bounds.
    """
    if pattern is None:
        return None
    if pattern.startswith("(?<="):
        end = _group_end(pattern, 0)
        if end is not None and not _has_top_level_alternation(pattern[end + 1 :]):
            return f"(?:{bounded_look_behinds(pattern[4:end])})(?:{bounded_look_behinds(pattern[end + 1 :])})"
    return bounded_look_behinds(pattern)


def any_of(patterns: list[str]) -> str:
    """One expression that occurs in a text exactly when one of ``patterns`` does."""
    return "|".join(f"(?:{occurrence_form(p)})" for p in patterns)


_PLAIN_CLASS = r"[^\]\[\\&^]+"
_LINEAR_TOKEN = re.compile(
    rf"""\A\(\?<!\[(?P<not_before>{_PLAIN_CLASS})\]\)              # at the start: none of these before it
      | \(\?!\[(?P<not_after>{_PLAIN_CLASS})\]\)(?=\)*\Z)         # at the end: none of these after it
      | (?P<any>\.) | \[\^?{_PLAIN_CLASS}\] | \(\?: | \) | \|
      | (?:[?*+]|\{{\d+(?:,\d*)?\}})\??(?![?*+{{])                  # repeats, but not possessive ones
      | [^\\^$.|?*+()\[\]{{}}]""",
    re.X,
)


def _linear_token(token: re.Match) -> str:
    if token["not_before"]:
        return rf"(?:\A|[^{token['not_before']}])"
    if token["not_after"]:
        return rf"(?:[^{token['not_after']}]|\z)"
    return r"[^\n\r\x{85}\x{2028}\x{2029}]" if token["any"] else token[0]  # what Java's dot matches


def linear_form(patterns: list[str]) -> str | None:
    """An expression for ``pyarrow.compute.match_substring_regex`` that occurs in a text exactly when
    one of ``patterns`` does in Java; None if one of them needs Java."""
    forms = [occurrence_form(p) for p in patterns]
    if any(_LINEAR_TOKEN.sub("", f) for f in forms):
        return None
    merged = "|".join(f"(?:{_LINEAR_TOKEN.sub(_linear_token, f)})" for f in forms)
    try:
        pc.match_substring_regex(pa.array([""]), merged)
    except pa.ArrowInvalid:  # such as more repeats than it allows
        return None
    return merged
