"""Extract assignments from text that may mix source code, configuration syntax and prose.

Quotes cannot be matched across a whole document because prose contains unpaired apostrophes.
Instead, the lexer searches for an assignment target and operator, and tokenizes only from there
to the end of the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Term(NamedTuple):
    """One component of an assigned value, identified by its offsets in the text.

    ``kind`` is ``string`` (quoted), ``reference`` (such as ``${name}``) or ``bare`` (unquoted).
    A bare term is a variable in source code and a literal in a configuration file.
    """

    kind: str
    start: int
    end: int


class Assignment(NamedTuple):
    """An assignment of the concatenated ``terms`` to each of ``names``."""

    names: tuple[str, ...]
    terms: tuple[Term, ...]


_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      \b(?:key|name)=["'](?P<attribute>{_NAME})["']\s++value=    # <add key="name" value=
    | \bname:[ ]++(?P<entry>{_NAME})\s++value:                   # a YAML list of variables
    | <(?P<element>{_NAME})>(?=[^<>\s]++</)                      # <name>value</name>
    | (?:\#define|\bENV)[ \t]++(?P<macro>{_NAME})(?=[ \t])
    | \b(?:define|put|putenv|set|setProperty|setdefault|setenv)\(["'](?P<setting>{_NAME})["'],
    | (?<![\w.-])[.-]*+(?P<variable>{_NAME})["']?\]?[ \t]*+      # name, "name", map["name"]
      (?: :[ ]?&?[A-Za-z][\w\[\]]*+[ ]=(?!=)                     # name: type =
        | := | => | =(?!=) | :(?![:/]) )
    """,
    re.VERBOSE | re.ASCII,
)
_ANCHOR = re.compile(r"[ \t]*+&(\w++)(?=[ \t])")
_CHAINED_TARGET = re.compile(rf"[ \t]*+({_NAME})[ \t]++=(?!=)", re.ASCII)
_TERM = re.compile(
    r"""[ \t]*+(?:\(\s*+)?(?:
      [bfru]{0,2}(?: \"\"\"(?P<long>(?:[^"]|"(?!""))*+)\"\"\"
                   | "(?P<double>(?:[^"\\\n]|\\.)*+)"
                   | '(?P<single>(?:[^'\\\n]|\\.)*+)'
                   | `(?P<template>[^`\n]*+)` )
    | (?:\$\{|\$|\*)(?P<reference>[A-Za-z_][\w.]*+)\}?
    | (?P<bare>[^\s"'`,;&<>()\[\]{}]++)(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
# A concatenation operator, or implicit concatenation between strings or before a shell variable.
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[ ]*+["'$])|\|\|)\s*+|[ \t]++(?=["'])|(?=\$)"""
)
_INTERPOLATION = re.compile(
    r"[$#]?\{\{?[ ]?([A-Za-z_][\w.]*+)[ ]?\}?\}|(?<=\")\$(\w++)$"
)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in order. Computed values, such as calls, have no terms."""
    position = 0
    while target_match := _ASSIGNMENT_TARGET.search(text, position):
        names = [target_match[target_match.lastgroup]]
        position = target_match.end()
        while alias := _CHAINED_TARGET.match(text, position) or _ANCHOR.match(
            text, position
        ):
            names.append(alias[1])
            position = alias.end()
        terms, position = _parse_value(text, position)
        yield Assignment(tuple(names), tuple(terms))
        for term in terms:
            if term.kind == "string":
                yield from _parse_embedded_assignments(text, term)


def _parse_embedded_assignments(text: str, term: Term) -> Iterator[Assignment]:
    """Yield assignments embedded in a string literal, such as a connection string."""
    for names, terms in parse_assignments(text[term.start : term.end]):
        shifted = (
            Term(kind, term.start + start, term.start + end)
            for kind, start, end in terms
        )
        yield Assignment(names, tuple(shifted))


def _parse_value(text: str, position: int) -> tuple[list[Term], int]:
    """Parse the value starting at ``position`` and return its terms and end offset."""
    terms, term_start = [], position
    while token := _TERM.match(text, term_start):
        kind, position = token.lastgroup, token.end()
        if kind == "call":
            # Rewind to rescan the function name, since the call may itself set a value.
            return terms, max(
                term_start, *(text.rfind(op, term_start, position) for op in "=:")
            )
        if kind in ("reference", "bare"):
            terms.append(Term(kind, *token.span(kind)))
        else:
            terms.extend(_parse_string_terms(text, *token.span(kind)))
        if not (concat_match := _CONCAT_OPERATOR.match(text, position)):
            break
        term_start = concat_match.end()
    return terms, position


def _parse_string_terms(text: str, start: int, end: int) -> Iterator[Term]:
    for variable in _INTERPOLATION.finditer(text, start, end):
        if start < variable.start():
            yield Term("string", start, variable.start())
        yield Term("reference", *variable.span(variable.lastindex))
        start = variable.end()
    if start < end:
        yield Term("string", start, end)
