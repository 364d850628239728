"""Propagate constants through assignments and score literals by the names they flow into."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from fitloom.llm.secret_scan.lexer import Assignment, parse_assignments

# Confidence that a name containing these words, in this order, is assigned a credential.
SENSITIVE_NAME_WEIGHTS = {
    "access key": 1.0,
    "api key": 1.0,
    "auth": 0.7,
    "authorization": 0.8,
    "credential": 0.9,
    "encryption key": 1.0,
    "pass": 0.7,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "private key": 1.0,
    "pwd": 0.8,
    "secret": 1.0,
    "signing key": 1.0,
    "token": 0.9,
}
# Suffixes of names that hold only metadata about a credential, such as ``password_file``.
METADATA_SUFFIXES = frozenset(
    "count dir endpoint env error expiry field file format header hint id label length message "
    "method mode name path pattern policy prompt regex size timeout type uri url user".split()
)

_PLACEHOLDER = re.compile(
    r"change.?me|example|placeholder|redacted|^your[ _-]|^(?:none|null|true|false|password)$"
    r"|^<.*>$|^x+$|^\*+$",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLAIN_WORDS = re.compile(r"(?:[^\W\d]|[\s.,:!?'-])*+")
_NAME_PATTERNS = [
    (re.compile(rf"\b{words.replace(' ', ' ?')}s?\b"), weight)
    for words, weight in SENSITIVE_NAME_WEIGHTS.items()
]
# Length and distinct character count at which the plausibility score saturates.
_FULL_LENGTH, _FULL_VARIETY = 10, 5


@dataclass
class _Constant:
    """Summary of a value, which is never built since concatenation could grow it exponentially."""

    length: int = 0
    characters: set[str] = field(default_factory=set)
    looks_made_up: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[_Constant] = field(default_factory=list)
    score: float = 0.0
    target: str = ""

    def add_literal(self, value: str, start: int, is_quoted: bool) -> None:
        if _PLACEHOLDER.search(value):
            return
        # Treat plain words as prose if they contain spaces, or as a variable name if unquoted.
        is_plain = _PLAIN_WORDS.fullmatch(value) and (" " in value or not is_quoted)
        self.literals.append((start, start + len(value)))
        self._grow(len(value), set(value), not is_plain)

    def add_constant(self, source: _Constant) -> None:
        self.sources.append(source)
        self._grow(source.length, source.characters, source.looks_made_up)

    def plausibility(self) -> float:
        """Score how closely the value resembles a credential, from 0 to 1."""
        diversity = min(len(self.characters) / _FULL_VARIETY, 1)
        return (
            self.length
            / _FULL_LENGTH
            * diversity
            * (1.0 if self.looks_made_up else 0.4)
        )

    def _grow(self, length: int, characters: set[str], is_secret_like: bool) -> None:
        self.length = min(self.length + length, _FULL_LENGTH)
        self.characters |= characters
        self.looks_made_up |= is_secret_like


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or config key holds a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_SUFFIXES:
        return 0.0
    normalized_name = " ".join(words)
    weights = (
        weight for pattern, weight in _NAME_PATTERNS if pattern.search(normalized_name)
    )
    return max(weights, default=0.0)


def score_literals(text: str) -> list[tuple[int, int, str, float]]:
    """Return (start, end, target name, score) for each literal that flows into a sensitive name.

    A variable reference resolves to its most recent preceding assignment.
    """
    bindings: dict[str, _Constant] = {}
    constants = []
    for assignment in parse_assignments(text):
        constants.append(_fold_constants(text, assignment, bindings))
        bindings.update(dict.fromkeys(assignment.names, constants[-1]))

    # Definitions precede their uses, so one backward pass propagates scores to all source literals.
    findings = []
    for constant in reversed(constants):
        for source in constant.sources:
            if constant.score > source.score:
                source.score, source.target = constant.score, constant.target
        if constant.score:
            findings += [
                (*span, constant.target, constant.score) for span in constant.literals
            ]
    return findings


def _fold_constants(
    text: str, assignment: Assignment, bindings: dict[str, _Constant]
) -> _Constant:
    constant = _Constant()
    for kind, start, end in assignment.terms:
        value = text[start:end]
        if kind != "string" and value in bindings:
            constant.add_constant(bindings[value])
        elif kind != "reference":
            constant.add_literal(value, start, kind == "string")
    weight, constant.target = max(
        (score_name_sensitivity(name), name) for name in assignment.names
    )
    constant.score = weight * constant.plausibility()
    return constant
