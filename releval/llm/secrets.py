"""Find credentials in texts.

Each kind of secret is announced by a literal: a keyword such as ``token``, the
prefix of an access key, or sixteen hexadecimal digits in a row.  An
Aho-Corasick automaton finds all literals in one pass over the text, and a
kind's regular expression is tried only where one of its literals starts.
Tokens that embed a checksum (GitHub and npm) count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def crc32_suffix_holds(match: re.Match[bytes]) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of the
    characters between its prefix and them."""
    body, suffix = match[1][:-6], match[1][-6:]
    value = 0
    for digit in suffix:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body)


@dataclass(frozen=True)
class SecretKind:
    """``literals`` are how every match of ``pattern`` starts, in lower case;
    with ``digits``, the literals are runs of hexadecimal digits, each digit
    written as 0.  ``holds`` decides whether a match is a secret."""

    name: str
    literals: tuple[str, ...]
    pattern: re.Pattern[bytes]
    holds: Callable[[re.Match[bytes]], bool]
    digits: bool = False


KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[2]) >= 12,
    ),
    SecretKind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    SecretKind("hex", ("0" * 16,), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 16, digits=True),
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
        crc32_suffix_holds,
    ),
    SecretKind("npm", ("npm_",), re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc32_suffix_holds),
)
BASE_KINDS = ("assign", "access", "hex")

_HEX_AS_ZERO = bytes(0x30 if chr(c) in "0123456789abcdef" else 0x20 for c in range(256))


class SecretScanner:
    """Scans one text at a time; build one per task."""

    def __init__(self, kinds: tuple[SecretKind, ...] = KINDS) -> None:
        self.kinds = kinds
        self.automata = []
        for digits in (False, True):
            automaton = ahocorasick.Automaton()
            for i, kind in enumerate(kinds):
                for literal in kind.literals if kind.digits == digits else ():
                    automaton.add_word(literal, (i, len(literal)))
            if len(automaton):
                automaton.make_automaton()
                self.automata.append((digits, automaton))

    def __call__(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, end exclusive, by start and then
        by the order of the kinds.  Matches of one kind never overlap: the
        leftmost wins, also when it then turns out not to be a secret."""
        if not text:
            return []
        # One byte per code point, so that offsets stay those of the text; no
        # pattern can match the question mark that stands for the others.
        raw = text.encode("ascii", "replace")
        after = [0] * len(self.kinds)
        found = []
        for digits, automaton in self.automata:
            view = (raw.translate(_HEX_AS_ZERO) if digits else raw.lower()).decode("ascii")
            for last, (i, length) in automaton.iter(view):
                start = last - length + 1
                if start < after[i]:
                    continue
                match = self.kinds[i].pattern.match(raw, start)
                if match:
                    after[i] = match.end()
                    if self.kinds[i].holds(match):
                        found.append((start, i, match.end()))
        return [(self.kinds[i].name, start, end) for start, i, end in sorted(found)]


@F.pandas_udf(SPANS)
def secret_spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """All secrets of each text as an array of (kind, start, end)."""
    scan = SecretScanner()
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scan(t)] for t in batch], dtype=object)


@F.pandas_udf(T.StringType())
def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text with its secrets replaced by ``[kind]``; overlapping secrets
    are replaced together.  A text without secrets stays as it is."""
    scan = SecretScanner()
    for batch in texts:
        yield pd.Series([_redact(t, scan(t)) for t in batch], dtype=object)


def _redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets in its texts.

    A null or empty text has none (an empty array).  Every row keeps its other
    columns and its place; a column already called ``into`` is replaced.
    """
    return docs.withColumn(into, secret_spans(F.col(f"`{text}`")))


def span_list(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas; of ``kinds`` only, if given."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
