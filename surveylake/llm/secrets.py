"""Secret scans: named credential patterns, and random-looking strings found by their entropy.

Patterns catch what announces itself (``password = ...``, ``AKIA...``, long hexadecimal runs). The entropy scan catches
the rest: over every run of one character class it slides a window, keeps the window's Shannon entropy from incremental
character counts, and reports the stretches where it is as high as in random strings. An allow-list suppresses stretches
of known harmless forms.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Named patterns by kind: the expression, the group whose length counts, and the least length that makes a secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # A run of fewer than 24 can be no secret and overlaps no other, so the expression asks for the length itself.
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}


@dataclass(frozen=True)
class EntropyClass:
    """A character class whose runs are scanned: a window of ``window`` characters with ``bits`` or more is a secret."""

    kind: str
    run: re.Pattern
    window: int
    bits: float


#: Every run of an entropy class lies within one of these, and most texts have few.
_LONG_RUN = re.compile(r"[0-9A-Za-z+/_-]{20,}")

#: Each alphabet's entropy is its own: random keys of lower-case letters and digits seldom reach what mixed case does. The
#: bits are such that of random strings as long as the window few fall short. Lower-case hexadecimal is left to its pattern.
ENTROPY_CLASSES = (
    EntropyClass("entropy_hex", re.compile(r"(?<![0-9A-Za-z+/_-])[0-9A-F]{24,}(?![0-9A-Za-z+/_-])"), 24, 3.1),
    EntropyClass(
        "entropy_lower", re.compile(r"(?<![0-9A-Za-z])(?![0-9a-f]+(?![0-9A-Za-z]))[0-9a-z]{20,}(?![0-9A-Za-z])"), 20, 3.4
    ),
    EntropyClass(
        "entropy_upper", re.compile(r"(?<![0-9A-Za-z])(?![0-9A-F]+(?![0-9A-Za-z]))[0-9A-Z]{20,}(?![0-9A-Za-z])"), 20, 3.35
    ),
    EntropyClass(
        "entropy_mixed", re.compile(r"(?<![0-9A-Za-z])(?=[0-9A-Z]*[a-z])(?=[0-9a-z]*[A-Z])[0-9A-Za-z]{20,}"), 20, 3.65
    ),
    EntropyClass(
        "entropy_base64",
        re.compile(
            r"(?<![0-9A-Za-z+/_-])(?=[0-9A-Za-z]*[+/_-])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[0-9A-Za-z+/_-]{20,}"
        ),
        20,
        3.7,
    ),
)

#: Harmless strings that look random: identifiers of the UUID form, runs without a digit (long words, paths, names), and
#: words and numbers joined by capitals or separators (a capitalized word needs three letters).
ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"[^0-9]*"),
    re.compile(r"(?=[0-9a-z]*[A-Z+/_-])(?=[0-9A-Z]*[a-z+/_-])([+/_-]|[A-Z]{2,}+|[A-Z]?[a-z]{2,}+|[0-9]++)+"),
)

KINDS = (*PATTERNS, *(c.kind for c in ENTROPY_CLASSES))

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def entropy_spans(run: str, window: int, bits: float) -> list[tuple[int, int]]:
    """The maximal stretches of ``run`` covered by windows whose Shannon entropy is ``bits`` or more.

    The sum of c·log2(c) over the window's character counts changes by two terms for each step of the window.
    """
    if len(run) < window:
        return []
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    most = window * (math.log2(window) - bits) + 1e-9  # the entropy is high enough while the sum is at most this
    counts = dict.fromkeys(run, 0)
    total, spans = 0.0, []
    for at, char in enumerate(run):
        if at >= window:
            gone = run[at - window]
            total -= weight[counts[gone]]
            counts[gone] -= 1
            total += weight[counts[gone]]
        total -= weight[counts[char]]
        counts[char] += 1
        total += weight[counts[char]]
        if at >= window - 1 and total <= most:
            start = at - window + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], at + 1)
            else:
                spans.append((start, at + 1))
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start, then kind as in ``KINDS``.

    Matches of one pattern don't overlap; spans of different kinds may.
    """
    found = [
        (kind, *match.span())
        for kind, (pattern, group, least) in PATTERNS.items()
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    runs = (
        (each, match)
        for long in _LONG_RUN.finditer(text)
        for each in ENTROPY_CLASSES
        for match in each.run.finditer(text, *long.span())
    )
    for each, match in runs:
        run = match[0]
        if not any(allowed.fullmatch(run) for allowed in ALLOWED):
            found += [
                (each.kind, match.start() + start, match.start() + end) for start, end in entropy_spans(run, each.window, each.bits)
            ]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@F.arrow_udf(SPANS)
def _secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for texts in batches:
        yield pa.array(
            [
                [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text.as_py() or "")]
                for text in texts
            ],
            kind,
        )


def secret_spans(text: Column | str) -> Column:
    """The secrets of a text column as an array of ``kind, start, end`` structs; null has none."""
    return _secret_spans(text)


@F.arrow_udf(T.StringType())
def _redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([None if (text := each.as_py()) is None else redact_text(text) for each in texts], pa.string())


def redact_text(text: str, mark: str = "[SECRET]") -> str:
    """The text with each stretch covered by secrets replaced by ``mark``."""
    kept, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact(text: Column | str) -> Column:
    """A text column with its secrets replaced by a mark; null stays null, texts without secrets stay as they are."""
    return _redacted(text)
