"""Shared utilities for the secret and PII scanners: spans, redaction and reporting."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skylift.llm.corpus import bounded_sample

FINDING_FIELDS = """
    findings array<struct<kind: string, start: long, end: long, by_rule: boolean>>, redacted string
"""

_PROSE_SAMPLE_SIZE = 1000
_PROSE_CHARACTERS = 400
_DEFAULT_PROSE = (
    "The notes below were kept for the team, and most of them are still of some use."
)


class Finding(NamedTuple):
    """An end-exclusive span of code points, detected by either a rule or a model."""

    kind: str
    start: int
    end: int
    by_rule: bool


def one_byte_each(text: str) -> bytes:
    """Encode as Latin-1 so byte and code point offsets match. Unencodable characters become "?"."""
    return text.encode("latin-1", "replace")


def filter_matching_texts(texts: pa.Array, pattern: str) -> dict[int, str]:
    """Return texts matching ``pattern`` by row index. Arrow's scan is far cheaper than Python's."""
    indices = np.flatnonzero(pc.match_substring_regex(texts, pattern))
    return dict(zip(indices.tolist(), texts.take(indices).to_pylist()))


def redact(
    text: str, findings: Iterable[Finding], get_placeholder: Callable[[str], str]
) -> str:
    """Replace each finding with its kind's placeholder. Overlapping findings share the first one's."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding.start, -finding.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], get_placeholder(kind)]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_and_redact(
    texts: pa.Array,
    prefilter_pattern: str,
    detect: Callable[[list[bytes]], list[list[Finding]]],
    get_placeholder: Callable[[str], str],
) -> tuple[list[list[Finding]], list[str | None]]:
    """Compute ``FINDING_FIELDS`` for all texts, scanning only those matching ``prefilter_pattern``."""
    findings = [[]] * len(texts)
    redacted = [None] * len(texts)
    candidates = filter_matching_texts(texts, prefilter_pattern)
    results = detect([one_byte_each(text) for text in candidates.values()])
    for (row, text), row_findings in zip(candidates.items(), results, strict=True):
        if row_findings:
            findings[row], redacted[row] = row_findings, redact(
                text, row_findings, get_placeholder
            )
    return findings, redacted


def build_findings_report(scanned: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Report each document's rule findings (counts by kind and a digest) and all spans as text."""

    def serialise_spans(findings_expr: str) -> str:
        spans = (
            f"transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({spans}, ',')"

    count_exprs = (
        f"CAST(size(filter(findings, f -> f.by_rule AND f.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in rule_kinds
    )
    return scanned.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialise_spans('filter(findings, f -> f.by_rule)')}, 256) AS base_sha256",
        f"{serialise_spans('findings')} AS spans",
    )


class ProseSampler:
    """A seeded sampler of corpus words, used as context for synthetic examples."""

    def __init__(self, passages: Iterable[str]) -> None:
        self.random = random.Random(0)
        words = (
            word
            for passage in sorted([*passages, _DEFAULT_PROSE])
            for word in passage.split()
        )
        self._words = [
            w for w in words if len(w) <= 24 and not any(c in "0123456789@=" for c in w)
        ]
        self._plain = [
            word.lower() for word in self._words if word.isascii() and word.isalpha()
        ]

    @classmethod
    def of(cls, docs: DataFrame) -> ProseSampler:
        """Build a sampler from one short passage per document, using up to 1,000 documents."""
        sample = bounded_sample(
            docs.select("doc_id", "text"), _PROSE_SAMPLE_SIZE, "doc_id"
        )
        start = f"1 + pmod(hash(text), greatest(length(text) - {_PROSE_CHARACTERS}, 1))"
        passages = sample.selectExpr(
            f"substring(text, {start}, {_PROSE_CHARACTERS})"
        ).dropna()
        return cls(passage for (passage,) in passages.collect())

    def phrase(self, max_words: int = 5) -> str:
        """Return zero to ``max_words`` consecutive words, including their punctuation."""
        start = self.random.randrange(len(self._words))
        return " ".join(self._words[start : start + self.random.randint(0, max_words)])

    def word(self) -> str:
        """Return a random word of lowercase ASCII letters."""
        return self.random.choice(self._plain)

    def pick(self, *options: str) -> str:
        return self.random.choice(options)

    def noise(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        """Return a random string of characters from ``alphabet``."""
        length = self.random.randint(min_length, max_length or min_length)
        return "".join(self.random.choices(alphabet, k=length))

    def digits(self, template: str) -> str:
        """Replace each "#" in ``template`` with a random digit."""
        return "".join(self.noise("0123456789", 1) if c == "#" else c for c in template)
