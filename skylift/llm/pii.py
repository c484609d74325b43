"""Detect PII with regex rules and a semi-Markov conditional random field (CRF).

Rule matches are always reported. The CRF scores every candidate span using span-level features,
such as its pattern, its checksum and the preceding words, and predicts boundaries and kinds
jointly. It adds what the rules miss: local phone numbers, obfuscated email addresses, social
security numbers, names with titles and street addresses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.llm.arrays import run_offsets
from skylift.llm.corpus import bounded_sample, read_documents, sample_texts
from skylift.llm.findings import (
    FINDING_FIELDS,
    Finding,
    ProseSampler,
    scan_and_redact,
    build_findings_report,
    one_byte_each,
    filter_matching_texts,
)
from skylift.llm.pii_examples import AnnotatedText, generate_examples, passes_luhn
from skylift.llm.semi_crf import Segments, SemiCrf, fit_semi_crf
from skylift.llm.span_features import PREFILTER_PATTERN, Tokens
from skylift.llm.tasks import Batches, annotate, iter_text_slices
from skylift.session import materialize

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "person", "address")
MAX_EXAMPLE_LENGTH = 200

_EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
# Words with a digit or an "@", with up to three other words between them and on either side.
_PASSAGE_PATTERN = regex.compile(
    r"(?<!\S)(?:[^\s\d@]++ ){0,3}(?:[^\s\d@]*+[\d@]\S*+(?: [^\s\d@]++(?!\S)){0,3} ?)+"
)


def _extract_digits(match: bytes) -> str:
    return regex.sub(rb"[^0-9]+", b"", match).decode()


def _is_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(match: bytes) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


# The pattern and validator for each kind. If a run of characters fails to start a match, so would
# any part of it; (*SKIP) skips the run and keeps the search linear.
RULES = {
    "email": (
        regex.compile(
            rb"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        lambda match: True,
    ),
    "ip": (regex.compile(rb"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(rb"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (
        regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_rule_matches(text: bytes) -> list[Finding]:
    """Return the leftmost non-overlapping matches of each kind that pass its validator."""
    return [
        Finding(kind, *match.span(), True)
        for kind, (pattern, is_valid) in RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _merge_rule_findings(text: bytes, learned: list[Finding]) -> list[Finding]:
    """Merge rule matches with the CRF findings they don't fully cover, sorted by kind and start."""
    findings = find_rule_matches(text)
    covered = np.zeros(len(text), bool)
    for finding in findings:
        covered[finding.start : finding.end] = True
    findings += [
        finding for finding in learned if not covered[finding.start : finding.end].all()
    ]
    return sorted(
        findings, key=lambda finding: (PII_KINDS.index(finding.kind), *finding[1:])
    )


@dataclass(frozen=True)
class PiiModel:
    """A trained semi-Markov CRF whose label ``i`` maps to ``PII_KINDS[i - 1]``."""

    field: SemiCrf

    def entities(self, texts: Sequence[bytes]) -> list[list[Finding]]:
        """Return the entities in each text's highest-scoring segmentation."""
        tokens = Tokens(texts)
        findings = [[] for _ in texts]
        candidates = (
            entity
            for block in tokens.segments()
            for entity in self.field.promising(block)
        )
        for start, end, label in self.field.best_segmentation(candidates):
            row = tokens.owners[start]
            span = (
                np.array([tokens.starts[start], tokens.ends[end - 1]])
                - tokens.text_starts[row]
            )
            findings[row].append(Finding(PII_KINDS[label - 1], *span.tolist(), False))
        return findings

    def find(self, texts: Sequence[bytes]) -> list[list[Finding]]:
        return list(map(_merge_rule_findings, texts, self.entities(texts)))


def _examples_to_table(examples: Iterator[AnnotatedText]) -> pa.Table:
    rows = [{"text": text, "spans": spans} for text, spans in examples]
    return pa.Table.from_pylist(
        rows, pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})
    )


def bootstrap_examples(
    docs: DataFrame, *, examples_per_kind: int = 400, max_documents: int = 10_000
) -> DataFrame:
    """Build annotated training examples for an unlabelled corpus.

    The rules annotate the passages around numbers and addresses in at most ``max_documents``
    documents. Synthetic values of every kind, and non-PII numbers, are embedded in words sampled
    from the corpus.
    """

    def annotate_passages(batches: Batches) -> Batches:
        for texts in iter_text_slices(batches):
            matching = filter_matching_texts(texts, "[0-9@]").values()
            passages = (
                passage
                for text in matching
                for passage in _PASSAGE_PATTERN.findall(text)
            )
            annotated = (
                (p, [f[:3] for f in find_rule_matches(one_byte_each(p))])
                for p in passages
            )
            yield from _examples_to_table(annotated).to_batches()

    sample = sample_texts(docs, docs.select("doc_id").distinct(), max_documents).select(
        "text"
    )
    synthetic = _examples_to_table(
        generate_examples(ProseSampler.of(docs), examples_per_kind)
    )
    passages = sample.mapInArrow(annotate_passages, _EXAMPLE_SCHEMA)
    return passages.union(docs.sparkSession.createDataFrame(synthetic))


def train_crf(examples: Sequence[AnnotatedText]) -> SemiCrf:
    """Fit the CRF on the examples whose spans are all candidates and don't overlap."""
    tokens = Tokens([one_byte_each(text) for text, _ in examples])
    blocks = [vars(block).values() for block in tokens.segments()]
    if not blocks:
        raise ValueError("No example contains a candidate span")
    segments = Segments(*map(np.concatenate, zip(*blocks)))
    example_idx = tokens.owners[segments.starts]
    ends = segments.starts + segments.lengths
    # Segments are sorted by start and then by end, and so are these keys.
    keys = tokens.starts[segments.starts] << 32 | tokens.ends[ends - 1]

    labels = np.zeros(len(keys), np.int64)
    is_valid = np.ones(len(examples), bool)
    for row, (_, spans) in enumerate(examples):
        text_start, prev_end = tokens.text_starts[row], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            key = text_start + start << 32 | text_start + end
            segment_idx = min(np.searchsorted(keys, key), len(keys) - 1)
            if keys[segment_idx] == key and start >= prev_end:
                labels[segment_idx], prev_end = PII_KINDS.index(kind) + 1, end
            else:
                is_valid[row] = False

    rows = np.flatnonzero(is_valid[example_idx])
    segments = segments[rows]
    offsets = run_offsets(example_idx[rows])
    starts = segments.starts - np.repeat(
        segments.starts[offsets[:-1]], np.diff(offsets)
    )
    relative_segments = Segments(starts, segments.lengths, segments.features)
    return fit_semi_crf(relative_segments, offsets, labels[rows], len(PII_KINDS))


def fit_pii_model(examples: DataFrame, *, max_examples: int = 8000) -> PiiModel:
    """Train on at most ``max_examples`` distinct passages with ``text`` and ``spans``.

    A valid span has a ``kind`` in ``PII_KINDS``, and ``start`` < ``end`` in code points. Passages
    that are null, are longer than ``MAX_EXAMPLE_LENGTH`` or have an invalid span are ignored.
    """
    span_is_valid = (
        f"coalesce(span.kind IN {PII_KINDS} AND span.start < span.end, false)"
    )
    valid_df = examples.select("text", "spans").filter(
        F.length("text") <= MAX_EXAMPLE_LENGTH
    )
    valid_df = materialize(
        valid_df.filter(f"forall(spans, span -> {span_is_valid})").distinct()
    )
    rows = bounded_sample(valid_df, max_examples, "text", "spans").collect()
    return PiiModel(
        train_crf([(text, list(map(tuple, spans))) for text, spans in rows])
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``findings`` and ``redacted`` to every row, replacing columns of those names.

    Findings are code point spans, sorted by kind in ``PII_KINDS`` order and then by start; rule
    matches of different kinds may overlap. ``redacted`` replaces them with placeholders like
    ``[EMAIL]``. A text without findings, such as a null or empty one, gets an empty list and a
    null ``redacted``.
    """
    return annotate(
        docs,
        FINDING_FIELDS,
        lambda texts: scan_and_redact(
            texts, PREFILTER_PATTERN, model.find, lambda k: f"[{k.upper()}]"
        ),
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document."""
    docs = read_documents(spark, data_dir)
    return build_findings_report(
        find_pii(docs, fit_pii_model(bootstrap_examples(docs))), list(RULES)
    )
