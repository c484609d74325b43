"""Detect secrets with regex rules and a character-level CNN.

Rule matches are always reported. In addition, every long mixed token and every assigned value is a
candidate, which the network classifies together with its context. Scores are calibrated on
held-out labelled findings, which are also used to tune the threshold to a target recall.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylift.llm.char_cnn import AFTER, BEFORE, Candidate, CharacterNetwork
from skylift.llm.corpus import read_documents
from skylift.llm.findings import (
    FINDING_FIELDS,
    Finding,
    ProseSampler,
    scan_and_redact,
    build_findings_report,
    one_byte_each,
    filter_matching_texts,
)
from skylift.llm.learning import fit_temperature, sigmoid
from skylift.llm.secret_examples import generate_findings
from skylift.llm.tasks import Batches, annotate, iter_text_slices
from skylift.operators.joins import join_lookup
from skylift.session import materialize

# Each rule is (pattern, minimum length of the ``value`` group). A finding spans the whole match.
RULES = {
    "assign": (
        re.compile(
            rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            rb"(?P<value>[A-Za-z0-9+/_.=-]+)"
        ),
        8,
    ),
    "access": (re.compile(rb"(?P<value>AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"(?P<value>[0-9a-f]{32,})"), 32),
}
LEARNED_KIND = "learned"
REDACTION_PLACEHOLDER = "[REDACTED]"

_LONG_TOKEN_PATTERN = re.compile(
    rb"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2}"
)
_MIXED_CHARS_PATTERN = re.compile(rb"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
_ASSIGNMENT_PATTERN = re.compile(rb"""[:=] *+["']?(?!//)([^\s"'<>,;:@]{8,})""")
# Any text with a rule match or a candidate also matches this pattern.
_PREFILTER_PATTERN = "[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{32}"

_LABELLED_COLUMNS = ["family", "before", "value", "after", "label"]
_LABELLED_SCHEMA = (
    "family string, before string, value string, after string, label long"
)
_MAX_TRAINING_VALUE_LENGTH = 400


def _find_rule_matches(text: bytes) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        yield from (
            (kind, m) for m in pattern.finditer(text) if len(m["value"]) >= min_length
        )


def find_candidate_spans(text: bytes) -> list[tuple[int, int]]:
    """Return spans of long mixed-case or letter-digit tokens, and of values after ":" or "="."""
    token_spans = {
        match.span()
        for match in _LONG_TOKEN_PATTERN.finditer(text)
        if _MIXED_CHARS_PATTERN.search(match[0])
    }
    spans = token_spans | {
        match.span(1) for match in _ASSIGNMENT_PATTERN.finditer(text)
    }
    return sorted(spans, key=lambda span: (span[0], -span[1]))


def _build_candidate(text: bytes, start: int, end: int) -> Candidate:
    return Candidate(
        text[max(start - BEFORE, 0) : start], text[start:end], text[end : end + AFTER]
    )


def _table_to_candidates(labelled: pa.Table | pa.RecordBatch) -> list[Candidate]:
    columns = (
        map(one_byte_each, labelled[name].to_pylist()) for name in Candidate._fields
    )
    return list(map(Candidate, *columns))


def _drop_nested_findings(findings: list[Finding]) -> list[Finding]:
    """Drop learned findings nested in another finding; sort the rest by start, then by kind."""
    retained, max_end = [], 0
    for finding in sorted(findings, key=lambda f: (f.start, not f.by_rule, -f.end)):
        if finding.by_rule or finding.end > max_end:
            retained.append(finding)
        max_end = max(max_end, finding.end)
    return sorted(
        retained, key=lambda f: (f.start, [*RULES, LEARNED_KIND].index(f.kind))
    )


@dataclass(frozen=True)
class SecretModel:
    """A character-level CNN with its calibration temperature and decision threshold."""

    network: CharacterNetwork
    temperature: float
    threshold: float = 0.5

    def probabilities(self, candidates: list[Candidate]) -> np.ndarray:
        return sigmoid(self.network.logits(candidates) / self.temperature)

    def find(self, texts: list[bytes]) -> list[list[Finding]]:
        """Return each text's rule matches and the candidates scoring at or above the threshold."""
        findings = [
            [Finding(k, *m.span(), True) for k, m in _find_rule_matches(text)]
            for text in texts
        ]
        spans = [
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        ]
        scores = self.probabilities(
            [_build_candidate(texts[row], *span) for row, span in spans]
        )
        for (row, span), score in zip(spans, scores, strict=True):
            if score >= self.threshold:
                findings[row].append(Finding(LEARNED_KIND, *span, False))
        return [_drop_nested_findings(text_findings) for text_findings in findings]


def bootstrap_findings(docs: DataFrame, examples_per_family: int = 600) -> DataFrame:
    """Build labelled training data for a corpus that has no reviewed findings yet.

    All rule matches in ``docs`` are labelled as secrets. Synthetic secrets in other formats and
    hard negatives are added, with context sampled from the corpus.
    """

    def label_rule_matches(batches: Batches) -> Batches:
        for texts in iter_text_slices(batches):
            rows = [
                (
                    kind,
                    *(
                        part.decode("latin-1")
                        for part in _build_candidate(text, *m.span("value"))
                    ),
                    1,
                )
                for text in map(
                    one_byte_each,
                    filter_matching_texts(texts, _PREFILTER_PATTERN).values(),
                )
                for kind, m in _find_rule_matches(text)
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), _LABELLED_COLUMNS)

    columns = zip(*generate_findings(ProseSampler.of(docs), examples_per_family))
    synthetic_df = docs.sparkSession.createDataFrame(
        pa.table(list(columns), _LABELLED_COLUMNS)
    )
    return (
        docs.select("text")
        .mapInArrow(label_rule_matches, _LABELLED_SCHEMA)
        .union(synthetic_df)
    )


def _sample_balanced_by_family(labelled_df: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most ``max_rows`` findings, capping each family at a roughly equal share."""
    family_counts = labelled_df.groupBy("family").count()
    fraction = max_rows / max(family_counts.count(), 1) / F.col("count")
    sampled_df = join_lookup(labelled_df, family_counts, ["family"]).filter(
        F.col("draw") < fraction
    )
    # Truncate values to bound the size of the training sample. Scans still read full values.
    truncated_df = sampled_df.withColumn(
        "value", F.left("value", F.lit(_MAX_TRAINING_VALUE_LENGTH))
    )
    return (
        truncated_df.orderBy(F.col("draw") / F.least(fraction, F.lit(1)))
        .limit(max_rows)
        .toArrow()
    )


def _find_recall_threshold(
    model: SecretModel, secrets_df: DataFrame, recall: float
) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``recall`` in every family."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            thousandths = np.floor(
                1000 * model.probabilities(_table_to_candidates(batch))
            )
            yield pa.record_batch(
                {"family": batch["family"], "score": thousandths / 1000}
            )

    histogram = secrets_df.mapInArrow(
        score_batches, "family string, score double"
    ).groupBy("family", "score")
    window = Window.partitionBy("family")
    recall_at_score = F.sum("count").over(window.orderBy(F.desc("score"))) / F.sum(
        "count"
    ).over(window)
    eligible_df = (
        histogram.count()
        .withColumn("kept", recall_at_score)
        .filter(F.col("kept") >= recall)
    )
    family_thresholds = eligible_df.groupBy("family").agg(F.max("score").alias("score"))
    return family_thresholds.agg(F.least(F.min("score"), F.lit(0.5))).first()[0]


def fit_secret_model(
    labelled_df: DataFrame, *, recall: float = 0.97, max_examples: int = 16_000
) -> SecretModel:
    """Train on findings with ``family``, ``before``, ``value``, ``after`` and ``label`` (1 or 0).

    A third of the findings are held out. The network and its temperature are fitted on at most
    ``max_examples`` rows. The threshold is then tuned on all held-out secrets to achieve ``recall``
    in every family. Findings without a value or label are ignored, and duplicates are dropped.
    """
    valid_df = labelled_df.filter("value IS NOT NULL AND label IN (0, 1)").fillna("")
    trimmed_df = valid_df.selectExpr(
        "family",
        f"right(before, {BEFORE}) AS before",
        "value",
        f"left(after, {AFTER}) AS after",
        "label",
    )
    findings_df = materialize(
        trimmed_df.distinct().selectExpr(
            "*",
            "pmod(xxhash64(value), 3) = 0 AS spare",
            "shiftrightunsigned(xxhash64(*), 11) / pow(2, 53) AS draw",
        )
    )
    sample = _sample_balanced_by_family(findings_df, max_examples)
    is_holdout = sample["spare"].to_numpy()
    training = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)
    network = CharacterNetwork.fit(
        _table_to_candidates(training), training["label"].to_numpy()
    )
    temperature = fit_temperature(
        network.logits(_table_to_candidates(holdout)), holdout["label"].to_numpy()
    )
    model = SecretModel(network, temperature)
    threshold = _find_recall_threshold(
        model, findings_df.filter("spare AND label = 1"), recall
    )
    return replace(model, threshold=threshold)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``findings`` and ``redacted`` columns, replacing existing columns with those names.

    Findings are spans of code points, sorted by start and then by kind. A text with no findings,
    including a null or empty text, gets an empty list and a null ``redacted``.
    """
    return annotate(
        docs,
        FINDING_FIELDS,
        lambda texts: scan_and_redact(
            texts, _PREFILTER_PATTERN, model.find, lambda _: REDACTION_PLACEHOLDER
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document."""
    docs = read_documents(spark, data_dir)
    model = fit_secret_model(bootstrap_findings(docs))
    return build_findings_report(find_secrets(docs, model), list(RULES))
