"""Filter documents with a cost-ordered cascade of rules, in pure Spark SQL.

Every rule is profiled on a sample to measure its cost and which documents it rejects. The rules are
then ordered by rejections per unit of cost and combined into one CASE expression, which
short-circuits at the first failed rule. The order affects the cost, never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.functions.sql import let
from skylift.llm.corpus import DOCUMENTS, bounded_sample
from skylift.sources.tables import read_table

Rules = Mapping[str, str]


def _count_characters(character_class: str) -> str:
    return f"(length(text) - length(regexp_replace(text, r'{character_class}+', '')))"


def _count_repeated_words(n: int) -> str:
    """Return SQL that counts the words covered by any word n-gram that occurs more than once.

    N-grams are compared by 64-bit hashes. Most texts have no duplicates, which a hash set detects.
    Otherwise the n-grams are sorted so that duplicates are adjacent; each duplicate covers the
    words up to the next one in the text, ``n`` at most.
    """
    next_words = "".join(f", get(words, at + {offset})" for offset in range(1, n))
    hashes = f"transform(words, (word, at) -> xxhash64(word{next_words}))"
    ngrams = f"slice({hashes}, 1, size(words) - {n - 1})"
    sorted_ngrams = "sort_array(transform(windows, (hash, at) -> struct(hash, at)))"
    duplicate_starts = """sort_array(filter(ranked, (this, k) ->
        this.hash = get(ranked, k - 1).hash OR this.hash = get(ranked, k + 1).hash).at)"""
    covered_words = f"""aggregate(
        transform(starts, (at, k) -> least(get(starts, k + 1) - at, {n})),
        0L, (total, part) -> total + part)"""
    count_expr = let(
        "ranked", sorted_ngrams, let("starts", duplicate_starts, covered_words)
    )
    guarded_count = (
        f"IF(size(array_distinct(windows)) = size(windows), 0L, {count_expr})"
    )
    return f"IF(size(words) <= {n}, 0L, {let('windows', ngrams, guarded_count)})"


# In Java regexes, whitespace is exactly U+0020 and U+0009 to U+000D.
_WORDS = r"regexp_extract_all(coalesce(text, ''), r'\S+', 0)"
_LINES = r"filter(split(text, '\n'), line -> line RLIKE r'\S')"
_WORD_CHARS = "length(concat_ws('', words))"
_SYMBOL_COUNT = _count_characters("[#*$%&|<>]")

METRICS = {
    "n_words": "size(words)",
    "word_chars": _WORD_CHARS,
    "n_symbols": _SYMBOL_COUNT,
    "n_dup_lines": let("lines", _LINES, "size(lines) - size(array_distinct(lines))"),
    "n_repeat_words": _count_repeated_words(5),
}

# Each rule is the condition under which a document is rejected; {name} is a metric placeholder.
BASE_RULES: Rules = {
    "too_short": "{n_words} < 10",
    "repeated_phrases": "100 * {n_repeat_words} > 20 * {n_words}",
}
RULES: Rules = {
    **BASE_RULES,
    "symbols": "10 * {n_symbols} > {n_words}",
    "word_length": "{word_chars} NOT BETWEEN 2 * {n_words} AND 15 * {n_words}",
    "repeated_lines": f"2 * {{n_dup_lines}} > size({_LINES})",
    "capitals": f"2L * {_count_characters('[A-Z]')} > length(text)",
    "digits": f"2L * {_count_characters('[0-9]')} > length(text)",
    "exclamations": "2L * (octet_length(text) - octet_length(replace(text, '!'))) > {n_words}",
}


@dataclass(frozen=True)
class RuleOutcome:
    """The count and per-rule evaluation time of the sampled documents that fail the same rules."""

    failed: frozenset[str]
    documents: int
    nanoseconds: Mapping[str, int]


def _metric_expr(name: str) -> str:
    return f"CAST(coalesce({METRICS[name]}, 0) AS BIGINT)"


def _prepare_rule_inputs(
    docs: DataFrame, rules: Rules, reported: Sequence[str]
) -> tuple[DataFrame, Rules]:
    """Return a DataFrame of the rules' input columns, and the rules as SQL over them.

    A reported metric is a column, so rules reuse it at no extra cost. Any other metric is inlined
    in the rule, and so is computed only for the documents that reach that rule.
    """
    tokenized = docs.selectExpr("doc_id", "text", f"{_WORDS} AS words")
    inputs = tokenized.selectExpr(
        "*", *(f"{_metric_expr(name)} AS {name}" for name in reported)
    )
    exprs = {name: name if name in reported else _metric_expr(name) for name in METRICS}
    return inputs, {
        name: f"coalesce({rules[name].format(**exprs)}, false)" for name in rules
    }


def profile_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    reported: Sequence[str] = (),
    sample_size: int = 1000,
) -> list[RuleOutcome]:
    """Evaluate and time every rule on at most ``sample_size`` documents."""
    sample = bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id")
    inputs, conditions = _prepare_rule_inputs(sample, rules, reported)
    nano_time = "CAST(java_method('java.lang.System', 'nanoTime') AS BIGINT)"
    steps = "".join(
        f", IF({condition}, 1L, 0L), {nano_time}" for condition in conditions.values()
    )
    traced = inputs.selectExpr(f"array({nano_time}{steps}) AS trace")
    flag_indices = range(1, 2 * len(rules), 2)
    failed = F.array(*(F.expr(f"trace[{i}] = 1") for i in flag_indices))
    elapsed = F.array(
        *(F.expr(f"sum(trace[{i + 1}] - trace[{i - 1}])") for i in flag_indices)
    )
    rows = traced.groupBy(failed.alias("failed")).agg(F.count("*"), elapsed).collect()
    return [
        RuleOutcome(
            frozenset(name for name, has_failed in zip(rules, flags) if has_failed),
            num_docs,
            dict(zip(rules, durations)),
        )
        for flags, num_docs, durations in rows
    ]


def order_rules(names: Sequence[str], outcomes: Sequence[RuleOutcome]) -> list[str]:
    """Order rules greedily by rejections per unit of cost on the remaining documents.

    Documents rejected by an earlier rule don't count towards later ones. Ties are broken by lower
    total cost, and then by position in ``names``.
    """
    total_cost = {
        name: sum(outcome.nanoseconds[name] for outcome in outcomes) for name in names
    }
    order, remaining = [], list(outcomes)

    def score_rule(name: str) -> tuple[float, int]:
        num_rejected = sum(
            outcome.documents for outcome in remaining if name in outcome.failed
        )
        cost = sum(outcome.nanoseconds[name] for outcome in remaining)
        return num_rejected / max(cost, 1), -total_cost[name]

    while len(order) < len(names):
        order.append(max((name for name in names if name not in order), key=score_rule))
        remaining = [
            outcome for outcome in remaining if order[-1] not in outcome.failed
        ]
    return order


def apply_rule_cascade(
    docs: DataFrame,
    rules: Rules = RULES,
    *,
    reported: Sequence[str] = (),
    order: Sequence[str] | None = None,
    sample_size: int = 1000,
) -> DataFrame:
    """Evaluate rules, which are SQL over ``text``, ``words`` and ``METRICS``, on every document.

    Returns one row per row of ``docs``, including duplicates, with only these columns:
    ``doc_id``, the ``reported`` metrics, ``rejected_by`` and ``kept``. A null text has no words
    and all its metrics are 0; a rule that evaluates to null doesn't reject. ``rejected_by`` is the
    first failed rule, so it depends on the profiled order; pass ``order`` to make it deterministic.
    """
    if order is None:
        order = order_rules(
            list(rules), profile_rules(docs, rules, reported, sample_size)
        )
    if not rules or sorted(order) != sorted(rules):
        raise ValueError(
            "A cascade needs rules, and an order that names each of them once"
        )
    inputs, conditions = _prepare_rule_inputs(docs, rules, reported)
    first_failed = F.when(F.expr(conditions[order[0]]), order[0])
    for name in order[1:]:
        first_failed = first_failed.when(F.expr(conditions[name]), name)
    results = inputs.select("doc_id", *reported, first_failed.alias("rejected_by"))
    return results.withColumn("kept", F.isnull("rejected_by"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, and its results for the base rules and the full cascade."""
    results = apply_rule_cascade(
        read_table(spark, data_dir, DOCUMENTS), reported=list(METRICS)
    )
    base_failed = " OR ".join(BASE_RULES.values()).format(
        **{name: name for name in METRICS}
    )
    return results.selectExpr(
        "doc_id", *METRICS, f"{base_failed} AS base_failed", "kept"
    )
