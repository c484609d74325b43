"""Grouped linear regression that fits one small model per group.

A single aggregation reduces each group to its moments. The normal equations are then solved within
that row, so millions of models can be fitted in one pass without collecting any group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from skylift.functions import named
from skylift.functions.sql import evaluate_once

# One step of Gauss-Jordan elimination: eliminate column k of matrix m using pivot row k.
_ELIMINATION_STEP_SQL = """(m, k) -> transform(m, (line, i) -> zip_with(line, m[k], (cell, pivot_cell) ->
    IF(i = k, cell / m[k][k], cell - line[k] * pivot_cell / m[k][k])))"""


def _moment_column_name(a: str, b: str) -> str:
    return "_by_".join(sorted([a, b]))


@dataclass(frozen=True)
class LinearModel:
    """Column definitions and fitting steps for a regression of ``target`` on ``features``.

    A *moment* is a weighted sum of products of two variables' deviations from their group means.
    Summing moments across groups fits shared slopes with a separate intercept per group.
    """

    features: Sequence[str]
    target: str

    @property
    def means(self) -> list[str]:
        return [f"mean_{name}" for name in (*self.features, self.target)]

    @property
    def feature_moments(self) -> list[str]:
        return [
            _moment_column_name(a, b)
            for a, b in combinations_with_replacement(self.features, 2)
        ]

    @property
    def target_moments(self) -> list[str]:
        return [_moment_column_name(feature, self.target) for feature in self.features]

    @property
    def shift(self) -> str:
        """SQL expression for the offset of a row's prediction from its group mean."""
        return self.weighted_by_slopes(
            [f"({name} - mean_{name})" for name in self.features]
        )

    @property
    def intercept(self) -> str:
        """SQL expression for the prediction when all features are 0."""
        *feature_means, target_mean = self.means
        return f"{target_mean} - {self.weighted_by_slopes(feature_means)}"

    @staticmethod
    def weighted_by_slopes(values: Sequence[str]) -> str:
        return (
            "("
            + " + ".join(f"slopes[{i}] * {value}" for i, value in enumerate(values))
            + ")"
        )

    def summarize(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        weight: str = "1D",
        **extra_aggs: str,
    ) -> DataFrame:
        """Compute ``total_weight``, means, moments and any ``extra_aggs`` per key.

        Moments of a constant variable are set to exactly 0, so that its slope is also exactly 0.
        """
        variables = [*self.features, self.target]
        pairs = {
            _moment_column_name(a, b): (a, b) for a in self.features for b in variables
        }
        raw_stats = df.groupBy(*key_cols).agg(
            *named(total_weight=f"double(sum({weight}))", **extra_aggs),
            *named(
                **{
                    f"mean_{v}": f"sum({weight} * {v}) / sum({weight})"
                    for v in variables
                }
            ),
            *named(**{f"{v}_varies": f"min({v}) < max({v})" for v in variables}),
            *named(
                **{
                    f"raw_{m}": f"sum({weight} * {a} * {b})"
                    for m, (a, b) in pairs.items()
                }
            ),
        )
        moments = {
            m: f"IF({a}_varies AND {b}_varies, raw_{m} - total_weight * mean_{a} * mean_{b}, 0D)"
            for m, (a, b) in pairs.items()
        }
        return raw_stats.select(
            *key_cols, *extra_aggs, "total_weight", *self.means, *named(**moments)
        )

    def with_slopes(self, summaries: DataFrame, penalty: str) -> DataFrame:
        """Add ``slopes``, an array of coefficients in feature order, using a ridge ``penalty``.

        A positive penalty makes the system positive definite, so no pivoting is needed.
        """

        def build_matrix_row(a: str) -> str:
            lhs = [
                _moment_column_name(a, b) + (f" + {penalty}" if a == b else "")
                for b in self.features
            ]
            return f"array({', '.join(lhs)}, {_moment_column_name(a, self.target)})"

        num_features = len(self.features)
        augmented_matrix = f"array({', '.join(map(build_matrix_row, self.features))})"
        reduced_matrix = f"aggregate(sequence(0, {num_features - 1}), {augmented_matrix}, {_ELIMINATION_STEP_SQL})"
        slopes = f"transform({reduced_matrix}, line -> line[{num_features}] + 0D)"
        return summaries.select("*", *named(slopes=evaluate_once(slopes)))
