"""K-means clustering (Lloyd's algorithm) from a given initial assignment.

No iteration increases the within-cluster variance, so the result is never worse than the initial
assignment. ``pyspark.ml`` can't guarantee this because its k-means uses random initialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from skylift.functions import named

# Stop iterating when at most this fraction of points is closer to another segment's centroid.
REASSIGNMENT_TOLERANCE = 0.01

# Squared distances below this are treated as floating-point error.
_EPSILON = 1e-20

Centroids = list[list[float] | None]
"""The centroid coordinates of each segment, or None for an empty segment."""


def _squared_distances(feature_cols: Sequence[str], centroids: Centroids) -> str:
    """Return a SQL expression for the array of squared distances from a point to each centroid."""
    centroids_sql = ", ".join(
        (
            f"array({', '.join(f'{value!r}D' for value in centroid)})"
            if centroid
            else "NULL"
        )
        for centroid in centroids
    )
    sum_of_squares = " + ".join(
        f"pow({column} - centre[{i}], 2)" for i, column in enumerate(feature_cols)
    )
    return f"transform(array({centroids_sql}), centre -> {sum_of_squares})"


def _nearest_centroid_index(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def _collect_segment_means(
    points: DataFrame, feature_cols: Sequence[str], assignment: str, **extra_aggs: str
) -> list[Row]:
    """Collect one row per segment with its ``size``, ``mean`` and any ``extra_aggs``."""
    mean_expr = f"array({', '.join(f'avg({column})' for column in feature_cols)})"
    by_segment = points.groupBy(*named(segment=assignment))
    return by_segment.agg(
        *named(size="count(*)", mean=mean_expr, **extra_aggs)
    ).collect()


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    min_distances = points.select(
        *named(
            gap=f"array_min({_squared_distances(feature_cols, centroids)})",
            point=f"array({', '.join(feature_cols)})",
        )
    )
    return (
        min_distances.filter(f"gap > {_EPSILON}")
        .selectExpr("max_by(point, struct(gap, point))")
        .first()[0]
    )


def with_segments(
    points: DataFrame, feature_cols: Sequence[str], initial_assignment: str, k: int
) -> DataFrame:
    """Add a ``segment`` column by running k-means from ``initial_assignment``.

    ``initial_assignment`` is a SQL expression with values from 0 to ``k - 1``. Each iteration runs
    one aggregation over ``points``, which should be materialized. An empty segment is reseeded at
    the point farthest from its nearest centroid.
    """
    assignment = initial_assignment
    summary = _collect_segment_means(points, feature_cols, assignment)
    while summary:
        means = {row.segment: row.mean for row in summary}
        centroids = [means.get(segment) for segment in range(k)]
        reseed_point = (
            _find_farthest_point(points, feature_cols, centroids)
            if None in centroids
            else None
        )
        if reseed_point:
            centroids[centroids.index(None)] = reseed_point

        distances_df = points.select(
            "*",
            *named(
                own=assignment, distances=_squared_distances(feature_cols, centroids)
            ),
        )
        misplaced_expr = f"count_if(distances[own] > array_min(distances) + {_EPSILON})"
        summary = _collect_segment_means(
            distances_df,
            feature_cols,
            _nearest_centroid_index("distances"),
            misplaced=misplaced_expr,
        )
        reassignment_rate = sum(row.misplaced for row in summary) / sum(
            row.size for row in summary
        )
        if reassignment_rate <= REASSIGNMENT_TOLERANCE and not reseed_point:
            break
        assignment = _nearest_centroid_index(
            _squared_distances(feature_cols, centroids)
        )
    return points.select("*", *named(segment=assignment))
