"""Fit each brand's conversions to its city and day marginal totals (matrix balancing).

The model is ``clicks * city factor * day factor``. Given the day factors, each city factor follows
from that city's total, leaving a convex problem in one small vector per brand: the log day factors.
Newton's method converges in a few iterations, whereas iterative proportional fitting (IPF) can take
hundreds.

All brands use the same algorithm. A brand's cities are partitioned into bounded-size blocks. Each
iteration computes the loss, gradient and Hessian terms per block at the current vector and sums
them by brand. Only unconverged brands that span multiple blocks require a shuffle. The size of all
per-brand state is bounded by the number of calendar days.
"""

from __future__ import annotations

import functools
import itertools
import logging
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skylift.functions import named
from skylift.operators.joins import broadcast_if_small, join_lookup
from skylift.session import materialize, run_concurrently, ship_module_to_executors

logger = logging.getLogger(__name__)

# City totals match exactly. Each day's total must be within either of these tolerances.
RELATIVE_TOLERANCE = 0.005
ABSOLUTE_TOLERANCE = 0.25

CELLS_PER_BLOCK = 100_000
MAX_ITERATIONS = 100

# Maximum change to a log day factor in a single step.
_MAX_STEP_SIZE = 10.0
# Only the ratios of day factors matter, so the Hessian needs a small ridge term to be invertible.
_RIDGE = 1e-9

_STATE_SCHEMA = (
    "brand string, days array<int>, totals array<double>, accepted array<double>,"
    " step array<double>, least_loss double, done boolean"
)
_LOSS_TERMS_SCHEMA = "loss double, expected array<double>, coupling array<double>"


class ConvergenceError(RuntimeError):
    """Raised when a brand's fit doesn't converge within the maximum number of iterations."""


class _BlockCells(NamedTuple):
    """The city-day cells of a block, with cities indexed from 0."""

    city: np.ndarray
    day: np.ndarray
    clicks: np.ndarray
    conversions: np.ndarray


class _SolverState(NamedTuple):
    """Per-brand solver state.

    The candidate vector is ``accepted + step``; ``least_loss`` is the loss at ``accepted``.
    """

    days: np.ndarray
    totals: np.ndarray
    accepted: np.ndarray
    step: np.ndarray
    least_loss: float
    done: bool


class _LossTerms(NamedTuple):
    """A block's contribution to the loss, the expected daily totals and the Hessian.

    The Hessian is ``diag(expected) - coupling.T @ coupling``. The number of rows in ``coupling`` is
    at most the smaller of the block's city count and the brand's day count.
    """

    loss: float
    expected: np.ndarray
    coupling: np.ndarray


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _read_vector(row: pa.RecordBatch, name: str) -> np.ndarray:
    return row[name].flatten().to_numpy()


def _read_cells(block: pa.RecordBatch) -> _BlockCells:
    markets = pa.RecordBatch.from_struct_array(block["markets"].flatten())
    city_idx = np.repeat(np.arange(len(markets)), markets["date"].value_lengths())
    day = markets["date"].flatten().cast(pa.int32()).to_numpy()
    return _BlockCells(
        city_idx,
        day,
        _read_vector(markets, "clicks"),
        _read_vector(markets, "conversions"),
    )


def _read_state(row: pa.RecordBatch) -> _SolverState:
    vectors = (
        _read_vector(row, name) for name in ("days", "totals", "accepted", "step")
    )
    return _SolverState(*vectors, row["least_loss"][0].as_py(), row["done"][0].as_py())


def _read_loss_terms(row: pa.RecordBatch) -> _LossTerms:
    return _LossTerms(
        row["loss"][0].as_py(),
        _read_vector(row, "expected"),
        _read_vector(row, "coupling"),
    )


def _to_columns(record: _SolverState | _LossTerms) -> dict[str, list]:
    return {name: [value] for name, value in record._asdict().items()}


def _init_state(
    day: np.ndarray, clicks: np.ndarray, conversions: np.ndarray
) -> _SolverState:
    """Initialise from daily conversion rates, excluding days without conversions (factor 0)."""
    days, day = np.unique(day, return_inverse=True)
    totals = np.bincount(day, conversions)
    mask = totals > 0
    log_rates = np.log(totals[mask] / np.bincount(day, clicks)[mask])
    return _SolverState(
        days[mask],
        totals[mask],
        log_rates,
        np.zeros_like(log_rates),
        np.inf,
        not len(log_rates),
    )


def _allocate_conversions(
    cells: _BlockCells, state: _SolverState
) -> tuple[np.ndarray, float]:
    """Allocate each city's conversions to its cells at the candidate vector; also return the loss."""
    city_totals = np.bincount(cells.city, cells.conversions)
    mask = np.isin(cells.day, state.days) & (city_totals[cells.city] > 0)
    cities, city_starts, city_idx = np.unique(
        cells.city[mask], return_index=True, return_inverse=True
    )
    day_idx = np.searchsorted(state.days, cells.day[mask])
    city_totals = city_totals[cities]

    logits = np.log(cells.clicks[mask]) + (state.accepted + state.step)[day_idx]
    log_sums = np.logaddexp.reduceat(logits, city_starts)
    weights = np.exp(logits - log_sums[city_idx])
    expected = np.zeros(len(mask))
    expected[mask] = city_totals[city_idx] * (
        weights / np.bincount(city_idx, weights)[city_idx]
    )
    return expected, float(city_totals @ log_sums)


def _compute_loss_terms(cells: _BlockCells, state: _SolverState) -> _LossTerms:
    expected, loss = _allocate_conversions(cells, state)
    mask = expected > 0
    cities, city_idx = np.unique(cells.city[mask], return_inverse=True)
    matrix = np.zeros((len(cities), len(state.days)))
    matrix[city_idx, np.searchsorted(state.days, cells.day[mask])] = expected[mask]
    coupling = np.linalg.qr(
        matrix / np.sqrt(matrix.sum(axis=1, keepdims=True)), mode="r"
    )
    return _LossTerms(loss, matrix.sum(axis=0), coupling.ravel())


def _update_state(state: _SolverState, blocks: Iterable[_LossTerms]) -> _SolverState:
    """Sum a brand's loss terms, then mark it converged, take a Newton step or backtrack."""
    days, totals, accepted, step, best_loss, _ = state
    loss = expected = gram_matrix = 0.0
    for block in blocks:
        coupling = block.coupling.reshape(-1, len(totals))
        loss = loss + block.loss
        expected = expected + block.expected
        gram_matrix = gram_matrix + coupling.T @ coupling

    loss = loss - totals @ (accepted + step)
    tolerance = np.maximum(RELATIVE_TOLERANCE * totals, ABSOLUTE_TOLERANCE)
    converged = bool(np.all(np.abs(expected - totals) <= tolerance))
    if not converged and loss > best_loss:
        step = step / 4
    elif not converged:
        accepted, best_loss = accepted + step, loss
        step = np.linalg.solve(
            np.diag(expected + _RIDGE * totals) - gram_matrix, totals - expected
        )
        step *= min(1, _MAX_STEP_SIZE / np.abs(step).max())
    return _SolverState(days, totals, accepted, step, best_loss, converged)


def _fit_blocks(
    batches: Iterator[pa.RecordBatch], most_passes: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        cells = _read_cells(block)
        state = _init_state(cells.day, cells.clicks, cells.conversions)
        for _ in range(most_passes):
            if state.done:
                break
            state = _update_state(state, [_compute_loss_terms(cells, state)])
        fitted = {
            "brand": block["brand"],
            **_to_columns(state),
            "markets": block["markets"],
        }
        yield pa.record_batch(fitted)


def _init_state_table(days: pa.Table) -> pa.Table:
    state = _init_state(
        *(days[name].to_numpy() for name in ("day", "clicks", "conversions"))
    )
    return pa.table({"brand": days["brand"][:1], **_to_columns(state)})


def _evaluate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        state = _read_state(block)
        loss_terms = _compute_loss_terms(_read_cells(block), state)
        yield pa.record_batch(
            {"brand": block["brand"], **_to_columns(state), **_to_columns(loss_terms)}
        )


def _update_brand_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = _iter_rows(batches)
    first = next(blocks)
    state = _update_state(
        _read_state(first), map(_read_loss_terms, itertools.chain([first], blocks))
    )
    yield pa.record_batch({"brand": first["brand"], **_to_columns(state)})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        cells, markets = _read_cells(block), block["markets"].flatten()
        columns = {
            "brand": pa.repeat(block["brand"][0], len(cells.city)),
            "city": markets.field("city").take(cells.city),
            "expected_conversions": _allocate_conversions(cells, _read_state(block))[0],
        }
        yield pa.record_batch(
            [
                columns[name] if name in columns else markets.field(name).flatten()
                for name in names
            ],
            names,
        )


def _group_by_market(cells: DataFrame) -> DataFrame:
    """Group by brand and city, collecting each remaining column into an array of daily values."""
    daily_cols = [
        f"`{name}`" for name in cells.columns if name not in ("brand", "city")
    ]
    agg_exprs = named(cells=f"collect_list(struct({', '.join(daily_cols)}))")
    array_fields = ", ".join(f"cells.{name} AS {name}" for name in daily_cols)
    markets = cells.groupBy("brand", "city").agg(*agg_exprs)
    return markets.select("brand", *named(market=f"struct(city, {array_fields})"))


def _build_blocks(
    markets: DataFrame, cells_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Pack markets into blocks of about ``cells_per_block`` cells, one block per row.

    Return the blocks that contain a whole brand and the remaining blocks as separate DataFrames.
    """
    block_count = named(blocks=f"ceil(sum(size(market.date)) / {cells_per_block})")
    large_brands = materialize(
        markets.groupBy("brand").agg(*block_count).filter("blocks > 1")
    )
    joined = join_lookup(
        markets, broadcast_if_small(large_brands, large_brands.count()), ["brand"]
    )
    is_whole_brand = "blocks IS NULL AND brand IS NOT NULL"
    return tuple(
        joined.filter(condition)
        .groupBy("brand", *named(block="pmod(hash(market.city), blocks)"))
        .agg(*named(markets="collect_list(market)"))
        .drop("block")
        for condition in (is_whole_brand, f"NOT ({is_whole_brand})")
    )


def _check_convergence(states: DataFrame, most_passes: int) -> DataFrame:
    unconverged = states.filter("NOT done").select("brand").first()
    if unconverged:
        raise ConvergenceError(
            f"The fit of {unconverged.brand!r} stalled after {most_passes} passes"
        )
    return states


def _fit_whole_brands(blocks: DataFrame, most_passes: int) -> DataFrame:
    """Fit each single-block brand within one task and return the blocks with their final states."""
    schema = f"{_STATE_SCHEMA}, {blocks.select('markets').schema.toDDL()}"
    fitted = blocks.mapInArrow(
        functools.partial(_fit_blocks, most_passes=most_passes), schema
    )
    return _check_convergence(materialize(fitted), most_passes)


def _fit_split_brands(blocks: DataFrame, most_passes: int) -> DataFrame:
    """Fit multi-block brands and join each block to its brand's final state.

    Once a brand converges, later iterations don't shuffle its blocks.
    """
    blocks = materialize(blocks)
    daily_totals = (
        blocks.selectExpr("brand", "inline(markets)")
        .selectExpr("brand", "inline(arrays_zip(date, clicks, conversions))")
        .groupBy("brand", *named(day="unix_date(date)"))
        .agg(*named(clicks="sum(clicks)", conversions="sum(conversions)"))
    )
    states = materialize(
        daily_totals.groupBy("brand").applyInArrow(_init_state_table, _STATE_SCHEMA)
    )
    converged = []
    for _ in range(most_passes):
        active = states.filter("NOT done")
        active_count = active.count()
        if not active_count:
            logger.info(
                "All brands of several blocks were fitted in %d passes", len(converged)
            )
            break
        converged.append(states.filter("done"))
        brands = broadcast_if_small(active.select("brand"), active_count)
        joined = join_lookup(
            join_lookup(blocks, brands, ["brand"], "left_semi"),
            active,
            ["brand"],
            "inner",
        )
        loss_terms = joined.mapInArrow(
            _evaluate_blocks, f"{_STATE_SCHEMA}, {_LOSS_TERMS_SCHEMA}"
        )
        states = materialize(
            loss_terms.groupBy("brand").applyInArrow(
                _update_brand_states, _STATE_SCHEMA
            )
        )
    final_states = functools.reduce(
        DataFrame.union, converged, _check_convergence(states, most_passes)
    )
    return join_lookup(blocks, final_states, ["brand"])


def with_expected_conversions(
    cells: DataFrame,
    cells_per_block: int = CELLS_PER_BLOCK,
    most_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add the fitted ``expected_conversions`` column.

    ``cells`` must have one row per brand, city and date, with clicks and conversions. Rows with a
    null brand aren't fitted and get 0. Raises ``ConvergenceError`` if a fit doesn't match its
    totals within ``most_passes`` iterations.
    """
    whole_brands, split_brands = _build_blocks(
        materialize(_group_by_market(cells)), cells_per_block
    )
    whole_brands, split_brands = run_concurrently(
        cells.sparkSession,
        functools.partial(_fit_whole_brands, whole_brands, most_passes),
        functools.partial(_fit_split_brands, split_brands, most_passes),
    )
    schema = cells.select("*", *named(expected_conversions="0D")).schema.toNullable()
    unpack = functools.partial(_unpack_blocks, names=schema.names)
    return whole_brands.unionByName(split_brands).mapInArrow(unpack, schema)


ship_module_to_executors(__name__)
