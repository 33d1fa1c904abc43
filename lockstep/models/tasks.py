"""Executor-side functions that pack a partition's rows into blocks and compute partial aggregates.

A *block* is a columns-by-rows array of doubles: the features, then the label, then the row weight.
All its rows belong to one *cell*, such as one cohort of one segment. A task reduces its blocks to a
few keyed vectors whose size does not depend on the number of rows.

This module is pickled by value, so the library does not need to be installed on the executors.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from lockstep.functions.batches import Batches, as_matrix, group_row_indices
from lockstep.functions.losses import MIN_PROBABILITY
from lockstep.models.moments import Moments

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[Moments.__module__])

KEYED_SCHEMA = "key string, numbers binary"
PACKED_SCHEMA = f"{KEYED_SCHEMA}, is_block boolean"
# Reserved key for the moments of the partition row counts. It never collides with a cell key.
PARTITION_SIZES_KEY = ""

# Target number of values per block, small enough to fit in the CPU cache.
BLOCK_VALUES = 49_152
# Flag filters are applied to this many values at a time, so that selective filters still yield full blocks.
FILTER_BATCH_VALUES = 1_000_000
# Maximum number of values a task buffers in partially filled blocks before flushing them.
MAX_BUFFERED_VALUES = 8_000_000
# exp() overflows slightly above this value.
MAX_LOG_ODDS = 700.0

KeyedArrays = Iterator[tuple[str, np.ndarray]]
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class CellSubset(NamedTuple):
    """The rows of one cell, optionally filtered by ``flags``: pairs of (feature index, whether it must equal 1)."""

    cell: str
    flags: tuple[tuple[int, bool], ...] = ()


def decode(batches: Batches, dtype: type = np.float64) -> KeyedArrays:
    for batch in batches:
        for key, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield key, np.frombuffer(payload.as_buffer(), dtype)


def encode(items: Iterable[tuple[str, np.ndarray]]) -> pa.RecordBatch:
    keys, payloads = [], []
    for key, values in items:
        keys.append(key)
        payloads.append(values.tobytes())
    return pa.record_batch(
        [pa.array(keys, pa.string()), pa.array(payloads, pa.binary())],
        ["key", "numbers"],
    )


def merge_by_key(items: KeyedArrays, merge: MergeFunction) -> dict[str, np.ndarray]:
    totals: dict[str, np.ndarray] = {}
    for key, values in items:
        totals[key] = merge(totals[key], values) if key in totals else values
    return totals


def summarise(
    map_batches: Callable[[Batches], KeyedArrays],
    merge: MergeFunction,
    batches: Batches,
) -> Batches:
    """Reduce one partition to one vector per key."""
    yield encode(merge_by_key(map_batches(batches), merge).items())


def pack(keep_blocks: bool, batches: Batches) -> Batches:
    """Yield compressed blocks if ``keep_blocks`` is set, then the moments of each cell's features and label.

    The last input column is an array of the row's values; the other columns form its cell key.
    """
    moments: dict[str, Moments] = {}
    for blocks in _fill_blocks(batches):
        for cell, block in blocks:
            block_moments = Moments.of(block[:-1], block[-1])
            moments[cell] = (
                moments[cell] + block_moments if cell in moments else block_moments
            )
        if keep_blocks:
            yield _with_block_flag(
                encode((cell, _compress_block(block)) for cell, block in blocks),
                is_block=True,
            )
    moments[PARTITION_SIZES_KEY] = Moments.of(
        np.array([[sum(total.rows for total in moments.values())]]), np.ones(1)
    )
    yield _with_block_flag(
        encode((cell, total.to_vector()) for cell, total in moments.items()),
        is_block=False,
    )


def _with_block_flag(batch: pa.RecordBatch, is_block: bool) -> pa.RecordBatch:
    return batch.append_column("is_block", pa.repeat(is_block, len(batch)))


def _fill_blocks(batches: Batches) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Buffer rows by cell and yield the blocks completed by each batch, then flush the remaining partial blocks."""
    buffers: dict[str, np.ndarray] = {}
    for batch in batches:
        *keys, vectors = batch.columns
        rows, blocks = as_matrix(vectors), []
        for key, row_indices in group_row_indices(keys, len(batch)):
            cell, values = json.dumps(key), rows[row_indices].T
            if cell in buffers:
                values = np.hstack([buffers.pop(cell), values])
            *full_blocks, buffers[cell] = (
                chunk.copy() for chunk in _split_block(values, len(values))
            )
            blocks += [(cell, block) for block in full_blocks]
        if sum(buffer.size for buffer in buffers.values()) > MAX_BUFFERED_VALUES:
            blocks += buffers.items()
            buffers = {}
        yield blocks
    yield list(buffers.items())


def _split_block(block: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    chunk_rows = max(64, BLOCK_VALUES // values_per_row)
    return [
        block[:, start : start + chunk_rows]
        for start in range(0, block.shape[1], chunk_rows)
    ]


def _compress_block(block: np.ndarray) -> np.ndarray:
    """Serialise a block, downcasting columns to uint8 where that is lossless (flags and small counts).

    The byte layout is the float64 columns, then the uint8 columns, then a mask of the downcast columns.
    """
    block = np.ascontiguousarray(block)
    as_bytes = np.clip(block, 0, 255).astype(np.uint8)
    is_uint8 = (as_bytes == block).all(axis=1)
    return np.concatenate(
        [
            part.ravel().view(np.uint8)
            for part in (block[~is_uint8], as_bytes[is_uint8], is_uint8)
        ]
    )


def _expand(compressed: np.ndarray, width: int) -> np.ndarray:
    is_uint8 = compressed[-width:].view(bool)
    n_uint8 = np.count_nonzero(is_uint8)
    n_rows = (len(compressed) - width) // (8 * width - 7 * n_uint8)
    uint8_offset = 8 * n_rows * (width - n_uint8)
    block = np.empty((width, n_rows))
    block[~is_uint8] = compressed[:uint8_offset].view(np.float64).reshape(-1, n_rows)
    block[is_uint8] = compressed[uint8_offset:-width].reshape(-1, n_rows)
    return block


def part_moments(
    width: int, parts: Sequence[CellSubset], batches: Batches
) -> KeyedArrays:
    """Yield the moments of each cell subset's blocks, keyed by the subset's index in ``parts``."""
    for index, block in _iter_union_blocks([[part] for part in parts], width, batches):
        yield str(index), Moments.of(block[:-1], block[-1]).to_vector()


def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (Moments.from_vector(left) + Moments.from_vector(right)).to_vector()


def _log_loss(odds: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = np.log1p(odds)
    max_loss = -np.log(MIN_PROBABILITY)
    return np.minimum(loss, max_loss), odds / (1 + odds) * (loss < max_loss)


def _squared_error(odds: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squared = np.square(odds / (1 + odds))
    return squared, 2 * squared / (1 + odds)


def _rate_error(odds: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    residual = sign * odds / (1 + odds)
    return residual, residual / (1 + odds)


# Each function maps the odds against a row's label to its error and the error's derivative in those log-odds.
ROW_ERROR_FUNCTIONS = {
    "log_loss": _log_loss,
    "brier": _squared_error,
    "rate_error": _rate_error,
}


class LossDerivatives(NamedTuple):
    """Summed log-loss with its first and second derivatives, one entry per model."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass(frozen=True, eq=False)
class Aggregator:
    """Base class for evaluating the candidate weights of several models on the cell subsets in ``parts``.

    Weights apply to *terms*: the intercept, then the block's ``features`` standardised by ``centre`` and ``scale``.
    """

    parts: Sequence[CellSubset]
    features: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def measure(self, block: np.ndarray) -> np.ndarray:
        """Return the partial sums for one block."""
        raise NotImplementedError

    def _odds_against(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms, negated where the label is 1, and each model's odds against each row's label."""
        sign = 1 - 2 * block[-2]
        terms = np.empty((1 + len(self.features), len(sign)))
        terms[0] = 1
        block.take(self.features, axis=0, out=terms[1:], mode="clip")
        terms[1:] -= self.centre[:, None]
        terms[1:] *= (1 / self.scale)[:, None]
        terms *= sign
        odds = self.weights @ terms
        return terms, np.exp(
            np.clip(odds, -MAX_LOG_ODDS, MAX_LOG_ODDS, out=odds), out=odds
        )


@dataclass(frozen=True, eq=False)
class ErrorAggregator(Aggregator):
    """Sums a metric's per-row error and its gradient with respect to the weights."""

    metric: str

    def measure(self, block: np.ndarray) -> np.ndarray:
        terms, odds = self._odds_against(block)
        error, derivative = ROW_ERROR_FUNCTIONS[self.metric](odds, terms[0])
        return np.column_stack(
            [error @ block[-1], derivative @ (terms * block[-1]).T]
        ).ravel()

    def read(
        self, sums: np.ndarray, weight_deltas: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each model's total error, with a first-order correction for any small ``weight_deltas``."""
        model_sums = sums.reshape(len(self.weights), -1)
        return model_sums[:, 0] + (model_sums[:, 1:] * weight_deltas).sum(axis=1)


@dataclass(frozen=True, eq=False)
class LossDerivativesAggregator(Aggregator):
    """Sums the log-loss, its full gradient and, for each model in ``curved``, the Hessian over the terms it uses.

    Neighbouring models have most terms in common. The pairwise products of those ``shared`` terms are computed
    once, and a single matrix multiplication then gives that part of every Hessian. Each remaining (model, term)
    pair, listed in ``own``, adds one row. If no terms are shared, each Hessian is a matrix times its own
    transpose, so only one triangle is computed.
    """

    curved: np.ndarray
    shared: np.ndarray
    own: tuple[np.ndarray, np.ndarray]

    def measure(self, block: np.ndarray) -> np.ndarray:
        terms, odds = self._odds_against(block)
        label_probability = 1 / (1 + odds)
        loss = -(np.log(label_probability) @ block[-1])
        residual = np.multiply(odds, label_probability, out=odds)
        residual *= block[-1]
        curvature = np.multiply(residual, label_probability, out=label_probability)
        partial_sums = (loss, residual @ terms.T, *self._hessian_sums(terms, curvature))
        return np.concatenate([values.ravel() for values in partial_sums])

    def _hessian_sums(
        self, terms: np.ndarray, curvature: np.ndarray
    ) -> Iterator[np.ndarray]:
        models, own_terms = self.own
        if len(self.shared):
            yield curvature[self.curved] @ _pair_products(terms[self.shared]).T
            yield (curvature[models] * terms[own_terms]) @ terms.T
        else:
            for model in self.curved:
                weighted = terms[own_terms[models == model]]
                weighted *= np.sqrt(curvature[model])
                yield weighted @ weighted.T

    def read(self, sums: np.ndarray) -> LossDerivatives:
        n_models, n_terms = self.weights.shape
        row_idx, col_idx = (
            self.shared[indices] for indices in np.triu_indices(len(self.shared))
        )
        sizes = n_models, n_models * n_terms, len(self.curved) * len(row_idx)
        loss, gradient, shared, own = np.split(sums, np.cumsum(sizes))
        models, own_terms = self.own
        hessian = np.zeros((n_models, n_terms, n_terms))
        if len(self.shared):
            model_idx = self.curved[:, None]
            hessian[model_idx, row_idx, col_idx] = hessian[
                model_idx, col_idx, row_idx
            ] = shared.reshape(len(model_idx), -1)
            hessian[models, own_terms, :] = hessian[models, :, own_terms] = own.reshape(
                -1, n_terms
            )
        else:
            term_mask = np.zeros((n_models, n_terms), dtype=bool)
            term_mask[self.own] = True
            hessian[term_mask[:, :, None] & term_mask[:, None, :]] = own
        return LossDerivatives(loss, gradient.reshape(n_models, n_terms), hessian)


def _pair_products(terms: np.ndarray) -> np.ndarray:
    """Return the product of every pair of terms, including squares, in upper-triangular order."""
    n_terms = len(terms)
    products = np.empty((n_terms * (n_terms + 1) // 2, terms.shape[1]))
    end = 0
    for index, term in enumerate(terms):
        start, end = end, end + n_terms - index
        np.multiply(term, terms[index:], out=products[start:end])
    return products


def measure_probes(
    width: int, aggregators: Sequence[Aggregator], batches: Batches
) -> KeyedArrays:
    """Yield each aggregator's partial sums over its blocks, keyed by the aggregator's index."""
    for index, block in _iter_union_blocks(
        [aggregator.parts for aggregator in aggregators], width, batches
    ):
        aggregator = aggregators[index]
        # Intermediate arrays have one row per model, so process the block in chunks when there are many models.
        for chunk in (
            _split_block(block, len(aggregator.weights))
            if len(aggregator.weights) > 2 * width
            else [block]
        ):
            yield str(index), aggregator.measure(chunk)


def _iter_union_blocks(
    unions: Sequence[Sequence[CellSubset]], width: int, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, block) for each union of cell subsets. A cell is decompressed once for all its flag filters."""
    filters_by_cell = defaultdict(list)
    for index, parts in enumerate(unions):
        for cell, flags in parts:
            if flags:
                filters_by_cell[cell].append((index, flags))
    for batch in batches:
        by_cell = defaultdict(list)
        for cell, payload in decode([batch], np.uint8):
            by_cell[cell].append(payload)
        for index, parts in enumerate(unions):
            blocks = (
                _expand(payload, width)
                for cell, flags in parts
                if not flags
                for payload in by_cell[cell]
            )
            for block in _coalesce_small_blocks(blocks, BLOCK_VALUES // 2):
                yield index, block
        for cell, filters in filters_by_cell.items():
            for rows in _coalesce_small_blocks(
                (_expand(payload, width) for payload in by_cell[cell]),
                FILTER_BATCH_VALUES,
            ):
                for index, flags in filters:
                    for block in _filter_by_flags(rows, flags):
                        yield index, block


def _filter_by_flags(
    rows: np.ndarray, flags: Sequence[tuple[int, bool]]
) -> Iterator[np.ndarray]:
    """Return the rows that match all flag filters, split into blocks."""
    row_indices = np.flatnonzero(
        np.all([(rows[feature] == 1) == is_set for feature, is_set in flags], axis=0)
    )
    return (
        rows.take(chunk[0], axis=1, mode="clip")
        for chunk in _split_block(row_indices[None], len(rows))
    )


def _coalesce_small_blocks(
    blocks: Iterable[np.ndarray], min_values: int
) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for block in blocks:
        buffer.append(block)
        size += block.size
        if size >= min_values:
            yield block if len(buffer) == 1 else np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def predict_probabilities(
    intercepts: np.ndarray, weights: np.ndarray, vectors: pa.Array
) -> pa.Array:
    """Return a list of predicted probabilities, one per model, for each feature vector."""
    log_odds = np.maximum(as_matrix(vectors) @ weights.T + intercepts, -MAX_LOG_ODDS)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(intercepts)
    return pa.ListArray.from_arrays(offsets, (1 / (1 + np.exp(-log_odds))).ravel())
