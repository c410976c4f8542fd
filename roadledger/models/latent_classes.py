"""Latent class analysis of count data with one high-cardinality feature, the *factor*.

The other features have low cardinality, and each combination of their values is a *cell*.
Expectation-maximization (EM) estimates two sets of parameters. Each factor's class weights are
fitted locally, in the task that holds its counts. The class-conditional probabilities of the other
features form a small table, for which only per-task sums are collected to the driver. Each pass
updates several random initializations at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from roadledger.sources.scratch import materialize

NUM_STARTS = 4
MAX_PASSES = 30
CONVERGENCE_TOLERANCE = 1e-4
STEPS_PER_FACTOR = 12
FACTOR_BATCH_SIZE = 64

Batches = Iterator[pa.RecordBatch]


def assign_latent_classes(
    counts: DataFrame, cardinalities: Sequence[int], num_classes: int, seed: int
) -> DataFrame:
    """Return the most likely ``class`` and its ``probability`` for each row of ``counts``.

    ``counts`` must have ``factor``, ``cell`` and ``count`` columns. ``cell`` is a row-major index
    over features with the given ``cardinalities``, so the first feature is the most significant.
    """
    # The list collected for each factor is bounded by the number of cells.
    cells = sort_array(collect_list(struct("cell", "count"))).alias("cells")
    factors = materialize(counts.groupBy("factor").agg(cells))
    model = _LatentClassModel(cardinalities, num_classes, seed)
    for _ in range(MAX_PASSES):
        partial_sums = factors.mapInArrow(model.expect, "sums array<double>").collect()
        if (
            model.maximise(np.sum(sorted(row.sums for row in partial_sums), axis=0))
            < CONVERGENCE_TOLERANCE
        ):
            break
    schema = "factor string, cell int, count bigint, class int, probability double"
    return factors.mapInArrow(model.assign, schema)


class _LatentClassModel:
    """Class priors (``shares``) and conditional probabilities (``rates``) per initialization."""

    def __init__(
        self, cardinalities: Sequence[int], num_classes: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        codes = np.unravel_index(np.arange(math.prod(cardinalities)), cardinalities)
        self.has = np.hstack(
            [np.eye(size, dtype=bool)[code] for size, code in zip(cardinalities, codes)]
        )
        initial_rates = [
            rng.dirichlet(np.ones(size), (NUM_STARTS, num_classes))
            for size in cardinalities
        ]
        self.rates = np.concatenate(initial_rates, axis=2).swapaxes(1, 2)
        self.shares = np.full((NUM_STARTS, 1, num_classes), 1 / num_classes)
        self.fits = np.full(NUM_STARTS, -np.inf)

    def expect(self, batches: Batches) -> Batches:
        """E-step: sum expected value counts, row counts and log-likelihood per start and class."""
        sums = np.zeros((NUM_STARTS, self.has.shape[1] + 2, self.shares.shape[2]))
        for _, cells, counts, joint in self._joint_chances(batches):
            evidence = joint.sum(axis=2, keepdims=True)
            expected_counts = joint / evidence * counts[:, None]
            sums[:, :-2] += self.has[cells].T @ expected_counts
            sums[:, -2] += expected_counts.sum(axis=1)
            sums[:, -1] += (expected_counts * np.log(evidence)).sum(axis=1)
        yield pa.record_batch({"sums": [sums.ravel()]})

    def maximise(self, sums: np.ndarray) -> float:
        """M-step: update from :meth:`expect` totals; return the best log-likelihood gain per row."""
        sums = sums.reshape(NUM_STARTS, -1, self.shares.shape[2])
        value_counts = sums[:, :-2] + 1e-9
        class_counts = sums[:, -2:-1] + 1e-9
        self.rates, self.shares = (
            value_counts / class_counts,
            class_counts / class_counts[0].sum(),
        )
        previous_fits, self.fits = (
            self.fits,
            sums[:, -1].sum(axis=1) / class_counts[0].sum(),
        )
        return (self.fits - previous_fits).max()

    def assign(self, batches: Batches) -> Batches:
        """Assign each row a class, using the initialization with the highest log-likelihood."""
        for factors, cells, counts, joint in self._joint_chances(batches):
            best_joint = joint[self.fits.argmax()]
            labels = best_joint.argmax(axis=1)
            probability = best_joint.max(axis=1) / best_joint.sum(axis=1)
            columns = [factors, cells, counts, labels.astype(np.int32), probability]
            yield pa.record_batch(
                columns, ["factor", "cell", "count", "class", "probability"]
            )

    def _joint_chances(self, batches: Batches) -> Iterator[tuple]:
        """Yield factors, cells and counts with their joint probabilities P(cell, class | factor)."""
        cell_likelihoods = np.exp(self.has @ np.log(self.rates))
        for batch in batches:
            for offset in range(0, batch.num_rows, FACTOR_BATCH_SIZE):
                factors, cell_lists = batch.slice(offset, FACTOR_BATCH_SIZE).columns
                cells, counts = (
                    field.to_numpy() for field in cell_lists.flatten().flatten()
                )
                lengths = cell_lists.value_lengths().to_numpy()
                likelihoods = cell_likelihoods[:, cells]
                joint = likelihoods * self.shares
                for _ in range(STEPS_PER_FACTOR):
                    expected_counts = joint * (counts / joint.sum(axis=2))[..., None]
                    # A pseudocount of one shrinks rare factors toward the global class priors.
                    weights = (
                        np.add.reduceat(
                            expected_counts, np.cumsum(lengths) - lengths, axis=1
                        )
                        + self.shares
                    )
                    weights /= weights.sum(axis=2, keepdims=True)
                    joint = likelihoods * weights.repeat(lengths, axis=1)
                yield factors.take(
                    np.arange(len(factors)).repeat(lengths)
                ), cells, counts, joint
