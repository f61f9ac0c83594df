"""Cross-validate many random forests using a few shared passes over a large training set.

Fitting forests separately scans all rows once per forest and tree level. Instead, each fold's
training rows are pre-aggregated into cells (see ``binning``), with separate totals per bootstrap
sample. One job per level then grows every tree of every forest: tasks compute partial histograms
of their cells, and a shuffle merges them by tree. Errors are computed on the unaggregated rows.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Row
from pyspark.sql.functions import col, xxhash64

from gavel.models import binning
from gavel.models.encoding import LABEL_COLUMN
from gavel.models.regressors import FOREST_DEPTH, TREE_BINS, ForestSettings
from gavel.models.validation import FoldError, Folds
from gavel.runtime import (
    cached,
    materialize,
    run_concurrently,
    scratch_scope,
    ship_library,
)

# Poisson(1) CDF of the number of times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


class CellStats(NamedTuple):
    """The cells of one partition: ``bins`` by feature, ``weights`` and label ``sums`` by sample."""

    bins: np.ndarray
    weights: np.ndarray
    sums: np.ndarray


class Histogram(NamedTuple):
    """Sparse histogram of weights and label sums; a slot is a flat (node, feature, bin) index."""

    slots: np.ndarray
    weights: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray, weights: np.ndarray, sums: np.ndarray) -> Self:
        """Build a histogram, summing entries that share a slot."""
        weights = np.bincount(slots, weights)
        sums = np.bincount(slots, sums)
        nonzero_slots = np.flatnonzero(weights)
        return cls(nonzero_slots, weights[nonzero_slots], sums[nonzero_slots])

    def merge(self, other: Self) -> Self:
        """Return the sum of this histogram and ``other``."""
        return self.of(*map(np.concatenate, zip(self, other)))


class Tree(NamedTuple):
    """A regression tree stored by level. Node ``n`` has children ``2n`` and ``2n + 1``.

    Each entry of ``levels`` holds its nodes' split features and split bins. Bins up to and
    including the split bin go left, and a leaf sends all bins left. ``values`` and ``growing``
    describe the frontier nodes below the last level.
    """

    forest: ForestSettings
    number: int
    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()
    values: np.ndarray = np.zeros(1)
    growing: np.ndarray = np.ones(1, bool)

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the frontier node that each cell reaches."""
        cell_ids = np.arange(bins.shape[1])
        node_ids = np.zeros_like(cell_ids)
        for split_feature, split_bin in self.levels:
            cell_bins = bins.take((split_feature * len(cell_ids))[node_ids] + cell_ids)
            node_ids = 2 * node_ids + (cell_bins > split_bin[node_ids])
        return node_ids

    def histogram(self, cells: CellStats) -> Histogram:
        """Compute the frontier nodes' histogram from this tree's sample of ``cells``."""
        num_features = len(cells.bins)
        sample_index = self.number + 1 if self.forest.bootstrap else 0
        node_offsets = self.nodes(cells.bins) * (num_features * TREE_BINS)
        slots = node_offsets + np.arange(num_features)[:, None] * TREE_BINS + cells.bins
        stats = (
            np.tile(stat[sample_index], num_features)
            for stat in (cells.weights, cells.sums)
        )
        return Histogram.of(slots.ravel(), *stats)

    def extended(self, histogram: Histogram, features: int, seed: int) -> Self:
        """Add a level, splitting growing nodes on the sampled feature that most reduces squared error."""
        node_ids = np.arange(len(self.values))
        stats = np.zeros((2, len(node_ids) * features * TREE_BINS))
        stats[:, histogram.slots] = histogram.weights, histogram.sums
        left = stats.reshape(2, len(node_ids), features, TREE_BINS).cumsum(axis=-1)
        right = left[..., -1:] - left
        left_mean, right_mean = (
            sums / np.maximum(weights, 1) for weights, sums in (left, right)
        )

        random_keys = _make_rng(seed, self.number, len(self.levels)).random(
            (len(node_ids), features)
        )
        feature_mask = random_keys.argsort(axis=1) < (
            self.forest.features_per_split or features
        )
        eligible = (feature_mask & self.growing[:, None])[..., None]
        gains = eligible * left[0] * right[0] * (left_mean - right_mean) ** 2
        gains = gains.reshape(len(node_ids), -1)
        max_gain = gains.max(axis=1)
        # Break ties by taking the first split, with a tolerance for floating-point rounding.
        best_split = (gains >= max_gain[:, None] * (1 - 1e-10)).argmax(axis=1)
        split_feature, split_bin = np.divmod(
            np.where(max_gain > 0, best_split, TREE_BINS - 1), TREE_BINS
        )
        child_means = [
            mean[node_ids, split_feature, split_bin] for mean in (left_mean, right_mean)
        ]
        return self._replace(
            levels=(*self.levels, (split_feature, split_bin)),
            values=np.column_stack(child_means).ravel(),
            growing=np.repeat(max_gain > 0, 2),
        )


def cross_validate_forests(
    folds: Folds, grid: Sequence[ForestSettings], seed: int
) -> list[list[FoldError]]:
    """Return the errors of each forest in ``grid`` on every fold that can be held out."""
    ship_library(folds.spark)
    with scratch_scope():
        jobs = (
            partial(_evaluate_fold, folds, fold, grid, seed) for fold in folds.testable
        )
        return [list(errors) for errors in zip(*run_concurrently(folds.spark, *jobs))]


def compute_bootstrap_weights(
    hashes: np.ndarray, samples: int, seed: int
) -> np.ndarray:
    """Return each row's count in each bootstrap sample, derived from its 64-bit hash."""
    odd_multipliers = _make_rng(seed).integers(
        2**64, size=samples, dtype=np.uint64
    ) | np.uint64(1)
    return np.searchsorted(
        _POISSON_CDF, hashes.view(np.uint64)[:, None] * odd_multipliers / 2.0**64
    )


def _evaluate_fold(
    folds: Folds, fold: int, grid: Sequence[ForestSettings], seed: int
) -> list[FoldError]:
    train_size = folds.total - folds.sizes[fold]
    test_size = folds.sizes[fold]
    is_train = col("fold") != fold
    bins = binning.fit_bins(folds.rows.where(is_train), train_size, TREE_BINS, seed)
    columns = bins.columns
    row_hash = xxhash64("auction_id", LABEL_COLUMN).alias("hash")
    binned = bins.with_cells(folds.rows).select(
        *columns, row_hash, LABEL_COLUMN, is_train.alias("fitted")
    )
    # Sorting makes each cell's rows contiguous while still spreading a skewed cell across partitions.
    binned = materialize(binned.orderBy(*columns, "hash"))

    num_samples = max((forest.trees for forest in grid if forest.bootstrap), default=0)
    aggregate = partial(
        _aggregate_cells, columns=columns, samples=num_samples, seed=seed
    )
    schema = "bins array<long>, weights array<double>, sums array<double>"
    cells = materialize(binned.mapInArrow(aggregate, schema))
    num_partitions = binning.get_num_tasks(cells.count())
    trees = [
        Tree(forest, tree_index)
        for forest in grid
        for tree_index in range(forest.trees)
    ]
    with cached(
        cells.repartition(num_partitions).rdd.mapPartitionsWithIndex(_cells_to_arrays)
    ) as blocks:
        for _ in range(FOREST_DEPTH):
            trees = _add_level(trees, blocks, len(columns), seed)

    tree_iter = iter(trees)
    forests = [[next(tree_iter) for _ in range(forest.trees)] for forest in grid]
    sum_errors = partial(_sum_errors, columns=columns, forests=forests)
    errors = binned.mapInArrow(sum_errors, "forest long, train double, test double")
    return [
        FoldError(
            fold, train_size, test_size, train_sum / train_size, test_sum / test_size
        )
        for _, train_sum, test_sum in sorted(
            errors.groupBy("forest").sum("train", "test").collect()
        )
    ]


def _add_level(trees: list[Tree], blocks: RDD, features: int, seed: int) -> list[Tree]:
    def compute_histograms(block: tuple[int, CellStats]) -> Iterator[tuple]:
        partition_id, cells = block
        return (
            (index, (partition_id, tree.histogram(cells)))
            for index, tree in enumerate(trees)
        )

    def grow_tree(group: tuple[int, Iterable]) -> tuple[int, Tree]:
        index, partial_histograms = group
        # Merge in partition order so that identical forests get exactly the same errors.
        merged = reduce(
            Histogram.merge, (histogram for _, histogram in sorted(partial_histograms))
        )
        return index, trees[index].extended(merged, features, seed)

    trees_by_index = (
        blocks.flatMap(compute_histograms).groupByKey().map(grow_tree).collectAsMap()
    )
    return [trees_by_index[index] for index in range(len(trees))]


def _aggregate_cells(
    batches: Iterable[pa.RecordBatch], columns: list[str], samples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate training rows by cell. Sample 0 is unweighted; the rest are bootstrap samples."""
    for batch in batches:
        batch = batch.filter(batch["fitted"])
        if batch.num_rows:
            bins, run_starts = _find_cell_runs(batch, columns)
            bootstrap_weights = compute_bootstrap_weights(
                batch["hash"].to_numpy(), samples, seed
            )
            weights = np.column_stack([np.ones(batch.num_rows), bootstrap_weights])
            sums = weights * batch[LABEL_COLUMN].to_numpy()[:, None]
            cells = (
                bins.T,
                np.add.reduceat(weights, run_starts),
                np.add.reduceat(sums, run_starts),
            )
            yield pa.record_batch(
                [pa.array(list(field)) for field in cells], CellStats._fields
            )


def _cells_to_arrays(
    place: int, cells: Iterable[Row]
) -> Iterator[tuple[int, CellStats]]:
    if fields := list(zip(*cells)):
        yield place, CellStats(
            *(np.ascontiguousarray(np.array(field).T) for field in fields)
        )


def _sum_errors(
    batches: Iterable[pa.RecordBatch], columns: list[str], forests: list[list[Tree]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins, run_starts = _find_cell_runs(batch, columns)
        cell_predictions = [
            np.mean([tree.values[tree.nodes(bins)] for tree in trees], 0)
            for trees in forests
        ]
        row_predictions = np.repeat(
            cell_predictions, np.diff(run_starts, append=batch.num_rows), axis=1
        )
        errors = np.abs(row_predictions - batch[LABEL_COLUMN].to_numpy())
        is_train = batch["fitted"].to_numpy(zero_copy_only=False)
        train_sum = errors[:, is_train].sum(axis=1)
        test_sum = errors[:, ~is_train].sum(axis=1)
        yield pa.record_batch(
            {"forest": np.arange(len(forests)), "train": train_sum, "test": test_sum}
        )


def _find_cell_runs(
    batch: pa.RecordBatch, columns: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins (by feature) and start index of each run of consecutive rows in one cell."""
    bins = np.array([batch[name].to_numpy() for name in columns], np.int64)
    run_starts = np.flatnonzero(np.diff(bins, prepend=-1).any(axis=0))
    return np.ascontiguousarray(bins[:, run_starts]), run_starts


def _make_rng(seed: int, *place: int) -> np.random.Generator:
    return np.random.default_rng(np.random.SeedSequence(seed % 2**64, spawn_key=place))
