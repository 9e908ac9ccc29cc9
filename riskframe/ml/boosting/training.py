"""Train multiple boosted models on the same dataset, sharing each pass over the data."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from riskframe.ml.boosting.growth import Choice, TreeGrower
from riskframe.ml.boosting.histograms import Path, Progress, Request
from riskframe.ml.boosting.levels import DirectLevels, ShuffledLevels
from riskframe.ml.boosting.model import BoostedTreesModel
from riskframe.ml.boosting.rows import MAX_BINS, BinnedRows, RowTable
from riskframe.ml.boosting.settings import TreeSettings
from riskframe.ml.boosting.trees import Tree
from riskframe.operators.metrics import PROBABILITY_CLIP
from riskframe.session import run_concurrently

log = logging.getLogger(__name__)

# Number of trees between margin cache updates. In between, each pass reapplies the newer trees.
TREES_PER_BLOCK = 10
# Number of trees between margin checkpoints to shared storage. This bounds recomputation after an executor is lost.
CHECKPOINT_SETTING = "spark.riskframe.checkpointTrees"
DEFAULT_CHECKPOINT_TREES = 250
# Once the newer trees of all models can reach this many leaves, reapplying them on every pass costs more than
# copying the cached blocks with updated margins.
MAX_REPLAYED_LEAVES = 512
MODELS_PER_LANE, MAX_LANES = 8, 3


class Booster:
    """Training state for a single model, fitted on all rows outside the ``held_out`` fold."""

    def __init__(
        self, rows: BinnedRows, settings: TreeSettings, held_out: int | None = None
    ):
        self.rows = rows
        self.settings = settings
        self.held_out = held_out
        base_rate = min(
            max(rows.positive_share(held_out), PROBABILITY_CLIP), 1 - PROBABILITY_CLIP
        )
        self.base_score = (
            math.log(base_rate / (1 - base_rate))
            if settings.loss == "log"
            else base_rate
        )
        self.trees: list[Tree] = []
        self.is_stopped = False
        self._widths = rows.table.widths
        # (slot, tree count) of this model's margins in the packed blocks, the cached rows and the checkpointed rows.
        self._packed = self._cached = self._stored = (0, 0)
        self._start_tree()

    def progress(self, since_stored: bool = False) -> Progress:
        return self._progress_since(*(self._stored if since_stored else self._cached))

    def request(self) -> Request:
        grower = self._grower
        progress = self._progress_since(*self._packed)
        return Request(
            progress,
            self._row_salt,
            self.settings,
            grower.features,
            grower.widths,
            grower.wanted,
        )

    def absorb(self, split_choices: Mapping[Path, Choice]) -> None:
        self._grower.absorb(split_choices)
        if not self._grower.wanted:
            self.trees.append(self._grower.tree())
            self._start_tree()

    def margins_packed(self, slot: int) -> None:
        self._packed = (slot, len(self.trees))

    def margins_kept(self, slot: int, is_checkpointed: bool) -> None:
        self._packed = self._cached = (slot, len(self.trees))
        self._stored = self._cached if is_checkpointed else self._stored

    def model(self, trees: int | None = None) -> BoostedTreesModel:
        """Build a model from the first ``trees`` trees, converting split thresholds from bins to feature values."""
        thresholds = self.rows.thresholds
        converted_trees = [
            tree._replace(
                splits=[
                    s._replace(threshold=thresholds[s.feature][s.threshold - 1])
                    for s in tree.splits
                ]
            )
            for tree in self.trees[:trees]
        ]
        return BoostedTreesModel(
            self.rows.names, self.base_score, converted_trees, self.settings.loss
        )

    def _progress_since(self, slot: int, n_applied: int) -> Progress:
        return Progress(
            slot,
            self.base_score,
            self.trees[n_applied:],
            self.settings.loss,
            self.held_out,
        )

    def _start_tree(self) -> None:
        rng = np.random.default_rng([self.settings.seed, len(self.trees)])
        self._row_salt = int(rng.integers(2**64, dtype=np.uint64))
        n_features = max(round(self.settings.colsample_bytree * len(self._widths)), 1)
        features = np.sort(rng.permutation(len(self._widths))[:n_features])
        self._grower = TreeGrower(
            self.settings, features, self._widths[features], self.rows.table.is_small
        )


def train_boosters(
    rows: BinnedRows, boosters: Sequence[Booster], max_trees: int
) -> Iterator[RowTable]:
    """Train the boosters up to ``max_trees`` trees, yielding the current row table after each block of trees.

    The caller can evaluate the new trees on that table and stop a booster early by setting ``is_stopped``.
    """
    if max_trees < 1:
        raise ValueError(f"a model needs at least one tree, not {max_trees}")
    checkpoint_interval = int(
        rows.spark.conf.get(CHECKPOINT_SETTING, str(DEFAULT_CHECKPOINT_TREES))
    )
    table = checkpoint = rows.table
    try:
        for n_trained in range(0, max_trees, TREES_PER_BLOCK):
            active = [booster for booster in boosters if not booster.is_stopped]
            if not active:
                return
            if n_trained:
                # Derive each cached table directly from the last checkpoint so that the lineage never grows.
                previous_tables, should_checkpoint = {
                    table,
                    checkpoint,
                }, n_trained % checkpoint_interval < TREES_PER_BLOCK
                table = checkpoint.with_margins(
                    [booster.progress(since_stored=True) for booster in active],
                    should_checkpoint,
                )
                checkpoint = table if should_checkpoint else checkpoint
                for slot, booster in enumerate(active):
                    booster.margins_kept(slot, should_checkpoint)
                for stale_table in previous_tables - {checkpoint, rows.table}:
                    stale_table.close()
            _grow_tree_block(
                table, active, n_trained, min(n_trained + TREES_PER_BLOCK, max_trees)
            )
            yield table
    finally:
        for stale_table in {table, checkpoint} - {rows.table}:
            stale_table.close()


def _grow_tree_block(
    table: RowTable, boosters: Sequence[Booster], n_trained: int, n_target: int
) -> None:
    """Grow all models from ``n_trained`` to ``n_target`` trees, packing the rows only once."""
    spark = table.frame.sparkSession
    n_groups = _choose_parallelism(table, len(boosters))
    total_leaves = sum(booster.settings.num_leaves for booster in boosters)
    step = (
        n_target - n_trained
        if table.is_small
        else math.ceil(MAX_REPLAYED_LEAVES / total_leaves)
    )
    with table.blocks_cached():
        for start in range(n_trained, n_target, step):
            if start > n_trained:
                table.advance_blocks([booster.progress() for booster in boosters])
                for slot, booster in enumerate(boosters):
                    booster.margins_packed(slot)
            stop = min(start + step, n_target)
            run_concurrently(
                spark,
                {
                    i: partial(_grow_trees, table, boosters[i::n_groups], start, stop)
                    for i in range(n_groups)
                },
            )


def _choose_parallelism(table: RowTable, n_models: int) -> int:
    """Return the number of model groups (lanes) to train concurrently. This does not affect the resulting trees.

    Each group runs its own passes, so the executors stay busy while another group is between passes. A group costs
    one extra scan per tree level, so groups are added only to use idle cores or per ``MODELS_PER_LANE`` models.
    """
    cores = table.frame.sparkSession.sparkContext.defaultParallelism
    return min(
        max(cores // table.tasks, math.ceil(n_models / MODELS_PER_LANE)),
        n_models,
        MAX_LANES,
    )


def _grow_trees(
    table: RowTable, boosters: Sequence[Booster], n_trained: int, n_target: int
) -> None:
    """Grow trees level by level. Unless the table is small, models synchronise after each tree to free shuffle data."""
    for trees in [n_target] if table.is_small else range(n_trained + 1, n_target + 1):
        with closing(
            DirectLevels(table) if table.is_small else ShuffledLevels(table)
        ) as levels:
            while requests := {
                i: booster.request()
                for i, booster in enumerate(boosters)
                if len(booster.trees) < trees
            }:
                for i, split_choices in levels.choose(requests).items():
                    boosters[i].absorb(split_choices)


def fit_seeds(
    rows: BinnedRows, settings: TreeSettings, seeds: Sequence[int], trees: int
) -> list[BoostedTreesModel]:
    """Fit one model per seed, each on the full dataset."""
    boosters = [Booster(rows, replace(settings, seed=seed)) for seed in seeds]
    for _ in train_boosters(rows, boosters, trees):
        log.info("grew %d of %d trees", len(boosters[0].trees), trees)
    return [booster.model() for booster in boosters]


class BoostedTrees(Estimator):
    """Fit a fixed number of trees to the labelled rows of a packed table. ``key`` must be unique.

    Each feature is discretised into at most ``max_bins`` bins; fewer bins train faster but give coarser splits.
    Binning scans the input five times, so materialise or cache it if it is expensive to compute.
    """

    def __init__(
        self,
        settings: TreeSettings,
        trees: int,
        key: str,
        label: str,
        max_bins: int = MAX_BINS,
    ):
        super().__init__()
        self.settings = settings
        self.trees = trees
        self.key = key
        self.label = label
        self.max_bins = max_bins

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        with BinnedRows(dataset, self.key, self.label, max_bins=self.max_bins) as rows:
            return fit_seeds(rows, self.settings, [self.settings.seed], self.trees)[0]
