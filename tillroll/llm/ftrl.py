"""Sparse linear text models, trained with follow-the-regularised-leader (FTRL) and elastic-net regularisation.

The update is FTRL-Proximal (McMahan et al., 2013). A bounded sample is partitioned into shards. In each pass, every
shard trains in its own task from the shared state, and the states are averaged (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.llm.texts import parent_indices
from tillroll.operators.skew import array_literal
from tillroll.workspace import materialize

ROWS_PER_SHARD = 4000

# Maps a batch's (scores, labels, intercepts) to the gradients of its summed loss with respect to scores and intercepts.
GradientFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, cells: np.ndarray, row_count: int, column_bits: int
    ) -> "SparseRows":
        """Build a count matrix from cells packed as `row << column_bits | column`. Sorts `cells` in place."""
        cells.sort()
        is_run_start = np.ones(len(cells), bool)
        np.not_equal(cells[1:], cells[:-1], out=is_run_start[1:])
        run_starts = np.flatnonzero(is_run_start)
        unique_cells = cells[run_starts]
        offsets = np.searchsorted(
            unique_cells >> column_bits, np.arange(row_count + 1, dtype=cells.dtype)
        )
        counts = np.diff(run_starts, append=len(cells))
        return cls(
            offsets,
            (unique_cells & (1 << column_bits) - 1).astype(np.int32),
            counts.astype(np.float32),
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by matrix row, given one scalar or vector per stored value."""
        sums = np.zeros((len(self.offsets) - 1, *entries.shape[1:]))
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(entries, self.offsets[:-1][non_empty])
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights.take(self.columns, axis=0) * self.values[:, None])


FeatureExtractor = Callable[[pa.StringArray], SparseRows]


def sample_examples(
    labelled: DataFrame, label_counts: Sequence[int], limit: int, balanced: bool
) -> DataFrame:
    """Materialize at most `limit` distinct `(text, label)` rows, each with its `shard` and row number `place`.

    `label_counts` holds the row count per label, indexed from 0. A `balanced` sample keeps all rows of rare labels and
    splits the remaining quota evenly; otherwise label proportions are preserved. Rows are sampled by content hash, so
    duplicates count once, and the sample is independent of ids and partitioning.
    """
    fractions = [limit / sum(label_counts)] * len(label_counts)
    remaining = limit
    if balanced:
        for rank, label in enumerate(np.argsort(label_counts, kind="stable")):
            quota = min(label_counts[label], remaining / (len(label_counts) - rank))
            fractions[label], remaining = quota / label_counts[label], remaining - quota
    num_shards = math.ceil(min(limit, sum(label_counts)) / ROWS_PER_SHARD)
    sampled = (
        labelled.select("text", "label", F.xxhash64("text", "label").alias("draw"))
        .where(
            F.pmod("draw", F.lit(2**40)) / 2**40
            < F.get(array_literal(fractions, DoubleType()), "label")
        )
        .withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(num_shards)))
    )
    row_number = F.row_number().over(Window.partitionBy("shard").orderBy("draw"))
    sharded = (
        sampled.distinct()
        .repartition(num_shards, "shard")
        .withColumn("place", row_number)
    )
    return materialize(
        sharded.where(F.col("place") <= limit // num_shards).drop("draw")
    )


@dataclass(frozen=True)
class FtrlTrainer:
    """An FTRL-Proximal trainer with learning rate `rate`, L1/L2 penalties and `steps` mini-batches per shard and pass."""

    rate: float
    l1: float
    l2: float
    smoothing: float = 1.0
    passes: int = 3
    steps: int = 250
    batch_rows: int = 16

    def fit(
        self,
        examples: DataFrame,
        featurize: FeatureExtractor,
        shape: tuple[int, int],
        num_intercepts: int,
        grad_fn: GradientFunction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit and return weights of `shape` (features, scores) and `num_intercepts` rows of unpenalised intercepts."""
        num_features, num_scores = shape
        state = np.zeros((num_features + num_intercepts, 2, num_scores), np.float32)
        train_fn = partial(self._train, featurize, num_intercepts, grad_fn)
        for _ in range(self.passes):
            state = state + self._mean_change(examples, state, train_fn)
        weights = self._leader(state, num_intercepts)
        return weights[:num_features], weights[num_features:]

    @staticmethod
    def _mean_change(
        examples: DataFrame, state: np.ndarray, train_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            delta = train_fn(shard.sort_by("place"), broadcast_state.value)
            indices = np.flatnonzero(delta.any(axis=(1, 2)))
            sparse_delta = {
                "touched": [indices.tobytes()],
                "change": [delta[indices].tobytes()],
            }
            return pa.table({"shard": shard["shard"][:1], **sparse_delta})

        shards = examples.repartition(
            examples.sparkSession.sparkContext.defaultParallelism, "shard"
        ).groupBy("shard")
        deltas = sorted(
            shards.applyInArrow(
                train_shard, "shard bigint, touched binary, change binary"
            ).collect()
        )
        broadcast_state.destroy()
        total = np.zeros_like(state)
        for _, indices, delta in deltas:
            total[np.frombuffer(indices, np.int64)] += np.frombuffer(
                delta, np.float32
            ).reshape(-1, *state.shape[1:])
        return total / max(len(deltas), 1)

    def _train(
        self,
        featurize: FeatureExtractor,
        num_intercepts: int,
        grad_fn: GradientFunction,
        shard: pa.Table,
        initial: np.ndarray,
    ) -> np.ndarray:
        """Train on one shard and return the delta from the `initial` state.

        The state holds each parameter's adjusted gradient sum and its sum of squared gradients. The delta is averaged
        over the second half of the steps, so that the last few batches do not dominate it.
        """
        state = initial.copy()
        delta = np.zeros_like(initial)
        intercept_ids = np.arange(len(initial) - num_intercepts, len(initial))

        def prepare_batch(batch: pa.Table) -> tuple[SparseRows, np.ndarray, np.ndarray]:
            features = featurize(batch["text"].combine_chunks())
            active_ids, local_columns = np.unique(features.columns, return_inverse=True)
            compact = SparseRows(
                features.offsets,
                local_columns.astype(np.int32),
                features.values.astype(np.float32),
            )
            return (
                compact,
                batch["label"].to_numpy(),
                np.append(active_ids, intercept_ids),
            )

        batches = (
            prepare_batch(shard.slice(start, self.batch_rows))
            for start in range(0, len(shard), self.batch_rows)
        )
        for step, (features, labels, active_ids) in zip(
            range(self.steps), cycle(batches)
        ):
            active_state = state[active_ids]
            weights = self._leader(active_state, num_intercepts)
            score_grad, intercept_grad = grad_fn(
                features.dot(weights), labels, weights[-num_intercepts:]
            )
            grad = np.zeros(weights.shape)
            for score_index, entries in enumerate(
                score_grad[parent_indices(features.offsets)].T * features.values
            ):
                grad[:, score_index] = np.bincount(
                    features.columns, entries, len(active_ids)
                )
            grad[-num_intercepts:] = intercept_grad
            sigma = (
                np.sqrt(active_state[:, 1] + grad**2) - np.sqrt(active_state[:, 1])
            ) / self.rate
            update = np.stack([grad - sigma * weights, grad**2], axis=1)
            state[active_ids] = active_state + update
            delta[active_ids] += update * min(1, 2 - 2 * step / self.steps)
        return delta

    def _leader(self, state: np.ndarray, num_intercepts: int) -> np.ndarray:
        """Return the parameters that minimise the regularised cumulative loss. The L1 penalty keeps most at exactly 0."""
        penalty_mask = (np.arange(len(state)) < len(state) - num_intercepts).astype(
            np.float32
        )[:, None]
        grad_sums = state[:, 0]
        squared_grad_sums = state[:, 1]
        thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - self.l1 * penalty_mask, 0
        )
        return -thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate
            + self.l2 * penalty_mask
        )
