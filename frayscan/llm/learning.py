"""Distributed training of linear models on hashed features, using one Spark job per epoch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Gradient = Callable[[np.ndarray, list[dict]], np.ndarray]

_BATCH_SIZE = 64


def fit_weights(
    examples: DataFrame,
    gradient_fn: Gradient,
    shape: tuple[int, ...],
    epochs: int,
    learning_rate: float,
    n_shards: int = 6,
) -> np.ndarray:
    """Minimise a convex loss over materialised `examples`; `gradient_fn(weights, rows)` is its mini-batch gradient.

    In each epoch, every shard runs an AdaGrad pass from the shared weights, and the results are averaged (iterative
    parameter mixing; McDonald et al., 2010). Shard assignment and row order are determined by hash, so the weights do
    not depend on the cluster. The caller must limit the examples so that a shard fits in one task. An empty input
    returns zero weights.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        weights, squared_gradients = local_state = state_bc.value.copy()
        for batch in shard.sort_by("draw").combine_chunks().to_batches(_BATCH_SIZE):
            gradient = gradient_fn(weights, batch.to_pylist())
            squared_gradients += gradient**2
            weights -= learning_rate * gradient / np.sqrt(squared_gradients + 1)
        return pa.table({"shard": shard["shard"][:1], "state": [local_state.tobytes()]})

    hashed = examples.withColumn("draw", F.xxhash64(*examples.columns))
    shards = hashed.withColumn(
        "shard", F.pmod("draw", F.lit(n_shards))
    ).repartitionByRange(n_shards, "shard")
    state = np.zeros((2, *shape))
    for _ in range(epochs):
        state_bc = examples.sparkSession.sparkContext.broadcast(state)
        shard_states = sorted(
            shards.groupBy("shard")
            .applyInArrow(train_shard, "shard long, state binary")
            .collect()
        )
        state = np.mean(
            [np.frombuffer(row.state).reshape(state.shape) for row in shard_states]
            or [state],
            axis=0,
        )
        state_bc.unpersist()
    return state[0].copy()
