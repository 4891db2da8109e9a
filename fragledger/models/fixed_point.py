"""Fixed-point solver for ``value = step(value)`` on a column with one value per player.

Each iteration runs several joins over the fight table, so Anderson acceleration (Walker and Ni,
2011) is used to reduce the iteration count. The next iterate is the combination of recent proposals
that minimises the combined residual. This needs only the residuals' dot products, which are
collected as metrics while each iteration is written.

The history accounts for most of the data shuffled and written. It stores only differences, which
shrink as the fit converges, so single precision is enough. Values and errors use double precision.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.workspace import discard, materialize_measured

_HISTORY_SIZE = 8
_MAX_ITERATIONS = 1000
# An accelerated step has overshot if the squared residual norm grows by more than this factor.
_OVERSHOOT = 4


def solve(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Iterate ``step`` until no row's ``error`` exceeds ``tolerance`` and return the final result.

    ``initial_df`` must have a ``value`` column. ``step`` must preserve all columns and add
    ``error``, the remaining error in ``value``, and ``proposal``, an improved estimate.
    """
    empty_array = F.array().cast("array<float>")
    state = initial_df.withColumns(
        {"_latest": F.col("value"), "_offsets": empty_array, "_moves": empty_array}
    )
    columns = state.columns
    residual = "float(coalesce(proposal - value, double('infinity')))"
    # Store earlier proposals as offsets from the latest one.
    offsets = "transform(_offsets, earlier -> float(earlier + (_latest - proposal)))"
    history_cols = {
        "_offsets": F.expr(f"slice(array_prepend({offsets}, 0f), 1, {_HISTORY_SIZE})"),
        "_moves": F.expr(
            f"slice(array_prepend(_moves, {residual}), 1, {_HISTORY_SIZE})"
        ),
    }
    dot_products = (
        F.expr(f"sum(double(_moves[0]) * get(_moves, {i}))")
        for i in range(_HISTORY_SIZE)
    )
    metric_exprs = {
        "error": F.zeroifnull(F.max("error")),
        "dots": F.array(*dot_products),
    }
    terms = "transform(_weights, (weight, i) -> weight * _offsets[i])"
    next_value = F.expr(f"aggregate({terms}, proposal, (total, term) -> total + term)")

    accepted, gram = state, np.zeros((0, 0))
    for _ in range(_MAX_ITERATIONS):
        result, metrics = materialize_measured(
            step(state).withColumns(history_cols), **metric_exprs
        )
        if metrics["error"] <= tolerance:
            discard(accepted)
            return result.drop("_offsets", "_moves")
        if len(gram) <= 1 or metrics["dots"][0] <= _OVERSHOOT * gram[0, 0]:
            discard(accepted)
            accepted = result
            gram = _update_gram_matrix(gram, metrics["dots"])
        else:
            # Restart from the unaccelerated proposal of the last accepted iteration.
            discard(result)
            gram = gram[:1, :1]
        weighted = accepted.withColumn("_weights", F.lit(_mixing_weights(gram)))
        state = weighted.withColumns(
            {"value": next_value, "_latest": F.col("proposal")}
        ).select(columns)
    raise RuntimeError(
        f"no convergence in {_MAX_ITERATIONS} passes; error is {metrics['error']}"
    )


def _update_gram_matrix(gram: np.ndarray, dot_products: list[float]) -> np.ndarray:
    """Return the updated Gram matrix of the residual history, newest first."""
    size = min(len(gram) + 1, _HISTORY_SIZE)
    updated = np.empty((size, size))
    updated[1:, 1:] = gram[: size - 1, : size - 1]
    updated[0, :] = updated[:, 0] = dot_products[:size]
    return updated


def _mixing_weights(gram: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of the combined residual."""
    weights = np.linalg.solve(gram + 1e-9 * np.diag(np.diag(gram)), np.ones(len(gram)))
    return (weights / weights.sum()).tolist()
