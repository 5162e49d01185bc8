"""Iterative fitting of one small model per key, with all keys updated in the same Spark job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.operators.keys import broadcast_if_small
from linemetrics.session import checkpoint_dataframe


def iterate_until_converged(
    estimates: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    max_steps: int = 200,
) -> DataFrame:
    """Apply ``update_fn`` to the estimates until every row has converged (``is_settled``).

    The estimates stay distributed and are checkpointed after each iteration, so the number of keys
    is not limited by a single process, nor the number of iterations by query plan size.
    """
    estimates = checkpoint_dataframe(estimates)
    row_count = estimates.count()
    for _ in range(max_steps):
        estimates = checkpoint_dataframe(
            update_fn(broadcast_if_small(estimates, row_count))
        )
        if estimates.where(~F.col("is_settled")).isEmpty():
            return estimates
    raise ArithmeticError(f"the fit did not settle within {max_steps} steps")
