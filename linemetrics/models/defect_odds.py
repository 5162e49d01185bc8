"""Logistic regression of defects on wear and a previous-cycle defect flag, per ``machine_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import has_defects
from linemetrics.functions.linear import dot, solve
from linemetrics.models.fitting import iterate_until_converged
from linemetrics.session import checkpoint_dataframe

COEFFICIENTS = ["intercept", "wear_coef", "previous_coef"]

# The wear coefficient is expressed per this many cycles.
WEAR_UNIT = 100

_COUNT_COLUMNS = ["machine_id", "examples", "defect_examples"]
_BEST_COEF_COLUMNS = [f"best_{name}" for name in COEFFICIENTS]
_COEF_INDICES = range(len(COEFFICIENTS))
_CONVERGENCE_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-10


def _log_loss_aggregates() -> list[Column]:
    """Return aggregates for the log loss, its gradient and its Hessian over grouped cycles."""
    features = [
        F.lit(1.0),
        F.col("wear") / WEAR_UNIT,
        F.col("follows_defect").cast("double"),
    ]
    log_odds = dot(features, [F.col(name) for name in COEFFICIENTS])
    prob = 1 / (1 + F.exp(-log_odds))
    cycles = F.col("cycles")
    defective = F.col("defective")
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return [
        F.sum(cycles * softplus - defective * log_odds).alias("log_loss"),
        *(
            F.sum((cycles * prob - defective) * features[i]).alias(f"g{i}")
            for i in _COEF_INDICES
        ),
        *(
            F.sum(cycles * prob * (1 - prob) * features[i] * features[j]).alias(
                f"h{i}{j}"
            )
            for i in _COEF_INDICES
            for j in _COEF_INDICES[i:]
        ),
    ]


def _newton_step() -> list[Column]:
    """Take a Newton step on the regularized loss, or backtrack halfway if the loss increased."""
    current = [F.col(name) for name in COEFFICIENTS]
    best = [F.col(name) for name in _BEST_COEF_COLUMNS]
    loss = F.col("log_loss") + dot(current, current) / 2
    loss_increased = loss > F.col("best_loss") * (1 + _LOSS_TOLERANCE)
    steps = solve(
        [
            [F.col(f"h{min(i, j)}{max(i, j)}") + int(i == j) for j in _COEF_INDICES]
            for i in _COEF_INDICES
        ],
        [F.col(f"g{i}") + current[i] for i in _COEF_INDICES],
    )
    columns = [
        F.least(loss, "best_loss").alias("best_loss"),
        (
            ~loss_increased & (F.greatest(*map(F.abs, steps)) <= _CONVERGENCE_TOLERANCE)
        ).alias("is_settled"),
    ]
    for i in _COEF_INDICES:
        backtracked = (current[i] + best[i]) / 2
        updated = current[i] - steps[i]
        columns.append(
            F.when(loss_increased, backtracked)
            .otherwise(updated)
            .alias(COEFFICIENTS[i])
        )
        columns.append(
            F.when(loss_increased, best[i])
            .otherwise(current[i])
            .alias(_BEST_COEF_COLUMNS[i])
        )
    return columns


def fit_defect_odds(cycles: DataFrame) -> DataFrame:
    """Fit coefficients that minimize the log loss plus an L2 penalty (half their sum of squares).

    Cycles with identical features are pre-aggregated into counts, so each iteration processes far
    fewer rows than there are cycles, and no task holds all the rows for a ``machine_id``.
    """
    cycle_counts = checkpoint_dataframe(
        cycles.where(F.col("defect_units").isNotNull())
        .groupBy("machine_id", "wear", "follows_defect")
        .agg(F.count("*").alias("cycles"), F.count_if(has_defects()).alias("defective"))
    )
    example_count = F.sum("cycles")
    defective_count = F.sum("defective")
    initial_estimates = cycle_counts.groupBy("machine_id").agg(
        example_count.alias("examples"),
        defective_count.alias("defect_examples"),
        F.log((defective_count + 1) / (example_count - defective_count + 1)).alias(
            "intercept"
        ),
        *(F.lit(0.0).alias(name) for name in [*COEFFICIENTS[1:], *_BEST_COEF_COLUMNS]),
        F.lit(float("inf")).alias("best_loss"),
    )
    aggregates = _log_loss_aggregates()
    update_columns = _newton_step()

    def update_estimates(estimates: DataFrame) -> DataFrame:
        state_columns = [
            *_COUNT_COLUMNS,
            *COEFFICIENTS,
            *_BEST_COEF_COLUMNS,
            "best_loss",
        ]
        aggregated = (
            cycle_counts.join(estimates, "machine_id")
            .groupBy(*state_columns)
            .agg(*aggregates)
        )
        return aggregated.select(*_COUNT_COLUMNS, *update_columns)

    return iterate_until_converged(initial_estimates, update_estimates).select(
        *_COUNT_COLUMNS, *COEFFICIENTS
    )
