"""Predict, for each production cycle, the risk of a breakdown within the machine's next events.

Machines slow down shortly before they fail, are more likely to fail the longer they have run, and
have different baseline failure rates. Each feature compares a cycle with the same machine's earlier
events, which avoids data leakage and lets one model cover both fast and slow machines.
"""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import is_breakdown, is_running
from linemetrics.operators.events import machine_timelines
from linemetrics.operators.scans import Lag, RunningSum, RunningSumWithReset
from linemetrics.schemas import MACHINE_KEYS
from linemetrics.session import checkpoint_dataframe
from linemetrics.sources.files import Location

FEATURES = ["slowdown", "marked_slowdown", "log_age", "log_breakdown_rate"]

# Slowdowns are log ratios. Above the first threshold they are distinguishable from noise; they are
# clipped at the second so that an outlier cannot dominate.
_NORMAL_SLOWDOWN = 0.05
_MAX_SLOWDOWN = 0.3

# Prior for a machine with no history: one breakdown per this many events.
_PRIOR_EVENT_COUNT = 30


def _binned_features() -> dict[str, Column]:
    """Return the features, binned so that any history reduces to a bounded set of weighted rows."""

    def round_to_bin(value: Column, bin_width: float) -> Column:
        return F.rint(value / bin_width) * bin_width

    log_ratio = F.col("log_time") - F.col("log_time_total") / F.col("cycles")
    clipped = F.greatest(
        F.least(log_ratio, F.lit(_MAX_SLOWDOWN)), F.lit(-_MAX_SLOWDOWN)
    )
    slowdown = round_to_bin(clipped, 0.02)
    breakdown_rate = (F.col("breakdowns") + 1) / (F.col("events") + _PRIOR_EVENT_COUNT)
    return {
        "slowdown": slowdown,
        "marked_slowdown": F.greatest(slowdown - _NORMAL_SLOWDOWN, F.lit(0.0)),
        "log_age": round_to_bin(F.log("cycles_since_breakdown"), 0.5),
        "log_breakdown_rate": round_to_bin(F.log(breakdown_rate), 0.2),
    }


def build_risk_examples(valid_events: DataFrame, horizon: int = 5) -> DataFrame:
    """Return each production cycle with its features, ``label`` and the time the label was known.

    The label is 1 if a breakdown occurs within the next ``horizon`` events. Both ``label`` and
    ``labelled_at`` are null until that many events have followed.
    """
    cycle_flag = is_running().cast("int")
    breakdown_flag = is_breakdown().cast("int")
    timelines = (
        machine_timelines(
            valid_events.withColumn("log_time", F.log("cycle_time_sec") * cycle_flag)
        )
        .scan(
            events=RunningSum(F.lit(1)),
            breakdowns=RunningSum(breakdown_flag),
            cycles=RunningSum(cycle_flag),
            cycles_since_breakdown=RunningSumWithReset(
                cycle_flag, restart=is_breakdown()
            ),
            log_time_total=RunningSum("log_time"),
        )
        .reversed()
        .scan(
            labelled_at=Lag("event_time", horizon),
            breakdowns_by_then=Lag("breakdowns", horizon),
        )
    )
    label = (F.col("breakdowns_by_then") > F.col("breakdowns")).cast("int")
    examples = timelines.rows.where(is_running()).withColumns(
        _binned_features() | {"label": label}
    )
    return examples.select(
        "event_id", *MACHINE_KEYS, "event_time", "labelled_at", "label", *FEATURES
    )


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on :data:`FEATURES`, or a fixed risk for single-class training data."""

    intercept: float = 0.0
    weights: dict[str, float] | None = None
    fixed_risk: float = 0.0

    @classmethod
    def train(cls, examples: DataFrame, before: datetime) -> "RiskModel":
        """Fit the model on examples labelled earlier than the ``before`` cutoff."""
        training_examples = examples.where(F.col("labelled_at") < before)
        bin_counts = checkpoint_dataframe(
            training_examples.groupBy("label", *FEATURES).count()
        )
        min_label, max_label = bin_counts.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return cls(fixed_risk=float(max_label or 0))
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
            bin_counts.withColumn("features", array_to_vector(F.array(*FEATURES)))
        )
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, file: Location) -> "RiskModel":
        """Load a model written by :meth:`save`."""
        return cls(**file.read_json())

    def save(self, file: Location) -> None:
        """Write the model to a new JSON file."""
        file.write_json(asdict(self))

    def risk(self) -> Column:
        """Return the predicted risk, from 0 to 1, for rows of :func:`build_risk_examples`."""
        if self.weights is None:
            return F.lit(self.fixed_risk)
        log_odds = sum(F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-(log_odds + self.intercept)))
