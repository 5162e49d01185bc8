"""Model queries. Predictive models are trained on an earlier period and score a later one."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemetrics.functions.clock import utc_ntz_literal
from linemetrics.models import (
    health_states,
    missing_status,
    pillar_profiles,
    time_to_breakdown,
)
from linemetrics.models.breakdown_risk import RiskModel, build_risk_examples
from linemetrics.models.defect_odds import fit_defect_odds
from linemetrics.models.forecast import forecast_oee
from linemetrics.models.weibull import fit_weibull, machine_lifetimes
from linemetrics.operators.wear import cycles_with_wear
from linemetrics.plans.inputs import read_summary, read_valid
from linemetrics.schemas import MACHINE_KEYS, MACHINE_HOUR_KEYS
from linemetrics.session import checkpoint_dataframe
from linemetrics.sources.dataset import Dataset
from linemetrics.sources.lookups import broadcast_if_small
from linemetrics.sources.store import Store

EVENT_TRAINING_END = datetime(2025, 10, 27, tzinfo=UTC)
SUMMARY_TRAINING_END = datetime(2025, 10, 13, tzinfo=UTC)


def expected_time_to_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to the next breakdown for each machine and starting status."""
    return time_to_breakdown.expected_time_to_breakdown(read_valid(spark, data_dir))


def failure_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution per machine type to distinguish wear-out from random failures."""
    return fit_weibull(machine_lifetimes(read_valid(spark, data_dir)))


def defect_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of wear and a preceding defect on defect odds, per machine type."""
    return fit_defect_odds(cycles_with_wear(read_valid(spark, data_dir)))


def breakdown_risk_model(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = EVENT_TRAINING_END,
    store: Store | None = None,
) -> DataFrame:
    """Train and save a breakdown risk model, then score labelled cycles in the holdout period."""
    store = store or Store.scratch(Dataset(spark, data_dir))
    examples = checkpoint_dataframe(
        build_risk_examples(read_valid(spark, data_dir)).dropna(subset=["label"])
    )
    model = RiskModel.train(examples, before=training_end)
    model.save(
        store.root
        / "models"
        / f"breakdown_risk-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
    )
    return examples.where(F.col("event_time") >= training_end).select(
        "event_id", *MACHINE_KEYS, "label", model.risk().alias("risk")
    )


def missing_status_model(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = EVENT_TRAINING_END,
    store: Store | None = None,
) -> DataFrame:
    """Train and save category rules, then predict categories for unlabelled and holdout events."""
    data = Dataset(spark, data_dir)
    events = data.events().join(data.statuses(), "status_code", "left")
    is_training = F.col("category").isNotNull() & (F.col("event_time") < training_end)
    rules = missing_status.train_category_rules(events.where(is_training))
    saved_rules = (store or Store.scratch(data)).publish("models/category_rules", rules)
    predictions = missing_status.with_predicted_category(
        events.where(~is_training), broadcast_if_small(saved_rules)
    )
    return predictions.select(
        "event_id", F.col("category").alias("actual_category"), "predicted_category"
    )


def oee_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = SUMMARY_TRAINING_END
) -> DataFrame:
    """Return a one-week forecast of hourly OEE per machine, alongside the actual values."""
    summary = read_summary(spark, data_dir)
    hour = F.col("hour_bucket")
    start = utc_ntz_literal(training_end)
    end = utc_ntz_literal(training_end + timedelta(weeks=1))
    holdout = summary.where((hour >= start) & (hour < end))
    actuals = holdout.select(*MACHINE_HOUR_KEYS, F.col("oee_pct").alias("actual_oee"))
    return forecast_oee(summary.where(hour < start), actuals)


def machine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into four clusters by availability, performance and quality."""
    return pillar_profiles.cluster_machines(read_summary(spark, data_dir))


def hourly_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores from the three OEE components, relative to each machine."""
    return pillar_profiles.score_anomalies(read_summary(spark, data_dir))


def hidden_wear_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each cycle's hidden health state and flag transitions to the degraded state."""
    segments = checkpoint_dataframe(
        health_states.build_cycle_segments(read_valid(spark, data_dir))
    )
    return health_states.infer_health_states(
        segments, health_states.fit_health_model(segments)
    )
