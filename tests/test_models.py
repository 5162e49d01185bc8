"""Validate models against their defining equations, held-out data and synthetic ground truth."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import pairwise, product
from pathlib import Path
from random import Random
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linemetrics.models import health_states
from linemetrics.models.breakdown_risk import FEATURES, RiskModel, build_risk_examples
from linemetrics.models.defect_odds import fit_defect_odds
from linemetrics.models.forecast import forecast_oee
from linemetrics.models.missing_status import (
    train_category_rules,
    with_predicted_category,
)
from linemetrics.models.pillar_profiles import cluster_machines
from linemetrics.models.weibull import fit_weibull
from linemetrics.plans import models
from linemetrics.plans.cycles_sql import CYCLES_WITH_WEAR_SQL
from linemetrics.plans.inputs import read_valid
from linemetrics.plans.shared_sql import ENRICHED, VALID
from linemetrics.schemas import MACHINE_KEYS, PERCENT_COLUMNS, SUMMARY_SCHEMA
from linemetrics.session import checkpoint_dataframe
from linemetrics.sources.dataset import Dataset
from linemetrics.sources.files import Location
from tests import brute_force
from tests.brute_force import BREAKDOWN_CATEGORY
from tests.builders import (
    JAM,
    TOOL_CHANGE,
    timestamp_at,
    make_enriched_df,
    event,
    make_df,
    values,
)
from tests.compare import collect_dicts, fetch_sql_rows

pytestmark = pytest.mark.usefixtures("spark")

OPERATING_HOURS_SQL = "FROM hourly_production_summary WHERE operating_time_sec > 0"


def load_valid_timelines(data_dir):
    return brute_force.build_timelines(fetch_sql_rows(data_dir, f"FROM {VALID}"))


def build_oee_feature_matrix(hourly_rows):
    return np.array(
        [[float(row[column]) for column in PERCENT_COLUMNS[:3]] for row in hourly_rows]
    )


def test_expected_time_to_breakdown_satisfies_first_step_equations(spark, data_dir):
    actual = {
        row[:3]: row[3:]
        for row in values(models.expected_time_to_breakdown(spark, data_dir))
    }
    outcomes = defaultdict(list)
    for machine, events in load_valid_timelines(data_dir).items():
        while events and events[-1]["category"] != BREAKDOWN_CATEGORY:
            events.pop()
        for current, next_event in pairwise(events):
            if current["category"] != BREAKDOWN_CATEGORY:
                _, remaining_sec = actual.get(
                    (*machine, next_event["status_code"]), (0, 0)
                )
                outcomes[*machine, current["status_code"]].append(
                    float(current["cycle_time_sec"]) + remaining_sec
                )
    assert actual.keys() == outcomes.keys()
    for key, times in outcomes.items():
        assert actual[key] == pytest.approx((len(times), fmean(times)), rel=1e-9)


def test_weibull_fits_match_bisection_reference(spark, data_dir):
    lifetimes = defaultdict(list)
    for (_, machine_id), events in load_valid_timelines(data_dir).items():
        lifetimes[machine_id] += brute_force.compute_lifetimes(events)
    lifetimes = {
        key: samples
        for key, samples in lifetimes.items()
        if len({t for t, failed in samples if failed}) > 1
    }
    fits = {
        row[0]: row[1:] for row in values(models.failure_weibull_fit(spark, data_dir))
    }
    assert fits.keys() == lifetimes.keys()
    for key, samples in lifetimes.items():
        failure_count = sum(failed for _, failed in samples)
        expected = (
            failure_count,
            len(samples) - failure_count,
            *brute_force.weibull(samples),
        )
        assert fits[key] == pytest.approx(expected, rel=1e-9)


def test_weibull_fits_converge_on_extreme_lifetimes(spark):
    lifetimes = {
        "nearly equal": [(9999.98, True), (9999.99, True)],
        "outlived": [(100.0, True), (100.01, True), (5e6, False)],
        "scattered": [(0.01, True), (9e7, True), *[(3.0, False)] * 50],
    }
    rows = [
        (key, duration, failed)
        for key, samples in lifetimes.items()
        for duration, failed in samples
    ]
    fits_df = fit_weibull(
        spark.createDataFrame(rows, ["machine_id", "life_sec", "failed"])
    )
    for key, shape, scale in values(fits_df, "machine_id", "shape", "scale_sec"):
        assert (shape, scale) == pytest.approx(
            brute_force.weibull(lifetimes.pop(key)), rel=1e-7
        )
    assert not lifetimes


def assert_minimises_penalised_loss(fits, cycles):
    cycles_by_machine = brute_force.group_rows(cycles, "machine_id", order=())
    assert sorted(cycles_by_machine) == [fit[:1] for fit in fits]
    for machine_id, example_count, positive_count, *coefficients in fits:
        features = np.array(
            [
                [1, c["wear"] / 100, c["follows_defect"]]
                for c in cycles_by_machine[machine_id,]
            ]
        )
        labels = np.array(
            [c["defect_units"] > 0 for c in cycles_by_machine[machine_id,]]
        )
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        assert (example_count, positive_count) == (len(labels), labels.sum())
        assert features.T @ (probabilities - labels) + coefficients == pytest.approx(
            [0] * 3, abs=1e-6
        )


def test_defect_odds_fit_minimises_penalised_loss(spark, data_dir):
    cycles = fetch_sql_rows(
        data_dir, f"FROM ({CYCLES_WITH_WEAR_SQL}) WHERE defect_units IS NOT NULL"
    )
    assert_minimises_penalised_loss(
        values(models.defect_driver_model(spark, data_dir)), cycles
    )


def test_defect_odds_fit_converges_on_separable_and_single_class_data(spark):
    cycles_df = spark.range(3000).selectExpr(
        "element_at(array('always', 'never', 'when worn'), int(id % 3) + 1) AS machine_id",
        "id * 10 AS wear",
        "id % 7 = 0 AS follows_defect",
        "int(id % 3 = 0 OR id % 3 = 2 AND id > 2900) AS defect_units",
    )
    assert_minimises_penalised_loss(
        values(fit_defect_odds(cycles_df)), collect_dicts(cycles_df)
    )


def test_risk_labels_look_five_events_ahead(spark, data_dir):
    expected = [
        (
            current["event_id"],
            int(
                any(e["category"] == BREAKDOWN_CATEGORY for e in events[n + 1 : n + 6])
            ),
        )
        for events in load_valid_timelines(data_dir).values()
        for n, current in enumerate(events[:-5])
        if current["status_code"] == 1
        and current["event_time"] >= models.EVENT_TRAINING_END
    ]
    scored_rows = values(
        models.breakdown_risk_model(spark, data_dir), "event_id", "label", "risk"
    )
    assert [row[:2] for row in scored_rows] == sorted(expected)
    assert all(0 <= risk <= 1 for _, _, risk in scored_rows)


def test_risk_model_exceeds_auc_threshold_on_held_out_cycles(spark, sample_dir):
    scored_rows = collect_dicts(models.breakdown_risk_model(spark, sample_dir))
    assert brute_force.compute_roc_auc(scored_rows) > 0.68


def test_risk_features_and_training_do_not_leak_future_data(spark, tmp_path):
    rng = Random(5)
    events = [
        event(
            n,
            n,
            cycle=rng.choice(["10", "11", "13"]),
            status=rng.choice([1] * 9 + [JAM]),
        )
        for n in range(300)
    ]
    past_df = build_risk_examples(make_enriched_df(events[:200]))
    full_df = build_risk_examples(make_enriched_df(events))
    before_cutoff_df = full_df.where(F.col("event_id") < 200)
    assert values(past_df, "event_id", *FEATURES) == values(
        before_cutoff_df, "event_id", *FEATURES
    )

    model = RiskModel.train(full_df, before=timestamp_at(200))
    assert model.weights == pytest.approx(
        RiskModel.train(past_df, before=timestamp_at(200)).weights
    )
    assert RiskModel.train(full_df, before=timestamp_at(0)) == RiskModel(fixed_risk=0.0)
    model_file = Location(spark, str(tmp_path / "model.json"))
    model.save(model_file)
    assert RiskModel.load(model_file) == model


def test_predicted_categories_beat_majority_class_baseline_on_held_out_events(
    spark, sample_dir
):
    training_rows = fetch_sql_rows(
        sample_dir, f"FROM {ENRICHED} WHERE event_time < '2025-10-27'"
    )
    category_counts = Counter(event["category"] for event in training_rows)
    scored_rows = collect_dicts(models.missing_status_model(spark, sample_dir))
    assert len(scored_rows) + len(training_rows) == len(
        fetch_sql_rows(sample_dir, "FROM machine_telemetry")
    )
    assert {row["predicted_category"] for row in scored_rows} <= category_counts.keys()

    labelled = [row for row in scored_rows if row["actual_category"]]
    errors = sum(
        row["predicted_category"] != row["actual_category"] for row in labelled
    )
    baseline_errors = sum(
        max(category_counts, key=category_counts.get) != row["actual_category"]
        for row in labelled
    )
    assert errors < 0.4 * baseline_errors


def test_unseen_feature_values_fall_back_to_coarser_rules():
    tool_changes = [
        event(n, cycle="120", good=0, status=TOOL_CHANGE) for n in range(10)
    ]
    rules_df = train_category_rules(
        make_enriched_df([*tool_changes, *(event(n) for n in range(10, 30))])
    )
    unlabelled_df = make_df(
        [
            event(1, cycle="121", good=0, status=None, machine=("new", "new")),
            event(2, cycle="-3", good=0, status=None),
            event(3, cycle="120", good=None, defect=None, status=None),
        ]
    )
    assert values(
        with_predicted_category(unlabelled_df, rules_df),
        "event_id",
        "predicted_category",
    ) == [
        (1, "Planned Maintenance"),
        (2, "Planned Maintenance"),
        (3, "Production"),
    ]
    untrained_predictions_df = with_predicted_category(
        unlabelled_df, train_category_rules(make_enriched_df([]))
    )
    assert values(untrained_predictions_df, "predicted_category") == [(None,)] * 3


def test_forecasts_beat_global_median_baseline_on_held_out_week(spark, sample_dir):
    training_sql = "FROM hourly_production_summary WHERE hour_bucket < '2025-10-13'"
    median = np.median(
        [float(row["oee_pct"]) for row in fetch_sql_rows(sample_dir, training_sql)]
    )
    held_out_rows = values(
        models.oee_forecast(spark, sample_dir), "actual_oee", "forecast_oee"
    )
    actual, forecast = np.array(held_out_rows, dtype=float).T
    assert np.abs(actual - forecast).mean() < 0.6 * np.abs(actual - median).mean()


def test_forecasts_fall_back_to_same_machine_id_then_fleet_then_zero():
    def make_summary_df(*rows):
        columns = ["line_id", "machine_id", "oee_pct"]
        defaults = {"hour_bucket": datetime(2024, 1, 1)}
        return make_df(
            (defaults | dict(zip(columns, row)) for row in rows), SUMMARY_SCHEMA
        )

    history_df = make_summary_df(
        ("a", "A", Decimal(140)), ("a", "B", Decimal(60)), ("a", "C", Decimal(30))
    )
    target_df = make_summary_df(("a", "A"), ("b", "C"), ("b", "D"))
    forecasts = values(
        forecast_oee(history_df, target_df), "machine_id", "forecast_oee"
    )
    assert forecasts == [("A", 100), ("C", 30), ("D", 60)]
    assert (
        values(forecast_oee(make_summary_df(), target_df), "forecast_oee") == [(0,)] * 3
    )


def test_each_machine_is_assigned_to_nearest_centroid(spark, data_dir):
    machines = brute_force.group_rows(
        fetch_sql_rows(data_dir, OPERATING_HOURS_SQL), *MACHINE_KEYS, order=MACHINE_KEYS
    )
    clustered = values(models.machine_clusters(spark, data_dir))
    points = np.array([row[2:5] for row in clustered])
    labels = [row[5] for row in clustered]
    assert [row[:2] for row in clustered] == list(machines)
    assert points == pytest.approx(
        np.array([build_oee_feature_matrix(rows).mean(0) for rows in machines.values()])
    )

    centroids = {
        label: points[np.equal(labels, label)].mean(axis=0) for label in set(labels)
    }
    assert centroids.keys() <= {0, 1, 2, 3}
    assert labels == [
        min(centroids, key=lambda c: np.linalg.norm(p - centroids[c])) for p in points
    ]
    within_cluster_sse = ((points - [centroids[label] for label in labels]) ** 2).sum()
    assert within_cluster_sse < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_anomaly_scores_match_numpy(spark, data_dir):
    expected = {}
    operating_hours = fetch_sql_rows(data_dir, OPERATING_HOURS_SQL)
    for machine, hourly_rows in brute_force.group_rows(
        operating_hours, *MACHINE_KEYS, order=()
    ).items():
        if len(hourly_rows) >= 10:
            deviations = build_oee_feature_matrix(
                hourly_rows
            ) - build_oee_feature_matrix(hourly_rows).mean(axis=0)
            inverse_covariance = np.linalg.inv(
                np.cov(deviations.T, bias=True) + np.eye(3)
            )
            for hourly_row, deviation in zip(hourly_rows, deviations):
                expected[hourly_row["hour_bucket"], *machine] = (
                    deviation @ inverse_covariance @ deviation
                )
    scores = {
        row[:3]: row[3] for row in values(models.hourly_anomaly_scores(spark, data_dir))
    }
    assert scores == pytest.approx(expected, rel=1e-9)


def test_state_posteriors_match_brute_force_path_enumeration():
    counts = np.random.default_rng(1).uniform(0, 9, (3, 1 + 3 + health_states.SYMBOLS))
    model = health_states.HealthModel.from_counts(counts)
    sequences = [[4], [3, 17, 17, 0, 9]]
    uniform_weights = [np.ones(3)] * 2
    segments = {
        "begins_spell": True,
        "symbols": sequences,
        "before": uniform_weights,
        "after": uniform_weights,
    }
    posteriors, _, log_likelihood = model.explain(pd.DataFrame(segments))

    expected, likelihoods = [], []
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probabilities = (
            model.start[paths[:, 0]]
            * model.moves[paths[:, :-1], paths[:, 1:]].prod(axis=1)
            * model.shows[paths, symbols].prod(axis=1)
        )
        expected.extend(
            path_probabilities
            @ (paths == health_states.AILING)
            / path_probabilities.sum()
        )
        likelihoods.append(path_probabilities.sum())
    assert posteriors[:, health_states.AILING] == pytest.approx(expected)
    assert log_likelihood == pytest.approx(np.log(likelihoods).sum())


def make_long_production_run():
    rng = Random(4)
    cycle_ratios = (rng.gauss(1.12 if n % 300 > 220 else 1, 0.07) for n in range(2560))
    return make_enriched_df(
        event(n, n, f"{10 * ratio:.2f}") for n, ratio in enumerate(cycle_ratios)
    )


def test_health_states_are_independent_of_segment_boundaries():
    def fit_and_infer(max_cycles):
        segments_df = checkpoint_dataframe(
            health_states.build_cycle_segments(make_long_production_run(), max_cycles)
        )
        model = health_states.fit_health_model(segments_df, min_gain=0.02)
        states_df = health_states.infer_health_states(segments_df, model)
        return list(
            zip(
                *values(
                    states_df, "event_id", "state", "turns_ailing", "ailing_probability"
                )
            )
        )

    *expected_labels, expected_probabilities = fit_and_infer(10**6)
    for max_cycles in (20, 256):
        *labels, probabilities = fit_and_infer(max_cycles)
        assert labels == expected_labels
        assert probabilities == pytest.approx(expected_probabilities, abs=1e-9)


def test_fit_raises_when_it_does_not_converge(spark, sample_dir):
    with pytest.raises(ArithmeticError):
        health_states.fit_health_model(
            health_states.build_cycle_segments(make_long_production_run()), max_steps=1
        )
    with pytest.raises(ArithmeticError):
        cluster_machines(Dataset(spark, sample_dir).summary(), attempts=1, max_steps=1)


def test_saved_risk_model_reproduces_query_scores(spark, sample_dir, store):
    scored_df = models.breakdown_risk_model(spark, sample_dir, store=store)
    (model_file,) = Path(store.root.path).glob("models/breakdown_risk-*.json")
    model = RiskModel.load(Location(spark, str(model_file)))
    examples_df = build_risk_examples(read_valid(spark, sample_dir)).join(
        scored_df, "event_id", "left_semi"
    )
    assert values(examples_df.select("event_id", model.risk())) == values(
        scored_df, "event_id", "risk"
    )


def test_saved_category_rules_reproduce_query_predictions(spark, sample_dir, store):
    scored_df = models.missing_status_model(spark, sample_dir, store=store)
    rules_df = spark.read.parquet(f"{store.root.path}/models/category_rules/version=1")
    events_df = (
        Dataset(spark, sample_dir).events().join(scored_df, "event_id", "left_semi")
    )
    columns = ["event_id", "predicted_category"]
    assert values(with_predicted_category(events_df, rules_df), *columns) == values(
        scored_df, *columns
    )


def test_injected_degradation_phases_are_detected_and_flagged_once(small_slices):
    rng, events, degraded_ids = Random(2), [], set()
    for machine, baseline_sec in [(("L", "fast"), 2), (("L", "slow"), 300)]:
        for _ in range(6):
            for index in range(50):
                cycle_ratio = rng.gauss(1.17 if index >= 35 else 1, 0.02)
                degraded_ids.update([len(events)] if index >= 35 else [])
                cycle_time = f"{baseline_sec * cycle_ratio:.2f}"
                events.append(
                    event(len(events), len(events), cycle_time, machine=machine)
                )
            events.append(event(len(events), len(events), status=JAM, machine=machine))

    segments_df = health_states.build_cycle_segments(
        make_enriched_df(events), max_cycles=20
    )
    model = health_states.fit_health_model(segments_df)
    states = collect_dicts(health_states.infer_health_states(segments_df, model))
    assert len(states) == 600
    assert (
        len(
            {row["event_id"] for row in states if row["state"] == "ailing"}
            ^ degraded_ids
        )
        <= 3
    )
    assert sum(row["turns_ailing"] for row in states) == 12


def test_breakdown_rate_is_higher_after_degraded_cycles(spark, sample_dir):
    state_by_id = dict(
        values(models.hidden_wear_states(spark, sample_dir), "event_id", "state")
    )
    breakdown_flags = defaultdict(list)
    for events in load_valid_timelines(sample_dir).values():
        for current, next_event in pairwise(events):
            if current["status_code"] == 1:
                breakdown_flags[state_by_id[current["event_id"]]].append(
                    next_event["category"] == BREAKDOWN_CATEGORY
                )
    assert fmean(breakdown_flags["ailing"]) > 3 * fmean(breakdown_flags["sound"])
