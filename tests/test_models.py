"""Tests for the model-fitting jobs, evaluated on held-out readings."""

from datetime import datetime, timedelta
from decimal import Decimal
from math import sin
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from gaugehouse.defaults import CUTOFF, PERIOD_START
from gaugehouse.functions.clock import to_timestamp_ntz
from gaugehouse.models import learning
from gaugehouse.models.forecasts import level_forecast, over_bank_risk, river_outlook
from gaugehouse.models.level_shifts import level_shift_correction, level_shift_detection
from gaugehouse.models.rating_curves import discharge_gap_fill, rating_curve_fit
from gaugehouse.models.regimes import (
    AGREEMENT_LAGS,
    rhythm_shares,
    station_regime_clusters,
)
from gaugehouse.models.suspect_levels import suspect_level_model
from gaugehouse.operators.readings import good_levels
from gaugehouse.sources.tables import Tables
from gaugehouse.sql_specs import render_statement
from tests.builders import SPECS, at, level, rain_hour, read_rows, rule, station
from tests.compare import assert_same_rows, run_duckdb_query, values


def verify_model_examples(result_df, statement_name: str, folder: str) -> pd.DataFrame:
    """Assert that all columns except the last (the model output) match the SQL statement."""
    rows = result_df.toArrow()
    assert_same_rows(
        rows.drop_columns(rows.column_names[-1]),
        run_duckdb_query(folder, render_statement(statement_name)),
    )
    return rows.to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_all_tables(folder: str) -> dict[str, list[dict]]:
    return {spec.name: read_rows(folder, spec.name) for spec in SPECS}


def test_forecast_beats_persistence_baseline(spark, sample, target):
    rows = verify_model_examples(
        level_forecast(spark, sample, target), "forecast_examples", sample
    )
    actual = rows.actual_level.astype(float)

    def compute_clipped_mae(forecast):
        return (forecast.astype(float) - actual).abs().clip(upper=1).mean()

    assert np.isfinite(rows.forecast_level).all()
    assert compute_clipped_mae(rows.forecast_level) < 0.8 * compute_clipped_mae(
        rows.current_level
    )
    assert (
        GeneralizedLinearRegressionModel.load(f"{target}/level_forecast").numFeatures
        > 0
    )


def test_flood_risk_model_meets_auc_threshold(spark, sample, target):
    rows = verify_model_examples(
        over_bank_risk(spark, sample, target), "risk_examples", sample
    )
    assert rows.flood_probability.between(0, 1).all()
    assert compute_roc_auc(rows.flooded, rows.flood_probability) > 0.8
    assert LogisticRegressionModel.load(f"{target}/over_bank_risk").numFeatures > 0


@pytest.mark.parametrize("job", [level_forecast, over_bank_risk])
def test_future_readings_do_not_leak_into_predictions(
    spark, small_sample, network, job
):
    as_of = datetime(2024, 3, 9, 12)
    tables = read_all_tables(small_sample)
    measures = {
        "rainfall_15min": "rainfall_mm",
        "water_level_hourly": "water_level_m_msl",
    }
    for name, measure in measures.items():
        for row in tables[name]:
            if (
                row["observed_at"]
                and row["observed_at"] > as_of
                and row[measure] is not None
            ):
                row[measure] = 30

    def collect_predictions(folder: str) -> dict:
        rows = job(spark, folder).collect()
        return {
            (row.station_id, row.issued_at): row[-1]
            for row in rows
            if row.issued_at <= as_of
        }

    original = collect_predictions(small_sample)
    assert as_of in {issued_at for _, issued_at in original}
    assert collect_predictions(network(**tables)) == pytest.approx(original, abs=1e-6)


def test_live_outlook_matches_backtest_of_saved_models(
    spark, small_sample, network, target
):
    as_of = datetime(2024, 3, 9, 12)
    tables = read_all_tables(small_sample)
    backtest = {
        column: dict(
            values(
                df.where(df.issued_at == to_timestamp_ntz(as_of)), "station_id", column
            )
        )
        for column, df in [
            ("forecast_level", level_forecast(spark, small_sample, target)),
            ("flood_probability", over_bank_risk(spark, small_sample, target)),
        ]
    }
    for name in ("rainfall_15min", "water_level_hourly"):
        tables[name] = [
            row for row in tables[name] if (row["observed_at"] or as_of) <= as_of
        ]
    outlook = river_outlook(spark, network(**tables), target).collect()
    assert len({row.station_id for row in outlook}) == len(outlook)
    for column, expected in backtest.items():
        live = {
            row.station_id: row[column] for row in outlook if row.station_id in expected
        }
        assert expected and live == pytest.approx(expected)


def test_outlook_risk_is_null_when_already_over_bank_or_bank_level_is_missing(
    spark, network
):
    folder = network(
        station=[station(1), station(2), station(3)],
        station_rule=[rule(1), rule(2)],
        water_level_hourly=[
            level(at(0), 7 + station_id, station_id=station_id)
            for station_id in (1, 2, 3)
        ],
    )
    outlook = values(
        river_outlook(spark, folder), "forecast_level", "flood_probability"
    )
    assert outlook == [(8, 0.5), (9, None), (10, None)]


def test_suspect_level_model_meets_auc_threshold(spark, sample):
    rows = verify_model_examples(
        suspect_level_model(spark, sample), "suspect_examples", sample
    )
    assert rows.suspect_probability.between(0, 1).all()
    labelled = rows.dropna(subset="is_suspect")
    assert (
        compute_roc_auc(labelled.is_suspect.astype(bool), labelled.suspect_probability)
        > 0.85
    )


def test_held_out_quality_codes_do_not_leak_into_suspect_scores(
    spark, small_sample, network
):
    tables = read_all_tables(small_sample)
    for row in tables["water_level_hourly"]:
        if (
            row["quality_code"] in ("V", "S")
            and (row["observed_at"] or CUTOFF) >= CUTOFF
        ):
            row["quality_code"] = "P"

    def collect_scores(folder: str) -> dict:
        result_df = suspect_level_model(spark, folder)
        return dict(values(result_df, "water_level_id", "suspect_probability"))

    assert collect_scores(network(**tables)) == pytest.approx(
        collect_scores(small_sample), abs=1e-6
    )


@pytest.mark.parametrize(
    ("job", "neutral"),
    [(level_forecast, 6.0), (over_bank_risk, 0.5), (suspect_level_model, 0.5)],
)
def test_predictions_are_neutral_without_training_data(spark, network, job, neutral):
    folder = network(water_level_hourly=[level(at(hour), 6) for hour in range(8)])
    predictions = [row[-1] for row in job(spark, folder).collect()]
    assert predictions and predictions == pytest.approx([neutral] * len(predictions))


def test_very_old_level_does_not_change_agreement_rates_or_trigger_gap_fill(
    spark, network
):
    recent_levels = [level(at(hour), hour % 5) for hour in range(30)]
    rate_dfs = [
        rhythm_shares(good_levels(Tables(spark, network(water_level_hourly=levels))))
        for levels in (recent_levels, [level(datetime(1970, 1, 1)), *recent_levels])
    ]
    assert rate_dfs[0].collect() == rate_dfs[1].collect()
    assert "Generate" not in rate_dfs[1]._jdf.queryExecution().executedPlan().toString()


def test_single_class_yields_constant_model_and_non_convergence_is_logged(
    spark, target, monkeypatch, caplog
):
    examples_df = spark.range(8).selectExpr(
        "array(double(id)) AS features", "id % 4 > 1 AS label"
    )
    constant_model = learning.fit_classifier(examples_df.where("NOT label"))
    scored_df = learning.score(
        learning.save_and_reload_model(spark, constant_model, target, "constant"),
        examples_df,
    )
    assert values(scored_df, "prediction") == pytest.approx([1 / 6] * 8)
    assert learning.fit_classifier(examples_df).summary.predictions.count() == 8
    assert "converge" not in caplog.text
    monkeypatch.setattr(learning, "MAX_ITERATIONS", 1)
    learning.fit_classifier(examples_df)
    assert "did not converge" in caplog.text


def test_regime_clusters_are_compact_and_converged(spark, sample, target):
    rows = verify_model_examples(
        station_regime_clusters(spark, sample, target), "rhythm_shares", sample
    )
    rates = rows[list(AGREEMENT_LAGS)]
    centroids = rates.groupby(rows.cluster_no).mean()
    distances = ((rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == rows.cluster_no).mean() >= 0.98
    assert (
        distances.min(axis=1).sum()
        <= 0.35 * ((rates - rates.mean()) ** 2).to_numpy().sum()
    )
    saved_centroids = pd.read_parquet(Path(target, "regime_means.parquet")).sort_values(
        "cluster_no"
    )
    np.testing.assert_allclose(saved_centroids[list(AGREEMENT_LAGS)], centroids)


@pytest.mark.parametrize(("hours", "clusters"), [(3, []), (30, [0])])
def test_regime_clustering_with_fewer_stations_than_clusters(
    spark, network, hours, clusters
):
    folder = network(
        water_level_hourly=[level(at(hour), hour % 5) for hour in range(hours)]
    )
    assert values(station_regime_clusters(spark, folder), "cluster_no") == clusters


def test_rating_curve_recovers_power_law_and_fills_gaps(spark, network, target):
    gauged = [
        level(at(depth), 4 + depth, discharge_cms=3 * depth**2)
        for depth in range(1, 25)
    ]
    gaps = [
        level(at(30), "6.5", discharge_cms=None),
        level(at(31), 34, discharge_cms=-999),
    ]
    folder = network(
        water_level_hourly=gauged + gaps + [level(at(32), 3, discharge_cms=None)]
    )
    (curve,) = rating_curve_fit(spark, folder, target).collect()
    assert curve[1:] == pytest.approx((24, np.log(3), 2, 1))
    assert len(read_rows(target, "rating_curves")) == 1
    filled = values(
        discharge_gap_fill(spark, folder), "estimated_cms", "is_extrapolated"
    )
    assert filled == [(pytest.approx(18.75), False), (pytest.approx(2700), True)]


def test_sensor_shift_is_distinguished_from_flood_and_spike_and_corrected(
    spark, network
):
    disturbances = {
        1: lambda hour: 0.8 * (hour >= 30) - 0.5 * (hour >= 60),
        2: lambda hour: 0.8 * 0.9 ** (hour - 30) * (hour >= 30),
        3: lambda hour: -5 * (hour == 30),
    }
    folder = network(
        station=[station(station_id) for station_id in disturbances],
        station_rule=[rule(station_id) for station_id in disturbances],
        water_level_hourly=[
            level(
                at(hour),
                6 + 0.05 * sin(hour / 4) + disturbance(hour),
                station_id=station_id,
            )
            for station_id, disturbance in disturbances.items()
            for hour in range(90)
        ],
        rainfall_15min=[*rain_hour(28, [0] * 4), *rain_hour(28, [9] * 4, station_id=2)],
    )
    shifts = level_shift_detection(spark, folder).orderBy("shifted_at").collect()
    assert [(shift.station_id, shift.shifted_at) for shift in shifts] == [
        (1, at(30)),
        (1, at(60)),
    ]
    assert [float(shift.total_shift_m) for shift in shifts] == pytest.approx(
        [0.8, 0.3], abs=0.005
    )

    corrected = values(
        level_shift_correction(spark, folder), "observed_at", "corrected_level"
    )
    true_levels = {at(hour): 6 + 0.05 * sin(hour / 4) for hour in range(30, 90)}
    assert {time: float(value) for time, value in corrected} == pytest.approx(
        true_levels, abs=0.005
    )


def test_injected_sensor_shifts_are_detected_in_sample_network(spark, sample, network):
    trials = [
        run_sensor_shift_trial(spark, sample, network, seed) for seed in range(7, 12)
    ]
    true_positives, detected, injected = np.sum(trials, axis=0)
    assert true_positives >= 0.8 * injected
    assert true_positives >= 0.85 * detected


def run_sensor_shift_trial(
    spark, sample: str, network, seed: int
) -> tuple[int, int, int]:
    """Inject one shift per level sensor; return the true positive, detected and injected counts."""
    tables = read_all_tables(sample)
    rng = Random(seed)
    injected = {
        row["station_id"]: (
            PERIOD_START + timedelta(hours=rng.randrange(24, 312)),
            Decimal(rng.choice([-1, 1]) * rng.randrange(40, 150)) / 100,
        )
        for row in tables["station"]
    }
    for row in tables["water_level_hourly"]:
        start, shift = injected.get(row["station_id"], (datetime.max, 0))
        is_measured = (
            row["water_level_m_msl"] is not None and row["water_level_m_msl"] < 9000
        )
        if is_measured and (row["observed_at"] or datetime.min) >= start:
            row["water_level_m_msl"] += shift

    detections = level_shift_detection(spark, network(**tables)).collect()
    true_positives = [
        detection
        for detection in detections
        for start, shift in [injected[detection.station_id]]
        if start <= detection.shifted_at <= start + timedelta(hours=6)
        and abs(detection.shift_m - shift) < 0.1
    ]
    sensors = set(
        run_duckdb_query(sample, render_statement("good_levels"))[
            "station_id"
        ].to_pylist()
    )
    return len(true_positives), len(detections), len(sensors)
