"""Tests for models with no SQL reference, validated against brute-force implementations or held-out data."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.models.bootstrap import (
    bootstrap_ratio_interval,
    bootstrap_ratio_bounds,
    bootstrap_ratios,
)
from cohortlens.models.effects import fit_expected, practice_week_effects
from cohortlens.models.peer_groups import (
    PROFILE_FEATURES,
    cluster_practices,
    practice_peer_clusters,
)
from cohortlens.models.risk import RISK_MODELS, exacerbation_risk_model
from cohortlens.models.seasonality import seasonal_baseline_alerts
from cohortlens.operators.frames import summarise
from tests.comparing import assert_same_rows, database, run_reference_sql
from tests.records import (
    generate_edge_case_network,
    episode,
    make_dataframe,
    make_base_network,
    registration,
    write_tables,
)

PATIENT_KEY = ["practice_id", "patient_id"]


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def is_close_to_reference_bootstrap(row, counts):
    rng = np.random.default_rng(0)
    draws = np.concatenate(
        [
            counts[rng.integers(len(counts), size=(500, len(counts)))].sum(axis=1)
            for _ in range(20)
        ]
    )
    ratios = draws[:, 0] / draws[:, 1]
    lci_min, lci_max, uci_min, uci_max = np.quantile(
        ratios, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
    )
    return lci_min <= row.lci <= lci_max and uci_min <= row.uci <= uci_max


def test_bootstrap_intervals(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    weekly = (
        run_reference_sql("inhaler_ratio_weeks", input_dir)
        .to_pandas()
        .assign(iso_year=lambda pdf: pdf.year_week // 100)
    )
    patients = weekly.groupby(["practice_id", "iso_year", "patient_id"])[
        ["relievers", "preventers"]
    ].sum()
    rows = bootstrap_ratio_interval(spark, input_dir).collect()
    assert sum(row.patients for row in rows) == len(patients)
    for row in rows:
        counts = patients.loc[row.practice_id, row.iso_year].to_numpy()
        assert (row.patients, row.ratio) == (
            len(counts),
            counts[:, 0].sum() / counts[:, 1].sum(),
        )
        assert (
            (row.lci, row.uci) == (None, None)
            if row.patients < 10
            else is_close_to_reference_bootstrap(row, counts)
        )


def test_large_group_bootstrap_is_accurate_parallel_and_independent_of_partitioning(
    spark,
):
    counts = np.random.default_rng(1).geometric(0.3, size=(5000, 2))
    rows = [("A", patient, *pair) for patient, pair in enumerate(counts.tolist())]
    patients_df = make_dataframe(
        spark,
        rows,
        "practice_id string, patient_id bigint, relievers bigint, preventers bigint",
    )
    bounds_df = bootstrap_ratio_bounds(patients_df, ["practice_id"])
    assert is_close_to_reference_bootstrap(bounds_df.first(), counts)
    assert_same_rows(
        bootstrap_ratio_bounds(patients_df.repartition(5), ["practice_id"]), bounds_df
    )
    histogram_df = summarise(
        patients_df, ["practice_id", "relievers", "preventers"], patients="count(*)"
    )
    partition_ids = (
        bootstrap_ratios(histogram_df, ["practice_id"], 0, 950)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 950 and len(set(partition_ids)) > 1


def area_under_roc(scores, outcomes):
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_held_out_auc_is_at_least_prior_triggers_baseline(
    spark, large_dir, store
):
    scored_df = exacerbation_risk_model(spark, large_dir, store.folder)
    connection = database(large_dir)
    for name in ("asthma_weeks", "reporting_weeks", "hospital_links"):
        connection.register(name, run_reference_sql(name, large_dir))
    expected = connection.sql(
        """SELECT practice_id, patient_id,
            count(*) FILTER (week_end - trigger_date BETWEEN 0 AND 363) AS prior_triggers,
            count(*) FILTER (trigger_date - week_end BETWEEN 1 AND 182) > 0 AS outcome
        FROM asthma_weeks JOIN reporting_weeks USING (year_week)
        LEFT JOIN hospital_links USING (practice_id, patient_id)
        WHERE week_end = (SELECT max(week_end) - 182 FROM reporting_weeks) GROUP BY ALL"""
    )
    assert_same_rows(scored_df.drop("risk"), expected.to_arrow_table())
    pdf = scored_df.toPandas()
    assert pdf.risk.between(0, 1).all()
    assert area_under_roc(pdf.risk, pdf.outcome) >= area_under_roc(
        pdf.prior_triggers, pdf.outcome
    )
    assert store.read(RISK_MODELS).first().area_under_roc == pytest.approx(
        area_under_roc(pdf.risk, pdf.outcome)
    )


def test_risk_scores_do_not_leak_future_data(spark, awkward_dir, tmp_path):
    cutoff = sorted(
        run_reference_sql("reporting_weeks", awkward_dir)["week_end"].to_pylist()
    )[-27]
    tables = generate_edge_case_network(seed=1)
    for name, date_index in (
        ("clinical_events", 3),
        ("prescriptions", 3),
        ("smoking_events", 2),
        ("vaccinations", 2),
    ):
        tables[name] = [
            row for row in tables[name] if row[date_index] and row[date_index] <= cutoff
        ]
    full_df = exacerbation_risk_model(spark, awkward_dir)
    truncated_df = exacerbation_risk_model(spark, write_tables(tmp_path, tables))
    assert (
        full_df.where("risk IS NULL").isEmpty()
        and not full_df.where("outcome").isEmpty()
    )
    assert_same_rows(truncated_df.drop("outcome"), full_df.drop("outcome"))


def test_risk_is_null_unless_training_data_has_both_classes(spark, tmp_path):
    tables = make_base_network(last_week=40) | {
        "registrations": [registration(1)],
        "episodes": [episode(1)],
    }
    assert exacerbation_risk_model(spark, write_tables(tmp_path, tables)).collect() == [
        ("A", 1, 0, False, None)
    ]


def compute_min_clustering_cost(points, num_clusters):
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_peer_clusters_converge_with_near_optimal_cost(spark, large_dir):
    pdf = practice_peer_clusters(spark, large_dir).toPandas().sort_values("practice_id")
    features = pdf[list(PROFILE_FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(pdf.cluster_id).mean().to_numpy(),
        axis=2,
    )
    assert list(pdf.cluster_id.unique()) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == pdf.cluster_id).all()
    np.testing.assert_allclose(pdf.distance, distances.min(axis=1))
    assert (pdf.distance**2).sum() <= 1.1 * compute_min_clustering_cost(
        points.to_numpy(), 4
    )


def test_peer_profiles_aggregate_all_weeks(spark, awkward_dir):
    totals = (
        run_reference_sql("build_practice_weeks", awkward_dir)
        .to_pandas()
        .groupby("practice_id")
        .sum(numeric_only=True)
    )
    pdf = (
        practice_peer_clusters(spark, awkward_dir)
        .toPandas()
        .set_index("practice_id")
        .sort_index()
    )
    assert list(pdf.index) == list(totals.index) and pdf.cluster_id.nunique() == 4
    for name, (numerator, denominator) in PROFILE_FEATURES.items():
        np.testing.assert_allclose(pdf[name], totals[numerator] / totals[denominator])


def test_one_cluster_per_distinct_profile_when_fewer_profiles_than_clusters(spark):
    values = [("d", 0.7, 0.1), ("", 0.7, 0.1), ("b", 0.2, 0.1)]
    profiles_df = make_dataframe(
        spark, values, "practice_id string, x double, y double"
    )
    rows = cluster_practices(profiles_df, ["x", "y"], clusters=4).collect()
    assert {row.practice_id: (row.cluster_id, row.distance) for row in rows} == {
        "": (1, 0),
        "d": (1, 0),
        "b": (2, 0),
    }


def test_seasonal_baselines_match_least_squares_fit(spark, awkward_dir):
    panel = run_reference_sql("registered_panel", awkward_dir).to_pandas()
    indicators = run_reference_sql("delivered_indicators", awkward_dir).to_pandas()
    indicators["year_week"] = [
        int(day.strftime("%G%V")) for day in indicators.indicator_date
    ]
    weeks = sorted(
        run_reference_sql("reporting_weeks", awkward_dir)["year_week"].to_pylist()
    )
    alerts = (
        seasonal_baseline_alerts(spark, awkward_dir).toPandas().sort_values("year_week")
    )
    series = alerts.groupby(["category", "age_band"])
    assert len(series) == 16
    for (category, band), pdf in series:
        cases = indicators[indicators.category == category].drop_duplicates(
            [*PATIENT_KEY, "year_week"]
        )
        joined = panel[panel.age_band == band].merge(
            cases, "left", on=[*PATIENT_KEY, "year_week"]
        )
        rates = joined.category.notna().groupby(joined.year_week).mean()
        week_index = np.searchsorted(weeks, rates.index)
        train_mask = week_index < len(weeks) - 13
        assert list(pdf.year_week) == list(rates.index) and list(pdf.held_out) == list(
            ~train_mask
        )
        np.testing.assert_allclose(pdf.rate, rates)
        angle = 2 * np.pi * 7 * week_index / 365.25
        design_matrix = np.column_stack(
            [np.ones(len(rates)), week_index, np.sin(angle), np.cos(angle)]
        )
        expected = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[train_mask], rates[train_mask])[0]
        )
        threshold = expected + 1.96 * np.sqrt(
            ((rates - expected)[train_mask] ** 2).sum() / (train_mask.sum() - 4)
        )
        np.testing.assert_allclose(
            pdf[["expected", "threshold"]],
            np.column_stack([expected, threshold]),
            atol=1e-12,
        )
        assert list(pdf.alert) == list(rates - threshold > 1e-9)


def test_baseline_is_null_with_less_than_one_year_of_data(spark, tmp_path):
    tables = make_base_network(last_week=40) | {"registrations": [registration(1)]}
    rows = seasonal_baseline_alerts(spark, write_tables(tmp_path, tables)).collect()
    assert len(rows) == 4 * 40 and {
        (row.expected, row.threshold, row.alert) for row in rows
    } == {(None, None, None)}


def assert_matches_two_way_fit(pdf):
    """Assert that marginal totals match and, where expected > 0, the log-rate is additive in practice and week."""
    for margin in ("practice_id", "week"):
        totals = pdf.groupby(margin)[["expected", "observed"]].sum()
        np.testing.assert_allclose(totals.expected, totals.observed, rtol=1e-6)
    positive = pdf[pdf.expected > 0]
    design_matrix = pd.get_dummies(
        positive[["practice_id", "week"]].astype(str)
    ).to_numpy(float)
    log_rates = np.log(positive.expected / positive.exposure)
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0],
        log_rates,
        atol=1e-8,
    )


def test_practice_week_effects(spark, awkward_dir):
    effects_df = practice_week_effects(spark, awkward_dir)
    counts_df = spark.createDataFrame(run_reference_sql("measure_counts", awkward_dir))
    practice_df = counts_df.where(
        "scope = 'Practice' AND measure = 'AsthmaExacerbations' AND denominator > 0"
    )
    expected_df = practice_df.selectExpr(
        "year_week",
        "practice_id",
        "denominator AS asthma_patients",
        "numerator AS observed",
    )
    assert_same_rows(effects_df.drop("expected"), expected_df)
    assert_matches_two_way_fit(
        effects_df.toPandas().rename(
            columns={"year_week": "week", "asthma_patients": "exposure"}
        )
    )


def fitted(spark, cells):
    df = make_dataframe(
        spark, cells, "practice_id string, week int, exposure bigint, observed bigint"
    )
    return fit_expected(df, range(max(cell[1] for cell in cells) + 1)).toPandas()


def test_cells_that_converge_to_zero_are_fitted_as_exactly_zero(spark):
    cells = [
        ("A", 0, 5, 3),
        ("A", 1, 5, 0),
        ("B", 1, 5, 2),
        ("B", 2, 5, 0),
        ("C", 0, 5, 0),
    ]
    assert list(fitted(spark, cells).sort_values(["practice_id", "week"]).expected) == [
        3,
        0,
        2,
        0,
        0,
    ]


def test_fit_converges_when_practices_share_few_weeks(spark):
    rng = np.random.default_rng(3)
    cells = [
        (f"P{start}", start + offset, 50, int(rng.integers(1, 30)))
        for start in range(15)
        for offset in range(3)
    ]
    assert_matches_two_way_fit(fitted(spark, cells))
