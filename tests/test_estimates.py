"""Test approximate aggregations and sampling against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import pytest

from cohortlens.reports import estimates
from cohortlens.reports.patients import audit_sample
from tests.comparing import assert_same_rows, database, run_reference_sql
from tests.records import episode, make_base_network, registration, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return str(data_dir / "sf0.1") if request.param == "sample" else awkward_dir


def test_patient_counts(spark, folder):
    exact = database(folder).sql(
        """SELECT concept_id, count(*), count(DISTINCT (practice_id, patient_id)), count(DISTINCT practice_id)
        FROM clinical_events WHERE concept_id <> 0 GROUP BY 1 ORDER BY 1"""
    )
    row_pairs = list(
        zip(
            sorted(estimates.approx_patient_counts(spark, folder).collect()),
            exact.fetchall(),
            strict=True,
        )
    )
    assert all(
        tuple(estimated[:2]) == expected[:2] for estimated, expected in row_pairs
    )
    for column in (2, 3):
        errors = [
            (abs(estimated[column] - expected[column]), expected[column])
            for estimated, expected in row_pairs
        ]
        assert all(error <= max(0.05 * expected, 2) for error, expected in errors)
        assert all(estimated[column] >= 1 for estimated, _ in row_pairs)


def test_rolling_patients(spark, folder):
    connection = database(folder)
    connection.register("weeks", run_reference_sql("reporting_weeks", folder))
    connection.register("indicators", run_reference_sql("delivered_indicators", folder))
    exact = connection.sql(
        """SELECT year_week, w.category, count(*) FILTER (indicator_date >= week_start),
            count(DISTINCT (practice_id, patient_id)) FILTER (indicator_date > week_end - 91),
            count(DISTINCT (practice_id, patient_id)) FILTER (indicator_date IS NOT NULL)
        FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM indicators)) AS category FROM weeks) w
        LEFT JOIN indicators i ON i.category = w.category AND indicator_date BETWEEN week_end - 363 AND week_end
        GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    actual = sorted(estimates.approx_rolling_patients(spark, folder).collect())
    for estimated, expected in zip(actual, exact.fetchall(), strict=True):
        assert tuple(estimated[:3]) == expected[:3]
        for column in (3, 4):
            assert abs(estimated[column] - expected[column]) <= (
                max(0.05 * expected[column], 2) if expected[column] else 0
            )


def test_delay_quantiles(spark, folder):
    exact = database(folder).sql(
        """SELECT name, data_source, date_trunc('month', extract_date)::DATE, list_sort(list(extract_date - day))
        FROM (
            SELECT 'clinical_events' AS name, data_source, extract_date, event_date AS day FROM clinical_events
            UNION ALL SELECT 'prescriptions', data_source, extract_date, issue_date FROM prescriptions
        ) WHERE day <= extract_date GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""
    )
    actual = sorted(estimates.approx_delay_quantiles(spark, folder).collect())
    for row, (*group_key, delays) in zip(actual, exact.fetchall(), strict=True):
        assert list(row[:5]) == [*group_key, len(delays), delays[-1]]
        assert row.p50_days <= row.p90_days <= row.p99_days
        for quantile, value in zip((0.5, 0.9, 0.99), row[5:]):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.005 * len(delays) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def test_frequent_concepts(spark, folder):
    exact = (
        database(folder)
        .sql(
            """SELECT data_source, concept_id, (sum(count(*)) OVER (PARTITION BY data_source))::BIGINT, count(*)
        FROM clinical_events WHERE concept_id IS NOT NULL GROUP BY 1, 2"""
        )
        .fetchall()
    )
    actual = set(map(tuple, estimates.frequent_concepts(spark, folder).collect()))
    required, allowed = (
        {row for row in exact if row[3] >= min_support * row[2]}
        for min_support in (0.005, 0.004)
    )
    assert required <= actual <= allowed


def test_audit_sample_draws_from_asthma_patients_in_latest_week(spark, awkward_dir):
    asthma_weeks = run_reference_sql("asthma_weeks", awkward_dir).to_pylist()
    latest_week = max(
        run_reference_sql("reporting_weeks", awkward_dir)["year_week"].to_pylist()
    )
    eligible = {
        (row["practice_id"], row["patient_id"])
        for row in asthma_weeks
        if row["year_week"] == latest_week
    }
    stratum_sizes = Counter(practice for practice, _ in eligible)
    draws_by_practice = defaultdict(list)
    for row in audit_sample(spark, awkward_dir, size=3).collect():
        eligible.remove((row.practice_id, row.patient_id))
        draws_by_practice[row.practice_id].append(
            (row.draw_number, row.eligible, row.weight)
        )
    for practice, size in stratum_sizes.items():
        assert sorted(draws_by_practice[practice]) == [
            (i + 1, size, size / min(size, 3)) for i in range(min(size, 3))
        ]


def test_audit_sample_is_uniform_and_deterministic(spark, tmp_path):
    practices = [f"P{i}" for i in range(100)]
    tables = make_base_network(practices, last_week=1)
    for practice in practices:
        tables["registrations"] += [
            registration(patient, practice=practice) for patient in range(40)
        ]
        tables["episodes"] += [
            episode(patient, practice=practice) for patient in range(40)
        ]
    sample = audit_sample(spark, write_tables(tmp_path / "forward", tables)).toArrow()
    draw_counts = Counter(sample["patient_id"].to_pylist())
    assert all(
        abs(draw_counts[patient] - 25) < 4 * sqrt(100 * 0.25 * 0.75)
        for patient in range(40)
    )
    reordered_dir = write_tables(
        tmp_path / "backward", {name: rows[::-1] for name, rows in tables.items()}
    )
    assert_same_rows(audit_sample(spark, reordered_dir), sample)
    assert (
        Counter(
            row.patient_id
            for row in audit_sample(spark, reordered_dir, seed=1).collect()
        )
        != draw_counts
    )
